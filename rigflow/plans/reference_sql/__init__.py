"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name over
the rig's tables registered as views (signal_files, sample_log, flow_labels,
predictions).  Files that continue a shared ``WITH`` clause start from one of
the shared steps: ``_recordings.sql`` (parsed recordings) or ``_positions.sql``
(resolved logger positions).  The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Which shared step each continued query builds on.
_PREFIX = {
    "pressure_means": "_recordings",
    "signal_correlation": "_recordings",
    "phase_differences": "_recordings",
    "covariance_phases": "_recordings",
    "signal_samples_long": "_recordings",
    "aligned_samples": "_recordings",
    "labelled_signal_lengths": "_recordings",
    "incomplete_experiments": "_recordings",
    "first_labelled_experiments": "_recordings",
    "ingest_signal_files": "_recordings",
    "log_channel_means": "_positions",
    "sample_log_signals": "_positions",
    "log_covariance_phases": "_positions",
}


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete SQL text for job ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    prefix = _PREFIX.get(name)
    if prefix:
        body = (_HERE / f"{prefix}.sql").read_text() + body
    return body
