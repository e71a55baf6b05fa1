"""Writing a campaign as raw folders: one sensor directory per channel and one label CSV.

The folders have the layout that the readers of raw folders expect, so every
job runs on them as it does on tables.  Tasks write their files themselves,
through the file systems that Arrow knows (local and mounted folders, HDFS and
common object stores).  A task that runs again writes the same files again.
"""

from __future__ import annotations

import csv
import io

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from rigflow.operators.label_files import LABEL_FILE, NAMES
from rigflow.schemas import CHANNELS
from rigflow.session import qualified


def _opened(spark: SparkSession, root: str) -> tuple[arrow_fs.FileSystem, str]:
    """Arrow's file system for ``root`` and the path in it."""
    files, folder = arrow_fs.FileSystem.from_uri(qualified(spark, root).replace("s3a:", "s3:", 1))
    files.create_dir(folder)
    return files, folder


def write_sensor_dirs(signals: DataFrame, root: str) -> None:
    """Write each row of ``signals`` (experiment_id, channel, body) to ``root/<channel>/row<experiment_id>.csv``."""
    files, folder = _opened(signals.sparkSession, root)
    for channel in CHANNELS:
        files.create_dir(f"{folder}/{channel}")

    def write(batches):
        for batch in batches:
            for experiment_id, channel, body in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_output_stream(f"{folder}/{channel}/row{experiment_id}.csv") as out:
                    out.write(body.encode())
            yield batch.select(["experiment_id"])

    written = signals.select("experiment_id", "channel", "body").mapInArrow(write, "experiment_id bigint")
    written.write.format("noop").mode("overwrite").save()


def write_label_file(labels: DataFrame, root: str) -> None:
    """Write ``labels`` (experiment_id, label, weight, operator_note) as the label CSV of ``root``.

    As they end up in one file, the rows pass through one task, batch by batch.
    """
    files, folder = _opened(labels.sparkSession, root)

    def write(batches):
        with files.open_output_stream(folder + LABEL_FILE) as out:
            out.write((",".join(NAMES) + "\n").encode())
            for batch in batches:
                text = io.StringIO()
                csv.writer(text, lineterminator="\n").writerows(zip(*(c.to_pylist() for c in batch.columns)))
                out.write(text.getvalue().encode())
                yield batch.select(["experiment_id"])

    rows = labels.select("experiment_id", "label", "weight", "operator_note")
    rows.coalesce(1).mapInArrow(write, "experiment_id bigint").write.format("noop").mode("overwrite").save()


__all__ = ["write_label_file", "write_sensor_dirs"]
