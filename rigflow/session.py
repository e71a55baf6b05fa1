"""Where jobs put the folders they write.

Jobs that write feature folders, prediction tables or stream checkpoints need
a location every executor can reach.  By default that is a fresh folder under
the cluster's shared checkpoint directory (``spark.checkpoint.dir``).  Only a
local-mode session without that setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rigflow-checkpoints-"))
        return sc.getCheckpointDir()
    raise ValueError(
        "spark.checkpoint.dir is not set; configure a shared folder or pass an output path"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared directory."""
    return join_path(shared_dir(spark), "rigflow", f"{job}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping any URI scheme of ``base``."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``tables_dir``."""
    return join_path(tables_dir, f"{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a URI with the scheme of its file system, which means the same on every machine."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toUri().toString())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    if not exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit marker) through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


__all__ = [
    "shared_dir",
    "run_dir",
    "join_path",
    "table_path",
    "exists",
    "qualified",
    "list_names",
    "write_text",
]
