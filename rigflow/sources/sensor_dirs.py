"""Scanning raw sensor directories.

Sensor recordings usually land as one small text file per experiment and
channel (``<root>/Sensor3/row6912.csv``).  This source reads each file whole as
one row, in the same shape as the ``signal_files`` table, so every job accepts
either form.  Only the requested channel directories are listed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.schemas import CHANNELS
from rigflow.session import join_path


def _without_bytes(jvm, fs, folder) -> Iterator:
    """Status of each entry of ``folder`` that is no file with content.

    A local or mounted folder is looked through here; asking the JVM about every
    single file takes most of the time of reading large folders.
    """
    uri = folder.toUri()
    if uri.getScheme() == "file":
        with os.scandir(uri.getPath()) as entries:
            names = [e.name for e in entries if e.is_dir() or (e.is_file() and not e.stat().st_size)]
        for name in names:
            yield fs.getFileStatus(jvm.org.apache.hadoop.fs.Path("file", None, f"{uri.getPath()}/{name}"))
        return
    entries = fs.listStatusIterator(folder)
    while entries.hasNext():
        st = entries.next()
        if not (st.getLen() and st.isFile()):
            yield st


def _empty_files(spark: SparkSession, pattern: str) -> Iterator[tuple[str, int]]:
    """(path, modification time in ms) of the zero-byte files that Spark's readers find and leave out."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [st.getPath() for st in fs.globStatus(hpath) or []]
    while folders:
        for st in _without_bytes(jvm, fs, folders.pop()):
            name = st.getPath().getName()
            # like Spark: hidden files and unfinished copies are no data, and only key=value folders are entered
            if name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_"):
                continue
            if st.isFile():
                # escaped as in the readers' file_path
                yield jvm.org.apache.hadoop.fs.Path(st.getPath().toUri().toString()).toString(), st.getModificationTime()
            elif "=" in name:
                folders.append(st.getPath())


def scan_sensor_dirs(spark: SparkSession, root: str, channels=CHANNELS) -> DataFrame:
    """Read every file under ``root/<channel>`` for the given channels.

    Returns (path, body, size_bytes, arrived_at) with the file's modification
    time as its arrival time.  Spark's readers leave out zero-byte files; these are
    listed apart and have an empty body, so their experiments do not vanish.
    """
    paths = [join_path(root, ch) for ch in channels]
    # wholetext must be passed to text() itself; as an option it is overridden.
    raw = spark.read.text(paths, wholetext=True)
    files = raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
    empty = [found for path in paths for found in _empty_files(spark, path)]
    if not empty:
        return files
    return files.unionByName(spark.createDataFrame(empty, "path string, ms bigint").select(
        "path", F.lit("").alias("body"), F.lit(0).cast("bigint").alias("size_bytes"),
        F.timestamp_millis("ms").alias("arrived_at")))
