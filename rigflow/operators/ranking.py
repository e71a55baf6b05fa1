"""Global row numbering without a single-partition window.

``row_number() over (order by …)`` with no partition moves every row into one
task.  Instead the rows are range-partitioned on the full ordering (Spark
samples the sort key, so even a heavily repeated first key is split across
partitions), each partition numbers its rows locally, and a small table of
per-partition counts — one row per partition — turns local numbers into global
ones.  The sorted, locally numbered rows are checkpointed first so both passes
see exactly the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.session import shared_dir


def global_row_number(df: DataFrame, order_cols, out_col: str = "x") -> DataFrame:
    """Add ``out_col``: 0-based position of each row in the total order ``order_cols``.

    ``order_cols`` should make the order total (end with a unique key) so the
    numbering is deterministic.
    """
    shared_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order_cols)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id = partition index << 33 | position in partition.
    stable = sorted_rows.checkpoint(eager=True)
    counts = stable.groupBy("__part").agg(F.count("*").alias("__n"))
    # One row per partition: a bounded table, so the unpartitioned window is cheap.
    offsets = counts.select(
        "__part",
        (
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("__offset"),
    ).fillna(0, ["__offset"])
    numbered = stable.join(F.broadcast(offsets), "__part")
    local = F.col("__mono") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    return numbered.withColumn(out_col, (local + F.col("__offset")).cast("bigint")).drop(
        "__part", "__mono", "__offset"
    )
