"""Continuous ingest of the logger feed and running channel means.

Resent rows repeat exactly, at any later time; rows may also arrive days late.
Nothing is dropped for its age: each micro-batch is compared with the stored
rows of those days of ``logged_at`` that it touches, and only rows that are not
stored yet are added.  A micro-batch writes a folder of its own and leaves it
out of the comparison, so running it again gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.functions.tokens import is_finite
from rigflow.schemas import SAMPLE_LOG_COLUMNS, SAMPLE_LOG_DDL
from rigflow.session import exists, join_path

KEY = ("experiment_id", "channel")
STORED_DDL = f"{SAMPLE_LOG_DDL}, batch_id bigint, day date"


def stored_samples(spark: SparkSession, path: str) -> DataFrame:
    """The distinct feed rows stored so far, with the micro-batch that brought them and their day."""
    return spark.read.schema(STORED_DDL).parquet(path)


def _store_new_rows(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Write the rows of ``batch`` that no other micro-batch has stored, and return them."""
    spark = batch.sparkSession
    rows = batch.select(*SAMPLE_LOG_COLUMNS).distinct().withColumn("day", F.to_date("logged_at"))
    if exists(spark, path):
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        stored = stored_samples(spark, path).where(F.col("day").isin(days) & (F.col("batch_id") != batch_id)).alias("s")
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in SAMPLE_LOG_COLUMNS]
        rows = rows.alias("n").join(stored, same, "left_anti")
    own = join_path(path, f"batch_id={batch_id}")
    rows.write.mode("overwrite").partitionBy("day").parquet(own)
    return spark.read.schema(f"{SAMPLE_LOG_DDL}, day date").parquet(own)


def _start(log: DataFrame, write_batch, checkpoint_path: str, trigger):
    writer = log.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_sample_log_ingest(log: DataFrame, output_path: str, checkpoint_path: str, trigger=None):
    """Append distinct feed rows to a long-form Parquet table; read it with :func:`stored_samples`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _store_new_rows(batch, batch_id, output_path)

    return _start(log, write_batch, checkpoint_path, trigger)


def start_channel_means(log: DataFrame, table_path: str, checkpoint_path: str, trigger=None):
    """Keep running channel means of the distinct rows; read them with :func:`current_channel_means`.

    Each micro-batch stores its new rows and their counts and sums per recording.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _store_new_rows(batch, batch_id, join_path(table_path, "rows"))
        bad = ~is_finite(F.col("value"))
        rows.groupBy(*KEY).agg(
            F.count("*").alias("n_rows"),
            F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("n_bad"),
            F.sum(F.when(~bad, F.col("value"))).alias("good_sum"),
            F.sum(F.when(~bad, 1).otherwise(0)).cast("bigint").alias("n_good"),
        ).write.mode("overwrite").parquet(join_path(table_path, "updates", f"batch_id={batch_id}"))

    return _start(log, write_batch, checkpoint_path, trigger)


def current_channel_means(spark, table_path: str) -> DataFrame:
    """(experiment_id, channel, n_rows, n_bad, mean) of every recording so far."""
    changes = spark.read.parquet(join_path(table_path, "updates"))
    total = changes.groupBy(*KEY).agg(*(F.sum(c).alias(c) for c in ("n_rows", "n_bad", "good_sum", "n_good")))
    return total.select(
        *KEY, "n_rows", "n_bad", F.when(F.col("n_good") > 0, F.col("good_sum") / F.col("n_good")).alias("mean"))
