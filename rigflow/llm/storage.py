"""Intermediate tables of the corpus operators, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.session import join_path, run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that later steps never compute it again.

    The new folder lies under ``spark.checkpoint.dir``; a lost executor costs
    no more than the tasks it was running.
    """
    path = join_path(run_dir(df.sparkSession, name), "data")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(documents: DataFrame) -> DataFrame:
    """Each document beside a number of its own (row, document), written so that the number stays."""
    return saved(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "keyed")


def held(df: DataFrame, used: list[str]) -> DataFrame:
    """``df`` with all columns but ``used`` in the one column ``others``, where no working column can clash with them."""
    others = [c for c in df.columns if c not in used]
    return df.select(*used, (F.struct(*others) if others else F.lit(0)).alias("others"))


def released(columns: list[str], used: list[str]) -> list[Column]:
    """The former ``columns`` of a table that ``held`` has packed, in their order."""
    return [(F.col(c) if c in used else F.col("others")[c]).alias(c) for c in columns]


#: A table of row numbers and a few more numbers that is sent to all executors has so many rows at most.
SENT_ROWS = 1_000_000


def small_side(rows: DataFrame, most: int = SENT_ROWS) -> DataFrame:
    """The saved table ``rows`` for a join: sent to all executors if it has at most ``most`` rows, else shuffled."""
    return F.broadcast(rows) if rows.count() <= most else rows


def join_rows(documents: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join texts with the small columns of ``rows``, a saved table, by ``row``.

    Up to a million rows travel to the texts; beyond that both sides are shuffled.
    """
    return documents.join(small_side(rows), "row", how)


__all__ = ["held", "join_rows", "numbered", "released", "saved", "small_side"]
