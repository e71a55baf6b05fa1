"""Prepare a text corpus for training: filter, remove duplicates and benchmarks, tokenize.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality_rules
from rigflow.llm.queries import BYTE_BPE_FILE, tokenizer_path
from rigflow.llm.storage import saved
from rigflow.session import table_path


def _held(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text in one, so that no operator's columns can clash with them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def _released(held: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again; ``n_chars`` follows the text, and a null text has none."""

    def column(name: str) -> F.Column:
        if name == "n_chars":
            return F.length("text").cast("bigint")
        return F.col(name) if name in ("doc_id", "text") else F.col("others")[name]

    return held.select(*(column(c).alias(c) for c in docs.columns))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return _released(quality_rules.judge(_held(docs)).where("kept"), docs)


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    return _released(line_dedup.drop_repeated_lines(_held(docs)), docs)


def duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = decontamination.find_benchmark_passages(_held(docs), benchmark)
    return _released(decontamination.remove_passages(found), docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode(docs, tokenizer_path(BYTE_BPE_FILE)).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", duplicates),
    ("benchmark decontamination", benchmarks),
    ("token encoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
