"""Corpus jobs over a folder of Parquet tables; each returns one digest row per document or page.

Tokenizer files are read from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm import (
    byte_bpe, collocations, decontamination, line_dedup, near_duplicates, quality_rules, sharding, similar_documents,
    token_files, toxicity, url_filters,
)
from rigflow.session import join_path, run_dir, table_path

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
WORD_BPE_END_ID = 2
TOXIC_FROM = 0.3
SHARDS = 8
URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Location of the tokenizer file ``name``."""
    return join_path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of a held-out quarter."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(documents, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to token ids and decode them, with digests of both."""
    ranks = tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    encoded = byte_bpe.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near copies among all documents."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules and their verdict for every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return quality_rules.measure(quality_rules.judge(documents)).select(
        "doc_id", *quality_rules.MEASURES, base_failed.alias("base_failed"), "kept")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filters.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES).drop("url", "html")


def token_file_contents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and list what the files hold."""
    path = join_path(run_dir(spark, "token-files"), "ids")
    token_files.write_token_files(
        _table(spark, tables_dir, "documents"), tokenizer_path(WORD_BPE_FILE, tokenizer_dir), WORD_BPE_END_ID, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they come from."""
    found = decontamination.find_benchmark_passages(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that many documents share; count them and digest what stays."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return sharding.shard_by_bytes(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share most of their four-word shingles."""
    return similar_documents.similar_documents(_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best two- and three-word phrases of each language."""
    return collocations.find_collocations(_table(spark, tables_dir, "documents"))
