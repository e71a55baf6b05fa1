"""Groups of documents that share most of their four-word shingles, by a token-group matrix.

Comparing every document with every other is never needed:

1. Documents that agree in the smallest hashes of their sets gather around one
   centre.  Each is compared with the centre and with its neighbours in a block.
   This finds most links among near copies, and the documents that it connects
   become one group.  All others are groups of their own.
2. The matrix tells which shingles each group holds.  Only the rarest shingles
   of a document are entered: two documents that are alike enough share one of
   them, and each entry says how large the other document may be.  Groups that
   meet in an entry whose sizes fit are candidates.
3. A candidate group is opened for a document only if the union of the group's
   shingles covers enough of the document.  Only then is the document compared
   with the group's members, on full sets.

The second and third steps find every link between groups, whatever the first
one missed.  Large groups are dealt to tasks in blocks, so no task ever holds a
whole one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.components import connected_components
from rigflow.llm.storage import join_rows, numbered, saved
from rigflow.llm.words import mix, set_hash, shingle_sets, small_batches

SHINGLE_WORDS = 4
#: Documents are linked if 100 * shared shingles >= PERCENT * shingles of both together.
PERCENT = 85
#: Shingles are counted in so many buckets, in rows of SLICE; only the order of rarity depends on them.
BUCKETS, SLICE = 1 << 20, 1 << 14
#: Pairs of smallest hashes by which documents find a centre.
CENTRE_KEYS = 4
#: Members of a group, and documents compared with them, that one task holds at once.
BLOCK = 256

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 2 * CENTRE_KEYS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sizes, hashes, keys = [], [], []
        for shingles in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            sizes.append(len(shingles))
            hashes.append(set_hash(shingles) if len(shingles) else None)
            least = np.array([(shingles * f).min() for f in _FACTORS]) if len(shingles) else np.zeros(0, np.uint64)
            keys.append(mix(mix(least[::2]) + least[1::2] + np.arange(len(least) // 2, dtype=np.uint64)).astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))], ["row", "doc_id", "n_shingles", "set_hash", "keys"])


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(BUCKETS - 1)).astype(np.int64)


def _shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each bucket occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            found = [_bucket(s) for s in shingle_sets(batch.column("text"), SHINGLE_WORDS)]
            counts += np.bincount(np.concatenate(found), minlength=BUCKETS) if found else 0
        if counts.any():
            slices = [c.tobytes() for c in counts.reshape(-1, SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array(slices)], ["slice", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLICE, np.int64)
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                total += np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["slice", "counts"])

    counts = np.zeros((BUCKETS // SLICE, SLICE), np.int64)
    kind = "slice int, counts binary"
    for row in docs.select("text").mapInArrow(count, kind).groupBy("slice").applyInArrow(add, kind).toLocalIterator():
        counts[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return counts.ravel()


def _alike(group: pa.Table) -> pa.Table:
    """Links that connect the documents that look for a group (``asks``) with the group's members (``held``), all in one block."""
    asks, held = (group[c].to_numpy(zero_copy_only=False) for c in ("asks", "held"))
    nodes = group["set_hash"].to_numpy()
    sets = list(shingle_sets(group["text"].combine_chunks(), SHINGLE_WORDS))
    inside = np.flatnonzero(held)
    _, labels = np.unique(nodes, return_inverse=True)
    links = []
    if len(inside):
        sizes = np.array([len(sets[k]) for k in inside])
        union, place = np.unique(np.concatenate([sets[k] for k in inside]), return_inverse=True)
        first = np.cumsum(sizes) - sizes
        own = np.zeros(len(union), np.int64)
        for k in np.flatnonzero(asks):
            if (labels[inside] == labels[k]).all():
                continue
            at = np.minimum(np.searchsorted(union, sets[k]), len(union) - 1)
            at = at[union[at] == sets[k]]
            if 100 * len(at) < PERCENT * len(sets[k]):
                continue
            own[at] = 1
            shared = np.add.reduceat(own[place], first)
            own[at] = 0
            alike = inside[100 * shared >= PERCENT * (sizes + len(sets[k]) - shared)]
            # one link to each part that is not connected yet
            parts, which = np.unique(labels[alike], return_index=True)
            links += [(nodes[k], nodes[m]) for part, m in zip(parts, alike[which]) if part != labels[k]]
            labels[np.isin(labels, parts)] = labels[k]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _opened(docs: DataFrame, members: DataFrame, asking: DataFrame, among: bool = False) -> DataFrame:
    """Links (a, b) that connect ``asking`` and ``members`` (grp, row, set_hash) of the same group.

    With ``among``, members of a block are compared with each other too.
    """
    counts = members.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).join(
        asking.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rounds")), "grp")

    def dealt(rows: DataFrame, own: str, other: str, asks: bool, held: bool) -> DataFrame:
        """Each row in its own part along one side, and in all parts along the other."""
        return rows.join(counts, "grp").select(
            "row", "set_hash", "grp", F.lit(asks).alias("asks"), F.lit(held).alias("held"),
            F.pmod(F.xxhash64("row"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    parts = saved(dealt(members, "blocks", "rounds", among, True).unionByName(dealt(asking, "rounds", "blocks", True, False)), "blocks")
    return join_rows(docs.select("row", "text"), parts).groupBy("grp", "blocks", "rounds").applyInArrow(
        _alike, "a bigint, b bigint")


def _entries(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The matrix: for each rare shingle and group the smallest document there and the largest partner it allows.

    A document of n shingles, r of them from this one on in order of rarity, shares
    at most r with a partner that has no rarer shingle in common with it.
    """
    counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rare, sizes, most = [], [], []
            for shingles in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                n = len(shingles)
                largest = (100 + PERCENT) * (n - np.arange(n)) // PERCENT - n
                largest = largest[100 * largest >= PERCENT * n]
                # the sets are sorted by hash, so equal counts keep one order everywhere
                rare.append(shingles[np.argsort(counts.value[_bucket(shingles)], kind="stable")[: len(largest)]])
                sizes.append(np.full(len(largest), n))
                most.append(largest)
            owner = np.repeat(np.arange(len(batch)), [len(x) for x in rare])
            if len(owner):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rare).astype(np.int64)), batch.column("grp").take(pa.array(owner)),
                     pa.array(np.concatenate(sizes), pa.int64()), pa.array(np.concatenate(most), pa.int64())],
                    ["token", "grp", "least", "most"])

    first = join_rows(docs, groups, "left").where("coalesce(first, true)")
    return first.selectExpr("text", "coalesce(grp, row) grp").mapInArrow(
        enter, "token bigint, grp bigint, least bigint, most bigint").groupBy("token", "grp").agg(
        F.min("least").alias("least"), F.max("most").alias("most"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group ``documents`` (doc_id, text) that are at least 85 % alike, directly or by way of others.

    Returns one row per document: doc_id, n_shingles and component_id, the
    smallest doc_id of its group.  Texts of fewer than four words are one
    shingle; null and empty texts and texts without words have none and stay
    alone.  Repeated rows are returned as often as they occur.  Documents
    without a doc_id are grouped like all others; a group without any doc_id
    has a null component_id.
    """
    docs = numbered(documents.select("doc_id", "text")).select("row", "document.doc_id", "document.text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = saved(docs.mapInArrow(
        _sketches, f"row bigint, doc_id {id_type}, n_shingles bigint, set_hash bigint, keys array<bigint>"), "sketches")
    classes = saved(sketches.where("set_hash is not null").groupBy("set_hash").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), F.first("keys").alias("keys")), "classes")

    keys = classes.select("set_hash", "row", F.explode("keys").alias("key"))
    centres = keys.groupBy("key").agg(F.min(F.struct("set_hash", "row")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    stars = saved(keys.join(centres, "key").groupBy("set_hash", "row").agg(F.min("centre").alias("centre")).where(
        "centre.set_hash <> set_hash"), "stars")
    near = saved(_opened(
        docs, stars.selectExpr("centre.set_hash grp", "row", "set_hash"),
        stars.selectExpr("centre.set_hash grp", "centre.row row", "centre.set_hash set_hash").distinct(), among=True), "near")

    roots = saved(connected_components(near).withColumnRenamed("node", "set_hash"), "roots")
    grouped = classes.join(roots, "set_hash", "left").withColumn("root", F.coalesce("root", "set_hash"))
    names = grouped.groupBy("root").agg(F.min("row").alias("grp"), F.count("*").alias("size"))
    grouped = saved(grouped.join(names, "root").select("set_hash", "row", "grp", "size", "copies"), "grouped")
    # rows that stand alone are not listed; of equal sets only the first enters the matrix
    copies = sketches.join(grouped.where("size > 1 or copies > 1").select("set_hash", "grp", F.col("row").alias("own")), "set_hash")
    known = copies.select("row", "grp", F.expr("row = own").alias("first")).union(
        sketches.where("set_hash is null").selectExpr("row", "row", "false"))
    matrix = _entries(docs.select("row", "text"), saved(known, "known"))
    other = matrix.selectExpr("token", "grp other", "least other_least", "most other_most")
    pairs = saved(
        matrix.join(other, "token").where("grp < other and least <= other_most and other_least <= most")
        .select("grp", "other").distinct(), "pairs")

    # the smaller group of each pair is compared with the larger one
    sizes = grouped.select("grp", "size").distinct()
    pairs = pairs.join(sizes, "grp").join(sizes.selectExpr("grp other", "size other_size"), "other").selectExpr(
        "if(size >= other_size, grp, other) grp", "if(size >= other_size, other, grp) smaller")
    members = grouped.select("grp", "row", "set_hash")
    asking = pairs.join(members.withColumnRenamed("grp", "smaller"), "smaller").select("grp", "row", "set_hash")
    far = _opened(docs, members.join(pairs.select("grp").distinct(), "grp"), asking)

    roots = connected_components(near.union(far)).withColumnRenamed("node", "set_hash")
    rooted = saved(sketches.drop("keys").join(roots, "set_hash", "left").withColumn("root", F.coalesce("root", "set_hash")), "rooted")
    first = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


__all__ = ["similar_documents"]
