"""Near-duplicate documents: MinHash signatures joined by Hamming distance.

A document is the set of its five-word shingles.  Its signature holds, for 64
hash functions, 16 bits of the smallest shingle hash; two documents differ in a
position about as often as their sets differ.  The join finds all pairs of
signatures that differ in at most 31 of 64 positions:

* The 64 positions are cut into 16 chunks of 4.  If two signatures differ in at
  most 31 positions, some chunk differs in at most one (16 chunks with two
  differences each would make 32).  So each chunk is looked up four times, each
  time with another position left out.
* Documents whose sets are 75 % alike differ in 16 positions on average with a
  standard deviation of 3.5, so the distance of 31 loses about one such pair in
  100,000.

Neither the join nor the confirmation ever writes down all pairs of a group.
Each task compares the members of a group block by block and passes on only
enough links to keep the connected ones connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.components import connected_components
from rigflow.llm.storage import saved
from rigflow.llm.words import NON_SPACE, mix, small_batches, split_words, text_chunks, window_hashes

SHINGLE_WORDS = 5
#: Documents are linked if 100 * shared shingles >= PERCENT * shingles of both together.
PERCENT = 75
CHUNKS, CHUNK_POSITIONS = 16, 4
POSITIONS = CHUNKS * CHUNK_POSITIONS
#: Most differing positions for which a common chunk key is certain.
MAX_DISTANCE = 2 * CHUNKS - 1
#: Members of a group that one task compares with each other, per side.
BLOCK = 256

_FACTORS = np.random.default_rng(64).integers(1, 1 << 63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, without any for texts without words."""
    for _, data, offsets in text_chunks(texts):
        hashes, first = window_hashes(split_words(data, offsets, NON_SPACE), SHINGLE_WORDS)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(hashes[a:b])


def _set_hash(shingles: np.ndarray) -> int:
    return int(mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sizes, hashes, signatures = [], [], []
        for shingles in _shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            hashes.append(_set_hash(shingles) if len(shingles) else None)
            if len(shingles):
                least = [(shingles * f).min() for f in _FACTORS]
                signatures.append((mix(np.array(least)) >> np.uint64(48)).astype(np.uint16).tobytes())
            else:
                signatures.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()),
             pa.array(signatures, pa.binary())],
            ["row", "doc_id", "n_shingles", "set_hash", "signature"],
        )


def _chunk_keys(signature: str) -> F.Column:
    """The signature's chunks, each with every position left out once, as 64-bit keys."""
    width = 2 * CHUNK_POSITIONS
    return F.array(*[
        F.expr(f"xxhash64({c * CHUNK_POSITIONS + k}, substring({signature}, {c * width + 1}, {2 * k}), "
               f"substring({signature}, {c * width + 2 * k + 3}, {width - 2 * k - 2}))")
        for c in range(CHUNKS) for k in range(CHUNK_POSITIONS)
    ])


def _in_blocks(members: DataFrame, group: str, node: str, size: str) -> DataFrame:
    """Deal each group into pairs of blocks (i, j) such that any two members meet in one of them."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(node, F.lit(1)), blocks).cast("int")
    return (
        members.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
        .drop("own", "other", size)
    )


def _merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give rows that the links a[k]-b[k] connect the same, smallest label."""
    while True:
        parent = np.arange(len(labels))
        x, y = labels[a], labels[b]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        labels = parent[labels]
        if (labels[a] == labels[b]).all():
            return labels


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join sorted batches so that no group is cut; yield each table with the group number of its rows."""
    held: list[pa.RecordBatch] = []

    def numbered(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), np.int64)
        for k in keys:
            column = table[k].to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.cumsum(new)

    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        if len(table) == 0:
            continue
        groups = numbered(table)
        cut = int(np.searchsorted(groups, groups[-1]))
        if cut:
            yield table.slice(0, cut), groups[:cut]
        held = table.slice(cut).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, numbered(table)


def _near_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all members of a group whose signatures are within the distance."""
    for table, groups in _whole_groups(batches, ["key", "i", "j"]):
        nodes = table["set_hash"].to_numpy()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, POSITIONS)
        labels = np.arange(len(nodes))
        lag, rows = 1, np.arange(len(nodes))
        while len(rows := rows[rows + lag < len(nodes)]) and len(rows := rows[groups[rows] == groups[rows + lag]]):
            apart = rows[labels[rows] != labels[rows + lag]]
            for part in np.array_split(apart, len(apart) // 50_000 + 1):
                near = part[(signatures[part] != signatures[part + lag]).sum(1) <= MAX_DISTANCE]
                if len(near):
                    labels = _merge_labels(labels, near, near + lag)
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[near]), pa.array(nodes[near + lag])], ["a", "b"])
            lag += 1


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = [s.tobytes() for s in _shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("family", "size", "set_hash")), pa.array(sets, pa.large_binary())],
            ["family", "size", "set_hash", "shingles"])


def _confirmed_links(group: pa.Table) -> pa.Table:
    """Links that connect all members of the group whose full sets are alike enough."""
    nodes = group["set_hash"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, members = np.unique(np.concatenate(sets), return_inverse=True)
    labels, own = np.arange(len(nodes)), np.zeros(len(values), np.int32)
    links = []
    for a in range(len(nodes) - 1):
        if (labels[a + 1:] == labels[a]).all():
            continue
        mine = members[begins[a] : begins[a] + sizes[a]]
        own[mine] = 1
        shared = np.add.reduceat(own[members[begins[a + 1]:]], begins[a + 1:] - begins[a + 1])
        own[mine] = 0
        alike = a + 1 + np.flatnonzero(
            (100 * shared >= PERCENT * (sizes[a] + sizes[a + 1:] - shared)) & (labels[a + 1:] != labels[a]))
        if len(alike):
            labels = _merge_labels(labels, np.full(len(alike), a), alike)
            links += [(nodes[a], nodes[b]) for b in alike]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _keyed(documents: DataFrame) -> DataFrame:
    """Each document beside a number of its own (row, document), written so that the number stays."""
    return saved(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "keyed")


def _judged(keyed: DataFrame) -> DataFrame:
    """The columns of ``near_duplicates`` and ``row`` for every row of ``keyed``."""
    docs = keyed.select("row", "document.doc_id", "document.text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = saved(docs.mapInArrow(
        _sketches, f"row bigint, doc_id {id_type}, n_shingles bigint, set_hash bigint, signature binary"), "sketches")
    classes = saved(sketches.where("set_hash is not null").groupBy("set_hash").agg(
        F.min("row").alias("row"), F.first("signature").alias("signature")), "classes")

    keys = classes.select("set_hash", F.explode(_chunk_keys("signature")).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = _in_blocks(keys.join(shared, "key"), "key", "set_hash", "size")
    near = (
        members.join(classes.select("set_hash", "signature"), "set_hash")
        .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
        .mapInArrow(_near_signatures, "a bigint, b bigint")
    )
    families = saved(connected_components(near), "families")
    sizes = families.groupBy("root").agg(F.count("*").alias("size"))
    wanted = families.join(sizes, "root").join(
        classes.select(F.col("set_hash").alias("node"), "row"), "node"
    ).selectExpr("row", "root family", "size", "node set_hash")
    sets = docs.join(wanted, "row").select("family", "size", "set_hash", "text").mapInArrow(
        _full_sets, "family bigint, size bigint, set_hash bigint, shingles binary")
    links = _in_blocks(sets, "family", "set_hash", "size").groupBy("family", "i", "j").applyInArrow(
        _confirmed_links, "a bigint, b bigint")
    components = connected_components(links)

    rooted = saved(
        sketches.drop("signature").join(components.withColumnRenamed("node", "set_hash"), "set_hash", "left")
        .withColumn("root", F.coalesce("root", "set_hash")), "rooted")
    # documents with an id come first, the smallest id before all others
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = rooted.where("root is not null").groupBy("root").agg(first.alias("first")).select(
        "root", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("kept_row"))
    return rooted.join(kept, "root", "left").select(
        "row", "doc_id", "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("root").isNull() | (F.col("row") == F.col("kept_row"))).alias("kept"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) that are near copies of each other, directly or by way of others.

    Returns one row per document: doc_id, n_shingles, component_id (the
    smallest doc_id of its group) and kept (true for one document of each
    group, which has that doc_id).  Null and empty texts and texts without
    words form no group and are kept.  Equal sets are one node of the graph, so
    thousands of copies cost one comparison.  Rows that repeat a doc_id are
    returned as often as they occur, each with its own verdict.  Documents
    without a doc_id are grouped like all others; a group without any doc_id
    has a null component_id.
    """
    return _judged(_keyed(documents.select("doc_id", "text"))).drop("row")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns.

    Verdicts belong to rows, so doc_ids may be null or repeated.
    """
    keyed = _keyed(documents)
    return keyed.join(_judged(keyed).where("kept").select("row"), "row").select("document.*")


__all__ = ["drop_near_duplicates", "near_duplicates"]
