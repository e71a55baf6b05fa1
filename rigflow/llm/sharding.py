"""Shards of nearly equal bytes, cut by a histogram sort.

Documents are ordered by a hash of their text, then of their id, then of a
number that each row gets, so that equal rows can be cut apart too.  To cut the
order into shards, the bytes below candidate boundaries are counted exactly;
around each wanted cut the candidates are then refined until one of them lies
close enough.  Only the histograms reach the driver.  The documents are written
once with their keys, and exchanged once, when all cuts are known.  Copies of a text are neighbours in
this order, so they share a shard unless their group has to be cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.llm.storage import held, released, saved

#: Largest distance of a cut from its ideal place, as a share of a shard's bytes.
TOLERANCE = 0.005
#: Hexadecimal digits that each refinement adds: 4,096 candidates per interval.
DIGITS = 3
#: Bytes of text that one task of the final exchange numbers, about.
TASK_BYTES = 16_000_000

_KEY_DIGITS = 48


def _sort_key(text: str, doc_id: str) -> F.Column:
    return F.concat(*(F.lpad(F.hex(F.xxhash64(c)), 16, "0") for c in (text, doc_id, F.monotonically_increasing_id())))


def find_cuts(keys: DataFrame, shards: int) -> list[str]:
    """Boundaries that cut ``keys`` (key, size) into ``shards`` ranges of nearly equal total size.

    A key belongs behind a boundary if it is not smaller.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    # for each cut: its ideal place, the interval of keys around it, the bytes before that interval
    open_cuts = {k: (total * k / shards, "", 0) for k in range(1, shards)}
    cuts = {}
    digits = 0
    while open_cuts and total:
        around = sorted({prefix for _, prefix, _ in open_cuts.values()})
        interval = F.substring("key", 1, digits)
        rows = keys.where(interval.isin(around)) if digits else keys
        digits += DIGITS
        counted = rows.groupBy(F.substring("key", 1, digits).alias("part")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("part").collect()
        for k, (ideal, prefix, below) in list(open_cuts.items()):
            for part, size, n in counted:
                if not part.startswith(prefix):
                    continue
                if below + size < ideal:
                    below += size
                    continue
                after = below + size - ideal < ideal - below
                miss = min(below + size - ideal, ideal - below)
                if miss <= TOLERANCE * total / shards or n == 1 or digits >= _KEY_DIGITS:
                    cuts[k] = part + "g" * after  # behind every key that starts with part
                    del open_cuts[k]
                else:
                    open_cuts[k] = (ideal, part, below)
                break
    return [cuts[k] for k in sorted(cuts)]


def shard_by_bytes(documents: DataFrame, shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    A document's size is the UTF-8 length of its ``text`` plus 1; a null text
    has none.  Shards differ in bytes by about 1 % at most, or by one document
    where that is larger.  All other columns stay; input columns with these
    names are replaced.  Repeated rows stay, each with its own slot.
    """
    used = ["doc_id", "text"]
    columns = [c for c in documents.columns if c not in ("size", "shard", "slot")]
    sized = saved(held(documents.select(*columns), used).withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1,
        "sort_key": _sort_key("text", "doc_id")}), "sized")
    keys = sized.selectExpr("sort_key key", "size")
    cuts = find_cuts(keys, shards)
    parts = 4 + int((keys.agg(F.sum("size")).first()[0] or 0) / shards / TASK_BYTES)

    def placed(df: DataFrame, key: str) -> DataFrame:
        shard = F.lit(0)
        for cut in cuts:
            shard = shard + (F.col(key) >= cut).cast("int")
        # the last digits of the key deal each shard's documents evenly, whatever their texts
        return df.withColumns({"shard": shard, "part": F.pmod(F.crc32(F.col(key).cast("binary")), F.lit(parts))})

    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed(keys, "key").groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("sort_key")
    return placed(sized, "sort_key").join(offsets, ["shard", "part"]).withColumn(
        "slot", F.col("offset") + F.row_number().over(within) - 1
    ).select(*released(columns, used), "size", "shard", "slot")


__all__ = ["find_cuts", "shard_by_bytes"]
