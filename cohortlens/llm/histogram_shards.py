"""Cutting a corpus into shards of equal bytes by histogram sort.

Rows are ordered by a hash of their text, then by a hash of their id. The
boundaries between shards are found by counting the exact bytes below candidate
keys, again and again over ever narrower key ranges. Only then do rows move,
once, to the places that the boundaries give them.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import corpus, written

SHARDS = 8
#: How far a boundary may lie from its place, as a share of one shard's bytes.
TOLERANCE = 0.001
#: Hexadecimal digits by which a round narrows a key range: 4,096 candidates each.
DIGITS = 3
KEY_DIGITS = 32


def hex_hash(*columns: str) -> F.Column:
    return F.lpad(F.hex(F.xxhash64(*columns)), 16, "0")


def splitters(rows: DataFrame, shards: int, tolerance: float) -> list[str]:
    """Keys at which the shards after the first begin.

    rows has key and size. Each round counts the bytes of every candidate range
    that may hold a boundary; a boundary within tolerance is kept, the others
    are sought inside their range. The driver gets at most 4,096 sums for each
    boundary and round.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    found: dict[int, str] = {}
    ranges = {"": 0}
    within = {j: "" for j in range(1, shards)}
    digits = 0
    while within and total:
        parent, digits = F.substring("key", 1, digits), digits + DIGITS
        sums = rows.where(parent.isin(list(ranges))).groupBy(F.substring("key", 1, digits).alias("prefix")).agg(F.sum("size").alias("size"))
        children: dict[str, list] = {p: [] for p in ranges}
        for r in sorted(sums.collect()):
            children[r.prefix[: digits - DIGITS]].append(r)
        narrower, left = {}, {}
        for j, prefix in within.items():
            ends = [ranges[prefix], *(ranges[prefix] + s for s in accumulate(r.size for r in children[prefix]))]
            place = total * j / shards
            at = min(bisect_right(ends, place), len(ends) - 1) - 1
            name = children[prefix][at].prefix
            below, above = place - ends[at], ends[at + 1] - place
            if min(below, above) <= tolerance * total / shards or digits >= KEY_DIGITS:
                found[j] = name if below <= above else name + "~"
            else:
                narrower[name], left[j] = ends[at], name
        ranges, within = narrower, left
    return [found[j] for j in sorted(found)]


def balanced_shards(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Put every document into one of ``shards`` shards whose sizes are near equal.

    docs has doc_id and text; other columns are ignored. A document's size is
    its UTF-8 bytes plus one; a null text has no bytes. Equal texts stay in one
    shard unless their group is too large for a boundary beside it to lie within
    ``tolerance``. Returns doc_id, size, text_crc32, law (always ``bytes``),
    shard, slot (0, 1, 2, ... in each shard) and grown_shard (always null: a
    further shard moves all boundaries). Repeated rows and null ids each take a
    place of their own; an empty table gives an empty result.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"], text.alias("text")).select(
        "doc_id",
        (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        F.concat(hex_hash("text"), hex_hash("doc_id")).alias("key"),
    )
    rows = written(rows, "shard-keys")
    shard = F.lit(0)
    for splitter in splitters(rows, shards, tolerance):
        shard = shard + (F.col("key") >= splitter).cast("int")
    # At most 65,536 cells and one more for each boundary; a group of equal texts spreads over 256.
    placed = rows.withColumn("shard", shard).withColumn("cell", F.concat(F.substring("key", 1, 2), F.substring("key", 17, 2)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    cells = cells.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "doc_id")) - 1
    return (
        placed.withColumn("place", place)
        .join(F.broadcast(cells), ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("earlier") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
    )


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and the place in it of every document, eight shards of near equal bytes."""
    return balanced_shards(corpus(spark, root, "documents"))
