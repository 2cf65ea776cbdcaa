"""Near-duplicate documents by weighted MinHash over bags of word shingles.

A shingle that occurs w times has weight w. Each unit of weight is a Poisson
process in time, the same for every document that reaches it; larger weights
take their units from intervals that double in length, so a heavy shingle costs
few steps. The earliest events make the signature: two documents agree in a
component with the probability of their weighted Jaccard similarity. Documents
that agree in a whole band are candidates, and their bags are then compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.numeric import BASE, mix, rolling, slices, utf8, words
from cohortlens.llm.tables import corpus, keyed_texts, original_id, written
from cohortlens.operators.clean import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 5
#: Bytes of text whose signatures are made in one step.
SIGNED_TOGETHER = 1 << 21
#: Documents compared with one block of leaders in one group of rows.
COMPARED_TOGETHER = 500
#: Most rows of ids (of some 40 bytes) that are sent to every executor, to spare a shuffle of all texts.
BROADCAST_ROWS = 500_000
#: Shingles of a block's leaders, on average; a text is sent once for all of them.
BLOCK_SHINGLES = 1 << 17
#: Shingles of texts times leaders that are looked up in one step.
FOUND_TOGETHER = 1 << 21


def bags(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each distinct shingle; a shorter text is one shingle."""
    hashes, _, _, ends = words(data, offsets)
    counts = np.diff(ends)
    row = np.repeat(np.arange(len(counts)), counts)
    grams = rolling(hashes, size)
    whole = np.flatnonzero(row[: len(grams)] == row[size - 1 :]) if len(grams) else np.empty(0, int)
    short = np.flatnonzero((counts > 0) & (counts < size))
    single = [rolling(hashes[ends[r] : ends[r + 1]], int(counts[r]))[0] for r in short]
    rows = np.concatenate([row[whole], short])
    grams = np.concatenate([grams[whole], np.array(single, np.uint64)])
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])])[: len(rows)])
    return rows[first], grams[first], np.diff(np.append(first, len(rows)))


def signatures(row: np.ndarray, gram: np.ndarray, weight: np.ndarray, rows: int, size: int) -> np.ndarray:
    """The earliest event in each of ``size`` components of each row; infinite for rows without shingles."""
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    part = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(part)) - np.repeat(np.cumsum(levels) - levels, levels)
    row, weight = row[part], weight[part]
    low = np.where(level > 0, 2.0 ** (level - 1), 0)
    span = np.where(level > 0, low, 1)
    seed = mix(gram[part] + level.astype(np.uint64) * np.uint64(BASE))
    total = np.bincount(row[level == 0], weight[level == 0], rows)
    bound = (np.log(size) + 3) / np.maximum(total, 1)
    earliest = np.full(rows * size, np.inf)
    while len(row):
        live, state, time = np.arange(len(row)), seed, np.zeros(len(row))
        while len(live):
            state = mix(state + np.uint64(BASE))
            time = time - np.log1p(-(state >> np.uint64(11)).astype(np.float64) * 2.0**-53) / (size * span[live])
            on = time < bound[row[live]]
            live, state, time = live[on], state[on], time[on]
            choice = mix(state ^ np.uint64(0xA5A5A5A5))
            reached = low[live] + span[live] * (choice >> np.uint64(32)).astype(np.float64) * 2.0**-32 < weight[live]
            place = row[live] * size + ((choice & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, place[reached], time[reached])
        open_rows = np.isinf(earliest.reshape(rows, size)).any(axis=1)
        bound = bound * 2
        again = open_rows[row]
        row, weight, low, span, seed = row[again], weight[again], low[again], span[again], seed[again]
    return earliest.reshape(rows, size)


def banded(shingle: int, bands: int, band_rows: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            out, totals = [], []
            for lo, hi in slices(offsets, SIGNED_TOGETHER):
                row, gram, count = bags(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], shingle)
                totals += np.bincount(row, count, hi - lo).astype(int).tolist()
                found = signatures(row, gram, count, hi - lo, bands * band_rows)
                values = found.view(np.uint64).reshape(hi - lo, bands, band_rows)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (hi - lo, bands))
                for i in range(band_rows):
                    key = mix(key * np.uint64(BASE) + values[:, :, i])
                out += [None if empty else k for k, empty in zip(key.view(np.int64), np.isinf(found[:, 0]), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key"), batch.column("digest"), pa.array(totals, pa.int64()), pa.array(out, pa.list_(pa.int64()))],
                ["doc_key", "digest", "shingles", "buckets"],
            )

    return sign


class Leaders:
    """The bags of a block's leaders, and which leaders are linked so far."""

    def __init__(self) -> None:
        self.keys, self.row, self.gram, self.count = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)

    def add(self, keys: np.ndarray, row: np.ndarray, gram: np.ndarray, count: np.ndarray) -> None:
        row, gram, count = np.append(self.row, row + len(self.keys)), np.append(self.gram, gram), np.append(self.count, count)
        order = np.argsort(gram, kind="stable")
        self.row, self.gram, self.count = row[order], gram[order], count[order]
        self.keys = np.append(self.keys, keys)
        self.totals = np.bincount(self.row, self.count, len(self.keys))
        self.group = np.arange(len(self.keys))

    def links(self, keys: np.ndarray, row: np.ndarray, gram: np.ndarray, count: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
        """Links that join each text with all leaders like it; at most one for each text and each leader."""
        size = len(self.keys)
        common = np.zeros(len(keys) * size)
        step = max(1, FOUND_TOGETHER // size)
        for at in range(0, len(gram), step):
            part = slice(at, at + step)
            low, high = np.searchsorted(self.gram, gram[part]), np.searchsorted(self.gram, gram[part], "right")
            own = np.repeat(np.arange(len(low)), high - low)
            place = np.arange(len(own)) + np.repeat(high - np.cumsum(high - low), high - low)
            common += np.bincount(row[part][own] * size + self.row[place], np.minimum(count[part][own], self.count[place]), len(common))
        common = common.reshape(-1, size)
        alike = common >= similarity * (np.bincount(row, count, len(keys))[:, None] + self.totals - common)
        for text in np.flatnonzero(alike.any(axis=1)):
            groups = np.unique(self.group[alike[text]])
            yield int(keys[text]), int(self.keys[groups[0]])
            for other in groups[1:]:
                yield int(self.keys[other]), int(self.keys[groups[0]])
                self.group[self.group == other] = groups[0]


def comparer(shingle: int, similarity: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by block and part, the texts of the block's leaders first."""
        leaders, previous = Leaders(), None
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            keys, block, part, member = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_key", "block", "part", "member"))
            turns = np.flatnonzero((block[1:] != block[:-1]) | (part[1:] != part[:-1]) | (member[1:] != member[:-1])) + 1
            linked: list[tuple[int, int]] = []
            for lo, hi in slices(offsets):
                row, gram, count = bags(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], shingle)
                cuts = np.concatenate([[lo], turns[(turns > lo) & (turns < hi)], [hi]])
                ends = np.searchsorted(row, cuts - lo)
                for i, (first, last) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    own = slice(ends[i], ends[i + 1])
                    run = keys[first:last], row[own] - (first - lo), gram[own], count[own]
                    if (block[first], part[first]) != previous:
                        leaders, previous = Leaders(), (block[first], part[first])
                    if member[first]:
                        linked += leaders.links(*run, similarity)
                    else:
                        leaders.add(*run)
            a, b = zip(*linked, strict=True) if linked else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def compared(leaders: DataFrame, members: DataFrame, texts: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """Links (a, b) between the texts of ``members`` and those of ``leaders`` in the same block (both doc_key, block)."""
    parts = members.groupBy("block").agg(F.floor(F.count("*") / COMPARED_TOGETHER).cast("int").alias("parts"))
    dealt = members.join(parts, "block").select("doc_key", "block", F.pmod(F.xxhash64("doc_key"), F.col("parts") + 1).cast("int").alias("part"), F.lit(True).alias("member"))
    heads = leaders.join(parts, "block").select("doc_key", "block", F.explode(F.sequence(F.lit(0), F.col("parts"))).alias("part"), F.lit(False).alias("member"))
    return (
        texts.join(broadcast_if_small(dealt.union(heads), BROADCAST_ROWS), "doc_key")
        .select("doc_key", "block", "part", "member", "text")
        .repartition("block", "part")
        .sortWithinPartitions("block", "part", "member")
        .mapInArrow(comparer(shingle, similarity), "a long, b long")
    )


def central_leaders(shared: DataFrame) -> DataFrame:
    """Each document with the leaders of its buckets (doc_key, block: the leader's doc_key).

    A bucket's leader is the member that shares buckets with the most
    documents: among edited copies, the text that the others were made from.
    """
    central = shared.groupBy("doc_key").agg(F.sum("n").alias("reach"))
    leaders = shared.join(central, "doc_key").groupBy("bucket").agg(F.min_by("doc_key", F.struct(-F.col("reach"), "doc_key")).alias("block"))
    return shared.join(leaders, "bucket").where("doc_key <> block").select("doc_key", "block").distinct()


def open_blocks(shared: DataFrame, labels: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Leaders and members (both doc_key, block) that compare what is still in different classes of a bucket.

    Every member outside its bucket's largest class is a leader. Leaders of
    about one length whose largest buckets have the same largest class form
    blocks, and each block meets the members of all buckets that its leaders
    lead, if their lengths allow the similarity. So every two members of a
    bucket are in one class or compared, and a text is sent once a block, not
    once a pair.
    """
    length = F.floor(F.log("shingles") / -math.log(similarity - 0.01)).alias("length")
    classed = shared.join(labels, shared["doc_key"] == labels["node"], "left").select("bucket", "n", "doc_key", "shingles", length, F.coalesce("label", "doc_key").alias("class"))
    classes = classed.groupBy("bucket", "class").agg(F.count("*").alias("members")).groupBy("bucket")
    mixed = classes.agg(F.count("*").alias("classes"), F.max_by("class", F.struct("members", -F.col("class"))).alias("largest")).where("classes > 1")
    rest = written(classed.join(mixed, "bucket"), "open-buckets")
    leading = rest.where("class <> largest")
    homes = leading.groupBy("doc_key", "shingles", "length").agg(F.max_by("largest", F.struct("n", "bucket")).alias("home"))
    blocks = homes.groupBy("home", "length").agg(F.ceil(F.sum("shingles") / BLOCK_SHINGLES).alias("blocks"))
    block = F.xxhash64("home", "length", F.pmod(F.xxhash64("doc_key"), F.col("blocks")))
    leaders = written(homes.join(blocks, ["home", "length"]).select("doc_key", "length", block.alias("block")), "leaders")
    met = leading.select("bucket", "doc_key").join(leaders, "doc_key").select("bucket", "block", F.col("length").alias("leader_length")).distinct()
    members = rest.join(met, "bucket").where(F.abs(F.col("length") - F.col("leader_length")) <= 1).select("doc_key", "block").distinct()
    return leaders.select("doc_key", "block"), written(members, "members")


def linked_classes(signed: DataFrame, texts: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """node and label of every document that is like another one of its buckets.

    Comparing each bucket with one leader settles most of them; blocks of
    further leaders then settle the rest.
    """
    rows = signed.select("doc_key", "shingles", F.explode("buckets").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(rows.join(sizes, "bucket"), "shared-buckets")
    pairs = written(central_leaders(shared), "candidates")
    leaders = pairs.select(F.col("block").alias("doc_key"), "block").distinct()
    labels = components(compared(leaders, pairs, texts, similarity, shingle))
    further = compared(*open_blocks(shared, labels, similarity), texts, similarity, shingle)
    return components(further.union(labels))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and class_id, the least doc_id of the near-duplicates it belongs to.

    docs has doc_id and text; other columns are ignored. Two texts are linked
    if the bags of their ``shingle``-word runs have a Jaccard similarity of
    ``similarity`` or more, and classes join all that is linked. By the default
    settings, about one pair in 14,000 of exactly that similarity shares no
    bucket and stays unlinked; more similar pairs do so less often. Equal texts
    are one class. A text that is null or has no words is a class of its own.
    Rows repeated with one doc_id give one row; a null doc_id counts as the
    last document. An empty table gives an empty result.
    """
    texts = keyed_texts(docs)
    signed = texts.withColumn("digest", F.md5("text")).mapInArrow(banded(shingle, BANDS, BAND_ROWS), "doc_key long, digest string, shingles long, buckets array<long>")
    signed = written(signed, "signatures")
    firsts = written(signed.where("buckets is not null").groupBy("digest").agg(F.min("doc_key").alias("first")), "first-copies")
    distinct = signed.join(firsts, (signed["digest"] == firsts["digest"]) & (signed["doc_key"] == firsts["first"]), "left_semi").dropDuplicates(["doc_key"])
    labels = linked_classes(distinct, texts, similarity, shingle)
    classes = firsts.join(labels, firsts["first"] == labels["node"], "left").select("digest", F.coalesce("label", "first").alias("class"))
    worded = F.when(F.col("buckets").isNotNull(), F.col("digest"))
    return (
        signed.select("doc_key", worded.alias("digest"))
        .join(classes, "digest", "left")
        .groupBy("doc_key")
        .agg(F.coalesce(F.min("class"), F.col("doc_key")).alias("class"))
        .select(original_id(F.col("doc_key")).alias("doc_id"), original_id(F.col("class")).alias("class_id"))
    )


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(corpus(spark, root, "documents"))
