"""Which tokens of two tokenizers stand for the same text, and how often.

Both token sequences cover the same bytes. A matrix with a row per token and a
column per byte says where each lies; the product of one with the other's
transpose links the tokens that overlap, and where both end at once a group of
linked tokens is complete. A matrix of tokens by groups, times one of groups by
tokens, then links all tokens that share a group. The matrices are kept by
compressed sparse rows and multiplied row by row.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import corpus, written

BYTE_RANKS, BYTE_VOCABULARY, PIECES = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level tokenizer splits a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair of ids is one number: the first id times this, plus the second.
SIDE = 1 << 20
#: Bytes of text aligned together; bounds a task's memory.
SLICE = 1 << 19
#: The most frequent pairs, whose counts every task gets; the others are joined.
COMMON_PAIRS = 100_000
LINKED = "row long, doc_id {id}, n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups_sha256 string, pairs array<long>, links array<long>"
SCORED = "row long, n_best long, count_sum long, pairs array<long>, links array<long>"


class Sparse(NamedTuple):
    """A matrix by compressed sparse rows: row r has the entries starts[r] to starts[r + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def sparse(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> Sparse:
    """The matrix with these entries; those of one cell add up."""
    cells = rows.astype(np.int64) << 32 | columns
    if len(cells) and (cells[1:] < cells[:-1]).any():
        order = np.argsort(cells, kind="stable")
        cells, values = cells[order], values[order]
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else np.empty(0, np.int64)
    cells, values = cells[first], np.add.reduceat(values, first) if len(first) else values
    return Sparse(np.searchsorted(cells, np.arange(height + 1) << 32), cells & 0xFFFFFFFF, values)


def product(left: Sparse, right: Sparse) -> Sparse:
    """Row by row: each entry of a left row brings in the right row of its column."""
    lengths = np.diff(right.starts)[left.columns]
    entries = ranges(right.starts[left.columns], lengths)
    return sparse(np.repeat(left.rows(), lengths), right.columns[entries], np.repeat(left.values, lengths) * right.values[entries], len(left.starts) - 1)


class Lexicon:
    """The bytes of every token of a vocabulary, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> bytes:
        return self.data[ranges(self.starts[ids], self.lengths[ids])].tobytes()


@lru_cache(maxsize=1)
def byte_level(folder: str) -> tuple[Callable, Lexicon]:
    import tiktoken

    with open(os.path.join(folder, BYTE_RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokenizer = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return tokenizer.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:
            # White space of over a million characters exhausts the splitter's stack.
            from tokenizers import Tokenizer

            slow = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
            slow.encode_special_tokens = True
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.int64)

    return encode, Lexicon(sorted(ranks, key=ranks.get))


@lru_cache(maxsize=1)
def pieces(folder: str) -> tuple[Callable, Lexicon]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    spelt = lambda i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return lambda text: np.array(model.encode(text), np.int64), Lexicon([spelt(i) for i in range(model.get_piece_size())])


@lru_cache(maxsize=1)
def decimals() -> np.ndarray:
    """Each id as text, followed by a comma, a bar or a semicolon."""
    return np.array([[f"{i}{mark}".encode() for i in range(1 << 16)] for mark in ",|;"], object)


class Alignment(NamedTuple):
    """The groups and links of some texts' tokens; a and b are the ids, texts follow each other."""

    groups: np.ndarray
    overlaps: np.ndarray
    links: Sparse
    owners: np.ndarray
    digests: list[str]


def places(ends: np.ndarray) -> Sparse:
    """Tokens by bytes, for tokens that cover all bytes in order."""
    return Sparse(np.r_[0, ends], np.arange(ends[-1]), np.ones(ends[-1], np.int64))


def transposed_places(ends: np.ndarray) -> Sparse:
    """Bytes by tokens: each byte lies in one token."""
    return Sparse(np.arange(ends[-1] + 1), np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends])), np.ones(ends[-1], np.int64))


def aligned(a: list[np.ndarray], b: list[np.ndarray], first: Lexicon, second: Lexicon) -> Alignment:
    """Align the tokens of texts, given by text; both sides of a text spell the same bytes.

    links has a row for every text and different id of a, named by owners (the
    text times SIDE, plus the id), and a column for every id of b.
    """
    text_a, text_b = (np.repeat(np.arange(len(side)), [len(t) for t in side]) for side in (a, b))
    ids_a, ids_b = np.concatenate(a), np.concatenate(b)
    ends_a, ends_b = np.cumsum(first.lengths[ids_a]), np.cumsum(second.lengths[ids_b])
    overlap = product(places(ends_a), transposed_places(ends_b))
    from_a, from_b = overlap.rows(), overlap.columns
    closes = ends_a[from_a] == ends_b[from_b]
    group = np.cumsum(closes) - closes
    group_a, group_b = np.empty(len(ids_a), np.int64), np.empty(len(ids_b), np.int64)
    group_a[from_a], group_b[from_b] = group, group
    owners, row = np.unique(text_a * SIDE + ids_a, return_inverse=True)
    by_group = sparse(group_b, ids_b, np.ones(len(ids_b), np.int64), int(closes.sum()))
    links = product(sparse(row, group_a, np.ones(len(ids_a), np.int64), len(owners)), by_group)
    count = lambda texts: np.bincount(texts, minlength=len(a))
    return Alignment(count(text_a[from_a[closes]]), count(text_a[from_a]), links, owners, digests(a, b, group_a, group_b))


def digests(a: list[np.ndarray], b: list[np.ndarray], group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
    """By text, the SHA-256 of its groups written as ``a1,a2|b1;a3|b2,b3``."""
    last = lambda group: np.r_[group[1:] != group[:-1], True].astype(np.int64)
    written_a = decimals()[last(group_a), np.concatenate(a)]
    written_b = decimals()[last(group_b) * 2, np.concatenate(b)]
    order = np.argsort(np.r_[group_a * 2, group_b * 2 + 1], kind="stable")
    tokens, at, result = np.concatenate([written_a, written_b])[order].tolist(), 0, []
    for x, y in zip(a, b, strict=True):
        end = at + len(x) + len(y)
        result.append(hashlib.sha256(b"".join(tokens[at:end])[:-1]).hexdigest())
        at = end
    return result


def linker(folder: str) -> Callable:
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("size").to_numpy())
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE, "right")))
                yield batch.slice(at, end - at)
                at = end

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_a, first), (encode_b, second) = byte_level(folder), pieces(folder)
        for batch in slices(batches):
            a, b, kept = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                if text:
                    x, y, whole = encode_a(" " + text), encode_b(text), b" " + text.encode()
                    if first.spell(x) == whole == second.spell(y):
                        a.append(x), b.append(y), kept.append(i)
            numbers, hashes = np.zeros((5, batch.num_rows), np.int64), np.full(batch.num_rows, "", object)
            found, pairs, links = np.zeros(batch.num_rows, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
            if kept:
                got = aligned(a, b, first, second)
                owner = got.owners[got.links.rows()]
                text, pairs, links = owner // SIDE, owner % SIDE * SIDE + got.links.columns, got.links.values
                found[kept] = np.bincount(text, minlength=len(kept))
                total = np.add.reduceat(links, np.searchsorted(text, np.arange(len(kept))))
                numbers[:, kept] = [[len(x) for x in a], [len(y) for y in b], got.groups, got.overlaps, total]
                hashes[kept] = got.digests
            offsets = pa.array(np.r_[0, np.cumsum(found)], pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (pairs, links)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *map(pa.array, numbers), pa.array(hashes, pa.string()), *lists],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "n_links", "groups_sha256", "pairs", "links"],
            )

    return link


def linked_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """Align the byte-level and the piece tokens of every text.

    docs has doc_id and text; other columns are ignored. folder holds the two
    vocabularies. Returns row (a number of its own for each row), doc_id, the
    numbers of tokens on both sides, of groups, of overlapping tokens and of
    links (pairs of tokens that share a group), the digest of the groups, and
    the different pairs of ids with their numbers of links. A text that is null
    or empty, or that either side cannot spell byte for byte, has no tokens:
    zeros and empty values. Repeated rows and null ids are kept as they are.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"], docs["text"], F.coalesce(F.octet_length(docs["text"]), F.lit(0)).cast("long").alias("size"))
    return rows.mapInArrow(linker(folder), LINKED.format(id=docs.schema["doc_id"].dataType.simpleString()))


def pair_counts(linked: DataFrame) -> DataFrame:
    """pair, documents (how many hold it) and best (whether no pair of its first id is in more)."""
    counts = written(linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "token-pairs")
    first = F.shiftright("pair", SIDE.bit_length() - 1).alias("first")
    # One row for each id of the first vocabulary.
    most = counts.groupBy(first).agg(F.max("documents").alias("most"))
    return counts.withColumn("first", first).join(F.broadcast(most), "first").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def common_scores(pairs: np.ndarray, documents: np.ndarray, best: np.ndarray) -> Callable:
    """Score the links whose pairs are among these sorted ones; the others are passed on."""
    # No pair is negative, so the list is never empty.
    pairs, documents, best = (np.r_[-1, values].astype(np.int64) for values in (pairs, documents, best))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pairs")
            mine, links = lists.flatten().to_numpy(), batch.column("links").flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(pairs, mine), len(pairs) - 1)
            known = pairs[at] == mine
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], owner[known], (links * best[at])[known])
            np.add.at(sums[1], owner[known], (links * documents[at])[known])
            offsets = pa.array(np.r_[0, np.cumsum(np.bincount(owner[~known], minlength=batch.num_rows))], pa.int32())
            rest = [pa.ListArray.from_arrays(offsets, pa.array(x[~known])) for x in (mine, links)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), *rest], ["row", "n_best", "count_sum", "pairs", "links"])

    return score


def token_links(docs: DataFrame, folder: str, common: int = COMMON_PAIRS) -> DataFrame:
    """``linked_tokens`` with each text's links judged by the whole corpus.

    Adds n_best (links whose pair of ids is in more documents than any other pair
    of its first id, ties included) and count_sum (the sum over links of the
    number of documents that hold the pair). The ``common`` most frequent
    pairs are scored where the texts are; only the others are shuffled. An empty
    table gives an empty result.
    """
    linked = written(linked_tokens(docs, folder), "token-links")
    counts = written(pair_counts(linked), "token-pair-counts")
    head = counts.orderBy(F.desc("documents"), "pair").limit(common).toPandas().sort_values("pair")
    near = linked.select("row", "pairs", "links").mapInArrow(common_scores(*(head[c].to_numpy() for c in ("pair", "documents", "best"))), SCORED)
    rest = near.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.links")
    far = rest.join(counts, "pair").select("row", (F.col("links") * F.col("best").cast("long")).alias("n_best"), (F.col("links") * F.col("documents")).alias("count_sum"))
    sums = near.select("row", "n_best", "count_sum").unionByName(far).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return linked.join(sums, "row")


def corpus_token_links(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how its tokens in two vocabularies correspond, judged by the whole corpus."""
    links = token_links(corpus(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
    return links.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
