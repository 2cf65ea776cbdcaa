"""Finding text that documents share, without comparing documents.

Every window of ``window`` consecutive tokens picks an anchor: the gram of
``anchor`` tokens in it with the least hash. Equal windows pick equal anchors,
so windows can only be equal if their anchors are. Consecutive windows with one
anchor form a stretch, about half a window long. A stretch equal to an earlier
one is copied as a whole. Stretches that share only the anchor may still share
some windows, and stay open for an exact search of their text.

A passage that very many documents hold, each with other text around it, leaves
as many open stretches at one anchor. Such a crowded anchor is not gathered in
one task: its windows meet by their own digests instead, which spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.numeric import BYTE_VALUES, POSITION, mix, rolling, slices, sliding_min, utf8, words

STRETCH = "anchor long, stretch long, doc_key long, start int, n int, copied boolean"
SNIPPET = "anchor long, doc_key long, start int, alone boolean, snippet binary"
#: Stretches at one anchor from which on its windows are spread over tasks.
CROWD = 5_000


def stretches_of(values: np.ndarray, offsets: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, row, first window and number of windows of each stretch."""
    if len(values) < window:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    grams = rolling(values, anchor)
    chosen = sliding_min(grams & ~POSITION | np.arange(len(grams), dtype=np.uint64), window - anchor + 1) & POSITION
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(row[: len(row) - window + 1] == row[window - 1 :])
    if not len(starts):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    at = chosen[starts]
    head = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    n = np.diff(np.append(head, len(starts)))
    first = starts[head]
    whole = rolling(values, window)
    content = mix(whole[first] ^ mix(whole[first + n - 1] + n.astype(np.uint64)))
    return grams[at[head].astype(np.int64)], content, row[first], first - offsets[row[first]], n


def later_copies(text: np.ndarray, doc: np.ndarray, start: np.ndarray, within_document: bool) -> np.ndarray:
    """Which places repeat an earlier one; equal numbers in ``text`` mean equal text."""
    order = np.lexsort((start, doc, text))
    text, doc, start = text[order], doc[order], start[order]
    head = np.concatenate([[True], text[1:] != text[:-1]])[: len(text)]
    first = np.flatnonzero(head)[np.cumsum(head) - 1]
    copied = np.empty(len(text), bool)
    copied[order] = (doc > doc[first]) | (within_document & (doc == doc[first]) & (start > start[first]))
    return copied


def spread(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A number for each place that sends rows to partitions evenly."""
    return mix(doc.astype(np.uint64) * np.uint64(2654435761) + start.astype(np.uint64)).view(np.int64)


def collapsed(anchor, stretch, doc, start, n, within_document: bool) -> pa.RecordBatch:
    """The stretches of one batch, later copies merged into runs that need no further look."""
    copied = later_copies(stretch, doc, start, within_document)
    d, s, m = doc[copied], start[copied], n[copied]
    order = np.lexsort((s, d))
    d, s, m = d[order], s[order], m[order]
    if len(d):
        runs = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (s[1:] > s[:-1] + m[:-1])]))
        ends = np.append(runs[1:], len(d)) - 1
        d, s, m = d[runs], s[runs], s[ends] + m[ends] - s[runs]
    own = ~copied
    anywhere = spread(d, s)
    columns = [
        np.concatenate([anchor[own].view(np.int64), anywhere]),
        np.concatenate([stretch[own].view(np.int64), anywhere]),
        np.concatenate([doc[own], d]),
        np.concatenate([start[own], s]).astype(np.int32),
        np.concatenate([n[own], m]).astype(np.int32),
        np.concatenate([np.zeros(own.sum(), bool), np.ones(len(d), bool)]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "stretch", "doc_key", "start", "n", "copied"])


def sampler(unit: str, window: int, anchor: int, within_document: bool) -> Callable:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_key").to_numpy()
            data, offsets = utf8(batch.column("text"))
            found = []
            for lo, hi in slices(offsets):
                part, ends = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
                if unit == "byte":
                    values = BYTE_VALUES[part]
                else:
                    values, _, _, ends = words(part, ends)
                a, content, row, start, n = stretches_of(values, ends, window, anchor)
                found.append((a, content, keys[row + lo], start, n))
            if found:
                yield collapsed(*(np.concatenate(x) for x in zip(*found, strict=True)), within_document)

    return sample


def shared_stretches(docs: DataFrame, unit: str, window: int, anchor: int, within_document: bool, crowd: int = CROWD) -> DataFrame:
    """Stretches that repeat earlier text (``copied``) or may do so in part (``open``).

    docs has doc_key and text. Earlier means a smaller doc_key or, with
    ``within_document``, also a smaller start in the same document. Copies in
    one batch collapse before the shuffle, so that a passage in a third of all
    documents reaches the anchor's partition once per batch. ``crowded`` tells
    that the anchor has more than ``crowd`` stretches.
    """
    rows = docs.mapInArrow(sampler(unit, window, anchor, within_document), STRETCH)
    order = ["doc_key", "start"] if within_document else ["doc_key"]
    same_text = Window.partitionBy("anchor", "stretch").orderBy(*order)
    same_anchor = Window.partitionBy("anchor")
    return (
        rows.repartition("anchor")
        .withColumn("copied", F.col("copied") | (F.rank().over(same_text) > 1))
        .withColumn("open", ~F.col("copied") & (F.min("stretch").over(same_anchor) != F.max("stretch").over(same_anchor)))
        .withColumn("crowded", F.count("*").over(same_anchor) > crowd)
        .where("copied or open")
        .select("anchor", "doc_key", "start", "n", "copied", "crowded")
    )


def by_anchor(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20) -> Iterator[pa.Table]:
    """Rows sorted by anchor, regrouped into tables of about ``limit`` bytes that split no anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= limit:
            table = pa.Table.from_batches(held).combine_chunks()
            anchors = table.column("anchor").to_numpy()
            cut = len(anchors) - int(np.argmax(anchors[::-1] != anchors[-1])) if anchors[0] != anchors[-1] else 0
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def cutter(tokens: Callable[[str], Sequence], joined: Callable[..., bytes], length: int, within_document: bool) -> Callable:
    """Cut the wanted stretches out of their texts.

    Those of crowded anchors become single windows (``alone``), given by their
    digests. A window that repeats an earlier one of its batch is settled here and
    has no snippet.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, crowded = [], []
            for key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_key", "text", "wanted")), strict=True):
                own = tokens(text)
                for w in wanted:
                    start, end = w["start"], w["start"] + w["n"]
                    if w["crowded"]:
                        crowded += [(key, at, hashlib.blake2b(joined(own[at : at + length]), digest_size=16).digest()) for at in range(start, end)]
                    else:
                        rows.append((w["anchor"], key, start, False, joined(own[start : end - 1 + length])))
                if len(crowded) >= 1 << 18:
                    yield snippets(single_windows(crowded, within_document))
                    crowded = []
            yield snippets(rows + single_windows(crowded, within_document))

    return cut


def single_windows(found: list[tuple[int, int, bytes]], within_document: bool) -> list[tuple]:
    if not found:
        return []
    doc, start, digest = zip(*found, strict=True)
    places, starts = np.array(doc), np.array(start)
    copied = later_copies(numbered(digest), places, starts, within_document)
    # Settled windows need not meet, so they go anywhere.
    anchor = np.where(copied, spread(places, starts), np.frombuffer(b"".join(digest), np.int64)[::2])
    return [(a, d, s, True, None if c else w) for a, d, s, w, c in zip(anchor.tolist(), doc, start, digest, copied.tolist(), strict=True)]


def numbered(digests: Sequence[bytes]) -> np.ndarray:
    """Equal numbers for equal digests."""
    return np.unique(np.frombuffer(b"".join(digests), "S16"), return_inverse=True)[1]


def snippets(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"anchor": pa.int64(), "doc_key": pa.int64(), "start": pa.int32(), "alone": pa.bool_(), "snippet": pa.binary()}
    columns = zip(*rows, strict=True) if rows else ((),) * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], [*kinds])


def searcher(repeated: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], within_document: bool) -> Callable:
    """Runs of windows that repeat earlier text: ``repeated`` searches stretches, digests tell for single windows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_anchor(batches):
            alone = table.column("alone")
            stretches, windows = table.filter(pc.invert(alone)), table.filter(alone)
            if len(stretches):
                yield runs_of(*repeated(stretches))
            if len(windows):
                doc, start = windows.column("doc_key").to_numpy(), windows.column("start").to_numpy()
                copied = pc.is_null(windows.column("snippet")).to_numpy()
                if not copied.all():
                    copied = copied.copy()
                    copied[~copied] = later_copies(numbered(windows.column("snippet").drop_null().to_pylist()), doc[~copied], start[~copied], within_document)
                yield runs_of(doc[copied], start[copied])

    return search


def runs_of(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Consecutive window starts of one document as (doc_key, start, n)."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    heads = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])[: len(doc)])
    n = start[np.append(heads[1:], len(doc)) - 1] - start[heads] + 1 if len(doc) else start
    return pa.RecordBatch.from_arrays([pa.array(doc[heads]), pa.array(start[heads].astype(np.int32)), pa.array(n.astype(np.int32))], ["doc_key", "start", "n"])


def repeated_runs(
    texts: DataFrame, shared: DataFrame, tokens: Callable[[str], Sequence], joined: Callable[..., bytes], length: int, repeated: Callable, within_document: bool
) -> DataFrame:
    """All runs of windows that repeat earlier text, gathered by document as ``marks``.

    ``shared`` are the stretches of ``texts``. ``tokens`` splits a text, and
    ``joined`` makes bytes of some of its tokens.
    """
    wanted = shared.where("not copied").groupBy("doc_key").agg(F.collect_list(F.struct("anchor", "start", "n", "crowded")).alias("wanted"))
    cut = texts.join(wanted, "doc_key").mapInArrow(cutter(tokens, joined, length, within_document), SNIPPET)
    found = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(searcher(repeated, within_document), "doc_key long, start int, n int")
    marks = shared.where("copied").select("doc_key", "start", "n").unionByName(found)
    return marks.groupBy("doc_key").agg(F.collect_list(F.struct("start", "n")).alias("marks"))
