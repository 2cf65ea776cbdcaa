"""Removing long byte strings that repeat earlier text, with a run-length index.

Sampled anchors (``stretches``) settle whole copies and find the few stretches
of text that may repeat in part. Those are gathered by anchor and indexed: a
Burrows-Wheeler transform kept as its runs, with the text positions of each
run's ends. The text is streamed back out of the index from these samples, which
gives every position its row and its matching statistic, the length of its match
with the row before. Long matches mark what repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.stretches import CROWD, repeated_runs, shared_stretches
from cohortlens.llm.tables import corpus, keyed_texts, original_id, written

WINDOW = 100
ANCHOR = 32


def dense_ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    return ranks


@dataclass
class RunLengthIndex:
    """The transform of several texts as runs, with sampled run ends.

    Rows are the suffixes in order. A run's first row keeps its text position
    (``head_position``) and how many bytes it shares with the last row of the
    run before (``head_match``); a run's last row keeps its text position too.
    """

    run_start: np.ndarray
    run_target: np.ndarray
    head_position: np.ndarray
    head_match: np.ndarray
    sample_row: np.ndarray
    sample_position: np.ndarray
    size: int

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
        """Index texts given end to end; each gets a terminator that sorts first."""
        counts = np.diff(offsets)
        text = np.zeros(len(data) + len(counts), np.uint8)
        text[np.arange(len(data)) + np.repeat(np.arange(len(counts)), counts)] = data + np.uint8(1)
        left = np.repeat(np.cumsum(counts + 1), counts + 1) - np.arange(len(text))

        def following(values: np.ndarray, step: int) -> np.ndarray:
            moved = np.zeros_like(values)
            moved[: len(values) - step] = values[step:]
            moved[left <= step] = 0
            return moved

        keys, depth = text.astype(np.uint64), 1
        while depth < 8:
            keys = keys << np.uint64(8 * depth) | following(keys, depth)
            depth *= 2
        eight, longest = keys, int(left.max())
        while True:
            order = np.argsort(keys, kind="stable")
            if depth >= longest:
                break
            # As many ranks as fit one key stand for the text that follows.
            ranks = keys = dense_ranks(keys, order)
            bits, step = int(ranks[order[-1]]).bit_length(), depth
            for _ in range(64 // bits - 1):
                if step < longest:
                    keys = keys << np.uint64(bits) | following(ranks, step)
                    step += depth
            depth = step
        last_byte = text[order - 1]
        # Texts begin in runs of their own, as what precedes them is no text.
        start = np.flatnonzero(np.concatenate([[True], (last_byte[1:] != last_byte[:-1]) | (last_byte[1:] == 0)]))
        sizes = np.diff(np.append(start, len(text)))
        by_byte = np.argsort(last_byte[start], kind="stable")
        target = np.empty(len(start), np.int64)
        target[by_byte] = np.cumsum(sizes[by_byte]) - sizes[by_byte]
        sampled = np.union1d(start + sizes - 1, np.arange(len(counts)))
        match = common_prefixes(eight, left, order[start], order[start - 1])
        match[0] = 0
        return cls(start, target, order[start], match, sampled, order[sampled], len(text))

    def previous(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one byte earlier."""
        run = np.searchsorted(self.run_start, rows, "right") - 1
        return self.run_target[run] + rows - self.run_start[run]

    def rows(self) -> np.ndarray:
        """The row of each text position: all stretches between two samples are read backwards at once."""
        by_position = np.argsort(self.sample_position)
        position, rows = self.sample_position[by_position], self.sample_row[by_position]
        steps = np.diff(position, prepend=-1)
        row_of = np.empty(self.size, np.int64)
        while len(rows):
            row_of[position] = rows
            on = steps > 1
            position, steps, rows = position[on] - 1, steps[on] - 1, self.previous(rows[on])
        return row_of

    def matching_statistics(self) -> np.ndarray:
        """How many bytes from each text position on also stand where the row before it starts.

        Inside a run the row before moves along with the text, so from one run's
        head to the next the match only loses a byte at each step.
        """
        by_position = np.argsort(self.head_position)
        heads, match = self.head_position[by_position], self.head_match[by_position]
        places = np.arange(self.size)
        head = np.searchsorted(heads, places, "right") - 1
        return match[head] - (places - heads[head])

    def matches(self, length: int) -> np.ndarray:
        """A number for each text position: equal numbers mean a match over ``length`` bytes."""
        row_of = self.rows()
        parted = np.empty(self.size, np.int64)
        parted[row_of] = self.matching_statistics() < length
        return np.cumsum(parted)[row_of]


def common_prefixes(eight: np.ndarray, left: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` share before a text ends; ``eight`` has the next eight bytes of each place."""
    most = np.minimum(left[a], left[b]) - 1
    shared, live = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
    while len(live):
        differing = eight[a[live] + shared[live]] ^ eight[b[live] + shared[live]]
        # The first byte is the highest one.
        equal = (differing[:, None] < np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)).sum(axis=1) + (differing == 0)
        shared[live] += equal
        live = live[(equal == 8) & (shared[live] < most[live])]
    return np.minimum(shared, most)


def repeated_windows(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of each window that an earlier one in the table equals."""
    snippets = table.column("snippet").combine_chunks()
    snippets = snippets.chunk(0) if isinstance(snippets, pa.ChunkedArray) else snippets
    snippets = snippets.cast(pa.large_binary())
    offsets = np.frombuffer(snippets.buffers()[1], np.int64)[snippets.offset : snippets.offset + len(snippets) + 1]
    data = np.frombuffer(snippets.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    counts = np.diff(offsets)
    interval = RunLengthIndex.build(data, offsets - offsets[0]).matches(length)
    text = np.repeat(np.arange(len(counts)), counts + 1)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(counts + 1) - counts - 1, counts + 1)
    whole = inside <= counts[text] - length
    doc = table.column("doc_key").to_numpy()[text[whole]]
    start = table.column("start").to_numpy()[text[whole]].astype(np.int64) + inside[whole]
    order = np.lexsort((start, doc, interval[whole]))
    doc, start, group = doc[order], start[order], interval[whole][order]
    heads = np.concatenate([[True], group[1:] != group[:-1]])[: len(group)]
    first = np.flatnonzero(heads)[np.cumsum(heads) - 1]
    later = (doc != doc[first]) | (start != start[first])
    return doc[later], start[later]


def spans_of(marks: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal covered ranges of tokens, from runs of window starts."""
    spans: list[list[int]] = []
    for start, end in sorted((m["start"], m["start"] + m["n"] - 1 + length) for m in marks or ()):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [(a, b) for a, b in spans]


def remover(length: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, marks in zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist(), strict=True):
                data, kept, at = text.encode(), [], 0
                spans = spans_of(marks, length)
                for start, end in spans:
                    kept.append(data[at:start])
                    at = end
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return remove


def without_repeated_strings(docs: DataFrame, length: int = WINDOW, crowd: int = CROWD) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    docs has doc_id and text; other columns are ignored. Earlier means a smaller
    doc_id, or the same document and a smaller start. Strings are judged on the
    input and never cross documents. Returns doc_id, n_bytes, n_removed,
    n_spans, kept_sha256 and kept (the remaining bytes, which may cut a
    character). A null text counts as empty, a null doc_id as the last
    document; rows repeated with one doc_id are treated alike, not as copies of
    each other. An empty table gives an empty result.
    """
    texts = keyed_texts(docs)
    shared = written(shared_stretches(texts, "byte", length, min(ANCHOR, length // 2), True, crowd), "repeated-strings")
    marks = repeated_runs(texts, shared, str.encode, bytes, length, lambda table: repeated_windows(table, length), True)
    result = texts.join(marks, "doc_key", "left").mapInArrow(
        remover(length), "doc_key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return result.withColumn("doc_key", original_id(F.col("doc_key"))).withColumnRenamed("doc_key", "doc_id")


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much text repeats earlier text over 100 bytes, and a digest of the rest."""
    return without_repeated_strings(corpus(spark, root, "documents")).drop("kept")
