"""Removing passages that recur across documents, located with Aho-Corasick automata.

Sampled anchors (``stretches``) settle whole copies and route text that may
share a passage to one shard per anchor. In a shard, the word windows that
recur are confirmed by counting, compiled into an automaton, and every routed
text is streamed through it to find where they occur and which document had
them first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.numeric import rolling, utf8, words
from cohortlens.llm.run_length_index import spans_of
from cohortlens.llm.stretches import CROWD, repeated_runs, shared_stretches
from cohortlens.llm.tables import corpus, keyed_texts, original_id, written

WINDOW = 50
ANCHOR = 8
#: Code points that stand for words in an automaton: all but the surrogates.
LETTERS = 0x10FFFF - 0x800


def split(text: str) -> list[bytes]:
    return text.encode().split()


def spelled(numbers: np.ndarray) -> str:
    """A string with one character for each word number."""
    codes = (numbers + 1).astype(np.uint32)
    codes[codes >= 0xD800] += 0x800
    return codes.tobytes().decode("utf-32-le")


def occurrences(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of each window that a document with a smaller key also has."""
    column = table.column("snippet").combine_chunks()
    hashes, _, _, offsets = words(*utf8(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column))
    keys, starts = table.column("doc_key").to_numpy(), table.column("start").to_numpy()
    row = np.repeat(np.arange(len(keys)), np.diff(offsets))
    windows = rolling(hashes, length)
    whole = np.flatnonzero(row[: len(windows)] == row[length - 1 :]) if len(windows) else np.empty(0, int)
    _, group, counts = np.unique(windows[whole], return_inverse=True, return_counts=True)
    again = counts[group] > 1
    found, todo = [], [(whole[again], group[again])] if again.any() else []
    while todo:
        at, window = todo.pop()
        edges = np.bincount(at, minlength=len(hashes) + 1) - np.bincount(at + length, minlength=len(hashes) + 1)
        covered = np.cumsum(edges)[:-1] > 0
        distinct = np.unique(hashes[covered])
        if len(distinct) >= LETTERS:
            # Too many words for one automaton: search for half of the windows at a time.
            low = window <= (window.min() + window.max()) // 2
            todo += [(at[low], window[low]), (at[~low], window[~low])]
            continue
        # Words of no recurring window share one letter, which no phrase has.
        numbers = np.full(len(hashes), len(distinct))
        numbers[covered] = np.searchsorted(distinct, hashes[covered])
        found += located(spelled(numbers), at, keys[row[at]], length)
    places, docs = np.array([f[0] for f in found], np.int64), np.array([f[1] for f in found], np.int64)
    own = row[places]
    # The texts lie end to end, so a phrase may also be found across two of them.
    earlier = (docs < keys[own]) & (own == row[places + length - 1])
    return keys[own][earlier], (starts[own] + places - offsets[own])[earlier]


def located(text: str, at: np.ndarray, docs: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Where the phrases that start ``at`` these words occur in ``text``, with the first document of each."""
    automaton = ahocorasick.Automaton()
    for start, doc in zip(at.tolist(), docs.tolist(), strict=True):
        phrase = text[start : start + length]
        if doc < automaton.get(phrase, doc + 1):
            automaton.add_word(phrase, doc)
    automaton.make_automaton()
    return [(end + 1 - length, first) for end, first in automaton.iter(text)]


def remover(length: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, marks in zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist(), strict=True):
                own, kept, at = split(text), [], 0
                for start, end in spans_of(marks, length):
                    kept += own[at:start]
                    at = end
                kept += own[at:]
                clean = b" ".join(kept)
                out.append((len(own), len(own) - len(kept), hashlib.sha256(clean).hexdigest(), clean))
            columns = list(zip(*out, strict=True)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key"), *arrays[:3], arrays[3].cast(pa.string())], ["doc_key", "n_words", "n_removed", "kept_sha256", "kept"]
            )

    return remove


def without_recurring_passages(docs: DataFrame, length: int = WINDOW, crowd: int = CROWD) -> DataFrame:
    """Remove every word in a run of ``length`` words that an earlier document also has.

    docs has doc_id and text; other columns are ignored. Words are parted by
    spaces and the characters 0x09 to 0x0D and compared unchanged. Returns
    doc_id, n_words, n_removed, kept_sha256 and kept (the remaining words joined
    by one space). Passages are judged on the input. A null text has no words,
    a null doc_id counts as the last document; rows repeated with one doc_id
    are treated alike, not as copies of each other. An empty table gives an
    empty result.
    """
    texts = keyed_texts(docs)
    shared = written(shared_stretches(texts, "word", length, min(ANCHOR, length // 2), False, crowd), "recurring-passages")
    marks = repeated_runs(texts, shared, split, b" ".join, length, lambda table: occurrences(table, length), False)
    result = texts.join(marks, "doc_key", "left").mapInArrow(
        remover(length), "doc_key long, n_words long, n_removed long, kept_sha256 string, kept string"
    )
    return result.withColumn("doc_key", original_id(F.col("doc_key"))).withColumnRenamed("doc_key", "doc_id")


def recurring_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words earlier documents have in runs of 50, and a digest of the rest."""
    return without_recurring_passages(corpus(spark, root, "documents")).drop("kept")
