"""Byte-pair encoding and decoding with a lexicon of frequent words.

The corpus's frequent words and their token ids are compiled into a minimal
acyclic automaton whose states share suffixes. The path of a word adds up to
its number, which locates its ids. Workers map the automaton's arrays into
memory from one file. Words outside the lexicon are merged by the vocabulary's
merge rules, so the lexicon only saves work and never changes a result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import corpus, written

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
#: How many of the corpus's most frequent words the lexicon holds.
LEXICON_WORDS = 100_000
#: About how many bytes of words with their ids and decoded texts a worker remembers.
REMEMBERED_BYTES = 48 << 20
#: Bytes that a remembered word takes beside its characters.
WORD_OVERHEAD = 300

#: The pieces that a text in lower case is cut into, in full and for Latin letters alone.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
LATIN_PIECES = re.compile(r"[a-zªµºß-öø-ɏ]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9²³¹¼½¾]|[^\sa-zªµºß-öø-ɏ0-9²³¹¼½¾]+")
NOT_LATIN = re.compile(r"[^\t-\r -~\xa0-ɏ]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class WordBPE:
    """A vocabulary of merges over words, with the special tokens of its file."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        self.ids: dict[str, int] = parts["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = {i: t for t, i in chain(self.ids.items(), self.special.items())}
        self.letters = byte_letters()
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text without special tokens."""
        if NOT_LATIN.search(text):
            return PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return LATIN_PIECES.findall(text.lower())

    def parts(self, text: str) -> list[str]:
        """The pieces of a text; a special token is a piece of its own."""
        if self.marks is None or "<|" not in text:
            return self.pieces(text)
        return list(chain.from_iterable([p] if p in self.special else self.pieces(p) for p in self.marks.split(text)))

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece: merge the pair of least rank, leftmost first, until none is left."""
        if piece in self.special:
            return [self.special[piece]]
        symbols = [self.letters[b] for b in piece.encode()]
        symbols[-1] += WORD_END
        ranks, none = self.ranks, len(self.ranks)
        if len(symbols) > 100:
            return [self.ids[s] for s in self.merge_long(symbols)]
        pairs = [ranks.get(p, none) for p in zip(symbols, symbols[1:], strict=False)]
        while pairs and (least := min(pairs)) < none:
            at = pairs.index(least)
            symbols[at] += symbols.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = ranks.get((symbols[at], symbols[at + 1]), none)
            if at:
                pairs[at - 1] = ranks.get((symbols[at - 1], symbols[at]), none)
        return [self.ids[s] for s in symbols]

    def merge_long(self, symbols: list[str]) -> list[str]:
        """The same for a long piece, with a heap of pairs and linked symbols."""
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if (rank := self.ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = a + b, "", after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (rank := self.ranks.get((symbols[x], symbols[y]))) is not None:
                    heapq.heappush(heap, (rank, x, symbols[x], symbols[y]))
        return [s for s in symbols if s]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` with a space between them, word ends marked as in the vocabulary."""
        return " ".join(self.tokens[i] for i in ids)


def compiled(entries: dict[str, list[int]]) -> dict[str, np.ndarray]:
    """The minimal automaton of the words, as arrays of edges sorted by state and byte.

    An edge's ``skip`` counts the words that sort before those behind the edge;
    the sum along a word's path is the word's number. ``first`` and ``ids``
    hold the token ids by number.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def settled(final: bool, edges: list[tuple[int, int]]) -> int:
        state = (final, tuple(edges))
        if state not in known:
            known[state] = len(states)
            states.append(state)
        return known[state]

    words = sorted(w.encode() for w in entries)
    path: list[list[Any]] = [[False, []]]
    last = b""
    for word in [*words, b""]:
        common = len(os.path.commonprefix([last, word]))
        while len(path) > common + 1:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], settled(final, edges)))
        path += [[False, []] for _ in word[common:]]
        path[-1][0] |= bool(word)
        last = word
    root = settled(*path[0])
    below = np.zeros(len(states), np.int64)
    keys, targets, skips = [], [], []
    for number, (final, edges) in enumerate(states):
        count = int(final)
        for byte, target in edges:
            keys.append(number << 8 | byte)
            targets.append(target)
            skips.append(count)
            count += int(below[target])
        below[number] = count
    ids = [entries[w.decode()] for w in words]
    return {
        "root": np.array([root]),
        "final": np.array([final for final, _ in states]),
        "keys": np.array(keys, np.int64),
        "targets": np.array(targets, np.int64),
        "skips": np.array(skips, np.int64),
        "first": np.cumsum([0, *map(len, ids)]),
        "ids": np.array([*chain.from_iterable(ids)], np.int64),
    }


def mapped(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The arrays, read through a memory map of an unnamed file of this process."""
    out = {}
    for name, array in arrays.items():
        with tempfile.TemporaryFile() as file:
            array.tofile(file)
            file.flush()
            out[name] = np.memmap(file, array.dtype, "r", shape=array.shape) if array.size else array
    return out


def looked_up(lexicon: dict[str, np.ndarray], words: list[str]) -> list[list[int] | None]:
    """The ids of each word in the lexicon, else None; all words advance together, byte by byte."""
    if not words or not len(lexicon["keys"]):
        return [None] * len(words)
    coded = [w.encode() for w in words]
    lengths = np.array([*map(len, coded)])
    begins, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(coded), np.uint8)
    state, number = np.full(len(words), lexicon["root"][0]), np.zeros(len(words), np.int64)
    live = np.arange(len(words))
    step = 0
    while len(live := live[lengths[live] > step]):
        key = state[live] << 8 | data[begins[live] + step]
        edge = np.minimum(np.searchsorted(lexicon["keys"], key), len(lexicon["keys"]) - 1)
        there = lexicon["keys"][edge] == key
        state[live[~there]] = -1
        live, edge = live[there], edge[there]
        state[live] = lexicon["targets"][edge]
        number[live] += lexicon["skips"][edge]
        step += 1
    found = (state >= 0) & lexicon["final"][state]
    first, ids = lexicon["first"], lexicon["ids"]
    return [ids[first[n] : first[n + 1]].tolist() if ok else None for ok, n in zip(found.tolist(), number.tolist(), strict=True)]


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column("text"):
            counts.update((text.as_py() or "").lower().split())
        words = [w for w in counts if w.isalpha() and len(w) < 50]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])


def frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """The most frequent words of all texts, at most ``limit``.

    Words are grouped by the size of their count, in steps of about one
    percent, and whole groups are taken from the top. So the driver gets the
    chosen words alone, however many tasks hold the counts.
    """
    counts = docs.select("text").mapInArrow(word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = written(counts.withColumn("group", F.floor(F.log2("n") * 64).cast("int")), "word-counts")
    least, total = None, 0
    for row in sorted(counts.groupBy("group").count().collect(), reverse=True):
        total += row["count"]
        if total > limit:
            break
        least = row["group"]
    return [] if least is None else [r.word for r in counts.where(F.col("group") >= least).select("word").collect()]


def coder(definition: Any, lexicon: Any, keep_ids: bool) -> Callable:
    """Adds to each batch of texts the number of ids, digests of the ids and the decoded text and, if asked, the ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, automaton = WordBPE(definition.value), mapped(lexicon.value)
        ids_of: dict[str, str] = {}
        text_of: dict[str, str] = {}
        held = 0
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            out, tokens = [], []
            for lo in range(0, len(batch), 256):
                parts = [bpe.parts(t or "") for t in batch.column("text").slice(lo, 256).to_pylist()]
                if held > REMEMBERED_BYTES:
                    ids_of.clear()
                    text_of.clear()
                    held = 0
                new = [*set(chain.from_iterable(parts)).difference(ids_of)]
                for word, ids in zip(new, looked_up(automaton, new), strict=True):
                    ids = bpe.merge(word) if ids is None else ids
                    ids_of[word] = " ".join(map(str, ids))
                    text_of[word] = bpe.decode(ids)
                    held += WORD_OVERHEAD + len(word) + len(ids_of[word]) + len(text_of[word])
                for own in parts:
                    ids_text = " ".join([ids_of[w] for w in own])
                    out.append((ids_text.count(" ") + 1 if own else 0, digest(ids_text), digest(" ".join([text_of[w] for w in own]))))
                    if keep_ids:
                        tokens.append(np.array(ids_text.split(), np.int32))
            n, ids, decoded = zip(*out, strict=True) if out else ((),) * 3
            ends = np.cumsum([0, *n], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i) for i in range(batch.num_columns - 1)), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string()),
                    *([pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *tokens]))] if keep_ids else []),
                ],
                [*batch.schema.names[:-1], "n_tokens", "ids_sha256", "decoded_sha256", *(["token_ids"] if keep_ids else [])],
            )

    return encode


def encoded(docs: DataFrame, vocabulary: str, lexicon_words: int = LEXICON_WORDS, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    docs has doc_id and text; other columns are ignored. ``vocabulary`` is the
    path of a word-level BPE definition on the driver. Returns doc_id, n_tokens,
    ids_sha256 (of the decimal ids joined by one space) and decoded_sha256 and, with
    ``keep_ids``, token_ids: the ids themselves, in order. A null or empty text has no
    tokens. Repeated rows and null ids are kept.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    bpe = WordBPE(definition)
    lexicon = compiled({w: bpe.merge(w) for w in frequent_words(docs, lexicon_words)})
    shared = spark.sparkContext.broadcast(definition), spark.sparkContext.broadcast(lexicon)
    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(coder(*shared, keep_ids), columns)


def corpus_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encoded(corpus(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
