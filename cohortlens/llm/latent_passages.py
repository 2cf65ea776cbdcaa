"""Finding benchmark items in documents, also reworded ones, by latent semantic retrieval.

Passages of documents and items become TF-IDF vectors over the items' word pairs.
A randomised singular value decomposition over the passages of all documents gives
the directions in which the corpus varies most; Spark adds up its products. Passages
are projected on these and on what a group of item passages holds beyond them, so that
no item is lost. Passages near an item are candidates. Each is then compared word by word:
the longest common subsequence with the item, and whether the item's answer is there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.numeric import rolling, slices, utf8, words
from cohortlens.llm.tables import corpus, keyed_texts, original_id

PASSAGE_WORDS = 24
STEP = 8
#: Passages of items that share one set of directions; as many, beside the corpus's, span them all.
DIMENSIONS = 96
#: Leading singular directions of the corpus, and further random ones that make them exact.
LATENT = 24
OVERSAMPLED = 8
#: Least cosine of a candidate passage with a part of an item.
NEAR = 0.3
#: Share of the lightest item's squared TF-IDF weight that a candidate passage holds at least.
LEAST_WEIGHT = 0.25
#: Share of an item's words that a passage must have in order, and the lower one that does with the answer.
SAME = 0.8
REWORDED = 0.6
#: Items sought in one pass over the documents; this bounds what is broadcast.
ITEMS_AT_ONCE = 2_000

#: Lower case for ASCII letters, a space for ASCII punctuation.
PLAIN = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)] + [*range(128, 256)], np.uint8)


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words(PLAIN[data], np.array([0, len(data)]))[0]


def pairs(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word and the next; zero for the last word of a text."""
    out = np.zeros_like(hashes)
    out[:-1] = rolling(hashes, 2)
    out[ends[1:][np.diff(ends) > 0] - 1] = 0
    return out


class Terms:
    """Numbers the items' word pairs; any other pair gets the number after the last."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(hashes >> np.uint64(44)).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        number = np.full(len(hashes), len(self.hashes))
        some = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).view(np.int64)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
        same = self.hashes[place] == hashes[some]
        number[some[same]] = place[same]
        return number


def texts_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and word offsets of each slice of a batch."""
    data, offsets = utf8(batch.column("text"))
    for lo, hi in slices(offsets):
        hashes, _, _, ends = words(PLAIN[data[offsets[lo] : offsets[hi]]], offsets[lo : hi + 1] - offsets[lo])
        yield lo, hashes, ends


def passages(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of the passages of each row, every ``STEP`` words; the last reaches beyond a short row."""
    counts = np.diff(ends)
    number = np.where(counts > 0, np.maximum(0, -(-(counts - PASSAGE_WORDS) // STEP)) + 1, 0)
    row = np.repeat(np.arange(len(counts)), number)
    return row, ends[row] + STEP * (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number))


def members(numbers: np.ndarray, starts: np.ndarray, stops: np.ndarray, none: int) -> np.ndarray:
    """The pair numbers of each passage; places after its text's end hold ``none``."""
    place = starts[:, None] + np.arange(PASSAGE_WORDS)
    return np.where(place < stops[:, None], numbers[np.minimum(place, len(numbers) - 1)], none)


def counter(hashes: Any) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(hashes.value)
        for batch in batches:
            total = np.zeros(len(terms.hashes) + 1, np.int64)
            for _, found, ends in texts_of(batch):
                numbers = terms(pairs(found, ends))
                known = np.flatnonzero(numbers < len(terms.hashes))
                row = np.searchsorted(ends, known, "right")
                once = np.unique(row * len(total) + numbers[known]) % len(total)
                total += np.bincount(once, minlength=len(total))
            seen = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    return count


def multiplier(hashes: Any, weights: np.ndarray, basis: Any) -> Callable:
    """The rows of A'(AQ) that each task's part of the corpus adds to, for the basis Q.

    The rows of A are the documents' passages, side by side, as TF-IDF vectors of length one.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, q = Terms(hashes.value), basis.value
        total, seen = np.zeros_like(q), np.zeros(len(q), bool)
        for batch in batches:
            for _, found, ends in texts_of(batch):
                numbers = terms(pairs(found, ends))
                known = np.flatnonzero(numbers < len(terms.hashes))
                if not len(known):
                    continue
                term = numbers[known]
                row = np.searchsorted(ends, known, "right") - 1
                place = (known - ends[row]) // PASSAGE_WORDS
                first = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(place) != 0)]))
                passage = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(known))))
                # A pair that a passage repeats adds up to one entry of its vector.
                entry, where = np.unique(passage * len(q) + term, return_inverse=True)
                value, passage, term = np.bincount(where, weights[term]), entry // len(q), entry % len(q)
                value /= np.maximum(np.sqrt(np.bincount(passage, value**2)), 1e-9)[passage]
                first = np.flatnonzero(np.diff(passage, prepend=-1))
                projected = np.add.reduceat(value[:, None] * q[term], first)
                order = np.argsort(term, kind="stable")
                first = np.flatnonzero(np.diff(term[order], prepend=-1))
                total[term[order][first]] += np.add.reduceat(value[order, None] * projected[passage[order]], first)
                seen[term] = True
        at = np.flatnonzero(seen)
        part = pa.FixedSizeListArray.from_arrays(pa.array(total[at].ravel()), q.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(at), part], ["term", "part"])

    return multiply


def corpus_directions(texts: DataFrame, hashes: Any, weights: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of all documents' passages, by randomised decomposition.

    Random directions are multiplied twice by the passages' matrix and its transpose. Each
    product is summed by term on the executors; the driver only orthogonalises the
    sums, one row for each of the items' word pairs.
    """
    size = min(LATENT + OVERSAMPLED, len(weights) - 1)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(weights), size)))[0]
    sums = [F.sum(F.col("part")[i]).alias(f"c{i}") for i in range(size)]
    for _ in range(2):
        shared = texts.sparkSession.sparkContext.broadcast(basis)
        rows = texts.mapInArrow(multiplier(hashes, weights, shared), "term long, part array<double>").groupBy("term").agg(*sums).toArrow()
        product = np.zeros_like(basis)
        product[rows.column("term").to_numpy()] = np.column_stack([rows.column(f"c{i}").to_numpy() for i in range(size)])
        left, strength, _ = np.linalg.svd(product, full_matrices=False)
        basis = left
    return basis[:, strength > 1e-9 * max(strength[0], 1e-9)][:, :LATENT]


def directions_of(segments: np.ndarray, weights: np.ndarray, latent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms of some items' passages, each term's weighted part in the directions, and the projected passages.

    The directions are those of ``latent``, the corpus's singular vectors, as far as they
    concern these terms, and the singular directions of what the passages hold beyond
    them. Together they span the passages, so a projection keeps its product with
    each of them. A last row of zeros stands for all other terms.
    """
    terms, place = np.unique(segments, return_inverse=True)
    matrix = np.zeros((len(segments), len(terms)))
    np.add.at(matrix, (np.arange(len(segments))[:, None], place.reshape(segments.shape)), weights[segments])
    matrix /= np.maximum(np.sqrt((matrix**2).sum(axis=1, keepdims=True)), 1e-9)
    basis = np.zeros((len(terms), 0)) if latent is None else independent(latent[terms].T)
    basis = np.hstack([basis, independent(matrix - matrix @ basis @ basis.T)])
    directions = np.vstack([weights[terms][:, None] * basis, np.zeros(basis.shape[1])])
    return terms, directions.astype(np.float32), (matrix @ basis).astype(np.float32)


def independent(rows: np.ndarray) -> np.ndarray:
    """An orthonormal basis, as columns, of what the rows span."""
    _, strength, basis = np.linalg.svd(rows, full_matrices=False)
    return basis[strength > 1e-9].T


def common_words(masks: dict[int, int], length: int, region: list[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has a word's places in the item as bits."""
    full = (1 << length) - 1
    rest = full
    for word in region:
        if (mask := masks.get(word)) is not None:
            both = rest & mask
            rest = (rest + both | rest - both) & full
    return length - rest.bit_count()


def masks_of(item: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for place, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << place
    return masks


def finder(hashes: Any, index: Any) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(hashes.value)
        groups, weights, owners, items, answers, least = index.value
        places = [np.full(len(weights), len(own), np.int32) for own, _, _ in groups]
        for place, (own, _, _) in zip(places, groups, strict=True):
            place[own[own < len(terms.hashes)]] = np.flatnonzero(own < len(terms.hashes))
        known = [(masks_of(i), len(i), masks_of(a), len(a)) for i, a in zip(items, answers, strict=True)]
        for batch in batches:
            keys, best = batch.column("doc_key").to_numpy(), {}
            for lo, found, ends in texts_of(batch):
                row, starts = passages(ends)
                if not len(row):
                    continue
                numbers = terms(pairs(found, ends))
                mass = np.concatenate([[0], np.cumsum(weights[numbers] ** 2)])
                stops = ends[row + 1]
                heavy = mass[np.minimum(starts + PASSAGE_WORDS, stops)] - mass[starts] >= least
                row, starts, stops = row[heavy], starts[heavy], stops[heavy]
                for at in range(0, len(row), 4096):
                    part = slice(at, at + 4096)
                    held, close = members(numbers, starts[part], stops[part], len(terms.hashes)), set()
                    for group, (place, (own, directions, segments)) in enumerate(zip(places, groups, strict=True)):
                        local = place[held]
                        some = np.flatnonzero((local < len(own)).any(axis=1))
                        vectors = directions[local[some]].sum(axis=1)
                        near = vectors @ segments.T >= NEAR * np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-9)
                        p, s = np.nonzero(near)
                        close.update(zip((some[p] + at).tolist(), owners[s + group * DIMENSIONS].tolist(), strict=True))
                    for p, item in sorted(close):
                        doc = int(row[p])
                        if best.get((lo + doc, item), (0,))[0] == 1:
                            continue
                        masks, length, answer, answer_length = known[item]
                        region = found[max(int(ends[doc]), int(starts[p]) - length) : min(int(stops[p]), int(starts[p]) + PASSAGE_WORDS + length)].tolist()
                        widest = length + length // 4
                        shared = 0.0
                        if common_words(masks, length, region) >= REWORDED * length:
                            shared = max(common_words(masks, length, region[i : i + widest]) for i in range(0, max(1, len(region) - widest + STEP), max(1, length // 8))) / length
                        answered = common_words(answer, answer_length, region) == answer_length
                        if shared >= SAME or shared >= REWORDED and answered:
                            best[lo + doc, item] = max(best.get((lo + doc, item), (0, False)), (shared, answered))
            rows, found_items = zip(*best, strict=True) if best else ((), ())
            shares, answered = zip(*best.values(), strict=True) if best else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[list(rows)], pa.int64()), pa.array(found_items, pa.int32()), pa.array(shares, pa.float64()), pa.array(answered, pa.bool_())],
                ["doc_key", "item", "shared", "answered"],
            )

    return find


def answer_of(text: str) -> str:
    """An item's last sentence, where its table names no answer."""
    sentences = [s for s in re.split(r"(?<=[.!?])\s+", text.strip()) if len(word_hashes(s))]
    return sentences[-1] if sentences else text


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, shared and answered.

    docs has doc_id and text; benchmark has item_id, text and, if it names
    answers, answer. Other columns are ignored. ``shared`` is the share of the
    item's words found in order in a passage of about its length. A document
    holds an item from a share of 0.8 on, or 0.6 if the answer's words are
    there too. Case and ASCII punctuation don't matter. Texts and items that
    are null or have fewer than two words match nothing. Repeated rows count once.
    """
    texts = keyed_texts(docs)
    has_answer = "answer" in benchmark.columns
    known = benchmark.select("item_id", "text", (benchmark["answer"] if has_answer else F.lit(None)).cast("string").alias("answer")).where("text is not null").distinct()
    blocks = -(-known.count() // ITEMS_AT_ONCE)
    result = None
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        rows = [r for r in rows if len(word_hashes(r.text)) > 1]
        if rows:
            found = sought(texts, rows)
            result = found if result is None else result.unionByName(found)
    if result is None:
        kind = benchmark.schema["item_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"doc_id long, item_id {kind}, shared double, answered boolean")
    return result.groupBy("doc_id", "item_id").agg(F.max("shared").alias("shared"), F.max("answered").alias("answered"))


def sought(texts: DataFrame, rows: list[Any]) -> DataFrame:
    """One block of items against all documents."""
    spark = texts.sparkSession
    items = [word_hashes(r.text) for r in rows]
    answers = [word_hashes(r.answer or answer_of(r.text)) for r in rows]
    ends = np.cumsum([0, *map(len, items)])
    joined = pairs(np.concatenate(items), ends)
    vocabulary = np.unique(joined[joined != 0])
    terms, hashes = Terms(vocabulary), spark.sparkContext.broadcast(vocabulary)
    frequency = np.zeros(len(vocabulary) + 1)
    documents = texts.count()
    for r in texts.mapInArrow(counter(hashes), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequency[r.term] = r.n
    weights = np.log((documents + 1) / (frequency + 1)) + 0.1
    weights[-1] = 0

    owner, starts = passages(ends)
    segments = members(terms(joined), starts, ends[owner + 1], len(vocabulary))
    latent = corpus_directions(texts, hashes, weights)
    groups = [directions_of(segments[at : at + DIMENSIONS], weights, latent) for at in range(0, len(segments), DIMENSIONS)]
    least = LEAST_WEIGHT * min((weights[s] ** 2).sum() for s in segments[np.concatenate([[True], owner[1:] != owner[:-1]])])
    index = spark.sparkContext.broadcast((groups, weights, owner, [i.tolist() for i in items], [a.tolist() for a in answers], least))
    found = texts.mapInArrow(finder(hashes, index), "doc_key long, item int, shared double, answered boolean")
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "item int, item_id long")
    return found.join(F.broadcast(names), "item").select(original_id(F.col("doc_key")).alias("doc_id"), "item_id", "shared", "answered")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return leaked_items(corpus(spark, root, "documents"), corpus(spark, root, "benchmark"))
