"""Language identification by words first, then ever shorter parts of words.

A known word scores its log frequency in each language. A word that training
never met scores by its longest character n-grams that it did meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.tables import corpus

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
#: Training texts taken from each language, chosen by a hash of their id.
TRAINING_TEXTS = 1_000
#: Words and n-grams that a model keeps for each language, the most frequent ones.
KEPT_PARTS = 20_000
REMEMBERED_WORDS = 300_000
UNKNOWN = "und"


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word with its ends marked."""
    marked = f"^{word}$"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, size (0 for whole words) and part: how often it occurs."""
    for batch in batches:
        by_language: dict[str, Counter] = {}
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            by_language.setdefault(language, Counter()).update(WORD.findall(text.lower()))
        counts: Counter = Counter()
        for language, words in by_language.items():
            for word, n in words.items():
                counts[language, 0, word] += n
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, size):
                        counts[language, size, gram] += n
        languages, sizes, parts = zip(*counts, strict=True) if counts else ((),) * 3
        arrays = [pa.array(languages, pa.string()), pa.array(sizes, pa.int32()), pa.array(parts, pa.string()), pa.array([*counts.values()], pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["lang", "size", "part", "n"])


class Model:
    """Log frequencies of words and n-grams, one column per language.

    ``rows`` gives each part's row in ``scores``; a space before a part marks a
    whole word.
    """

    def __init__(self, languages: list[str], rows: dict[str, int], scores: np.ndarray) -> None:
        self.languages, self.rows, self.scores = languages, rows, scores

    @classmethod
    def learned(cls, counts: list[tuple[str, int, str, int]]) -> Model:
        languages = sorted({c[0] for c in counts})
        column = {language: i for i, language in enumerate(languages)}
        rows: dict[str, int] = {}
        for _, size, part, _ in counts:
            rows.setdefault(part if size else " " + part, len(rows))
        found = np.full((len(rows), len(languages)), 0.5)
        by_size, size_of = np.ones((LONGEST_GRAM + 1, len(languages))), np.zeros(len(rows), int)
        for language, size, part, n in counts:
            row = rows[part if size else " " + part]
            found[row, column[language]] += n
            by_size[size, column[language]] += n
            size_of[row] = size
        return cls(languages, rows, np.log(found / by_size[size_of]))

    def word_score(self, word: str) -> np.ndarray:
        """By the whole word, else by the mean over its longest known n-grams."""
        if (known := self.rows.get(" " + word)) is not None:
            return self.scores[known]
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            found = [row for g in grams(word, size) if (row := self.rows.get(g)) is not None and g not in "^$"]
            if found:
                return self.scores[found].mean(axis=0)
        return np.zeros(len(self.languages))


def predictor(learned: Any, kept: list[str]) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*learned.value)
        languages = model.languages
        numbers: dict[str, int] = {}
        scores = np.empty((1024, len(languages)))
        for batch in batches:
            out = []
            for row in range(len(batch)):
                words = WORD.findall((batch.column("text")[row].as_py() or "").lower())
                if not languages or not any(any(map(str.isalpha, w)) for w in words):
                    out.append((UNKNOWN, 0.0))
                    continue
                if len(numbers) > REMEMBERED_WORDS:
                    numbers.clear()
                for word in set(words).difference(numbers):
                    if len(numbers) == len(scores):
                        scores = np.concatenate([scores, np.empty_like(scores)])
                    scores[len(numbers)] = model.word_score(word)
                    numbers[word] = len(numbers)
                total = scores[[numbers[w] for w in words]].sum(axis=0)
                best = int(total.argmax())
                out.append((languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())))
            predicted, certainty = zip(*out, strict=True) if out else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(predicted, pa.string()), pa.array(certainty, pa.float64())],
                [*kept, "lang_pred", "score"],
            )

    return predict


def trained(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Learn from about ``texts`` texts of each language in ``labelled`` (doc_id, text, lang).

    Rows without text or lang are passed over. The driver gets at most
    ``KEPT_PARTS`` words and as many n-grams of each size per language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    share = F.lit(0.0)
    for row in labelled.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == row["lang"], texts / row["count"]).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")
    counts = chosen.mapInArrow(count_parts, "lang string, size int, part string, n long").groupBy("lang", "size", "part").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "part"))
    return Model.learned([tuple(r) for r in counts.withColumn("place", place).where(F.col("place") <= KEPT_PARTS).drop("place").collect()])


def identified(docs: DataFrame, model: Model, kept: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """lang_pred and score (the winner's share of the likelihood) of every whole text, after the ``kept`` columns.

    docs has text and the kept columns; others are ignored. A text that is null or
    has no letter is ``und`` with score 0, as is every text if the model learned
    from none. Ids may be null or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.rows, model.scores))
    rows = docs.select(*dict.fromkeys([*kept, "text"]))
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(predictor(shared, list(kept)), schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = corpus(spark, root, "documents")
    found = identified(docs, trained(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
