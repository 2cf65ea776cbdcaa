"""From raw documents to a clean, tokenised corpus.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
the columns of the documents table; the last returns their token ids. Between
stages the documents are written as Parquet and read again, so a failed stage
resumes from the one before. Every row is judged by itself, also where ids are
null or repeated, and an empty table stays empty through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.bag_minhash import near_duplicates
from cohortlens.llm.language_id import UNKNOWN, identified, trained
from cohortlens.llm.latent_passages import leaked_items
from cohortlens.llm.secret_forest import secrets
from cohortlens.llm.tables import corpus, written
from cohortlens.llm.word_lexicon import VOCABULARY, encoded

#: Least certainty of a document's language.
CERTAIN = 0.5
#: Holds a row's number while a stage joins its verdicts to the documents.
ROW = "row number"
SPANS = "places of secrets"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row in place of doc_id, which can be null or repeated.

    The numbers follow the rows' order in their files, so every reading of the same
    files gives the same ones.
    """
    return docs.withColumn("doc_id", F.monotonically_increasing_id())


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is certain; ``lang`` keeps the label they came with."""
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    found = identified(rows, trained(docs), ("document",))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= CERTAIN)).select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates; a repeated row is a duplicate too."""
    rows = numbered(docs)
    others = near_duplicates(rows).where("doc_id <> class_id").select(F.col("doc_id").alias(ROW))
    return docs.withColumn(ROW, F.monotonically_increasing_id()).join(others, ROW, "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = leaked_items(numbered(docs), corpus(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias(ROW)).distinct()
    return docs.withColumn(ROW, F.monotonically_increasing_id()).join(leaks, ROW, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in a text by the word SECRET; all documents stay."""
    found = secrets(numbered(docs)).groupBy(F.col("doc_id").alias(ROW)).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias(SPANS))
    redacted = F.expr(
        f"aggregate(`{SPANS}`, struct('' as done, 0 as at), "
        "(a, s) -> struct(concat(a.done, substring(text, a.at + 1, s.start - a.at), 'SECRET') as done, s.end as at), "
        "a -> concat(a.done, substring(text, a.at + 1)))"
    )
    rows = docs.withColumn(ROW, F.monotonically_increasing_id()).join(found, ROW, "left")
    clean = rows.withColumn("text", F.when(F.col(SPANS).isNull(), F.col("text")).otherwise(redacted))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts: the token ids of each document, with their number and digests."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), keep_ids=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
