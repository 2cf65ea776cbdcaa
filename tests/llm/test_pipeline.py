"""The corpus pipeline over a small table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm.tables import corpus, written
from cohortlens.llm.word_lexicon import VOCABULARY


def test_stages_keep_clean_documents_and_their_columns(spark, data_dir):
    root = str(data_dir / "sf0.001")
    docs = corpus(spark, root, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, root), "pipeline-test")
        counts.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
        if name == "secrets":
            assert docs.where(F.col("text").rlike("AKIA[0-9A-Z]{16}")).count() == 0
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.75 * counts[0]


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, class_id int, spans string, start int"


def made_up(spark, rows):
    """rows: (doc_id, text); the other columns clash with names that the stages use."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "high", 7, "x", 1) for i, t in rows], COLUMNS).coalesce(1)


def through(spark, stage, rows, root):
    kept = dict(corpus_pipeline.STAGES)[stage](spark, written(made_up(spark, rows), "pipeline-test"), root)
    if stage != "tokens":
        assert kept.schema.simpleString() == made_up(spark, []).schema.simpleString()
    return sorted(kept.collect(), key=str)


@pytest.fixture(scope="module")
def benchmark(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    item = "which of the seven rivers of the northern plain carries the most water when the late snow melts in the high valleys"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, item


def test_rows_with_null_or_repeated_ids_are_judged_by_themselves(spark, benchmark):
    root, item = benchmark
    story = "the keeper of the old lighthouse walked down to the harbour every morning and counted the boats that had come home"
    other = "in the small town behind the hills people bake their bread with rye and leave it to cool on wide wooden boards"
    said = lambda rows: sorted(str(r.text) for r in rows)
    assert said(through(spark, "language", [(None, story), (None, "12 34"), (5, other), (5, None)], root)) == sorted([story, other])
    rows = [(None, story), (None, other), (5, story), (5, story), (6, None), (6, None), (7, item)]
    assert said(through(spark, "near duplicates", rows, root)) == sorted([story, other, item, "None", "None"])
    assert said(through(spark, "benchmark", [(None, item), (None, story), (5, item), (5, other), (6, None)], root)) == sorted([story, other, "None"])
    # A made-up key in the form that its issuer gives them.
    key = "AKIA" + "Q7ZT2MNX4KLPW3RD"
    rows = through(spark, "secrets", [(None, f"the key is {key} and stays secret"), (None, story), (5, f"{key} at the start"), (5, None)], root)
    assert {(r.text, r.n_chars) for r in rows} == {
        ("the key is SECRET and stays secret", 34), (story, len(story)), ("SECRET at the start", 19), (None, None)
    }
    encoded = through(spark, "tokens", [(None, story), (None, None), (5, other), (5, other)], root)
    assert sorted((str(r.doc_id), r.n_tokens > 0) for r in encoded) == [("5", True), ("5", True), ("None", False), ("None", True)]


def test_the_corpus_comes_out_as_token_ids(spark, benchmark):
    texts = ["the keeper walked to the harbour", None, "", "Naïve 42nd boats"]
    rows = through(spark, "tokens", [*enumerate(texts)], benchmark[0])
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    assert {r.doc_id: r.token_ids for r in rows} == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_an_empty_table_stays_empty(spark, benchmark):
    for stage, _ in corpus_pipeline.STAGES:
        assert through(spark, stage, [], benchmark[0]) == []
