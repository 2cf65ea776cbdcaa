"""Repeated strings and passages against brute force on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import phrase_automata
from cohortlens.llm.phrase_automata import split, without_recurring_passages
from cohortlens.llm.run_length_index import RunLengthIndex, without_repeated_strings
from cohortlens.llm.stretches import CROWD, SNIPPET, cutter, shared_stretches
from cohortlens.llm.tables import keyed_texts

SCHEMA = "doc_id long, text string, anchor string, marks int"


def made_up_texts(seed: int) -> list[tuple]:
    """Random words with copies, edited copies, shared passages, repeated lines and odd rows."""
    rng = random.Random(seed)
    draw = lambda n: " ".join(rng.choice(["the", "of", "naïve", "x", "ouen", "thth", "Größe"]) + rng.choice("abcdefgh") for _ in range(n))
    shared, line = draw(60), draw(12)
    texts = [None, "", " \n\t ", "a", "a" * 700, "ab" * 400, "\x00" * 150 + "z"]
    for _ in range(25):
        texts.append(draw(rng.randint(1, 160)))
        if rng.random() < 0.5:
            own = texts[-1].split(" ")
            own[rng.randrange(len(own))] = "edit"
            texts.append(" ".join(own))
        if rng.random() < 0.4:
            texts.append(draw(rng.randint(0, 9)) + " " + shared + "\n" + draw(30))
        if rng.random() < 0.3:
            texts.append("\n".join([line] * rng.randint(2, 9)))
        if rng.random() < 0.3:
            texts.append(rng.choice(texts))
    ids = rng.sample(range(-50, 500), len(texts))
    return [(i, t, "x", 1) for i, t in zip(ids, texts, strict=True)]


def removed(rows, tokens, length, within):
    """By brute force: per document, its tokens and which of them are covered."""
    first: dict = {}
    docs = sorted((r[0], tokens(r[1] or "")) for r in rows)
    for i, own in docs:
        for s in range(len(own) - length + 1):
            first.setdefault(tuple(own[s : s + length]), (i, s))
    for i, own in docs:
        gone = np.zeros(len(own), bool)
        for s in range(len(own) - length + 1):
            at = first[tuple(own[s : s + length])]
            if at < (i, s) if within else at[0] < i:
                gone[s : s + length] = True
        yield i, own, gone


@pytest.mark.parametrize(("seed", "crowd"), [(1, CROWD), (2, CROWD), (1, 1)])
def test_repeated_strings_match_brute_force(spark, seed, crowd):
    rows = made_up_texts(seed)
    got = {r.doc_id: r for r in without_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(5), crowd=crowd).collect()}
    assert len(got) == len(rows)
    for i, own, gone in removed(rows, str.encode, 100, True):
        kept = bytes(b for b, g in zip(own, gone, strict=True) if not g)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(own), gone.sum(), spans)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize(("seed", "crowd"), [(3, CROWD), (4, CROWD), (3, 1)])
def test_recurring_passages_match_brute_force(spark, seed, crowd):
    rows = made_up_texts(seed)
    got = {r.doc_id: r for r in without_recurring_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), crowd=crowd).collect()}
    assert len(got) == len(rows)
    for i, own, gone in removed(rows, lambda t: t.encode().split(), 50, False):
        kept = b" ".join(w for w, g in zip(own, gone, strict=True) if not g)
        assert (got[i].n_words, got[i].n_removed) == (len(own), gone.sum())
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("remove", [without_repeated_strings, without_recurring_passages])
def test_odd_tables(spark, remove):
    long = " ".join(f"w{i}" for i in range(80))
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, long, None, None), (7, long, None, None), (7, long, None, None)]
    got = sorted(((r.doc_id, r.n_removed > 0) for r in remove(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(7, False), (7, False), (None, True)]


def test_index_walk_recovers_equal_windows():
    texts = [b"abracadabra" * 9, b"xxabracadabraabracadabra", b"", b"q"]
    offsets = np.cumsum([0, *map(len, texts)])
    index = RunLengthIndex.build(np.frombuffer(b"".join(texts), np.uint8), offsets)
    groups = index.matches(10)
    windows, at = {}, 0
    for text in texts:
        for s in range(len(text) - 9):
            windows.setdefault(text[s : s + 10], set()).add(int(groups[at + s]))
        at += len(text) + 1
    assert all(len(g) == 1 for g in windows.values())
    assert len(set.union(*windows.values())) == len(windows)
    assert len(index.run_start) < index.size / 2


def test_matching_statistics_are_the_bytes_shared_with_the_row_before():
    texts = [b"abracadabra" * 5, b"xxabracadabraabracadabra", b"abracadabra", b"", b"abra"]
    index = RunLengthIndex.build(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    suffixes = [t[i:] for t in texts for i in range(len(t) + 1)]
    order = np.argsort(index.rows())
    assert [suffixes[i] for i in order] == sorted(suffixes)
    match = index.matching_statistics()
    for before, own in zip(order, order[1:], strict=False):
        assert max(match[own], 0) == len(os.path.commonprefix([suffixes[before], suffixes[own]]))


def test_crowded_passage_spreads_over_tasks(spark):
    """One passage in every document, with other words around it, is not gathered in one place."""
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(d, " ".join(f"a{d}x{i}" for i in range(40)) + f" {passage} " + " ".join(f"b{d}x{i}" for i in range(40))) for d in range(60)]
    texts = keyed_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    shared = shared_stretches(texts, "word", 50, 8, False, 20).where("crowded and not copied").groupBy("doc_key")
    wanted = shared.agg(F.collect_list(F.struct("anchor", "start", "n", "crowded")).alias("wanted"))
    cut = texts.join(wanted, "doc_key").coalesce(1).mapInArrow(cutter(split, b" ".join, 50, False), SNIPPET)
    sizes = [r["count"] for r in cut.groupBy("anchor").count().collect()]
    assert len(sizes) > 60 and max(sizes) == 1
    got = without_recurring_passages(spark.createDataFrame(rows, "doc_id long, text string"), crowd=20).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(d, 60 if d else 0) for d in range(60)]


def test_more_different_words_than_letters(monkeypatch):
    """A shard with too many words for one automaton gives the same places as a search window by window."""
    rng = random.Random(3)
    passages = [[f"w{i}x{j}" for j in range(30)] for i in range(12)]
    texts = [sum(rng.sample(passages, 3), [f"own{d}"]) for d in range(20)]
    table = pa.table({"doc_key": pa.array(range(20), pa.int64()), "start": pa.array([7] * 20, pa.int32()), "snippet": [" ".join(t) for t in texts]})
    windows = [{tuple(t[i : i + 10]) for i in range(len(t) - 9)} for t in texts]
    expected = sorted((d, 7 + i) for d, t in enumerate(texts) for i in range(len(t) - 9) if any(tuple(t[i : i + 10]) in w for w in windows[:d]))
    for letters in (phrase_automata.LETTERS, 40):
        monkeypatch.setattr(phrase_automata, "LETTERS", letters)
        doc, start = phrase_automata.occurrences(table, 10)
        assert sorted(zip(doc.tolist(), start.tolist(), strict=True)) == expected
