"""Token links of texts made up for the test, against an alignment token by token."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm.token_links import BYTE_VOCABULARY, PIECES, product, sparse, token_links

FOLDER = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, row int, pairs string, links int"
FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def byte_letters():
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def expected(texts):
    letters, a_side = byte_letters(), Tokenizer.from_file(os.path.join(FOLDER, BYTE_VOCABULARY))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECES))
    spell_a = lambda i: bytes(letters[c] for c in a_side.id_to_token(i))
    spell_b = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
    found, holders = [], Counter()
    for text in texts:
        a = [(i, spell_a(i)) for i in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, spell_b(i)) for i in b_side.encode(text)] if text else []
        if not text or not b"".join(s for _, s in a) == b"".join(s for _, s in b) == (" " + text).encode():
            found.append(None)
            continue
        groups, overlaps, x, y = [[[], []]], 0, 0, 0
        ends = [np.cumsum([len(s) for _, s in side]).tolist() for side in (a, b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[], []] for _ in common]
        for side, tokens in enumerate((a, b)):
            for (i, _), end in zip(tokens, ends[side], strict=True):
                groups[next(g for g, cut in enumerate(common) if end <= cut)][side].append(i)
        while x < len(a) and y < len(b):
            overlaps += 1
            p, q = ends[0][x], ends[1][y]
            x, y = x + (p <= q), y + (q <= p)
        links = [(i, j) for g in groups for i in g[0] for j in g[1]]
        holders.update(set(links))
        found.append((len(a), len(b), groups, links, overlaps))
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    rows = []
    for f in found:
        if f is None:
            rows.append((0, 0, 0, 0, 0, 0, "", 0))
            continue
        a, b, groups, links, overlaps = f
        said = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        best = sum(holders[p] == most[p[0]] for p in links)
        rows.append((a, b, len(groups), len(links), best, sum(holders[p] for p in links), hashlib.sha256(said.encode()).hexdigest(), overlaps))
    return rows


def texts():
    rng = random.Random(1)
    odd = [None, "", " ", "  two  spaces ", "<|endoftext|> </s> <s> <0x41>", "▁", "\x00", "é" * 40, "\U0001f600你好 " * 5, " " * 70 + "x", "\t\n\r\n", "é ﬁ", "1234567 'll don't"]
    parts = ["straw", "berries", " the", " un", "believ", "able", "\n", "  ", "42", "über", "-", "'s", "日本"]
    return odd + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(60)] + ["again and again"] * 3


@pytest.mark.parametrize("common", [0, 40, 100_000])
def test_links_match_an_alignment_token_by_token(spark, common):
    rows = texts()
    frame = spark.createDataFrame([(i if i % 7 else None, t, i, "x", 1) for i, t in enumerate(rows)], DOCS).repartition(5)
    got = token_links(frame, FOLDER, common).collect()
    key = lambda r: tuple(map(str, r))
    wanted = [(i if i % 7 else None, *e) for i, e in enumerate(expected(rows))]
    assert sorted([(r.doc_id, *(r[f] for f in FIELDS)) for r in got], key=key) == sorted(wanted, key=key)


def test_long_runs_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a" * 300_000), (2, " " * 1_200_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in token_links(frame, FOLDER).collect()}
    assert got[1].n_a > 0 and got[1].n_links >= got[1].n_overlaps >= got[1].n_groups > 0
    assert got[2].n_a > 1_000_000 // 4
    assert token_links(frame.limit(0), FOLDER).count() == 0


def test_sparse_product_matches_dense():
    rng = np.random.default_rng(1)
    left, right = (rng.integers(0, 4, shape) * (rng.random(shape) < 0.3) for shape in ((9, 7), (7, 11)))
    pack = lambda m: sparse(*np.nonzero(m), m[np.nonzero(m)], len(m))
    got = product(pack(left), pack(right))
    dense = np.zeros((9, 11), int)
    dense[got.rows(), got.columns] = got.values
    assert (dense == left @ right).all()
