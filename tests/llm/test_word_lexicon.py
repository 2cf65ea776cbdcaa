"""Encoding against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from cohortlens.llm.word_lexicon import VOCABULARY, WordBPE, compiled, encoded, looked_up

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
ODD = [
    None, "", "  \n", "Hello World's we'll 42nd", "<|endoftext|> a<|startoftext|>b<|end", "naïve Größe İstanbul ΑΣ ΟΔΟΣ. Ⅷ½²",
    "étude ẛ̣ ﬁn", "日本語のテキスト、123", "👩‍👩‍👧 ok…", "a b\u0085c d\x1ce\x00f", "x" * 5000, "aB" * 300 + "'ll", "'S 'T don'T", "المدرسة ١٢٣", "हिन्दी", "!!!???'s",
]


def texts() -> list[str | None]:
    rng = random.Random(5)
    letters = "aeioutnsrhlABC'’  \n.,!0 9éßΣσ́ǅ½ᲀ中"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 300))) for _ in range(300)]


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_same_ids_and_decoded_text_as_the_library(spark, lexicon_words):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    library = Tokenizer.from_file(PATH)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = {r.doc_id: r for r in encoded(docs, PATH, lexicon_words).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids), text
        assert got[i].ids_sha256 == sha(" ".join(map(str, ids))), text
        assert got[i].decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False)), text


def test_lexicon_shares_suffixes_and_finds_only_its_words():
    words = {w: [i, i + 1][: i % 3] or [7] for i, w in enumerate(["walking", "talking", "walked", "talked", "é", "a", "ab"])}
    lexicon = compiled(words)
    assert len(lexicon["final"]) < len({w[:i] for w in words for i in range(len(w) + 1)})
    other = ["", "walk", "walkingx", "b", "zz"]
    assert looked_up(lexicon, [*words, *other]) == [*words.values(), *[None] * len(other)]


def test_long_pieces_merge_like_short_ones():
    with open(PATH, encoding="utf-8") as file:
        bpe = WordBPE(file.read())
    word = "internationalisation" * 4
    symbols = [bpe.letters[b] for b in word.encode()]
    symbols[-1] += "</w>"
    assert [bpe.ids[s] for s in bpe.merge_long(symbols)] == bpe.merge(word)


def test_empty_table(spark):
    assert encoded(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
