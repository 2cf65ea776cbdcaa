"""The other corpus operators, on texts, pages, vectors and credentials made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm.bag_minhash import linked_classes, near_duplicates
from cohortlens.llm.histogram_shards import balanced_shards
from cohortlens.llm.language_id import Model, document_languages, identified, trained
from cohortlens.llm.latent_passages import PASSAGE_WORDS, Terms, corpus_directions, directions_of, leaked_items, pairs, word_hashes
from cohortlens.llm.page_text import main_text, page_texts
from cohortlens.llm.tables import corpus, keyed_texts
from cohortlens.llm.vantage_points import nearest_neighbours

DOCS = "doc_id long, text string, shard string, label int, item_id string"


def docs(spark, texts, first=0):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts, first)], DOCS).repartition(3)


def prose(rng, n, alphabet="abcdefghijklmnop"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n))


def bag(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def classes(texts):
    """The least index that each text is linked to, from comparing all pairs."""
    label = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if a and b and (common := (bag(a) & bag(b)).total()) >= 0.8 * (bag(a).total() + bag(b).total() - common):
                old, new = sorted((label[i], label[j]))[::-1]
                label = [new if x == old else x for x in label]
    return label


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, None, "", "", "one two", "one two", "one"]
    for _ in range(12):
        original = prose(rng, 150).split()
        texts.append(" ".join(original))
        for _ in range(rng.randint(0, 5)):
            copy = list(original)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    got = {r.doc_id: r.class_id for r in near_duplicates(docs(spark, texts)).collect()}
    assert got == dict(enumerate(classes(texts)))


def test_members_of_one_bucket_are_compared_with_each_other(spark):
    """Each text is an edit of the one before, so most are unlike any single leader."""
    rng = random.Random(5)
    texts = []
    for length in (60, 61, 200):
        words = prose(rng, length).split()
        for _ in range(60):
            texts.append(" ".join(words))
            for _ in range(rng.randint(1, 1 + length // 30)):
                words[rng.randrange(length)] = prose(rng, 1)
    signed = spark.createDataFrame([(i, bag(t).total(), [7]) for i, t in enumerate(texts)], "doc_key long, shingles long, buckets array<long>")
    found = linked_classes(signed, keyed_texts(docs(spark, texts)), 0.8, 5)
    got = dict(enumerate(range(len(texts)))) | {r.node: r.label for r in found.collect()}
    assert got == dict(enumerate(classes(texts)))
    assert 3 < len(set(got.values())) < len(texts)


def test_languages_of_held_out_documents(spark, data_dir):
    root = str(data_dir / "sf0.01")
    truth = {r.doc_id: r.lang for r in corpus(spark, root, "documents").collect()}
    got = [r for r in document_languages(spark, root).collect() if r.held_out]
    assert len(got) > 200 and np.mean([truth[r.doc_id] == r.lang_pred for r in got]) > 0.97


def test_languages_of_odd_texts(spark):
    labelled = spark.createDataFrame([(1, "the cat sat", "en"), (2, "le chat noir", "fr"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    texts = [None, "", "123 !?", "the hat", "chats", "日本"]
    got = {r.doc_id: r.lang_pred for r in identified(docs(spark, texts), trained(labelled)).collect()}
    assert [got[i] for i in range(5)] == ["und", "und", "und", "en", "fr"] and got[5] in ("en", "fr")
    assert {r.lang_pred for r in identified(docs(spark, texts), trained(labelled.limit(0))).collect()} == {"und"}


def test_the_whole_of_a_long_unseen_word_counts():
    model = Model.learned([("en", 3, "cat", 5), ("fr", 3, "noi", 5)])
    assert model.languages[model.word_score("cat" * 40 + "noi" * 200).argmax()] == "fr"


def test_benchmark_items_are_found_also_reworded(spark):
    rng = random.Random(2)
    items = [prose(rng, n) + "." for n in (12, 30, 60)]
    words = items[2].split()
    for i in range(5, 45, 8):
        words[i] = "other"
    clean = [prose(rng, 200) for _ in range(40)]
    texts = [clean[0] + " " + items[0].upper(), prose(rng, 33) + "\n" + items[1] + " " + clean[1], " ".join(words), None, "", "a", *clean]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (1, items[1])], "item_id long, text string")
    found = leaked_items(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2)]
    assert leaked_items(docs(spark, texts), benchmark.limit(0)).count() == 0


def test_each_of_many_benchmark_items_is_found(spark):
    """Far more items than one set of directions spans, at all offsets in longer texts."""
    rng = random.Random(8)
    lexicon = prose(rng, 300).split()
    draw = lambda n: " ".join(rng.choices(lexicon, k=n))
    items = [draw(rng.randint(12, 60)) for _ in range(400)]
    texts = [f"{draw(30 + i % 8)} {item} {draw(40)}" for i, item in enumerate(items)]
    found = leaked_items(docs(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.where("shared = 1").collect()} == {(i, i) for i in range(len(items))}


def test_directions_keep_every_product_with_an_item():
    """A text's terms, weighted and projected, are as near to each passage as before the projection."""
    rng = np.random.default_rng(9)
    weights = np.append(rng.uniform(0.1, 5, 900), 0)
    segments = rng.integers(0, 901, (96, 24))
    terms, directions, projected = directions_of(segments, weights)
    exact = np.zeros((96, 901))
    np.add.at(exact, (np.arange(96)[:, None], segments), weights[segments])
    exact /= np.sqrt((exact**2).sum(axis=1, keepdims=True))
    text = rng.choice(terms, 24)
    vector = directions[np.searchsorted(terms, text)].sum(axis=0)
    assert np.allclose(projected @ vector, exact[:, text] @ weights[text], atol=1e-3)
    assert np.allclose((projected**2).sum(axis=1), 1, atol=1e-4)


def test_directions_follow_all_documents(spark):
    """The randomised decomposition equals an exact one of every document's passages, and shapes the search."""
    rng = random.Random(4)
    common, lexicon = prose(rng, PASSAGE_WORDS), prose(rng, 40).split()
    texts = [" ".join(rng.choices(lexicon, k=70)) for _ in range(60)] + [common] * 90 + [None, "", "a"]
    hashes = [word_hashes(t or "") for t in texts]
    joined = [pairs(h, np.array([0, len(h)])) for h in hashes if len(h)]
    vocabulary = np.unique(np.concatenate(joined))
    vocabulary = vocabulary[vocabulary != 0]
    weights = np.append(np.random.default_rng(4).uniform(1, 3, len(vocabulary)), 0)
    exact = []
    for numbers in map(Terms(vocabulary), joined):
        for at in range(0, len(numbers), PASSAGE_WORDS):
            exact.append(np.bincount(numbers[at : at + PASSAGE_WORDS], minlength=len(weights)) * weights)
    exact = np.array([v / np.linalg.norm(v) for v in exact if v.any()])
    latent = corpus_directions(keyed_texts(docs(spark, texts)), spark.sparkContext.broadcast(vocabulary), weights)
    assert np.allclose(latent.T @ latent, np.eye(latent.shape[1]), atol=1e-9)
    leading = np.linalg.svd(exact, full_matrices=False)[2][0]
    assert abs(latent[:, 0] @ leading) > 0.999
    segments = Terms(vocabulary)(joined[0])[None, :PASSAGE_WORDS]
    alone, both = directions_of(segments, weights), directions_of(segments, weights, latent)
    assert alone[1].shape[1] == 1 < both[1].shape[1]
    vector = lambda found: found[1][np.searchsorted(found[0], segments[0])].sum(axis=0)
    assert np.allclose(alone[2] @ vector(alone), both[2] @ vector(both), atol=1e-3)


def test_reworded_items_stay_found_among_many(spark):
    """Items with every sixth word replaced, in texts that share their words."""
    rng = random.Random(12)
    lexicon = prose(rng, 400).split()
    draw = lambda n: rng.choices(lexicon, k=n)
    items = [draw(rng.randint(24, 60)) for _ in range(150)]
    reworded = [[rng.choice(lexicon) if i % 6 == 3 else w for i, w in enumerate(item)] for item in items]
    texts = [" ".join(draw(30 + i % 8) + item + draw(40)) for i, item in enumerate(reworded)]
    found = leaked_items(docs(spark, texts), spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert {(i, i) for i in range(len(items))} <= {(r.doc_id, r.item_id) for r in found.collect()}


@pytest.mark.parametrize("copies", [0, 300])
def test_shards_are_balanced_and_keep_copies_together(spark, copies):
    rng = random.Random(4)
    texts = [None, "", "é", *(prose(rng, rng.randint(1, 40)) for _ in range(1500)), *["same text"] * copies]
    rows = balanced_shards(docs(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = Counter()
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        sizes[r.shard] += r["size"]
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 600
    for shard in range(8):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert len({r.shard for r in rows if texts[r.doc_id] == "same text"}) <= 2
    assert balanced_shards(docs(spark, texts).limit(0)).count() == 0


def test_page_text(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div><div id="cookie-notice">We use</div>
      <article><h1>A &amp; B</h1><p><b>One<br>two   &eacute;<p>Short.</p><form><input>Mail</form><p>x &lt; y</p></article>
      <section class="comments"><p>First!</p></section><aside>More</aside><footer>&copy;</footer></body></html>"""
    assert main_text(page) == "A & B\n\nOne two é\n\nShort.\n\nx < y"
    body = "A long enough paragraph of the page's own text. " * 5
    plain = f"<div><a href=1>a</a> <a href=2>b</a> <a href=3>c</a></div><div><h2>Head</h2><p>{body}</p><p>End.</p></div>"
    assert main_text(plain) == f"Head\n\n{body.strip()}\n\nEnd."
    rows = [(1, None, None, 1), (1, "u", "", 2), (None, "v", "<p>Hi", 3)]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted((r.text, r.n_chars) for r in got) == [("", 0), ("", 0), ("Hi", 2)]


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><body><article><p>Text</article>",
        "<head><title>T</title><p>Text",
        '<p class="ad">Buy<p>Text</p>',
        '<p class="ad">Buy<div><p>Text</p></div>',
        '<ul><li class="menu">Home<ul><li>Sub</ul>More<li>Text</ul>',
        '<div><span class="ad">Buy</div><p>Text</p>',
        '<div><p class="ad">Buy</div><article><p>Text</p></article>',
        '<table><tr><td class="menu">Home<td>Text</table>',
        '<div class="ad"><div>Buy</div>More</div><p>Text</p>',
        '<span class="ad"><span>Buy</span>More</span><p>Text</p>',
    ],
)
def test_excluded_elements_end_where_html_ends_them(page):
    assert main_text(page) == "Text"


@pytest.mark.parametrize("shard_rows", [10_000, 300])
def test_neighbours_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 8)).astype(np.float32)
    vectors[700:1000] = vectors[50]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2050, [0.0] * 8, 0), (2100, [1.0, None] * 4, 0), (2150, [float("nan")] * 8, 0), (2200, [1.0] * 3, 0), (None, [1.0] * 8, 0), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    got: dict = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), shard_rows=shard_rows).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    norms = np.sqrt((exact**2).sum(axis=1))
    assert sorted(got) == list(range(0, 1500, 50))
    for q, found in got.items():
        score = (exact * exact[q]).sum(axis=1) / (norms * norms[q])
        score[q] = -2
        best = np.lexsort((np.arange(len(score)), -score))[:5]
        assert [v for v, _ in found] == best.tolist()
        assert np.allclose([s for _, s in found], score[best], atol=1e-12)


STORY = "The ferry crosses the sound twice a day, in the morning with the post and in the evening with those who work in town."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<div class="nav">Home</div><div class="content has-sidebar"><p>{STORY}</p></div>', STORY),
        (f'<article><header class="entry-header"><h1>Ferry</h1></header><p>{STORY}</p></article>', f"Ferry\n\n{STORY}"),
        (f'<article><h2 class="section-header">Ferry</h2><p>{STORY}</p></article>', f"Ferry\n\n{STORY}"),
        (f'<article><p>{STORY}</p><p class="share-price">Up by two.</p></article>', f"{STORY}\n\nUp by two."),
        (f'<article><a href="1">More</a></article><div><p>{STORY}</p><p>{STORY}</p></div>', f"{STORY}\n\n{STORY}"),
        (f'<article><p>{STORY}</p></article><article class="comment"><p>{STORY} First!</p></article>', STORY),
        (f'<div id="site-header">Home</div><div class="cookie-notice">{STORY}</div><article><p>{STORY}</p></article>', STORY),
    ],
)
def test_names_and_ratios_choose_the_article(page, text):
    assert main_text(page) == text


def test_deeply_nested_pages_take_no_longer_a_tag():
    import time

    start = time.process_time()
    assert main_text("<div><span>" * 100_000 + STORY + "</section></div>" * 50_000) == STORY
    assert time.process_time() - start < 20
