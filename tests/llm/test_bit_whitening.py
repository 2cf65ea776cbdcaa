"""Whitening of vectors made up for the test, against covariances computed from all rows at once."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from cohortlens.llm.bit_whitening import ORIGIN, SCALE, embedding_whitening, identity_error, scatter, whitened_vectors

VECTORS = "vec_id long, embedding array<float>, label int, whitened string, n int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], VECTORS).repartition(5)


@pytest.mark.parametrize("spread", [1, 90, 1 << 20, 1 << 43])
def test_bit_planes_give_exact_products(spread):
    rows = np.random.default_rng(1).integers(-spread, spread, (131, 5))
    rows[:, 2] = 7
    wide = rows.astype(object)
    assert (scatter(rows) == wide.T @ wide).all()


def test_whitened_vectors_match_plain_linear_algebra(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = list(enumerate(good.tolist())) + [(None, good[0].tolist()), (3, good[3].tolist())] + [(9000 + i, v) for i, v in enumerate(odd)]
    result, model = whitened_vectors(table(spark, rows), 4)
    x = np.floor(SCALE * np.vstack([good, good[0], good[3]]).astype(np.float64)).astype(np.int64) + ORIGIN
    n = len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviations = [sum(int(n * a - s) ** 2 for a, s in zip(r, x.sum(axis=0), strict=True)) for r in x]
    got = result.collect()
    assert len(got) == n and model.n == n
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    by_id = {r.vec_id: r for r in got}
    signs = np.sign(np.array(by_id[1].whitened) * expected[1])
    for i in range(len(good)):
        assert np.allclose(np.array(by_id[i].whitened) * signs, expected[i], atol=1e-8)
        assert int(by_id[i].deviation) == deviations[i]
    assert by_id[None].whitened == by_id[0].whitened
    assert identity_error(result, model) < 1e-9


def test_deviations_of_far_vectors_are_exact(spark):
    vectors = [[1e30, 0.5], [-3e9, 1.0], [2.0, -1e9], [0.0, 0.0]]
    result, model = whitened_vectors(table(spark, enumerate(vectors)))
    x = [[int(min(max(np.floor(Fraction(float(np.float32(c))) * SCALE), -(1 << 44)), 1 << 44)) for c in v] for v in vectors]
    sums = [sum(c) for c in zip(*x, strict=True)]
    assert {r.vec_id: int(r.deviation) for r in result.collect()} == {i: sum((4 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for i, v in enumerate(x)}


def test_constant_dimensions_and_empty_tables(spark):
    result, model = whitened_vectors(table(spark, [(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])]))
    rows = {r.vec_id: r.whitened for r in result.collect()}
    assert abs(rows[1][0]) == pytest.approx(1.5**0.5) and [r[1] for r in rows.values()] == [None] * 3
    assert identity_error(result, model) < 1e-9
    single, _ = whitened_vectors(table(spark, [(1, [1.0, 5.0])]))
    assert [(r.whitened, int(r.deviation)) for r in single.collect()] == [([None, None], 0)]
    for rows in ([], [(1, None)]):
        nothing, model = whitened_vectors(table(spark, rows))
        assert nothing.count() == 0 and model is None


def test_job_returns_a_row_per_vector_and_component(spark, scratch):
    rng = np.random.default_rng(3)
    table(spark, enumerate(rng.normal(size=(200, 40)).tolist())).write.parquet(f"{scratch}/embeddings.parquet")
    rows = embedding_whitening(spark, scratch).collect()
    assert len(rows) == 200 * 32 and {r.component for r in rows} == set(range(1, 33))
    assert all(r.n == 200 and r.deviation == int(r.deviation_exact) and r.identity_error < 1e-9 for r in rows)
    shares = {r.component: r.explained for r in rows}
    assert sorted(shares.values(), reverse=True) == [shares[c] for c in range(1, 33)]
