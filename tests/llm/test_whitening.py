"""Whitened embeddings against numpy."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import whitening

NAN, INF = float("nan"), float("inf")


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "k") for i, v in enumerate(vectors)], "vec_id long, vector array<bigint>, n string")


@pytest.mark.parametrize("by_count", [True, False])
def test_matches_numpy(spark, by_count):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    x[100:200] = x[7]
    rows = {r.vec_id: r for r in whitening.whiten(frame(spark, [*x.tolist(), None, [1, 2], [None] * 6, []]), 4, by_count).collect()}
    assert sorted(rows) == list(range(300))
    fit = x if by_count else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    white = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([rows[i].whitened for i in range(300)])
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-8)
    assert np.allclose(rows[0].explained, values[::-1][:4] / values.sum()) and rows[0].identity_error < 1e-9
    assert [rows[i].deviation for i in (0, 7, 299)] == [int(((n * x[i] - sums) ** 2).sum()) for i in (0, 7, 299)]
    assert {r.n for r in rows.values()} == {n}


def test_deviation_beyond_a_long_stays_exact(spark):
    rows = whitening.whiten(frame(spark, [[2**39, 0], [-(2**39), 1], [5, 5]])).collect()
    x = [[2**39, 0], [-(2**39), 1], [5, 5]]
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: r.deviation for r in rows} == {i: Decimal(sum((3 * a - s) ** 2 for a, s in zip(v, sums))) for i, v in enumerate(x)}


def test_equal_vectors_have_no_components(spark):
    rows = whitening.whiten(frame(spark, [[1, 2]] * 3)).collect()
    assert [(r.whitened, r.explained, r.deviation, r.n) for r in rows] == [([], [], 0, 3)] * 3


def test_empty_table(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, [None])).count() == 0


def test_whole_vectors(spark):
    cases = [[0.5, -0.01], [1.0, None], [NAN, 1.0], [INF, 1.0], None, [1e300, 0.0], []]
    rows = spark.createDataFrame([(c,) for c in cases], "v array<double>").select(whitening.whole_vector(F.col("v"), 64, 10)).collect()
    assert [r[0] for r in rows] == [[42, 9], None, None, None, None, None, []]
