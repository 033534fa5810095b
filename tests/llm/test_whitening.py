"""Whitening against plain whole-number sums and numpy's own decomposition."""

import math

import numpy as np
import pytest

from loglens.llm.whitening import cross_products, fit_whitening, identity_error, whiten, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def whole(vector):
    return [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector]


@pytest.mark.parametrize("scale", [1, 1 << 20, 1 << 42])
def test_cross_products_are_exact(scale):
    x = np.random.default_rng(3).integers(-scale, scale + 1, (131, 5))
    ones = np.column_stack((np.ones(len(x), int), x)).astype(object)
    assert (cross_products(x) == np.triu(ones.T @ ones)).all()


def test_whitened_rows_against_numpy(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [1.0] * 5 + [None], [math.nan] + [0.0] * 5, [math.inf] * 6, [1.0, 2.0], []]
    rows = [(i if i % 9 else None, v, 0) for i, v in enumerate([*vectors, vectors[0], *odd])]
    path = str(tmp_path / "embeddings.parquet")
    spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS vector").repartition(4).write.parquet(path)
    got = whitened_embeddings(spark, str(tmp_path)).collect()

    x = np.array([whole(v) for v in [*vectors, vectors[0]]], object)
    n, sums = len(x), x.sum(axis=0)
    deviation = sorted(((n * x - sums) ** 2).sum(axis=1).tolist())
    centred = (x - sums / n).astype(float)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == n * 6 and {r.n for r in got} == {n}
    assert max(r.identity_error for r in got) < 1e-9
    for k in range(1, 7):
        mine = [r for r in got if r.component == k]
        assert sorted(r.deviation for r in mine) == deviation
        assert mine[0].explained == pytest.approx(variances[-k] / variances.sum())
        expected = centred @ axes[:, -k] / np.sqrt(variances[-k])
        one = next(r.whitened for r in mine if r.vec_id == 1)
        expected *= np.sign(one * expected[1])
        assert np.allclose(sorted(r.whitened for r in mine), sorted(expected), atol=1e-8)


def test_far_entries_equal_vectors_and_no_rows(spark):
    far = spark.createDataFrame([(1, [3e38, 0.0], 0), (2, [-3e38, 1.0], 0), (3, [0.0, 5.0], 0)], SCHEMA)
    model = fit_whitening(far)
    assert [r.whitened for r in whiten(far, model).collect()][0][0] != 0 and model.count == 3
    same = spark.createDataFrame([(1, [2.0, 1.0], 0)] * 4, SCHEMA)
    rows = whiten(same, fit_whitening(same))
    assert [(r.deviation, r.whitened) for r in rows.collect()] == [(0, [])] * 4 and identity_error(rows) == 0
    assert whiten(far.limit(0), fit_whitening(far.limit(0))).count() == 0
