import os

import numpy as np
import pytest

from factorlab.llm import jobs, whitening


def brute_force(vectors, k):
    """Deviations and whitened values by NumPy, with Python's integers for the exact part."""
    distinct = sorted(set(map(tuple, vectors)))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array([[n * x - s for x, s in zip(v, sums)] for v in distinct], float) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    top = np.argsort(-variances)[:k]
    rows = np.array([[n * x - s for x, s in zip(v, sums)] for v in vectors], float) / n
    deviations = [sum((n * x - s) ** 2 for x, s in zip(v, sums)) for v in vectors]
    return n, deviations, rows @ directions[:, top] / np.sqrt(variances[top]), variances[top] / variances.sum()


def check(rows, vectors, k):
    n, deviations, white, explained = brute_force(vectors, k)
    got = np.array([r.whitened for r in rows])
    signs = np.sign((got * white).sum(axis=0))
    assert [(r.n, int(r.deviation)) for r in rows] == [(n, d) for d in deviations]
    np.testing.assert_allclose(got, white * signs, atol=1e-9)
    np.testing.assert_allclose(rows[0].explained, explained, rtol=1e-9)
    assert rows[0].identity_error < 1e-9


def test_whitening_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50 + 1_000_000).astype(int).tolist()
    vectors += [vectors[0]] * 200  # repeats count once
    df = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "vec_id long, x array<long>, whitened string").repartition(7)
    check(whitening.whiten(df, 4).orderBy("vec_id").collect(), vectors, 4)


def test_vectors_without_variance_and_unusable_ones(spark):
    nan, inf = float("nan"), float("inf")
    raw = [(1, [0.5, 1.0]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [inf, 0.0]), (6, [0.5, 1.0])]
    usable = whitening.usable_vectors(spark.createDataFrame(raw, "vec_id long, embedding array<float>"))
    grid = usable.select("vec_id", whitening.on_grid(usable.embedding).alias("x"))
    assert sorted(map(tuple, grid.collect())) == [(1, [1_000_032, 1_000_064]), (6, [1_000_032, 1_000_064])]
    assert sorted((r.vec_id, r.n, r.deviation, r.whitened) for r in whitening.whiten(grid).collect()) == [(1, 1, 0, []), (6, 1, 0, [])]
    assert whitening.whiten(grid.limit(0)).collect() == []
    with pytest.raises(ValueError, match="different lengths"):
        whitening.whiten(spark.createDataFrame([(1, [1]), (2, [1, 2])], "vec_id long, x array<long>"))


def test_components_of_a_folder(spark, test_data_root):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(test_data_root, "odd", "embeddings.parquet"))
    usable = [(i, v) for i, v in zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()) if v and None not in v and np.isfinite(v).all()]
    vectors = [np.floor(64 * np.array(v, float)).astype(int) + 1_000_000 for _, v in usable]
    n, deviations, white, explained = brute_force([v.tolist() for v in vectors], 16)
    want = {(i, k + 1): (n, d, abs(w[k]), explained[k]) for (i, _), d, w in zip(usable, deviations, white) for k in range(16)}
    got = {(r.vec_id, r.component): (r.n, r.deviation, abs(r.whitened), r.explained)
           for r in jobs.whitened_embeddings(spark, os.path.join(test_data_root, "odd")).collect()}
    assert got.keys() == want.keys()
    np.testing.assert_allclose([got[k] for k in want], list(want.values()), atol=1e-9)
