"""Eigenpairs against a dense solver, and whitening against plain numpy on small vectors."""

from __future__ import annotations

import numpy as np

from ledgerlab.llm import jobs, whitening


def test_leading_eigenpairs_of_every_kind_of_matrix():
    rng = np.random.default_rng(1)
    for d in (1, 2, 3, 8, 40):
        samples = rng.standard_normal((d + 5, d))
        low_rank = rng.standard_normal((max(d // 2, 1), d))
        for matrix in (samples.T @ samples, low_rank.T @ low_rank, 2.0 * np.eye(d), np.diag([3.0] + [1.0] * (d - 1))):
            values, vectors = whitening.leading_eigenpairs(matrix, 4)
            exact = np.linalg.eigvalsh(matrix)[::-1]
            assert len(values) == min(4, int((exact > 1e-9).sum()))
            assert np.allclose(values, exact[:len(values)], rtol=1e-12)
            assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11 * np.trace(matrix))
            assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
            shift = float(rng.uniform(0, exact[0]))
            assert whitening.count_above(matrix, shift) == int((exact > shift).sum())
    assert len(whitening.leading_eigenpairs(np.zeros((3, 3)), 4)[0]) == 0


def write(spark, tmp_path, rows):
    folder = str(tmp_path)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, place int").write.parquet(
        f"{folder}/embeddings.parquet")
    return folder


def test_whitened_embeddings_equal_numpy(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((60, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]
    rows = [(i, v.tolist(), "old", 0) for i, v in enumerate(vectors)]
    bad = [None, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("-inf")]]
    rows += [(100, vectors[0].tolist(), None, None), (None, vectors[1].tolist(), None, None)]
    rows += [(200 + i, v, None, None) for i, v in enumerate(bad)]
    out = jobs.whitened_embeddings(spark, write(spark, tmp_path, rows)).collect()
    x = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / 60)
    expected = centred @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(out) == 62 * 4 and {r.n for r in out} == {60}
    found = np.zeros((60, 4))
    for r in out:
        if r.vec_id is not None and r.vec_id < 60:
            found[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == int(((60 * x[r.vec_id] - x.sum(axis=0)) ** 2).sum())
            assert np.isclose(r.explained, values[::-1][r.component - 1] / values.sum(), rtol=1e-9)
            assert r.identity_error < 1e-9
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)
    copy = sorted(r.whitened for r in out if r.vec_id == 100)
    assert copy == sorted(found[0].tolist())


def test_whitening_without_variance_or_rows(spark, tmp_path):
    equal = [(i, [1.0, 2.0], None, None) for i in range(3)]
    assert jobs.whitened_embeddings(spark, write(spark, tmp_path / "equal", equal)).count() == 0
    assert jobs.whitened_embeddings(spark, write(spark, tmp_path / "none", [])).count() == 0
    # The second vector is shorter and ends in a zero.
    ragged = [(1, [1.0, 2.0], None, None), (2, [1.0], None, None), (3, [], None, None)]
    out = jobs.whitened_embeddings(spark, write(spark, tmp_path / "ragged", ragged)).collect()
    assert len(out) == 6 and {r.n for r in out} == {3}
