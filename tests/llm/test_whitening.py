"""Whitening against NumPy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from voltcast.llm import whitening


def test_rank_one_updates_follow_the_scatter():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))
    # A constant entry, copies and a single block of one row.
    rows[:, 3], rows[100:200] = 5, rows[7]
    spectrum = whitening.Spectrum.empty(12)
    for start in range(0, 300, 7):
        spectrum.absorb_rows(rows[start:start + 7])
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    assert spectrum.n == 300
    np.testing.assert_allclose(spectrum.axes.T @ spectrum.axes, np.eye(12), atol=1e-12)
    np.testing.assert_allclose((spectrum.axes * spectrum.values) @ spectrum.axes.T, scatter,
                               atol=1e-9 * np.linalg.norm(scatter))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    return (rng.normal(size=(200, 40)) @ rng.normal(size=(40, 40)) / 30).astype(np.float32)


def test_embeddings_are_whitened(spark, tmp_path, vectors):
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    # Missing vectors and entries, entries that are no numbers, and another length are left out.
    odd = [(900, None, 0), (901, [None] + [0.0] * 39, 0), (902, [float("nan")] * 40, 0),
           (903, [float("inf")] + [0.0] * 39, 0), (904, [1.0], 0), (905, [], 0)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    got = whitening.whiten_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 200)
    along = centred @ axes[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert len(got) == 200 * 32
    white = got.whitened.to_numpy().reshape(200, 32)
    np.testing.assert_allclose(white.T @ white / 200, np.eye(32), atol=1e-9)
    np.testing.assert_allclose(np.abs(white), np.abs(along), atol=1e-7)
    np.testing.assert_allclose(got.explained[:32], values[::-1][:32] / values.sum(), rtol=1e-9)
    deviation = ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert (got.deviation.to_numpy()[::32] == deviation).all()
    assert got.identity_error.max() < 1e-9 and set(got.n) == {200}


def test_vectors_without_variance_have_no_components(spark, tmp_path):
    frame = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<float>")
    assert len(whitening.fit(frame, "embedding").variances) == 0
    frame.limit(0).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.whiten_embeddings(spark, str(tmp_path)).count() == 0
