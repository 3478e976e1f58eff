"""Whitening against a plain numpy solution. All vectors are made up."""

import numpy as np
import pytest

from tradelens.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def rotated(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    a = (q * np.array(values, float)) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize(
    "values",
    [np.arange(24, 0, -1.0), [5.0] * 4 + [1.0] * 20, [5, 5 - 1e-12, 5 - 1e-9, 5 - 1e-7] + [0.5] * 20, [1e6, 1e6 - 1e-3, 1.0] + [1e-6] * 21],
    ids=["apart", "equal", "clustered", "wide range"],
)
def test_eigenvectors_are_exact_to_double_precision(values):
    a = rotated(values)
    found, x = eigenvectors(a.astype(np.longdouble))
    assert np.abs(found - values).max() < 1e-14 * values[0]
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 5e-14
    assert np.abs(a @ x - x * found).max() < 1e-14 * values[0]


def test_no_variance_and_no_vectors(spark):
    assert eigenvectors(np.zeros((3, 3), np.longdouble))[0].tolist() == [0, 0, 0]
    same = spark.createDataFrame([(i, [0.5, 0.25], "a") for i in range(3)], SCHEMA)
    assert whiten(same).count() == 0
    assert whiten(same.where("vec_id < 0")).count() == 0
    assert whiten(spark.createDataFrame([(1, None, None), (2, [float("nan"), 1.0], None), (3, [None, 1.0], None), (4, [], None)], SCHEMA)).count() == 0


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="length"):
        whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0], "")], SCHEMA))


@pytest.mark.parametrize("offset", [0.0, 3e6], ids=["centred", "far from zero"])
def test_whitened_vectors_match_numpy(spark, offset):
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(200, 6)) * [9, 7, 5, 3, 1, 1] * 256) / 256 + offset
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    repeats = [(900 + i, vectors[0].tolist(), None) for i in range(50)]
    odd = [(None, vectors[1].tolist(), None), (990, None, None), (991, [float("inf")] * 6, None)]
    table = spark.createDataFrame(rows + repeats + odd, SCHEMA.replace("float", "double")).repartition(5)
    found = whiten(table).collect()
    assert len(found) == 4 * 251

    x = np.unique(np.floor(vectors * 256), axis=0)
    n, mean = len(x), x.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov((x - mean).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    for r in found:
        if r["id"] is None:
            continue
        own = np.floor(vectors[r["id"] if r["id"] < 900 else 0] * 256)
        expected = (own - mean) @ axes[:, r["component"] - 1] / np.sqrt(values[r["component"] - 1])
        assert abs(abs(r["whitened"]) - abs(expected)) < 1e-8
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-9
        total = [int(v) for v in x.astype(int).sum(axis=0)]
        assert int(r["deviation"]) == sum((n * int(c) - t) ** 2 for c, t in zip(own, total, strict=True))
    repeated = {(r["component"], r["whitened"]) for r in found if r["id"] == 0 or (r["id"] or 0) >= 900}
    assert len(repeated) == 4
