"""Whitening against dense linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlake.llm import whitening as W

RNG = np.random.default_rng(5)
CASES = {
    "offset": RNG.integers(-30, 30, (300, 8)) + 10**9,
    "repeated dimension": np.hstack([RNG.integers(0, 9, (50, 3))] * 2 + [np.full((50, 1), 7)]),
    "fewer rows than dimensions": RNG.integers(0, 99, (4, 10)),
    "one row": np.array([[1, 2, 3]]),
    "equal rows": np.ones((5, 3), int),
    "very unlike scales": RNG.normal(size=(200, 3)) @ np.diag([1e3, 1, 1e-2]),
}


@pytest.mark.parametrize("name", CASES)
def test_components(spark, name):
    rows = CASES[name]
    kind = "long" if rows.dtype.kind == "i" else "double"
    df = spark.createDataFrame([(r.tolist(), i) for i, r in enumerate(rows)], f"embedding array<{kind}>, Whitened int").repartition(3)
    model = W.fit_whitening(df)
    centred = rows - rows.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    kept = variances[::-1] > max(variances[-1], 1e-9) * 1e-12
    want = centred @ directions[:, ::-1][:, kept] / np.sqrt(variances[::-1][kept])
    assert np.allclose(model.variances, variances[::-1][kept], rtol=1e-6)
    assert W.identity_error(df, model) < 1e-6
    found = W.whiten(df, model, "embedding", "white")
    got = np.array([r["white"] for r in sorted(found.collect(), key=lambda r: r[1])]).reshape(len(rows), -1)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-5)


def test_unusable_vectors(spark):
    # Made-up vectors with every kind of gap.
    rows = [([1.0, 2.0],), ([3.0, 5.0],), ([1.0, None],), ([1.0, float("nan")],), ([float("inf"), 0.0],), ([],), (None,), ([1.0],)]
    df = spark.createDataFrame(rows, "embedding array<float>")
    assert sorted(r[0] for r in W.usable(df, "embedding").collect()) == [[1.0, 2.0], [3.0, 5.0]]
    none = W.usable(df.limit(0), "embedding")
    assert none.collect() == [] and W.fit_whitening(none) is None
