"""Tree attributions against brute-force Shapley values and the model's own output."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from retentio.plans import explain
from retentio.plans.training import FittedChurnModel


def _path_dependent(t, x, subset):
    def go(j):
        if t["left"][j] < 0:
            return t["value"][j]
        if t["feature"][j] in subset:
            return go(t["left"][j] if explain._goes_left(t, j, x) else t["right"][j])
        left, right = t["left"][j], t["right"][j]
        return (t["cover"][left] * go(left) + t["cover"][right] * go(right)) / t["cover"][j]

    return go(0)


@pytest.mark.parametrize("kind", ["gradient_boosting", "random_forest"])
def test_tree_attributions_equal_brute_force_shapley(spark, tmp_path, kind):
    rng = np.random.default_rng(0)
    X = rng.integers(0, 4, size=(200, 4)).astype(float)
    y = ((X[:, 0] + X[:, 1] * X[:, 2] + rng.normal(size=200)) > 3).astype(float)
    df = spark.createDataFrame([(float(a), Vectors.dense(b)) for a, b in zip(y, X)], ["label", "features"])
    est = GBTClassifier(maxIter=4, maxDepth=3, seed=1) if kind == "gradient_boosting" else RandomForestClassifier(numTrees=4, maxDepth=3, seed=1)
    model = est.fit(df)
    fitted = FittedChurnModel(kind, model, None, ["a", "b", "c", "d"])
    trees, scale, _ = explain.ensemble_trees(spark, fitted, str(tmp_path / "m"))
    for x in X[:4]:
        phi, base = explain.ensemble_shap(trees, scale, x[None, :])
        brute = np.zeros(4)
        for i in range(4):
            others = [k for k in range(4) if k != i]
            for r in range(4):
                for s in itertools.combinations(others, r):
                    w = math.factorial(len(s)) * math.factorial(3 - len(s)) / math.factorial(4)
                    brute[i] += w * sum(scale * t["weight"] * (_path_dependent(t, x, set(s) | {i}) - _path_dependent(t, x, set(s))) for t in trees)
        assert np.allclose(phi[0], brute, atol=1e-12)
        batch, batch_base = explain.ensemble_shap_batch(trees, scale, x[None, :])
        assert np.allclose(batch, phi, atol=1e-12) and batch_base == pytest.approx(base)
        p = model.predictProbability(Vectors.dense(x))[1]
        out = base + phi.sum()
        if kind == "gradient_boosting":
            assert out == pytest.approx(math.log(p / (1 - p)), abs=1e-9)
        else:
            assert out == pytest.approx(p, abs=1e-9)


def test_waterfall_and_top_factors_follow_the_attributions(spark):
    rows = [("c1", f"f{i}", float(i), float((-1) ** i) * i / 10, 0.5) for i in range(12)]
    attr = spark.createDataFrame(rows, "customerID string, feature string, feature_value double, attribution double, base_value double")
    wf = explain.waterfall(attr).orderBy("position").collect()
    assert len(wf) == 10 and wf[-1]["label"] == "other features"
    assert wf[-1]["total_after"] == pytest.approx(0.5 + sum(r[3] for r in rows))
    top = explain.top_factors(attr, None).orderBy("position").collect()
    assert [r["feature"] for r in top] == ["f11", "f10", "f9"]
    assert top[0]["direction"] == "decreases_risk" and top[0]["magnitude"] == "very_high"
    assert top[0]["churn_probability"] is None


@pytest.mark.parametrize("kind", ["gradient_boosting", "random_forest"])
def test_hybrid_rows_are_scored_like_whole_rows(spark, tmp_path, kind):
    rng = np.random.default_rng(1)
    X = rng.integers(0, 4, size=(200, 5)).astype(float)
    y = ((X[:, 0] + X[:, 1] * X[:, 2] + rng.normal(size=200)) > 3).astype(float)
    df = spark.createDataFrame([(float(a), Vectors.dense(b)) for a, b in zip(y, X)], ["label", "features"])
    est = GBTClassifier(maxIter=5, maxDepth=4, seed=1) if kind == "gradient_boosting" else RandomForestClassifier(numTrees=6, maxDepth=5, seed=1)
    fitted = FittedChurnModel(kind, est.fit(df), None, list("abcde"))
    trees, scale, _ = explain.ensemble_trees(spark, fitted, str(tmp_path / "m"))
    x, z, rank = X[:20], X[20:40], np.argsort(rng.random((20, 5)), axis=1)
    outputs = scale * explain.hybrid_outputs(trees, x, z, rank)
    for i, L in itertools.product(range(20), range(6)):
        p = fitted.model.predictProbability(Vectors.dense(np.where(rank[i] < L, x[i], z[i])))[1]
        assert outputs[i, L] == pytest.approx(p if kind == "random_forest" else math.log(p / (1 - p)), abs=1e-9)
