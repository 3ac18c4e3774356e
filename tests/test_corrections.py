"""Cases at the edge of what the jobs promise: ties, empty months, large sums, layouts and saved state."""

import random

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from retentio.plans import evaluation, features, policy, profiling, training
from retentio.sources.versioned import committed_versions


def test_profit_steps_are_exact_decimals(spark):
    assert evaluation.PROFIT_GRID[0] == 0.05 and evaluation.PROFIT_GRID[11] == 0.15 and evaluation.PROFIT_GRID[99] == 0.95
    rows = spark.createDataFrame([("v", 0.15, 1), ("v", 0.15, 0), ("v", 0.01, 1)], "model_version string, churn_probability double, churn int")
    steps = {r["step"]: r for r in evaluation.profit_table(rows, ["model_version"]).collect()}
    assert [(steps[i]["tp"], steps[i]["fp"], steps[i]["profit"]) for i in (11, 12)] == [(1, 1, 185.0), (0, 0, 0.0)]


def test_kmeans_runs_until_no_value_moves(spark):
    rng = random.Random(1)
    values = [float(rng.randrange(1000)) for _ in range(300)]
    found = sorted(features.kmeans_centres(spark.createDataFrame([("f", x) for x in values], "feature string, x double"), 5)["f"])
    nearest = [min(range(5), key=lambda k: abs(x - found[k])) for x in values]
    means = [sum(x for x, k in zip(values, nearest) if k == j) / nearest.count(j) for j in range(5)]
    assert found == pytest.approx(means)


def test_contract_value_of_a_very_large_group(spark, monkeypatch):
    rows = spark.range(6_000_000).select(F.lit("One year").alias("Contract"), F.lit(1).alias("churn"), F.lit(70.0).alias("MonthlyCharges"), F.lit(36).alias("tenure"))
    monkeypatch.setattr(profiling, "_current", lambda *_: rows)
    assert profiling.contract_value_estimate(spark, "").first()["ltv_estimate"] == 2520.0


def test_discordant_pairs_match_a_plain_count(spark):
    rng = random.Random(2)
    pairs = [(round(rng.random(), 1), round(rng.random(), 1)) for _ in range(80)]
    want = sum(a2 < a1 and b2 > b1 for a1, b1 in pairs for a2, b2 in pairs)
    assert evaluation.discordant_pairs(spark.createDataFrame(pairs, "a double, b double"), "a", "b").first()[0] == want


def test_rank_correlation_of_equal_scores_is_one(spark, monkeypatch):
    scores = spark.createDataFrame([(f"c{i}", v, i / 10) for i in range(9) for v in ("x", "y")], "customerID string, model_version string, churn_probability double")
    monkeypatch.setattr(evaluation, "latest_scores", lambda *_: scores)
    found = evaluation.score_rank_correlation(spark, data_dir("sf0.001"), "x", "y").first()
    assert (found["spearman_rho"], found["spearman_p"], found["agreement"]) == (pytest.approx(1), pytest.approx(0, abs=1e-9), "high")


def test_too_many_draws_are_an_error():
    assert len(training.draw_params("random_forest", 30, 1)) == 30
    with pytest.raises(ValueError):
        training.draw_params("random_forest", 31, 1)


def test_a_seed_gives_the_same_forest_on_any_layout(spark):
    scores = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for n in ("4", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found = training.random_forest_training(spark, data_dir("sf0.001"), params={"numTrees": 5, "maxDepth": 4})
        scores.append({r["customerID"]: r["churn_probability"] for r in found.collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == pytest.approx(scores[1])


def test_campaigns_are_written_as_new_versions(spark, tmp_path):
    for n in (1, 2):
        found = policy.retention_campaign_allocation(spark, data_dir("sf0.001"), output_path=str(tmp_path))
        assert committed_versions(spark, str(tmp_path)) == list(range(1, n + 1))
        assert found.count() == spark.read.parquet(f"{tmp_path}/v={n}").count() > 0
