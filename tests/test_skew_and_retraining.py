"""Joins on dominating keys, counts of very late rows and the promotion of refitted models; all rows are made up."""

import datetime as dt

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from retentio.operators.skew import frequent_keys, join_unique
from retentio.plans import retraining
from retentio.sources.tables import SCORE_LOG, Tables
from retentio.sources.versioned import committed_versions
from retentio.streaming.score_stream import streaming_risk_tier_counts


@pytest.mark.parametrize("how", ["left", "inner"])
def test_a_key_with_half_the_rows_is_joined_like_any_other(spark, how):
    rows = spark.range(6000).select("id", F.expr("CASE WHEN id % 2 = 0 THEN 'monitor' WHEN id % 9 = 0 THEN NULL ELSE concat('c', id) END").alias("k"))
    table = spark.createDataFrame([("monitor", 1), ("c1", 2), ("c5001", 3), ("unused", 4)], "k string, v int")
    frequent = frequent_keys(rows, "k")
    assert frequent == ["monitor"]
    found = join_unique(rows, table, "k", frequent, how)
    want = rows.join(table, "k", how)
    assert found.columns == want.columns
    assert sorted(found.collect(), key=lambda r: r["id"]) == sorted(want.collect(), key=lambda r: r["id"])
    assert join_unique(rows, table, "k", [], how).count() == want.count()


def test_rows_count_however_late_they_arrive(spark, tmp_path):
    def log(name, rows):
        rows = [(i, "c", "v", p, 0.5, "api", at, at, 1) for i, p, at in rows]
        spark.createDataFrame(rows, SCORE_LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/score_log.parquet")

    day = dt.datetime(2026, 3, 1, 12, 30)
    log("t", [(1, 0.2, day), (2, 0.9, day), (2, 0.9, day)])
    counts = lambda: {(r["window_start"].month, r["risk_tier"]): (r["n_requests"], r["mean_probability"]) for r in streaming_risk_tier_counts(spark, f"{tmp_path}/t", f"{tmp_path}/out").collect()}
    assert counts() == {(3, "low"): (1, 0.2), (3, "high"): (1, 0.9)}
    log("t", [(3, None, day + dt.timedelta(days=60)), (2, 0.9, day)])
    log("t", [(4, 0.4, day - dt.timedelta(days=50)), (5, 0.1, day), (3, None, day + dt.timedelta(days=60))])
    assert counts() == {(3, "low"): (2, pytest.approx(0.15)), (3, "high"): (1, 0.9), (4, "unknown"): (1, None), (1, "medium"): (1, 0.4)}


def test_only_a_better_refit_is_promoted(spark, tmp_path):
    assert retraining.beats(0.8, None) and retraining.beats(0.8, 0.7)
    assert not retraining.beats(0.7, 0.7) and not retraining.beats(None, None)
    tables = Tables(spark, data_dir("sf0.01"))
    root = str(tmp_path)
    assert retraining.refit_and_promote(tables, "2026-05-01", "no such version", root)
    assert committed_versions(spark, f"{root}/champion") == [1]
    # The same refit again is no better than the champion it became.
    assert not retraining.refit_and_promote(tables, "2026-05-01", "no such version", root)
    assert committed_versions(spark, f"{root}/champion") == [1]
