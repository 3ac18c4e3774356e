"""Hand-worked cases, brute-force comparisons and laws for the operators."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from retentio.functions.columns import clean_text, digamma_int, hash_unit, plain_decimal, risk_tier
from retentio.operators.ranking import exact_quantiles, ranged_quantiles, running_sum
from retentio.plans import evaluation, features, information, policy, profiling, training
from retentio.sources.tables import RETENTION_POLICIES, SUBSCRIBER_EXTRACTS


# Three offers made up for the tests, in tie-break order.
def _catalogue(spark):
    rows = [
        ("gift_card", 1, "gift_card", "a gift card", "fixed", None, None, 8.0, 0.05, ["medium", "high"], 0, 60),
        ("half_price", 2, "half_price", "half price for two months", "percentage_of_charges", 0.5, 2, None, 0.3, ["medium", "high"], 4, 60),
        ("new_router", 3, "new_router", "a new router", "fixed", None, None, 50.0, 0.4, ["high"], 10, 60),
    ]
    return spark.createDataFrame(rows, RETENTION_POLICIES)


@pytest.mark.parametrize(
    "p,m,t,tier,pol,cost,roi",
    [
        (0.3, 70.0, 12, "low", "no_action", None, 0.0),
        (0.6, 70.0, 12, "medium", "half_price", 70.0, 434.0),
        (0.8, 70.0, 3, "high", "gift_card", 8.0, 76.0),
        (0.8, 70.0, 9, "high", "half_price", 70.0, 434.0),
        (0.8, 70.0, 10, "high", "new_router", 50.0, 622.0),
        (0.8, 70.0, 61, "high", "no_action", None, 0.0),
        (0.5, 10.0, 12, "medium", "half_price", 10.0, 62.0),
    ],
)
def test_best_offer_cases(spark, p, m, t, tier, pol, cost, roi):
    rows = spark.createDataFrame([("c1", p, m, t)], "customerID string, churn_probability double, MonthlyCharges double, tenure int")
    rows = rows.withColumn("risk_tier", risk_tier("churn_probability"))
    got = policy.best_offer(rows, _catalogue(spark)).first()
    assert got["risk_tier"] == tier
    assert got["policy_id"] == pol
    assert (got["cost"] is None and cost is None) or float(got["cost"]) == cost
    assert float(got["roi"]) == roi


def test_budget_walk_skips_offers_that_no_longer_fit(spark):
    costs = [30, 30, 15, 30, 5]
    rows = [(f"c{i}", 0.9, "high", "x", float(c), float(100 - i)) for i, c in enumerate(costs)]
    best = spark.createDataFrame(rows, "customerID string, churn_probability double, risk_tier string, policy_id string, c double, r double")
    best = best.select("customerID", "churn_probability", "risk_tier", "policy_id", F.col("c").cast("decimal(12,2)").alias("cost"),
                       F.col("r").cast("decimal(12,2)").alias("roi"))
    taken = [r["customerID"] for r in policy.allocate(best, 50.0, 20).orderBy("rank").collect()]
    assert taken == ["c0", "c2", "c4"]


def test_half_cent_costs_round_half_up(spark):
    cat = spark.createDataFrame(
        [("p", 1, "p", "d", "percentage_of_charges", 0.05, 6, None, 0.1, ["high"], 0, 72)], RETENTION_POLICIES
    )
    rows = spark.createDataFrame([("c1", 0.9, 70.35, 10)], "customerID string, churn_probability double, MonthlyCharges double, tenure int")
    got = policy.best_offer(rows.withColumn("risk_tier", risk_tier("churn_probability")), cat).first()
    assert float(got["cost"]) == 21.11  # 70.35 x 0.05 x 6 = 21.105


# Subscribers made up for the tests: a null tenure, stray spaces, an unseen contract, a new customer without a total.
FIXTURE = [
    ("A1", "Male", 1, "No", "No", None, "Yes", "No", "Fiber optic", "No", "No", "No", "No", "No", "No", "Month-to-month", "Yes", "Electronic check", 80.0, "", "No"),
    ("A2", " Female", 0, "Yes", "Yes ", 9, "Yes", "Yes", "Fiber optic ", "No", "Yes", "No", " No", "Yes", "Yes", "Month-to-month", "Yes", "Mailed check", 90.0, "800.00", "Yes"),
    ("A3", "Female", 0, "No", "No", 24, "Yes", "No", "DSL", "Yes", "Yes", "Yes", "Yes", "No", "No", "Three year", "No", "Electronic check", 60.0, "1500.00", "No"),
    ("A4", "Male", 0, "No", "No", 0, "No", "No phone service", "DSL", "No", "No", "No", "No", "No", "No", "Two year", "No", "Mailed check", 25.0, " ", "No"),
]


def _fixture_extracts(spark):
    import datetime as dt

    cols = [f.name for f in SUBSCRIBER_EXTRACTS.fields if f.name not in ("extract_month", "loaded_at", "source_file")]
    rows = [dict(zip(cols, r)) for r in FIXTURE]
    for r in rows:
        r.update(extract_month=dt.date(2026, 1, 1), loaded_at=dt.datetime(2026, 2, 1), source_file="fixture")
    return spark.createDataFrame([tuple(r[f.name] for f in SUBSCRIBER_EXTRACTS.fields) for r in rows], SUBSCRIBER_EXTRACTS)


def test_engineered_features_of_odd_subscribers(spark):
    base = features.feature_base(_fixture_extracts(spark)).orderBy("customerID").collect()
    column = lambda name: [r[name] for r in base]
    assert column("service_count") == [1, 5, 5, 0]
    assert column("no_sticky_count") == [4, 3, 0, 4]
    assert column("repaired") == [False, False, False, True]
    assert column("total_charges") == [None, 800.0, 1500.0, 25.0]
    assert column("charges_per_tenure") == [None, 9.0, 2.4, 25.0]
    assert column("charge_risk_score") == [None, 9.0, 0.0, 0.0]
    assert column("total_charges_ratio") == [None, pytest.approx(800 / 811), pytest.approx(1500 / 1441), 25.0]
    assert column("fiber_unprotected") == [1, 1, 0, 0]
    assert column("highest_risk") == [0, 1, 0, 0]  # an unknown tenure isn't an early one
    assert column("overloaded_monthly") == [0, 1, 0, 0]
    assert column("echeck_monthly") == [1, 0, 0, 0]


def test_encoder_state_roundtrip_and_finite(spark, tmp_path):
    base = features.feature_base(_fixture_extracts(spark))
    state = features.fit_encoder(base)
    state.save(spark, str(tmp_path / "enc"))
    again = features.EncoderState.load(spark, str(tmp_path / "enc"))
    assert again == state
    long = features.encode_long(base, again).collect()
    assert len(long) == len(FIXTURE) * len(state.feature_names())
    assert all(r["value"] is not None and math.isfinite(r["value"]) for r in long)


def test_text_cleaning_and_decimal_reading(spark):
    df = spark.createDataFrame([(" Fiber optic\t",), (" yes ",), ("1,234.50",), (" 12.5 ",), ("NA",), ("",)], "v string")
    got = df.select(clean_text("v").alias("c"), plain_decimal("v").alias("d")).collect()
    assert got[0]["c"] == "Fiber optic" and got[1]["c"] == "yes"
    assert [r["d"] for r in got[2:]] == [None, 12.5, None, None]


def test_hash_unit_matches_md5(spark):
    import hashlib

    v = spark.range(1).select(hash_unit("42:", F.lit("0001-ABCDE")).alias("h")).first()["h"]
    assert v == int(hashlib.md5(b"42:0001-ABCDE").hexdigest()[:8], 16)


def test_digamma_against_harmonic_numbers(spark):
    got = spark.range(1, 40).select("id", digamma_int(F.col("id")).alias("psi")).collect()
    for r in got:
        n = int(r["id"])
        assert r["psi"] == pytest.approx(-0.5772156649015329 + sum(1.0 / k for k in range(1, n)), abs=1e-10)


def test_xor_information(spark):
    rows = [(a, b, a ^ b) for a in (0, 1) for b in (0, 1)]
    df = spark.createDataFrame(rows, "a int, b int, y int")
    feats = {"a": F.col("a"), "b": F.col("b")}
    m = information.pair_measures(information.pair_counts(df, feats, F.col("y")), information.single_counts(df, feats, F.col("y"))).first()
    ln2 = math.log(2)
    assert m["mi_a"] == pytest.approx(0) and m["mi_b"] == pytest.approx(0)
    assert m["cmi_a_given_b"] / ln2 == pytest.approx(1) and m["interaction"] / ln2 == pytest.approx(1)


def test_cramers_v_with_yates_on_a_2x2_table(spark):
    rows = [(0, 0)] * 10 + [(0, 1)] * 5 + [(1, 0)] * 5 + [(1, 1)] * 10
    df = spark.createDataFrame(rows, "a int, b int")
    v = {(r["feature_a"], r["feature_b"]): r["cramers_v"] for r in profiling.cramers_v_table(df, {"a": F.col("a"), "b": F.col("b")}).collect()}
    n, chi2 = 30, 2.1333333333
    phi2 = max(0, chi2 / n - 1 / (n - 1))
    rc = 2 - 1 / (n - 1)
    assert v[("a", "b")] == pytest.approx(math.sqrt(phi2 / (rc - 1)), rel=1e-6)
    assert v[("a", "b")] == v[("b", "a")]


@pytest.mark.parametrize("n_ranges", [1, 4, 16])
def test_running_sum_ranges_equal_a_plain_window(spark, n_ranges):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(x), int(i)) for i, (g, x) in enumerate(zip(rng.integers(0, 3, 500), rng.normal(size=500).round(2)))]
    df = spark.createDataFrame(rows, "g int, x double, id int")
    got = running_sum(df, ["g"], ["x", "id"], {"c": F.lit(1), "s": F.col("x")}, n_ranges=n_ranges).collect()
    by = {}
    for g, x, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        c, s = by.get(g, (0, 0.0))
        by[g] = (c + 1, s + x)
        match = [r for r in got if r["id"] == i][0]
        assert match["c"] == c + 1 and match["s"] == pytest.approx(s + x)


def test_exact_quantiles_both_paths_match_numpy(spark):
    rng = np.random.default_rng(5)
    vals = rng.integers(0, 50, 301).astype(float)
    df = spark.createDataFrame([("f", float(v)) for v in vals] + [("f", None)], "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    for q in (exact_quantiles(df, ["g"], "x", probs), ranged_quantiles(df, ["g"], "x", probs, n_ranges=8)):
        got = {r["q"]: r["value"] for r in q.collect()}
        for p in probs:
            assert got[p] == pytest.approx(float(np.quantile(vals, p)))


def test_knn_mutual_information_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    y = rng.integers(0, 2, 300)
    x = np.round(rng.normal(size=300) + y, 1)
    long = spark.createDataFrame([("f", f"id{i}", int(y[i]), float(x[i])) for i in range(300)], "feature string, id string, y int, x double")
    got = information.knn_mi(long, k=5).first()["mi_nats"]
    u = long.withColumn("x", F.col("x") + F.lit(information.JITTER) * ((hash_unit("42:knn:", F.concat_ws(":", "feature", "id")).cast("double") / 4294967296.0) * 2 - 1)).toPandas()
    xs, ys = u.x.values, u.y.values

    def psi(v):
        return np.array([-0.5772156649015329 + sum(1.0 / k for k in range(1, int(n))) for n in v])

    ks, ncs, ms = [], [], []
    for i in range(len(xs)):
        same = xs[ys == ys[i]]
        k = min(5, len(same) - 1)
        d = np.sort(np.abs(same - xs[i]))[k]
        ks.append(k), ncs.append(len(same)), ms.append((np.abs(xs - xs[i]) < d).sum())
    want = max(0.0, psi([len(xs)])[0] + psi(ks).mean() - psi(ncs).mean() - psi(ms).mean())
    assert got == pytest.approx(want, abs=1e-9)


def test_knn_mutual_information_does_not_depend_on_chunks(spark):
    rng = np.random.default_rng(12)
    y = (rng.random(400) < 0.1).astype(int)
    values = {"ties": np.round(rng.normal(size=400) + y, 1), "gap": rng.normal(size=400) + 50 * rng.integers(0, 2, 400)}
    rows = [(f, f"id{i}", int(y[i]), float(x[i])) for f, x in values.items() for i in range(400)]
    long = spark.createDataFrame(rows, "feature string, id string, y int, x double")
    whole, chunks = ({r["feature"]: r["mi_nats"] for r in information.knn_mi(long, chunk_rows=n).collect()} for n in (1000, 30))
    assert len(whole) == 2 and chunks == pytest.approx(whole, abs=1e-12)


def test_discordant_pairs_and_tau(spark):
    rng = np.random.default_rng(2)
    a = np.round(rng.random(200), 2)
    b = np.round(a + rng.normal(scale=0.3, size=200), 1)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    got = evaluation.discordant_pairs(df, "a", "b").first()["n_discordant"]
    want = sum(1 for i in range(200) for j in range(200) if a[j] < a[i] and b[j] > b[i])
    assert got == want


def test_auc_ties_count_half(spark):
    rows = [("v", 1, 0.8), ("v", 0, 0.8), ("v", 1, 0.9), ("v", 0, 0.1)]
    df = spark.createDataFrame(rows, "model_version string, churn int, churn_probability double")
    assert evaluation.auc_table(df, ["model_version"]).first()["roc_auc"] == pytest.approx((1 + 1 + 1 + 0.5) / 4)


def test_class_quotas():
    assert training.class_quotas({0: 529, 1: 157}, 0.2) == {0: 106, 1: 32}
    q = training.class_quotas({0: 3, 1: 2}, 0.2)
    assert sum(q.values()) == 1 and q == {0: 1, 1: 0}


def test_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    from retentio.sources.tables import read_table
    from retentio.streaming import score_stream

    from pyspark.sql import Window

    src = read_table(spark, _sf(), "score_log")
    n = src.count()
    ranked = src.withColumn("_part", F.floor((F.row_number().over(Window.orderBy("received_at", "request_id")) - 1) * 3 / n))
    root = tmp_path / "tables"
    log = root / "score_log.parquet"
    log.mkdir(parents=True)
    for name in ("subscriber_extracts", "retention_policies"):
        read_table(spark, _sf(), name).write.parquet(str(root / f"{name}.parquet"))
    out = str(tmp_path / "out")
    for i in range(3):
        # Each new file arrives after a stop; the rerun resumes from the checkpoint.
        ranked.where(F.col("_part") == i).drop("_part").write.mode("append").parquet(str(log))
        got = score_stream.score_log_stream_ingest(spark, str(root), out_dir=out)
    assert got.count() == src.select("request_id").distinct().count()
    assert got.select("request_id").distinct().count() == got.count()


def _sf():
    from helpers import data_dir

    return data_dir("sf0.001")


def test_prefix_code_follows_string_order(spark):
    from retentio.operators.ranking import prefix_code

    words = ["", "0", "00", "0001-AB", "01", "1", "9999", "A", "a", "ab", "é"]
    got = spark.createDataFrame([(w,) for w in words], "w string").select("w", prefix_code("w").alias("c")).collect()
    ordered = sorted(got, key=lambda r: r["w"].encode("utf-8"))
    codes = [r["c"] for r in ordered]
    assert codes == sorted(codes)
