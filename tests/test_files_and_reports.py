"""Delivered files, saved models and report sets; all file contents are made up for the tests."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from retentio.plans import explain, history, missed_churners, monthly_campaign, target_statistics
from retentio.plans.training import FittedChurnModel, batch_scoring
from retentio.sources import files
from retentio.sources.tables import SAVED_MODEL_NODES, SUBSCRIBER_EXTRACTS, Tables


def csv_row(**values):
    row = {f.name: "" for f in SUBSCRIBER_EXTRACTS} | {"customerID": "0001-AAAAA", "extract_month": "2026-01-01", "loaded_at": "2026-01-02T03:04:05.000007Z"} | values
    return ",".join(row.values())


def test_csv_rows_keep_every_character_and_misfits_are_set_aside(spark, tmp_path):
    header = ",".join(f.name for f in SUBSCRIBER_EXTRACTS)
    good = [csv_row(gender=" Male\t", Contract='"Two ""year"", \n\r\nor so"', TotalCharges=" ", MonthlyCharges="70.5"), csv_row(gender="NA", Churn=" yes", MonthlyCharges="NaN", tenure="-1")]
    bad = [csv_row(tenure="12 months"), csv_row(extract_month="soon"), csv_row() + ",one more", "0001-AAAAA,2026-01-01"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes("\n".join([header, good[0], bad[0], good[1], *bad[1:], good[1], ""]).encode())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    rows = files.load_csv_table(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows.schema == SUBSCRIBER_EXTRACTS
    found = rows.withColumn("at", F.unix_micros("loaded_at")).orderBy("MonthlyCharges").collect()
    spark.conf.set("spark.sql.session.timeZone", before)
    assert len(found) == 3 and {r["at"] for r in found} == {1767323045000007}
    assert (found[2]["gender"], found[2]["Contract"], found[2]["TotalCharges"], found[2]["Partner"]) == (" Male\t", 'Two "year", \n\r\nor so', " ", None)
    assert (found[0]["gender"], found[0]["Churn"], found[0]["MonthlyCharges"], found[0]["tenure"]) == ("NA", " yes", None, -1)
    aside = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {r["row"] for r in aside} == set(bad) and aside[0]["file"].endswith("a.csv")


def test_offers_from_a_json_object(spark, tmp_path):
    (tmp_path / "offers.json").write_text('{"P1": {"priority": 2, "name": "a", "target_segments": ["low", "high"], "extra": 1},\n "P 2": {"priority": 1, "fixed_cost": 5}}')
    found = {r["policy_id"]: r for r in files.read_offers(spark, str(tmp_path / "offers.json")).collect()}
    assert set(found) == {"P1", "P 2"} and found["P1"]["target_segments"] == ["low", "high"]
    assert (found["P 2"]["priority"], found["P 2"]["fixed_cost"], found["P 2"]["name"]) == (1, 5.0, None)


#: node, tree, feature, threshold, missing left, left, right, leaf value, cover
NODES = [
    ("s", 0, "", 0.0, False, "", "", -1.0, 100),
    ("l", 1, "", 0.0, False, "", "", 0.5, 30), ("a", 1, "x", 2.0, True, "l", "b", 0.0, 100), ("b", 1, "y", 1.5, False, "c", "r", 0.0, 70),
    ("c", 1, "x", 5.0, False, "d", "e", 0.0, 40), ("d", 1, "", 0.0, False, "", "", 0.9, 10), ("e", 1, "", 0.0, False, "", "", -0.4, 30), ("r", 1, "", 0.0, False, "", "", -0.7, 30),
]


def test_attributions_of_saved_nodes_equal_shapley_values(spark):
    nodes = {n[0]: n for n in NODES}

    def expected(node, row, known):
        _, _, feature, threshold, missing_left, left, right, value, cover = nodes[node]
        if not left:
            return value
        if feature in known:
            v = row[feature]
            return expected(left if (missing_left if v is None else v < threshold) else right, row, known)
        return sum(nodes[c][8] * expected(c, row, known) for c in (left, right)) / cover

    total = lambda row, known: expected("s", row, known) + expected("a", row, known)
    rows = [(f"c{i}", x, y) for i, (x, y) in enumerate(itertools.product([None, 1.0, 2.0, 4.9, 5.0], [None, 1.0, 1.5]))]
    base = spark.createDataFrame(rows, "customerID string, x double, y double")
    table = spark.createDataFrame(NODES, SAVED_MODEL_NODES)
    found = {(r["customerID"], r["feature"]): r for r in explain.explain_stored(base, table).collect()}
    assert len(found) == 2 * len(rows)
    for c, x, y in rows:
        row = {"x": x, "y": y}
        for f, other in ("xy", "yx"):
            shapley = sum(total(row, {f, *s}) - total(row, {*s}) for s in ("", other)) / 2
            assert found[c, f]["attribution"] == pytest.approx(shapley) and found[c, f]["feature_value"] == row[f]
        assert found[c, "x"]["base_value"] == pytest.approx(total(row, set()))
    scores = {r["customerID"]: r for r in monthly_campaign.explained_scores(base, table).collect()}
    for c, x, y in rows:
        assert scores[c]["churn_probability"] == pytest.approx(1 / (1 + math.exp(-total({"x": x, "y": y}, {"x", "y"}))))
        assert scores[c]["top_factor"] == min("xy", key=lambda f: (-abs(found[c, f]["attribution"]), f))


def test_campaign_spends_at_most_the_budget(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    found = monthly_campaign.run_monthly_campaign(t.extracts, t.policies, t.saved_model_nodes, str(tmp_path), budget=100, top_n=5).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, len(found) + 1)) and 0 < sum(r["cost"] for r in found) <= 100
    assert spark.read.parquet(f"{tmp_path}/scores").count() > len(found)


def test_survival_counts_only_observed_months(spark):
    rows = [("a", 1, "No"), ("a", 2, "No"), ("b", 1, "No"), ("b", 2, " yes "), ("c", 1, "1"), ("d", 3, "Yes"), ("e", 1, None)]
    columns = "customerID string, tenure int, Churn string"
    extracts = spark.createDataFrame(rows, columns).selectExpr("*", "make_date(2026, tenure, 1) as extract_month", "timestamp '2026-06-01' as loaded_at", "' Two Year' as Contract")
    found = [tuple(r)[1:] for r in history.survival_table(extracts.unionAll(extracts)).orderBy("tenure").collect()]
    assert found == [(1, 4, 1, 0.25, 0.75), (2, 2, 1, 0.5, 0.375), (3, 1, 1, 1.0, 0.0)]


def test_leaving_in_the_fourth_month_counts_as_staying(spark):
    months = [(c, m, "Yes" if m == last else "No") for c, last in (("A", 4), ("B", 5), ("C", 1), ("D", 99)) for m in range(1, min(last, 5) + 1)]
    extracts = spark.createDataFrame(months, "customerID string, m int, Churn string").selectExpr("*", "make_date(2026, m, 1) as extract_month", "timestamp '2026-06-01' as loaded_at")
    scores = spark.createDataFrame([(i, f" {c.lower()}", 0.6) for i, c in enumerate("ABCDX")], "request_id long, customerID string, churn_probability double")
    scores = scores.selectExpr("*", "'v' as model_version", "0.5D as threshold", "timestamp '2026-01-31 23:59:59Z' as scored_at")
    scores = scores.unionAll(scores.withColumn("scored_at", F.expr("timestamp '2026-03-01 00:00:00Z'")))  # too late for a full follow-up
    assert {r["customerID"]: r["churn"] for r in history.scores_with_outcomes(scores, extracts).collect()} == {"A": 1, "B": 0, "D": 0}


def test_a_label_never_reaches_its_own_value(spark):
    rows = [(f"c{i}", "f", "ab"[i % 3 == 0] if i % 4 else None, i % 5, i % 2) for i in range(40)] + [("one", "f", "rare", 2, 1)]
    columns = "customerID string, feature string, level string, fold int, churn int"
    values = []
    for own in (0, 1):
        train = spark.createDataFrame([(*r[:4], own if r[0] == "c7" else r[4]) for r in rows], columns)
        values.append({r["customerID"]: r["value"] for r in target_statistics.encode_levels(train, target_statistics.level_rates(train)).collect()})
    assert values[0]["c7"] == values[1]["c7"] and values[0] != values[1]
    others = [r for r in rows if r[3] != 2]
    assert values[0]["one"] == pytest.approx(sum(r[4] for r in others if r[0] != "c7") / len(others))  # a level of its own


def test_reports_appear_as_one_set(spark, tmp_path, monkeypatch):
    model, root = str(tmp_path / "model"), str(tmp_path / "reports")
    found = missed_churners.missed_churner_analysis_run(spark, data_dir("sf0.01"), model, root)
    missed = found.where("segment = 'FN'").count()
    read = lambda name: missed_churners.read_report(spark, root, name)
    assert missed_churners.read_report(spark, str(tmp_path / "none"), "scored") is None
    assert read("business_summary").first()["n_fn"] == missed == read("revenue_concentration").count()
    assert read("error_map").count() == found.count()
    before = read("scored").inputFiles()
    monkeypatch.setattr(missed_churners, "business_summary_table", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        missed_churners.missed_churner_analysis_run(spark, data_dir("sf0.01"), model, root)
    assert read("scored").inputFiles() == before

    # The same names in another order would give wrong scores.
    fitted = FittedChurnModel.load(spark, model)
    meta = spark.read.text(f"{model}/meta").first()[0]
    swapped = meta.replace(f'"{fitted.features[0]}", "{fitted.features[1]}"', f'"{fitted.features[1]}", "{fitted.features[0]}"')
    assert swapped != meta
    spark.createDataFrame([(swapped,)], "meta string").coalesce(1).write.mode("overwrite").text(f"{model}/meta")
    with pytest.raises(ValueError):
        batch_scoring(spark, data_dir("sf0.01"), model)
