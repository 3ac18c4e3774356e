"""What the history of monthly extracts tells: how long subscribers stay, and which scores came true."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import churn_flag, clean_text, normalise_id, usable_score
from ..operators.latest import attach_scalars, latest_per_key
from ..sources.tables import Tables
from .evaluation import auc_table, confusion_table
from .subscribers import WS_SQL

MAX_TENURE = 72
#: Months after a score in which leaving counts.
FOLLOW_UP = 3


def monthly_rows(extracts: DataFrame, columns: list[str]) -> DataFrame:
    """The latest load of each subscriber and month, with ``churned``."""
    rows = latest_per_key(extracts, ["customerID", "extract_month"], ["loaded_at"], ["Churn", *columns])
    return rows.withColumn("churned", churn_flag("Churn"))


def survival_table(extracts: DataFrame) -> DataFrame:
    """(Contract, tenure, n_at_risk, n_churned, hazard, survival) by the product-limit estimate.

    Each row of the history is one month at risk, under the contract of that month, so subscribers
    who are still there count for as long as they were observed.
    """
    months = monthly_rows(extracts, ["tenure", "Contract"]).where(F.col("tenure").between(0, MAX_TENURE))
    at_risk = months.groupBy(F.lower(clean_text("Contract")).alias("Contract"), "tenure").agg(F.count("*").alias("n_at_risk"), F.sum("churned").alias("n_churned"))
    at_risk = at_risk.withColumn("hazard", F.col("n_churned") / F.col("n_at_risk"))
    # At most one row per month of tenure.
    return at_risk.withColumn("survival", F.product(1 - F.col("hazard")).over(Window.partitionBy("Contract").orderBy("tenure")))


def censored_survival_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long subscribers stay, per contract type, from the whole extract history."""
    return survival_table(Tables(spark, tables_dir).extracts)


def scores_with_outcomes(score_log: DataFrame, extracts: DataFrame, follow_up: int = FOLLOW_UP) -> DataFrame:
    """Last score of each version, subscriber and UTC month, with ``churn``: left in the next months.

    A score counts when the subscriber was there in its month and did not leave in it, and when the
    history covers all months of the follow-up.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / F.lit(86_400_000_000)).cast("int"))
    scores = score_log.where(usable_score()).withColumns({"customerID": normalise_id(), "score_month": F.trunc(day, "MM")})
    scores = latest_per_key(scores, ["model_version", "customerID", "score_month"], ["scored_at", "request_id"], ["churn_probability", "threshold"])
    months = monthly_rows(extracts, [])
    known = attach_scalars(months.where("churned = 0"), extracts.agg(F.max("extract_month").alias("newest")))
    known = known.where(F.add_months("extract_month", follow_up) <= F.col("newest")).select("customerID", F.col("extract_month").alias("score_month"))
    before = F.explode(F.array(*[F.add_months("extract_month", -i) for i in range(1, follow_up + 1)]))
    left = months.where("churned = 1").select("customerID", before.alias("score_month")).distinct().withColumn("left", F.lit(1))
    found = scores.join(known, ["customerID", "score_month"]).join(left, ["customerID", "score_month"], "left")
    return found.withColumn("churn", F.coalesce("left", F.lit(0)))


def score_outcome_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each month's logged scores, judged by who left in the three months after."""
    t = Tables(spark, tables_dir)
    keys = ["model_version", "score_month"]
    rows = scores_with_outcomes(t.score_log, t.extracts).withColumn("predicted", F.when(F.col("churn_probability") >= F.col("threshold"), 1).otherwise(0))
    counts = confusion_table(rows, keys)
    n = sum(F.col(c) for c in ("tp", "tn", "fp", "fn"))
    counts = counts.select(*keys, n.alias("n"), (F.col("tp") + F.col("fn")).alias("n_churned"), "precision", "recall")
    return counts.join(auc_table(rows, keys), keys).select(*keys, "n", "n_churned", "roc_auc", "precision", "recall")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

MONTHS_SQL = (
    f"months AS (SELECT *, CAST(coalesce(lower(trim(Churn, {WS_SQL})) IN ('yes', '1'), false) AS INTEGER) AS churned FROM subscriber_extracts "
    "QUALIFY row_number() OVER (PARTITION BY customerID, extract_month ORDER BY loaded_at DESC) = 1)"
)

CENSORED_SURVIVAL_SQL = (
    "WITH " + MONTHS_SQL + f", risk AS (SELECT lower(trim(Contract, {WS_SQL})) AS Contract, tenure, count(*) AS n_at_risk, CAST(sum(churned) AS BIGINT) AS n_churned "
    "FROM months WHERE tenure BETWEEN 0 AND 72 GROUP BY ALL) "
    "SELECT *, n_churned / n_at_risk AS hazard, product(1 - n_churned / n_at_risk) OVER (PARTITION BY Contract ORDER BY tenure) AS survival FROM risk"
)

SCORE_OUTCOME_BACKTEST_SQL = (
    "WITH " + MONTHS_SQL + f", s AS (SELECT model_version, upper(trim(customerID, {WS_SQL})) AS c, CAST(date_trunc('month', scored_at) AS DATE) AS m, churn_probability AS p, threshold "
    "FROM score_log WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability) "
    "QUALIFY row_number() OVER (PARTITION BY model_version, c, m ORDER BY scored_at DESC, request_id DESC) = 1), "
    "j AS (SELECT s.*, EXISTS (FROM months f WHERE f.customerID = s.c AND f.churned = 1 AND f.extract_month > s.m AND f.extract_month <= s.m + INTERVAL 3 MONTH) AS y "
    "FROM s JOIN months ON months.customerID = s.c AND months.extract_month = s.m AND months.churned = 0 "
    "WHERE s.m + INTERVAL 3 MONTH <= (SELECT max(extract_month) FROM subscriber_extracts)), "
    "r AS (SELECT *, rank() OVER (PARTITION BY model_version, m ORDER BY p) + (count(*) OVER (PARTITION BY model_version, m, p) - 1) / 2 AS rk FROM j), "
    "a AS (SELECT model_version, m AS score_month, count(*) AS n, count(*) FILTER (y) AS n_churned, sum(rk) FILTER (y) AS ranks, "
    "count(*) FILTER (y AND p >= threshold) AS tp, count(*) FILTER (p >= threshold) AS said FROM r GROUP BY ALL) "
    "SELECT model_version, score_month, n, n_churned, CASE WHEN n_churned > 0 AND n > n_churned THEN (ranks - n_churned * (n_churned + 1) / 2) / (n_churned * (n - n_churned)) END AS roc_auc, "
    "CASE WHEN said > 0 THEN tp / said ELSE 0.0 END AS precision, CASE WHEN n_churned > 0 THEN tp / n_churned ELSE 0.0 END AS recall FROM a"
)
