"""Per-request answers: risk lookups, offer lookups and customer profiles.

These are the table forms of the interactive endpoints: instead of one id per call they
answer every logged request at once, joining the request log to the current subscriber
table on the normalised id.  The request side is reduced to distinct requests first with a
map-side combine; requests about very frequent ids are joined without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, normalise_id, risk_tier
from ..operators.skew import frequent_keys, join_unique
from ..sources.tables import Tables
from .policy import LATEST_SCORES_SQL, OFFER_SQL, best_offer, latest_scores
from .subscribers import CURRENT_SQL, WS_SQL, current_subscribers

LOOKUP_CHANNELS = ["api", "agent"]


def distinct_requests(score_log: DataFrame, channels: list[str]) -> DataFrame:
    """One row per request_id (client retries are exact copies) on the given channels."""
    rows = score_log.where(F.col("channel").isin(*channels))
    return rows.dropDuplicates(["request_id"])


def frequent_askers(score_log: DataFrame) -> list[str]:
    """Customers with a large share of the lookup requests, such as a monitoring account."""
    rows = score_log.where(F.col("channel").isin(*LOOKUP_CHANNELS))
    return frequent_keys(rows.select(normalise_id("customerID").alias("customerID")), "customerID")


def known_ids(extracts: DataFrame) -> DataFrame:
    return extracts.select("customerID").distinct().withColumn("_known", F.lit(True))


def churn_risk_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability (4 dp), percentage text and risk tier for every api/agent request."""
    t = Tables(spark, tables_dir)
    req = distinct_requests(t.score_log, LOOKUP_CHANNELS).select(
        "request_id", normalise_id("customerID").alias("customerID"), nan_to_null("churn_probability").alias("p")
    )
    j = join_unique(req, known_ids(t.extracts), "customerID", frequent_askers(t.score_log))
    found = F.col("_known").isNotNull()
    p = F.when(found, F.col("p"))
    return j.select(
        "request_id",
        "customerID",
        found.alias("found"),
        F.round(p, 4).alias("churn_probability"),
        F.when(p.isNotNull(), F.format_string("%.1f%%", p * 100)).alias("churn_percent"),
        risk_tier(p).alias("risk_tier"),
    )


def customer_policy_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk tier and best retention offer for every api/agent request, by its own score."""
    t = Tables(spark, tables_dir)
    req = distinct_requests(t.score_log, LOOKUP_CHANNELS).select(
        "request_id", normalise_id("customerID").alias("customerID"), nan_to_null("churn_probability").alias("churn_probability")
    )
    cur = current_subscribers(t.extracts, ["MonthlyCharges", "tenure"]).select("customerID", "MonthlyCharges", "tenure", F.lit(True).alias("_found"))
    j = join_unique(req, cur, "customerID", frequent_askers(t.score_log)).withColumn("risk_tier", risk_tier("churn_probability"))
    best = best_offer(j, t.policies, key="request_id")
    found = F.col("_found").isNotNull()
    return best.select(
        "request_id",
        "customerID",
        found.alias("found"),
        F.when(found, F.col("churn_probability")).alias("churn_probability"),
        F.when(found, F.col("risk_tier")).alias("risk_tier"),
        F.when(found, F.col("policy_id")).alias("policy_id"),
        F.when(found, F.col("cost")).alias("cost"),
        F.when(found, F.col("roi")).alias("roi"),
    )


def customer_profile_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested profile of every customer asked about on the assistant channel."""
    t = Tables(spark, tables_dir)
    ids = t.score_log.where(F.col("channel") == "agent").select(normalise_id("customerID").alias("customerID")).distinct()
    cur = current_subscribers(t.extracts)
    j = ids.join(cur.withColumn("_found", F.lit(True)), "customerID", "left")
    found = F.col("_found").isNotNull()

    def nested(*cols: str):
        return F.when(found, F.struct(*[F.col(c) for c in cols]))

    return j.select(
        "customerID",
        found.alias("found"),
        nested("gender", "SeniorCitizen", "Partner", "Dependents").alias("demographics"),
        nested("tenure", "Contract", "PaperlessBilling", "PaymentMethod").alias("account"),
        nested(
            "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
            "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
        ).alias("services"),
        F.when(found, F.struct("MonthlyCharges", F.col("total_charges").alias("TotalCharges"))).alias("charges"),
        F.when(found, F.col("churn")).alias("churn"),
    )


def risk_tier_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk tier of every customer's latest usable score from each model version."""
    s = latest_scores(Tables(spark, tables_dir).score_log)
    return s.select("model_version", "customerID", "churn_probability", risk_tier("churn_probability").alias("risk_tier"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_REQ = (
    "req AS (SELECT DISTINCT ON (request_id) request_id, upper(trim(customerID, " + WS_SQL + ")) AS customerID, "
    "CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END AS p FROM score_log "
    "WHERE channel IN ('api', 'agent'))"
)
_TIER = "CASE WHEN {p} IS NULL THEN NULL WHEN {p} <= 0.3 THEN 'low' WHEN {p} <= 0.6 THEN 'medium' ELSE 'high' END"

CHURN_RISK_LOOKUP_SQL = (
    "WITH " + _REQ + ", ids AS (SELECT DISTINCT customerID FROM subscriber_extracts), "
    "j AS (SELECT r.*, i.customerID IS NOT NULL AS found FROM req r LEFT JOIN ids i ON i.customerID = r.customerID) "
    "SELECT request_id, customerID, found, CASE WHEN found THEN CAST(round(CAST(CAST(p AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) END AS churn_probability, "
    "CASE WHEN found AND p IS NOT NULL THEN printf('%.1f%%', p * 100) END AS churn_percent, "
    "CASE WHEN found THEN " + _TIER.format(p="p") + " END AS risk_tier FROM j"
)

RISK_TIER_ASSIGNMENT_SQL = (
    "WITH " + LATEST_SCORES_SQL + " SELECT model_version, cid AS customerID, p AS churn_probability, "
    + _TIER.format(p="p") + " AS risk_tier FROM latest"
)

CUSTOMER_PROFILE_LOOKUP_SQL = (
    "WITH " + CURRENT_SQL + ", ids AS (SELECT DISTINCT upper(trim(customerID, " + WS_SQL + ")) AS customerID "
    "FROM score_log WHERE channel = 'agent') "
    "SELECT i.customerID, c.customerID IS NOT NULL AS found, "
    "CASE WHEN c.customerID IS NOT NULL THEN {'gender': c.gender, 'SeniorCitizen': c.SeniorCitizen, 'Partner': c.Partner, 'Dependents': c.Dependents} END AS demographics, "
    "CASE WHEN c.customerID IS NOT NULL THEN {'tenure': c.tenure, 'Contract': c.Contract, 'PaperlessBilling': c.PaperlessBilling, 'PaymentMethod': c.PaymentMethod} END AS account, "
    "CASE WHEN c.customerID IS NOT NULL THEN {'PhoneService': c.PhoneService, 'MultipleLines': c.MultipleLines, 'InternetService': c.InternetService, "
    "'OnlineSecurity': c.OnlineSecurity, 'OnlineBackup': c.OnlineBackup, 'DeviceProtection': c.DeviceProtection, 'TechSupport': c.TechSupport, "
    "'StreamingTV': c.StreamingTV, 'StreamingMovies': c.StreamingMovies} END AS services, "
    "CASE WHEN c.customerID IS NOT NULL THEN {'MonthlyCharges': c.MonthlyCharges, 'TotalCharges': c.total_charges} END AS charges, "
    "CASE WHEN c.customerID IS NOT NULL THEN c.churn END AS churn "
    "FROM ids i LEFT JOIN cur c ON c.customerID = i.customerID"
)

CUSTOMER_POLICY_LOOKUP_SQL = (
    "WITH " + CURRENT_SQL + ", " + _REQ + ", "
    "scored AS (SELECT r.request_id AS k, r.request_id, r.customerID, c.customerID IS NOT NULL AS found, "
    "r.p, r.p AS churn_probability, c.MonthlyCharges AS m, c.tenure AS t, " + _TIER.format(p="r.p") + " AS tier "
    "FROM req r LEFT JOIN cur c ON c.customerID = r.customerID), " + OFFER_SQL
    + "SELECT request_id, customerID, found, CASE WHEN found THEN churn_probability END AS churn_probability, "
    "CASE WHEN found THEN tier END AS risk_tier, CASE WHEN found THEN policy_id END AS policy_id, "
    "CASE WHEN found THEN cost END AS cost, CASE WHEN found THEN roi END AS roi FROM best"
)
