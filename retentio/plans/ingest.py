"""Load monthly subscriber extracts: validate, quarantine, upsert the current table.

Every run merges the newly read valid rows with the previous current table and keeps the
newest row per customer (latest extract_month, then loaded_at) with the map-side
``max(struct)`` aggregate, then commits the result as a new table version.  Rerunning the
same extracts, in any order or after a stop, therefore yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import churn_flag, clean_text, plain_decimal
from ..operators.latest import latest_per_key
from ..session import work_dir
from ..sources.tables import read_table
from ..sources.versioned import committed_versions, read_latest, write_version
from .policy import OFFER_SQL
from .subscribers import CURRENT_SQL, TEXT_ATTRIBUTES, WS_SQL

# A valid subscriber key: four digits, a dash, five upper-case letters.
CUSTOMER_ID_PATTERN = r"^[0-9]{4}-[A-Z]{5}$"
TENURE_RANGE = (0, 72)

def validation_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: the list of rules a raw extract row breaks (empty when valid)."""
    lo, hi = TENURE_RANGE
    checks = F.array(
        F.when(~F.coalesce(F.col("customerID").rlike(CUSTOMER_ID_PATTERN), F.lit(False)), F.lit("invalid_customer_id")),
        F.when(~F.coalesce(F.col("tenure").between(lo, hi), F.lit(False)), F.lit("tenure_out_of_range")),
        F.when(~F.coalesce(F.col("MonthlyCharges") > 0, F.lit(False)), F.lit("non_positive_monthly_charges")),
    )
    return df.withColumn("reasons", F.filter(checks, lambda r: r.isNotNull()))


def to_current_row(valid: DataFrame) -> DataFrame:
    """Cleaned output columns of a valid extract row."""
    return valid.select(
        "customerID", "extract_month", "loaded_at", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
        *[clean_text(c).alias(c) for c in TEXT_ATTRIBUTES if c not in ("gender", "Partner", "Dependents")],
        "MonthlyCharges", plain_decimal("TotalCharges").alias("total_charges"), churn_flag("Churn").alias("churn"),
    ).withColumns({c: clean_text(c) for c in ("gender", "Partner", "Dependents")})


OUTPUT_ORDER = [
    "customerID", "extract_month", "loaded_at", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "total_charges", "churn",
]


def ingest_extracts(spark: SparkSession, extracts: DataFrame, out_dir: str) -> DataFrame:
    """Validate ``extracts``, append quarantined rows, upsert and commit the current table."""
    rows = validation_reasons(extracts.dropDuplicates())
    current_root, quarantine_root = f"{out_dir}/current", f"{out_dir}/quarantine"
    version = (committed_versions(spark, current_root) or [0])[-1] + 1
    bad = rows.where(F.size("reasons") > 0)
    prev_bad = read_latest(spark, quarantine_root)
    if prev_bad is not None:
        bad = prev_bad.drop("v").unionByName(bad).dropDuplicates()
    write_version(bad, quarantine_root, version)
    fresh = to_current_row(rows.where(F.size("reasons") == 0)).select(*OUTPUT_ORDER)
    prev = read_latest(spark, current_root)
    merged = fresh if prev is None else prev.drop("v").unionByName(fresh)
    newest = latest_per_key(merged, ["customerID"], ["extract_month", "loaded_at"]).select(*OUTPUT_ORDER)
    write_version(newest, current_root, version)
    return spark.read.parquet(f"{current_root}/v={version}")


def subscriber_extract_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current subscriber table from the extracts: newest valid row per customer."""
    out_dir = out_dir or work_dir(spark, "ingest", "subscribers")
    return ingest_extracts(spark, read_table(spark, tables_dir, "subscriber_extracts"), out_dir)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

SUBSCRIBER_EXTRACT_INGEST_SQL = (
    "WITH v AS (SELECT DISTINCT * FROM subscriber_extracts WHERE regexp_full_match(customerID, '[0-9]{4}-[A-Z]{5}') "
    "AND tenure BETWEEN 0 AND 72 AND MonthlyCharges > 0), "
    "n AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY extract_month DESC, loaded_at DESC) = 1) "
    "SELECT customerID, extract_month, loaded_at, " + ", ".join(
        f"trim({c}, {WS_SQL}) AS {c}" if c in TEXT_ATTRIBUTES else c
        for c in OUTPUT_ORDER[3:20]
    )
    + f", MonthlyCharges, CASE WHEN regexp_full_match(trim(TotalCharges, {WS_SQL}), '([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
    f"THEN CAST(trim(TotalCharges, {WS_SQL}) AS DOUBLE) END AS total_charges, "
    f"CASE WHEN lower(trim(Churn, {WS_SQL})) IN ('yes', '1') THEN 1 ELSE 0 END AS churn FROM n"
)

SCORE_LOG_STREAM_INGEST_SQL = (
    "WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_log), ids AS (SELECT DISTINCT customerID FROM subscriber_extracts) "
    "SELECT request_id, upper(trim(r.customerID, " + WS_SQL + ")) AS customerID, model_version, "
    "CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END AS churn_probability, threshold, channel, scored_at, received_at, latency_ms, "
    "upper(trim(r.customerID, " + WS_SQL + ")) IN (SELECT customerID FROM ids) AS known FROM r"
)

STREAMING_LATEST_SCORES_SQL = (
    "WITH s AS (SELECT model_version, upper(trim(customerID, " + WS_SQL + ")) AS customerID, request_id, churn_probability, scored_at "
    "FROM score_log WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability)) "
    "SELECT model_version, customerID, request_id, churn_probability, scored_at FROM s "
    "QUALIFY row_number() OVER (PARTITION BY model_version, customerID ORDER BY scored_at DESC, request_id DESC) = 1"
)

STREAMING_RISK_TIER_COUNTS_SQL = (
    "WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_log), t AS (SELECT time_bucket(INTERVAL 1 HOUR, scored_at) AS window_start, model_version, "
    "CASE WHEN churn_probability IS NULL OR isnan(churn_probability) THEN 'unknown' WHEN churn_probability <= 0.3 THEN 'low' "
    "WHEN churn_probability <= 0.6 THEN 'medium' ELSE 'high' END AS risk_tier, "
    "CASE WHEN churn_probability IS NULL OR isnan(churn_probability) THEN NULL ELSE churn_probability END AS p FROM r) "
    "SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, model_version, risk_tier, count(*) AS n_requests, avg(p) AS mean_probability "
    "FROM t GROUP BY ALL"
)

STREAMING_POLICY_DECISIONS_SQL = (
    "WITH " + CURRENT_SQL + ", r AS (SELECT DISTINCT ON (request_id) request_id, upper(trim(customerID, " + WS_SQL + ")) AS customerID, "
    "model_version, churn_probability AS p FROM score_log WHERE model_version LIKE 'churn-gbt-%' AND churn_probability IS NOT NULL "
    "AND NOT isnan(churn_probability)), scored AS (SELECT r.request_id AS k, r.request_id, r.customerID, r.model_version, r.p, "
    "r.p AS churn_probability, c.MonthlyCharges AS m, c.tenure AS t, CASE WHEN r.p <= 0.3 THEN 'low' WHEN r.p <= 0.6 THEN 'medium' "
    "ELSE 'high' END AS tier FROM r JOIN cur c ON c.customerID = r.customerID), " + OFFER_SQL
    + "SELECT request_id, customerID, model_version, churn_probability, tier AS risk_tier, policy_id, cost, roi FROM best"
)
