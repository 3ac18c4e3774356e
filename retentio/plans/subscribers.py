"""The current subscriber table: newest extract row per customer, cleaned.

Every analysis of "current subscribers" starts here: per customerID the row with the
latest ``extract_month``, then the latest ``loaded_at`` (rows tied on both are exact
copies).  Text attributes are trimmed of surrounding white space with case kept,
``TotalCharges`` is read as a plain decimal and ``Churn`` becomes a 0/1 label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import churn_flag, clean_text, plain_decimal
from ..operators.latest import latest_per_key

# The fifteen text attributes of a subscriber row, in file order.
TEXT_ATTRIBUTES = [
    "gender",
    "Partner",
    "Dependents",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
]

# The six add-on internet services.
ADD_ONS = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]

# Numeric attributes of a subscriber row.
NUMERIC_ATTRIBUTES = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]

# The 21 raw extract columns from the key to the label, in file order.
RAW_COLUMNS = [
    "customerID",
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "tenure",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "MonthlyCharges",
    "TotalCharges",
    "Churn",
]

# The 19 raw attributes (raw columns without key and label).
RAW_ATTRIBUTES = [c for c in RAW_COLUMNS if c not in ("customerID", "Churn")]

# Categorical attributes used by counting measures: the text attributes plus SeniorCitizen.
CATEGORICAL_ATTRIBUTES = TEXT_ATTRIBUTES + ["SeniorCitizen"]


def current_rows(extracts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw newest row per customer (all extract columns, or only ``columns``).

    Naming the needed columns keeps the Parquet scan narrow: the newest-row aggregate
    carries its columns inside one struct, which the optimizer cannot prune afterwards.
    """
    return latest_per_key(extracts, ["customerID"], ["extract_month", "loaded_at"], columns)


def prepare(current: DataFrame) -> DataFrame:
    """Trim text attributes in place, add ``total_charges`` (double) and ``churn`` (0/1).

    The raw ``Churn`` text is replaced by the ``churn`` label (column names are
    case-insensitive, so the two cannot live side by side).
    """
    present = set(current.columns)
    cleaned = current.withColumns({c: clean_text(c) for c in TEXT_ATTRIBUTES if c in present})
    if "TotalCharges" in present:
        cleaned = cleaned.withColumn("total_charges", plain_decimal("TotalCharges"))
    if "Churn" in present:
        cleaned = cleaned.withColumn("_label", churn_flag("Churn")).drop("Churn").withColumnRenamed("_label", "churn")
    return cleaned


def current_subscribers(extracts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cleaned current subscriber table (see module docstring), optionally only ``columns``."""
    return prepare(current_rows(extracts, columns))


def snapshot(extracts: DataFrame, month: str) -> DataFrame:
    """Cleaned rows of one monthly extract: one per customer, the latest load of that month."""
    rows = extracts.where(F.col("extract_month") == F.lit(month).cast("date"))
    return prepare(latest_per_key(rows, ["customerID"], ["loaded_at"]))


# DuckDB text of the same current table, shared by the reference SQL of many jobs.
WS_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(160)"
CURRENT_SQL = (
    "current_raw AS (SELECT * FROM subscriber_extracts QUALIFY row_number() OVER ("
    "PARTITION BY customerID ORDER BY extract_month DESC, loaded_at DESC) = 1), "
    "cur AS (SELECT customerID, extract_month, loaded_at, SeniorCitizen, tenure, MonthlyCharges, TotalCharges, "
    + ", ".join(f"trim({c}, {WS_SQL}) AS {c}" for c in TEXT_ATTRIBUTES)
    + f", CASE WHEN regexp_full_match(trim(TotalCharges, {WS_SQL}), '([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
    f"THEN CAST(trim(TotalCharges, {WS_SQL}) AS DOUBLE) END AS total_charges"
    f", CASE WHEN lower(trim(Churn, {WS_SQL})) IN ('yes', '1') THEN 1 ELSE 0 END AS churn FROM current_raw)"
)
