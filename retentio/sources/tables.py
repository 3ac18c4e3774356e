"""Readers for the customer-retention tables, always with an explicit schema.

Each table lives as ``<name>.parquet`` under a base folder (a file or a folder of
part files).  Reading with a fixed schema means no inference pass, stable types and
column pruning / predicate pushdown straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUBSCRIBER_EXTRACTS = T.StructType(
    [
        T.StructField("customerID", T.StringType()),
        T.StructField("extract_month", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("SeniorCitizen", T.IntegerType()),
        T.StructField("Partner", T.StringType()),
        T.StructField("Dependents", T.StringType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("PhoneService", T.StringType()),
        T.StructField("MultipleLines", T.StringType()),
        T.StructField("InternetService", T.StringType()),
        T.StructField("OnlineSecurity", T.StringType()),
        T.StructField("OnlineBackup", T.StringType()),
        T.StructField("DeviceProtection", T.StringType()),
        T.StructField("TechSupport", T.StringType()),
        T.StructField("StreamingTV", T.StringType()),
        T.StructField("StreamingMovies", T.StringType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("PaperlessBilling", T.StringType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("MonthlyCharges", T.DoubleType()),
        T.StructField("TotalCharges", T.StringType()),
        T.StructField("Churn", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SCORE_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customerID", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)

RETENTION_POLICIES = T.StructType(
    [
        T.StructField("policy_id", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("cost_type", T.StringType()),
        T.StructField("cost_value", T.DoubleType()),
        T.StructField("cost_months", T.IntegerType()),
        T.StructField("fixed_cost", T.DoubleType()),
        T.StructField("retention_probability_boost", T.DoubleType()),
        T.StructField("target_segments", T.ArrayType(T.StringType())),
        T.StructField("min_tenure", T.IntegerType()),
        T.StructField("max_tenure", T.IntegerType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("feature_set", T.StringType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("test_roc_auc", T.DoubleType()),
        T.StructField("test_f1_macro", T.DoubleType()),
        T.StructField("test_f1_churn", T.DoubleType()),
        T.StructField("test_precision", T.DoubleType()),
        T.StructField("test_recall", T.DoubleType()),
        T.StructField("test_accuracy", T.DoubleType()),
        T.StructField("oof_threshold", T.DoubleType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("params", T.StringType()),
    ]
)

SAVED_MODEL_NODES = T.StructType(
    [
        T.StructField("node_id", T.StringType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("missing_left", T.BooleanType()),
        T.StructField("left_id", T.StringType()),
        T.StructField("right_id", T.StringType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.LongType()),
    ]
)

FEATURE_CODES = T.StructType([T.StructField("feature_code", T.StringType()), T.StructField("feature", T.StringType())])

SCHEMAS = {
    "subscriber_extracts": SUBSCRIBER_EXTRACTS,
    "score_log": SCORE_LOG,
    "retention_policies": RETENTION_POLICIES,
    "model_runs": MODEL_RUNS,
    "saved_model_nodes": SAVED_MODEL_NODES,
    "feature_codes": FEATURE_CODES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The tables of one data folder, each read once per job.

    Reusing the same DataFrame objects lets Spark reuse scans and exchanges when a job
    reads a table along several branches.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def extracts(self) -> DataFrame:
        return self._get("subscriber_extracts")

    @property
    def score_log(self) -> DataFrame:
        return self._get("score_log")

    @property
    def policies(self) -> DataFrame:
        return self._get("retention_policies")

    @property
    def model_runs(self) -> DataFrame:
        return self._get("model_runs")

    @property
    def saved_model_nodes(self) -> DataFrame:
        return self._get("saved_model_nodes")

    @property
    def feature_codes(self) -> DataFrame:
        return self._get("feature_codes")
