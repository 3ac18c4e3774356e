"""Missed-churner analysis: one scored table and all error reports on it."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.versioned import read_latest, write_next
from .evaluation import box_statistics_table, business_summary_table, false_negative_mix_table, numeric_profile_table, revenue_concentration_table, segment_of
from .features import EncoderState
from .selection import principal_map
from .training import _split_bases, saved_forest

MONTHS_AT_RISK = 3


def write_reports(scored: DataFrame, encoder: EncoderState, root: str) -> None:
    """Write all reports on ``scored`` as one set, which becomes visible at once.

    The tables go to a folder of their own; the manifest that names it is written last, so readers
    find the earlier set until the new one is whole.
    """
    folder = f"{root}/{uuid4().hex}"
    seg = write_next(scored.withColumn("model_version", F.lit("saved")), f"{folder}/scored")
    reports = {
        "numeric_profile": numeric_profile_table(seg),
        "missed_churner_mix": false_negative_mix_table(seg),
        "box_statistics": box_statistics_table(seg),
        "revenue_concentration": revenue_concentration_table(seg),
        "business_summary": business_summary_table(seg, MONTHS_AT_RISK),
        "error_map": principal_map(seg, encoder),
    }
    for name, table in reports.items():
        write_next(table, f"{folder}/{name}")
    write_next(scored.sparkSession.createDataFrame([(folder,)], "folder string"), f"{root}/manifest")


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table of the newest whole set; null before the first."""
    manifest = read_latest(spark, f"{root}/manifest")
    return None if manifest is None else read_latest(spark, f"{manifest.first()['folder']}/{name}")


def missed_churner_analysis_run(spark: SparkSession, tables_dir: str, model_path: str | None = None, root: str | None = None) -> DataFrame:
    """Test subscribers scored by the saved model, sorted into error segments, with missed billing; reports are written."""
    root = root or work_dir(spark, "missed_churners")
    fitted = saved_forest(spark, tables_dir, model_path)
    threshold = 0.5 if fitted.threshold is None else fitted.threshold
    _, _, test = _split_bases(spark, tables_dir)
    rows = test.join(fitted.score(test), "customerID").withColumn("threshold", F.lit(float(threshold)))
    rows = rows.withColumn("predicted", F.when(F.col("churn_probability") >= threshold, 1).otherwise(0))
    rows = rows.withColumn("segment", segment_of(F.col("churn"), F.col("predicted")))
    write_reports(rows, fitted.encoder, root)
    at_risk = F.when(F.col("segment") == "FN", MONTHS_AT_RISK * F.coalesce("MonthlyCharges", F.lit(0.0)))
    return read_report(spark, root, "scored").select("customerID", "churn", "churn_probability", "threshold", "predicted", "segment", "MonthlyCharges", at_risk.alias("revenue_at_risk"))
