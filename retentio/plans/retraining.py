"""When to refit the churn model, the refit itself and its promotion.

The champion is the model in production: at first the monitored version of the score log, later
the last refit that was promoted.  A refit learns from one monthly snapshot and is compared with
the champion on customers of that snapshot that it has not seen.
"""

from __future__ import annotations

from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..operators.latest import attach_scalars
from ..session import work_dir
from ..sources.tables import Tables
from ..sources.versioned import read_latest, write_next
from . import drift
from .evaluation import auc_table
from .features import feature_base
from .training import SEED, FittedChurnModel, fit_model, search, stratified_split_table


def champion_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the promoted models for one set of tables."""
    return work_dir(spark, "champions", uuid5(NAMESPACE_URL, tables_dir).hex)


def refit_and_promote(tables: Tables, month: str, champion_version: str, root: str, draws: int = 0, seed: int = SEED) -> bool:
    """Refit a forest on one month's snapshot; it becomes champion only with a higher ROC-AUC.

    ``draws`` parameter sets are tried first; with none, the default parameters are used.  A
    champion without scores for the month, or with scores for one class only, loses to any refit
    that has a ROC-AUC.
    """
    spark = tables.spark
    base = feature_base(tables.extracts.where(F.col("extract_month") == F.lit(month).cast("date")))
    split = stratified_split_table(base, seed).select("customerID", "split")
    rows = base.join(split, "customerID").persist(StorageLevel.MEMORY_AND_DISK)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    params = search(train, "random_forest", draws, seed)[1] if draws else None
    refit = fit_model(train, "random_forest", params, seed)
    path = f"{root}/models/{uuid4().hex}"
    refit.save(spark, path)

    champion = read_latest(spark, f"{root}/champion")
    if champion is None:
        old = drift.month_scores(tables, month, [champion_version]).select("customerID", "churn_probability")
        old = test.select("customerID", "churn").join(old, "customerID")
    else:
        old = FittedChurnModel.load(spark, champion.first()["path"]).score(test, keep=["customerID", "churn"])
    new = refit.score(test, keep=["customerID", "churn"])
    scores = [x.select(F.lit(name).alias("model"), F.col("churn").cast("int").alias("churn"), "churn_probability") for name, x in (("old", old), ("new", new))]
    found = {r["model"]: r["roc_auc"] for r in auc_table(scores[0].unionByName(scores[1]), ["model"]).collect()}
    rows.unpersist()
    promoted = beats(found.get("new"), found.get("old"))
    if promoted:
        write_next(spark.createDataFrame([(path, month, found["new"])], "path string, month string, roc_auc double"), f"{root}/champion")
    return promoted


def beats(new: float | None, old: float | None) -> bool:
    return new is not None and (old is None or new > old)


def retrain_decision(
    spark: SparkSession, tables_dir: str, model_version: str = drift.MONITORED_MODEL, auc_threshold_drop: float = 0.03,
    reference_month: str = drift.REFERENCE_MONTH, current_month: str = drift.CURRENT_MONTH, root: str | None = None,
) -> DataFrame:
    """Retrain on dataset drift or on a ROC-AUC drop above 0.03 of the monitored version; then refit at once."""
    decision = drift.retrain_decision_table(
        drift.drift_decision(spark, tables_dir, reference_month, current_month),
        drift.performance_by_snapshot(spark, tables_dir, reference_month, current_month), model_version, auc_threshold_drop,
    )
    decision = write_next(decision, work_dir(spark, "retrain_decisions"))
    if decision.first()["retrain"]:
        refit_and_promote(Tables(spark, tables_dir), current_month, model_version, root or champion_root(spark, tables_dir))
    return decision


def drift_monitoring_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, model_version: str = drift.MONITORED_MODEL,
                         reference_month: str = drift.REFERENCE_MONTH, current_month: str = drift.CURRENT_MONTH,
                         refit_draws: int = 10) -> DataFrame:
    """Drift, quality and performance tables for two snapshots, the retrain decision and a refit if due."""
    root = out_dir or champion_root(spark, tables_dir)
    out_dir = out_dir or work_dir(spark, "monitoring")
    t = Tables(spark, tables_dir)
    snaps = drift.snapshots(t, reference_month, current_month).persist(StorageLevel.MEMORY_AND_DISK)
    with_pred = drift._with_prediction(t, snaps, reference_month, current_month, model_version)
    reports = {
        "numeric_drift": drift.numeric_drift_table(snaps, drift.NUMERIC_MONITORED),
        "categorical_drift": drift.categorical_drift_table(with_pred, drift.CATEGORICAL_MONITORED + ["churn", "prediction"]),
        "quality": drift.snapshot_quality_table(drift._quality_snapshots(t, reference_month, current_month)),
        "performance": drift.performance_table(t, reference_month, current_month),
    }
    written = {name: write_next(df, f"{out_dir}/{name}") for name, df in reports.items()}
    snaps.unpersist()
    decision = drift.drift_decision_table(written["numeric_drift"], written["categorical_drift"])
    retrain = drift.retrain_decision_table(decision, written["performance"], model_version, 0.03)
    row = attach_scalars(decision.select("n_drifted", "share"), retrain)
    if row.first()["retrain"]:
        refit_and_promote(t, current_month, model_version, root, refit_draws)
    return row.select("n_drifted", "share", "dataset_drift", "reference_auc", "current_auc", "performance_drop", "retrain", "reasons")
