"""Quality of logged churn scores against observed churn, per model version.

Scored rows are each version's latest usable score per customer joined to the current
subscriber row.  Curves and areas never sort rows in one task: rows are first reduced to
(version, score) -> (positives, negatives), a hash aggregate with map-side combine, and
the cumulative counts over those distinct scores use range-partitioned running sums.
Threshold sweeps reduce scores to grid cells the same way.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from ..functions.columns import normalise_id, usable_score
from ..functions.stats import normal_sf, t_sf
from ..operators.ranking import exact_quantiles, ranges_for, running_sum
from ..operators.latest import attach_scalars
from ..sources.tables import Tables
from .policy import LATEST_SCORES_SQL, latest_scores
from .subscribers import CURRENT_SQL, current_subscribers

SCORE_RANGES = 64


def scored_rows(tables: Tables, versions: list[str] | None = None) -> DataFrame:
    """(model_version, customerID, churn_probability, threshold, churn, predicted, raw fields)."""
    s = latest_scores(tables.score_log, versions)
    cur = current_subscribers(tables.extracts, ["Churn", "MonthlyCharges", "tenure", "TotalCharges", "Contract", "PaymentMethod"]).select(
        "customerID", "churn", "MonthlyCharges", "tenure", F.col("total_charges").alias("TotalCharges"), "Contract", "PaymentMethod"
    )
    rows = s.join(cur, "customerID", "inner")
    return rows.withColumn("predicted", F.when(F.col("churn_probability") >= F.col("threshold"), 1).otherwise(0))


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def metric_columns(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    """precision, recall, accuracy, churn F1 and macro F1 (0 on any zero denominator)."""
    tp, fp, tn, fn = (c.cast("double") for c in (tp, fp, tn, fn))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    return {
        "precision": p1,
        "recall": r1,
        "accuracy": _ratio(tp + tn, tp + tn + fp + fn),
        "f1_churn": f1,
        "f1_macro": (f1 + f0) / 2,
        "_f1_0": f0,
        "_p0": p0,
        "_r0": r0,
    }


def confusion_counts(rows: DataFrame, pred: Column, keys: list[str]) -> DataFrame:
    y = F.col("churn")
    return rows.groupBy(*keys).agg(
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
    )


def confusion_table(rows: DataFrame, keys: list[str]) -> DataFrame:
    c = confusion_counts(rows, F.col("predicted"), keys)
    m = metric_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return c.select(*keys, "tp", "tn", "fp", "fn", *[m[k].alias(k) for k in ("precision", "recall", "accuracy", "f1_churn", "f1_macro")])


def confusion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and headline metrics of each logged version at its own threshold."""
    return confusion_table(scored_rows(Tables(spark, tables_dir)), ["model_version"])


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per version, with macro and weighted means."""
    c = confusion_counts(scored_rows(Tables(spark, tables_dir)), F.col("predicted"), ["model_version"])
    m = metric_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    s1 = (F.col("tp") + F.col("fn")).cast("long")
    s0 = (F.col("tn") + F.col("fp")).cast("long")
    n = (s0 + s1).cast("double")
    base = c.select("model_version", m["precision"].alias("p1"), m["recall"].alias("r1"), m["f1_churn"].alias("f1"),
                    m["_p0"].alias("p0"), m["_r0"].alias("r0"), m["_f1_0"].alias("f0"), s1.alias("s1"), s0.alias("s0"))
    n = (F.col("s0") + F.col("s1")).cast("double")
    rows = F.array(
        F.struct(F.lit("0").alias("class_label"), F.col("p0").alias("precision"), F.col("r0").alias("recall"), F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("class_label"), F.col("p1").alias("precision"), F.col("r1").alias("recall"), F.col("f1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("macro avg").alias("class_label"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"), ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
                 ((F.col("f0") + F.col("f1")) / 2).alias("f1"), (F.col("s0") + F.col("s1")).alias("support")),
        F.struct(F.lit("weighted avg").alias("class_label"), ((F.col("p0") * F.col("s0") + F.col("p1") * F.col("s1")) / n).alias("precision"),
                 ((F.col("r0") * F.col("s0") + F.col("r1") * F.col("s1")) / n).alias("recall"),
                 ((F.col("f0") * F.col("s0") + F.col("f1") * F.col("s1")) / n).alias("f1"), (F.col("s0") + F.col("s1")).alias("support")),
    )
    return base.select("model_version", F.explode(rows).alias("r")).select("model_version", "r.*")


# ---------------------------------------------------------------------------------------
# Curves over distinct scores


def score_counts(rows: DataFrame, keys: list[str], score: str = "churn_probability") -> DataFrame:
    """(keys..., s, pos, neg) per distinct score, with running totals of pos/neg up to s."""
    d = rows.groupBy(*keys, F.col(score).alias("s")).agg(
        F.count_if(F.col("churn") == 1).alias("pos"), F.count_if(F.col("churn") == 0).alias("neg")
    )
    bucket = F.least(F.greatest(F.floor(F.col("s") * SCORE_RANGES), F.lit(0)), F.lit(SCORE_RANGES - 1))
    cum = running_sum(d, keys, ["s"], {"pos_through": "pos", "neg_through": "neg"}, bucket=bucket)
    totals = d.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, keys) if keys else attach_scalars(cum, totals)


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False- and true-positive rates of each version at every distinct score."""
    c = score_counts(scored_rows(Tables(spark, tables_dir)), ["model_version"])
    tp = F.col("P") - F.col("pos_through") + F.col("pos")
    fp = F.col("N") - F.col("neg_through") + F.col("neg")
    pts = c.select(
        "model_version", F.col("s").alias("threshold"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), tp / F.col("P")).alias("tpr"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), fp / F.col("N")).alias("fpr"),
    )
    origin = c.select("model_version").distinct().select(
        "model_version", F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
        F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"),
    )
    return pts.unionByName(origin)


def auc_table(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., n_pos, n_neg, roc_auc): positive-negative pairs ranked right, ties half."""
    c = score_counts(rows, keys)
    below = F.col("neg_through") - F.col("neg")
    agg = c.groupBy(*keys, "P", "N").agg(F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_w"))
    return agg.select(
        *keys, F.col("P").cast("long").alias("n_pos"), F.col("N").cast("long").alias("n_neg"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_w") / (F.col("P") * F.col("N"))).alias("roc_auc"),
    )


def roc_auc_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC-AUC of each logged version against observed churn."""
    return auc_table(scored_rows(Tables(spark, tables_dir)), ["model_version"])


def precision_recall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision (step sum, not trapezoid), prevalence and lift per version."""
    c = score_counts(scored_rows(Tables(spark, tables_dir)), ["model_version"])
    tp = F.col("P") - F.col("pos_through") + F.col("pos")
    fp = F.col("N") - F.col("neg_through") + F.col("neg")
    agg = c.groupBy("model_version", "P", "N").agg(F.sum(F.col("pos") * tp / (tp + fp)).alias("_s"))
    ap = F.when(F.col("P") > 0, F.col("_s") / F.col("P"))
    prev = F.when(F.col("P") > 0, F.col("P") / (F.col("P") + F.col("N")))
    return agg.select("model_version", ap.alias("average_precision"), prev.alias("prevalence"), (ap / prev).alias("lift"))


# ---------------------------------------------------------------------------------------
# Threshold sweeps


def grid_sweep(rows: DataFrame, keys: list[str], thresholds: list[float]) -> DataFrame:
    """(keys..., step, threshold, tp, fp, tn, fn) for predicted positive at score >= threshold.

    Each row falls into the cell of the largest threshold not above its score before anything
    is shuffled, so the shuffle holds at most keys x thresholds rows per task.
    """
    arr = F.array(*[F.lit(float(t)) for t in thresholds])
    cell = F.size(F.filter(arr, lambda t: t <= F.col("churn_probability"))) - 1
    cells = rows.groupBy(*keys, cell.alias("step")).agg(
        F.count_if(F.col("churn") == 1).alias("pos"), F.count_if(F.col("churn") == 0).alias("neg")
    )
    totals = cells.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = totals.select(*keys, "P", "N", F.posexplode(arr).alias("step", "threshold"))
    j = grid.join(cells, keys + ["step"], "left").fillna(0, ["pos", "neg"])
    w = Window.partitionBy(*keys).orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w))
    return j.select(*keys, F.col("step").cast("int").alias("step"), "threshold", "tp", "fp",
                    (F.col("N") - F.col("fp")).alias("tn"), (F.col("P") - F.col("tp")).alias("fn"))


F1_GRID = [k / 100 for k in range(5, 96)]


def best_macro_f1(sweep: DataFrame, keys: list[str]) -> DataFrame:
    m = metric_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    s = sweep.withColumn("f1_macro", m["f1_macro"])
    best = s.groupBy(*keys).agg(F.max(F.struct(F.col("f1_macro"), (-F.col("step")).alias("neg_step"), F.col("threshold"))).alias("b"))
    half = s.where(F.col("threshold") == 0.5).select(*keys, F.col("f1_macro").alias("f1_macro_at_half"))
    return best.select(*keys, F.col("b.threshold").alias("best_threshold"), F.col("b.f1_macro").alias("best_f1_macro")).join(half, keys, "left")


def macro_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version, the grid threshold (0.05..0.95) with the best macro-F1, lowest on ties."""
    sweep = grid_sweep(scored_rows(Tables(spark, tables_dir)), ["model_version"], F1_GRID)
    return best_macro_f1(sweep, ["model_version"])


#: 0.05 + 0.9 i / 99, rounded once, so that step 11 is 0.15 and catches scores of 0.15.
PROFIT_GRID = [float(Fraction(1, 20) + Fraction(i, 110)) for i in range(100)]


def profit_table(rows: DataFrame, keys: list[str], benefit_tp: float = 200.0, cost_fp: float = 15.0) -> DataFrame:
    s = grid_sweep(rows, keys, PROFIT_GRID).withColumn("profit", F.lit(benefit_tp) * F.col("tp") - F.lit(cost_fp) * F.col("fp"))
    best = s.groupBy(*keys).agg(F.max(F.struct(F.col("profit"), (-F.col("step")).alias("ns"))).alias("_b"))
    s = s.join(best, keys).withColumn("is_best", (F.col("profit") == F.col("_b.profit")) & (F.col("step") == -F.col("_b.ns")))
    return s.select(*keys, "step", "threshold", F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"), "profit", "is_best")


def profit_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign profit (200 per caught churner, 15 per false alarm) over 100 thresholds."""
    return profit_table(scored_rows(Tables(spark, tables_dir)), ["model_version"])


def version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All logged versions side by side, ranked by ROC-AUC, with the effect of their thresholds."""
    rows = scored_rows(Tables(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    conf = confusion_table(rows, ["model_version"])
    half_c = confusion_counts(rows, F.when(F.col("churn_probability") >= 0.5, 1).otherwise(0), ["model_version"])
    half = half_c.select("model_version", metric_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))["f1_macro"].alias("f1_macro_at_half"))
    auc = auc_table(rows, ["model_version"]).select("model_version", "roc_auc")
    j = conf.join(half, "model_version").join(auc, "model_version")
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model_version"))
    return j.select(
        "model_version", F.row_number().over(w).cast("int").alias("auc_rank"), "roc_auc", "precision", "recall", "accuracy",
        "f1_churn", "f1_macro", "f1_macro_at_half", (F.col("f1_macro") - F.col("f1_macro_at_half")).alias("delta_f1_macro"),
    )


# ---------------------------------------------------------------------------------------
# Error analysis


def segment_of(y: Column, pred: Column) -> Column:
    return F.when((y == 1) & (pred == 1), "TP").when((y == 1) & (pred == 0), "FN").when((y == 0) & (pred == 1), "FP").otherwise("TN")


def segmented_rows(tables: Tables) -> DataFrame:
    return scored_rows(tables).withColumn("segment", segment_of(F.col("churn"), F.col("predicted")))


def error_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored subscriber of each version labelled TP, FN, FP or TN."""
    s = segmented_rows(Tables(spark, tables_dir))
    return s.select("model_version", "customerID", "churn", F.col("predicted").cast("int").alias("predicted"), "churn_probability", "segment")


def _revenue_at_risk(seg: DataFrame, months: int = 3) -> DataFrame:
    versions = seg.select("model_version").distinct()
    fn = seg.where(F.col("segment") == "FN").withColumn("rev", F.coalesce(F.col("MonthlyCharges"), F.lit(0.0)) * months)
    agg = fn.groupBy("model_version").agg(F.count("*").alias("n_fn"), F.sum("rev").alias("total"), F.avg("rev").alias("mean"))
    return versions.join(agg, "model_version", "left").select(
        "model_version", F.coalesce("n_fn", F.lit(0)).cast("long").alias("n_fn"),
        F.coalesce("total", F.lit(0.0)).alias("total_revenue_at_risk"), F.col("mean").alias("mean_revenue_at_risk"),
    )


def revenue_at_risk(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Three months of billing from churners each version missed."""
    return _revenue_at_risk(segmented_rows(Tables(spark, tables_dir)), months)


def _seg_long(seg: DataFrame, feats: dict[str, Column]) -> DataFrame:
    items = [F.struct(F.lit(n).alias("feature"), e.cast("double").alias("x")) for n, e in feats.items()]
    return seg.select("model_version", "segment", F.explode(F.array(*items)).alias("_r")).select("model_version", "segment", "_r.*")


def numeric_profile_table(seg: DataFrame) -> DataFrame:
    long = _seg_long(seg, {"tenure": F.col("tenure"), "MonthlyCharges": F.col("MonthlyCharges"), "TotalCharges": F.col("TotalCharges")}).persist(StorageLevel.MEMORY_AND_DISK)
    keys = ["model_version", "segment", "feature"]
    st = long.groupBy(*keys).agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    med = exact_quantiles(long, keys, "x", [0.5]).select(*keys, F.col("value").alias("median"))
    return st.join(med, keys, "left").select(*keys, "n", "mean", "median", "std")


def segment_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median and deviation of tenure and charges per error segment and version."""
    return numeric_profile_table(segmented_rows(Tables(spark, tables_dir)))


def false_negative_mix_table(seg: DataFrame) -> DataFrame:
    fn = seg.where(F.col("segment") == "FN")
    long = fn.select("model_version", F.explode(F.array(
        F.struct(F.lit("Contract").alias("dimension"), F.col("Contract").alias("level")),
        F.struct(F.lit("PaymentMethod").alias("dimension"), F.col("PaymentMethod").alias("level")),
    )).alias("_r")).select("model_version", "_r.*")
    agg = long.groupBy("model_version", "dimension", "level").agg(F.count("*").alias("n_fn"))
    tot = F.sum("n_fn").over(Window.partitionBy("model_version", "dimension"))
    return agg.select("model_version", "dimension", "level", "n_fn", (F.col("n_fn") * 100.0 / tot).alias("share_pct"))


def false_negative_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How missed churners of each version split by contract type and by payment method."""
    return false_negative_mix_table(segmented_rows(Tables(spark, tables_dir)))


def box_statistics_table(seg: DataFrame) -> DataFrame:
    keys = ["model_version", "segment", "feature"]
    long = _seg_long(seg, {"tenure": F.col("tenure"), "MonthlyCharges": F.col("MonthlyCharges"), "churn_probability": F.col("churn_probability")})
    long = long.where(F.col("x").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    q = exact_quantiles(long, keys, "x", [0.25, 0.5, 0.75]).groupBy(*keys).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"), F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    j = long.join(q, keys)
    agg = j.groupBy(*keys, "q1", "median", "q3", "iqr").agg(
        F.count("*").alias("n"), F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("whisker_high"), F.count_if((F.col("x") < lo) | (F.col("x") > hi)).alias("n_outliers"),
    )
    return agg.select(*keys, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers")


def segment_box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts per segment, feature and version."""
    return box_statistics_table(segmented_rows(Tables(spark, tables_dir)))


def revenue_concentration_table(seg: DataFrame) -> DataFrame:
    fn = seg.where(F.col("segment") == "FN").select(
        "model_version", "customerID", F.coalesce(F.col("MonthlyCharges"), F.lit(0.0)).alias("rev")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    tot = fn.groupBy("model_version").agg(F.count("*").alias("n"), F.sum("rev").alias("total"))
    widest = tot.agg(F.max("n")).first()[0] or 0
    cum = running_sum(fn, ["model_version"], ["rev", "customerID"], {"position": F.lit(1), "cum": F.col("rev")}, n_ranges=ranges_for(widest))
    j = cum.join(tot, "model_version")
    share = (F.col("position") * 100.0 / F.col("n"))
    rev_share = F.when(F.col("total") != 0, F.col("cum") * 100.0 / F.col("total"))
    rows = j.select("model_version", F.col("position").cast("long").alias("position"), "customerID", share.alias("customer_share"), rev_share.alias("revenue_share"))
    first80 = rows.where(F.col("customer_share") >= 80).groupBy("model_version").agg(F.min(F.struct("position", "revenue_share")).alias("_f"))
    return rows.join(first80, "model_version", "left").select(
        "model_version", "position", "customerID", "customer_share", "revenue_share", (F.lit(100.0) - F.col("_f.revenue_share")).alias("top20_share")
    )


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative revenue share against customer share among missed churners, per version."""
    return revenue_concentration_table(segmented_rows(Tables(spark, tables_dir)))


def business_summary_table(seg: DataFrame, months: int = 3) -> DataFrame:
    seg = seg.persist(StorageLevel.MEMORY_AND_DISK)
    c = seg.groupBy("model_version").agg(
        *[F.count_if(F.col("segment") == s).alias(f"n_{s.lower()}") for s in ("TP", "TN", "FP", "FN")],
        F.count("*").alias("_n"), F.avg(F.when(F.col("segment") == "FN", F.col("tenure").cast("double"))).alias("mean_fn_tenure"),
    )
    rev = _revenue_at_risk(seg, months).select("model_version", F.col("total_revenue_at_risk").alias("revenue_at_risk"))
    tp, tn, fp, fn = (F.col(f"n_{s}").cast("double") for s in ("tp", "tn", "fp", "fn"))
    return c.join(rev, "model_version").select(
        "model_version", "n_tp", "n_tn", "n_fp", "n_fn",
        *[(F.col(f"n_{s}") * 100.0 / F.col("_n")).alias(f"pct_{s}") for s in ("tp", "tn", "fp", "fn")],
        _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"), _ratio(fn, tp + fn).alias("miss_rate"),
        "revenue_at_risk", "mean_fn_tenure",
    )


def business_summary(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """One-line business view of each version: segments, precision, recall, misses and revenue at risk."""
    return business_summary_table(segmented_rows(Tables(spark, tables_dir)), months)


def example_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest scored, first churner and first non-churner (by id) per version."""
    rows = scored_rows(Tables(spark, tables_dir))
    item = F.struct(F.col("customerID"), F.col("churn_probability"), F.col("churn"))
    agg = rows.groupBy("model_version").agg(
        F.min(F.struct((-F.col("churn_probability")).alias("k"), F.col("customerID").alias("k2"), item.alias("r"))).alias("highest_score"),
        F.min(F.struct(F.col("churn_probability").alias("k"), F.col("customerID").alias("k2"), item.alias("r"))).alias("lowest_score"),
        F.min(F.when(F.col("churn") == 1, F.struct(F.lit(0.0).alias("k"), F.col("customerID").alias("k2"), item.alias("r")))).alias("first_churner"),
        F.min(F.when(F.col("churn") == 0, F.struct(F.lit(0.0).alias("k"), F.col("customerID").alias("k2"), item.alias("r")))).alias("first_non_churner"),
    )
    kinds = ["highest_score", "lowest_score", "first_churner", "first_non_churner"]
    ex = agg.select("model_version", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("v")) for k in kinds])).alias("_e"))
    return ex.where(F.col("_e.v").isNotNull()).select(
        "model_version", F.col("_e.kind").alias("kind"), F.col("_e.v.r.customerID").alias("customerID"),
        F.col("_e.v.r.churn_probability").alias("churn_probability"), F.col("_e.v.r.churn").alias("churn"),
    )


# ---------------------------------------------------------------------------------------
# Rank agreement between two versions


def mid_ranks(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add the mid-rank (average rank of ties) of ``col`` over all rows."""
    d = df.groupBy(F.col(col).alias("_v")).agg(F.count("*").alias("_c"))
    cum = running_sum(d, [], ["_v"], {"_t": "_c"}, bucket=F.least(F.greatest(F.floor(F.col("_v") * SCORE_RANGES), F.lit(0)), F.lit(SCORE_RANGES - 1)))
    r = cum.select(F.col("_v").alias(col), ((F.col("_t") - F.col("_c")) + (F.col("_c") + 1) / 2.0).alias(name), F.col("_c").alias(f"{name}_ties"))
    return df.join(r, col)


def discordant_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Number of pairs with a_j < a_i and b_j > b_i, by divide and conquer on the rank of a.

    Rows get the dense rank of a; at level L, rows sharing ``rank >> (L+1)`` form a
    group whose lower half (bit L clear) is counted against its upper half with a
    running count over b.  Each pair is counted once, at the highest differing bit, and
    the work is n x log(distinct a) rows spread over (level, group) partitions.
    """
    d = df.groupBy(F.col(a).alias("_a")).count()
    dense = running_sum(d, [], ["_a"], {"_ra": F.lit(1)}, bucket=F.least(F.greatest(F.floor(F.col("_a") * SCORE_RANGES), F.lit(0)), F.lit(SCORE_RANGES - 1)))
    levels = max(1, int(math.ceil(math.log2(max(2, d.count())))))
    ranked = df.join(dense.select(F.col("_a").alias(a), (F.col("_ra") - 1).cast("long").alias("_r")), a)
    exploded = ranked.select(F.col(b).alias("_b"), "_r", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_L"))
    staged = exploded.select(
        "_L", F.expr("shiftright(_r, _L + 1)").alias("_g"), (F.expr("shiftright(_r, _L)") % 2).alias("_side"), "_b"
    )
    cum = running_sum(
        staged, ["_L", "_g"], [F.col("_b").desc(), F.col("_side").desc()], {"_above": F.when(F.col("_side") == 0, 1).otherwise(0)},
        bucket=F.least(F.greatest(F.floor((1 - F.col("_b")) * SCORE_RANGES), F.lit(0)), F.lit(SCORE_RANGES - 1)),
    )
    return cum.where(F.col("_side") == 1).agg(F.coalesce(F.sum("_above"), F.lit(0)).cast("long").alias("n_discordant"))


def score_rank_correlation(spark: SparkSession, tables_dir: str, version_a: str = "churn-gbt-4.0", version_b: str = "churn-rf-1.1") -> DataFrame:
    """Spearman and Kendall tau-b rank agreement of two versions' latest scores."""
    s = latest_scores(Tables(spark, tables_dir).score_log, [version_a, version_b])
    pairs = s.groupBy("customerID").agg(
        F.max(F.when(F.col("model_version") == version_a, F.col("churn_probability"))).alias("a"),
        F.max(F.when(F.col("model_version") == version_b, F.col("churn_probability"))).alias("b"),
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    ranked = mid_ranks(mid_ranks(pairs, "a", "ra"), "b", "rb")
    rho = ranked.agg(F.count("*").alias("n"), F.corr("ra", "rb").alias("spearman_rho"))
    ties_a = pairs.groupBy("a").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("t_a"))
    ties_b = pairs.groupBy("b").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("t_b"))
    ties_ab = pairs.groupBy("a", "b").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("t_ab"))
    disc = discordant_pairs(pairs, "a", "b")
    j = attach_scalars(attach_scalars(attach_scalars(attach_scalars(rho, ties_a), ties_b), ties_ab), disc)
    n = F.col("n").cast("double")
    n0 = n * (n - 1) / 2
    conc = n0 - F.col("t_a") - F.col("t_b") + F.col("t_ab") - F.col("n_discordant")
    tau = (conc - F.col("n_discordant")) / F.sqrt((n0 - F.col("t_a")) * (n0 - F.col("t_b")))
    r = F.col("spearman_rho")
    # A column function's inputs are computed for every row, so the divisor must not reach 0.
    t_stat = r * F.sqrt((n - 2) / F.greatest(1 - r * r, F.lit(1e-300)))
    z = 3 * F.col("kendall_tau_b") * F.sqrt(n * (n - 1)) / F.sqrt(2 * (2 * n + 5))
    out = j.select("n", "spearman_rho", tau.alias("kendall_tau_b"))
    out = out.withColumn("spearman_p", F.when(F.abs(r) < 1, 2 * t_sf(F.abs(t_stat), n - 2)).otherwise(F.lit(0.0)))
    out = out.withColumn("kendall_p", 2 * normal_sf(F.abs(z)))
    agreement = F.when(r > 0.8, "high").when(r > 0.5, "moderate").otherwise("low")
    return out.select("n", "spearman_rho", "spearman_p", "kendall_tau_b", "kendall_p", agreement.alias("agreement"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

SCORED_ROWS_SQL = (
    CURRENT_SQL + ", " + LATEST_SCORES_SQL + ", "
    "sr AS (SELECT l.model_version, c.customerID, l.p, l.threshold, c.churn AS y, CASE WHEN l.p >= l.threshold THEN 1 ELSE 0 END AS pred, "
    "c.MonthlyCharges, c.tenure, c.total_charges AS TotalCharges, c.Contract, c.PaymentMethod FROM latest l JOIN cur c ON c.customerID = l.cid), "
    "seg AS (SELECT *, CASE WHEN y = 1 AND pred = 1 THEN 'TP' WHEN y = 1 THEN 'FN' WHEN pred = 1 THEN 'FP' ELSE 'TN' END AS segment FROM sr)"
)


def _metrics_sql(tp: str, fp: str, tn: str, fn: str) -> str:
    def r(a, b):
        return f"CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) ELSE 0.0 END"

    p1, r1 = r(f"{tp}::DOUBLE", f"{tp} + {fp}"), r(f"{tp}::DOUBLE", f"{tp} + {fn}")
    p0, r0 = r(f"{tn}::DOUBLE", f"{tn} + {fn}"), r(f"{tn}::DOUBLE", f"{tn} + {fp}")
    f1 = r(f"2 * ({p1}) * ({r1})", f"({p1}) + ({r1})")
    f0 = r(f"2 * ({p0}) * ({r0})", f"({p0}) + ({r0})")
    return (f"{p1} AS precision, {r1} AS recall, {r(f'({tp} + {tn})::DOUBLE', f'{tp} + {tn} + {fp} + {fn}')} AS accuracy, "
            f"{f1} AS f1_churn, (({f1}) + ({f0})) / 2 AS f1_macro")


CONFUSION_METRICS_SQL = (
    "WITH " + SCORED_ROWS_SQL + ", c AS (SELECT model_version, count(*) FILTER (y = 1 AND pred = 1) AS tp, count(*) FILTER (y = 0 AND pred = 0) AS tn, "
    "count(*) FILTER (y = 0 AND pred = 1) AS fp, count(*) FILTER (y = 1 AND pred = 0) AS fn FROM sr GROUP BY model_version) "
    "SELECT model_version, tp, tn, fp, fn, " + _metrics_sql("tp", "fp", "tn", "fn") + " FROM c"
)

ROC_AUC_BY_VERSION_SQL = (
    "WITH " + SCORED_ROWS_SQL + ", pn AS (SELECT a.model_version, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS w "
    "FROM sr a JOIN sr b ON a.model_version = b.model_version AND a.y = 1 AND b.y = 0 GROUP BY a.model_version), "
    "cnt AS (SELECT model_version, count(*) FILTER (y = 1) AS n_pos, count(*) FILTER (y = 0) AS n_neg FROM sr GROUP BY model_version) "
    "SELECT cnt.model_version, n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN w / (n_pos * n_neg) END AS roc_auc FROM cnt LEFT JOIN pn USING (model_version)"
)

ERROR_SEGMENTS_SQL = "WITH " + SCORED_ROWS_SQL + " SELECT model_version, customerID, y AS churn, pred AS predicted, p AS churn_probability, segment FROM seg"

REVENUE_AT_RISK_SQL = (
    "WITH " + SCORED_ROWS_SQL + ", v AS (SELECT DISTINCT model_version FROM seg), f AS (SELECT model_version, count(*) AS n_fn, "
    "sum(coalesce(MonthlyCharges, 0.0) * 3) AS t, avg(coalesce(MonthlyCharges, 0.0) * 3) AS m FROM seg WHERE segment = 'FN' GROUP BY model_version) "
    "SELECT v.model_version, coalesce(n_fn, 0) AS n_fn, coalesce(t, 0.0) AS total_revenue_at_risk, m AS mean_revenue_at_risk FROM v LEFT JOIN f USING (model_version)"
)

FALSE_NEGATIVE_MIX_SQL = (
    "WITH " + SCORED_ROWS_SQL + ", l AS (SELECT model_version, 'Contract' AS dimension, Contract AS level FROM seg WHERE segment = 'FN' UNION ALL "
    "SELECT model_version, 'PaymentMethod', PaymentMethod FROM seg WHERE segment = 'FN'), a AS (SELECT model_version, dimension, level, count(*) AS n_fn FROM l GROUP BY ALL) "
    "SELECT *, n_fn * 100.0 / sum(n_fn) OVER (PARTITION BY model_version, dimension) AS share_pct FROM a"
)

SEGMENT_NUMERIC_PROFILE_SQL = (
    "WITH " + SCORED_ROWS_SQL + ", l AS (SELECT model_version, segment, 'tenure' AS feature, CAST(tenure AS DOUBLE) AS x FROM seg UNION ALL "
    "SELECT model_version, segment, 'MonthlyCharges', MonthlyCharges FROM seg UNION ALL SELECT model_version, segment, 'TotalCharges', TotalCharges FROM seg) "
    "SELECT model_version, segment, feature, count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS std FROM l GROUP BY ALL"
)

MACRO_F1_THRESHOLD_SQL = (
    "WITH " + SCORED_ROWS_SQL + ", g AS (SELECT k, k / 100.0 AS t FROM range(5, 96) r(k)), "
    "c AS (SELECT model_version, k, t, count(*) FILTER (y = 1 AND p >= t) AS tp, count(*) FILTER (y = 0 AND p < t) AS tn, "
    "count(*) FILTER (y = 0 AND p >= t) AS fp, count(*) FILTER (y = 1 AND p < t) AS fn FROM sr, g GROUP BY ALL), "
    "m AS (SELECT model_version, k, t, " + _metrics_sql("tp", "fp", "tn", "fn") + " FROM c) "
    "SELECT b.model_version, b.t AS best_threshold, b.f1_macro AS best_f1_macro, h.f1_macro AS f1_macro_at_half "
    "FROM (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1_macro DESC, k) = 1) b "
    "JOIN (SELECT * FROM m WHERE k = 50) h USING (model_version)"
)

_CONF_SQL = (
    "c AS (SELECT model_version, count(*) FILTER (y = 1 AND pred = 1) AS tp, count(*) FILTER (y = 0 AND pred = 0) AS tn, "
    "count(*) FILTER (y = 0 AND pred = 1) AS fp, count(*) FILTER (y = 1 AND pred = 0) AS fn FROM sr GROUP BY model_version)"
)


def _r(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 THEN ({a})::DOUBLE / ({b}) ELSE 0.0 END"


CLASSIFICATION_REPORT_SQL = (
    "WITH " + SCORED_ROWS_SQL + ", " + _CONF_SQL + ", m AS (SELECT model_version, "
    + _r("tp", "tp + fp") + " AS p1, " + _r("tp", "tp + fn") + " AS r1, " + _r("tn", "tn + fn") + " AS p0, " + _r("tn", "tn + fp") + " AS r0, "
    "tp + fn AS s1, tn + fp AS s0 FROM c), f AS (SELECT *, " + _r("2 * p1 * r1", "p1 + r1") + " AS f1, " + _r("2 * p0 * r0", "p0 + r0") + " AS f0 FROM m) "
    "SELECT model_version, '0' AS class_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f UNION ALL "
    "SELECT model_version, '1', p1, r1, f1, s1 FROM f UNION ALL "
    "SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f UNION ALL "
    "SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1), (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM f"
)

ROC_CURVE_POINTS_SQL = (
    "WITH " + SCORED_ROWS_SQL + ", d AS (SELECT model_version, p AS s, count(*) FILTER (y = 1) AS pos, count(*) FILTER (y = 0) AS neg FROM sr GROUP BY ALL), "
    "t AS (SELECT model_version, sum(pos) AS P, sum(neg) AS N FROM d GROUP BY model_version), "
    "cu AS (SELECT d.model_version, s, sum(pos) OVER (PARTITION BY d.model_version ORDER BY s DESC) AS tp, "
    "sum(neg) OVER (PARTITION BY d.model_version ORDER BY s DESC) AS fp FROM d) "
    "SELECT cu.model_version, s AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, "
    "CASE WHEN P > 0 AND N > 0 THEN tp / P END AS tpr, CASE WHEN P > 0 AND N > 0 THEN fp / N END AS fpr FROM cu JOIN t USING (model_version) "
    "UNION ALL SELECT model_version, NULL, 0, 0, 0.0, 0.0 FROM t"
)

PRECISION_RECALL_SUMMARY_SQL = (
    "WITH " + SCORED_ROWS_SQL + ", d AS (SELECT model_version, p AS s, count(*) FILTER (y = 1) AS pos, count(*) FILTER (y = 0) AS neg FROM sr GROUP BY ALL), "
    "cu AS (SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY s DESC) AS tp, sum(neg) OVER (PARTITION BY model_version ORDER BY s DESC) AS fp, "
    "sum(pos) OVER (PARTITION BY model_version) AS P, sum(pos + neg) OVER (PARTITION BY model_version) AS n FROM d), "
    "a AS (SELECT model_version, P, n, sum(pos * tp / (tp + fp)) AS w FROM cu GROUP BY ALL) "
    "SELECT model_version, CASE WHEN P > 0 THEN w / P END AS average_precision, CASE WHEN P > 0 THEN P / n END AS prevalence, "
    "CASE WHEN P > 0 THEN (w / P) / (P / n) END AS lift FROM a"
)

EXAMPLE_CUSTOMERS_SQL = (
    "WITH " + SCORED_ROWS_SQL + ", k AS ("
    "SELECT model_version, 'highest_score' AS kind, arg_min(customerID, (-p, customerID)) AS customerID FROM sr GROUP BY model_version UNION ALL "
    "SELECT model_version, 'lowest_score', arg_min(customerID, (p, customerID)) FROM sr GROUP BY model_version UNION ALL "
    "SELECT model_version, 'first_churner', min(customerID) FROM sr WHERE y = 1 GROUP BY model_version UNION ALL "
    "SELECT model_version, 'first_non_churner', min(customerID) FROM sr WHERE y = 0 GROUP BY model_version) "
    "SELECT k.model_version, kind, k.customerID, sr.p AS churn_probability, sr.y AS churn FROM k JOIN sr USING (model_version, customerID)"
)

BUSINESS_SUMMARY_SQL = (
    "WITH " + SCORED_ROWS_SQL + ", c AS (SELECT model_version, count(*) FILTER (segment = 'TP') AS n_tp, count(*) FILTER (segment = 'TN') AS n_tn, "
    "count(*) FILTER (segment = 'FP') AS n_fp, count(*) FILTER (segment = 'FN') AS n_fn, count(*) AS n, "
    "coalesce(sum(coalesce(MonthlyCharges, 0.0) * 3) FILTER (segment = 'FN'), 0.0) AS revenue_at_risk, "
    "avg(CAST(tenure AS DOUBLE)) FILTER (segment = 'FN') AS mean_fn_tenure FROM seg GROUP BY model_version) "
    "SELECT model_version, n_tp, n_tn, n_fp, n_fn, n_tp * 100.0 / n AS pct_tp, n_tn * 100.0 / n AS pct_tn, n_fp * 100.0 / n AS pct_fp, "
    "n_fn * 100.0 / n AS pct_fn, " + _r("n_tp", "n_tp + n_fp") + " AS precision, " + _r("n_tp", "n_tp + n_fn") + " AS recall, "
    + _r("n_fn", "n_tp + n_fn") + " AS miss_rate, revenue_at_risk, mean_fn_tenure FROM c"
)
