"""Feature selection, error maps, blends and the combined report runs.

Selection statistics are per-feature aggregates over the long encoded table (one row per
customer and feature), so every feature is handled by the same hash aggregation; only
the per-feature result rows (bounded by the number of features) are ever collected.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..functions.stats import f_sf
from ..operators.latest import attach_scalars
from ..session import work_dir
from ..sources.tables import Tables
from ..sources.versioned import write_next
from . import information as info
from .evaluation import F1_GRID, best_macro_f1, grid_sweep, segment_of
from .features import EncoderState, encode_long, encode_wide, feature_base, fit_encoder, lineage_pairs
from .policy import latest_scores
from .subscribers import current_subscribers

COUNTED_PREFIXES = ("bin__", "nom__", "ord_contract__")


def _encoded(spark: SparkSession, tables_dir: str):
    base = feature_base(Tables(spark, tables_dir).extracts).persist(StorageLevel.MEMORY_AND_DISK)
    state = fit_encoder(base)
    long = encode_long(base, state, keep=["customerID", "churn"]).persist(StorageLevel.MEMORY_AND_DISK)
    return base, state, long


def encoded_mi(long: DataFrame) -> DataFrame:
    """MI with churn in nats per encoded feature: counts for coded features, k-NN for numerics."""
    counted = long.where(~F.col("feature").startswith("num__"))
    c = counted.groupBy("feature", F.col("value").alias("v"), F.col("churn").alias("y")).agg(F.count("*").alias("c"))
    mi_counted = info.single_measures(c).select("feature", F.col("mi").alias("mi_nats"))
    # Only the numerics are read again; the coded features are reduced to counts in one pass.
    nums = long.where(F.col("feature").startswith("num__")).persist(StorageLevel.MEMORY_AND_DISK)
    sd = nums.groupBy("feature").agg(F.stddev_samp("value").alias("_sd"))
    knn_in = nums.join(F.broadcast(sd), "feature").select("feature", F.col("customerID").alias("id"), F.col("churn").alias("y"),
                                             (F.col("value") / F.when(F.col("_sd") > 0, F.col("_sd")).otherwise(1.0)).alias("x"))
    return mi_counted.unionByName(info.knn_mi(knn_in))


def select_by_mi(mi: DataFrame, threshold: float = 0.01, minimum: int = 3, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., feature, mi_nats, rank, selected): features at or above the threshold, else the best half."""
    group = Window.partitionBy(*by)
    ranked = mi.withColumn("rank", F.row_number().over(group.orderBy(F.col("mi_nats").desc(), F.col("feature"))).cast("int"))
    ranked = ranked.withColumn("_d", F.count("*").over(group)).withColumn("_k", F.count_if(F.col("mi_nats") >= threshold).over(group))
    fallback = F.col("rank") <= F.greatest(F.lit(minimum), F.floor(F.col("_d") / 2))
    sel = F.when(F.col("_k") >= minimum, F.col("mi_nats") >= threshold).otherwise(fallback)
    return ranked.select(*by, "feature", "mi_nats", "rank", sel.alias("selected"))


def mi_encoded_selection(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Encoded features with MI >= 0.01 nats about churn, keeping at least a minimum number."""
    base = feature_base(Tables(spark, tables_dir).extracts).persist(StorageLevel.MEMORY_AND_DISK)
    return select_by_mi(encoded_mi(encode_long(base, fit_encoder(base), keep=["customerID", "churn"])), threshold)


def anova_table(long: DataFrame) -> DataFrame:
    cls = long.groupBy("feature", "churn").agg(F.count("*").alias("nc"), F.avg("value").alias("mc"), F.sum(F.pow("value", 2)).alias("sq"))
    allf = long.groupBy("feature").agg(F.count("*").alias("n"), F.avg("value").alias("m"))
    j = cls.join(allf, "feature")
    per = j.groupBy("feature", "n").agg(
        F.sum(F.col("nc") * F.pow(F.col("mc") - F.col("m"), 2)).alias("ssb"),
        F.sum(F.col("sq") - F.col("nc") * F.pow(F.col("mc"), 2)).alias("ssw"),
    )
    ssw = F.greatest(F.col("ssw"), F.lit(0.0))
    f = F.when(ssw > 1e-12 * F.greatest(F.col("ssb"), F.lit(1.0)), F.col("ssb") / (ssw / (F.col("n") - 2)))
    out = per.select("feature", f.alias("f_stat"), "n")
    out = out.withColumn("p_value", F.when(F.col("f_stat").isNotNull(), f_sf(F.col("f_stat"), F.lit(1.0), F.col("n") - 2)))
    w = Window.orderBy(F.col("f_stat").desc_nulls_last(), F.col("feature"))
    return out.select("feature", "f_stat", "p_value", F.row_number().over(w).cast("int").alias("rank"),
                      F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("selected"))


def anova_f_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA F test of each encoded feature between churners and non-churners."""
    _, _, long = _encoded(spark, tables_dir)
    return anova_table(long)


def lineage_feature_selection(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Encoded features selected when any raw source attribute carries >= 0.01 nats about churn."""
    base, state, _ = _encoded(spark, tables_dir)
    disc = info.discretised_attributes(Tables(spark, tables_dir).extracts)
    sm = info.single_measures(info.single_counts(disc, {c: F.col(c) for c in info.RAW_ATTRIBUTES}, F.col("churn")))
    kept = sm.where(F.col("mi") >= threshold).select(F.col("feature").alias("source_column"), F.lit(1).alias("_k"))
    lin = spark.createDataFrame(lineage_pairs(state), "feature string, source_column string")
    j = lin.join(kept, "source_column", "left")
    agg = j.groupBy("feature").agg(F.count("*").cast("int").alias("n_sources"), F.count("_k").cast("int").alias("kept_sources"))
    return agg.withColumn("selected", F.col("kept_sources") > 0)


def out_of_fold_error_profile(spark: SparkSession, tables_dir: str, kind: str = "random_forest") -> DataFrame:
    """Count and mean out-of-fold score per error segment, at the out-of-fold tuned threshold."""
    from .training import _split_bases, out_of_fold

    _, train, _ = _split_bases(spark, tables_dir)
    oof = out_of_fold(train, kind).persist(StorageLevel.MEMORY_AND_DISK)
    tuned = best_macro_f1(grid_sweep(oof.withColumn("_k", F.lit(1)), ["_k"], F1_GRID), ["_k"]).select("best_threshold")
    j = attach_scalars(oof, tuned)
    pred = F.when(F.col("churn_probability") >= F.coalesce(F.col("best_threshold"), F.lit(0.5)), 1).otherwise(0)
    seg = j.withColumn("segment", segment_of(F.col("churn"), pred))
    return seg.groupBy("segment").agg(F.count("*").alias("n"), F.avg("churn_probability").alias("mean_score"))


def principal_map(rows: DataFrame, state: EncoderState) -> DataFrame:
    """(customerID, pc1, pc2, segment): two leading principal components of the encoded features."""
    wide = encode_wide(rows, state, keep=["customerID", "segment"])
    names = state.feature_names()
    order = sorted(range(len(names)), key=lambda i: names[i])
    vec = VectorAssembler(inputCols=[f"f{i}" for i in order], outputCol="x").transform(wide)
    centred = StandardScaler(inputCol="x", outputCol="xc", withMean=True, withStd=False).fit(vec).transform(vec)
    pcs = PCA(k=2, inputCol="xc", outputCol="pc").fit(centred).transform(centred)
    arr = vector_to_array("pc")
    return pcs.select("customerID", arr[0].alias("pc1"), arr[1].alias("pc2"), "segment")


def error_map_2d(spark: SparkSession, tables_dir: str, model_version: str = "churn-gbt-4.0") -> DataFrame:
    """Two leading principal components of the encoded features, tagged by error segment."""
    t = Tables(spark, tables_dir)
    base = feature_base(t.extracts).persist(StorageLevel.MEMORY_AND_DISK)
    state = fit_encoder(base)
    s = latest_scores(t.score_log, [model_version])
    rows = base.join(s.select("customerID", "churn_probability", "threshold"), "customerID")
    rows = rows.withColumn("segment", segment_of(F.col("churn"), F.when(F.col("churn_probability") >= F.col("threshold"), 1).otherwise(0)))
    return principal_map(rows, state)


BLEND_MEMBERS = ("churn-gbt-4.0", "churn-rf-1.1", "churn-mlp-0.9")


def simplex_grid(step: int = 20) -> list[tuple[float, float, float]]:
    """Non-negative weights summing to one on a 1/step grid."""
    return [(i / step, j / step, (step - i - j) / step) for i in range(step + 1) for j in range(step + 1 - i)]


def blend_weight_search(spark: SparkSession, tables_dir: str, members: tuple[str, str, str] = BLEND_MEMBERS, step: int = 20) -> DataFrame:
    """Weights of three logged versions whose blended score has the best macro-F1 at its best threshold."""
    t = Tables(spark, tables_dir)
    s = latest_scores(t.score_log, list(members))
    wide = s.groupBy("customerID").agg(*[F.max(F.when(F.col("model_version") == m, F.col("churn_probability"))).alias(f"s{i}") for i, m in enumerate(members)])
    wide = wide.where(F.col("s0").isNotNull() & F.col("s1").isNotNull() & F.col("s2").isNotNull())
    cur = current_subscribers(t.extracts).select("customerID", "churn")
    rows = wide.join(cur, "customerID")
    weights = F.array(*[F.struct(F.lit(k).alias("w"), F.lit(a).alias("w0"), F.lit(b).alias("w1"), F.lit(c).alias("w2"))
                        for k, (a, b, c) in enumerate(simplex_grid(step))])
    blended = rows.select("customerID", "churn", "s0", "s1", "s2", F.explode(weights).alias("_g")).select("customerID", "churn", "s0", "s1", "s2", "_g.*")
    blended = blended.withColumn("churn_probability", F.col("w0") * F.col("s0") + F.col("w1") * F.col("s1") + F.col("w2") * F.col("s2"))
    best = best_macro_f1(grid_sweep(blended, ["w"], F1_GRID), ["w"])
    grid = spark.createDataFrame([(k, a, b, c) for k, (a, b, c) in enumerate(simplex_grid(step))], "w int, w0 double, w1 double, w2 double")
    top = best.join(F.broadcast(grid), "w").orderBy(F.col("best_f1_macro").desc(), F.col("w")).limit(1)
    return top.select(F.col("w0").alias("w_gbt_4_0"), F.col("w1").alias("w_rf_1_1"), F.col("w2").alias("w_mlp_0_9"),
                      F.col("best_threshold").alias("threshold"), F.col("best_f1_macro").alias("f1_macro"))


def feature_diagnostics_run(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Entropy, MI, redundancy, conditional-MI, interaction and engineered checks in one table."""
    def long(df: DataFrame, analysis: str, a: str, b: str | None, value: str, label: str | None = None) -> DataFrame:
        return df.select(F.lit(analysis).alias("analysis"), F.col(a).alias("feature_a"),
                         (F.col(b) if b else F.lit(None).cast("string")).alias("feature_b"), F.col(value).alias("value"),
                         (F.col(label) if label else F.lit(None).cast("string")).alias("label"))

    parts = [
        long(info.entropy_profile(spark, tables_dir), "entropy", "feature", None, "entropy_bits"),
        long(info.target_mutual_information(spark, tables_dir), "target_mi", "feature", None, "mi_nats"),
        long(info.knn_mutual_information(spark, tables_dir), "target_mi", "feature", None, "mi_nats"),
        long(info.mi_redundancy_selection(spark, tables_dir), "redundancy", "feature_a", "feature_b", "ratio"),
        long(info.conditional_mi_matrix(spark, tables_dir), "conditional_mi", "feature_a", "feature_b", "value"),
        long(info.interaction_matrix(spark, tables_dir), "interaction", "feature_a", "feature_b", "value"),
        long(info.engineered_feature_validation(spark, tables_dir), "engineered", "feature_a", "feature_b", "value", "label"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return write_next(out, report_path or work_dir(spark, "feature_diagnostics"))
