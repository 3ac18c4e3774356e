"""Exact tree attributions of churn models and the reports built on them.

Attributions are path-dependent tree Shapley values (Lundberg et al.), computed for every
row in ``mapInPandas`` tasks: the fitted trees (bounded by the model size, not the data)
are read from the saved model and shipped to the tasks; each task explains its own
partition of subscribers.  Boosted-tree values are in log-odds (MLlib's boosted
probability is sigmoid(2 x margin)); forest values are in probability units.
Aggregations over the attributions (importance, top factors, waterfalls) are ordinary
grouped Spark jobs partitioned by customer or feature.
"""

from __future__ import annotations

import math
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..functions.columns import risk_tier
from ..session import work_dir
from ..sources.tables import Tables
from .features import encode_wide, feature_base, lineage_pairs
from .training import FittedChurnModel, _split_bases, fit_model

# ---------------------------------------------------------------------------------------
# Trees


def ensemble_trees(spark: SparkSession, fitted: FittedChurnModel, path: str) -> tuple[list[dict], float, str]:
    """Node arrays of every tree and the factor that turns summed tree values into model units."""
    fitted.model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.rawCount", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold", "nodeData.split.numCategories",
    ).collect()
    weights = list(fitted.model.treeWeights)
    trees: dict[int, list] = {}
    for r in nodes:
        trees.setdefault(r["treeID"], []).append(r)
    out = []
    for tid in sorted(trees):
        rows = sorted(trees[tid], key=lambda r: r["id"])
        n = len(rows)
        t = {
            "left": np.array([r["leftChild"] for r in rows], dtype=np.int64),
            "right": np.array([r["rightChild"] for r in rows], dtype=np.int64),
            "feature": np.array([r["featureIndex"] for r in rows], dtype=np.int64),
            "threshold": np.array([(r["leftCategoriesOrThreshold"] or [0.0])[0] for r in rows], dtype=np.float64),
            "categories": [set(r["leftCategoriesOrThreshold"] or []) if (r["numCategories"] or -1) > 0 else None for r in rows],
            "cover": np.array([float(r["rawCount"]) for r in rows], dtype=np.float64),
            "weight": float(weights[tid]),
        }
        if fitted.kind == "random_forest":
            stats = [r["impurityStats"] or [0.0, 0.0] for r in rows]
            t["value"] = np.array([s[1] / sum(s) if sum(s) > 0 else 0.0 for s in stats], dtype=np.float64)
        else:
            t["value"] = np.array([r["prediction"] for r in rows], dtype=np.float64)
        assert len(t["left"]) == n
        out.append(t)
    if fitted.kind == "random_forest":
        scale, units = 1.0 / max(1, len(out)), "probability"
    else:
        scale, units = 2.0, "log_odds"
    return out, scale, units


def _goes_left(t: dict, j: int, x: np.ndarray) -> bool:
    cats = t["categories"][j]
    v = x[t["feature"][j]]
    return (v in cats) if cats is not None else (v <= t["threshold"][j])


def tree_expectation(t: dict, j: int = 0) -> float:
    """Cover-weighted mean of the tree's leaf values."""
    if t["left"][j] < 0:
        return t["value"][j]
    lc, rc = t["left"][j], t["right"][j]
    return (t["cover"][lc] * tree_expectation(t, lc) + t["cover"][rc] * tree_expectation(t, rc)) / t["cover"][j]


def tree_shap(t: dict, x: np.ndarray, phi: np.ndarray, scale: float) -> None:
    """Add scale x the path-dependent Shapley values of one tree at x into phi."""

    def extend(path, pz, po, pi):
        path = [list(e) for e in path]
        depth = len(path)
        path.append([pi, pz, po, 1.0 if depth == 0 else 0.0])
        for i in range(depth - 1, -1, -1):
            path[i + 1][3] += po * path[i][3] * (i + 1) / (depth + 1)
            path[i][3] = pz * path[i][3] * (depth - i) / (depth + 1)
        return path

    def unwind(path, i):
        path = [list(e) for e in path]
        depth = len(path) - 1
        n = path[depth][3]
        o, z = path[i][2], path[i][1]
        for j in range(depth - 1, -1, -1):
            if o != 0:
                tmp = path[j][3]
                path[j][3] = n * (depth + 1) / ((j + 1) * o)
                n = tmp - path[j][3] * z * (depth - j) / (depth + 1)
            else:
                path[j][3] = path[j][3] * (depth + 1) / (z * (depth - j))
        for j in range(i, depth):
            path[j][0], path[j][1], path[j][2] = path[j + 1][0], path[j + 1][1], path[j + 1][2]
        return path[:depth]

    def unwound_sum(path, i):
        depth = len(path) - 1
        o, z = path[i][2], path[i][1]
        total = 0.0
        n = path[depth][3]
        if o != 0:
            for j in range(depth - 1, -1, -1):
                tmp = n * (depth + 1) / ((j + 1) * o)
                total += tmp
                n = path[j][3] - tmp * z * (depth - j) / (depth + 1)
        else:
            for j in range(depth - 1, -1, -1):
                total += path[j][3] * (depth + 1) / (z * (depth - j))
        return total

    def recurse(j, path, pz, po, pi):
        path = extend(path, pz, po, pi)
        if t["left"][j] < 0:
            for i in range(1, len(path)):
                w = unwound_sum(path, i)
                phi[path[i][0]] += scale * w * (path[i][2] - path[i][1]) * t["value"][j]
            return
        d = t["feature"][j]
        hot, cold = (t["left"][j], t["right"][j]) if _goes_left(t, j, x) else (t["right"][j], t["left"][j])
        iz = io = 1.0
        k = next((i for i in range(1, len(path)) if path[i][0] == d), None)
        if k is not None:
            iz, io = path[k][1], path[k][2]
            path = unwind(path, k)
        cov = t["cover"][j]
        recurse(hot, path, iz * t["cover"][hot] / cov, io, d)
        recurse(cold, path, iz * t["cover"][cold] / cov, 0.0, d)

    recurse(0, [], 1.0, 1.0, -1)


def ensemble_shap(trees: list[dict], scale: float, X: np.ndarray) -> tuple[np.ndarray, float]:
    """Attributions (rows x features) and the base value of a tree ensemble."""
    base = scale * sum(t["weight"] * tree_expectation(t) for t in trees)
    phi = np.zeros(X.shape, dtype=np.float64)
    for r in range(X.shape[0]):
        for t in trees:
            tree_shap(t, X[r], phi[r], scale * t["weight"])
    return phi, base


def _leaf_paths(t: dict):
    """(leaf, [(node, goes_left, feature)], {feature: z}) for every leaf of a tree."""
    out = []

    def walk(j, path, z):
        if t["left"][j] < 0:
            out.append((j, list(path), dict(z)))
            return
        d = int(t["feature"][j])
        for child, left in ((t["left"][j], True), (t["right"][j], False)):
            z2 = dict(z)
            z2[d] = z2.get(d, 1.0) * t["cover"][child] / t["cover"][j]
            walk(child, path + [(j, left, d)], z2)

    walk(0, [], {})
    return out


def ensemble_shap_batch(trees: list[dict], scale: float, X: np.ndarray) -> tuple[np.ndarray, float]:
    """Path-dependent tree Shapley values for a batch of rows, vectorised over rows.

    Per leaf, with the unique path features F (m of them), cover fractions z_f and
    indicators o_f(x) that x follows the path's conditions on f, feature i receives
    v (o_i - z_i) sum_k k!(m-1-k)!/m! [t^k] prod_{g != i} (z_g + o_g t).
    """
    n, _ = X.shape
    phi = np.zeros(X.shape, dtype=np.float64)
    base = scale * sum(t["weight"] * tree_expectation(t) for t in trees)
    for t in trees:
        w_t = scale * t["weight"]
        for leaf, path, z in _leaf_paths(t):
            feats = list(z)
            m = len(feats)
            if m == 0:
                continue
            o = {}
            for f in feats:
                ok = np.ones(n, dtype=bool)
                for j, left, d in path:
                    if d != f:
                        continue
                    cats = t["categories"][j]
                    go_left = np.isin(X[:, d], list(cats)) if cats is not None else X[:, d] <= t["threshold"][j]
                    if "missing_left" in t and t["missing_left"][j]:
                        go_left |= np.isnan(X[:, d])
                    ok &= go_left if left else ~go_left
                o[f] = ok.astype(np.float64)
            coef = np.array([math.factorial(k) * math.factorial(m - 1 - k) / math.factorial(m) for k in range(m)])
            v = t["value"][leaf] * w_t
            for i in feats:
                poly = np.zeros((n, m), dtype=np.float64)
                poly[:, 0] = 1.0
                deg = 0
                for g in feats:
                    if g == i:
                        continue
                    nxt = poly * z[g]
                    nxt[:, 1 : deg + 2] += poly[:, : deg + 1] * o[g][:, None]
                    poly = nxt
                    deg += 1
                phi[:, i] += v * (o[i] - z[i]) * (poly @ coef)
    return phi, base


# ---------------------------------------------------------------------------------------
# Jobs


def _explain_with(trees: list[dict], scale: float, rows: DataFrame, names: list[str]) -> DataFrame:
    """Attributions of ``rows`` (customerID, then one column per name) in batches."""
    base_value = scale * sum(t["weight"] * tree_expectation(t) for t in trees)

    def explain(batches):
        for pdf in batches:
            X = pdf.iloc[:, 1:].to_numpy(dtype=np.float64)
            phi, _ = ensemble_shap_batch(trees, scale, X)
            yield pd.DataFrame({
                "customerID": np.repeat(pdf["customerID"].to_numpy(), len(names)),
                "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                "feature_value": X.reshape(-1),
                "attribution": phi.reshape(-1),
                "base_value": np.full(len(pdf) * len(names), base_value),
            })

    return rows.mapInPandas(explain, "customerID string, feature string, feature_value double, attribution double, base_value double")


def explain_rows(spark: SparkSession, fitted: FittedChurnModel, base: DataFrame, model_dir: str) -> DataFrame:
    """(customerID, feature, feature_value, attribution, base_value) for every row of ``base``."""
    trees, scale, _ = ensemble_trees(spark, fitted, model_dir)
    index = {n: i for i, n in enumerate(fitted.encoder.feature_names())}
    wide = encode_wide(base, fitted.encoder, keep=["customerID"]).select("customerID", *[F.col(f"f{index[n]}").alias(f"x{k}") for k, n in enumerate(fitted.features)])
    return _explain_with(trees, scale, wide, fitted.features)


def stored_trees(nodes: DataFrame) -> tuple[list[dict], list[str]]:
    """Trees of a model that is saved as one row per node, and the features they split on.

    A tree's root is nobody's child.  Values below a threshold go left; so do missing ones where the
    node says so.  The nodes are bounded by the model, not by the data.
    """
    rows = nodes.orderBy("tree", "node_id").collect()
    children = {r[side] for r in rows for side in ("left_id", "right_id")}
    names = sorted({r["feature"] for r in rows if r["left_id"]})
    trees = []
    for tree in sorted({r["tree"] for r in rows}):
        own = sorted((r for r in rows if r["tree"] == tree), key=lambda r: r["node_id"] in children)
        at = {r["node_id"]: i for i, r in enumerate(own)}
        column = lambda f, own=own: np.array([f(r) for r in own])
        trees.append({
            "left": column(lambda r, at=at: at.get(r["left_id"], -1)), "right": column(lambda r, at=at: at.get(r["right_id"], -1)),
            "feature": column(lambda r: names.index(r["feature"]) if r["left_id"] else -1),
            "threshold": column(lambda r: np.nextafter(r["threshold"], -np.inf)),  # the largest value below it
            "missing_left": column(lambda r: r["missing_left"]), "categories": [None] * len(own),
            "cover": column(lambda r: float(r["cover"])), "value": column(lambda r: r["leaf_value"]), "weight": 1.0,
        })
    return trees, names


def explain_stored(base: DataFrame, nodes: DataFrame) -> DataFrame:
    """(customerID, feature, feature_value, attribution, base_value) in log-odds, by a model saved as nodes.

    Base value and attributions of a customer add up to the model's raw output.
    """
    trees, names = stored_trees(nodes)
    found = _explain_with(trees, 1.0, base.select("customerID", *[F.col(n).cast("double") for n in names]), names)
    return found.withColumn("feature_value", F.nullif("feature_value", F.lit(float("nan"))))


def tree_attributions_small_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact attributions of the saved boosted model for every current subscriber."""
    t = Tables(spark, tables_dir)
    return explain_stored(feature_base(t.extracts), t.saved_model_nodes)


def _fitted(spark: SparkSession, tables_dir: str, kind: str):
    _, train, _ = _split_bases(spark, tables_dir)
    fitted = fit_model(train, kind)
    base = feature_base(Tables(spark, tables_dir).extracts)
    return fitted, base


def tree_attributions(spark: SparkSession, tables_dir: str, kind: str = "gradient_boosting", out_dir: str | None = None) -> DataFrame:
    """Exact per-feature tree attributions of a fitted boosted (or forest) model for every current row."""
    fitted, base = _fitted(spark, tables_dir, kind)
    out_dir = out_dir or work_dir(spark, "explain", kind)
    rows = explain_rows(spark, fitted, base, f"{out_dir}/trees")
    rows.write.mode("overwrite").parquet(f"{out_dir}/attributions")
    return spark.read.parquet(f"{out_dir}/attributions")


MAGNITUDES = [(0.5, "very_high"), (0.2, "high"), (0.1, "medium")]


def top_factors(attr: DataFrame, scored: DataFrame | None, top_n: int = 3) -> DataFrame:
    w = Window.partitionBy("customerID").orderBy(F.abs("attribution").desc(), F.col("feature"))
    top = attr.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= top_n)
    mag = F.abs("attribution")
    label = F.when(mag > MAGNITUDES[0][0], MAGNITUDES[0][1]).when(mag > MAGNITUDES[1][0], MAGNITUDES[1][1]).when(mag > MAGNITUDES[2][0], MAGNITUDES[2][1]).otherwise("low")
    top = top.select("customerID", "position", "feature", "attribution",
                     F.when(F.col("attribution") > 0, "increases_risk").otherwise("decreases_risk").alias("direction"), label.alias("magnitude"))
    if scored is None:
        return top.withColumn("churn_probability", F.lit(None).cast("double")).withColumn("risk_tier", F.lit(None).cast("string"))
    return top.join(scored, "customerID", "left").withColumn("risk_tier", risk_tier("churn_probability"))


def top_risk_factors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each current subscriber's three strongest attributed churn drivers, with direction and size."""
    fitted, base = _fitted(spark, tables_dir, "gradient_boosting")
    out_dir = out_dir or work_dir(spark, "explain", "top_factors")
    attr = explain_rows(spark, fitted, base, f"{out_dir}/trees").persist(StorageLevel.MEMORY_AND_DISK)
    scored = fitted.score(base)
    return top_factors(attr, scored)


def global_importance(attr: DataFrame) -> DataFrame:
    g = attr.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    return g.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_abs_attribution").desc(), F.col("feature"))).cast("int"))


def global_attribution_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution over all current subscribers."""
    return global_importance(tree_attributions(spark, tables_dir))


def waterfall(attr: DataFrame, entries: int = 9) -> DataFrame:
    w = Window.partitionBy("customerID").orderBy(F.abs("attribution").desc(), F.col("feature"))
    ranked = attr.withColumn("_r", F.row_number().over(w))
    head = ranked.where(F.col("_r") <= entries).select("customerID", F.col("_r").alias("position"), F.col("feature").alias("label"), "attribution", "base_value")
    rest = ranked.where(F.col("_r") > entries).groupBy("customerID", "base_value").agg(F.sum("attribution").alias("attribution"))
    rest = rest.select("customerID", F.lit(entries + 1).alias("position"), F.lit("other features").alias("label"), "attribution", "base_value")
    allr = head.unionByName(rest)
    cw = Window.partitionBy("customerID").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = allr.withColumn("total_after", F.col("base_value") + F.sum("attribution").over(cw))
    return out.select("customerID", F.col("position").cast("int").alias("position"), "label", "attribution",
                      (F.col("total_after") - F.col("attribution")).alias("total_before"), "total_after")


def attribution_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total from the base value through each subscriber's nine largest attributions."""
    return waterfall(tree_attributions(spark, tables_dir))


def dependence(attr: DataFrame, feature: str, interaction: str | None = None, n_bins: int = 10) -> DataFrame:
    from .features import apply_edges, quantile_edges

    f = attr.where(F.col("feature") == feature).select("customerID", F.col("feature_value").alias("x"), "attribution", F.lit("f").alias("feature"))
    distinct = f.select("x").distinct().count()
    if distinct <= n_bins:
        vals = sorted(r["x"] for r in f.select("x").distinct().collect())
        binned = f.withColumn("bin", F.array_position(F.array(*[F.lit(v) for v in vals]), F.col("x")).cast("int") - 1)
    else:
        binned = apply_edges(f, quantile_edges(f, ["feature"], "x", n_bins), ["feature"], "x")
    if interaction:
        g = attr.where(F.col("feature") == interaction).select("customerID", F.col("feature_value").alias("g_value"))
        binned = binned.join(g, "customerID")
    else:
        binned = binned.withColumn("g_value", F.lit(None).cast("double"))
    return binned.groupBy("bin", "g_value").agg(F.count("*").alias("n"), F.avg("x").alias("mean_value"), F.avg("attribution").alias("mean_attribution"))


def attribution_dependence(spark: SparkSession, tables_dir: str, feature: str = "num__tenure", interaction: str | None = "ord_contract__Contract") -> DataFrame:
    """Binned mean attribution of a feature against its value, split by a second feature."""
    return dependence(tree_attributions(spark, tables_dir), feature, interaction)


def _midranks_desc(df: DataFrame, score: str, missing: str, name: str) -> DataFrame:
    order = [F.col(missing).asc(), F.col(score).desc()]
    before = F.count("*").over(Window.orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ties = F.count("*").over(Window.partitionBy(missing, score))
    return df.withColumn(name, F.floor(before - ties + (ties + 1) / 2.0).cast("int"))


def compare_rankings(mi: DataFrame, attribution: DataFrame, top_n: int = 15) -> DataFrame:
    """Union of the two top lists, mid-ranks per list (missing features last), agreement within 2."""
    def top(df: DataFrame, col: str) -> DataFrame:
        w = Window.orderBy(F.col(col).desc(), F.col("feature"))
        return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_n).select("feature")

    feats = top(mi, "mi_score").unionByName(top(attribution, "attribution_score")).distinct()
    j = feats.join(mi, "feature", "left").join(attribution, "feature", "left")
    j = j.withColumn("_mi_missing", F.col("mi_score").isNull().cast("int")).withColumn("_at_missing", F.col("attribution_score").isNull().cast("int"))
    j = j.withColumn("mi_score", F.coalesce("mi_score", F.lit(0.0))).withColumn("attribution_score", F.coalesce("attribution_score", F.lit(0.0)))
    j = _midranks_desc(j, "mi_score", "_mi_missing", "mi_rank")
    j = _midranks_desc(j, "attribution_score", "_at_missing", "attribution_rank")
    diff = F.col("mi_rank") - F.col("attribution_rank")
    return j.select("feature", "mi_score", "attribution_score", "mi_rank", "attribution_rank", diff.cast("int").alias("rank_diff"), (F.abs(diff) <= 2).alias("agree"))


def _attribution_by_source(spark: SparkSession, importance: DataFrame, state) -> DataFrame:
    from .features import ENGINEERED

    lin = spark.createDataFrame(lineage_pairs(state), "feature string, source_column string")
    by_source = importance.join(lin, "feature").groupBy(F.col("source_column").alias("feature")).agg(F.sum("mean_abs_attribution").alias("attribution_score"))
    own = importance.withColumn("_name", F.regexp_replace("feature", "^(num__|bin__)", "")).where(F.col("_name").isin(*ENGINEERED))
    own = own.groupBy(F.col("_name").alias("feature")).agg(F.sum("mean_abs_attribution").alias("attribution_score"))
    return by_source.unionByName(own)


def mi_attribution_comparison(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank of each raw attribute by MI against its rank by summed attributions, with agreement."""
    from . import information as info

    fitted, base = _fitted(spark, tables_dir, "gradient_boosting")
    out_dir = out_dir or work_dir(spark, "explain", "comparison")
    attr = explain_rows(spark, fitted, base, f"{out_dir}/trees")
    imp = global_importance(attr)
    at = _attribution_by_source(spark, imp, fitted.encoder)
    mi = info.target_mutual_information(spark, tables_dir).select("feature", F.col("mi_nats").alias("mi_score")).unionByName(
        info.knn_mutual_information(spark, tables_dir).select("feature", F.col("mi_nats").alias("mi_score")))
    return compare_rankings(mi, at)


def findings(comparison: DataFrame, limit: int = 3, gap: int = 3) -> DataFrame:
    up = comparison.where(F.col("rank_diff") > gap).withColumn("position", F.row_number().over(Window.orderBy(F.col("rank_diff").desc(), F.col("feature"))))
    down = comparison.where(F.col("rank_diff") < -gap).withColumn("position", F.row_number().over(Window.orderBy(F.col("rank_diff").asc(), F.col("feature"))))
    cols = ["direction", F.col("position").cast("int").alias("position"), "feature", "rank_diff", "mi_rank", "attribution_rank"]
    return up.where(F.col("position") <= limit).withColumn("direction", F.lit("attribution_higher")).select(*cols).unionByName(
        down.where(F.col("position") <= limit).withColumn("direction", F.lit("mi_higher")).select(*cols))


def explanation_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attributions, global importance, MI comparison and top risk factors written; findings returned."""
    from . import information as info

    out_dir = out_dir or work_dir(spark, "explain", "run")
    fitted, base = _fitted(spark, tables_dir, "gradient_boosting")
    explain_rows(spark, fitted, base, f"{out_dir}/trees").write.mode("overwrite").parquet(f"{out_dir}/attributions")
    attr = spark.read.parquet(f"{out_dir}/attributions")
    imp = global_importance(attr)
    imp.write.mode("overwrite").parquet(f"{out_dir}/global_importance")
    at = _attribution_by_source(spark, imp, fitted.encoder)
    mi = info.target_mutual_information(spark, tables_dir).select("feature", F.col("mi_nats").alias("mi_score")).unionByName(
        info.knn_mutual_information(spark, tables_dir).select("feature", F.col("mi_nats").alias("mi_score")))
    comp = compare_rankings(mi, at)
    comp.write.mode("overwrite").parquet(f"{out_dir}/comparison")
    top_factors(attr, fitted.score(base)).write.mode("overwrite").parquet(f"{out_dir}/top_risk_factors")
    return findings(spark.read.parquet(f"{out_dir}/comparison"))


# ---------------------------------------------------------------------------------------
# Model-agnostic sampled attributions


#: Pairs of a row and a feature order that walk down the trees together.
PAIRS_AT_ONCE = 2_000


def hybrid_outputs(trees: list[dict], x: np.ndarray, z: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Summed tree values of all hybrids of each pair of rows, one column per L from 0 to the number of features.

    Hybrid L takes the features with a ``rank`` below L from ``x`` and the others from ``z``.  A walk
    down a tree stands for a range of hybrids; it parts only at nodes where the two rows go different
    ways, so hybrids that end in the same leaf are scored together.
    """
    n, m = x.shape
    first = np.cumsum([0, *[len(t["left"]) for t in trees]])
    left, right = (np.concatenate([np.where(t[side] < 0, -1, t[side] + at) for t, at in zip(trees, first)]) for side in ("left", "right"))
    feature, threshold = (np.concatenate([t[part] for t in trees]) for part in ("feature", "threshold"))
    value = np.concatenate([t["value"] * t["weight"] for t in trees])
    changes = np.zeros(n * (m + 2))
    row, node = np.repeat(np.arange(n), len(trees)), np.tile(first[:-1], n)
    low, high = np.zeros(len(row), int), np.full(len(row), m)
    while len(row):
        leaf = left[node] < 0
        at, v = row[leaf] * (m + 2), value[node[leaf]]
        changes += np.bincount(at + low[leaf], v, len(changes)) - np.bincount(at + high[leaf] + 1, v, len(changes))
        row, node, low, high = (a[~leaf] for a in (row, node, low, high))
        cell, cut = row * m + feature[node], threshold[node]
        x_left, z_left, turn = x.ravel()[cell] <= cut, z.ravel()[cell] <= cut, rank.ravel()[cell]
        parts = x_left != z_left
        x_low = np.where(parts, np.maximum(low, turn + 1), low)
        z_high = np.minimum(high, turn)
        by_x, by_z = x_low <= high, parts & (low <= z_high)
        node = np.concatenate((np.where(x_left, left[node], right[node])[by_x], np.where(z_left, left[node], right[node])[by_z]))
        row = np.concatenate((row[by_x], row[by_z]))
        low, high = np.concatenate((x_low[by_x], low[by_z])), np.concatenate((high[by_x], z_high[by_z]))
    return changes.reshape(n, m + 2).cumsum(1)[:, :-1]


def _sampled_by_trees(fitted: FittedChurnModel, trees: list[dict], scale: float, rows: DataFrame, background: np.ndarray) -> DataFrame:
    """(customerID, fi, attribution) of ``rows`` (customerID, x, picks, draws), each explained within its own task."""
    m = len(fitted.features)
    link = (lambda s: scale * s) if fitted.kind == "random_forest" else (lambda s: 1 / (1 + np.exp(-scale * s)))

    def explain(batches):
        for batch in batches:
            n = len(batch)
            flat = lambda name: batch.column(name).flatten()
            x = flat("x").to_numpy(zero_copy_only=False).reshape(n, m)
            picks = flat("picks").to_numpy(zero_copy_only=False).reshape(n, -1)
            k = picks.shape[1]
            order = np.argsort(flat("draws").to_numpy(zero_copy_only=False).reshape(n * k, m), axis=1, kind="stable")
            rank = np.argsort(order, axis=1)
            step = max(PAIRS_AT_ONCE // k, 1)
            found = []
            for at in range(0, n, step):
                some = slice(at * k, min(at + step, n) * k)
                p = link(hybrid_outputs(trees, np.repeat(x[at : at + step], k, axis=0), background[picks[at : at + step].ravel()], rank[some]))
                found.append(np.take_along_axis(np.diff(p, axis=1), rank[some], 1).reshape(-1, k, m).mean(1))
            ids = batch.column("customerID").take(pa.array(np.repeat(np.arange(n), m)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.tile(np.arange(m, dtype=np.int32), n)), pa.array(np.concatenate(found).ravel())], ["customerID", "fi", "attribution"])

    return rows.mapInArrow(explain, "customerID string, fi int, attribution double")


def sampled_rows(spark: SparkSession, fitted: FittedChurnModel, explain_base: DataFrame, background_base: DataFrame,
                 n_permutations: int = 10, n_background: int = 200, seed: int = 42) -> DataFrame:
    """Permutation-sampled attributions (Strumbelj and Kononenko) of any fitted churn model.

    For each row and sampled feature order, hybrid rows take the first L features of the
    order from the row and the rest from a hash-chosen background row (at most
    ``n_background`` of them), and each feature's attribution is the mean change in churn
    probability when it switches to the row's value.  Tree ensembles score all hybrids of a
    row within its task; other models score them as rows of one distributed transform.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array

    from ..functions.columns import hash_unit
    from ..operators.ranking import hash_bucket, row_rank

    names = fitted.features
    index = {n: i for i, n in enumerate(fitted.encoder.feature_names())}
    pos = [index[n] for n in names]
    m = len(names)

    def as_array(df: DataFrame, keep: list[str]) -> DataFrame:
        wide = encode_wide(df, fitted.encoder, keep=keep)
        return wide.select(*keep, F.array(*[F.col(f"f{i}") for i in pos]).alias("x"))

    bg = background_base.withColumn("_h", hash_unit(f"{seed}:background:", "customerID"))
    bg = row_rank(bg, [], ["_h", "customerID"], name="_b", bucket=hash_bucket("_h")).where(F.col("_b") <= n_background)
    bg = as_array(bg, ["_b"]).select((F.col("_b") - 1).cast("int").alias("b"), F.col("x").alias("z")).persist()
    n_bg = bg.count()
    rows = as_array(explain_base, ["customerID"])
    # Feature order: features sorted by a hash of (row, permutation, feature).
    pick = lambda key: (hash_unit(f"{seed}:pick:", key) % n_bg).cast("int")
    draws = lambda key: F.transform(F.sequence(F.lit(0), F.lit(m - 1)), lambda i: hash_unit(f"{seed}:perm:", F.concat_ws(":", key, i)))
    key = lambda k: F.concat_ws(":", F.col("customerID"), k)
    permutations = F.sequence(F.lit(0), F.lit(n_permutations - 1))
    base_value = fitted.model.transform(bg.withColumn("features", array_to_vector("z"))).agg(F.avg(vector_to_array("probability")[1])).first()[0]
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("fi") + 1)
    result = ["customerID", name_of.alias("feature"), "attribution", F.lit(base_value).alias("base_value")]
    if fitted.kind in ("random_forest", "gradient_boosting"):
        trees, scale, _ = ensemble_trees(spark, fitted, work_dir(spark, "explain", "sampled", uuid4().hex))
        background = np.array([r["z"] for r in bg.orderBy("b").collect()])
        rows = rows.select("customerID", "x", F.transform(permutations, lambda k: pick(key(k))).alias("picks"), F.flatten(F.transform(permutations, lambda k: draws(key(k)))).alias("draws"))
        return _sampled_by_trees(fitted, trees, scale, rows, background).select(*result)

    perm = rows.select("customerID", "x", F.explode(permutations).alias("k"))
    perm = perm.withColumn("b", pick(key(F.col("k"))))
    order = F.transform(F.array_sort(F.arrays_zip(draws(key(F.col("k"))).alias("h"), F.sequence(F.lit(0), F.lit(m - 1)).alias("i"))), lambda s: s["i"])
    perm = perm.withColumn("order", order)
    rank_of = F.transform(F.sequence(F.lit(0), F.lit(m - 1)), lambda i: F.array_position(F.col("order"), i) - 1)
    perm = perm.withColumn("rank_of", rank_of).join(F.broadcast(bg), "b")
    hybrid = perm.select("customerID", "k", "order", "x", "z", "rank_of", F.explode(F.sequence(F.lit(0), F.lit(m))).alias("L"))
    hybrid = hybrid.withColumn("h", F.transform(F.sequence(F.lit(0), F.lit(m - 1)),
                                                lambda i: F.when(F.element_at("rank_of", i + 1) < F.col("L"), F.element_at("x", i + 1)).otherwise(F.element_at("z", i + 1))))
    scored = fitted.model.transform(hybrid.withColumn("features", array_to_vector("h")).select("customerID", "k", "order", "L", "features"))
    p = scored.select("customerID", "k", "order", "L", vector_to_array("probability")[1].alias("p"))
    w = Window.partitionBy("customerID", "k").orderBy("L")
    steps = p.withColumn("delta", F.lead("p").over(w) - F.col("p")).where(F.col("L") < m)
    steps = steps.select("customerID", F.element_at("order", F.col("L") + 1).alias("fi"), "delta")
    return steps.groupBy("customerID", "fi").agg(F.avg("delta").alias("attribution")).select(*result)


def sampled_attributions(spark: SparkSession, tables_dir: str, kind: str = "random_forest", n_permutations: int = 10) -> DataFrame:
    """Model-agnostic attributions by sampled feature orders against up to 200 background rows."""
    _, train, _ = _split_bases(spark, tables_dir)
    fitted = fit_model(train, kind)
    base = feature_base(Tables(spark, tables_dir).extracts)
    return sampled_rows(spark, fitted, base, train, n_permutations)
