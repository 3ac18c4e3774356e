"""Information measures of subscriber attributes with respect to churn.

All counting measures come from two count tables built in one pass each:

* singles: (feature, value, y) -> count
* pairs:   (feature_a, feature_b, value_a, value_b, y) -> count

Each row is exploded into its (feature, value) items or its feature pairs and the
result is aggregated with a map-side combine, so the shuffled data is bounded by the
number of distinct (pair, level, level, class) cells, not by rows.  Entropies are
``ln N - sum(c ln c) / N`` over a grouping of those tables; everything after the count
tables runs on small aggregated rows.

The nearest-neighbour estimator for continuous inputs ranks values by range and compares
neighbours in chunks of bounded size (no all-pairs comparison, no single-task window).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..functions.columns import digamma_int, hash_unit
from ..operators.ranking import row_rank
from ..sources.tables import Tables
from .features import ENGINEERED, ENGINEERED_FRACTIONAL, apply_edges, feature_base, fit_medians, quantile_edges
from .subscribers import CATEGORICAL_ATTRIBUTES, CURRENT_SQL, RAW_ATTRIBUTES, TEXT_ATTRIBUTES, current_subscribers

LN2 = math.log(2.0)


# ---------------------------------------------------------------------------------------
# Count tables and entropies


def _values(df: DataFrame, features: dict[str, Column], y: Column | None) -> tuple[DataFrame, list[str]]:
    names = sorted(features)
    cols = [features[n].cast("string").alias(f"_v{i}") for i, n in enumerate(names)]
    if y is not None:
        cols.append(y.cast("int").alias("_y"))
    else:
        cols.append(F.lit(0).alias("_y"))
    return df.select(*cols), names


def single_counts(df: DataFrame, features: dict[str, Column], y: Column | None = None) -> DataFrame:
    """(feature, v, y, c): counts of every feature value (null included) by class."""
    vals, names = _values(df, features, y)
    items = [F.struct(F.lit(n).alias("feature"), F.col(f"_v{i}").alias("v")) for i, n in enumerate(names)]
    exploded = vals.select("_y", F.explode(F.array(*items)).alias("_i")).select("_i.feature", "_i.v", F.col("_y").alias("y"))
    return exploded.groupBy("feature", "v", "y").agg(F.count("*").alias("c"))


def pair_counts(df: DataFrame, features: dict[str, Column], y: Column | None = None, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """(fa, fb, va, vb, y, c) for every pair fa < fb (or the given pairs)."""
    vals, names = _values(df, features, y)
    idx = {n: i for i, n in enumerate(names)}
    if pairs is None:
        pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    items = [
        F.struct(F.lit(a).alias("fa"), F.lit(b).alias("fb"), F.col(f"_v{idx[a]}").alias("va"), F.col(f"_v{idx[b]}").alias("vb"))
        for a, b in pairs
    ]
    exploded = vals.select("_y", F.explode(F.array(*items)).alias("_p")).select("_p.*", F.col("_y").alias("y"))
    return exploded.groupBy("fa", "fb", "va", "vb", "y").agg(F.count("*").alias("c"))


def entropy(counts: DataFrame, by: list[str], over: list[str], name: str) -> DataFrame:
    """Entropy in nats of the cells ``over`` within each ``by`` group of a count table."""
    cells = counts.groupBy(*by, *over).agg(F.sum("c").alias("_c"))
    agg = cells.groupBy(*by).agg(F.sum("_c").alias("_n"), F.sum(F.col("_c") * F.log(F.col("_c"))).alias("_s"))
    return agg.select(*by, (F.log(F.col("_n")) - F.col("_s") / F.col("_n")).alias(name))


def single_measures(singles: DataFrame) -> DataFrame:
    """Per feature (nats): h_x, h_y, h_xy and mi = max(0, h_x + h_y - h_xy)."""
    hx = entropy(singles, ["feature"], ["v"], "h_x")
    hxy = entropy(singles, ["feature"], ["v", "y"], "h_xy")
    hy = entropy(singles, ["feature"], ["y"], "h_y")
    out = hx.join(hxy, "feature").join(hy, "feature")
    return out.withColumn("mi", F.greatest(F.lit(0.0), F.col("h_x") + F.col("h_y") - F.col("h_xy")))


def pair_measures(pairs: DataFrame, singles: DataFrame) -> DataFrame:
    """Per pair (nats): the entropies of A, B, Y and their joints needed by all pair measures."""
    s = single_measures(singles)
    hab = entropy(pairs, ["fa", "fb"], ["va", "vb"], "h_ab")
    haby = entropy(pairs, ["fa", "fb"], ["va", "vb", "y"], "h_aby")
    out = hab.join(haby, ["fa", "fb"])
    sa = s.select(F.col("feature").alias("fa"), F.col("h_x").alias("h_a"), F.col("h_xy").alias("h_ay"), F.col("mi").alias("mi_a"), "h_y")
    sb = s.select(F.col("feature").alias("fb"), F.col("h_x").alias("h_b"), F.col("h_xy").alias("h_by"), F.col("mi").alias("mi_b"))
    out = out.join(sa, "fa").join(sb, "fb")
    zero = F.lit(0.0)
    return out.withColumns(
        {
            "cmi_a_given_b": F.greatest(zero, F.col("h_ab") + F.col("h_by") - F.col("h_aby") - F.col("h_b")),
            "cmi_b_given_a": F.greatest(zero, F.col("h_ab") + F.col("h_ay") - F.col("h_aby") - F.col("h_a")),
            "mi_ab_y": F.greatest(zero, F.col("h_ab") + F.col("h_y") - F.col("h_aby")),
        }
    ).withColumn("interaction", F.col("mi_ab_y") - F.col("mi_a") - F.col("mi_b"))


# ---------------------------------------------------------------------------------------
# Discretised attribute table


def _bits(c: Column) -> Column:
    return c / F.lit(LN2)


def discretised_attributes(extracts: DataFrame) -> DataFrame:
    """Current rows: 19 raw attributes as symbols (numerics as their quantile bins) and churn.

    Text is trimmed with case kept; tenure, MonthlyCharges and TotalCharges are
    median-filled and replaced by their ten quantile bins.
    """
    base = feature_base(extracts)
    nums = ["tenure", "MonthlyCharges", "TotalCharges"]
    med = fit_medians(base, nums)
    filled = base.select(
        "customerID", "churn", *[c for c in RAW_ATTRIBUTES if c not in nums],
        *[F.coalesce(F.col(c).cast("double"), F.lit(med[c]).cast("double")).alias(c) for c in nums],
    ).persist(StorageLevel.MEMORY_AND_DISK)
    long = filled.select("customerID", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in nums])).alias("_r")).select("customerID", "_r.*")
    binned = apply_edges(long, quantile_edges(long, ["feature"]), ["feature"])
    wide = binned.groupBy("customerID").pivot("feature", nums).agg(F.first("bin"))
    return filled.drop(*nums).join(wide, "customerID")


def _attr_features(df: DataFrame) -> dict[str, Column]:
    return {c: F.col(c) for c in RAW_ATTRIBUTES}


def _categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_subscribers(Tables(spark, tables_dir).extracts).persist(StorageLevel.MEMORY_AND_DISK)


# ---------------------------------------------------------------------------------------
# Jobs


def entropy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shannon entropy in bits of every raw attribute (charges in ten quantile bins)."""
    cur = _categorical(spark, tables_dir)
    feats = {c: F.col(c).cast("string") for c in TEXT_ATTRIBUTES + ["SeniorCitizen", "tenure"]}
    sym = single_counts(cur, feats).drop("y")
    charges = cur.select("customerID", F.explode(F.array(
        F.struct(F.lit("MonthlyCharges").alias("feature"), F.col("MonthlyCharges").alias("x")),
        F.struct(F.lit("TotalCharges").alias("feature"), F.col("total_charges").alias("x")),
    )).alias("_r")).select("customerID", "_r.*").where(F.col("x").isNotNull())
    binned = apply_edges(charges, quantile_edges(charges, ["feature"]), ["feature"])
    sym2 = binned.groupBy("feature", F.col("bin").cast("string").alias("v")).agg(F.count("*").alias("c"))
    allc = sym.groupBy("feature", "v").agg(F.sum("c").alias("c")).unionByName(sym2)
    agg = allc.groupBy("feature").agg(F.count("*").alias("n_symbols"), F.sum("c").alias("_n"), F.sum(F.col("c") * F.log(F.col("c"))).alias("_s"))
    return agg.select("feature", "n_symbols", _bits(F.log(F.col("_n")) - F.col("_s") / F.col("_n")).alias("entropy_bits"))


def _cat_features() -> dict[str, Column]:
    return {c: F.col(c) for c in CATEGORICAL_ATTRIBUTES}


def pair_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropies, conditional entropy and MI in bits for every pair of categoricals and churn."""
    cur = _categorical(spark, tables_dir)
    feats = {**_cat_features(), "churn": F.col("churn")}
    singles = single_counts(cur, feats)
    m = pair_measures(pair_counts(cur, feats), singles)
    return m.select(
        F.col("fa").alias("feature_a"), F.col("fb").alias("feature_b"), _bits(F.col("h_a")).alias("h_a"), _bits(F.col("h_b")).alias("h_b"),
        _bits(F.col("h_ab")).alias("h_ab"), _bits(F.col("h_ab") - F.col("h_b")).alias("h_a_given_b"),
        _bits(F.greatest(F.lit(0.0), F.col("h_a") + F.col("h_b") - F.col("h_ab"))).alias("mi"),
    )


def three_way_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditional MI and interaction information with churn for every categorical pair (bits)."""
    cur = _categorical(spark, tables_dir)
    feats = _cat_features()
    m = pair_measures(pair_counts(cur, feats, F.col("churn")), single_counts(cur, feats, F.col("churn")))
    return m.select(
        F.col("fa").alias("feature_a"), F.col("fb").alias("feature_b"), _bits(F.col("cmi_a_given_b")).alias("cmi_a_given_b"),
        _bits(F.col("cmi_b_given_a")).alias("cmi_b_given_a"), _bits(F.col("interaction")).alias("interaction"),
    )


def _ranked(mi: DataFrame, value: str, name: str = "rank") -> DataFrame:
    # One row per feature: a window over the feature table is fine.
    w = Window.orderBy(F.col(value).desc(), F.col("feature").asc())
    return mi.withColumn(name, F.row_number().over(w).cast("int"))


def target_mutual_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical attributes ranked by mutual information with churn, in nats."""
    cur = _categorical(spark, tables_dir)
    s = single_measures(single_counts(cur, _cat_features(), F.col("churn")))
    return _ranked(s.select("feature", F.col("mi").alias("mi_nats")), "mi_nats")


def _top_features(singles_measures: DataFrame, k: int) -> list[str]:
    rows = singles_measures.orderBy(F.col("mi").desc(), F.col("feature").asc()).limit(k).collect()
    return [r["feature"] for r in rows]


def _discretised(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discretised_attributes(Tables(spark, tables_dir).extracts).persist(StorageLevel.MEMORY_AND_DISK)


def _matrix(spark: SparkSession, tables_dir: str, k: int, kind: str) -> DataFrame:
    disc = _discretised(spark, tables_dir)
    feats = _attr_features(disc)
    singles = single_counts(disc, feats, F.col("churn"))
    sm = single_measures(singles).persist(StorageLevel.MEMORY_AND_DISK)
    top = _top_features(sm, k)
    pairs = [(a, b) for i, a in enumerate(sorted(top)) for b in sorted(top)[i + 1 :]]
    pm = pair_measures(pair_counts(disc, {n: feats[n] for n in top}, F.col("churn"), pairs), singles)
    if kind == "cmi":
        off = pm.select(F.col("fa").alias("feature_a"), F.col("fb").alias("feature_b"), _bits(F.col("cmi_a_given_b")).alias("value")).unionByName(
            pm.select(F.col("fb").alias("feature_a"), F.col("fa").alias("feature_b"), _bits(F.col("cmi_b_given_a")).alias("value"))
        )
        diag = sm.where(F.col("feature").isin(*top)).select(F.col("feature").alias("feature_a"), F.col("feature").alias("feature_b"), _bits(F.col("mi")).alias("value"))
    else:
        off = pm.select(F.col("fa").alias("feature_a"), F.col("fb").alias("feature_b"), _bits(F.col("interaction")).alias("value")).unionByName(
            pm.select(F.col("fb").alias("feature_a"), F.col("fa").alias("feature_b"), _bits(F.col("interaction")).alias("value"))
        )
        diag = sm.where(F.col("feature").isin(*top)).select(F.col("feature").alias("feature_a"), F.col("feature").alias("feature_b"), F.lit(0.0).alias("value"))
    return off.unionByName(diag)


def conditional_mi_matrix(spark: SparkSession, tables_dir: str, top_k: int = 10) -> DataFrame:
    """I(A;Y | B) in bits for ordered pairs of the ten attributes most informative about churn."""
    return _matrix(spark, tables_dir, top_k, "cmi")


def interaction_matrix(spark: SparkSession, tables_dir: str, top_k: int = 8) -> DataFrame:
    """Interaction information with churn (bits) for pairs of the eight most informative attributes."""
    return _matrix(spark, tables_dir, top_k, "interaction")


def mi_redundancy_selection(spark: SparkSession, tables_dir: str, threshold: float = 0.01, redundancy: float = 0.5) -> DataFrame:
    """Attributes with at least 0.01 nats about churn, and which kept pairs are largely redundant."""
    disc = _discretised(spark, tables_dir)
    feats = _attr_features(disc)
    singles = single_counts(disc, feats, F.col("churn"))
    sm = single_measures(singles).persist(StorageLevel.MEMORY_AND_DISK)
    kept = [r["feature"] for r in sm.where(F.col("mi") >= threshold).orderBy(F.col("mi").desc(), F.col("feature")).collect()]
    order = {f: i for i, f in enumerate(kept)}
    srt = sorted(kept)
    pairs = [(a, b) for i, a in enumerate(srt) for b in srt[i + 1 :]]
    if not pairs:
        return spark.createDataFrame([], "feature_a string, feature_b string, mi_a double, cmi_a_given_b double, ratio double, redundant boolean")
    pm = pair_measures(pair_counts(disc, {n: feats[n] for n in kept}, F.col("churn"), pairs), singles)
    rank = F.create_map(*[e for f, i in order.items() for e in (F.lit(f), F.lit(i))])
    a_first = F.element_at(rank, F.col("fa")) < F.element_at(rank, F.col("fb"))
    rows = pm.select(
        F.when(a_first, F.col("fa")).otherwise(F.col("fb")).alias("feature_a"),
        F.when(a_first, F.col("fb")).otherwise(F.col("fa")).alias("feature_b"),
        F.when(a_first, F.col("mi_a")).otherwise(F.col("mi_b")).alias("mi_a"),
        F.when(a_first, F.col("cmi_a_given_b")).otherwise(F.col("cmi_b_given_a")).alias("cmi_a_given_b"),
    )
    ratio = F.lit(1.0) - F.col("cmi_a_given_b") / F.col("mi_a")
    return rows.withColumn("ratio", ratio).withColumn("redundant", F.col("ratio") > redundancy)


def engineered_feature_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each engineered feature informs about churn and whether pairs are synergistic."""
    base = feature_base(Tables(spark, tables_dir).extracts)
    med = fit_medians(base, ENGINEERED_FRACTIONAL)
    filled = base.select("customerID", "churn", *[c for c in ENGINEERED if c not in ENGINEERED_FRACTIONAL],
                         *[F.coalesce(F.col(c), F.lit(med[c]).cast("double")).alias(c) for c in ENGINEERED_FRACTIONAL]).persist(StorageLevel.MEMORY_AND_DISK)
    long = filled.select("customerID", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in ENGINEERED_FRACTIONAL])).alias("_r")).select("customerID", "_r.*")
    binned = apply_edges(long, quantile_edges(long, ["feature"]), ["feature"])
    wide = binned.groupBy("customerID").pivot("feature", ENGINEERED_FRACTIONAL).agg(F.first("bin"))
    disc = filled.drop(*ENGINEERED_FRACTIONAL).join(wide, "customerID").persist(StorageLevel.MEMORY_AND_DISK)
    feats = {c: F.col(c) for c in ENGINEERED}
    singles = single_counts(disc, feats, F.col("churn"))
    sm = single_measures(singles)
    pm = pair_measures(pair_counts(disc, feats, F.col("churn")), singles)
    frows = sm.select(
        F.lit("feature").alias("kind"), F.col("feature").alias("feature_a"), F.lit(None).cast("string").alias("feature_b"),
        F.col("mi").alias("value"), F.when(F.col("mi") >= 0.01, "justified").otherwise("weak").alias("label"),
    )
    ii = _bits(F.col("interaction"))
    prows = pm.select(
        F.lit("pair").alias("kind"), F.col("fa").alias("feature_a"), F.col("fb").alias("feature_b"), ii.alias("value"),
        F.when(ii > 0.005, "synergy").when(ii < -0.005, "redundant").otherwise("neutral").alias("label"),
    )
    return frows.unionByName(prows)


# ---------------------------------------------------------------------------------------
# Nearest-neighbour mutual information (continuous feature vs class)


KNN_FEATURES = ["tenure", "MonthlyCharges", "TotalCharges"]
JITTER = 1e-9


#: Rows of a feature that one task compares.
CHUNK_ROWS = 500_000


def _kth_neighbours(rows: DataFrame, k: int, chunk_rows: int) -> DataFrame:
    """(feature, y, r, x, d, xk): distance and value of the ``k_i``-th nearest row of the same class.

    ``rows``: (feature, y, r, x, k_i), with ``r`` the place of x within its class, from 0.  Rows are
    dealt by place, and a task also sees the k rows before and after its own.
    """

    def near(table: pa.Table) -> pa.Table:
        table = table.sort_by("r")
        x, place = table["x"].to_numpy(), table["r"].to_numpy()
        padded = np.concatenate((np.full(k, -np.inf), x, np.full(k, np.inf)))
        others = np.delete(np.lib.stride_tricks.sliding_window_view(padded, 2 * k + 1), k, axis=1)
        away = np.abs(others - x[:, None])
        at = np.argsort(away, axis=1, kind="stable")[:, table["k_i"][0].as_py() - 1]
        each, own = np.arange(len(x)), place // chunk_rows == table["chunk"][0].as_py()
        table = table.select(["feature", "y", "r", "x"]).append_column("d", pa.array(away[each, at])).append_column("xk", pa.array(others[each, at]))
        return table.filter(pa.array(own))

    chunk = lambda shift: F.floor((F.col("r") + shift) / chunk_rows)
    dealt = rows.withColumn("chunk", F.explode(F.array_distinct(F.array(chunk(-k), chunk(0), chunk(k)))))
    return dealt.groupBy("feature", "y", "chunk").applyInArrow(near, "feature string, y int, r long, x double, d double, xk double")


def _rows_within(kth: DataFrame, bounds: DataFrame) -> DataFrame:
    """(feature, m, n): how many rows have m rows of any class closer than their ``d``, themselves included.

    Each feature is cut at its ``bounds``; a row whose surroundings reach over a bound is counted on both sides.
    """

    def count(table: pa.Table) -> pa.Table:
        x, d, xk, own, whole = (table[c].to_numpy(zero_copy_only=False) for c in ("x", "d", "xk", "own", "whole"))
        high, low, values = x + d, x - d, np.sort(x[own])
        # x +- d is rounded; when that lets the k-th neighbour itself fall inside, it is taken out again.
        stray = own & (((xk > x) & (xk < high)) | ((xk < x) & (xk > low)))
        m = np.searchsorted(values, high, "left") - np.searchsorted(values, low, "right") - stray
        sizes, n = np.unique(m[whole], return_counts=True)
        parts = table.filter(pa.array(~whole))
        return pa.table({
            "feature": pa.array([table["feature"][0].as_py()] * (len(n) + len(parts)), pa.string()),
            "y": pa.concat_arrays([pa.nulls(len(n), pa.int32()), parts["y"].combine_chunks()]),
            "r": np.concatenate((sizes, parts["r"].to_numpy())), "m": np.concatenate((sizes, m[~whole])),
            "n": np.concatenate((n, own[~whole])).astype(np.int64),
        })

    place = lambda v: F.size(F.filter("bounds", lambda b: b < v))
    first, last = place(F.col("x") - F.col("d")), place(F.col("x") + F.col("d"))
    dealt = kth.where(~F.isnan("d")).join(F.broadcast(bounds), "feature").select("*", place(F.col("x")).alias("home"), (first == last).alias("whole"), F.explode(F.sequence(first, last)).alias("part"))
    found = dealt.withColumn("own", F.col("home") == F.col("part")).drop("bounds", "home").groupBy("feature", "part").applyInArrow(count, "feature string, y int, r long, m long, n long")
    # Rows that lie within one part come as a count per m (in r, without y), the others part by part.
    return found.groupBy("feature", "y", "r").agg(F.sum("m").alias("m"), F.sum("n").alias("n")).select("feature", F.when(F.col("y").isNull(), F.col("r")).otherwise(F.col("m")).alias("m"), "n")


def knn_mi(long: DataFrame, k: int = 5, seed: int = 42, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Ross (2014) k-NN estimate of I(X; Y) in nats per feature.

    ``long``: (feature, id, y, x) with x already scaled.  Ties are broken by a
    deterministic jitter hashed from (seed, feature, id).  Rows are ranked within (feature,
    class) by x; the k nearest of a row are among the k before and after it; then all rows
    closer than the k-th are counted.  Tasks hold about ``chunk_rows`` rows.
    """
    u = (hash_unit(f"{seed}:knn:", F.concat_ws(":", F.col("feature"), F.col("id"))).cast("double") / 4294967296.0) * 2 - 1
    rows = long.select("feature", "id", F.col("y").cast("int").alias("y"), (F.col("x") + F.lit(JITTER) * u).alias("x"))
    # One row per feature and class.
    sizes = [r for r in rows.where("y is not null").groupBy("feature", "y").agg(F.count("*").alias("n_c")).collect() if r["n_c"] > 1]
    sizes_ = rows.sparkSession.createDataFrame(sizes, "feature string, y int, n_c long")
    parts = lambda n: max(1, -(-n // chunk_rows))
    rows = rows.join(F.broadcast(sizes_), ["feature", "y"]).withColumn("k_i", F.least(F.lit(k), F.col("n_c") - 1))
    ranked = row_rank(rows, ["feature", "y"], ["x", "id"], name="r", n_ranges=parts(max([r["n_c"] for r in sizes], default=0)))
    kth = _kth_neighbours(ranked.select("feature", "y", (F.col("r") - 1).alias("r"), "x", "k_i"), k, chunk_rows)

    cuts = parts(max([sum(r["n_c"] for r in sizes if r["feature"] == f) for f in {r["feature"] for r in sizes}], default=0))
    if cuts > 1:
        bounds = rows.groupBy("feature").agg(F.percentile_approx("x", [i / cuts for i in range(1, cuts)], 10000).alias("bounds"))
    else:
        bounds = sizes_.select("feature", F.array().cast("array<double>").alias("bounds")).distinct()
    within = _rows_within(kth, bounds)
    mean = lambda value, n: F.sum(value * F.col(n)) / F.sum(n)
    within = within.groupBy("feature").agg(mean(digamma_int(F.greatest("m", F.lit(1))), "n").alias("pm"))
    known = sizes_.groupBy("feature").agg(F.sum("n_c").alias("n"), mean(digamma_int(F.least(F.lit(k), F.col("n_c") - 1)), "n_c").alias("pk"), mean(digamma_int("n_c"), "n_c").alias("pn"))
    return known.join(within, "feature", "left").select("feature", F.greatest(F.lit(0.0), digamma_int(F.col("n")) + F.col("pk") - F.col("pn") - F.col("pm")).alias("mi_nats"))


def knn_inputs(base: DataFrame, features: list[str]) -> DataFrame:
    """Median-filled features divided by their sample deviation, in long form (feature, id, y, x)."""
    med = fit_medians(base, features)
    filled = base.select("customerID", "churn", *[F.coalesce(F.col(c).cast("double"), F.lit(med[c]).cast("double")).alias(c) for c in features])
    sd = filled.agg(*[F.stddev_samp(c).alias(c) for c in features]).first()
    scaled = filled.select("customerID", "churn", *[(F.col(c) / F.lit(sd[c] or 1.0)).alias(c) for c in features])
    return scaled.select(
        F.col("customerID").alias("id"), F.col("churn").alias("y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in features])).alias("_r"),
    ).select("_r.feature", "id", "y", "_r.x")


def knn_mutual_information(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Nearest-neighbour MI (nats) between churn and tenure, monthly and total charges."""
    base = feature_base(Tables(spark, tables_dir).extracts).persist(StorageLevel.MEMORY_AND_DISK)
    return knn_mi(knn_inputs(base, KNN_FEATURES), k=k)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_UNPIVOT_CAT = (
    "lng AS (SELECT customerID, churn, feature, v FROM (SELECT customerID, churn, "
    + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CATEGORICAL_ATTRIBUTES)
    + " FROM cur) UNPIVOT INCLUDE NULLS (v FOR feature IN (" + ", ".join(CATEGORICAL_ATTRIBUTES) + ")))"
)


def _h(cols: str, src: str, by: str) -> str:
    return (
        f"(SELECT {by}, ln(sum(c)) - sum(c * ln(c)) / sum(c) AS h FROM (SELECT {by}, {cols}, count(*) AS c FROM {src} GROUP BY ALL) GROUP BY {by})"
    )


TARGET_MUTUAL_INFORMATION_SQL = (
    "WITH " + CURRENT_SQL + ", " + _UNPIVOT_CAT + ", "
    "hx AS " + _h("v", "lng", "feature") + ", hxy AS " + _h("v, churn", "lng", "feature") + ", "
    "hy AS " + _h("churn", "lng", "feature") + ", "
    "mi AS (SELECT feature, greatest(0.0, hx.h + hy.h - hxy.h) AS mi_nats FROM hx JOIN hxy USING (feature) JOIN hy USING (feature)) "
    "SELECT feature, mi_nats, CAST(row_number() OVER (ORDER BY mi_nats DESC, feature) AS INTEGER) AS rank FROM mi"
)

_PAIRS_SQL = (
    "pr AS (SELECT a.feature AS fa, b.feature AS fb, a.v AS va, b.v AS vb, a.churn AS y FROM lng2 a JOIN lng2 b "
    "ON a.customerID = b.customerID AND a.feature < b.feature)"
)

PAIR_INFORMATION_SQL = (
    "WITH " + CURRENT_SQL + ", " + _UNPIVOT_CAT + ", "
    "lng2 AS (SELECT * FROM lng UNION ALL SELECT customerID, churn, 'churn', CAST(churn AS VARCHAR) FROM cur), " + _PAIRS_SQL + ", "
    "hx AS " + _h("v", "lng2", "feature") + ", hab AS " + _h("va, vb", "pr", "fa, fb") + " "
    "SELECT fa AS feature_a, fb AS feature_b, a.h / ln(2) AS h_a, b.h / ln(2) AS h_b, hab.h / ln(2) AS h_ab, (hab.h - b.h) / ln(2) AS h_a_given_b, "
    "greatest(0.0, a.h + b.h - hab.h) / ln(2) AS mi FROM hab JOIN hx a ON a.feature = hab.fa JOIN hx b ON b.feature = hab.fb"
)

THREE_WAY_INFORMATION_SQL = (
    "WITH " + CURRENT_SQL + ", " + _UNPIVOT_CAT + ", lng2 AS (SELECT * FROM lng), " + _PAIRS_SQL + ", "
    "hx AS " + _h("v", "lng2", "feature") + ", hxy AS " + _h("v, churn", "lng2", "feature") + ", hy AS " + _h("churn", "lng2", "feature") + ", "
    "hab AS " + _h("va, vb", "pr", "fa, fb") + ", haby AS " + _h("va, vb, y", "pr", "fa, fb") + ", "
    "m AS (SELECT hab.fa, hab.fb, a.h AS ha, b.h AS hb, ay.h AS hay, by_.h AS hby, hab.h AS hab, haby.h AS haby, y.h AS hy "
    "FROM hab JOIN haby USING (fa, fb) JOIN hx a ON a.feature = hab.fa JOIN hx b ON b.feature = hab.fb "
    "JOIN hxy ay ON ay.feature = hab.fa JOIN hxy by_ ON by_.feature = hab.fb JOIN hy y ON y.feature = hab.fa) "
    "SELECT fa AS feature_a, fb AS feature_b, greatest(0.0, hab + hby - haby - hb) / ln(2) AS cmi_a_given_b, "
    "greatest(0.0, hab + hay - haby - ha) / ln(2) AS cmi_b_given_a, "
    "(greatest(0.0, hab + hy - haby) - greatest(0.0, ha + hy - hay) - greatest(0.0, hb + hy - hby)) / ln(2) AS interaction FROM m"
)
