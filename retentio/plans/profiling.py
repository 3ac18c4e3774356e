"""Profiles of the current subscriber table: column statistics, churn rates, association.

Every job reduces the table with one or two hash aggregations (map-side combined) and
finishes on the small aggregated result: per column, per level, per (pair, level,
level) or per (class, value).  Nothing is collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import plain_decimal
from ..operators.ranking import exact_quantiles
from ..sources.tables import Tables
from .subscribers import CATEGORICAL_ATTRIBUTES, CURRENT_SQL, RAW_COLUMNS, TEXT_ATTRIBUTES, current_rows, prepare

PROFILE_NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(current_rows(Tables(spark, tables_dir).extracts))


def _long(df: DataFrame, cols: dict[str, Column], name: str = "feature", value: str = "x", keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    items = [F.struct(F.lit(n).alias(name), e.alias(value)) for n, e in cols.items()]
    return df.select(*keep, F.explode(F.array(*items)).alias("_r")).select(*keep, f"_r.{name}", f"_r.{value}")


def _half_up_ratio(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half up to ``scale`` decimals, computed exactly in integers."""
    f = 10**scale
    return (F.floor((num * (2 * f) + den) / (den * 2)) / F.lit(float(f))).cast("double")


def column_profile(spark: SparkSession, tables_dir: str, approximate: bool = False) -> DataFrame:
    """Missing counts for all 21 raw columns; count, mean, deviation and quartiles for numerics."""
    raw = current_rows(Tables(spark, tables_dir).extracts)
    values = {c: F.col(c) for c in RAW_COLUMNS}
    values["TotalCharges"] = plain_decimal("TotalCharges")
    base = raw.select(*[e.alias(c) for c, e in values.items()])
    missing = base.agg(F.count("*").alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS])
    miss_long = missing.select(
        "n_rows", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in RAW_COLUMNS])).alias("_m")
    ).select(F.col("_m.column_name").alias("column_name"), "n_rows", F.col("_m.n_missing").alias("n_missing"))
    num = _long(base, {c: F.col(c).cast("double") for c in PROFILE_NUMERIC}, "column_name", "x")
    stats = num.groupBy("column_name").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
    )
    probs = [0.25, 0.5, 0.75]
    if approximate:
        qs = num.groupBy("column_name").agg(F.percentile_approx("x", probs, 10000).alias("_q")).select(
            "column_name", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75")
        )
    else:
        q = exact_quantiles(num, ["column_name"], "x", probs)
        qs = q.groupBy("column_name").agg(
            F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q25"),
            F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
            F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q75"),
        )
    out = miss_long.join(stats, "column_name", "left").join(qs, "column_name", "left")
    return out.select(
        "column_name", "n_rows", "n_missing", F.when(F.col("column_name").isin(*PROFILE_NUMERIC), F.coalesce("count", F.lit(0))).cast("long").alias("count"),
        "mean", "std", "min", "q25", "median", "q75", "max",
    )


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """column_profile with approximate quartiles (rank error within 1% of the rows)."""
    return column_profile(spark, tables_dir, approximate=True)


def churn_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churned and retained counts of current subscribers with their share of all rows."""
    cur = _current(spark, tables_dir)
    counts = cur.groupBy("churn").agg(F.count("*").alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        F.col("churn").cast("int").alias("churn"),
        F.when(F.col("churn") == 1, "Churn").otherwise("No Churn").alias("label"),
        "count",
        _half_up_ratio(F.col("count") * 100, total, 2).alias("percentage"),
    )


def churn_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate for every level (null included) of every categorical attribute."""
    cur = _current(spark, tables_dir)
    long = _long(cur, {c: F.col(c).cast("string") for c in CATEGORICAL_ATTRIBUTES}, "feature", "level", keep=["churn"])
    agg = long.groupBy("feature", "level").agg(F.count("*").alias("n"), F.sum("churn").cast("long").alias("churners"))
    return agg.select("feature", "level", "n", "churners", (F.col("churners") * 100.0 / F.col("n")).alias("churn_rate_pct"))


def contract_value_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly charge times mean tenure per contract type and churn class."""
    cur = _current(spark, tables_dir)
    agg = cur.groupBy("Contract", "churn").agg(
        F.count("*").alias("n"), F.avg("MonthlyCharges").alias("mean_monthly"), F.avg(F.col("tenure").cast("double")).alias("mean_tenure"),
        F.sum(F.round(F.col("MonthlyCharges") * 100).cast("long")).alias("_cents"), F.count("MonthlyCharges").alias("_nm"),
        F.sum("tenure").cast("long").alias("_st"), F.count("tenure").alias("_nt"),
    )
    # Half-up rounding of the exact product of the two means, in integer cents.  The sums are
    # decimals, as their product outgrows a bigint in groups of a few million rows.
    agg = agg.withColumns({c: F.col(c).cast("decimal(19,0)") for c in ("_cents", "_nm", "_st", "_nt")})
    den = F.col("_nm") * F.col("_nt")
    ltv = F.expr("(_cents * _st * 2 + _nm * _nt) div nullif(_nm * _nt * 2, 0)").cast("double") / 100.0
    return agg.select(
        "Contract", F.col("churn").cast("int").alias("churn"), "n", "mean_monthly", "mean_tenure",
        F.when(den > 0, ltv).alias("ltv_estimate"),
    )


def monthly_churn_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and yearly billing lost to current subscribers who churned."""
    cur = _current(spark, tables_dir).where(F.col("churn") == 1)
    agg = cur.agg(F.count("*").alias("n_churners"), F.coalesce(F.sum("MonthlyCharges"), F.lit(0.0)).alias("monthly_loss"), F.avg("MonthlyCharges").alias("mean_monthly"))
    return agg.select("n_churners", "monthly_loss", (F.col("monthly_loss") * 12).alias("annual_loss"), "mean_monthly")


def cramers_v_table(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Bias-corrected Cramér's V for every ordered pair of ``features`` (diagonal included).

    One explode of the feature pairs per row and one hash aggregation give the
    (pair, a, b) count table; empty cells are filled in from the per-pair level lists,
    which are bounded by the product of the levels.
    """
    names = sorted(features)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    vals = df.select(*[e.cast("string").alias(f"_v{i}") for i, e in enumerate(features[n] for n in names)])
    idx = {n: i for i, n in enumerate(names)}
    items = [F.struct(F.lit(a).alias("fa"), F.lit(b).alias("fb"), F.col(f"_v{idx[a]}").alias("va"), F.col(f"_v{idx[b]}").alias("vb")) for a, b in pairs]
    cells = vals.select(F.explode(F.array(*items)).alias("_p")).select("_p.*").where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    obs = cells.groupBy("fa", "fb", "va", "vb").agg(F.count("*").alias("o"))
    rows_a = obs.groupBy("fa", "fb", "va").agg(F.sum("o").alias("ra"))
    cols_b = obs.groupBy("fa", "fb", "vb").agg(F.sum("o").alias("cb"))
    dims = obs.groupBy("fa", "fb").agg(F.sum("o").alias("n"), F.countDistinct("va").alias("r"), F.countDistinct("vb").alias("k"))
    grid = rows_a.join(cols_b, ["fa", "fb"]).join(obs, ["fa", "fb", "va", "vb"], "left").join(dims, ["fa", "fb"])
    e = F.col("ra") * F.col("cb") / F.col("n")
    diff = F.abs(F.coalesce(F.col("o"), F.lit(0)) - e)
    yates = (F.col("r") == 2) & (F.col("k") == 2)
    dev = F.when(yates, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    chi = grid.groupBy("fa", "fb", "n", "r", "k").agg(F.sum(dev * dev / e).alias("chi2"))
    n, r, k = F.col("n").cast("double"), F.col("r").cast("double"), F.col("k").cast("double")
    phi2 = F.greatest(F.lit(0.0), F.col("chi2") / n - (r - 1) * (k - 1) / (n - 1))
    rc = r - (r - 1) * (r - 1) / (n - 1)
    kc = k - (k - 1) * (k - 1) / (n - 1)
    denom = F.least(rc - 1, kc - 1)
    v = F.when((n >= 2) & (denom > 0), F.sqrt(phi2 / denom)).otherwise(F.lit(0.0))
    half = chi.select(F.col("fa").alias("feature_a"), F.col("fb").alias("feature_b"), v.alias("cramers_v"))
    mirror = half.where(F.col("feature_a") != F.col("feature_b")).select(
        F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"), "cramers_v"
    )
    return half.unionByName(mirror)


def cramers_v_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cramér's V for every pair of categorical attributes and the churn label."""
    cur = _current(spark, tables_dir)
    feats = {c: F.col(c) for c in CATEGORICAL_ATTRIBUTES}
    feats["Churn"] = F.col("churn")
    return cramers_v_table(cur, feats)


def tenure_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each churn class whose tenure exceeds each observed tenure value."""
    cur = _current(spark, tables_dir).where(F.col("tenure").isNotNull())
    counts = cur.groupBy("churn", "tenure").agg(F.count("*").alias("c"))
    # The (class, tenure) table is bounded by the tenure domain, so a window suffices.
    w = Window.partitionBy("churn").orderBy("tenure").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("c").over(Window.partitionBy("churn"))
    out = counts.select("churn", "tenure", F.sum("c").over(w).alias("n_at_or_below"), total.alias("_n"))
    return out.select(
        F.col("churn").cast("int").alias("churn"), "tenure", F.col("n_at_or_below").cast("long").alias("n_at_or_below"),
        (1 - F.col("n_at_or_below") / F.col("_n")).alias("survival"),
    )


def grouped_histogram(spark: SparkSession, tables_dir: str, n_bins: int = 30) -> DataFrame:
    """Thirty-bin histograms of tenure and charges per churn class over each class's range."""
    cur = _current(spark, tables_dir)
    long = _long(cur, {"tenure": F.col("tenure").cast("double"), "MonthlyCharges": F.col("MonthlyCharges"), "TotalCharges": F.col("total_charges")}, keep=["churn"]).where(F.col("x").isNotNull())
    rng = long.groupBy("churn", "feature").agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    rng = rng.select(
        "churn", "feature",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    b = F.least(F.floor(F.lit(float(n_bins)) * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))), F.lit(n_bins - 1)).cast("int")
    counts = long.join(rng, ["churn", "feature"]).groupBy("churn", "feature", b.alias("bin")).agg(F.count("*").alias("count"))
    bins = rng.select("churn", "feature", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(n_bins))
    out = bins.join(counts, ["churn", "feature", "bin"], "left")
    return out.select(
        F.col("churn").cast("int").alias("churn"), "feature", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * width).alias("bin_low"), (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def grouped_density(spark: SparkSession, tables_dir: str, n_points: int = 1000) -> DataFrame:
    """Gaussian kernel density of the monthly charge per churn class on a fixed grid.

    Distinct charge values (with counts) per class meet a generated grid of n_points;
    the product is bounded by distinct values x grid points and fully distributed.
    """
    cur = _current(spark, tables_dir).where(F.col("MonthlyCharges").isNotNull())
    stats = cur.groupBy("churn").agg(
        F.count("*").alias("n"), F.stddev_samp("MonthlyCharges").alias("s"), F.min("MonthlyCharges").alias("mn"), F.max("MonthlyCharges").alias("mx")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    start = F.col("mn") - (F.col("mx") - F.col("mn")) / 2
    end = F.col("mx") + (F.col("mx") - F.col("mn")) / 2
    grid = stats.select("churn", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("point"), start.alias("_a"), end.alias("_b"))
    grid = grid.withColumn("x", F.col("_a") + F.col("point") * (F.col("_b") - F.col("_a")) / F.lit(float(n_points - 1)))
    values = cur.groupBy("churn", F.col("MonthlyCharges").alias("v")).agg(F.count("*").alias("w"))
    k = F.col("w") * F.exp(-F.pow(F.col("x") - F.col("v"), 2) / (2 * F.col("h") * F.col("h")))
    dens = grid.join(values, "churn").groupBy("churn", "point", "x", "n", "h").agg(F.sum(k).alias("_s"))
    return dens.select(
        F.col("churn").cast("int").alias("churn"), F.col("point").cast("int").alias("point"), "x",
        (F.col("_s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_CUR = "WITH " + CURRENT_SQL

CHURN_RATE_SUMMARY_SQL = (
    _CUR + ", c AS (SELECT churn, count(*) AS cnt FROM cur GROUP BY churn) "
    "SELECT CAST(churn AS INTEGER) AS churn, CASE WHEN churn = 1 THEN 'Churn' ELSE 'No Churn' END AS label, cnt AS count, "
    "CAST(floor((cnt * 100 * 200 + sum(cnt) OVER ()) / (2 * sum(cnt) OVER ())) AS DOUBLE) / 100.0 AS percentage FROM c"
)

CHURN_RATE_BY_SEGMENT_SQL = (
    _CUR + ", lng AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, churn FROM cur" for c in CATEGORICAL_ATTRIBUTES)
    + ") SELECT feature, level, count(*) AS n, CAST(sum(churn) AS BIGINT) AS churners, sum(churn) * 100.0 / count(*) AS churn_rate_pct FROM lng GROUP BY feature, level"
)

CONTRACT_VALUE_ESTIMATE_SQL = (
    _CUR + ", g AS (SELECT Contract, CAST(churn AS INTEGER) AS churn, count(*) AS n, avg(MonthlyCharges) AS mean_monthly, "
    "avg(CAST(tenure AS DOUBLE)) AS mean_tenure, sum(CAST(round(MonthlyCharges * 100) AS BIGINT)) AS cents, count(MonthlyCharges) AS nm, "
    "sum(tenure) AS st, count(tenure) AS nt FROM cur GROUP BY Contract, churn) "
    "SELECT Contract, churn, n, mean_monthly, mean_tenure, CASE WHEN nm * nt > 0 THEN "
    "CAST((cents * st * 2 + nm * nt) // (2 * nm * nt) AS DOUBLE) / 100.0 END AS ltv_estimate FROM g"
)

MONTHLY_CHURN_LOSS_SQL = (
    _CUR + " SELECT count(*) AS n_churners, coalesce(sum(MonthlyCharges), 0.0) AS monthly_loss, "
    "coalesce(sum(MonthlyCharges), 0.0) * 12 AS annual_loss, avg(MonthlyCharges) AS mean_monthly FROM cur WHERE churn = 1"
)

TENURE_SURVIVAL_CURVE_SQL = (
    _CUR + ", c AS (SELECT churn, tenure, count(*) AS c FROM cur WHERE tenure IS NOT NULL GROUP BY churn, tenure) "
    "SELECT CAST(churn AS INTEGER) AS churn, tenure, CAST(sum(c) OVER (PARTITION BY churn ORDER BY tenure) AS BIGINT) AS n_at_or_below, "
    "1 - sum(c) OVER (PARTITION BY churn ORDER BY tenure) / sum(c) OVER (PARTITION BY churn) AS survival FROM c"
)

COLUMN_PROFILE_SQL = (
    _CUR + ", cur2 AS (SELECT c.*, r.Churn AS churn_raw, r.TotalCharges AS tc_raw FROM cur c JOIN current_raw r USING (customerID)), "
    "miss AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({'total_charges' if c == 'TotalCharges' else 'churn_raw' if c == 'Churn' else c}) AS n_missing FROM cur2"
        for c in RAW_COLUMNS
    )
    + "), num AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({'total_charges' if c == 'TotalCharges' else c} AS DOUBLE) AS x FROM cur" for c in PROFILE_NUMERIC
    )
    + "), st AS (SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    "quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max FROM num GROUP BY column_name) "
    "SELECT m.column_name, m.n_rows, m.n_missing, st.count, st.mean, st.std, st.min, st.q25, st.median, st.q75, st.max "
    "FROM miss m LEFT JOIN st USING (column_name)"
)

GROUPED_HISTOGRAM_SQL = (
    _CUR + ", lng AS (SELECT churn, 'tenure' AS feature, CAST(tenure AS DOUBLE) AS x FROM cur UNION ALL "
    "SELECT churn, 'MonthlyCharges', MonthlyCharges FROM cur UNION ALL SELECT churn, 'TotalCharges', total_charges FROM cur), "
    "l2 AS (SELECT * FROM lng WHERE x IS NOT NULL), "
    "rng AS (SELECT churn, feature, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, "
    "CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM l2 GROUP BY churn, feature), "
    "cnt AS (SELECT l2.churn, l2.feature, CAST(least(floor(30.0 * (x - lo) / (hi - lo)), 29) AS INTEGER) AS bin, count(*) AS c "
    "FROM l2 JOIN rng USING (churn, feature) GROUP BY ALL), "
    "bins AS (SELECT churn, feature, lo, hi, CAST(b AS INTEGER) AS bin FROM rng, range(30) t(b)) "
    "SELECT CAST(bins.churn AS INTEGER) AS churn, bins.feature, bins.bin, lo + bins.bin * ((hi - lo) / 30.0) AS bin_low, "
    "lo + (bins.bin + 1) * ((hi - lo) / 30.0) AS bin_high, CAST(coalesce(c, 0) AS BIGINT) AS count "
    "FROM bins LEFT JOIN cnt USING (churn, feature, bin)"
)

GROUPED_DENSITY_SQL = (
    _CUR + ", st AS (SELECT churn, count(*) AS n, stddev_samp(MonthlyCharges) AS s, min(MonthlyCharges) AS mn, max(MonthlyCharges) AS mx "
    "FROM cur WHERE MonthlyCharges IS NOT NULL GROUP BY churn HAVING count(*) >= 2 AND stddev_samp(MonthlyCharges) > 0), "
    "st2 AS (SELECT *, s * pow(CAST(n AS DOUBLE), -0.2) AS h, mn - (mx - mn) / 2 AS a, mx + (mx - mn) / 2 AS b FROM st), "
    "grid AS (SELECT churn, n, h, CAST(p AS INTEGER) AS point, a + p * (b - a) / 999.0 AS x FROM st2, range(1000) t(p)), "
    "v AS (SELECT churn, MonthlyCharges AS v, count(*) AS w FROM cur WHERE MonthlyCharges IS NOT NULL GROUP BY ALL) "
    "SELECT CAST(grid.churn AS INTEGER) AS churn, point, x, sum(w * exp(-pow(x - v, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density "
    "FROM grid JOIN v USING (churn) GROUP BY grid.churn, point, x, n, h"
)
