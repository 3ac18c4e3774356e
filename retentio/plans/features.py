"""Churn-risk features and the fitted encoders that turn subscribers into model input.

The derived features are one stateless projection (they also run on streams).  The
encoders are fitted with a few aggregations whose results are bounded by the number of
features and levels (medians, means, deviations, sorted level lists); the fitted state
is a small JSON document that is saved, reloaded and applied as column expressions,
so applying it never shuffles.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..session import work_dir
from ..functions.columns import flag
from ..operators.ranking import exact_quantiles
from ..sources.tables import Tables
from .subscribers import ADD_ONS, CURRENT_SQL, current_subscribers

# Columns whose 'yes' (any case) counts as a subscribed service.
SERVICE_COLUMNS = ["PhoneService", "MultipleLines"] + ADD_ONS
# Protection add-ons whose exact 'No' counts as a missing sticky service.
STICKY_COLUMNS = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport"]

ENGINEERED = [
    "charges_per_tenure",
    "service_count",
    "is_new_customer",
    "high_value_flag",
    "total_charges_ratio",
    "monthly_contract",
    "fiber_unprotected",
    "early_monthly",
    "no_sticky_count",
    "charge_risk_score",
    "echeck_monthly",
    "senior_monthly",
    "digital_risk",
    "charges_efficiency",
    "overloaded_monthly",
    "highest_risk",
]
ENGINEERED_FRACTIONAL = ["charges_per_tenure", "total_charges_ratio", "charge_risk_score", "charges_efficiency"]
ENGINEERED_INT = [c for c in ENGINEERED if c not in ("charges_per_tenure", "total_charges_ratio", "charge_risk_score", "charges_efficiency")]

# The nine numeric model inputs, in encoded order.
NUMERIC_INPUTS = [
    "tenure",
    "MonthlyCharges",
    "TotalCharges",
    "charges_per_tenure",
    "service_count",
    "total_charges_ratio",
    "no_sticky_count",
    "charge_risk_score",
    "charges_efficiency",
]
# The sixteen two-valued inputs, in encoded order.
BINARY_INPUTS = [
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "PhoneService",
    "PaperlessBilling",
    "is_new_customer",
    "high_value_flag",
    "monthly_contract",
    "fiber_unprotected",
    "early_monthly",
    "echeck_monthly",
    "senior_monthly",
    "digital_risk",
    "overloaded_monthly",
    "highest_risk",
]
BINARY_TEXT = ["gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling"]
# The nine multi-valued inputs expanded into indicators.
NOMINAL_INPUTS = [
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "PaymentMethod",
]
# Contract lengths in order; anything else codes as -1.
CONTRACT_ORDER = ["Month-to-month", "One year", "Two year"]
BIN_FEATURES = ["tenure", "MonthlyCharges", "TotalCharges"]


# ---------------------------------------------------------------------------------------
# Stateless projections


def repair_total_charges(cur: DataFrame) -> DataFrame:
    """``total_charges`` filled from MonthlyCharges for brand-new subscribers (tenure 0).

    Adds ``repaired``: true exactly when the value was taken from MonthlyCharges.
    """
    take = F.col("total_charges").isNull() & F.coalesce(F.col("tenure") == 0, F.lit(False))
    return cur.withColumns(
        {"total_charges": F.when(take, F.col("MonthlyCharges")).otherwise(F.col("total_charges")), "repaired": take}
    )


def _ratio(num: Column, den: Column, m: Column, t: Column) -> Column:
    return F.when(m.isNotNull() & t.isNotNull() & (den != 0), num / den)


def engineer(cur: DataFrame) -> DataFrame:
    """Add the sixteen derived features to repaired current rows (text already trimmed)."""
    m, t, tc = F.col("MonthlyCharges"), F.col("tenure"), F.coalesce(F.col("total_charges"), F.lit(0.0))
    mtm = F.col("Contract") == "Month-to-month"
    services = sum((flag(F.lower(F.col(c)) == "yes") for c in SERVICE_COLUMNS), F.lit(0)).cast("int")
    no_sticky = sum((flag(F.col(c) == "No") for c in STICKY_COLUMNS), F.lit(0)).cast("int")
    fiber_unprotected = (F.col("InternetService") == "Fiber optic") & (F.col("OnlineSecurity") == "No") & (
        F.col("TechSupport") == "No"
    )
    early = mtm & (t <= 12)
    return cur.withColumns(
        {
            "charges_per_tenure": _ratio(m, t + 1, m, t),
            "service_count": services,
            "is_new_customer": flag(t <= 6),
            "high_value_flag": flag(m > 70),
            "total_charges_ratio": _ratio(tc, m * t + 1, m, t),
            "monthly_contract": flag(mtm),
            "fiber_unprotected": flag(fiber_unprotected),
            "early_monthly": flag(early),
            "no_sticky_count": no_sticky,
            "charge_risk_score": F.when(
                m.isNotNull() & t.isNotNull() & (t + 1 != 0), F.when(mtm, m / (t + 1)).otherwise(F.lit(0.0))
            ),
            "echeck_monthly": flag((F.col("PaymentMethod") == "Electronic check") & mtm),
            "senior_monthly": flag((F.col("SeniorCitizen") == 1) & mtm),
            "digital_risk": flag((F.col("PaperlessBilling") == "Yes") & mtm & (t <= 24)),
            "charges_efficiency": _ratio(tc, m * (t + 1) + 1e-6, m, t),
            "overloaded_monthly": flag((services >= 4) & mtm),
            "highest_risk": flag(fiber_unprotected & early),
        }
    )


def feature_base(extracts: DataFrame) -> DataFrame:
    """Current subscribers with repaired charges and derived features (one row each)."""
    return engineer(repair_total_charges(current_subscribers(extracts))).withColumn("TotalCharges", F.col("total_charges"))


# ---------------------------------------------------------------------------------------
# Fitted state


@dataclass
class EncoderState:
    """Everything an encoder learns from its training rows; small and JSON-serialisable."""

    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)
    binary_levels: dict[str, list] = field(default_factory=dict)
    nominal_levels: dict[str, list[str]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> EncoderState:
        return EncoderState(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state as one JSON text file (any Spark-supported file system)."""
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> EncoderState:
        return EncoderState.from_json(spark.read.text(path).first()[0])

    # -- derived views --------------------------------------------------------------
    def emitted_levels(self, col: str) -> list[str]:
        levels = self.nominal_levels.get(col, [])
        return levels[1:] if len(levels) == 2 else list(levels)

    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in NUMERIC_INPUTS] + [f"bin__{c}" for c in BINARY_INPUTS]
        for col in NOMINAL_INPUTS:
            names += [f"nom__{col}_{lv}" for lv in self.emitted_levels(col)]
        return names + ["ord_contract__Contract"]


def fit_medians(base: DataFrame, cols: list[str]) -> dict[str, float | None]:
    long = base.select(F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("double").alias("v")) for c in cols])).alias("x")).select("x.f", "x.v")
    rows = exact_quantiles(long, ["f"], "v", [0.5]).collect()
    found = {r["f"]: r["value"] for r in rows}
    return {c: found.get(c) for c in cols}


def impute(base: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls of the numeric inputs with the fitted medians, as doubles."""
    return base.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double")) for c in NUMERIC_INPUTS})


def fit_encoder(base: DataFrame) -> EncoderState:
    """Fit medians, means, population deviations and sorted level lists on ``base``."""
    medians = fit_medians(base, NUMERIC_INPUTS)
    imputed = impute(base, medians)
    aggs = []
    for c in NUMERIC_INPUTS:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"std_{c}")]
    for c in BINARY_INPUTS:
        aggs.append(F.sort_array(F.collect_set(c)).alias(f"bin_{c}"))
    for c in NOMINAL_INPUTS:
        aggs.append(F.sort_array(F.collect_set(c)).alias(f"nom_{c}"))
    row = imputed.agg(*aggs).first()
    return EncoderState(
        medians=medians,
        means={c: row[f"mean_{c}"] for c in NUMERIC_INPUTS},
        stds={c: row[f"std_{c}"] for c in NUMERIC_INPUTS},
        binary_levels={c: list(row[f"bin_{c}"]) for c in BINARY_INPUTS},
        nominal_levels={c: list(row[f"nom_{c}"]) for c in NOMINAL_INPUTS},
    )


def _scaled(c: str, state: EncoderState) -> Column:
    mean = state.means.get(c)
    std = state.stds.get(c)
    x = F.col(c).cast("double")
    if mean is None:
        return x
    if not std:
        return x - F.lit(mean)
    return (x - F.lit(mean)) / F.lit(std)


def level_code(value: Column, levels: list) -> Column:
    """0-based position of ``value`` in the sorted level list, -1 for null or unseen."""
    if not levels:
        return F.lit(-1)
    arr = F.array(*[F.lit(v) for v in levels])
    return F.coalesce(F.array_position(arr, value) - 1, F.lit(-1)).cast("int")


def contract_ordinal(value: Column) -> Column:
    return level_code(value, CONTRACT_ORDER)


def encoded_columns(state: EncoderState) -> list[tuple[str, Column]]:
    """(feature name, double expression) for every encoded feature, in encoded order.

    Expressions read the imputed base columns (see ``impute``).
    """
    cols: list[tuple[str, Column]] = []
    for c in NUMERIC_INPUTS:
        cols.append((f"num__{c}", _scaled(c, state)))
    for c in BINARY_INPUTS:
        cols.append((f"bin__{c}", level_code(F.col(c), state.binary_levels.get(c, [])).cast("double")))
    for c in NOMINAL_INPUTS:
        for lv in state.emitted_levels(c):
            cols.append((f"nom__{c}_{lv}", F.when(F.col(c) == lv, 1.0).otherwise(0.0)))
    cols.append(("ord_contract__Contract", contract_ordinal(F.col("Contract")).cast("double")))
    return cols


def encode_wide(base: DataFrame, state: EncoderState, keep: list[str] | None = None) -> DataFrame:
    """Apply a fitted state: one double column ``f<i>`` per encoded feature i.

    Column names are positional because level names may differ only in case, and
    Spark column names are case-insensitive; ``state.feature_names()`` names them.
    """
    keep = keep or ["customerID"]
    cols = encoded_columns(state)
    return impute(base, state.medians).select(*keep, *[e.alias(f"f{i}") for i, (_, e) in enumerate(cols)])


def encode_long(base: DataFrame, state: EncoderState, keep: list[str] | None = None) -> DataFrame:
    """Apply a fitted state in long form: (keep..., feature, value)."""
    keep = keep or ["customerID"]
    items = [F.struct(F.lit(n).alias("feature"), e.alias("value")) for n, e in encoded_columns(state)]
    return impute(base, state.medians).select(*keep, F.explode(F.array(*items)).alias("_x")).select(*keep, "_x.feature", "_x.value")


def wide_to_long(wide: DataFrame, state: EncoderState, keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["customerID"]
    names = state.feature_names()
    items = [F.struct(F.lit(n).alias("feature"), F.col(f"f{i}").alias("value")) for i, n in enumerate(names)]
    return wide.select(*keep, F.explode(F.array(*items)).alias("_x")).select(*keep, "_x.feature", "_x.value")


def to_long(wide: DataFrame, ids: list[str], features: list[str], name: str = "feature", value: str = "value") -> DataFrame:
    return wide.unpivot(ids, features, name, value)


# ---------------------------------------------------------------------------------------
# Jobs


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_base(Tables(spark, tables_dir).extracts)


def total_charges_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TotalCharges of each current subscriber as a number, brand-new ones filled from the bill."""
    cur = repair_total_charges(current_subscribers(Tables(spark, tables_dir).extracts))
    return cur.select("customerID", "tenure", "MonthlyCharges", "total_charges", "repaired")


def engineered_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen churn-risk features of every current subscriber."""
    return _base(spark, tables_dir).select("customerID", *ENGINEERED)


def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine numeric inputs with gaps filled by each column's median over current rows."""
    base = _base(spark, tables_dir).select("customerID", *NUMERIC_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    return impute(base, fit_medians(base, NUMERIC_INPUTS)).select("customerID", *NUMERIC_INPUTS)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The imputed numeric inputs standardised to mean 0 and population deviation 1."""
    base = _base(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    state = fit_encoder(base)
    return impute(base, state.medians).select("customerID", *[_scaled(c, state).alias(c) for c in NUMERIC_INPUTS])


def binary_level_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen two-valued inputs coded by position in their sorted level lists (long form)."""
    base = _base(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    row = base.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in BINARY_INPUTS]).first()
    wide = base.select("customerID", *[level_code(F.col(c), list(row[c])).alias(c) for c in BINARY_INPUTS])
    return to_long(wide, ["customerID"], BINARY_INPUTS, "feature", "code")


def one_hot_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 indicators per fitted level of the nine multi-valued columns (long form)."""
    base = _base(spark, tables_dir).select("customerID", *NOMINAL_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    row = base.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in NOMINAL_INPUTS]).first()
    items = []
    for c in NOMINAL_INPUTS:
        levels = list(row[c])
        emitted = levels[1:] if len(levels) == 2 else levels
        for lv in emitted:
            items.append(F.struct(F.lit(c).alias("source_column"), F.lit(lv).alias("level"),
                                  F.lit(f"nom__{c}_{lv}").alias("feature"),
                                  F.when(F.col(c) == lv, 1).otherwise(0).cast("int").alias("value")))
    return base.select("customerID", F.explode(F.array(*items)).alias("x")).select("customerID", "x.*")


def contract_ordinal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract length of each current subscriber as 0, 1, 2 (or -1 when not a known length)."""
    cur = current_subscribers(Tables(spark, tables_dir).extracts)
    return cur.select("customerID", contract_ordinal(F.col("Contract")).alias("ord_contract"))


def encoded_feature_matrix(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Full model input per current subscriber in long form; the fitted state is saved."""
    base = _base(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    state = fit_encoder(base)
    state.save(spark, state_path or work_dir(spark, "encoders", uuid4().hex))
    return encode_long(base, state)


def finite_feature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row confirming the encoded input has no missing, NaN or infinite cells."""
    long = encoded_feature_matrix(spark, tables_dir)
    v = F.col("value")
    agg = long.agg(
        F.countDistinct("customerID").alias("n_rows"),
        F.countDistinct("feature").alias("n_features"),
        F.count("*").alias("n_present"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(F.isnan(v)).alias("n_nan"),
        F.count_if(v.isin(float("inf"), float("-inf"))).alias("n_infinite"),
    )
    cells = F.col("n_rows") * F.col("n_features")
    return agg.select(
        "n_rows", "n_features", cells.alias("n_cells"),
        (cells - F.col("n_present") + F.col("n_null")).alias("n_missing"), "n_nan", "n_infinite",
        ((cells - F.col("n_present") + F.col("n_null") == 0) & (F.col("n_nan") == 0) & (F.col("n_infinite") == 0)).alias("ok"),
    )


# Lineage of the encoded features: raw source columns each one reads.
_T_SOURCES = ["TotalCharges", "tenure", "MonthlyCharges"]
DERIVED_SOURCES = {
    "charges_per_tenure": ["MonthlyCharges", "tenure"],
    "service_count": SERVICE_COLUMNS,
    "is_new_customer": ["tenure"],
    "high_value_flag": ["MonthlyCharges"],
    "total_charges_ratio": _T_SOURCES,
    "monthly_contract": ["Contract"],
    "fiber_unprotected": ["InternetService", "OnlineSecurity", "TechSupport"],
    "early_monthly": ["Contract", "tenure"],
    "no_sticky_count": STICKY_COLUMNS,
    "charge_risk_score": ["MonthlyCharges", "tenure", "Contract"],
    "echeck_monthly": ["PaymentMethod", "Contract"],
    "senior_monthly": ["SeniorCitizen", "Contract"],
    "digital_risk": ["PaperlessBilling", "Contract", "tenure"],
    "charges_efficiency": _T_SOURCES,
    "overloaded_monthly": SERVICE_COLUMNS + ["Contract"],
    "highest_risk": ["InternetService", "OnlineSecurity", "TechSupport", "Contract", "tenure"],
}


def lineage_pairs(state: EncoderState) -> list[tuple[str, str]]:
    pairs: list[tuple[str, str]] = []
    for c in NUMERIC_INPUTS:
        if c == "TotalCharges":
            srcs = _T_SOURCES
        else:
            srcs = DERIVED_SOURCES.get(c, [c])
        pairs += [(f"num__{c}", s) for s in srcs]
    for c in BINARY_INPUTS:
        pairs += [(f"bin__{c}", s) for s in DERIVED_SOURCES.get(c, [c])]
    for c in NOMINAL_INPUTS:
        pairs += [(f"nom__{c}_{lv}", c) for lv in state.emitted_levels(c)]
    pairs.append(("ord_contract__Contract", "Contract"))
    return sorted(set(pairs))


def feature_lineage_table(spark: SparkSession, state: EncoderState) -> DataFrame:
    return spark.createDataFrame(lineage_pairs(state), "feature string, source_column string")


def feature_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every encoded feature with each raw subscriber column it is computed from."""
    base = _base(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    state = fit_encoder(base)
    # The level lists come from the data, so the lineage grows with the fitted levels.
    return feature_lineage_table(spark, state)


# ---------------------------------------------------------------------------------------
# Discretisation


def _imputed_bins_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _base(spark, tables_dir).select("customerID", *BIN_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    med = fit_medians(base, BIN_FEATURES)
    return base.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(med[c]).cast("double")) for c in BIN_FEATURES})


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("customerID", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols])).alias("_r")).select("customerID", "_r.*")


def quantile_edges(long: DataFrame, groups: list[str], value: str = "x", n_bins: int = 10) -> DataFrame:
    """Distinct sorted quantile edges (0th..100th in n_bins steps) per group: groups..., edges."""
    probs = [i / n_bins for i in range(n_bins + 1)]
    q = exact_quantiles(long, groups, value, probs)
    return q.groupBy(*groups).agg(F.array_sort(F.array_distinct(F.collect_list("value"))).alias("edges"))


def bin_by_edges(x: Column, edges: Column) -> Column:
    """Bin i when edge_i <= x < edge_(i+1); the maximum goes to the last bin."""
    n_le = F.size(F.filter(edges, lambda e: e <= x))
    return F.greatest(F.lit(0), F.least(n_le - 1, F.size(edges) - 2)).cast("int")


def apply_edges(long: DataFrame, edges: DataFrame, groups: list[str], value: str = "x") -> DataFrame:
    return long.join(edges, groups, "left").withColumn("bin", bin_by_edges(F.col(value), F.col("edges")))


def quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure and charges in ten quantile bins fitted on all current subscribers."""
    long = _long_values(_imputed_bins_base(spark, tables_dir), BIN_FEATURES)
    return apply_edges(long, quantile_edges(long, ["feature"]), ["feature"]).select("customerID", "feature", "bin")


def uniform_bins(spark: SparkSession, tables_dir: str, n_bins: int = 10) -> DataFrame:
    """Tenure and charges in ten equal-width bins between each feature's min and max."""
    long = _long_values(_imputed_bins_base(spark, tables_dir), BIN_FEATURES)
    rng = long.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    inner = F.array(*[F.col("lo") + F.lit(i) * (F.col("hi") - F.col("lo")) / F.lit(float(n_bins)) for i in range(1, n_bins)])
    j = long.join(rng, "feature")
    b = F.size(F.filter(inner, lambda e: e <= F.col("x")))
    return j.select("customerID", "feature", F.when(F.col("hi") == F.col("lo"), 0).otherwise(F.least(b, F.lit(n_bins - 1))).cast("int").alias("bin"))


def kmeans_centres(long: DataFrame, n_bins: int = 10) -> dict[str, list[float]]:
    """One-dimensional Lloyd iterations per feature until no value changes its centre.

    They start at equal-width bin midpoints.  On a line, the smallest and largest value of
    each centre tell whether any value has changed.

    Values are reduced to (feature, value, count) once; each iteration is one
    aggregation over that table whose result has n_bins rows per feature.
    """
    counts = long.groupBy("feature", "x").agg(F.count("*").alias("w")).persist(StorageLevel.MEMORY_AND_DISK)
    rng = {r["feature"]: (r["lo"], r["hi"]) for r in counts.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    centres = {f: [lo + (i + 0.5) * (hi - lo) / n_bins for i in range(n_bins)] for f, (lo, hi) in rng.items()}
    seen = set()
    while True:
        table = F.create_map(*[e for f, cs in centres.items() for e in (F.lit(f), F.array(*[F.lit(float(c)) for c in cs]))])
        cs = F.element_at(table, F.col("feature"))
        dist = F.transform(cs, lambda c: F.abs(F.col("x") - c))
        nearest = F.array_position(dist, F.array_min(dist)) - 1
        moved = counts.withColumn("k", nearest).groupBy("feature", "k").agg(
            (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi")
        ).collect()
        assigned = frozenset((r["feature"], r["k"], r["lo"], r["hi"]) for r in moved)
        if assigned in seen:
            break
        seen.add(assigned)
        for r in moved:
            centres[r["feature"]][int(r["k"])] = r["c"]
    counts.unpersist()
    return centres


def kmeans_bins(spark: SparkSession, tables_dir: str, n_bins: int = 10) -> DataFrame:
    """Tenure and charges in ten bins whose edges lie midway between 1-D k-means centres."""
    long = _long_values(_imputed_bins_base(spark, tables_dir), BIN_FEATURES)
    centres = kmeans_centres(long, n_bins)
    rows = []
    for f, cs in centres.items():
        s = sorted(cs)
        rows.append((f, [(a + b) / 2 for a, b in zip(s, s[1:])]))
    inner = spark.createDataFrame(rows, "feature string, inner array<double>")
    j = long.join(inner, "feature")
    b = F.size(F.filter(F.col("inner"), lambda e: e <= F.col("x")))
    return j.select("customerID", "feature", F.least(b, F.lit(n_bins - 1)).cast("int").alias("bin"))


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text attribute coded by its position among the attribute's sorted levels."""
    from .subscribers import TEXT_ATTRIBUTES

    cur = current_subscribers(Tables(spark, tables_dir).extracts).select("customerID", *TEXT_ATTRIBUTES).persist(StorageLevel.MEMORY_AND_DISK)
    row = cur.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in TEXT_ATTRIBUTES]).first()
    wide = cur.select("customerID", *[level_code(F.col(c), list(row[c])).alias(c) for c in TEXT_ATTRIBUTES])
    return to_long(wide, ["customerID"], TEXT_ATTRIBUTES, "feature", "code")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

FEATURES_SQL = (
    CURRENT_SQL
    + ", rep AS (SELECT *, CASE WHEN total_charges IS NULL AND tenure = 0 THEN MonthlyCharges ELSE total_charges END AS tcr, "
    "total_charges IS NULL AND tenure = 0 AS repaired, Contract = 'Month-to-month' AS mtm FROM cur), "
    "eng AS (SELECT *, "
    "CASE WHEN MonthlyCharges IS NOT NULL AND tenure IS NOT NULL AND tenure + 1 <> 0 THEN MonthlyCharges / (tenure + 1) END AS charges_per_tenure, "
    "CAST(" + " + ".join(f"(CASE WHEN lower({c}) = 'yes' THEN 1 ELSE 0 END)" for c in SERVICE_COLUMNS) + " AS INTEGER) AS service_count, "
    "CASE WHEN tenure <= 6 THEN 1 ELSE 0 END AS is_new_customer, "
    "CASE WHEN MonthlyCharges > 70 THEN 1 ELSE 0 END AS high_value_flag, "
    "CASE WHEN MonthlyCharges IS NOT NULL AND tenure IS NOT NULL AND MonthlyCharges * tenure + 1 <> 0 THEN coalesce(tcr, 0) / (MonthlyCharges * tenure + 1) END AS total_charges_ratio, "
    "CASE WHEN mtm THEN 1 ELSE 0 END AS monthly_contract, "
    "CASE WHEN InternetService = 'Fiber optic' AND OnlineSecurity = 'No' AND TechSupport = 'No' THEN 1 ELSE 0 END AS fiber_unprotected, "
    "CASE WHEN mtm AND tenure <= 12 THEN 1 ELSE 0 END AS early_monthly, "
    "CAST(" + " + ".join(f"(CASE WHEN {c} = 'No' THEN 1 ELSE 0 END)" for c in STICKY_COLUMNS) + " AS INTEGER) AS no_sticky_count, "
    "CASE WHEN MonthlyCharges IS NOT NULL AND tenure IS NOT NULL AND tenure + 1 <> 0 THEN CASE WHEN mtm THEN MonthlyCharges / (tenure + 1) ELSE 0.0 END END AS charge_risk_score, "
    "CASE WHEN PaymentMethod = 'Electronic check' AND mtm THEN 1 ELSE 0 END AS echeck_monthly, "
    "CASE WHEN SeniorCitizen = 1 AND mtm THEN 1 ELSE 0 END AS senior_monthly, "
    "CASE WHEN PaperlessBilling = 'Yes' AND mtm AND tenure <= 24 THEN 1 ELSE 0 END AS digital_risk, "
    "CASE WHEN MonthlyCharges IS NOT NULL AND tenure IS NOT NULL AND MonthlyCharges * (tenure + 1) + 0.000001 <> 0 THEN coalesce(tcr, 0) / (MonthlyCharges * (tenure + 1) + 0.000001) END AS charges_efficiency "
    "FROM rep), "
    "feat AS (SELECT *, CASE WHEN service_count >= 4 AND mtm THEN 1 ELSE 0 END AS overloaded_monthly, "
    "CASE WHEN fiber_unprotected = 1 AND early_monthly = 1 THEN 1 ELSE 0 END AS highest_risk FROM eng)"
)

TOTAL_CHARGES_REPAIR_SQL = "WITH " + FEATURES_SQL + " SELECT customerID, tenure, MonthlyCharges, tcr AS total_charges, repaired FROM feat"

ENGINEERED_FEATURES_SQL = (
    "WITH " + FEATURES_SQL + " SELECT customerID, "
    + ", ".join(c if c in ENGINEERED_FRACTIONAL else f"CAST({c} AS INTEGER) AS {c}" for c in ENGINEERED)
    + " FROM feat"
)

_NUM_SELECT = ", ".join(
    ("CAST(tenure AS DOUBLE) AS tenure" if c == "tenure" else "tcr AS TotalCharges" if c == "TotalCharges" else f"CAST({c} AS DOUBLE) AS {c}")
    for c in NUMERIC_INPUTS
)
IMPUTED_SQL = (
    FEATURES_SQL
    + ", num AS (SELECT customerID, " + _NUM_SELECT + " FROM feat), "
    "med AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in NUMERIC_INPUTS) + " FROM num), "
    "imp AS (SELECT customerID, " + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in NUMERIC_INPUTS) + " FROM num, med)"
)

MEDIAN_IMPUTE_SQL = "WITH " + IMPUTED_SQL + " SELECT * FROM imp"

STANDARD_SCALE_SQL = (
    "WITH " + IMPUTED_SQL + ", mom AS (SELECT "
    + ", ".join(f"avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC_INPUTS)
    + " FROM imp) SELECT customerID, "
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN {c} - a_{c} ELSE ({c} - a_{c}) / s_{c} END AS {c}" for c in NUMERIC_INPUTS)
    + " FROM imp, mom"
)

CONTRACT_ORDINAL_CODES_SQL = (
    "WITH " + CURRENT_SQL + " SELECT customerID, CAST(CASE Contract WHEN 'Month-to-month' THEN 0 WHEN 'One year' THEN 1 "
    "WHEN 'Two year' THEN 2 ELSE -1 END AS INTEGER) AS ord_contract FROM cur"
)


def _codes_sql(cols: list[str], source: str) -> str:
    unions = " UNION ALL ".join(f"SELECT customerID, '{c}' AS feature, CAST({c} AS VARCHAR) AS v, {c} IS NULL AS isnull_, "
                                f"dense_rank() OVER (ORDER BY {c}) AS r FROM {source}" for c in cols)
    return (
        f"codes AS (SELECT customerID, feature, CASE WHEN isnull_ THEN -1 ELSE CAST(r - 1 AS INTEGER) END AS code FROM ({unions}))"
    )


BINARY_LEVEL_CODES_SQL = "WITH " + FEATURES_SQL + ", " + _codes_sql(BINARY_INPUTS, "feat") + " SELECT customerID, feature, code FROM codes"

CATEGORY_CODES_SQL = (
    "WITH " + CURRENT_SQL + ", "
    + _codes_sql(["gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
                  "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
                  "PaperlessBilling", "PaymentMethod"], "cur")
    + " SELECT customerID, feature, code FROM codes"
)

ONE_HOT_LEVELS_SQL = (
    "WITH " + CURRENT_SQL + ", lv AS ("
    + " UNION ALL ".join(f"SELECT DISTINCT '{c}' AS source_column, {c} AS level FROM cur WHERE {c} IS NOT NULL" for c in NOMINAL_INPUTS)
    + "), nlv AS (SELECT *, count(*) OVER (PARTITION BY source_column) AS n, "
    "row_number() OVER (PARTITION BY source_column ORDER BY level) AS r FROM lv), emit AS (SELECT * FROM nlv WHERE NOT (n = 2 AND r = 1)), "
    "vals AS (" + " UNION ALL ".join(f"SELECT customerID, '{c}' AS source_column, {c} AS v FROM cur" for c in NOMINAL_INPUTS) + ") "
    "SELECT vals.customerID, emit.source_column, emit.level, 'nom__' || emit.source_column || '_' || emit.level AS feature, "
    "CAST(CASE WHEN vals.v = emit.level THEN 1 ELSE 0 END AS INTEGER) AS value FROM vals JOIN emit ON vals.source_column = emit.source_column"
)

_BIN_IMP_SQL = (
    "WITH " + IMPUTED_SQL + ", lng AS (SELECT customerID, 'tenure' AS feature, tenure AS x FROM imp UNION ALL "
    "SELECT customerID, 'MonthlyCharges', MonthlyCharges FROM imp UNION ALL SELECT customerID, 'TotalCharges', TotalCharges FROM imp)"
)

QUANTILE_BINS_SQL = (
    _BIN_IMP_SQL + ", edges AS (SELECT feature, list_sort(list_distinct(quantile_cont(x, ["
    + ", ".join(repr(i / 10) for i in range(11))
    + "]))) AS e FROM lng GROUP BY feature) SELECT customerID, lng.feature, "
    "CAST(greatest(0, least(len(list_filter(e, lambda q: q <= x)) - 1, len(e) - 2)) AS INTEGER) AS bin FROM lng JOIN edges USING (feature)"
)

UNIFORM_BINS_SQL = (
    _BIN_IMP_SQL + ", rng AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM lng GROUP BY feature) "
    "SELECT customerID, lng.feature, CAST(CASE WHEN hi = lo THEN 0 ELSE least(len(list_filter(["
    + ", ".join(f"lo + {i} * (hi - lo) / 10.0" for i in range(1, 10))
    + "], lambda q: q <= x)), 9) END AS INTEGER) AS bin FROM lng JOIN rng USING (feature)"
)
