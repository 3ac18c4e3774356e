"""Distributed running sums, row ranks and exact quantiles.

A window ``partitionBy(g).orderBy(x)`` puts every row of a group into one task; with a
handful of groups (two churn classes, five model versions) that is one task per group
however large the table.  These operators instead cut each group into value ranges
(boundaries from ``percentile_approx``), total every range, turn the range totals into
offsets with a window over that small table, and finish with a window partitioned by
(group, range).  Work is spread over ``groups x ranges`` tasks.

Callers that accumulate over distinct values should first aggregate to one row per
distinct value (a hash aggregate with map-side combine), which also removes hot values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64

# Largest number of distinct values per group for which the built-in exact percentile
# aggregate is used; its buffer is a value -> count map of that size.
MAX_MAP_DISTINCT = 1_000_000


# Rows one window task is expected to sort comfortably.
ROWS_PER_RANGE = 2_000_000


def ranges_for(n_rows: int, max_ranges: int = 4096) -> int:
    """Number of value ranges so that each (group, range) window holds about ROWS_PER_RANGE rows."""
    return int(min(max_ranges, max(1, -(-n_rows // ROWS_PER_RANGE))))


def _with_range(df: DataFrame, groups: list[str], order_col: str, n_ranges: int, bucket: Column | None) -> DataFrame:
    if bucket is not None:
        return df.withColumn("_rng", bucket.cast("long"))
    if n_ranges <= 1:
        return df.withColumn("_rng", F.lit(0))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    num = F.col(order_col).cast("double")
    grouped = df.groupBy(*groups) if groups else df.groupBy()
    bounds = grouped.agg(F.percentile_approx(num, probs, 10000).alias("_bounds"))
    joined = df.join(bounds, groups, "left") if groups else df.crossJoin(F.broadcast(bounds))
    rng = F.size(F.filter(F.col("_bounds"), lambda b: b < num))
    return joined.withColumn("_rng", F.when(num.isNull(), F.lit(n_ranges)).otherwise(rng)).drop("_bounds")


def running_sum(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    values: dict[str, str | Column],
    n_ranges: int = DEFAULT_RANGES,
    bucket: Column | None = None,
) -> DataFrame:
    """Add, for every name in ``values``, the cumulative sum up to and including each row.

    Rows are ordered within ``groups`` by ``order`` (ascending; wrap a column in
    ``F.desc`` for descending, in which case pass an explicit ``bucket`` that is
    non-decreasing in that order).  The first order item drives the value ranges unless
    ``bucket`` gives a range id that never decreases along the order.  The order must
    be total (end it with a key) when rows, not distinct values, are accumulated.
    """
    groups = list(groups)
    order = list(order)
    first = order[0]
    if bucket is None and n_ranges <= 1:
        w = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns({name: F.sum(expr if isinstance(expr, Column) else F.col(expr)).over(w) for name, expr in values.items()})
    if bucket is None and not isinstance(first, str):
        raise ValueError("give a bucket expression when the first order item is not a plain column")
    staged = df
    value_cols = {}
    for name, expr in values.items():
        tmp = f"_v_{name}"
        staged = staged.withColumn(tmp, expr if isinstance(expr, Column) else F.col(expr))
        value_cols[name] = tmp
    staged = _with_range(staged, groups, first if isinstance(first, str) else "", n_ranges, bucket)

    parts = groups + ["_rng"]
    totals = staged.groupBy(*parts).agg(*[F.sum(t).alias(f"_t_{n}") for n, t in value_cols.items()])
    w_off = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))).orderBy("_rng")
    offsets = totals.select(
        *parts,
        *[(F.sum(f"_t_{n}").over(w_off) - F.col(f"_t_{n}")).alias(f"_o_{n}") for n in value_cols],
    )
    staged = staged.join(offsets, parts, "inner")
    w_in = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = staged
    for name, tmp in value_cols.items():
        out = out.withColumn(name, F.col(f"_o_{name}") + F.sum(tmp).over(w_in))
    return out.drop("_rng", *value_cols.values(), *[f"_o_{n}" for n in value_cols])


def row_rank(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    name: str = "rank",
    n_ranges: int = DEFAULT_RANGES,
    bucket: Column | None = None,
) -> DataFrame:
    """1-based position of each row within ``groups`` in ``order`` (which must be total)."""
    out = running_sum(df, groups, order, {name: F.lit(1)}, n_ranges=n_ranges, bucket=bucket)
    return out.withColumn(name, F.col(name).cast("long"))


def prefix_code(text: str | Column, n_bytes: int = 2) -> Column:
    """Integer of the first ``n_bytes`` UTF-8 bytes of a string: non-decreasing in string order."""
    t = F.col(text) if isinstance(text, str) else text
    head = F.rpad(F.substring(t, 1, n_bytes), n_bytes, "\u0000")
    return F.conv(F.hex(F.substring(F.encode(head, "UTF-8"), 1, n_bytes)), 16, 10).cast("long")


def hash_bucket(h: str | Column, n_ranges: int = DEFAULT_RANGES) -> Column:
    """Range id for a uniform 32-bit hash value: even ranges without a sampling pass."""
    hc = F.col(h) if isinstance(h, str) else h
    return F.least(F.floor(hc * n_ranges / 4294967296.0), F.lit(n_ranges - 1)).cast("int")


def exact_quantiles(
    long_df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    n_ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Exact linearly interpolated quantiles per group.

    The p-th quantile sits at position p x (n - 1) of the sorted non-null values.  For
    groups with very many distinct values, values are first reduced to (group, value, count), running counts place every distinct
    value, and each requested position is read off the value covering it.  Nothing is
    held per group in one task.  Returns (groups..., q, value).
    """
    groups = list(groups)
    present = long_df.where(F.col(value_col).isNotNull())
    grouped = present.groupBy(*groups) if groups else present.groupBy()
    widest = grouped.agg(F.approx_count_distinct(value_col).alias("_d")).agg(F.max("_d")).first()[0] or 0
    if widest <= MAX_MAP_DISTINCT:
        arr = grouped.agg(F.percentile(F.col(value_col).cast("double"), [float(p) for p in probs]).alias("_qs"))
        return arr.select(
            *groups, F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_qs").alias("value"))).alias("_z")
        ).select(*groups, F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))
    return ranged_quantiles(present, groups, value_col, probs, n_ranges)


def ranged_quantiles(
    long_df: DataFrame, groups: list[str], value_col: str, probs: Sequence[float], n_ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Exact quantiles through value ranges and running counts (no per-group buffer)."""
    counts = long_df.where(F.col(value_col).isNotNull()).groupBy(*groups, value_col).agg(F.count("*").alias("_c"))
    cum = running_sum(counts, groups, [value_col], {"_through": "_c"}, n_ranges=n_ranges)
    cum = cum.withColumn("_before", F.col("_through") - F.col("_c"))
    n = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    q_tab = n.select(*groups, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q"))
    q_tab = q_tab.select(
        *groups,
        "q",
        (F.col("q") * (F.col("_n") - 1)).alias("_pos"),
    ).select(*groups, "q", "_pos", F.floor("_pos").cast("long").alias("_lo"), F.ceil("_pos").cast("long").alias("_hi"))
    pos = q_tab.select(*groups, "q", "_pos", F.col("_lo").alias("_at"), F.lit("lo").alias("_side")).unionByName(
        q_tab.select(*groups, "q", "_pos", F.col("_hi").alias("_at"), F.lit("hi").alias("_side"))
    )
    # The value at 0-based position p is the one with before <= p < through.  The
    # position table is tiny (groups x probs x 2 rows), so this range join streams the
    # distinct-value table past it.
    c = cum.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col(value_col).alias("_val"), "_before", "_through")
    cond = [F.col(g) == F.col(f"_g{i}") for i, g in enumerate(groups)] + [F.col("_before") <= F.col("_at"), F.col("_at") < F.col("_through")]
    hit = pos.join(c, cond, "inner").select(*groups, "q", "_pos", "_side", F.col("_val").cast("double").alias("_v"))
    piv = hit.groupBy(*groups, "q", "_pos").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    return piv.select(*groups, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).alias("value"))
