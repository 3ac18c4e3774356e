"""Joins on a key that a few values dominate.

Splitting a skewed partition at run time does not help when the other side is aggregated on
the same key, so one monitoring account would send all its requests to one task.  Here the
rows of frequent keys stay where they are: what belongs to those keys is broadcast, which is
at most one row for each of 1,000 keys.  All other rows are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .latest import attach_scalars

# A key is frequent from this share of the rows on, so there are never more than 1,000.
FREQUENT_SHARE = 0.001


def frequent_keys(rows: DataFrame, key: str) -> list:
    """The values of ``key`` that hold at least a thousandth of the rows each (null is none)."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    counts = attach_scalars(counts, counts.agg(F.sum("_n").alias("_all")))
    return [r[0] for r in counts.where(F.col("_n") >= F.col("_all") * FREQUENT_SHARE).select(key).collect()]


def join_unique(rows: DataFrame, table: DataFrame, key: str, frequent: list, how: str = "left") -> DataFrame:
    """Join ``rows`` with ``table``, which has one row per key at most.

    ``frequent`` lists the keys to be joined without a shuffle of their rows.
    """
    if not frequent:
        return rows.join(table, key, how)
    is_frequent = F.coalesce(F.col(key).isin(frequent), F.lit(False))
    few = F.broadcast(table.where(F.col(key).isin(frequent)))
    return rows.where(is_frequent).join(few, key, how).unionByName(rows.where(~is_frequent).join(table, key, how))
