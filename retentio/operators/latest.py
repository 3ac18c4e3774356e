"""Newest row per key.

``groupBy(key).agg(max(struct(order..., rest...)))`` keeps the newest row per key with
a sort aggregate: the partial aggregate runs map-side, so a key that holds a large
share of all rows (a monitoring account in a request log, say) is collapsed before the
shuffle instead of being sorted in one task, as a ``row_number`` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple (compared left to right).

    Rows tied on the whole order tuple must be exact copies; any of them is returned.
    ``columns`` limits the carried columns (default: all others).
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in (columns if columns is not None else df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*keys).agg(F.max(packed).alias("_newest")).select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in order + rest])


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (totals, a prior, a threshold) to every row.

    The single row is broadcast, so ``df`` is neither shuffled nor multiplied.
    """
    return df.crossJoin(F.broadcast(one_row))
