"""Raw categories as smoothed churn rates, for learners without one-hot columns.

A training row must not see its own label, so its rates come from the other folds: the counts of all
training rows less those of its own fold.  Only counts per level and fold are ever grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import Tables
from ..sources.versioned import write_next
from .features import to_long
from .subscribers import CATEGORICAL_ATTRIBUTES, current_subscribers
from .training import _SPLIT_SQL, N_FOLDS, fold_table, stratified_split_table

#: Stands for "no fold left out": what test rows and new subscribers get.
ALL_FOLDS = -1


def level_rates(train: DataFrame, folds: int = N_FOLDS) -> DataFrame:
    """(feature, level, fold, value): the rate of each level without the rows of ``fold``; -1 leaves none out.

    ``train`` has feature, level, fold and churn.  The level's churners and one more row at the overall
    rate are divided by its rows and that one.  The level null of column ``known`` false is the overall rate.
    """
    counts = [F.count("*").alias("n"), F.sum("churn").alias("s")]
    cells = train.groupBy("feature", "level", "fold").agg(*counts)
    out = F.explode(F.array(*[F.lit(i) for i in range(ALL_FOLDS, folds)])).alias("out")
    left = lambda c: F.sum(F.when(F.col("fold") != F.col("out"), F.col(c)).otherwise(0))
    cells = cells.select("*", out)
    levels = cells.groupBy("feature", "level", "out").agg(left("n").alias("n"), left("s").alias("s"))
    overall = cells.groupBy("feature", "out").agg(F.try_divide(left("s"), left("n")).alias("p"))
    rates = levels.join(overall, ["feature", "out"])
    known = rates.select("feature", "level", F.lit(True).alias("known"), F.col("out").alias("fold"), ((F.col("s") + F.col("p")) / (F.col("n") + 1)).alias("value"))
    return known.unionByName(overall.select("feature", F.lit(None).cast("string").alias("level"), F.lit(False).alias("known"), F.col("out").alias("fold"), F.col("p").alias("value")))


def encode_levels(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` (feature, level, fold...) with ``value``; a level that no fitting row has gets the overall rate."""
    known = rates.where("known").select(F.col("feature").alias("_f"), F.col("level").alias("_l"), F.col("fold").alias("_o"), F.col("value").alias("own"))
    overall = rates.where("not known").select("feature", "fold", F.col("value").alias("rate"))
    same = (F.col("feature") == F.col("_f")) & F.col("level").eqNullSafe(F.col("_l")) & (F.col("fold") == F.col("_o"))
    found = rows.join(known, same, "left").drop("_f", "_l", "_o").join(overall, ["feature", "fold"], "left")
    return found.withColumn("value", F.coalesce("own", "rate")).drop("own", "rate")


def target_statistic_encoding(spark: SparkSession, tables_dir: str, rates_path: str | None = None) -> DataFrame:
    """Every subscriber's raw categories as churn rates; the rates for new subscribers are saved."""
    current = current_subscribers(Tables(spark, tables_dir).extracts, ["Churn", *CATEGORICAL_ATTRIBUTES]).withColumn("SeniorCitizen", F.col("SeniorCitizen").cast("string"))
    split = stratified_split_table(current.select("customerID", "churn"))
    folds = fold_table(split.where("split = 'train'")).select("customerID", "fold")
    rows = current.join(split.drop("churn"), "customerID").join(folds, "customerID", "left").fillna(ALL_FOLDS, ["fold"])
    long = to_long(rows, ["customerID", "split", "fold", "churn"], CATEGORICAL_ATTRIBUTES, "feature", "level")
    rates = write_next(level_rates(long.where("split = 'train'")), rates_path or work_dir(spark, "target_statistics"))
    return encode_levels(long, rates).select("customerID", "split", "feature", "value")


# Reference SQL (DuckDB)
TARGET_STATISTIC_ENCODING_SQL = (
    "WITH " + _SPLIT_SQL + ", f AS (SELECT customerID, CAST((row_number() OVER (PARTITION BY churn ORDER BY "
    "CAST('0x' || substr(md5('42:fold:' || customerID), 1, 8) AS BIGINT), customerID) - 1) % 5 AS INTEGER) AS fold FROM split WHERE split = 'train'), "
    "long AS (" + " UNION ALL ".join(f"SELECT customerID, '{c}' AS feature, CAST({c} AS VARCHAR) AS level FROM cur" for c in CATEGORICAL_ATTRIBUTES) + "), "
    "r AS (SELECT long.*, split, coalesce(fold, -1) AS fold, churn FROM long JOIN split USING (customerID) LEFT JOIN f USING (customerID)), "
    "c AS (SELECT feature, level, fold, count(*) FILTER (split = 'train') AS n, sum(churn) FILTER (split = 'train') AS s FROM r GROUP BY ALL), "
    "o AS (SELECT fold, (SELECT sum(churn) / count(*) FROM r t WHERE t.split = 'train' AND t.fold <> d.fold AND t.feature = 'gender') AS p FROM (SELECT DISTINCT fold FROM r) d), "
    "v AS (SELECT d.feature, d.level, d.fold, (coalesce(sum(c.s), 0) + any_value(p)) / (coalesce(sum(c.n), 0) + 1) AS value FROM (SELECT DISTINCT feature, level, fold FROM r) d "
    "JOIN o ON o.fold = d.fold LEFT JOIN c ON c.feature = d.feature AND c.level IS NOT DISTINCT FROM d.level AND c.fold <> d.fold GROUP BY ALL) "
    "SELECT r.customerID, r.split, r.feature, v.value FROM r JOIN v ON v.feature = r.feature AND v.fold = r.fold AND v.level IS NOT DISTINCT FROM r.level"
)
