"""Structured Streaming jobs over the churn-score request log.

The log is read as a file stream with its fixed schema.  State that must survive a
restart lives in the query checkpoint (aggregations, watermarked de-duplication) or in
the output table itself: ``foreachBatch`` writes each micro-batch as its own committed
version, and a replayed batch id overwrites its version instead of appending twice.
Cross-batch client retries are removed by an anti-join on request_id against the
versions already committed, so rows count however late they arrive.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, normalise_id, risk_tier, usable_score
from ..operators.skew import frequent_keys, join_unique
from ..plans.policy import best_offer
from ..plans.subscribers import current_subscribers
from ..session import work_dir
from ..sources.tables import SCORE_LOG, read_table, table_path
from ..sources.versioned import is_directory, read_all, read_latest, read_version, write_version


def score_log_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The score log as a file stream (a folder of part files, or one file in the folder)."""
    reader = spark.readStream.schema(SCORE_LOG).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, "score_log")
    if is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).load(path.rsplit("/", 1)[0])


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _dirs(spark: SparkSession, name: str, tables_dir: str, out_dir: str | None) -> tuple[str, str]:
    if out_dir is None:
        tag = hashlib.md5(tables_dir.encode()).hexdigest()[:12]
        out_dir = work_dir(spark, "streams", name, tag)
    return f"{out_dir.rstrip('/')}/table", f"{out_dir.rstrip('/')}/checkpoint"


def _new_requests(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Rows of this batch whose request_id is in no earlier committed version (retries dropped)."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["request_id"])
    seen = read_all(spark, table, before=batch_id)
    if seen is not None:
        rows = rows.join(seen.select("request_id"), "request_id", "left_anti")
    return rows


def _frequent(batch: DataFrame) -> list[str]:
    return frequent_keys(batch.select(normalise_id("customerID").alias("customerID")), "customerID")


def score_log_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """De-duplicated request table from the score log read as a stream; restart-safe."""
    table, ckpt = _dirs(spark, "score_requests", tables_dir, out_dir)
    known = read_table(spark, tables_dir, "subscriber_extracts").select("customerID").distinct().withColumn("known", F.lit(True))

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = _new_requests(batch, table, batch_id)
        rows = rows.withColumn("customerID", normalise_id("customerID")).withColumn("churn_probability", nan_to_null("churn_probability"))
        rows = join_unique(rows, known, "customerID", _frequent(batch)).withColumn("known", F.coalesce("known", F.lit(False)))
        cols = ["request_id", "customerID", "model_version", "churn_probability", "threshold", "channel", "scored_at", "received_at", "latency_ms", "known"]
        write_version(rows.select(*cols), table, batch_id)

    _run(score_log_stream(spark, tables_dir).writeStream.foreachBatch(each), ckpt)
    out = read_all(spark, table)
    return out.drop("v") if out is not None else spark.createDataFrame([], SCORE_LOG.add("known", "boolean"))


def streaming_latest_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest usable score per (version, customer), kept by a streaming aggregation."""
    table, ckpt = _dirs(spark, "latest_scores", tables_dir, out_dir)
    s = score_log_stream(spark, tables_dir).where(usable_score("churn_probability")).withColumn("customerID", normalise_id("customerID"))
    agg = s.groupBy("model_version", "customerID").agg(F.max(F.struct("scored_at", "request_id", "churn_probability")).alias("_l"))

    def each(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("model_version", "customerID", F.col("_l.request_id").alias("request_id"),
                           F.col("_l.churn_probability").alias("churn_probability"), F.col("_l.scored_at").alias("scored_at"))
        write_version(out, table, batch_id)

    _run(agg.writeStream.outputMode("complete").foreachBatch(each), ckpt)
    return read_latest(spark, table).drop("v")


def streaming_risk_tier_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly request counts by version and risk tier; a row counts however late it arrives.

    Each batch commits its new requests, then its share of the counts.  The shares add up to the
    result, so no batch writes the counts of earlier ones again.
    """
    table, ckpt = _dirs(spark, "risk_tier_counts", tables_dir, out_dir)
    requests = f"{table}_requests"
    p = F.col("churn_probability")
    tier = F.when(~usable_score(p), "unknown").otherwise(risk_tier(p))
    keys = ["window_start", "window_end", "model_version", "risk_tier"]

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = _new_requests(batch, requests, batch_id).where(F.col("scored_at").isNotNull())
        write_version(rows.select("request_id", "scored_at", "model_version", nan_to_null(p).alias("churn_probability")), requests, batch_id)
        hour = F.window("scored_at", "1 hour")
        rows = read_version(spark, requests, batch_id).select(hour.alias("w"), "model_version", tier.alias("risk_tier"), p)
        rows = rows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "model_version", "risk_tier", p)
        write_version(rows.groupBy(*keys).agg(F.count("*").alias("n"), F.count(p).alias("n_scored"), F.sum(p).alias("total")), table, batch_id)

    _run(score_log_stream(spark, tables_dir).writeStream.foreachBatch(each), ckpt)
    mean = F.try_divide(F.sum("total"), F.sum("n_scored"))
    return read_all(spark, table).groupBy(*keys).agg(F.sum("n").alias("n_requests"), mean.alias("mean_probability"))


def streaming_policy_decisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None, version_prefix: str = "churn-gbt-") -> DataFrame:
    """Risk tier and best retention offer attached to each production score request."""
    table, ckpt = _dirs(spark, "policy_decisions", tables_dir, out_dir)
    cur = current_subscribers(read_table(spark, tables_dir, "subscriber_extracts")).select("customerID", "MonthlyCharges", "tenure")
    policies = read_table(spark, tables_dir, "retention_policies")
    s = score_log_stream(spark, tables_dir).where(F.col("model_version").startswith(version_prefix) & usable_score("churn_probability"))

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = _new_requests(batch, table, batch_id).withColumn("customerID", normalise_id("customerID"))
        rows = rows.select("request_id", "customerID", "model_version", "churn_probability")
        rows = join_unique(rows, cur, "customerID", _frequent(batch), "inner")
        rows = rows.withColumn("risk_tier", risk_tier("churn_probability"))
        best = best_offer(rows, policies, key="request_id")
        write_version(best.select("request_id", "customerID", "model_version", "churn_probability", "risk_tier", "policy_id", "cost", "roi"), table, batch_id)

    _run(s.writeStream.foreachBatch(each), ckpt)
    out = read_all(spark, table)
    return out.drop("v")
