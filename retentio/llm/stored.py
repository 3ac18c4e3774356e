"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from retentio.session import work_dir


def new_folder(spark, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return work_dir(spark, "corpus", f"{name}-{uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back.

    It cuts lineage in a way that outlives lost executors.  Joins on the result also get an
    exchange of their own on both sides, so adaptive execution can split a hot key.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
