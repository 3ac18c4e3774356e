"""Tables written as numbered, atomically committed versions.

Each write goes to ``<root>/v=<n>`` through Spark's file commit protocol; a version
counts once its ``_SUCCESS`` marker exists.  Rewriting the same version number replaces
it, so a replayed micro-batch or a rerun job never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = f"{root.rstrip('/')}/v={version}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_next(df: DataFrame, root: str) -> DataFrame:
    """Write the table as the next version and read it back; earlier versions stay."""
    spark = df.sparkSession
    write_version(df, root, (committed_versions(spark, root) or [0])[-1] + 1)
    return read_latest(spark, root)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/v={version}")


def read_latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    vs = [v for v in committed_versions(spark, root) if before is None or v < before]
    return read_version(spark, root, vs[-1]) if vs else None


def read_all(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Union of all committed versions (append-style tables), optionally only earlier ones."""
    vs = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not vs:
        return None
    return spark.read.parquet(*[f"{root.rstrip('/')}/v={v}" for v in vs])
