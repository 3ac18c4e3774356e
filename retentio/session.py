"""Spark session defaults and shared folders for retentio jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "retentio", shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` unset so the launcher decides, and size
    ``spark.sql.shuffle.partitions`` to the data (AQE coalesces small partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so they survive the
    loss of any executor.  Raises when the setting is missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return path.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job state and outputs: below ``spark.checkpoint.dir`` when it is set.

    A local-mode session without the setting (a notebook, a test) gets a fresh temporary
    folder; a cluster session without it is an error, because executor-local folders do
    not survive the loss of an executor.
    """
    try:
        root = checkpoint_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        import tempfile

        root = tempfile.mkdtemp(prefix="retentio-")
    return "/".join([root.rstrip("/"), *parts])
