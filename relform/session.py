"""Spark session helpers: building a session and cutting lineage reliably."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every relform job relies on. Time zone pinning keeps date parsing and
# rendering independent of the machine; AQE re-plans joins and skewed shuffles.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "relform",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with relform's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Spark sets the context's checkpoint folder from ``spark.checkpoint.dir``. When a
    session has neither, reliable checkpoints are impossible and the job must not
    silently fall back to a machine-local folder, so this raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return it with its lineage cut.

    Used where two consumers must see exactly the same rows (ids drawn from a
    sampled range partitioning) and where a lost executor must not force
    recomputation of a long plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
