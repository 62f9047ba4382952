"""Session settings suited to the pipeline, for local runs and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every ridetime job expects; cluster deployments set their own sizes.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, checkpoint_dir: str | None = None, app: str = "ridetime") -> SparkSession:
    """A local session for development; keeps an existing checkpoint folder setting."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        if checkpoint_dir is None:
            raise RuntimeError("no spark.checkpoint.dir configured; pass checkpoint_dir")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the job settings to an existing session (runtime-settable ones only)."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
