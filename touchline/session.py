"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC timestamps, adaptive
# execution with skew-join splitting, and Arrow for the few pandas steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "touchline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if not key.startswith("spark.sql.execution.arrow"):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that materialise intermediate tables or write their results to a new
    location put them under this folder, so every executor can read them back.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")


def new_output_path(spark: SparkSession, job: str, name: str) -> str:
    """A fresh, never-reused location under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/touchline/{job}/{uuid.uuid4().hex}/{name}"
