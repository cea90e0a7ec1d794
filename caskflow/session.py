"""Spark session helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

STORE_ROOT_CONF = "caskflow.store.root"


def build_session(master: str = "local[*]", app_name: str = "caskflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: adaptive execution with
    partition coalescing and skew-join splitting, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and the table store live there so that every executor sees the
    same files and a lost executor never takes data with it."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Root folder of the table store: ``caskflow.store.root`` when set, else a
    folder inside the shared checkpoint directory."""
    value = spark.conf.get(STORE_ROOT_CONF, None)
    return value.rstrip("/") if value else f"{shared_dir(spark)}/caskflow-store"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable when only the setting is present."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
