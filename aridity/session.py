"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "aridity") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage write there; they never fall back to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the folder all executors share (``spark.checkpoint.dir``).

    Only a session that names none, as on a single machine, gets a temporary folder.
    """
    root = checkpoint_root(spark)
    if not root:
        root = tempfile.mkdtemp(prefix="aridity-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Persist ``df`` as a reliable checkpoint when the cluster names a shared
    checkpoint folder, so a lost executor recomputes from there, not from the raw scan.
    Without a checkpoint folder the plan is returned unchanged."""
    root = checkpoint_root(df.sparkSession)
    if not root:
        return df
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)
