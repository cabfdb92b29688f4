"""Spark session helpers: building a session, the shared checkpoint folder and output roots.

Jobs cut lineage with reliable ``checkpoint()`` and write their tables below the folder that the
cluster names in ``spark.checkpoint.dir``. Only a local session without that setting gets a private
scratch folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "encore.output.dir"


def build_session(master: str | None = None, app_name: str = "encore", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Without ``master`` and ``shuffle_partitions``, what the cluster's submit command or defaults say
    holds; only a local ``master`` brings few partitions with it. AQE re-plans joins and coalesces
    partitions at run time and splits skewed join partitions. Checkpoint files are removed once no
    DataFrame needs them. The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local") and shuffle_partitions is None:
            shuffle_partitions = 8
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use.

    The folder named by ``spark.checkpoint.dir`` (or already set on the context) wins. A local
    session without one gets a fresh scratch folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="encore-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables, fitted state and stream checkpoints written by the jobs.

    ``encore.output.dir`` overrides; otherwise a folder beside the checkpoint data.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return os.path.join(os.path.dirname(base) if base.count("/") > 1 else base, "encore-output")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where later steps must see exactly the same rows and partitions as an earlier action,
    for example the partition offsets of a distributed running total.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
