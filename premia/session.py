"""Session helpers: a sensible local session, and where jobs may write.

Jobs that persist tables or models write below a shared work folder.  On a
cluster that folder is the one the cluster names in ``spark.checkpoint.dir``
(or ``spark.premia.workdir`` when set); it must be visible to every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.premia.workdir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "premia",
                  driver_memory: str = "16g") -> SparkSession:
    """A local session with adaptive execution and without the web UI.

    In local mode the driver JVM runs every task, so its heap is the memory
    knob that matters (the 1g default is too small for forest training).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if one is configured."""
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def workdir(spark: SparkSession) -> str:
    """Shared folder for tables, models and stream checkpoints written by jobs."""
    explicit = spark.conf.get(WORKDIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or spark.premia.workdir) "
            "to a folder every executor can reach."
        )
    return base.rstrip("/") + "/premia"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the work folder."""
    return f"{workdir(spark)}/{job}/{uuid.uuid4().hex}"
