"""Cut long lineages by writing intermediate results to shared storage.

``materialize`` checkpoints a DataFrame into the cluster's checkpoint folder.
``stored_table`` keeps a derived table (the policy modelling table, a split)
under the shared work folder, keyed by a fingerprint of its inputs, so every
later job on the same input snapshot reads it instead of rebuilding it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from premia.session import WORKDIR_CONF, checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` when the session has a checkpoint folder.

    The result is read back from files every executor can reach, so losing an
    executor later does not force recomputing the upstream shuffles.  Without a
    checkpoint folder the plan is returned unchanged (and stays correct).
    """
    if checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stored_table(spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[], DataFrame],
                 variant: str = "", partition_by: str | None = None) -> DataFrame:
    """Read ``name`` for this input snapshot from the work folder, building and writing it once.

    The table is written to a fresh folder and renamed into place, so readers
    never see a half-written table; if another run wins the rename, its copy
    (built from the same inputs) is used.  Filters on ``partition_by`` read only
    the files of the values that they ask for.
    """
    if not spark.conf.get(WORKDIR_CONF, None) and checkpoint_dir(spark) is None:
        return materialize(build())
    from premia.session import workdir
    from premia.sources.model_store import data_fingerprint

    final = f"{workdir(spark)}/tables/{name}-{data_fingerprint(spark, *inputs)}{variant}"
    fs, p = _fs(spark, final)
    if not fs.exists(p):
        staging = f"{final}.staging-{uuid.uuid4().hex}"
        build().write.parquet(staging, partitionBy=partition_by)
        _, sp = _fs(spark, staging)
        fs.mkdirs(p.getParent())
        if not fs.rename(sp, p) and not fs.exists(p):
            raise RuntimeError(f"could not store {final}")
    return spark.read.parquet(final)
