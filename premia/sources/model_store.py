"""Persist fitted scopes (preprocessor + model pairs) under one folder with a manifest.

Layout: ``<root>/scope=<name>/preprocessor``, ``<root>/scope=<name>/model`` and
``<root>/manifest`` (a small Parquet table: scope, family, two_sided, paths).
Boosted models are written with Spark ML's own writers and read back with its readers.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from premia.operators.preprocess import PreprocessorModel
from premia.operators.trees import Scope, model_class

#: Raise when the code that derives stored tables or models changes what they hold.
STORED_LAYOUT = 4


def save_scopes(spark: SparkSession, scopes: list[Scope], root: str) -> None:
    rows = []
    for s in scopes:
        base = f"{root}/scope={s.name}"
        s.preprocessor.write().overwrite().save(f"{base}/preprocessor")
        if s.family == "forest":
            s.model.save(f"{base}/model")
        else:
            s.model.write().overwrite().save(f"{base}/model")
        rows.append((s.name, s.family, s.two_sided, f"{base}/preprocessor", f"{base}/model"))
    manifest = spark.createDataFrame(
        rows, "scope string, family string, two_sided boolean, preprocessor string, model string")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{root}/manifest")


def load_scopes(spark: SparkSession, root: str) -> list[Scope]:
    """All scopes listed in the manifest, read concurrently (each read is a few small Spark jobs)."""
    entries = spark.read.parquet(f"{root}/manifest").collect()

    def one(r):
        return Scope(r.scope, PreprocessorModel.load(r.preprocessor), model_class(r.family).load(r.model),
                     r.family, r.two_sided)

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(entries)))) as pool:
        scopes = list(pool.map(one, entries))
    return sorted(scopes, key=lambda s: s.name)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def data_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash of every input file's path, size and modification time, and of the layout version of stored tables."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [f"layout {STORED_LAYOUT}"]
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
        parts += [path, *sorted(found)]
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
