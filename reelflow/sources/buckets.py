"""A versioned table in hash buckets of one key, of which an update rewrites only those it touches.

Each version (see ``sources.versions``) holds a folder for every bucket that it
wrote. The small table ``<root>/_buckets`` lists them, and a reader takes each
bucket from the latest committed version that has it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.sources import versions

CONTENTS = "_buckets"


def _contents(spark: SparkSession, root: str) -> tuple[int, dict[int, str]]:
    """The number of buckets, and the current folder of each that holds rows."""
    committed = versions.committed_paths(spark, root)
    rows = spark.read.parquet(f"{root}/{CONTENTS}").where(F.col("path").isin(*committed.values()))
    latest = rows.groupBy("bucket").agg(F.max_by("path", "version").alias("path"), F.max("n_buckets").alias("n")).collect()
    return max(r.n for r in latest), {r.bucket: f"{r.path}/bucket={r.bucket}" for r in latest if r.bucket is not None}


def write(spark: SparkSession, root: str, version: int, df: DataFrame, key: str, n_buckets: int) -> None:
    """Write all rows of ``df`` as ``version``; buckets without rows stay as they are."""
    path = versions.fresh_path(root, version)
    rows = df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int"))
    rows.repartition("bucket").write.partitionBy("bucket").parquet(path)
    written = versions.read_if_exists(spark, path)
    found = [r.bucket for r in written.select("bucket").distinct().collect()] if written is not None and "bucket" in written.columns else []
    # The row without a bucket keeps their number where a version is empty.
    (spark.createDataFrame([(int(version), path, b, int(n_buckets)) for b in [None, *found]],
                           "version long, path string, bucket int, n_buckets int")
     .coalesce(1).write.mode("append").parquet(f"{root}/{CONTENTS}"))
    versions.record_commit(spark, root, version, path)


def read(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current rows of all buckets."""
    folders = _contents(spark, root)[1]
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def merge(spark: SparkSession, root: str, version: int, changes: DataFrame, key: str,
          combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Write ``combine(stored rows, changes)`` as ``version`` for the buckets that ``changes`` have rows in."""
    n_buckets, folders = _contents(spark, root)
    changes = versions.materialise(spark, f"{root}_changes/{int(version)}", changes)
    touched = changes.select(F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int").alias("b")).distinct().collect()
    stored = [folders[r.b] for r in touched if r.b in folders]
    old = spark.read.schema(changes.schema).parquet(*stored) if stored else changes.limit(0)
    write(spark, root, version, combine(old, changes), key, n_buckets)
