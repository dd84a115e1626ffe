"""Append-only versioned tables.

Every write goes to a fresh folder ``<root>/v=<version>/a=<attempt>`` that did
not exist before, and a small commit table ``<root>/_commits`` records which
folder holds each finished version. Nothing is ever overwritten or deleted:

* a job stopped before committing leaves an unreferenced attempt folder, and
  the rerun writes a new attempt and commits that one;
* readers only ever see committed folders, so a half-written attempt is never
  read;
* a version that is already committed is not written again, which makes a
  replayed streaming epoch or a rerun job a no-op for the finished parts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_exists(spark, f"{root}/{COMMITS}")


def committed_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed folder of every version (one small row per version)."""
    commits = _commits(spark, root)
    if commits is None:
        return {}
    latest = commits.groupBy("version").agg(F.max_by("path", "committed_at").alias("path"))
    return {int(r["version"]): r["path"] for r in latest.collect()}


def last_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Number of the last committed version under ``root`` (earlier than ``before``), or None."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    if before is not None:
        commits = commits.where(F.col("version") < int(before))
    value = commits.agg(F.max("version")).first()[0]
    return None if value is None else int(value)


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    commits = _commits(spark, root)
    return commits is not None and commits.where(F.col("version") == int(version)).limit(1).count() > 0


def fresh_path(root: str, version: int) -> str:
    return f"{root}/v={int(version)}/a=t{uuid.uuid4().hex}"


def record_commit(spark: SparkSession, root: str, version: int, path: str) -> None:
    """Append the commit row that makes ``path`` the folder of ``version``."""
    (spark.createDataFrame([(int(version), path)], "version long, path string")
     .withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{root}/{COMMITS}"))


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    path = committed_paths(spark, root).get(int(version))
    if path is None:
        raise ValueError(f"version {version} of {root} is not committed")
    return spark.read.parquet(path)


def commit_version(spark: SparkSession, root: str, version: int, df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh folder, commit it as ``version`` and return the
    written table (its lineage is cut at the write)."""
    path = fresh_path(root, version)
    df.write.mode("errorifexists").parquet(path)
    record_commit(spark, root, version, path)
    return spark.read.parquet(path)


def materialise(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """``df`` written once under ``root``: the committed copy when there is one."""
    if last_version(spark, root) is not None:
        return read_version(spark, root, 0)
    return commit_version(spark, root, 0, df)


def read_all(spark: SparkSession, root: str, schema: str, version_col: str = "version", after: int = -1) -> DataFrame:
    """Every committed version under ``root`` later than ``after`` as one frame,
    with the version number in ``version_col`` (an empty frame with ``schema`` when none)."""
    paths = {v: path for v, path in committed_paths(spark, root).items() if v > after}
    if not paths:
        return spark.createDataFrame([], f"{schema}, {version_col} int")
    # One scan over the committed folders; the version comes from the folder name.
    df = spark.read.option("basePath", root).parquet(*paths.values())
    return df.withColumn(version_col, F.col("v").cast("int")).drop("v", "a")
