"""Reading of the corpus tables, and the scratch tables that jobs write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import distribute_package, job_dir


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` (`documents`, `labels`, `benchmark`) below ``base_dir``."""
    distribute_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder of the shared work folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what stands before the write.
    """
    spark = df.sparkSession
    path = job_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for rows of one fold by CRC-32 of the id as text; a null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


#: Rows of a table over rows of one key, above which the key is joined apart.
HOT_SHARE = 1_000


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` to ``keyed``, one row per ``key``, whose column ``count`` says how many rows each key has.

    A key with over a thousandth of all rows would fill one task. There are at
    most a thousand such keys, so they are broadcast; the others are joined by
    a shuffle. The result has no ``count``.
    """
    total = keyed.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) > total / HOT_SHARE
    often = F.broadcast(keyed.where(hot).drop(count))
    seldom = rows.join(F.broadcast(keyed.where(hot).select(key)), key, "left_anti")
    return rows.join(often, key).unionByName(seldom.join(keyed.where(~hot).drop(count), key))
