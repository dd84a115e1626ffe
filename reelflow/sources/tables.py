"""Declared schemas of the service's tables and the Parquet reader/writer.

Tables are always read with their declared schema, never inferred, so a file
with a drifted column type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelflow.session import distribute_package

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

INCOMING_RATINGS = T.StructType(RATINGS.fields + [
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("source", T.StringType()),
])

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("html", T.StringType()),
])

PAGE_REDIRECTS = T.StructType([
    T.StructField("redirect_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("location", T.StringType()),
])

CRAWL_SEEDS = T.StructType([
    T.StructField("seed_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("seed_pos", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_ref", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "incoming_ratings": INCOMING_RATINGS,
    "web_pages": WEB_PAGES,
    "page_redirects": PAGE_REDIRECTS,
    "crawl_seeds": CRAWL_SEEDS,
    "rec_requests": REC_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet`` with its declared schema."""
    distribute_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Publish ``df`` as Parquet at ``path``, a folder that must not exist yet
    (nothing already there is ever replaced)."""
    df.write.mode(mode).parquet(path)
