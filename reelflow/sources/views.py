"""SQL over the service's tables: register them as temporary views and run
SQL text (with parameters) through Spark's own parser and optimizer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelflow.sources.tables import SCHEMAS, read_table

# Per-title statistics with titles, written as SQL with a CTE over the views.
MOVIE_STATS_TITLED_VIEW_SQL = """
WITH stats AS (
  SELECT movie_id, MAX(rating) AS max_rating, MIN(rating) AS min_rating,
         COUNT(DISTINCT user_id) AS user_cnt
  FROM ratings
  WHERE movie_id IS NOT NULL
  GROUP BY movie_id)
SELECT s.movie_id, m.title, s.max_rating, s.min_rating, s.user_cnt
FROM stats s JOIN movies m ON m.movie_id = s.movie_id
"""

RECS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType(), nullable=False),
    T.StructField("score", T.DoubleType(), nullable=False),
])


def register_views(spark: SparkSession, base_dir: str, *names: str) -> None:
    """Register each named table (all six by default) as a temporary view."""
    for name in names or tuple(SCHEMAS):
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, base_dir: str, sql: str = MOVIE_STATS_TITLED_VIEW_SQL,
                   args: dict | None = None) -> DataFrame:
    """Register the tables as views and run ``sql`` (named parameters in ``args``)."""
    register_views(spark, base_dir)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def recs_from_rows(spark: SparkSession, rows) -> DataFrame:
    """A typed, non-null ``(movie_id, score)`` table from caller-supplied pairs,
    e.g. recommendations computed outside Spark; values are cast to long and
    double, and a null raises instead of entering the table."""
    typed = [(int(m), float(s)) for m, s in rows]
    return spark.createDataFrame(typed, RECS_SCHEMA, verifySchema=True)
