"""How ratings came about: what was known at which moment, and how long users stay."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.ratings import current_order_key
from reelflow.operators import cleaning


def valid_rows(ratings: DataFrame, incoming: DataFrame, movies: DataFrame) -> DataFrame:
    """The valid rows of both tables; ``late`` is 1 for those of ``incoming``, which win ties."""
    def rows(table: DataFrame, late: int) -> DataFrame:
        return cleaning.valid_ratings(table.select(*cleaning.RATING_COLS), movies).withColumn("late", F.lit(late))
    return rows(ratings, 0).unionByName(rows(incoming, 1))


def rating_history(rows: DataFrame) -> DataFrame:
    """The current rating of every (user, title) pair in each period: ``user_id,
    movie_id, rating, rated_at, known_from, known_to``.

    A row counts from its ``ingested_at`` on. Rows of a pair that arrive together
    are first reduced to the winner among them, inside each task, so
    re-deliveries never reach the window.
    """
    pair = ["user_id", "movie_id"]
    key = current_order_key(F.col("late"))
    arrivals = rows.groupBy(*pair, "ingested_at").agg(F.max(key).alias("best"))
    so_far = Window.partitionBy(*pair).orderBy("ingested_at")
    known = arrivals.withColumn("best", F.max("best").over(so_far)).select(
        *pair, F.col("best.rating").alias("rating"), F.col("best.rated_at").alias("rated_at"), F.col("ingested_at").alias("known_from"))
    same = F.struct("rating", "rated_at").eqNullSafe(F.lag(F.struct("rating", "rated_at")).over(Window.partitionBy(*pair).orderBy("known_from")))
    changes = known.withColumn("same", same).where("NOT same").drop("same")
    return changes.withColumn("known_to", F.lead("known_from").over(Window.partitionBy(*pair).orderBy("known_from")))


def ratings_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The current ratings as they were known at ``moment``, to rebuild the training data of a past model."""
    at = F.lit(moment).cast("timestamp_ntz")
    return (history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
            .select("user_id", "movie_id", "rating", "rated_at"))


def rater_retention(rows: DataFrame) -> DataFrame:
    """Of the users who began to rate in a month, how many rate in each later one:
    ``first_month, months_since, n_users, n_active, share``.

    A user is one small row with the months in which they rated, so the table
    is shuffled once, already reduced to users and months.
    """
    month = F.trunc("rated_at", "month")
    users = rows.groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = (users.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
              .groupBy("first_month", "month").agg(F.count(F.lit(1)).alias("n_active")))
    since = F.months_between("month", "first_month").cast("int")
    active = active.select("first_month", since.alias("months_since"), "n_active", "month")
    begun = active.where("months_since = 0").select("first_month", F.col("n_active").alias("n_users"))
    latest = active.agg(F.max("month").alias("latest"))
    grid = begun.join(F.broadcast(latest)).select("first_month", "n_users", F.explode(F.sequence(
        F.lit(0), F.months_between("latest", "first_month").cast("int"))).alias("months_since"))
    n_active = F.coalesce("n_active", F.lit(0))
    return (grid.join(active.drop("month"), ["first_month", "months_since"], "left")
            .select("first_month", "months_since", "n_users", n_active.alias("n_active"), (n_active / F.col("n_users")).alias("share")))


# Reference SQL (DuckDB dialect) over the tables ``ratings``, ``incoming_ratings`` and ``movies``.
_ROWS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, ingested_at, 0 AS late FROM ratings WHERE {cleaning.VALID_SQL}
UNION ALL
SELECT user_id, movie_id, rating, rated_at, ingested_at, 1 FROM incoming_ratings WHERE {cleaning.VALID_SQL}
"""
RATING_HISTORY_SQL = f"""
WITH r AS ({_ROWS_SQL}),
moments AS (SELECT DISTINCT user_id, movie_id, ingested_at AS known_from FROM r),
ranked AS (SELECT m.*, r.rating, r.rated_at, ROW_NUMBER() OVER (
             PARTITION BY m.user_id, m.movie_id, m.known_from
             ORDER BY r.rated_at DESC, r.late DESC, r.ingested_at DESC, r.rating DESC) AS place
           FROM moments m JOIN r ON r.user_id = m.user_id AND r.movie_id = m.movie_id AND r.ingested_at <= m.known_from),
winners AS (SELECT *, LAG(rating) OVER w AS last_rating, LAG(rated_at) OVER w AS last_rated_at FROM ranked WHERE place = 1
            WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY known_from))
SELECT user_id, movie_id, rating, rated_at, known_from,
       LEAD(known_from) OVER (PARTITION BY user_id, movie_id ORDER BY known_from) AS known_to
FROM winners WHERE last_rating IS DISTINCT FROM rating OR last_rated_at IS DISTINCT FROM rated_at
"""
RATER_RETENTION_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, CAST(DATE_TRUNC('month', rated_at) AS DATE) AS month FROM ({_ROWS_SQL}) v),
u AS (SELECT user_id, MIN(month) AS first_month FROM r GROUP BY user_id),
begun AS (SELECT first_month, COUNT(*) AS n_users FROM u GROUP BY first_month),
grid AS (SELECT first_month, n_users, UNNEST(RANGE(DATE_DIFF('month', first_month, (SELECT MAX(month) FROM r)) + 1)) AS k FROM begun)
SELECT g.first_month, CAST(g.k AS INTEGER) AS months_since, g.n_users, COUNT(r.user_id) AS n_active,
       COUNT(r.user_id) / g.n_users AS share
FROM grid g LEFT JOIN u ON u.first_month = g.first_month
LEFT JOIN r ON r.user_id = u.user_id AND DATE_DIFF('month', g.first_month, r.month) = g.k
GROUP BY g.first_month, g.k, g.n_users
"""
