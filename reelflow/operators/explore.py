"""Profiling queries over the raw rating log and the catalog.

These read the log exactly as stored: re-deliveries, re-ratings and invalid
values all count, because the point is to describe the log itself. Each
aggregate skips nulls in its own column only.

Scale notes: every aggregate here is a hash aggregate with a map-side partial
step, so a hot title or user is combined per task before the shuffle. Distinct
counts use Spark's expand-based rewrite, which first reduces to distinct
(key, user) pairs. Top-n reports compile to ``TakeOrderedAndProject`` (a
bounded heap per task), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.ranking import global_rank

# Reference SQL (DuckDB dialect) for the results below, over tables named
# ``ratings`` and ``movies``. Tests compare each query with its SQL.
DISTINCT_USERS_SQL = "SELECT COUNT(DISTINCT user_id) AS n_users FROM ratings"
DISTINCT_MOVIES_SQL = "SELECT COUNT(DISTINCT movie_id) AS n_movies FROM ratings"
MEAN_RATING_SQL = "SELECT AVG(rating) AS mean_rating FROM ratings"
MEDIAN_RATING_SQL = (
    "SELECT QUANTILE_DISC(CAST(rating AS FLOAT), 0.5) AS median_rating FROM ratings"
)
RATING_FREQUENCY_SQL = (
    "SELECT rating, COUNT(DISTINCT user_id) AS freq FROM ratings GROUP BY rating"
)
MOVIE_STATS_SQL = """
SELECT movie_id, MAX(rating) AS max_rating, MIN(rating) AS min_rating,
       COUNT(DISTINCT user_id) AS user_cnt
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""
MOVIE_STATS_TITLED_SQL = f"""
SELECT s.movie_id, m.title, s.max_rating, s.min_rating, s.user_cnt
FROM ({MOVIE_STATS_SQL}) s JOIN movies m ON m.movie_id = s.movie_id
"""
MOST_RATED_MOVIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY user_cnt DESC, movie_id) AS INTEGER) AS rank,
         movie_id, title, max_rating, min_rating, user_cnt
  FROM ({MOVIE_STATS_TITLED_SQL}) t) r
WHERE rank <= 5
"""
USER_ACTIVITY_SQL = "SELECT user_id, COUNT(*) AS n_ratings FROM ratings GROUP BY user_id"
MOST_ACTIVE_USERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS rank,
         user_id, n_ratings
  FROM ({USER_ACTIVITY_SQL}) a) r
WHERE rank <= 20
"""
RATINGS_PREVIEW_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
ORDER BY ingested_at, user_id NULLS FIRST, movie_id NULLS FIRST, rated_at NULLS FIRST,
         rating NULLS FIRST
LIMIT 5
"""


# The default user of the single-user reports: the user with the most stored
# rows, ties to the smaller id.
DEFAULT_USER_SQL = ("(SELECT user_id FROM ratings GROUP BY user_id "
                    "ORDER BY COUNT(*) DESC, user_id LIMIT 1)")
FILTER_USER_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating FROM ratings
WHERE user_id = {DEFAULT_USER_SQL} AND rating > 4.0
"""
USER_LIKED_MOVIES_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, m.title
FROM ({FILTER_USER_RATINGS_SQL}) r JOIN movies m ON m.movie_id = r.movie_id
"""


RATING_UNITS_SQL = "SELECT CAST(rating AS FLOAT) AS units FROM ratings"


def rating_units(ratings: DataFrame) -> DataFrame:
    """The rating column alone as 32-bit floats (``units``), the form the
    median is computed on."""
    return ratings.select(F.col("rating").cast("float").alias("units"))


def distinct_users(ratings: DataFrame) -> DataFrame:
    """One row: the number of distinct users in the log."""
    return ratings.agg(F.count_distinct("user_id").alias("n_users"))


def distinct_movies(ratings: DataFrame) -> DataFrame:
    """One row: the number of distinct rated titles (not the catalog size)."""
    return ratings.agg(F.count_distinct("movie_id").alias("n_movies"))


def mean_rating(ratings: DataFrame) -> DataFrame:
    """One row: mean of the non-null rating values; each stored row counts."""
    return ratings.agg(F.avg("rating").alias("mean_rating"))


def median_rating(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row: an approximate median of the ratings, compared as 32-bit floats.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so the
    result is a stored value within rank error ``1/accuracy`` of the median and
    memory stays bounded however large the log grows.
    """
    units = F.col("rating").cast("float")
    return ratings.agg(F.percentile_approx(units, 0.5, accuracy).alias("median_rating"))


def rating_frequency(ratings: DataFrame) -> DataFrame:
    """Per distinct rating value (null included), the number of distinct users who gave it."""
    return ratings.groupBy("rating").agg(F.count_distinct("user_id").alias("freq"))


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Per rated title: highest and lowest rating and the number of distinct raters."""
    return (ratings.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.max("rating").alias("max_rating"),
                 F.min("rating").alias("min_rating"),
                 F.count_distinct("user_id").alias("user_cnt")))


def movie_stats_titled(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_stats`` with the catalog title; aggregates first, then joins,
    so the join sees one row per title instead of the whole log."""
    stats = movie_stats(ratings)
    return (stats.join(movies.select("movie_id", "title"), "movie_id", "inner")
            .select("movie_id", "title", "max_rating", "min_rating", "user_cnt"))


def ranked_top(df: DataFrame, order: list, n: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` in ``order`` with a 1-based ``rank``, keeping rank <= n.

    With a bound the top rows come from a per-task heap (``TakeOrderedAndProject``)
    and only n rows are ranked. Without one the whole input is range-sorted and
    numbered partition by partition, with no single-task window.
    """
    if n is not None:
        top = df.orderBy(*order).limit(int(n))
        return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)
    ranked = global_rank(df, order, rank_col)
    return ranked.select(F.col(rank_col).cast("int").alias(rank_col), *df.columns)


def most_rated_movies(ratings: DataFrame, movies: DataFrame, n: int | None = 5) -> DataFrame:
    """Titles by number of distinct raters, descending, ties by movie_id; top ``n``."""
    titled = movie_stats_titled(ratings, movies)
    return ranked_top(titled, [F.desc("user_cnt"), F.asc("movie_id")], n)


def user_activity(ratings: DataFrame) -> DataFrame:
    """Number of stored rating rows per user."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def most_active_users(ratings: DataFrame, n: int | None = 20) -> DataFrame:
    """The ``n`` users with the most rating rows; ties by user_id."""
    return ranked_top(user_activity(ratings), [F.desc("n_ratings"), F.asc("user_id")], n)


def filter_user_ratings(ratings: DataFrame, user_id: int, threshold: float = 4.0) -> DataFrame:
    """One user's rows with rating strictly above ``threshold``; the filter
    reaches the Parquet scan as pushed predicates."""
    return (ratings.where((F.col("user_id") == F.lit(int(user_id)))
                          & (F.col("rating") > F.lit(float(threshold))))
            .select("user_id", "movie_id", "rating"))


def user_liked_movies(ratings: DataFrame, movies: DataFrame, user_id: int,
                      threshold: float = 4.0) -> DataFrame:
    """``filter_user_ratings`` with catalog titles; rows without a catalog entry drop."""
    liked = filter_user_ratings(ratings, user_id, threshold)
    return (liked.join(movies.select("movie_id", "title"), "movie_id", "inner")
            .select("user_id", "movie_id", "rating", "title"))


def ratings_preview(ratings: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the log in a fixed total order, for a quick look."""
    order = [F.asc("ingested_at"), F.asc_nulls_first("user_id"), F.asc_nulls_first("movie_id"),
             F.asc_nulls_first("rated_at"), F.asc_nulls_first("rating")]
    return (ratings.select("user_id", "movie_id", "rating", "rated_at", "ingested_at")
            .orderBy(*order).limit(int(n)))


QUANTILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)


def rating_quantiles(valid_ratings: DataFrame, probs=QUANTILE_PROBS,
                     accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of valid ratings per title and overall.

    One row per (movie_id, p); the overall rows have a null movie_id. Each value
    is a stored rating within rank error ``1/accuracy`` of its target rank, and
    ``n_rows`` is the exact group size. Sketches merge map-side, so a title with
    a tenth of all rows costs no more memory than any other.
    """
    probs = [float(p) for p in probs]
    parr = F.array(*[F.lit(p) for p in probs])

    def summarise(df: DataFrame) -> DataFrame:
        return df.agg(F.percentile_approx("rating", parr, accuracy).alias("q"),
                      F.count(F.lit(1)).alias("n_rows"))

    per_title = summarise(valid_ratings.groupBy("movie_id"))
    overall = summarise(valid_ratings).select(F.lit(None).cast("bigint").alias("movie_id"), "q", "n_rows")
    both = per_title.unionByName(overall)
    return (both.select("movie_id", F.posexplode("q").alias("i", "value"), "n_rows")
            .select("movie_id", F.element_at(parr, F.col("i") + 1).alias("p"),
                    F.col("value").cast("double").alias("value"), "n_rows"))


def genre_popularity(current: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: rated titles, distinct raters, current ratings and their mean.

    ``current`` holds one current rating per (user, title); ``genres`` is the
    (movie_id, genre) table. The genre table is small and joins by broadcast;
    the distinct-rater count is reduced per (genre, user) before the final
    per-genre step, so the 19 genre groups never pin a single task.
    """
    rows = current.select("user_id", "movie_id", "rating").join(genres, "movie_id")
    return rows.groupBy("genre").agg(
        F.count_distinct("movie_id").alias("n_titles"),
        F.count_distinct("user_id").alias("n_raters"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"))
