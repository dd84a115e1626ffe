"""Validation of the rating log, current ratings, quarantine, genre rows and
the merge of newly submitted ratings.

A rating row is valid when user, movie, rating and rated_at are set, the
rating is a half step in [0.5, 5.0] and the movie is in the catalog. The
current rating of a (user, movie) pair is its valid row with the latest
rated_at, then the latest ingested_at, then the higher rating; so exact
re-deliveries collapse and late arrivals still win on event time.

Scale notes: the catalog check is an equi-join against the catalog's ids,
which AQE broadcasts (the catalog is small and its size is known from the
scan). Picking the current row is a ``max_by`` aggregate with a map-side
partial step instead of a window, so a hot title or a heavy user is reduced
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.genres import split_genres
from reelflow.functions.ratings import current_order_key, rejection_reason

RATING_COLS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]

VALID_SQL = """
    user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
    AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = FLOOR(rating * 2)
    AND movie_id IN (SELECT movie_id FROM movies)"""

# Reference SQL (DuckDB dialect) over tables ``ratings`` and ``movies``.
CLEAN_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
  FROM ratings WHERE {VALID_SQL}) t
WHERE rn = 1
"""
RATING_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT user_id, movie_id, rating, rated_at, ingested_at,
    CASE WHEN user_id IS NULL THEN 'null_user'
         WHEN movie_id IS NULL THEN 'null_movie'
         WHEN rating IS NULL THEN 'null_rating'
         WHEN rated_at IS NULL THEN 'null_rated_at'
         WHEN rating < 0.5 OR rating > 5.0 THEN 'rating_out_of_range'
         WHEN rating * 2 <> FLOOR(rating * 2) THEN 'rating_off_grid'
         WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
    END AS reason
  FROM ratings) t
WHERE reason IS NOT NULL
"""
RATING_TRIPLES_SQL = f"""
SELECT CAST(user_id AS INTEGER) AS "user", CAST(movie_id AS INTEGER) AS movie, rating
FROM ({CLEAN_RATINGS_SQL}) c
WHERE user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
"""
MOVIE_GENRES_SQL = """
SELECT DISTINCT m.movie_id, g.genre
FROM (SELECT movie_id, UNNEST(STRING_SPLIT(genres, '|')) AS token FROM movies
      WHERE genres IS NOT NULL) m
JOIN (SELECT UNNEST(['Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime',
                     'Documentary', 'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'IMAX',
                     'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War',
                     'Western']) AS genre) g
  ON LOWER(TRIM(m.token)) = LOWER(g.genre)
"""
ADD_USER_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, origin FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, prio DESC, ingested_at DESC,
                                        rating DESC) AS rn
  FROM (SELECT user_id, movie_id, rating, rated_at, ingested_at, 0 AS prio, 'base' AS origin
        FROM ratings WHERE {VALID_SQL}
        UNION ALL
        SELECT user_id, movie_id, rating, rated_at, ingested_at, 1, 'incoming'
        FROM incoming_ratings WHERE {VALID_SQL}) u) t
WHERE rn = 1
"""


def annotate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a row fails, null for a valid row."""
    known = movies.select("movie_id", F.lit(True).alias("_known"))
    joined = ratings.join(known, "movie_id", "left")
    cols = [c for c in ratings.columns]
    return joined.select(*cols, rejection_reason(F.col("_known")).alias("reason"))


def valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid rows only, repeats kept, with the input's columns.

    The null and range checks run before the catalog join so Parquet skips what
    it can and the join sees fewer rows.
    """
    r = F.col("rating")
    checked = ratings.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & r.isNotNull()
        & F.col("rated_at").isNotNull() & (r >= 0.5) & (r <= 5.0) & ((r * 2) == F.floor(r * 2)))
    return checked.join(movies.select("movie_id"), "movie_id", "left_semi").select(*ratings.columns)


def rating_quarantine(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every stored invalid row (repeats kept) with its first failing reason."""
    return annotate_ratings(ratings, movies).where(F.col("reason").isNotNull()) \
        .select(*RATING_COLS, "reason")


def reduce_current(rows: DataFrame, *extra, keys: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """One row per ``keys``: the row with the largest ``current_order_key(*extra)``.

    ``max_by`` runs as an object hash aggregate with a map-side partial step;
    rows that tie on the whole key are identical in every kept column.
    """
    key = current_order_key(*extra)
    return (rows.groupBy(*keys)
            .agg(F.max_by(key, key).alias("_w"))
            .select(*keys, "_w.*"))


def clean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The current rating of every (user, movie) pair that has a valid row."""
    current = reduce_current(valid_ratings(ratings, movies))
    return current.select(*RATING_COLS)


def rating_triples(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed (user, movie, rating) triples for model fitting, and the rejects.

    ALS keys are 32-bit; rows whose ids fall outside 0..2^31-1 are returned in
    the second frame (with all their columns) instead of being silently wrapped.
    """
    top = 2147483647
    fits = F.col("user_id").between(0, top) & F.col("movie_id").between(0, top)
    triples = current.where(fits).select(F.col("user_id").cast("int").alias("user"),
                                         F.col("movie_id").cast("int").alias("movie"),
                                         F.col("rating").cast("double").alias("rating"))
    rejects = current.where(~fits)
    return triples, rejects


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per (movie_id, canonical genre) named in the title's genre list."""
    return (movies.select("movie_id", F.explode(split_genres(F.col("genres"))).alias("genre")))


def merge_ratings(base: DataFrame, incoming: DataFrame, movies: DataFrame) -> DataFrame:
    """Merge valid base and incoming ratings into one current row per pair.

    Ordering: latest rated_at; on a tie the incoming row; then latest
    ingested_at; then the higher rating. ``origin`` tells which table won.
    The result depends only on the set of rows, so merging the same incoming
    rows again, or in another batch order, changes nothing.
    """
    b = valid_ratings(base.select(*RATING_COLS), movies).withColumn("_prio", F.lit(0))
    i = valid_ratings(incoming.select(*RATING_COLS), movies).withColumn("_prio", F.lit(1))
    merged = reduce_current(b.unionByName(i), F.col("_prio").alias("_prio"))
    return merged.select("user_id", "movie_id", "rating", "rated_at",
                         F.when(F.col("_prio") == 1, "incoming").otherwise("base").alias("origin"))
GENRE_POPULARITY_SQL = f"""
SELECT g.genre, COUNT(DISTINCT c.movie_id) AS n_titles, COUNT(DISTINCT c.user_id) AS n_raters,
       COUNT(*) AS n_ratings, AVG(c.rating) AS mean_rating
FROM ({CLEAN_RATINGS_SQL}) c JOIN ({MOVIE_GENRES_SQL}) g ON g.movie_id = c.movie_id
GROUP BY g.genre
"""
