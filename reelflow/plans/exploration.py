"""Exploration and cleaning jobs over the rating log and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import cleaning, explore
from reelflow.session import job_dir
from reelflow.sources import versions
from reelflow.sources.tables import read_table


def _ratings(spark, base_dir):
    return read_table(spark, base_dir, "ratings")


def _movies(spark, base_dir):
    return read_table(spark, base_dir, "movies")


def default_user(spark: SparkSession, base_dir: str) -> int:
    """The most active user (most stored rows, ties to the smaller id): an id
    that is present at every scale, used when no user is given."""
    row = explore.most_active_users(_ratings(spark, base_dir), n=1).first()
    if row is None:
        raise ValueError("the rating log is empty")
    return int(row["user_id"])


def distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct users in the rating log."""
    return explore.distinct_users(_ratings(spark, base_dir))


def distinct_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct rated titles in the log (not the catalog size)."""
    return explore.distinct_movies(_ratings(spark, base_dir))


def mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of all stored rating values."""
    return explore.mean_rating(_ratings(spark, base_dir))


def median_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median rating (rank error 1e-4), a stored value."""
    return explore.median_rating(_ratings(spark, base_dir))


def rating_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per rating value."""
    return explore.rating_frequency(_ratings(spark, base_dir))


def movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest rating and distinct raters per rated title."""
    return explore.movie_stats(_ratings(spark, base_dir))


def movie_stats_titled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-title statistics with the catalog title."""
    return explore.movie_stats_titled(_ratings(spark, base_dir), _movies(spark, base_dir))


def most_rated_movies(spark: SparkSession, base_dir: str, n: int | None = 5) -> DataFrame:
    """Titles with the most distinct raters, ranked; top n (5 by default)."""
    return explore.most_rated_movies(_ratings(spark, base_dir), _movies(spark, base_dir), n)


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rating rows per user."""
    return explore.user_activity(_ratings(spark, base_dir))


def most_active_users(spark: SparkSession, base_dir: str, n: int | None = 20) -> DataFrame:
    """The n users with the most rating rows (20 by default)."""
    return explore.most_active_users(_ratings(spark, base_dir), n)


def filter_user_ratings(spark: SparkSession, base_dir: str, user_id: int | None = None,
                        threshold: float = 4.0) -> DataFrame:
    """One user's ratings strictly above a threshold (the most active user by default)."""
    uid = default_user(spark, base_dir) if user_id is None else user_id
    return explore.filter_user_ratings(_ratings(spark, base_dir), uid, threshold)


def user_liked_movies(spark: SparkSession, base_dir: str, user_id: int | None = None,
                      threshold: float = 4.0) -> DataFrame:
    """One user's ratings above a threshold, with catalog titles."""
    uid = default_user(spark, base_dir) if user_id is None else user_id
    return explore.user_liked_movies(_ratings(spark, base_dir), _movies(spark, base_dir), uid,
                                     threshold)


def ratings_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n rows of the log in a fixed order."""
    return explore.ratings_preview(_ratings(spark, base_dir), n)


def rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles and deciles of valid ratings per title and overall."""
    valid = cleaning.valid_ratings(_ratings(spark, base_dir), _movies(spark, base_dir))
    return explore.rating_quantiles(valid)


def movie_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per title and canonical genre."""
    return cleaning.movie_genres(_movies(spark, base_dir))


def rating_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid rating rows with their first failed rule."""
    return cleaning.rating_quarantine(_ratings(spark, base_dir), _movies(spark, base_dir))


def clean_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the log, publish the current ratings and the quarantine, and
    return the published current ratings."""
    out = out_dir or job_dir(spark, "clean_ratings")
    ratings, movies = _ratings(spark, base_dir), _movies(spark, base_dir)
    versions.materialise(spark, f"{out}/current", cleaning.clean_ratings(ratings, movies))
    versions.materialise(spark, f"{out}/quarantine", cleaning.rating_quarantine(ratings, movies))
    return versions.read_version(spark, f"{out}/current", 0)


def rating_triples(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training triples from current ratings; ids outside the 32-bit range are
    written to ``<out>/rejects`` and counted there."""
    out = out_dir or job_dir(spark, "rating_triples")
    current = cleaning.clean_ratings(_ratings(spark, base_dir), _movies(spark, base_dir))
    triples, rejects = cleaning.rating_triples(current)
    versions.materialise(spark, f"{out}/rejects", rejects)
    return triples


def add_user_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge incoming ratings into the store (see ``plans.ingest``)."""
    from reelflow.plans import ingest
    return ingest.merge_incoming(spark, base_dir, out_dir)


def ratings_exploration_job(spark: SparkSession, base_dir: str, user_id: int | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Profile the log in one pass and publish the per-title statistics, the
    distinct raters per rating value, the 20 most active users and one user's
    liked titles. Returns the one-row profile."""
    out = out_dir or job_dir(spark, "ratings_exploration")
    ratings, movies = _ratings(spark, base_dir), _movies(spark, base_dir)
    # Apart from the distinct counts, the median needs one sketch, not one per user and title.
    distinct = ratings.agg(F.count_distinct("user_id").alias("n_users"), F.count_distinct("movie_id").alias("n_movies"))
    centre = ratings.agg(
        F.avg("rating").alias("mean_rating"),
        F.percentile_approx(F.col("rating").cast("float"), 0.5, 10000).cast("double")
        .alias("median_rating"))
    profile = distinct.join(centre)
    versions.materialise(spark, f"{out}/movie_stats_titled", explore.movie_stats_titled(ratings, movies))
    versions.materialise(spark, f"{out}/rating_frequency", explore.rating_frequency(ratings))
    top = explore.most_active_users(ratings, 20)
    versions.materialise(spark, f"{out}/most_active_users", top)
    uid = user_id
    if uid is None:
        uid = int(versions.read_version(spark, f"{out}/most_active_users", 0).where("rank = 1").first()["user_id"])
    versions.materialise(spark, f"{out}/user_liked_movies", explore.user_liked_movies(ratings, movies, uid))
    versions.materialise(spark, f"{out}/profile", profile)
    return versions.read_version(spark, f"{out}/profile", 0)


def genre_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which genres draw the most raters, and how they rate them (current ratings)."""
    movies = _movies(spark, base_dir)
    current = cleaning.clean_ratings(_ratings(spark, base_dir), movies)
    return explore.genre_popularity(current, cleaning.movie_genres(movies))


def cast_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating column as 32-bit floats."""
    return explore.rating_units(_ratings(spark, base_dir))


def sql_over_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-title statistics with titles, answered in SQL over registered views."""
    from reelflow.sources.views import sql_over_views as run_sql
    return run_sql(spark, base_dir)
