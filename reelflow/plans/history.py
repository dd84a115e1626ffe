"""Jobs over the whole history of ratings, replaced ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import rating_history as H
from reelflow.session import job_dir
from reelflow.sources import versions
from reelflow.sources.tables import read_tables


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.valid_rows(*read_tables(spark, base_dir, "ratings", "incoming_ratings", "movies"))


def rating_history_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rating with the period in which it was the current one, written to
    ``<out>/history``; ``rating_history.ratings_as_of`` gives the ratings of any moment."""
    out = out_dir or job_dir(spark, "rating_history")
    return versions.materialise(spark, f"{out}/history", H.rating_history(_rows(spark, base_dir)))


def rater_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the users who began to rate in a month still rate in each later month."""
    return H.rater_retention(_rows(spark, base_dir))
