"""Rating validity rules and the "current rating" ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0

# Reasons a rating row is rejected, in the order they are tested.
REASONS = ("null_user", "null_movie", "null_rating", "null_rated_at",
           "rating_out_of_range", "rating_off_grid", "unknown_movie")


def on_half_step_grid(rating: Column) -> Column:
    """True when ``rating`` is a whole multiple of 0.5 (exact in binary floating point)."""
    doubled = rating * 2
    return doubled == F.floor(doubled)


def rejection_reason(known_movie: Column) -> Column:
    """The first failed rule of a ratings row, or null when the row is valid.

    ``known_movie`` is true when the row's movie_id is in the catalog.
    """
    r = F.col("rating")
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("movie_id").isNull(), F.lit("null_movie"))
        .when(r.isNull(), F.lit("null_rating"))
        .when(F.col("rated_at").isNull(), F.lit("null_rated_at"))
        .when((r < MIN_RATING) | (r > MAX_RATING), F.lit("rating_out_of_range"))
        .when(~on_half_step_grid(r), F.lit("rating_off_grid"))
        .when(~F.coalesce(known_movie, F.lit(False)), F.lit("unknown_movie"))
    )


def current_order_key(*extra: Column) -> Column:
    """Struct whose maximum picks the current row of a (user, movie) pair:
    latest ``rated_at``, then any ``extra`` tie-breakers, then latest
    ``ingested_at``, then the higher rating."""
    fields = [F.col("rated_at").alias("rated_at")]
    fields += list(extra)
    fields += [F.col("ingested_at").alias("ingested_at"), F.col("rating").alias("rating")]
    return F.struct(*fields)


def split_bucket(seed: int, user: Column, movie: Column) -> Column:
    """Hash bucket in [0, 10000) of a (user, movie) pair.

    The first 8 hex digits of MD5('<seed>:<user>:<movie>') read as an unsigned
    number, modulo 10000. It depends only on the ids and the seed, so a split
    built on it is the same under any partitioning or row order.
    """
    text = F.concat(F.lit(f"{seed}:"), user.cast("string"), F.lit(":"), movie.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % 10000).cast("int")
