import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from reelflow.operators import cleaning
from reelflow.plans import exploration as ex
from reelflow.plans import ingest


@pytest.mark.parametrize("job,sql", [
    (ex.clean_ratings, cleaning.CLEAN_RATINGS_SQL),
    (ex.rating_quarantine, cleaning.RATING_QUARANTINE_SQL),
    (ex.movie_genres, cleaning.MOVIE_GENRES_SQL),
    (ex.rating_triples, cleaning.RATING_TRIPLES_SQL),
    (ex.add_user_ratings, cleaning.ADD_USER_RATINGS_SQL),
    (ex.genre_popularity, cleaning.GENRE_POPULARITY_SQL),
], ids=["clean_ratings", "rating_quarantine", "movie_genres", "rating_triples", "add_user_ratings",
        "genre_popularity"])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_odd_tables_partition_into_valid_and_quarantine(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    movies = spark.read.parquet(f"{odd}/movies.parquet")
    valid = cleaning.valid_ratings(ratings, movies).count()
    bad = cleaning.rating_quarantine(ratings, movies).count()
    assert valid + bad == ratings.count()
    assert_same(cleaning.clean_ratings(ratings, movies), cleaning.CLEAN_RATINGS_SQL, odd)


T0 = dt.datetime(2020, 1, 1)


def _rows(spark, rows):
    return spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, "
              "ingested_at timestamp_ntz")


def test_current_rating_rules(spark):
    movies = spark.createDataFrame([(1, "a"), (2, "b")], "movie_id bigint, title string")
    day = dt.timedelta(days=1)
    rows = [
        (1, 1, 3.0, T0, T0), (1, 1, 3.0, T0, T0),          # exact re-delivery
        (1, 1, 4.0, T0 + day, T0 + 9 * day),                 # late arrival, later event: wins
        (1, 1, 5.0, T0 + 2 * day, T0 + 2 * day),             # invalid? no: valid and latest
        (1, 2, 3.27, T0 + 5 * day, T0 + 5 * day),            # off grid, never wins
        (1, 2, 2.0, T0, T0),
        (2, 1, 4.5, T0, T0), (2, 1, 5.0, T0, T0),            # full tie: higher rating
        (3, 9, 4.0, T0, T0),                                 # unknown movie
        (4, None, 4.0, T0, T0), (5, 1, None, T0, T0), (6, 1, 4.0, None, T0), (7, 1, 0.0, T0, T0),
    ]
    cur = {(r.user_id, r.movie_id): r.rating
           for r in cleaning.clean_ratings(_rows(spark, rows), movies).collect()}
    assert cur == {(1, 1): 5.0, (1, 2): 2.0, (2, 1): 5.0}
    reasons = sorted(r.reason for r in cleaning.rating_quarantine(_rows(spark, rows), movies).collect())
    assert reasons == sorted(["rating_off_grid", "unknown_movie", "null_movie", "null_rating",
                              "null_rated_at", "rating_out_of_range"])


def test_genres_normalised(spark):
    movies = spark.createDataFrame(
        [(1, " sci-fi |Action|action|(no genres listed)|Cartoons"), (2, None), (3, "")],
        "movie_id bigint, genres string")
    got = sorted(tuple(r) for r in cleaning.movie_genres(movies).collect())
    assert got == [(1, "Action"), (1, "Sci-Fi")]


def test_triples_reject_wide_ids(spark):
    cur = spark.createDataFrame([(1, 2, 3.0), (2**31, 2, 3.0), (-1, 2, 1.0)],
                                "user_id bigint, movie_id bigint, rating double")
    triples, rejects = cleaning.rating_triples(cur)
    assert [tuple(r) for r in triples.collect()] == [(1, 2, 3.0)]
    assert rejects.count() == 2


def test_merge_is_idempotent_and_resumes(spark, sf001, tmp_path):
    out = str(tmp_path / "merge")
    first = sorted(tuple(r) for r in ingest.merge_incoming(spark, sf001, out).collect())
    again = sorted(tuple(r) for r in ingest.merge_incoming(spark, sf001, out).collect())
    assert first == again
    incoming = spark.read.parquet(f"{sf001}/incoming_ratings.parquet")
    top = incoming.agg(F.max("batch_no")).first()[0]
    from reelflow.sources import versions
    assert versions.last_version(spark, f"{out}/store") == top
