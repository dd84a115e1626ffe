import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck_rows
from reelflow.operators import explore
from reelflow.plans import exploration as ex

CASES = [
    (ex.distinct_users, explore.DISTINCT_USERS_SQL),
    (ex.distinct_movies, explore.DISTINCT_MOVIES_SQL),
    (ex.mean_rating, explore.MEAN_RATING_SQL),
    (ex.median_rating, explore.MEDIAN_RATING_SQL),
    (ex.rating_frequency, explore.RATING_FREQUENCY_SQL),
    (ex.movie_stats, explore.MOVIE_STATS_SQL),
    (ex.movie_stats_titled, explore.MOVIE_STATS_TITLED_SQL),
    (ex.most_rated_movies, explore.MOST_RATED_MOVIES_SQL),
    (ex.user_activity, explore.USER_ACTIVITY_SQL),
    (ex.most_active_users, explore.MOST_ACTIVE_USERS_SQL),
    (ex.ratings_preview, explore.RATINGS_PREVIEW_SQL),
    (ex.filter_user_ratings, explore.FILTER_USER_RATINGS_SQL),
    (ex.user_liked_movies, explore.USER_LIKED_MOVIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


GOLDEN = [(1, 10, 5.0), (1, 20, 4.0), (1, 30, 4.5), (2, 10, 4.0), (2, 20, 4.0),
          (3, 10, 1.0), (3, 20, 3.0), (3, 99, 2.0), (4, 10, 1.0), (4, 20, 0.5)]


@pytest.fixture
def small(spark):
    ratings = spark.createDataFrame(GOLDEN, "user_id bigint, movie_id bigint, rating double")
    movies = spark.createDataFrame(
        [(10, "Same"), (20, "Same"), (30, 'A "B", C (1999)'), (40, "Unrated")],
        "movie_id bigint, title string")
    return ratings, movies


def test_small_profile(small):
    ratings, _ = small
    assert explore.distinct_users(ratings).first()[0] == 4
    assert explore.distinct_movies(ratings).first()[0] == 4
    assert abs(explore.mean_rating(ratings).first()[0] - 2.9) < 1e-9
    assert explore.median_rating(ratings).first()[0] == 3.0
    freq = {r["rating"]: r["freq"] for r in explore.rating_frequency(ratings).collect()}
    assert freq[1.0] == 2 and freq[4.0] == 2 and freq[5.0] == 1 and freq[0.5] == 1


def test_small_titled_and_tops(small):
    ratings, movies = small
    rows = {tuple(r[1:]) for r in explore.movie_stats_titled(ratings, movies).collect()}
    assert rows == {("Same", 5.0, 1.0, 4), ("Same", 4.0, 0.5, 4), ('A "B", C (1999)', 4.5, 4.5, 1)}
    top = [r["user_id"] for r in explore.most_active_users(ratings, 3).orderBy("rank").collect()]
    assert top == [1, 3, 2]
    liked = {r["movie_id"] for r in explore.user_liked_movies(ratings, movies, 1).collect()}
    assert liked == {10, 30}


def test_median_with_nulls_and_ties(spark):
    ratings = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, None)],
                                    "user_id bigint, rating double")
    # A stored value, never an average of two neighbours.
    assert explore.median_rating(ratings).first()[0] == 2.0


def test_unbounded_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("user_id"), F.col("id").alias("x"))
    act = explore.user_activity(df)
    ranked = explore.most_active_users(df, None).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 38))
    counts = [(r["n_ratings"], r["user_id"]) for r in ranked]
    assert counts == sorted(counts, key=lambda t: (-t[0], t[1]))
    assert act.count() == 37


def test_quantiles_rank_window(spark, sf001):
    out = ex.rating_quantiles(spark, sf001)
    _, valid = duck_rows(
        "SELECT movie_id, rating FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL "
        "AND rated_at IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating*2 = floor(rating*2) "
        "AND movie_id IN (SELECT movie_id FROM movies)", sf001)
    groups = {}
    for m, r in valid:
        groups.setdefault(m, []).append(r)
        groups.setdefault(None, []).append(r)
    rows = out.collect()
    assert len(rows) == 5 * len(groups)
    import math
    for row in rows:
        vals = sorted(groups[row["movie_id"]])
        n = len(vals)
        assert row["n_rows"] == n
        target = math.ceil(row["p"] * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == row["value"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n + 1
