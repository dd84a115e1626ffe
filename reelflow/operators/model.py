"""Collaborative-filtering model: deterministic split, ALS fitting, factor
tables, scoring and error measures.

Scoring takes factor *tables* (``id``, ``features``) rather than a model
object, so the same code scores ALS factors, reloaded factors or any other
factor source, and the relational parts stay inside Catalyst.

Scale notes: the split is a pure column expression (no shuffle, no sampling
pass). Scoring is two equi-joins against the factor tables; AQE broadcasts a
factor table when its runtime size allows and otherwise uses a shuffle join
with skew splitting, so the hot title does not pin one task. RMSE and counts
come out of one aggregate pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.ratings import split_bucket

SPLIT_SEED = 12345
TRAIN_BUCKETS = 7500          # buckets below this (of 10000) are training rows
VALIDATION_FROM = 6000        # training buckets from here on are the tuning slice

ALS_RANK = 20
ALS_ITERATIONS = 15
ALS_REG = 0.1
ALS_SEED = 12345
ALS_BLOCKS = 10


def with_bucket(current: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return current.withColumn("bucket", split_bucket(seed, F.col("user_id"), F.col("movie_id")))


def hash_split(current: DataFrame, seed: int = SPLIT_SEED, train_buckets: int = TRAIN_BUCKETS) -> DataFrame:
    """Tag each current rating ``split = 'train' | 'test'`` by its hash bucket.

    About ``train_buckets / 10000`` of pairs are training rows; a pair's part
    depends only on its ids and the seed.
    """
    b = split_bucket(seed, F.col("user_id"), F.col("movie_id"))
    return current.withColumn("split", F.when(b < train_buckets, "train").otherwise("test"))


def split_sizes(split: DataFrame) -> DataFrame:
    """Two rows, 'train' and 'test', with their row counts (0 for an empty part),
    counted in a single pass."""
    counts = split.agg(F.count(F.when(F.col("split") == "train", 1)).alias("train"),
                       F.count(F.when(F.col("split") == "test", 1)).alias("test"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train").alias("n_rows")),
        F.struct(F.lit("test").alias("split"), F.col("test").alias("n_rows")))))


def als_estimator(rank: int = ALS_RANK, max_iter: int = ALS_ITERATIONS, reg: float = ALS_REG,
                  seed: int = ALS_SEED, num_blocks: int = ALS_BLOCKS,
                  checkpoint_interval: int = 2, alpha: float = 1.0, implicit: bool = False) -> ALS:
    """ALS with regularisation scaled by each id's rating count; ratings are
    explicit unless ``implicit``, where ``alpha`` weighs them as confidence.

    ``num_blocks`` sets both user and item blocks. It is part of the model: other
    blocks give other factors, so it never follows the size of the cluster.

    Spark keeps the shuffle files of all iterations since the last checkpoint. Each
    holds every user's factors several times over, a checkpoint only the titles'
    factors once, so frequent checkpoints save far more disk than they take.
    """
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=implicit,
              seed=seed, userCol="user", itemCol="movie", ratingCol="rating",
              coldStartStrategy="drop", nonnegative=False,
              checkpointInterval=checkpoint_interval,
              intermediateStorageLevel="MEMORY_AND_DISK", finalStorageLevel="MEMORY_AND_DISK")
    return als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)


def fit_als(triples: DataFrame, **kwargs) -> ALSModel:
    """Fit ALS on typed triples ``(user int, movie int, rating double)``."""
    return als_estimator(**kwargs).fit(triples)


def factor_tables(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """The model's user and item factors as ``(id bigint, features array<float>)``."""
    def norm(df: DataFrame) -> DataFrame:
        return df.select(F.col("id").cast("bigint").alias("id"), "features")
    return norm(model.userFactors), norm(model.itemFactors)


def factors_long(model: ALSModel) -> DataFrame:
    """Both factor tables in one frame with ``side = 'user' | 'movie'``."""
    users, items = factor_tables(model)
    return (users.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(items.select(F.lit("movie").alias("side"), "id", "features")))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays, accumulated in double precision."""
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                how: str = "inner") -> DataFrame:
    """Attach ``prediction`` = dot(user factors, movie factors) to (user_id, movie_id) rows.

    With ``how='inner'`` pairs with an id that has no factors drop out; with
    ``how='left'`` they stay with a null prediction.
    """
    u = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    m = item_factors.select(F.col("id").alias("movie_id"), F.col("features").alias("_mf"))
    joined = pairs.join(u, "user_id", how).join(m, "movie_id", how)
    pred = F.when(F.col("_uf").isNotNull() & F.col("_mf").isNotNull(), dot(F.col("_uf"), F.col("_mf")))
    return joined.withColumn("prediction", pred).drop("_uf", "_mf")


def predict_ratings(test: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Test pairs with actual ``rating`` and ``prediction``; untrained ids drop out."""
    scored = score_pairs(test.select("user_id", "movie_id", "rating"), user_factors, item_factors)
    return scored.select("user_id", "movie_id", "rating", "prediction")


def predictions_vs_actuals(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join stored predictions to actual ratings on (user_id, movie_id)."""
    return (predictions.select("user_id", "movie_id", "prediction")
            .join(actuals.select("user_id", "movie_id", "rating"), ["user_id", "movie_id"], "inner"))


def rmse(test: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One row: RMSE over test pairs whose ids both have factors, with the number
    of scored and dropped pairs, from a single aggregate pass."""
    scored = score_pairs(test.select("user_id", "movie_id", "rating"), user_factors, item_factors,
                         how="left")
    err = F.col("prediction") - F.col("rating")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.count("prediction").alias("n_scored"),
                      F.count(F.when(F.col("prediction").isNull(), 1)).alias("n_dropped"))


def fit_users(ratings: DataFrame, item_factors: DataFrame, reg: float = ALS_REG) -> DataFrame:
    """Factors of users for fixed title factors: ``id, n_ratings, features``.

    One half-step of the fit: each user gets the vector that minimises the squared
    error on their ratings (user_id, movie_id, rating) plus ``reg`` times their
    number times its squared length. Ratings of titles without factors don't
    count; users without any other are left out. A user's ratings, at most one
    for each title, meet in one row.
    """

    @F.pandas_udf("array<double>")
    def solve(ratings: pd.Series, features: pd.Series) -> pd.Series:
        solved = []
        for r, v in zip(ratings, features):
            v = np.stack(v).astype(float)
            solved.append(np.linalg.solve(v.T @ v + reg * len(v) * np.eye(v.shape[1]), v.T @ np.asarray(r, float)))
        return pd.Series(solved, dtype=object)

    titles = item_factors.select(F.col("id").alias("movie_id"), "features")
    rated = F.sort_array(F.collect_list(F.struct("movie_id", "rating", "features")))
    return (ratings.join(titles, "movie_id").groupBy(F.col("user_id").alias("id")).agg(rated.alias("rated"))
            .select("id", F.size("rated").cast("bigint").alias("n_ratings"),
                    solve("rated.rating", "rated.features").alias("features")))


def mean_baseline_rmse(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: RMSE of predicting the training mean for every test pair.

    The mean is a single scalar, fetched once and inlined as a literal.
    """
    mu = train.agg(F.avg("rating")).first()[0]
    err = F.col("rating") - F.lit(mu if mu is not None else 0.0)
    return test.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def list_quality(recs: DataFrame, liked: DataFrame, n_titles: int, k: int = 10) -> DataFrame:
    """One row: how well ranked lists (user_id, rank, movie_id) of up to ``k``
    titles hold the titles that each user of ``liked`` (user_id, movie_id) liked.

    ``coverage`` is the share of ``n_titles`` that any list names. Without
    users all measures but ``n_users`` are null.

    Stored lists repeat each user and the popular titles, so their files are far
    smaller than their rows. Spark would broadcast them by the size of the files; the
    merge join keeps them off the driver.
    """
    hits = recs.join(liked.hint("merge"), ["user_id", "movie_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits"), F.min("rank").alias("first"))
    users = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_liked")).join(hits, "user_id", "left")
    found = F.coalesce("hits", F.lit(0))
    listed = recs.agg(F.count_distinct("movie_id")).first()[0]
    return users.agg(
        F.count(F.lit(1)).alias("n_users"), F.avg(found / k).alias("precision"), F.avg(found / F.col("n_liked")).alias("recall"),
        F.avg((found > 0).cast("double")).alias("hit_rate"), F.avg(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias("mrr"),
    ).withColumn("coverage", F.when(F.col("n_users") > 0, F.lit(listed / max(n_titles, 1))))


# Reference SQL (DuckDB dialect) for the split over tables ``ratings`` and ``movies``.
def _split_sql() -> str:
    from reelflow.operators.cleaning import CLEAN_RATINGS_SQL
    bucket = ("CAST(CONCAT('0x', SUBSTR(MD5(CONCAT_WS(':', 12345, user_id, movie_id)), 1, 8))"
              " AS BIGINT) % 10000")
    return (f"SELECT user_id, movie_id, rating, "
            f"CASE WHEN {bucket} < 7500 THEN 'train' ELSE 'test' END AS split "
            f"FROM ({CLEAN_RATINGS_SQL}) c")


TRAIN_TEST_SPLIT_SQL = _split_sql()
SPLIT_SIZES_SQL = f"""
SELECT s.split, COUNT(t.split) AS n_rows
FROM (SELECT 'train' AS split UNION ALL SELECT 'test') s
LEFT JOIN ({TRAIN_TEST_SPLIT_SQL}) t ON t.split = s.split
GROUP BY s.split
"""
