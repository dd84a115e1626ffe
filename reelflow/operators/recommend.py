"""Recommendations from factor tables: top-k per user (rated titles included
or excluded), genre-restricted lists, titled and ranked lists, text replies,
stored per-user lists and similar titles.

Factor tables have columns ``id bigint, features array<...>``. All scoring
goes through ``operators.topk.top_k`` (bounded blocks, no pair explosion);
everything around it is joins and aggregates on small per-user lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.genres import GENRES, canonical_genre, split_genres
from reelflow.operators.topk import top_k

REPORT_HEADING = "For user %s , we have recommended 10 new movies for you. "


def _users(user_factors: DataFrame, max_user: int | None) -> DataFrame:
    users = user_factors.select(F.col("id").alias("qid"), "features")
    if max_user is not None:
        users = users.where(F.col("qid") < F.lit(int(max_user)))
    return users


def _items(item_factors: DataFrame) -> DataFrame:
    return item_factors.select(F.col("id").alias("cid"), "features")


def _as_recs(best: DataFrame) -> DataFrame:
    return best.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("movie_id"), "score")


def recommend_top_k(user_factors: DataFrame, item_factors: DataFrame, k: int = 10,
                    max_user: int | None = None) -> DataFrame:
    """The k best-scoring titles per user, rated titles included; users with
    ``user_id < max_user`` (all when None)."""
    return _as_recs(top_k(_users(user_factors, max_user), _items(item_factors), k))


def recommend_unseen(user_factors: DataFrame, item_factors: DataFrame, rated: DataFrame,
                     k: int = 10, max_user: int | None = None) -> DataFrame:
    """The k best-scoring titles per user among titles the user has not rated.

    ``rated`` holds (user_id, movie_id) pairs to exclude; they are removed
    before ranking, so heavy raters still get k titles when k exist.
    """
    exclude = rated.select(F.col("user_id").alias("qid"), F.col("movie_id").alias("cid"))
    return _as_recs(top_k(_users(user_factors, max_user), _items(item_factors), k, exclude=exclude))


def genre_masks(movies: DataFrame) -> DataFrame:
    """``movie_id, genre_mask``: bit i set when the title has genre ``GENRES[i]``."""
    idx = F.create_map(*[x for i, g in enumerate(GENRES) for x in (F.lit(g), F.lit(1 << i))])
    bits = F.transform(split_genres(F.col("genres")), lambda g: F.element_at(idx, g).cast("bigint"))
    mask = F.aggregate(bits, F.lit(0).cast("bigint"), lambda acc, b: acc.bitwiseOR(b))
    return movies.select("movie_id", mask.alias("genre_mask"))


def genre_index(genre) -> F.Column:
    """Bit index of a genre name typed in any case or padding; null if unknown."""
    idx = F.create_map(*[x for i, g in enumerate(GENRES) for x in (F.lit(g), F.lit(i))])
    col = genre if isinstance(genre, F.Column) else F.lit(genre)
    return F.element_at(idx, canonical_genre(col))


def recommend_by_genre(user_factors: DataFrame, item_factors: DataFrame, rated: DataFrame,
                       movies: DataFrame, genre: str, k: int = 10,
                       max_user: int | None = None) -> DataFrame:
    """Unseen top-k restricted to titles of ``genre`` (any case or padding);
    an unknown genre gives no rows."""
    return recommend_unseen(user_factors, titles_of_genre(item_factors, movies, genre), rated, k, max_user)


def recommend_for_requests(queries: DataFrame, item_factors: DataFrame, rated: DataFrame,
                           movies: DataFrame, k: int = 10) -> DataFrame:
    """Unseen top-k for (user_id, genre) queries in one pass.

    ``queries`` has ``qid, user_id, genre`` (canonical genre or null) and the
    user's ``features``; candidates carry a genre bit mask, so every genre is
    served by the same scoring job.
    """
    q = queries.select("qid", "features", genre_index(F.col("genre")).alias("genre"))
    c = (item_factors.select(F.col("id").alias("cid"), "features")
         .join(genre_masks(movies).select(F.col("movie_id").alias("cid"), "genre_mask"), "cid"))
    exclude = (queries.select("qid", "user_id")
               .join(rated.select("user_id", F.col("movie_id").alias("cid")), "user_id")
               .select("qid", "cid"))
    return top_k(q, c, k, exclude=exclude)


def with_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach catalog titles; ids missing from the catalog drop out."""
    return (recs.join(movies.select("movie_id", "title"), "movie_id", "inner")
            .select("user_id", "rank", "movie_id", "title", "score"))


def recommendation_report(titled: DataFrame) -> DataFrame:
    """One text reply per user: the heading, then the titles one per line in rank order."""
    lists = (titled.groupBy("user_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "title"))).alias("_l")))
    titles = F.array_join(F.transform("_l", lambda s: s["title"]), "\n")
    heading = F.format_string(REPORT_HEADING, F.col("user_id").cast("string"))
    return lists.select("user_id", F.concat(heading, F.lit("\n"), titles).alias("report"))


def recommendation_lists(recs: DataFrame) -> DataFrame:
    """Per user, the ranked recommendations as ``array<struct<movie_id, score>>``."""
    lists = recs.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "movie_id", "score"))).alias("_l"))
    return lists.select("user_id", F.transform(
        "_l", lambda s: F.struct(s["movie_id"].alias("movie_id"), s["score"].alias("score")))
        .alias("recs"))


def titles_of_genre(item_factors: DataFrame, movies: DataFrame, genre: str) -> DataFrame:
    """The factors of titles of ``genre`` (any case or padding; none for an unknown genre)."""
    in_genre = movies.where(F.array_contains(split_genres(F.col("genres")), canonical_genre(F.lit(genre))))
    return item_factors.join(in_genre.select(F.col("movie_id").alias("id")), "id", "left_semi")


def similar_movies(item_factors: DataFrame, k: int = 10, round_digits: int = 12,
                   candidates: DataFrame | None = None) -> DataFrame:
    """For every title with a non-zero factor vector, the k most similar other
    titles by cosine (rounded to ``round_digits`` before ranking), out of
    ``candidates`` where these factors are given."""
    def nonzero(factors: DataFrame, name: str) -> DataFrame:
        return factors.where(F.exists("features", lambda x: x != 0)).select(F.col("id").alias(name), "features")

    best = top_k(nonzero(item_factors, "qid"), nonzero(item_factors if candidates is None else candidates, "cid"), k, exclude_self=True,
                 cosine=True, round_digits=round_digits)
    return best.select(F.col("qid").alias("movie_id"), "rank", F.col("cid").alias("similar_id"),
                       F.col("score").alias("cosine"))
