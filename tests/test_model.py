import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from reelflow.operators import cleaning, model, recommend
from reelflow.operators.topk import top_k
from reelflow.plans import recommender


@pytest.mark.parametrize("job,sql", [
    (recommender.train_test_split, model.TRAIN_TEST_SPLIT_SQL),
    (recommender.split_sizes, model.SPLIT_SIZES_SQL),
    (recommender.parse_requests_job, recommender.PARSE_REQUESTS_SQL),
], ids=["train_test_split", "split_sizes", "parse_requests"])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_split_ignores_partitioning(spark, sf001):
    cur = recommender.current_ratings(spark, sf001)
    a = model.hash_split(cur).select("user_id", "movie_id", "split")
    b = model.hash_split(cur.repartition(3, "movie_id").sortWithinPartitions("rating"))
    b = b.select("user_id", "movie_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.where("split = 'train'").count() / a.count()
    assert 0.72 < share < 0.78


def test_split_sizes_keep_empty_part(spark):
    df = spark.createDataFrame([("train",)], "split string")
    assert sorted(tuple(r) for r in model.split_sizes(df).collect()) == [("test", 0), ("train", 1)]


def _brute_top_k(qs, cs, k, exclude=frozenset(), self_ex=False, cosine=False, digits=None):
    out = {}
    for qid, qf in qs:
        scored = []
        for cid, cf in cs:
            if (qid, cid) in exclude or (self_ex and qid == cid):
                continue
            s = sum(a * b for a, b in zip(qf, cf))
            if cosine:
                s = s / (math.sqrt(sum(a * a for a in qf)) * math.sqrt(sum(b * b for b in cf)))
            if digits is not None:
                s = round(s, digits)
            scored.append((-s, cid))
        out[qid] = [cid for _, cid in sorted(scored)[:k]]
    return out


@pytest.mark.parametrize("block_rows,group_rows", [(1000, 1000), (7, 5)])
def test_top_k_matches_brute_force(spark, block_rows, group_rows):
    qs = [(i, [float((i * 7) % 5), float((i * 3) % 4), 1.0]) for i in range(23)]
    cs = [(j, [float((j * 5) % 3), float((j * 2) % 7) - 3, float(j % 2)]) for j in range(40)]
    excl = {(i, (i * 3) % 40) for i in range(23)} | {(0, j) for j in range(35)}
    qdf = spark.createDataFrame(qs, "qid bigint, features array<double>")
    cdf = spark.createDataFrame(cs, "cid bigint, features array<double>")
    exdf = spark.createDataFrame(sorted(excl), "qid bigint, cid bigint")
    got = top_k(qdf, cdf, 10, exclude=exdf, block_rows=block_rows, group_rows=group_rows).collect()
    by_q = {}
    for r in sorted(got, key=lambda r: (r.qid, r.rank)):
        by_q.setdefault(r.qid, []).append(r.cid)
    assert by_q == _brute_top_k(qs, cs, 10, excl)
    # heavy excluder still gets every remaining candidate
    assert len(by_q[0]) == 5


def test_similar_excludes_self_and_zero_vectors(spark):
    items = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, [1.0, 1.0])],
        "id bigint, features array<double>")
    got = {(r.movie_id, r.rank): r.similar_id for r in recommend.similar_movies(items, 2).collect()}
    assert got[(1, 1)] == 2 and got[(1, 2)] == 5
    assert all(m != s for (m, _), s in got.items())
    assert 4 not in {m for m, _ in got} and 4 not in set(got.values())


def test_report_format(spark):
    titled = spark.createDataFrame(
        [(7, 2, 20, ' B, "x" ', 1.0), (7, 1, 10, "A", 2.0)],
        "user_id bigint, rank int, movie_id bigint, title string, score double")
    rep = recommend.recommendation_report(titled).first()
    assert rep.report == 'For user 7 , we have recommended 10 new movies for you. \nA\n B, "x" '


def test_parse_requests_rules(spark):
    # made-up form submissions for the test
    reqs = spark.createDataFrame(
        [(1, "5", " sci-fi "), (2, " 5", None), (3, "+5", "Cartoons"), (4, "5.0", ""),
         (5, "99999999999", None), (6, "-7", None), (7, None, "DRAMA"), (8, "007", "  ")],
        "request_id bigint, user_ref string, genre string")
    cur = spark.createDataFrame([(5, 1, 4.0)], "user_id bigint, movie_id bigint, rating double")
    got = {r.request_id: (r.user_id, r.genre, r.error, r.genre_error)
           for r in recommender.parse_requests(reqs, cur).collect()}
    assert got == {
        1: (5, "Sci-Fi", None, None), 2: (None, None, "bad_user_ref", None),
        3: (5, None, None, "unknown_genre"), 4: (None, None, "bad_user_ref", None),
        5: (None, None, "bad_user_ref", None), 6: (-7, None, "unknown_user", None),
        7: (None, "Drama", "bad_user_ref", None), 8: (7, None, "unknown_user", None)}


def test_als_quality_and_reload(spark, sf001, tmp_path):
    out = str(tmp_path / "als")
    report = recommender.als_offline_job(spark, sf001, out_dir=out).first()
    cur = recommender.current_ratings(spark, sf001)
    sp = model.hash_split(cur)
    base = model.mean_baseline_rmse(sp.where("split = 'train'"), sp.where("split = 'test'")).first()
    assert report.n_train + report.n_test == cur.count()
    assert report.rmse <= 0.85 and report.rmse < base.rmse
    reloaded = recommender.load_model(spark, f"{out}/model")
    users, items = model.factor_tables(reloaded)
    again = model.rmse(sp.where("split = 'test'"), users, items).first()
    assert abs(again.rmse - report.rmse) < 1e-9 and again.n_scored == report.n_scored
    recs = spark.read.parquet(f"{out}/recommendations").orderBy("rank").collect()
    assert [r["rank"] for r in recs] == list(range(1, 11))
    scores = [r.score for r in recs]
    assert scores == sorted(scores, reverse=True)
    uid = recs[0].user_id
    rated = {r.movie_id for r in cur.where(F.col("user_id") == uid).collect()}
    assert not rated & {r.movie_id for r in recs}


def test_top_k_genre_masks_and_ties_match_brute_force(spark):
    qs = [(i, [1.0, float(i % 2)], (None if i % 3 == 0 else i % 4)) for i in range(30)]
    cs = [(j, [float(j % 3), 1.0], (1 << (j % 4)) | (1 << ((j + 1) % 4))) for j in range(25)]
    qdf = spark.createDataFrame(qs, "qid bigint, features array<double>, genre int")
    cdf = spark.createDataFrame(cs, "cid bigint, features array<double>, genre_mask bigint")
    got = {}
    for r in sorted(top_k(qdf, cdf, 4, block_rows=9, group_rows=7).collect(),
                    key=lambda r: (r.qid, r.rank)):
        got.setdefault(r.qid, []).append(r.cid)
    want = {}
    for qid, qf, g in qs:
        scored = sorted((-(qf[0] * cf[0] + qf[1] * cf[1]), cid) for cid, cf, m in cs
                        if g is None or (m >> g) & 1)
        want[qid] = [cid for _, cid in scored[:4]]
    assert got == want


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    cur = recommender.current_ratings(spark, sf001)
    split = model.hash_split(cur).checkpoint(eager=True)
    triples, _ = cleaning.rating_triples(split.where("split = 'train'"))
    return split, model.fit_als(triples)


def test_factor_scoring_agrees_with_als_model(spark, fitted):
    split, als = fitted
    users, items = model.factor_tables(als)
    test = split.where("split = 'test'")
    ours = {(r.user_id, r.movie_id): r.prediction
            for r in model.predict_ratings(test, users, items).collect()}
    theirs = als.transform(test.select(F.col("user_id").cast("int").alias("user"),
                                       F.col("movie_id").cast("int").alias("movie"))).collect()
    theirs = {(r.user, r.movie): r.prediction for r in theirs}
    assert ours.keys() == theirs.keys()
    assert max(abs(ours[k] - theirs[k]) for k in ours) < 1e-4


def test_top_k_agrees_with_als_recommendations(spark, fitted):
    _, als = fitted
    users, items = model.factor_tables(als)
    some = users.orderBy("id").limit(50)
    ours = {}
    for r in recommend.recommend_top_k(some, items, 10).collect():
        ours.setdefault(r.user_id, {})[r.movie_id] = r.score
    subset = some.select(F.col("id").cast("int").alias("user"))
    theirs = {}
    for row in als.recommendForUserSubset(subset, 10).collect():
        theirs[row.user] = {rec.movie: rec.rating for rec in row.recommendations}
    assert ours.keys() == theirs.keys()
    for u in ours:
        # Same scores rank for rank; ids may differ only between equal scores.
        assert sorted(ours[u].values(), reverse=True) == pytest.approx(
            sorted(theirs[u].values(), reverse=True), abs=1e-4)
        assert len(set(ours[u]) ^ set(theirs[u])) <= 2


def test_ids_without_factors_are_not_scored(spark):
    factors = "id long, features array<double>"
    users = spark.createDataFrame([(1, [1.0, 2.0])], factors)
    items = spark.createDataFrame([(10, [1.0, 1.0]), (20, [0.0, 1.0])], factors)
    test = spark.createDataFrame([(1, 10, 4.0), (1, 30, 2.0), (2, 20, 5.0), (2, 30, 1.0)], "user_id long, movie_id long, rating double")
    assert [tuple(r) for r in model.predict_ratings(test, users, items).collect()] == [(1, 10, 4.0, 3.0)]
    assert tuple(model.rmse(test, users, items).first()) == (1.0, 1, 3)
    assert {(r.user_id, r.movie_id) for r in recommend.recommend_unseen(users, items, test, 10).collect()} == {(1, 20)}


def test_fits_keep_shuffle_files_of_two_iterations_at_most(spark):
    assert 1 <= model.als_estimator().getCheckpointInterval() <= 2
