"""Reports over the link graph and the quality of recommendations, against plain Python."""

import math
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import numpy as np

from oracle import assert_same
from reelflow.operators import crawl as C
from reelflow.operators import model
from reelflow.plans import crawling, recommender
from reelflow.sources.tables import read_table

SMALL_MODEL = {"rank": 4, "max_iter": 3}


def test_page_rank_solves_its_equation(spark, sf0001, tmp_path):
    ranks = {r.page_id: r.score for r in crawling.page_rank(spark, sf0001, str(tmp_path / "rank")).collect()}
    ids = sorted(ranks)
    at, n, d = {p: i for i, p in enumerate(ids)}, len(ids), 0.85
    moves = np.zeros((n, n))
    for r in crawling.page_link_edges(spark, sf0001).collect():
        moves[at[r.dst_page_id], at[r.src_page_id]] = 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - d * moves, np.full(n, (1 - d) / n))
    assert np.allclose([ranks[p] for p in ids], exact, rtol=1e-3, atol=0)


def test_page_rank_of_a_page_without_links_and_of_none(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/"), (2, "http://b/")], "page_id long, url string")
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, 1)], "src_page_id long, dst_page_id long")
    got = {r.page_id: r.score for r in C.page_rank(pages, edges, str(tmp_path / "two")).collect()}
    assert math.isclose(sum(got.values()), 1, rel_tol=1e-9) and math.isclose(got[1], got[2], rel_tol=1e-3)
    assert C.page_rank(pages.limit(0), edges.limit(0), str(tmp_path / "none")).count() == 0


def test_site_report(spark, sf001, tmp_path):
    out = str(tmp_path / "site")
    got = {r.host: r.asDict() for r in crawling.site_report_job(spark, sf001, out).collect()}
    host, want = {}, defaultdict(Counter)
    for p in crawling.latest_pages(spark, sf001).select("page_id", "url", "status").collect():
        if p.url.lower().startswith(("http:", "https:")):
            host[p.page_id] = urlsplit(p.url).hostname or ""
            want[host[p.page_id]].update(n_pages=1, n_failed=int(p.status != 200))
    for link in crawling.resolve_links(spark, sf001).collect():
        want[host[link.page_id]].update(n_links=1, n_invalid=int(link.error is not None))
    for link in crawling.dead_links(spark, sf001).collect():
        want[host[link.page_id]].update(n_dead=1)
    for e in crawling.page_link_edges(spark, sf001).collect():
        if host[e.src_page_id] != host[e.dst_page_id]:
            want[host[e.dst_page_id]].update(n_inbound=e.n_links)
    names = ("n_pages", "n_failed", "n_links", "n_invalid", "n_dead", "n_inbound")
    assert got == {h: {"host": h, **{name: c[name] for name in names}} for h, c in want.items()}


def test_rejected_seeds(spark, sf001):
    assert_same(crawling.crawl_rejected_seeds(spark, sf001), C.REJECTED_SEEDS_SQL, sf001)


def test_ranking_quality_of_the_most_rated_titles(spark, sf0001, tmp_path):
    got = {r.method: r for r in recommender.ranking_quality_job(spark, sf0001, str(tmp_path / "q"), **SMALL_MODEL).collect()}
    split = recommender.train_test_split(spark, sf0001).collect()
    rated, liked, n = defaultdict(set), defaultdict(set), Counter()
    for r in split:
        if r.split == "train":
            rated[r.user_id].add(r.movie_id)
            n[r.movie_id] += 1
        elif r.rating > 4:
            liked[r.user_id].add(r.movie_id)
    order = sorted(n, key=lambda m: (-n[m], m))
    hits, recall, first, listed = [], [], [], set()
    users = [u for u in liked if u in rated]
    for u in users:
        titles = [m for m in order if m not in rated[u]][:10]
        listed |= set(titles)
        found = [i for i, m in enumerate(titles, 1) if m in liked[u]]
        hits.append(len(found) / 10)
        recall.append(len(found) / len(liked[u]))
        first.append(1 / found[0] if found else 0)
    row = got["most_rated"]
    assert row.n_users == got["model"].n_users == len(users)
    want = [np.mean(hits), np.mean(recall), np.mean([h > 0 for h in hits]), np.mean(first), len(listed) / len(n)]
    assert np.allclose([row.precision, row.recall, row.hit_rate, row.mrr, row.coverage], want)


def test_list_quality_without_users(spark):
    recs = spark.createDataFrame([], "user_id long, rank int, movie_id long")
    row = model.list_quality(recs, recs.select("user_id", "movie_id"), 0).first()
    assert row.n_users == 0 and row.precision is None and row.coverage is None


def test_accuracy_on_each_delivery(spark, sf001, tmp_path):
    rows = recommender.incoming_accuracy_job(spark, sf001, str(tmp_path / "a"), **SMALL_MODEL).collect()
    stored = Counter(r.batch_no for r in read_table(spark, sf001, "incoming_ratings").select("batch_no").collect())
    assert {r.batch_no: r.n_rows for r in rows} == stored
    assert all(r.n_scored <= r.n_ratings <= r.n_rows and (r.rmse is None) == (r.n_scored == 0) for r in rows)
    error = lambda name: sum(r.n_scored * r[name] ** 2 for r in rows if r.n_scored)
    assert 0 < error("rmse") < error("mean_rmse")


def test_published_lists_and_ids_that_the_model_cannot_take(spark, sf0001, tmp_path):
    out = str(tmp_path / "p")
    lists = recommender.publish_recommendations_job(spark, sf0001, " drama", out, **SMALL_MODEL).collect()
    drama = {r.movie_id for r in read_table(spark, sf0001, "movies").where("lower(genres) LIKE '%drama%'").collect()}
    rated = {(r.user_id, r.movie_id) for r in recommender.current_ratings(spark, sf0001).collect()}
    per_list = defaultdict(list)
    for r in lists:
        per_list[r.kind, r.id].append((r["rank"], r.movie_id, r.score))
        assert r.movie_id in drama and ((r.id, r.movie_id) not in rated if r.kind == "user" else r.id != r.movie_id)
    assert {kind for kind, _ in per_list} == {"user", "title"}
    for found in per_list.values():
        ranks, ids, scores = zip(*sorted(found))
        assert ranks == tuple(range(1, len(found) + 1)) and len(set(ids)) == len(ids) and list(scores) == sorted(scores, reverse=True)

    huge = spark.createDataFrame([(1, 2, 3.0), (1 << 40, 2, 3.0)], "user_id long, movie_id long, rating double")
    assert recommender._model_triples(huge, str(tmp_path / "ids")).count() == 1
    unfit = recommender.versions.read_version(spark, f"{tmp_path}/ids/unfit_ratings", 0)
    assert [r.user_id for r in unfit.collect()] == [1 << 40]


def test_list_quality_does_not_broadcast_stored_lists(spark, tmp_path):
    """Files of repetitive lists are small whatever their number of rows."""
    spark.range(2000).selectExpr("id div 10 AS user_id", "int(id % 10) + 1 AS rank", "id % 10 AS movie_id").write.parquet(f"{tmp_path}/lists")
    recs = spark.read.parquet(f"{tmp_path}/lists")
    measured = model.list_quality(recs, recs.where("rank = 2").select("user_id", "movie_id"), 20)
    plan = measured._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[user_id#\d+L, movie_id#\d+L\]", plan)
    row = measured.first()
    assert (row.n_users, row.hit_rate, row.mrr, row.coverage) == (200, 1.0, 0.5, 0.5)
