"""Ratings over time, pages fetched again, and stores that are updated in place."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, normalise, spark_rows
from reelflow.functions.urls import resolve_link
from reelflow.operators import cleaning, model, rating_history, refetches
from reelflow.plans import crawling, history, ingest, recommender
from reelflow.sources import buckets
from reelflow.sources.tables import read_table, read_tables
from test_crawl_bruteforce import _fetch_error, _key


def test_history_equals_sql_and_gives_back_every_moment(spark, sf001, tmp_path):
    found = history.rating_history_job(spark, sf001, str(tmp_path))
    assert_same(found, rating_history.RATING_HISTORY_SQL, sf001)
    ratings, incoming, movies = read_tables(spark, sf001, "ratings", "incoming_ratings", "movies")
    for moment in (dt.datetime(2021, 5, 1), dt.datetime(2100, 1, 1)):
        known = F.col("ingested_at") <= F.lit(moment).cast("timestamp_ntz")
        merged = cleaning.merge_ratings(ratings.where(known), incoming.where(known), movies).drop("origin")
        assert normalise(spark_rows(rating_history.ratings_as_of(found, moment))) == normalise(spark_rows(merged))


def test_retention_equals_sql(spark, sf001):
    assert_same(history.rater_retention_job(spark, sf001), rating_history.RATER_RETENTION_SQL, sf001)


def test_merge_rewrites_only_buckets_that_received_rows(spark, tmp_path):
    root, schema = str(tmp_path / "store"), "user_id long, n long"
    rows = lambda pairs: spark.createDataFrame(pairs, schema)
    add = lambda old, new: old.unionByName(new).groupBy("user_id").agg(F.sum("n").alias("n"))
    files = lambda: {f for f in buckets.read(spark, root, schema).inputFiles()}
    buckets.write(spark, root, 0, rows([(i, 1) for i in range(500)]), "user_id", 16)
    before = files()
    buckets.merge(spark, root, 1, rows([(3, 5), (3, 1), (1000, 2)]), "user_id", add)
    after = files()
    assert len(before - after) <= 2 and len(before & after) >= 14
    expected = {**{i: 1 for i in range(500)}, 3: 7, 1000: 2}
    assert dict(map(tuple, buckets.read(spark, root, schema).collect())) == expected
    buckets.merge(spark, root, 2, rows([]), "user_id", add)
    assert files() == after


def test_store_that_starts_empty(spark, tmp_path):
    root, schema = str(tmp_path / "store"), "user_id long, n long"
    buckets.write(spark, root, 0, spark.createDataFrame([], schema), "user_id", 4)
    assert buckets.read(spark, root, schema).count() == 0
    buckets.merge(spark, root, 1, spark.createDataFrame([(1, 2)], schema), "user_id", lambda old, new: old.unionByName(new))
    assert [tuple(r) for r in buckets.read(spark, root, schema).collect()] == [(1, 2)]


def test_users_get_the_least_squares_solution(spark, sf001, tmp_path):
    movies = read_table(spark, sf001, "movies")
    titles = movies.select(F.col("movie_id").alias("id"), F.array(
        F.sin("movie_id"), F.cos("movie_id"), F.lit(1.0)).cast("array<float>").alias("features")).where("id % 7 <> 0")
    stored = spark.createDataFrame([(-1, [1.0, 2.0, 3.0])], "id long, features array<float>")
    updated = recommender.update_user_factors(spark, sf001, titles, stored, str(tmp_path)).collect()
    merged = defaultdict(list)
    new = set()
    for r in ingest.merge_incoming(spark, sf001, str(tmp_path / "store")).collect():
        merged[r.user_id].append(r)
    base = {r.user_id for r in recommender.current_ratings(spark, sf001).select("user_id").distinct().collect()}
    vectors = {r.id: np.array(r.features) for r in titles.collect()}
    want = {}
    for user, rows in merged.items():
        rated = [(r.rating, vectors[r.movie_id]) for r in rows if r.movie_id in vectors]
        if rated and any(r.origin == "incoming" for r in rows):
            v, r = np.array([x for _, x in rated]), np.array([x for x, _ in rated])
            # The penalty as further rows of an ordinary least-squares problem.
            v = np.vstack([v, np.sqrt(0.1 * len(r)) * np.eye(3)])
            want[user] = (user not in base, len(r), np.linalg.lstsq(v, np.r_[r, np.zeros(3)], rcond=None)[0])
    assert {r.id for r in updated} == set(want) and want
    for r in updated:
        assert (r.is_new, r.n_ratings) == want[r.id][:2] and np.allclose(r.features, want[r.id][2])
    served = spark.read.parquet(*map(str, (tmp_path / "users" / "v=0").iterdir()))
    assert served.count() == len(want) + 1 and served.where("id = -1").first().features == [1.0, 2.0, 3.0]


@pytest.fixture(scope="module")
def answers(spark, sf001):
    latest = {}
    rows = [(r.fetched_at, 1, r.redirect_id, r) for r in read_table(spark, sf001, "page_redirects").collect()]
    rows += [(r.fetched_at, 0, r.page_id, r) for r in read_table(spark, sf001, "web_pages").drop("html").collect()]
    for row in rows:
        latest[_key(row[3].url)] = max(latest.get(_key(row[3].url), row), row, key=lambda x: x[:3])
    return latest


def _follow(answers, key):
    passed = []
    while key in answers and answers[key][1]:
        if key in passed:
            return None, None, "loop"
        passed.append(key)
        answer = answers[key][3]
        target = resolve_link(answer.url, answer.location)[0] if (answer.location or "").strip() else None
        if target is None:
            return None, None, "bad_location"
        key = _key(target)
    if key not in answers:
        return key, len(passed), "not_found"
    status = answers[key][3].status
    return key, len(passed), "timeout" if status is None else "ok" if status == 200 else f"http_{status}"


def test_moved_links_match_python(spark, sf001, answers, tmp_path):
    got = {(r.page_id, r.pos): tuple(r)[2:] for r in crawling.moved_links_job(spark, sf001, str(tmp_path)).collect()}
    want = {}
    for r in crawling.resolve_links(spark, sf001).where("error IS NULL").collect():
        key = _key(r.dst_url)
        if r.dst_url.lower().startswith(("http:", "https:")) and key in answers and answers[key][1]:
            want[r.page_id, r.pos] = (r.dst_url, *_follow(answers, key))
    assert got == want and len({w[-1] for w in want.values()}) > 2


def test_ways_of_any_length_and_circles(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    url = "http://a.example/{}".format
    moves = [(i, url(i), t, 301, url(i + 1)) for i in range(100)]
    moves += [(200, url(200), t, 302, "201#x"), (201, url(201), t, 302, "/200"), (202, url(202), t, 302, "200"), (203, url(203), t, 301, "203"),
              (204, url(204), t, 301, None), (205, url(205), t, 301, url(204))]
    redirects = spark.createDataFrame(moves, "redirect_id long, url string, fetched_at timestamp_ntz, status int, location string")
    pages = spark.createDataFrame([(1, url(100), t, 200), (2, url(7), t - dt.timedelta(1), 200)],
                                  "page_id long, url string, fetched_at timestamp_ntz, status int")
    got = {r.fetch_key.rsplit("/")[-1]: tuple(r)[1:] for r in refetches.moved_urls(pages, redirects, str(tmp_path)).collect()}
    assert got == {**{str(i): (url(100), 100 - i, "ok") for i in range(100)}, **{str(i): (None, None, "loop") for i in range(200, 204)},
                   "204": (None, None, "bad_location"), "205": (None, None, "bad_location")}


def test_page_changes_match_python(spark, sf001, tmp_path):
    got = crawling.page_changes_job(spark, sf001, str(tmp_path))
    assert_same(got.select("page_id", "prev_page_id", "error_before", "error_after"), refetches.PAGE_OUTCOMES_SQL, sf001)
    from reelflow.operators import crawl
    pages = read_table(spark, sf001, "web_pages")
    links = defaultdict(set)
    for r in crawl.page_links(pages).where("error IS NULL").collect():
        links[r.page_id].add(r.dst_url)
    changed = spark.read.parquet(*map(str, (tmp_path / "changed_links" / "v=0").iterdir())).collect()
    for r in got.collect():
        counts = (r.n_added, r.n_removed, r.n_kept)
        if r.error_before or r.error_after:
            assert counts == (None, None, None)
        else:
            old, new = links[r.prev_page_id], links[r.page_id]
            assert counts == (len(new - old), len(old - new), len(old & new))
            assert {c.dst_url for c in changed if c.page_id == r.page_id and c.change == "added"} == new - old
