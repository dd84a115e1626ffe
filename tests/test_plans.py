"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from reelflow.operators import crawl as C
from reelflow.plans import crawling, exploration, recommender
from reelflow.sources.tables import read_table

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapCoGroupsInPandas",
                 "FlatMapGroupsInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def details(df) -> str:
    """The per-node section of a formatted plan, nodes in scan-first order."""
    text = plan(df)
    return text[text.index("\n(1) "):]


def test_single_user_filter_reaches_the_scan(spark, sf001):
    text = plan(exploration.filter_user_ratings(spark, sf001, user_id=290))
    assert "EqualTo(user_id,290)" in text and "GreaterThan(rating,4.0)" in text
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in text


def test_top_n_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in plan(exploration.most_rated_movies(spark, sf001))
    assert "TakeOrderedAndProject" in plan(exploration.most_active_users(spark, sf001))
    assert "TakeOrderedAndProject" in plan(exploration.ratings_preview(spark, sf001))


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    text = details(exploration.movie_stats(spark, sf001))
    assert "partial_max" in text[:text.index(") Exchange")]
    text = details(recommender.current_ratings(spark, sf001))
    assert "partial_max_by" in text[:text.index(") Exchange")]


def test_catalog_joins_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(exploration.movie_stats_titled(spark, sf001))
    assert "BroadcastHashJoin" in plan(recommender.current_ratings(spark, sf001))


def test_relational_jobs_stay_in_the_jvm(spark, sf001):
    for df in (exploration.movie_stats_titled(spark, sf001), exploration.rating_quarantine(spark, sf001),
               recommender.train_test_split(spark, sf001), exploration.genre_popularity(spark, sf001),
               crawling.validate_seeds(spark, sf001), crawling.latest_pages(spark, sf001)):
        text = plan(df)
        assert not any(stage in text for stage in PYTHON_STAGES), text


def test_crawl_cap_is_a_partial_group_limit(spark, sf001):
    text = plan(crawling.frontier_distinct(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_latest_pages_never_aggregates_page_bodies(spark, sf001):
    text = plan(C.latest_pages(read_table(spark, sf001, "web_pages")))
    for line in text.splitlines():
        if line.startswith("Functions") or line.startswith("Keys"):
            assert "html" not in line
    assert "LeftAnti" in text
