import pytest

from oracle import assert_same
from reelflow.operators import explore
from reelflow.plans import exploration, recommender
from reelflow.sources.views import recs_from_rows


def test_sql_over_views_matches(spark, sf001):
    assert_same(exploration.sql_over_views(spark, sf001), explore.MOVIE_STATS_TITLED_SQL, sf001)


def test_cast_rating_matches(spark, sf001):
    assert_same(exploration.cast_rating(spark, sf001), explore.RATING_UNITS_SQL, sf001)


def test_recs_from_rows_typed_and_non_null(spark):
    df = recs_from_rows(spark, [(10, 4), (20, 3.5)])
    assert [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields] == [
        ("movie_id", "bigint", False), ("score", "double", False)]
    assert sorted(tuple(r) for r in df.collect()) == [(10, 4.0), (20, 3.5)]
    with pytest.raises(TypeError):
        recs_from_rows(spark, [(None, 1.0)])


def test_pipeline_reply_for_one_user(spark, sf0001, tmp_path):
    reply = recommender.recommend_pipeline(spark, sf0001, out_dir=str(tmp_path / "p")).collect()
    assert len(reply) == 1
    lines = reply[0].report.split("\n")
    assert lines[0] == f"For user {reply[0].user_id} , we have recommended 10 new movies for you. "
    assert 1 <= len(lines) - 1 <= 10
