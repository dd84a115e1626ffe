"""Inputs that once stopped a load or changed a link; all rows are made up for the tests."""
from reelflow.operators import links, model
from reelflow.plans import exploration, recommender
from reelflow.sources import csv_io


def test_ids_that_are_no_numbers_are_quarantined(spark, tmp_path):
    (tmp_path / "r.csv").write_text("userId,movieId,rating,timestamp\n-,1,4.0,10\n1,99999999999999999999,4.0,10\n1,2,3.5,10\n")
    rows, bad = csv_io.read_ratings_csv(spark, str(tmp_path / "r.csv"))
    assert [(r.user_id, r.movie_id) for r in rows.collect()] == [(1, 2)]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3]


def test_a_title_may_hold_a_line_break(spark, tmp_path):
    movies = spark.createDataFrame([(1, 'Two\nlines, "quoted"', "Drama"), (2, "Plain", None)], "movie_id long, title string, genres string")
    csv_io.write_movies_csv(movies, str(tmp_path / "m"))
    assert sorted(csv_io.read_movies_csv(spark, str(tmp_path / "m")).collect()) == sorted(movies.collect())


def test_attribute_references_follow_html():
    page = '<a href="/s?a=1&region=us&section=2&amp;copy=3&copy=4">x</a><a href="/&copy;&reg x&notit;">y</a>'
    assert links.anchor_hrefs(page) == ["/s?a=1&region=us&section=2&copy=3&copy=4", "/©® x&notit;"]


def test_a_trailing_line_feed_is_no_user_id(spark):
    requests = spark.createDataFrame([(1, "5\n", None), (2, "5", None)], "request_id long, user_ref string, genre string")
    known = spark.createDataFrame([(5,)], "user_id long")
    errors = {r.request_id: r.error for r in recommender.parse_requests(requests, known).collect()}
    assert errors == {1: "bad_user_ref", 2: None}


def test_blocks_do_not_follow_the_cluster():
    assert model.als_estimator().getNumUserBlocks() == model.als_estimator().getNumItemBlocks() == model.ALS_BLOCKS


def test_a_job_runs_again_in_its_folder(spark, sf0001, tmp_path):
    first = exploration.ratings_exploration_job(spark, sf0001, out_dir=str(tmp_path)).collect()
    assert exploration.ratings_exploration_job(spark, sf0001, out_dir=str(tmp_path)).collect() == first
