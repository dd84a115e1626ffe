"""Stopped jobs resume without losing or repeating rows."""

import datetime as dt

from pyspark.sql import functions as F

from reelflow.operators import cleaning
from reelflow.operators import crawl as C
from reelflow.plans import crawling, ingest, recommender
from reelflow.sources import versions


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_crawl_resumes_from_committed_levels(spark, sf001, tmp_path):
    seeds = spark.read.parquet(f"{sf001}/crawl_seeds.parquet")
    store = crawling.PageStore(spark, sf001, str(tmp_path / "store"))
    edges = store.strict_edges()
    fresh = _rows(C.run_crawl(C.seed_frontier(seeds), edges, str(tmp_path / "fresh")))
    # A run that stopped after level 0 was written and recorded.
    stopped = str(tmp_path / "stopped")
    versions.commit_version(spark, f"{stopped}/levels", 0,
                            C.seed_frontier(seeds).select("crawl_id", "d", "k1", "k2", "url"))
    resumed = _rows(C.run_crawl(C.seed_frontier(seeds), edges, stopped))
    assert resumed == fresh
    again = _rows(C.run_crawl(C.seed_frontier(seeds), edges, stopped))
    assert again == fresh


def test_recommendation_lists_resume_without_duplicates(spark, tmp_path):
    users = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(40)],
                                  "id bigint, features array<double>")
    items = spark.createDataFrame([(j, [1.0, float(j % 5)]) for j in range(12)],
                                  "id bigint, features array<double>")
    out = str(tmp_path / "lists")
    first = recommender.publish_recommendation_lists(spark, users, items, out, k=3, n_slices=4)
    second = recommender.publish_recommendation_lists(spark, users, items, out, k=3, n_slices=4)
    assert first.count() == second.count() == 40
    assert second.select("user_id").distinct().count() == 40
    assert all(len(r.recs) == 3 for r in second.collect())


def test_versions_never_replace_a_committed_folder(spark, tmp_path):
    root = str(tmp_path / "t")
    versions.commit_version(spark, root, 0, spark.createDataFrame([(1,)], "x int"))
    versions.commit_version(spark, root, 0, spark.createDataFrame([(2,)], "x int"))
    paths = versions.committed_paths(spark, root)
    assert [r.x for r in versions.read_version(spark, root, 0).collect()] == [2]
    assert len(list((tmp_path / "t" / "v=0").iterdir())) == 2 and len(paths) == 1


def test_merge_resumes_after_the_last_merged_batch(spark, sf001, tmp_path):
    base = tmp_path / "tables"
    incoming = spark.read.parquet(f"{sf001}/incoming_ratings.parquet")
    top = incoming.agg(F.max("batch_no")).first()[0]
    spark.read.parquet(f"{sf001}/ratings.parquet").write.parquet(str(base / "ratings.parquet"))
    spark.read.parquet(f"{sf001}/movies.parquet").write.parquet(str(base / "movies.parquet"))
    # First delivery: only the early batches have arrived.
    incoming.where(F.col("batch_no") <= top // 2).write.parquet(str(base / "incoming_ratings.parquet"))
    out = str(tmp_path / "store")
    ingest.merge_incoming(spark, str(base), out)
    assert versions.last_version(spark, f"{out}/store") == top // 2
    # Later delivery: the full table; the rerun merges only the new batches.
    incoming.write.mode("append").parquet(str(base / "incoming_ratings.parquet"))
    resumed = _rows(ingest.merge_incoming(spark, str(base), out))
    assert versions.last_version(spark, f"{out}/store") == top
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    once = cleaning.merge_ratings(spark.read.parquet(f"{sf001}/ratings.parquet"), incoming, movies)
    assert resumed == _rows(once)
