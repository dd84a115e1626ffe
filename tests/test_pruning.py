"""Work that is left out must not change results: pruned scoring, filtered page reads, crawl positions without a sort."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.operators import crawl as C
from reelflow.operators.membership import probably_among
from reelflow.operators.topk import top_k
from reelflow.plans import crawling
from reelflow.sources.tables import read_table
from test_plans import plan


def _factors(spark, rng, n, name, schema="array<double>"):
    # Lengths differ much, as those of rarely and often rated titles do; some vectors occur twice.
    vectors = rng.normal(size=(n, 5)) * rng.lognormal(sigma=1.2, size=(n, 1))
    vectors[n // 2:n // 2 + 20] = vectors[:20]
    rows = [(i * 3, v.tolist()) for i, v in enumerate(vectors)]
    return rows, spark.createDataFrame(rows, f"{name} long, features {schema}")


@pytest.mark.parametrize("block_rows", [5000, 700])
def test_pruned_lists_equal_all_pairs(spark, block_rows):
    rng = np.random.default_rng(2)
    queries, q = _factors(spark, rng, 300, "qid")
    titles, c = _factors(spark, rng, 2000, "cid")
    seen = {(qid, titles[j][0]) for qid, _ in queries for j in rng.integers(0, 40, 15)}
    scored = spark.sparkContext.accumulator(0)
    got = top_k(q, c, 10, exclude=spark.createDataFrame(sorted(seen), "qid long, cid long"),
                block_rows=block_rows, scored=scored).collect()
    scores = np.array([v for _, v in queries]) @ np.array([v for _, v in titles]).T
    for (qid, _), row in zip(queries, scores):
        best = sorted(((-s, cid) for s, (cid, _) in zip(row, titles) if (qid, cid) not in seen))[:10]
        mine = sorted((r for r in got if r.qid == qid), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], [-s for s, _ in best])
        assert {r.cid for r in mine} == {cid for _, cid in best} or np.isclose(best[-1][0], best[-2][0])
    assert 0 < scored.value < 0.7 * scores.size


def test_ties_go_to_lower_ids_across_stretches(spark):
    # All scores are equal, so nothing can be pruned and the ids decide.
    c = spark.createDataFrame([(i, [1.0]) for i in range(3000, 0, -1)], "cid long, features array<double>")
    q = spark.createDataFrame([(1, [2.0]), (2, [0.0])], "qid long, features array<double>")
    got = sorted((r.qid, r.rank, r.cid) for r in top_k(q, c, 3).collect())
    assert got == [(qid, r, r) for qid in (1, 2) for r in (1, 2, 3)]


def test_filter_keeps_all_wanted_rows_and_drops_most_others(spark):
    rows = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"), "id").unionByName(
        spark.createDataFrame([(None, 1)], "key string, id long"))
    wanted = rows.where("id % 100 = 0").select("key").unionByName(spark.createDataFrame([(None,)], "key string"))
    kept = {r.id for r in probably_among(rows, F.col("key"), wanted, words=1000).collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 400
    assert probably_among(rows, F.col("key"), wanted.limit(0)).count() == 0


def test_only_bodies_of_wanted_pages_are_shuffled(spark, sf001):
    pages = read_table(spark, sf001, "web_pages")
    seeds = C.validate_seeds(read_table(spark, sf001, "crawl_seeds").where("crawl_id < 3"))
    text = plan(C.fetch_pages(seeds, pages))
    scans = text[text.index("\n(1) "):]
    filtered = scans.index("_bits")
    assert "html" not in "".join(part for part in scans[:filtered].split("\n\n") if " Exchange" in part)
    assert crawling.fetch_pages(spark, sf001).count() == read_table(spark, sf001, "crawl_seeds").count()


def test_positions_of_a_capped_crawl_need_no_range_sort(spark):
    rows = [(1, 0, 3, 0, "a"), (1, 0, 2500, 0, "b"), (1, 0, 2501, 0, "a"), (1, 1, 0, 0, "c"), (1, 1, 0, 1, "c"), (1, 1, 2, 0, "d"),
            (1, 2, 9, 0, "e"), (2, 0, 0, 0, "f")]
    levels = spark.createDataFrame(rows, "crawl_id long, level int, k1 int, k2 int, url string")
    numbered = C.number_levels(levels)
    assert "rangepartitioning" not in plan(numbered)
    expected = [(1, i, r[1], r[4]) for i, r in enumerate(rows[:7])] + [(2, 0, 0, "f")]
    assert sorted(map(tuple, numbered.collect())) == expected
    assert sorted(map(tuple, C.number_levels(levels, capped=False).collect())) == expected


def test_short_candidates_in_other_blocks_are_left_out(spark):
    """Queries that the longest candidates settle never meet the other blocks."""
    queries = spark.range(50).selectExpr("id AS qid", "array(1.0D, 0.5D) AS features")
    candidates = spark.range(2000).selectExpr("id AS cid", "array(if(id < 60, 100.0D + id, 1.0D), 0.5D) AS features")
    scored = spark.sparkContext.accumulator(0)
    best = top_k(queries, candidates, 3, block_rows=100, scored=scored).collect()
    assert {(r.rank, r.cid) for r in best} == {(1, 59), (2, 58), (3, 57)} and len(best) == 150
    assert scored.value <= 50 * 100


@pytest.mark.parametrize("cosine", [False, True])
def test_scores_that_differ_beyond_single_precision_are_ordered(spark, cosine):
    # The best candidates come last by id and differ by a billionth, which single precision can't tell apart.
    angles = [1e-4 * np.sqrt(1 + i * 1e-3) if i < 40 else 0.5 + i * 1e-4 for i in range(3000)]
    candidates = [(3000 - i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)]
    queries = spark.range(3).selectExpr("id AS qid", "array(id + 1.0D, 0.0D) AS features")
    best = top_k(queries, spark.createDataFrame(candidates, "cid long, features array<double>"), 10, cosine=cosine).collect()
    assert sorted((r.qid, r.rank, r.cid) for r in best) == [(q, i + 1, 3000 - i) for q in range(3) for i in range(10)]


@pytest.mark.parametrize("cosine", [False, True])
def test_a_broken_vector_takes_no_place_in_a_list(spark, cosine):
    candidates = [(i, [1.0, i / 1000]) for i in range(1000)] + [(5000, [float("inf"), 1.0]), (5001, [float("nan"), 1.0])]
    queries = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "qid long, features array<float>")
    best = top_k(queries, spark.createDataFrame(candidates, "cid long, features array<float>"), 3, cosine=cosine).collect()
    assert sorted((r.qid, r.rank) for r in best) == [(q, rank) for q in (1, 2) for rank in (1, 2, 3)]
    assert [r.cid for r in sorted(best, key=lambda r: r.rank) if r.qid == 2] == [999, 998, 997]
