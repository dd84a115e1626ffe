"""What became of pages that were fetched more than once: moves to another address, and changes of their links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.urls import fetch_key
from reelflow.operators import crawl as C
from reelflow.operators import links as L
from reelflow.operators.membership import probably_among
from reelflow.sources import versions


def latest_answers(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """The latest answer to each URL, fragment ignored: ``fetch_key, status, moved, url, location``.

    Of answers at the same moment a redirect counts, then the one with the higher id.
    """
    key = fetch_key(F.col("url")).alias("fetch_key")
    both = (redirects.select(key, "fetched_at", F.lit(True).alias("moved"), F.col("redirect_id").alias("id"), "status", "url", "location")
            .unionByName(pages.select(key, "fetched_at", F.lit(False).alias("moved"), F.col("page_id").alias("id"), "status"),
                         allowMissingColumns=True))
    latest = F.max_by(F.struct("status", "moved", "url", "location"), F.struct("fetched_at", "moved", "id"))
    return both.groupBy("fetch_key").agg(latest.alias("a")).select("fetch_key", "a.*")


def moved_urls(pages: DataFrame, redirects: DataFrame, work_dir: str) -> DataFrame:
    """Where each redirected URL leads in the end: ``fetch_key, final_url, hops, outcome``.

    Every round each URL takes over the way of the URL that it has reached, which
    doubles the ways known: one of n redirects takes about log2(n) rounds. A
    way that has not ended by then runs in a circle.
    """
    spark = pages.sparkSession
    answers = versions.materialise(spark, f"{work_dir}/answers", latest_answers(pages, redirects))
    first = answers.where("moved")
    target = L.resolve_links(first.where("trim(location) <> ''").select(
        F.lit(0).alias("page_id"), F.lit(0).alias("pos"), F.col("url").alias("src_url"), F.col("location").alias("href"), "fetch_key"), keep=("fetch_key",)).select("fetch_key", fetch_key(F.col("dst_url")).alias("at"))
    ways = versions.materialise(spark, f"{work_dir}/ways_0", first.select("fetch_key").join(target, "fetch_key", "left")
                                .withColumn("hops", F.lit(1).cast("long")))
    n, known = ways.count(), 1
    open_ways = True
    while open_ways and known <= n:
        further = ways.select(F.col("fetch_key").alias("at"), F.col("at").alias("to"), F.col("hops").alias("more"), F.lit(True).alias("goes_on"))
        known *= 2
        ways = versions.materialise(spark, f"{work_dir}/ways_{known}", ways.select("fetch_key", "at", "hops").join(further, "at", "left").select(
            "fetch_key", F.when(F.col("goes_on"), F.col("to")).otherwise(F.col("at")).alias("at"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"), F.coalesce("goes_on", F.lit(False)).alias("goes_on")))
        open_ways = ways.where("goes_on").limit(1).count() > 0
    ends = answers.select(F.col("fetch_key").alias("at"), "status", "moved")
    status = (F.when(F.col("moved").isNull(), "not_found").when(F.col("status").isNull(), "timeout")
              .when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string"))).otherwise("ok"))
    outcome = F.when(F.col("at").isNull(), "bad_location").when(F.col("moved"), "loop").otherwise(status)
    ended = F.col("at").isNotNull() & ~F.coalesce("moved", F.lit(False))
    return versions.materialise(spark, f"{work_dir}/moved", ways.join(ends, "at", "left").select(
        "fetch_key", F.when(ended, F.col("at")).alias("final_url"), F.when(ended, F.col("hops")).cast("int").alias("hops"),
        outcome.alias("outcome")))


def moved_links(resolved: DataFrame, moved: DataFrame) -> DataFrame:
    """The web links whose target has moved: ``page_id, pos, dst_url, final_url, hops, outcome``."""
    web = resolved.where(F.col("error").isNull() & F.lower("dst_url").rlike("^https?:")).select(
        "page_id", "pos", "dst_url", fetch_key(F.col("dst_url")).alias("fetch_key"))
    return web.join(moved, "fetch_key").select("page_id", "pos", "dst_url", "final_url", "hops", "outcome")


def page_changes(pages: DataFrame, work_dir: str) -> DataFrame:
    """Each fetch of a URL compared with the one before: ``page_id, prev_page_id,
    error_before, error_after, n_added, n_removed, n_kept``.

    Only fetches that have a neighbour are parsed, where they are read. The
    links that came and went are written below ``work_dir``. Counts are null
    unless both fetches gave a page.
    """
    spark = pages.sparkSession
    in_order = Window.partitionBy("fetch_key").orderBy("fetched_at", "page_id")
    error = C.fetch_error(F.col("status"), F.col("content_type")).alias("error")
    before = F.lag(F.struct("page_id", "error")).over(in_order)
    steps = versions.materialise(spark, f"{work_dir}/steps", pages.select(fetch_key(F.col("url")).alias("fetch_key"), "fetched_at", "page_id", error)
                                 .withColumn("before", before).where(F.col("before").isNotNull()).select(
        "page_id", F.col("before.page_id").alias("prev_page_id"), F.col("before.error").alias("error_before"), F.col("error").alias("error_after")))
    both = steps.where("error_before IS NULL AND error_after IS NULL").select("page_id", "prev_page_id")
    sides = both.select(F.col("page_id").alias("id"), "page_id", "prev_page_id", F.lit(1).alias("side")).unionByName(
        both.select(F.col("prev_page_id").alias("id"), "page_id", "prev_page_id", F.lit(2).alias("side")))
    found = C.page_links(probably_among(pages, F.col("page_id"), sides.select("id"))).where(F.col("error").isNull())
    # 1: only in the later fetch, 2: only in the earlier, 3: in both.
    compared = (found.select(F.col("page_id").alias("id"), "dst_url").distinct().join(sides, "id")
                .groupBy("page_id", "prev_page_id", "dst_url").agg(F.sum("side").alias("side")))
    compared = versions.materialise(spark, f"{work_dir}/compared_links", compared)
    versions.materialise(spark, f"{work_dir}/changed_links", compared.where("side < 3").select(
        "page_id", "prev_page_id", "dst_url", F.when(F.col("side") == 1, "added").otherwise("removed").alias("change")))
    names = ("n_added", "n_removed", "n_kept")
    counts = compared.groupBy("page_id").agg(*(F.count(F.when(F.col("side") == i, 1)).alias(n) for i, n in enumerate(names, 1)))
    good = F.col("error_before").isNull() & F.col("error_after").isNull()
    return steps.join(counts, "page_id", "left").select(
        "page_id", "prev_page_id", "error_before", "error_after", *(F.when(good, F.coalesce(n, F.lit(0))).alias(n) for n in names))


# Reference SQL (DuckDB dialect) over the table ``web_pages``: the outcomes, links left out.
PAGE_OUTCOMES_SQL = """
SELECT page_id, prev_page_id, error_before, error_after FROM (
  SELECT page_id, error AS error_after, LAG(page_id) OVER w AS prev_page_id, LAG(error) OVER w AS error_before
  FROM (SELECT *, SPLIT_PART(url, '#', 1) AS fetch_key,
               CASE WHEN status IS NULL THEN 'timeout' WHEN status <> 200 THEN 'http_' || status
                    WHEN NOT STARTS_WITH(LOWER(COALESCE(content_type, '')), 'text/html') THEN 'not_html' END AS error
        FROM web_pages) p
  WINDOW w AS (PARTITION BY fetch_key ORDER BY fetched_at, page_id)) t
WHERE prev_page_id IS NOT NULL
"""
