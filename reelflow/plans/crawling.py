"""Link and crawl jobs over the stored web pages and the crawl requests.

Every job that needs links parses each latest page once, writes the resolved
link table under its work folder and reads it back, so later stages (several
crawl levels, reports) never re-run the HTML parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.urls import fetch_key
from reelflow.operators import crawl as C
from reelflow.operators import links as L
from reelflow.operators import refetches
from reelflow.session import job_dir
from reelflow.sources import versions
from reelflow.sources.tables import read_table


class PageStore:
    """Latest pages and their resolved links, materialised once per job."""

    def __init__(self, spark: SparkSession, base_dir: str, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir
        pages = read_table(spark, base_dir, "web_pages")
        # Page bodies are parsed where they are read; only headers and links are kept.
        self.latest = versions.materialise(spark, f"{work_dir}/latest", C.latest_pages(pages).drop("html"))
        self.resolved = versions.materialise(spark, f"{work_dir}/links", C.latest_links(pages))

    def _materialised(self, name: str, df: DataFrame) -> DataFrame:
        return versions.materialise(self.spark, f"{self.work_dir}/{name}", df)

    def outlinks(self) -> DataFrame:
        """Strict outlinks per fetch key, written once per job."""
        return self._materialised("outlinks", C.page_outlinks(self.latest, self.resolved))

    def strict_edges(self) -> DataFrame:
        """Edges of strictly successful pages, written once and reused by every level."""
        return self._materialised("strict_edges", C.strict_edges(self.outlinks()))

    def forgiving_edges(self) -> DataFrame:
        return self._materialised("forgiving_edges", C.forgiving_edges(self.latest, self.resolved))


def _pages(spark, base_dir):
    return read_table(spark, base_dir, "web_pages")


def _seeds(spark, base_dir):
    return read_table(spark, base_dir, "crawl_seeds")


def latest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest stored fetch of every URL (fragment ignored)."""
    return C.latest_pages(_pages(spark, base_dir))


def validate_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawl seeds normalised, with their first failed rule."""
    return C.validate_seeds(_seeds(spark, base_dir))


def crawl_rejected_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawl seeds that the crawl job turns away, each with its reason."""
    return C.rejected_seeds(_seeds(spark, base_dir))


def fetch_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seed's stored HTML body or an error value."""
    return C.fetch_pages(C.validate_seeds(_seeds(spark, base_dir)), _pages(spark, base_dir))


def extract_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The href of every anchor of every stored HTML page, in order."""
    return C.latest_anchors(_pages(spark, base_dir))


def resolve_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every extracted href resolved against its page, or an error value."""
    return C.latest_links(_pages(spark, base_dir))


def collect_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: all links in order, or the first error."""
    return L.collect_strict(resolve_links(spark, base_dir))


def collect_forgiving(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: the good links in order and every error."""
    return L.collect_forgiving(resolve_links(spark, base_dir))


def page_outlinks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict outlinks of every stored URL, or its fetch or link error."""
    pages = _pages(spark, base_dir)
    return C.page_outlinks(C.latest_pages(pages), C.latest_links(pages))


def frontier_distinct(spark: SparkSession, base_dir: str, cap: int | None = C.DEFAULT_CAP) -> DataFrame:
    """Per crawl, the first ``cap`` distinct valid seeds in seed order."""
    level0 = C.seed_frontier(_seeds(spark, base_dir))
    return C.frontier_distinct(level0, cap).select(
        "crawl_id", "ord", F.col("k1").alias("seed_pos"), "url")


def batch_outlinks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict outlinks of each crawl's first ten distinct valid seeds."""
    store = PageStore(spark, base_dir, out_dir or job_dir(spark, "batch_outlinks"))
    return _batch_outlinks(spark, base_dir, store)


def _batch_outlinks(spark, base_dir, store: PageStore) -> DataFrame:
    exp = C.frontier_distinct(C.seed_frontier(_seeds(spark, base_dir)), C.DEFAULT_CAP)
    out = store.outlinks().select(F.col("fetch_key").alias("_fk"), "links", "error")
    joined = exp.join(out, fetch_key(F.col("url")) == F.col("_fk"), "left")
    return joined.select("crawl_id", "ord", "url",
                         F.when(F.col("_fk").isNotNull(), F.col("links")).alias("links"),
                         F.when(F.col("_fk").isNull(), F.lit("not_found"))
                         .otherwise(F.col("error")).alias("error"))


def flatten_recover(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Concatenate the links of each crawl's successful seed pages in order;
    failed seed URLs are written with their error to ``<out>/rejects``."""
    out = out_dir or job_dir(spark, "flatten_recover")
    store = PageStore(spark, base_dir, out)
    batch = _batch_outlinks(spark, base_dir, store)
    versions.materialise(spark, f"{out}/batch", batch)
    batch = versions.read_version(spark, f"{out}/batch", 0)
    versions.materialise(spark, f"{out}/rejects", batch.where(F.col("error").isNotNull()).select("crawl_id", "ord", "url", "error"))
    flat = (batch.where(F.col("error").isNull())
            .select("crawl_id", "ord", F.posexplode("links").alias("k2", "url")))
    w = Window.partitionBy("crawl_id").orderBy("ord", "k2")
    return flat.select("crawl_id", (F.row_number().over(w) - 1).cast("int").alias("pos"), "url")


def crawl(spark: SparkSession, base_dir: str, out_dir: str | None = None,
          cap: int | None = C.DEFAULT_CAP) -> DataFrame:
    """Strict breadth-first crawl of every crawl to its requested depth."""
    out = out_dir or job_dir(spark, "crawl")
    store = PageStore(spark, base_dir, out)
    return C.run_crawl(C.seed_frontier(_seeds(spark, base_dir)), store.strict_edges(), out, cap)


def frontier_union(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seeds followed by their links: every crawl run to depth 2."""
    out = out_dir or job_dir(spark, "frontier_union")
    store = PageStore(spark, base_dir, out)
    level0 = C.seed_frontier(_seeds(spark, base_dir), depth=F.lit(2))
    return C.run_crawl(level0, store.strict_edges(), out)


def crawl_forgiving(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The capped crawl where a page's bad links are dropped, not fatal; the
    dropped links are written with page and error to ``<out>/bad_links``."""
    out = out_dir or job_dir(spark, "crawl_forgiving")
    store = PageStore(spark, base_dir, out)
    bad = (store.resolved.where(F.col("error").isNotNull())
           .join(store.latest.select("page_id", "url"), "page_id")
           .select("page_id", F.col("url").alias("page_url"), "pos", "href", "error"))
    versions.materialise(spark, f"{out}/bad_links", bad)
    return C.run_crawl(C.seed_frontier(_seeds(spark, base_dir)), store.forgiving_edges(), out)


def reachable_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every URL reachable from each crawl's seeds within its depth, with hop count."""
    out = out_dir or job_dir(spark, "reachable_pages")
    store = PageStore(spark, base_dir, out)
    return C.reachable(C.seed_frontier(_seeds(spark, base_dir)), store.strict_edges(), out)


def page_link_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page-to-page edges of the stored link graph with anchor counts."""
    pages = _pages(spark, base_dir)
    return C.page_link_edges(C.latest_pages(pages), C.latest_links(pages))


def dead_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid web links whose target is missing or failed when fetched."""
    pages = _pages(spark, base_dir)
    return C.dead_links(C.latest_pages(pages), C.latest_links(pages))


def site_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per web site its stored, failed and linked pages and its bad links; every
    invalid or dead link is written with page, position and reason to ``<out>/bad_links``."""
    out = out_dir or job_dir(spark, "site_report")
    store = PageStore(spark, base_dir, out)
    dead = versions.materialise(spark, f"{out}/dead_links", C.dead_links(store.latest, store.resolved))
    invalid = store.resolved.where(F.col("error").isNotNull()).select("page_id", "pos", F.col("href").alias("link"), F.col("error").alias("reason"))
    versions.materialise(spark, f"{out}/bad_links", invalid.unionByName(dead.select("page_id", "pos", F.col("dst_url").alias("link"), "reason")))
    return versions.materialise(spark, f"{out}/report", C.site_report(store.latest, store.resolved, dead))


def moved_links_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored link that leads to a moved page, with the address where that
    page is now; ``<out>/moved`` holds the same for every redirected URL."""
    out = out_dir or job_dir(spark, "moved_links")
    pages = _pages(spark, base_dir)
    moved = refetches.moved_urls(pages, read_table(spark, base_dir, "page_redirects"), out)
    return refetches.moved_links(C.latest_links(pages), moved)


def page_changes_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What changed each time a page was fetched again; every link that came or
    went is written with both page ids to ``<out>/changed_links``."""
    return refetches.page_changes(_pages(spark, base_dir), out_dir or job_dir(spark, "page_changes"))


def page_rank(spark: SparkSession, base_dir: str, out_dir: str | None = None, d: float = 0.85) -> DataFrame:
    """Importance of every stored page in the link graph."""
    out = out_dir or job_dir(spark, "page_rank")
    store = PageStore(spark, base_dir, out)
    return C.page_rank(store.latest, C.page_link_edges(store.latest, store.resolved), out, d)


def crawl_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
              seeds: DataFrame | None = None) -> DataFrame:
    """Validate seeds (rejects written), crawl every crawl over the page store
    (results written, levels checkpointed) and return one summary row per crawl."""
    out = out_dir or job_dir(spark, "crawl_job")
    seeds = seeds if seeds is not None else _seeds(spark, base_dir)
    validated = C.validate_seeds(seeds)
    versions.materialise(spark, f"{out}/rejected_seeds", C.rejected_seeds(seeds))
    store = PageStore(spark, base_dir, out)
    outl = store.outlinks()
    ok_keys = outl.where(F.col("error").isNull()).select("fetch_key")
    result = C.run_crawl(C.seed_frontier(seeds), C.strict_edges(outl), out, C.DEFAULT_CAP, ok_keys)
    versions.materialise(spark, f"{out}/results", result)
    result = versions.read_version(spark, f"{out}/results", 0)
    per_seed = (seeds.join(validated.select("seed_id", "error"), "seed_id")
                .groupBy("crawl_id")
                .agg(F.count(F.lit(1)).cast("int").alias("n_seeds"),
                     F.count("error").cast("int").alias("n_bad_seeds"),
                     F.coalesce(F.max("max_depth"), F.lit(C.DEFAULT_DEPTH)).cast("int").alias("depth")))
    per_result = result.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_urls"),
                                                F.count_distinct("url").alias("n_distinct"))
    expanded = versions.read_all(spark, f"{out}/expanded",
                                 "crawl_id bigint, level int, ord int, url string, ok boolean")
    failed = (expanded.where(~F.col("ok")).groupBy("crawl_id")
              .agg(F.count_distinct("url").alias("n_failed")))
    summary = (per_seed.join(per_result, "crawl_id", "left").join(failed, "crawl_id", "left")
               .select("crawl_id", "n_seeds", "n_bad_seeds", "depth",
                       F.coalesce("n_urls", F.lit(0)).cast("bigint").alias("n_urls"),
                       F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                       F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed")))
    versions.materialise(spark, f"{out}/summary", summary)
    return versions.read_version(spark, f"{out}/summary", 0)


def extract_links_tree_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links of every stored HTML page after repairing badly nested and
    unclosed tags, with each anchor's depth and parent element."""
    return C.latest_anchors(_pages(spark, base_dir), L.extract_links_tree)
