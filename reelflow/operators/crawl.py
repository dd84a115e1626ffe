"""Crawling over the stored page snapshot.

A crawl never touches the network: fetching a URL means looking up its fetch
key (the URL without fragment) in ``latest_pages``, the latest stored fetch of
each key. Crawls run breadth first, one distributed round per level for all
crawls at once; nothing is collected to the Spark driver.

Order inside a crawl is carried by two integers per row: ``k1`` (the 0-based
position of the expanded parent among its level's expanded URLs, or the seed
position on level 0) and ``k2`` (the link position inside that parent). Their
lexicographic order is the breadth-first order, so no global sort is needed;
the per-level cap of expanded URLs is a per-crawl ``row_number`` limit, which
Spark evaluates with a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.urls import fetch_key, normalise_seed, seed_error
from reelflow.operators import links as L
from reelflow.operators.membership import probably_among
from reelflow.operators.ranking import rank_within
from reelflow.sources import versions

DEFAULT_DEPTH = 2
DEFAULT_CAP = 10


# Page store ----------------------------------------------------------------

def superseded_pages(pages: DataFrame) -> DataFrame:
    """Ids of the fetches that a later one of the same key replaces (ties to the
    higher page_id). Only (key, time, id) are shuffled."""
    slim = pages.select(fetch_key(F.col("url")).alias("fetch_key"), "fetched_at", "page_id")
    winners = (slim.groupBy("fetch_key")
               .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("_win"),
                    F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1))
    return slim.join(winners, "fetch_key").where(F.col("page_id") != F.col("_win")).select("page_id")


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per fetch key: the latest fetch.

    Superseded fetches are a small share of the store, so AQE can broadcast
    them from their measured size. Where page bodies are only parsed for links,
    use ``latest_links``, which moves none of them at any size.
    """
    return (pages.withColumn("fetch_key", fetch_key(F.col("url")))
            .join(superseded_pages(pages), "page_id", "left_anti")
            .select("fetch_key", "page_id", "url", "fetched_at", "status", "content_type", "html"))


def fetch_error(status: Column, content_type: Column) -> Column:
    """Why a stored fetch gives no page: 'timeout', 'http_<status>', 'not_html'; null if fine."""
    html = F.lower(F.coalesce(content_type, F.lit(""))).startswith("text/html")
    return (F.when(status.isNull(), F.lit("timeout"))
            .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
            .when(~html, F.lit("not_html")))


def html_pages(latest: DataFrame) -> DataFrame:
    """Latest fetches that hold an HTML page (status 200, HTML content type)."""
    return latest.where(fetch_error(F.col("status"), F.col("content_type")).isNull())


def page_links(latest: DataFrame) -> DataFrame:
    """Resolved links of every HTML page: ``page_id, pos, href, dst_url, error``."""
    return L.resolve_links(L.extract_links(html_pages(latest)))


def latest_anchors(pages: DataFrame, extract=L.extract_links) -> DataFrame:
    """The anchors of the latest fetches of ``pages``. All pages are parsed
    where they are read and the anchors of superseded ones dropped afterwards, so
    that links are shuffled, never page bodies."""
    return extract(html_pages(pages)).join(superseded_pages(pages), "page_id", "left_anti")


def latest_links(pages: DataFrame) -> DataFrame:
    """``page_links`` of the latest fetches of ``pages``."""
    return L.resolve_links(latest_anchors(pages))


def page_outlinks(latest: DataFrame, resolved: DataFrame) -> DataFrame:
    """Strict outlinks per fetch key: all links in order, or the first error.

    Failed fetches carry their fetch error; a page without anchors has an
    empty list.
    """
    strict = L.collect_strict(resolved)
    pages = latest.select("fetch_key", "page_id",
                          fetch_error(F.col("status"), F.col("content_type")).alias("_ferr"))
    joined = pages.join(strict, "page_id", "left")
    empty = F.array().cast("array<string>")
    return joined.select(
        "fetch_key",
        F.when(F.col("_ferr").isNotNull(), F.lit(None).cast("array<string>"))
        .otherwise(F.when(F.col("error").isNotNull(), F.lit(None).cast("array<string>"))
                   .otherwise(F.coalesce("links", empty))).alias("links"),
        F.coalesce("_ferr", "error").alias("error"))


def strict_edges(outlinks: DataFrame) -> DataFrame:
    """``fetch_key, pos, dst_url`` for every link of a strictly successful page."""
    return (outlinks.where(F.col("error").isNull())
            .select("fetch_key", F.posexplode("links").alias("pos", "dst_url")))


def forgiving_edges(latest: DataFrame, resolved: DataFrame) -> DataFrame:
    """``fetch_key, pos, dst_url`` for every valid link of every HTML page;
    ``pos`` counts these links only."""
    keys = html_pages(latest).select("page_id", "fetch_key")
    return (L.collect_forgiving(resolved).join(keys, "page_id")
            .select("fetch_key", F.posexplode("links").alias("pos", "dst_url")))


# Seeds and frontiers -------------------------------------------------------

def validate_seeds(seeds: DataFrame) -> DataFrame:
    """Every seed row with its normalised URL and its first failed rule."""
    return seeds.select("seed_id", "crawl_id", "seed_pos",
                        normalise_seed(F.col("url")).alias("url"),
                        seed_error(F.col("url")).alias("error"))


def rejected_seeds(seeds: DataFrame) -> DataFrame:
    """Seeds that a crawl turns away, as they were typed, with their first failed rule."""
    return (seeds.select("seed_id", "crawl_id", "seed_pos", "url", seed_error(F.col("url")).alias("error"))
            .where(F.col("error").isNotNull()))


def fetch_pages(validated: DataFrame, pages: DataFrame) -> DataFrame:
    """Per seed: the stored HTML body or an error value.

    ``pages`` are all stored fetches. Those that no seed asks for are dropped
    where they are read, so their bodies are never moved.
    """
    wanted = validated.select(fetch_key(F.col("url")).alias("key"))
    pages = latest_pages(probably_among(pages, fetch_key(F.col("url")), wanted)).select("fetch_key", "html",
                          fetch_error(F.col("status"), F.col("content_type")).alias("_ferr"),
                          F.lit(True).alias("_found"))
    joined = validated.join(pages, fetch_key(F.col("url")) == F.col("fetch_key"), "left")
    err = (F.when(F.col("error").isNotNull(), F.col("error"))
           .when(F.col("_found").isNull(), F.lit("not_found"))
           .otherwise(F.col("_ferr")))
    return joined.select("seed_id", "url", F.when(err.isNull(), F.col("html")).alias("html"),
                         err.alias("error"))


def seed_frontier(seeds: DataFrame, depth: Column | None = None) -> DataFrame:
    """Level 0 of every crawl: valid normalised seeds, ``crawl_id, d, k1, k2, url``.

    ``d`` is the crawl's depth: ``depth`` when given, otherwise the crawl's
    ``max_depth`` (2 when null).
    """
    v = seeds.select("crawl_id", "seed_pos", "max_depth",
                     normalise_seed(F.col("url")).alias("url"), seed_error(F.col("url")).alias("error"))
    per_crawl = seeds.groupBy("crawl_id").agg(
        F.coalesce(F.max("max_depth"), F.lit(DEFAULT_DEPTH)).cast("int").alias("d"))
    if depth is not None:
        per_crawl = per_crawl.select("crawl_id", depth.cast("int").alias("d"))
    ok = v.where(F.col("error").isNull())
    return ok.join(per_crawl, "crawl_id").select(
        "crawl_id", "d", F.col("seed_pos").alias("k1"), F.lit(0).alias("k2"), "url")


def frontier_distinct(frontier: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """First occurrence of each distinct URL per crawl, in frontier order,
    limited to the first ``cap`` (all when None): ``crawl_id, d, ord, k1, k2, url``."""
    first = (frontier.groupBy("crawl_id", "url")
             .agg(F.min(F.struct("k1", "k2")).alias("_k"), F.max("d").alias("d"))
             .select("crawl_id", "d", "url", F.col("_k.k1").alias("k1"), F.col("_k.k2").alias("k2")))
    if cap is None:
        # No limit: number each crawl's frontier with the distributed ranking,
        # so a crawl of any size is spread over many tasks.
        ranked = rank_within(first, ["crawl_id"], [F.asc("k1"), F.asc("k2")], "ord")
        return ranked.select("crawl_id", "d", "ord", "k1", "k2", "url")
    w = Window.partitionBy("crawl_id").orderBy("k1", "k2")
    ranked = first.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= int(cap))
    return ranked.select("crawl_id", "d", (F.col("_rn") - 1).cast("int").alias("ord"),
                         "k1", "k2", "url")


def expand(expanded: DataFrame, edges: DataFrame) -> DataFrame:
    """The next level: links of the expanded pages, ``crawl_id, d, k1, k2, url``."""
    e = edges.select(F.col("fetch_key").alias("_fk"), F.col("pos").alias("k2"),
                     F.col("dst_url").alias("url"))
    return (expanded.select("crawl_id", "d", F.col("ord").alias("k1"),
                            fetch_key(F.col("url")).alias("_fk"))
            .join(e, "_fk").select("crawl_id", "d", "k1", "k2", "url"))


#: Seed positions that are numbered together.
SEED_STRETCH = 1000


def number_levels(levels: DataFrame, capped: bool = True) -> DataFrame:
    """Give every crawl row its 0-based position ``ord`` across levels.

    The links of one parent are counted from 0 already (``k2``), so a row's
    position is the number of rows on earlier levels and under earlier parents,
    plus its place under its own. With a cap, a crawl has few parents, and these
    sums need one small row for each. Seeds have no parent and are counted in
    stretches. Without a cap, rows are numbered by a distributed sort.
    """
    if not capped:
        numbered = rank_within(levels.select("crawl_id", "level", "k1", "k2", "url"), ["crawl_id"],
                               [F.asc("level"), F.asc("k1"), F.asc("k2")], "ord")
        return numbered.select("crawl_id", "ord", F.col("level").cast("int").alias("level"), "url")
    seeds, keys = F.col("level") == 0, ["crawl_id", "level", "part"]
    part = F.when(seeds, F.floor(F.col("k1") / SEED_STRETCH)).otherwise(F.col("k1")).cast("int")
    rows = levels.withColumn("part", part)
    before = Window.partitionBy("crawl_id").orderBy("level", "part")
    offsets = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
               .select(*keys, (F.sum("n").over(before) - F.col("n")).alias("offset")))
    in_stretch = F.row_number().over(Window.partitionBy("crawl_id", "part").orderBy("k1", "url")) - 1
    placed = (rows.where(seeds).withColumn("place", in_stretch)
              .unionByName(rows.where(~seeds).withColumn("place", F.col("k2"))))
    return placed.join(offsets, keys).select("crawl_id", (F.col("offset") + F.col("place")).cast("int").alias("ord"),
                                             F.col("level").cast("int").alias("level"), "url")


def run_crawl(level0: DataFrame, edges: DataFrame, work_dir: str, cap: int | None = DEFAULT_CAP,
              ok_keys: DataFrame | None = None) -> DataFrame:
    """Breadth-first crawl of every crawl in ``level0`` to its depth ``d``.

    Each finished level is written under ``work_dir/levels`` and recorded, so
    a stopped crawl resumes at the next level. When ``ok_keys`` (fetch keys of
    pages that succeed) is given, the expanded URLs of each level are written
    under ``work_dir/expanded`` with an ``ok`` flag.
    Returns ``crawl_id, ord, level, url``: F0 ++ F1 ++ ... ++ F(d-1).
    """
    spark = level0.sparkSession
    root = f"{work_dir}/levels"
    last = versions.last_version(spark, root)
    if last is None:
        current = versions.commit_version(spark, root, 0,
                                          level0.select("crawl_id", "d", "k1", "k2", "url"))
        last = 0
    else:
        current = versions.read_version(spark, root, last)
    max_d = versions.read_version(spark, root, 0).agg(F.max("d")).first()[0] or 0
    for i in range(last, max_d - 1):
        exp = frontier_distinct(current.where(F.col("d") > i + 1), cap)
        if ok_keys is not None:
            flagged = exp.join(ok_keys.select(F.col("fetch_key").alias("_fk"), F.lit(True).alias("ok")),
                               fetch_key(F.col("url")) == F.col("_fk"), "left")
            versions.commit_version(
                spark, f"{work_dir}/expanded", i,
                flagged.select("crawl_id", F.lit(i).alias("level"), "ord", "url",
                               F.coalesce("ok", F.lit(False)).alias("ok")))
        current = versions.commit_version(spark, root, i + 1, expand(exp, edges))
    levels = versions.read_all(spark, root, "crawl_id bigint, d int, k1 int, k2 int, url string",
                               "level")
    return number_levels(levels.where(F.col("level") < F.col("d")), capped=cap is not None)


def reachable(level0: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """Every fetch key reachable from each crawl's seeds within its depth, with
    its smallest hop count (a visited set, no cap). Each level is written and
    recorded under ``work_dir/reach``."""
    spark = level0.sparkSession
    root = f"{work_dir}/reach"
    e = edges.select(F.col("fetch_key").alias("_src"), fetch_key(F.col("dst_url")).alias("fetch_key"))
    last = versions.last_version(spark, root)
    if last is None:
        start = (level0.select("crawl_id", "d", fetch_key(F.col("url")).alias("fetch_key"))
                 .dropDuplicates(["crawl_id", "fetch_key"]).withColumn("hops", F.lit(0)))
        versions.commit_version(spark, root, 0, start)
        last = 0
    visited = versions.read_version(spark, root, last)
    max_d = visited.agg(F.max("d")).first()[0] or 0
    for i in range(last, max_d - 1):
        frontier = visited.where((F.col("hops") == i) & (F.col("d") > i + 1))
        nxt = (frontier.select("crawl_id", "d", F.col("fetch_key").alias("_src")).join(e, "_src")
               .select("crawl_id", "d", "fetch_key").dropDuplicates(["crawl_id", "fetch_key"])
               .join(visited.select("crawl_id", "fetch_key"), ["crawl_id", "fetch_key"], "left_anti")
               .withColumn("hops", F.lit(i + 1)))
        visited = versions.commit_version(spark, root, i + 1, visited.unionByName(nxt))
    return visited.where(F.col("hops") < F.col("d")).select(
        "crawl_id", "fetch_key", F.col("hops").cast("int").alias("hops"))


# Link graph reports --------------------------------------------------------

def page_link_edges(latest: DataFrame, resolved: DataFrame) -> DataFrame:
    """Page-to-page edges of the stored graph with anchor counts.

    Anchors are first counted per (source page, target key), so repeated links
    and links to hub pages reach the join as one row per source page.
    """
    src = html_pages(latest).select(F.col("page_id").alias("src_page_id"))
    good = (resolved.where(F.col("error").isNull())
            .join(src, F.col("page_id") == F.col("src_page_id"), "left_semi")
            .groupBy(F.col("page_id").alias("src_page_id"),
                     fetch_key(F.col("dst_url")).alias("fetch_key"))
            .agg(F.count(F.lit(1)).alias("_n")))
    dst = latest.select("fetch_key", F.col("page_id").alias("dst_page_id"))
    return (good.join(dst, "fetch_key").groupBy("src_page_id", "dst_page_id")
            .agg(F.sum("_n").alias("n_links")))


def dead_links(latest: DataFrame, resolved: DataFrame) -> DataFrame:
    """Valid http(s) links whose target has no stored fetch or failed when fetched."""
    web = resolved.where(F.col("error").isNull() & F.lower(F.col("dst_url")).rlike("^https?:"))
    targets = latest.select("fetch_key", "status", F.lit(True).alias("_found"))
    joined = web.join(targets, fetch_key(F.col("dst_url")) == F.col("fetch_key"), "left")
    reason = (F.when(F.col("_found").isNull(), F.lit("not_found"))
              .when(F.col("status").isNull(), F.lit("timeout"))
              .when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string"))))
    return joined.select("page_id", "pos", "dst_url", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def web_host(url: Column) -> Column:
    """Host of an http or https URL in lower case, without user name and port; null for any other."""
    authority = F.regexp_extract(url, "^(?i:https?)://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), ":[^:]*$", ""))
    return F.when(url.rlike("^(?i:https?):"), host)


def site_report(latest: DataFrame, resolved: DataFrame, dead: DataFrame) -> DataFrame:
    """Per host its stored and failed pages, the links on them, those that are
    invalid or dead, and the anchors on other hosts that lead to it."""
    pages = latest.select("page_id", web_host(F.col("url")).alias("host"), "status").where(F.col("host").isNotNull())
    hosts = pages.select("page_id", "host")
    source = hosts.toDF("src_page_id", "src_host")
    inbound = (page_link_edges(latest, resolved).join(source, "src_page_id")
               .join(hosts.withColumnRenamed("page_id", "dst_page_id"), "dst_page_id").where("src_host <> host"))
    failed = F.col("status").isNull() | (F.col("status") != 200)
    measured = {
        "n_pages": pages.select("host", F.lit(1).alias("n")),
        "n_failed": pages.where(failed).select("host", F.lit(1).alias("n")),
        "n_links": resolved.join(hosts, "page_id").select("host", F.lit(1).alias("n")),
        "n_invalid": resolved.where(F.col("error").isNotNull()).join(hosts, "page_id").select("host", F.lit(1).alias("n")),
        "n_dead": dead.join(hosts, "page_id").select("host", F.lit(1).alias("n")),
        "n_inbound": inbound.select("host", F.col("n_links").alias("n")),
    }
    rows = None
    for name, found in measured.items():
        counted = found.groupBy("host").agg(F.sum("n").alias("n")).withColumn("measure", F.lit(name))
        rows = counted if rows is None else rows.unionByName(counted)
    return rows.groupBy("host").agg(*(
        F.coalesce(F.sum(F.when(F.col("measure") == name, F.col("n"))), F.lit(0)).alias(name) for name in measured))


#: Link steps of the page ranks between two writes.
STEPS_PER_WRITE = 5


def page_rank(latest: DataFrame, edges: DataFrame, work_dir: str, d: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Chance that a reader who follows links at random is on each page: ``page_id, url, score``.

    ``edges`` are page pairs (src_page_id, dst_page_id). With the chance
    ``1 - d``, or on a page without links, the reader jumps to any page. Those
    jumps spread evenly, so the ranks are the sum over all path lengths of what
    one unit on every page passes on along links, divided by the total. The sum
    ends once no page gains more than ``tolerance`` from longer paths.
    """
    spark = latest.sparkSession
    targets = (edges.select(F.col("src_page_id").alias("page_id"), "dst_page_id").distinct()
               .groupBy("page_id").agg(F.collect_list("dst_page_id").alias("targets")))
    links = versions.materialise(spark, f"{work_dir}/targets", latest.select("page_id").join(targets, "page_id", "left").select(
        "page_id", F.coalesce("targets", F.array().cast("array<bigint>")).alias("targets")))
    ranks = links.select("page_id", F.lit(1.0).alias("score"), F.lit(1.0).alias("passed"))
    left, write = 1.0, versions.last_version(spark, f"{work_dir}/ranks")
    if write is not None:
        ranks = versions.read_version(spark, f"{work_dir}/ranks", write)
    write = -1 if write is None else write
    while left > tolerance * (1 - d):
        for _ in range(STEPS_PER_WRITE):
            gain = d * F.col("passed") / F.size("targets")
            own = F.array(F.struct("page_id", "score", F.lit(0.0).alias("passed")))
            given = F.transform("targets", lambda t: F.struct(t.alias("page_id"), gain.alias("score"), gain.alias("passed")))
            ranks = (ranks.join(links, "page_id").select(F.inline(F.concat(own, given)))
                     .groupBy("page_id").agg(F.sum("score").alias("score"), F.sum("passed").alias("passed")))
        write += 1
        ranks = versions.commit_version(spark, f"{work_dir}/ranks", write, ranks)
        left = ranks.agg(F.max(F.col("passed") / F.col("score"))).first()[0] or 0.0
    total = ranks.agg(F.sum("score")).first()[0] or 1.0
    return latest.select("page_id", "url").join(ranks.select("page_id", (F.col("score") / total).alias("score")), "page_id")


# Reference SQL (DuckDB dialect) over tables ``web_pages`` and ``crawl_seeds``.
LATEST_PAGES_SQL = """
SELECT fetch_key, page_id, url, fetched_at, status, content_type, html FROM (
  SELECT *, SPLIT_PART(url, '#', 1) AS fetch_key,
         ROW_NUMBER() OVER (PARTITION BY SPLIT_PART(url, '#', 1)
                            ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM web_pages) t
WHERE rn = 1
"""
VALIDATE_SEEDS_SQL = r"""
WITH s AS (SELECT seed_id, crawl_id, seed_pos, url AS raw,
                  REGEXP_REPLACE(url, '^\s+|\s+$', '', 'g') AS t FROM crawl_seeds),
n AS (SELECT *, REGEXP_EXTRACT(t, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1) AS scheme FROM s),
m AS (SELECT *, CASE WHEN scheme = '' THEN t ELSE LOWER(scheme) || SUBSTR(t, LENGTH(scheme) + 1) END
              AS norm FROM n),
a AS (SELECT *, REGEXP_EXTRACT(norm, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1) AS auth,
              REGEXP_MATCHES(norm, '^[A-Za-z][A-Za-z0-9+.\-]*://') AS has_auth FROM m),
h AS (SELECT *, REGEXP_EXTRACT(auth, '([^@]*)$', 1) AS hostport FROM a),
p AS (SELECT *, REGEXP_EXTRACT(hostport, ':([^:]*)$', 1) AS port,
              REGEXP_REPLACE(hostport, ':[^:]*$', '') AS host, CONTAINS(hostport, ':') AS has_port
      FROM h)
SELECT seed_id, crawl_id, seed_pos, norm AS url,
  CASE WHEN raw IS NULL OR norm = '' THEN 'empty'
       WHEN scheme = '' THEN 'no_scheme'
       WHEN LOWER(scheme) NOT IN ('http', 'https', 'ftp', 'file', 'jar', 'mailto') THEN 'bad_scheme'
       WHEN has_auth AND has_port AND port <> '' AND NOT REGEXP_MATCHES(port, '^[0-9]+$')
            THEN 'bad_port'
       WHEN LOWER(scheme) IN ('http', 'https') AND host = '' THEN 'bad_host'
       WHEN host <> '' AND NOT REGEXP_MATCHES(host, '^[\p{L}\p{N}.\-]+$') THEN 'bad_host'
  END AS error
FROM p
"""
REJECTED_SEEDS_SQL = f"""
SELECT s.seed_id, s.crawl_id, s.seed_pos, s.url, v.error
FROM crawl_seeds s JOIN ({VALIDATE_SEEDS_SQL}) v ON v.seed_id = s.seed_id
WHERE v.error IS NOT NULL
"""
FETCH_PAGES_SQL = f"""
SELECT seed_id, url, CASE WHEN e IS NULL THEN html END AS html, e AS error FROM (
  SELECT v.seed_id, v.url, l.html,
    CASE WHEN v.error IS NOT NULL THEN v.error
         WHEN l.fetch_key IS NULL THEN 'not_found'
         WHEN l.status IS NULL THEN 'timeout'
         WHEN l.status <> 200 THEN 'http_' || CAST(l.status AS VARCHAR)
         WHEN NOT STARTS_WITH(LOWER(COALESCE(l.content_type, '')), 'text/html') THEN 'not_html'
    END AS e
  FROM ({VALIDATE_SEEDS_SQL}) v LEFT JOIN ({LATEST_PAGES_SQL}) l
    ON SPLIT_PART(v.url, '#', 1) = l.fetch_key) t
"""
FRONTIER_DISTINCT_SQL = f"""
SELECT crawl_id, ord, seed_pos, url FROM (
  SELECT crawl_id, CAST(ROW_NUMBER() OVER (PARTITION BY crawl_id ORDER BY seed_pos) - 1 AS INTEGER)
           AS ord, seed_pos, url
  FROM (SELECT crawl_id, url, MIN(seed_pos) AS seed_pos FROM ({VALIDATE_SEEDS_SQL}) v
        WHERE error IS NULL GROUP BY crawl_id, url) f) r
WHERE ord < 10
"""
