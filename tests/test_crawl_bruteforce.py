"""Distributed crawls and link reports against plain-Python versions over
the same (small) collected inputs."""

import pytest

from reelflow.plans import crawling
from reelflow.sources import versions


def _fetch_error(row):
    if row.status is None:
        return "timeout"
    if row.status != 200:
        return f"http_{row.status}"
    if not (row.content_type or "").lower().startswith("text/html"):
        return "not_html"
    return None


@pytest.fixture(scope="module")
def world(spark, sf001):
    latest = {r.fetch_key: r for r in crawling.latest_pages(spark, sf001).collect()}
    links = {}
    for r in crawling.resolve_links(spark, sf001).collect():
        links.setdefault(r.page_id, []).append(r)
    for v in links.values():
        v.sort(key=lambda r: r.pos)
    seeds = {}
    depth = {}
    for s in crawling.validate_seeds(spark, sf001).collect():
        seeds.setdefault(s.crawl_id, [])
        if s.error is None:
            seeds[s.crawl_id].append((s.seed_pos, s.url))
    for s in spark.read.parquet(f"{sf001}/crawl_seeds.parquet").collect():
        if s.max_depth is not None:
            depth[s.crawl_id] = max(depth.get(s.crawl_id, 0), s.max_depth)
    return latest, links, seeds, depth


def _key(url):
    return url.split("#", 1)[0]


def _outlinks(world, url, forgiving):
    latest, links, _, _ = world
    page = latest.get(_key(url))
    if page is None or _fetch_error(page) is not None:
        return None
    rows = links.get(page.page_id, [])
    if not forgiving and any(r.error is not None for r in rows):
        return None
    return [r.dst_url for r in rows if r.error is None]


def _python_crawl(world, forgiving=False, all_depths=None):
    _, _, seeds, depth = world
    out = {}
    for crawl_id, lst in seeds.items():
        d = all_depths or depth.get(crawl_id, 2)
        level = [u for _, u in sorted(lst)]
        if not level:
            continue
        result = []
        for i in range(d):
            result += [(i, u) for u in level]
            if i == d - 1:
                break
            seen, firsts = set(), []
            for u in level:
                if u not in seen:
                    seen.add(u)
                    firsts.append(u)
            nxt = []
            for u in firsts[:10]:
                got = _outlinks(world, u, forgiving)
                if got is not None:
                    nxt += got
            level = nxt
        out[crawl_id] = result
    return out


def _spark_crawl(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.crawl_id, r.ord)):
        out.setdefault(r.crawl_id, []).append((r.level, r.url))
    return out


def test_strict_crawl_matches_python(spark, sf001, world):
    assert _spark_crawl(crawling.crawl(spark, sf001)) == _python_crawl(world)


def test_forgiving_crawl_matches_python(spark, sf001, world):
    assert _spark_crawl(crawling.crawl_forgiving(spark, sf001)) == _python_crawl(world, True)


def test_reachable_matches_python(spark, sf001, world):
    _, _, seeds, depth = world
    want = set()
    for crawl_id, lst in seeds.items():
        d = depth.get(crawl_id, 2)
        hops = {}
        level = {_key(u) for _, u in lst}
        for i in range(d):
            level = {k for k in level if k not in hops}
            for k in level:
                hops[k] = i
            if i == d - 1:
                break
            nxt = set()
            for k in level:
                got = _outlinks(world, k, False)
                nxt |= {_key(u) for u in (got or [])}
            level = nxt
        want |= {(crawl_id, k, h) for k, h in hops.items()}
    got = {tuple(r) for r in crawling.reachable_pages(spark, sf001).collect()}
    assert got == want


def test_link_reports_match_python(spark, sf001, world):
    latest, links, _, _ = world
    by_id = {p.page_id: p for p in latest.values()}
    edges, dead = {}, set()
    for page_id, rows in links.items():
        for r in rows:
            if r.error is not None:
                continue
            target = latest.get(_key(r.dst_url))
            if target is not None and _fetch_error(by_id[page_id]) is None:
                edges[(page_id, target.page_id)] = edges.get((page_id, target.page_id), 0) + 1
            if r.dst_url.lower().startswith(("http:", "https:")):
                if target is None:
                    dead.add((page_id, r.pos, r.dst_url, "not_found"))
                elif target.status is None:
                    dead.add((page_id, r.pos, r.dst_url, "timeout"))
                elif target.status != 200:
                    dead.add((page_id, r.pos, r.dst_url, f"http_{target.status}"))
    got_edges = {(r.src_page_id, r.dst_page_id): r.n_links
                 for r in crawling.page_link_edges(spark, sf001).collect()}
    assert got_edges == edges
    assert {tuple(r) for r in crawling.dead_links(spark, sf001).collect()} == dead


def _first_seeds(world):
    """The first ten distinct valid seeds of each crawl, with their outlinks or None."""
    _, _, seeds, _ = world
    return {(crawl_id, i, u): _outlinks(world, u, False)
            for crawl_id, lst in seeds.items() for i, u in enumerate(list(dict.fromkeys(u for _, u in sorted(lst)))[:10])}


def test_outlinks_of_seeds_match_python(spark, sf001, world, tmp_path):
    want = _first_seeds(world)
    rows = crawling.batch_outlinks(spark, sf001, str(tmp_path)).collect()
    assert {(r.crawl_id, r.ord, r.url): r.links for r in rows} == want and len(rows) == len(want)
    assert all((r.error is None) == (r.links is not None) for r in rows)
    for r in rows:
        page = world[0].get(_key(r.url))
        if page is None or _fetch_error(page):
            assert r.error == (_fetch_error(page) if page else "not_found")


def test_flattened_seed_links_match_python(spark, sf001, world, tmp_path):
    want, failed = {}, set()
    for (crawl_id, i, url), links in _first_seeds(world).items():
        if links is None:
            failed.add((crawl_id, i, url))
        elif links:
            want[crawl_id] = want.get(crawl_id, []) + links
    got = {}
    for r in sorted(crawling.flatten_recover(spark, sf001, str(tmp_path)).collect()):
        assert r.pos == len(got.setdefault(r.crawl_id, []))
        got[r.crawl_id].append(r.url)
    rejects = versions.read_version(spark, f"{tmp_path}/rejects", 0).collect()
    assert got == want and {(r.crawl_id, r.ord, r.url) for r in rejects} == failed


def test_seeds_and_their_links_match_python(spark, sf001, world):
    assert _spark_crawl(crawling.frontier_union(spark, sf001)) == _python_crawl(world, all_depths=2)


def test_crawl_summary_matches_python(spark, sf001, world):
    want = _python_crawl(world)
    for r in crawling.crawl_job(spark, sf001).collect():
        urls = [u for _, u in want.get(r.crawl_id, [])]
        assert (r.n_urls, r.n_distinct, r.n_seeds - r.n_bad_seeds) == (len(urls), len(set(urls)), len(world[2][r.crawl_id]))
