import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from reelflow.functions.urls import resolve_link
from reelflow.operators import crawl as C
from reelflow.operators import links as L
from reelflow.plans import crawling


@pytest.mark.parametrize("job,sql", [
    (crawling.latest_pages, C.LATEST_PAGES_SQL),
    (crawling.validate_seeds, C.VALIDATE_SEEDS_SQL),
    (crawling.fetch_pages, C.FETCH_PAGES_SQL),
    (crawling.frontier_distinct, C.FRONTIER_DISTINCT_SQL),
], ids=["latest_pages", "validate_seeds", "fetch_pages", "frontier_distinct"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, job, sql):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), sql, base)


def test_anchor_extraction_on_malformed_html():
    # made-up page for the test: odd quoting, case, comments, scripts
    html = ("<HTML><body><A HREF=one.html>1</A><a href='two.html'>2</a>"
            "<a href=\"x?a=1&amp;b=2\">3<a>no href</a><!-- <a href='c.html'> -->"
            "<script>var s = '<a href=\"s.html\">';</script><style>a{}</style>"
            "<a href=\"\">empty</a><p><a class=x href = ' sp.html '>pad</a><a href>bare</a>")
    assert L.anchor_hrefs(html) == ["one.html", "two.html", "x?a=1&b=2", "", " sp.html ", ""]
    assert L.anchor_hrefs(None) == [] and L.anchor_hrefs("") == []


@pytest.mark.parametrize("href,expected", [
    ("c.html", ("http://h.example/a/c.html", None)),
    ("/c", ("http://h.example/c", None)),
    ("../c", ("http://h.example/c", None)),
    ("//o.example/x", ("http://o.example/x", None)),
    ("#f", ("http://h.example/a/b.html?q=1#f", None)),
    ("", ("http://h.example/a/b.html?q=1", None)),
    ("/für", ("http://h.example/für", None)),
    ("  c d  ", ("http://h.example/a/c d", None)),
    ("mailto:a@h.example", ("mailto:a@h.example", None)),
    ("javascript:void(0)", (None, "bad_scheme")),
    ("tel:1", (None, "bad_scheme")),
    ("http://h.example:bad/", (None, "bad_port")),
    ("?z=2", ("http://h.example/a/b.html?z=2", None)),
    ("../../c", ("http://h.example/c", None)),
    ("/x/../y", ("http://h.example/y", None)),
    ("x//y/", ("http://h.example/a/x//y/", None)),
    ("HTTPS://Other.EXAMPLE/P", ("https://other.example/P", None)),
    ("http://bad host/", (None, "bad_host")),
])
def test_resolution_cases(href, expected):
    assert resolve_link("http://h.example/a/b.html?q=1", href) == expected


def test_seed_validation(spark):
    # made-up crawl requests for the test
    seeds = spark.createDataFrame(
        [(1, 1, 0, "  HTTP://h.example/a "), (2, 1, 1, "www.h.example/x"), (3, 1, 2, ""),
         (4, 1, 3, None), (5, 1, 4, "mailto:a@h.example"), (6, 1, 5, "ftp://h.example/f"),
         (7, 1, 6, "javascript:x()"), (8, 1, 7, "http://h.example:99x/"), (9, 1, 8, "http://a b/"),
         (10, 1, 9, "https://h.example:8080/p")],
        "seed_id bigint, crawl_id bigint, seed_pos int, url string")
    got = {r.seed_id: (r.url, r.error) for r in C.validate_seeds(seeds).collect()}
    assert got == {
        1: ("http://h.example/a", None), 2: ("www.h.example/x", "no_scheme"), 3: ("", "empty"),
        4: (None, "empty"), 5: ("mailto:a@h.example", None), 6: ("ftp://h.example/f", None),
        7: ("javascript:x()", "bad_scheme"), 8: ("http://h.example:99x/", "bad_port"),
        9: ("http://a b/", "bad_host"), 10: ("https://h.example:8080/p", None)}


T0 = dt.datetime(2026, 1, 1)
SITE = "http://s.example/"


def _site(spark):
    # a made-up three-page site: a -> b, c, b; b -> a, gone; c -> a, javascript
    def page(pid, name, hrefs, status=200):
        body = "".join(f'<a href="{h}">x</a>' for h in hrefs)
        return (pid, SITE + name, T0, status, "text/html", f"<html><body>{body}</body></html>")
    rows = [page(1, "a", ["b", "c", "b"]), page(2, "b", ["a", "gone"]),
            page(3, "c", ["a", "javascript:void(0)"])]
    return spark.createDataFrame(
        rows, "page_id bigint, url string, fetched_at timestamp_ntz, status int, "
              "content_type string, html string")


def _crawl(spark, tmp_path, depth, forgiving=False, cap=10):
    latest = C.latest_pages(_site(spark))
    resolved = C.page_links(latest)
    edges = (C.forgiving_edges(latest, resolved) if forgiving
             else C.strict_edges(C.page_outlinks(latest, resolved)))
    seeds = spark.createDataFrame([(1, 1, 0, SITE + "a", depth)],
                                  "seed_id bigint, crawl_id bigint, seed_pos int, url string, max_depth int")
    out = C.run_crawl(C.seed_frontier(seeds), edges, str(tmp_path / f"c{depth}{forgiving}"), cap)
    return [r.url[len(SITE):] for r in out.orderBy("ord").collect()]


@pytest.mark.parametrize("depth,expected", [
    (1, ["a"]),
    (2, ["a", "b", "c", "b"]),
    (3, ["a", "b", "c", "b", "a", "gone"]),
    (4, ["a", "b", "c", "b", "a", "gone", "b", "c", "b"]),
])
def test_strict_crawl_golden(spark, tmp_path, depth, expected):
    assert _crawl(spark, tmp_path, depth) == expected


def test_forgiving_crawl_keeps_good_links(spark, tmp_path):
    assert _crawl(spark, tmp_path, 3, forgiving=True) == ["a", "b", "c", "b", "a", "gone", "a"]


def test_crawl_depth_prefix_law(spark, sf001):
    import tempfile
    seeds = spark.read.parquet(f"{sf001}/crawl_seeds.parquet")
    store = crawling.PageStore(spark, sf001, tempfile.mkdtemp(prefix="store-"))
    edges = store.strict_edges()
    prev = None
    for d in (1, 2, 3):
        lvl0 = C.seed_frontier(seeds, depth=F.lit(d))
        rows = {(r.crawl_id, r.ord): r.url for r in
                C.run_crawl(lvl0, edges, tempfile.mkdtemp(prefix="crawl-")).collect()}
        if prev is not None:
            assert all(rows[k] == v for k, v in prev.items())
            assert len(rows) >= len(prev)
        prev = rows


def test_collect_policies(spark):
    rows = spark.createDataFrame(
        [(1, 0, "u0", None), (1, 2, None, "bad_port"), (1, 1, None, "bad_scheme"), (1, 3, "u3", None),
         (2, 0, "v0", None)], "page_id bigint, pos int, dst_url string, error string")
    strict = {r.page_id: (r.links, r.error, r.n_errors) for r in L.collect_strict(rows).collect()}
    assert strict == {1: (None, "bad_scheme", 2), 2: (["v0"], None, 0)}
    forgiving = {r.page_id: (r.links, r.errors) for r in L.collect_forgiving(rows).collect()}
    assert forgiving == {1: (["u0", "u3"], ["bad_scheme", "bad_port"]), 2: (["v0"], [])}


def test_tree_repair_nesting():
    # made-up malformed page for the test
    html = ("<div><p>one <a href='a1'>x <a href='a2'>y</a></p><ul><li><a href='b'>b<li>"
            "<a href=c>c</ul><br><a href='d'></div><!-- <a href='no'> --><a href='e'>")
    got = L.tree_anchors(html)
    assert [h for h, _, _ in got] == ["a1", "a2", "b", "c", "d", "e"]
    assert [p for _, _, p in got] == ["p", "p", "li", "li", "div", None]
    assert [h for h, _, _ in got] == L.anchor_hrefs(html)


def test_tree_links_match_token_links_on_pages(spark, sf001):
    flat = crawling.extract_links(spark, sf001).select("page_id", "pos", "href")
    tree = crawling.extract_links_tree_repair(spark, sf001).select("page_id", "pos", "href")
    assert flat.exceptAll(tree).count() == 0 and tree.exceptAll(flat).count() == 0


def test_uncapped_frontier_keeps_every_first_occurrence(spark):
    seeds = spark.createDataFrame(
        [(1, 1, i, f"http://s.example/{i % 7}", 2) for i in range(30)] + [(99, 2, 0, "http://t.example/", 2)],
        "seed_id bigint, crawl_id bigint, seed_pos int, url string, max_depth int")
    got = sorted((r.crawl_id, r.ord, r.k1, r.url)
                 for r in C.frontier_distinct(C.seed_frontier(seeds), None).collect())
    assert got == [(1, i, i, f"http://s.example/{i}") for i in range(7)] + [(2, 0, 0, "http://t.example/")]


def test_links_resolved_by_expressions_equal_the_full_rules(spark):
    from itertools import product

    from reelflow.functions.urls import resolve_link
    from reelflow.operators.links import resolve_links

    bases = ["http://a.example/x/y", "https://b.example:80", "http://B.example/x", "http://a.example?q", "ftp://c.example/", None,
             "http://a.example:x/y", "http://u@a.example/z"]
    hrefs = ["/p", "/", "//d.example/p", "/a/./b", "/a/../b", "/.hidden", "/a?b=/./c#d", " /p ", "/p q", "/é", "/p\n", "", None, "p", "?q", "#f",
             "http://e.example", "http://e.example/a//b", "HTTP://e.example/", "http://E.example/", "http://e.example:8x/", "http://e.example:/p",
             "http://e.example/../x", "http://-.example/%zz", "mailto:a@b", "javascript:void(0)", "http:///p", "/:80", "https://e.example?x", None]
    rows = [(i, b, i, h) for i, (b, h) in enumerate(product(bases, hrefs))]
    got = resolve_links(spark.createDataFrame(rows, "page_id long, src_url string, pos int, href string")).collect()
    assert {r.page_id: (r.dst_url, r.error) for r in got} == {i: resolve_link(b, h) for i, b, _, h in rows}
    assert all(r.href == rows[r.page_id][3] for r in got)


def test_anchors_are_handed_on_after_a_few_pages():
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "url": ["http://a.example/"] * 1000,
                                        "html": ["<a href=x><a href=y>", None] * 500})
    columns = pa.schema([("page_id", pa.int64()), ("src_url", pa.string()), ("pos", pa.int32()), ("href", pa.string())])
    parts = list(L.anchor_batches([pages], lambda html: [(h,) for h in L.anchor_hrefs(html)], columns))
    assert max(part.num_rows for part in parts) <= 2 * L.PAGES_AT_ONCE
    rows = [tuple(r.values()) for part in parts for r in part.to_pylist()]
    assert rows == [(i, "http://a.example/", pos, href) for i in range(0, 1000, 2) for pos, href in enumerate("xy")]
