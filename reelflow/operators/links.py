"""Links of stored web pages: anchor extraction from malformed HTML, URL
resolution, and the strict and forgiving ways of collecting a page's links.

Extraction tokenises HTML with Python's ``html.parser`` inside
``mapInArrow`` (a few pages at a time, one pass per page): tag and attribute names
ignore case, values may be quoted either way or unquoted, character
references are decoded, and comments, scripts and styles hold no tags.
Links that need no rewriting are resolved by column expressions, the others by
an Arrow-batched pandas UDF over the link rows. Collection is a
plain group-by on page id with ordered lists, bounded by the links of a page.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from html.entities import html5
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.functions.urls import resolve_link

LINK_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("src_url", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
])


_REFERENCE = re.compile(r"&([A-Za-z][A-Za-z0-9]*)(?![A-Za-z0-9])([;=]?)")


def _keep_plain_ampersands(html: str) -> str:
    """Escape what looks like a character reference but is text in an attribute,
    such as ``&region=us``: HTML decodes a name there only if it ends with ``;``
    or neither ``=``, a letter nor a digit follows it."""
    def keep(m: re.Match) -> str:
        name, after = m.groups()
        known = f"{name};" in html5 if after == ";" else after != "=" and name in html5
        return m[0] if known else f"&amp;{m[0][1:]}"
    return _REFERENCE.sub(keep, html)


class _AnchorParser(HTMLParser):
    """Collects the href of every ``a`` start tag, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        for name, value in attrs:
            if name == "href":
                self.hrefs.append("" if value is None else value)
                return


def anchor_hrefs(html: str | None) -> list[str]:
    """The href of every anchor of ``html`` in document order (duplicates kept)."""
    if not html:
        return []
    parser = _AnchorParser()
    parser.feed(_keep_plain_ampersands(html))
    parser.close()
    return parser.hrefs


#: Pages whose anchors are held and handed on together.
PAGES_AT_ONCE = 64


def anchor_batches(batches: Iterable[pa.RecordBatch], found: Callable[[str | None], Iterable[tuple]],
                   columns: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each anchor that ``found`` gives for a page's HTML: the page's id
    and URL, the anchor's position and its own values.

    A batch may hold thousands of pages, so its pages are taken a few at a time: a
    worker never holds more anchors than those few have.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            some = batch.slice(start, PAGES_AT_ONCE).to_pydict()
            rows = [(page_id, url, pos, *anchor)
                    for page_id, url, html in zip(some["page_id"], some["url"], some["html"])
                    for pos, anchor in enumerate(found(html))]
            if rows:
                values = [pa.array(column, kind) for column, kind in zip(zip(*rows), columns.types)]
                yield pa.RecordBatch.from_arrays(values, schema=columns)


def _anchor_rows(pages: DataFrame, found: Callable[[str | None], Iterable[tuple]], schema: T.StructType) -> DataFrame:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    columns = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in schema])
    return pages.select("page_id", "url", "html").mapInArrow(lambda batches: anchor_batches(batches, found, columns), schema)


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href: ``page_id, src_url, pos, href``.

    ``pages`` needs ``page_id, url, html``; only those columns are read, so the
    scan prunes everything else.
    """
    return _anchor_rows(pages, lambda html: ((href,) for href in anchor_hrefs(html)), LINK_SCHEMA)


#: Links that resolving leaves as they are, or only puts behind the page's site:
#: visible ASCII, scheme and host in lower case, and no dot segments (checked apart).
PLAIN_SITE = r"^https?://[a-z0-9.\-]+(:[0-9]+)?(?=/|$)"
PLAIN_URL = r"^https?://[a-z0-9.\-]+(:[0-9]+)?(/[!-~]*)?\z"
PLAIN_PATH = r"^/([!-.0-~][!-~]*)?\z"

RESOLVED_TYPE = T.StructType([T.StructField("dst_url", T.StringType()),
                              T.StructField("error", T.StringType())])


@F.pandas_udf(RESOLVED_TYPE)
def _resolve_udf(base: pd.Series, href: pd.Series) -> pd.DataFrame:
    out = [(None, None) if h is None else resolve_link(b, h) for b, h in zip(base, href)]
    return pd.DataFrame({"dst_url": [d for d, _ in out], "error": [e for _, e in out]})


def resolve_links(links: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Resolve each href against its page URL: ``page_id, pos, href, dst_url, error``
    and the columns ``keep``; ``dst_url`` is null exactly when ``error`` is set."""
    base, href = F.col("src_url"), F.col("href")
    missing = base.isNull() | href.isNull()
    site = F.regexp_extract(base, PLAIN_SITE, 0)
    plain = ~missing & ~href.contains("/.") & (href.rlike(PLAIN_URL) | ((site != "") & href.rlike(PLAIN_PATH)))
    plain_url = F.when(plain, F.when(href.startswith("/"), F.concat(site, href)).otherwise(href))
    return (links.withColumn("_plain", plain_url)
            .withColumn("_r", _resolve_udf(base, F.when(~missing & F.col("_plain").isNull(), href)))
            .select("page_id", "pos", "href", F.coalesce("_plain", "_r.dst_url").alias("dst_url"),
                    F.when(missing, "bad_scheme").otherwise(F.col("_r.error")).alias("error"), *keep))


def _ordered(resolved: DataFrame, key: str) -> DataFrame:
    return resolved.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("pos", "dst_url", "error"))).alias("_l"))


def collect_strict(resolved: DataFrame, key: str = "page_id") -> DataFrame:
    """Per page: every link in order, or, if any failed, no links and the error
    of the first failing one, with the number of failures."""
    bad = F.filter("_l", lambda x: x["error"].isNotNull())
    return _ordered(resolved, key).select(
        key,
        F.when(F.size(bad) == 0, F.transform("_l", lambda x: x["dst_url"])).alias("links"),
        F.when(F.size(bad) > 0, bad[0]["error"]).alias("error"),
        F.size(bad).cast("int").alias("n_errors"))


def collect_forgiving(resolved: DataFrame, key: str = "page_id") -> DataFrame:
    """Per page: the good links in order and every error in order."""
    good = F.filter("_l", lambda x: x["error"].isNull())
    bad = F.filter("_l", lambda x: x["error"].isNotNull())
    return _ordered(resolved, key).select(
        key,
        F.transform(good, lambda x: x["dst_url"]).alias("links"),
        F.transform(bad, lambda x: x["error"]).alias("errors"))


# Links through a repaired document tree ---------------------------------------

VOID_TAGS = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                       "param", "source", "track", "wbr"))
# Start tags that close an open element of the same kind first (no self-nesting).
NO_SELF_NESTING = frozenset(("a", "p", "li", "option", "tr", "td", "th", "dt", "dd"))

TREE_LINK_SCHEMA = T.StructType(LINK_SCHEMA.fields + [
    T.StructField("depth", T.IntegerType()),
    T.StructField("parent", T.StringType()),
])


class _TreeAnchorParser(HTMLParser):
    """Builds a repaired element stack while tokenising: void elements never
    open, an anchor (or paragraph, list item, cell) closes an open one of its
    kind, stray end tags are ignored and unclosed elements close at the end.
    Each anchor is reported with its depth and parent in the repaired tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.anchors: list[tuple[str, int, str | None]] = []

    def handle_starttag(self, tag, attrs):
        if tag in NO_SELF_NESTING and tag in self.stack:
            while self.stack:
                if self.stack.pop() == tag:
                    break
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    parent = self.stack[-1] if self.stack else None
                    self.anchors.append(("" if value is None else value, len(self.stack), parent))
                    break
        if tag not in VOID_TAGS:
            self.stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1] == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in self.stack:
            while self.stack:
                if self.stack.pop() == tag:
                    break


def tree_anchors(html: str | None) -> list[tuple[str, int, str | None]]:
    """(href, depth, parent tag) of every anchor in the repaired tree, in document order."""
    if not html:
        return []
    parser = _TreeAnchorParser()
    parser.feed(_keep_plain_ampersands(html))
    parser.close()
    return parser.anchors


def extract_links_tree(pages: DataFrame) -> DataFrame:
    """Anchors as a repairing parser sees them: ``page_id, src_url, pos, href,
    depth, parent`` (depth and parent in the repaired element tree)."""
    return _anchor_rows(pages, tree_anchors, TREE_LINK_SCHEMA)
