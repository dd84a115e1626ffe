"""Archived "not modified" captures joined to the content that they stand for.

A crawler that asks for a page it already holds may get the answer 304, without
a body. The archive then keeps a revisit record. Its content is that of the
latest earlier full response for the same address, if the validators of both
agree; of the headers, a 304 may renew only some.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that a 304 answer sends if they may have changed (RFC 9110, 15.4.5), and those of its date.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary", "last-modified")

#: Query parameters that name a visit, not a page.
VISIT_PARAMETERS = "utm_[a-z]+|ref|gclid|fbclid|sessionid"


def canonical_url(url: Column) -> Column:
    """An address without scheme, `www.`, port of the scheme, fragment, visit parameters and final slash; host in lower case."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i:https?)://(?i:www\.)?", "")
    host = F.lower(F.regexp_extract(bare, "^[^/?]*", 0))
    rest = F.substring(bare, F.length(host) + 1, F.lit(2**31 - 1))
    rest = F.regexp_replace(rest, rf"([?&])(?:(?:{VISIT_PARAMETERS})=[^&]*(?:&|$))+", "$1")
    return F.concat(F.regexp_replace(host, ":(?:80|443)$", ""), F.regexp_replace(rest, "[?&/]+$", ""))


def _validators_agree(revisit: Column, full: Column) -> Column:
    """Entity tags decide, compared without their weakness mark; without one on both sides the modification time does."""
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    return F.coalesce(tag(revisit) == tag(full), revisit["last-modified"] == full["last-modified"], F.lit(False))


def resolve_revisits(captures: DataFrame, span_days: int = 30) -> DataFrame:
    """One row per capture with status 304 in ``captures``, joined to the full response it repeats.

    ``captures`` has record_id long, url string, captured_at timestamp, status
    int and headers map<string,string> with lower-case names; bodies stay where
    they are. A full response has status 200 and an earlier time than the
    revisit; of several at one time the largest record_id counts. ``outcome`` is
    `resolved`, `changed` (the validators disagree or are missing) or
    `no_response`. Only a resolved row has content_id, the record with the
    body, and merged headers; null headers are empty ones. Null addresses or
    times match nothing. Repeated rows stay; further columns are ignored.

    An address with very many captures is divided into spans of ``span_days``;
    each span passes its last full response on to the next.
    """
    no_headers = F.from_json(F.lit("{}"), "map<string,string>")
    rows = captures.select(
        "record_id", "url", canonical_url(F.col("url")).alias("address"), "captured_at", "status",
        F.coalesce("headers", no_headers).alias("headers"),
        F.floor(F.unix_seconds(F.col("captured_at").cast("timestamp")) / (86_400 * span_days)).alias("span"),
    ).where("status IN (200, 304)")
    placed = F.col("address").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "headers"))

    spans = (rows.where(placed).groupBy("address", "span")
             .agg(F.max_by(response, F.when(F.col("status") == 200, F.struct("captured_at", "record_id"))).alias("latest")))
    before = Window.partitionBy("address").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("address", "span", F.last("latest", ignorenulls=True).over(before).alias("carried"))

    # A full response of the same moment comes after the revisit, so it isn't an earlier one.
    within = (Window.partitionBy("address", "span").orderBy("captured_at", F.col("status") == 200, "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    found = (rows.where(placed).withColumn("near", F.last(response, ignorenulls=True).over(within)).where("status = 304")
             .join(carried, ["address", "span"]).withColumn("full", F.coalesce("near", "carried")).drop("near", "carried"))
    unplaced = rows.where(~placed & (F.col("status") == 304)).withColumn("full", F.lit(None).cast(found.schema["full"].dataType))

    revisit, full = F.col("headers"), F.col("full.headers")
    resolved = F.col("outcome") == "resolved"
    renewed = F.map_filter(revisit, lambda k, _: k.isin(*RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter(full, lambda k, _: ~F.map_contains_key(renewed, k)), renewed)
    outcome = (F.when(F.col("full").isNull(), "no_response").when(_validators_agree(revisit, full), "resolved")
               .otherwise("changed"))
    return found.unionByName(unplaced).withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", F.when(resolved, F.col("full.record_id")).alias("content_id"),
        F.when(resolved, F.col("full.captured_at")).alias("content_at"), F.when(resolved, merged).alias("headers"))
