"""Resolve "not modified" captures of a web crawl to the full response they stand for.

A crawler that asks for a page again may get a 304 answer without a body. Such a revisit stands for the latest
earlier full response of the same address, if the validators agree; its headers update the stored ones.

The search for the latest earlier response is an as-of join in two steps of bounded size. Captures are first reduced to
one row per address and second. A window over one address and day then sees at most 86,400 rows, and a
window over the days of one address at most one row a day, so an address with a large share of all captures
never makes a large task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the body or the connection of the answer that carried them (RFC 9111, section 3.2).
KEPT_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Address without scheme, ``www.``, default port and fragment, host in lower case, query parts sorted."""
    trimmed = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)https?://", "")
    host = F.lower(F.regexp_extract(trimmed, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)?$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(trimmed, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.array_remove(F.split(F.regexp_extract(trimmed, r"\?(.*)$", 1), "&"), "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    """A header's value; W/ before an entity tag does not matter when a revisit is checked."""
    return F.regexp_replace(F.trim(F.element_at(headers, name)), "^W/", "")


def _validity(old: Column, new: Column) -> Column:
    """Whether the validators agree: entity tags decide if both sides have one, else dates; null if nothing can be compared."""
    tags = _header(old, "etag") == _header(new, "etag")
    return F.coalesce(tags, _header(old, "last-modified") == _header(new, "last-modified"))


def merged_headers(old: Column, new: Column) -> Column:
    """Stored headers with those of the revisit in their place, except headers that belong to the body or connection."""
    update = F.map_filter(new, lambda name, _: ~name.isin(KEPT_HEADERS))
    return F.map_concat(F.map_filter(old, lambda name, _: ~F.map_contains_key(update, name)), update)


def _by_lower_name(headers: Column) -> Column:
    """Headers with names in lower case; of names that differ in case only, the last in order counts."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    value = lambda name: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == name), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, value))


def latest_responses(captures: DataFrame) -> DataFrame:
    """For every (address, second) in ``captures``, the latest full response before it, or null."""
    full = F.when(F.col("status") == 200, F.struct("capture_id", "captured_at", "headers"))
    instants = captures.groupBy("address", "second").agg(F.max_by(full, F.when(full.isNotNull(), F.col("capture_id"))).alias("response"))
    instants = instants.withColumn("day", F.floor(F.col("second") / 86_400))
    before = (Window.unboundedPreceding, -1)
    same_day = F.last("response", ignorenulls=True).over(Window.partitionBy("address", "day").orderBy("second").rowsBetween(*before))
    days = instants.groupBy("address", "day").agg(F.max_by("response", F.when(F.col("response").isNotNull(), F.col("second"))).alias("last"))
    earlier = F.last("last", ignorenulls=True).over(Window.partitionBy("address").orderBy("day").rowsBetween(*before))
    days = days.select("address", "day", earlier.alias("earlier"))
    return instants.withColumn("same_day", same_day).join(days, ["address", "day"]).select(
        "address", "second", F.coalesce("same_day", "earlier").alias("response")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return one row per revisit (status 304) in ``captures`` (capture_id, url, captured_at, status, headers).

    The result has the revisit's id, canonical address and time, an ``outcome``, and, if it is ``resolved`` or ``unchecked``,
    the id and time of the response it stands for and the merged headers. ``unchecked``: neither side has a validator that
    the other has. ``changed``: validators differ. ``no response``: there is no earlier full response, or the revisit has no
    address or time. Responses of the same second are not earlier; of several full responses in one second, the largest id
    counts. Times count in whole seconds, as in crawl archives. Repeated revisits each return a row.
    """
    slim = captures.select(
        "capture_id", "captured_at", "status",
        canonical_url(F.col("url").cast("string")).alias("address"),
        F.col("captured_at").cast("timestamp").cast("long").alias("second"),
        _by_lower_name(F.col("headers")).alias("headers"),
    )
    found = latest_responses(slim.where("address IS NOT NULL AND second IS NOT NULL"))
    joined = slim.where("status = 304").join(found, ["address", "second"], "left")
    valid = _validity(F.col("response.headers"), F.col("headers"))
    outcome = (
        F.when(F.col("response").isNull(), "no response").when(valid, "resolved").when(valid.isNull(), "unchecked").otherwise("changed")
    )
    usable = F.col("outcome").isin("resolved", "unchecked")
    return joined.withColumn("outcome", outcome).select(
        "capture_id", "address", "captured_at", "outcome",
        F.when(usable, F.col("response.capture_id")).alias("response_id"),
        F.when(usable, F.col("response.captured_at")).alias("response_at"),
        F.when(usable, merged_headers(F.col("response.headers"), F.col("headers"))).alias("headers"),
    )
