"""Filling in web-archive records that only say "not modified".

A crawler that finds a page unchanged stores a revisit record without content. Its content is that of the latest
earlier full response for the same page, provided the validators (``ETag``, else ``Last-Modified``) agree. This is an
as-of join by canonical address and time. It runs in time blocks: each block finds its own latest response, and
only one row per address and block is carried forward, so an address with a third of all records is spread over
its blocks. Content is joined last, by record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Response headers that describe the stored content; a "not modified" answer may not change them.
CONTENT_HEADERS = ("content-encoding", "content-length", "content-md5", "content-range", "content-type", "digest",
                   "etag", "connection", "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column | str) -> Column:
    """One form for addresses of the same page: no scheme, user, default port or fragment, and a sorted query.

    The host is in lower case, tracking parameters (``utm_…``, ``ref``) and a final slash are dropped.
    Null stays null.
    """
    url = F.trim(F.col(url) if isinstance(url, str) else url)
    rest = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"^(?i)https?://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(r"^(?:utm_[^=]*|ref)(?:=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _header(headers: str, name: str) -> Column:
    """The first value of a header, whatever the case of its name."""
    return F.get(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name), F.lit(0))["value"]


def merged_headers(stored: str, update: str) -> Column:
    """The stored headers with those that a "not modified" answer may renew; names in lower case."""
    def entries(headers: str) -> Column:
        lowered = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
        return F.coalesce(lowered, F.array().cast("array<struct<key:string,value:string>>"))

    fresh = F.filter(entries(update), lambda e: ~e["key"].isin(*CONTENT_HEADERS))
    fresh_names = F.transform(fresh, lambda e: e["key"])
    kept = F.filter(entries(stored), lambda e: ~F.array_contains(fresh_names, e["key"]))
    pairs = F.concat(kept, fresh)
    names = F.array_distinct(F.transform(pairs, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.get(F.filter(pairs, lambda e: e["key"] == n), F.lit(0))["value"]))


def latest_responses(records: DataFrame, block: str = "1 day") -> DataFrame:
    """For each revisit the id of the latest full response of the same page before it: ``(record_id, source_id)``."""
    events = records.select(
        "record_id", canonical_url("url").alias("page"), "captured_at", F.window("captured_at", block)["start"].alias("block"),
        F.when((F.col("kind") == "response") & (F.col("status") == 200), F.struct("captured_at", "record_id")).alias("full"),
        (F.col("kind") == "revisit").alias("asks")).where("page is not null and captured_at is not null and (asks or full is not null)")
    per_block = events.where("full is not null").groupBy("page", "block").agg(F.max("full").alias("last"))
    asked = events.where("asks").select("page", "block").distinct()
    before = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (per_block.join(asked, ["page", "block"], "full")
               .withColumn("carried", F.last("last", ignorenulls=True).over(before)).drop("last"))
    earlier = Window.partitionBy("page", "block").orderBy("captured_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("within", F.max(F.when(F.col("full").isNotNull(), F.col("full"))).over(earlier)).where("asks")
    return found.join(carried, ["page", "block"], "left").select(
        "record_id", F.coalesce("within", "carried")["record_id"].alias("source_id"))


def resolve_revisits(records: DataFrame, block: str = "1 day") -> DataFrame:
    """Give every revisit record the content and headers it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or ``revisit``), ``status``, ``headers``
    (a map) and ``content``. The result has one row per revisit: ``outcome``, ``source_id``, merged ``headers``
    and ``content``. Outcomes are ``resolved``, ``changed`` (validators disagree), ``unvalidated`` (the
    revisit or the response has none to compare) and ``missing`` (no earlier response, address or time); only resolved
    ones get content. A response of the same instant counts as earlier; of several the largest id.
    Record ids are expected to be unique: a revisit that repeats is answered once for each copy.
    """
    asked = records.where("kind = 'revisit'").select("record_id", "url", "captured_at", F.col("headers").alias("new_headers"))
    sources = latest_responses(records, block).dropDuplicates(["record_id"])
    stored = (records.where("kind = 'response' and status = 200 and record_id is not null").dropDuplicates(["record_id"])
              .select(F.col("record_id").alias("source_id"), F.col("headers").alias("old_headers"), "content"))
    joined = asked.join(sources, "record_id", "left").join(stored, "source_id", "left")
    tags = [F.regexp_replace(_header(h, "etag"), r"^W/", "") for h in ("new_headers", "old_headers")]
    dates = [_header(h, "last-modified") for h in ("new_headers", "old_headers")]
    agrees = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    outcome = (F.when(F.col("source_id").isNull(), "missing").when(agrees.isNull(), "unvalidated")
               .when(agrees, "resolved").otherwise("changed"))
    judged = joined.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return judged.select("record_id", "url", "captured_at", "outcome", "source_id",
                         F.when(resolved, merged_headers("old_headers", "new_headers")).alias("headers"),
                         F.when(resolved, F.col("content")).alias("content"))
