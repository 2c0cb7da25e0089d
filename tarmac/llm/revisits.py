"""Restore web archive records that only say "not modified".

A crawler that gets a 304 answer stores a revisit record without a body. Its content is that of
the latest earlier full response for the same page. The two are joined as of the revisit's time by
canonical URL, their validators are compared, and the headers that a 304 answer may update are
merged into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# These describe the stored body, or one connection, and are never updated by a 304 answer.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range",
                "content-type", "keep-alive", "proxy-authenticate", "proxy-authorization",
                "te", "trailer", "transfer-encoding", "upgrade")
PERIOD = 86_400  # seconds; responses are first matched within one period


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, fragment, user, default port, "www." and tracking parameters, with
    its host in lower case and its parameters sorted."""
    bare = F.regexp_replace(F.trim(url), r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    host = F.regexp_replace(host, r"^.*@|:(?:80|443)?$", "")
    host = F.regexp_replace(host, r"^www\.", "")
    path = F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1)
    query = F.filter(F.split(F.regexp_extract(bare, r"(?s)\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike("^utm_[a-z]+="))
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(
        F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))
    ).otherwise(""))


def parse_headers(block: Column) -> Column:
    """Header lines as a map with names in lower case; of repeated names the last line counts."""
    lines = F.filter(F.split(block, "\r?\n"), lambda line: line.rlike("^[^:\\s]+:"))
    pairs = F.transform(lines, lambda line: F.struct(
        F.lower(F.substring_index(line, ":", 1)).alias("name"),
        F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value")))
    return _last_of_each(pairs)


def _last_of_each(pairs: Column) -> Column:
    names = F.transform(pairs, lambda p: p["name"])
    last = F.filter(pairs, lambda p, i: ~F.array_contains(
        F.slice(names, i + 2, F.size(names)), p["name"]))
    return F.map_from_entries(last)


def _entries(headers: Column) -> Column:
    return F.transform(F.map_entries(headers), lambda e: F.struct(
        e["key"].alias("name"), e["value"].alias("value")))


def merge_headers(stored: Column, update: Column) -> Column:
    """Stored headers with the permitted ones of a later 304 answer."""
    allowed = F.map_filter(update, lambda name, _: ~name.isin(*KEPT_HEADERS))
    return _last_of_each(F.concat(_entries(stored), _entries(allowed)))


def validator_state(stored: Column, revisit: Column) -> Column:
    """'etag' or 'last-modified' when that validator agrees, 'changed' when it doesn't, and
    'none' when the two have no validator in common. Entity tags are compared weakly."""
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    date = "last-modified"
    return (F.when(tag(stored) == tag(revisit), "etag").when(tag(stored) != tag(revisit), "changed")
            .when(stored[date] == revisit[date], date).when(stored[date] != revisit[date], "changed")
            .otherwise("none"))


def match_revisits(records: DataFrame) -> DataFrame:
    """Each revisit of ``records`` with the latest full response before it.

    ``records`` has record_id, url, fetched_at (timestamp), status, headers (text) and body. A
    full response has status 200 and a body, a revisit has status 304. Returns record_id, page
    (canonical URL), response_id, validator and headers (merged). Without an earlier response, or
    when validators differ, response_id and headers are null. Of responses at one time the one
    with the greatest record_id counts; a revisit at the same time is not earlier. Rows without
    url or time match nothing."""
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    events = records.where(full | (F.col("status") == 304)).select(
        "record_id", canonical_url(F.col("url")).alias("page"), "fetched_at",
        F.floor(F.unix_timestamp("fetched_at") / PERIOD).alias("period"),
        (F.col("status") == 200).alias("full"), parse_headers(F.coalesce(
            "headers", F.lit(""))).alias("headers"))
    response = F.struct("fetched_at", "record_id", "headers")
    # A busy page is spread over its periods; only its last response of each period is carried on.
    before = Window.partitionBy("page").orderBy("period").rowsBetween(
        Window.unboundedPreceding, -1)
    known = F.col("page").isNotNull() & F.col("fetched_at").isNotNull()
    last = (events.where(known & F.col("full")).groupBy("page", "period", "fetched_at")
            .agg(F.max("record_id").alias("record_id"),
                 F.max_by("headers", "record_id").alias("headers")))
    carried = (events.where(known).groupBy("page", "period").agg(F.max_by(response, F.when(
        F.col("full"), F.struct("fetched_at", "record_id"))).alias("own"))
        .select("page", "period", F.last("own", ignorenulls=True).over(before).alias("carried")))
    timed = last.select("page", "period", "fetched_at", response.alias("response")).unionByName(
        events.where(known & ~F.col("full")).select("page", "period", "fetched_at", F.struct(
            "record_id", "headers").alias("revisit")), allowMissingColumns=True)
    earlier = Window.partitionBy("page", "period").orderBy(
        "fetched_at", F.col("response").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = (timed.withColumn("found", F.last("response", ignorenulls=True).over(earlier))
               .where("revisit IS NOT NULL").join(carried, ["page", "period"])
               .withColumn("found", F.coalesce("found", "carried")))
    lost = events.where(~known & ~F.col("full")).select("page", F.struct(
        "record_id", "headers").alias("revisit"))
    checked = matched.select("page", "revisit", "found").unionByName(
        lost, allowMissingColumns=True).withColumn("validator", F.when(
            F.col("found").isNotNull(), validator_state(F.col("found.headers"),
                                                        F.col("revisit.headers"))))
    good = F.col("validator") != "changed"
    return checked.select(
        "revisit.record_id", "page", F.when(good, F.col("found.record_id")).alias("response_id"),
        "validator", F.when(good, merge_headers(
            F.col("found.headers"), F.col("revisit.headers"))).alias("headers"))


def restore_revisits(records: DataFrame) -> DataFrame:
    """``match_revisits`` with the body of the matched response."""
    bodies = records.where("status = 200 AND body IS NOT NULL").select(
        F.col("record_id").alias("response_id"), "body")
    return match_revisits(records).join(bodies, "response_id", "left").select(
        "record_id", "page", "response_id", "validator", "headers", "body")
