"""URL filtering against lists that change over time.

A list is a log of dated entries: at some moment a host or a path was put on
the list or taken off it. Each entry becomes an interval during which it
holds, and every captured URL is judged by the entries that held when it was
fetched, not by today's list.

An entry is a host with all its subdomains (``example.com``), or a host with
the start of a path, cut at a slash (``example.com/ads``). Hosts are compared in
lower case, paths as they are. A capture is looked
up under each parent domain of its host and each leading part of its path, so
matching is a plain equality join, followed by the test of the time. Only
captures that match are grouped again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scheme, user, host, port, and the path up to the query or fragment.
URL_PARTS = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?(/[^?#\s]*)?"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn (entry, action, dated_at) rows into (entry, valid_from, valid_to).

    ``action`` is ``add`` or ``remove``. An addition holds until the entry's
    next event, or for good (null ``valid_to``). Of events at the same moment a
    removal is the last. Rows without an entry or a date count for nothing.
    """
    name = F.trim(F.rtrim(F.trim(F.col("entry")), F.lit("/")))
    host = F.substring_index(name, "/", 1)
    name = F.concat(F.lower(host), F.substring(name, F.length(host) + 1, F.length(name)))
    events = entries.select(name.alias("entry"), "action", F.col("dated_at").alias("valid_from"))
    events = events.where("entry is not null and valid_from is not null").distinct()
    following = F.lead("valid_from").over(Window.partitionBy("entry").orderBy("valid_from", "action"))
    dated = events.select("entry", "action", "valid_from", following.alias("valid_to"))
    return dated.where("action = 'add' and (valid_to is null or valid_to > valid_from)").drop("action")


def lookup_keys(url: Column) -> Column:
    """Every list entry that would cover the URL: parent domains, and the host's and its parents' leading paths."""
    host = F.rtrim(F.lower(F.regexp_extract(url, URL_PARTS, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.array_remove(F.split(F.regexp_extract(url, URL_PARTS, 2), "/"), "")
    paths = F.transform(F.sequence(F.lit(0), F.size(path)), lambda i: F.array_join(F.slice(path, 1, i), "/"))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.rtrim(F.concat(d, F.lit("/"), p), F.lit("/")))))
    return F.when(host != "", F.array_distinct(keys)).otherwise(F.array().cast("array<string>"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per capture: id, url, fetched_at, blocked, entry, listed_since.

    ``captures`` has the id, ``url`` and ``fetched_at``. ``entry`` is the most
    specific (longest) entry that held at the moment of fetching, and
    ``listed_since`` the start of its interval; an interval includes its start
    and not its end. A capture without a readable URL or a time is not blocked.
    Repeated rows stay, each with the same result.
    """
    looked_up = captures.select(F.col(id_col).alias("_id"), "url", "fetched_at")
    intervals = validity_intervals(entries)
    keyed = looked_up.select("*", F.explode(lookup_keys(F.col("url"))).alias("key"))
    held = (F.col("key") == F.col("entry")) & (F.col("valid_from") <= F.col("fetched_at"))
    held = held & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    rank = F.struct(F.length("entry").alias("length"), "entry", "valid_from")
    matched = keyed.join(intervals, held).groupBy("_id", "url", "fetched_at").agg(F.max(rank).alias("best"))
    matched = matched.toDF("m_id", "m_url", "m_at", "best")
    same = F.col("_id").eqNullSafe(F.col("m_id")) & (F.col("url") == F.col("m_url")) & (F.col("fetched_at") == F.col("m_at"))
    return looked_up.join(matched, same, "left").select(
        F.col("_id").alias(id_col),
        "url",
        "fetched_at",
        F.col("best").isNotNull().alias("blocked"),
        F.col("best.entry").alias("entry"),
        F.col("best.valid_from").alias("listed_since"),
    )
