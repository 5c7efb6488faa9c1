"""Captures of web pages judged by the URL lists that were in force when each was fetched.

List changes are dated: an entry is added to a category and may be taken off later. They become
intervals in which an entry is active, and each capture is joined to the intervals that hold its
fetch time. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL without user, port and final dot; null if it has none."""
    host = F.regexp_extract(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def url_keys(url: Column) -> Column:
    """The list entries that cover a URL: its host and parent domains, and its host with each
    leading part of the path. Null if it has no host."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(F.trim(url), r"^[^:/?#]+://[^/?#]*/([^?#]*)", 1)
    folders = F.filter(F.split(path, "/"), lambda part: part != "")
    paths = F.transform(F.filter(F.sequence(F.lit(0), F.size(folders)), lambda i: i > 0),
                        lambda i: F.concat(host, F.lit("/"),
                                           F.array_join(F.slice(folders, F.lit(1), i), "/")))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, paths)))


def active_intervals(changes: DataFrame) -> DataFrame:
    """``(entry, category, active_from, active_to)`` from ``(entry, category, changed_at, active)``.

    A change holds until the next one of the same entry and category, the last one for good
    (null ``active_to``). Of changes at the same time, one that activates wins. Rows lacking an
    entry, time or state are left out; a null category is a category of its own. Hosts are the same
    in any case, but paths are not.
    """
    entry = F.rtrim(F.trim("entry"), F.lit("./"))
    host = F.substring_index(entry, "/", 1)
    entry = F.concat(F.lower(host), F.substr(entry, F.length(host) + 1))
    # Repeated rows are combined first, so an entry has one row per time at which it changed.
    once = (changes.where("entry is not null and changed_at is not null and active is not null")
            .groupBy(entry.alias("entry"), "category",
                     F.col("changed_at").cast("timestamp").alias("active_from"))
            .agg(F.max("active").alias("active")))
    in_time = Window.partitionBy("entry", "category").orderBy("active_from")
    return (once.withColumn("before", F.lag("active", 1, False).over(in_time))
            .where("active <> before")  # repeats of the state an entry is in change nothing
            .withColumn("active_to", F.lead("active_from").over(in_time))
            .where("active").select("entry", "category", "active_from", "active_to"))


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id",
                   url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``(page_id, url, fetched_at, blocked, entry, category, active_from)``, a row per capture.

    A capture is blocked if an entry that covers its URL is active at its fetch time; of several,
    the longest one is named, then the one active last. Captures without a valid URL or fetch time
    are not blocked. Rows that repeat a capture are one row in the result.
    """
    own = [F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
           F.col(time_col).cast("timestamp").alias("fetched_at")]
    seen = captures.select(*own).select("*", F.explode_outer(url_keys(F.col("url"))).alias("entry"))
    held = active_intervals(changes)
    match = F.struct(F.length("entry").alias("length"), "active_from", "entry", "category")
    # A plain join on the entry: adaptive execution splits the rows of a very common host.
    return (seen.join(held, "entry", "left")
            .withColumn("match", F.when(
                (F.col("fetched_at") >= F.col("active_from"))
                & (F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to"))), match))
            .groupBy("page_id", "url", "fetched_at").agg(F.max("match").alias("match"))
            .select("page_id", "url", "fetched_at", F.col("match").isNotNull().alias("blocked"),
                    "match.entry", "match.category", "match.active_from"))
