"""Batch sessionization that stays balanced when one key holds a large share of events.

A session is a maximal run of a key's events in which consecutive events are at most
``gap`` apart; it spans [first event, last event + gap]. Phase one cuts each key's
events into time buckets and finds sessions inside every (key, bucket) with Spark's
session windows, so a busy key is spread over as many tasks as it has buckets. Phase
two merges, per key, the bucket sessions whose spans touch. Because each session's
span is the union of [t, t + gap] over its events, merging touching spans gives
exactly the sessions of the whole stream, and phase two only sees one row per
bucket session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, keys: list[str], ts: str, gap: str,
               bucket: str = "hour") -> DataFrame:
    """Sessions per key: ``keys``, ``session_start``, ``session_end`` (last + gap), ``num_events``.

    ``bucket`` is a ``date_trunc`` unit that splits the first phase.
    """
    local = (events.filter(F.col(ts).isNotNull())
             .groupBy(*keys, F.date_trunc(bucket, ts).alias("_bucket"),
                      F.session_window(ts, gap).alias("_session"))
             .agg(F.count(F.lit(1)).alias("_n"))
             .select(*keys, F.col("_session.start").alias("_start"),
                     F.col("_session.end").alias("_end"), "_n"))
    order = Window.partitionBy(*keys).orderBy("_start", "_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    flagged = local.withColumn("_reach", F.max("_end").over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("_start") > F.col("_reach")), 1)
        .otherwise(0))
    grouped = flagged.withColumn("_sid", F.sum("_new").over(upto))
    return grouped.groupBy(*keys, "_sid").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_n").cast("bigint").alias("num_events")).drop("_sid")
