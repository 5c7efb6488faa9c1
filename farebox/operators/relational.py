"""Lookups, unions, de-duplication, ranking and side-by-side comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """``UNION ALL`` by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def union_common(frames: list[DataFrame], tags: list[str] | None = None,
                 tag_column: str = "service_type") -> DataFrame:
    """``UNION ALL`` on the columns all inputs share, in the first input's order.

    With ``tags``, each input's rows are tagged in ``tag_column``.
    """
    shared = [c for c in frames[0].columns
              if all(c in set(f.columns) for f in frames[1:])]
    parts = []
    for i, frame in enumerate(frames):
        part = frame.select(*shared)
        if tags:
            part = part.withColumn(tag_column, F.lit(tags[i]))
        parts.append(part)
    return union_all(parts)


def dedup_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per ``keys``: the smallest by ``order``, then by all other columns.

    Ascending with NULLs first at every level, so the survivor is the same under any
    partitioning. Written as a ``min`` over a struct, which Spark aggregates partially
    before the shuffle: a key repeated in a third of all rows still sends at most one
    row per map task across the network.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = order + rest
    best = F.min(F.struct(*[F.col(c) for c in ranked])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in ranked]).select(*df.columns)


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based position column.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows); only
    those k rows are numbered.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).alias(position), *head.columns)


def number_rows(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Number every row of a small, bounded result by ``order`` (1-based).

    Use on already-aggregated results whose size is bounded by the domain
    (days in the calendar, brands, services), never on raw rows.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).alias(position), *df.columns)


def rank_rows(df: DataFrame, order: list[Column], path: str, position: str = "position"
              ) -> DataFrame:
    """Number every row of a result of any size by ``order`` (1-based), stored at ``path``.

    Rows are split into ranges of the order. Each range is numbered by itself, from where the
    rows of the ranges before it end, so only one row per range is put in a global order.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges.write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return stored.join(starts, "_range").select(
        (F.col("_start") + within).cast("int").alias(position), *df.columns)


def compare_side_by_side(left: DataFrame, right: DataFrame, keys: list[str],
                         left_prefix: str, right_prefix: str) -> DataFrame:
    """Full outer join on ``keys``; measures get a prefix and a missing side stays NULL."""
    def prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*keys, *[F.col(c).alias(f"{prefix}{c}") for c in df.columns
                                  if c not in keys])
    return prefixed(left, left_prefix).join(prefixed(right, right_prefix), keys, "full_outer")
