"""Copies of a table that are quick to filter on any of several columns.

Sorting by one column helps filters on that column alone. Here rows follow a Z-order curve:
each column is cut into ranges of about equal row counts, and the bits of the range numbers are
interleaved. A file then covers a small part of every column, so the minimum and maximum in its
footer let Spark skip it for most filter values.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each column is cut into up to 2^RANGE_BITS ranges.
RANGE_BITS = 5


def count_and_bounds(df: DataFrame, columns: dict[str, Column]) -> tuple[int, dict[str, list]]:
    """Number of rows, and the bounds between ranges of about equal row counts, from one scan.

    There are up to 31 bounds per column.
    """
    steps = [i / 2 ** RANGE_BITS for i in range(1, 2 ** RANGE_BITS)]
    count, *bounds = df.agg(F.count("*"), *[F.percentile_approx(c, steps)
                                            for c in columns.values()]).first()
    return count, {name: sorted(set(b or [])) for name, b in zip(columns, bounds)}


def curve_position(columns: dict[str, Column], bounds: dict[str, list]) -> Column:
    """Place on the Z-order curve. NULL counts as lowest."""
    bits = []
    for place, (name, column) in enumerate(columns.items()):
        number = reduce(add, [F.coalesce(column > b, F.lit(False)).cast("int")
                              for b in bounds[name]], F.lit(0))
        bits += [F.shiftleft(F.shiftright(number, i).bitwiseAND(1), i * len(columns) + place)
                 for i in range(RANGE_BITS)]
    return reduce(add, bits)


def write_clustered(df: DataFrame, path: str, columns: dict[str, Column],
                    rows_per_file: int = 2_000_000, min_files: int = 64,
                    mode: str = "errorifexists") -> None:
    """Write all rows and columns of ``df`` unchanged, clustered by several columns at once.

    ``columns`` names numeric expressions over the columns that queries filter on. Files hold about
    ``rows_per_file`` rows, so that each is one row group; a small table still gets ``min_files``,
    as a file is the least that a filter can skip. Rows of one place on the curve are ordered by
    the columns themselves, so a value that a third of all rows share is spread over many files.
    """
    spark = df.sparkSession
    num_rows, bounds = count_and_bounds(df, columns)
    files = max(min_files, -(-num_rows // rows_per_file))
    position = curve_position(columns, bounds)
    laid_out = df.repartitionByRange(files, position, *columns.values())
    # The default timestamp format of Spark's Parquet files has no minimum and maximum.
    setting = "spark.sql.parquet.outputTimestampType"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "TIMESTAMP_MICROS")
    try:
        laid_out.write.mode(mode).parquet(path)
    finally:
        spark.conf.set(setting, previous)


def scan_shares(copy: DataFrame, value: Column) -> DataFrame:
    """For each value of a column: its rows, and the share of bytes that a filter on it reads.

    A filter reads the files whose minimum and maximum enclose its value. Their bytes are those of
    the files that begin at or below the value, less those that end below it. The running totals
    go through one task, over one row per distinct value. NULL has no row, as no filter on
    a value finds it.
    """
    in_files = (copy.select(value.alias("value"), F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.file_size").alias("bytes"))
                .filter("value IS NOT NULL").groupBy("file", "bytes", "value")
                .agg(F.count("*").alias("rows")))
    files = in_files.groupBy("file", "bytes").agg(F.min("value").alias("low"),
                                                  F.max("value").alias("high"))
    none = F.lit(0).cast("long")
    parts = (in_files.select("value", "rows", none.alias("begins"), none.alias("ends"))
             .union(files.select("low", none, "bytes", none))
             .union(files.select("high", none, none, "bytes")))
    totals = parts.groupBy("value").agg(*[F.sum(c).alias(c) for c in ("rows", "begins", "ends")])
    up_to = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy("value").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    read = F.sum("begins").over(up_to) - F.sum("ends").over(up_to) + F.col("ends")
    return totals.select("value", "rows",
                         (read / F.sum("begins").over(everything)).alias("share_read"))
