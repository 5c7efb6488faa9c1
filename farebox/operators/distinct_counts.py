"""Approximate distinct counts of any period from stored daily summaries.

A summary is a HyperLogLog sketch of the values of one day. Sketches merge without loss, so a
week, a year or a rolling period is answered from its days, never from the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.merge import partition_values, in_values, read_if_exists, upsert_partitions

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB a day.
LOG2_REGISTERS = 14


def daily_summaries(rows: DataFrame, day: Column, values: list[str]) -> DataFrame:
    """One row (day, month, summary) per day, of the distinct combinations of ``values``.

    NULL counts as a value. Rows without a day are left out. Each map task sends one sketch per
    day, so a busy day costs no more than a quiet one.
    """
    # The NULL flags keep (1, NULL) apart from (NULL, 1): the hash skips NULLs.
    combination = F.xxhash64(*[part for v in values for part in (F.col(v).isNull(), F.col(v))])
    return (rows.select(day.alias("day"), combination.alias("combination"))
            .filter("day IS NOT NULL").groupBy("day")
            .agg(F.hll_sketch_agg("combination", LOG2_REGISTERS).alias("summary"))
            .select("day", F.to_date(F.trunc("day", "month")).alias("month"), "summary"))


def add_to_summaries(spark: SparkSession, new: DataFrame, path: str, staging_path: str) -> None:
    """Merge new daily summaries into those stored at ``path``.

    Only the days in ``new`` change. Adding the same rows again changes nothing, so a stopped
    run can be repeated. ``staging_path`` takes the merged rows before any are replaced.
    """
    new.write.mode("overwrite").parquet(f"{staging_path}/new")
    batch = spark.read.parquet(f"{staging_path}/new")
    stored = read_if_exists(spark, path)
    if stored is not None:
        months = partition_values(batch, "month")
        same_days = (stored.filter(in_values("month", months))
                     .join(batch.select("day"), "day", "left_semi"))
        batch = (batch.unionByName(same_days).groupBy("day", "month")
                 .agg(F.hll_union_agg("summary").alias("summary")))
    upsert_partitions(spark, batch, path, ["day"], "month", f"{staging_path}/merged")


def count_between(summaries: DataFrame, first, last) -> DataFrame:
    """Distinct values from ``first`` to ``last`` (dates, both included): one row, ``num_distinct``."""
    return (summaries.filter(F.col("day").between(F.lit(first), F.lit(last)))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("summary")), F.lit(0))
                 .alias("num_distinct")))


def rolling_counts(summaries: DataFrame, days: int) -> DataFrame:
    """For every stored day, the distinct values of that day and the ``days`` - 1 days before it.

    Days are dealt into blocks of ``days``. A period reaches back into the block before at most,
    so each summary is sent to two blocks, whatever the length of the period.
    """
    number = F.unix_date("day")
    own_block = F.floor(number / days)
    period = Window.partitionBy("block").orderBy("number").rangeBetween(1 - days, 0)
    return (summaries.select("day", "summary", number.alias("number"), own_block.alias("own_block"),
                             F.explode(F.array(own_block, own_block + 1)).alias("block"))
            .withColumn("merged", F.hll_union_agg("summary").over(period))
            .filter("block = own_block")
            .select("day", F.hll_sketch_estimate("merged").alias("num_distinct")))
