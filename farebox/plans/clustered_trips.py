"""A copy of the yellow trips for queries by place or by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.common import run_dir, table
from farebox.sinks.clustered import scan_shares, write_clustered


def clustered_scan_shares(spark: SparkSession, data_dir: str, copy_path: str | None = None
                          ) -> DataFrame:
    """Write the trips clustered by pickup location and time; report what each filter reads.

    One row per pickup location and per pickup day, with its trips and the share of the copy's bytes
    in files that a query for it has to read. A copy already at ``copy_path`` is replaced.
    """
    path = copy_path or f"{run_dir(spark, 'clustered_scan_shares')}/yellow_trips"
    write_clustered(table(spark, data_dir, "yellow_trips"), path,
                    {"place": F.col("PULocationID"),
                     "time": F.unix_micros("tpep_pickup_datetime")}, mode="overwrite")
    copy = spark.read.parquet(path)
    filters = {"PULocationID": F.col("PULocationID"),
               "pickup_date": F.to_date("tpep_pickup_datetime")}
    shares = [scan_shares(copy, value).select(
        F.lit(name).alias("filter_column"), F.col("value").cast("string").alias("filter_value"),
        F.col("rows").alias("num_trips"), "share_read") for name, value in filters.items()]
    return shares[0].union(shares[1])
