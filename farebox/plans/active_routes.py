"""How many different routes were driven lately, from daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.distinct_counts import add_to_summaries, daily_summaries, rolling_counts
from farebox.plans.common import run_dir, table


def route_summaries(trips: DataFrame) -> DataFrame:
    """Daily summaries of the routes (pickup and drop-off location, in that direction)."""
    return daily_summaries(trips, F.to_date("tpep_pickup_datetime"),
                           ["PULocationID", "DOLocationID"])


def rolling_active_routes(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Routes driven in the four weeks up to each day that has trips, within about 2 %.

    The trips are read once, into one stored summary per day. A new month of trips is added with
    ``add_to_summaries``, and any other period is answered by ``count_between``.
    """
    work = run_dir(spark, "rolling_active_routes")
    summaries = f"{work}/route_summaries"
    trips = table(spark, data_dir, "yellow_trips")
    add_to_summaries(spark, route_summaries(trips), summaries, f"{work}/staging")
    return (rolling_counts(spark.read.parquet(summaries), days)
            .select(F.col("day").alias("pickup_date"),
                    F.col("num_distinct").alias("approx_routes")))
