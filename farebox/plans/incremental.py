"""Incremental maintenance of stored tables.

``incremental_trip_fact`` grows a stored trip fact with only the trips picked up after
its newest pickup and upserts them by ``trip_id``; the fact is a catalog table
partitioned by pickup month. A trip id fixes its pickup month, so an upsert reads and
rewrites only the months its rows fall in. ``append_with_new_columns`` appends a batch carrying a column the
stored table lacks: the table's schema gains the column first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.time import month_start_date, ts_literal
from farebox.models import warehouse as wh
from farebox.operators.merge import incremental_slice, newest_value, upsert_table
from farebox.plans.common import run_dir, table
from farebox.plans.warehouse import TRIP_FACT_SQL
from farebox.sinks.tables import add_missing_columns, ensure_table

PARTITION = "pickup_month"


def trip_fact_from(green: DataFrame, yellow: DataFrame, payments: DataFrame,
                   zones: DataFrame) -> DataFrame:
    return wh.trip_fact(wh.clean_trips(wh.union_trips(wh.stage_green(green),
                                                      wh.stage_yellow(yellow)), payments), zones)


def grow_fact(spark: SparkSession, offer, target: str, work: str, run: int,
              lookback: str | None = None) -> None:
    """One incremental run: offer rows later than the target's newest pickup, upsert them.

    ``offer(newest, lookback)`` builds the fact from the trips picked up after
    ``newest`` (less ``lookback``; all trips when ``newest`` is None). The
    de-duplication key contains the pickup time, so cutting the raw trips first equals
    cutting the finished fact, and the cut reaches the scan. The first rows go straight into the
    table; later ones are stored first, as the upsert reads them several times.
    """
    newest = newest_value(spark.table(target), "pickup_datetime")
    batch = incremental_slice(offer(newest, lookback), newest, "pickup_datetime", lookback)
    batch = batch.withColumn(PARTITION, month_start_date("pickup_datetime"))
    if newest is not None:
        staging = f"{work}/staging/run{run}"
        batch.write.parquet(staging)
        batch = spark.read.parquet(staging)
        if batch.isEmpty():
            return
    upsert_table(spark, batch, target, "trip_id", PARTITION, f"{work}/merge/run{run}")


def incremental_trip_fact(spark: SparkSession, data_dir: str,
                          first_cut: str = "2020-01-01 00:00:00") -> DataFrame:
    """Run 1 builds the fact from trips before ``first_cut``; runs 2 and 3 offer all trips.

    Each run writes only rows strictly later than the target's newest pickup; run 3
    changes nothing. Returns the stored fact.
    """
    green = table(spark, data_dir, "green_trips")
    yellow = table(spark, data_dir, "yellow_trips")
    payments = table(spark, data_dir, "payment_types")
    zones = table(spark, data_dir, "taxi_zones")
    work = run_dir(spark, "incremental_trip_fact")
    target = f"trip_fact_{work.rsplit('/', 1)[-1][:12]}"
    ensure_table(spark, target, S.TRIP_FACT_COLUMNS + [(PARTITION, "date")], f"{work}/{target}",
                 [PARTITION])

    def before(cut_text):
        cut = ts_literal(cut_text)
        return lambda newest, lookback: trip_fact_from(
            green.filter(F.col("lpep_pickup_datetime") < cut),
            yellow.filter(F.col("tpep_pickup_datetime") < cut), payments, zones)

    def after(newest, lookback):
        g, y = green, yellow
        if newest is not None:
            g = incremental_slice(green, newest, "lpep_pickup_datetime", lookback)
            y = incremental_slice(yellow, newest, "tpep_pickup_datetime", lookback)
        return trip_fact_from(g, y, payments, zones)

    grow_fact(spark, before(first_cut), target, work, 1)
    grow_fact(spark, after, target, work, 2)
    grow_fact(spark, after, target, work, 3)
    return spark.table(target).select(*S.names(S.TRIP_FACT_COLUMNS))


INCREMENTAL_TRIP_FACT_SQL = TRIP_FACT_SQL


def append_with_new_columns(spark: SparkSession, data_dir: str,
                            split: str = "2020-01-01 00:00:00") -> DataFrame:
    """Store yellow trips before ``split`` without congestion surcharge, then append the
    rest with it: the table gains the column and the older rows read NULL in it."""
    yellow = table(spark, data_dir, "yellow_trips")
    original = [c for c in S.YELLOW_COLUMNS if c[0] != "congestion_surcharge"]
    work = run_dir(spark, "append_with_new_columns")
    name = f"yellow_trips_{work.rsplit('/', 1)[-1][:12]}"
    ensure_table(spark, name, original, f"{work}/{name}")
    cut = ts_literal(split)
    first = yellow.filter(F.col("tpep_pickup_datetime") < cut).select(*S.names(original))
    first.write.insertInto(name)
    batch = yellow.filter(F.col("tpep_pickup_datetime") >= cut).select(
        *S.names(S.YELLOW_COLUMNS))
    add_missing_columns(spark, name, batch)
    batch.select(*spark.table(name).columns).write.insertInto(name)
    return spark.table(name)


APPEND_WITH_NEW_COLUMNS_SQL = f"""
SELECT {', '.join(n for n, _ in S.YELLOW_COLUMNS if n != 'congestion_surcharge')},
       CASE WHEN tpep_pickup_datetime >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
            THEN congestion_surcharge END AS congestion_surcharge
FROM yellow_trips
"""
