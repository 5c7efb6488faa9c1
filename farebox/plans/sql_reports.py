"""Reports that SQL users call with parameters: ``SELECT * FROM top_pickup_zone(DATE '2019-11-18')``.

Spark puts a function's body into the query that calls it, so its parameters reach the scan as
filters, just like the literals of the Python jobs in ``farebox.plans.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.common import table

TABLES = ("yellow_trips", "green_trips", "taxi_zones")

REPORT_FUNCTIONS = {
    "trips_on_day": """(day DATE COMMENT 'UTC day of the pickup')
        RETURNS TABLE (num_trips BIGINT)
        COMMENT 'Yellow trips that started on a day'
        RETURN SELECT count(*) FROM yellow_trips
               WHERE tpep_pickup_datetime >= trips_on_day.day
                 AND tpep_pickup_datetime < date_add(trips_on_day.day, 1)""",
    "short_trip_count": """(month DATE COMMENT 'First day of the month', max_miles DOUBLE DEFAULT 1.0)
        RETURNS TABLE (num_trips BIGINT)
        COMMENT 'Green trips of a month of at most this many miles'
        RETURN SELECT count(*) FROM green_trips
               WHERE lpep_pickup_datetime >= short_trip_count.month
                 AND lpep_pickup_datetime < add_months(short_trip_count.month, 1)
                 AND trip_distance <= short_trip_count.max_miles""",
    "top_pickup_zone": """(day DATE COMMENT 'UTC day of the pickup')
        RETURNS TABLE (PULocationID INT, Zone STRING, sum_amount DOUBLE)
        COMMENT 'Pickup zone with the largest summed green total amount on a day'
        RETURN SELECT t.PULocationID, z.Zone, sum(t.total_amount) AS amount
               FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
               WHERE t.lpep_pickup_datetime >= top_pickup_zone.day
                 AND t.lpep_pickup_datetime < date_add(top_pickup_zone.day, 1)
               GROUP BY t.PULocationID, z.Zone ORDER BY amount DESC, t.PULocationID LIMIT 1""",
}


def register_reports(spark: SparkSession, data_dir: str) -> None:
    """Declare the tables in ``data_dir`` and the report functions for this session's SQL."""
    for name in TABLES:
        table(spark, data_dir, name).createOrReplaceTempView(name)
    for name, definition in REPORT_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {definition}")


def top_pickup_zone_by_sql(spark: SparkSession, data_dir: str, day: str = "2019-11-18"
                           ) -> DataFrame:
    """The top pickup zone of a day, asked in SQL with the day as a parameter."""
    register_reports(spark, data_dir)
    return spark.sql("SELECT * FROM top_pickup_zone(CAST(:day AS DATE))", {"day": day})
