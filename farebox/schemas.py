"""Column layouts of the trip services and of the warehouse contracts.

Each layout is a list of ``(name, sql_type)`` pairs in file or contract order, so the
same definition drives CSV parsing, casts, schema checks and DDL.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = "decimal(38,9)"

# Yellow trip files, in file column order.
YELLOW_COLUMNS = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("RatecodeID", "int"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]

# Green trip files, in file column order.
GREEN_COLUMNS = [
    ("VendorID", "int"),
    ("lpep_pickup_datetime", "timestamp"),
    ("lpep_dropoff_datetime", "timestamp"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "int"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "int"),
    ("trip_type", "int"),
    ("congestion_surcharge", "double"),
]

# For-hire vehicle files, in file column order.
FHV_COLUMNS = [
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp"),
    ("dropOff_datetime", "timestamp"),
    ("PUlocationID", "int"),
    ("DOlocationID", "int"),
    ("SR_Flag", "int"),
    ("Affiliated_base_number", "string"),
]

# High-volume for-hire files, in file column order. The shared-ride flag is text.
FHVHV_COLUMNS = [
    ("hvfhs_license_num", "string"),
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("SR_Flag", "string"),
]

SERVICE_COLUMNS = {"yellow": YELLOW_COLUMNS, "green": GREEN_COLUMNS, "fhv": FHV_COLUMNS,
                   "fhvhv": FHVHV_COLUMNS}

# Pickup and drop-off column of each service.
SERVICE_TIMES = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropOff_datetime"),
    "fhvhv": ("pickup_datetime", "dropoff_datetime"),
}

# Staging renames shared by both metered services.
STAGE_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount",
]

# Staged green trips.
STAGE_GREEN_COLUMNS = [
    ("vendor_id", "int"),
    ("rate_code_id", "int"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"),
    ("trip_distance", MONEY),
    ("trip_type", "int"),
    ("fare_amount", MONEY),
    ("extra", MONEY),
    ("mta_tax", MONEY),
    ("tip_amount", MONEY),
    ("tolls_amount", MONEY),
    ("ehail_fee", MONEY),
    ("improvement_surcharge", MONEY),
    ("total_amount", MONEY),
    ("payment_type", "int"),
]

# Staged yellow trips: the green layout without trip type and e-hail fee.
STAGE_YELLOW_COLUMNS = [c for c in STAGE_GREEN_COLUMNS if c[0] not in ("trip_type", "ehail_fee")]

UNION_COLUMNS = STAGE_GREEN_COLUMNS + [("service_type", "string")]

# Clean, de-duplicated trips.
CLEAN_TRIP_COLUMNS = [
    ("trip_id", "string"),
    ("vendor_id", "int"),
    ("service_type", "string"),
    ("rate_code_id", "int"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"),
    ("trip_distance", MONEY),
    ("trip_type", "int"),
    ("fare_amount", MONEY),
    ("extra", MONEY),
    ("mta_tax", MONEY),
    ("tip_amount", MONEY),
    ("tolls_amount", MONEY),
    ("ehail_fee", MONEY),
    ("improvement_surcharge", MONEY),
    ("total_amount", MONEY),
    ("payment_type", "int"),
    ("payment_type_description", "string"),
]

# The trip fact's 27-column contract.
TRIP_FACT_COLUMNS = [
    ("trip_id", "string"),
    ("vendor_id", "int"),
    ("service_type", "string"),
    ("rate_code_id", "int"),
    ("pickup_location_id", "int"),
    ("pickup_borough", "string"),
    ("pickup_zone", "string"),
    ("dropoff_location_id", "int"),
    ("dropoff_borough", "string"),
    ("dropoff_zone", "string"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"),
    ("trip_distance", MONEY),
    ("trip_type", "int"),
    ("trip_duration_minutes", "bigint"),
    ("fare_amount", MONEY),
    ("extra", MONEY),
    ("mta_tax", MONEY),
    ("tip_amount", MONEY),
    ("tolls_amount", MONEY),
    ("ehail_fee", MONEY),
    ("improvement_surcharge", MONEY),
    ("total_amount", MONEY),
    ("payment_type", "int"),
    ("payment_type_description", "string"),
]

# Revenue mart.
MONTHLY_ZONE_REVENUE_COLUMNS = [
    ("pickup_zone", "string"),
    ("revenue_month", "date"),
    ("service_type", "string"),
    ("revenue_monthly_fare", MONEY),
    ("revenue_monthly_extra", MONEY),
    ("revenue_monthly_mta_tax", MONEY),
    ("revenue_monthly_tip_amount", MONEY),
    ("revenue_monthly_tolls_amount", MONEY),
    ("revenue_monthly_ehail_fee", MONEY),
    ("revenue_monthly_improvement_surcharge", MONEY),
    ("revenue_monthly_total_amount", MONEY),
    ("total_monthly_trips", "bigint"),
    ("avg_monthly_passenger_count", "double"),
    ("avg_monthly_trip_distance", "double"),
]

ZONE_COLUMNS = [("LocationID", "int"), ("Borough", "string"), ("Zone", "string"),
                ("service_zone", "string")]
PAYMENT_TYPE_COLUMNS = [("payment_type", "int"), ("description", "string")]


def ddl(columns: list[tuple[str, str]]) -> str:
    """``name type, ...`` DDL text for a column layout."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns)


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """A ``StructType`` for a column layout."""
    return T.StructType.fromDDL(ddl(columns))


def names(columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in columns]
