"""Staging, union, clean trips, trip fact, dimensions and the monthly revenue mart.

Every model is lazy. The jobs in ``farebox.plans.warehouse`` decide which ones are
stored; the large shuffles are the de-duplication and the final aggregate, both of
which aggregate partially before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.codes import vendor_name
from farebox.functions.fingerprint import surrogate_key
from farebox.functions.time import SECOND_PATTERN, duration_minutes, month_start_date
from farebox.operators.relational import dedup_first

# Codes the green staging reads leniently (bad text gives NULL); yellow casts strictly.
GREEN_SAFE_CODES = ("rate_code_id", "trip_type", "payment_type")

DEDUP_KEYS = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# Service tags of the warehouse.
SERVICE_TAGS = ("Green", "Yellow")

UNKNOWN_ZONE = "Unknown Zone"
UNKNOWN_PAYMENT = "Unknown"


class ContractViolation(ValueError):
    """A model's columns differ from its declared contract."""


def schema_pairs(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def enforce_contract(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Fail unless ``df`` has exactly these column names, order and types."""
    actual = schema_pairs(df)
    if actual != list(columns):
        raise ContractViolation(f"expected {columns}, found {actual}")
    return df


def _stage(raw: DataFrame, service: str, layout: list[tuple[str, str]],
           safe: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    pickup, dropoff = S.SERVICE_TIMES[service]
    renames = dict(S.STAGE_RENAMES)
    renames[pickup] = "pickup_datetime"
    renames[dropoff] = "dropoff_datetime"
    source = {renames.get(c, c): c for c in raw.columns}
    out = []
    for name, sql_type in layout:
        col = F.col(source[name])
        if name in safe:
            col = col.try_cast(sql_type)
        else:
            col = col.cast(sql_type)
        out.append(col.alias(name))
    return raw.filter(F.col("VendorID").isNotNull()).select(*out, *keep)


def stage_green(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Green trips with shared names, exact money, and no rows without a vendor.

    Rate code, trip type and payment type are read leniently; congestion surcharge
    and the lineage column are dropped, unless ``keep`` names them.
    """
    return _stage(raw, "green", S.STAGE_GREEN_COLUMNS, GREEN_SAFE_CODES, keep)


def stage_yellow(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Yellow trips with shared names, exact money, strict casts, vendor required."""
    return _stage(raw, "yellow", S.STAGE_YELLOW_COLUMNS, (), keep)


def stage_fhv(raw_loaded: DataFrame) -> DataFrame:
    """For-hire trips from the loaded raw table; rows without a dispatching base dropped."""
    return (raw_loaded
            .filter(F.col("dispatching_base_num").isNotNull())
            .select("unique_row_id", "dispatching_base_num", "pickup_datetime",
                    F.col("dropOff_datetime").alias("dropoff_datetime"),
                    F.col("PUlocationID").alias("pickup_location_id"),
                    F.col("DOlocationID").alias("dropoff_location_id"),
                    F.col("SR_Flag").alias("sr_flag"),
                    F.col("Affiliated_base_number").alias("affiliated_base_number")))


def union_trips(green: DataFrame, yellow: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both staged services on all columns; yellow gets trip type 1 and e-hail fee 0."""
    g = green.withColumn("service_type", F.lit("Green"))
    y = yellow.withColumns({
        "trip_type": F.lit(1).cast("int"),
        "ehail_fee": F.lit(0).cast(S.MONEY),
        "service_type": F.lit("Yellow"),
    })
    cols = [*S.names(S.UNION_COLUMNS), *keep]
    return g.select(*cols).unionByName(y.select(*cols))


CLEAN_ORDER = [c for c in S.names(S.CLEAN_TRIP_COLUMNS)
               if c not in ("trip_id", "payment_type_description")]


def surviving_trips(unioned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per trip key; columns in ``keep`` decide last between equal rows.

    The key is (vendor, pickup time, pickup location, service). The survivor has the
    earliest drop-off, NULL first; remaining ties go to the row smallest in the other
    columns in output order, so any partitioning keeps the same row.
    """
    trips = (unioned
             .withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
             .select(*CLEAN_ORDER, *keep))
    return dedup_first(trips, DEDUP_KEYS, ["dropoff_datetime"])


def clean_trips(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Surviving trips with a surrogate ``trip_id`` and the payment description."""
    survivors = surviving_trips(unioned)
    payments = payment_types.select("payment_type",
                                    F.col("description").alias("payment_type_description"))
    described = survivors.join(payments, "payment_type", "left")
    trip_id = surrogate_key([F.col("vendor_id").cast("string"),
                             F.date_format("pickup_datetime", SECOND_PATTERN),
                             F.col("pickup_location_id").cast("string"),
                             F.col("service_type")])
    return described.select(
        trip_id.alias("trip_id"),
        *CLEAN_ORDER,
        F.coalesce(F.col("payment_type_description"), F.lit(UNKNOWN_PAYMENT))
        .alias("payment_type_description"),
    )


def zone_roles(zones: DataFrame, role: str) -> DataFrame:
    """The zone lookup renamed for one role ('pickup' or 'dropoff')."""
    return zones.select(F.col("LocationID").alias(f"{role}_location_id"),
                        F.col("Borough").alias(f"{role}_borough"),
                        F.col("Zone").alias(f"{role}_zone"))


def trip_fact(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips with both zones and the duration, under the 27-column contract.

    Every trip is kept; a location without a zone reads NULL borough and zone.
    """
    enriched = clean
    for role in ("pickup", "dropoff"):
        enriched = enriched.join(zone_roles(zones, role), f"{role}_location_id", "left")
    enriched = enriched.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime"))
    fact = enriched.select(*S.names(S.TRIP_FACT_COLUMNS))
    return enforce_contract(fact, S.TRIP_FACT_COLUMNS)


def zone_dimension(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("LocationID").alias("location_id"),
                        F.col("Borough").alias("borough"),
                        F.col("Zone").alias("zone"),
                        F.col("service_zone"))


def vendor_dimension(fact: DataFrame) -> DataFrame:
    """Vendors present in the fact, named where the id is known."""
    return (fact.select("vendor_id").distinct()
            .select("vendor_id", vendor_name("vendor_id").alias("vendor_name")))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per (pickup zone name, month, service): money sums, trip count and two averages.

    An unmatched location and a zone literally named 'Unknown Zone' form one group,
    because the grouping is on the coalesced expression itself.
    """
    sums = [("fare_amount", "revenue_monthly_fare")] + [
        (c, f"revenue_monthly_{c}") for c in
        ("extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
         "improvement_surcharge", "total_amount")]
    keys = [F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
            month_start_date("pickup_datetime").alias("revenue_month"),
            F.col("service_type")]
    aggs = [F.sum(src).alias(dst) for src, dst in sums] + [
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance"),
    ]
    return fact.groupBy(*keys).agg(*aggs)
