"""Jobs over folders of monthly trip files: typed conversion and tables over a name pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.codes import base_code
from farebox.functions.fingerprint import fingerprint_columns
from farebox.functions.text import blank_to_null
from farebox.plans.common import prepare
from farebox.plans.loads import WAREHOUSE_FINGERPRINT_FIELDS
from farebox.sinks.files import write_partitioned
from farebox.sinks.tables import materialize
from farebox.sources.tables import external_parquet_table

HIGH_VOLUME_FILE = r"(fhvhv_tripdata_([0-9]{4})-([0-9]{2})\.csv)"


def read_high_volume(spark: SparkSession, folder: str) -> DataFrame:
    """All gzipped CSV files of high-volume trips in a folder, typed, with name, year and month.

    Text keeps its spaces, quotes, commas and line breaks; empty text is NULL. Gzip does not
    split, so each file is read by one task.
    """
    rows = (prepare(spark).read.schema(S.struct(S.FHVHV_COLUMNS))
            .options(header=True, multiLine=True, lineSep="\n", escape='"',
                     timestampFormat="yyyy-MM-dd HH:mm:ss")
            .csv(f"{folder}/fhvhv_tripdata_*.csv.gz"))
    path = F.col("_metadata.file_path")
    return rows.select(
        F.regexp_extract(path, HIGH_VOLUME_FILE, 1).alias("filename"),
        *[(blank_to_null(c) if t == "string" else F.col(c)).alias(c) for c, t in S.FHVHV_COLUMNS],
        F.regexp_extract(path, HIGH_VOLUME_FILE, 2).cast("int").alias("year"),
        F.regexp_extract(path, HIGH_VOLUME_FILE, 3).cast("int").alias("month"))


def high_volume_trips(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Convert the high-volume files of ``folder`` to Parquet by the year and month of their names.

    Only the months being converted are replaced in ``output``. Returns every trip stored there
    with its base code, dates and locations.
    """
    write_partitioned(read_high_volume(spark, folder), output, ["year", "month"],
                      mode="overwrite", dynamic=True)
    return spark.read.parquet(output).select(
        "filename", "hvfhs_license_num", base_code("dispatching_base_num").alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID", "DOLocationID", "SR_Flag")


def external_parquet_trips(spark: SparkSession, folder: str, location: str,
                           external: str = "yellow_trips_files",
                           managed: str = "yellow_trips_fingerprinted") -> DataFrame:
    """Declare one table over all yellow files of ``folder``, and build a stored table from it.

    The stored table ``managed``, kept at ``location``, replaces any earlier one. It has every
    trip, repeats included, with a binary digest of vendor, times and locations.
    """
    files = external_parquet_table(prepare(spark), external,
                                   f"{folder}/yellow_tripdata_*.parquet", S.YELLOW_COLUMNS)
    digest = fingerprint_columns(files, WAREHOUSE_FINGERPRINT_FIELDS["yellow"], binary=True)
    return materialize(files.select(digest.alias("unique_row_id"), *files.columns), managed,
                       location=location, mode="overwrite")
