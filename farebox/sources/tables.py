"""Readers for Parquet tables and the small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, so that a stream can watch it before anything is written there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path with wildcards."""
    found = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found))


def read_parquet(spark: SparkSession, *paths: str, merge_schema: bool = False) -> DataFrame:
    """Read one file, a folder, or year/month glob patterns of Parquet files."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(*paths)


def external_parquet_table(spark: SparkSession, name: str, pattern: str,
                           columns: list[tuple[str, str]]) -> DataFrame:
    """Replaceable table over the Parquet files that match ``pattern``, left in place.

    The files are listed anew here. A session that has read the table before sees files added
    later after ``REFRESH TABLE``, without a new declaration.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({S.ddl(columns)}) USING parquet LOCATION '{pattern}'")
    return spark.table(name)


def with_source_file(df: DataFrame, name: str = "filename") -> DataFrame:
    """Tag each row with the base name of the file it was read from, minus ``.gz``."""
    return df.withColumn(name, F.regexp_replace(F.col("_metadata.file_name"), r"\.gz$", ""))


def read_object_store(spark: SparkSession, uri: str, options: dict[str, str] | None = None
                      ) -> DataFrame:
    """Parquet scan over a bucket URI such as ``gs://`` or ``s3a://``.

    ``options`` carries the filesystem settings (``fs.<scheme>.*``); file sources pass
    reader options on to the Hadoop configuration of this scan. The connector jar
    itself comes with the cluster.
    """
    return spark.read.options(**(options or {})).parquet(uri)


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name and run ``query``."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def read_json(spark: SparkSession, paths, multi_line: bool = True, schema=None) -> DataFrame:
    """JSON files; by default each file is one document (such as an array of records)."""
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)
