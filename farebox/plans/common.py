"""Input loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.session import configure, new_run_dir
from farebox.sources.tables import read_table


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings (UTC session time, adaptive execution)."""
    return configure(spark)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, name)


def run_dir(spark: SparkSession, label: str) -> str:
    return new_run_dir(spark, label)
