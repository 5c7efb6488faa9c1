"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import configure, new_run_dir
from farebox.sources.tables import read_table


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), data_dir, name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps read the files instead of repeating the work, also after executors are lost.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; null counts as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def map_rows(df: DataFrame, rows: Callable[[dict[str, list]], dict[str, list]],
             schema: str) -> DataFrame:
    """Apply ``rows`` to each Arrow batch, given and returned as columns of Python values."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = rows(batch.to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], f.type) for f in arrow_schema], schema=arrow_schema)

    return df.mapInArrow(run, schema)
