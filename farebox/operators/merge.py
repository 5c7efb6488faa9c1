"""Insert-only merges, upserts, incremental slices and additive schema changes.

Targets are partitioned by a column that every key determines (the pickup date of a
fingerprint that contains the pickup time, the pickup month of a trip id), so a merge
only reads the target partitions its batch touches, never the whole history. The
``*_table`` variants work on catalog tables, the path variants on plain Parquet folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sinks.files import rebalance


def read_if_exists(spark: SparkSession, path: str, merge_schema: bool = False
                   ) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def partition_values(batch: DataFrame, column: str) -> list:
    """Distinct values of a partition column in a batch (a bounded set, such as dates)."""
    return [r[0] for r in batch.select(column).distinct().collect()]


def in_values(column: str, values: list) -> Column:
    """Membership that also matches NULL when the values include it."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if len(present) != len(values):
        cond = cond | F.col(column).isNull()
    return cond


def touched(target: DataFrame, batch: DataFrame, partition_by: str | None) -> DataFrame:
    """The target restricted to the partitions the batch touches (partition pruning)."""
    if not partition_by:
        return target
    return target.filter(in_values(partition_by, partition_values(batch, partition_by)))


def new_rows(spark: SparkSession, batch: DataFrame, target_path: str, key: list[str],
             partition_by: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is absent from the target; repeats inside the batch stay."""
    target = read_if_exists(spark, target_path)
    if target is None:
        return batch
    on = ([partition_by] if partition_by else []) + key
    existing = touched(target, batch, partition_by).select(*on)
    return batch.join(existing, on=[batch[c].eqNullSafe(existing[c]) for c in on],
                      how="left_anti")


def append(df: DataFrame, target_path: str, partition_by: str | None = None) -> None:
    """Append to a Parquet table, clustering each partition's rows into few files."""
    if partition_by:
        (rebalance(df, [partition_by]).write.mode("append").partitionBy(partition_by)
         .parquet(target_path))
    else:
        df.write.mode("append").parquet(target_path)


def merge_insert_only(spark: SparkSession, batch: DataFrame, target_path: str,
                      key: list[str], partition_by: str | None = None) -> None:
    """Insert the batch rows whose key the target lacks; never update.

    Loading the same batch twice adds nothing the second time; duplicates inside
    one batch all go in. ``batch`` should be stored (a staging table) because it is
    read once for its partitions and once for the insert.
    """
    append(new_rows(spark, batch, target_path, key, partition_by), target_path, partition_by)


def contested_keys(held: DataFrame, key: str, source: str) -> DataFrame:
    """Keys that more than one source holds, one row each, with the first of their sources.

    The minimum and maximum per key are partial aggregates, so a key repeated in a third of
    all rows still sends one row per map task.
    """
    return (held.groupBy(key).agg(F.min(source).alias("first_source"),
                                  F.max(source).alias("last_source"))
            .filter("first_source <> last_source").select(key, "first_source"))


def first_source_rows(rows: DataFrame, contested: DataFrame, key: str, source: str
                      ) -> DataFrame:
    """Per key, all rows from the first source that holds it.

    This is what loading the sources one by one in order with an insert-only merge keeps.
    ``contested`` is the stored result of ``contested_keys``. With no aggregate between the
    shuffle and the join, adaptive execution can split a key that many rows share.
    """
    return (rows.join(contested, key, "left")
            .filter(F.col("first_source").isNull() | (F.col("first_source") == F.col(source)))
            .select(*rows.columns))


def newest_value(target: DataFrame | None, ts: str):
    """The target's largest ``ts`` in microseconds since 1970, or None for no rows or no target.

    A number, unlike a Python datetime, does not depend on the time zone of the driver.
    """
    if target is None:
        return None
    return target.agg(F.unix_micros(F.max(ts))).first()[0]


def incremental_slice(source: DataFrame, newest, ts: str, lookback: str | None = None
                      ) -> DataFrame:
    """Rows strictly later than ``newest`` (the target's maximum); all rows when it is None.

    The cut is a literal, so the filter reaches the source scan. With ``lookback``
    (an interval such as '2 days') the cut moves back by that much, so late rows are
    offered again and an upsert absorbs them.
    """
    if newest is None:
        return source
    cut = F.timestamp_micros(F.lit(newest))
    if lookback:
        cut = cut - F.expr(f"INTERVAL {lookback}")
    return source.filter(F.col(ts) > cut)


def path_exists(spark: SparkSession, path: str) -> bool:
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def merged_rows(spark: SparkSession, batch: DataFrame, target: DataFrame | None,
                key: list[str], partition_by: str, staging_path: str) -> DataFrame:
    """The partitions a batch touches as they are after the upsert, stored at ``staging_path``.

    Overwriting partitions removes their old files first. If a job stops there, running the
    upsert again with the same ``staging_path`` takes the rows stored here, so none are lost.
    """
    # Spark leaves this marker when a write has finished.
    if not path_exists(spark, f"{staging_path}/_SUCCESS"):
        merged = batch
        if target is not None:
            kept = touched(target, batch, partition_by).join(batch.select(*key), key, "left_anti")
            merged = kept.unionByName(batch, allowMissingColumns=True)
        merged.write.mode("overwrite").parquet(staging_path)
    return spark.read.parquet(staging_path)


def upsert_partitions(spark: SparkSession, batch: DataFrame, target_path: str, key: list[str],
                      partition_by: str, staging_path: str) -> None:
    """Replace target rows whose key is in the batch and insert the rest.

    Only the partitions the batch touches are rewritten, from their merged rows (see
    ``merged_rows``). New batch columns are kept; older rows read NULL in them.
    """
    target = read_if_exists(spark, target_path, merge_schema=True)
    staged = merged_rows(spark, batch, target, key, partition_by, staging_path)
    (rebalance(staged, [partition_by]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
     .parquet(target_path))


def shared_partitions(batch: DataFrame, target: DataFrame, partition_by: str, source: str
                      ) -> list:
    """Partition values of the batch that the target or a second source of the batch also holds.

    Only they can hold a key twice. One row per partition value reaches the driver, and of the
    target no column but the partition is read.
    """
    held = (batch.groupBy(partition_by)
            .agg(F.min(source).alias("first"), F.max(source).alias("last")).collect())
    stored = target.filter(in_values(partition_by, [r[0] for r in held]))
    known = set(partition_values(stored, partition_by))
    return [r[0] for r in held if r[0] in known or r["first"] != r["last"]]


def merge_insert_only_table(spark: SparkSession, batch: DataFrame, table_name: str, key: str,
                            partition_by: str, source: str, contested_path: str) -> None:
    """Insert the batch rows whose key the table lacks; never update.

    If several sources of the batch hold a key, the rows of the first go in, repeats
    included. ``key`` must determine the partition value, so rows of partitions that one source
    alone holds go in without a look at their keys: a new month compares only the days that an
    earlier file also has. ``batch`` should be stored, as it is read several times; the contested
    keys are stored at ``contested_path``.
    """
    target = spark.table(table_name)
    shared = shared_partitions(batch, target, partition_by, source)
    is_shared = F.coalesce(in_values(partition_by, shared), F.lit(False))
    fresh = batch.filter(~is_shared)
    if shared:
        compared = batch.filter(is_shared)
        # Rows already in the table count as an earlier source than any in the batch.
        stored = target.filter(is_shared).select(key, F.lit("").alias(source))
        held = compared.select(key, source).unionByName(stored)
        contested_keys(held, key, source).write.parquet(contested_path)
        fresh = fresh.unionByName(
            first_source_rows(compared, spark.read.parquet(contested_path), key, source))
    rebalance(fresh.select(*target.columns), [partition_by]).write.insertInto(table_name)


def upsert_table(spark: SparkSession, batch: DataFrame, table_name: str, key: str,
                 partition_by: str, staging_path: str) -> None:
    """Replace rows of a catalog table whose ``key`` is in the batch; insert the rest.

    The table is partitioned by ``partition_by``, which ``key`` determines. Columns new in
    the batch are added to the table first; older rows read NULL in them. Only the touched
    partitions are rewritten, from their merged rows (see ``merged_rows``). If the table has no
    rows in them, the batch goes in as it is. ``batch`` should be stored, as it is read several
    times, unless the table is empty.
    """
    from farebox.sinks.tables import add_missing_columns
    add_missing_columns(spark, table_name, batch)
    target = spark.table(table_name)
    # A stopped upsert may have removed old files whose rows are at ``staging_path``.
    if path_exists(spark, f"{staging_path}/_SUCCESS") or not (
            target.isEmpty() or touched(target, batch, partition_by).isEmpty()):
        staged = merged_rows(spark, batch, target, [key], partition_by, staging_path)
    else:
        staged = spark.createDataFrame([], target.schema).unionByName(
            batch, allowMissingColumns=True)
    out = rebalance(staged.select(*target.columns), [partition_by])
    # insertInto takes the overwrite mode from the session, so set it for this write only
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out.write.insertInto(table_name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
