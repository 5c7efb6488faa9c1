"""File writers: balanced Parquet, single-file reports, JSON records, partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rebalance(df: DataFrame, columns: list[str]) -> DataFrame:
    """Hash-distribute rows by ``columns`` with adaptive splitting of skewed values."""
    return df.hint("rebalance", *columns)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  files: int | None = None) -> None:
    """Write Parquet; with ``files``, exactly that many balanced files.

    ``repartition(n)`` deals each input partition's rows round-robin, so file sizes
    differ by at most a few rows per input partition whatever the key distribution. ``mode`` is 'overwrite', 'append' or
    'errorifexists' (fail when the path exists).
    """
    out = df.repartition(files) if files else df
    out.write.mode(mode).parquet(path)


def write_single_file(df: DataFrame, path: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None,
                      mode: str = "errorifexists") -> None:
    """Write a small report as one file; ``mode='overwrite'`` replaces earlier output.

    ``repartition(1)`` adds an exchange so the upstream aggregate still runs in
    parallel; only the final, already small result is funnelled into one writer.
    """
    df.repartition(1).write.mode(mode).format(fmt).options(**(options or {})).save(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines records, one object per row, NULL fields written as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      cluster_by: list[str] | None = None, mode: str = "errorifexists",
                      dynamic: bool = False, table_name: str | None = None) -> None:
    """Write a table partitioned by ``partition_by`` and sorted by ``cluster_by`` in files.

    Rows are rebalanced on the partition columns: adaptive execution gathers each
    value's rows into few files, splits a hot value over several tasks, and merges
    small ones. With ``dynamic``, an overwrite replaces only the partitions present
    in ``df``. With ``table_name`` the folder is also registered as a catalog table.
    """
    keys = partition_by + (cluster_by or [])
    out = rebalance(df, partition_by).sortWithinPartitions(*keys)
    writer = out.write.mode(mode).partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if table_name:
        # a catalog table records its partitions, so filters prune before any listing
        writer.format("parquet").option("path", path).saveAsTable(table_name)
    else:
        writer.parquet(path)


def write_report(df: DataFrame, target: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None, as_table: bool = False,
                 mode: str = "errorifexists") -> None:
    """Send a result to files at ``target`` or, with ``as_table``, to a catalog table.

    ``fmt`` and ``options`` select any installed writer (for example a warehouse
    connector's format and its table and staging-bucket options).
    """
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.save(target)
