"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import decimal
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run on DuckDB over the tables in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f")
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        value = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return value.to_pydatetime().isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if hasattr(value, "item"):
        return _norm(value.item())
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in
                   pdf.astype(object).itertuples(index=False, name=None)), key=repr)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    cols, rows = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == cols
    got = rows_of_spark(spark_df)
    expected = sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)
    assert len(got) == len(expected), (len(got), len(expected))
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, mismatches[:5]


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
