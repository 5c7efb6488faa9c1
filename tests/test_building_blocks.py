"""Small building blocks: readers, writers, scalar functions, fingerprints."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.fingerprint import fingerprint_columns, row_fingerprint
from farebox.functions.time import on_dates
from farebox.operators.relational import compare_side_by_side, top_k, union_common
from farebox.operators.scoring import apply_scalar
from farebox.sinks.files import write_parquet, write_report, write_single_file
from farebox.sources.tables import read_json, sql_over_views


def test_fingerprint_separator_and_fields(spark):
    df = spark.createDataFrame([(1, 23, 5.0), (12, 3, 5.0), (1, 23, 6.0)], "a int, b int, c double")
    plain = [r.f for r in df.select(row_fingerprint(
        [F.col("a").cast("string"), F.col("b").cast("string")]).alias("f")).collect()]
    assert plain[0] == plain[1]
    separated = [r.f for r in df.select(row_fingerprint(
        [F.col("a").cast("string"), F.col("b").cast("string")], separator="|").alias("f")).collect()]
    assert separated[0] != separated[1]
    full = [r.f for r in df.select(fingerprint_columns(df, ["a", "b", "c"]).alias("f")).collect()]
    short = [r.f for r in df.select(fingerprint_columns(df, ["a", "b"]).alias("f")).collect()]
    assert full[0] != full[2] and short[0] == short[2]


def test_day_filter_bounds(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 15, 23, 59, 59),),
                                (dt.datetime(2020, 3, 16, 0, 0, 0),)], "t timestamp")
    assert df.filter(on_dates("t", "2020-03-15")).count() == 1


def test_writers(spark, tmp_path):
    df = spark.range(100).withColumn("k", F.col("id") % 3)
    write_parquet(df, str(tmp_path / "four"), files=4)
    counts = spark.read.parquet(str(tmp_path / "four")).groupBy(
        "_metadata.file_name").count().collect()
    sizes = [r["count"] for r in counts]
    assert len(sizes) == 4 and sum(sizes) == 100 and max(sizes) - min(sizes) <= 8
    write_single_file(df, str(tmp_path / "one"))
    assert len(spark.read.parquet(str(tmp_path / "one")).inputFiles()) == 1
    write_report(df, str(tmp_path / "json"), fmt="json")
    assert spark.read.json(str(tmp_path / "json")).count() == 100


def test_json_sql_and_scalar(spark, tmp_path):
    (tmp_path / "doc.json").write_text('[{"a": 1}, {"a": 2}]')
    docs = read_json(spark, str(tmp_path / "doc.json"))
    assert docs.count() == 2
    total = sql_over_views(spark, "WITH d AS (SELECT a FROM docs) SELECT sum(a) AS s FROM d",
                           docs=docs).first().s
    assert total == 3
    out = apply_scalar(docs, lambda v: f"v{v}", "a", "label").orderBy("a").collect()
    assert [r.label for r in out] == ["v1", "v2"]


def test_union_compare_and_top_k(spark):
    g = spark.createDataFrame([(1, 10, "x")], "h int, z int, only_green string")
    y = spark.createDataFrame([(2, 10)], "h int, z int")
    assert union_common([g, y], tags=["green", "yellow"]).columns == ["h", "z", "service_type"]
    sides = compare_side_by_side(g.drop("only_green").withColumn("amount", F.lit(1.0)),
                                 y.withColumn("amount", F.lit(2.0)), ["h", "z"], "g_", "y_")
    rows = {(r.h, r.g_amount, r.y_amount) for r in sides.collect()}
    assert rows == {(1, 1.0, None), (2, None, 2.0)}
    ranked = top_k(spark.range(10), [F.col("id").desc()], 3).collect()
    assert [(r.position, r.id) for r in ranked] == [(1, 9), (2, 8), (3, 7)]


def test_vendor_names(spark):
    from farebox.functions.codes import vendor_name
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    got = [r.n for r in df.select(vendor_name("v").alias("n")).collect()]
    assert got == ["Creative Mobile Technologies", "VeriFone Inc.", None, "Unknown/Other", None]


def test_session_gap_of_exactly_five_minutes_stays_in_the_session(spark):
    from farebox.operators.sessions import sessionize
    base = dt.datetime(2020, 3, 1, 0, 0, 0)
    times = [base, base + dt.timedelta(minutes=5), base + dt.timedelta(minutes=10, seconds=1)]
    df = spark.createDataFrame([(1, t) for t in times], "k int, t timestamp")
    got = sorted((r.session_start, r.num_events) for r in
                 sessionize(df, ["k"], "t", "5 minutes").collect())
    assert got == [(times[0], 2), (times[2], 1)]


def test_partitioned_write_as_catalog_table_prunes(spark, tmp_path):
    from farebox.sinks.files import write_partitioned
    from tests.compare import plan_text
    df = spark.range(60).select((F.col("id") % 6).alias("day"), F.col("id").alias("v"))
    write_partitioned(df, str(tmp_path / "t"), ["day"], ["v"], table_name="part_probe")
    picked = spark.table("part_probe").filter(F.col("day").isin(1, 2))
    assert picked.count() == 20
    assert "PartitionFilters" in plan_text(picked)


def test_base_codes_of_numbers_of_any_length(spark):
    from farebox.functions.codes import base_code
    numbers = ["0", "00021", "2884", "2682", "4096", "007", "12345678", "100000000", "268435456",
               "9" * 36, "1" + "0" * 59, "7" * 60, "3" * 100]
    texts = [f"B{n}" for n in numbers] + ["B", "", "Bx1", "B-5", "B1.0", "b 15 ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "base string").select(
        "base", base_code("base").alias("code")).collect()

    def code(number):
        return ("s/" if number % 7 == 0 else "a/" if number % 3 == 0 else "e/") + f"{number:03x}"

    assert {r.base: r.code for r in rows} == {f"B{n}": code(int(n)) for n in numbers} | {
        "B": None, "": None, "Bx1": None, "B-5": None, "B1.0": None, "b 15 ": "a/00f", None: None}
