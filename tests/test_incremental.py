"""Incremental fact, insert-only merge and additive schema changes."""

import datetime as dt

from farebox.operators import merge as M
from farebox.plans import incremental as I
from tests.compare import assert_same


def test_incremental_fact_equals_full_rebuild(spark, small_dir):
    assert_same(I.incremental_trip_fact(spark, small_dir), small_dir,
                I.INCREMENTAL_TRIP_FACT_SQL)


def test_append_with_new_columns(spark, small_dir):
    out = I.append_with_new_columns(spark, small_dir)
    assert out.columns[-1] == "congestion_surcharge" and len(out.columns) == 18
    assert_same(out, small_dir, I.APPEND_WITH_NEW_COLUMNS_SQL)


def _ts(text):
    return dt.datetime.fromisoformat(text)


def test_insert_only_merge_keeps_batch_repeats_and_adds_nothing_twice(spark, tmp_path):
    target = str(tmp_path / "t")
    batch = spark.createDataFrame([("a", 1, dt.date(2020, 1, 1)), ("a", 1, dt.date(2020, 1, 1)),
                                   ("b", 2, None)], "k string, v int, d date")
    M.merge_insert_only(spark, batch, target, ["k"], "d")
    assert spark.read.parquet(target).count() == 3
    M.merge_insert_only(spark, batch, target, ["k"], "d")
    assert spark.read.parquet(target).count() == 3


def test_incremental_slice_is_strict_and_takes_all_on_first_run(spark):
    rows = spark.createDataFrame([(_ts("2020-01-01 00:00:00"),), (_ts("2020-01-02 00:00:00"),),
                                  (_ts("2020-01-03 00:00:00"),)], "ts timestamp")
    assert M.incremental_slice(rows, None, "ts").count() == 3
    newest = M.newest_value(rows.filter("ts < '2020-01-03'"), "ts")
    assert [r.ts for r in M.incremental_slice(rows, newest, "ts").collect()] == [
        _ts("2020-01-03 00:00:00")]
    assert M.incremental_slice(rows, newest, "ts", lookback="1 day").count() == 2


def test_upsert_replaces_and_inserts_rewriting_touched_partitions(spark, tmp_path):
    target, staging = str(tmp_path / "t"), str(tmp_path / "s")
    first = spark.createDataFrame([("a", 1, "p1"), ("b", 1, "p2")], "k string, v int, p string")
    M.upsert_partitions(spark, first, target, ["k"], "p", staging + "1")
    batch = spark.createDataFrame([("a", 2, "p1", "new"), ("c", 3, "p1", "new")],
                                  "k string, v int, p string, extra string")
    M.upsert_partitions(spark, batch, target, ["k"], "p", staging + "2")
    got = {(r.k, r.v, r.p, r.extra) for r in
           spark.read.option("mergeSchema", "true").parquet(target).collect()}
    assert got == {("a", 2, "p1", "new"), ("c", 3, "p1", "new"), ("b", 1, "p2", None)}


def test_upsert_stopped_after_removing_a_partition_loses_nothing(spark, tmp_path):
    target = str(tmp_path / "t")
    first = spark.createDataFrame([("a", 1, "p1"), ("b", 1, "p1")], "k string, v int, p string")
    M.upsert_partitions(spark, first, target, ["k"], "p", str(tmp_path / "s1"))
    batch = spark.createDataFrame([("a", 2, "p1")], "k string, v int, p string")
    M.merged_rows(spark, batch, spark.read.parquet(target), ["k"], "p", str(tmp_path / "s2"))
    # as if the job had stopped here with the old files of the partition removed
    first.limit(0).write.mode("overwrite").parquet(target)
    M.upsert_partitions(spark, batch, target, ["k"], "p", str(tmp_path / "s2"))
    assert {(r.k, r.v) for r in spark.read.parquet(target).collect()} == {("a", 2), ("b", 1)}
