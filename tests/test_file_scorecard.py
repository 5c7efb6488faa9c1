"""Scorecard of monthly files: equal to SQL, and the same month by month as in one run."""

import pytest
from pyspark.sql import functions as F

from farebox.plans import file_scorecard as C
from tests.compare import assert_same, rows_of_spark


def test_matches_sql(spark, medium_dir):
    assert_same(C.monthly_file_scorecard(spark, medium_dir), medium_dir,
                C.MONTHLY_FILE_SCORECARD_SQL)


def test_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same(C.monthly_file_scorecard(spark, odd_dir), odd_dir, C.MONTHLY_FILE_SCORECARD_SQL)


def test_month_by_month_equals_one_run(spark, odd_dir, tmp_path):
    zones = spark.read.parquet(f"{odd_dir}/taxi_zones.parquet")
    tables = {s: spark.read.parquet(f"{odd_dir}/{s}_trips.parquet") for s in ("yellow", "green")}

    def load(first, last):
        month = F.regexp_extract("source_file", r"\d{4}-\d{2}", 0)
        part = {s: t.filter(month.between(first, last)) for s, t in tables.items()}
        return C.extend_scorecard(spark, part, zones, str(tmp_path / "card"))

    load("2000-01", "2019-06")
    load("2019-07", "2020-02")
    load("2020-03", "2099-12")
    newest = tables["yellow"].agg(F.max(F.regexp_extract("source_file", r"\d{4}-\d{2}", 0))).first()[0]
    grown = load(newest, newest)
    whole = C.monthly_file_scorecard(spark, odd_dir)
    assert rows_of_spark(grown.select(*whole.columns)) == rows_of_spark(whole)
    assert whole.agg(F.sum("resent")).first()[0] > 0
    with pytest.raises(ValueError, match="come after"):
        load("2019-07", "2019-07")
