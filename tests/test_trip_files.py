"""Conversion of gzipped files and tables over a file name pattern."""

import csv
import gzip

from farebox import schemas as S
from farebox.plans import trip_files as T


def write_month(folder, month, rows):
    folder.mkdir(exist_ok=True)
    with gzip.open(folder / f"fhvhv_tripdata_{month}.csv.gz", "wt", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows([S.names(S.FHVHV_COLUMNS), *rows])


def test_high_volume_months_are_replaced_alone_and_text_is_kept(spark, tmp_path):
    times = ["2019-02-28 23:59:00", "2019-03-01 00:10:00"]
    odd = ' say "hi",\nthen\r go '
    write_month(tmp_path / "a", "2019-02", [["HV0003", "B00021", *times, 7, 8, odd],
                                            ["HV0003", "", *times, 7, 8, ""]])
    write_month(tmp_path / "a", "2019-03", [["HV0002", "B00021", *times, 1, 2, "1"]])
    output = str(tmp_path / "out")
    first = {(r.filename, r.base_id, r.SR_Flag, str(r.pickup_date), str(r.dropoff_date))
             for r in T.high_volume_trips(spark, str(tmp_path / "a"), output).collect()}
    dates = ("2019-02-28", "2019-03-01")
    assert first == {("fhvhv_tripdata_2019-02.csv", "s/015", odd, *dates),
                     ("fhvhv_tripdata_2019-02.csv", None, None, *dates),
                     ("fhvhv_tripdata_2019-03.csv", "s/015", "1", *dates)}
    write_month(tmp_path / "b", "2019-03", [["HV0005", "B00021", *times, 1, 2, "Y"]] * 2)
    again = T.high_volume_trips(spark, str(tmp_path / "b"), output)
    assert sorted(r.hvfhs_license_num for r in again.collect()) == [
        "HV0003", "HV0003", "HV0005", "HV0005"]


def test_table_over_a_pattern_takes_in_new_months(spark, small_dir, tmp_path):
    yellow = spark.read.parquet(f"{small_dir}/yellow_trips.parquet").select(
        *S.names(S.YELLOW_COLUMNS)).limit(20)
    folder = str(tmp_path / "files")
    yellow.write.parquet(f"{folder}/yellow_tripdata_2019-01.parquet")
    yellow.write.parquet(f"{folder}/green_tripdata_2019-01.parquet")
    built = T.external_parquet_trips(spark, folder, str(tmp_path / "managed1"), "ext", "built")
    assert built.count() == 20 and len(built.first().unique_row_id) == 16
    yellow.write.parquet(f"{folder}/yellow_tripdata_2019-02.parquet")
    spark.sql("REFRESH TABLE ext")
    assert spark.table("ext").count() == 40
    rebuilt = T.external_parquet_trips(spark, folder, str(tmp_path / "managed2"), "ext", "built")
    assert rebuilt.count() == spark.table("built").count() == 40
