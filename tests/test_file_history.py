"""The warehouse from raw files, and the account of their lines."""

from farebox import schemas as S
from farebox.plans import file_history as H
from tests.compare import assert_same


def test_mart_from_files_matches_sql_and_a_second_run_adds_nothing(spark, small_dir, tmp_path):
    work = str(tmp_path / "work")
    assert_same(H.files_to_revenue_mart(spark, small_dir, work), small_dir,
                H.FILES_TO_REVENUE_MART_SQL)
    assert_same(H.files_to_revenue_mart(spark, small_dir, work), small_dir,
                H.FILES_TO_REVENUE_MART_SQL)


def test_every_line_is_accounted_for_once(spark, tmp_path):
    header = ",".join(S.names(S.YELLOW_COLUMNS))

    def trip(vendor="1", minute=0, dropoff=30, fare="7.00"):
        return (f"{vendor},2019-03-01 10:{minute:02d}:00,2019-03-01 10:{dropoff}:00,1,1.50,1,N,10,20,"
                f"1,{fare},0.50,0.50,1.00,0.00,0.30,9.30,2.50")

    # Made-up lines. March: a repeat, a later drop-off, no vendor, and three that cannot load.
    files = {"yellow_tripdata_2019-03.csv": [trip(), trip(), trip(dropoff=40), trip(vendor=""), "",
                                             "1,2", trip(minute=1, fare="1.2.3")],
             # April: one trip of March with a corrected fare, one new, one with an earlier drop-off.
             "yellow_tripdata_2019-04.csv": [trip(fare="8.00"), trip(minute=2), trip(dropoff=20)],
             "yellow_tripdata_2019-05.csv": []}
    rows = [(name, chunk, i + 1, line) for chunk, (name, lines) in enumerate(files.items())
            for i, line in enumerate([header, *lines])]
    spark.createDataFrame(rows, "file_name string, chunk_id bigint, line_number int, line string") \
        .write.parquet(str(tmp_path / "trip_csv_lines.parquet"))
    got = {r[0][-11:-4]: tuple(r)[1:] for r in H.load_reconciliation(spark, str(tmp_path)).collect()}
    # data, blank, rejected, already loaded, no vendor, duplicates, in the fact
    assert got == {"2019-03": (7, 1, 2, 0, 1, 3, 0), "2019-04": (3, 0, 0, 1, 0, 0, 2),
                   "2019-05": (0, 0, 0, 0, 0, 0, 0)}
