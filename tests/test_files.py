"""CSV and JSON round trips keep every value.  The notes below are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from fleetqc.sources.files import load_tables, read_csv, read_json, write_csv, write_json
from fleetqc.sources.schemas import FAILURE_EVENTS, REQUIRED_COLUMNS

NOTES = ['comma, and "quotes"', "line one\nline two\r\nline three", "Überprüfung – déjà vu", "", None, "  padded  ", "a\\b"]


def frame(spark):
    rows = []
    for i, note in enumerate(NOTES):
        rows.append(
            (f"EVT_{i:010d}", f"P{i}", dt.date(2023, 1, 1 + i), "hot_spots", i, None, 1086.4 + i / 3, 0.1 * i, None,
             dt.date(2023, 2, 1), "soiling", i % 2 == 0, None, "SITE_A", note, dt.datetime(2023, 1, 1, 12, 30, 15, 123456 + i))
        )
    return spark.createDataFrame(rows, FAILURE_EVENTS)


def test_csv_round_trip(spark):
    df = frame(spark)
    path = write_csv(df, "failures.csv", tempfile.mkdtemp(prefix="csv-"))
    assert path.endswith("/failures.csv")
    back = read_csv(spark, path, FAILURE_EVENTS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_round_trip(spark):
    df = frame(spark)
    back = read_json(spark, write_json(df, "failures", tempfile.mkdtemp(prefix="json-")), FAILURE_EVENTS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_load_reports_all_missing_tables_and_columns(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{small_dir}/failure_events.parquet").drop("site_id", "root_cause").write.parquet(f"{folder}/failure_events.parquet")
    loaded, report = load_tables(spark, folder, REQUIRED_COLUMNS)
    rows = {r.table_name: r for r in report.collect()}
    assert set(rows) == set(REQUIRED_COLUMNS) and set(loaded) == {"failure_events"}
    assert rows["failure_events"].missing_columns == ["root_cause", "site_id"]
    assert rows["panel_performance"].row_count == 0 and len(rows["environmental_data"].missing_columns) == 10
