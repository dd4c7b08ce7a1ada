"""Typing and merging crew uploads.  The rows below are made up for the test."""

from __future__ import annotations

import datetime as dt

from fleetqc.sources import crew_reports
from fleetqc.sources.schemas import FAILURE_EVENTS, FAILURE_REPORTS_RAW


def raw(spark, rows):
    cols = FAILURE_REPORTS_RAW.fieldNames()
    full = [dict(zip(cols, ("f.csv", i + 2) + ("",) * 14)) | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], FAILURE_REPORTS_RAW)


def test_coercion_rules(spark):
    rows = [
        {"event_id": " evt_0000000001 ", "panel_id": "P1", "failure_date": "10/23/2023", "repair_cost_usd": "$1,086.40",
         "severity_level": "4.0", "preventable": "yes", "warranty_covered": "FALSE", "failure_type": " Hot Spots", "downtime_hours": "12h",
         "site_id": "site_a", "repair_date": "2023-10-25 14:00:00"},
        {"event_id": "EVT_0000000002", "panel_id": "NA", "failure_date": "2023-10-23", "repair_cost_usd": "-5",
         "severity_level": "high", "preventable": "maybe", "downtime_hours": "NaN"},
        {"event_id": "EVT_12", "panel_id": "P3", "failure_date": "unknown", "repair_cost_usd": "n/a", "severity_level": "4.5"},
    ]
    out = {r.line_no: r for r in crew_reports.coerce_reports(raw(spark, rows)).collect()}
    a = out[2]
    assert a.event_id == "EVT_0000000001" and a.failure_date == dt.date(2023, 10, 23) and a.repair_cost_usd == 1086.4
    assert a.severity_level == 4 and a.preventable is True and a.warranty_covered is False and a.failure_type == "hot_spots"
    assert a.downtime_hours is None and a.site_id == "SITE_A" and a.repair_date == dt.date(2023, 10, 25) and a.valid
    b = out[3]
    assert b.panel_id is None and b.repair_cost_usd == -5.0 and b.severity_level is None and b.preventable is None and not b.valid
    c = out[4]
    assert c.failure_date is None and c.repair_cost_usd is None and c.severity_level is None and not c.valid


def test_repeated_upload_counts_once(spark):
    rows = [{"event_id": "EVT_0000000001", "panel_id": "P1", "failure_date": "2023-01-01"}]
    df = raw(spark, rows)
    assert crew_reports.coerce_reports(df.unionByName(df)).count() == 1


def test_merge_applies_reports_in_upload_order(spark):
    history = spark.createDataFrame(
        [("EVT_0000000001", "P1", dt.date(2023, 1, 1), "Hot Spots", 2, "x", 100.0, 5.0, 5.0, None, "aging", True, False, "SITE_A", "n", dt.datetime(2023, 1, 2))],
        FAILURE_EVENTS,
    )
    rows = [
        {"event_id": "EVT_0000000001", "panel_id": "P1", "failure_date": "2023-01-01", "repair_cost_usd": "200"},
        {"event_id": "EVT_0000000001", "panel_id": "P1", "failure_date": "2023-01-01", "repair_cost_usd": "300", "root_cause": "soiling"},
        {"event_id": "EVT_0000000002", "panel_id": "P2", "failure_date": "2023-02-01", "repair_cost_usd": "50"},
        {"event_id": "bad", "panel_id": "P9", "failure_date": "2023-02-01"},
    ]
    coerced = crew_reports.coerce_reports(raw(spark, rows))
    merged = {r.event_id: r for r in crew_reports.merge_reports(history, coerced).collect()}
    assert set(merged) == {"EVT_0000000001", "EVT_0000000002"}
    one = merged["EVT_0000000001"]
    assert one.repair_cost_usd == 300.0 and one.root_cause == "soiling" and one.failure_type == "Hot Spots" and one.from_report
    assert merged["EVT_0000000002"].severity_level is None and merged["EVT_0000000002"].from_report
    again = crew_reports.merge_reports(history, coerced)
    assert sorted(again.collect()) == sorted(crew_reports.merge_reports(history, coerced).collect())
    assert crew_reports.quarantine(raw(spark, rows), coerced).count() == 1


def test_generic_coercion_and_column_check(spark):
    from fleetqc.sources.files import check_columns

    df = spark.createDataFrame([("2023-01-02", "$1,000.50"), ("junk", "n/a")], "d string, x string")
    out = crew_reports.coerce_columns(df, dates=["d"], numbers=["x"], drop_bad_dates=True).collect()
    assert [(r.d, r.x) for r in out] == [(dt.date(2023, 1, 2), 1000.5)]
    present = {r.column: r.present for r in check_columns(spark, df, ["d", "y"]).collect()}
    assert present == {"d": True, "y": False}


def test_whole_numbers_beyond_32_bits_are_null(spark):
    rows = spark.createDataFrame([("99999999999",), ("4.0",)], "x string")
    assert [r[0] for r in rows.select(crew_reports.parse_whole(rows["x"])).collect()] == [None, 4]
