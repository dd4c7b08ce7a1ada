"""Cross-table joins on rows built in the test."""

from __future__ import annotations

import datetime as dt

from fleetqc.operators import link


def test_prevailing_condition_breaks_ties_alphabetically(spark):
    t = dt.datetime(2023, 5, 1)
    rows = [("S", t.replace(hour=h), c) for h, c in enumerate([" Sunny", "sunny", "cloudy", "cloudy", None, "rainy"])]
    rows += [("S", dt.datetime(2023, 5, 2, h), c) for h, c in enumerate(["rainy", "cloudy"])]
    weather = spark.createDataFrame(rows, "site_id string, timestamp timestamp_ntz, weather_condition string")
    got = {r.day: r.condition for r in link.prevailing_condition(weather).collect()}
    assert got == {dt.date(2023, 5, 1): "cloudy", dt.date(2023, 5, 2): "cloudy"}


def test_failures_by_weather_keeps_failures_without_weather(spark):
    weather = spark.createDataFrame([("S", dt.datetime(2023, 5, 1, 3), "rainy")], "site_id string, timestamp timestamp_ntz, weather_condition string")
    failures = spark.createDataFrame(
        [("S", dt.date(2023, 5, 1), "Hot Spots"), ("S", dt.date(2023, 6, 1), "hot_spots"), ("S", None, "soiling")],
        "site_id string, failure_date date, failure_type string",
    )
    got = {(r.failure_type, r.weather_condition): r.failures for r in link.failures_by_weather(failures, weather).collect()}
    assert got == {("hot_spots", "rainy"): 1, ("hot_spots", None): 1}


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    # 02:30 does not exist in New York on that day, but a naive timestamp has it.
    rows = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30, 5, 7),), (None,)], "timestamp timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in rows.select(link.weather_hour_key()).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2023, 3, 12, 2), None]
