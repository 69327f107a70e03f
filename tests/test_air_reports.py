"""Sensors against their peers, and the local week, on small hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from particula.plans.air_reports import compare_with_peers, local_week


def test_peers_are_the_other_sensors_of_the_hour(spark):
    at = [dt.datetime(2024, 1, 1, h) for h in range(3)]
    rows = [(1, 7, at[0], 10.0), (1, 8, at[0], 20.0), (1, 9, at[0], 60.0), (1, 7, at[1], 5.0), (2, 7, at[0], 1e17), (2, 8, at[0], 3.0), (3, 5, at[2], 4.0)]
    hours = spark.createDataFrame(rows, "zone_id long, sensors_id long, datetime timestamp, pm25_hourly double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in compare_with_peers(hours).collect()}
    assert found == {
        (1, 7): (2, 1, 10.0, 40.0, 30.0), (1, 8): (1, 1, 20.0, 35.0, 15.0), (1, 9): (1, 1, 60.0, 15.0, 45.0),
        (2, 7): (1, 1, 1e17, 3.0, 1e17 - 3.0), (2, 8): (1, 1, 3.0, 1e17, 1e17 - 3.0), (3, 5): (1, 0, None, None, None),
    }


def test_local_week_follows_the_clock(spark):
    # Zone 1: a half-hour offset. Zone 2: clocks go back on 27 October, so 00:00 and 01:00 UTC are both hour 2. Zone 9 is unknown.
    rows = [(1, dt.datetime(2024, 3, 3, 18), 5.0), (2, dt.datetime(2024, 10, 27, 0), 1.0), (2, dt.datetime(2024, 10, 27, 1), 4.0), (9, dt.datetime(2024, 3, 3, 18), 5.0)]
    series = spark.createDataFrame(rows, "zone_id long, datetime timestamp, pm25_hourly_avg double")
    zones = spark.createDataFrame([(1, "Asia/Kolkata"), (2, "Europe/Berlin"), (3, "No/Where")], "zone_id long, tz_name string")
    for session_zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            found = sorted(tuple(r) for r in local_week(series, zones).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert found == [(1, 6, 23, 1, 5.0, 5.0), (2, 6, 2, 2, 2.5, 2.5)]
    with pytest.raises(Exception, match="(?i)zone"):
        local_week(series.withColumn("zone_id", F.lit(3).cast("long")), zones).collect()
