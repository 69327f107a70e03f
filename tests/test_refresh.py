"""Day-by-day refresh: after each received day the store equals the full job over lines received so far."""

import datetime as dt
import os

from pyspark.sql import functions as F

from particula.plans import refresh, series

LINE_SCHEMA = (
    "location_id bigint, sensors_id bigint, location string, datetime string, lat double, lon double, "
    "parameter string, units string, value double, file_path string, received_at timestamp"
)


def _build_tables(spark, folder):
    # Made-up landing tables: two stations in one zone, lines landing over three days,
    # one late line that raises sensor 2's cutoff and one file landing two days late.
    def line(loc, sensor, t, v, day, path):
        return (loc, sensor, "Station", t, 1.0, 2.0, "pm25", "ug/m3", v, path,
                dt.datetime(2024, 1, day, 6, 0))

    lines = [line(1, 11, f"2024-01-01T0{h}:10:00Z", 10.0 + h, 1, "a.csv") for h in range(6)]
    lines += [line(2, 22, f"2024-01-01T0{h}:20:00+01:00", 5.0 * h, 1, "b.csv") for h in range(1, 6)]
    lines += [line(2, 22, "2024-01-01T03:40:00+01:00", 90.0, 2, "c.csv")]
    lines += [line(1, 11, "2024-01-01T07:00:00Z", 12.0, 3, "d.csv"), line(1, 11, None, 1.0, 3, "d.csv")]
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(os.path.join(folder, "air_readings.parquet"))
    header = "location_id,sensors_id,location,datetime,lat,lon,parameter,units,value"
    listing = [(p, 100, header, dt.datetime(2024, 1, 1)) for p in ["a.csv", "b.csv", "c.csv", "d.csv"]]
    spark.createDataFrame(listing, "file_path string, size_bytes bigint, header string, modified_at timestamp").write.parquet(
        os.path.join(folder, "landing_files.parquet"))
    spark.createDataFrame([(1, 7), (2, 7)], "location_id bigint, zone_id bigint").write.parquet(
        os.path.join(folder, "stations.parquet"))


def test_refresh_law_and_rerun(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    _build_tables(spark, folder)
    store = os.path.join(scratch_dir, "store")
    all_lines = spark.read.parquet(os.path.join(folder, "air_readings.parquet"))
    for day in [1, 2, 3]:
        through = dt.date(2024, 1, day)
        got = refresh.refresh_series(spark, folder, store, through=through)
        sub = os.path.join(scratch_dir, f"upto{day}")
        os.makedirs(sub)
        all_lines.where(F.to_date("received_at") <= F.lit(through)).write.parquet(os.path.join(sub, "air_readings.parquet"))
        for t in ["landing_files", "stations"]:
            spark.read.parquet(os.path.join(folder, f"{t}.parquet")).write.parquet(os.path.join(sub, f"{t}.parquet"))
        expected = series.zone_series_frame(spark, sub).select("zone_id", "datetime", "pm25_hourly_avg")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    before = sorted(map(tuple, refresh.stored_series(spark, store).collect()))
    after = refresh.rerun_day(spark, folder, store, dt.date(2024, 1, 3))
    assert sorted(map(tuple, after.collect())) == before


def test_refresh_deletes_vanished_hours(spark, scratch_dir):
    # Made-up lines: day 1 gives one sensor readings 1, 5 and 9 in three hours, so only 9 is
    # trimmed. Day 2 lands 200 readings of 1, which pull the cutoff below 5 and empty hour 1.
    def line(t, v, day, path):
        return (1, 11, "Station", t, 1.0, 2.0, "pm25", "ug/m3", v, path, dt.datetime(2024, 1, day, 6, 0))

    lines = [line("2024-01-01T00:10:00Z", 1.0, 1, "a.csv"), line("2024-01-01T01:10:00Z", 5.0, 1, "a.csv"),
             line("2024-01-01T02:10:00Z", 9.0, 1, "a.csv")]
    lines += [line("2024-01-01T00:20:00Z", 1.0, 2, "b.csv") for _ in range(200)]
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(os.path.join(folder, "air_readings.parquet"))
    header = "location_id,sensors_id,location,datetime,lat,lon,parameter,units,value"
    spark.createDataFrame([(p, 100, header, dt.datetime(2024, 1, 1)) for p in ["a.csv", "b.csv"]],
                          "file_path string, size_bytes bigint, header string, modified_at timestamp").write.parquet(
        os.path.join(folder, "landing_files.parquet"))
    spark.createDataFrame([(1, 7)], "location_id bigint, zone_id bigint").write.parquet(os.path.join(folder, "stations.parquet"))
    store = os.path.join(scratch_dir, "store")

    day1 = refresh.refresh_series(spark, folder, store, through=dt.date(2024, 1, 1))
    assert sorted(r["datetime"].hour for r in day1.collect()) == [0, 1]
    day2 = refresh.refresh_series(spark, folder, store)
    assert sorted(r["datetime"].hour for r in day2.collect()) == [0]
    log = spark.read.parquet(os.path.join(store, "log"))
    deletes = log.where("op = 'delete'").collect()
    assert [(r["datetime"].hour, str(r["version"])) for r in deletes] == [(1, "2024-01-02")]
    full = series.zone_series_frame(spark, folder).select("zone_id", "datetime", "pm25_hourly_avg")
    assert sorted(map(tuple, refresh.compact(spark, store).collect())) == sorted(map(tuple, full.collect()))
