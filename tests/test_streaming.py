"""Streaming jobs on a small landing folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from particula.streaming.landing import (
    lines_of_accepted_files,
    run_upsert_by_hour,
    sensor_hour_stats_stream,
    upsert_partitions,
    zone_hourly_series_stream,
)


def _readings(spark, first: int, n: int):
    """Made-up readings of one sensor, 24 an hour."""
    minute = F.make_timestamp(*[F.lit(x) for x in (2024, 5, 1, 0, 0, 0)]) + F.make_dt_interval(mins=(F.col("id") * F.lit(2.5)).cast("int"))
    return spark.range(first, first + n, numPartitions=4).select(
        F.lit(1).cast("long").alias("sensors_id"), F.date_format(minute, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("datetime"),
        F.lit("pm25").alias("parameter"), F.col("id").cast("double").alias("value"),
    )


def test_upsert_writes_one_file_a_day_however_many_tasks_hold_it(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(0, 400, numPartitions=20).select("id", (F.col("id") % 2).alias("day"), F.lit(1).alias("n"))
    upsert_partitions(rows, path, ["id"], "day")
    upsert_partitions(rows.where("id < 100").withColumn("n", F.lit(2)), path, ["id"], "day")
    assert sorted(len(list(day.glob("*.parquet"))) for day in Path(path).glob("day=*")) == [1, 1]
    assert {(r.n, r["count"]) for r in spark.read.parquet(path).groupBy("n").count().collect()} == {(1, 300), (2, 100)}


def test_listing_is_not_broadcast_to_each_batch(spark):
    lines = spark.createDataFrame([("a.csv", 1), ("b.csv", 2), ("c.txt", 3)], "file_path string, n int")
    listing = spark.createDataFrame([("a.csv", 9, "parameter,value"), ("b.csv", 0, None), ("c.txt", 9, None)], "file_path string, size_bytes long, header string")
    kept = lines_of_accepted_files(lines, listing)
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in kept.collect()] == [("a.csv", 1)]


def test_stream_keeps_its_number_of_state_partitions_and_adds_late_readings(spark, tmp_path):
    lines, table, checkpoint = (str(tmp_path / n) for n in ("lines", "table", "checkpoint"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for first in (0, 10):
        _readings(spark, first, 10).write.mode("append").parquet(lines)
        stream = spark.readStream.schema(spark.read.parquet(lines).schema).parquet(lines)
        run_upsert_by_hour(sensor_hour_stats_stream(stream), table, checkpoint, ["sensors_id", "datetime"], state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert len([p for p in Path(checkpoint, "state", "0").iterdir() if p.name.isdigit()]) == 3
    assert [(r.n_readings, r.mean_value) for r in spark.read.parquet(table).collect()] == [(20, 9.5)]


def test_zone_series_parses_each_time_once(spark):
    lines = _readings(spark, 0, 24).withColumn("location_id", F.lit(7).cast("long"))
    cutoffs = spark.range(1, 2).select(F.col("id").alias("sensors_id"), F.lit(20.0).alias("cutoff"))
    zones = spark.createDataFrame([(7, 3)], "location_id long, zone_id long")
    series = zone_hourly_series_stream(lines, cutoffs, zones)
    assert series._jdf.queryExecution().optimizedPlan().toString().count("unparseable") == 1
    assert [(r.zone_id, r.pm25_hourly_avg, r.n_sensors) for r in series.collect()] == [(3, 10.0, 1)]
