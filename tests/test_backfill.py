"""Backfill in steps: after each, the store equals the full job over the lines received so far."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from particula.operators.quantile import counted_quantile, inmemory_group_quantile
from particula.plans import backfill, series


def values(df):
    return {(r["zone_id"], r["datetime"]): r["pm25_hourly_avg"] for r in df.collect()}


def full_job(spark, tables_dir, folder, through):
    """The batch series over lines received up to a day, from a copy of the tables."""
    os.makedirs(folder)
    lines = spark.read.parquet(f"{tables_dir}/air_readings.parquet")
    lines.where(F.to_date("received_at") <= F.lit(through)).write.parquet(f"{folder}/air_readings.parquet")
    for name in ("landing_files", "stations"):
        os.symlink(f"{tables_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    return values(series.zone_series_frame(spark, folder))


def test_every_step_equals_the_full_job(spark, data_root, scratch_dir):
    tables_dir = os.path.join(data_root, "sf0.001")
    store = f"{scratch_dir}/store"
    for through in (dt.date(2024, 2, 10), dt.date(2024, 4, 30), None):
        found = values(backfill.backfill_series(spark, tables_dir, store, days_per_step=40, through=through))
        assert found == pytest.approx(full_job(spark, tables_dir, f"{scratch_dir}/{through}", through or dt.date.max), rel=1e-9)
    steps = backfill.finished_steps(spark, store)
    assert len(steps) > 3 and len(found) > 100
    log = spark.read.parquet(*[f"{folder}/series" for folder in steps.values()])
    assert log.where("pm25_hourly_avg is null").count() > 0

    # A finished step that runs again, and one that stops before its end, leave the series as it is.
    last, day_before = list(steps)[-1], list(steps)[-2]
    lines = series.accepted_pm25(spark, tables_dir).where(F.to_date("received_at") > F.lit(day_before))
    zones = backfill.rd.station_zones(spark.read.parquet(f"{tables_dir}/stations.parquet"))
    backfill.apply_step(lines, zones, store, last)
    assert values(backfill.stored_series(spark, store)) == pytest.approx(found, rel=1e-9)
    lines.limit(5).write.parquet(f"{store}/step-2030-01-01-stopped/readings")
    assert values(backfill.backfill_series(spark, tables_dir, store)) == pytest.approx(found, rel=1e-9)


def test_quantile_of_counts(spark):
    rows = [(k % 3, float(v)) for k, v in enumerate([5, 1, 1, 9, -3, 2, 2, 2, 7, 100, 0.5] * 9)] + [(8, 4.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    for q in (0.0, 0.5, 0.99, 1.0):
        found = counted_quantile(df.groupBy("g", "v").count(), ["g"], "v", "count", q)
        expected = inmemory_group_quantile(df, ["g"], "v", q).drop("n_values")
        assert {r[0]: r[1] for r in found.collect()} == pytest.approx({r[0]: r[1] for r in expected.collect()})
