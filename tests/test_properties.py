"""Properties: order and partitioning do not matter, features never look ahead, keyed runs equal single runs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from particula.operators import features as ft
from particula.operators import readings as rd


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_series_independent_of_order_and_partitions(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "air_readings.parquet"))
    one = rd.zone_hourly_series(rd.prepared_readings(raw.coalesce(1)), None)
    many = rd.zone_hourly_series(rd.prepared_readings(raw.repartition(13).orderBy(F.rand(5))), None)
    a, b = _rows(one), _rows(many)
    assert len(a) == len(b)
    assert all(x[0] == y[0] and abs(x[1] - y[1]) < 1e-9 for x, y in zip(a, b))


def test_features_never_look_ahead(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0 + dt.timedelta(hours=h), float((h * 7) % 13)) for h in range(80)]
    df = spark.createDataFrame(rows, "zone_id long, datetime timestamp, v double")
    changed = df.withColumn("v", F.when(F.col("datetime") == t0 + dt.timedelta(hours=50), F.lit(999.0)).otherwise(F.col("v")))
    names = ["lag1", "lag24", "roll6", "roll24"]
    a = {r["datetime"]: tuple(r[n] for n in names) for r in ft.lag_roll_rows(df, "v", names=names).collect()}
    b = {r["datetime"]: tuple(r[n] for n in names) for r in ft.lag_roll_rows(changed, "v", names=names).collect()}
    for t in a:
        if t <= t0 + dt.timedelta(hours=50):
            assert a[t] == b[t]


def test_keyed_run_equals_single_runs(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "air_readings.parquet"))
    prepared = rd.prepared_readings(raw, pollutant=None).where(F.col("parameter").isNotNull())
    keyed = rd.zone_hourly_series(prepared, None, by=["parameter"])
    for p in ["pm25", "pm10", "PM25"]:
        single = rd.zone_hourly_series(prepared.where(F.col("parameter") == p), None)
        got = _rows(keyed.where(F.col("parameter") == p).select("datetime", "pm25_hourly_avg"))
        want = _rows(single.select("datetime", "pm25_hourly_avg"))
        assert len(got) == len(want)
        assert all(x[0] == y[0] and abs(x[1] - y[1]) < 1e-9 for x, y in zip(got, want))
