"""Frame, split, windows, cyclical encoding, fitted weather statistics and metrics."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from particula.operators import features as ft
from particula.operators import frame as fr
from particula.stages import MedianImputer, PopulationScaler


def _t(h):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)


def test_join_keeps_duplicates_and_drops_off_hour(spark):
    series = spark.createDataFrame([(1, _t(h), float(h)) for h in (0, 1, 2)], "zone_id long, datetime timestamp, v double")
    times = [_t(0), _t(1), _t(1), _t(2) + dt.timedelta(minutes=30), _t(3)]
    weather = spark.createDataFrame([(1, t, 1.0) for t in times], "zone_id long, datetime timestamp, temperature double")
    got = sorted(r["datetime"].hour for r in fr.join_weather(series, weather).collect())
    assert got == [0, 1, 1]


def test_lags_and_trailing_means_rows_and_clock(spark):
    data = [(0, 10.0), (1, 20.0), (4, 30.0), (5, None), (6, 50.0), (7, 60.0)]
    df = spark.createDataFrame([(1, _t(h), v) for h, v in data], "zone_id long, datetime timestamp, v double")
    rows = ft.lag_roll_rows(df, "v", lags=[1], windows=[2], names=["lag1", "roll2"]).orderBy("datetime").collect()
    assert [r["lag1"] for r in rows] == [None, 10.0, 20.0, 30.0, None, 50.0]
    assert [r["roll2"] for r in rows] == [None, 10.0, 15.0, 25.0, 30.0, 50.0]
    clock = ft.lag_roll_clock(df, "v", lags=[1], windows=[2], names=["lag1", "roll2"]).orderBy("datetime").collect()
    assert [r["lag1"] for r in clock] == [None, 10.0, None, 30.0, None, 50.0]
    assert [r["roll2"] for r in clock] == [None, 10.0, None, 30.0, 30.0, 50.0]


def test_zones_never_mix(spark):
    rows = [(z, _t(h), float(z * 100 + h)) for z in (1, 2) for h in range(3)]
    df = spark.createDataFrame(rows, "zone_id long, datetime timestamp, v double")
    got = {(r["zone_id"], r["datetime"].hour): r["lag1"] for r in ft.lag_roll_rows(df, "v", lags=[1], windows=[], names=["lag1"]).collect()}
    assert got[(2, 0)] is None and got[(2, 1)] == 200.0


@pytest.mark.parametrize("n,expected", [(1, 0), (4, 3), (5, 4), (9, 7), (10, 8)])
def test_split_counts(spark, n, expected):
    rows = [(1, _t(h), float(h)) for h in range(n)]
    df = spark.createDataFrame(rows, "zone_id long, datetime timestamp, v double").repartition(3)
    out = fr.chronological_split(df).collect()
    train = [r["datetime"] for r in out if r["is_train"]]
    hold = [r["datetime"] for r in out if not r["is_train"]]
    assert len(train) == expected and len(hold) == n - expected
    assert not train or not hold or max(train) <= min(hold)


def test_cyclical_values(spark):
    df = spark.createDataFrame([(6.0, 5.0, 12.0, 270.0), (0.0, 0.0, 1.0, None)], "hour double, day_of_week double, month double, winddir double")
    r = ft.add_cyclical(df).collect()
    assert r[0]["hour_sin"] == pytest.approx(1.0) and abs(r[0]["hour_cos"]) < 1e-12
    assert r[0]["day_of_week_sin"] == pytest.approx(-0.974928, abs=1e-6)
    assert r[0]["day_of_week_cos"] == pytest.approx(-0.222521, abs=1e-6)
    assert abs(r[0]["month_sin"]) < 1e-12 and r[0]["month_cos"] == pytest.approx(1.0)
    assert r[0]["winddir_sin"] == pytest.approx(-1.0) and abs(r[0]["winddir_cos"]) < 1e-12
    assert r[1]["winddir_sin"] is None and r[1]["winddir_cos"] is None


def test_impute_then_scale(spark):
    train = spark.createDataFrame([(v,) for v in [1.0, 2.0, None, 4.0, 9.0]], "x double")
    imp = MedianImputer(inputCols=["x"]).fit(train)
    assert imp.statistics() == [("x", 4, 3.0, False)]
    scaler = PopulationScaler(inputCols=["x"]).fit(imp.transform(train))
    (_, mean, scale), = scaler.statistics()
    assert mean == pytest.approx(3.8) and scale == pytest.approx(2.785678, abs=1e-6)
    hold = spark.createDataFrame([(None,), (100.0,)], "x double")
    out = [r["x"] for r in scaler.transform(imp.transform(hold)).collect()]
    assert out == pytest.approx([-0.287183, 34.533787], abs=1e-6)


def test_constant_column_scales_to_zero_and_all_null_is_dropped(spark):
    train = spark.createDataFrame([(5.0, None), (5.0, None)], "c double, gone double")
    with pytest.warns(UserWarning):
        imp = MedianImputer(inputCols=["c", "gone"]).fit(train)
    out = imp.transform(train)
    assert "gone" not in out.columns
    scaler = PopulationScaler(inputCols=["c", "gone"]).fit(out)
    assert [r["c"] for r in scaler.transform(out).collect()] == [0.0, 0.0]


@pytest.mark.parametrize("by", [[], ["zone_id"]])
def test_blocked_windows_equal_plain(spark, by):
    import random

    rnd = random.Random(3)
    rows = []
    for z in (1, 2):
        h = 0
        for _ in range(300):
            h += rnd.choice([1, 1, 1, 2, 5, 30])
            rows.append((z, _t(h), None if rnd.random() < 0.05 else rnd.uniform(0, 50)))
    df = spark.createDataFrame(rows, "zone_id long, datetime timestamp, v double")
    if not by:
        df = df.where("zone_id = 1")
    names = ["lag1", "lag24", "roll6", "roll24"]
    plain = ft.lag_roll_rows(df, "v", by=by, names=names)
    blocked = ft.lag_roll_rows_blocked(df, "v", by=by, names=names, block_rows=37)
    def key(r):
        return (r["zone_id"], r["datetime"])

    a = sorted(plain.collect(), key=key)
    b = sorted(blocked.collect(), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for n in names:
            assert (x[n] is None and y[n] is None) or x[n] == pytest.approx(y[n], rel=1e-12)


def test_row_numbers_without_one_partition(spark):
    rows = [(1, _t(h), float(h)) for h in (0, 3, 30, 31, 80, 81, 82)]
    df = spark.createDataFrame(rows, "zone_id long, datetime timestamp, v double")
    got = sorted((r["datetime"], r["__rn"]) for r in ft.series_row_numbers(df).collect())
    assert [rn for _, rn in got] == list(range(1, 8))


@pytest.mark.parametrize("by", [[], ["zone_id"]])
def test_long_series_split_equals_plain(spark, by):
    rows = [(z, _t(h * (z + 1)), float(h)) for z in (1, 2) for h in range(57)]
    df = spark.createDataFrame(rows, "zone_id long, datetime timestamp, v double")
    plain = fr.chronological_split(df, by=by).select("zone_id", "datetime", "is_train").collect()
    long = fr.chronological_split_long(df, by=by).select("zone_id", "datetime", "is_train").collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, long))


def test_stage_blocked_mode_matches(spark):
    from particula.stages import LagRollFeatures

    rows = [(1, _t(h), float(h % 11)) for h in range(200)]
    df = spark.createDataFrame(rows, "zone_id long, datetime timestamp, pm25_hourly_avg double")
    cols = LagRollFeatures().outputCols()
    a = sorted(tuple(r) for r in LagRollFeatures().transform(df).select("datetime", *cols).collect())
    b = sorted(tuple(r) for r in LagRollFeatures(blockRows=40).transform(df).select("datetime", *cols).collect())
    assert a == b
