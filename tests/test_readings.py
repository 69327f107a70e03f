"""Readings to series: the worked case of two files, and quantile edge cases."""

import pytest
from pyspark.sql import functions as F

from particula.operators import readings as rd
from particula.operators.quantile import exact_group_quantile, inmemory_group_quantile

READING_SCHEMA = "sensors_id bigint, location_id bigint, datetime string, parameter string, value double"

# Made-up lines of two landing files: sensor 1 in +01:00 local time, sensor 2 in UTC, one no2 line.
ROWS = [
    (1, 10, "2024-06-01T01:00:00+01:00", "pm25", 10.0),
    (1, 10, "2024-06-01T01:20:00+01:00", "pm25", 20.0),
    (1, 10, "2024-06-01T01:40:00+01:00", "pm25", 30.0),
    (1, 10, "2024-06-01T02:00:00+01:00", "pm25", 40.0),
    (1, 10, "2024-06-01T03:00:00+01:00", "pm25", 500.0),
    (3, 10, "2024-06-01T01:00:00+01:00", "no2", 999.0),
    (2, 20, "2024-06-01T00:30:00+00:00", "pm25", 8.0),
    (2, 20, "2024-06-01T01:30:00+00:00", "pm25", 8.0),
    (2, 20, "2024-06-01T02:30:00+00:00", "pm25", float("nan")),
]


@pytest.fixture()
def readings(spark):
    return rd.prepared_readings(spark.createDataFrame(ROWS, READING_SCHEMA))


@pytest.mark.parametrize("method", ["exact", "inmemory"])
def test_cutoffs_interpolate(readings, method):
    got = {r["sensors_id"]: r["cutoff"] for r in rd.sensor_cutoffs(readings, method=method).collect()}
    assert got[1] == pytest.approx(481.6)
    assert got[2] == 8.0


def test_mean_of_means_not_pooled(readings):
    series = rd.zone_hourly_series(readings, None).orderBy("datetime").collect()
    hours = [(r["datetime"].hour, r["pm25_hourly_avg"]) for r in series]
    # 20 (three readings) and 8 (one) give 14, not 17; 40 and 8 give 24; no 02:00 row.
    assert hours == [(0, 14.0), (1, 24.0)]


def test_trim_drops_unique_max_keeps_single_and_negative(spark):
    rows = [(5, 1, "2024-01-01T00:00:00Z", "pm25", 7.0)]
    rows += [(6, 1, f"2024-01-01T0{i}:00:00Z", "pm25", v) for i, v in enumerate([-3.0, 1.0, 2.0, 90.0])]
    rows += [(7, 1, "2024-01-01T00:00:00Z", "pm25", None), (7, 1, None, "pm25", 4.0)]
    df = rd.prepared_readings(spark.createDataFrame(rows, READING_SCHEMA))
    kept = rd.trimmed_readings(df).select("sensors_id", "value").collect()
    assert sorted((r[0], r[1]) for r in kept) == [(5, 7.0), (6, -3.0), (6, 1.0), (6, 2.0), (7, 4.0)]


def test_pollutant_filter_is_exact(spark):
    rows = [(1, 1, "2024-01-01T00:00:00Z", p, 1.0) for p in ["pm25", "PM25", "pm25 ", None]]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    assert rd.filter_pollutant(df, "pm25").count() == 1
    assert rd.filter_pollutant(df, None).count() == 4
    assert rd.filter_pollutant(df, "").count() == 4


def test_exact_quantile_matches_builtin_on_many_groups(spark):
    # Large groups force the sketch bracket; small ones are taken whole.
    df = spark.range(0, 120_000).select(
        (F.col("id") % 3).alias("g"), (F.hash("id") % 100_000 / F.lit(7.0)).alias("v")
    )
    exact = exact_group_quantile(df, ["g"], "v", 0.99, accuracy=1000).collect()
    builtin = inmemory_group_quantile(df, ["g"], "v", 0.99).collect()
    b = {r["g"]: (r["n_values"], r["cutoff"]) for r in builtin}
    for r in exact:
        n, c = b[r["g"]]
        assert r["n_values"] == n
        assert r["cutoff"] == pytest.approx(c, rel=1e-12)


def test_exact_quantile_all_null_group(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3.0)], "g int, v double")
    got = {r["g"]: (r["n_values"], r["cutoff"]) for r in exact_group_quantile(df, ["g"], "v", 0.99).collect()}
    assert got == {1: (0, None), 2: (1, 3.0)}


def test_median_midpoint(spark):
    df = spark.createDataFrame([(1, v) for v in [1.0, 2.0, 4.0, 9.0]], "g int, v double")
    got = exact_group_quantile(df, ["g"], "v", 0.5, midpoint_mean=True).collect()[0]["cutoff"]
    assert got == 3.0


def test_approx_cutoffs_rank_bound(spark, data_root):
    import os

    from particula.plans import series

    tables_dir = os.path.join(data_root, "odd")
    approx = {r["sensors_id"]: (r["n_values"], r["cutoff"]) for r in series.approx_sensor_cutoffs(spark, tables_dir).collect()}
    values = (
        rd.prepared_readings(spark.read.parquet(os.path.join(tables_dir, "air_readings.parquet")), parse_time=False)
        .where(F.col("value").isNotNull())
        .select("sensors_id", "value")
        .collect()
    )
    by_sensor: dict[int, list[float]] = {}
    for s, v in values:
        by_sensor.setdefault(s, []).append(v)
    for s, (n, cutoff) in approx.items():
        vals = by_sensor.get(s, [])
        assert n == len(vals)
        if n == 0:
            assert cutoff is None
            continue
        assert cutoff in vals
        at_or_below = sum(1 for v in vals if v <= cutoff)
        assert 0.98 * n <= at_or_below <= n


@pytest.mark.parametrize("low, high", [(5.0, 6.0), (99.9, 100.0)])
def test_bracket_that_misses_the_rank_fails(spark, monkeypatch, low, high):
    from pyspark.errors import PySparkException

    from particula.operators import quantile

    def wrong(df, keys, v, q, accuracy):
        return df.groupBy(*keys).agg(F.count(v).alias("_n")).select(*keys, "_n", F.lit(low).alias("_lo"), F.lit(high).alias("_hi"))

    monkeypatch.setattr(quantile, "rank_brackets", wrong)
    df = spark.range(101).select(F.lit(1).alias("g"), F.col("id").cast("double").alias("v"))
    with pytest.raises(PySparkException):
        exact_group_quantile(df, ["g"], "v", 0.5).collect()


def test_large_cutoff_table_still_splits_a_sensor(spark, data_root):
    import os

    from particula.plans import series

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual, adaptive = spark.conf.get(threshold), "spark.sql.adaptive.autoBroadcastJoinThreshold"
    expected = {tuple(r) for r in series.pooled_hourly_series(spark, os.path.join(data_root, "sf0.001")).collect()}
    spark.conf.set(threshold, "-1")
    spark.conf.set(adaptive, "-1")
    try:
        df = series.pooled_hourly_series(spark, os.path.join(data_root, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
        found = {tuple(r) for r in df.collect()}
    finally:
        spark.conf.set(threshold, usual)
        spark.conf.unset(adaptive)
    assert "hashpartitioning(sensors_id#" in plan and "_way" in plan
    by_sensor_alone = [line for line in plan.splitlines() if "hashpartitioning(sensors_id#" in line and line.split("hashpartitioning(")[1].count("#") == 1]
    assert not by_sensor_alone and plan.count("air_readings") <= 1
    assert {t: round(v, 9) for t, v in found} == {t: round(v, 9) for t, v in expected}


def test_time_text_is_parsed_once_a_row(spark):
    lines = spark.createDataFrame(
        [(1, "2024-06-01T00:10:00Z", "pm25", 2.0), (1, "2024-06-01 01:50:00+01:00", "pm25", 4.0), (1, None, "pm25", 9.0)],
        "sensors_id long, datetime string, parameter string, value double",
    )
    hours = rd.sensor_hour_means(rd.prepared_readings(lines)).where(F.col("datetime").isNotNull())
    assert hours._jdf.queryExecution().optimizedPlan().toString().count("unparseable") == 1
    assert [(r.n_readings, r.pm25_hourly) for r in hours.collect()] == [(2, 3.0)]
