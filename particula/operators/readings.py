"""From raw readings to trimmed, sensor-averaged hourly series.

The series is built in two averaging levels that must stay separate: first
each sensor's readings are averaged within a UTC hour (evening out sampling
rates), then the sensor-hour means of a zone are averaged with equal weight.
Before that, each sensor's readings above its own 99th percentile are dropped.

Every function takes and returns a DataFrame and adds only built-in
expressions, so Catalyst sees one plan from the scan to the series: filters
and projections reach the Parquet scan and both averages get map-side partial
aggregation. ``by`` lists extra series keys (zone, pollutant); ``by=[]`` gives
one pooled series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from particula.functions import floor_to_hour, nan_to_null, utc_timestamp
from particula.operators.quantile import (
    approx_group_quantile,
    exact_group_quantile,
    inmemory_group_quantile,
    join_per_group,
)

DEFAULT_POLLUTANT = "pm25"
DEFAULT_QUANTILE = 0.99


def filter_pollutant(readings: DataFrame, pollutant: str | None = DEFAULT_POLLUTANT) -> DataFrame:
    """Keep rows whose ``parameter`` equals ``pollutant`` exactly.

    Case and blanks matter and NULL never matches. ``None`` or '' keeps every row.
    """
    if not pollutant:
        return readings
    return readings.where(F.col("parameter") == F.lit(pollutant))


def clean_values(readings: DataFrame) -> DataFrame:
    """Replace NaN readings by NULL."""
    return readings.withColumn("value", nan_to_null(F.col("value")))


def with_reading_time(readings: DataFrame, source: str = "datetime", target: str = "datetime") -> DataFrame:
    """Parse the reading time text to a UTC timestamp (bad text fails the job)."""
    return readings.withColumn(target, utc_timestamp(F.col(source), what="reading time"))


def sensor_cutoffs(
    readings: DataFrame,
    *,
    by: Sequence[str] = (),
    quantile: float = DEFAULT_QUANTILE,
    method: str = "exact",
    accuracy: int = 10000,
) -> DataFrame:
    """Per (``by``, sensors_id): ``n_values`` and the ``cutoff`` quantile of ``value``.

    ``method`` is 'exact' (bounded-memory exact selection), 'inmemory'
    (Spark's ``percentile``; each sensor's distinct values in one buffer) or
    'approx' (one of the sensor's values within n/accuracy ranks).
    """
    keys = [*by, "sensors_id"]
    if method == "exact":
        return exact_group_quantile(readings, keys, "value", quantile, accuracy=accuracy)
    if method == "inmemory":
        return inmemory_group_quantile(readings, keys, "value", quantile)
    if method == "approx":
        return approx_group_quantile(readings, keys, "value", quantile, accuracy=accuracy)
    raise ValueError(f"unknown quantile method {method!r}")


def attach_cutoffs(readings: DataFrame, cutoffs: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's sensor ``cutoff``.

    The cutoff table has one row per sensor. It is broadcast when its size
    allows; otherwise each sensor's readings are split over several tasks.
    """
    keys = [*by, "sensors_id"]
    return join_per_group(readings, cutoffs.select(*keys, "cutoff"), keys)


def trim_outliers(readings_with_cutoff: DataFrame) -> DataFrame:
    """Drop rows above their cutoff; NULL values drop too, nothing is clipped."""
    return readings_with_cutoff.where(F.col("value") <= F.col("cutoff"))


def sensor_hour_means(
    trimmed: DataFrame,
    *,
    by: Sequence[str] = (),
    value_out: str = "pm25_hourly",
) -> DataFrame:
    """Mean of kept readings per (``by``, sensor, UTC hour), with the reading count.

    Rows without a reading time are dropped here.
    """
    # Exploding an array of one keeps later conditions on the hour above this step. Spark would
    # otherwise copy them to the scan and parse each row's time text again for every copy.
    return (
        trimmed.withColumn("datetime", F.explode(F.array(floor_to_hour(F.col("datetime")))))
        .where(F.col("datetime").isNotNull())
        .groupBy(*by, "sensors_id", "datetime")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias(value_out))
    )


def hourly_series(
    sensor_hours: DataFrame,
    *,
    by: Sequence[str] = (),
    value_in: str = "pm25_hourly",
    value_out: str = "pm25_hourly_avg",
    with_coverage: bool = False,
) -> DataFrame:
    """Unweighted mean of sensor-hour means per (``by``, hour): a mean of means.

    With ``with_coverage`` also returns ``n_sensors`` and ``n_readings``.
    """
    aggs = [F.avg(value_in).alias(value_out)]
    if with_coverage:
        aggs += [F.count(F.lit(1)).alias("n_sensors"), F.sum("n_readings").alias("n_readings")]
    return sensor_hours.groupBy(*by, "datetime").agg(*aggs)


def station_zones(stations: DataFrame) -> DataFrame:
    """location_id -> zone_id, one row per station; copies collapse, unassigned drop."""
    return (
        stations.where(F.col("zone_id").isNotNull())
        .groupBy("location_id")
        .agg(F.min("zone_id").alias("zone_id"))
    )


def attach_zone(readings: DataFrame, zones_by_station: DataFrame) -> DataFrame:
    """Add ``zone_id`` from the row's station; rows of stations without a zone drop."""
    return readings.join(zones_by_station, on="location_id", how="inner")


def prepared_readings(
    readings: DataFrame,
    *,
    pollutant: str | None = DEFAULT_POLLUTANT,
    parse_time: bool = True,
) -> DataFrame:
    """Pollutant filter, NaN to NULL and typed reading time, in one projection."""
    df = filter_pollutant(readings, pollutant)
    df = clean_values(df)
    if parse_time:
        df = with_reading_time(df)
    return df


def trimmed_readings(
    readings: DataFrame,
    *,
    by: Sequence[str] = (),
    quantile: float = DEFAULT_QUANTILE,
    method: str = "exact",
    accuracy: int = 10000,
) -> DataFrame:
    """Readings at or below their sensor's cutoff, with the cutoff attached."""
    cutoffs = sensor_cutoffs(readings, by=by, quantile=quantile, method=method, accuracy=accuracy)
    return trim_outliers(attach_cutoffs(readings, cutoffs, by=by))


def zone_hourly_series(
    readings: DataFrame,
    zones_by_station: DataFrame | None,
    *,
    by: Sequence[str] = (),
    quantile: float = DEFAULT_QUANTILE,
    method: str = "exact",
    accuracy: int = 10000,
    value_out: str = "pm25_hourly_avg",
    with_coverage: bool = False,
) -> DataFrame:
    """Cleaned readings to one hourly series per (zone, ``by``).

    ``readings`` must already be filtered, NaN-cleaned and time-typed
    (see ``prepared_readings``). Cutoffs are per (``by``, sensor) over all of a
    sensor's rows, whatever their zone. With ``zones_by_station`` None every
    sensor is pooled into one series per ``by``.
    """
    trimmed = trimmed_readings(readings, by=by, quantile=quantile, method=method, accuracy=accuracy)
    series_keys = list(by)
    if zones_by_station is not None:
        trimmed = attach_zone(trimmed, zones_by_station)
        series_keys = ["zone_id", *by]
    sensor_hours = sensor_hour_means(trimmed, by=series_keys)
    return hourly_series(sensor_hours, by=series_keys, value_out=value_out, with_coverage=with_coverage)


def trim_summary(readings: DataFrame, cutoffs: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Per sensor: rows, NULL values, kept, trimmed, cutoff and largest value."""
    keys = [*by, "sensors_id"]
    joined = join_per_group(readings, cutoffs.select(*keys, "cutoff"), keys, how="left")
    v = F.col("value")
    c = F.col("cutoff")
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.count(F.when(v <= c, 1)).alias("n_kept"),
        F.count(F.when(v > c, 1)).alias("n_trimmed"),
        F.first(c, ignorenulls=True).alias("cutoff"),
        F.max(v).alias("max_value"),
    )
