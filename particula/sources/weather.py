"""Hourly weather as delivered: typed, with UTC times, nothing dropped or merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from particula.functions import is_on_the_hour, nan_to_null, utc_timestamp
from particula.sources.tables import WEATHER_MEASURES


# Delivered forms: to the minute without offset, to the second with 'Z', or with a space and an offset.
WEATHER_TIME_PATTERN = r"^\d{4}-\d\d-\d\d(T\d\d:\d\d|T\d\d:\d\d:\d\dZ| \d\d:\d\d:\d\d[+-]\d\d:\d\d)$"


def weather_timestamp(text: Column) -> Column:
    """Parse a delivered weather time; NULL gives NULL, text in any other form fails the job."""
    other = F.raise_error(F.concat(F.lit("unexpected form of weather time: '"), text, F.lit("'"))).cast("timestamp")
    return F.when(text.isNull() | text.rlike(WEATHER_TIME_PATTERN), utc_timestamp(text, what="weather time")).otherwise(other)


def type_weather(raw: DataFrame) -> DataFrame:
    """zone_id, UTC ``datetime`` and the five measures (NaN as NULL); bad time text fails."""
    return raw.select(
        F.col("zone_id").cast("bigint").alias("zone_id"),
        weather_timestamp(F.col("datetime")).alias("datetime"),
        *[nan_to_null(F.col(m)).alias(m) for m in WEATHER_MEASURES],
    )


def weather_key_audit(weather: DataFrame) -> DataFrame:
    """(zone, time) keys that break one-row-per-hour: repeated or off the hour.

    ``n_versions`` counts distinct measure tuples, NULL equal to NULL. The
    rows are first collapsed per (key, tuple), so the distinct count is a
    second, much smaller aggregate rather than an expand of the input.
    """
    versions = weather.groupBy("zone_id", "datetime", *WEATHER_MEASURES).agg(F.count(F.lit(1)).alias("_c"))
    keyed = versions.groupBy("zone_id", "datetime").agg(
        F.sum("_c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions")
    )
    off = ~is_on_the_hour(F.col("datetime"))
    return keyed.where((F.col("n_rows") > 1) | off).select(
        "zone_id",
        "datetime",
        "n_rows",
        "n_versions",
        F.when(off, F.lit("off_hour")).otherwise(F.lit("repeated")).alias("issue"),
    )

