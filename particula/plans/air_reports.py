"""Reports for people who read the hourly series: sensors that stand apart, and a zone's usual week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from particula.functions import utc_day_of_week, utc_hour
from particula.operators import readings as rd
from particula.plans.series import HOURLY_SERIES_FROM_FILES_SQL, accepted_pm25, hourly_series_from_files
from particula.sources import tables


def compare_with_peers(sensor_hours: DataFrame) -> DataFrame:
    """Compare each sensor's hourly means with those of the other sensors of its zone in the same hours.

    ``sensor_hours`` has one row per ``zone_id``, ``sensors_id`` and ``datetime``, with ``pm25_hourly``.
    Sensors that are alone in all their hours keep their row, with NULL means. The others' sum is
    added up from both ends of the zone's sensors, so a large value of the sensor itself cannot
    blur it.
    """
    hour = Window.partitionBy("zone_id", "datetime")
    before, after = (hour.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("sensors_id"), F.desc("sensors_id")))
    others = F.coalesce(F.sum("pm25_hourly").over(before), F.lit(0.0)) + F.coalesce(F.sum("pm25_hourly").over(after), F.lit(0.0))
    n_others = F.count("*").over(hour) - 1
    compared = sensor_hours.select(
        "zone_id", "sensors_id", F.col("pm25_hourly").alias("own"), F.when(n_others > 0, others / n_others).alias("peers")
    )
    return compared.groupBy("zone_id", "sensors_id").agg(
        F.count("*").alias("n_hours"),
        F.count("peers").alias("n_compared"),
        F.avg(F.when(F.col("peers").isNotNull(), F.col("own"))).alias("own_mean"),
        F.avg("peers").alias("peer_mean"),
        F.avg(F.abs(F.col("own") - F.col("peers"))).alias("mean_abs_diff"),
    )


def sensor_peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each pm25 sensor lies from the others of its zone, to find those that distort the zone's mean."""
    trimmed = rd.attach_zone(rd.trimmed_readings(accepted_pm25(spark, tables_dir)), rd.station_zones(tables.stations(spark, tables_dir)))
    return compare_with_peers(rd.sensor_hour_means(trimmed, by=["zone_id"]))


_SERIES_FROM_SENSOR_HOURS = "SELECT zone_id, datetime, avg(v) AS pm25_hourly_avg FROM sh GROUP BY 1, 2"

SENSOR_PEER_COMPARISON_SQL = HOURLY_SERIES_FROM_FILES_SQL.replace(_SERIES_FROM_SENSOR_HOURS, """
SELECT zone_id, sensors_id, count(*) AS n_hours, count(peers) AS n_compared,
       avg(v) FILTER (WHERE peers IS NOT NULL) AS own_mean, avg(peers) AS peer_mean, avg(abs(v - peers)) AS mean_abs_diff
FROM (
  SELECT a.zone_id, a.sensors_id, a.datetime, any_value(a.v) AS v, avg(b.v) AS peers
  FROM sh a LEFT JOIN sh b ON a.zone_id = b.zone_id AND a.datetime = b.datetime AND a.sensors_id <> b.sensors_id
  GROUP BY 1, 2, 3
)
GROUP BY 1, 2
""")


def local_week(series: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean and exact median of an hourly series per zone, local weekday (0 for Monday) and local hour.

    An hour belongs to the local time of its start, daylight saving included. Hours of zones that
    ``zones`` lacks drop, and a time zone that does not exist fails the job.
    """
    local = F.from_utc_timestamp("datetime", F.col("tz_name"))
    hours = series.join(zones.select("zone_id", "tz_name"), "zone_id").withColumn("local", local)
    return hours.groupBy("zone_id", utc_day_of_week(F.col("local")).alias("day_of_week"), utc_hour(F.col("local")).alias("hour")).agg(
        F.count("*").alias("n_hours"), F.avg("pm25_hourly_avg").alias("mean_pm25"), F.median("pm25_hourly_avg").alias("median_pm25")
    )


def weekly_air_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's usual pm25 level by local weekday and hour, to plan time outdoors for clean hours."""
    return local_week(hourly_series_from_files(spark, tables_dir), tables.zones(spark, tables_dir))


WEEKLY_AIR_PROFILE_SQL = f"""
SELECT zone_id, CAST(isodow(local) - 1 AS INT) AS day_of_week, CAST(hour(local) AS INT) AS hour,
       count(*) AS n_hours, avg(pm25_hourly_avg) AS mean_pm25, median(pm25_hourly_avg) AS median_pm25
FROM (
  SELECT s.*, timezone(z.tz_name, timezone('UTC', CAST(s.datetime AS TIMESTAMP))) AS local
  FROM ({HOURLY_SERIES_FROM_FILES_SQL}) s JOIN zones z USING (zone_id)
)
GROUP BY 1, 2, 3
"""
