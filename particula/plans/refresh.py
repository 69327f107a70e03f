"""Keep the stored zone hourly series current, one received day at a time.

After the batch for day D the stored series equals the full job over every
line received on or before D. A sensor's cutoff depends on its whole
history, so a new line can change any of its hours; but only sensors with
new lines can change. Each day therefore:

1. finds the sensors with lines received on D;
2. recomputes their cutoffs and sensor-hour means over their history <= D;
3. re-averages only the zone-hours those sensors had or now have, using the
   carried sensor-hours of every other sensor;
4. writes, as version D of the store, an upsert row for every zone-hour whose
   value changed or appeared, a delete row for every zone-hour that vanished,
   and one marker row.

The store is a change log partitioned by version: the table as of day D is,
per zone-hour, the newest row of version <= D unless that row is a delete.
``resolved_series`` reads it that way, and ``compact`` writes the resolved
table. Finished days are the versions present, so a restart goes on after
the last one; rerunning a day rewrites its version with identical rows.

The sensor-hour and series state is carried from day to day in memory and
checkpointed to the shared checkpoint folder every few days; a restart
rebuilds it in one batch job over the lines received up to the last
finished day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from particula.functions import utc_date
from particula.operators import readings as rd
from particula.plans.series import accepted_pm25, write_table
from particula.session import output_path
from particula.sources import tables

SERIES_KEYS = ["zone_id", "datetime"]
SENSOR_HOUR_KEYS = ["zone_id", "sensors_id", "datetime"]
SENSOR_HOUR_SCHEMA = "zone_id bigint, sensors_id bigint, datetime timestamp, pm25_hourly double"
SERIES_SCHEMA = "zone_id bigint, datetime timestamp, pm25_hourly_avg double"
# Days between checkpoints of the carried state.
CHECKPOINT_EVERY = 5
UPSERT, DELETE, MARKER = "upsert", "delete", "marker"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _sensor_hours(history: DataFrame, zones_map: DataFrame, method: str) -> DataFrame:
    kept = rd.attach_zone(rd.trimmed_readings(history, method=method), zones_map)
    return rd.sensor_hour_means(kept, by=["zone_id"]).select(*SENSOR_HOUR_KEYS, "pm25_hourly")


def finished_days(spark: SparkSession, store: str) -> list[dt.date]:
    log = _read(spark, f"{store}/log")
    if log is None:
        return []
    return sorted(r[0] for r in log.where(F.col("op") == MARKER).select("version").distinct().collect())


def resolved_series(spark: SparkSession, store: str, as_of: dt.date | None = None) -> DataFrame:
    """The stored series as of a version: newest row per zone-hour, deletes removed."""
    log = _read(spark, f"{store}/log")
    if log is None:
        return spark.createDataFrame([], SERIES_SCHEMA)
    rows = log.where(F.col("op") != MARKER)
    if as_of is not None:
        rows = rows.where(F.col("version") <= F.lit(as_of))
    newest = rows.groupBy(*SERIES_KEYS).agg(F.max_by(F.struct("op", "pm25_hourly_avg"), "version").alias("_last"))
    return newest.where(F.col("_last.op") == UPSERT).select(
        *SERIES_KEYS, F.col("_last.pm25_hourly_avg").alias("pm25_hourly_avg")
    )


def compact(spark: SparkSession, store: str) -> DataFrame:
    """Write the resolved series as a plain table next to the log and return it."""
    return write_table(resolved_series(spark, store), f"{store}/series")


class SeriesRefresh:
    """Day-by-day maintenance of the change-logged zone series under ``store``.

    ``lines`` are cleaned, time-typed pm25 lines of accepted files with a
    ``received_day`` column.
    """

    def __init__(
        self, spark: SparkSession, lines: DataFrame, zones_map: DataFrame, store: str, *, method: str = "exact"
    ):
        self.spark = spark
        self.lines = lines
        self.zones_map = zones_map
        self.store = store
        self.method = method
        self.log_path = f"{store}/log"
        done = finished_days(spark, store)
        self.last_done = done[-1] if done else None
        self.steps = 0
        self.sensor_hours, self.series = self.rebuild(self.last_done)

    def rebuild(self, as_of: dt.date | None) -> tuple[DataFrame, DataFrame]:
        """Sensor-hour and series state as of a finished day, in one batch job each."""
        if as_of is None:
            return self.spark.createDataFrame([], SENSOR_HOUR_SCHEMA), self.spark.createDataFrame([], SERIES_SCHEMA)
        history = self.lines.where(F.col("received_day") <= F.lit(as_of))
        sensor_hours = _sensor_hours(history, self.zones_map, self.method).checkpoint()
        series = resolved_series(self.spark, self.store, as_of).checkpoint()
        return sensor_hours, series

    def apply(self, day: dt.date) -> None:
        """Compute and write version ``day``: three Spark jobs (two checkpoints and the write)."""
        arrived = self.lines.where(F.col("received_day") <= F.lit(day))
        touched = self.lines.where(F.col("received_day") == F.lit(day)).select("sensors_id").distinct()
        history = arrived.join(touched, on="sensors_id", how="left_semi")
        # Eager checkpoints: the day's recomputed sensors, and below the new
        # series state; the carried sensor-hours stay a short chain over
        # checkpointed pieces and are cut every few days.
        fresh = _sensor_hours(history, self.zones_map, self.method).checkpoint()
        before = self.sensor_hours.join(touched, on="sensors_id", how="left_semi")
        carried = self.sensor_hours.join(touched, on="sensors_id", how="left_anti")
        sensor_hours = carried.unionByName(fresh)

        affected = fresh.select(*SERIES_KEYS).unionByName(before.select(*SERIES_KEYS)).distinct()
        now = (
            sensor_hours.join(affected, on=SERIES_KEYS, how="left_semi")
            .groupBy(*SERIES_KEYS)
            .agg(F.avg("pm25_hourly").alias("pm25_hourly_avg"))
        )
        old = self.series.join(affected, on=SERIES_KEYS, how="left_semi")
        series = self.series.join(affected, on=SERIES_KEYS, how="left_anti").unionByName(now).checkpoint()
        now = series.join(affected, on=SERIES_KEYS, how="left_semi")

        upserts = now.join(old, on=[*SERIES_KEYS, "pm25_hourly_avg"], how="left_anti").withColumn("op", F.lit(UPSERT))
        deletes = old.join(now.select(*SERIES_KEYS), on=SERIES_KEYS, how="left_anti").withColumn("op", F.lit(DELETE))
        marker = self.spark.createDataFrame([(None, None, None, MARKER)], f"{SERIES_SCHEMA}, op string")
        version = upserts.unionByName(deletes).unionByName(marker).withColumn("version", F.lit(day))
        version.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(
            self.log_path
        )

        self.steps += 1
        if self.steps % CHECKPOINT_EVERY == 0:
            sensor_hours = sensor_hours.checkpoint()
        self.sensor_hours, self.series, self.last_done = sensor_hours, series, day


def _refresh_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = accepted_pm25(spark, tables_dir).withColumn("received_day", utc_date(F.col("received_at")))
    lines = lines.select("location_id", "sensors_id", "datetime", "value", "received_day").checkpoint()
    zones_map = rd.station_zones(tables.stations(spark, tables_dir)).checkpoint()
    return lines, zones_map


def refresh_series(
    spark: SparkSession, tables_dir: str, store: str, *, through: dt.date | None = None, method: str = "exact"
) -> DataFrame:
    """Apply every received day (up to ``through``) after the last finished one, in date order.

    Returns the stored series as of the last applied day.
    """
    lines, zones_map = _refresh_inputs(spark, tables_dir)
    days = sorted(r[0] for r in lines.select("received_day").distinct().collect())
    refresh = SeriesRefresh(spark, lines, zones_map, store, method=method)
    for day in days:
        if through is not None and day > through:
            break
        if refresh.last_done is None or day > refresh.last_done:
            refresh.apply(day)
    return resolved_series(spark, store)


def rerun_day(spark: SparkSession, tables_dir: str, store: str, day: dt.date, *, method: str = "exact") -> DataFrame:
    """Recompute version ``day`` from the state of the day before and write it again."""
    lines, zones_map = _refresh_inputs(spark, tables_dir)
    refresh = SeriesRefresh(spark, lines, zones_map, store, method=method)
    earlier = [d for d in finished_days(spark, store) if d < day]
    refresh.sensor_hours, refresh.series = refresh.rebuild(earlier[-1] if earlier else None)
    refresh.apply(day)
    return resolved_series(spark, store)


def stored_series(spark: SparkSession, store: str) -> DataFrame:
    return resolved_series(spark, store)


def incremental_series_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the change-logged zone series day by day; returns the compacted table."""
    store = output_path(spark, tables_dir, "refresh_store")
    refresh_series(spark, tables_dir, store)
    return compact(spark, store)
