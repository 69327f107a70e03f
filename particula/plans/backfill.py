"""Bring the stored zone hourly series up to date over many received days, several days per step.

After a step whose last day is D, the stored series equals the full job over every line received
on or before D. A new line can move its sensor's cutoff, and with it readings of any earlier hour
in or out of the series. Yet no step reads earlier lines again. The store keeps sums that new
lines only add to:

* ``counts``: how often each sensor had each value, which gives its exact cutoff;
* ``readings``: the same by hour, sorted by value, where a step looks up only values between a
  sensor's old and new cutoff;
* ``hours``: number and total of the kept readings of each sensor and hour.

Every step writes its additions, and the zone-hours it changes, to a folder of its own. One row in
``finished_steps`` then makes them count. A step that was stopped has no such row and is done
again; a finished step that is run again takes the place of its first run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from particula.functions import floor_to_hour, utc_date
from particula.operators import readings as rd
from particula.operators.quantile import counted_quantile
from particula.plans.series import accepted_pm25, write_table
from particula.session import output_path
from particula.sources import tables

ZONE_HOUR = ["zone_id", "datetime"]
SENSOR_HOUR = ["zone_id", "sensors_id", "datetime"]
SCHEMAS = {
    "counts": "sensors_id bigint, value double, n bigint",
    "readings": "zone_id bigint, sensors_id bigint, datetime timestamp, value double, n bigint",
    "cutoffs": "sensors_id bigint, cutoff double, step date",
    "hours": "zone_id bigint, sensors_id bigint, datetime timestamp, n bigint, total double",
    "series": "zone_id bigint, datetime timestamp, pm25_hourly_avg double, step date",
}


def finished_steps(spark: SparkSession, store: str) -> dict[dt.date, str]:
    """The folder of each finished step, by the last day it covers, in order."""
    try:
        steps = spark.read.parquet(f"{store}/finished_steps")
    except AnalysisException:
        return {}
    return dict(sorted(map(tuple, steps.groupBy("last_day").agg(F.max_by("folder", "finished_at")).collect())))


def _stored(spark: SparkSession, folders: Sequence[str], name: str) -> DataFrame:
    """One kind of table of several steps."""
    if not folders:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(*[f"{folder}/{name}" for folder in folders])


def stored_series(spark: SparkSession, store: str) -> DataFrame:
    """The series as of the last finished step: the newest value of each zone-hour that has one."""
    return _newest(_stored(spark, list(finished_steps(spark, store).values()), "series"))


def _newest(log: DataFrame) -> DataFrame:
    # A struct keeps the null of a zone-hour that vanished, which max_by would skip over.
    newest = log.groupBy(*ZONE_HOUR).agg(F.max(F.struct("step", "pm25_hourly_avg")).alias("last"))
    return newest.select(*ZONE_HOUR, "last.pm25_hourly_avg").where("pm25_hourly_avg is not null")


def apply_step(lines: DataFrame, zones_by_station: DataFrame, store: str, last_day: dt.date) -> None:
    """Add the lines received up to ``last_day`` since the step before it.

    ``lines`` are cleaned, time-typed pm25 lines of just those days.
    """
    spark = lines.sparkSession
    earlier = [folder for day, folder in finished_steps(spark, store).items() if day < last_day]
    folder = f"{store}/step-{last_day}-{uuid.uuid4().hex}"

    def save(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return _stored(spark, [folder], name)

    hour = floor_to_hour(F.col("datetime")).alias("datetime")
    placed = lines.where("value is not null").join(zones_by_station, "location_id", "left")
    counted = placed.groupBy("zone_id", "sensors_id", hour, "value").agg(F.count("*").alias("n"))
    new = save("readings", counted.sortWithinPartitions("value"))
    save("counts", new.groupBy("sensors_id", "value").agg(F.sum("n").alias("n")))

    touched = new.select("sensors_id").distinct()
    counts = _stored(spark, [*earlier, folder], "counts").join(touched, "sensors_id", "left_semi")
    counts = counts.groupBy("sensors_id", "value").agg(F.sum("n").alias("n"))
    cutoffs = save("cutoffs", counted_quantile(counts, ["sensors_id"], "value", "n", rd.DEFAULT_QUANTILE).withColumn("step", F.lit(last_day)))
    before = _stored(spark, earlier, "cutoffs").groupBy("sensors_id").agg(F.max_by("cutoff", "step").alias("old"))
    moved = cutoffs.join(before, "sensors_id").where("old <> cutoff")
    least, most = F.least("old", "cutoff").alias("least"), F.greatest("old", "cutoff").alias("most")
    moved = moved.select("sensors_id", "cutoff", least, most)

    # Earlier readings between both cutoffs change sides; the new ones at or below the cutoff join.
    lowest = moved.agg(F.min("least")).first()[0]
    between = _stored(spark, earlier if lowest is not None else [], "readings").where(F.col("value") > F.lit(lowest or 0.0))
    between = between.join(moved, "sensors_id").where("value > least and value <= most")
    sides = between.withColumn("n", F.when(F.col("value") <= F.col("cutoff"), F.col("n")).otherwise(-F.col("n")))
    kept = rd.trim_outliers(new.join(cutoffs.drop("step"), "sensors_id"))
    changes = sides.select(*SENSOR_HOUR, "value", "n").union(kept.select(*SENSOR_HOUR, "value", "n"))
    changes = changes.where("zone_id is not null and datetime is not null").groupBy(*SENSOR_HOUR)
    hours = save("hours", changes.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("value")).alias("total")))

    affected = hours.select(*ZONE_HOUR).distinct()
    every = _stored(spark, [*earlier, folder], "hours").join(affected, ZONE_HOUR, "left_semi")
    means = every.groupBy(*SENSOR_HOUR).agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0")
    means = means.groupBy(*ZONE_HOUR).agg(F.avg(F.col("total") / F.col("n")).alias("pm25_hourly_avg"))
    old = _newest(_stored(spark, earlier, "series").join(affected, ZONE_HOUR, "left_semi"))
    compared = affected.join(means, ZONE_HOUR, "left").join(old.withColumnRenamed("pm25_hourly_avg", "old"), ZONE_HOUR, "left")
    changed = compared.where(~F.col("pm25_hourly_avg").eqNullSafe(F.col("old")))
    save("series", changed.select(*ZONE_HOUR, "pm25_hourly_avg", F.lit(last_day).alias("step")))

    done = spark.range(1).select(F.lit(last_day).alias("last_day"), F.lit(folder).alias("folder"), F.current_timestamp().alias("finished_at"))
    done.write.mode("append").parquet(f"{store}/finished_steps")


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def backfill_series(
    spark: SparkSession, tables_dir: str, store: str, *, days_per_step: int = 60, through: dt.date | None = None
) -> DataFrame:
    """Apply all received days after the last finished step, up to ``through``, and return the stored series.

    Each step covers ``days_per_step`` received days; the number never changes the result.
    """
    if days_per_step < 1:
        raise ValueError("days_per_step must be at least 1")
    received = tables.air_readings(spark, tables_dir).select(utc_date(F.col("received_at")).alias("day")).distinct()
    last = max(finished_steps(spark, store), default=dt.date.min)
    days = sorted(r.day for r in received.collect() if r.day > last and (through is None or r.day <= through))
    zones_by_station = rd.station_zones(tables.stations(spark, tables_dir))
    for k in range(0, len(days), days_per_step):
        step = days[k : k + days_per_step]
        lines = accepted_pm25(spark, tables_dir).where(
            (F.col("received_at") >= F.lit(_midnight(step[0]))) & (F.col("received_at") < F.lit(_midnight(step[-1] + dt.timedelta(days=1))))
        )
        apply_step(lines, zones_by_station, store, step[-1])
    return stored_series(spark, store)


def incremental_series_refresh_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone hourly pm25 series, built up over all received days from an empty store."""
    store = output_path(spark, tables_dir, "backfill", uuid.uuid4().hex)
    return write_table(backfill_series(spark, tables_dir, store), f"{store}/result")
