"""Structured Streaming over landing folders.

Lines and listing rows arrive as files land. Each job here is a streaming
DataFrame built from the same operators as the batch jobs, plus a sink that
keeps its progress (and any aggregation state) in a checkpoint folder, so a
restarted query neither loses nor repeats input:

* typed readings and the file audit are appended to Parquet file sinks,
  which commit each micro-batch exactly once;
* per-sensor hourly statistics are a stateful aggregation in update mode,
  merged into a day-partitioned table by rewriting only the days a
  micro-batch touched;
* the zone series closes an hour once the event-time watermark passes it
  plus a lateness allowance, and drops lines that arrive after that.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from particula.functions import floor_to_hour, utc_date
from particula.operators import readings as rd
from particula.sources import landing


ROWS_PER_FILE = 5_000_000


def lines_of_accepted_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Streaming lines of accepted files (stream-static semi-join on the path).

    The listing grows with the landing folders. A broadcast would take all of it through the
    driver again in every micro-batch, so both sides are shuffled instead.
    """
    return landing.lines_of_accepted_files(lines, listing.hint("merge"))


def typed_readings_stream(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Streaming typed readings of accepted files."""
    return landing.type_readings(lines_of_accepted_files(lines, listing))


def landing_audit_stream(listing: DataFrame) -> DataFrame:
    """Streaming status and reason of each landing object as it appears."""
    return landing.classify_objects(listing).select("file_path", "status", "reason")


def sensor_hour_stats_stream(lines: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """Running count and mean of readings per (sensor, UTC hour), late lines included.

    No trimming: a cutoff needs a sensor's whole history. Kept as sum and
    count in state, so any line, however late, updates its hour.
    """
    rows = rd.prepared_readings(lines, pollutant=pollutant)
    rows = rows.where(F.col("value").isNotNull() & F.col("datetime").isNotNull())
    return (
        rows.withColumn("datetime", floor_to_hour(F.col("datetime")))
        .groupBy("sensors_id", "datetime")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_value"))
    )


def zone_hourly_series_stream(
    lines: DataFrame,
    cutoffs: DataFrame,
    zones_by_station: DataFrame,
    *,
    lateness: str = "6 hours",
    pollutant: str = "pm25",
) -> DataFrame:
    """Trimmed zone hourly series that closes each hour after ``lateness``.

    ``cutoffs`` is a static per-sensor table (for example the batch cutoffs
    of the history landed so far); sensors without one are not trimmed
    away but dropped, as in the batch job. Sensor-hours and zone-hours are
    two chained event-time aggregations in append mode.
    """
    rows = rd.prepared_readings(lines, pollutant=pollutant)
    rows = rd.trim_outliers(rd.attach_cutoffs(rows, cutoffs))
    # Exploded, so that the condition is not copied to the scan, where it would parse each time again.
    rows = rd.attach_zone(rows, zones_by_station).withColumn("datetime", F.explode(F.array("datetime")))
    rows = rows.where(F.col("datetime").isNotNull())
    sensor_hours = (
        rows.withWatermark("datetime", lateness)
        .groupBy("zone_id", "sensors_id", F.window("datetime", "1 hour").alias("w"))
        .agg(F.avg("value").alias("pm25_hourly"))
    )
    zone_hours = sensor_hours.groupBy("zone_id", F.window(F.window_time("w"), "1 hour").alias("w")).agg(
        F.avg("pm25_hourly").alias("pm25_hourly_avg"), F.count(F.lit(1)).alias("n_sensors")
    )
    return zone_hours.select("zone_id", F.col("w.start").alias("datetime"), "pm25_hourly_avg", "n_sensors")


@contextmanager
def _shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Streams started inside deal their state over ``n`` partitions; the session's setting is put back."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", n or before)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def run_append(
    stream: DataFrame, path: str, checkpoint: str, *, state_partitions: int | None = None
) -> StreamingQuery:
    """Append ``stream`` to a Parquet file sink until the available input is consumed.

    Every micro-batch commits files for each partition it shuffles to, so ``state_partitions`` should
    follow the size of the state, or of the input where there is no state; by default it is the session's number of shuffle partitions. A
    checkpoint keeps the number it began with.
    """
    with _shuffle_partitions(stream.sparkSession, state_partitions):
        query = (
            stream.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(path)
        )
        query.awaitTermination()
    return query


def _read_if_present(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_partitions(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
) -> None:
    """Upsert ``batch`` rows in a partitioned Parquet table.

    Only partitions holding a changed key are rewritten (dynamic
    partition overwrite); the merged rows are checkpointed to the shared
    checkpoint folder first, so the rewrite never reads the files it replaces.
    A partition's rows meet before they are written, so it gets one file, or
    several in a large batch, however many tasks hold the rows.
    Applying the same batch twice leaves the table unchanged.
    """
    spark = batch.sparkSession
    keys = list(keys)
    touched = batch.select(partition_col).distinct()
    old = _read_if_present(spark, path)
    merged = batch
    if old is not None:
        kept = old.join(touched, on=partition_col, how="left_semi").join(batch.select(*keys), on=keys, how="left_anti")
        merged = kept.unionByName(batch).checkpoint()
    ways = merged.count() // ROWS_PER_FILE + 1
    (
        merged.repartition(partition_col, F.pmod(F.xxhash64(*keys), F.lit(ways)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def run_upsert_by_hour(
    stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str], *, state_partitions: int | None = None
) -> StreamingQuery:
    """Update-mode aggregation merged into ``path``, partitioned by the UTC day of ``datetime``.

    ``state_partitions`` is as in ``run_append``.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", utc_date(F.col("datetime"))).persist()
        try:
            upsert_partitions(rows, path, keys, "day")
        finally:
            rows.unpersist()

    with _shuffle_partitions(stream.sparkSession, state_partitions):
        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(merge)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return query
