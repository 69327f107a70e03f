"""Landing-folder bookkeeping: which objects hold readings, and the typed readings.

Every object in the landing folders is classified before any data is read:

* ``ignored``: the path does not end in ``.csv`` (temporary and note files);
* ``rejected`` / ``empty``: a zero-byte CSV;
* ``rejected`` / ``no_parameter``: the header has no column named exactly
  ``parameter``, so the pollutant filter cannot apply (junk headers too);
* ``accepted``: everything else. Column order and extra columns are fine,
  because lines are bound to names through the file's own header.

The classification is a projection over the listing; line counts come from
one aggregate over the lines with map-side combining, so a very large file
costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from particula.functions import nan_to_null, utc_timestamp

ACCEPTED = "accepted"
REJECTED = "rejected"
IGNORED = "ignored"


def header_has_column(header: Column, name: str) -> Column:
    """True when the comma-separated header names ``name`` exactly."""
    return F.coalesce(F.array_contains(F.split(header, ","), F.lit(name)), F.lit(False))


def classify_objects(listing: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason`` to each listed object."""
    is_csv = F.col("file_path").endswith(".csv")
    empty = F.col("size_bytes") == 0
    has_param = header_has_column(F.col("header"), "parameter")
    status = (
        F.when(~is_csv, F.lit(IGNORED))
        .when(empty | ~has_param, F.lit(REJECTED))
        .otherwise(F.lit(ACCEPTED))
    )
    reason = F.when(~is_csv, F.lit(None).cast("string")).when(empty, F.lit("empty")).when(
        ~has_param, F.lit("no_parameter")
    )
    return listing.withColumn("status", status).withColumn("reason", reason)


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Number of landed lines per file_path."""
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))


def file_audit(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per listed object: status, reason and its number of landed lines."""
    classified = classify_objects(listing).select("file_path", "status", "reason")
    counts = lines_per_file(lines)
    return classified.join(counts, on="file_path", how="left").select(
        "file_path", "status", "reason", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def accepted_files(listing: DataFrame) -> DataFrame:
    """Paths of accepted reading files."""
    return classify_objects(listing).where(F.col("status") == ACCEPTED).select("file_path")


def lines_of_accepted_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines whose file was accepted (a semi-join on the path)."""
    return lines.join(accepted_files(listing), on="file_path", how="left_semi")


def type_readings(lines: DataFrame) -> DataFrame:
    """Typed readings: UTC instants for ``datetime``, NaN values as NULL.

    Text columns are copied unchanged; unparseable time text fails the job.
    """
    return lines.select(
        F.col("location_id").cast("bigint").alias("location_id"),
        F.col("sensors_id").cast("bigint").alias("sensors_id"),
        F.col("location").cast("string").alias("location"),
        utc_timestamp(F.col("datetime"), what="reading time").alias("datetime"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        F.col("parameter").cast("string").alias("parameter"),
        F.col("units").cast("string").alias("units"),
        nan_to_null(F.col("value")).alias("value"),
        F.col("file_path"),
        F.col("received_at"),
    )


def load_summary(audit: DataFrame, lines: DataFrame, listing: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """One row: pollutant lines loaded from accepted files, and object counts by status."""
    # Both sides are single-row aggregates, joined on a constant key.
    loaded = lines_of_accepted_files(lines.where(F.col("parameter") == F.lit(pollutant)), listing).agg(
        F.count(F.lit(1)).alias("rows_loaded")
    ).withColumn("_k", F.lit(0))
    by_status = audit.agg(
        F.count(F.when(F.col("status") == ACCEPTED, 1)).alias("files_parsed"),
        F.count(F.when(F.col("status") == REJECTED, 1)).alias("files_rejected"),
        F.count(F.when(F.col("status") == IGNORED, 1)).alias("objects_ignored"),
    ).withColumn("_k", F.lit(0))
    return loaded.join(by_status, on="_k", how="inner").select(
        F.col("rows_loaded").cast("bigint"),
        F.col("files_parsed").cast("bigint"),
        F.col("files_rejected").cast("bigint"),
        F.col("objects_ignored").cast("bigint"),
    )
