"""Reading the landing tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: ``air_readings`` (one row per
landed CSV data line), ``landing_files`` (the object listing, with each file's
header line), ``stations``, ``zones`` and ``weather_hourly``. Reads are lazy;
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READING_COLUMNS = [
    "location_id",
    "sensors_id",
    "location",
    "datetime",
    "lat",
    "lon",
    "parameter",
    "units",
    "value",
    "file_path",
    "received_at",
]

WEATHER_MEASURES = ["temperature", "humidity", "windspeed", "precip", "winddir"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def air_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "air_readings").select(*READING_COLUMNS)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files").select("file_path", "size_bytes", "header", "modified_at")


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")


def weather_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_hourly").select("zone_id", "datetime", *WEATHER_MEASURES)
