"""Jobs that start from delivered CSV files: the file report, and training the forecast on them.

The files stand in the table ``delivered_files`` with their zone and whole text; readings lie under
``readings/`` and weather under ``weather/``. ``delivered_folder`` gives the same table for a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from particula.operators import readings as rd
from particula.operators.frame import modelling_frame
from particula.plans.forecast import ForestSettings, check_target, predict, train_on_frame
from particula.plans.frame import TARGET
from particula.session import output_path, stored
from particula.sources import tables
from particula.sources.csv_landing import numeric
from particula.sources.delivered import file_lines, file_report, parsed_files
from particula.sources.weather import type_weather


def delivered_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each delivered readings object was read, skipped or empty, and how many readings it gave."""
    files = tables.read_table(spark, tables_dir, "delivered_files").where(F.col("file_path").startswith("readings/"))
    return file_report(parsed_files(files, required="parameter"))


def delivered_series(parsed: DataFrame) -> DataFrame:
    """Each zone's trimmed, sensor-averaged hourly pm25 series from parsed readings files.

    Zones come with the files. Cutoffs cover all of a sensor's readings, whatever their zone; lines
    without a sensor are dropped. Fails if no readings file was accepted.
    """
    if parsed.where("status = 'accepted'").limit(1).isEmpty():
        raise RuntimeError("no readable readings file was delivered")
    lines = file_lines(parsed, ["sensors_id", "datetime", "parameter", "value"])
    typed = rd.filter_pollutant(lines).select(
        "zone_id", "parameter", "datetime", numeric(F.col("sensors_id"), "sensors_id").cast("bigint").alias("sensors_id"), numeric(F.col("value"), "value").alias("value")
    )
    # Cutoffs and series read the lines three times; the files are parsed once.
    readings = stored(rd.prepared_readings(typed.where("sensors_id is not null")), "delivered-readings")
    hours = rd.sensor_hour_means(rd.trimmed_readings(readings), by=["zone_id"])
    return rd.hourly_series(hours, by=["zone_id"])


def delivered_weather(parsed: DataFrame) -> DataFrame:
    """Typed hourly weather from parsed weather files, every line kept."""
    measures = tables.WEATHER_MEASURES
    lines = file_lines(parsed, ["datetime", *measures])
    return type_weather(lines.select("zone_id", "datetime", *[numeric(F.col(c), c).alias(c) for c in measures]))


def train_from_delivered(
    readings: DataFrame, weather: DataFrame, output_dir: str, *, target: str = TARGET, settings: ForestSettings = ForestSettings()
) -> tuple[DataFrame, DataFrame]:
    """Train from tables of delivered files; save the model and the holdout rows under ``output_dir``.

    Returns the holdout's predictions, and the report of all readings and weather files. Weather
    files need a ``datetime`` column; a weather measure without training values is left out.
    """
    check_target(target)
    readings, weather = (
        stored(parsed_files(files, required=column).drop("body"), "parsed-files")
        for files, column in ((readings, "parameter"), (weather, "datetime"))
    )
    report = file_report(readings).unionByName(file_report(weather))
    frame = stored(modelling_frame(delivered_series(readings), delivered_weather(weather)), "delivered-frame")
    model, holdout = train_on_frame(frame, output_dir, target=target, settings=settings)
    return predict(model, holdout).select("zone_id", "datetime", F.col(target).alias("label"), "prediction"), report


def train_from_delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the delivered readings and weather; one-step-ahead predictions for the holdout.

    The report of files is written beside the model.
    """
    files = tables.read_table(spark, tables_dir, "delivered_files")
    readings, weather = (files.where(F.col("file_path").startswith(f"{kind}/")) for kind in ("readings", "weather"))
    folder = output_path(spark, tables_dir, "delivered_forecast")
    predictions, report = train_from_delivered(readings, weather, folder)
    report.write.mode("append").parquet(f"{folder}/file_reports")
    return predictions
