"""Jobs from the landing tables to hourly pollutant series.

Each public function takes a SparkSession and the folder holding the landing
tables and returns a DataFrame. Jobs whose product is a table write it under
the session's shared folder (``spark.checkpoint.dir``) and return the table
read back, which also cuts the lineage for whatever reads it next. The
``*_SQL`` constants state each result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from particula.operators import readings as rd
from particula.plans.sql import cutoffs_sql, pollutant_rows_sql, utc_sql
from particula.session import output_path, stored
from particula.sources import landing, tables


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``path`` and return the written table.

    Every run has its own folder, so a later run never replaces files that an
    earlier result still reads.
    """
    path = f"{path}/run-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- readings


def pollutant_filter(spark: SparkSession, tables_dir: str, pollutant: str | None = "pm25") -> DataFrame:
    """Readings of one pollutant code, compared exactly; all readings when none is given."""
    return rd.filter_pollutant(tables.air_readings(spark, tables_dir), pollutant)


POLLUTANT_FILTER_SQL = """
SELECT location_id, sensors_id, location, datetime, lat, lon, parameter, units, value, file_path, received_at
FROM air_readings WHERE parameter = 'pm25'
"""


def _pm25(spark: SparkSession, tables_dir: str, *, parse_time: bool = True) -> DataFrame:
    return rd.prepared_readings(tables.air_readings(spark, tables_dir), parse_time=parse_time)


def sensor_cutoffs(spark: SparkSession, tables_dir: str, method: str = "exact") -> DataFrame:
    """Each pm25 sensor's exact 99th-percentile reading over its whole history."""
    readings = _pm25(spark, tables_dir, parse_time=False)
    return rd.sensor_cutoffs(readings, method=method).select("sensors_id", "n_values", "cutoff")


SENSOR_CUTOFFS_SQL = f"""
WITH r AS ({pollutant_rows_sql()}),
{cutoffs_sql('r')}
SELECT sensors_id, n_values, cutoff FROM cutoffs
"""


def approx_sensor_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opt-in approximate cutoffs: one of the sensor's values, rank error below 1%."""
    return sensor_cutoffs(spark, tables_dir, method="approx")


def trim_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pm25 readings at or below their sensor's cutoff (dropped, never clipped)."""
    readings = _pm25(spark, tables_dir)
    kept = rd.trimmed_readings(readings)
    return kept.select("location_id", "sensors_id", "datetime", "value", "cutoff")


TRIM_OUTLIERS_SQL = f"""
WITH r AS ({pollutant_rows_sql()}),
{cutoffs_sql('r')}
SELECT r.location_id, r.sensors_id, r.ts AS datetime, r.value, c.cutoff
FROM r JOIN cutoffs c USING (sensors_id)
WHERE r.value <= c.cutoff
"""


def sensor_trim_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: readings loaded, missing, kept and trimmed, cutoff and maximum."""
    readings = _pm25(spark, tables_dir, parse_time=False)
    cutoffs = rd.sensor_cutoffs(readings)
    return rd.trim_summary(readings, cutoffs).select(
        "sensors_id", "n_rows", "n_null", "n_kept", "n_trimmed", "cutoff", "max_value"
    )


SENSOR_TRIM_SUMMARY_SQL = f"""
WITH r AS ({pollutant_rows_sql()}),
{cutoffs_sql('r')}
SELECT r.sensors_id, count(*) AS n_rows,
       count(*) FILTER (WHERE r.value IS NULL) AS n_null,
       count(*) FILTER (WHERE r.value <= c.cutoff) AS n_kept,
       count(*) FILTER (WHERE r.value > c.cutoff) AS n_trimmed,
       any_value(c.cutoff) AS cutoff, max(r.value) AS max_value
FROM r JOIN cutoffs c USING (sensors_id)
GROUP BY r.sensors_id
"""


def sensor_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's trimmed pm25 readings averaged per UTC hour."""
    kept = rd.trimmed_readings(_pm25(spark, tables_dir))
    return rd.sensor_hour_means(kept).select("sensors_id", "datetime", "n_readings", "pm25_hourly")


SENSOR_HOURLY_MEANS_SQL = f"""
WITH r AS ({pollutant_rows_sql()}),
{cutoffs_sql('r')}
SELECT r.sensors_id, date_trunc('hour', r.ts) AS datetime, count(*) AS n_readings, avg(r.value) AS pm25_hourly
FROM r JOIN cutoffs c USING (sensors_id)
WHERE r.value <= c.cutoff AND r.ts IS NOT NULL
GROUP BY 1, 2
"""


def pooled_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pm25 series for all sensors: the mean of sensor-hour means in every hour."""
    series = rd.zone_hourly_series(_pm25(spark, tables_dir), None)
    return series.select("datetime", "pm25_hourly_avg")


POOLED_HOURLY_SERIES_SQL = f"""
WITH r AS ({pollutant_rows_sql()}),
{cutoffs_sql('r')},
sh AS (
  SELECT r.sensors_id, date_trunc('hour', r.ts) AS datetime, avg(r.value) AS pm25_hourly
  FROM r JOIN cutoffs c USING (sensors_id)
  WHERE r.value <= c.cutoff AND r.ts IS NOT NULL
  GROUP BY 1, 2
)
SELECT datetime, avg(pm25_hourly) AS pm25_hourly_avg FROM sh GROUP BY datetime
"""


def zone_parameter_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, sensor-averaged hourly series for every zone and pollutant code at once."""
    readings = rd.prepared_readings(tables.air_readings(spark, tables_dir), pollutant=None)
    readings = readings.where(F.col("parameter").isNotNull())
    zones_map = rd.station_zones(tables.stations(spark, tables_dir))
    series = rd.zone_hourly_series(readings, zones_map, by=["parameter"], value_out="hourly_avg")
    return series.select("zone_id", "parameter", "datetime", "hourly_avg")


ZONE_PARAMETER_HOURLY_SERIES_SQL = f"""
WITH r AS ({pollutant_rows_sql('parameter IS NOT NULL', 'parameter, ')}),
{cutoffs_sql('r', 'parameter, ')},
z AS (SELECT location_id, min(zone_id) AS zone_id FROM stations WHERE zone_id IS NOT NULL GROUP BY 1),
sh AS (
  SELECT z.zone_id, r.parameter, r.sensors_id, date_trunc('hour', r.ts) AS datetime, avg(r.value) AS v
  FROM r JOIN cutoffs c USING (parameter, sensors_id) JOIN z USING (location_id)
  WHERE r.value <= c.cutoff AND r.ts IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT zone_id, parameter, datetime, avg(v) AS hourly_avg FROM sh GROUP BY 1, 2, 3
"""


# ------------------------------------------------------------ landing files


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every landing object and count its lines; written as a side table."""
    audit = landing.file_audit(tables.landing_files(spark, tables_dir), tables.air_readings(spark, tables_dir))
    return write_table(audit, output_path(spark, tables_dir, "landing_audit"))


LANDING_FILE_AUDIT_SQL = """
WITH c AS (SELECT file_path, count(*) AS n FROM air_readings GROUP BY 1)
SELECT l.file_path,
       CASE WHEN NOT suffix(l.file_path, '.csv') THEN 'ignored'
            WHEN l.size_bytes = 0 THEN 'rejected'
            WHEN l.header IS NULL OR NOT list_contains(string_split(l.header, ','), 'parameter') THEN 'rejected'
            ELSE 'accepted' END AS status,
       CASE WHEN NOT suffix(l.file_path, '.csv') THEN NULL
            WHEN l.size_bytes = 0 THEN 'empty'
            WHEN l.header IS NULL OR NOT list_contains(string_split(l.header, ','), 'parameter') THEN 'no_parameter'
            ELSE NULL END AS reason,
       coalesce(c.n, 0) AS n_rows
FROM landing_files l LEFT JOIN c USING (file_path)
"""

_ACCEPTED_SQL = """
SELECT file_path FROM landing_files
WHERE suffix(file_path, '.csv') AND size_bytes > 0 AND header IS NOT NULL
  AND list_contains(string_split(header, ','), 'parameter')
"""


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pm25 lines loaded from accepted files, and objects parsed, rejected or ignored."""
    listing = tables.landing_files(spark, tables_dir)
    lines = tables.air_readings(spark, tables_dir)
    audit = landing.classify_objects(listing)
    return landing.load_summary(audit, lines, listing)


LOAD_SUMMARY_SQL = f"""
WITH acc AS ({_ACCEPTED_SQL}),
st AS ({LANDING_FILE_AUDIT_SQL})
SELECT (SELECT count(*) FROM air_readings WHERE parameter = 'pm25' AND file_path IN (SELECT file_path FROM acc))
         AS rows_loaded,
       count(*) FILTER (WHERE status = 'accepted') AS files_parsed,
       count(*) FILTER (WHERE status = 'rejected') AS files_rejected,
       count(*) FILTER (WHERE status = 'ignored') AS objects_ignored
FROM st
"""


def typed_readings_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazy typed readings of accepted files (not written)."""
    listing = tables.landing_files(spark, tables_dir)
    lines = tables.air_readings(spark, tables_dir)
    return landing.type_readings(landing.lines_of_accepted_files(lines, listing))


def typed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of accepted files with UTC times, written as the typed readings table."""
    return write_table(typed_readings_frame(spark, tables_dir), output_path(spark, tables_dir, "typed_readings"))


TYPED_READINGS_SQL = f"""
SELECT location_id, sensors_id, location, {utc_sql('datetime')} AS datetime, lat, lon, parameter, units,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, file_path, received_at
FROM air_readings WHERE file_path IN ({_ACCEPTED_SQL})
"""


# ------------------------------------------------------------ zone series


def accepted_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, time-typed pm25 lines of accepted files."""
    listing = tables.landing_files(spark, tables_dir)
    lines = tables.air_readings(spark, tables_dir)
    return rd.prepared_readings(landing.lines_of_accepted_files(lines, listing))


def zone_series_frame(
    spark: SparkSession, tables_dir: str, *, method: str = "exact", with_coverage: bool = False
) -> DataFrame:
    """Lazy zone hourly pm25 series from accepted files (not written)."""
    zones_map = rd.station_zones(tables.stations(spark, tables_dir))
    return rd.zone_hourly_series(
        accepted_pm25(spark, tables_dir), zones_map, method=method, with_coverage=with_coverage
    )


def require_readable_files(spark: SparkSession, tables_dir: str) -> None:
    """Fail clearly when no landing object is an acceptable reading file."""
    listing = tables.landing_files(spark, tables_dir)
    if landing.accepted_files(listing).limit(1).count() == 0:
        raise RuntimeError(f"no readable reading file in the landing listing of {tables_dir}")


def hourly_series_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files to each zone's trimmed, sensor-averaged pm25 series, written as a table.

    Checks the listing first (and fails when no file is readable), writes the
    file audit and the load summary beside the series, and returns the series.
    """
    require_readable_files(spark, tables_dir)
    landing_file_audit(spark, tables_dir)
    write_table(load_summary(spark, tables_dir), output_path(spark, tables_dir, "load_summary"))
    series = zone_series_frame(spark, tables_dir).select("zone_id", "datetime", "pm25_hourly_avg")
    return write_table(series, output_path(spark, tables_dir, "hourly_series"))


HOURLY_SERIES_FROM_FILES_SQL = f"""
WITH r AS ({pollutant_rows_sql("parameter = 'pm25' AND file_path IN (" + _ACCEPTED_SQL + ")")}),
{cutoffs_sql('r')},
z AS (SELECT location_id, min(zone_id) AS zone_id FROM stations WHERE zone_id IS NOT NULL GROUP BY 1),
sh AS (
  SELECT z.zone_id, r.sensors_id, date_trunc('hour', r.ts) AS datetime, avg(r.value) AS v, count(*) AS n
  FROM r JOIN cutoffs c USING (sensors_id) JOIN z USING (location_id)
  WHERE r.value <= c.cutoff AND r.ts IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT zone_id, datetime, avg(v) AS pm25_hourly_avg FROM sh GROUP BY 1, 2
"""


def hourly_sensor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors and kept readings behind each zone-hour of the pm25 series."""
    series = zone_series_frame(spark, tables_dir, with_coverage=True)
    return series.select("zone_id", "datetime", "n_sensors", "n_readings")


HOURLY_SENSOR_COVERAGE_SQL = HOURLY_SERIES_FROM_FILES_SQL.replace(
    "SELECT zone_id, datetime, avg(v) AS pm25_hourly_avg FROM sh GROUP BY 1, 2",
    "SELECT zone_id, datetime, count(*) AS n_sensors, sum(n) AS n_readings FROM sh GROUP BY 1, 2",
)


def approx_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone hourly pm25 series trimmed with approximate cutoffs (bounded memory per sensor)."""
    return zone_series_frame(spark, tables_dir, method="approx").select("zone_id", "datetime", "pm25_hourly_avg")


def series_from_csv_folder(
    spark: SparkSession,
    landing_root: str,
    *,
    stations: DataFrame | None = None,
    pollutant: str | None = "pm25",
    save: bool = False,
    output_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """A folder of landed CSV files to the trimmed, sensor-averaged hourly series.

    Binds each file's columns by its header and skips files without a
    ``parameter`` column or with over-long rows, reporting them. With
    ``stations`` the series is per zone, else one pooled series. Saving
    without ``output_dir`` fails before any data is read, and so does a folder
    with no readable file. Returns ``(series, file_report)``.
    """
    from particula.sources.csv_io import write_csv
    from particula.sources.csv_landing import read_landing_csv, typed_csv_readings

    if save and not output_dir:
        raise ValueError("output_dir is required when save is True")
    lines, files = read_landing_csv(spark, landing_root)
    if files.where(F.col("status") == "accepted").limit(1).count() == 0:
        raise RuntimeError(f"no readable reading file under {landing_root}")
    readings = rd.prepared_readings(typed_csv_readings(lines), pollutant=pollutant)
    # Brackets, cutoffs and series each read them, so fields are picked and cast once.
    readings = stored(readings.select("location_id", "sensors_id", "datetime", "value"), "csv-readings")
    zones_map = rd.station_zones(stations) if stations is not None else None
    series = rd.zone_hourly_series(readings, zones_map)
    if save:
        write_csv(series, output_dir)
    return series, files
