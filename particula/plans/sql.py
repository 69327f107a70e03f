"""Shared fragments of the reference SQL kept beside each job.

The reference SQL states what a job returns in plain DuckDB SQL over the
landing tables registered as views (``air_readings``, ``landing_files``,
``stations``, ``zones``, ``weather_hourly``). It is deliberately brute force:
window ranks for quantiles and direct equality joins. Tests run it next to
the Spark job and compare.
"""

from __future__ import annotations


def utc_sql(col: str) -> str:
    """DuckDB expression: ISO text to a naive UTC timestamp, whatever the session zone."""
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN regexp_matches(trim({col}), '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') "
        f"THEN CAST(trim({col}) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        f"ELSE CAST(trim({col}) AS TIMESTAMP) END)"
    )


def pollutant_rows_sql(pollutant_filter: str = "parameter = 'pm25'", keys: str = "") -> str:
    """CTE body: cleaned rows of one pollutant with typed time."""
    return (
        f"SELECT {keys}location_id, sensors_id, file_path, "
        f"CASE WHEN isnan(value) THEN NULL ELSE value END AS value, "
        f"{utc_sql('datetime')} AS ts "
        f"FROM air_readings WHERE {pollutant_filter}"
    )


def cutoffs_sql(source: str, keys: str = "", q: str = "CAST(0.99 AS DOUBLE)") -> str:
    """CTEs ``ranked``, ``picked`` and ``cutoffs``: exact interpolated quantile per sensor.

    ``keys`` is a comma-terminated list of extra grouping columns, e.g. 'parameter, '.
    """
    part = f"{keys}sensors_id"
    return f"""
ranked AS (
  SELECT {part}, value,
         row_number() OVER (PARTITION BY {part} ORDER BY value) - 1 AS k,
         count(*) OVER (PARTITION BY {part}) AS n
  FROM {source} WHERE value IS NOT NULL
),
picked AS (
  SELECT {part}, n, {q} * (n - 1) AS rk,
         max(CASE WHEN k = floor({q} * (n - 1)) THEN value END) AS a,
         max(CASE WHEN k = least(floor({q} * (n - 1)) + 1, n - 1) THEN value END) AS b
  FROM ranked GROUP BY {part}, n
),
cutoffs AS (
  SELECT s.*, coalesce(p.n, 0) AS n_values,
         CASE WHEN p.rk - floor(p.rk) >= 0.5 THEN p.b - (p.b - p.a) * (1 - (p.rk - floor(p.rk)))
              ELSE p.a + (p.b - p.a) * (p.rk - floor(p.rk)) END AS cutoff
  FROM (SELECT DISTINCT {part} FROM {source}) s LEFT JOIN picked p USING ({part})
)"""

