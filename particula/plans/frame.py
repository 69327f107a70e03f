"""Jobs from series and weather to the modelling frame and its features.

The modelling frame is each zone's hourly pm25 series joined to that zone's
weather on the exact hour, with UTC calendar fields. It is keyed by hour, so
it is small next to the readings; the window steps below (split, lags,
trailing means) partition it by zone and sort each zone's hours once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from particula.operators import features as ft
from particula.operators import frame as fr
from particula.operators.metrics import regression_metrics
from particula.plans.series import HOURLY_SERIES_FROM_FILES_SQL, write_table, zone_series_frame
from particula.plans.sql import utc_sql
from particula.session import output_path
from particula.sources import tables
from particula.sources.weather import type_weather, weather_key_audit as key_audit
from particula.stages import CyclicalFeatures, LagRollFeatures, MedianImputer, PopulationScaler

TARGET = "pm25_hourly_avg"
SCALED_WEATHER = ["temperature", "humidity", "windspeed", "precip"]
LAG_ROLL = ft.lag_roll_columns(TARGET)
CYCLICAL = ["hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos",
            "winddir_sin", "winddir_cos"]
# The model's sixteen inputs, in vector order.
FEATURE_SLOTS = LAG_ROLL + CYCLICAL + SCALED_WEATHER
# Rows with equal times are ordered by their values, so every run orders them alike.
TIE_BREAKERS = [TARGET, "temperature", "humidity", "windspeed", "precip", "winddir"]


# ------------------------------------------------------------------ weather


def weather_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazy typed weather (not written)."""
    return type_weather(tables.weather_hourly(spark, tables_dir))


def weather_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered weather with UTC times, every row kept, written as the typed weather table."""
    return write_table(weather_frame(spark, tables_dir), output_path(spark, tables_dir, "weather"))


WEATHER_INGEST_SQL = f"""
SELECT zone_id, {utc_sql('datetime')} AS datetime,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS windspeed,
       CASE WHEN isnan(precip) THEN NULL ELSE precip END AS precip,
       CASE WHEN isnan(winddir) THEN NULL ELSE winddir END AS winddir
FROM weather_hourly
"""


def calendar_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour, day of week (Monday 0) and month of every weather row."""
    return fr.add_calendar_fields(weather_frame(spark, tables_dir)).select(
        "zone_id", "datetime", "hour", "day_of_week", "month"
    )


CALENDAR_FIELDS_SQL = f"""
WITH w AS (SELECT zone_id, {utc_sql('datetime')} AS datetime FROM weather_hourly)
SELECT zone_id, datetime, CAST(hour(datetime) AS INTEGER) AS hour,
       CAST(isodow(datetime) - 1 AS INTEGER) AS day_of_week, CAST(month(datetime) AS INTEGER) AS month
FROM w
"""


def weather_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather (zone, time) keys delivered more than once or not on the hour."""
    return key_audit(weather_frame(spark, tables_dir))


WEATHER_KEY_AUDIT_SQL = f"""
WITH w AS ({WEATHER_INGEST_SQL}),
v AS (SELECT zone_id, datetime, temperature, humidity, windspeed, precip, winddir, count(*) AS c
      FROM w GROUP BY ALL),
k AS (SELECT zone_id, datetime, sum(c) AS n_rows, count(*) AS n_versions FROM v GROUP BY 1, 2)
SELECT zone_id, datetime, CAST(n_rows AS BIGINT) AS n_rows, n_versions,
       CASE WHEN minute(datetime) <> 0 OR second(datetime) <> 0 OR microsecond(datetime) <> 0
            THEN 'off_hour' ELSE 'repeated' END AS issue
FROM k
WHERE n_rows > 1 OR minute(datetime) <> 0 OR second(datetime) <> 0 OR microsecond(datetime) <> 0
"""


# --------------------------------------------------------- modelling frame

FRAME_COLUMNS = ["zone_id", "datetime", TARGET, "temperature", "humidity", "windspeed", "precip", "winddir",
                 "hour", "day_of_week", "month"]


def zone_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone pm25 series of ``hourly_series_from_files``, as a lazy plan (nothing written)."""
    return zone_series_frame(spark, tables_dir).select("zone_id", "datetime", TARGET)


def modelling_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone series joined to zone weather on the exact hour, plus calendar fields; written.

    Series and weather stay lazy plans; only the frame is written, which
    also cuts the lineage for the split, features and model that read it.
    """
    frame = fr.modelling_frame(zone_series(spark, tables_dir), weather_frame(spark, tables_dir)).select(*FRAME_COLUMNS)
    return write_table(frame, output_path(spark, tables_dir, "modelling_frame"))


MODELLING_FRAME_SQL = f"""
WITH s AS ({HOURLY_SERIES_FROM_FILES_SQL}),
w AS ({WEATHER_INGEST_SQL})
SELECT s.zone_id, s.datetime, s.pm25_hourly_avg, w.temperature, w.humidity, w.windspeed, w.precip, w.winddir,
       CAST(hour(s.datetime) AS INTEGER) AS hour, CAST(isodow(s.datetime) - 1 AS INTEGER) AS day_of_week,
       CAST(month(s.datetime) AS INTEGER) AS month
FROM s JOIN w ON s.zone_id = w.zone_id AND s.datetime = w.datetime
"""

_ORDER_SQL = ("datetime, pm25_hourly_avg NULLS FIRST, temperature NULLS FIRST, humidity NULLS FIRST, "
              "windspeed NULLS FIRST, precip NULLS FIRST, winddir NULLS FIRST")


def split_frame(frame: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Frame rows flagged ``is_train`` for the first floor(fraction*n) rows of each zone."""
    return fr.chronological_split(frame, by=["zone_id"], fraction=fraction, tie_breakers=TIE_BREAKERS)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's earliest 80% of frame rows train, the rest are held out."""
    split = split_frame(modelling_frame(spark, tables_dir))
    return split.select("zone_id", "datetime", TARGET, "is_train")


SPLIT_SQL = f"""
WITH f AS ({MODELLING_FRAME_SQL})
SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY {_ORDER_SQL})
          <= floor(CAST(0.8 AS DOUBLE) * count(*) OVER (PARTITION BY zone_id)) AS is_train
FROM f
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT zone_id, datetime, pm25_hourly_avg, is_train FROM ({SPLIT_SQL})
"""


# ------------------------------------------------------------------ features


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone-hour of the series with the values 1 and 24 rows earlier."""
    series = zone_series(spark, tables_dir)
    out = ft.lag_roll_rows(series, TARGET, by=["zone_id"], lags=[1, 24], windows=[], names=["lag1", "lag24"])
    return out.select("zone_id", "datetime", TARGET, "lag1", "lag24")


LAG_FEATURES_SQL = f"""
WITH s AS ({HOURLY_SERIES_FROM_FILES_SQL})
SELECT zone_id, datetime, pm25_hourly_avg,
       lag(pm25_hourly_avg, 1) OVER (PARTITION BY zone_id ORDER BY datetime) AS lag1,
       lag(pm25_hourly_avg, 24) OVER (PARTITION BY zone_id ORDER BY datetime) AS lag24
FROM s
"""


def trailing_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone-hour of the series with the means of its previous 6 and 24 rows."""
    series = zone_series(spark, tables_dir)
    out = ft.lag_roll_rows(series, TARGET, by=["zone_id"], lags=[], windows=[6, 24], names=["roll6", "roll24"])
    return out.select("zone_id", "datetime", TARGET, "roll6", "roll24")


TRAILING_MEANS_SQL = f"""
WITH s AS ({HOURLY_SERIES_FROM_FILES_SQL})
SELECT zone_id, datetime, pm25_hourly_avg,
       avg(pm25_hourly_avg) OVER (PARTITION BY zone_id ORDER BY datetime
                                  ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS roll6,
       avg(pm25_hourly_avg) OVER (PARTITION BY zone_id ORDER BY datetime
                                  ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll24
FROM s
"""


def lag_roll_features_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock-hour lags (1 h, 24 h back) and means over the previous 6 and 24 hours."""
    series = zone_series(spark, tables_dir)
    out = ft.lag_roll_clock(series, TARGET, by=["zone_id"], names=["lag1", "lag24", "roll6", "roll24"])
    return out.select("zone_id", "datetime", "lag1", "lag24", "roll6", "roll24")


LAG_ROLL_FEATURES_CLOCK_SQL = f"""
WITH s AS ({HOURLY_SERIES_FROM_FILES_SQL})
SELECT s.zone_id, s.datetime,
       (SELECT max(p.pm25_hourly_avg) FROM s p WHERE p.zone_id = s.zone_id
          AND p.datetime = s.datetime - INTERVAL 1 HOUR) AS lag1,
       (SELECT max(p.pm25_hourly_avg) FROM s p WHERE p.zone_id = s.zone_id
          AND p.datetime = s.datetime - INTERVAL 24 HOUR) AS lag24,
       (SELECT avg(p.pm25_hourly_avg) FROM s p WHERE p.zone_id = s.zone_id
          AND p.datetime BETWEEN s.datetime - INTERVAL 6 HOUR AND s.datetime - INTERVAL 1 HOUR) AS roll6,
       (SELECT avg(p.pm25_hourly_avg) FROM s p WHERE p.zone_id = s.zone_id
          AND p.datetime BETWEEN s.datetime - INTERVAL 24 HOUR AND s.datetime - INTERVAL 1 HOUR) AS roll24
FROM s
"""


def split_lag_roll(split: DataFrame) -> DataFrame:
    """The four lag and trailing-mean features, built within each zone and side separately."""
    stage = LagRollFeatures(inputCol=TARGET, partitionCols=["zone_id", "is_train"], tieBreakers=TIE_BREAKERS)
    return stage.transform(split)


def lag_roll_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model lag features per zone, training and holdout rows each starting afresh."""
    split = split_frame(modelling_frame(spark, tables_dir))
    return split_lag_roll(split).select("zone_id", "datetime", "is_train", *LAG_ROLL)


_SIDE_WINDOW = f"PARTITION BY zone_id, is_train ORDER BY {_ORDER_SQL}"

LAG_ROLL_FEATURES_SQL = f"""
WITH t AS ({SPLIT_SQL})
SELECT zone_id, datetime, is_train,
       lag(pm25_hourly_avg, 1) OVER ({_SIDE_WINDOW}) AS pm25_hourly_avg_lag1,
       lag(pm25_hourly_avg, 24) OVER ({_SIDE_WINDOW}) AS pm25_hourly_avg_lag24,
       avg(pm25_hourly_avg) OVER ({_SIDE_WINDOW} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS pm25_hourly_avg_roll6,
       avg(pm25_hourly_avg) OVER ({_SIDE_WINDOW} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS pm25_hourly_avg_roll24
FROM t
"""


def cyclical_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sin/cos of hour, day of week, month and wind direction for every frame row."""
    frame = CyclicalFeatures().transform(modelling_frame(spark, tables_dir))
    return frame.select("zone_id", "datetime", "winddir", *CYCLICAL)


CYCLICAL_ENCODING_SQL = f"""
WITH f AS ({MODELLING_FRAME_SQL})
SELECT zone_id, datetime, winddir,
       sin(2 * pi() * hour / 24.0) AS hour_sin, cos(2 * pi() * hour / 24.0) AS hour_cos,
       sin(2 * pi() * day_of_week / 7.0) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7.0) AS day_of_week_cos,
       sin(2 * pi() * month / 12.0) AS month_sin, cos(2 * pi() * month / 12.0) AS month_cos,
       sin(2 * pi() * winddir / 360.0) AS winddir_sin, cos(2 * pi() * winddir / 360.0) AS winddir_cos
FROM f
"""


# ------------------------------------------------------------ fitted stages


def fit_weather_stages(train: DataFrame) -> PipelineModel:
    """Median imputer then population scaler for the four weather measures, fitted on ``train``."""
    imputer = MedianImputer(inputCols=SCALED_WEATHER).fit(train)
    scaler = PopulationScaler(inputCols=SCALED_WEATHER).fit(imputer.transform(train))
    return PipelineModel(stages=[imputer, scaler])


def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training medians of the four weather measures (all zones' training rows)."""
    split = split_frame(modelling_frame(spark, tables_dir))
    model = MedianImputer(inputCols=SCALED_WEATHER).fit(split.where("is_train"))
    return spark.createDataFrame(model.statistics(), "feature string, n_values bigint, median double, dropped boolean")


_TRAIN_LONG_SQL = f"""
t AS (SELECT * FROM ({SPLIT_SQL}) WHERE is_train),
long AS (
  SELECT 'temperature' AS feature, temperature AS v FROM t UNION ALL
  SELECT 'humidity', humidity FROM t UNION ALL
  SELECT 'windspeed', windspeed FROM t UNION ALL
  SELECT 'precip', precip FROM t
),
med AS (SELECT feature, count(v) AS n_values, median(v) AS median FROM long GROUP BY feature)"""

MEDIAN_IMPUTE_SQL = f"""
WITH {_TRAIN_LONG_SQL}
SELECT feature, n_values, median, n_values = 0 AS dropped FROM med
"""


def standardize_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training mean and population deviation of the imputed weather measures."""
    split = split_frame(modelling_frame(spark, tables_dir))
    scaler = fit_weather_stages(split.where("is_train")).stages[1]
    return spark.createDataFrame(scaler.statistics(), "feature string, mean double, scale double")


STANDARDIZE_WEATHER_SQL = f"""
WITH {_TRAIN_LONG_SQL},
imp AS (SELECT l.feature, coalesce(l.v, m.median) AS v FROM long l JOIN med m USING (feature) WHERE m.n_values > 0)
SELECT feature, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM imp GROUP BY feature
"""


def feature_table(split: DataFrame) -> DataFrame:
    """The sixteen features of every split row, statistics fitted on its training rows."""
    weather = fit_weather_stages(split.where("is_train"))
    out = CyclicalFeatures().transform(split_lag_roll(split))
    out = weather.transform(out)
    slots = [c for c in FEATURE_SLOTS if c in out.columns]
    return out.select("zone_id", "datetime", "is_train", TARGET, *slots)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and sixteen model features per frame row, fitted on training rows only."""
    return feature_table(split_frame(modelling_frame(spark, tables_dir)))


def persistence_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, holdout scores of predicting each hour by the previous observed hour."""
    feats = split_lag_roll(split_frame(modelling_frame(spark, tables_dir)))
    rows = feats.where(~F.col("is_train") & F.col(LAG_ROLL[0]).isNotNull())
    return regression_metrics(rows, label=TARGET, prediction=LAG_ROLL[0], by=["zone_id"])


PERSISTENCE_METRICS_SQL = f"""
WITH t AS ({SPLIT_SQL}),
l AS (SELECT zone_id, is_train, pm25_hourly_avg AS y, lag(pm25_hourly_avg, 1) OVER ({_SIDE_WINDOW}) AS p FROM t),
h AS (SELECT * FROM l WHERE NOT is_train AND p IS NOT NULL)
SELECT zone_id, count(*) AS n, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM h GROUP BY zone_id
"""
