"""Forecasting whole days before they begin, to warn of poor air.

The forecast model predicts an hour from the hours before it. For a whole day ahead those are not
known yet, so each prediction stands in for its hour in the features of the next. All days of all
zones take their first hour together, then their second, and so on: one row per zone and day holds
the day's weather and calendar features and the last 24 levels, and no day waits for another.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from particula.functions import utc_date
from particula.plans.forecast import saved_model_and_holdout
from particula.plans.frame import FEATURE_SLOTS, LAG_ROLL, TARGET, TIE_BREAKERS, modelling_frame, split_frame
from particula.session import stored

HISTORY = 24
HOURS = 24


def hourly_rows(split: DataFrame) -> DataFrame:
    """One row per zone and hour of a split frame; of a repeated hour, the first in the frame's order."""
    values = [c for c in split.columns if c not in ("zone_id", "datetime", "is_train")]
    order = [*TIE_BREAKERS, *(c for c in values if c not in TIE_BREAKERS)]
    rows = split.groupBy("zone_id", "datetime").agg(F.min(F.struct(*order)).alias("first"), F.bool_or("is_train").alias("is_train"))
    return rows.select("zone_id", "datetime", "is_train", *[f"first.{c}" for c in values])


def _mean_of_last(levels: Column, n: int) -> Column:
    last = F.slice(levels, F.greatest(F.size(levels) - n + 1, F.lit(1)), n)
    return F.aggregate(last, F.lit(0.0), lambda total, x: total + x) / F.nullif(F.size(last), F.lit(0))


def forecast_days(model: PipelineModel, hours: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Predict every hour of each zone and UTC day from what was known when the day began.

    ``hours`` has the frame's columns, one row per zone and hour. ``days`` names the zones and days
    to forecast; without it, all of them are. Returns ``zone_id``, ``day``,
    ``n_hours``, ``observed`` (the day's levels) and ``predicted``, both in time order. No level of
    a day or later enters its predictions; the model's training medians fill what is missing.
    """
    lag_stage, *static, fill, assembler, forest = model.stages
    medians = {name: median for name, _, median, _ in fill.statistics()}
    features = PipelineModel([*static, fill]).transform(
        hours.withColumns({"__level": F.col(TARGET), **{c: F.lit(None).cast("double") for c in LAG_ROLL}})
    )
    slots = [c for c in FEATURE_SLOTS if c not in LAG_ROLL and c in features.columns]
    before = Window.partitionBy("zone_id").orderBy("datetime").rowsBetween(-HISTORY, -1)
    rows = features.select(
        "zone_id", utc_date(F.col("datetime")).alias("day"),
        F.struct("datetime", F.array(*slots).alias("slots"), F.col("__level").alias("level"), F.collect_list("__level").over(before).alias("before")).alias("hour"),
    )
    if days is not None:
        rows = rows.join(days, ["zone_id", "day"], "left_semi")
    # One row a day: the levels before its first hour, then its hours in order.
    days = rows.groupBy("zone_id", "day").agg(F.array_sort(F.collect_list("hour")).alias("hours"))
    days = stored(days.select("zone_id", "day", "hours.slots", F.col("hours.level").alias("observed"), F.col("hours")[0]["before"].alias("levels")), "forecast-days")
    days = days.repartition(hours.sparkSession.sparkContext.defaultParallelism, "zone_id", "day").withColumn("n_hours", F.size("observed"))
    levels = F.col("levels")
    lags = [F.get(levels, F.size(levels) - 1), F.get(levels, F.size(levels) - 24), _mean_of_last(levels, 6), _mean_of_last(levels, 24)]
    known = F.array(*[F.coalesce(lag, F.lit(medians[name])) for lag, name in zip(lags, LAG_ROLL, strict=True)])
    nothing = F.array_repeat(F.lit(0.0), len(slots))
    for k in range(HOURS):
        # A day without this hour gets a prediction that is not used.
        slot = F.coalesce(F.get("slots", F.lit(k)), nothing)
        days = forest.transform(days.withColumn(assembler.getOrDefault("outputCol"), array_to_vector(F.concat(known, slot))))
        days = days.select("zone_id", "day", "n_hours", "observed", "slots", F.concat(levels, F.array("prediction")).alias("levels"))
    predicted = F.slice(levels, F.size(levels) - HOURS + 1, F.col("n_hours"))
    return days.select("zone_id", "day", F.col("n_hours").cast("bigint").alias("n_hours"), "observed", predicted.alias("predicted"))


def _mean(levels: str) -> Column:
    return F.aggregate(levels, F.lit(0.0), lambda total, x: total + x) / F.size(levels)


def poor_air_days(model: PipelineModel, split: DataFrame, *, threshold: float = 15.0) -> DataFrame:
    """Whether each held-out day's mean level is, and was forecast to be, above ``threshold``.

    A day counts as held out if all its frame rows are.
    """
    hours = hourly_rows(split)
    days = hours.groupBy("zone_id", utc_date(F.col("datetime")).alias("day")).agg(F.bool_or("is_train").alias("is_train"))
    held_out = days.where(~F.col("is_train")).select("zone_id", "day")
    means = forecast_days(model, hours.drop("is_train"), held_out).select("zone_id", "day", "n_hours", _mean("observed").alias("observed_mean"), _mean("predicted").alias("predicted_mean"))
    return means.withColumns({f"{c}_poor": F.col(f"{c}_mean") > threshold for c in ("observed", "predicted")})


def poor_air_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which held-out days the saved model expects to have poor air, told before each day begins."""
    model, _ = saved_model_and_holdout(spark, tables_dir)
    return poor_air_days(model, split_frame(modelling_frame(spark, tables_dir)))
