"""The modelling frame: series joined to weather, calendar fields, chronological split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from particula.functions import epoch_hour, utc_day_of_week, utc_hour, utc_month

WEATHER_COLUMNS = ["temperature", "humidity", "windspeed", "precip", "winddir"]


def add_calendar_fields(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """hour 0-23, day_of_week 0 (Monday) to 6, month 1-12, all of the UTC time."""
    t = F.col(ts)
    return df.withColumns({"hour": utc_hour(t), "day_of_week": utc_day_of_week(t), "month": utc_month(t)})


def join_weather(series: DataFrame, weather: DataFrame, *, by: Sequence[str] = ("zone_id",)) -> DataFrame:
    """Inner equi-join on (``by``, exact UTC hour).

    Every matching pair is a row, so a weather hour delivered twice gives two
    rows and a time stamped off the hour never matches. Both sides are keyed
    by hour, far smaller than the readings; adaptive execution picks
    broadcast or sort-merge from their measured sizes.
    """
    keys = [*by, "datetime"]
    clash = (set(series.columns) & set(weather.columns)) - set(keys)
    if clash:
        raise ValueError(f"series and weather share non-key columns {sorted(clash)}; rename one side")
    return series.join(weather, on=keys, how="inner")


def modelling_frame(series: DataFrame, weather: DataFrame, *, by: Sequence[str] = ("zone_id",)) -> DataFrame:
    """Series joined to weather on the exact hour, plus UTC calendar fields."""
    joined = join_weather(series, weather, by=by)
    return add_calendar_fields(joined)


def frame_order(extra: Sequence[str] = ()) -> list[Column]:
    """Time order of a frame, with the row's values as tie-breakers.

    Repeated hours (a weather hour delivered twice) are separate rows; ordering
    them by their values makes lags and the split reproducible. Identical rows
    are interchangeable.
    """
    return [F.col("datetime").asc(), *[F.col(c).asc_nulls_first() for c in extra]]


def chronological_split(
    frame: DataFrame,
    *,
    by: Sequence[str] = ("zone_id",),
    fraction: float = 0.8,
    tie_breakers: Sequence[str] = (),
    flag: str = "is_train",
) -> DataFrame:
    """Mark the first floor(fraction * n) rows of each series, in time order, as training.

    n counts a series' rows, repeated hours separately; nothing is shuffled at
    random. Series are hourly, so one series' window is bounded by its span of
    hours, not by the number of readings behind it.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    w_all = Window.partitionBy(*by)
    w_ord = Window.partitionBy(*by).orderBy(*frame_order(tie_breakers))
    n = F.count(F.lit(1)).over(w_all)
    k = F.floor(F.lit(float(fraction)) * n)
    return frame.withColumn(flag, F.row_number().over(w_ord) <= k)


def series_row_numbers(
    df: DataFrame, *, by: Sequence[str] = (), tie_breakers: Sequence[str] = (), out: str = "__rn"
) -> DataFrame:
    """1-based position of each row in its series' time order, without a one-partition window.

    Rows are numbered within UTC-day buckets, and each bucket's offset is a
    running sum over the small table of bucket counts. With ``by=[]`` only
    that table (one row per day) meets in one partition, never the rows.
    """
    day = "__day"
    df = df.withColumn(day, F.floor(epoch_hour(F.col("datetime")) / F.lit(24)))
    counts = df.groupBy(*by, day).agg(F.count(F.lit(1)).alias("__n"))
    w_off = Window.partitionBy(*by).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w_off), F.lit(0))).drop("__n")
    w_in = Window.partitionBy(*by, day).orderBy(*frame_order(tie_breakers))
    numbered = df.withColumn("__in", F.row_number().over(w_in)).join(offsets, on=[*by, day], how="inner")
    return numbered.withColumn(out, F.col("__off") + F.col("__in")).drop(day, "__in", "__off")


def chronological_split_long(
    frame: DataFrame,
    *,
    by: Sequence[str] = ("zone_id",),
    fraction: float = 0.8,
    tie_breakers: Sequence[str] = (),
    flag: str = "is_train",
) -> DataFrame:
    """``chronological_split`` for series too long for one window partition.

    Positions come from ``series_row_numbers`` and n from the sum of its
    day counts, so no window ever holds a whole series.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    numbered = series_row_numbers(frame, by=by, tie_breakers=tie_breakers)
    sizes = frame.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    # With no keys the sizes table is a single row.
    joined = numbered.join(sizes, on=list(by), how="inner") if by else numbered.crossJoin(F.broadcast(sizes))
    k = F.floor(F.lit(float(fraction)) * F.col("__n"))
    return joined.withColumn(flag, F.col("__rn") <= k).drop("__rn", "__n")
