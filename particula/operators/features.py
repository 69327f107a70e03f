"""Lag, trailing-mean and cyclical features over hourly series.

Row-based features count rows of the series in time order, so after a gap
"lag 1" is the last observed hour however long ago. Clock-based features
look back a fixed number of hours and find nothing across a gap. Both are
window functions over one sort per series: all lags and means of a series
share a single partition-and-sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from particula.functions import cyclical_pair, epoch_hour
from particula.operators.frame import frame_order, series_row_numbers

DEFAULT_LAGS = (1, 24)
DEFAULT_WINDOWS = (6, 24)
DEFAULT_PERIODS = {"hour": 24, "day_of_week": 7, "month": 12, "winddir": 360}


def lag_roll_columns(
    column: str, lags: Sequence[int] = DEFAULT_LAGS, windows: Sequence[int] = DEFAULT_WINDOWS
) -> list[str]:
    """Output names in order: ``{column}_lag{k}`` for each lag, then ``{column}_roll{n}``."""
    return [f"{column}_lag{int(k)}" for k in lags] + [f"{column}_roll{int(n)}" for n in windows]


def _check_steps(lags: Sequence[int], windows: Sequence[int]) -> None:
    if any(int(k) < 1 for k in lags) or any(int(n) < 1 for n in windows):
        raise ValueError("lags and windows must be positive")


def lag_roll_rows(
    df: DataFrame,
    column: str,
    *,
    by: Sequence[str] = ("zone_id",),
    lags: Sequence[int] = DEFAULT_LAGS,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    names: Sequence[str] | None = None,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Value k rows earlier and mean of the previous n rows (current row excluded).

    A trailing mean uses the non-null values available; the first row of a
    series gets NULL. Series never mix.
    """
    _check_steps(lags, windows)
    names = list(names) if names is not None else lag_roll_columns(column, lags, windows)
    order = frame_order(tie_breakers)
    w = Window.partitionBy(*by).orderBy(*order)
    c = F.col(column)
    exprs: dict[str, Column] = {}
    for name, k in zip(names[: len(lags)], lags):
        exprs[name] = F.lag(c, int(k)).over(w)
    for name, n in zip(names[len(lags) :], windows):
        exprs[name] = F.avg(c).over(w.rowsBetween(-int(n), -1))
    return df.withColumns(exprs)


def lag_roll_clock(
    df: DataFrame,
    column: str,
    *,
    by: Sequence[str] = ("zone_id",),
    lags: Sequence[int] = DEFAULT_LAGS,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Values exactly k hours earlier and means over the previous n clock hours.

    Uses range frames on the epoch hour; an absent hour gives NULL, and a
    mean is NULL when no hour of its span is present.
    """
    _check_steps(lags, windows)
    names = list(names) if names is not None else lag_roll_columns(column, lags, windows)
    h = "__epoch_hour"
    df = df.withColumn(h, epoch_hour(F.col("datetime")))
    w = Window.partitionBy(*by).orderBy(F.col(h))
    c = F.col(column)
    exprs: dict[str, Column] = {}
    for name, k in zip(names[: len(lags)], lags):
        # The only row of the one-hour range k hours back, if present.
        exprs[name] = F.max(c).over(w.rangeBetween(-int(k), -int(k)))
    for name, n in zip(names[len(lags) :], windows):
        exprs[name] = F.avg(c).over(w.rangeBetween(-int(n), -1))
    return df.withColumns(exprs).drop(h)


def add_cyclical(df: DataFrame, periods: Mapping[str, float] = DEFAULT_PERIODS) -> DataFrame:
    """``{col}_sin`` and ``{col}_cos`` of 2*pi*col/period for each column."""
    missing = [c for c in periods if c not in df.columns]
    if missing:
        raise ValueError(f"columns to encode are missing: {missing}")
    exprs: dict[str, Column] = {}
    for col, period in periods.items():
        if float(period) == 0.0:
            raise ValueError(f"period of {col} must be non-zero")
        s, c = cyclical_pair(F.col(col), float(period))
        exprs[f"{col}_sin"] = s
        exprs[f"{col}_cos"] = c
    return df.withColumns(exprs)


def lag_roll_rows_blocked(
    df: DataFrame,
    column: str,
    *,
    by: Sequence[str] = (),
    lags: Sequence[int] = DEFAULT_LAGS,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    names: Sequence[str] | None = None,
    tie_breakers: Sequence[str] = (),
    block_rows: int = 100_000,
) -> DataFrame:
    """``lag_roll_rows`` for series too long for one window partition.

    Rows are cut into blocks of ``block_rows`` consecutive positions; the
    last max(lags, windows) rows of each block are copied into the next one
    as read-only context, the windows run per block, and the copies are
    dropped. The result equals the plain window row for row.
    """
    _check_steps(lags, windows)
    names = list(names) if names is not None else lag_roll_columns(column, lags, windows)
    halo = max([int(k) for k in lags] + [int(n) for n in windows] + [0])
    if block_rows <= halo:
        raise ValueError("block_rows must exceed the longest lag or window")
    numbered = series_row_numbers(df, by=by, tie_breakers=tie_breakers)
    pos = F.col("__rn") - 1
    block = F.floor(pos / F.lit(block_rows))
    in_tail = F.pmod(pos, F.lit(block_rows)) >= F.lit(block_rows - halo)
    homes = F.when(in_tail, F.array(F.struct(block.alias("b"), F.lit(False).alias("copy")),
                                    F.struct((block + 1).alias("b"), F.lit(True).alias("copy"))))
    homes = homes.otherwise(F.array(F.struct(block.alias("b"), F.lit(False).alias("copy"))))
    spread = numbered.withColumn("__home", F.explode(homes)).withColumns(
        {"__block": F.col("__home.b"), "__copy": F.col("__home.copy")}
    ).drop("__home")
    w = Window.partitionBy(*by, "__block").orderBy("__rn")
    c = F.col(column)
    exprs: dict[str, Column] = {}
    for name, k in zip(names[: len(lags)], lags):
        exprs[name] = F.lag(c, int(k)).over(w)
    for name, n in zip(names[len(lags) :], windows):
        exprs[name] = F.avg(c).over(w.rowsBetween(-int(n), -1))
    out = spread.withColumns(exprs).where(~F.col("__copy"))
    return out.drop("__block", "__copy", "__rn")
