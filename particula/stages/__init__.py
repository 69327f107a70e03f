"""pyspark.ml stages for the forecast features and model.

Each stage is a thin ``Transformer`` or ``Estimator`` over the DataFrame
operators in ``particula.operators``. Fitted statistics are plain ``Param``
values, so a ``PipelineModel`` holding these stages and MLlib's forest saves
and loads as one folder. Estimators compute their statistics in one
distributed aggregate and bring only those few numbers to the driver.
"""

from __future__ import annotations

import warnings

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from particula.operators.features import (
    DEFAULT_LAGS,
    DEFAULT_PERIODS,
    DEFAULT_WINDOWS,
    add_cyclical,
    lag_roll_clock,
    lag_roll_columns,
    lag_roll_rows,
    lag_roll_rows_blocked,
)
from particula.operators.quantile import exact_group_quantile


class _HasInputCols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input column names", TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class LagRollFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Lags and trailing means of one column, per series, in time order.

    ``mode`` 'rows' counts rows (a gap is skipped over); 'clock' looks back
    whole hours. The transform needs the observed series in its input; it is
    stateless, so applying it to a holdout rebuilds lags from the holdout alone.
    """

    inputCol = Param(Params._dummy(), "inputCol", "series column", TypeConverters.toString)
    lags = Param(Params._dummy(), "lags", "row or hour lags", TypeConverters.toListInt)
    windows = Param(Params._dummy(), "windows", "trailing mean lengths", TypeConverters.toListInt)
    partitionCols = Param(Params._dummy(), "partitionCols", "series keys", TypeConverters.toListString)
    tieBreakers = Param(Params._dummy(), "tieBreakers", "order of rows with equal times", TypeConverters.toListString)
    mode = Param(Params._dummy(), "mode", "'rows' or 'clock'", TypeConverters.toString)
    blockRows = Param(Params._dummy(), "blockRows", "rows per window block for very long series; 0 = one block",
                      TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol="pm25_hourly_avg", lags=None, windows=None, partitionCols=None,
                 tieBreakers=None, mode="rows", blockRows=None):
        super().__init__()
        self._setDefault(inputCol="pm25_hourly_avg", lags=list(DEFAULT_LAGS), windows=list(DEFAULT_WINDOWS),
                         partitionCols=["zone_id"], tieBreakers=[], mode="rows", blockRows=0)
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def outputCols(self) -> list[str]:
        return lag_roll_columns(self.getOrDefault(self.inputCol), self.getOrDefault(self.lags),
                                self.getOrDefault(self.windows))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.inputCol)
        if "datetime" not in dataset.columns:
            raise ValueError("LagRollFeatures needs a 'datetime' column to order the series")
        mode = self.getOrDefault(self.mode)
        common = dict(by=self.getOrDefault(self.partitionCols), lags=self.getOrDefault(self.lags),
                      windows=self.getOrDefault(self.windows))
        if mode == "rows":
            ties = self.getOrDefault(self.tieBreakers)
            block = self.getOrDefault(self.blockRows)
            if block > 0:
                return lag_roll_rows_blocked(dataset, col, tie_breakers=ties, block_rows=block, **common)
            return lag_roll_rows(dataset, col, tie_breakers=ties, **common)
        if mode == "clock":
            return lag_roll_clock(dataset, col, **common)
        raise ValueError(f"unknown lag mode {mode!r}")


class CyclicalFeatures(Transformer, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """sin/cos pairs of periodic columns (hour, day of week, month, wind direction)."""

    periods = Param(Params._dummy(), "periods", "period per input column", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, periods=None):
        super().__init__()
        self._setDefault(inputCols=list(DEFAULT_PERIODS), periods=[float(p) for p in DEFAULT_PERIODS.values()])
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)
        if len(self.getInputCols()) != len(self.getOrDefault(self.periods)):
            raise ValueError("inputCols and periods must have the same length")

    def outputCols(self) -> list[str]:
        return [f"{c}_{f}" for c in self.getInputCols() for f in ("sin", "cos")]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_cyclical(dataset, dict(zip(self.getInputCols(), self.getOrDefault(self.periods))))


def exact_medians(dataset: DataFrame, cols: list[str], accuracy: int = 10000) -> dict[str, tuple[int, float | None]]:
    """Exact median and non-null count of each column, in one distributed job.

    The columns are unpivoted to (feature, value) and run through the
    bounded-memory exact quantile, so no column's values meet in one buffer.
    """
    long = dataset.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                             for c in cols])).alias("_kv")
    ).select("_kv.feature", "_kv.value")
    long = long.withColumn("value", F.nanvl(F.col("value"), F.lit(None).cast("double")))
    rows = exact_group_quantile(long, ["feature"], "value", 0.5, out="median", count_out="n_values",
                                accuracy=accuracy, midpoint_mean=True).collect()
    found = {r["feature"]: (int(r["n_values"]), r["median"]) for r in rows}
    return {c: found.get(c, (0, None)) for c in cols}


class MedianImputer(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULLs with each column's exact training median.

    For an even count the median is the mean of the two middle values. A
    column with no training value is dropped from the output, with a warning.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        cols = self.getInputCols()
        stats = exact_medians(dataset, cols)
        dropped = [c for c in cols if stats[c][1] is None]
        if dropped:
            warnings.warn(f"no training values in {dropped}; these columns are dropped", stacklevel=2)
        model = MedianImputerModel(
            inputCols=cols,
            medians=[float(stats[c][1]) if stats[c][1] is not None else float("nan") for c in cols],
            counts=[stats[c][0] for c in cols],
            droppedCols=dropped,
        )
        return self._copyValues(model)


class MedianImputerModel(Model, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    medians = Param(Params._dummy(), "medians", "training median per column (NaN if none)", TypeConverters.toListFloat)
    counts = Param(Params._dummy(), "counts", "non-null training values per column", TypeConverters.toListInt)
    droppedCols = Param(Params._dummy(), "droppedCols", "columns without training values", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, medians=None, counts=None, droppedCols=None):
        super().__init__()
        self._setDefault(droppedCols=[])
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def statistics(self) -> list[tuple[str, int, float | None, bool]]:
        dropped = set(self.getOrDefault(self.droppedCols))
        return [
            (c, int(n), None if c in dropped else float(m), c in dropped)
            for c, n, m in zip(self.getInputCols(), self.getOrDefault(self.counts), self.getOrDefault(self.medians))
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = {}
        for c, _, m, dropped in self.statistics():
            if not dropped:
                fills[c] = F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(m))
        out = dataset.withColumns(fills)
        return out.drop(*self.getOrDefault(self.droppedCols))


class PopulationScaler(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Centre on the training mean and divide by the population standard deviation.

    A constant column gets scale 1. Input columns missing from the data (for
    example dropped by an imputer) are skipped.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = [c for c in self.getInputCols() if c in dataset.columns]
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        row = dataset.agg(*aggs).collect()[0] if cols else None
        means = [float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in cols]
        scales = []
        for c in cols:
            s = row[f"s_{c}"]
            scales.append(1.0 if s is None or s == 0.0 else float(s))
        return PopulationScalerModel(inputCols=cols, means=means, scales=scales)


class PopulationScalerModel(Model, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "training population deviations (1 if zero)", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, means=None, scales=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def statistics(self) -> list[tuple[str, float, float]]:
        return list(zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.scales)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in self.statistics()}
        )


class DenseAssembler(Transformer, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Pack the present input columns, in order, into one dense vector column.

    Columns an earlier stage dropped are skipped; a NULL in a packed column
    fails the job, as the forest cannot take missing values.
    """

    outputCol = Param(Params._dummy(), "outputCol", "vector column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def presentCols(self, dataset: DataFrame) -> list[str]:
        return [c for c in self.getInputCols() if c in dataset.columns]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.presentCols(dataset)
        guarded = [
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in feature {c}"))).otherwise(F.col(c).cast("double"))
            for c in cols
        ]
        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(F.array(*guarded)))
