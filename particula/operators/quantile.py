"""Per-group quantiles that stay exact without gathering a group into one task.

The outlier rule needs each sensor's exact 99th percentile with linear
interpolation (the value at rank q*(n-1) of the sorted non-null values).
Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a sensor holding a large share of
all readings. ``exact_group_quantile`` does it in three bounded steps:

1. One aggregate per group: the count and a mergeable quantile sketch
   (``percentile_approx``) read at q - 3/accuracy and q + 3/accuracy. Map-side
   partial aggregation merges sketches, so a hot group costs one sketch per
   task, not one row per reading.
2. Every reading is labelled against its group's bracket [lo, hi] and the rows
   at or below hi are counted per (group, value), with everything below lo
   folded into one "below" row. Only values inside the bracket survive as
   distinct rows: about 6/accuracy of a big group, all of a small one.
3. A running sum over those few rows finds the values at ranks floor(r) and
   floor(r)+1, which are interpolated.

The sketch's rank error bound keeps the true ranks inside the bracket; a group
whose bracket misses them fails the job. Brackets and quantiles are written as
small tables, so the readings are scanned twice and joined by real table sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from particula.session import stored

SPLIT_WAYS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of ``df``, exact for a written table, is below its broadcast limit."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def join_per_group(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table that has one row per group of ``keys``.

    A group table below the broadcast limit is broadcast. Otherwise the shuffle also splits each
    group by a hash of its rows' values and times, so a hot group never lands in one task and a
    later aggregation does not reuse a partitioning by group alone.
    """
    if fits_broadcast(groups):
        return rows.join(F.broadcast(groups), on=list(keys), how=how)
    keys = [*keys, "_way"]
    ways = F.explode(F.sequence(F.lit(0), F.lit(SPLIT_WAYS - 1)))
    told_apart_by = [c for c in ("value", "_v", "datetime") if c in rows.columns]
    split = rows.withColumn("_way", F.pmod(F.xxhash64(*told_apart_by), F.lit(SPLIT_WAYS)).cast("int"))
    return split.join(groups.withColumn("_way", ways), on=keys, how=how).drop("_way")


def rank_brackets(df: DataFrame, keys: Sequence[str], v: Column, q: float, accuracy: int) -> DataFrame:
    """Per group: the count ``_n`` and values ``_lo`` and ``_hi`` on either side of rank q."""
    margin = 3.0 / accuracy
    # Below this many values a group is small enough to take whole.
    small = F.col("_n") < 4 * accuracy
    stats = df.groupBy(*keys).agg(
        F.count(v).alias("_n"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        F.percentile_approx(v, [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy).alias("_br"),
    )
    return stats.select(
        *keys,
        "_n",
        F.when(small, F.col("_min")).otherwise(F.col("_br")[0]).alias("_lo"),
        F.when(small | F.lit(q + margin >= 1.0), F.col("_max")).otherwise(F.col("_br")[1]).alias("_hi"),
    )


def interpolate_rank(lower: Column, upper: Column, frac: Column) -> Column:
    """Linear interpolation between neighbouring order statistics.

    Written as NumPy's linear method writes it (``b - (b-a)*(1-t)`` once
    t >= 0.5), so cutoffs agree to the last bit with pandas' quantile and a
    value equal to the upper neighbour is never kept by rounding.
    """
    diff = upper - lower
    return F.when(frac >= 0.5, upper - diff * (F.lit(1.0) - frac)).otherwise(lower + diff * frac)


def exact_group_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    q: float,
    *,
    out: str = "cutoff",
    count_out: str = "n_values",
    accuracy: int = 10000,
    midpoint_mean: bool = False,
) -> DataFrame:
    """One row per group of ``keys`` present in ``df``: non-null count and exact quantile.

    Groups whose values are all NULL get count 0 and a NULL quantile. NULL
    values are ignored; NaN must already be NULL. With ``midpoint_mean`` a
    rank exactly halfway between two values gives their mean (a median's
    convention for even counts).
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError(f"quantile must lie in [0, 1], got {q}")
    keys = list(keys)
    if not keys:
        raise ValueError("exact_group_quantile needs at least one grouping key")
    v = F.col(value)
    stats = stored(rank_brackets(df, keys, v, q, accuracy), "brackets")

    values = df.withColumn("_v", v).where(F.col("_v").isNotNull())
    labelled = (
        join_per_group(values, stats.select(*keys, "_lo", "_hi"), keys)
        .where(F.col("_v") <= F.col("_hi"))
        .select(*keys, F.when(F.col("_v") < F.col("_lo"), F.lit(None)).otherwise(F.col("_v")).alias("_cv"))
    )
    counted = labelled.groupBy(*keys, "_cv").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(F.col("_cv").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = counted.withColumn("_cum", F.sum("_c").over(w)).join(stats.select(*keys, "_n"), on=keys, how="inner")

    rank = (F.col("_n") - 1).cast("double") * F.lit(float(q))
    lo_rank = F.floor(rank)
    hi_rank = F.least(lo_rank + 1, F.col("_n") - 1)
    picked = cum.groupBy(*keys).agg(
        F.first("_n").alias("_n"),
        F.min(F.when(F.col("_cum") > lo_rank, F.struct(F.col("_cum"), F.col("_cv")))).alias("_a"),
        F.min(F.when(F.col("_cum") > hi_rank, F.struct(F.col("_cum"), F.col("_cv")))).alias("_b"),
        F.first(rank).alias("_r"),
    )
    frac = F.col("_r") - F.floor(F.col("_r"))
    a = F.col("_a._cv")
    b = F.col("_b._cv")
    quant = interpolate_rank(a, b, frac).cast("double")
    if midpoint_mean:
        quant = F.when(frac == 0.5, (a + b) / F.lit(2.0)).otherwise(quant)
    found = picked.select(*keys, quant.alias("_q"))
    # A group with values must have a quantile; none means that its bracket missed the rank.
    missed = F.raise_error(F.lit("quantile bracket missed the target rank; raise the sketch accuracy")).cast("double")
    checked = F.when(F.col("_n") > 0, F.coalesce("_q", missed))
    joined = stats.select(*keys, "_n").join(found, on=keys, how="left")
    return stored(joined.select(*keys, F.col("_n").alias(count_out), checked.alias(out)), "quantiles")


def counted_quantile(counts: DataFrame, keys: Sequence[str], value: str, count: str, q: float, *, out: str = "cutoff") -> DataFrame:
    """The exact quantile of each group of ``keys`` from counts of its distinct values.

    Such counts can be added up over any number of deliveries. A group's distinct values meet in
    one task, so ``value`` should be a measure of limited resolution.
    """
    to_here = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = counts.withColumns({"_upto": F.sum(count).over(to_here), "_n": F.sum(count).over(whole)})
    rank = (F.col("_n") - 1).cast("double") * F.lit(float(q))
    at = lambda r: F.min(F.when(F.col("_upto") > r, F.col(value)))
    picked = ranked.groupBy(*keys).agg(
        at(F.floor(rank)).alias("_a"), at(F.least(F.floor(rank) + 1, F.col("_n") - 1)).alias("_b"), F.first(rank - F.floor(rank)).alias("_f")
    )
    return picked.select(*keys, interpolate_rank(F.col("_a"), F.col("_b"), F.col("_f")).cast("double").alias(out))


def inmemory_group_quantile(
    df: DataFrame, keys: Sequence[str], value: str, q: float, *, out: str = "cutoff", count_out: str = "n_values"
) -> DataFrame:
    """Exact quantile with Spark's built-in ``percentile``.

    Simple and exact, but each group's distinct values must fit in one
    aggregation buffer; kept as a cross-check and for small inputs.
    """
    return df.groupBy(*keys).agg(
        F.count(value).alias(count_out),
        F.percentile(F.col(value), F.lit(float(q))).alias(out),
    )


def approx_group_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    q: float,
    *,
    out: str = "cutoff",
    count_out: str = "n_values",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantile: one of the group's values, with rank error at most n/accuracy.

    Bounded memory per group regardless of its size; no interpolation.
    """
    return df.groupBy(*keys).agg(
        F.count(value).alias(count_out),
        F.percentile_approx(F.col(value), F.lit(float(q)), accuracy).alias(out),
    )
