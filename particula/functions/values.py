"""Value cleaning and encoding expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Map NaN to NULL; Spark treats NaN as a value that poisons means and quantiles."""
    return F.nanvl(value.cast("double"), F.lit(None).cast("double"))


def cyclical_pair(value: Column, period: float) -> tuple[Column, Column]:
    """sin and cos of 2*pi*v/period, with v cast to double; NULL stays NULL."""
    angle = F.lit(2.0 * math.pi) * (value.cast("double") / F.lit(float(period)))
    return F.sin(angle), F.cos(angle)
