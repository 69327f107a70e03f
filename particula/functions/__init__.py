"""Column expressions: time parsing, calendar fields, value cleaning, cyclical encoding."""

from particula.functions.time import (
    epoch_hour,
    floor_to_hour,
    is_on_the_hour,
    try_utc_timestamp,
    utc_date,
    utc_day_of_week,
    utc_hour,
    utc_month,
    utc_timestamp,
)
from particula.functions.values import cyclical_pair, nan_to_null

__all__ = [
    "cyclical_pair",
    "epoch_hour",
    "floor_to_hour",
    "is_on_the_hour",
    "nan_to_null",
    "try_utc_timestamp",
    "utc_date",
    "utc_day_of_week",
    "utc_hour",
    "utc_month",
    "utc_timestamp",
]
