"""Time parsing and calendar expressions, independent of the session time zone.

Reading times arrive as ISO-8601 text in several spellings. ``utc_timestamp``
turns each into an instant: local time minus its offset, with ``Z`` or no
offset meaning UTC. Calendar fields are computed from the epoch value rather
than through the session zone, so they are UTC whatever the session says.
All of it compiles to JVM expressions (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings: date, 'T' or a space, hours and minutes, optional
# seconds with an optional fraction, then 'Z', an offset (+HH:MM, +HHMM,
# +HH) or nothing. Surrounding blanks are tolerated.
ISO_TIME_PATTERN = (
    r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?"
    r"\s*(Z|[+-]\d{2}(?::?\d{2})?)?\s*$"
)

# Full date-time with seconds and an explicit offset or 'Z': Spark's cast reads
# it directly and without the session zone, so it skips the canonicalising path.
_DIRECT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# Without an offset it is UTC, and the cast reads it once the seconds and 'Z' are added.
_NO_OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"

_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def _canonical_iso(text: Column) -> Column:
    """Rewrite accepted spellings as 'yyyy-MM-ddTHH:mm:ss[.f]+HH:MM'.

    Returns '' when the text matches none of them.
    """
    date = F.regexp_extract(text, ISO_TIME_PATTERN, 1)
    hm = F.regexp_extract(text, ISO_TIME_PATTERN, 2)
    sec = F.regexp_extract(text, ISO_TIME_PATTERN, 3)
    zone = F.regexp_extract(text, ISO_TIME_PATTERN, 4)
    zone_norm = (
        F.when(zone == "", F.lit("+00:00"))
        .when(zone == "Z", F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    canon = F.concat(
        date,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        zone_norm,
    )
    return F.when(date == "", F.lit("")).otherwise(canon)


def try_utc_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp instant; NULL when it does not parse."""
    # All paths cast text that carries an explicit offset, so none depends
    # on the session time zone. ``coalesce`` stops at the first non-NULL, so
    # the canonicalising path runs only for the other spellings.
    direct = F.when(text.rlike(_DIRECT_PATTERN), text.try_cast("timestamp"))
    ending = F.when(F.length(text) == len("yyyy-MM-ddTHH:mm"), F.lit(":00Z")).otherwise(F.lit("Z"))
    no_offset = F.when(text.rlike(_NO_OFFSET_PATTERN), F.concat(text, ending).try_cast("timestamp"))
    return F.coalesce(direct, no_offset, _canonical_iso(text).try_cast("timestamp"))


def utc_timestamp(text: Column, what: str = "datetime") -> Column:
    """Parse ISO-8601 text to a timestamp; NULL text gives NULL, bad text fails the job."""
    # One evaluation of the parse: the error branch runs only when it gave NULL.
    failure = F.when(
        text.isNotNull(), F.raise_error(F.concat(F.lit(f"unparseable {what} text: '"), text, F.lit("'")))
    ).cast("timestamp")
    return F.coalesce(try_utc_timestamp(text), failure)


def floor_to_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``; hours cover [h, h+1)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def epoch_hour(ts: Column) -> Column:
    """Whole hours since the epoch (floor), as a bigint."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)).cast("bigint")


def is_on_the_hour(ts: Column) -> Column:
    """True when minutes, seconds and fractions are all zero."""
    return F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_HOUR)) == 0


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(epoch_hour(ts), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR * 24))
    return F.date_from_unix_date(days.cast("int"))


def utc_day_of_week(ts: Column) -> Column:
    """Day of week in UTC, 0 for Monday through 6 for Sunday."""
    return F.weekday(utc_date(ts)).cast("int")


def utc_month(ts: Column) -> Column:
    """Month 1-12 in UTC."""
    return F.month(utc_date(ts)).cast("int")
