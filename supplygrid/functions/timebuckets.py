"""Event clocks and time buckets as column expressions.

All times are carried as *local seconds*: whole seconds of the service's wall clock
counted from 1970-01-01 00:00 of that clock.  Integer arithmetic on them keeps the
results independent of the session time zone, and only the final projection turns
them into ``timestamp_ntz`` values or text labels.

Buckets restart at local midnight: with ``s`` the seconds since midnight, the
bucket of an event starts at ``midnight + (s div w) * w``.  This equals an
epoch-aligned window only when ``w`` divides a day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Driver status times must be written exactly like 2025-06-02T09:03:07Z.
PADDED_DRIVER_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

# Local seconds of year 1 to the day before the end of year 9999, so that every
# bucket of an accepted time still has a date.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799 - SECONDS_PER_DAY

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def driver_local_seconds(text: Column) -> Column:
    """Wall time of a driver status text, taken as written (the ``Z`` is no zone).

    Only the padded form is accepted; anything else, including impossible dates and
    times outside the years 1 to 9999, gives null.
    """
    as_utc = F.try_to_timestamp(
        F.concat(F.substring(text, 1, 19), F.lit("+0000")),
        F.lit("yyyy-MM-dd'T'HH:mm:ssZ"),
    )
    seconds = F.unix_seconds(as_utc)
    return F.when(text.rlike(PADDED_DRIVER_TIME) & seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)


def _floor_div(value: Column, divisor: int) -> Column:
    return (value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)


def epoch_units_to_local_seconds(count: Column, units_per_second: int, offset_seconds: int) -> Column:
    """Epoch count in some unit, given as a JSON leaf (``variant``), floored to whole
    seconds and moved to the service's wall clock.

    Any JSON number counts, and text that holds an integer.  Everything else gives
    null, and so do times outside the years 1 to 9999.
    """
    text = F.to_json(count)
    quoted = F.substring(text, 1, 1) == '"'
    integer = F.try_variant_get(count, "$", "string").try_cast("bigint").cast("decimal(38,9)")
    # Decimal division keeps nanosecond counts exact; a double would round them.
    value = F.when(quoted, integer).otherwise(text.try_cast("decimal(38,9)"))
    seconds = F.floor(value / F.lit(units_per_second)) + F.lit(offset_seconds)
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds.try_cast("bigint"))


def bucket_down(local_seconds: Column, window_seconds: int) -> Column:
    """Floor to a multiple of the window counted from local midnight."""
    since_midnight = F.pmod(local_seconds, F.lit(SECONDS_PER_DAY))
    return local_seconds - F.pmod(since_midnight, F.lit(window_seconds))


def bucket_up(local_seconds: Column, window_seconds: int) -> Column:
    """Round up to the next window boundary from local midnight; a boundary stays."""
    since_midnight = F.pmod(local_seconds, F.lit(SECONDS_PER_DAY))
    rest = F.pmod(since_midnight, F.lit(window_seconds))
    return F.when(rest == 0, local_seconds).otherwise(local_seconds - rest + F.lit(window_seconds))


def bucket_nearest(local_seconds: Column, window_seconds: int) -> Column:
    """Round to the nearest window boundary from local midnight, halves up."""
    since_midnight = F.pmod(local_seconds, F.lit(SECONDS_PER_DAY))
    midnight = local_seconds - since_midnight
    steps = F.floor((since_midnight + F.lit(window_seconds // 2)) / F.lit(window_seconds))
    return midnight + steps.cast("bigint") * F.lit(window_seconds)


def to_ntz(local_seconds: Column) -> Column:
    """Local seconds as a ``timestamp_ntz`` (no time-zone conversion)."""
    return F.timestamp_add("SECOND", local_seconds, F.expr(_EPOCH_NTZ))



def local_date(local_seconds: Column) -> Column:
    """Local calendar date of a time in local seconds."""
    return F.date_from_unix_date(_floor_div(local_seconds, SECONDS_PER_DAY).cast("int"))


def _clock_parts(local_seconds: Column):
    day = local_date(local_seconds)
    tod = F.pmod(local_seconds, F.lit(SECONDS_PER_DAY))
    hour = (tod / 3600).cast("int")
    minute = (F.pmod(tod, F.lit(3600)) / 60).cast("int")
    second = F.pmod(tod, F.lit(60)).cast("int")
    return day, hour, minute, second


def table_label(local_seconds: Column) -> Column:
    """Bucket label of the metrics table: ``dd-MM-yyyy HH:mm:ss``."""
    day, hour, minute, second = _clock_parts(local_seconds)
    return F.format_string(
        "%02d-%02d-%04d %02d:%02d:%02d",
        F.dayofmonth(day), F.month(day), F.year(day), hour, minute, second,
    )


def path_label(local_seconds: Column) -> Column:
    """Bucket label of archive paths: ``yyyy/MM/dd/HH-mm-ss``."""
    day, hour, minute, second = _clock_parts(local_seconds)
    return F.format_string(
        "%04d/%02d/%02d/%02d-%02d-%02d",
        F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second,
    )


def table_label_to_local_seconds(label: Column) -> Column:
    """Parse a ``dd-MM-yyyy HH:mm:ss`` label back to local seconds; bad text is null."""
    parsed = F.try_to_timestamp(F.concat(label, F.lit(" +0000")), F.lit("dd-MM-yyyy HH:mm:ss Z"))
    return F.unix_seconds(parsed)



def arrival_window_start(arrival_ts: Column, window_seconds: int) -> Column:
    """Arrival window of a publish time: floored to the window since the epoch
    (UTC), whatever the session time zone."""
    micros = F.unix_micros(arrival_ts)
    size = window_seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))
