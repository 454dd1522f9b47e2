"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and give
incorrect results around DST transitions. These expressions are independent of the time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    hour,
    lit,
    replace,
    rpad,
    to_date,
    unix_date,
    when,
)

from tripcast.functions.columns import as_column

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600

_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(time: datetime | None) -> Column:
    return lit(time and time.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    elapsed = as_column(end) - as_column(start)
    return call_function("div", elapsed, expr(_MICROSECOND))


def epoch_micros(time: Column | str) -> Column:
    return micros_between(time_literal(EPOCH), time)


def from_epoch_micros(micros: Column | str) -> Column:
    return time_literal(EPOCH) + expr(_MICROSECOND) * as_column(micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds. The result may be negative."""
    return micros_between(start, end) / float(MICROS_PER_SECOND)


def plus_seconds(time: Column | str, seconds: Column | float) -> Column:
    return as_column(time) + expr("INTERVAL '1' SECOND") * seconds


def hour_start(time: Column | str) -> Column:
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return plus_seconds(midnight, hour(time) * SECONDS_PER_HOUR)


def hour_end(time: Column | str) -> Column:
    return plus_seconds(hour_start(time), SECONDS_PER_HOUR)


def day_number(time: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(to_date(time)).cast("bigint")


def week_number(time: Column | str) -> Column:
    """Return the number of Monday-based weeks since the week of 1970-01-01 (a Thursday)."""
    return floor((day_number(time) + 3) / 7)


def iso_text(time: Column | str) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss``, appending six-digit microseconds if non-zero."""
    text = replace(as_column(time).cast("string"), lit(" "), lit("T"))
    padded = rpad(text, len("YYYY-MM-DDThh:mm:ss.ffffff"), "0")
    return when(text.contains("."), padded).otherwise(text)
