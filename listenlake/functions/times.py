"""Time arithmetic on TIMESTAMP_NTZ values interpreted as UTC.

Nothing here depends on the session time zone. Durations use the same format as Spark's
windows and watermarks, such as ``"30 minutes"``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlake.functions.columns import ColumnOrName, as_column

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def interval(duration: str) -> Column:
    """Convert a duration to an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL {duration}")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def duration_to_micros(duration: str) -> Column:
    """Convert a duration to microseconds."""
    return micros_between(_epoch(), _epoch() + interval(duration))


def epoch_hours(utc_time: ColumnOrName) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to hours since the Unix epoch, rounded down."""
    return F.unix_date(F.to_date(utc_time)).cast("long") * 24 + F.hour(utc_time)


def to_instant(utc_time: ColumnOrName) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP_LTZ, the only type that watermarks accept."""
    return F.timestamp_micros(micros_between(_epoch(), utc_time))


def to_utc(instant: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_LTZ to TIMESTAMP_NTZ in UTC."""
    return _epoch() + interval("1 microsecond") * F.unix_micros(instant)


def tumbling_window_start(time: ColumnOrName, duration: str) -> Column:
    """Return the start of the tumbling window containing ``time``, dropping null-time rows."""
    return F.window(time, duration)["start"]


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before the date of ``time``."""
    return F.trunc(F.to_date(time), "week")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month containing ``time``."""
    return F.trunc(F.to_date(time), "month")


def is_weekend(time: ColumnOrName) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(F.to_date(time)) >= 5
