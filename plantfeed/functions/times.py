"""Helpers for timezone-naive timestamps.

Feed timestamps have no time zone, so everything is ``timestamp_ntz``. Spark's ``date_trunc``,
``date_format`` and ``timestampdiff`` convert such values through the session time zone, which
shifts them around DST transitions. These functions are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

# Timestamp formats used by the plant feeds.
FEED_TIME_FORMATS = ("yyyy-MM-dd HH:mm", "yyyy-MM-dd HH:mm:ss")

_FEED_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(?::[0-9]{2})?\z"
)
_HOUR_KEY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}\z"
_GRID_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{14}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def time_literal(value: datetime | None) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return F.lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def parse_time(
    text: Column | str, formats: Sequence[str] = FEED_TIME_FORMATS
) -> Column:
    """Parse ``text`` with the first matching Spark datetime pattern, or return null."""
    text = _to_column(text)
    if tuple(formats) == FEED_TIME_FORMATS:
        # A regex-guarded cast is several times faster than Spark's pattern parser.
        return F.when(text.rlike(_FEED_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    utc_text = F.concat(text, F.lit(" Z"))
    instant = F.coalesce(
        *(F.try_to_timestamp(utc_text, F.lit(f"{fmt} X")) for fmt in formats)
    )
    return F.expr(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def parse_grid_timestamp(text: Column) -> Column:
    """Parse the grid feed's ``yyyyMMddHHmmss`` format, returning null for any other input."""
    return F.when(
        text.rlike(_GRID_TIMESTAMP_PATTERN), parse_time(text, ["yyyyMMddHHmmss"])
    )


def format_time(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring(_to_column(ts).cast("string"), 1, 19)


def hour_key(ts: Column | str) -> Column:
    """Format ``ts`` as the ``yyyy-MM-dd_HH`` key used for hourly files and partitions."""
    return F.translate(F.substring(_to_column(ts).cast("string"), 1, 13), " ", "_")


def month_key(ts: Column | str) -> Column:
    """Format ``ts`` as the ``yyyy-MM`` key used for monthly partitions."""
    return F.substring(_to_column(ts).cast("string"), 1, 7)


def parse_hour_key(key: Column) -> Column:
    """Parse an hour key into a timestamp, or return null if it is invalid."""
    return F.when(
        key.rlike(_HOUR_KEY_PATTERN),
        F.translate(key, "_", " ").try_cast("timestamp_ntz"),
    )


def extract_date(ts: Column | str) -> Column:
    """Return the date part of ``ts``."""
    return _to_column(ts).cast("date")


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate ``ts`` to the hour."""
    ts = _to_column(ts)
    return F.timestamp_add("HOUR", F.hour(ts), extract_date(ts).cast("timestamp_ntz"))


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add ``hours``, which may be negative, to ``ts``."""
    return F.timestamp_add("HOUR", F.lit(hours), ts)


def is_consecutive_hour(hour_column: str, window: WindowSpec) -> Column:
    """Check whether the previous row in ``window`` is exactly one hour earlier. Never null."""
    return F.lag(hour_column).over(window).eqNullSafe(add_hours(hour_column, -1))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return (seconds_between(start, end) / SECONDS_PER_HOUR).cast("long")


def epoch_seconds(ts: Column | str) -> Column:
    """Convert ``ts`` to seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(F.expr(_EPOCH), ts)


def is_late_arrival() -> Column:
    """Check whether a raw row landed after its snapshot hour ended."""
    return F.expr("landed_at >= snapshot_hour + INTERVAL 1 HOUR")
