"""Ranges and sets of snapshot hours. Jobs always use these instead of the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantfeed.functions.times import truncate_to_hour, time_literal

HOUR = timedelta(hours=1)


@dataclass(frozen=True)
class HourRange:
    """An inclusive range of hours from ``first`` to ``last``; empty if ``last`` is earlier."""

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        for hour in (self.first, self.last):
            if hour.tzinfo or hour != floor_to_hour(hour):
                raise ValueError(f"{hour} is not a whole hour without a time zone")

    @classmethod
    def parse(cls, text: str) -> HourRange:
        """Parse ``2025-07-02_05`` or ``2025-07-02_05..2025-07-03_04``."""
        first, _, last = text.partition("..")
        hours = cls(
            *(datetime.strptime(key, "%Y-%m-%d_%H") for key in (first, last or first))
        )
        if not hours.hour_count:
            raise ValueError(f"{text!r} ends before it begins")
        return hours

    @classmethod
    def spanning(cls, df: DataFrame, time_col: str = "snapshot_hour") -> HourRange:
        """Return the range from the earliest to the latest ``time_col``; empty if ``df`` is."""
        first, last = df.agg(F.min(time_col), F.max(time_col)).first()
        if first is None:
            return cls(datetime(1970, 1, 1) + HOUR, datetime(1970, 1, 1))
        return cls(floor_to_hour(first), floor_to_hour(last))

    @property
    def hour_count(self) -> int:
        """The number of hours in the range."""
        return max(0, (self.last - self.first) // HOUR + 1)

    def tail(self, num_hours: int) -> HourRange:
        """Return a range of ``num_hours`` hours ending at this range's last hour."""
        return HourRange(self.last - (num_hours - 1) * HOUR, self.last)

    def split(self, num_parts: int) -> list[HourRange]:
        """Split into ``num_parts`` consecutive ranges of similar length, or fewer if too short."""
        offsets = sorted(
            {self.hour_count * i // num_parts for i in range(num_parts + 1)}
        )
        return [
            HourRange(self.first + start * HOUR, self.first + (end - 1) * HOUR)
            for start, end in pairwise(offsets)
        ]

    def keys(self) -> list[str]:
        """Return each hour formatted as ``yyyy-MM-dd_HH``."""
        return [
            (self.first + n * HOUR).isoformat("_", "hours")
            for n in range(self.hour_count)
        ]

    def covers(self, time_col: str = "snapshot_hour") -> Column:
        """Return a range filter on ``time_col`` that supports Parquet predicate pushdown."""
        start, end = (
            f"TIMESTAMP_NTZ '{bound}'" for bound in (self.first, self.last + HOUR)
        )
        return F.expr(f"{time_col} >= {start} AND {time_col} < {end}")

    def each_hour(self) -> Column:
        """Return a generator column that explodes each row into one row per hour."""
        first, last = (
            time_literal(bound) for bound in (self.first, max(self.first, self.last))
        )
        hours = F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))
        return F.explode(F.slice(hours, 1, self.hour_count))


@dataclass(frozen=True)
class HourSet:
    """A set of hours, such as those affected by a delivery. Size is bounded by the time span."""

    hours: tuple[datetime, ...]

    @classmethod
    def of(cls, df: DataFrame) -> HourSet:
        """Collect the distinct snapshot hours in ``df``."""
        hour_rows = df.select("snapshot_hour").distinct().collect()
        return cls(tuple(sorted(row.snapshot_hour for row in hour_rows)))

    def keys(self) -> list[str]:
        """Return each hour formatted as ``yyyy-MM-dd_HH``."""
        return [hour.isoformat("_", "hours") for hour in self.hours]

    def covers(self, time_col: str = "snapshot_hour") -> Column:
        """Return a filter for ``time_col`` in these hours, with bounds for Parquet pushdown."""
        if not self.hours:
            return F.lit(False)
        hour_array = F.split(F.lit(",".join(map(str, self.hours))), ",").cast(
            "array<timestamp_ntz>"
        )
        span = HourRange(self.hours[0], self.hours[-1])
        return span.covers(time_col) & F.array_contains(
            hour_array, truncate_to_hour(time_col)
        )


Hours = HourRange | HourSet


def floor_to_hour(timestamp: datetime) -> datetime:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.replace(minute=0, second=0, microsecond=0)


def select_hours(
    df: DataFrame, hours: Hours | None, time_col: str = "snapshot_hour"
) -> DataFrame:
    """Filter to rows whose ``time_col`` falls in ``hours``; keep all rows if ``hours`` is None."""
    return df if hours is None else df.filter(hours.covers(time_col))


def split_into_loads(df: DataFrame, time_col: str, num_loads: int) -> list[DataFrame]:
    """Split ``df`` into ``num_loads`` consecutive, equal ``time_col`` intervals; none if empty."""
    first, last = df.agg(F.min(time_col), F.max(time_col)).first()
    if first is None:
        return []
    duration = last - first + timedelta(microseconds=1)
    bounds = (
        time_literal(first + duration * i // num_loads) for i in range(num_loads + 1)
    )
    timestamp = F.col(time_col)
    return [
        df.filter((timestamp >= start) & (timestamp < end))
        for start, end in pairwise(bounds)
    ]
