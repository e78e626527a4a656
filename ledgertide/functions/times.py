"""Time arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def dates_between(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end`, inclusive."""
    return [start + days * DAY for days in range((end - start).days + 1)]


def instant(moment: datetime) -> Column:
    """Convert a naive UTC datetime to a `timestamp_ntz` literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def to_whole_units(duration: Column, unit: timedelta) -> Column:
    """Divide an interval by `unit`, rounding towards zero."""
    return F.call_function("div", duration, F.lit(unit))


def ceil_units(duration: Column, unit: timedelta) -> Column:
    """Divide an interval by `unit`, rounding up."""
    padding = F.when(
        duration > F.lit(timedelta(0)), F.lit(unit - MICROSECOND)
    ).otherwise(F.lit(timedelta(0)))
    return to_whole_units(duration + padding, unit)


def to_epoch(timestamp: Column, unit: timedelta) -> Column:
    return to_whole_units(timestamp - instant(EPOCH), unit)


def from_epoch(count: Column, unit: timedelta) -> Column:
    return instant(EPOCH) + F.lit(unit) * count


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return to_whole_units(end - start, MICROSECOND) / 1e6


def format_partition_date(timestamp: Column) -> Column:
    """Format a timestamp as its `yyyy-MM-dd` partition value."""
    return timestamp.cast("date").cast("string")


def hour_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + F.lit(HOUR) * F.hour(
        timestamp
    )


def to_zoned_timestamp(timestamp: Column) -> Column:
    """Return the same instant as a zoned timestamp, which is the only type that watermarks accept."""
    return F.timestamp_micros(to_epoch(timestamp, MICROSECOND))


def to_ntz_timestamp(timestamp: Column) -> Column:
    return from_epoch(F.unix_micros(timestamp), MICROSECOND)


def window_bounds(end: Column, duration: timedelta) -> list[Column]:
    return [(end - F.lit(duration)).alias("window_start"), end.alias("window_end")]


@dataclass(frozen=True)
class TimeGrid:
    """Evenly spaced timestamps indexed by tick number: tick n is at `origin + n * step`."""

    step: timedelta
    origin: datetime = EPOCH

    def __post_init__(self) -> None:
        if self.step <= timedelta(0):
            raise ValueError(f"ticks must be a positive time apart, not {self.step}")

    def time(self, tick: Column) -> Column:
        return instant(self.origin) + F.lit(self.step) * tick

    def moment(self, tick: int) -> datetime:
        return self.origin + tick * self.step

    def floor(self, timestamp: Column) -> Column:
        """Return the last tick at or before `timestamp`."""
        return -ceil_units(instant(self.origin) - timestamp, self.step)

    def ceil(self, timestamp: Column) -> Column:
        """Return the first tick at or after `timestamp`."""
        return ceil_units(timestamp - instant(self.origin), self.step)

    def between(self, start: datetime, end: datetime) -> range:
        """Return the ticks from `start` to `end`, inclusive."""
        return range(
            -((self.origin - start) // self.step), (end - self.origin) // self.step + 1
        )
