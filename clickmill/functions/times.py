"""Timestamp parsing and bucketing. All functions use UTC, regardless of the session time zone."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000

_CALENDAR_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_EVENT_TIME = rf"\A{_CALENDAR_DATE} \d\d:\d\d:\d\d( UTC)?\z"
_ISO_INSTANT = rf"\A{_CALENDAR_DATE}T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The period ends on {self.last}, before its start on {self.first}"
            )

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        return [self.first + timedelta(days=n) for n in range(self.n_days)]

    def has_date(self, day: Column) -> Column:
        return day.between(self.first, self.last)

    def has_instant(self, instant: Column) -> Column:
        return (instant >= midnight(self.first)) & (
            instant < midnight(self.last + timedelta(1))
        )


# Default period for reports and checks.
REPORTING_MONTH = Period(date(2019, 10, 1), date(2019, 10, 31))


def with_adjacent_days(days: Collection[date]) -> set[date]:
    """Return the given dates plus the day before and after each, within the supported date range."""
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional `` UTC`` suffix; return null if invalid."""
    utc_text = F.concat(F.substring(text, 1, 19), F.lit("Z"))
    return F.when(text.rlike(_EVENT_TIME), utc_text.try_cast("timestamp"))


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO-8601 with an offset and optional fractional seconds; return null if invalid."""
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def format_iso_instant(instant: Column) -> Column:
    """Format a timestamp as ISO-8601 with microseconds and a ``+00:00`` offset."""
    micros = F.pmod(F.unix_micros(instant), F.lit(DAY * MICROS))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        utc_date(instant).cast("string"),
        F.floor(micros / (HOUR * MICROS)),
        F.floor(micros / (MINUTE * MICROS)) % 60,
        F.floor(micros / MICROS) % 60,
        micros % MICROS,
    )


def time_slot(instant: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's ``seconds``-long bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


def slot_start(instant: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its :func:`time_slot`."""
    return F.timestamp_seconds(time_slot(instant, seconds) * seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(instant, DAY).cast("int"))


def midnight(day: Column | date) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(F.lit(day)).cast("long") * DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing the given date."""
    return F.date_sub(day, F.weekday(day))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end``, rounded down to whole seconds."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))
