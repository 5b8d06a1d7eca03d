"""Parsing of point-of-sale dates and times.

Results are wall-clock values (`timestamp_ntz`, `date`), so sale times are unaffected by the session
time zone or daylight saving time. Input is never trimmed, and unparseable input yields null.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions import as_column

_PART_PATTERNS = {
    "d": "(?:0?[1-9]|[12][0-9]|3[01])",
    "m": "(?:0?[1-9]|1[0-2])",
    "y": "(?!0000)[0-9]{4}",
}
TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


@dataclass(frozen=True)
class DateLayout:
    """A date format: day, month and four-digit year in the given `order`, separated by slashes or optionally dashes."""

    order: str
    dashes: bool = True

    @property
    def pattern(self) -> str:
        return (
            r"\A"
            + ("[/-]" if self.dashes else "/").join(
                _PART_PATTERNS[part] for part in self.order
            )
            + r"\z"
        )


# Supported date dialects. Layouts are tried in order, and the first to yield a valid date is used.
DIALECTS = {
    "day_first": (DateLayout("dmy"),),
    "month_first": (DateLayout("mdy", dashes=False),),
    "month_first_dashed": (DateLayout("mdy"),),
    "year_first": (DateLayout("ymd"),),
    "mixed": (DateLayout("dmy"), DateLayout("mdy")),
}


def parse_date(date: Column | str, dialect: str = "day_first") -> Column:
    zero = F.lit(0)
    return _build_timestamp(date, dialect, zero, zero, zero).cast("date")


def parse_hour(time: Column | str) -> Column:
    """Extract the hour (0-23) from an `HH:mm:ss` string."""
    time = as_column(time)
    return F.when(time.rlike(TIME_PATTERN), _parse_two_digits(time, 1))


def parse_hour_start(
    date: Column | str, time: Column | str, dialect: str = "day_first"
) -> Column:
    """Parse a date and an `HH:mm:ss` time into a timestamp truncated to the hour."""
    zero = F.lit(0)
    return _build_timestamp(date, dialect, parse_hour(time), zero, zero)


def parse_timestamp(
    date: Column | str, time: Column | str, dialect: str = "day_first"
) -> Column:
    return _build_timestamp(
        date,
        dialect,
        parse_hour(time),
        _parse_two_digits(time, 4),
        _parse_two_digits(time, 7),
    )


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the calendar features of a timestamp. Day of week starts at 1 for Sunday."""
    return {
        "day_of_week": F.dayofweek(timestamp),
        "month": F.month(timestamp),
        "hour": F.hour(timestamp),
    }


def weekday_name(day: Column | str) -> Column:
    return F.date_format(as_column(day).cast("date"), "EEEE")


def month_name(month: Column | str) -> Column:
    """Return the abbreviated name (`Jan` to `Dec`) for a month number."""
    return F.monthname(F.make_date(F.lit(2000), month, F.lit(1)))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Unlike `date_trunc`, this does not convert through the session time zone."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return add_hours(midnight, F.hour(timestamp))


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    return as_column(timestamp) + F.make_dt_interval(hours=F.lit(hours))


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit` would interpret a `datetime` in the system time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def _parse_two_digits(text: Column | str, position: int) -> Column:
    return F.substring(text, position, 2).try_cast("int")


def _build_timestamp(
    date: Column | str, dialect: str, hour: Column, minute: Column, second: Column
) -> Column:
    if dialect not in DIALECTS:
        raise ValueError(
            f"unknown date dialect {dialect!r}; choose from {', '.join(DIALECTS)}"
        )
    date = as_column(date)
    normalized = F.replace(date, F.lit("-"), F.lit("/"))
    leading_parts = [
        F.substring_index(normalized, "/", 1),
        F.substring_index(F.substring_index(normalized, "/", 2), "/", -1),
    ]
    candidates = []
    for layout in DIALECTS[dialect]:
        last_part = (
            F.substring(date, -4, 4)
            if layout.order.endswith("y")
            else F.substring_index(normalized, "/", -1)
        )
        parts = {
            part: text.try_cast("int")
            for part, text in zip(layout.order, [*leading_parts, last_part])
        }
        timestamp = F.try_make_timestamp_ntz(
            parts["y"], parts["m"], parts["d"], hour, minute, second
        )
        candidates.append(F.when(date.rlike(layout.pattern), timestamp))
    return F.coalesce(*candidates)
