"""Time expressions based on whole slots, hours and days since the Unix epoch.

Epoch arithmetic keeps every result in UTC, regardless of the session time zone.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR = 1900
LAST_YEAR = 2100
HOURS_PER_DAY = 24

_IS_VALID_MONTH = (
    f"year >= {FIRST_YEAR} AND year <= {LAST_YEAR} AND month >= 1 AND month <= 12"
)
# make_date fails on an invalid month but propagates nulls.
_FIRST_OF_MONTH = f"make_date(IF({_IS_VALID_MONTH}, year, NULL), month, 1)"
_DAYS_IN_MONTH = f"day(last_day({_FIRST_OF_MONTH}))"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_microseconds(duration)} microseconds"


@dataclass(frozen=True)
class SlidingWindow:
    """Windows of `length` that end at every multiple of `slide`. A slot is one slide interval."""

    length: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "a window's length must be a positive multiple of its slide"
            )

    @property
    def slots(self) -> int:
        return self.length // self.slide

    def over(self, time_col: str) -> Column:
        """Return the sliding-window grouping expression for a timestamp column."""
        return F.window(
            time_col, to_interval_string(self.length), to_interval_string(self.slide)
        )


def floor_div(dividend: str, divisor: int) -> Column:
    """Compute exact integer division, rounding toward negative infinity."""
    return F.expr(f"(({dividend}) - pmod({dividend}, {divisor})) div {divisor}")


def slot_number(time_col: str, slot_duration: timedelta) -> Column:
    """Return the index of the slot containing a timestamp."""
    return floor_div(f"unix_micros({time_col})", to_microseconds(slot_duration))


def slot_end(slot_index: str, slot_duration: timedelta) -> Column:
    """Return the end timestamp of a slot."""
    return F.expr(
        f"timestamp_micros(({slot_index} + 1) * {to_microseconds(slot_duration)}L)"
    )


def to_utc_instant(local_time: str) -> Column:
    """Interpret a timestamp without time zone as UTC."""
    epoch_micros = (
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {local_time})"
    )
    return F.expr(f"timestamp_micros({epoch_micros})")


def reading_hour() -> Column:
    """Return the epoch hour for the year, month, day and hour columns, or null if they are invalid."""
    is_valid = f"hour >= 0 AND hour < {HOURS_PER_DAY} AND day >= 1 AND (day <= 28 OR day <= {_DAYS_IN_MONTH})"
    epoch_day = f"unix_date({_FIRST_OF_MONTH}) - 1L + day"
    return F.expr(
        f"CASE WHEN {is_valid} THEN ({epoch_day}) * {HOURS_PER_DAY} + hour END"
    )


def hour_start(epoch_hour: str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.expr(f"timestamp_seconds(({epoch_hour}) * 3600L)")


def hour_date(epoch_hour: str) -> Column:
    """Return the UTC date of an epoch hour."""
    return F.date_from_unix_date(floor_div(epoch_hour, HOURS_PER_DAY).cast("int"))


def days_in_month() -> Column:
    """Return the number of days in the month given by the year and month columns, or null if invalid."""
    return F.expr(_DAYS_IN_MONTH)
