"""UTC calendar arithmetic that doesn't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions.text import Text, extract_first_match

Time = Column | str

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def epoch_seconds(created: Text) -> Column:
    """Parse a comment's time field as epoch seconds; null unless it is 1 to 10 ASCII digits."""
    return extract_first_match(created, r"\A[0-9]{1,10}\z").cast("bigint")


def comment_time(created: Text = "created_utc") -> Column:
    """Parse a comment's time field as a timestamp; null if it is invalid."""
    return F.timestamp_seconds(epoch_seconds(created))


def floor_time(time: Time, seconds: int) -> Column:
    """Round `time` down to the start of its epoch-aligned interval of length `seconds`."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / seconds) * seconds)


def shift_time(time: Time, seconds: int) -> Column:
    """Shift `time` by the given number of seconds."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * 1_000_000)


def utc_hour(time: Time) -> Column:
    """Truncate `time` to the UTC hour."""
    return floor_time(time, HOUR)


def utc_day(time: Time) -> Column:
    """Return the date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)


def local_hour(time: Time, zone: str) -> Column:
    """Truncate `time` to the local hour in `zone`, which may not align with a UTC hour."""
    offset_us = F.pmod(
        F.unix_micros(F.from_utc_timestamp(time, zone)), F.lit(HOUR * 1_000_000)
    )
    return F.timestamp_micros(F.unix_micros(time) - offset_us)


def local_day(time: Time, zone: str) -> Column:
    """The date in a time zone such as `America/Chicago`."""
    return utc_day(F.from_utc_timestamp(time, zone))


def utc_month(time: Time) -> Column:
    """Return the first day of the month in UTC."""
    return F.trunc(utc_day(time), "month")


def utc_year(time: Time) -> Column:
    """Return the calendar year in UTC."""
    return F.year(utc_day(time))


def is_year_start(time: Time) -> Column:
    """Check whether `time` falls in the first second of a UTC year."""
    return (F.unix_seconds(time) % DAY == 0) & (F.dayofyear(utc_day(time)) == 1)


def format_utc_time(time: Time) -> Column:
    """Format the UTC time of day as `HH:mm:ss`."""
    second = F.pmod(F.unix_seconds(time), F.lit(DAY))
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(second / HOUR),
        F.floor(second % HOUR / MINUTE),
        second % MINUTE,
    )


def _format_12_hour(time: Time) -> Column:
    hour = F.pmod(F.floor(F.unix_seconds(time) / HOUR), F.lit(24))
    return F.format_string(
        "%d%s", (hour + 11) % 12 + 1, F.when(hour < 12, "am").otherwise("pm")
    )


def hour_ending_label(
    time: Time, zone: str = "UTC", dated_by_end: bool = False
) -> Column:
    """The hour that ends at `time`, for readers in a time zone: `Apr 15 11am-12pm`."""
    end = F.from_utc_timestamp(time, zone)
    start = shift_time(end, -HOUR)
    day = F.date_format(utc_day(end if dated_by_end else start), "MMM dd")
    return F.format_string(
        "%s %s-%s", day, _format_12_hour(start), _format_12_hour(end)
    )
