"""UTC calendar arithmetic on epoch seconds.

The results do not depend on the session time zone: dates come from whole
days since the epoch and times of day from the remainder, never from a
conversion through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_to_time(seconds: Column) -> Column:
    """Epoch seconds to a TIMESTAMP instant; null stays null."""
    return F.timestamp_seconds(seconds)


def utc_day_number(seconds: Column) -> Column:
    return ((seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")


def utc_date(seconds: Column) -> Column:
    """The UTC calendar date of an epoch second."""
    return F.date_from_unix_date(utc_day_number(seconds))


def utc_hour_start(seconds: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_hour(seconds: Column) -> Column:
    return (F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_minute(seconds: Column) -> Column:
    return (F.pmod(seconds, F.lit(3600)) / 60).cast("int")


def utc_second(seconds: Column) -> Column:
    return F.pmod(seconds, F.lit(60)).cast("int")


def utc_day_of_week(seconds: Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(utc_date(seconds))


def utc_text(seconds: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of the UTC second."""
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(utc_date(seconds), "yyyy-MM-dd"),
        utc_hour(seconds),
        utc_minute(seconds),
        utc_second(seconds),
    )
