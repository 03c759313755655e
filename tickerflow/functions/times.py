"""Event times and UTC calendar arithmetic, independent of the session's time zone.

Events carry their time as fractional epoch milliseconds in a double ("millis" below); the broker and the
request log use timestamps ("instants").
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_YEAR_2000_MS = 946_684_800_000
_YEAR_2100_MS = 4_102_444_800_000


def is_plausible(millis: Column) -> Column:
    """Whether the time lies in the years 2000-2099, which rules out zero, NaN and wrong units."""
    return (millis >= float(_YEAR_2000_MS)) & (millis < float(_YEAR_2100_MS))


def period_index(millis: Column, width_ms: int) -> Column:
    """The number of whole periods of ``width_ms`` between the epoch and the time."""
    return F.call_function("div", F.floor(millis), F.lit(width_ms).cast("long"))


def utc_day(millis: Column) -> Column:
    """The UTC date of an event time; null if the time is not plausible."""
    return F.when(
        is_plausible(millis),
        F.date_from_unix_date(period_index(millis, DAY_MS).cast("int")),
    )


def utc_day_of_timestamp(instant: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_millis(instant) / DAY_MS).cast("int"))


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def epoch_millis(instant: Column) -> Column:
    """A timestamp as an event time, keeping the microseconds as the fraction."""
    return F.unix_micros(instant) / 1000


def format_utc(instant: Column) -> Column:
    """A timestamp in UTC like ``2024-06-03 19:07:03.25``, without trailing zeros."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch).cast("string")


def format_day_first(instant: Column) -> Column:
    """A timestamp in UTC like ``25/06/2024 19:07:03``. ``date_format`` would use the session's zone."""
    return F.regexp_replace(
        format_utc(instant), r"^(.+)-(\d\d)-(\d\d) (\d\d:\d\d:\d\d).*", "$3/$2/$1 $4"
    )
