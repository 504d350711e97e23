"""Arithmetic on UTC times stored as ``timestamp_ntz``. Nothing here depends on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    expr,
    hour,
    lit,
    regexp_extract,
    sequence,
    substring,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    when,
    window,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_AND_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_OF_DAY = rf"{_HOUR_AND_MINUTE}:[0-5][0-9](?:\.[0-9]++)?"
# The group is the date with its optional clock time. Only a clock time can be followed by a zone.
_ISO_TIME = rf"\A({_DATE}(?:\z|[T ]{_TIME_OF_DAY}))(?:Z|[+-]{_HOUR_AND_MINUTE})?\z"


def as_utc(moment: datetime) -> datetime:
    """A datetime as naive UTC. One without a zone is taken to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    """The present as naive UTC."""
    return as_utc(datetime.now(UTC))


def format_run_label(moment: datetime) -> str:
    """A run time in a form that suits folder names and sorts in time order."""
    return as_utc(moment).strftime("%Y%m%dT%H%M%S%f")


def at(moment: datetime | None) -> Column:
    """A ``timestamp_ntz`` literal. ``lit`` would read the datetime in the machine's time zone."""
    if moment is None:
        return lit(None).cast("timestamp_ntz")
    return expr(f"TIMESTAMP_NTZ '{as_utc(moment).isoformat()}'")


def current_utc_time() -> Column:
    """The start of the running query or micro-batch."""
    return at(EPOCH) + lit(MICROSECOND) * unix_micros(current_timestamp())


def hour_start(time: Column, offset: timedelta = timedelta(0)) -> Column:
    """The start of the hour that holds ``time``, where hours begin ``offset`` after the clock's.

    This is a tumbling window, so a frame that uses it loses its rows with a null ``time``.
    """
    return window(time, "1 hour", startTime=f"{offset // MICROSECOND} microseconds")[
        "start"
    ]


def hour_number(time: Column) -> Column:
    """The clock hour that holds ``time``, counted from 1970."""
    return unix_date(time.cast("date")).cast("bigint") * 24 + hour(time)


def every_hour(first: Column, last: Column) -> Column:
    """An array of ``first`` and each whole hour after it up to ``last``; null if ``last`` is earlier."""
    return when(first <= last, sequence(first, last, lit(HOUR)))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a decimal that is exact to the microsecond."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """``end - start`` in days of 86,400 seconds, with fractions."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def epoch_seconds(time: Column) -> Column:
    """Whole seconds since 1970."""
    return (time - at(EPOCH)).cast("bigint")


def as_instant(time: Column) -> Column:
    """``time`` to the second as a zoned ``timestamp``, the only type that stream watermarks accept."""
    return timestamp_seconds(epoch_seconds(time))


def week_start(time: Column) -> Column:
    """The Monday on or before ``time``."""
    return trunc(time.cast("date"), "week")


def quarter_start(time: Column) -> Column:
    """The first day of the calendar quarter that holds ``time``."""
    return trunc(time.cast("date"), "quarter")


def parse_date(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd`` as a date; null for other forms and for days that do not exist."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def iso_wall_time(text: Column) -> Column:
    """An ISO 8601 time as its writer saw it, with any zone dropped; null if it is malformed."""
    return regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def iso_offset_minutes(text: Column) -> Column:
    """The minutes east of UTC that a well-formed ISO 8601 time states; null if it has no zone."""
    ending = substring(text, -6, 6)
    has_offset = substring(ending, 1, 1).isin("+", "-") & ending.contains(":")
    offset = ending.try_cast("interval hour to minute").cast("int")
    return when(text.endswith("Z"), 0).when(has_offset, offset)


def to_utc(wall_time: Column, offset_minutes: Column) -> Column:
    """A wall time moved to UTC, where no offset means UTC; null if that leaves the years 1 to 9999."""
    utc_time = timestamp_add("MINUTE", -coalesce(offset_minutes, lit(0)), wall_time)
    return when(utc_time.between(at(datetime.min), at(datetime.max)), utc_time)
