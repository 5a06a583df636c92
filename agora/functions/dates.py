"""Date expressions over the extracts' text dates.

Dates arrive as text ``yyyy-MM-dd HH:mm:ss``; a value may be NULL, ``''`` or
written in another form.  Two readings are used:

- As text, for lateness: the stored texts are compared directly, so ``''``
  sorts before every date and is never late.
- As a zone-less timestamp, for calendar work: only the exact pattern of a real
  time counts; anything else is missing.  Values stay ``timestamp_ntz`` so no
  session time zone or daylight-saving rule ever shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted written form of a date text: yyyy-MM-dd HH:mm:ss, with nothing after it (``$`` would allow a line break).
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# English weekday names are right-padded with spaces to this width.
WEEKDAY_NAME_WIDTH = 9


def parse_time(text: Column) -> Column:
    """Zone-less timestamp of a date text, or NULL when the text is missing or invalid.

    The text must match ``yyyy-MM-dd HH:mm:ss`` exactly and name a real time
    (no February 30, no hour 24); the cast rejects impossible values.
    """
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_bad_time_text(text: Column) -> Column:
    """True when a date text is present (not NULL, not '') but is not a valid time."""
    return (text.isNotNull() & (text != F.lit(""))) & parse_time(text).isNull()


def later_text(actual: Column, due: Column) -> Column:
    """Text comparison ``actual > due``; NULL when either side is NULL."""
    return actual > due


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero (int).

    Both sides are zone-less timestamps; the day field of their interval is
    exactly the count of full days, so 7 days 23 hours is 7 and minus 7 days
    23 hours is -7.  Calendar midnights play no part.
    """
    return F.extract(F.lit("DAY"), end - start)


def whole_hours(start: Column, end: Column) -> Column:
    """Whole 3600-second periods from ``start`` to ``end``, truncated toward zero (int)."""
    span = end - start
    return F.extract(F.lit("DAY"), span) * 24 + F.extract(F.lit("HOUR"), span)


def seconds_since_1970(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less timestamp, fractions dropped (long)."""
    # ``ts`` stands here once, as a text would be read again for each mention.  Counting from year 0 rounds down before 1970 too.
    year_0 = F.lit("0000-01-01 00:00:00").cast("timestamp_ntz")
    return (ts - year_0).cast("interval second").cast("bigint") - 62_167_219_200


def time_from_seconds(seconds: Column) -> Column:
    """Zone-less timestamp of seconds since 1970-01-01 00:00:00; NULL stays NULL."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    days = F.floor(seconds / F.lit(86400))
    return start + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), (seconds - days * 86400).cast("decimal(18,6)"))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a zone-less timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def weekday_number(ts: Column) -> Column:
    """Weekday of the written date, Sunday 0 to Saturday 6."""
    return F.dayofweek(ts.cast("date")) - 1


def weekday_name(ts: Column) -> Column:
    """English weekday name of the written date, right-padded to nine characters."""
    return F.rpad(F.date_format(ts.cast("date"), "EEEE"), WEEKDAY_NAME_WIDTH, " ")
