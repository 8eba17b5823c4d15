"""Parsing of the feed's text dates.

A created or closed date parses only when the whole text has one of the forms
``yyyy-MM-dd``, ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss.SSS`` with
valid calendar and clock fields.  The result is a zoneless wall-clock
``TIMESTAMP_NTZ``; anything else is NULL, never an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.config import FLAG_FUTURE, FLAG_UNPARSEABLE

FEED_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)?\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_feed_timestamp(col: Column) -> Column:
    """Feed text -> TIMESTAMP_NTZ, NULL when the text is not one of the accepted forms."""
    return F.when(col.rlike(FEED_TIMESTAMP), col.try_cast("timestamp_ntz"))


def parse_iso_date(col: Column) -> Column:
    """``yyyy-MM-dd`` text -> DATE, NULL when empty or invalid."""
    return F.when(col.rlike(ISO_DATE), col.try_cast("date"))


def wall_clock(value: dt.datetime | dt.date | str) -> Column:
    """A literal wall-clock timestamp (TIMESTAMP_NTZ)."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_flag(created_text: Column, as_of: Column) -> Column:
    """Review flag of a created date: FUTURE_DATE, UNPARSEABLE_DATE or NULL.

    NULL and empty texts are not flagged.  Exactly one day after ``as_of`` is
    not in the future.
    """
    parsed = parse_feed_timestamp(created_text)
    return (
        F.when(created_text.isNull() | (created_text == ""), F.lit(None).cast("string"))
        .when(parsed.isNull(), F.lit(FLAG_UNPARSEABLE))
        .when(parsed > as_of + F.expr("INTERVAL 1 DAY"), F.lit(FLAG_FUTURE))
    )


def to_zone_wall_clock(instant: Column, session_tz: str, zone: str) -> Column:
    """An instant (TIMESTAMP) as the wall-clock TIMESTAMP_NTZ of ``zone``."""
    return F.convert_timezone(F.lit(session_tz), F.lit(zone), instant.cast("timestamp_ntz"))


def wall_clock_to_instant(wall: Column, session_tz: str, zone: str) -> Column:
    """A wall-clock TIMESTAMP_NTZ of ``zone`` as an instant (TIMESTAMP)."""
    return F.convert_timezone(F.lit(zone), F.lit(session_tz), wall).cast("timestamp")


def _micros_of_day(ts: Column) -> Column:
    seconds = F.extract(F.lit("SECOND"), ts)
    return (F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Exact wall-clock microseconds from ``start`` to ``end`` (both TIMESTAMP_NTZ).

    Computed from calendar days and time of day, so no zone, and no daylight
    saving change, enters the difference.
    """
    days = F.datediff(end.cast("date"), start.cast("date")).cast("long")
    return days * 86_400_000_000 + (_micros_of_day(end) - _micros_of_day(start))
