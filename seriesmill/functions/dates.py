"""ISO calendar dates as vendors write them: exactly ``yyyy-MM-dd``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def parse_iso_date(text: Column) -> Column:
    """The date ``text`` names, or null unless it is a real ``yyyy-MM-dd`` date.

    The cast reads such a text several times faster than a parser with a format; the pattern rules out the other
    spellings that it accepts.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def is_iso_date(text: Column) -> Column:
    """True when ``text`` is a real ``yyyy-MM-dd`` date; false for null."""
    return F.coalesce(parse_iso_date(text).isNotNull(), F.lit(False))


def format_iso_date(date: Column) -> Column:
    """``date`` written as ``yyyy-MM-dd`` (null stays null)."""
    return F.date_format(date, ISO_DATE_FORMAT)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC (the session time zone is UTC)."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))
