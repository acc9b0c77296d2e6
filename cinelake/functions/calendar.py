"""Date and wall-clock time expressions.

Session times are zoneless wall-clock timestamps (``timestamp_ntz``).  Every
expression here reads them without passing through the session time zone, so a
time inside a daylight-saving gap (2024-03-10 02:30 in New York) keeps its hour and
the results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release dates arrive as year-month-day text with one- or two-digit month and day.
RELEASE_DATE_FORMAT = "yyyy-M-d"
RELEASE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_release_date(c: Column, fmt: str = RELEASE_DATE_FORMAT, pattern: str = RELEASE_DATE_PATTERN) -> Column:
    """Text to date; empty, malformed and impossible dates (2023-02-30) give NULL."""
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def release_year(date_col: Column) -> Column:
    """Year of a date, 0 when the date is unknown."""
    return F.coalesce(F.year(date_col), F.lit(0))


def _ntz(c: Column) -> Column:
    return c.cast("timestamp_ntz")


def wall_clock_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a wall-clock timestamp (fraction dropped)."""
    return F.substring(_ntz(ts).cast("string"), 1, 19)


def hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of a wall-clock timestamp."""
    return F.hour(_ntz(ts))


def session_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_ntz(ts))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a wall-clock timestamp."""
    return F.trunc(session_date(ts), "month")


def day_name(ts: Column) -> Column:
    """Full English weekday name (Monday).  Formats the date only, never the instant."""
    return F.date_format(session_date(ts), "EEEE")


def month_name(ts: Column) -> Column:
    """Full English month name (January)."""
    return F.date_format(session_date(ts), "MMMM")
