"""Date arithmetic: month boundaries, tenure, the report calendar, browser dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# English month abbreviations in calendar order; a month's number is its place here.
MONTH_ABBREVIATIONS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"

# Text a browser appends after the date of a midnight time.
MIDNIGHT_SUFFIX = " 00:00:00 GMT"

# Weekday, month, one- or two-digit day and four-digit year, each one space apart.
BROWSER_DATE = r"^(?i)(?:mon|tue|wed|thu|fri|sat|sun) ([a-z]{3}) ([0-9]{1,2}) ([0-9]{4})$"


def as_date(value) -> Column:
    """A DATE literal from a ``datetime.date``, ISO text or an existing Column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def month_diff(end: Column, start: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``, ignoring the day (BIGINT)."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("bigint")


def tenure_years(months: Column) -> Column:
    """Months as years rounded to one decimal, halves away from zero (DOUBLE)."""
    return F.round(months.cast("decimal(20,0)") / F.lit(12), 1).cast("double")


def month_spine(spark: SparkSession, start, as_of) -> DataFrame:
    """One ``dt`` row per first day of month from ``start``'s month to ``as_of``'s month.

    Empty when ``start`` is after ``as_of``; the calendar is tiny and is joined
    to aggregates, never to detail rows.
    """
    first = F.trunc(as_date(start), "MM")
    last = F.trunc(as_date(as_of), "MM")
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return spark.range(1).select(F.explode(months).alias("dt"))


def strip_time_suffix(text: Column) -> Column:
    """The text before the first midnight-time suffix, or the whole text."""
    return F.substring_index(text, MIDNIGHT_SUFFIX, 1)


def parse_browser_date(text: Column) -> Column:
    """Parse browser date text such as ``Mon Feb 03 2020 00:00:00 GMT-0500 (EST)``.

    Only a midnight time or a bare ``Mon Feb 3 2020`` parses; the weekday must be
    an English abbreviation but is not checked against the date.  Anything else,
    and impossible days such as Feb 30, gives null.
    """
    head = strip_time_suffix(text)
    month_name = F.upper(F.regexp_extract(head, BROWSER_DATE, 1))
    day = F.regexp_extract(head, BROWSER_DATE, 2)
    year = F.regexp_extract(head, BROWSER_DATE, 3)
    place = F.instr(F.lit(MONTH_ABBREVIATIONS), month_name)
    month = F.when((F.length(month_name) == 3) & (place % 3 == 1), (place + 2) / 3)
    iso = F.format_string("%s-%02d-%02d", year, month.try_cast("int"), day.try_cast("int"))
    ok = head.rlike(BROWSER_DATE) & month.isNotNull()
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))
