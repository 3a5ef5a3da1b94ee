"""Calendar keys: month, quarter, year, and UTC dates of arrival times."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(date="review_date") -> Column:
    """Year and month as text, 'yyyy-MM'; NULL for a NULL date."""
    return F.date_format(_col(date), "yyyy-MM")


def year_part(date="review_date") -> Column:
    """Four-digit year as text."""
    return F.date_format(_col(date), "yyyy")


def month_part(date="review_date") -> Column:
    """Zero-padded month number as text."""
    return F.date_format(_col(date), "MM")


def quarter_key(date="review_date") -> Column:
    """Calendar quarter such as '2017-Q3'."""
    d = _col(date)
    return F.concat(year_part(d), F.lit("-Q"), F.quarter(d).cast("string"))


def truncate_date(date="review_date", unit: str = "month") -> Column:
    """First day of the month, quarter or year holding the date."""
    return F.trunc(_col(date), unit)


def month_index(date="review_date") -> Column:
    """Months since year 0: consecutive calendar months differ by 1."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d) - 1


def quarter_index(date="review_date") -> Column:
    """Quarters since year 0: consecutive calendar quarters differ by 1."""
    d = _col(date)
    return F.year(d) * 4 + F.quarter(d) - 1


def month_start_from_key(month="month") -> Column:
    """First day of a 'yyyy-MM' month key."""
    return F.to_date(F.concat(_col(month), F.lit("-01")))


def utc_date(ts="loaded_at") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def short_month_label(date) -> Column:
    """Chart label such as 'Jan 16'."""
    return F.date_format(_col(date), "MMM yy")


# Short English day names, Monday first (ISO day numbers 1 to 7).
WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
