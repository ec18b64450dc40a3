"""Billing week, date key and arrival time expressions, all independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    date_sub,
    dayofweek,
    left,
    lit,
    right,
    rtrim,
    substring,
    when,
)

from tallyhaul.functions import ColumnOrName, as_column

# Eight digits with optional trailing spaces.
_DATE_KEY_PATTERN = r"\A\d{8} *\z"

# Offset from 00:00 on the week-ending Saturday to noon on Monday, when invoices are issued.
_INVOICE_DELAY = timedelta(days=2, hours=12)


def week_ending(date_col: ColumnOrName) -> Column:
    """Return the Saturday on or after a date, which identifies its billing week."""
    return date_add(date_col, 7 - dayofweek(date_col))


def last_week_ending(run_date: ColumnOrName, weeks_back: ColumnOrName) -> Column:
    """Return the last Saturday strictly before `run_date`, minus `weeks_back` weeks."""
    return date_sub(run_date, dayofweek(run_date) + 7 * as_column(weeks_back))


def is_saturday(date_col: ColumnOrName) -> Column:
    """Check whether a date is a Saturday, and therefore a valid week-ending date."""
    return dayofweek(date_col) == 7


def parse_date_key(date_key: ColumnOrName, earliest_year: int = 1900) -> Column:
    """Parse a yyyyMMdd key as a date, returning null if invalid or before `earliest_year`."""
    date_key = as_column(date_key)
    is_plausible = date_key.rlike(_DATE_KEY_PATTERN) & (
        date_key >= f"{earliest_year:04d}"
    )
    return when(is_plausible, format_dashed_date(rtrim(date_key)).try_cast("date"))


def format_dashed_date(key: ColumnOrName) -> Column:
    """Slice a date key into yyyy-MM-dd without validation: '2017114' becomes '2017-11-14'."""
    year = left(key, lit(4))
    month = substring(key, 5, 2)
    day = right(key, lit(2))
    return concat(year, lit("-"), month, lit("-"), day)


def format_date_key(date_col: ColumnOrName) -> Column:
    """Format a date as a sortable yyyyMMdd key."""
    return date_format(date_col, "yyyyMMdd")


def format_us_date(date_col: ColumnOrName) -> Column:
    """Format a date as MM/dd/yyyy."""
    return date_format(date_col, "MM/dd/yyyy")


def format_week_label(week_end: ColumnOrName) -> Column:
    """Format a week-ending date as an accounting label, such as 'WE 11/04/2017'."""
    return concat(lit("WE "), format_us_date(week_end))


def invoice_issue_time(week_end: ColumnOrName) -> Column:
    """Return the timestamp when a week is invoiced. Rows arriving at or after it are late."""
    return as_column(week_end).cast("timestamp_ntz") + lit(_INVOICE_DELAY)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A plain literal would be shifted by the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds between two TIMESTAMP_NTZ values, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")
