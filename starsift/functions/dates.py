"""Date and month expressions. Parsing is strict about the format and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, substring, when

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-M-d`` date, returning null if it is invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_to_date(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def format_year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def month_number(label: Column) -> Column:
    """Convert a ``yyyy-MM`` label to a month index in which consecutive months differ by one."""
    return substring(label, 1, 4).cast("int") * 12 + substring(label, 6, 2).cast("int")
