"""Date and time expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP_PATTERN = (
    r"\A *((?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?) *\z"
)


def date_id(timestamp: Column) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return (
        F.year(timestamp) * 10000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def calendar_keys(timestamp: Column) -> dict[str, Column]:
    """Return the key columns that link a fact table to the date dimension."""
    return {
        "date_id": date_id(timestamp),
        "year": F.year(timestamp),
        "month": F.month(timestamp),
    }


def period(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Format a year and month as yyyy-MM. Formatting is slow, so group by the numeric columns first."""
    return F.format_string("%04d-%02d", year, month)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps, unlike `datediff`, which counts date boundaries."""
    return (end - start).cast("interval day").cast("bigint")


def parse_time(text: Column) -> Column:
    """Parse an ISO date with an optional time, returning null for other formats and invalid values."""
    return F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
