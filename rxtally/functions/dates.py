"""ISO date parsing and formatting, and calendar columns for sales reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    get,
    lit,
    quarter,
    raise_error,
    when,
    year,
)

ISO_DATE = "yyyy-MM-dd"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse a yyyy-MM-dd string. Malformed or invalid dates return null, or fail the job if `strict`."""
    date = when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
    if not strict:
        return date
    return coalesce(
        date,
        when(text.isNotNull(), raise_error(concat(lit("not an ISO date: "), text))),
    )


def format_date(date: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return date_format(date, ISO_DATE)


def calendar_parts(date: Column, prefix: str = "") -> dict[str, Column]:
    """Return a `withColumns` mapping for the `year`, `month` and `quarter` ('Q1' to 'Q4') of a date."""
    return {
        f"{prefix}year": year(date),
        f"{prefix}month": F.month(date),
        f"{prefix}quarter": concat(lit("Q"), quarter(date).cast("string")),
    }


def month_label(month: Column) -> Column:
    """Map a month number to 'Jan' through 'Dec', regardless of locale. Values outside 1 to 12 return null."""
    return get(lit(list(MONTH_NAMES)), month - 1)
