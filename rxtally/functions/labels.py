"""Locale-independent label formatting for printed summaries and chart legends."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    collect_set,
    concat,
    concat_ws,
    format_number,
    format_string,
    lit,
    signum,
    sort_array,
    when,
)

from rxtally.functions.money import money_percent

CURRENCY = "INR"


def format_id(number: Column, prefix: str = "TXN-", width: int = 5) -> Column:
    """Format an ID such as 'TXN-00007', zero-padded to `width` digits and never truncated."""
    return when(
        number.isNotNull(), concat(lit(prefix), format_string(f"%0{width}d", number))
    )


def currency_label(total: Column) -> Column:
    """'INR 1,234,568' from an exact total; halves go to even."""
    return concat(lit(f"{CURRENCY} "), format_number(bround(total, 0), 0))


def millions_label(total: Column) -> Column:
    """Format a decimal total in millions, e.g. 'INR 1204.0M', rounding half to even."""
    return concat(
        lit(f"{CURRENCY} "), bround(total / 1_000_000, 1).cast("string"), lit("M")
    )


def growth_label(total: Column, earlier: Column) -> Column:
    """Format growth between two decimal totals, e.g. '+7.0%' or '-2.3%'. A decline rounded to zero keeps its sign."""
    change = total - earlier
    sign = when(signum(change) * signum(earlier) < 0, "-").otherwise("+")
    magnitude = F.abs(money_percent(change, earlier, 1, half_even=True))
    return concat(sign, magnitude.cast("decimal(38,1)").cast("string"), lit("%"))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, in order, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def concat_distinct_values(value: Column) -> Column:
    """Aggregate the distinct non-null values of a categorical column into a sorted, comma-separated string."""
    return array_join(sort_array(collect_set(value)), ", ")
