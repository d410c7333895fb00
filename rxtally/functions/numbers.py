"""Numeric rounding, clamping and lenient parsing. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

# Decimal (with optional exponent) and integer literals. Both allow a sign and surrounding spaces.
DECIMAL_PATTERN = r"\A *+[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)? *+\z"
WHOLE_PATTERN = r"\A *+[+-]?\d++ *+\z"


def round_half_even(value: Column, places: int = 0) -> Column:
    """Round to `places` by scaling, rounding half to even and scaling back, all in double precision.

    This matches NumPy. Spark's `bround` rounds the decimal representation instead and differs on values like 1.015.
    """
    scale = 10.0**places
    return rint(value * scale) / scale if places else rint(value)


def percent_of(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is zero."""
    return try_divide(part.cast("double") * 100, whole.cast("double"))


def clip(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clamp to a range, ignoring null bounds. `least` and `greatest` would replace a null value with a bound."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def outside_range(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Return whether `value` is strictly below `lower` or strictly above `upper`."""
    return (value < lower) | (value > upper)


def truncate_at_least(value: Column, minimum: int) -> Column:
    """Truncate to an integer, with a lower bound of `minimum`."""
    return when(value < minimum, minimum).otherwise(value.cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Other input, such as '12 packs', '12d', 'inf' or '1,200', is null."""
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent. Any other input returns null."""
    return when(text.rlike(WHOLE_PATTERN), text.try_cast("long"))
