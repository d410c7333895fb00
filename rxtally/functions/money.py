"""Exact arithmetic on monetary amounts stored as doubles with two decimal places.

Floating-point sums depend on row order, which would make ties and rounding nondeterministic. Totals are therefore
decimals, and are cast back to double only in the final step of a report. Amounts and totals must stay below 9.2e18;
larger values fail the job with an overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, lit, rint, try_divide
from pyspark.sql.types import DecimalType

# Fits any 64-bit rupee amount, with precision low enough for a quotient of two amounts to keep 17 decimal places.
MONEY = DecimalType(21, 2)


def money_sum(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an exact decimal sum, or null if there are none.

    Rupees and paise are summed as two 64-bit integers. This is much cheaper per row than decimal arithmetic and,
    unlike a single sum of paise, does not overflow on trillions of sales.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    rupees = amount.cast("long")
    paise = rint((amount - rupees) * 100).cast("long")
    return (F.sum(rupees).cast(MONEY) + F.sum(paise).cast(MONEY) / 100).cast(MONEY)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Aggregate amounts into an exact decimal sum, treating nulls as 0."""
    return coalesce(money_sum(amount), lit(0))


def money_sum_as_double(amount: str) -> Column:
    """Aggregate amounts into an exact sum as a double, for checks that must report extreme values without overflowing.

    Each amount is split into a multiple of 2**20 and a remainder. Doubles sum those multiples exactly up to a thousand
    times the range of `MONEY`.
    """
    remainder = col(amount) % 2**20
    return F.sum(col(amount) - remainder) + money_sum(remainder).cast("double")


def money_mean(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an unrounded decimal mean, computed from their exact sum."""
    return try_divide(money_sum(amount), count(amount))


def money_percent(
    part: Column, whole: Column, places: int, half_even: bool = False
) -> Column:
    """Return `part` as a percentage of `whole` (both decimal totals), or null if `whole` is zero.

    Rounding is applied to the decimal quotient, so ties are detected exactly. Ties round away from zero unless
    `half_even` is set.
    """
    round_fn = bround if half_even else F.round
    return (
        round_fn(try_divide(part.cast(MONEY), whole.cast(MONEY)), places + 2) * 100
    ).cast("double")


def money_growth(total: Column, previous: Column, places: int) -> Column:
    """Return the percentage change from `previous` to `total`, rounded as in `money_percent`."""
    return money_percent(total - previous, previous, places)


def in_millions(total: Column) -> Column:
    """Convert a decimal total to millions as an unrounded double."""
    return total.cast("double") / 1_000_000


def cast_to_doubles(*names: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that casts decimal totals to double for output."""
    return {name: col(name).cast("double") for name in names}
