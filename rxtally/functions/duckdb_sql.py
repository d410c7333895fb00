"""SQL builders for the DuckDB reference queries that tests compare Spark results against.

They use integer paise and integer division, so their arithmetic is independent of the Spark implementation.
"""

from collections.abc import Iterable


def to_paise(amount: str) -> str:
    """Convert a rupee amount to integer paise."""
    return f"round({amount} * 100)::HUGEINT"


def total(amount: str) -> str:
    """Sum an amount exactly, in paise."""
    return f"sum({to_paise(amount)})"


def to_rupees(paise: str) -> str:
    """Convert paise to rupees as a double."""
    return f"(({paise})::DOUBLE / 100)"


def rounded_quotient(
    dividend: str, divisor: str, places: int, half_even: bool = False
) -> str:
    """Divide two integers exactly, rounding half away from zero or half to even. A zero divisor yields null."""
    numerator = f"(abs({dividend}) * {10**places})"
    denominator = f"nullif(abs({divisor}), 0)"
    tie_increment = f"({numerator} // {denominator}) % 2" if half_even else "1"
    increment = f"CASE sign(2 * ({numerator} % {denominator}) - {denominator}) WHEN 1 THEN 1 WHEN 0 THEN {tie_increment} ELSE 0 END"
    return f"((sign({dividend}) * sign({divisor}) * ({numerator} // {denominator} + {increment}))::DOUBLE / {10**places})"


def percent(
    part: str, whole: str, places: int | None = None, half_even: bool = False
) -> str:
    """Compute a percentage, rounded exactly to `places` or as an unrounded double if `places` is None."""
    if places is None:
        return f"(100 * ({part})::DOUBLE / nullif({whole}, 0)::DOUBLE)"
    return rounded_quotient(f"100 * ({part})", whole, places, half_even)


def round_half_even(value: str, places: int = 0) -> str:
    """Round a double to `places` by scaling, rounding half to even and scaling back."""
    return f"(round_even(({value}) * {10**places}, 0) / {10**places})"


def status(achievement_pct: str) -> str:
    """Map an achievement percentage to its performance status."""
    return (
        f"CASE WHEN {achievement_pct} >= 100 THEN 'Target Met' WHEN {achievement_pct} >= 85 THEN 'Near Target' "
        "ELSE 'Below Target' END"
    )


def fences(column: str, source: str) -> str:
    """Build a single-row query for the quartiles and IQR outlier fences of a column."""
    return f"""
        SELECT quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3, q3 - q1 AS iqr,
            q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
        FROM {source}"""


def clamp(value: str, bounds_table: str) -> str:
    """Clamp a value to the IQR fences in the single-row `bounds_table`."""
    lower = f"(SELECT lower_fence FROM {bounds_table})"
    upper = f"(SELECT upper_fence FROM {bounds_table})"
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def union_all(statements: Iterable[str]) -> str:
    """Combine statements with UNION ALL."""
    return " UNION ALL ".join(f"({statement})" for statement in statements)
