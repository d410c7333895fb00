"""Threshold-based bucketing and the target performance statuses derived from it."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from rxtally.functions.money import money_percent

# Status labels, and the minimum achievement percentage for the first two.
TARGET_MET = "Target Met"
NEAR_TARGET = "Near Target"
BELOW_TARGET = "Below Target"
TARGET_MET_THRESHOLD = 100.0
NEAR_TARGET_THRESHOLD = 85.0


def classify_bands(
    value: Column, bands: Sequence[tuple[float, Any]], default: Any
) -> Column:
    """Return the label of the first (threshold, label) with `value` >= threshold, or `default` if null or unmatched."""
    return coalesce(
        *(when(value >= threshold, label) for threshold, label in bands), lit(default)
    )


def performance_status(
    achievement_pct: Column,
    met: float = TARGET_MET_THRESHOLD,
    near: float = NEAR_TARGET_THRESHOLD,
) -> Column:
    """Classify an achievement percentage as met, near or below target. Null counts as below target."""
    return classify_bands(
        achievement_pct, [(met, TARGET_MET), (near, NEAR_TARGET)], BELOW_TARGET
    )


def achievement_columns(
    actual: str,
    target: str,
    met: float = TARGET_MET_THRESHOLD,
    near: float = NEAR_TARGET_THRESHOLD,
) -> dict[str, Column]:
    """Return a `withColumns` mapping for `achievement_pct` and `performance_status` from two decimal total columns.

    The status is based on the rounded percentage, so 99.96% rounds to 100.0 and counts as met.
    """
    percent = money_percent(col(actual), col(target), 1)
    return {
        "achievement_pct": percent,
        "performance_status": performance_status(percent, met, near),
    }
