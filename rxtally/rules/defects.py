"""Inject known data quality defects into a copy of a table to test cleaning jobs."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, get, lit, when

from rxtally.functions.draws import uniform_index
from rxtally.operators.sampling import assign_sample_number

DEFECT_SEED = 99
# Defect counts per 5,000 rows, and the range of unit values for injected outliers.
DEFECT_COUNTS = {"null_units": 20, "null_price": 15, "outlier": 5, "duplicate": 10}
DEFECT_RATES = {
    defect: Fraction(count, 5000) for defect, count in DEFECT_COUNTS.items()
}
OUTLIER_UNITS = range(6000, 9000)


def inject_defects(
    df: DataFrame,
    key_col: str,
    units_col: str,
    price_col: str,
    rates: Mapping[str, Fraction] = DEFECT_RATES,
    seed: int = DEFECT_SEED,
) -> DataFrame:
    """Inject defects into disjoint random samples of rows, recording the type in a new `defect` column.

    Each sample size is exactly its rate times the row count, rounded up. `key_col` must be unique and non-null;
    `units_col` and `price_col` name the columns to corrupt. Other columns are unchanged, so stored revenue no longer
    matches the corrupted values.
    """
    if unknown := rates.keys() - DEFECT_COUNTS.keys():
        raise ValueError(f"unknown defects: {sorted(unknown)}")
    row_count = df.count()
    sample_number = assign_sample_number(
        df,
        key_col,
        [math.ceil(row_count * rate) for rate in rates.values()],
        seed,
        row_count,
    )
    defect = col("defect")
    outlier = (
        uniform_index(col(key_col), seed, "outlier", len(OUTLIER_UNITS))
        + OUTLIER_UNITS.start
    )
    corrupted_columns = {
        units_col: when(defect == "null_units", None)
        .when(defect == "outlier", outlier)
        .otherwise(col(units_col)),
        price_col: when(defect == "null_price", None).otherwise(col(price_col)),
    }
    return (
        df.withColumn("defect", get(lit(list(rates)), sample_number - 1))
        .withColumns(corrupted_columns)
        .withColumn(
            "defect",
            explode(array_repeat(defect, when(defect == "duplicate", 2).otherwise(1))),
        )
    )
