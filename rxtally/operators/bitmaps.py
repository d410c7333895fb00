"""Exact distinct counts. Integers and dates are counted with bitmaps that cover 64 consecutive values per row."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    isnotnull,
    lit,
    shiftright,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DateType, IntegralType

from rxtally.schema import quoted


def is_bitmap_compatible(data_type: DataType) -> bool:
    """Return whether values of this type can be mapped to bit positions."""
    return isinstance(data_type, (IntegralType, DateType))


def build_sparse_bitmaps(
    df: DataFrame, group_keys: Sequence[str], column: str
) -> DataFrame:
    """Encode each group's distinct values as a sparse bitmap, where bit `b` of `_bits` represents `64 * _word + b`.

    Five years of dates fit in 30 rows. Widely spaced values take one row each, no worse than a plain distinct,
    whereas Spark's built-in bitmap aggregate would allocate 4 KB for each. Nulls share one row with no bits set.
    """
    value = col(quoted(column))
    position = (
        unix_date(value) if df.schema[column].dataType == DateType() else value
    ).cast("long")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
    return df.groupBy(*group_keys, shiftright(position, 6).alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )


def count_distinct_by(
    df: DataFrame, group_keys: Sequence[str], columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Count distinct non-null values per group. `columns_by_alias` maps each output name to the column to count.

    Each column is scanned and aggregated separately. Counting them together would expand every row once per column.
    """

    def compute_partial_counts(index: int, column: str) -> DataFrame:
        if is_bitmap_compatible(df.schema[column].dataType):
            reduced = build_sparse_bitmaps(df, group_keys, column)
            count = bit_count("_bits")
        else:
            reduced = df.select(
                *group_keys, col(quoted(column)).alias("_value")
            ).distinct()
            count = isnotnull("_value")
        return reduced.select(
            *group_keys, lit(index).alias("_place"), count.cast("long").alias("_values")
        )

    totals = (
        zeroifnull(F.sum(when(col("_place") == index, col("_values")))).alias(name)
        for index, name in enumerate(columns_by_alias)
    )
    partial_counts = (
        compute_partial_counts(index, column)
        for index, column in enumerate(columns_by_alias.values())
    )
    return reduce(DataFrame.union, partial_counts).groupBy(*group_keys).agg(*totals)
