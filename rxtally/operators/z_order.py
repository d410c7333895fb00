"""A Z-order sort key that clusters rows by multiple columns, enabling data skipping for filters on any of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array

from rxtally.schema import quoted, to_sql_literal

_SAMPLED_ROWS_PER_RANGE = 100


def z_order_key(
    df: DataFrame, columns: Sequence[str], row_count: int, bits: int = 6
) -> str:
    """Build a SQL expression for each row's Z-order value over `columns`. `row_count` is the size of `df`.

    Each column is split into `2 ** bits` ranges with roughly equal row counts, and the bits of the range IDs are
    interleaved. A segment of the curve thus covers a narrow range of every column, which suits Parquet's min/max
    statistics. Boundaries come from a fixed-size sample; nulls and unseen values are also assigned to a range.
    """
    num_ranges = 1 << bits
    sample = df.select(*map(quoted, columns)).sample(
        min(1.0, num_ranges * _SAMPLED_ROWS_PER_RANGE / max(row_count, 1)), 0
    )
    agg_exprs = (
        sort_array(collect_list(quoted(name))).cast("array<string>") for name in columns
    )
    sorted_samples = sample.agg(*agg_exprs).first()

    def search_sql(col_index: int, start: int, bit: int) -> str:
        """Build a SQL binary search over the ranges from `start`. Leaves are range IDs spaced for bit interleaving."""
        name = columns[col_index]
        values = sorted_samples[col_index]
        if bit < 0 or not values:
            return str(
                sum(
                    (start >> bit_pos & 1) << (bit_pos * len(columns) + col_index)
                    for bit_pos in range(bits)
                )
            )
        mid = start + (1 << bit)
        boundary = to_sql_literal(
            values[len(values) * mid // num_ranges], df.schema[name].dataType
        )
        return f"if({quoted(name)} >= {boundary}, {search_sql(col_index, mid, bit - 1)}, {search_sql(col_index, start, bit - 1)})"

    return " + ".join(
        search_sql(col_index, 0, bits - 1) for col_index in range(len(columns))
    )
