"""Look up sales by drug, rep or other columns in the clustered raw table, using data skipping to avoid a full scan."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rxtally.errors import InvalidQueryError
from rxtally.operators.sizing import checkpoint
from rxtally.plans.loading import FILTER_COLUMNS, RAW_TABLE
from rxtally.sources.warehouse import Warehouse

LOOKUP_COLUMNS = ("year", *FILTER_COLUMNS)


def build_lookups(column: str, df: DataFrame) -> DataFrame:
    """Build a (`lookup_column`, `value`) lookup from each row's value in `column`."""
    return df.select(
        lit(column).alias("lookup_column"), col(column).cast("string").alias("value")
    )


def run_lookups(
    warehouse: Warehouse, lookups_df: DataFrame, name: str = RAW_TABLE
) -> DataFrame:
    """Return the stored sales that match each lookup (`lookup_column`, `value` as a string).

    The result has `lookup_column` and the sales columns, so a sale appears once per column it matches on. Values are
    compared exactly, nulls never match, and duplicate lookups are ignored. Lookups on the same column share one
    scan. Reads the latest version of the table, regardless of which session wrote it.
    """
    requests_df = checkpoint(lookups_df.select("lookup_column", "value"))
    columns = [
        row.lookup_column
        for row in requests_df.select("lookup_column")
        .distinct()
        .take(len(LOOKUP_COLUMNS) + 1)
    ]
    if unknown := set(columns).difference(LOOKUP_COLUMNS):
        raise InvalidQueryError(
            f"sales can be looked up by {LOOKUP_COLUMNS}, not by {unknown}"
        )

    def fetch_matches(column: str) -> DataFrame:
        keys_df = requests_df.where(col("lookup_column") == column).select(
            col("value").alias(column)
        )
        return warehouse.fetch(name, keys_df).select(
            lit(column).alias("lookup_column"), "*"
        )

    return reduce(DataFrame.union, map(fetch_matches, columns or LOOKUP_COLUMNS[:1]))
