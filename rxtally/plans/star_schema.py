"""Losslessly normalize the flat sales table into two dimension tables and a narrow fact table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rxtally.errors import VerificationError
from rxtally.operators.joins import join_lookup
from rxtally.operators.ordered import add_row_numbers
from rxtally.operators.sizing import measure
from rxtally.schema import SALES_COLUMNS
from rxtally.session import run_concurrently
from rxtally.sources.warehouse import Warehouse

FACT_TABLE = "sales_facts"
# (table name, surrogate key, natural key columns) for each dimension.
DIMENSIONS = (
    ("dim_product", "product_key", ("drug_name", "drug_class")),
    ("dim_rep", "rep_key", ("rep_name", "manager", "region")),
)


def build_star_schema(warehouse: Warehouse, sales: DataFrame) -> None:
    """Create or replace the dimension and fact tables, then check referential integrity.

    Surrogate keys are row numbers in the sorted dimension. They are deterministic and, unlike hashes, cannot collide.
    """
    run_concurrently(
        warehouse.spark,
        *(partial(_save_dimension, warehouse, sales, *spec) for spec in DIMENSIONS),
    )
    fact_df = sales
    for table, _, columns in DIMENSIONS:
        fact_df = join_lookup(fact_df, measure(warehouse.table(table)), columns).drop(
            *columns
        )
    warehouse.save(FACT_TABLE, fact_df)
    run_concurrently(
        warehouse.spark,
        *(partial(check_keys, warehouse, table, key) for table, key, _ in DIMENSIONS),
    )


def check_keys(warehouse: Warehouse, dimension: str, key: str) -> None:
    """Raise `VerificationError` unless every `key` value in the fact table matches exactly one row of `dimension`."""
    fact_keys = warehouse.table(FACT_TABLE).select(key, lit(0).alias("matches"))
    dim_keys = warehouse.table(dimension).select(key, lit(1).alias("matches"))
    violation = (
        fact_keys.union(dim_keys)
        .groupBy(key)
        .agg(F.sum("matches").alias("matches"))
        .where("matches != 1")
        .first()
    )
    if violation:
        raise VerificationError(
            f"{key} {violation[key]} finds {violation.matches} rows in '{dimension}'"
        )


def denormalize_sales(warehouse: Warehouse) -> DataFrame:
    """Join the fact table to its dimensions and return the sales columns followed by the surrogate keys."""
    sales = warehouse.table(FACT_TABLE)
    for table, key, _ in DIMENSIONS:
        sales = join_lookup(sales, measure(warehouse.table(table)), [key])
    return sales.select(*SALES_COLUMNS, *(key for _, key, _ in DIMENSIONS))


def _save_dimension(
    warehouse: Warehouse, sales: DataFrame, table: str, key: str, columns: Sequence[str]
) -> None:
    warehouse.save(
        table, add_row_numbers(sales.select(*columns).distinct(), [], columns, key)
    )
