"""Master data for products, territories, the sales rep roster and demand factors."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rxtally import schema
from rxtally.sources.datasets import read_table
from rxtally.sources.warehouse import Warehouse

_ENTRY_COLUMNS = {
    "entry_key": "string",
    "ordinal": "long",
    "text_value": "string",
    "number_value": "double",
}

# Maps each entry kind to its source table and the source columns for its key, ordinal, text and numeric value.
_ENTRY_KINDS = {
    "drug_class": ("products", "drug_name", None, "drug_class", None),
    "price_min": ("products", "drug_name", None, None, "price_min"),
    "price_max": ("products", "drug_name", None, None, "price_max"),
    "manager": ("territories", "region", None, "manager", None),
    "region_factor": ("territories", "region", None, None, "factor"),
    "rep": ("roster", "region", "list_position", "rep_name", None),
    "season_factor": ("season_factors", "drug_class", "month", None, "factor"),
    "growth_factor": ("growth_factors", None, "year", None, "factor"),
}


class MasterData(NamedTuple):
    """The five lookup tables. Each has one row per key, and only the roster grows with the business."""

    products: DataFrame
    territories: DataFrame
    roster: DataFrame
    season_factors: DataFrame
    growth_factors: DataFrame

    @classmethod
    def _from(cls, load_table: Callable[[str], DataFrame]) -> "MasterData":
        return cls(*map(load_table, cls._fields))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "MasterData":
        """Read the master tables from a dataset folder."""
        return cls._from(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def inline(
        cls,
        spark: SparkSession,
        products: Mapping[str, tuple[str, tuple[float, float]]],
        territories: Mapping[str, tuple[str, float]],
        roster: Mapping[str, Sequence[str]],
        season_factors: Mapping[str, Mapping[int, float]],
        growth_factors: Mapping[int, float],
    ) -> "MasterData":
        """Build master data from nested lists and mappings, such as those in a configuration file.

        `products` maps a drug to its class and price range, `territories` a region to its manager and factor,
        `roster` a region to its reps in list order, `season_factors` a class to a factor per month, and
        `growth_factors` a year to its factor.
        """
        rows_by_table = {
            "products": (
                (drug, drug_class, *prices)
                for drug, (drug_class, prices) in products.items()
            ),
            "territories": (
                (region, *details) for region, details in territories.items()
            ),
            "roster": (
                (rep, region, pos)
                for region, reps in roster.items()
                for pos, rep in enumerate(reps, 1)
            ),
            "season_factors": (
                (drug_class, int(month), factor)
                for drug_class, by_month in season_factors.items()
                for month, factor in by_month.items()
            ),
            "growth_factors": (
                (int(year), factor) for year, factor in growth_factors.items()
            ),
        }
        return cls._from(
            lambda name: _create_local_df(spark, name, rows_by_table[name])
        )

    def publish(self, warehouse: Warehouse) -> "MasterData":
        """Create or replace each lookup table in the catalog and return master data backed by those tables."""
        warehouse.save_all(self._asdict())
        return self._from(warehouse.table)

    def entries(self) -> DataFrame:
        """Union the five tables into one long-format DataFrame for review. `lookup` identifies the entry kind."""
        entry_dfs = []
        for kind, (table_name, *source_cols) in _ENTRY_KINDS.items():
            columns = [
                (col(source_col) if source_col else lit(None))
                .cast(data_type)
                .alias(name)
                for source_col, (name, data_type) in zip(
                    source_cols, _ENTRY_COLUMNS.items()
                )
            ]
            entry_dfs.append(
                getattr(self, table_name).select(lit(kind).alias("lookup"), *columns)
            )
        return reduce(DataFrame.unionByName, entry_dfs)


def _create_local_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    table_schema = schema.TABLE_SCHEMAS[table_name]
    columns = list(zip(*rows)) or [[] for _ in table_schema]
    return spark.createDataFrame(
        pa.table(dict(zip(table_schema.names, columns))), table_schema
    )
