"""Run a user-supplied SQL file against the stored raw and clean tables."""

import re
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rxtally.errors import InvalidQueryError, MissingInputError
from rxtally.plans.loading import CLEAN_TABLE, RAW_TABLE
from rxtally.sources.warehouse import Warehouse

# Maps the aliases available in user queries to their warehouse tables.
VISIBLE_TABLES = {"fact_sales": RAW_TABLE, "fact_sales_clean": CLEAN_TABLE}
_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
_COMMENT = r"--[^\n]*+|(?>/\*.*?\*/)"
_FINAL_SEMICOLON = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?:[\s;]|{_COMMENT})*+\Z", re.DOTALL
)


def run_user_query(warehouse: Warehouse, sql_file: str | Traversable) -> DataFrame:
    """Run the single query in a UTF-8 file and return a result that can be saved as a table.

    The SQL runs as a subquery, so it can read the `VISIBLE_TABLES` but cannot modify anything. Duplicate column
    names get a trailing underscore, and void (untyped null) columns are cast to string.
    """
    sql_path = Path(sql_file) if isinstance(sql_file, str) else sql_file
    if not sql_path.is_file():
        raise MissingInputError(f"there is no SQL file {sql_path}")
    for table in VISIBLE_TABLES.values():
        if warehouse.reopen(table) is None:
            raise MissingInputError(
                f"{warehouse.root} has no finished table '{table}'; load and clean the sales first"
            )
    ctes = ", ".join(
        f"{alias} AS (TABLE {warehouse.qualified(table)})"
        for alias, table in VISIBLE_TABLES.items()
    )
    query = _FINAL_SEMICOLON.sub(r"\1", sql_path.read_text(encoding="utf-8-sig"))
    try:
        return _cast_void_columns(warehouse.spark.sql(f"WITH {ctes} ({query}\n)"))
    except AnalysisException as error:
        raise InvalidQueryError(
            f"{sql_path} does not hold one valid query: {error}"
        ) from error


def _cast_void_columns(df: DataFrame) -> DataFrame:
    unique_names: dict[str, str] = {}
    for name in df.columns:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    df = df.toDF(*unique_names.values())
    return df.withColumns(
        {name: lit(None).cast("string") for name, dtype in df.dtypes if dtype == "void"}
    )
