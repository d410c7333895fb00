"""Run reports defined in SQL files, for analysts who prefer SQL to Python."""

from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql_file(
    spark: SparkSession, path: str | Traversable, **parameters: Any
) -> DataFrame:
    """Run a file containing a single Spark SQL statement. Comments and a trailing semicolon are allowed.

    `parameters` are bound to the statement's `:name` markers. Use `IDENTIFIER(:name)` for table names.
    """
    sql_file = Path(path) if isinstance(path, str) else path
    return spark.sql(sql_file.read_text(encoding="utf-8"), args=parameters)
