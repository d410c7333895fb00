"""Register Parquet directories as external tables in the Spark catalog. Dropping a table preserves its files."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rxtally.schema import quoted, to_sql_string_literal
from rxtally.sources import files

# Prefix for internal backing and staging tables, which are excluded from table listings.
INTERNAL_PREFIX = "rxtally__"
_LOAD_COLUMN = f"{INTERNAL_PREFIX}load"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Buckets(NamedTuple):
    """Bucketing spec that distributes rows into `count` buckets by the hash of `column`."""

    column: str
    count: int

    @classmethod
    def for_rows(
        cls, column: str, row_count: int, rows_per_bucket: int = 5_000_000
    ) -> "Buckets":
        """Size buckets for roughly one task each, using between 16 and Spark's limit of 100,000 buckets."""
        return cls(column, min(max(row_count // rows_per_bucket, 16), 100_000))


@dataclass(frozen=True)
class CatalogEntry:
    """A table made up of one or more loads, each stored in a directory under `location`.

    A single load is registered as a regular external table. Multiple loads become partitions of an internal table,
    exposed through a view that hides the load column. Partition and bucket pruning still work through the view.
    """

    spark: SparkSession
    namespace: str
    name: str
    location: str

    @property
    def qualified(self) -> str:
        return self._qualify(self.name)

    @property
    def _loads(self) -> str:
        return self._qualify(f"{INTERNAL_PREFIX}{self.name}")

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str],
        buckets: Buckets | None,
        load_dirs: Sequence[str],
    ) -> None:
        """Create or replace the catalog entry."""
        self.drop()
        self._create_namespace()
        nullable_schema = schema.toNullable()
        if len(load_dirs) == 1:
            self._create_table(
                self.qualified,
                nullable_schema,
                partition_by,
                buckets,
                f"{self.location}/{load_dirs[0]}",
            )
            if partition_by:
                self.spark.catalog.recoverPartitions(self.qualified)
            return
        self._create_table(
            self._loads,
            nullable_schema.add(_LOAD_COLUMN, "string"),
            [*partition_by, _LOAD_COLUMN],
            buckets,
            self.location,
        )
        self.add_loads(partition_by, load_dirs)
        view_columns = ", ".join(map(quoted, schema.names))
        self.spark.sql(
            f"CREATE VIEW {self.qualified} AS SELECT {view_columns} FROM {self._loads}"
        )

    def add_loads(self, partition_by: Sequence[str], load_dirs: Sequence[str]) -> None:
        """Register partitions for new loads in one statement. Requires an entry created with multiple loads."""
        clauses = [
            clause
            for load_dir in load_dirs
            for clause in self._partitions(partition_by, load_dir)
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self._loads} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def drop(self) -> None:
        """Drop the catalog entry if it exists."""
        if self.spark.catalog.tableExists(self._loads):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified}")
            self.spark.sql(f"DROP TABLE {self._loads}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified}")

    def write_bucketed(self, writer: DataFrameWriter, load_dir: str) -> None:
        """Write a load through a temporary staging table, since Spark only supports bucketed writes to tables."""
        self._create_namespace()
        staging_table = self._qualify(f"{INTERNAL_PREFIX}{uuid.uuid4().hex}")
        try:
            writer.saveAsTable(
                staging_table, format="parquet", path=f"{self.location}/{load_dir}"
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def _qualify(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(name)}"

    def _create_namespace(self) -> None:
        root = to_sql_string_literal(self.location.rpartition("/")[0])
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)} LOCATION {root}"
        )

    def _create_table(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str],
        buckets: Buckets | None,
        location: str,
    ) -> None:
        clauses = [f"LOCATION {to_sql_string_literal(location)}"]
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
        if buckets:
            bucket_key = quoted(buckets.column)
            clauses.append(
                f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {buckets.count} BUCKETS"
            )
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {' '.join(clauses)}"
        )

    def _partitions(self, partition_by: Sequence[str], load_dir: str) -> list[str]:
        clauses = []
        for partition_dir in files.glob(
            self.spark, self.location, load_dir + "/*=*" * len(partition_by)
        ):
            values = [
                unquote(segment.partition("=")[2])
                for segment in partition_dir.rpartition(load_dir)[2].split("/")[1:]
            ]
            literals = (
                (
                    "NULL"
                    if value == _HIVE_DEFAULT_PARTITION
                    else to_sql_string_literal(value)
                )
                for value in (*values, load_dir)
            )
            partition_spec = ", ".join(
                f"{quoted(name)} = {literal}"
                for name, literal in zip((*partition_by, _LOAD_COLUMN), literals)
            )
            clauses.append(
                f"PARTITION ({partition_spec}) LOCATION {to_sql_string_literal(partition_dir)}"
            )
        return clauses
