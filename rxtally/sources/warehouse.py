"""Manage a catalog namespace of Parquet tables stored under one root folder.

Every write goes to a new folder. Its row count is verified, the catalog is updated, and finally a snapshot file
(receipt) commits it, so a failure at any point leaves the table unchanged. Snapshots also let a session without a
metastore re-register the tables in its catalog. No data is deleted: `superseded_folders` lists the folders that a
retention job may expire.
"""

import json
import logging
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod
from pyspark.sql.types import StructType

from rxtally.errors import MissingInputError, VerificationError
from rxtally.operators.joins import filter_by_keys
from rxtally.schema import create_empty_df, quoted
from rxtally.session import run_concurrently, make_scratch_path
from rxtally.sources import files
from rxtally.sources.catalog import INTERNAL_PREFIX, Buckets, CatalogEntry

log = logging.getLogger(__name__)

_ROWS_PREFIX, _EXPORT_PREFIX = "rows-", "export-"
# Snapshots alternate between two files, so an interrupted write leaves the previous snapshot intact.
_RECEIPT_FILES = 2

ExportFn = Callable[[DataFrame, str, int], int]


class TableSnapshot(NamedTuple):
    """Metadata for one table version: its zero-based sequence `number`, data subfolders and `save` options."""

    number: int
    folders: list[str]
    rows: int
    schema: dict
    partition_by: Sequence[str]
    notes: Mapping[str, Any]
    sort_by: Sequence[str] = ()
    buckets: Buckets | None = None
    file_options: Mapping[str, str] | None = None
    export_folder: str | None = None
    labels: Sequence[str] = ()

    @property
    def version(self) -> str:
        """A version identifier that is unique to each write."""
        return self.folders[-1]


@dataclass
class Warehouse:
    """Manages the tables in `namespace`, each stored in a subfolder of `root` named after the table."""

    spark: SparkSession
    root: str
    namespace: str

    def __post_init__(self) -> None:
        # The catalog resolves relative paths against its own directory, whereas writers use the working directory.
        self.root = files.absolute(self.spark, self.root)
        self._in_catalog: dict[str, str] = {}
        self._opening = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an isolated warehouse in the shared scratch space, for runs that must not affect other data."""
        return cls(
            spark, make_scratch_path(spark, "warehouse"), f"rxtally_{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of a table or other output in the warehouse."""
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        """Return the qualified table name for use in SQL."""
        return self._entry(name).qualified

    def list_tables(self) -> list[str]:
        """List the table names in the namespace. Raises if the namespace does not exist."""
        if not self.spark.catalog.databaseExists(self.namespace):
            raise MissingInputError(
                f"the catalog has no namespace '{self.namespace}'; load the sales first"
            )
        tables = (
            self.spark.sql(f"SHOW TABLES IN {quoted(self.namespace)}")
            .where("NOT isTemporary")
            .collect()
        )
        return sorted(
            table.tableName
            for table in tables
            if not table.tableName.startswith(INTERNAL_PREFIX)
        )

    def table(self, name: str) -> DataFrame:
        """Read the latest version of a table committed by any session, preserving the saved column order."""
        snapshot = self.receipt(name)
        if snapshot is None:
            raise MissingInputError(f"{self.root} has no finished table '{name}'")
        with self._opening:
            is_current = self._in_catalog.get(name) == snapshot.version
            if not is_current or not self.spark.catalog.tableExists(
                self.qualified(name)
            ):
                self._register(name, snapshot)
            table_df = self.spark.table(self.qualified(name))
        column_names = StructType.fromJson(snapshot.schema).names
        return (
            table_df.select(*map(quoted, column_names))
            if snapshot.partition_by
            else table_df
        )

    def fetch(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, a DataFrame with one of the table's columns. Null keys never match.

        Small key sets prune partitions, buckets and row groups. Large key sets are joined, and if the table is
        bucketed by the key column, only the keys are shuffled.
        """
        table_df = self.table(name)
        buckets = self.receipt(name).buckets
        return filter_by_keys(
            table_df,
            keys,
            bucketed=buckets is not None and keys.columns == [buckets.column],
        )

    def create(self, name: str, schema: StructType, **layout: Any) -> None:
        """Create or replace an empty table. `layout` takes the options of `save` and applies to later inserts."""
        self.save(name, create_empty_df(self.spark, schema), **layout)

    def save(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        buckets: Buckets | None = None,
        file_options: Mapping[str, str] | None = None,
        expected_rows: int | None = None,
        notes: Mapping[str, Any] | None = None,
        export: ExportFn | None = None,
    ) -> int:
        """Create or replace a table and return its row count. Raises and keeps the old table if the count read back
        differs from `expected_rows`, which defaults to the input row count.

        Filters on `partition_by` columns get partition pruning, and filters on the `buckets` column get bucket
        pruning. Each file is sorted by `sort_by` (columns or, if unbucketed, SQL expressions) to enable data skipping
        with Parquet statistics. `file_options` are passed to the Parquet writer; `notes` are stored in the snapshot.

        `export` is called with the stored rows, a new folder and the row count. It must write a copy there and return
        the count read back from it. The table and the copy are published atomically, and only if their counts match.
        """
        previous = self.receipt(name)
        write_id = uuid.uuid4().hex
        snapshot = TableSnapshot(
            number=previous.number + 1 if previous else 0,
            folders=[_ROWS_PREFIX + write_id],
            rows=0,
            schema=rows.schema.jsonValue(),
            partition_by=partition_by,
            notes=notes or {},
            sort_by=sort_by,
            buckets=buckets,
            file_options=file_options,
            export_folder=_EXPORT_PREFIX + write_id if export else None,
        )
        row_count = self._write(name, rows, snapshot, expected_rows)
        if export:
            written_df = self.spark.read.schema(rows.schema).parquet(
                self.path(f"{name}/{snapshot.version}")
            )
            export_path = self.path(f"{name}/{snapshot.export_folder}")
            exported_count = export(
                written_df.select(*map(quoted, rows.columns)), export_path, row_count
            )
            _check_count(f"the copy of table '{name}'", exported_count, row_count)
        return self._publish(name, snapshot._replace(rows=row_count))

    def insert(self, name: str, rows: DataFrame, label: str | None = None) -> int:
        """Atomically append rows to a table, matching columns by name, and return its total row count.

        The rows are written in the table's layout, verified, and only then added to the catalog as new partitions.
        Existing data files are not read. `label` is an idempotency key: retrying with a committed label is a no-op.
        """
        table_df = self.table(name)
        previous = self.receipt(name)
        if label in previous.labels:
            return previous.rows
        snapshot = previous._replace(
            number=previous.number + 1,
            folders=[*previous.folders, _ROWS_PREFIX + uuid.uuid4().hex],
            export_folder=None,
            labels=previous.labels if label is None else [*previous.labels, label],
        )
        inserted_count = self._write(
            name,
            rows.select(*map(quoted, table_df.columns)).to(table_df.schema),
            snapshot,
        )
        return self._publish(
            name, snapshot._replace(rows=previous.rows + inserted_count)
        )

    def save_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Save multiple tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.save, name, df) for name, df in tables.items())
        )

    def verify(self, name: str, expected_rows: int) -> None:
        """Count a table's rows and raise if the result differs from `expected_rows`."""
        _check_count(f"table '{name}'", self.table(name).count(), expected_rows)

    def receipt(self, name: str) -> TableSnapshot | None:
        """Return a table's latest committed snapshot, or None if it has none."""
        snapshots = []
        for number in range(_RECEIPT_FILES):
            with suppress(json.JSONDecodeError):
                snapshot = TableSnapshot(
                    **json.loads(
                        files.read_text(self.spark, self._receipt_path(name, number))
                    )
                )
                snapshots.append(
                    snapshot._replace(
                        buckets=snapshot.buckets and Buckets(*snapshot.buckets)
                    )
                )
        return max(snapshots, key=lambda snapshot: snapshot.number, default=None)

    def superseded_folders(self, name: str) -> list[str]:
        """List the folders left by superseded or failed writes. Call only when the table has no active writers."""
        snapshot = self.receipt(name)
        in_use = {*snapshot.folders, snapshot.export_folder} if snapshot else ()
        folders = files.glob(
            self.spark, self.path(name), f"{{{_ROWS_PREFIX},{_EXPORT_PREFIX}}}*"
        )
        return [folder for folder in folders if folder.rpartition("/")[2] not in in_use]

    def reopen(self, name: str) -> TableSnapshot | None:
        """Re-register a table from a previous run and return its snapshot, or None if it is missing or incomplete."""
        snapshot = self.receipt(name)
        if snapshot is None:
            return None
        folders = filter(None, (*snapshot.folders, snapshot.export_folder))
        if not all(
            files.exists(self.spark, self.path(f"{name}/{folder}"))
            for folder in folders
        ):
            return None
        self._register(name, snapshot)
        if self.table(name).count() != snapshot.rows:
            self._entry(name).drop()
            return None
        return snapshot

    def reopen_all(self) -> None:
        """Re-register every committed table under `root` in the catalog."""
        for path in files.glob(self.spark, self.root, "_receipts/*"):
            self.reopen(path.rpartition("/")[2])

    def _write(
        self,
        name: str,
        rows: DataFrame,
        snapshot: TableSnapshot,
        expected_rows: int | None = None,
    ) -> int:
        """Write `rows` to the newest folder of a pending snapshot and return the verified row count."""
        path = self.path(f"{name}/{snapshot.version}")
        observation = Observation()
        buckets = snapshot.buckets
        input_df = _repartition_by_bucket(rows, buckets) if buckets else rows
        observed_df = input_df.observe(observation, count("*").alias("rows"))
        output_df = (
            observed_df
            if buckets
            else _sort_files(observed_df, [*snapshot.partition_by, *snapshot.sort_by])
        )
        writer = output_df.write.options(**snapshot.file_options or {}).partitionBy(
            *snapshot.partition_by
        )
        if buckets:
            writer.bucketBy(buckets.count, buckets.column).sortBy(
                buckets.column, *snapshot.sort_by
            )
            self._entry(name).write_bucketed(writer, snapshot.version)
        else:
            writer.parquet(path)
        row_count = observation.get["rows"] if expected_rows is None else expected_rows
        _check_count(
            f"table '{name}'",
            self.spark.read.schema(rows.schema).parquet(path).count(),
            row_count,
        )
        return row_count

    def _publish(self, name: str, snapshot: TableSnapshot) -> int:
        """Commit a snapshot. The catalog is rolled back on error, or by the next session's `table` after a crash."""
        try:
            self._register(name, snapshot)
            files.write_text(
                self.spark,
                self._receipt_path(name, snapshot.number),
                json.dumps(snapshot._asdict()),
            )
        except Exception:
            self._in_catalog.pop(name, None)
            self._entry(name).drop()
            if last_committed := self.receipt(name):
                self._register(name, last_committed)
            raise
        log.info("table %s.%s holds %d rows", self.namespace, name, snapshot.rows)
        return snapshot.rows

    def _register(self, name: str, snapshot: TableSnapshot) -> None:
        entry, registered, (*previous, latest) = (
            self._entry(name),
            self._in_catalog.pop(name, None),
            snapshot.folders,
        )
        if len(previous) > 1 and registered == previous[-1]:
            entry.add_loads(snapshot.partition_by, [latest])
        else:
            entry.create(
                StructType.fromJson(snapshot.schema),
                snapshot.partition_by,
                snapshot.buckets,
                snapshot.folders,
            )
        self._in_catalog[name] = latest

    def _entry(self, name: str) -> CatalogEntry:
        return CatalogEntry(self.spark, self.namespace, name, self.path(name))

    def _receipt_path(self, name: str, number: int) -> str:
        return self.path(f"_receipts/{name}/{number % _RECEIPT_FILES}.json")


def _repartition_by_bucket(rows: DataFrame, buckets: Buckets) -> DataFrame:
    """Repartition by bucket so that each is written as one file. Spark splits buckets that are skewed by a hot key."""
    with_bucket_df = rows.withColumn(
        "_bucket", pmod(F.hash(quoted(buckets.column)), lit(buckets.count))
    )
    return with_bucket_df.hint("rebalance", "_bucket").drop("_bucket")


def _sort_files(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort within partitions, precomputing sort expressions to avoid re-evaluating them for every comparison."""
    sort_cols = [
        key if key in rows.columns else f"_sort_key_{i}" for i, key in enumerate(order)
    ]
    exprs = {name: expr(key) for name, key in zip(sort_cols, order) if name != key}
    return (
        rows.withColumns(exprs)
        .sortWithinPartitions(*map(quoted, sort_cols))
        .drop(*exprs)
        if order
        else rows
    )


def _check_count(description: str, actual_rows: int, expected_rows: int) -> None:
    if actual_rows != expected_rows:
        raise VerificationError(
            f"{description} holds {actual_rows} rows instead of {expected_rows}"
        )
