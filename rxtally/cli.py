"""Command-line interface. Run `python -m rxtally`, or pass this package's `__main__.py` to spark-submit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.types import StructType

from rxtally.errors import (
    InvalidCsvError,
    InvalidQueryError,
    MissingInputError,
    VerificationError,
)
from rxtally.explore import rankings, rows, storage, totals
from rxtally.models import queries as models
from rxtally.plans import analysis, importing, loading, lookups, phases, releases
from rxtally.plans import queries as plans
from rxtally.plans.user_sql import run_user_query
from rxtally.quality import queries as quality
from rxtally.reports import queries as reports
from rxtally.rules import queries as rules
from rxtally.schema import quoted
from rxtally.session import build_session
from rxtally.sources import queries as sources
from rxtally.sources.deliveries import NULL_TOKENS
from rxtally.sources.warehouse import Warehouse
from rxtally.streaming import queries as streaming
from rxtally.streaming.ingest import CsvIngestJob

_QUERY_MODULES = (
    plans,
    reports,
    quality,
    sources,
    rules,
    models,
    streaming,
    rows,
    totals,
    rankings,
    storage,
)
# Maximum number of rows to print from the stored quality report.
_REPORT_ROWS = 300


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all public `(spark, data_dir)` query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 if an input is missing or invalid or an output cannot be written."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rxtally").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        MissingInputError,
        InvalidCsvError,
        InvalidQueryError,
        VerificationError,
        FileExistsError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rxtally", description="Load, clean, report on and forecast drug sales."
    )
    parser.add_argument(
        "--master", help="Spark master; by default, the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, input_help: str | None, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if input_help:
            subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--output",
            required=needs_output,
            help="warehouse folder that holds the tables",
        )
        subparser.add_argument(
            "--namespace", default="sales", help="catalog namespace of the tables"
        )
        return subparser

    run_parser = add_command("run", _run, None)
    run_parser.add_argument(
        "--input", default=".", help="dataset folder, which only the phase 'load' reads"
    )
    run_parser.add_argument("--phase", choices=[*phases.PHASES, "all"], default="all")
    run_parser.add_argument(
        "--redo", action="store_true", help="rebuild outputs that are finished already"
    )
    add_command("clean-deliveries", _clean_deliveries, "folder of CSV files")
    ingest_parser = add_command("ingest", _ingest, "folder that CSV files land in")
    load_parser = add_command(
        "load-csv", _load_csv, "CSV file, or folder of files with one header"
    )
    declare_parser = add_command("declare", _declare, None)
    import_parser = add_command(
        "import-csv", _import_csv, "CSV file, or folder of files with one header"
    )
    for table_parser in (load_parser, declare_parser, import_parser):
        table_parser.add_argument("table")
    declare_parser.add_argument(
        "columns", help="such as 'id long NOT NULL, day date, amount double'"
    )
    declare_parser.add_argument(
        "--partition-by", nargs="+", default=(), metavar="COLUMN"
    )
    declare_parser.add_argument("--sort-by", nargs="+", default=(), metavar="COLUMN")
    for csv_parser in (load_parser, import_parser):
        csv_parser.add_argument(
            "--null",
            nargs="*",
            default=NULL_TOKENS,
            metavar="TEXT",
            help="fields that mean missing",
        )
    lookup_parser = add_command("lookup", _lookup, None)
    lookup_parser.add_argument("column", choices=lookups.LOOKUP_COLUMNS)
    lookup_parser.add_argument("values", nargs="+", metavar="VALUE")
    release_parser = add_command("release", _release, None)
    release_parser.add_argument(
        "--table",
        choices=[loading.CLEAN_TABLE, loading.RAW_TABLE],
        default=loading.CLEAN_TABLE,
    )
    release_parser.add_argument(
        "--compare",
        action="store_true",
        help="read both copies, and fail unless their rows agree",
    )
    add_command("headlines", _headlines, None)
    sql_parser = add_command(
        "sql", _sql, "warehouse folder that holds the raw and the clean table"
    )
    sql_parser.add_argument(
        "file", help="UTF-8 file with one query over fact_sales and fact_sales_clean"
    )
    sql_parser.add_argument(
        "--name",
        default="sql",
        help="the result is stored in --output as the table NAME_result",
    )
    query_parser = add_command("query", _query, "dataset folder", needs_output=False)
    query_parser.add_argument(
        "name",
        choices=get_query_registry(),
        metavar="NAME",
        help="see the command 'list'",
    )
    query_parser.add_argument(
        "--show", type=int, default=20, help="number of rows to print"
    )
    for stream_parser in (ingest_parser, query_parser):
        stream_parser.add_argument(
            "--every",
            help="keep a stream running at this interval, such as '5 minutes'",
        )
    subparsers.add_parser("list", help=_list.__doc__).set_defaults(command=_list)
    return parser


def _run(options: argparse.Namespace) -> None:
    """Load and clean the data, build report and chart tables, and record data quality. Resumes an interrupted run."""
    warehouse = _get_warehouse(build_session(options.master), options)
    selected_phases = list(phases.PHASES) if options.phase == "all" else [options.phase]
    phases.run_phases(warehouse, options.input, selected_phases, options.redo)
    if (report_df := phases.refresh_quality_report(warehouse)) is not None:
        _show_result(report_df.orderBy("section", "subject"), _REPORT_ROWS)
    _show_result(phases.summarise_outputs(warehouse, selected_phases))


def _sql(options: argparse.Namespace) -> None:
    """Run a custom SQL file against the stored raw and clean tables, and save the full result."""
    spark = build_session(options.master)
    result_df = run_user_query(
        Warehouse(spark, options.input, options.namespace), options.file
    )
    warehouse = _get_warehouse(spark, options)
    table_name = f"{options.name}_result"
    warehouse.save(table_name, result_df)
    _show_result(warehouse.table(table_name))


def _clean_deliveries(options: argparse.Namespace) -> None:
    """Profile and clean a folder of CSV files, and publish the clean table."""
    warehouse = _get_warehouse(build_session(options.master), options)
    loading.clean_deliveries(warehouse, options.input)
    _show_result(warehouse.table("cleaning_audit"))


def _ingest(options: argparse.Namespace) -> None:
    """Stream the CSV files that have landed since the last run into a deduplicated table."""
    spark = build_session(options.master)
    job = CsvIngestJob(spark, _get_warehouse(spark, options).path("csv_ingest"))
    job.follow(options.input, options.every)
    print(
        f"{job.read().count()} records stored, {job.quarantine.read().count()} lines in quarantine"
    )


def _load_csv(options: argparse.Namespace) -> None:
    """Create or replace a table from arbitrary CSV files, inferring the schema from their header and values."""
    warehouse = _get_warehouse(build_session(options.master), options)
    row_count = importing.load_csv(
        warehouse, options.table, options.input, options.null
    )
    print(
        f"{options.table} holds {row_count} rows: {warehouse.table(options.table).schema.toDDL()}"
    )


def _declare(options: argparse.Namespace) -> None:
    """Create or replace an empty target table for `import-csv`."""
    warehouse = _get_warehouse(build_session(options.master), options)
    layout = {"partition_by": options.partition_by, "sort_by": options.sort_by}
    importing.declare_table(
        warehouse, options.table, StructType.fromDDL(options.columns), **layout
    )


def _import_csv(options: argparse.Namespace) -> None:
    """Idempotently append a CSV export to a declared table. Rows missing a required value are quarantined."""
    warehouse = _get_warehouse(build_session(options.master), options)
    row_count = importing.import_csv(
        warehouse, options.table, options.input, options.null
    )
    quarantined_count = warehouse.receipt(
        importing.quarantine_table_name(options.table)
    ).rows
    print(
        f"{options.table} holds {row_count} rows, and its quarantine {quarantined_count}"
    )


def _lookup(options: argparse.Namespace) -> None:
    """Look up raw sales by column value, and save the matches as the table lookup_result."""
    spark = build_session(options.master)
    warehouse = _get_warehouse(spark, options)
    key_col = explode(lit(options.values)).alias(options.column)
    matched_df = lookups.run_lookups(
        warehouse, lookups.build_lookups(options.column, spark.range(1).select(key_col))
    )
    print(f"{warehouse.save('lookup_result', matched_df)} sales found")
    _show_result(warehouse.table("lookup_result"))


def _release(options: argparse.Namespace) -> None:
    """Print the path to the CSV export of the current clean or raw table."""
    warehouse = _get_warehouse(build_session(options.master), options)
    if (
        options.compare
        and not releases.compare_copies(warehouse, options.table)
        .where("unmatched_rows > 0")
        .isEmpty()
    ):
        raise VerificationError(f"table '{options.table}' and its CSV copy differ")
    print(releases.csv_folder(warehouse, options.table))


def _headlines(options: argparse.Namespace) -> None:
    """Run the SQL reports against the stored clean table and print the KPIs."""
    warehouse = _get_warehouse(build_session(options.master), options)
    warehouse.reopen_all()
    _show_result(analysis.run_sql_reports(warehouse))


def _query(options: argparse.Namespace) -> None:
    """Run one query and print its first rows. With --output, save the full result as the table NAME_result."""
    spark = build_session(options.master)
    query = get_query_registry()[options.name]
    warehouse = _get_warehouse(spark, options) if options.output else None
    kwargs = {"warehouse": warehouse, "every": options.every}
    query_params = inspect.signature(query).parameters
    result_df = query(
        spark,
        options.input,
        **{name: value for name, value in kwargs.items() if name in query_params},
    )
    if warehouse:
        warehouse.save(f"{options.name}_result", result_df)
        result_df = warehouse.table(f"{options.name}_result")
    _show_result(result_df, options.show)


def _list(options: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in get_query_registry().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _show_result(df: DataFrame, limit: int = 20) -> None:
    """Print the first rows, formatting doubles with thousands separators instead of scientific notation."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    formatted_cols = {
        name: expr(f"format_number({quoted(name)}, '#,##0.00##')")
        for name in double_cols
    }
    df.withColumns(formatted_cols).show(limit, truncate=False)


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.output, options.namespace)
