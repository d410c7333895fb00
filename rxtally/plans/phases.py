"""Run the load, clean, report and chart phases in order, resuming after an interruption.

Each completed output gets a marker that records its version and the version of its input. The output is up to date
while both versions are current, so changing the source or rerunning a phase invalidates the downstream outputs.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from rxtally.errors import MissingInputError
from rxtally.functions.money import money_sum
from rxtally.operators.quantiles import Fences
from rxtally.plans.analysis import REPORTS, build_sql_reports
from rxtally.plans.charts import CHARTS, build_chart_tables
from rxtally.plans.loading import (
    CLEAN_TABLE,
    RAW_TABLE,
    load_raw_sales,
    publish_clean_sales,
)
from rxtally.plans.quality_report import (
    QUALITY_REPORT_TABLE,
    build_clean_sections,
    quality_report,
    build_raw_sections,
)
from rxtally.quality.cleaning import Cleaning
from rxtally.session import run_concurrently
from rxtally.sources import files
from rxtally.sources.datasets import read_sales, get_table_path
from rxtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each output has exactly one of these columns, and its sum is the output's control total.
CONTROL_COLUMNS = (
    "revenue",
    "total_revenue",
    "monthly_revenue",
    "actual_revenue",
    "quarterly_revenue",
)

OutputWriter = Callable[[str], object]


class Phase(NamedTuple):
    """A pipeline phase, with its input table (None for the dataset folder) and its outputs.

    `prepare` runs the work shared by all outputs and returns a function that writes one output by name.
    """

    reads: str | None
    outputs: Sequence[str]
    prepare: Callable[[Warehouse, str], OutputWriter]


def _prepare_raw(warehouse: Warehouse, data_dir: str) -> OutputWriter:
    return lambda _: load_raw_sales(warehouse, read_sales(warehouse.spark, data_dir))


def _prepare_clean(warehouse: Warehouse, data_dir: str) -> OutputWriter:
    return lambda _: publish_clean_sales(
        warehouse, Cleaning.of(warehouse.table(RAW_TABLE))
    )


def _prepare_reports(warehouse: Warehouse, data_dir: str) -> OutputWriter:
    reports = build_sql_reports(warehouse)
    return lambda name: warehouse.save(name, reports[name])


def _prepare_charts(warehouse: Warehouse, data_dir: str) -> OutputWriter:
    tables = build_chart_tables(warehouse.table(CLEAN_TABLE))
    return lambda name: warehouse.save(name, tables[name])


PHASES = {
    "load": Phase(None, [RAW_TABLE], _prepare_raw),
    "clean": Phase(RAW_TABLE, [CLEAN_TABLE], _prepare_clean),
    "reports": Phase(CLEAN_TABLE, REPORTS, _prepare_reports),
    "charts": Phase(CLEAN_TABLE, list(CHARTS), _prepare_charts),
}


def run_phases(
    warehouse: Warehouse,
    data_dir: str,
    phases: Sequence[str] = tuple(PHASES),
    force: bool = False,
) -> None:
    """Write the missing or stale outputs of `phases`, or all of their outputs if `force` is set.

    Raises `MissingInputError` if a phase's input is missing or incomplete.
    """
    if unknown := set(phases) - PHASES.keys():
        raise ValueError(f"unknown phases: {sorted(unknown)}")
    verified_tables = set()
    for name, phase in PHASES.items():
        if name in phases:
            version = _get_input_version(warehouse, data_dir, name, verified_tables)
            _ensure_outputs(
                warehouse,
                phase.outputs,
                version,
                partial(phase.prepare, warehouse, data_dir),
                force,
            )
            verified_tables.update(phase.outputs)


def refresh_quality_report(warehouse: Warehouse) -> DataFrame | None:
    """Refresh the `quality_report` table from the stored phase outputs and return it, or None before the first load.

    The report profiles the raw table. If the current raw version has been cleaned, it also validates the clean table.
    """
    raw_receipt = warehouse.receipt(RAW_TABLE)
    clean_receipt = warehouse.receipt(CLEAN_TABLE)
    if raw_receipt is None:
        return None
    is_cleaned = _is_finished(warehouse, CLEAN_TABLE, raw_receipt.version)

    def write_report(name: str) -> None:
        raw_df = warehouse.table(RAW_TABLE)
        sections = build_raw_sections(raw_df, raw_receipt.rows)
        if is_cleaned:
            fences = Fences(*clean_receipt.notes["unit_fences"])
            sections |= build_clean_sections(
                raw_df, warehouse.table(CLEAN_TABLE), fences, clean_receipt.rows
            )
        warehouse.save(name, quality_report(warehouse.spark, sections))

    _ensure_outputs(
        warehouse,
        [QUALITY_REPORT_TABLE],
        (clean_receipt if is_cleaned else raw_receipt).version,
        lambda: write_report,
    )
    return warehouse.table(QUALITY_REPORT_TABLE)


def summarise_outputs(
    warehouse: Warehouse, phases: Sequence[str] = tuple(PHASES)
) -> DataFrame:
    """Return one row per output of `phases`, with the row count and control total of the stored table."""
    metrics = count("*").alias("row_count"), money_sum("control").cast("double").alias(
        "control_total"
    )
    summaries = []
    for phase in phases:
        for output in PHASES[phase].outputs:
            output_df = warehouse.table(output).withColumnsRenamed(
                dict.fromkeys(CONTROL_COLUMNS, "control")
            )
            summaries.append(
                output_df.agg(
                    lit(phase).alias("phase"),
                    lit(output).alias("output_name"),
                    *metrics,
                )
            )
    return reduce(DataFrame.union, summaries)


def _get_input_version(
    warehouse: Warehouse, data_dir: str, phase: str, verified_tables: Collection[str]
) -> str:
    """Return the version of a phase's input, skipping the row count check for tables verified earlier in this run."""
    input_table = PHASES[phase].reads
    if input_table is None:
        source_path = get_table_path(data_dir, RAW_TABLE)
        if not files.exists(warehouse.spark, source_path):
            raise MissingInputError(f"phase '{phase}' needs {source_path}")
        return files.fingerprint(warehouse.spark, source_path)
    receipt = (
        warehouse.receipt(input_table)
        if input_table in verified_tables
        else warehouse.reopen(input_table)
    )
    if receipt is None:
        raise MissingInputError(
            f"phase '{phase}' needs the finished table '{input_table}' in {warehouse.root}"
        )
    return receipt.version


def _ensure_outputs(
    warehouse: Warehouse,
    outputs: Sequence[str],
    input_version: str,
    prepare: Callable[[], OutputWriter],
    force: bool = False,
) -> None:
    checks = (partial(_is_finished, warehouse, name, input_version) for name in outputs)
    finished = run_concurrently(warehouse.spark, *checks)
    pending = [
        name for name, is_finished in zip(outputs, finished) if force or not is_finished
    ]
    log.info("%d of %d outputs are due", len(pending), len(outputs))
    if not pending:
        return
    write_output = prepare()

    def write_and_mark_complete(name: str) -> None:
        write_output(name)
        marker = f"{warehouse.receipt(name).version} from {input_version}"
        files.write_text(
            warehouse.spark, _completion_marker_path(warehouse, name), marker
        )

    run_concurrently(
        warehouse.spark, *(partial(write_and_mark_complete, name) for name in pending)
    )


def _is_finished(warehouse: Warehouse, name: str, input_version: str) -> bool:
    receipt = warehouse.reopen(name)
    marker = files.read_text(warehouse.spark, _completion_marker_path(warehouse, name))
    return receipt is not None and marker == f"{receipt.version} from {input_version}"


def _completion_marker_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path(f"_finished/{name}")
