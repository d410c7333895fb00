"""Run the SQL reports against the stored clean table, and derive the headline metrics from their results."""

import logging
import uuid
from collections.abc import Sequence
from functools import reduce
from importlib.resources import files
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    grouping,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from rxtally.errors import MissingInputError
from rxtally.functions.bands import TARGET_MET_THRESHOLD, NEAR_TARGET_THRESHOLD
from rxtally.functions.money import MONEY
from rxtally.operators.sizing import store_columnar
from rxtally.plans.loading import CLEAN_TABLE
from rxtally.reports import drugs, periods, regions, reps
from rxtally.sources.sql_files import run_sql_file
from rxtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORTS = (
    "region_sales",
    "top_drugs",
    "monthly_growth",
    "rep_performance",
    "quarterly_summary",
)
REPORT_SETTINGS = {
    "top_ranks": 3,
    "met_from": TARGET_MET_THRESHOLD,
    "near_from": NEAR_TARGET_THRESHOLD,
}

# Grouping keys for the reports that can be built from subtotals. The quarterly summary is excluded: it needs a
# group per rep and quarter, which would make the shared aggregate many times larger.
_SUBTOTAL_KEYS = {
    "region_sales": ("drug_name", "drug_class", "region"),
    "top_drugs": ("drug_name", "drug_class", "region"),
    "monthly_growth": ("year", "month"),
    "rep_performance": ("rep_name", "manager", "region"),
}
_MEASURES = ("identified", "priced", "units_sold", "revenue", "target_revenue")


def build_sql_report(
    warehouse: Warehouse, name: str, subtotals: DataFrame | None = None
) -> DataFrame:
    """Run the SQL file for one of the `REPORTS` against the clean table, or against its `subtotals` if given."""
    sql_path = files("rxtally.reports") / "sql" / f"{name}.sql"
    view_name = f"sales_{uuid.uuid4().hex}"
    (
        _read_sales_with_counts(warehouse) if subtotals is None else subtotals
    ).createTempView(view_name)
    try:
        return run_sql_file(
            warehouse.spark, sql_path, sales=view_name, **REPORT_SETTINGS
        )
    finally:
        warehouse.spark.catalog.dropTempView(view_name)


def build_sql_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build all `REPORTS` from two scans of the clean table: one for the quarterly summary, one shared by the rest."""
    grouping_sets = list(dict.fromkeys(_SUBTOTAL_KEYS.values()))
    money_casts = {
        name: col(name).cast(MONEY) for name in ("revenue", "target_revenue")
    }
    subtotals = store_columnar(
        _read_sales_with_counts(warehouse)
        .withColumns(money_casts)
        .groupingSets(grouping_sets, *dict.fromkeys(chain(*grouping_sets)))
        .agg(
            *(F.sum(name).alias(name) for name in _MEASURES),
            *(grouping(keys[0]).alias(f"across_{keys[0]}") for keys in grouping_sets),
        )
    )
    sources = {
        name: subtotals.where(f"across_{keys[0]} = 0").select(*keys, *_MEASURES)
        for name, keys in _SUBTOTAL_KEYS.items()
    }
    return {
        name: build_sql_report(warehouse, name, sources.get(name)) for name in REPORTS
    }


def run_sql_reports(warehouse: Warehouse) -> DataFrame:
    """Save the five reports and their three summaries as tables, and return the headline metrics."""
    tables = warehouse.list_tables()
    log.info("tables in %s: %s", warehouse.namespace, ", ".join(tables))
    if CLEAN_TABLE not in tables or warehouse.receipt(CLEAN_TABLE) is None:
        raise MissingInputError(
            f"'{warehouse.namespace}' has no finished table '{CLEAN_TABLE}'; clean the sales first"
        )
    warehouse.save_all({name: build_sql_report(warehouse, name) for name in REPORTS})
    warehouse.save_all(
        {
            "recent_months": periods.recent_months(warehouse.table("monthly_growth")),
            "status_distribution": reps.status_distribution(
                warehouse.table("rep_performance")
            ),
            "yearly_totals": periods.yearly_growth(
                warehouse.table("quarterly_summary"), "quarterly_revenue"
            ),
        }
    )
    return _build_headlines(warehouse)


def _read_sales_with_counts(warehouse: Warehouse) -> DataFrame:
    """Read the clean table and add 0/1 count columns, so that reports can sum sales and subtotals the same way."""
    count_cols = {
        "identified": isnotnull("sale_id").cast("int"),
        "priced": isnotnull("revenue").cast("int"),
    }
    return warehouse.table(CLEAN_TABLE).withColumns(count_cols)


def _build_headlines(warehouse: Warehouse) -> DataFrame:
    """Return nine rows of `headline`, `subject` and `figure`, with nulls where a report has no data."""

    def extreme_aggs(extreme: str, subject_col: str, metric_col: str) -> list[Column]:
        return [
            F.max(when(col("extreme") == extreme, col(name)))
            for name in (subject_col, metric_col)
        ]

    def month_aggs(prefix: str) -> list[Column]:
        label = when(
            isnotnull(f"{prefix}_year"),
            format_string("%04d-%02d", f"{prefix}_year", f"{prefix}_month"),
        )
        return [F.max(label), F.max(f"{prefix}_growth_pct")]

    headline_dfs = [
        _aggregate_headlines(
            regions.get_top_and_bottom_regions(warehouse.table("region_sales")),
            top_region=extreme_aggs("top", "region", "total_revenue"),
            weakest_region=extreme_aggs("weakest", "region", "total_revenue"),
        ),
        _aggregate_headlines(
            drugs.leading_drug(warehouse.table("top_drugs")),
            leading_drug=[F.max("drug_name"), F.max("total_revenue")],
        ),
        _aggregate_headlines(
            periods.growth_summary(warehouse.table("monthly_growth")),
            average_growth=[lit(None), F.max("avg_mom_growth_pct")],
            best_month=month_aggs("best"),
            worst_month=month_aggs("worst"),
        ),
        _aggregate_headlines(
            reps.get_best_and_worst_reps(warehouse.table("rep_performance")),
            best_rep=extreme_aggs("best", "rep_name", "achievement_pct"),
            worst_rep=extreme_aggs("worst", "rep_name", "achievement_pct"),
        ),
        _aggregate_headlines(
            warehouse.table("yearly_totals"),
            latest_year=[F.max("year"), max_by("yoy_growth_pct", "year")],
        ),
    ]
    return reduce(DataFrame.union, headline_dfs)


def _aggregate_headlines(df: DataFrame, **headlines: Sequence[Column]) -> DataFrame:
    """Return one row per headline from its (subject, metric) aggregates, which are null if `df` is empty."""
    structs = (
        struct(
            lit(name).alias("headline"),
            subject.cast("string").alias("subject"),
            metric.alias("figure"),
        )
        for name, (subject, metric) in headlines.items()
    )
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))
