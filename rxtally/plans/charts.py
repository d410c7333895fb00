"""Build and save the source tables for the six business charts. Rendering is left to a charting tool."""

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import grouping

from rxtally.functions.money import money_sum
from rxtally.operators.sizing import checkpoint
from rxtally.plans.loading import CLEAN_TABLE
from rxtally.reports import drugs, periods, regions, reps
from rxtally.sources.warehouse import Warehouse

CHARTS = {
    "region_vs_average": regions.region_vs_average,
    "monthly_trend": periods.monthly_trend,
    "top_drugs_overall": drugs.top_drugs_overall,
    "class_share": drugs.class_share,
    "rep_achievement": reps.rep_achievement,
    "yearly_growth": periods.yearly_growth,
}

# Grouping keys for the charts that can be built from revenue subtotals.
_SUBTOTAL_KEYS = {
    "region_vs_average": ("region",),
    "monthly_trend": ("year", "month"),
    "yearly_growth": ("year", "month"),
    "top_drugs_overall": ("drug_name", "drug_class"),
    "class_share": ("drug_name", "drug_class"),
}

# Each entry is (chart, series, label, value). The last three are SQL expressions over the chart's table.
_PLOT_SPECS = (
    ("region_vs_average", "NULL", "region", "revenue_millions"),
    ("monthly_trend", "year", "month_name", "revenue_millions"),
    ("top_drugs_overall", "drug_class", "drug_name", "revenue_millions"),
    ("class_share", "NULL", "drug_class", "share_pct"),
    ("rep_achievement", "region", "rep_name", "achievement_pct"),
    ("yearly_growth", "'revenue'", "year", "total_revenue / 1000000"),
    ("yearly_growth", "'growth'", "year", "yoy_growth_pct"),
)


def build_chart_tables(clean_df: DataFrame) -> dict[str, DataFrame]:
    """Build each chart's table from two scans of the sales: one for rep achievement, one shared by the rest."""
    grouping_sets = list(dict.fromkeys(_SUBTOTAL_KEYS.values()))
    subtotals = checkpoint(
        clean_df.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(
            money_sum("revenue").alias("revenue"),
            *(grouping(keys[0]).alias(f"across_{keys[0]}") for keys in grouping_sets),
        )
    )
    # The subtotals have just one row per month, region or drug, so coalesce to one partition to avoid another shuffle.
    sources = {
        name: subtotals.where(f"across_{keys[0]} = 0").coalesce(1)
        for name, keys in _SUBTOTAL_KEYS.items()
    }
    return {name: build(sources.get(name, clean_df)) for name, build in CHARTS.items()}


def export_chart_tables(warehouse: Warehouse) -> DataFrame:
    """Overwrite each chart table from the stored clean table, then read them back and return all data points."""
    warehouse.save_all(build_chart_tables(warehouse.table(CLEAN_TABLE)))
    point_dfs = (
        warehouse.table(chart).selectExpr(
            f"'{chart}' AS chart",
            f"string({series}) AS series",
            f"string({label}) AS label",
            f"{value} AS value",
        )
        for chart, series, label, value in _PLOT_SPECS
    )
    return reduce(DataFrame.union, point_dfs)
