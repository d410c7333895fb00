"""Checks for issues cleaning does not fix: conflicting IDs, wrong or missing periods, misspellings, unknown keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lead,
    lower,
    regexp_replace,
    trim,
    when,
)

from rxtally.functions.dates import calendar_parts
from rxtally.functions.labels import concat_matching_labels
from rxtally.functions.numbers import outside_range
from rxtally.operators.joins import enrich, global_stat, join_lookup
from rxtally.operators.sizing import checkpoint, measure
from rxtally.quality.profiling import cells
from rxtally.sources.master_data import MasterData


def sale_id_conflicts(sales: DataFrame) -> DataFrame:
    """Return sale IDs shared by non-identical rows, with the columns in which those rows differ."""
    version_count = count("*")

    def has_conflict(column: str) -> Column:
        return (F.min(column) != F.max(column)) | count(column).between(
            1, version_count - 1
        )

    duplicate_ids = (
        sales.where(isnotnull("sale_id"))
        .groupBy("sale_id")
        .count()
        .where("count > 1")
        .select("sale_id")
    )
    conflicts = concat_matching_labels(
        {name: has_conflict(name) for name in sales.columns if name != "sale_id"}
    )
    return (
        join_lookup(sales, measure(duplicate_ids), ["sale_id"], "semi")
        .groupBy(*sales.columns)
        .count()
        .groupBy("sale_id")
        .agg(
            F.sum("count").alias("row_count"),
            version_count.alias("versions"),
            conflicts.alias("differing_columns"),
        )
        .where("versions > 1")
    )


def find_calendar_mismatches(sales: DataFrame) -> DataFrame:
    """Return sales whose stored year, month or quarter does not match the date. Reports group by the stored values."""
    return (
        sales.select("sale_id", "date", "year", "month", "quarter")
        .withColumns(calendar_parts(col("date"), prefix="date_"))
        .where("year != date_year OR month != date_month OR quarter != date_quarter")
        .withColumn("months_late", expr("12 * (year - date_year) + month - date_month"))
    )


def master_data_violations(sales: DataFrame, master: MasterData) -> DataFrame:
    """Return one row per sale and violated `rule`. Null values in a sale never count as violations."""
    enriched_df = (
        sales.transform(
            enrich,
            master.products.withColumnRenamed("drug_class", "listed_class"),
            ["drug_name"],
        )
        .transform(
            enrich,
            master.territories.withColumnRenamed("manager", "listed_manager"),
            ["region"],
        )
        .transform(
            enrich,
            measure(master.roster.selectExpr("rep_name", "region AS listed_region")),
            ["rep_name"],
        )
    )
    rules = {
        "unknown_drug": isnotnull("drug_name") & isnull("listed_class"),
        "wrong_class": col("drug_class") != col("listed_class"),
        "price_out_of_range": outside_range(
            col("unit_price"), col("price_min"), col("price_max")
        ),
        "unknown_region": isnotnull("region") & isnull("listed_manager"),
        "other_manager": col("manager") != col("listed_manager"),
        "unknown_rep": isnotnull("rep_name") & isnull("listed_region"),
        "other_region": col("region") != col("listed_region"),
    }
    violated_rule = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    ).alias("rule")
    return enriched_df.select(
        "sale_id", "date", "drug_name", "region", "rep_name", violated_rule
    ).dropna(subset="rule")


def find_spelling_variants(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return values that differ from a more frequent one only in case or spacing, which splits report totals.

    Each variant includes its `row_count` and its likely canonical spelling, `usual_value`.
    """
    normalized_value = lower(trim(regexp_replace("value", " +", " ")))
    variant_window = Window.partitionBy("column_name", normalized_value).orderBy(
        desc("row_count"), "value"
    )
    return (
        cells(sales, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
        .withColumn("usual_value", first("value").over(variant_window))
        .where("value != usual_value")
    )


def find_missing_months(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Return months with no sales from each region's first month to the table's last. Growth reports skip these gaps.

    `listed` is false for regions absent from the current territories, where missing sales may indicate a closure.
    Sales with a null region are used only to determine the table's last month.
    """
    months = checkpoint(
        sales.selectExpr("region", "year * 12 + month - 1 AS month_no").distinct()
    )
    next_active_month = lead("month_no").over(
        Window.partitionBy("region").orderBy("month_no")
    )
    return (
        months.where(isnotnull("region"))
        .withColumn(
            "following",
            coalesce(next_active_month, global_stat(months, F.max("month_no") + 1)),
        )
        .where("following > month_no + 1")
        .selectExpr(
            "region", "explode(sequence(month_no + 1, following - 1)) AS missing"
        )
        .join(territories.selectExpr("region", "true AS found"), "region", "left")
        .selectExpr(
            "region",
            "int(missing DIV 12) AS year",
            "missing % 12 + 1 AS month",
            "found IS TRUE AS listed",
        )
    )
