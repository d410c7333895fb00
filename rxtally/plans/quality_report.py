"""Data quality report for a run: the load summary, raw data profile and post-cleaning checks.

The report is a single query that computes the table-level metrics of all sections in one scan per table. Other shared
intermediate results, the duplicate ids and distinct labels, are computed once and materialized.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct
from pyspark.sql.types import NumericType

from rxtally.operators.distinct import count_copies, count_distinct_ids
from rxtally.operators.joins import global_stat
from rxtally.operators.quantiles import Fences
from rxtally.operators.sizing import store_columnar
from rxtally.quality import audits, profiling
from rxtally.reports import periods, regions
from rxtally.schema import CATEGORY_COLUMNS
from rxtally.session import run_concurrently

QUALITY_REPORT_TABLE = "quality_report"
_LABEL_COLUMNS = ("quarter", *CATEGORY_COLUMNS)


class Section(NamedTuple):
    """A report section: a function that computes its metrics, and the key column if the result has multiple rows."""

    compute: Callable[[], DataFrame]
    key: str | None = None


def build_raw_sections(
    raw_df: DataFrame, row_count: int | None = None
) -> dict[str, Section]:
    """Build the load summary and profiling sections for the raw table. Pass `row_count` if it is known."""
    duplicates_df, labels_df = run_concurrently(
        raw_df.sparkSession,
        lambda: store_columnar(count_copies(raw_df, "sale_id", row_count)),
        lambda: store_columnar(profiling.cells(raw_df, _LABEL_COLUMNS).distinct()),
    )
    distinct_counts = {
        name: global_stat(labels_df, count_if(col("column_name") == name))
        for name in _LABEL_COLUMNS
    }
    distinct_counts["sale_id"] = count_distinct_ids(raw_df, "sale_id", duplicates_df)
    return {
        "load_raw_sales": Section(
            partial(profiling.dataset_summary, raw_df, labels_df)
        ),
        "describe_table": Section(
            partial(profiling.describe_table, raw_df, distinct_counts), "column_name"
        ),
        "null_profile": Section(partial(profiling.null_profile, raw_df), "column_name"),
        "duplicate_count": Section(
            partial(profiling.duplicate_count, raw_df, duplicates_df)
        ),
        "iqr_profile": Section(
            partial(profiling.iqr_profile, raw_df, ["units_sold", "revenue"]),
            "column_name",
        ),
    }


def build_clean_sections(
    raw_df: DataFrame,
    clean_df: DataFrame,
    unit_fences: Fences,
    row_count: int | None = None,
) -> dict[str, Section]:
    """Build the sections for the clean table: validation, control totals, and counts before and after cleaning.

    Pass the clean table's `row_count` if it is known.
    """
    duplicates_df = store_columnar(count_copies(clean_df, "sale_id", row_count))
    return {
        "validate_clean": Section(
            partial(audits.validate_clean, raw_df, clean_df, duplicates_df)
        ),
        "transactions_by_year": Section(
            partial(periods.transactions_by_year, clean_df), "year"
        ),
        "region_revenue_labels": Section(
            partial(regions.region_revenue_labels, clean_df), "region"
        ),
        "cleaning_audit": Section(
            partial(
                audits.cleaning_audit, raw_df, clean_df, unit_fences, duplicates_df
            ),
            "issue",
        ),
    }


def quality_report(spark: SparkSession, sections: Mapping[str, Section]) -> DataFrame:
    """Return one row per metric, with `section`, `subject`, `measure` and either `number_value` or `text_value`."""
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(_unpivot_section_metrics, *item) for item in sections.items())
        ),
    )


def _unpivot_section_metrics(name: str, section: Section) -> DataFrame:
    section_df, metrics = section.compute(), []
    for field in section_df.schema:
        if field.name != section.key:
            value, null_value = col(field.name), lit(None)
            number, text = (
                (value, null_value)
                if isinstance(field.dataType, NumericType)
                else (null_value, value)
            )
            values = number.cast("double").alias("number_value"), text.cast(
                "string"
            ).alias("text_value")
            metrics.append(struct(lit(field.name).alias("measure"), *values))
    subject = (col(section.key) if section.key else lit(None)).cast("string")
    return section_df.select(
        lit(name).alias("section"), subject.alias("subject"), inline(array(*metrics))
    )
