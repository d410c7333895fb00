"""Recurring job that merges booked sales, CSV deliveries and the feed, cleans the result and republishes reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct

from rxtally.operators.joins import join_sparse
from rxtally.operators.sizing import measure, store_columnar
from rxtally.plans.analysis import build_sql_reports
from rxtally.plans.loading import CLEAN_TABLE
from rxtally.quality.cleaning import clean_sales
from rxtally.schema import SALES_COLUMNS
from rxtally.session import run_concurrently
from rxtally.sources import deliveries
from rxtally.sources.warehouse import Warehouse

MERGED_TABLE = "consolidated_sales"


def merge_sources(
    booked_df: DataFrame, delivered_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Merge the three sources into the current raw sales, tagging each row with its `source`.

    `delivered_df` has the sales columns and `line_id`. For each `sale_id`, the latest feed message takes precedence
    (deleting the sale if voided), then the last delivered line, then all booked rows. Rows with a null id are kept,
    but delivered ones are deduplicated and count as booked if they match a booked row.
    Only the deliveries and the feed are aggregated; booked sales are just anti-joined on the updated ids.
    """
    has_id = isnotnull("sale_id")
    columns = [*SALES_COLUMNS, "source"]
    lines_df = delivered_df.where(has_id).withColumns(
        {"source": lit("delivery"), "voided": lit(False)}
    )
    updates_df = lines_df.unionByName(
        feed_df.withColumn("source", lit("feed")), allowMissingColumns=True
    )
    # Delivered lines have a null `sent_at`, which sorts first, so feed messages always take precedence.
    latest_update = max_by(
        struct(*columns, "voided"), struct("sent_at", "message_id", "line_id")
    )
    latest_df = store_columnar(
        updates_df.groupBy("sale_id")
        .agg(latest_update.alias("update"))
        .select("update.*")
    )
    unchanged_df = join_sparse(
        booked_df, measure(latest_df.select("sale_id")), ["sale_id"], "anti"
    )
    null_id_df = (
        delivered_df.where(~has_id)
        .select(*SALES_COLUMNS)
        .subtract(booked_df.where(~has_id).select(*SALES_COLUMNS))
    )
    return (
        unchanged_df.select(*SALES_COLUMNS, lit("booked").alias("source"))
        .union(null_id_df.withColumn("source", lit("delivery")))
        .union(latest_df.where("NOT voided").select(*columns))
    )


def consolidate(
    warehouse: Warehouse, booked_df: DataFrame, lines_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Overwrite the merged table, the clean table and the five reports, and return the stored clean table.

    `lines_df` (`line_id`, `file_name`, `line_text`) and `feed_df` must contain all data received so far, since any new
    record can shift the medians and outlier fences. Rejected lines go to the quarantine folder. A failed run leaves
    the last good tables in place. An amount that overflows the money type fails the reports until a later line or
    message corrects it.
    """
    validated_df = store_columnar(deliveries.validate_lines(lines_df))
    delivered_df = validated_df.where(col("verdict") == deliveries.ACCEPTED).select(
        "line_id", *SALES_COLUMNS
    )
    run_concurrently(
        warehouse.spark,
        lambda: deliveries.quarantine(
            validated_df, warehouse.path(deliveries.QUARANTINE)
        ),
        lambda: warehouse.save(
            MERGED_TABLE, merge_sources(booked_df, delivered_df, feed_df)
        ),
    )
    warehouse.save(CLEAN_TABLE, clean_sales(warehouse.table(MERGED_TABLE)))
    warehouse.save_all(build_sql_reports(warehouse))
    return warehouse.table(CLEAN_TABLE)
