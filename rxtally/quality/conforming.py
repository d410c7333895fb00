"""Standardize spellings and drug classes against master data, so that name variants do not split report totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collate,
    collect_set,
    count,
    explode,
    find_in_set,
    isnotnull,
    length,
    lit,
    octet_length,
    size,
    struct,
    trim,
    upper,
    when,
)

from rxtally.functions.labels import concat_matching_labels
from rxtally.operators.joins import enrich
from rxtally.operators.sizing import measure
from rxtally.rules.assignment import CHANNEL_SHARES
from rxtally.schema import SALES_COLUMNS
from rxtally.sources.master_data import MasterData

CONFORMED_COLUMNS = ("drug_name", "region", "channel", "rep_name")


def conform_sales(sales: DataFrame, master: MasterData) -> DataFrame:
    """Replace names with their canonical spelling and set each known drug's class from the master data.

    Names are matched after trimming and uppercasing. Unmatched and ambiguous names are left unchanged.
    `changed_columns` lists the corrected columns, and `unlisted_columns` those that still have no exact match.
    A sale's region and manager are historical facts and are never reassigned. Drop the two added columns before
    cleaning, so that rows made identical by conforming are treated as duplicates.
    """
    channels = sales.sparkSession.range(1).select(
        explode(lit(list(CHANNEL_SHARES))).alias("channel")
    )
    reference_tables = dict(
        zip(
            CONFORMED_COLUMNS,
            (master.products, master.territories, channels, master.roster),
        )
    )
    df = sales.withColumn("_booked", struct(*CONFORMED_COLUMNS, "drug_class"))
    for column, reference_df in reference_tables.items():
        join_key = _match_key(col(column))
        lookup = measure(
            reference_df.groupBy(join_key.alias("_key")).agg(
                collect_set(column).alias("_spellings")
            )
        )
        has_unique_match = size("_spellings") == 1
        is_matched = has_unique_match | array_contains("_spellings", col(column))
        updates = {
            column: when(has_unique_match, col("_spellings")[0]).otherwise(col(column)),
            f"_unlisted_{column}": isnotnull(column) & ~is_matched.eqNullSafe(True),
        }
        df = (
            enrich(df.withColumn("_key", join_key), lookup, ["_key"])
            .withColumns(updates)
            .drop("_key", "_spellings")
        )
    drug_classes = master.products.select(
        "drug_name", col("drug_class").alias("_class")
    )
    df = enrich(df, drug_classes, ["drug_name"]).withColumn(
        "drug_class", coalesce("_class", "drug_class")
    )
    tracked_columns = [
        name for name in SALES_COLUMNS if name in (*CONFORMED_COLUMNS, "drug_class")
    ]
    changed = concat_matching_labels(
        {name: ~col(name).eqNullSafe(col("_booked")[name]) for name in tracked_columns}
    )
    unmatched = concat_matching_labels(
        {name: col(f"_unlisted_{name}") for name in CONFORMED_COLUMNS}
    )
    return df.select(
        *SALES_COLUMNS,
        changed.alias("changed_columns"),
        unmatched.alias("unlisted_columns"),
    )


def unlisted_names(conformed_df: DataFrame) -> DataFrame:
    """Return names missing from the master data, with their column and row count, to be added or mapped manually."""
    return (
        conformed_df.where(col("unlisted_columns") != "")
        .unpivot("unlisted_columns", list(CONFORMED_COLUMNS), "column_name", "name")
        .where(find_in_set("column_name", "unlisted_columns") > 0)
        .groupBy("column_name", "name")
        .agg(count("*").alias("row_count"))
    )


def _match_key(name: Column) -> Column:
    """Build a trimmed, Unicode-uppercased join key. Non-ASCII text needs an explicit collation to ignore the locale."""
    trimmed = trim(name)
    unicode_upper = collate(upper(collate(trimmed, "UNICODE")), "UTF8_BINARY")
    return (
        when(length(name) == octet_length(name), upper(trimmed))
        .otherwise(unicode_upper)
        .cast("binary")
    )
