"""Schemas for the sales tables and column groups shared across jobs."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALES_SCHEMA = (
    StructType()
    .add("sale_id", "string")
    .add("date", "date")
    .add("year", "integer")
    .add("month", "integer")
    .add("quarter", "string")
    .add("drug_name", "string")
    .add("drug_class", "string")
    .add("region", "string")
    .add("channel", "string")
    .add("rep_name", "string")
    .add("manager", "string")
    .add("units_sold", "double")
    .add("unit_price", "double")
    .add("revenue", "double")
    .add("target_revenue", "double")
)

SALES_COLUMNS = tuple(SALES_SCHEMA.names)
CATEGORY_COLUMNS = (
    "drug_name",
    "drug_class",
    "region",
    "channel",
    "rep_name",
    "manager",
)
MEASURE_COLUMNS = ("units_sold", "unit_price", "revenue", "target_revenue")

# Each order entry message contains a full snapshot of the sale at the time it was sent.
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("voided", BooleanType()),
        *SALES_SCHEMA,
    ]
)
MESSAGE_SALES_SCHEMA = StructType([FEED_SCHEMA["message_id"], *SALES_SCHEMA])

# Delivered CSV files, archived as one row per line.
CSV_LINES_SCHEMA = (
    StructType()
    .add("line_id", "long")
    .add("file_name", "string")
    .add("line_text", "string")
)

# Planned orders, before any demand factor is applied.
VOLUMES_SCHEMA = (
    StructType()
    .add("volume_id", "long")
    .add("date", "date")
    .add("drug_name", "string")
    .add("region", "string")
    .add("rep_name", "string")
    .add("base_units", "double")
    .add("unit_price", "double")
)

PRODUCTS_SCHEMA = (
    StructType()
    .add("drug_name", "string")
    .add("drug_class", "string")
    .add("price_min", "double")
    .add("price_max", "double")
)
TERRITORIES_SCHEMA = (
    StructType()
    .add("region", "string")
    .add("manager", "string")
    .add("factor", "double")
)
ROSTER_SCHEMA = (
    StructType()
    .add("rep_name", "string")
    .add("region", "string")
    .add("list_position", "long")
)
SEASON_FACTORS_SCHEMA = (
    StructType()
    .add("drug_class", "string")
    .add("month", "integer")
    .add("factor", "double")
)
GROWTH_FACTORS_SCHEMA = StructType().add("year", "long").add("factor", "double")

# History of rep assignments to regions. `end_date` is null while an assignment is active.
POSTINGS_SCHEMA = (
    StructType()
    .add("posting_id", "long")
    .add("rep_name", "string")
    .add("region", "string")
    .add("start_date", "date")
    .add("end_date", "date")
)
# Annual spend per hospital or pharmacy on comparable drugs, across all manufacturers.
ACCOUNTS_SCHEMA = (
    StructType()
    .add("account_id", "long")
    .add("region", "string")
    .add("potential_revenue", "double")
)

TABLE_SCHEMAS = {
    "fact_sales": SALES_SCHEMA,
    "sales_feed": FEED_SCHEMA,
    "sales_csv_lines": CSV_LINES_SCHEMA,
    "base_volumes": VOLUMES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "territories": TERRITORIES_SCHEMA,
    "roster": ROSTER_SCHEMA,
    "season_factors": SEASON_FACTORS_SCHEMA,
    "growth_factors": GROWTH_FACTORS_SCHEMA,
    "rep_postings": POSTINGS_SCHEMA,
    "market_potential": ACCOUNTS_SCHEMA,
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the columns of `schema` that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark interprets it literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_string_literal(text: str) -> str:
    """Return `text` as a SQL string literal. Braces are also escaped to prevent `${...}` variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def to_sql_literal(text: str, data_type: DataType) -> str:
    """Build a SQL expression of type `data_type` from Spark's string representation of a value."""
    return (
        to_sql_string_literal(text)
        if data_type == StringType()
        else f"CAST({to_sql_string_literal(text)} AS {data_type.simpleString()})"
    )
