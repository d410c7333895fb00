"""DuckDB SQL reference implementations of the profiling and cleaning queries."""

from rxtally.functions.duckdb_sql import (
    clamp,
    fences,
    round_half_even,
    percent,
    to_rupees,
    total,
    union_all,
)
from rxtally.schema import CATEGORY_COLUMNS, SALES_SCHEMA, SALES_COLUMNS

_NULL_CELL_COUNT = " + ".join(f"count(*) - count({name})" for name in SALES_COLUMNS)


def _impute_and_round_sql(source: str) -> str:
    return f"""
        SELECT s.* REPLACE (
            {round_half_even("coalesce(units_sold, u.middle)")} AS units_sold,
            {round_half_even("coalesce(unit_price, p.middle)", 2)} AS unit_price)
        FROM {source} s
        LEFT JOIN unit_medians u ON s.drug_class = u.drug_class
        LEFT JOIN price_medians p ON s.drug_name = p.drug_name"""


def repair_sql(source: str) -> str:
    """Build a query that repairs `source` using the medians and fences defined by `cleaning_ctes`."""
    return f"""
        SELECT * REPLACE ({round_half_even("units_sold * unit_price", 2)} AS revenue)
        FROM (SELECT * REPLACE ({clamp("units_sold", "unit_fences")} AS units_sold)
              FROM ({_impute_and_round_sql(source)}))"""


def cleaning_ctes(raw: str) -> str:
    """Build a WITH clause that cleans `raw` and exposes the result as the `clean` CTE."""
    return f"""
        WITH distinct_sales AS MATERIALIZED (SELECT DISTINCT * FROM {raw}),
        unit_medians AS (SELECT drug_class, {_median_sql("units_sold")} AS middle FROM distinct_sales GROUP BY ALL),
        price_medians AS (SELECT drug_name, {_median_sql("unit_price")} AS middle FROM distinct_sales GROUP BY ALL),
        unit_fences AS MATERIALIZED ({fences("units_sold", f"({_impute_and_round_sql('distinct_sales')})")}),
        clean AS MATERIALIZED ({repair_sql("distinct_sales")})"""


def _median_sql(column: str) -> str:
    return f"(quantile_disc({column}, 0.5) - quantile_disc(-{column}, 0.5)) / 2"


WITH_CLEAN = cleaning_ctes("fact_sales")
CLEAN_SALES = f"{WITH_CLEAN} SELECT * FROM clean"
DEDUPLICATE = "SELECT DISTINCT * FROM fact_sales"

DESCRIBE_TABLE = union_all(
    f"""SELECT '{field.name}' AS column_name, {position} AS column_position,
            '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count, 15 AS column_count,
            count(DISTINCT {field.name}) AS distinct_values
        FROM fact_sales""" for position, field in enumerate(SALES_SCHEMA, 1)
)

DATASET_SUMMARY = f"""
    SELECT count(*) AS total_rows, 15 AS column_count, min(date) AS first_date, max(date) AS last_date,
        coalesce(string_agg(DISTINCT region, ', ' ORDER BY region), '') AS regions,
        coalesce(string_agg(DISTINCT channel, ', ' ORDER BY channel), '') AS channels,
        count(DISTINCT drug_class) AS drug_classes, count(DISTINCT drug_name) AS drugs,
        count(DISTINCT rep_name) AS reps,
        count(*) - count(units_sold) AS missing_units, count(*) - count(unit_price) AS missing_prices,
        {to_rupees(total("counted"))} AS total_revenue, total_revenue / count(counted) AS avg_revenue
    FROM (SELECT *, CASE WHEN units_sold + unit_price IS NOT NULL THEN revenue END AS counted FROM fact_sales)"""

NULL_PROFILE = union_all(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS missing_count,
            {round_half_even("missing_count / count(*) * 100", 2)} AS missing_pct
        FROM fact_sales HAVING missing_count > 0""" for name in SALES_COLUMNS
)

DUPLICATE_COUNT = f"""
    SELECT *, total_rows - distinct_rows AS duplicate_rows
    FROM (SELECT count(*) AS total_rows, (SELECT count(*) FROM ({DEDUPLICATE})) AS distinct_rows FROM fact_sales)"""

IQR_PROFILE = union_all(f"""SELECT '{name}' AS column_name, *,
            (SELECT count(*) FROM fact_sales WHERE {name} NOT BETWEEN lower_fence AND upper_fence) AS outlier_rows
        FROM ({fences(name, "fact_sales")})""" for name in ("units_sold", "revenue"))

VALUE_COUNTS = union_all(
    f"""SELECT '{name}' AS column_name, {name} AS value, count(*) AS row_count,
            {percent("count(*)", "(SELECT count(*) FROM fact_sales)")} AS pct_of_rows
        FROM fact_sales WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in CATEGORY_COLUMNS
)

UNIT_OUTLIERS = f"""
    SELECT s.*, if(units_sold < lower_fence, 'low', 'high') AS side,
        if(units_sold < lower_fence, lower_fence, upper_fence) AS fence
    FROM fact_sales s JOIN ({fences("units_sold", "fact_sales")})
        ON units_sold NOT BETWEEN lower_fence AND upper_fence"""

DRUG_PRICE_PROFILE = f"""
    SELECT drug_name, count(unit_price) AS priced_rows, count(*) - count(unit_price) AS missing_prices,
        min(unit_price) AS min_price, quantile_cont(unit_price, 0.25) AS q1_price, median(unit_price) AS median_price,
        quantile_cont(unit_price, 0.75) AS q3_price, max(unit_price) AS max_price, avg(unit_price) AS mean_price
    FROM ({DEDUPLICATE}) GROUP BY ALL"""

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in SALES_COLUMNS
)
SALE_ID_CONFLICTS = f"""
    SELECT sale_id, count(*) AS row_count, count(DISTINCT s) AS versions,
        concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
    FROM fact_sales s WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING versions > 1"""

CALENDAR_MISMATCHES = """
    SELECT sale_id, date, year, month, quarter, year(date)::INT AS date_year, month(date)::INT AS date_month,
        'Q' || quarter(date) AS date_quarter, 12 * (year - date_year) + month - date_month AS months_late
    FROM fact_sales WHERE (year, month, quarter) != (date_year, date_month, date_quarter)"""

MASTER_DATA_VIOLATIONS = union_all(
    f"SELECT sale_id, date, s.drug_name, s.region, s.rep_name, '{rule}' AS rule FROM fact_sales s {violation_clause}"
    for rule, violation_clause in {
        "unknown_drug": "ANTI JOIN products USING (drug_name) WHERE drug_name IS NOT NULL",
        "wrong_class": "JOIN products p USING (drug_name) WHERE s.drug_class != p.drug_class",
        "price_out_of_range": "JOIN products USING (drug_name) WHERE unit_price NOT BETWEEN price_min AND price_max",
        "unknown_region": "ANTI JOIN territories USING (region) WHERE region IS NOT NULL",
        "other_manager": "JOIN territories t USING (region) WHERE s.manager != t.manager",
        "unknown_rep": "ANTI JOIN roster USING (rep_name) WHERE rep_name IS NOT NULL",
        "other_region": "JOIN roster r USING (rep_name) WHERE s.region != r.region",
    }.items()
)

SPELLING_VARIANTS = f"""
    SELECT column_name, value, row_count,
        first(value) OVER (PARTITION BY column_name, [word FOR word IN split(lower(value), ' ') IF word != '']
            ORDER BY row_count DESC, value) AS usual_value
    FROM ({VALUE_COUNTS}) QUALIFY value != usual_value"""

MISSING_MONTHS = """
    WITH months AS (SELECT DISTINCT region, make_date(year, month, 1) AS opened FROM fact_sales)
    SELECT region, year(day)::INT AS year, month(day)::INT AS month,
        region IN (SELECT region FROM territories) AS listed
    FROM (SELECT region, unnest(generate_series(min(opened), (SELECT max(opened) FROM months), INTERVAL 1 MONTH)) AS day
          FROM months WHERE region IS NOT NULL GROUP BY region
          EXCEPT FROM months)"""

IMPUTE_GROUP_MEDIAN = """
    SELECT * EXCLUDE (units, price) REPLACE (coalesce(units_sold, units) AS units_sold,
            coalesce(unit_price, price) AS unit_price),
        units_sold IS NULL AND units IS NOT NULL AS units_filled,
        unit_price IS NULL AND price IS NOT NULL AS price_filled
    FROM (SELECT *,
            CASE WHEN drug_class IS NOT NULL THEN median(units_sold) OVER (PARTITION BY drug_class) END AS units,
            CASE WHEN drug_name IS NOT NULL THEN median(unit_price) OVER (PARTITION BY drug_name) END AS price
          FROM fact_sales)"""

RECOMPUTE_REVENUE = f"""
    SELECT * REPLACE ({round_half_even("units_sold * unit_price", 2)} AS revenue), revenue AS stored_revenue
    FROM (SELECT * REPLACE ({round_half_even("units_sold")} AS units_sold, {round_half_even("unit_price", 2)} AS unit_price)
          FROM fact_sales)"""

WINSORIZE_IQR = f"""
    WITH unit_fences AS ({fences("units_sold", "fact_sales")}), revenue_fences AS ({fences("revenue", "fact_sales")})
    SELECT * REPLACE ({clamp("units_sold", "unit_fences")} AS units_sold,
        {clamp("revenue", "revenue_fences")} AS revenue)
    FROM fact_sales"""

VALIDATE_CLEAN = f"""{WITH_CLEAN}
    SELECT count(*) AS row_count, (SELECT count(*) FROM fact_sales) - count(*) AS rows_removed,
        {_NULL_CELL_COUNT} AS missing_cells, count(*) - count(sale_id) AS missing_ids,
        count(*) - count(units_sold) AS missing_units, count(*) - count(unit_price) AS missing_prices,
        (SELECT count(sale_id) FROM (SELECT sale_id FROM clean GROUP BY ALL HAVING count(*) > 1)) AS repeated_ids,
        {to_rupees(total("revenue"))} AS total_revenue, total_revenue / count(revenue) AS avg_revenue,
        min(units_sold) AS min_units, max(units_sold) AS max_units, min(date) AS first_date, max(date) AS last_date
    FROM clean"""

CLEANING_AUDIT = WITH_CLEAN + union_all(
    f"""SELECT '{issue}' AS issue, ({count_sql.format("fact_sales")}) AS before_count,
            ({count_sql.format("clean")}) AS after_count"""
    for issue, count_sql in {
        "total_rows": "SELECT count(*) FROM {0}",
        "missing_values": f"SELECT {_NULL_CELL_COUNT} FROM {{0}}",
        "duplicate_rows": "SELECT count(*) - count(DISTINCT s) FROM {0} s",
        "unit_outliers": "SELECT count(*) FROM {0} JOIN unit_fences "
        "ON units_sold NOT BETWEEN lower_fence AND upper_fence",
    }.items()
)

_STAGES = union_all(
    f"SELECT '{stage}' AS stage, year, region, coalesce(revenue, 0) AS revenue FROM {stage}"
    for stage in ("fact_sales", "distinct_sales", "clean")
)
CLEANING_IMPACT = f"""{WITH_CLEAN}
    SELECT year, region, raw_rows, clean_rows, {to_rupees("raw")} AS raw_revenue,
        {to_rupees("raw - kept")} AS duplicate_revenue, {to_rupees("cleaned - kept")} AS repair_revenue,
        {to_rupees("cleaned")} AS clean_revenue
    FROM (SELECT year, region, count(*) FILTER (stage = 'fact_sales') AS raw_rows,
            count(*) FILTER (stage = 'clean') AS clean_rows,
            {total("revenue")} FILTER (stage = 'fact_sales') AS raw,
            {total("revenue")} FILTER (stage = 'distinct_sales') AS kept,
            {total("revenue")} FILTER (stage = 'clean') AS cleaned
          FROM ({_STAGES}) GROUP BY ALL)"""

_REFERENCE_TABLES = {
    "drug_name": "products",
    "region": "territories",
    "channel": "(SELECT unnest(['Hospital', 'Pharmacy']) AS channel)",
    "rep_name": "roster",
}
_CONFORMED_VALUES = ", ".join(
    f"""coalesce((SELECT if(count(*) = 1, min(l.{name}), NULL) FROM {reference_table} l
        WHERE upper(trim(l.{name}, ' ')) = upper(trim(s.{name}, ' '))), s.{name}) AS {name}"""
    for name, reference_table in _REFERENCE_TABLES.items()
)
_CHANGED_COLUMNS = ", ".join(
    f"if({name} IS DISTINCT FROM booked.{name}, '{name}', NULL)"
    for name in SALES_COLUMNS
)
_UNMATCHED_COLUMNS = ", ".join(
    f"if({name} IS NOT NULL AND {name} NOT IN (SELECT l.{name} FROM {reference_table} l), '{name}', NULL)"
    for name, reference_table in _REFERENCE_TABLES.items()
)
CONFORM_SALES = f"""
    SELECT * EXCLUDE (booked), concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
        concat_ws(',', {_UNMATCHED_COLUMNS}) AS unlisted_columns
    FROM (SELECT r.* REPLACE (coalesce(p.drug_class, r.drug_class) AS drug_class)
          FROM (SELECT * REPLACE ({_CONFORMED_VALUES}), s AS booked FROM fact_sales s) r
          LEFT JOIN products p USING (drug_name))"""

LATEST_FEED_MESSAGES = """
    SELECT * EXCLUDE (sent_at, voided) FROM sales_feed
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY sent_at DESC, message_id DESC) = 1 AND NOT voided"""

_DRIFT_VALUES = union_all(
    f"SELECT '{name}' AS column_name, {by} AS group_name, {name} AS value, {is_history} AS booked FROM ({source_sql})"
    for name, by in (("units_sold", "drug_class"), ("unit_price", "drug_name"))
    for source_sql, is_history in ((DEDUPLICATE, True), (LATEST_FEED_MESSAGES, False))
)
FEED_DRIFT = f"""
    SELECT column_name, group_name, count(old) AS history_values, count(new) AS feed_values,
        median(old) AS history_median, median(new) AS feed_median, max(gap) AS distance,
        distance > 1.63 * sqrt(1 / history_values + 1 / feed_values) AS drifted
    FROM (SELECT *, abs(count(old) OVER so_far / nullif(count(old) OVER whole, 0)
              - count(new) OVER so_far / nullif(count(new) OVER whole, 0)) AS gap
          FROM (SELECT *, if(booked, value, NULL) AS old, if(booked, NULL, value) AS new FROM ({_DRIFT_VALUES}))
          WINDOW whole AS (PARTITION BY column_name, group_name),
              so_far AS (PARTITION BY column_name, group_name ORDER BY value))
    WHERE group_name IS NOT NULL GROUP BY column_name, group_name"""
