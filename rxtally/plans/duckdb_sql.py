"""DuckDB reference queries that define the expected results of the end-to-end jobs."""

from rxtally.functions.duckdb_sql import to_rupees, total, union_all
from rxtally.quality import duckdb_sql as quality
from rxtally.quality.duckdb_sql import (
    CLEAN_SALES,
    DATASET_SUMMARY,
    LATEST_FEED_MESSAGES,
    cleaning_ctes,
)
from rxtally.reports import duckdb_sql as reports
from rxtally.schema import SALES_COLUMNS
from rxtally.sources.duckdb_sql import DELIVERED_SALES, VALIDATED_LINES, READ_SALES_CSV

LOAD_RAW_SALES = DATASET_SUMMARY

LAYOUT_TABLE = f"""
    SELECT year, quarter, region, channel, count(*) AS row_count, {to_rupees(total("revenue"))} AS total_revenue
    FROM fact_sales GROUP BY ALL"""

LOOKUP_SALES = """
    SELECT 'drug_name' AS lookup_column, * FROM fact_sales WHERE drug_name IN (
        SELECT drug_name FROM products QUALIFY rank() OVER (PARTITION BY drug_class ORDER BY price_max DESC) = 1)
    UNION ALL SELECT 'rep_name', * FROM fact_sales WHERE rep_name IN (
        SELECT rep_name FROM roster QUALIFY rank() OVER (PARTITION BY region ORDER BY list_position) = 1)"""

CLEAN_CSV_DELIVERIES = cleaning_ctes(f"({DELIVERED_SALES})") + " SELECT * FROM clean"

RUN_SQL_REPORTS = f"""
    WITH regions AS MATERIALIZED ({reports.REGION_EXTREMES}), reps AS MATERIALIZED ({reports.REP_EXTREMES}),
    growth AS MATERIALIZED ({reports.GROWTH_SUMMARY})""" + union_all(
    f"SELECT '{headline}' AS headline, max({subject})::VARCHAR AS subject, max({metric}) AS figure FROM {source}"
    for headline, subject, metric, source in [
        ("top_region", "region", "total_revenue", "regions WHERE extreme = 'top'"),
        (
            "weakest_region",
            "region",
            "total_revenue",
            "regions WHERE extreme = 'weakest'",
        ),
        ("leading_drug", "drug_name", "total_revenue", f"({reports.LEADING_DRUG})"),
        ("average_growth", "NULL", "avg_mom_growth_pct", "growth"),
        (
            "best_month",
            "printf('%04d-%02d', best_year, best_month)",
            "best_growth_pct",
            "growth",
        ),
        (
            "worst_month",
            "printf('%04d-%02d', worst_year, worst_month)",
            "worst_growth_pct",
            "growth",
        ),
        ("best_rep", "rep_name", "achievement_pct", "reps WHERE extreme = 'best'"),
        ("worst_rep", "rep_name", "achievement_pct", "reps WHERE extreme = 'worst'"),
        (
            "latest_year",
            "year",
            "yoy_growth_pct",
            f"({reports.YEARLY_GROWTH} ORDER BY year DESC LIMIT 1)",
        ),
    ]
)

EXPORT_CHART_TABLES = union_all(
    f"SELECT '{chart}' AS chart, {series}::VARCHAR AS series, {label}::VARCHAR AS label, {value} AS value FROM ({query})"
    for chart, series, label, value, query in [
        (
            "region_vs_average",
            "NULL",
            "region",
            "revenue_millions",
            reports.REGION_VS_AVERAGE,
        ),
        (
            "monthly_trend",
            "year",
            "month_name",
            "revenue_millions",
            reports.MONTHLY_TREND,
        ),
        (
            "top_drugs_overall",
            "drug_class",
            "drug_name",
            "revenue_millions",
            reports.TOP_DRUGS_OVERALL,
        ),
        ("class_share", "NULL", "drug_class", "share_pct", reports.CLASS_SHARE),
        (
            "rep_achievement",
            "region",
            "rep_name",
            "achievement_pct",
            reports.REP_ACHIEVEMENT,
        ),
        (
            "yearly_growth",
            "'revenue'",
            "year",
            "total_revenue / 1e6",
            reports.YEARLY_GROWTH,
        ),
        ("yearly_growth", "'growth'", "year", "yoy_growth_pct", reports.YEARLY_GROWTH),
    ]
)

RUN_ALL_PHASES = union_all(
    f"""SELECT '{phase}' AS phase, '{name}' AS output_name, count(*) AS row_count,
            {to_rupees(total(control_column))} AS control_total
        FROM ({query})"""
    for phase, name, control_column, query in [
        ("load", "fact_sales", "revenue", "FROM fact_sales"),
        ("clean", "clean_sales", "revenue", CLEAN_SALES),
        ("reports", "region_sales", "total_revenue", reports.REGION_SALES),
        ("reports", "top_drugs", "total_revenue", reports.TOP_DRUGS),
        ("reports", "monthly_growth", "monthly_revenue", reports.MONTHLY_GROWTH),
        ("reports", "rep_performance", "actual_revenue", reports.REP_PERFORMANCE),
        (
            "reports",
            "quarterly_summary",
            "quarterly_revenue",
            reports.QUARTERLY_SUMMARY,
        ),
        ("charts", "region_vs_average", "total_revenue", reports.REGION_VS_AVERAGE),
        ("charts", "monthly_trend", "total_revenue", reports.MONTHLY_TREND),
        ("charts", "top_drugs_overall", "total_revenue", reports.TOP_DRUGS_OVERALL),
        ("charts", "class_share", "total_revenue", reports.CLASS_SHARE),
        ("charts", "rep_achievement", "actual_revenue", reports.REP_ACHIEVEMENT),
        ("charts", "yearly_growth", "total_revenue", reports.YEARLY_GROWTH),
    ]
)

BUILD_STAR_SCHEMA = """
    SELECT *, dense_rank() OVER (ORDER BY drug_name NULLS FIRST, drug_class NULLS FIRST) AS product_key,
        dense_rank() OVER (ORDER BY rep_name NULLS FIRST, manager NULLS FIRST, region NULLS FIRST) AS rep_key
    FROM fact_sales"""

APPEND_DELIVERIES = f"""
    SELECT *, NULL::VARCHAR AS source_file FROM fact_sales
    UNION ALL SELECT * EXCLUDE (file_name), file_name FROM ({READ_SALES_CSV})"""

RECONCILE_DELIVERIES = f"""
    WITH delivered AS MATERIALIZED (SELECT DISTINCT * FROM ({DELIVERED_SALES}) WHERE sale_id IS NOT NULL),
    booked AS (SELECT sale_id, count(DISTINCT s) AS versions FROM fact_sales s GROUP BY ALL),
    unmatched AS (FROM delivered EXCEPT FROM fact_sales)
    SELECT sale_id, count(*) AS delivered_versions, coalesce(versions, 0) AS stored_versions,
        CASE WHEN versions IS NULL THEN 'new' WHEN sale_id IN (SELECT sale_id FROM unmatched) THEN 'changed'
             ELSE 'same' END AS status
    FROM delivered LEFT JOIN booked USING (sale_id) GROUP BY sale_id, versions"""

UPSERT_SALES = f"""
    SELECT * FROM fact_sales ANTI JOIN sales_feed USING (sale_id)
    UNION ALL SELECT * EXCLUDE (message_id) FROM ({LATEST_FEED_MESSAGES})"""

REFRESH_MONTHLY_TOTALS = f"""
    SELECT year, month, region, count(*) FILTER (was) AS rows_before, count(*) FILTER (NOT was) AS rows_after,
        coalesce({to_rupees(total("revenue") + " FILTER (was)")}, 0) AS revenue_before,
        coalesce({to_rupees(total("revenue") + " FILTER (NOT was)")}, 0) AS revenue_after,
        rows_before != rows_after OR revenue_before != revenue_after AS restated
    FROM (SELECT true AS was, * FROM fact_sales UNION ALL SELECT false, * FROM ({UPSERT_SALES}))
    GROUP BY year, month, region"""

_QUALITY_METRICS = union_all(
    f"""SELECT '{section}' AS section, subject, measure, figure
        FROM (SELECT {key}::VARCHAR AS subject, COLUMNS(*)::VARCHAR FROM ({query}))
        UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (subject)))) WHERE measure != '{key}'"""
    for section, key, query in [
        ("load_raw_sales", "NULL", DATASET_SUMMARY),
        ("describe_table", "column_name", quality.DESCRIBE_TABLE),
        ("null_profile", "column_name", quality.NULL_PROFILE),
        ("duplicate_count", "NULL", quality.DUPLICATE_COUNT),
        ("iqr_profile", "column_name", quality.IQR_PROFILE),
        ("validate_clean", "NULL", quality.VALIDATE_CLEAN),
        ("transactions_by_year", "year", reports.TRANSACTIONS_BY_YEAR),
        ("region_revenue_labels", "region", reports.REGION_REVENUE_LABELS),
        ("cleaning_audit", "issue", quality.CLEANING_AUDIT),
    ]
)
RUN_QUALITY_REPORT = f"""
    SELECT section, subject, measure, if(is_text, NULL, figure)::DOUBLE AS number_value,
        if(is_text, figure, NULL) AS text_value
    FROM (SELECT *, measure SIMILAR TO '.*_date|regions|channels|data_type|revenue_label' AS is_text
          FROM ({_QUALITY_METRICS}))"""

RUN_USER_SQL = f"""
    SELECT rep_name, count(*) AS large_sales, {to_rupees(total("revenue"))} AS large_revenue,
        (SELECT count(*) FROM fact_sales raw WHERE raw.rep_name = sales.rep_name) AS raw_rows
    FROM ({CLEAN_SALES}) sales WHERE revenue > 10000 AND rep_name IS NOT NULL
    GROUP BY rep_name HAVING large_revenue > 1000000"""

_COLUMNS = ", ".join(SALES_COLUMNS)
_MERGED_SALES = f"""(
    WITH lines AS MATERIALIZED (FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted')
    SELECT {_COLUMNS}, 'feed' AS source FROM ({LATEST_FEED_MESSAGES})
    UNION ALL SELECT {_COLUMNS}, 'delivery' FROM lines ANTI JOIN sales_feed USING (sale_id)
        QUALIFY sale_id IS NOT NULL AND line_id = max(line_id) OVER (PARTITION BY sale_id)
    UNION ALL SELECT *, 'delivery' FROM (SELECT {_COLUMNS} FROM lines WHERE sale_id IS NULL EXCEPT FROM fact_sales)
    UNION ALL SELECT *, 'booked' FROM fact_sales
        ANTI JOIN sales_feed USING (sale_id) ANTI JOIN lines USING (sale_id))"""
CONSOLIDATE_SALES = cleaning_ctes(_MERGED_SALES) + " SELECT * FROM clean"

SALE_HISTORY = f"""
    WITH counting AS (
        FROM sales_feed QUALIFY row_number() OVER (PARTITION BY sale_id, sent_at ORDER BY message_id DESC) = 1),
    versions AS (
        SELECT {_COLUMNS}, message_id, sent_at AS valid_from FROM counting WHERE NOT voided
        UNION ALL SELECT *, NULL, NULL FROM fact_sales)
    SELECT v.*, m.sent_at AS valid_to,
        CASE WHEN m.voided THEN 'withdrawal' WHEN NOT m.voided THEN 'correction' END AS ended_by
    FROM versions v
    ASOF LEFT JOIN counting m ON m.sale_id = v.sale_id AND m.sent_at > coalesce(v.valid_from, TIMESTAMP '0001-01-01')"""
