"""DuckDB SQL equivalents of each streaming job's output after all available input has been processed."""

from rxtally.functions.duckdb_sql import fences, percent, to_rupees, status, total
from rxtally.quality.duckdb_sql import LATEST_FEED_MESSAGES, WITH_CLEAN, repair_sql
from rxtally.sources.duckdb_sql import DELIVERED_SALES

STREAM_INGEST_CSV = f"SELECT DISTINCT * FROM ({DELIVERED_SALES})"

STREAM_UPSERT_SALES = LATEST_FEED_MESSAGES

STREAM_CLEAN_FEED = WITH_CLEAN + repair_sql(
    "(SELECT DISTINCT * EXCLUDE (sent_at, voided) FROM sales_feed WHERE NOT voided)"
)

STREAM_MONTHLY_REVENUE = f"""
    SELECT year, month, region, count(*) AS transactions, coalesce({to_rupees(total("revenue"))}, 0) AS monthly_revenue
    FROM ({LATEST_FEED_MESSAGES}) GROUP BY ALL"""

STREAM_REP_STATUS = f"""
    SELECT rep_name, region, {to_rupees("amount")} AS actual_revenue, {to_rupees("goal")} AS target_revenue,
        {percent("amount", "goal", 1)} AS achievement_pct, {status("achievement_pct")} AS performance_status
    FROM (SELECT rep_name, region, coalesce({total("revenue")}, 0) AS amount,
              coalesce({total("target_revenue")}, 0) AS goal
          FROM ({LATEST_FEED_MESSAGES}) GROUP BY ALL)"""

STREAM_QUALITY_MONITOR = f"""
    SELECT sent_at::DATE AS sent_date, count(DISTINCT message_id) AS messages, count(*) - messages AS redeliveries,
        count(DISTINCT message_id) FILTER (units_sold IS NULL) AS missing_units,
        count(DISTINCT message_id) FILTER (unit_price IS NULL) AS missing_prices,
        count(DISTINCT message_id) FILTER (iqr IS NOT NULL) AS unit_outliers
    FROM sales_feed LEFT JOIN ({fences("units_sold", "fact_sales")})
        ON units_sold NOT BETWEEN lower_fence AND upper_fence
    GROUP BY sent_date"""
