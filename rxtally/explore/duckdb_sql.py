"""DuckDB SQL reference implementations of the exploratory queries."""

from rxtally.functions.duckdb_sql import (
    round_half_even,
    to_paise,
    percent,
    rounded_quotient,
    to_rupees,
    status,
    total,
    union_all,
)
from rxtally.quality.duckdb_sql import CLEAN_SALES
from rxtally.reports.duckdb_sql import REP_PERFORMANCE
from rxtally.rules.duckdb_sql import ASSIGN_TIERS
from rxtally.schema import MEASURE_COLUMNS, TABLE_SCHEMAS
from rxtally.sources.duckdb_sql import (
    DELIVERED_SALES,
    VALIDATED_LINES,
    csv_round_trip_sql,
    number,
)

_SALES_WITH_LIST_PRICES = "fact_sales LEFT JOIN products USING (drug_name)"
_DELIVERED_RECORDS = f"({VALIDATED_LINES}) WHERE len(fields) = 15 AND NOT skipped"


def _revenue_by(group_cols: str) -> str:
    return f"""(SELECT {group_cols}, {total("revenue")} AS amount, {to_rupees("amount")} AS revenue FROM fact_sales
        GROUP BY {group_cols})"""


TARGET_GAPS = f"""
    SELECT sale_id, rep_name, revenue AS actual, {to_rupees(to_paise("revenue") + " - " + to_paise("target_revenue"))} AS gap
    FROM fact_sales"""
RETURNED_SALES = "SELECT * FROM fact_sales WHERE units_sold <= 0"
COMPLETE_SALES = (
    "SELECT * FROM fact_sales WHERE units_sold IS NOT NULL AND unit_price IS NOT NULL"
)
OFF_LIST_PRICES = f"""
    SELECT sale_id, drug_name, unit_price, price_min, price_max FROM {_SALES_WITH_LIST_PRICES}
    WHERE unit_price NOT BETWEEN price_min AND price_max"""
PRICES_WITHIN_LIST = f"""
    SELECT sale_id, unit_price,
        CASE WHEN unit_price IS NOT NULL THEN least(greatest(unit_price, price_min), price_max) END AS allowed_price
    FROM {_SALES_WITH_LIST_PRICES}"""
FRACTIONAL_UNITS = """
    SELECT sale_id, units_sold, trunc(units_sold)::BIGINT AS whole_units FROM fact_sales WHERE units_sold % 1 != 0"""
OVERPRECISE_PRICES = f"""
    SELECT sale_id, unit_price, {round_half_even("unit_price", 2)} AS rounded FROM fact_sales WHERE rounded != unit_price"""
IMPLIED_PRICES = f"""
    SELECT sale_id, unit_price,
        CASE WHEN unit_price IS NULL THEN {round_half_even("revenue / nullif(units_sold, 0)", 2)} END AS implied_price
    FROM fact_sales"""
SALE_ACHIEVEMENTS = f"""
    SELECT sale_id, region, {percent(to_paise("revenue"), to_paise("target_revenue"), 1)} AS achievement_pct
    FROM fact_sales"""
SALES_PER_STATUS = f"""
    SELECT region, {status("achievement_pct")} AS performance_status, count(*) AS sales
    FROM ({SALE_ACHIEVEMENTS}) GROUP BY ALL"""
CURRENT_MANAGERS = """
    SELECT sale_id, region, s.manager, t.manager AS current_manager
    FROM fact_sales s LEFT JOIN territories t USING (region)"""
SEASONALLY_ADJUSTED_UNITS = """
    SELECT sale_id, drug_class, month, units_sold, factor, units_sold / nullif(factor, 0) AS adjusted_units
    FROM fact_sales LEFT JOIN season_factors USING (drug_class, month)"""
DAYS_SINCE_LAUNCH = """
    SELECT sale_id, drug_name, date, min(date) OVER (PARTITION BY drug_name) AS launch_date,
        (date - launch_date)::INT AS days_on_market
    FROM fact_sales"""
SALES_AGAINST_AVERAGE = f"""
    SELECT sale_id, revenue, {percent("revenue", "avg(revenue) OVER ()")} AS pct_of_average FROM fact_sales"""
LATE_BOOKINGS = """
    SELECT sale_id, date, make_date(year, month, 1) - 1 AS missed_close, (missed_close - date + 1)::INT AS days_late
    FROM fact_sales WHERE missed_close >= date"""
SALES_LEDGER = "SELECT * FROM fact_sales ORDER BY region, revenue DESC"
SALES_WITH_TEXT_DATES = "SELECT * REPLACE (date::VARCHAR AS date) FROM fact_sales"
BOOKED_AND_DELIVERED = f"SELECT * FROM fact_sales UNION ALL {DELIVERED_SALES}"
UNREADABLE_DATES = f"""
    SELECT fields[2] AS text, count(*) AS count FROM {_DELIVERED_RECORDS} AND text IS NOT NULL AND date IS NULL GROUP BY ALL"""
UNREADABLE_NUMBERS = f"""
    SELECT column_name, text, count(*) AS count
    FROM (SELECT unnest({list(MEASURE_COLUMNS)}) AS column_name, unnest(fields[12:]) AS text FROM {_DELIVERED_RECORDS})
    WHERE text IS NOT NULL AND {number("text")} IS NULL GROUP BY ALL"""
ORDER_PERIODS = """
    SELECT volume_id, date, year(date)::INT AS year, month(date)::INT AS month, 'Q' || quarter(date) AS quarter
    FROM base_volumes"""
ORDER_QUANTITIES = """
    SELECT volume_id, base_units, if(base_units < 10, 10, trunc(base_units))::BIGINT AS quantity FROM base_volumes"""
ORDER_LABELS = (
    "SELECT volume_id, printf('ORD-%05d', volume_id) AS order_label FROM base_volumes"
)
REP_DIRECTORY = f"SELECT * FROM ({ASSIGN_TIERS}) LEFT JOIN territories USING (region)"

MANAGER_TOTALS = f"""
    SELECT manager, year, {to_rupees(total("revenue"))} AS revenue, {to_rupees(total("target_revenue"))} AS target_revenue
    FROM fact_sales GROUP BY ALL"""
CHANNEL_COUNTS = """
    SELECT region, channel, count(*) AS row_count, count(sale_id) AS transactions FROM fact_sales GROUP BY ALL"""
AVERAGE_SALE_BY_CLASS = """
    SELECT drug_class, avg(units_sold) AS avg_units, avg(revenue) AS avg_revenue FROM fact_sales GROUP BY ALL"""
_MIN_MAX_EXPRS = (
    f"{agg}({name}) AS {agg}_{name}"
    for name in ("date", *MEASURE_COLUMNS)
    for agg in ("min", "max")
)
VALUE_RANGES = f"SELECT {', '.join(_MIN_MAX_EXPRS)} FROM fact_sales"
DRUGS_PER_REP = """
    SELECT rep_name, count(DISTINCT drug_name) AS drugs, count(DISTINCT date) AS selling_days
    FROM fact_sales GROUP BY ALL"""
SELLING_REPS = "SELECT DISTINCT rep_name FROM fact_sales WHERE rep_name IS NOT NULL"
_PERCENTILES = ", ".join(
    f"quantile_cont(revenue, {p / 100}) AS p{p}" for p in (1, 10, 25, 50, 75, 90, 99)
)
_REVENUE_STATS = (
    "min(revenue) AS lowest, max(revenue) AS highest, count(revenue) AS value_count"
)
DEAL_SIZE_PERCENTILES = f"SELECT {_PERCENTILES}, {_REVENUE_STATS} FROM fact_sales"
MEDIAN_DEAL_BY_REGION = f"SELECT region, median(revenue) AS median, {_REVENUE_STATS} FROM fact_sales GROUP BY ALL"
DAILY_REVENUE_BY_YEAR = f"""
    SELECT year, count(*) AS selling_days, avg(revenue) AS average_day, max(revenue) AS best_day
    FROM {_revenue_by("year, date")} GROUP BY ALL"""
RETURN_RATES = f"""
    SELECT drug_name, {percent("count(*) FILTER (units_sold < 0)", "count(units_sold)")} AS return_pct
    FROM fact_sales GROUP BY ALL"""
CLASS_REVENUE_LABELS = f"""
    SELECT drug_class, format('INR {{:,}}', {rounded_quotient("amount", "100", 0, half_even=True)}::BIGINT) AS in_full,
        printf('INR %.1fM', {rounded_quotient("amount", "100000000", 1, half_even=True)}) AS in_millions
    FROM {_revenue_by("drug_class")}"""
SALES_BY_CALENDAR_MONTH = """
    SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name, count(*) AS sales
    FROM fact_sales GROUP BY ALL"""
MANAGERS_BY_REGION = """
    SELECT region, coalesce(string_agg(DISTINCT manager, ', ' ORDER BY manager), '') AS managers
    FROM fact_sales GROUP BY ALL"""
REP_COHORTS = """
    SELECT first_year, year, count(DISTINCT rep_name) AS reps
    FROM fact_sales JOIN (SELECT rep_name, min(year) AS first_year FROM fact_sales GROUP BY ALL) USING (rep_name)
    GROUP BY ALL"""

FIRST_SALES = "SELECT * FROM fact_sales s ORDER BY date, s LIMIT 3"
TOP_REPS = f"""
    SELECT rep_name, revenue, (row_number() OVER (ORDER BY amount DESC, rep_name))::INT AS place
    FROM {_revenue_by("rep_name")} WHERE rep_name IS NOT NULL QUALIFY place <= 10"""
LATEST_DAYS = (
    f"""SELECT date, revenue FROM {_revenue_by("date")} ORDER BY date DESC LIMIT 30"""
)
TOP_DRUGS_BY_CLASS = f"""
    SELECT * EXCLUDE (amount), (dense_rank() OVER (PARTITION BY drug_class ORDER BY amount DESC))::INT AS rank
    FROM {_revenue_by("drug_class, drug_name")} QUALIFY rank <= 3"""
BEST_AND_WORST_DAY = union_all(
    f"""SELECT '{label}' AS extreme, date, revenue FROM {_revenue_by("date")} WHERE amount IS NOT NULL
        ORDER BY {order_by} LIMIT 1"""
    for label, order_by in (
        ("best", "amount DESC, date"),
        ("worst", "amount, date DESC"),
    )
)
RECORD_DAY_BY_REGION = f"""
    SELECT region, first(date ORDER BY amount DESC, date) FILTER (amount IS NOT NULL) AS date, max(revenue) AS revenue
    FROM {_revenue_by("region, date")} GROUP BY region"""
CLASS_RANKS_BY_YEAR = f"""
    SELECT * EXCLUDE (amount), (dense_rank() OVER (PARTITION BY year ORDER BY amount DESC))::INT AS rank
    FROM {_revenue_by("year, drug_class")}"""
SALE_RANKS_BY_UNITS = """
    SELECT sale_id, region, units_sold, rank() OVER (PARTITION BY region ORDER BY units_sold DESC) AS rank
    FROM fact_sales"""
PREVIOUS_QUARTER_REVENUE = f"""
    SELECT * EXCLUDE (amount), lag(revenue) OVER (PARTITION BY region ORDER BY year, quarter) AS previous_revenue
    FROM {_revenue_by("region, year, quarter")}"""
REGION_REVENUE_TO_DATE = f"""
    SELECT * EXCLUDE (amount), {to_rupees("sum(amount) OVER (PARTITION BY region, year ORDER BY month)")} AS ytd_revenue
    FROM {_revenue_by("region, year, month")}"""
CLASS_MIX_BY_REGION = f"""
    SELECT * EXCLUDE (amount), {percent("amount", "sum(amount) OVER (PARTITION BY region)", 2)} AS share_pct
    FROM {_revenue_by("region, drug_class")}"""
CLASS_GROWTH_BY_YEAR = f"""
    SELECT * EXCLUDE (amount), {percent("amount - lag(amount) OVER w", "lag(amount) OVER w", 2)} AS growth_pct
    FROM {_revenue_by("drug_class, year")} WINDOW w AS (PARTITION BY drug_class ORDER BY year)"""
CLASS_LAUNCH_ORDER = """
    SELECT * EXCLUDE (began), (dense_rank() OVER (ORDER BY began, drug_class) - 1)::INT AS class_ordinal
    FROM (SELECT drug_name, drug_class, min(date) AS launch_date, min(min(date)) OVER (PARTITION BY drug_class) AS began
          FROM fact_sales GROUP BY drug_name, drug_class)"""

EXPORT_CLEAN_CSV = csv_round_trip_sql(f"({CLEAN_SALES})")
STORE_CLEAN_TABLE = CLEAN_SALES
LAID_OUT_SALES = "SELECT * FROM fact_sales"
FILL_DECLARED_TABLE = "SELECT * FROM fact_sales"
REP_PERFORMANCE_FROM_SQL = REP_PERFORMANCE
CATALOG_INVENTORY = union_all(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in TABLE_SCHEMAS
)
LOADED_ROWS_BY_YEAR = "SELECT year, count(*) AS row_count FROM fact_sales GROUP BY ALL"
