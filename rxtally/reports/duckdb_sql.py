"""DuckDB SQL reference implementations of the reports."""

from rxtally.functions.duckdb_sql import (
    round_half_even,
    percent,
    rounded_quotient,
    to_rupees,
    status,
    total,
)
from rxtally.quality.duckdb_sql import CLEAN_SALES, DEDUPLICATE
from rxtally.rules.duckdb_sql import APPLY_FACTORS


def _group_totals_sql(keys: str, where: str = "true", source: str = CLEAN_SALES) -> str:
    """Build a subquery of common aggregates per group. `amount` and `goal` are revenue and target revenue in paise."""
    return f"""(
        SELECT {keys}, count(sale_id) AS ids, count(revenue) AS priced, count(DISTINCT rep_name) AS sellers,
            sum(units_sold) AS units, {total("revenue")} AS amount, {total("target_revenue")} AS goal
        FROM ({source}) WHERE {where} GROUP BY ALL)"""


def _ends(
    source: str, columns: str, order_by: str, first_label: str, last_label: str
) -> str:
    return f"""
        WITH placed AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY {order_by}) AS place, count(*) OVER () AS places FROM ({source}))
        SELECT '{first_label}' AS extreme, {columns} FROM placed WHERE place = 1
        UNION ALL SELECT '{last_label}', {columns} FROM placed WHERE place = places"""


_REVENUE = to_rupees("amount")
_ACHIEVEMENT = f"""
    {percent("amount", "goal", 1)} AS achievement_pct, {status("achievement_pct")} AS performance_status"""

REGION_SALES = f"""
    SELECT region, ids AS total_transactions, units AS total_units, {_REVENUE} AS total_revenue,
        {rounded_quotient("amount", "100 * priced", 2)} AS avg_revenue_per_sale,
        {percent("amount", "sum(amount) OVER ()", 2)} AS revenue_share_pct
    FROM {_group_totals_sql("region")}"""

REGION_EXTREMES = _ends(
    REGION_SALES,
    "region, total_revenue, revenue_share_pct",
    "total_revenue DESC, region",
    "top",
    "weakest",
)

REGION_REVENUE_LABELS = f"""
    SELECT region, {_REVENUE} AS total_revenue,
        format('INR {{:,}}', {rounded_quotient("amount", "100", 0, half_even=True)}::BIGINT) AS revenue_label
    FROM {_group_totals_sql("region")}"""

REGION_VS_AVERAGE = f"""
    SELECT region, {_REVENUE} AS total_revenue, total_revenue / 1e6 AS revenue_millions,
        avg(revenue_millions) OVER () AS avg_millions,
        printf('INR %.1fM', {rounded_quotient("amount", "100000000", 1, half_even=True)}) AS revenue_label
    FROM {_group_totals_sql("region")}"""

TERRITORY_PRODUCTIVITY = f"""
    SELECT year, region, sellers AS active_reps, coalesce({_REVENUE}, 0) AS total_revenue,
        total_revenue / sellers AS revenue_per_rep,
        sum(sellers) OVER w * total_revenue / nullif({to_rupees("sum(amount) OVER w")}, 0) AS balanced_reps
    FROM {_group_totals_sql("year, region", "region IS NOT NULL AND rep_name IS NOT NULL")} WINDOW w AS (PARTITION BY year)"""

MARKET_COVERAGE = f"""
    WITH latest AS (SELECT max(year) AS year FROM fact_sales),
    days AS (SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS day
        FROM latest),
    effort AS (
        SELECT region, count(DISTINCT (rep_name, day)) AS rep_days
        FROM rep_postings JOIN days ON day BETWEEN start_date AND coalesce(end_date, day) GROUP BY ALL),
    markets AS (SELECT region, count(*) AS n, {total("potential_revenue")} AS size FROM market_potential GROUP BY ALL),
    figures AS (
        SELECT (FROM latest) AS year, region, coalesce(n, 0) AS accounts, {to_rupees("size")} AS market_potential,
            coalesce({_REVENUE}, 0) AS total_revenue,
            coalesce(rep_days, 0) / (SELECT nullif(count(*), 0) FROM days) AS rep_years
        FROM {_group_totals_sql("region", "year = (FROM latest)")} FULL JOIN markets USING (region) FULL JOIN effort USING (region))
    SELECT *, {percent("total_revenue", "market_potential")} AS penetration_pct,
        market_potential / nullif(rep_years, 0) AS potential_per_rep
    FROM figures WHERE region IS NOT NULL"""

_POSTED = "FROM rep_postings p WHERE p.rep_name = s.rep_name AND p.region = s.region"
SALES_OUTSIDE_POSTINGS = f"""
    SELECT sale_id, date, rep_name, region, revenue,
        EXISTS ({_POSTED} AND start_date <= coalesce(end_date, start_date)) AS posted_at_other_times
    FROM fact_sales s WHERE rep_name IS NOT NULL AND region IS NOT NULL
        AND NOT EXISTS ({_POSTED} AND s.date BETWEEN start_date AND coalesce(end_date, s.date))"""

TOP_DRUGS = f"""
    SELECT region, (dense_rank() OVER (PARTITION BY region ORDER BY amount DESC))::INT AS rank, drug_name, drug_class,
        {_REVENUE} AS total_revenue, units AS total_units
    FROM {_group_totals_sql("region, drug_name, drug_class")} QUALIFY rank <= 3"""

LEADING_DRUG = f"""
    SELECT drug_name, {to_rupees(total("total_revenue"))} AS total_revenue
    FROM ({TOP_DRUGS}) WHERE rank = 1 AND drug_name IS NOT NULL AND total_revenue IS NOT NULL
    GROUP BY drug_name ORDER BY 2 DESC, 1 LIMIT 1"""

TOP_DRUGS_OVERALL = f"""
    SELECT * EXCLUDE (first_seen), (dense_rank() OVER (ORDER BY first_seen) - 1)::INT AS class_ordinal
    FROM (SELECT *, min(place) OVER (PARTITION BY drug_class) AS first_seen
          FROM (SELECT (row_number() OVER (ORDER BY amount DESC, drug_name, drug_class))::INT AS place, drug_name,
                    drug_class, {_REVENUE} AS total_revenue, total_revenue / 1e6 AS revenue_millions
                FROM {_group_totals_sql("drug_name, drug_class")} QUALIFY place <= 10))"""

CLASS_SHARE = f"""
    SELECT drug_class, {_REVENUE} AS total_revenue,
        {percent("amount", "sum(amount) OVER ()", 1, half_even=True)} AS share_pct
    FROM {_group_totals_sql("drug_class")}"""

CHANNEL_MIX = f"""
    SELECT year, drug_class, channel, ids AS transactions, units AS total_units, {_REVENUE} AS total_revenue,
        {percent("amount", "sum(amount) OVER (PARTITION BY year, drug_class)")} AS share_pct
    FROM {_group_totals_sql("year, drug_class, channel")}"""

DRUG_MARKET_SHARE = f"""
    SELECT year, region, drug_class, drug_name, coalesce(units, 0) AS total_units,
        coalesce({_REVENUE}, 0) AS total_revenue,
        {percent("total_units", "sum(units) OVER market")} AS unit_share_pct,
        {percent("coalesce(amount, 0)", "sum(amount) OVER market")} AS revenue_share_pct,
        (dense_rank() OVER (market ORDER BY total_units DESC))::INT AS unit_rank,
        (dense_rank() OVER (market ORDER BY total_revenue DESC))::INT AS revenue_rank
    FROM {_group_totals_sql("year, region, drug_class, drug_name", "drug_name IS NOT NULL AND drug_class IS NOT NULL")}
    WINDOW market AS (PARTITION BY year, region, drug_class)"""

DRUG_REGION_GROWTH = f"""
    WITH months AS (
        SELECT *, lag(amount) OVER (PARTITION BY drug_name, region ORDER BY year, month) AS earlier
        FROM {_group_totals_sql("drug_name, region, year, month", source=DEDUPLICATE)})
    SELECT m.drug_name, m.region, m.year, m.month, {to_rupees("m.amount")} AS monthly_revenue,
        {percent("m.amount - m.earlier", "m.earlier", 2)} AS mom_growth_pct,
        {percent("m.amount - y.amount", "y.amount", 2)} AS yoy_growth_pct
    FROM months m LEFT JOIN months y ON y.year = m.year - 1 AND y.month = m.month
        AND y.drug_name IS NOT DISTINCT FROM m.drug_name AND y.region IS NOT DISTINCT FROM m.region"""

PRICE_VOLUME_BRIDGE = f"""
    WITH yearly AS MATERIALIZED {_group_totals_sql("drug_class, drug_name, year", "revenue IS NOT NULL")},
    compared AS (
        SELECT coalesce(n.drug_class, o.drug_class) AS drug_class, coalesce(n.year, o.year + 1) AS year,
            coalesce(o.amount, 0) AS earlier, coalesce(n.amount, 0) AS later,
            CASE WHEN n.units > 0 AND o.units > 0
                THEN round_even((n.units - o.units) * {to_rupees("o.amount")} / o.units * 100, 0)::HUGEINT END AS volume
        FROM yearly n FULL JOIN yearly o ON n.year = o.year + 1
            AND n.drug_class IS NOT DISTINCT FROM o.drug_class AND n.drug_name IS NOT DISTINCT FROM o.drug_name)
    SELECT drug_class, year, {to_rupees("sum(earlier)")} AS prior_revenue,
        {to_rupees("coalesce(sum(volume), 0)")} AS volume_effect,
        {to_rupees("coalesce(sum(later - earlier - volume), 0)")} AS price_effect,
        {to_rupees("sum(if(volume IS NULL, later - earlier, 0))")} AS portfolio_effect, {to_rupees("sum(later)")} AS revenue
    FROM compared WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
    GROUP BY ALL"""

RUNNING_DRUG_REVENUE = f"""
    SELECT sale_id, date, drug_name, revenue, {to_rupees(total("revenue") + " OVER (w ORDER BY date)")} AS ytd_revenue,
        {percent("revenue", to_rupees(total("revenue") + " OVER w"))} AS share_of_year_pct
    FROM ({DEDUPLICATE}) WINDOW w AS (PARTITION BY drug_name, year(date))"""

MONTHLY_GROWTH = f"""
    SELECT year, month, {_REVENUE} AS monthly_revenue, {to_rupees("earlier")} AS prev_month_revenue,
        {percent("amount - earlier", "earlier", 2)} AS mom_growth_pct, ids AS transactions
    FROM (SELECT *, lag(amount) OVER (ORDER BY year, month) AS earlier FROM {_group_totals_sql("year, month")})"""

RECENT_MONTHS = f"{MONTHLY_GROWTH} ORDER BY year DESC, month DESC LIMIT 18"

GROWTH_SUMMARY = f"""
    SELECT avg(rate) AS avg_mom_growth_pct,
        first(year ORDER BY rate DESC, year, month) AS best_year,
        first(month ORDER BY rate DESC, year, month) AS best_month, max(rate) AS best_growth_pct,
        first(year ORDER BY rate, year, month) AS worst_year,
        first(month ORDER BY rate, year, month) AS worst_month, min(rate) AS worst_growth_pct
    FROM (SELECT year, month, mom_growth_pct AS rate FROM ({MONTHLY_GROWTH})) WHERE rate IS NOT NULL"""

MONTHLY_TREND = f"""
    SELECT year, month, strftime(make_date(2000, month, 1), '%b') AS month_name, month >= 10 AS is_q4,
        {_REVENUE} AS total_revenue, total_revenue / 1e6 AS revenue_millions
    FROM {_group_totals_sql("year, month")}"""

QUARTERLY_SUMMARY = f"""
    SELECT year, quarter, {_REVENUE} AS quarterly_revenue, ids AS transactions, sellers AS active_reps,
        {rounded_quotient("amount", "100 * priced", 2)} AS avg_deal_size,
        {to_rupees("sum(amount) OVER (w ORDER BY quarter)")} AS cumulative_revenue_ytd,
        {percent("amount", "sum(amount) OVER w", 1)} AS pct_of_annual_revenue
    FROM {_group_totals_sql("year, quarter")} WINDOW w AS (PARTITION BY year)"""

YEARLY_GROWTH = f"""
    SELECT year, {_REVENUE} AS total_revenue, {percent("amount - earlier", "earlier")} AS yoy_growth_pct,
        printf('%s%.1f%%', if(yoy_growth_pct < 0, '-', '+'),
            abs({percent("amount - earlier", "earlier", 1, half_even=True)})) AS growth_label
    FROM (SELECT *, lag(amount) OVER (ORDER BY year) AS earlier FROM {_group_totals_sql("year")})"""

TRANSACTIONS_BY_YEAR = (
    f"""SELECT year, ids AS transactions FROM {_group_totals_sql("year")}"""
)

CLASS_SEASONALITY = f"""
    SELECT *, avg_monthly_units / nullif(avg(avg_monthly_units) OVER (PARTITION BY drug_class), 0) AS seasonal_index
    FROM (SELECT drug_class, month, count(*) AS years_seen, avg(units) AS avg_monthly_units
          FROM {_group_totals_sql("drug_class, month, year", "units_sold IS NOT NULL")} GROUP BY ALL)"""

REP_PERFORMANCE = f"""
    SELECT (rank() OVER (PARTITION BY region ORDER BY amount DESC))::INT AS rank, rep_name, manager, region,
        {_REVENUE} AS actual_revenue, {to_rupees("goal")} AS target_revenue, {_ACHIEVEMENT}
    FROM {_group_totals_sql("rep_name, manager, region")}"""

STATUS_DISTRIBUTION = f"""
    SELECT performance_status, count(*) AS reps, {percent("count(*)", "sum(count(*)) OVER ()")} AS reps_pct
    FROM ({REP_PERFORMANCE}) GROUP BY performance_status"""

REP_EXTREMES = _ends(
    REP_PERFORMANCE,
    "rep_name, manager, region, achievement_pct",
    "achievement_pct DESC, rep_name, manager, region",
    "best",
    "worst",
)

TEAM_ROLLUP = f"""
    SELECT manager, region, reps, reps_met, {_REVENUE} AS actual_revenue, {to_rupees("goal")} AS target_revenue,
        {_ACHIEVEMENT}
    FROM (SELECT manager, region, count(rep_name) AS reps,
            count(rep_name) FILTER (performance_status = 'Target Met') AS reps_met,
            {total("actual_revenue")} AS amount, {total("target_revenue")} AS goal
          FROM ({REP_PERFORMANCE}) GROUP BY ALL)"""

REP_ACHIEVEMENT = f"""
    SELECT rep_name, region, {_REVENUE} AS actual_revenue, {to_rupees("goal")} AS target_revenue,
        {round_half_even("actual_revenue / nullif(target_revenue, 0) * 100", 1)} AS achievement_pct,
        {status("achievement_pct")} AS band
    FROM {_group_totals_sql("rep_name, region")}"""

REP_PARETO = f"""
    SELECT rep_name, {_REVENUE} AS total_revenue, rank() OVER w AS rank,
        {percent("count(*) OVER w", "count(*) OVER ()")} AS cumulative_reps_pct,
        {percent("sum(amount) OVER w", "sum(amount) OVER ()")} AS cumulative_revenue_pct
    FROM {_group_totals_sql("rep_name", "rep_name IS NOT NULL AND revenue IS NOT NULL", DEDUPLICATE)}
    WINDOW w AS (ORDER BY amount DESC)"""

REP_YTD_TRACKING = f"""
    SELECT rep_name, year, month, {_REVENUE} AS ytd_revenue, {to_rupees("goal")} AS ytd_target, {_ACHIEVEMENT}
    FROM (SELECT rep_name, year, month, coalesce(sum(amount) OVER w, 0) AS amount, coalesce(sum(goal) OVER w, 0) AS goal
          FROM {_group_totals_sql("rep_name, year, month", "rep_name IS NOT NULL", DEDUPLICATE)}
          WINDOW w AS (PARTITION BY rep_name, year ORDER BY month))"""

REP_SELLING_GAPS = """
    SELECT rep_name, count(*) AS selling_days, min(date) AS first_date, max(date) AS last_date,
        max(gap) AS longest_gap_days, first(date ORDER BY gap DESC, date) FILTER (gap IS NOT NULL) AS gap_start,
        gap_start + longest_gap_days AS gap_end, ((SELECT max(date) FROM fact_sales) - max(date))::INT AS idle_days
    FROM (SELECT *, (lead(date) OVER (PARTITION BY rep_name ORDER BY date) - date)::INT AS gap
          FROM (SELECT DISTINCT rep_name, date FROM fact_sales WHERE rep_name IS NOT NULL))
    GROUP BY rep_name"""

REP_TERRITORY_HISTORY = f"""
    WITH homes AS (
        SELECT rep_name, date_trunc('month', date)::DATE AS opened, region, sum(count(*)) OVER w AS sales
        FROM ({DEDUPLICATE}) WHERE rep_name IS NOT NULL AND region IS NOT NULL GROUP BY rep_name, opened, region
        WINDOW w AS (PARTITION BY rep_name, opened) QUALIFY row_number() OVER (w ORDER BY count(*) DESC, region) = 1),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY rep_name ORDER BY opened)
            - row_number() OVER (PARTITION BY rep_name, region ORDER BY opened) AS island
        FROM homes)
    SELECT rep_name, row_number() OVER (PARTITION BY rep_name ORDER BY min(opened)) AS stint, region,
        min(opened) AS first_month, max(opened) AS last_month, sum(sales)::BIGINT AS sales
    FROM islands GROUP BY rep_name, region, island"""

DASHBOARD_CUBE = f"""
    SELECT coalesce(nullif(concat_ws(',', if(grouping(year) = 0, 'year', NULL),
            if(grouping(region) = 0, 'region', NULL),
            if(grouping(drug_class) = 0, 'drug_class', NULL)), ''), 'all') AS sliced_by,
        year, region, drug_class, count(sale_id) AS transactions, count(DISTINCT rep_name) AS active_reps,
        sum(units_sold) AS total_units, {to_rupees(total("revenue"))} AS total_revenue,
        {to_rupees(total("target_revenue"))} AS target_revenue
    FROM ({CLEAN_SALES}) GROUP BY CUBE (year, region, drug_class) HAVING count(*) > 0"""

PLAN_VS_ACTUAL = f"""
    WITH plan AS (
        SELECT {{year: year(date)::INT, month: month(date)::INT, region: region, drug_name: drug_name}} AS cell,
            count(*) AS orders, count(planned_revenue) AS valued, sum(planned_units) AS planned,
            {total("planned_revenue")} AS goal
        FROM base_volumes JOIN ({APPLY_FACTORS}) USING (volume_id) GROUP BY ALL),
    sold AS (
        SELECT {{year: year, month: month, region: region, drug_name: drug_name}} AS cell, count(*) AS sales,
            sum(units_sold) AS units, {total("revenue")} AS amount
        FROM ({CLEAN_SALES}) GROUP BY ALL)
    SELECT cell.*, orders AS planned_orders, orders - valued AS unvalued_orders, sales AS sale_rows,
        planned::BIGINT AS planned_units, {to_rupees("goal")} AS planned_revenue, units AS actual_units,
        {to_rupees("amount")} AS actual_revenue, {to_rupees("amount - goal")} AS revenue_variance,
        {percent("amount", "goal")} AS achievement_pct
    FROM (SELECT cell, coalesce(COLUMNS('orders|valued|planned|goal|sales|units|amount'), 0)
          FROM plan FULL JOIN sold USING (cell))"""

REVENUE_ALERTS = f"""
    WITH sales AS MATERIALIZED (
        SELECT *, date_trunc('week', date)::DATE AS monday FROM ({CLEAN_SALES})
        WHERE drug_name IS NOT NULL AND region IS NOT NULL AND revenue IS NOT NULL),
    weeks AS (
        SELECT drug_name, region,
            unnest(generate_series(min(monday), (SELECT max(date) - 6 FROM sales), INTERVAL 7 DAY))::DATE AS monday
        FROM sales GROUP BY drug_name, region),
    judged AS (
        SELECT *, list_sort(list(amount) OVER (PARTITION BY drug_name, region ORDER BY monday
            ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)) AS past
        FROM (SELECT drug_name, region, monday, coalesce({total("revenue")}, 0) AS amount
              FROM weeks LEFT JOIN sales USING (drug_name, region, monday) GROUP BY ALL))
    SELECT drug_name, region, monday AS week_start, {to_rupees("amount")} AS weekly_revenue,
        (5 * past[4] - 3 * past[10]) / 200 AS lower_fence, (5 * past[10] - 3 * past[4]) / 200 AS upper_fence,
        if(weekly_revenue < lower_fence, 'low', 'high') AS side
    FROM judged
    WHERE len(past) = 13 AND past[10] > past[4] AND weekly_revenue NOT BETWEEN lower_fence AND upper_fence"""
