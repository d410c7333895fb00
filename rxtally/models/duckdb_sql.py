"""DuckDB reference SQL for the linear revenue forecast, the only model with a closed form."""

from rxtally.functions.duckdb_sql import to_rupees, total
from rxtally.quality.duckdb_sql import WITH_CLEAN

REVENUE_FORECAST = f"""{WITH_CLEAN},
    priced AS (SELECT * FROM clean WHERE revenue IS NOT NULL),
    points AS (
        SELECT 'region' AS scope, region, year, {to_rupees(total("revenue"))} AS revenue
        FROM priced WHERE region IS NOT NULL GROUP BY ALL
        UNION ALL SELECT 'company', NULL, year, {to_rupees(total("revenue"))} FROM priced GROUP BY year)
    SELECT scope, region, count(*)::INT AS years_used,
        CASE WHEN count(*) > 1 THEN regr_slope(revenue, year) END AS yearly_slope, next_year AS forecast_year,
        avg(revenue) + yearly_slope * (next_year - avg(year)) AS forecast_revenue
    FROM (SELECT *, max(year) OVER () + 1 AS next_year FROM points) GROUP BY scope, region, next_year"""
