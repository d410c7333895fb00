"""DuckDB SQL reference queries for the planning rules that involve no randomness."""

from rxtally.functions.duckdb_sql import round_half_even

ASSIGN_TIERS = """
    SELECT rep_name, region,
        (CASE list_position WHEN min(list_position) OVER w THEN 1.5 WHEN max(list_position) OVER w THEN 0.7
         ELSE 1.0 END)::DOUBLE AS tier
    FROM roster WINDOW w AS (PARTITION BY region)"""

_TARGET_MULTIPLIER = (
    "(CASE tier WHEN 1.5 THEN 0.95 WHEN 0.7 THEN 1.15 WHEN 1.0 THEN 1.05 END)::DOUBLE"
)
SET_TARGETS = f"""
    SELECT sale_id, date, rep_name, revenue, tier, {round_half_even(f"revenue * {_TARGET_MULTIPLIER}", 2)} AS new_target
    FROM fact_sales LEFT JOIN ({ASSIGN_TIERS}) USING (rep_name)"""

ENRICH_VOLUMES = f"""
    SELECT volume_id, year(date)::INT AS year, month(date)::INT AS month, 'Q' || quarter(date) AS quarter,
        p.drug_class, price_min, price_max, manager, t.factor AS region_factor, s.factor AS season_factor,
        g.factor AS growth_factor, tier,
        concat_ws(',', if(p.drug_name IS NULL, 'product', NULL), if(t.region IS NULL, 'region', NULL),
            if(s.month IS NULL, 'season', NULL), if(g.year IS NULL, 'growth', NULL), if(tier IS NULL, 'rep', NULL))
            AS missing_lookups
    FROM base_volumes v
    LEFT JOIN products p ON p.drug_name = v.drug_name
    LEFT JOIN territories t ON t.region = v.region
    LEFT JOIN season_factors s ON s.drug_class = p.drug_class AND s.month = month(date)
    LEFT JOIN growth_factors g ON g.year = year(date)
    LEFT JOIN ({ASSIGN_TIERS}) r ON r.rep_name = v.rep_name"""

APPLY_FACTORS = f"""
    SELECT volume_id, if(demand < 5, 5, trunc(demand))::BIGINT AS planned_units,
        {round_half_even("planned_units * unit_price", 2)} AS planned_revenue
    FROM (SELECT *, if(base_units < 10, 10, trunc(base_units)) * season_factor * region_factor * tier * growth_factor
              AS demand
          FROM base_volumes JOIN ({ENRICH_VOLUMES}) USING (volume_id))"""

NUMBER_SALES = """
    SELECT volume_id, row_number() OVER (ORDER BY volume_id) AS sequence_no, printf('TXN-%05d', sequence_no) AS sale_id
    FROM base_volumes"""
