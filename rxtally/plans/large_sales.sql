-- An example of an analyst's own query; run such a file with `python -m rxtally sql`.
-- The reps whose sales of over 10,000 each add up to more than a million, beside their number of raw rows.
WITH large AS (
    SELECT rep_name, count(*) AS large_sales, sum(revenue::DECIMAL(21, 2)) AS large_revenue
    FROM fact_sales_clean
    WHERE revenue > 10000
    GROUP BY rep_name
    HAVING large_revenue > 1000000
),
booked AS (
    SELECT rep_name, count(*) AS raw_rows FROM fact_sales GROUP BY rep_name
)
SELECT rep_name, large_sales, large_revenue::DOUBLE AS large_revenue, raw_rows
FROM large JOIN booked USING (rep_name);
