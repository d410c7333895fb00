-- Each quarter's revenue, active reps and deal size, with the year to date and the quarter's share of its year.
-- :sales names the clean table.
FROM IDENTIFIER(:sales)
|> AGGREGATE
    sum(revenue::DECIMAL(21, 2))::DECIMAL(21, 2) AS amount,
    count(revenue) AS priced,
    count(sale_id) AS transactions,
    count(DISTINCT rep_name) AS active_reps
    GROUP BY year, quarter
|> EXTEND
    sum(amount) OVER (PARTITION BY year ORDER BY quarter) AS amount_to_date,
    (sum(amount) OVER (PARTITION BY year))::DECIMAL(21, 2) AS year_amount
|> SELECT
    year,
    quarter,
    amount::DOUBLE AS quarterly_revenue,
    transactions,
    active_reps,
    round(try_divide(amount, priced), 2)::DOUBLE AS avg_deal_size,
    amount_to_date::DOUBLE AS cumulative_revenue_ytd,
    (100 * round(try_divide(amount, year_amount), 3))::DOUBLE AS pct_of_annual_revenue
|> ORDER BY year, quarter;
