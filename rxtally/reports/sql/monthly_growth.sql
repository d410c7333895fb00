-- Revenue per month and its growth on the last month that had sales.
-- :sales names the clean sales or their subtotals; `identified` counts those with an id.
FROM IDENTIFIER(:sales)
|> AGGREGATE
    sum(revenue::DECIMAL(21, 2))::DECIMAL(21, 2) AS amount,
    sum(identified) AS transactions
    GROUP BY year, month
|> EXTEND lag(amount) OVER (ORDER BY year, month) AS earlier
|> SELECT
    year,
    month,
    amount::DOUBLE AS monthly_revenue,
    earlier::DOUBLE AS prev_month_revenue,
    (100 * round(try_divide(amount - earlier, earlier), 4))::DOUBLE AS mom_growth_pct,
    transactions
|> ORDER BY year, month;
