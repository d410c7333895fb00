-- Which regions drive revenue.
-- :sales names the clean sales or their subtotals; `identified` and `priced` count those with an id and with revenue.
-- Money is added as decimals, so that totals and halves are exact.
FROM IDENTIFIER(:sales)
|> AGGREGATE
    sum(identified) AS identified,
    sum(priced) AS priced,
    sum(units_sold) AS units,
    sum(revenue::DECIMAL(21, 2))::DECIMAL(21, 2) AS amount
    GROUP BY region
|> EXTEND (sum(amount) OVER ())::DECIMAL(21, 2) AS company_amount
|> SELECT
    region,
    identified AS total_transactions,
    units AS total_units,
    amount::DOUBLE AS total_revenue,
    round(try_divide(amount, priced), 2)::DOUBLE AS avg_revenue_per_sale,
    (100 * round(try_divide(amount, company_amount), 4))::DOUBLE AS revenue_share_pct
|> ORDER BY total_revenue DESC NULLS LAST, region NULLS LAST;
