-- The drugs in each region's highest revenue ranks; tied drugs share a rank.
-- :sales names the clean sales or their subtotals, and :top_ranks is the number of ranks to keep.
FROM IDENTIFIER(:sales)
|> AGGREGATE sum(revenue::DECIMAL(21, 2)) AS amount, sum(units_sold) AS units GROUP BY region, drug_name, drug_class
|> EXTEND dense_rank() OVER (PARTITION BY region ORDER BY amount DESC NULLS LAST) AS rank
|> WHERE rank <= :top_ranks
|> SELECT region, rank, drug_name, drug_class, amount::DOUBLE AS total_revenue, units AS total_units
|> ORDER BY region NULLS FIRST, rank, drug_name, drug_class;
