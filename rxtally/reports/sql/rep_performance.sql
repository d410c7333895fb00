-- Each rep's revenue against target, with a status and a revenue rank within the region.
-- :sales names the clean sales or their subtotals.
-- :met_from and :near_from are the achievements at which the two better statuses begin.
--
-- A rank() window would sort all reps of a region in one task. Instead, revenue is cut into narrow bands, and a rank
-- is 1 plus the reps in higher bands plus those who are higher within the rep's own band. Every step keeps both
-- totals, so that all of them share one scan of the sales.
WITH reps AS (
    FROM IDENTIFIER(:sales)
    |> AGGREGATE
        sum(revenue::DECIMAL(21, 2))::DECIMAL(21, 2) AS actual,
        sum(target_revenue::DECIMAL(21, 2))::DECIMAL(21, 2) AS target
        GROUP BY rep_name, manager, region
),
ties AS (
    FROM reps
    |> AGGREGATE count(*) AS tied GROUP BY region, actual, target
    |> EXTEND floor(sign(actual) * log1p(abs(actual)) * 4096) AS band
),
bands AS (
    FROM ties
    |> AGGREGATE sum(tied) AS members GROUP BY region, band
    |> EXTEND sum(members) OVER (PARTITION BY region ORDER BY band DESC NULLS LAST) - members AS in_higher_bands
),
ranks AS (
    FROM ties
    |> EXTEND sum(tied) OVER (PARTITION BY region, band ORDER BY actual DESC)
        - sum(tied) OVER (PARTITION BY region, band ORDER BY actual DESC RANGE CURRENT ROW) AS higher_in_band
    |> AS own
    |> JOIN bands ON own.region <=> bands.region AND own.band <=> bands.band
    |> SELECT own.region, actual, target, (1 + in_higher_bands + higher_in_band)::INT AS rank
)
FROM reps
|> JOIN ranks ON reps.region <=> ranks.region AND reps.actual <=> ranks.actual AND reps.target <=> ranks.target
|> SELECT
    rank,
    rep_name,
    manager,
    reps.region,
    reps.actual::DOUBLE AS actual_revenue,
    reps.target::DOUBLE AS target_revenue,
    (100 * round(try_divide(reps.actual, reps.target), 3))::DOUBLE AS achievement_pct
|> EXTEND
    if(achievement_pct >= :met_from, 'Target Met', if(achievement_pct >= :near_from, 'Near Target', 'Below Target'))
    AS performance_status
|> ORDER BY achievement_pct DESC NULLS LAST, rep_name NULLS LAST, manager NULLS LAST, region NULLS LAST;
