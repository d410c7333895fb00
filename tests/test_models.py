"""Validate models against brute-force implementations, their defining equations and held-out data."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rxtally.models import (
    demand,
    fences,
    forecasts,
    queries,
    realignment,
    rep_tiers,
    target_miss,
    units,
)
from rxtally.quality.duckdb_sql import CLEAN_SALES, DEDUPLICATE
from rxtally.schema import ROSTER_SCHEMA, TERRITORIES_SCHEMA
from rxtally.sources.datasets import read_sales, read_table
from tests.helpers import assert_same_rows, run_duckdb, frame, sale, values


def query_to_pandas(data_dir, statement):
    columns, rows = run_duckdb(data_dir, statement)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def perturb_amounts_in_year(year, sales):
    overrides = {
        name: when(col("year") == year, 1.0).otherwise(col(name))
        for name in ("units_sold", "revenue")
    }
    return sales.withColumns(overrides).repartition(5)


def reference_trim_outliers(samples):
    """Iteratively trim outliers using IQR fences, as a NumPy reference implementation."""
    remaining, iterations = np.array(samples), 0
    while True:
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        inliers = remaining[(lower <= remaining) & (remaining <= upper)]
        if len(inliers) == len(remaining):
            return (
                iterations,
                len(remaining),
                len(samples) - len(remaining),
                float(lower),
                float(upper),
            )
        remaining, iterations = inliers, iterations + 1


def test_iterated_fences_match_brute_force(spark, data_dir):
    statement = f"SELECT drug_class, list(units_sold) FROM ({DEDUPLICATE}) WHERE units_sold IS NOT NULL GROUP BY ALL"
    expected = [
        (name, *reference_trim_outliers(samples))
        for name, samples in run_duckdb(data_dir, statement)[1]
    ]
    assert_same_rows(queries.iterated_fences(spark, data_dir), expected)


def test_iterated_fences_run_until_every_group_converges(spark):
    groups = {"steep": [1.3**power for power in range(150)], "flat": [2.0] * 9}
    df = frame(
        spark,
        [(name, value) for name, samples in groups.items() for value in samples],
        "g string, x double",
    )
    expected = [
        (name, *reference_trim_outliers(samples)) for name, samples in groups.items()
    ]
    assert expected[0][1] > 10
    assert_same_rows(fences.compute_iterated_fences(df, "x", ["g"]), expected)


def assert_factors_balance(factors, sales):
    keys_by_kind = {
        "season": ["drug_class", "month"],
        "region": ["region"],
        "growth": ["year"],
    }
    factors_by_kind = {kind: {} for kind in keys_by_kind}
    for row in factors.collect():
        assert row.factor > 0
        factors_by_kind[row.factor_kind][
            tuple(row[name] for name in keys_by_kind[row.factor_kind])
        ] = row
    sales = sales.assign(expected=1.0)
    for kind, keys in keys_by_kind.items():
        sales["expected"] *= [
            factors_by_kind[kind][key].factor
            for key in sales[keys].itertuples(index=False)
        ]
    for kind, keys in keys_by_kind.items():
        assert len(factors_by_kind[kind]) == sales.groupby(keys).ngroups
        for key, group in sales.groupby(keys):
            assert factors_by_kind[kind][key].row_count == len(group)
            assert group.expected.sum() == pytest.approx(
                group.units_sold.sum(), rel=1e-7
            )
    assert np.mean(
        [row.factor for row in factors_by_kind["region"].values()]
    ) == pytest.approx(1)
    assert factors_by_kind["growth"][min(factors_by_kind["growth"])].factor == 1


def test_demand_factors_balance_every_level(spark, data_dir):
    sales = (
        query_to_pandas(data_dir, CLEAN_SALES)
        .query("units_sold > 0")
        .dropna(subset=["drug_class", "region"])
    )
    assert_factors_balance(queries.fit_demand_factors(spark, data_dir), sales)


@pytest.mark.parametrize("seed", range(4))
def test_demand_factors_balance_when_levels_are_weakly_connected(spark, seed):
    rng = random.Random(seed)
    rows = [sale(drug_class="alone", region="island", year=2030)]
    for i in range(6):
        base_sale = sale(
            drug_class=str(i),
            region=str(i),
            year=2020 + i % 3,
            units_sold=10 ** rng.uniform(0, 4),
        )
        overrides = {
            "year": rng.randrange(2020, 2023),
            "region": str(i + 1),
            "units_sold": 10 ** rng.uniform(0, 4),
        }
        rows += [base_sale] * 200 + [base_sale | overrides]
    assert_factors_balance(
        demand.fit_demand_factors(frame(spark, rows)), pd.DataFrame(rows)
    )


def test_demand_factors_balance_over_hundreds_of_regions(spark):
    rng = random.Random(1)
    levels = {
        "drug_class": "ABC",
        "region": list(map(str, range(300))),
        "year": range(2020, 2024),
    }
    rows = [
        sale(
            units_sold=rng.uniform(1, 99),
            **{name: rng.choice(choices) for name, choices in levels.items()},
        )
        for _ in range(6000)
    ]
    assert_factors_balance(
        demand.fit_demand_factors(frame(spark, rows)), pd.DataFrame(rows)
    )


def test_demand_factors_converge_quickly_for_hundreds_of_weakly_connected_regions(
    spark, monkeypatch
):
    rng = random.Random(2)
    rows = []
    calls = []
    original_evaluate = demand._evaluate
    for i in range(300):
        base_sale = sale(
            drug_class=str(i),
            region=str(i),
            year=2020 + i % 3,
            units_sold=rng.uniform(20, 99),
        )
        overrides = {
            "year": rng.randrange(2020, 2023),
            "region": str(i + 1),
            "units_sold": rng.uniform(20, 99),
        }
        rows += [base_sale] * 100 + [base_sale | overrides]
    monkeypatch.setattr(
        demand, "_evaluate", lambda *args: calls.append(1) or original_evaluate(*args)
    )
    assert_factors_balance(
        demand.fit_demand_factors(frame(spark, rows)), pd.DataFrame(rows)
    )
    assert len(calls) <= 15


def test_demand_factors_balance_for_single_sale(spark):
    assert_factors_balance(
        demand.fit_demand_factors(frame(spark, [sale()])), pd.DataFrame([sale()])
    )


def test_learned_tiers_match_brute_force(spark, data_dir):
    sales = (
        query_to_pandas(data_dir, CLEAN_SALES)
        .query("units_sold > 0")
        .dropna(subset=["rep_name", "drug_class", "region"])
    )
    sales["expected"] = sales.groupby(
        ["drug_class", "region", "year"]
    ).units_sold.transform("mean")
    rep_totals = sales.groupby("rep_name")[["units_sold", "expected"]].sum()
    performance_index = (rep_totals.units_sold / rep_totals.expected).to_numpy()
    centroids, tiers = np.array([0.7, 1.0, 1.5]), None
    while not np.array_equal(
        tiers, tiers := np.abs(performance_index[:, None] - centroids).argmin(axis=1)
    ):
        centroids = np.array(
            [
                (
                    performance_index[tiers == tier].mean()
                    if tier in tiers
                    else centroids[tier]
                )
                for tier in range(3)
            ]
        )
    tier_names = np.array(["weak", "average", "star"])
    expected = zip(
        rep_totals.index,
        performance_index.tolist(),
        tier_names[tiers].tolist(),
        centroids[tiers].tolist(),
    )
    assert_same_rows(queries.learn_rep_tiers(spark, data_dir), expected)


def test_rep_equidistant_from_centroids_gets_lower_tier(spark):
    sales = frame(
        spark,
        [sale(rep_name="low", units_sold=3.0), sale(rep_name="midway", units_sold=5.0)],
    )
    assert_same_rows(
        rep_tiers.learn_rep_tiers(sales),
        [("low", 0.75, "weak", 0.75), ("midway", 1.25, "average", 1.25)],
    )


def test_linear_forecast_skips_missing_years_and_requires_two_points(spark):
    rows = [
        sale(year=2020, revenue=30.0),
        sale(year=2023, revenue=0.0),
        sale(year=2020, region="S", revenue=3.0),
    ]
    expected = [
        ("company", None, 2, -11.0, 2024, -11.0),
        ("region", "N", 2, -10.0, 2024, -10.0),
        ("region", "S", 1, None, 2024, None),
    ]
    assert_same_rows(forecasts.forecast_revenue(frame(spark, rows)), expected)


def test_seasonal_forecast_returns_twelve_months_per_class_with_actuals(
    spark, data_dir
):
    sales = query_to_pandas(data_dir, DEDUPLICATE)
    latest_year = sales.year.max()
    actual_revenue = (
        sales[sales.year == latest_year]
        .groupby(["drug_class", "month"])
        .revenue.sum()
        .round(2)
    )
    classes = sales[sales.year < latest_year].drug_class.dropna().unique()
    class_months = itertools.product(classes, range(1, 13))
    expected = [
        (name, latest_year, month, float(actual_revenue.get((name, month), 0)))
        for name, month in class_months
    ]
    forecast = values(queries.seasonal_revenue_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in forecast], expected)
    assert all(0 <= row[4] < float("inf") for row in forecast)


def test_seasonal_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    revenue = (
        query_to_pandas(medium_dir, DEDUPLICATE)
        .groupby(["drug_class", "year", "month"])
        .revenue.sum()
    )
    forecast = values(queries.seasonal_revenue_forecast(spark, medium_dir))
    model_error = sum(abs(actual - predicted) for *_, actual, predicted in forecast)
    baseline_error = sum(
        abs(actual - revenue.get((name, year - 1, month), 0))
        for name, year, month, actual, _ in forecast
    )
    assert model_error <= 0.95 * baseline_error


def test_seasonal_forecast_extrapolates_growth_despite_missing_month(spark):
    months = [
        (year, month)
        for year in range(2020, 2024)
        for month in range(1, 13)
        if (year, month) != (2021, 5)
    ]
    rows = [
        sale(year=year, month=month, revenue=100.0 * 2 ** (year - 2020))
        for year, month in months
    ]
    assert set(
        values(
            forecasts.seasonal_revenue_forecast(frame(spark, rows)), "forecast_revenue"
        )
    ) == {(800.0,)}


def test_units_are_predicted_for_null_values_and_latest_year(spark, data_dir):
    predictions = queries.predict_missing_units(spark, data_dir)
    statement = f"""SELECT {", ".join(predictions.columns[:-1])} FROM ({DEDUPLICATE})
        WHERE units_sold IS NULL OR year = (SELECT max(year) FROM fact_sales)"""
    assert_same_rows(
        predictions.drop("predicted_units"), run_duckdb(data_dir, statement)[1]
    )
    assert all(
        0 < estimate < float("inf")
        for (estimate,) in values(predictions, "predicted_units")
    )


def test_predicted_units_beat_class_median_baseline(spark, medium_dir):
    sales = query_to_pandas(medium_dir, DEDUPLICATE)
    history = sales[sales.year < sales.year.max()]
    holdout = (
        queries.predict_missing_units(spark, medium_dir)
        .dropna(subset="units_sold")
        .toPandas()
    )
    medians = holdout.drug_class.map(history.groupby("drug_class").units_sold.median())
    baseline_error = (
        (holdout.units_sold - medians.fillna(history.units_sold.median()))
        .abs()
        .median()
    )
    assert (
        holdout.units_sold - holdout.predicted_units
    ).abs().median() <= 0.8 * baseline_error


def get_quarterly_target_misses(data_dir):
    return query_to_pandas(
        data_dir,
        f"""SELECT rep_name, year, quarter, sum((revenue - target_revenue)::DECIMAL(18, 2)) < 0 AS missed
        FROM ({DEDUPLICATE}) WHERE rep_name IS NOT NULL AND revenue + target_revenue IS NOT NULL GROUP BY ALL""",
    )


def test_every_rep_quarter_in_latest_year_has_miss_probability(spark, data_dir):
    outcomes = get_quarterly_target_misses(data_dir)
    predictions = values(queries.predict_target_miss(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in predictions],
        outcomes[outcomes.year == outcomes.year.max()].itertuples(index=False),
    )
    assert all(0 <= row[4] <= 1 for row in predictions)


def test_miss_probabilities_beat_base_rate(spark, medium_dir):
    outcomes = get_quarterly_target_misses(medium_dir)
    base_rate = outcomes[outcomes.year < outcomes.year.max()].missed.mean()
    holdout = queries.predict_target_miss(spark, medium_dir).toPandas()
    assert ((holdout.missed - holdout.miss_probability) ** 2).mean() <= 0.7 * (
        (holdout.missed - base_rate) ** 2
    ).mean()


PREDICTORS = [
    (forecasts.seasonal_revenue_forecast, ["drug_class", "month", "forecast_revenue"]),
    (units.predict_missing_units, ["sale_id", "predicted_units"]),
    (target_miss.predict_target_miss, ["rep_name", "quarter", "miss_probability"]),
]


@pytest.mark.parametrize(("predict", "columns"), PREDICTORS)
def test_predictions_are_independent_of_holdout_amounts_and_partitioning(
    spark, small_dir, predict, columns
):
    sales = read_sales(spark, small_dir).dropna(subset=["units_sold", "revenue"])
    perturbed = perturb_amounts_in_year(sales.agg(F.max("year")).first()[0], sales)
    assert_same_rows(
        predict(perturbed).select(*columns),
        predict(sales).select(*columns),
        tolerance=0,
    )


@pytest.mark.parametrize(("predict", "columns"), PREDICTORS[1:])
def test_predictions_are_non_null_without_history(spark, predict, columns):
    assert predict(frame(spark, [sale()])).first()[columns[-1]] is not None


def test_realignment_proposes_move_release_and_add_actions(spark):
    # "crowded" has six low-revenue reps and "rich" has one high-revenue rep. The lowest performer also missed target.
    sales = [
        sale(rep_name=f"c{n}", region="crowded", revenue=10.0 + n, target_revenue=12.0)
        for n in range(6)
    ]
    sales.append(
        sale(rep_name="star", region="rich", revenue=60.0, target_revenue=60.0)
    )
    roster = [
        (row["rep_name"], row["region"], position) for position, row in enumerate(sales)
    ]
    territories = [(region, "m", 1.0) for region in ("crowded", "rich", "unserved")]
    proposal = realignment.realign_territories(
        frame(spark, sales),
        frame(spark, roster, ROSTER_SCHEMA),
        frame(spark, territories, TERRITORIES_SCHEMA),
    )
    moves = [("move", f"c{n}", "crowded", "rich") for n in (4, 3, 2, 1)]
    other_actions = [
        ("release", "c0", "crowded", None),
        ("add", None, None, "unserved"),
    ]
    assert_same_rows(
        proposal.select("action", "rep_name", "from_region", "to_region"),
        moves + other_actions,
    )


def test_realignment_has_no_duplicate_reps_and_increases_expected_revenue(
    spark, medium_dir
):
    region_by_rep = dict(
        values(read_table(spark, medium_dir, "roster"), "rep_name", "region")
    )
    headcount = Counter(region_by_rep.values())
    proposal = queries.territory_realignment(spark, medium_dir).collect()
    for row in proposal:
        if row.action != "add":
            assert region_by_rep.pop(row.rep_name) == row.from_region != row.to_region
        headcount.update({row.from_region: -1, row.to_region: 1})
    assert all(
        headcount[region] >= 1
        for (region,) in values(read_table(spark, medium_dir, "territories"), "region")
    )
    assert sum(row.expected_gain for row in proposal) > 0
