"""Tests for reports and quality checks against hand-computed results, covering ties, null keys and division by zero."""

import datetime as dt

import pytest

from rxtally.plans.appending import reconcile_deliveries
from rxtally.quality import audits, cleaning, conforming, consistency, drift
from rxtally.reports import dashboard, drugs, monitoring, periods, regions, reps
from rxtally.rules import tiers
from rxtally.sources import deliveries
from rxtally.sources.master_data import MasterData
from tests.helpers import assert_same_rows, frame, sale, values
from tests.odd_dataset import to_csv_line

day = dt.date.fromisoformat


@pytest.fixture
def sales(spark):
    """Return a factory that builds a sales DataFrame from space-separated column names and one tuple per row."""
    return lambda columns, *rows: frame(
        spark, [sale(**dict(zip(columns.split(), row, strict=True))) for row in rows]
    )


@pytest.fixture(scope="module")
def master(spark):
    return MasterData.inline(
        spark,
        products={"a": ("A", (5, 10)), "Straße": ("B", (1, 2))},
        territories={"N": ("m1", 1), "S": ("m2", 1)},
        roster={"N": ["r1", "Émile", "Jo"], "S": ["JO"]},
        season_factors={},
        growth_factors={},
    )


def test_channel_mix(sales):
    df = sales(
        "drug_class channel revenue",
        ("A", "H", 10),
        ("A", "H", 20),
        ("A", None, 10),
        ("B", "H", 0),
    )
    mix_df = drugs.channel_mix(df).select(
        "drug_class", "channel", "transactions", "share_pct"
    )
    assert_same_rows(
        mix_df, [("A", "H", 2, 75.0), ("A", None, 1, 25.0), ("B", "H", 1, None)]
    )


def test_drug_market_share(sales):
    df = sales(
        "drug_name units_sold revenue",
        ("a", 2, 10),
        ("b", 2, 30),
        ("c", 1, None),
        (None, 9, 9),
    )
    shares_df = drugs.drug_market_share(df)
    assert_same_rows(
        shares_df.select(
            "drug_name",
            "unit_share_pct",
            "unit_rank",
            "revenue_share_pct",
            "revenue_rank",
        ),
        [("a", 40.0, 1, 25.0, 2), ("b", 40.0, 1, 75.0, 1), ("c", 20.0, 2, 0.0, 3)],
    )


def test_drug_region_growth(sales):
    df = sales(
        "date revenue",
        ("2023-01-05", 30),
        ("2023-03-05", 0),
        ("2024-01-05", 40),
        ("2024-02-05", 50),
    )
    assert_same_rows(
        drugs.drug_region_growth(df).select(
            "year", "month", "mom_growth_pct", "yoy_growth_pct"
        ),
        [
            (2023, 1, None, None),
            (2023, 3, -100.0, None),
            (2024, 1, None, 33.33),
            (2024, 2, 25.0, None),
        ],
    )


def test_price_volume_bridge(sales):
    columns = "year drug_name units_sold revenue"
    df = sales(
        columns,
        (2023, "a", 10, 100),
        (2024, "a", 12, 132),
        (2023, "gone", 1, 7),
        (2024, "new", 1, 9),
    )
    assert values(drugs.price_volume_bridge(df)) == [
        ("A", 2024, 107.0, 20.0, 12.0, 2.0, 141.0)
    ]


def test_running_drug_revenue(sales):
    df = sales(
        "date revenue",
        ("2024-01-01", 10),
        ("2024-01-01", 15),
        ("2024-05-01", 75),
        ("2025-01-01", 0),
    )
    result_df = drugs.running_drug_revenue(df).select(
        "revenue", "ytd_revenue", "share_of_year_pct"
    )
    assert_same_rows(
        result_df,
        [(10.0, 25.0, 10.0), (15.0, 25.0, 15.0), (75.0, 100.0, 75.0), (0.0, 0.0, None)],
    )


def test_top_drugs_overall_breaks_ties_by_name_and_numbers_classes_by_first_appearance(
    sales,
):
    df = sales(
        "drug_name drug_class revenue",
        ("d", "A", 5),
        ("c", "Z", 5),
        ("b", "A", 5),
        ("e", "Z", 9),
    )
    top_drugs = values(
        drugs.top_drugs_overall(df, 3), "place", "drug_name", "class_ordinal"
    )
    assert top_drugs == [(1, "e", 0), (2, "b", 1), (3, "c", 0)]


def test_class_share_is_sorted_by_revenue_and_then_by_name(sales):
    df = sales(
        "drug_class revenue", ("B", 1), (None, 1), ("A", 1), ("C", 13), ("D", None)
    )
    shares = values(drugs.class_share(df), "drug_class", "share_pct")
    assert shares == [("C", 81.2), ("A", 6.2), ("B", 6.2), (None, 6.2), ("D", None)]


def test_periods_are_sorted_chronologically(sales):
    df = sales(
        "date sale_id", ("2024-10-01", "1"), ("2024-02-01", None), ("2023-12-01", None)
    )
    trend = values(periods.monthly_trend(df), "year", "month_name", "is_q4")
    assert trend == [(2023, "Dec", True), (2024, "Feb", False), (2024, "Oct", True)]
    assert values(periods.transactions_by_year(df)) == [(2023, 0), (2024, 1)]


def test_class_seasonality(sales):
    columns = "drug_class year month units_sold"
    df = sales(
        columns,
        ("A", 2023, 1, 4),
        ("A", 2024, 1, 8),
        ("A", 2024, 2, 2),
        (None, 2024, 1, 0),
    )
    expected = [("A", 1, 2, 6.0, 1.5), ("A", 2, 1, 2.0, 0.5), (None, 1, 1, 0.0, None)]
    assert_same_rows(periods.class_seasonality(df), expected)


def test_territory_productivity(sales):
    df = sales(
        "region rep_name revenue",
        ("N", "x", 10),
        ("N", "y", 10),
        ("S", "z", 40),
        ("S", None, 99),
    )
    expected = [(2024, "N", 2, 20.0, 10.0, 1.0), (2024, "S", 1, 40.0, 40.0, 2.0)]
    assert_same_rows(regions.compute_territory_productivity(df), expected)


def test_team_rollup(sales):
    columns = "manager rep_name revenue target_revenue"
    df = sales(
        columns,
        ("m", "x", 10, 10),
        ("m", "y", 14, 20),
        ("m", None, 10, 10),
        (None, "z", 5, 0),
    )
    assert_same_rows(
        reps.aggregate_by_team(reps.compute_rep_achievement(df)),
        [
            ("m", "N", 2, 1, 34.0, 40.0, 85.0, "Near Target"),
            (None, "N", 1, 0, 5.0, 0.0, None, "Below Target"),
        ],
    )


def test_rep_pareto(sales):
    df = sales(
        "rep_name revenue", ("w", 50), ("x", 20), ("y", 20), ("z", 10), (None, 99)
    )
    assert_same_rows(
        reps.rep_pareto(df).drop("total_revenue"),
        [
            ("w", 1, 25.0, 50.0),
            ("x", 2, 75.0, 90.0),
            ("y", 2, 75.0, 90.0),
            ("z", 4, 100.0, 100.0),
        ],
    )


def test_rep_ytd_performance(sales):
    df = sales(
        "date revenue target_revenue",
        ("2024-01-01", 5, 10),
        ("2024-03-01", 15, 10),
        ("2025-01-01", 1, None),
    )
    assert_same_rows(
        reps.compute_rep_ytd_performance(df).drop("rep_name"),
        [
            (2024, 1, 5.0, 10.0, 50.0, "Below Target"),
            (2024, 3, 20.0, 20.0, 100.0, "Target Met"),
            (2025, 1, 1.0, 0.0, None, "Below Target"),
        ],
    )


def test_rep_territory_history_uses_most_frequent_region_per_month(sales):
    bookings = [(1, "N"), (2, "N"), (2, "N"), (2, "S"), (4, "S"), (5, "S"), (5, "N")]
    df = sales(
        "date region", *((f"2024-0{month}-09", region) for month, region in bookings)
    )
    assert_same_rows(
        reps.build_rep_territory_history(df).drop("rep_name"),
        [
            (1, "N", day("2024-01-01"), day("2024-02-01"), 4),
            (2, "S", day("2024-04-01"), day("2024-04-01"), 1),
            (3, "N", day("2024-05-01"), day("2024-05-01"), 2),
        ],
    )


def test_dashboard_cube_counts_distinct_reps_in_every_subtotal(sales):
    df = sales("region rep_name revenue", ("N", "x", 1), ("N", "y", 2), (None, "x", 4))
    cube = values(
        dashboard.dashboard_cube(df), "region", "total_revenue", "active_reps"
    )
    assert sorted(set(cube), key=lambda row: row[1]) == [
        ("N", 3.0, 2),
        (None, 4.0, 1),
        (None, 7.0, 2),
    ]
    assert len({cube.count(row) for row in cube}) == 1


def test_plan_vs_actual(spark, sales):
    schema = "year int, month int, region string, drug_name string, planned_units long, planned_revenue double"
    orders = [
        (2024, 1, None, "a", 5, 40.0),
        (2024, 1, None, "a", None, None),
        (2024, 2, "N", "a", 1, 0.1),
    ]
    comparison_df = monitoring.plan_vs_actual(
        frame(spark, orders, schema), sales("region", (None,), ("N",))
    )
    assert_same_rows(
        comparison_df.drop("year", "drug_name"),
        [
            (1, None, 2, 1, 1, 5, 40.0, 1.0, 10.0, -30.0, 25.0),
            (1, "N", 0, 0, 1, 0, 0.0, 1.0, 10.0, 10.0, None),
            (2, "N", 1, 0, 0, 1, 0.1, 0.0, 0.0, -0.1, 0.0),
        ],
    )


def test_revenue_alerts_include_weeks_without_sales_and_skip_incomplete_week(sales):
    # Weeks 0 to 12 give IQR bounds of 94 and 118. Week 13 is on a bound, week 14 has no sales, week 16 is incomplete.
    weekly_revenue = {week: 100 + week for week in range(13)} | {
        13: 118,
        15: 119.01,
        16: 999,
    }
    wednesdays = [
        str(day("2024-01-03") + dt.timedelta(weeks=week)) for week in weekly_revenue
    ]
    df = sales("date revenue", *zip(wednesdays, weekly_revenue.values()))
    assert_same_rows(
        monitoring.revenue_alerts(df).drop("drug_name", "region"),
        [
            (day("2024-04-08"), 0.0, 95.0, 119.0, "low"),
            (day("2024-04-15"), 119.01, 95.0, 119.0, "high"),
        ],
    )


def test_winsorize_iqr(sales):
    df = sales("units_sold", *zip([-20, 2, 3, 4, 50, None]))
    assert_same_rows(
        cleaning.winsorize_iqr(df, ["units_sold"]).select("units_sold"),
        zip([-1, 2, 3, 4, 7, None]),
    )


def test_cleaning_impact(sales):
    df = sales(
        "sale_id region revenue", ("1", "N", 12), ("1", "N", 12), ("2", None, None)
    )
    assert_same_rows(
        audits.cleaning_impact(cleaning.Cleaning.of(df)),
        [
            (2024, "N", 2, 1, 24.0, 12.0, -2.0, 10.0),
            (2024, None, 1, 1, 0.0, 0.0, 10.0, 10.0),
        ],
    )


def test_calendar_mismatches(spark):
    rows = [
        sale("right"),
        sale("late", "2023-11-30", year=2024, month=1),
        sale("label", quarter="Q2"),
    ]
    result_df = consistency.find_calendar_mismatches(frame(spark, rows)).select(
        "sale_id", "date_quarter", "months_late"
    )
    assert_same_rows(result_df, [("late", "Q4", 2), ("label", "Q1", 0)])


def test_missing_months_include_latest_month_and_exclude_null_region(sales, master):
    region_months = [("N", 1), ("N", 3), ("S", 1), ("S", 2), ("closed", 2), (None, 1)]
    missing_df = consistency.find_missing_months(
        sales("region month", *region_months), master.territories
    )
    assert_same_rows(
        missing_df,
        [("N", 2024, 2, True), ("S", 2024, 3, True), ("closed", 2024, 3, False)],
    )


def test_master_data_violations(spark, master):
    rows = [
        sale("fine"),
        sale("blank", drug_name=None, region=None, rep_name=None),
        sale("moved", region="S"),
    ]
    rows += [
        sale("drug", drug_class="B", unit_price=10.01),
        sale("names", drug_name="A", region="n", rep_name="?"),
    ]
    expected = {
        "moved": ["other_manager", "other_region"],
        "drug": ["wrong_class", "price_out_of_range"],
        "names": ["unknown_drug", "unknown_region", "unknown_rep"],
    }
    violations_df = consistency.master_data_violations(
        frame(spark, rows), master
    ).select("sale_id", "rule")
    assert_same_rows(
        violations_df,
        [(sale_id, rule) for sale_id, rules in expected.items() for rule in rules],
    )


def test_spelling_variants(sales):
    df = sales(
        "region", *zip(["Far East", "Far East", " far  east", "b", "B", "West", None])
    )
    variants_df = consistency.find_spelling_variants(df, ["region"]).select(
        "value", "usual_value"
    )
    assert_same_rows(variants_df, [(" far  east", "Far East"), ("b", "B")])


def test_conform_sales(sales, master):
    columns = "drug_name drug_class channel rep_name"
    df = sales(
        columns,
        ("STRASSE ", None, " hospital", "éMILE"),
        ("x", "X", None, "jo"),
        ("a", "A", "", "JO"),
    )
    conformed_df = conforming.conform_sales(df, master)
    assert_same_rows(
        conformed_df.select(*columns.split(), "changed_columns", "unlisted_columns"),
        [
            (
                "Straße",
                "B",
                "Hospital",
                "Émile",
                "drug_name,drug_class,channel,rep_name",
                "",
            ),
            ("x", "X", None, "jo", "", "drug_name,rep_name"),
            ("a", "A", "", "JO", "", "channel"),
        ],
    )
    expected_unlisted = [
        ("drug_name", "x", 1),
        ("rep_name", "jo", 1),
        ("channel", "", 1),
    ]
    assert_same_rows(conforming.unlisted_names(conformed_df), expected_unlisted)
    assert set(
        values(conforming.conform_sales(conformed_df, master), "changed_columns")
    ) == {("",)}


def test_drift(sales):
    columns = "drug_class units_sold"
    history_df = sales(
        columns,
        *(("A", n) for n in (1, 2, 2, 4)),
        *[("B", 1)] * 9,
        ("C", None),
        (None, 1),
    )
    feed_df = sales(columns, ("A", 2), ("A", 5), *[("B", 2)] * 9, ("D", 3))
    assert_same_rows(
        drift.detect_drift(history_df, feed_df, {"units_sold": "drug_class"}).drop(
            "column_name"
        ),
        [
            ("A", 4, 2, 2.0, 3.5, 0.5, False),
            ("B", 9, 9, 1.0, 2.0, 1.0, True),
            ("C", 0, 0, None, None, None, None),
            ("D", 0, 1, None, 3.0, None, None),
        ],
    )


def test_infer_csv_types(spark):
    rows = [
        sale(sale_id="7", units_sold="NA", revenue="x"),
        sale(sale_id="8", units_sold="3", revenue="1"),
    ]
    lines_df = frame(
        spark,
        [("a.csv", to_csv_line(row.values())) for row in rows],
        "file_name string, line_text string",
    )
    inferred = dict(
        values(deliveries.infer_types(lines_df), "column_name", "inferred_type")
    )
    expected = {
        "sale_id": "bigint",
        "units_sold": "double",
        "unit_price": "double",
        "revenue": "string",
    }
    assert expected.items() <= inferred.items()


def test_reconcile_deliveries(sales):
    booked_df = sales(
        "sale_id region",
        ("same", None),
        ("same", "S"),
        ("changed", "N"),
        ("untouched", "N"),
    )
    delivered_df = sales(
        "sale_id region",
        ("same", None),
        ("changed", "N"),
        ("changed", "S"),
        ("new", "N"),
        (None, "N"),
    )
    expected = [
        ("same", 1, 2, "same"),
        ("changed", 2, 1, "changed"),
        ("new", 1, 0, "new"),
    ]
    assert_same_rows(reconcile_deliveries(delivered_df, booked_df), expected)


def test_set_targets(sales, master):
    df = sales(
        "rep_name revenue",
        ("r1", 100),
        ("Émile", 100),
        ("Jo", 100),
        ("JO", None),
        ("gone", 100),
    )
    targets_df = tiers.set_targets(df, master.roster).select(
        "rep_name", "tier", "new_target"
    )
    assert_same_rows(
        targets_df,
        [
            ("r1", 1.5, 95.0),
            ("Émile", 1.0, 105.0),
            ("Jo", 0.7, 115.0),
            ("JO", 1.5, None),
            ("gone", None, None),
        ],
    )
