"""Test report values and row order against a hand-computed example with ties, gaps and zero divisors."""

import datetime as dt

import pytest

from rxtally.plans.analysis import REPORTS, build_sql_report
from rxtally.plans.loading import CLEAN_TABLE
from rxtally.quality.queries import clean_sales
from rxtally.reports import coverage, drugs, periods, regions, reps
from rxtally.reports.prescriptions import prescription_metrics
from rxtally.schema import ACCOUNTS_SCHEMA, POSTINGS_SCHEMA
from tests.helpers import assert_same_rows, frame, sale, values

# Already cleaned sales: date, region, rep, drug, revenue and target.
WORKED_EXAMPLE_ROWS = [
    ("2020-01-15", "N", "r1", "a", 100.0, 100.0),
    ("2020-02-10", "N", "r2", "b", 100.0, 117.7),
    ("2020-04-05", "N", "r3", "c", 60.0, 0.0),
    ("2020-04-20", "N", "r4", "d", 40.0, 40.01),
    ("2020-12-31", "N", "r5", "e", 0.0, 10.0),
    ("2021-01-01", "S", "r6", "a", 50.0, 62.5),
]


@pytest.fixture(scope="module")
def sales(spark):
    columns = ("date", "region", "rep_name", "drug_name", "revenue", "target_revenue")
    return frame(
        spark, [sale(**dict(zip(columns, row))) for row in WORKED_EXAMPLE_ROWS]
    )


def test_region_sales(sales):
    assert values(regions.region_sales(sales)) == [
        ("N", 5, 5.0, 300.0, 60.0, 85.71),
        ("S", 1, 1.0, 50.0, 50.0, 14.29),
    ]


def test_region_charts_are_sorted_in_opposite_directions(sales):
    assert values(regions.region_revenue_labels(sales), "revenue_label") == [
        ("INR 300",),
        ("INR 50",),
    ]
    assert values(regions.region_vs_average(sales), "region", "avg_millions") == [
        ("S", 175e-6),
        ("N", 175e-6),
    ]


def test_top_drugs_uses_dense_rank_and_includes_ties(sales):
    top_drugs = values(drugs.top_drugs(sales), "region", "rank", "drug_name")
    assert top_drugs == [
        ("N", 1, "a"),
        ("N", 1, "b"),
        ("N", 2, "c"),
        ("N", 3, "d"),
        ("S", 1, "a"),
    ]


def test_leading_drug_is_selected_by_revenue_not_region_count(spark, sales):
    assert values(drugs.leading_drug(drugs.top_drugs(sales))) == [("a", 150.0)]
    rows = [
        sale(region=r, drug_name=d, revenue=v)
        for r, d, v in [("1", "x", 5.0), ("2", "x", 5.0), ("3", "y", 11.0)]
    ]
    assert values(drugs.leading_drug(drugs.top_drugs(frame(spark, rows)))) == [
        ("y", 11.0)
    ]


def test_growth_skips_missing_months_and_is_null_after_zero_revenue(sales):
    growth = values(periods.monthly_growth(sales), "year", "month", "mom_growth_pct")
    assert growth == [
        (2020, 1, None),
        (2020, 2, 0.0),
        (2020, 4, 0.0),
        (2020, 12, -100.0),
        (2021, 1, None),
    ]


def test_recent_months_preserves_growth_in_first_row(sales):
    recent_df = periods.recent_months(periods.monthly_growth(sales), n=2)
    assert values(recent_df, "month", "prev_month_revenue", "mom_growth_pct") == [
        (12, 100.0, -100.0),
        (1, 0.0, None),
    ]


def test_growth_summary_breaks_ties_by_earliest_month(sales):
    average, *extremes = periods.growth_summary(periods.monthly_growth(sales)).first()
    assert average == pytest.approx(-100 / 3)
    assert extremes == [2020, 2, 0.0, 2020, 12, -100.0]


def test_reps_are_ranked_by_revenue_and_sorted_by_rounded_achievement(sales):
    assert values(
        reps.rep_performance(sales),
        "rep_name",
        "rank",
        "achievement_pct",
        "performance_status",
    ) == [
        ("r1", 1, 100.0, "Target Met"),
        ("r4", 4, 100.0, "Target Met"),
        ("r2", 1, 85.0, "Near Target"),
        ("r6", 1, 80.0, "Below Target"),
        ("r5", 5, 0.0, "Below Target"),
        ("r3", 3, None, "Below Target"),
    ]


def test_rep_summaries(sales):
    achievement_df = reps.compute_rep_achievement(sales)
    assert values(
        reps.get_best_and_worst_reps(achievement_df), "extreme", "rep_name"
    ) == [("best", "r1"), ("worst", "r3")]
    assert values(reps.status_distribution(achievement_df), "reps") == [
        (3,),
        (2,),
        (1,),
    ]
    assert values(
        reps.status_distribution(reps.compute_rep_achievement(sales, met=80, near=0)),
        "reps",
    ) == [(4,), (1,), (1,)]
    assert [name for (name,) in values(reps.rep_achievement(sales), "rep_name")] == [
        "r5",
        "r6",
        "r2",
        "r1",
        "r4",
        "r3",
    ]


def test_ytd_revenue_resets_each_year(sales):
    summary = values(
        periods.quarterly_summary(sales),
        "quarter",
        "cumulative_revenue_ytd",
        "pct_of_annual_revenue",
    )
    assert summary == [
        ("Q1", 200.0, 66.7),
        ("Q2", 300.0, 33.3),
        ("Q4", 300.0, 0.0),
        ("Q1", 50.0, 100.0),
    ]


def test_negative_growth_label_has_minus_sign(sales):
    growth = values(
        periods.yearly_growth(sales), "year", "total_revenue", "growth_label"
    )
    assert growth == [(2020, 300.0, None), (2021, 50.0, "-83.3%")]


def test_sql_reports_match_dataframe_reports_including_row_order(
    spark, odd_dir, warehouse
):
    warehouse.save(CLEAN_TABLE, clean_sales(spark, odd_dir))
    builders = (regions.region_sales, drugs.top_drugs, periods.monthly_growth)
    for name, build_report in zip(
        REPORTS,
        (*builders, reps.rep_performance, periods.quarterly_summary),
        strict=True,
    ):
        sql_df = build_sql_report(warehouse, name)
        expected_df = build_report(warehouse.table(CLEAN_TABLE))
        assert sql_df.dtypes == expected_df.dtypes
        assert values(sql_df) == values(expected_df)


def test_only_first_prescription_per_patient_and_drug_counts_as_new(spark):
    # The patient and prescription data is synthetic.
    dates = {"jan": dt.date(2024, 1, 5), "dec": dt.date(2023, 12, 31), None: None}
    rows = [(1, "A", "a", "dec")] * 2 + [
        (1, "A", "a", "jan"),
        (2, "A", "a", "jan"),
        (2, "A", "a", "jan"),
    ]
    rows += [
        (1, "A", "b", "jan"),
        (1, "B", "a", "jan"),
        (None, "A", "a", "jan"),
        (3, "A", "a", None),
    ]
    schema = "patient_id long, drug_class string, drug_name string, date date"
    assert_same_rows(
        prescription_metrics(
            frame(spark, [(*row, dates[month]) for *row, month in rows], schema)
        ),
        [
            ("A", "a", 2023, 12, 2, 1, 1, 1, 100.0),
            ("A", "a", 2024, 1, 3, 2, 1, 2, 75.0),
            ("A", "b", 2024, 1, 1, 1, 1, 0, 25.0),
            ("B", "a", 2024, 1, 1, 1, 1, 0, 100.0),
        ],
    )


def test_overlapping_postings_count_once_and_sales_in_gaps_are_detected(spark):
    def make_posting(rep, region, *dates):
        return 0, rep, region, *(date and dt.date.fromisoformat(date) for date in dates)

    rows = [
        make_posting("r1", "N", "2023-06-01", "2024-01-10"),
        make_posting("r1", "N", "2024-01-05", "2024-01-08"),
    ] * 2
    rows += [
        make_posting("r1", "N", "2024-01-11", "2024-01-14"),
        make_posting("r1", "N", "2024-01-16", None),
    ]
    postings_df = frame(
        spark,
        [*rows, make_posting("r2", "N", "2024-02-01", "2024-01-01")],
        POSTINGS_SCHEMA,
    )
    sales_df = frame(
        spark,
        [
            sale("in", "2024-01-14"),
            sale("gap"),
            sale("open", "2024-12-31"),
            sale("x", rep_name="r2"),
        ],
    )
    outside_df = coverage.sales_outside_postings(sales_df, postings_df)
    assert_same_rows(
        outside_df.select("sale_id", "posted_at_other_times"),
        [("gap", True), ("x", False)],
    )
    accounts_df = frame(
        spark,
        [(1, "N", 365.0), (2, "N", None), (3, "S", 5.0), (4, None, 1.0)],
        ACCOUNTS_SCHEMA,
    )
    expected = [
        (2024, "N", 2, 365.0, 40.0, 365 / 366, 4000 / 365, 366.0),
        (2024, "S", 1, 5.0, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(
        coverage.market_coverage(sales_df, postings_df, accounts_df), expected
    )
