"""Tests for column expressions, focusing on rounding and null-handling edge cases."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, corr, lit

from rxtally.functions import bands, dates, draws, labels, money, numbers
from tests.helpers import frame, values


def evaluate(spark, data_type, inputs, expression):
    df = frame(spark, [(value,) for value in inputs], f"x {data_type}")
    return [value for (value,) in values(df, expression(col("x")))]


def evaluate_totals(spark, pairs, expression):
    df = frame(
        spark,
        [tuple(map(amount, pair)) for pair in pairs],
        "a decimal(21,2), b decimal(21,2)",
    )
    return [value for (value,) in values(df, expression(col("a"), col("b")))]


def amount(text):
    return None if text is None else Decimal(text)


def test_money_sum_is_exact_in_any_order(spark):
    rng = random.Random(1)
    paise = [rng.randrange(-(10**14), 10**14) for _ in range(2000)]
    df = frame(spark, [(value / 100,) for value in paise] + [(None,)], "x double")
    for num_partitions in (1, 7):
        assert (
            df.repartition(num_partitions).agg(money.money_sum("x")).first()[0]
            == Decimal(sum(paise)) / 100
        )


def test_money_sum_handles_paise_totals_beyond_int64(spark):
    df = spark.range(20_000).select(lit(9_000_000_000_000.99).alias("x"))
    assert (
        df.agg(money.money_sum("x")).first()[0] == Decimal("9000000000000.99") * 20_000
    )


def test_money_aggregates_handle_all_null_input(spark):
    df = frame(spark, [(None,)], "x double")
    assert values(
        df.agg(
            money.money_sum("x"), money.money_sum_or_zero("x"), money.money_mean("x")
        )
    ) == [(None, 0, None)]


def test_money_percent_applies_rounding_mode_to_exact_ties(spark):
    pairs = [
        ("84.95", "100"),
        ("84.85", "100"),
        ("-84.85", "100"),
        ("1", "3"),
        ("1", "0"),
        (None, "1"),
    ]
    half_up = evaluate_totals(spark, pairs, lambda a, b: money.money_percent(a, b, 1))
    half_even = evaluate_totals(
        spark, pairs, lambda a, b: money.money_percent(a, b, 1, half_even=True)
    )
    assert half_up == [85.0, 84.9, -84.9, 33.3, None, None]
    assert half_even == [85.0, 84.8, -84.8, 33.3, None, None]


def test_money_percent_distinguishes_near_ties_from_exact_ties(spark):
    pairs = [("8494999999999.99", "10000000000000.00")]
    assert evaluate_totals(spark, pairs, lambda a, b: money.money_percent(a, b, 1)) == [
        84.9
    ]


@pytest.mark.parametrize("places", [0, 1, 2])
def test_round_half_even_matches_numpy(spark, places):
    inputs = [number / 200 for number in range(-600, 600)]
    rounded = evaluate(
        spark, "double", inputs, lambda x: numbers.round_half_even(x, places)
    )
    assert rounded == np.round(inputs, places).tolist()


def test_clip_preserves_nulls_and_ignores_missing_bounds(spark):
    inputs = [0.0, 1.0, 2.0, 9.0, None]
    assert evaluate(spark, "double", inputs, lambda x: numbers.clip(x, 1.0, 2.5)) == [
        1.0,
        1.0,
        2.0,
        2.5,
        None,
    ]
    assert (
        evaluate(spark, "double", inputs, lambda x: numbers.clip(x, None, None))
        == inputs
    )


def test_outside_range_is_false_for_boundary_values(spark):
    outside = evaluate(
        spark,
        "double",
        [0.9, 1.0, 2.0, 2.1, None],
        lambda x: numbers.outside_range(x, 1.0, 2.0),
    )
    assert outside == [True, False, False, True, None]


def test_truncate_at_least(spark):
    truncated = evaluate(
        spark,
        "double",
        [-7.5, 4.9, 5.9, 12.99, None],
        lambda x: numbers.truncate_at_least(x, 5),
    )
    assert truncated == [5, 5, 5, 12, None]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"12": 12.0, " 12.0 ": 12.0, "1.2e+01": 12.0, "-.5": -0.5, "+3.": 3.0}
    invalid = [
        "12 packs",
        "12d",
        "1f",
        "inf",
        "NaN",
        "1e999",
        "1,200.50",
        "0x10",
        "",
        "12\u2028",
        "\t1",
        None,
    ]
    parsed = evaluate(spark, "string", [*valid, *invalid], numbers.parse_number)
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_whole_number_accepts_only_int64_literals(spark):
    inputs = [" +7 ", str(-(2**63)), str(2**63), "7.0", "7e0"]
    assert evaluate(spark, "string", inputs, numbers.parse_whole_number) == [
        7,
        -(2**63),
        None,
        None,
        None,
    ]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "2024-02-29 ",
        "0000-01-01",
        None,
    ]
    assert (
        evaluate(spark, "string", inputs, dates.parse_date)
        == [dt.date(2024, 2, 29)] + [None] * 6
    )


def test_strict_parse_date_includes_invalid_value_in_error(spark):
    assert evaluate(
        spark, "string", [None], lambda x: dates.parse_date(x, strict=True)
    ) == [None]
    with pytest.raises(PySparkException, match="not an ISO date: 29/02/2024"):
        evaluate(
            spark, "string", ["29/02/2024"], lambda x: dates.parse_date(x, strict=True)
        )


def test_month_label_is_null_for_out_of_range_months(spark):
    assert evaluate(spark, "int", [-1, 0, 1, 12, 13], dates.month_label) == [
        None,
        None,
        "Jan",
        "Dec",
        None,
    ]


def test_format_id_pads_without_truncating(spark):
    assert evaluate(spark, "long", [7, 100_000, None], labels.format_id) == [
        "TXN-00007",
        "TXN-100000",
        None,
    ]


def test_currency_labels_round_half_even_and_avoid_negative_zero(spark):
    totals = list(map(amount, ["1234567.50", "2.50", "-0.40", "-1500.00", None]))
    expected = ["INR 1,234,568", "INR 2", "INR 0", "INR -1,500", None]
    assert evaluate(spark, "decimal(21,2)", totals, labels.currency_label) == expected
    totals = list(map(amount, ["1204000000", "250000", "350000", "-40000", "-60000"]))
    expected = ["INR 1204.0M", "INR 0.2M", "INR 0.4M", "INR 0.0M", "INR -0.1M"]
    assert evaluate(spark, "decimal(21,2)", totals, labels.millions_label) == expected


def test_growth_label_uses_sign_of_unrounded_growth(spark):
    cases = {
        ("107.05", "100"): "+7.0%",
        ("97.70", "100"): "-2.3%",
        ("100", "100"): "+0.0%",
        ("99.99", "100"): "-0.0%",
        ("-50", "-100"): "-50.0%",
        ("1000000000", "1"): "+99999999900.0%",
        ("5", "0"): None,
    }
    assert evaluate_totals(spark, cases, labels.growth_label) == list(cases.values())


def test_status_thresholds_are_inclusive_and_null_is_below_target(spark):
    statuses = evaluate(
        spark, "double", [100.0, 99.9, 85.0, 84.9, None], bands.performance_status
    )
    assert statuses == [
        "Target Met",
        "Near Target",
        "Near Target",
        "Below Target",
        "Below Target",
    ]


def test_weighted_choice_follows_weights_and_excludes_zero_weight_options(spark):
    choice = draws.weighted_choice(
        col("id"), 1, "test", {"never": 0, "rare": 1, "common": 9, "nor this": 0}
    )
    counts = Counter(name for (name,) in values(spark.range(10_000), choice))
    assert counts.keys() == {"rare", "common"}
    assert counts["rare"] == pytest.approx(1000, abs=120)


def test_uniform_draws_are_uncorrelated_across_seeds_and_streams(spark):
    first, *others = (
        draws.uniform(col("id"), *stream) for stream in [(1, "a"), (2, "a"), (1, "b")]
    )
    correlations = (
        spark.range(20_000).agg(*(corr(first, other) for other in others)).first()
    )
    assert max(map(abs, correlations)) < 0.03
