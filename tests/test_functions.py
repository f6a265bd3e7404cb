"""Test column expressions against known values and Python reference implementations."""

import math
import random
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import evaluate_column_function, make_df, collect_tuples
from veragauge.functions import arithmetic, kolmogorov, months, normal, numbers, text

fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def assert_column_results(spark, function, expected: dict):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, expected),
                strict=True,
            )
        )
        == expected
    )


def test_first_number_is_never_signed_or_rescaled(spark):
    expected = {"4": 4, "3.5/5": 3.5, "8/10": 8, "5-Mar": 5, "a 4.5": 4.5}
    expected |= {"-3": 3, ".5": 5, "3,5/5": 3}
    assert_column_results(
        spark,
        numbers.first_number,
        expected | dict.fromkeys(["B+", "４", "nan", "", None]),
    )


@fast_settings
@given(st.lists(st.text("0123456789./ -a\n٤"), min_size=40))
def test_first_number_matches_reference(spark, texts):
    expected = [brute_force.extract_first_number(raw) for raw in texts]
    assert evaluate_column_function(spark, numbers.first_number, texts) == expected


def test_strict_score_accepts_only_plain_numbers_and_scores_out_of_five(spark):
    invalid = dict.fromkeys(["8/10", "5-Mar", "Score: 4", "-3", ".5", "4/50", "", None])
    assert_column_results(
        spark, numbers.strict_score, {"4.8": 4.8, "\t7/5 ": 7, "0": 0} | invalid
    )


def test_five_point_score_rescales_valid_fractions(spark):
    expected = {
        "8/10": 4,
        "3 / 4": 3.75,
        "3/0": 3,
        "5-Mar": 5,
        "2.3/2.3": 5,
        "B+": None,
    }
    assert_column_results(spark, numbers.five_point_score, expected)


def test_is_out_of_ten_checks_only_suffix_of_first_number(spark):
    non_matches = dict.fromkeys(["80/100", "7/5", "6, or 8/10", "8"], False)
    assert_column_results(
        spark,
        numbers.is_out_of_ten,
        {"8/10": True, "7.5 Out of 10!": True} | non_matches,
    )


def test_whole_number_is_exact_over_the_64_bit_range(spark):
    valid = {"765000": 765_000, "765000.00": 765_000, "7.65e5": 765_000, "-5": -5}
    boundaries = {f"{2**63 - 1}.0": 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = [
        "765000.5",
        "1." + "0" * 30 + "1",
        str(2**63),
        "1e19",
        "1e-30",
        "750,000",
        "NaN",
        "",
    ]
    assert_column_results(
        spark, numbers.whole_number, valid | boundaries | dict.fromkeys(invalid)
    )


def test_parses_month_labels(spark):
    valid = {
        "Jan-1990": "1990-01",
        " JAN-69 ": "1969-01",
        "dec-68": "2068-12",
        "9-Sep": "2009-09",
        "96-Sep": "1996-09",
        "2023-01": "2023-01",
        "2024-02-29": "2024-02",
    }
    invalid = [
        "2023-13",
        "2023-1",
        "2023/01",
        "2023-02-29",
        "Jan-9",
        "January-90",
        "2023-01\n",
    ]
    assert_column_results(
        spark, months.read_month, valid | dict.fromkeys([*invalid, "0000-01", "", None])
    )


def test_month_index_round_trips(spark):
    keys = ["0001-01", "1999-12", "2000-01", "9999-12"]
    assert (
        evaluate_column_function(
            spark, lambda month: months.month_at(months.month_index(month)), keys
        )
        == keys
    )


def test_clock_stamp_ignores_the_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        actual = evaluate_column_function(
            spark, months.clock_stamp, [dst_gap_timestamp], "timestamp_ntz"
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert actual == [20240310023059]


def test_tokenization_and_whitespace_handling(spark):
    assert_column_results(
        spark, text.word_count, {"a\xa0b\n c — d": 5, "": 0, " \t": 0}
    )
    assert_column_results(
        spark,
        text.words,
        {"Don't re-do Café42": ["don", "t", "re", "do", "café"], "42": []},
    )
    assert_column_results(
        spark, text.title_key, {"\xa0 Étoile du Nord\t\n": "étoile du nord"}
    )


def test_template_values_are_not_expanded_recursively(spark):
    rendered = evaluate_column_function(
        spark, lambda _: text.fill_template('{{"a": "{value}"}} %s'), ["{place} $1"]
    )
    assert rendered == ['{"a": "{place} $1"} %s']


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_ratio_is_exact(spark, places):
    rng, scale = random.Random(places), 10**places
    ratios = [
        (rng.randint(-(10**9), 10**9), rng.choice([2, -8, 200, 7])) for _ in range(200)
    ]
    ratios += [(10**12 + offset, 2 * 10**12 * scale) for offset in (-1, 0, 1)] + [
        (2**63 - 1, 2)
    ]

    def reference_ratio(numerator, denominator):
        magnitude = Fraction(
            math.floor(abs(Fraction(numerator * scale, denominator)) + Fraction(1, 2)),
            scale,
        )
        return (float if places else int)(
            magnitude if numerator * denominator > 0 else -magnitude
        )

    ratio = F.expr(arithmetic.rounded_ratio("value[0]", "value[1]", places))
    actual = evaluate_column_function(
        spark, lambda _: ratio, [*ratios, (1, 0)], "array<bigint>"
    )
    assert actual == [*(reference_ratio(*pair) for pair in ratios), None]


def test_exact_sum_does_not_overflow(spark):
    values = [2**63 - 1] * 5 + [-(2**63), -1, 12345]
    df = make_df(spark, "x bigint", [(value,) for value in [*values, None]])
    assert df.selectExpr(arithmetic.exact_sum("x")).first()[0] == sum(values)


def test_round_half_up_tolerates_floating_point_error(spark):
    near_ties = [1.005, -1.005, math.nextafter(0.125, 0), 0.1249999]
    actual = evaluate_column_function(
        spark,
        lambda _: F.expr(arithmetic.round_half_up("value", 2)),
        near_ties,
        "double",
    )
    assert actual == [1.01, -1.01, 0.13, 0.12]


def test_normal_cdf_and_quantile_match_reference(spark):
    points = [*np.linspace(-12, 12, 481).tolist(), -1e300, 1e300]
    actual = evaluate_column_function(spark, normal.normal_cdf, points, "double")
    assert actual == pytest.approx(
        list(map(brute_force.NORMAL.cdf, points)), abs=1e-14, rel=0
    )

    probabilities = [
        1e-300,
        1e-14,
        1e-9,
        *np.linspace(0.001, 0.999, 200).tolist(),
        1 - 1e-12,
    ]
    df = make_df(spark, "p double", zip([*probabilities, 0.0, 0.5, 1.0]))
    actual = dict(collect_tuples(normal.with_normal_quantile(df, "p", "z")))
    expected = list(map(brute_force.NORMAL.inv_cdf, probabilities))
    assert [actual[p] for p in probabilities] == pytest.approx(expected, rel=1e-13)
    assert [actual[0.0], actual[0.5], actual[1.0]] == [None, 0.0, None]


def test_kolmogorov_matches_published_values():
    # Example from Marsaglia, Tsang and Wang (2003), and 5% critical values from Miller (1956).
    assert kolmogorov.ks_survival(10, 0.274) == pytest.approx(
        1 - 0.6284796154565043, abs=1e-12
    )
    for n, critical_value in {
        1: 0.975,
        2: 0.84189,
        5: 0.56328,
        20: 0.29408,
        100: 0.13403,
    }.items():
        assert kolmogorov.ks_survival(n, critical_value) == pytest.approx(
            0.05, abs=3e-5
        )


@pytest.mark.parametrize("n", [1, 3, 24, 400, 1500])
def test_kolmogorov_matches_simulation(n):
    samples = np.sort(np.random.default_rng(n).random((8000, n)), axis=1)
    ks_statistics = (np.abs(samples - (np.arange(n) + 0.5) / n) + 0.5 / n).max(axis=1)
    for alpha in (0.01, 0.1, 0.5, 0.9):
        critical_value = np.quantile(ks_statistics, 1 - alpha)
        assert kolmogorov.ks_survival(n, critical_value) == pytest.approx(
            alpha, abs=0.02
        )


def test_kolmogorov_is_exact_for_large_samples():
    # From the tables of Marsaglia, Tsang and Wang (2003).
    assert kolmogorov.ks_survival(2000, 0.04) == pytest.approx(
        1 - 0.99676943191713, abs=1e-9
    )
    p_values = [kolmogorov.ks_survival(n, 1 / math.sqrt(n)) for n in (999, 1000, 1001)]
    assert np.diff(p_values, 2) == pytest.approx(0, abs=1e-7)
