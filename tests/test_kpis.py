"""Tests for KPIs against hand-calculated results, and for the views that publish them."""

from decimal import Decimal

import pytest

from tests.support import assert_rows, make_df, collect_tuples
from veragauge.operators import kpis
from veragauge.operators.cleaning import filter_report
from veragauge.plans.kpis import kpi_view_slice
from veragauge.scratch import cached
from veragauge.sources import catalog


def make_single_area_prices(spark, rows):
    columns = ("run_id", "model", "month", "price_usd")
    records = [{"area": "Bay", **dict(zip(columns, row, strict=True))} for row in rows]
    return make_df(spark, "generated_prices", records)


@pytest.fixture(scope="module")
def actual(spark):
    prices = {"2023-01": 800_000, "2023-02": 1_000_000, "2023-04": 900_000}
    rows = [
        ("Bay", month, Decimal(price), None, None) for month, price in prices.items()
    ]
    return make_df(spark, "actual_prices", rows)


@pytest.fixture(scope="module")
def generated(spark):
    rows = [
        (1, "A", "2023-01", 760_000),
        (1, "A", "2023-02", 900_000),
        (1, "A", "2023-04", 900_000),
        (2, "A", "2023-01", 820_000),
        (2, "A", "2023-05", 810_000),
        (3, "B", "2023-01", 6_000_000),
        (3, "B", "2023-02", None),
        (3, "B", "2023-04", 990_000),
    ]
    return make_single_area_prices(spark, rows)


def test_monthly_error_uses_mean_price(generated, actual):
    report_df = filter_report(
        kpis.monthly_accuracy(generated, actual), {"model": "A"}, year=2023
    )
    assert_rows(
        report_df.select("month", "avg_llm_price", "percent_error", "llm_sample_count"),
        [
            ("2023-01", 790_000, 1.25, 2),
            ("2023-02", 900_000, 10, 1),
            ("2023-04", 900_000, 0, 1),
        ],
    )


def test_leaderboard_averages_row_level_errors(generated, actual):
    assert_rows(
        kpis.model_leaderboard(generated, actual),
        [
            ("A", 2, 4, 4.38, 30_000, "LLM_UNDERSHOOTS", 1),
            ("B", 1, 3, 330.0, -2_645_000, "LLM_OVERSHOOTS", 2),
        ],
    )


def test_quarterly_trend_weights_actual_prices_by_sample_count(generated, actual):
    assert_rows(
        kpis.quarterly_trend(generated, actual).drop(
            "area", "yr", "quarterly_price_diff"
        ),
        [
            ("A", 1, 866_667, 826_667, None, None),
            ("A", 2, 900_000, 900_000, 3.85, 8.87),
            ("B", 1, 900_000, 6_000_000, None, None),
            ("B", 2, 900_000, 990_000, 0.0, -83.5),
        ],
    )


def test_variance_suppression_uses_population_stddev(generated, actual):
    columns = (
        "actual_stddev",
        "llm_stddev",
        "variance_suppression_ratio",
        "smoothing_label",
    )
    assert_rows(
        kpis.variance_suppression(generated, actual).select(*columns),
        [
            (82_916, 58_949, 0.289, "MODERATE_SMOOTHING"),
            (81_650, 2_505_000, -29.6799, "LOW_SMOOTHING"),
        ],
    )


def test_variance_suppression_threshold_is_exclusive(spark, actual):
    rows = [(1, "A", "2023-01", 800_000), (1, "A", "2023-02", 940_000)]
    report_row = kpis.variance_suppression(
        make_single_area_prices(spark, rows), actual
    ).first()
    assert report_row.variance_suppression_ratio == 0.3
    assert report_row.smoothing_label == "MODERATE_SMOOTHING"


def test_tied_models_share_a_rank_and_nulls_rank_first(spark, actual):
    prices = {"low": 720_000, "high": 880_000, "worse": 400_000, "silent": None}
    rows = [
        (run_id, model, "2023-01", price)
        for run_id, (model, price) in enumerate(prices.items())
    ]
    leaderboard_df = kpis.model_leaderboard(
        make_single_area_prices(spark, rows), actual
    )
    assert dict(collect_tuples(leaderboard_df.select("model", "accuracy_rank"))) == {
        "silent": 1,
        "low": 2,
        "high": 2,
        "worse": 4,
    }


def test_max_bigint_prices_do_not_overflow(spark, actual):
    rows = [(run_id, "A", "2023-01", 2**63 - 1 - run_id) for run_id in range(3)] + [
        (0, "A", "2023-04", 1)
    ]
    reports = {
        name: report_df.collect()
        for name, report_df in kpis.all_kpis(
            make_single_area_prices(spark, rows), actual
        ).items()
    }
    assert max(row.avg_llm for row in reports["kpi_quarterly_trend"]) == 2**63 - 2


def test_cached_input_stays_cached(generated, actual):
    with cached(generated):
        kpis.model_leaderboard(generated, actual)
        assert generated.storageLevel.useMemory


def test_quality_gate_boundaries(spark):
    valid_counts = {1: 19, 2: 16, 3: 15}
    rows = [
        (
            run_id,
            "A",
            str(i),
            (
                [100_000, 5_000_000][i % 2]
                if i < valid_count
                else [99_999, 5_000_001][i % 2]
            ),
        )
        for run_id, valid_count in valid_counts.items()
        for i in range(20)
    ]
    quality_df = kpis.run_quality(make_single_area_prices(spark, rows))
    assert_rows(
        quality_df.select("run_id", "validity_rate_pct", "quality_gate"),
        [(1, 95.0, "PASS"), (2, 80.0, "WARN"), (3, 75.0, "FAIL")],
    )


def test_new_schema_exposes_existing_warehouse_data(spark, warehouse, generated):
    catalog.publish_schema(warehouse, "first_session", {"generated_prices": generated})
    catalog.publish_schema(warehouse, "second_session")
    published_df = spark.table("second_session.generated_prices").select(
        generated.columns
    )
    assert_rows(published_df, collect_tuples(generated))


def test_kpi_view_area_filter_is_parameterized(spark, awkward_dir):
    assert kpi_view_slice(spark, awkward_dir, "St. Orrel's Bay").count() > 0
    assert kpi_view_slice(spark, awkward_dir, "x' OR '1' = '1").count() == 0
