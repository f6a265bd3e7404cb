"""Test reports on a small synthetic dataset against hand-calculated values."""

import math
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, assert_rows
from veragauge.jobs import reporting
from veragauge.plans.index import PLANS
from veragauge.sources.inputs import read_prices

ACTUAL_PRICES = {
    "2022-12": 500_000,
    "2023-01": 400_000,
    "2023-02": 500_000,
    "2023-05": 800_000,
}
# Run ID, model, month and price. Run 1 has errors of 10%, 25%, 20% and 0% where actuals exist.
GENERATED_PRICES = [
    (1, "A", "2022-12", 550_000),
    (1, "A", "2023-01", 500_000),
    (1, "A", "2023-02", 400_000),
    (1, "A", "2023-03", 450_000),
    (1, "A", "2023-05", 800_000),
    (2, "A", "2023-01", 340_000),
    (2, "A", "2023-02", None),
]
# Model, title, rating and text.
REVIEWS = [
    ("A", "Tide", "4/5", "good good"),
    ("A", " tide", "8/10", "Bad, odd!"),
    ("A", "Salt", "3", None),
    ("A", "Salt", "3.0", ""),
    ("A", "Salt", "none", None),
    ("B", "Tide", "5", None),
    ("B", "Unlisted", "5", None),
]
CRITIC_REVIEWS = [
    ("m/tide", "3/5", "good"),
    ("m/tide", "8/10", "bad"),
    ("m/tide", "B+", None),
    ("m/salt", "4", None),
    ("m/remake", "1", None),
]
# Run ID, check name, rows checked, rows failed and day logged.
QUALITY_CHECKS = [
    (1, "null_price_check", 5, 0, 2),
    (1, "null_price_check", 4, 0, 1),
    (2, "null_price_check", 2, 0, 1),
    (9, "null_price_check", 1, 1, 1),
]

EXPECTED = {
    "kpi_seasonal_bias": [
        ("A", "Bay", 1, "January", -20_000, 20.0, 2),
        ("A", "Bay", 2, "February", 100_000, 20.0, 2),
        ("A", "Bay", 5, "May", 0, 0.0, 1),
        ("A", "Bay", 12, "December", -50_000, 10.0, 1),
    ],
    "kpi_annual_summary": [
        ("A", "Bay", "2022", 500_000, 550_000, -50_000, 10.0, 1),
        ("A", "Bay", "2023", 520_000, 510_000, 15_000, 15.0, 3),
    ],
    # Monthly mean errors are 10%, 5%, 20% and 0%, with biases of -50,000, -20,000, 100,000 and 0 USD.
    "mape_summary": [("A", "Bay", 4, 8.75, 7.5, 20.0)],
    "block_bias": [("A", "Bay", 0, "2022-12", "2023-05", 4, 7500.0)],
    "missing_month_backfill": [
        (1, "Bay", "2023-04", "2023-04", 1, 1),
        (2, "Bay", "2023-02", "2023-02", 1, 0),
    ],
    "series_realism_check": [
        (1, "Bay", 3, 1, 2, 0, 3, "irregular"),
        (2, "Bay", 0, 0, 0, 0, 0, "too_short"),
    ],
    # Generated growth rates are -1/11 and -1/5; actual growth rates are -1/5 and 1/4.
    "trend_capture": [("A", 2, 50.0, -1.0, (1 / 5 - 1 / 11) / (1 / 5 + 1 / 4))],
    # In thousands, generated prices are 340 400 500 550 800 and actuals are 400 400 500 500 800.
    "price_distribution_distance": [("A", "Bay", 5, 0.2, 22_000.0)],
    "impute_sparse_truth": [
        *(
            ("Bay", month, float(price), False, 0)
            for month, price in ACTUAL_PRICES.items()
        ),
        ("Bay", "2023-03", 600_000.0, True, 2),
        ("Bay", "2023-04", 700_000.0, True, 2),
    ],
    "audit_reconciliation": [
        (1, "A", "Bay", "null_price_check", 2, 5, 0, 5, 0, "current"),
        (1, "A", "Bay", "out_of_range_check", 0, None, None, 5, 0, "missing"),
        (2, "A", "Bay", "null_price_check", 1, 2, 0, 2, 1, "stale"),
        (2, "A", "Bay", "out_of_range_check", 0, None, None, 2, 0, "missing"),
        (9, "A", "Bay", "null_price_check", 1, 1, 1, None, None, "orphaned"),
    ],
    # The sum of squared deviations for ratings 4, 8, 3 and 3 is 17.
    "rating_analysis": [
        ("A", 5, 4, 4.5, 17 / 3, math.sqrt(17 / 3), math.sqrt(3 / 17), 1.5),
        ("B", 2, 2, 5.0, 0.0, 0.0, math.inf, 0.0),
    ],
    "critic_validation": [
        ("Tide", "m/tide", 2, 5.5, 3, 17 / 3, 1 / 6),
        ("Salt", "m/salt", 1, 4.0, 2, 3.0, -1.0),
    ],
    # On a five-point scale, critics average 3.5 for Tide and 4 for Salt; A's valid ratings average 4 and 3.
    "critic_agreement": [("A", 2, -0.25, 0.75, -1.0), ("B", 1, 1.5, 1.5, None)],
    "align_rating_entries": [
        ("Tide", 0, 3.0, 4.0),
        ("Tide", 1, 8.0, 8.0),
        ("Tide", 2, None, 5.0),
        ("Salt", 0, 4.0, 3.0),
        ("Salt", 1, None, 3.0),
    ],
    # Relative frequencies of "good", "bad" and "odd" are 1/2, 1/4 and 1/4, versus the critics' 1/2, 1/2 and 0.
    "review_language_profile": [
        (
            "A",
            4,
            3,
            1.5,
            0.25,
            (math.log2(2 / 3) / 4 + 1 / 4 + math.log2(4 / 3) / 2) / 2,
        )
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    movies = [("m/remake", "Tide", 9), ("m/tide", "Tide", 1), ("m/salt", "Salt", 2)]
    tables = {
        "actual_prices": [
            ("Bay", m, Decimal(price), None, None) for m, price in ACTUAL_PRICES.items()
        ],
        "generated_prices": [
            (run_id, "Bay", month, model, price, None, None, None)
            for run_id, model, month, price in GENERATED_PRICES
        ],
        "reviews": [
            (review_id, 1, *review, None) for review_id, review in enumerate(REVIEWS)
        ],
        "movies": [(*movie, None, None) for movie in movies],
        "critic_reviews": [
            (review_id, *review) for review_id, review in enumerate(CRITIC_REVIEWS)
        ],
        "quality_audit": [
            (audit_id, run_id, "A", "Bay", *check, None, "info", datetime(2024, 1, day))
            for audit_id, (run_id, *check, day) in enumerate(QUALITY_CHECKS)
        ],
    }
    input_dir = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(spark, folder, name):
    assert_rows(PLANS[name](spark, folder), EXPECTED[name])


def test_block_bias_includes_trailing_partial_block(spark, folder):
    blocks = PLANS["block_bias"](spark, folder, block_size=3).select(
        "block", "months", "avg_bias"
    )
    assert_rows(blocks, [(0, 3, 10_000.0), (1, 1, 0.0)])


def test_error_analysis_writes_detail_tables(spark, warehouse, folder):
    reporting.price_error_analysis(warehouse, *read_prices(spark, folder))
    comparison_df = (
        warehouse.table("monthly_comparison").read().select("month_num", "error")
    )
    assert_rows(
        comparison_df, zip([12, 1, 2, 5], [50_000.0, 20_000.0, -100_000.0, 0.0])
    )
    assert_rows(
        warehouse.table("run_accuracy").read(),
        [(1, 4, 13.75, 15.0, 25.0, 0.0, 1), (2, 1, 15.0, 15.0, 15.0, 15.0, 2)],
    )
