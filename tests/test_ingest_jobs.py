"""Tests for ingest job output, idempotency and recovery from interruptions."""

import json

import pytest

from tests import brute_force as plain
from tests.support import (
    assert_rows,
    read_records,
    collect_tuples,
)
from veragauge.plans import governance
from veragauge.sources.inputs import read_table


def expected_merged_prices(data_dir: str) -> tuple[list[dict], set[int]]:
    updates = plain.get_latest_elements(
        plain.parse_price_elements(read_records(data_dir, "price_responses"))
    )
    existing = {
        plain.price_key(row): row for row in read_records(data_dir, "generated_prices")
    }
    return list((existing | updates).values()), {run_id for run_id, _, _ in updates}


def test_published_leaderboard_updates_after_ingest(spark, data_dir):
    stages = {
        "before": read_records(data_dir, "generated_prices"),
        "after": expected_merged_prices(data_dir)[0],
    }
    actual_prices = plain.load_actual_prices(data_dir)
    expected = []
    for stage, prices in stages.items():
        matched_rows = (
            row for row in prices if (row["area"], row["month"]) in actual_prices
        )
        for model, rows in plain.group_by(
            matched_rows, lambda row: row["model"]
        ).items():
            priced_rows = [row for row in rows if row["price_usd"] is not None]
            errors = [
                abs(r["price_usd"] / actual_prices[r["area"], r["month"]] - 1)
                for r in priced_rows
            ]
            mape = (
                (20_000 * sum(errors) / len(errors) + 1) // 2 / 100 if errors else None
            )
            expected.append(
                (stage, model, len({row["run_id"] for row in rows}), len(rows), mape)
            )
    assert_rows(governance.live_kpi_views(spark, data_dir), expected)
