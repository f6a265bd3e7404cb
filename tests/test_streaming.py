"""Test that streams match their batch results after a failure, a restart and late-arriving files."""

import random
from datetime import datetime, timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force as plain
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    read_records,
    stop_at_commit,
)
from veragauge.plans.intake_sql import FALLBACK_OUTAGES
from veragauge.plans.kpis_sql import KPI_RUN_QUALITY
from veragauge.sources.inputs import read_table_stream, read_table
from veragauge.streaming import monitors


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds a Parquet file to the source directory and returns its stream."""
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def add_file(name, rows):
        pq.write_table(
            make_arrow_table(name, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return read_table_stream(spark, str(source_dir), name, files_per_batch=1)

    return add_file


@pytest.fixture
def run_with_a_stop(deliver, warehouse, awkward_dir):
    """Force a replay by failing after the second micro-batch is written but not yet checkpointed."""

    def run(start_stream, source_table, sink_table):
        rows = read_records(awkward_dir, source_table)
        random.Random(0).shuffle(rows)
        start_stream(warehouse, deliver(source_table, rows[0::3])).wait()
        with stop_at_commit(sink_table, after=True), pytest.raises(
            StreamingQueryException, match=sink_table
        ):
            start_stream(warehouse, deliver(source_table, rows[1::3])).wait()
        return start_stream(warehouse, deliver(source_table, rows[2::3])).wait()

    return run


def test_run_alerts(run_with_a_stop, awkward_dir):
    alerts = run_with_a_stop(
        monitors.watch_run_quality, "generated_prices", "run_counters"
    )
    select_list = ", ".join(alerts.columns)
    expected_sql = (
        f"SELECT {select_list} FROM ({KPI_RUN_QUALITY}) WHERE quality_gate <> 'PASS'"
    )
    assert_matches_sql(alerts, awkward_dir, expected_sql)


def test_area_leaderboard(spark, run_with_a_stop, awkward_dir):
    def start_stream(warehouse, prices):
        actual = read_table(spark, awkward_dir, "actual_prices")
        return monitors.monitor_model_accuracy(warehouse, prices, actual)

    groups = plain.group_by(
        plain.load_price_pairs(awkward_dir), lambda pair: (pair["area"], pair["model"])
    )
    mapes = {key: fmean(map(plain.pct_error, pairs)) for key, pairs in groups.items()}
    expected = []
    for key, pairs in groups.items():
        bias = fmean(pair["a"] - pair["g"] for pair in pairs)
        last_inserted_at = max(pair["inserted_at"] for pair in pairs)
        num_better = sum(
            area == key[0] and mape < mapes[key] - 1e-9
            for (area, _), mape in mapes.items()
        )
        expected.append(
            (*key, len(pairs), mapes[key], bias, last_inserted_at, num_better + 1)
        )
    assert_rows(
        run_with_a_stop(start_stream, "generated_prices", "area_leaderboard"), expected
    )


def test_rating_windows(run_with_a_stop, awkward_dir):
    windowed_rows = [
        (
            row["model"],
            row["inserted_at"].date() - timedelta(day_offset),
            row["rating_raw"],
        )
        for row in read_records(awkward_dir, "reviews")
        for day_offset in range(7)
    ]
    expected = []
    for window, rows in plain.group_by(windowed_rows, lambda row: row[:2]).items():
        ratings = [
            rating
            for *_, raw in rows
            if (rating := plain.extract_first_number(raw)) is not None
        ]
        num_out_of_range = sum(not 1 <= r <= 5 for r in ratings)
        mean = fmean(ratings) if ratings else None
        expected.append(
            (*window, len(rows), len(rows) - len(ratings), num_out_of_range, mean)
        )
    assert_rows(
        run_with_a_stop(monitors.watch_ratings, "reviews", "rating_windows"), expected
    )


def test_fallback_outages(run_with_a_stop, awkward_dir):
    start_stream = monitors.watch_fallback_outages
    outages = run_with_a_stop(start_stream, "price_responses", "fallback_requests")
    assert_matches_sql(outages, awkward_dir, FALLBACK_OUTAGES)


def test_alert_is_updated_then_cleared(deliver, warehouse):
    def ingest_and_get_quality_gates(prices):
        rows = [{"run_id": 1, "area": "a", "price_usd": price} for price in prices]
        alerts = monitors.watch_run_quality(
            warehouse, deliver("generated_prices", rows)
        ).wait()
        return [alert.quality_gate for alert in alerts.collect()]

    assert ingest_and_get_quality_gates([None]) == ["FAIL"]
    assert ingest_and_get_quality_gates([500_000] * 4) == ["WARN"]
    assert ingest_and_get_quality_gates([500_000] * 15) == []


def test_late_request_merges_two_outages(deliver, warehouse):
    def ingest_and_get_requests_per_outage(*minute_offsets):
        base_time = datetime(2025, 9, 1, 12)
        rows = [
            {
                "request_id": offset,
                "source_used": False,
                "received_at": base_time + timedelta(minutes=offset),
            }
            for offset in minute_offsets
        ]
        monitor = monitors.watch_fallback_outages(
            warehouse, deliver("price_responses", rows)
        )
        outages = monitor.wait().collect()
        assert monitor.query.lastProgress.stateOperators == []
        return [outage.requests for outage in outages]

    assert ingest_and_get_requests_per_outage(0, 60) == [1, 1]
    assert ingest_and_get_requests_per_outage(30, 60) == [3]
