"""Tests for physical plan properties that matter at scale but go unnoticed on small datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows, get_data_dir, make_df, collect_tuples
from veragauge.operators import critics, grouping
from veragauge.plans.index import PLANS


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield lambda name: get_final_plan(PLANS[name](spark, get_data_dir("sf0.001")))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("row_errors", 0),
        ("classify_ratings", 0),
        ("recent_audit", 0),
        ("kpi_monthly_accuracy", 1),
        ("kpi_run_quality", 1),
        ("compare_monthly", 1),
        ("missing_month_backfill", 1),
        ("kpi_variance_suppression", 2),
        ("error_shapiro_wilk", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert "Python" not in plan


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "GreaterThanOrEqual(price_usd,100000)" in plan_of("valid_only_leaderboard")
    assert plan_of("kpi_view_slice").count("EqualTo(area,Port Halvane)") == 2
    assert "review_text" not in plan_of("critic_validation")


def test_realism_check_aggregates_per_series_with_one_sort(plan_of):
    plan = plan_of("series_realism_check")
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]", re.sub(r"#\d+L?", "", plan)
    )
    assert set(grouping_keys) == {"run_id, area"}
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_error_histogram_scans_prices_once(plan_of):
    assert plan_of("error_histogram").count("generated_prices.parquet") == 1


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("rating_analysis", "reviews", 1),
        ("rating_iqr_outliers", "reviews", 2),
        ("serving_accuracy", "generated_prices", 1),
    ],
)
def test_large_table_has_expected_scan_count(
    spark, plan_of, monkeypatch, name, table, scans
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(df) -> None:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())

    def write_spy(writer, *args):
        record_plan(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    record_plan(PLANS[name](spark, get_data_dir("sf0.001")))
    assert "".join(plans).count(f"/{table}.parquet") == scans


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Yield a function that disables lookup broadcasts and lowers the AQE skew join thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }

    def disable_broadcasts() -> None:
        monkeypatch.setattr(grouping, "BROADCAST_BYTES", -1)
        for setting in settings.items():
            spark.conf.set(*setting)

    yield disable_broadcasts
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "name",
    [
        "align_rating_entries",
        "quarantine_unreliable_runs",
    ],
)
def test_lookup_results_are_unchanged_without_broadcast(
    spark, awkward_dir, without_broadcasts, name
):
    expected = collect_tuples(PLANS[name](spark, awkward_dir))
    without_broadcasts()
    assert_rows(PLANS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("join", [critics.critic_benchmark, critics.critic_reviews_for])
def test_hot_movie_key_triggers_skew_join(spark, without_broadcasts, join):
    without_broadcasts()
    movies_df = spark.range(50).selectExpr(
        "string(id) link", "string(id) movie_title", "id ordinal"
    )
    skewed_key_expr = "string(if(id % 10 = 0, id % 49, 0)) AS link"
    columns = (
        "id AS ordinal",
        skewed_key_expr,
        "'4' AS review_score",
        "'' AS review_text",
    )
    reviews_df = spark.range(20_000).selectExpr(*columns)
    joined_df = join(movies_df, reviews_df)
    assert "skew=true" in get_final_plan(joined_df) and joined_df.count() == 20_000


def test_large_lookup_has_no_broadcast_hint(spark):
    small_df = make_df(spark, "id bigint", [(1,)])
    large_df = spark.range(10**9)
    assert grouping.broadcast_if_small(small_df) is not small_df
    assert grouping.broadcast_if_small(large_df) is large_df


def test_collect_model_rows_rejects_too_many_models(spark):
    with pytest.raises(ValueError, match="model names"):
        grouping.collect_model_rows(spark.range(10**9))
