"""Tests that ordering operators match window functions while splitting large groups across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df, collect_tuples
from veragauge.operators import cleaning, ordering
from veragauge.operators.grouping import deduplicate_by_key


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, f"g{rng.randrange(30)}"]),
            row_id,
            value,
        )
        for row_id, value in enumerate(rng.choices([None, *range(-9, 30)], k=1500))
    ]
    return make_df(spark, "grp string, id int, value int", rows).repartition(5)


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_positions_and_summaries_match_window_functions(skewed, by):
    order_by = [F.desc_nulls_last("value"), "id"]
    window = Window.partitionBy(*by)
    position = F.row_number().over(window.orderBy(*order_by))
    expected_df = skewed.select("*", position, F.max("id").over(window))
    result_df = ordering.with_position(
        skewed, order_by, by, summary={"top": F.max("id")}
    )
    assert_rows(
        result_df.select(*skewed.columns, "position", "top"),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_running_totals(skewed, by):
    amount = F.coalesce("value", F.lit(0))
    expected_df = skewed.select(
        "*", F.sum(amount).over(Window.partitionBy(*by).orderBy("id"))
    )
    assert_rows(
        ordering.running_totals(skewed, {"total": amount}, ["id"], by),
        collect_tuples(expected_df),
    )


def test_skewed_group_is_split_across_partitions(skewed):
    numbered_df = ordering.with_position(skewed.filter("grp = 'hot'"), ["id"], ["grp"])
    partition_sizes = [
        size
        for _, size in collect_tuples(
            numbered_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize(("width", "block_rows"), [(5, 5), (5, 64), (1, 7)])
def test_moving_average_across_blocks(skewed, width, block_rows):
    window = Window.partitionBy("grp").orderBy("id").rowsBetween(1 - width, 0)
    expected_avg = F.when(
        F.count("value").over(window) == width, F.avg("value").over(window)
    )
    result_df = ordering.moving_average(
        skewed, "value", ["id"], width, ["grp"], block_rows=block_rows
    )
    assert_rows(
        result_df.select("id", "moving_avg"),
        collect_tuples(skewed.select("id", expected_avg)),
    )


def test_rank_by_ignores_floating_point_error(spark):
    report_df = make_df(
        spark, "model string, x double", [("a", 0.3), ("b", 0.1 + 0.2), ("c", 0.4)]
    )
    ranked_df = ordering.rank_by(report_df, "x", "rank").drop("x")
    assert_rows(ranked_df, [("a", 1), ("b", 1), ("c", 3)])


def test_deduplicate_keeps_one_row_per_key(spark):
    rows = [(None, 1, "x"), (None, 2, None), ("k", 0, "y")]
    df = make_df(spark, "k string, at int, v string", rows)
    assert_rows(deduplicate_by_key(df, ["k"], ["at"]), [(None, 2, None), ("k", 0, "y")])
    assert_rows(
        deduplicate_by_key(df, ["k"], ["at"], "first"), [(None, 1, "x"), ("k", 0, "y")]
    )


def test_sort_report_supports_nulls_first_and_last(spark):
    report_df = make_df(spark, "x int", [(1,), (None,), (2,)])

    def collect_sorted(sort_key, **options):
        return [
            row.x
            for row in cleaning.sort_report(report_df, [sort_key], **options).collect()
        ]

    assert collect_sorted("x") == [None, 1, 2]
    assert collect_sorted("x desc", nulls_last=True) == [2, 1, None]
    assert collect_sorted("x desc", reverse=True) == [1, 2, None]


def test_preview_returns_first_or_last_rows(skewed):
    assert [row.id for row in cleaning.preview(skewed, ["id"], 2).collect()] == [0, 1]
    tail_df = cleaning.preview(skewed, ["id"], 2, last=True)
    assert [row.id for row in tail_df.collect()] == [1498, 1499]
