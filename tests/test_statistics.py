"""Test distributions, hypothesis tests and sampling against NumPy, pandas and published values."""

import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force as plain
from tests.support import (
    assert_rows,
    get_data_dir,
    make_df,
    read_records,
    collect_tuples,
)
from veragauge.functions.kolmogorov import ks_survival
from veragauge.operators import distributions, normality, sampling, two_sample
from veragauge.plans import errors, ratings
from veragauge.sources.inputs import read_table


def sample(spark, values):
    return make_df(spark, "x double", [(value,) for value in values])


def group_errors(rows: list[dict], *keys: str) -> dict[tuple, list[float]]:
    groups = plain.group_by(rows, lambda row: tuple(row[key] for key in keys))
    return {
        key: [row["error"] for row in group_rows] for key, group_rows in groups.items()
    }


def reference_moments(values: list[float]) -> list:
    series = pd.Series(values)
    moments = (series.mean(), series.std(), series.skew(), series.kurt())
    return [
        len(values),
        *(None if math.isnan(value) else float(value) for value in moments),
    ]


def reference_ks_test(values: list[float], standardise: bool) -> tuple:
    distance = plain.ks_distance(values, standardise)
    return distance, distance and ks_survival(len(values), distance)


def test_shapiro_wilk_matches_published_example(spark):
    weights = sample(
        spark, [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236, None]
    )
    report = normality.normality_report(weights, "x").select(
        "n", "shapiro_w", "shapiro_p", "ks_d"
    )
    assert_rows(report, [(11, 0.788815, 0.006704, 0.259215)], tolerance=1e-6)


@pytest.mark.parametrize("small_groups", [True, False])
def test_shapiro_wilk_matches_reference_for_small_samples(spark, small_groups):
    rng = random.Random(5)
    samples = [[rng.expovariate(1) for _ in range(n)] for n in range(1, 15)]
    samples += [[1.0, 2.0, 3.0], [1.0, 1.0, 9.0], [0.1] * 7, [0.0, 0.0, 0.0, 1.0]]
    df = make_df(
        spark, "g int, x double", [(g, x) for g, xs in enumerate(samples) for x in xs]
    )
    result = normality.shapiro_wilk(df, "x", ["g"], small_groups=small_groups)
    expected = [(g, len(xs), *plain.shapiro_wilk(xs)) for g, xs in enumerate(samples)]
    assert_rows(result, expected, 1e-7)


def test_error_shapiro_wilk(spark, data_dir):
    groups = group_errors(plain.compute_monthly_errors(data_dir), "model", "area")
    expected = [
        (*key, len(values), *plain.shapiro_wilk(values))
        for key, values in groups.items()
    ]
    assert_rows(errors.error_shapiro_wilk(spark, data_dir), expected, 1e-7)


def test_error_ks_tests(spark, data_dir):
    groups = group_errors(plain.compute_monthly_errors(data_dir), "model", "area")
    expected = [
        (*k, len(xs), *reference_ks_test(xs, False), *reference_ks_test(xs, True))
        for k, xs in groups.items()
    ]
    assert_rows(errors.error_ks_tests(spark, data_dir), expected)


def test_price_error_analysis(spark, data_dir):
    rows = [
        row
        for row in plain.compute_monthly_errors(data_dir)
        if "2023-01" <= row["month"] <= "2024-12"
    ]
    expected = [
        (
            *key,
            *reference_moments(xs),
            *plain.shapiro_wilk(xs),
            *reference_ks_test(xs if len(xs) > 2 else [], True),
        )
        for key, xs in group_errors(rows, "model").items()
    ]
    assert_rows(errors.price_error_analysis(spark, data_dir), expected)


def test_row_error_normality(spark, data_dir):
    rows = [
        pair | {"error": float(pair["g"] - pair["a"])}
        for pair in plain.load_price_pairs(data_dir)
    ]
    groups = group_errors(rows, "model")
    expected = [
        (*key, *reference_moments(xs), plain.ks_distance(xs, True))
        for key, xs in groups.items()
    ]
    assert_rows(errors.row_error_normality(spark, data_dir), expected)


def test_error_qq_points(spark, data_dir):
    expected = []
    for key, values in group_errors(
        plain.compute_monthly_errors(data_dir), "model"
    ).items():
        n, sorted_values = len(values), sorted(values)
        probabilities = [(i - 0.3175) / (n + 0.365) for i in range(1, n + 1)]
        probabilities[0], probabilities[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        quantiles = list(map(plain.NORMAL.inv_cdf, probabilities))
        if len(set(values)) > 1:
            fit = [
                *np.polyfit(quantiles, sorted_values, 1),
                np.corrcoef(quantiles, sorted_values)[0, 1],
            ]
        else:
            fit = [0.0, values[0], None] if n > 1 else [None] * 3
        expected += [
            (*key, i + 1, sorted_values[i], quantiles[i], *fit) for i in range(n)
        ]
    assert_rows(errors.error_qq_points(spark, data_dir), expected)


def test_quartiles_and_histogram_for_small_sample(spark):
    df = sample(spark, [1, 2, 4, 8, 20, 21, None])
    assert collect_tuples(distributions.quartiles(df, "x")) == [(6, 2.5, 6, 17)]
    bins = distributions.histogram(df, "x", 4).select("bin", "frequency")
    assert_rows(bins, [(0, 3), (1, 1), (2, 0), (3, 2)])


def test_distributions_handle_constant_sample(spark):
    constant_df = sample(spark, [4] * 5)
    assert_rows(
        distributions.histogram(constant_df, "x", 2),
        [(0, 3.5, 4, 0, 0), (1, 4, 4.5, 5, 2)],
    )
    assert collect_tuples(distributions.box_summary(constant_df, "x")) == [
        (5, 4, 4, 4, 4, 4, 0)
    ]
    assert distributions.kernel_density(constant_df, "x").isEmpty()


def test_iqr_outliers_excludes_values_on_decimal_fences(spark):
    assert 3.1 - 1.5 * (3.3 - 3.1) > 2.8
    df = sample(spark, [2.7, 2.8, 3.1, 3.2, 3.2, 3.2, 3.3, 3.6, 3.7])
    assert_rows(
        distributions.iqr_outliers(df, "x"), [(2.7, 2.8, 3.6), (3.7, 2.8, 3.6)], 0
    )


def test_exact_median_matches_builtin_median(spark):
    df = spark.range(90_001, numPartitions=7).selectExpr(
        "CASE WHEN id < 4 THEN 0 WHEN id < 40004 THEN 1 ELSE 2 END AS g",
        "exp(hash(id) / 1e8) AS x",
    )
    expected = collect_tuples(df.groupBy("g").agg(F.median("x")))
    assert_rows(distributions.exact_median(df, "x", ["g"]), expected, 1e-14)


def test_bootstrap_interval_matches_normal_approximation_for_many_runs(spark):
    key_exprs = "'a' AS area", "'2023-01' AS month"
    price_expr = "if(id % 2 = 0, 110000, 130000) AS price_usd"
    generated = spark.range(12_100).selectExpr(
        "id AS run_id", "'m' AS model", price_expr, *key_exprs
    )
    actual = spark.range(1).selectExpr("100000.00 AS actual_price_usd", *key_exprs)
    # Errors of 10% and 30% have a standard deviation of 10, so the standard error is 10 / 110.
    margin = 1.96 * 10 / 110
    interval = sampling.bootstrap_mape_interval(generated, actual)
    assert_rows(
        interval, [("m", 12_100, 20.0, 20 - margin, 20 + margin)], tolerance=0.001
    )


def test_mann_whitney_with_all_values_tied(spark):
    df = make_df(
        spark, "g string, x int", [("a", 1), ("a", 1), ("b", 1), (None, 5), ("b", None)]
    )
    assert collect_tuples(two_sample.mann_whitney(df, "x", "g")) == [
        ("a", "b", 2, 1, 1.0, 0.5, None)
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    by_model = plain.group_by(
        plain.load_price_pairs(data_dir), lambda pair: pair["model"]
    )
    result = collect_tuples(errors.approx_error_quantiles(spark, data_dir))
    assert len(result) == 5 * len(by_model)
    for model, percentile, n, estimate in result:
        values = sorted(map(plain.pct_error, by_model[model]))
        min_rank = max(math.floor((percentile / 100 - 0.001) * n), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.001) * n + 1), n)
        assert n == len(values)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_review_cardinality_estimate_is_within_five_percent(spark, data_dir):
    reviews = read_records(data_dir, "reviews")
    groups = plain.group_by(
        reviews, lambda row: (row["model"], f"{row['inserted_at']:%Y-%m}")
    )
    groups |= plain.group_by(reviews, lambda row: (row["model"], "all"))
    result = {
        row[:2]: row[2:]
        for row in collect_tuples(ratings.estimate_review_cardinality(spark, data_dir))
    }
    assert result.keys() == groups.keys()
    for key, rows in groups.items():
        columns = ("movie_title", "review_text")
        distinct_counts = [
            len({row[column] for row in rows} - {None}) for column in columns
        ]
        assert result[key][0] == len(rows)
        assert result[key][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_bootstrap_matches_reference_run_level_bootstrap(spark):
    data_dir = get_data_dir("sf0.01")
    by_model = plain.group_by(
        plain.load_price_pairs(data_dir), lambda pair: pair["model"]
    )
    result = collect_tuples(errors.bootstrap_mape_interval(spark, data_dir))
    assert_rows(errors.bootstrap_mape_interval(spark, data_dir), result)
    assert {row[0] for row in result} == by_model.keys()
    for model, num_runs, mape, ci_low, ci_high in result:
        per_run = plain.group_by(by_model[model], lambda pair: pair["run_id"]).values()
        error_sums, counts = np.array(
            [(sum(map(plain.pct_error, run)), len(run)) for run in per_run]
        ).T
        assert (num_runs, mape) == (
            len(per_run),
            pytest.approx(error_sums.sum() / counts.sum()),
        )
        if num_runs < 30:
            assert (ci_low, ci_high) == (None, None)
            continue
        resample_indices = np.random.default_rng(0).integers(
            num_runs, size=(20_000, num_runs)
        )
        means = error_sums[resample_indices].sum(axis=1) / counts[resample_indices].sum(
            axis=1
        )
        assert 0.005 < (means < ci_low).mean() < 0.06
        assert 0.005 < (means > ci_high).mean() < 0.06


def test_bootstrap_preserves_interval_width_when_runs_share_buckets(spark):
    num_runs = 100_000
    generated = spark.range(num_runs).selectExpr(
        "id run_id",
        "'m' model",
        "'a' area",
        "'2023-01' AS month",
        "100000 + id price_usd",
    )
    actual = make_df(
        spark, "actual_prices", [("a", "2023-01", Decimal(100_000), None, None)]
    )
    interval = sampling.bootstrap_mape_interval(generated, actual).first()
    standard_error = 100 / math.sqrt(12 * num_runs)
    assert interval.ci_high - interval.ci_low == pytest.approx(
        2 * 1.96 * standard_error, rel=0.08
    )


def test_balanced_sample(spark):
    data_dir = get_data_dir("sf0.01")
    reviews_by_model = plain.group_by(
        read_records(data_dir, "reviews"), lambda row: row["model"]
    )
    sampled = (
        ratings.sample_reviews_per_model(spark, data_dir).orderBy("draw").collect()
    )
    sampled_by_model = plain.group_by(sampled, lambda row: row.model)
    for model, rows in reviews_by_model.items():
        ids = sorted(row["review_id"] for row in rows)
        indices = [ids.index(row.review_id) for row in sampled_by_model[model]]
        assert [row.draw for row in sampled_by_model[model]] == list(
            range(1, min(len(ids), 100) + 1)
        )
        assert indices == sorted(set(indices))
        assert abs(np.mean(indices) - (len(ids) - 1) / 2) <= 0.15 * len(ids)

    shuffled = read_table(spark, data_dir, "reviews").repartition(7)
    resampled = (
        sampling.balanced_sample(shuffled, "review_id", ["model"], seed=s)
        for s in (42, 1)
    )
    samples = [sampled, *(df.collect() for df in resampled)]
    sampled_ids = [{row.review_id for row in rows} for rows in samples]
    assert sampled_ids[0] == sampled_ids[1] != sampled_ids[2]
