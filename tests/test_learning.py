"""Tests for fitted models against dense reference solutions and held-out data."""

import math
import random
from decimal import Decimal
from statistics import fmean, pstdev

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
from veragauge.jobs import training
from veragauge.learning import calibration, failure_modes, regimes, wording
from veragauge.plans import learned
from veragauge.sources.inputs import read_prices, read_table


@pytest.fixture(scope="module")
def larger_dir():
    return get_data_dir("sf0.01")


def huber_loss(residuals: np.ndarray) -> float:
    abs_errors = np.abs(residuals)
    return float(
        np.where(abs_errors <= 0.1, abs_errors**2 / 2, 0.1 * (abs_errors - 0.05)).mean()
    )


def test_calibration_minimizes_huber_loss(spark, data_dir):
    pairs_by_model = plain.group_by(
        (p for p in plain.load_price_pairs(data_dir) if p["g"] > 0),
        lambda p: p["model"],
    )
    fits = collect_tuples(learned.robust_calibration(spark, data_dir))
    non_constant_models = {
        model
        for model, rows in pairs_by_model.items()
        if len({row["g"] for row in rows}) > 1
    }
    assert {row[0] for row in fits} == non_constant_models
    for model, n, intercept, slope, loss in fits:
        x, y = np.log(
            [(float(pair["g"]), float(pair["a"])) for pair in pairs_by_model[model]]
        ).T
        residuals = np.zeros(len(x))
        for _ in range(2000):
            weights = np.sqrt(0.1 / np.maximum(np.abs(residuals), 0.1))
            residuals = y - np.polyval(
                np.polyfit(x - x.mean(), y, 1, w=weights), x - x.mean()
            )
        assert (n, loss) == (
            len(x),
            pytest.approx(huber_loss(y - intercept - slope * x)),
        )
        assert loss <= huber_loss(residuals) * 1.0001 + 1e-12


def test_calibration_handles_small_samples_of_extreme_or_near_constant_prices(spark):
    rng = random.Random(4)
    actual_prices = {
        f"2000-{month:02d}": rng.randint(100_000, 5_000_000) for month in range(1, 7)
    }
    prices_by_model = {
        f"model {model_index}": [
            (
                rng.randint(1, 10 ** rng.randint(1, 18))
                if model_index % 2
                else 500_000 + month_index % 3
            )
            for month_index in range(rng.randint(2, 6))
        ]
        for model_index in range(40)
    }
    generated_rows = [
        {"model": model, "area": "a", "month": month, "price_usd": price}
        for model, series in prices_by_model.items()
        for month, price in zip(actual_prices, series, strict=False)
    ]
    actual_rows = [
        ("a", month, Decimal(price), None, None)
        for month, price in actual_prices.items()
    ]
    input_dfs = make_df(spark, "generated_prices", generated_rows), make_df(
        spark, "actual_prices", actual_rows
    )

    fits = calibration.robust_calibration(*input_dfs).collect()
    assert len(fits) == len(prices_by_model)
    for fit in fits:
        x = np.log(np.array(prices_by_model[fit.model], float))
        y = np.log(list(actual_prices.values()))[: fit.n]
        clipped_residuals = np.clip(y - fit.intercept - fit.slope * x, -0.1, 0.1)
        # The loss is convex, so a zero gradient implies a global minimum.
        assert (
            np.abs(
                [
                    clipped_residuals.mean(),
                    (clipped_residuals * (x - x.mean()) / x.std()).mean(),
                ]
            ).max()
            < 1e-4
        )


def test_rating_effects_match_closed_form_ridge_solution(spark, data_dir):
    samples = [
        (
            [("model", row["model"]), ("title", row["movie_title"].strip().lower())],
            rating,
        )
        for row in read_records(data_dir, "reviews")
        if row["movie_title"] is not None
        and 1 <= (rating := plain.extract_first_number(row["rating_raw"]) or 0) <= 5
    ]
    effects = sorted({effect for pair, _ in samples for effect in pair})
    design = np.array(
        [[effect in pair for effect in effects] for pair, _ in samples], dtype=float
    )
    target = np.array([rating for _, rating in samples])
    gram = design.T @ design + 10 * np.eye(len(effects))
    solution = np.linalg.solve(gram, design.T @ (target - target.mean()))
    expected = [
        (*effect, int(design[:, i].sum()), solution[i])
        for i, effect in enumerate(effects)
    ]
    assert_rows(learned.rating_bias_effects(spark, data_dir), expected, tolerance=1e-4)


def best_known_inertia(points: np.ndarray) -> float:
    """Return the lowest within-cluster sum of squares across random k-means restarts."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(100):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def test_failure_mode_kmeans_converges_and_is_deterministic(spark, data_dir):
    prices_by_run = plain.group_by(
        read_records(data_dir, "generated_prices"), lambda row: row["run_id"]
    )
    pairs_by_run = plain.group_by(
        (p for p in plain.load_price_pairs(data_dir) if p["g"] > 0),
        lambda p: p["run_id"],
    )
    expected_features = []
    for run_id, pairs in pairs_by_run.items():
        log_ratios = [math.log(pair["g"] / pair["a"]) for pair in pairs]
        invalid_rate = fmean(
            not plain.is_plausible(row["price_usd"]) for row in prices_by_run[run_id]
        )
        expected_features.append(
            (run_id, invalid_rate, fmean(log_ratios), pstdev(log_ratios))
        )
    modes_df = learned.run_failure_modes(spark, data_dir)
    assert_rows(modes_df.drop("cluster"), expected_features)

    runs_pdf = modes_df.toArrow().to_pandas()
    points = runs_pdf[list(failure_modes.FEATURES)]
    centroids = points.groupby(runs_pdf.cluster).mean().to_numpy()
    nearest_cluster = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster == runs_pdf.cluster).mean() >= 0.99
    inertia = ((points.to_numpy() - centroids[runs_pdf.cluster]) ** 2).sum()
    assert inertia <= 1.2 * best_known_inertia(points.to_numpy())
    sort_keys = [
        (-len(run_ids), run_ids.min())
        for _, run_ids in runs_pdf.groupby("cluster").run_id
    ]
    assert len(sort_keys) == 5 and sort_keys == sorted(sort_keys)

    generated_df, actual_df = read_prices(spark, data_dir)
    assert_rows(
        failure_modes.run_failure_modes(generated_df.repartition(3), actual_df),
        collect_tuples(modes_df),
    )


@pytest.mark.parametrize(
    ("prices", "clusters"),
    [
        ([500_000] * 4, 1),
        ([500_000, 500_000, 7], 2),
        ([500_000, 500_001, 500_002, 500_003, 7], 5),
    ],
)
def test_cluster_count_is_reduced_only_for_too_few_distinct_points(
    spark, prices, clusters
):
    key = {"area": "a", "month": "2023-01"}
    rows = [
        key | {"run_id": run_id, "price_usd": price}
        for run_id, price in enumerate(prices)
    ]
    actual_df = make_df(
        spark, "actual_prices", [key | {"actual_price_usd": Decimal(500_000)}]
    )
    modes_df = failure_modes.run_failure_modes(
        make_df(spark, "generated_prices", rows), actual_df
    )
    assert {row.cluster for row in modes_df.collect()} == set(range(clusters))


def test_outlier_runs_do_not_merge_large_clusters(spark):
    rng = random.Random(1)
    key = {"area": "a", "month": "2023-01"}
    prices = [level + rng.randint(-3000, 3000) for level in (510_000, 675_000) * 5000]
    prices += [1, 500, 5000, 5_000_001]
    rows = [
        key | {"run_id": run_id, "price_usd": price}
        for run_id, price in enumerate(prices)
    ]
    actual_df = make_df(
        spark, "actual_prices", [key | {"actual_price_usd": Decimal(500_000)}]
    )
    modes_df = failure_modes.run_failure_modes(
        make_df(spark, "generated_prices", rows), actual_df
    )
    assert_rows(modes_df.groupBy("cluster").count(), enumerate([5000, 5000, 2, 1, 1]))


def test_regime_count_is_not_capped(spark):
    levels = [120_000 * 2**step for step in range(6)] * 12
    keys = [
        {"area": "a", "month": f"{2000 + i // 12}-{i % 12 + 1:02d}"} for i in range(72)
    ]
    actual_rows = [
        key | {"actual_price_usd": Decimal(level)} for key, level in zip(keys, levels)
    ]
    generated_df = make_df(
        spark, "generated_prices", [key | {"price_usd": 500_000} for key in keys]
    )
    regimes_df = regimes.price_regimes(
        generated_df, make_df(spark, "actual_prices", actual_rows)
    )
    assert_rows(
        regimes_df.select("origin", "regimes").distinct(),
        [("actual", 6), ("generated", 1)],
    )


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(wording, "_MOST_ITERATIONS", 3)
    with pytest.raises(RuntimeError, match="did not converge"):
        wording.rating_from_text(
            read_table(spark, get_data_dir("sf0.001"), "reviews"), 2**10
        )


def test_reports_lost_regime_when_model_misses_level_shift(spark):
    rng = random.Random(2)
    actual_rows = []
    generated_rows = []
    for index in range(240):
        key = {"area": "a", "month": f"{2000 + index // 12}-{index % 12 + 1:02d}"}
        actual_price = round(
            (200_000 if index < 160 else 800_000) * rng.lognormvariate(0, 0.06)
        )
        flat_price = round(400_000 * rng.lognormvariate(0, 0.06))
        actual_rows.append(key | {"actual_price_usd": Decimal(actual_price)})
        for run_id, (model, price) in enumerate(
            [("faithful", actual_price), ("flat", flat_price), ("flat", 5)]
        ):
            generated_rows.append(
                key | {"run_id": run_id, "model": model, "price_usd": price}
            )
    input_dfs = make_df(spark, "generated_prices", generated_rows), make_df(
        spark, "actual_prices", actual_rows
    )
    regimes_df = regimes.price_regimes(*input_dfs).where("origin = 'generated'")
    assert_rows(
        regimes_df.select(
            "model", "regime", "months", "regimes_lost", "weight", "typical_price"
        ),
        [
            ("faithful", 0, 240, 0, 2 / 3, 200_000.0),
            ("faithful", 1, 240, 0, 1 / 3, 800_000.0),
            ("flat", 0, 240, 1, 1.0, 400_000.0),
        ],
        tolerance=0.02,
    )


def test_regime_weights_sum_to_one_per_series(spark, data_dir):
    series_keys = {
        (p["model"], p["area"])
        for p in plain.load_price_pairs(data_dir)
        if plain.is_plausible(p["g"])
    }
    weight_sums_df = (
        learned.price_regimes(spark, data_dir)
        .groupBy("model", "area", "origin")
        .sum("weight")
    )
    origins = ("actual", "generated")
    assert_rows(
        weight_sums_df,
        [(*key, origin, 1.0) for key in series_keys for origin in origins],
    )


def mape(rows, column: str, actual_prices: dict) -> float:
    matched_rows = [row for row in rows if (row.area, row.month) in actual_prices]
    return fmean(
        abs(row[column] / actual_prices[row.area, row.month] - 1)
        for row in matched_rows
    )


def load_valid_prices_since(data_dir: str, start_month: str) -> list[dict]:
    rows = read_records(data_dir, "generated_prices")
    recent_rows = (
        row
        for row in rows
        if plain.is_month(row["month"]) and row["month"] >= start_month
    )
    return [row for row in recent_rows if plain.is_plausible(row["price_usd"])]


def test_bias_correction_reduces_error_on_held_out_months(spark, larger_dir):
    rows = (
        learned.price_bias_correction(spark, larger_dir).orderBy("price_usd").collect()
    )
    actual_prices = plain.load_actual_prices(larger_dir)
    expected = load_valid_prices_since(larger_dir, "2025-01")
    assert sorted(map(plain.price_key, rows)) == sorted(map(plain.price_key, expected))
    assert mape(rows, "corrected_price", actual_prices) <= 0.8 * mape(
        rows, "price_usd", actual_prices
    )
    for model_rows in plain.group_by(rows, lambda row: row.model).values():
        corrected_prices = [row.corrected_price for row in model_rows]
        assert corrected_prices == sorted(corrected_prices) and corrected_prices[0] > 0


def test_blending_outperforms_unweighted_mean(spark, larger_dir):
    rows = learned.blended_price_estimate(spark, larger_dir).collect()
    actual_prices = plain.load_actual_prices(larger_dir)
    rows_by_area_month = plain.group_by(
        load_valid_prices_since(larger_dir, "2024-01"),
        lambda r: (r["area"], r["month"]),
    )
    assert len(rows) == len(rows_by_area_month)
    for row in rows:
        model_groups = plain.group_by(
            rows_by_area_month[row.area, row.month], lambda r: r["model"]
        ).values()
        means = [
            fmean(r["price_usd"] for r in model_rows) for model_rows in model_groups
        ]
        assert (row.models, row.equal_weight_price) == (
            len(means),
            pytest.approx(fmean(means)),
        )
        assert min(means) <= row.blended_price <= max(means)
    assert mape(rows, "blended_price", actual_prices) <= 0.9 * mape(
        rows, "equal_weight_price", actual_prices
    )


@pytest.mark.parametrize("job", [training.correct_prices, training.blend_prices])
def test_training_persists_model_without_leaking_future_data(
    spark, warehouse, awkward_dir, job
):
    generated_df, actual_df = read_prices(spark, awkward_dir)
    expected = collect_tuples(job(warehouse, generated_df, actual_df, "2024-01"))
    assert_rows(job(warehouse, generated_df, None, "2024-01"), expected)
    assert_rows(
        job(warehouse, generated_df, actual_df.where("month < '2024-01'"), "2024-01"),
        expected,
    )


def test_prices_are_unchanged_without_training_history(spark, warehouse, awkward_dir):
    corrected_df = training.correct_prices(
        warehouse, *read_prices(spark, awkward_dir), "1990-01"
    )
    assert {row.corrected_price == row.price_usd for row in corrected_df.collect()} == {
        True
    }


def test_text_model_predicts_held_out_ratings(spark, larger_dir):
    scored_pdf = learned.rating_from_text(spark, larger_dir).toArrow().to_pandas()
    reviews_pdf = pd.DataFrame(read_records(larger_dir, "reviews")).dropna(
        subset="review_text"
    )
    scored_pdf = scored_pdf.merge(reviews_pdf, on="review_id", how="outer")
    assert (scored_pdf.held_out == (scored_pdf.run_id % 5 == 0)).all()
    assert scored_pdf.text_rating.between(1, 5).all()
    assert scored_pdf.groupby("review_text").text_rating.nunique().max() == 1

    valid_pdf = scored_pdf[scored_pdf.rating.between(1, 5)]
    held_out_pdf = valid_pdf[valid_pdf.held_out]
    baseline = valid_pdf[~valid_pdf.held_out].rating.mean()
    assert np.linalg.norm(held_out_pdf.gap) <= 0.8 * np.linalg.norm(
        held_out_pdf.rating - baseline
    )


def test_held_out_ratings_do_not_leak_into_training(spark):
    reviews_df = read_table(spark, get_data_dir("sf0.001"), "reviews")
    modified_df = reviews_df.withColumn(
        "rating_raw", F.expr("if(run_id % 5 = 0, '1', rating_raw)")
    )
    before_df = wording.rating_from_text(reviews_df).drop("rating", "gap")
    after_df = wording.rating_from_text(modified_df).drop("rating", "gap")
    assert_rows(after_df, collect_tuples(before_df))


def test_human_likeness_ranks_held_out_critic_reviews_above_generated(
    spark, larger_dir
):
    scored_pdf = learned.human_likeness_score(spark, larger_dir).toArrow().to_pandas()
    rows = read_records(larger_dir, "reviews") + read_records(
        larger_dir, "critic_reviews"
    )
    texts = [row["review_text"] for row in rows]
    assert len(scored_pdf) == sum(text is not None for text in texts)
    assert scored_pdf.human_score.between(0, 1).all()

    held_out_pdf = scored_pdf[scored_pdf.held_out]
    critic_scores = held_out_pdf.human_score[held_out_pdf.origin == "critic"].to_numpy()
    generated_scores = held_out_pdf.human_score[
        held_out_pdf.origin == "generated"
    ].to_numpy()
    assert (np.sign(critic_scores[:, None] - generated_scores).mean() + 1) / 2 >= 0.9


def test_text_models_return_neutral_scores_without_training_data(spark):
    # A synthetic review in a held-out run.
    reviews_df = make_df(
        spark, "reviews", [{"review_id": 1, "run_id": 5, "review_text": "fine"}]
    )
    assert wording.rating_from_text(reviews_df).first().text_rating == 3
    empty_critics_df = make_df(spark, "critic_reviews", [])
    assert (
        wording.human_likeness(reviews_df, empty_critics_df).first().human_score == 0.5
    )


def test_text_model_training_limits_partition_size(spark, monkeypatch):
    # Synthetic single-word reviews.
    id_exprs = ["id AS review_id", "id AS run_id", "id AS ordinal"]
    base_df = spark.range(240, numPartitions=1).selectExpr(
        *id_exprs, "string(id % 4 + 1) AS rating_raw"
    )
    reviews_df = base_df.withColumns(
        {"model": F.lit("m"), "review_text": F.lit("fine")}
    )
    max_partition_sizes = []
    original_fit = wording._converged_fit

    def fit_spy(estimator, train_df):
        partition_counts_df = train_df.groupBy(F.spark_partition_id()).count()
        max_partition_sizes.append(
            max(size for _, size in collect_tuples(partition_counts_df))
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(wording, "_TEXTS_PER_TASK", 20)
    monkeypatch.setattr(wording, "_converged_fit", fit_spy)
    critics_df = base_df.withColumn("review_text", F.lit("dull"))
    assert wording.human_likeness(reviews_df, critics_df, features=64).count() == 480
    assert wording.rating_from_text(reviews_df, features=64).count() == 240
    assert max_partition_sizes == [16, 16]
