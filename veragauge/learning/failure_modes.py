"""K-means clustering of price runs into failure modes.

MLlib's k-means samples initial centroids per partition, so its clusters depend on the file layout,
and a single initialization can miss a rare failure mode. This module samples candidates from the
runs with k-means|| (Bahmani et al., 2012), using hashes for deterministic randomness. It fits the
candidates many times and initializes from the fit with the lowest cost over all runs. Lloyd's
algorithm then runs on Spark until convergence.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from veragauge.functions.arithmetic import remove_float_noise, stable_dispersion
from veragauge.operators.pairing import join_actual_prices
from veragauge.rules import PRICE_RANGE
from veragauge.scratch import materialize

FEATURES = ("invalid_share", "log_bias", "log_spread")

_SCALED_FEATURE_COLUMNS = [f"_{name}" for name in FEATURES]
_SAMPLES_PER_PASS = 64
# Sample until the sum of squared distances to the candidates is at most this fraction of the
# clustering cost.
_MAX_RESIDUAL_COST_RATIO = 0.05
_INIT_ATTEMPTS = 20
_REASSIGNMENT_TOLERANCE = 0.002
_MAX_ITERATIONS = 300


def run_features(generated_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Compute each run's invalid price rate and the mean and stddev of ln(generated / actual)."""
    joined_df = join_actual_prices(generated_df, actual_df, keep_unmatched=True)
    return (
        joined_df.selectExpr(
            "*", "ln(try_divide(price_usd * 100D, actual_cents)) AS log_ratio"
        )
        .groupBy("run_id")
        .agg(
            F.avg(F.when(PRICE_RANGE.holds("price_usd"), 0).otherwise(1)).alias(
                "invalid_share"
            ),
            F.avg("log_ratio").alias("log_bias"),
            F.expr(stable_dispersion("stddev_pop", "log_ratio")).alias("log_spread"),
        )
        .filter("log_bias IS NOT NULL")
    )


def run_failure_modes(
    generated_df: DataFrame, actual_df: DataFrame, k: int = 5, seed: int = 42
) -> DataFrame:
    """Return :func:`run_features` with each run's ``cluster``, numbered from 0 by descending size."""
    feature_exprs = (f"{remove_float_noise(name, 4)} AS _{name}" for name in FEATURES)
    runs_df = materialize(
        run_features(generated_df, actual_df).selectExpr("*", *feature_exprs)
    )
    if runs_df.isEmpty():
        return runs_df.drop(*_SCALED_FEATURE_COLUMNS).withColumn("cluster", F.lit(0))

    centroids = _init_centroids(runs_df, k, seed)
    clustered_df = runs_df.withColumn(
        "cluster",
        _nearest_centroid(_run_lloyd_iterations(runs_df, centroids, k))["centre"],
    )
    cluster_sizes = (
        clustered_df.groupBy("cluster").agg(-F.count("*"), F.min("run_id")).collect()
    )
    clusters_by_size = [
        row["cluster"] for row in sorted(cluster_sizes, key=lambda row: row[1:])
    ]
    cluster_id = F.array_position(F.lit(clusters_by_size), F.col("cluster")) - 1
    return clustered_df.withColumn("cluster", cluster_id.cast("int")).drop(
        *_SCALED_FEATURE_COLUMNS
    )


def _init_centroids(runs_df: DataFrame, k: int, seed: int) -> np.ndarray:
    """Choose up to ``k`` initial centroids with a near-minimal within-cluster sum of squares."""
    rng = np.random.default_rng(seed)
    candidates = np.empty((0, len(_SCALED_FEATURE_COLUMNS)))
    for iteration in range(_MAX_ITERATIONS):
        samples = _sample_candidates(runs_df, candidates, seed, iteration)
        candidates = np.unique(np.vstack([candidates, samples]), axis=0)
        weights, means, residual_cost = _summarise_candidates(runs_df, candidates)
        centroids_by_cost = dict(
            _fit_weighted_kmeans(means, weights, k, rng) for _ in range(_INIT_ATTEMPTS)
        )
        if residual_cost <= _MAX_RESIDUAL_COST_RATIO * min(centroids_by_cost):
            centroid_sets = list(centroids_by_cost.values())
            costs = runs_df.agg(
                *(
                    F.sum(_nearest_centroid(centroids)["distance"])
                    for centroids in centroid_sets
                )
            ).first()
            return centroid_sets[np.float32(costs).argmin()]
    raise RuntimeError(
        f"The candidates did not cover the runs in {_MAX_ITERATIONS} passes"
    )


def _sample_candidates(
    runs_df: DataFrame, candidates: np.ndarray, seed: int, iteration: int
) -> np.ndarray:
    """Sample runs without replacement, weighted by squared distance to the nearest candidate."""
    weight = (
        _nearest_centroid(candidates)["distance"] if len(candidates) else F.lit(1.0)
    )
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(iteration), "run_id"), F.lit(2**52)) + 0.5
    ) / 2**52
    ranked_df = runs_df.withColumn("_speed", weight / -F.log(uniform)).orderBy(
        F.desc("_speed"), "run_id"
    )
    return np.array(
        ranked_df.limit(_SAMPLES_PER_PASS).select(*_SCALED_FEATURE_COLUMNS).collect()
    )


def _summarise_candidates(
    runs_df: DataFrame, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the count and mean of the runs nearest each candidate, and the total squared distance."""
    clusters = runs_df.withColumn("_own", _nearest_centroid(candidates)).groupBy(
        "_own.centre"
    )
    clusters = clusters.agg(
        F.count("*"),
        F.sum("_own.distance"),
        *(F.avg(feature) for feature in _SCALED_FEATURE_COLUMNS),
    )
    summary = np.array(sorted(clusters.collect()), dtype=float).round(12)
    return summary[:, 1], summary[:, 3:], summary[:, 2].sum()


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run one weighted k-means++ fit to convergence and return its cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights, cost = points[:0], weights, np.inf
    while len(centroids) < k and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    while (new_cost := weights @ squared_distances(centroids).min(axis=1)) < cost:
        cost = new_cost
        labels = squared_distances(centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return cost, centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``centre``)."""
    centroid_array = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )

    def to_distance_struct(centroid: Column, index: Column) -> Column:
        diffs = [
            F.col(feature) - centroid[i]
            for i, feature in enumerate(_SCALED_FEATURE_COLUMNS)
        ]
        return F.struct(
            sum(diff * diff for diff in diffs).alias("distance"), index.alias("centre")
        )

    return F.array_min(F.transform(centroid_array, to_distance_struct))


def _run_lloyd_iterations(
    runs_df: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Run Lloyd's algorithm until the fraction of reassigned runs is within tolerance."""
    previous_centroids = None
    for _ in range(_MAX_ITERATIONS):
        clusters = _assign_clusters(runs_df, centroids, previous_centroids)
        if sum(c.moved for c in clusters) <= _REASSIGNMENT_TOLERANCE * sum(
            c.size for c in clusters
        ):
            return previous_centroids
        means = np.array([c.mean for c in clusters]).round(12)
        splittable_ids = [c.centre for c in clusters if c.varied]
        if len(means) < k and splittable_ids:
            # Reseed a missing or empty cluster with the run farthest from its centroid.
            nearest = _nearest_centroid(centroids)
            farthest_df = runs_df.filter(
                nearest["centre"].isin(splittable_ids)
            ).orderBy(nearest["distance"].desc(), *_SCALED_FEATURE_COLUMNS)
            previous_centroids = None
            centroids = np.vstack(
                [means, tuple(farthest_df.select(*_SCALED_FEATURE_COLUMNS).first())]
            )
        else:
            previous_centroids, centroids = centroids, means
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes")


def _assign_clusters(
    runs_df: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray | None
) -> list[Row]:
    """Assign runs to their nearest centroid; return per-cluster stats and reassignment counts."""
    previous_cluster = (
        F.lit(-1)
        if previous_centroids is None
        else _nearest_centroid(previous_centroids)["centre"]
    )
    cluster_stats_df = (
        runs_df.withColumn("_own", _nearest_centroid(centroids))
        .groupBy("_own.centre")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("_own.centre") != previous_cluster).alias("moved"),
            F.array(*(F.avg(feature) for feature in _SCALED_FEATURE_COLUMNS)).alias(
                "mean"
            ),
            F.greatest(
                *(
                    F.max(feature) > F.min(feature)
                    for feature in _SCALED_FEATURE_COLUMNS
                )
            ).alias("varied"),
        )
    )
    return sorted(cluster_stats_df.collect())
