"""Estimate each model's rating bias, controlling for the quality of the films it reviewed.

A rating is modelled as the global mean plus a model effect plus a title effect, fitted by ridge
regression. Given the model effects, each title effect has a closed form, so titles are never
collected to the driver. Only the linear system for the model effects is solved, using the conjugate
gradient method. Each iteration is one scan of a table with one row per title.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.functions.text import title_key
from veragauge.operators.cleaning import filter_valid_rows
from veragauge.operators.grouping import collect_model_rows
from veragauge.operators.ratings import clean_ratings
from veragauge.rules import RATING_SCALE
from veragauge.scratch import materialize

_MAX_ITERATIONS = 500


def rating_bias_effects(
    reviews: DataFrame, penalty: float = 10.0, tolerance: float = 1e-4
) -> DataFrame:
    """Fit each model and title ``effect`` on valid ratings, to within ``tolerance`` of the optimum.

    ``penalty`` is the L2 penalty, which shrinks effects with few ``ratings`` towards zero.
    """
    valid_ratings = filter_valid_rows(
        clean_ratings(reviews.dropna(subset="movie_title")), "rating", RATING_SCALE
    )
    title_stats = materialize(
        valid_ratings.groupBy("model", title_key(F.col("movie_title")).alias("title"))
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .groupBy("title")
        .agg(
            F.sum("n").alias("title_n"),
            F.sum("total").alias("title_total"),
            F.collect_list(F.struct("model", "n", "total")).alias("by_model"),
        )
    )
    model_stats = (
        title_stats.select(F.inline("by_model")).groupBy("model").sum("n", "total")
    )
    model_names, *sums = collect_model_rows(model_stats).to_pydict().values()
    counts, totals = np.array(sums, dtype=float)
    global_mean = float(totals.sum() / max(counts.sum(), 1))

    def build_effect_map(effects: np.ndarray) -> Column:
        effects_json = json.dumps(dict(zip(model_names, effects.tolist(), strict=True)))
        return F.from_json(F.lit(effects_json), "map<string, double>")

    def sum_model_effects(effects: np.ndarray) -> Column:
        """Return the contribution of the given model effects to each title's rating total."""
        effect_map = build_effect_map(effects)
        return F.aggregate(
            "by_model", F.lit(0.0), lambda acc, m: acc + m.n * effect_map[m.model]
        )

    def estimate_title_effect(residual: Column) -> Column:
        return residual / (F.col("title_n") + penalty)

    def sum_title_effects(residual: Column) -> np.ndarray:
        """Estimate title effects from ``residual`` and sum them over each model's ratings."""
        estimates = title_stats.select(
            estimate_title_effect(residual).alias("effect"), "by_model"
        )
        grouped = estimates.select("effect", F.inline("by_model")).groupBy("model")
        sums_by_model = dict(grouped.agg(F.expr("sum(n * effect)")).collect())
        return np.array([sums_by_model[name] for name in model_names])

    title_residual = F.col("title_total") - global_mean * F.col("title_n")
    effects = _solve_conjugate_gradient(
        multiply=lambda v: (counts + penalty) * v
        - sum_title_effects(sum_model_effects(v)),
        target=totals - global_mean * counts - sum_title_effects(title_residual),
        diagonal=counts + penalty,
        # Every eigenvalue is at least the penalty, so this residual norm bounds the error.
        enough=tolerance * penalty,
    )
    model_effect_col = build_effect_map(effects)[F.col("model")]
    model_effects = model_stats.select(
        F.lit("model"), "model", "sum(n)", model_effect_col
    )
    title_effects = title_stats.select(
        F.lit("title"),
        "title",
        "title_n",
        estimate_title_effect(title_residual - sum_model_effects(effects)),
    )
    return model_effects.union(title_effects).toDF("kind", "name", "ratings", "effect")


def _solve_conjugate_gradient(
    multiply: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    enough: float,
) -> np.ndarray:
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= enough:
            return solution
        rho = residual @ (residual / diagonal)
        matvec = multiply(direction)
        step_size = rho / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    raise RuntimeError(
        f"The rating effects did not converge in {_MAX_ITERATIONS} passes"
    )
