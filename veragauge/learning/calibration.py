"""Outlier-robust linear calibration of each model's generated prices against actual prices.

Fits ``ln(actual) = intercept + slope * ln(generated)`` with the Huber loss. All models are fitted
together: each Spark pass evaluates the loss and its derivatives for a few candidate lines per
model, and only those aggregates are collected to the driver to choose the next candidates.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from veragauge.operators.grouping import join_group_summary, collect_model_rows
from veragauge.operators.pairing import join_actual_prices
from veragauge.scratch import materialize

# Damping scales the Hessian contribution of points in the linear region of the loss. A value of 1
# is iteratively reweighted least squares, which always descends; 0 would be Newton's method. Most
# models converge in the first iterations, and the rest get a finer grid of damping factors.
_INITIAL_DAMPINGS = (1.0, 0.2, 1e-6)
_LATER_DAMPINGS = tuple(3.0**-power for power in range(20))
_INITIAL_ITERATIONS = 4
_MAX_ITERATIONS = 200

# A fit has converged once its loss improvement is within these tolerances.
_RELATIVE_TOLERANCE = 1e-8
_ABSOLUTE_TOLERANCE = 1e-15

# Lines are parameterized as ``y = level + rise * (x - centre) / span``. Centring and scaling by
# each model's own log prices keeps the steps well conditioned.
_CANDIDATE_SCHEMA = pa.schema(
    {
        "model": pa.string(),
        **dict.fromkeys(("centre", "span", "level", "rise"), pa.float64()),
    }
)


def robust_calibration(
    generated_df: DataFrame, actual_df: DataFrame, delta: float = 0.1
) -> DataFrame:
    """Fit a Huber regression per model and return ``n``, ``intercept``, ``slope`` and ``mean_loss``.

    The loss is quadratic for residuals up to ``delta`` and linear beyond it. Models whose positive
    prices do not vary are omitted.
    """
    points_df = materialize(
        join_actual_prices(generated_df.filter("price_usd > 0"), actual_df)
        .groupBy("model", "price_usd", "actual_cents")
        .count()
    ).selectExpr("*", "ln(price_usd) AS x", "ln(actual_cents / 100) AS y")
    initial_params_df = points_df.groupBy("model").agg(
        F.expr("min(price_usd) < max(price_usd) AS varied"),
        F.expr("sum(count * x) / sum(count) AS centre"),
        F.expr("coalesce(nullif(max(x) - min(x), 0), 1) AS span"),
        F.expr("sum(count * y) / sum(count) AS level"),
    )
    candidates = collect_model_rows(
        initial_params_df.filter("varied")
        .drop("varied")
        .withColumn("rise", F.col("span"))
    )

    best_fits: dict[str | None, Row] = {}
    for iteration in range(_MAX_ITERATIONS):
        dampings = (
            _INITIAL_DAMPINGS if iteration < _INITIAL_ITERATIONS else _LATER_DAMPINGS
        )
        fits_by_loss_desc = sorted(
            _evaluate_candidates(points_df, candidates, delta).collect(),
            key=lambda row: -row.mean_loss,
        )
        next_candidates = []
        for model, fit in {fit.model: fit for fit in fits_by_loss_desc}.items():
            if model not in best_fits or _exceeds_tolerance(
                best_fits[model].mean_loss - fit.mean_loss, fit
            ):
                best_fits[model] = fit
                next_candidates += _propose_candidates(fit, dampings)
        if not next_candidates:
            break
        candidates = pa.Table.from_pylist(next_candidates, _CANDIDATE_SCHEMA)
    else:
        raise RuntimeError(
            f"The calibration did not converge in {_MAX_ITERATIONS} passes"
        )

    best_candidates = pa.Table.from_pylist(
        [fit.asDict() for fit in best_fits.values()], _CANDIDATE_SCHEMA
    )
    return _evaluate_candidates(points_df, best_candidates, delta).selectExpr(
        "model",
        "n",
        "level - rise / span * centre intercept",
        "rise / span slope",
        "mean_loss",
    )


def _evaluate_candidates(
    points_df: DataFrame, candidates: pa.Table, delta: float
) -> DataFrame:
    """Compute the mean Huber loss and its derivatives for each candidate line.

    ``pull`` is the negative gradient. ``near`` and ``far`` are the Hessian terms from inliers and
    reweighted outliers, respectively.
    """
    residuals_df = (
        join_group_summary(
            points_df, points_df.sparkSession.createDataFrame(candidates), ["model"]
        )
        .selectExpr("*", "(x - centre) / span AS dx", "y - level - rise * dx AS r")
        .selectExpr("*", f"greatest(least(r, {delta}D), -{delta}D) AS pull")
        .selectExpr(
            "*", "if(pull = r, 1, 0) AS near", "if(pull = r, 0, pull / r) AS far"
        )
    )

    def mean_sql(term: str) -> str:
        return f"sum(count * {term}) / sum(count)"

    def hessian_sql(weight: str) -> str:
        h00 = mean_sql(weight)
        h01 = mean_sql(f"{weight} * dx")
        h11 = mean_sql(f"{weight} * dx * dx")
        return f"array(array({h00}, {h01}), array({h01}, {h11})) AS {weight}"

    return residuals_df.groupBy(*_CANDIDATE_SCHEMA.names).agg(
        F.sum("count").alias("n"),
        F.expr(f"{mean_sql('pull * (r - pull / 2)')} AS mean_loss"),
        F.expr(f"array({mean_sql('pull')}, {mean_sql('pull * dx')}) AS pull"),
        F.expr(hessian_sql("near")),
        F.expr(hessian_sql("far")),
    )


def _propose_candidates(fit: Row, dampings: Sequence[float]) -> list[dict]:
    """Return the next candidates, or none if the least damped step predicts negligible improvement."""
    inlier_hessian = np.array(fit.near)
    outlier_hessian = np.array(fit.far)
    neg_gradient = np.array(fit.pull)
    steps = [
        np.linalg.pinv(inlier_hessian + damping * outlier_hessian) @ neg_gradient
        for damping in dampings
    ]
    if not _exceeds_tolerance(neg_gradient @ steps[-1], fit):
        return []
    return [
        {**fit.asDict(), "level": fit.level + level_step, "rise": fit.rise + rise_step}
        for level_step, rise_step in steps
    ]


def _exceeds_tolerance(improvement: float, fit: Row) -> bool:
    return improvement > _RELATIVE_TOLERANCE * fit.mean_loss + _ABSOLUTE_TOLERANCE
