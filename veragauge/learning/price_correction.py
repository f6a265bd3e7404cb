"""Fit price bias corrections and ensemble weights for each model on historical months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veragauge.functions.months import is_month, month_index
from veragauge.operators.cleaning import filter_valid_rows
from veragauge.operators.grouping import broadcast_if_small, join_null_safe
from veragauge.operators.pairing import monthly_mean, join_actual_prices

# Ridge penalty added to the log price variance, so a narrow price range cannot yield a steep slope.
_SLOPE_PENALTY = 0.01
# A slope above -1 keeps the correction monotonic, preserving the order of prices.
_MAX_SLOPE = 0.5
_MIN_MONTH_WEIGHT = 1e-30

# Percentage errors: the floor for a perfect model, and the default for a model with no history.
_MIN_ERROR = 0.1
_DEFAULT_ERROR = 100.0


def fit_correction(
    generated: DataFrame, actual: DataFrame, before: str, half_life: float = 6
) -> DataFrame:
    """Regress ln(actual / generated) on ln(generated) per model, using months prior to ``before``.

    The fitted line has value ``shift`` at ``centre`` and slope ``tilt``. Model bias drifts with the
    market, so month weights decay exponentially with a half-life of ``half_life`` months.
    """
    pairs = join_actual_prices(
        filter_valid_rows(generated).filter(F.col("month") < before), actual
    )
    terms = {"n": "1", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    monthly_sums = (
        pairs.selectExpr(
            "*", "ln(price_usd) AS x", "ln(actual_cents / 100 / price_usd) AS y"
        )
        .groupBy("model", "month")
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()))
    )
    age_months = month_index(F.lit(before)) - month_index(F.col("month"))
    weight = F.greatest(F.pow(0.5, age_months / half_life), F.lit(_MIN_MONTH_WEIGHT))
    weighted_means = (
        monthly_sums.withColumn("w", weight)
        .groupBy("model")
        .agg(
            F.sum("n").alias("training_rows"),
            *(
                F.expr(f"sum(w * {name}) / sum(w * n) AS {name}")
                for name in ("x", "y", "xx", "xy")
            ),
        )
    )
    slope_sql = f"(xy - x * y) / (xx - x * x + {_SLOPE_PENALTY})"
    return weighted_means.selectExpr(
        "model",
        "training_rows",
        "x AS centre",
        "y AS shift",
        f"greatest(least({slope_sql}, {_MAX_SLOPE}), -{_MAX_SLOPE}) AS tilt",
    )


def apply_correction(
    generated: DataFrame, correction: DataFrame, since: str
) -> DataFrame:
    """Return valid prices from month ``since`` onward, with a ``corrected_price`` column.

    Prices are unchanged for models missing from ``correction``.
    """
    factor = "coalesce(exp(shift + tilt * (ln(price_usd) - centre)), 1)"
    return _join_model_params(
        _filter_valid_since(generated, since), correction
    ).selectExpr(
        "run_id",
        "area",
        "month",
        "model",
        "price_usd",
        f"price_usd * {factor} AS corrected_price",
    )


def fit_weights(generated: DataFrame, actual: DataFrame, before: str) -> DataFrame:
    """Compute each model's MAPE and ensemble ``weight`` from its monthly means prior to ``before``.

    The weight is the inverse square of the MAPE, as in inverse-variance weighting. Months are
    weighted by price count, so the months a model is queried about most often dominate.
    """
    estimates = monthly_mean(
        filter_valid_rows(generated).filter(F.col("month") < before)
    )
    scored = join_actual_prices(
        estimates.withColumnRenamed("predicted_price", "price_usd"), actual
    )
    errors = scored.groupBy("model").agg(
        F.sum("priced").alias("training_rows"),
        F.expr("sum(priced * pct_error) / sum(priced) AS mape_pct"),
    )
    return errors.selectExpr(
        "*", f"pow(greatest(mape_pct, {_MIN_ERROR}), -2) AS weight"
    )


def blend_prices(generated: DataFrame, weights: DataFrame, since: str) -> DataFrame:
    """Return simple and weighted averages of model means per area and month, from ``since`` on."""
    estimates = monthly_mean(_filter_valid_since(generated, since))
    weighted_mean_sql = "sum(weight * predicted_price) / sum(weight)"
    return (
        _join_model_params(estimates, weights)
        .fillna(_DEFAULT_ERROR**-2, "weight")
        .groupBy("area", "month")
        .agg(
            F.count("*").alias("models"),
            F.avg("predicted_price").alias("equal_weight_price"),
            F.expr(
                f"least(greatest({weighted_mean_sql}, min(predicted_price)), max(predicted_price))"
            ).alias("blended_price"),
        )
    )


def _join_model_params(df: DataFrame, model_params: DataFrame) -> DataFrame:
    return join_null_safe(df, broadcast_if_small(model_params), ["model"], "left")


def _filter_valid_since(generated: DataFrame, since: str) -> DataFrame:
    return filter_valid_rows(generated).filter(
        (F.col("month") >= since) & is_month(F.col("month"))
    )
