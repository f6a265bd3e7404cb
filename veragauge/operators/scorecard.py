"""A scorecard with one row per model, covering both the price and review tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veragauge.operators.pairing import join_actual_prices
from veragauge.operators.ratings import clean_ratings
from veragauge.rules import PRICE_RANGE, RATING_SCALE


def model_scorecard(
    registry: DataFrame, generated: DataFrame, actual: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize price bias and rating metrics for every non-null model, ``registered`` or not.

    Only in-range prices are scored, and only ratings within the scale are averaged.
    """
    bias = F.when(PRICE_RANGE.holds("price_usd"), F.col("bias_pct"))
    price_stats = (
        join_actual_prices(generated, actual, keep_unmatched=True)
        .groupBy("model")
        .agg(
            F.count(bias).alias("scored_prices"),
            F.avg(bias).alias("price_bias_pct"),
            F.avg(F.abs(bias)).alias("mape_pct"),
        )
    )
    is_valid_rating = RATING_SCALE.holds("rating")
    rating_stats = (
        clean_ratings(reviews)
        .groupBy("model")
        .agg(
            F.count("*").alias("review_count"),
            F.avg(F.when(is_valid_rating, F.col("rating"))).alias("mean_valid_rating"),
            (100 * F.count_if(~is_valid_rating) / F.count("*")).alias(
                "hallucination_rate_pct"
            ),
        )
    )
    return (
        registry.selectExpr("model", "true AS registered", "family")
        .join(price_stats, "model", "full")
        .join(rating_stats, "model", "full")
        .filter("model IS NOT NULL")
        .fillna({"registered": False, "scored_prices": 0, "review_count": 0})
    )
