"""Statistics, diversity and drift of generated ratings. Out-of-scale ratings are included as is."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veragauge.functions.evaluation import evaluate_once
from veragauge.functions.months import month_of
from veragauge.functions.numbers import first_number
from veragauge.operators.distributions import iqr_outliers
from veragauge.operators.grouping import join_group_summary, value_counts
from veragauge.operators.ordering import moving_average
from veragauge.rules import RATING_SCALE, Bounds
from veragauge.scratch import materialize

# Distinct counts use HyperLogLog sketches with 2^14 registers, for a standard error under 1%.
_SKETCH_BITS = 14
# Partial sketches are first merged in this many salt buckets to avoid a single-task bottleneck.
_SKETCH_LANES = 128


def clean_ratings(reviews: DataFrame, column: str = "rating_raw") -> DataFrame:
    """Add ``rating``: the first number in the raw text, neither rescaled nor clamped."""
    return reviews.withColumn("rating", evaluate_once(first_number(F.col(column))))


def out_of_scale_ratings(reviews: DataFrame, scale: Bounds = RATING_SCALE) -> DataFrame:
    """Return the reviews whose rating is outside ``scale``."""
    ratings = clean_ratings(
        reviews.select("review_id", "run_id", "model", "rating_raw")
    )
    return ratings.filter(~scale.holds("rating"))


def outlier_ratings(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the reviews whose rating is outside the IQR fences, computed overall or per group."""
    ratings = clean_ratings(reviews).select("review_id", "run_id", "model", "rating")
    return iqr_outliers(ratings, "rating", by)


def rating_statistics(reviews: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute each group's counts, mean, sample variance, stability and entropy in bits.

    ``stability_score`` is the inverse standard deviation, so it is infinite for constant ratings.
    """
    return _statistics_from_counts(_rating_counts(clean_ratings(reviews), by), by)


def rating_reports(reviews: DataFrame) -> dict[str, DataFrame]:
    """Build the out-of-scale, outlier and per-model statistics reports in one scan of the reviews."""
    ratings = materialize(
        clean_ratings(reviews.select("review_id", "run_id", "model", "rating_raw"))
    )
    counts = materialize(_rating_counts(ratings, ["model"]))
    overall_counts = (
        counts.groupBy("rating").agg(F.sum("times").alias("frequency")).dropna()
    )
    return {
        "out_of_scale_ratings": ratings.filter(~RATING_SCALE.holds("rating")),
        "outlier_ratings": iqr_outliers(
            ratings.drop("rating_raw"), "rating", counts=overall_counts
        ),
        "rating_report": _statistics_from_counts(counts, ["model"]),
    }


def _rating_counts(ratings: DataFrame, by: Sequence[str]) -> DataFrame:
    return ratings.groupBy(*by, "rating").agg(F.count("*").alias("times"))


def _statistics_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    rated_count_sql = "sum(if(rating IS NULL, 0, times))"
    totals = counts.groupBy(*by).agg(
        F.sum("times").alias("review_count"),
        F.expr(rated_count_sql).alias("rated_count"),
        F.expr(
            f"if(min(rating) = max(rating), min(rating), try_divide(sum(rating * times), {rated_count_sql}))"
        ).alias("mean_rating"),
    )
    sum_squares_sql = "sum(times * pow(rating - mean_rating, 2))"
    entropy_term_sql = "if(rating IS NULL, NULL, times * log2(rated_count / times))"
    return (
        join_group_summary(counts, totals, by)
        .groupBy(*totals.columns)
        .agg(
            F.expr(
                f"try_divide({sum_squares_sql}, rated_count - 1) AS rating_variance"
            ),
            F.expr(
                f"try_divide(sum({entropy_term_sql}), rated_count) AS rating_entropy"
            ),
        )
        .selectExpr(
            "* EXCEPT (rating_entropy)",
            "sqrt(rating_variance) AS rating_stddev",
            "pow(rating_variance, -0.5) AS stability_score",
            "rating_entropy",
        )
    )


def daily_mean_rating(reviews: DataFrame) -> DataFrame:
    """Compute the mean rating across all models for each day that has reviews."""
    return (
        clean_ratings(reviews)
        .groupBy(F.col("inserted_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("review_count"),
            F.count("rating").alias("rated_count"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def daily_totals(reviews: DataFrame, scale: Bounds = RATING_SCALE) -> DataFrame:
    """Compute rating counts and sums per model and day. Also accepts a streaming DataFrame."""
    return (
        clean_ratings(reviews)
        .groupBy("model", F.col("inserted_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(F.col("rating").isNull()).alias("non_numeric"),
            F.count_if(~scale.holds("rating")).alias("out_of_range"),
            F.sum("rating").alias("rating_total"),
        )
    )


def rating_windows(daily: DataFrame, window_days: int = 7) -> DataFrame:
    """Aggregate :func:`daily_totals` over sliding windows of ``window_days`` starting each midnight."""
    count_cols = ("review_count", "non_numeric", "out_of_range")
    return (
        daily.withColumn("age", F.expr(f"explode(sequence(0, {window_days - 1}))"))
        .groupBy("model", F.date_sub("day", "age").alias("window_start"))
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.expr(
                "try_divide(sum(rating_total), sum(review_count - non_numeric)) AS mean_rating"
            ),
        )
    )


def rating_moving_average(reviews: DataFrame, width: int = 5) -> DataFrame:
    """Compute the moving average of all ratings over ``width`` reviews, in insertion order."""
    ratings = clean_ratings(reviews).select("review_id", "inserted_at", "rating")
    smoothed = moving_average(ratings, "rating", ["inserted_at", "review_id"], width)
    return smoothed.select(
        "review_id", "position", "inserted_at", "rating", "moving_avg"
    )


def run_drift(reviews: DataFrame, width: int = 5) -> DataFrame:
    """Compute each run's mean rating and its moving average over ``width`` runs, in run order."""
    runs = (
        clean_ratings(reviews)
        .groupBy("run_id")
        .agg(
            F.count("rating").alias("rated_count"), F.avg("rating").alias("avg_rating")
        )
    )
    return moving_average(runs, "avg_rating", ["run_id"], width).selectExpr(
        "run_id", "position AS run_order", "rated_count", "avg_rating", "moving_avg"
    )


def batch_diversity(reviews: DataFrame) -> DataFrame:
    """Measure the diversity of ratings and review texts within each run.

    Texts are compared by SHA-256 digest to avoid shuffling the full text.
    """
    text_stats = reviews.groupBy("run_id").agg(
        F.count("*").alias("review_count"),
        F.count_distinct(F.unhex(F.sha2("review_text", 256))).alias("distinct_texts"),
    )
    rating_stats = (
        value_counts(clean_ratings(reviews), "rating", ["run_id"])
        .groupBy("run_id")
        .agg(
            F.count("*").alias("distinct_ratings"),
            F.expr("max(rating) - min(rating) AS rating_range"),
            F.expr("min_by(rating, struct(-frequency, rating)) AS modal_rating"),
            F.expr("max(frequency) / sum(frequency) AS modal_share"),
        )
    )
    runs = text_stats.join(rating_stats, "run_id", "left").fillna(0, "distinct_ratings")
    return runs.select(
        "run_id", "review_count", *rating_stats.columns[1:], "distinct_texts"
    )


def review_variety(reviews: DataFrame) -> DataFrame:
    """Estimate each model's distinct titles and texts, per month and overall (``period`` "all").

    The monthly sketches are merged for the overall estimate, so the reviews are scanned once.
    """
    source_cols = {"distinct_titles": "movie_title", "distinct_texts": "review_text"}
    # HLL sketches ignore empty strings, so hash the values first.
    sketches = (
        F.expr(
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS}) AS {name}"
        )
        for name, column in source_cols.items()
    )
    salt = (F.spark_partition_id() % _SKETCH_LANES).alias("lane")
    salted = reviews.select("*", month_of(F.col("inserted_at")).alias("month"), salt)
    return (
        salted.groupBy("model", "month", "lane")
        .agg(F.count("*").alias("review_count"), *sketches)
        .withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .groupBy("model", "period")
        .agg(
            F.sum("review_count").alias("review_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in source_cols
            ),
        )
    )
