"""Reports on generated reviews and their ratings."""

from pyspark.sql import DataFrame, SparkSession

from veragauge.jobs import reporting
from veragauge.operators import distributions, ratings, sampling, validation
from veragauge.operators.grouping import value_counts
from veragauge.sources.inputs import read_table, read_table_for_parsing
from veragauge.sources.warehouse import Warehouse


def rating_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full rating job and return counts, mean, variance, stability and entropy by model."""
    return reporting.rating_analysis(
        Warehouse.temporary(spark), _read_reviews(spark, data_dir)
    )


def classify_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw rating and classify it as valid, out of range or non-numeric."""
    raw_df = _read_reviews(spark, data_dir).select("review_id", "model", "rating_raw")
    return validation.classify_ratings(raw_df)


def rating_hallucination_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of out-of-range and non-numeric ratings per model."""
    return validation.rating_hallucination_rate(_read_reviews(spark, data_dir))


def out_of_scale_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews rated below 1 or above 5."""
    return ratings.out_of_scale_ratings(_read_reviews(spark, data_dir))


def rating_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose rating is an IQR outlier across all ratings."""
    return ratings.outlier_ratings(_read_reviews(spark, data_dir))


def find_model_rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose rating is an IQR outlier among ratings from the same model."""
    return ratings.outlier_ratings(_read_reviews(spark, data_dir), by=["model"])


def compute_rating_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each distinct rating."""
    return value_counts(
        _read_cleaned_ratings(spark, data_dir), "rating", normalize=True
    )


def compute_rating_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of all ratings with equal-width bins."""
    counts_df = value_counts(_read_cleaned_ratings(spark, data_dir), "rating")
    return distributions.histogram(counts_df, "rating", bins, weight="frequency").drop(
        "density"
    )


def compute_rating_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating quartiles, whiskers and outlier counts per model."""
    return distributions.box_summary(
        _read_cleaned_ratings(spark, data_dir), "rating", ["model"]
    )


def compute_daily_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per day."""
    return ratings.daily_mean_rating(_read_reviews(spark, data_dir))


def compute_rating_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a five-review moving average over all ratings in insertion order."""
    return ratings.rating_moving_average(_read_reviews(spark, data_dir))


def compute_rating_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per run and its five-run moving average."""
    return ratings.run_drift(_read_reviews(spark, data_dir))


def review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each review and check the count against the target range."""
    return validation.review_lengths(read_table_for_parsing(spark, data_dir, "reviews"))


def compute_review_batch_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the diversity of ratings and review texts within each run."""
    return ratings.batch_diversity(_read_reviews(spark, data_dir))


def estimate_review_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct movies and review texts per model."""
    return ratings.review_variety(_read_reviews(spark, data_dir))


def sample_reviews_per_model(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a balanced random sample of reviews, stratified by model."""
    sample_df = sampling.balanced_sample(
        _read_reviews(spark, data_dir), "review_id", ["model"], size, seed
    )
    return sample_df.select(
        "model", "draw", "review_id", "movie_title", "rating_raw", "review_text"
    )


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _read_cleaned_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.clean_ratings(_read_reviews(spark, data_dir))
