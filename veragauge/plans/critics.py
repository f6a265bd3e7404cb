"""Reports that compare generated reviews with human critic reviews."""

from pyspark.sql import DataFrame, SparkSession

from veragauge.operators import critics, language
from veragauge.sources.inputs import read_table, read_table_for_parsing


def critic_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's mean generated rating with its mean critic score."""
    return critics.critic_validation(*_read_movie_tables(spark, data_dir))


def critic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between each model's movie ratings and the critic scores."""
    return critics.critic_agreement(*_read_movie_tables(spark, data_dir))


def align_rating_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each movie's critic scores and generated ratings by position."""
    return critics.align_entries(*_read_movie_tables(spark, data_dir))


def critic_scores_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired critic scores used as the reference for each catalogue title."""
    movies, reviews = (
        read_table(spark, data_dir, name) for name in ("movies", "critic_reviews")
    )
    scores = critics.critic_reviews_for(movies, critics.repair_critic_scores(reviews))
    return scores.select("movie_title", "link", "ordinal", "review_score", "val_rating")


def critic_score_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many critic scores need repair and the effect of their denominators."""
    return critics.score_formats(read_table(spark, data_dir, "critic_reviews"))


def review_language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's vocabulary with that of the critics."""
    review_tables = (
        read_table_for_parsing(spark, data_dir, name)
        for name in ("reviews", "critic_reviews")
    )
    return language.language_profile(*review_tables)


def _read_movie_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("movies", "critic_reviews", "reviews")
    ]
