"""Compare generated ratings with human critic scores.

Critic reviews reference a movie by ``link``. Generated reviews only have a title, which is matched
ignoring case and surrounding whitespace. Duplicate titles resolve to the first movie in the
catalogue. Both sides are aggregated before the join, so a heavily reviewed movie is a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.functions.arithmetic import remove_float_noise, stable_dispersion
from veragauge.functions.evaluation import evaluate_once
from veragauge.functions.numbers import (
    first_number,
    extract_first_number_text,
    five_point_score,
    strict_score,
)
from veragauge.functions.text import title_key
from veragauge.operators.cleaning import filter_valid_rows
from veragauge.operators.grouping import broadcast_if_small
from veragauge.operators.ordering import with_position
from veragauge.operators.ratings import clean_ratings
from veragauge.rules import RATING_SCALE
from veragauge.scratch import materialize

# Differences between means within this tolerance are floating-point noise from summation order.
_MEAN_TOLERANCE = 1e-9


def repair_critic_scores(critics: DataFrame, rescale: bool = False) -> DataFrame:
    """Normalize each ``review_score`` to ``x/5`` and add ``x`` as the numeric ``val_rating``.

    ``x`` is the score's first number, so ``8/10`` gives 8 and the spreadsheet date ``5-Mar`` gives
    5; letter grades give null. With ``rescale``, fractions are converted and ``8/10`` gives 4.
    """
    raw = F.col("review_score")
    score_text = (
        five_point_score(raw).cast("string")
        if rescale
        else extract_first_number_text(raw)
    )
    repaired_cols = {
        "review_score": F.concat("val_rating", F.lit("/5")),
        "val_rating": F.col("val_rating").cast("double"),
    }
    return critics.withColumn("val_rating", evaluate_once(score_text)).withColumns(
        repaired_cols
    )


def score_formats(critics: DataFrame) -> DataFrame:
    """Count the scores that are ``usable`` as is, need ``repair`` or are ``missing``.

    The two means show how the benchmark changes when scores are rescaled by their denominators.
    """
    raw = F.col("review_score")
    score_counts = critics.groupBy(raw).count()
    score_format = F.when(strict_score(raw).isNotNull(), "usable").when(
        first_number(raw).isNotNull(), "repair"
    )
    return score_counts.groupBy(
        score_format.otherwise("missing").alias("score_format")
    ).agg(
        F.sum("count").alias("reviews"),
        (F.sum(first_number(raw) * F.col("count")) / F.sum("count")).alias(
            "mean_as_written"
        ),
        (F.sum(five_point_score(raw) * F.col("count")) / F.sum("count")).alias(
            "mean_rescaled"
        ),
    )


def critic_benchmark(movies: DataFrame, critics: DataFrame) -> DataFrame:
    """Return every critic review with its repaired score and its movie title, if known."""
    titles = broadcast_if_small(movies.select("link", "movie_title"))
    joined = repair_critic_scores(critics).join(titles, "link", "left")
    return joined.select(
        "ordinal", "link", "movie_title", "review_score", "val_rating", "review_text"
    )


def critic_reviews_for(
    movies: DataFrame, critics: DataFrame, *titles: str
) -> DataFrame:
    """Return critic reviews for exact matches of ``titles``, or for all titles if none are given."""
    selected_movies = (
        movies.filter(F.col("movie_title").isin(*titles)) if titles else movies
    )
    links = materialize(_first_link_per_title(selected_movies, F.col("movie_title")))
    return critics.join(broadcast_if_small(links), "link")


def critic_validation(
    movies: DataFrame, critics: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the mean critic score, mean generated rating and their ``delta`` per title."""
    scores = repair_critic_scores(critics).groupBy("link")
    ratings = clean_ratings(reviews).groupBy(
        title_key(F.col("movie_title")).alias("key")
    )
    delta = F.col("gen_mean") - F.col("val_mean")
    return (
        _first_link_per_title(movies, F.col("movie_title"))
        .withColumn("key", title_key(F.col("movie_title")))
        .join(scores.agg(*_count_and_mean("val_rating", "val")), "link", "left")
        .join(ratings.agg(*_count_and_mean("rating", "gen")), "key", "left")
        .fillna(0, ["val_count", "gen_count"])
        .select("movie_title", "link", "val_count", "val_mean", "gen_count", "gen_mean")
        .withColumn(
            "delta", F.when(F.abs(delta) <= _MEAN_TOLERANCE, 0.0).otherwise(delta)
        )
    )


def critic_agreement(
    movies: DataFrame, critics: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Measure how well each model's valid ratings agree with five-point critic scores across movies."""
    join_key = title_key(F.col("movie_title"))
    scores = (
        critics.withColumn(
            "score", evaluate_once(five_point_score(F.col("review_score")))
        )
        .filter(F.col("score") <= RATING_SCALE.high)
        .groupBy("link")
        .agg(F.expr(remove_float_noise("avg(score)", 4)).alias("score"))
    )
    ratings = (
        filter_valid_rows(clean_ratings(reviews), "rating", RATING_SCALE)
        .groupBy("model", join_key.alias("movie_title"))
        .agg(F.expr(remove_float_noise("avg(rating)", 4)).alias("rating"))
    )
    joined = ratings.join(
        _first_link_per_title(movies, join_key).join(scores, "link"), "movie_title"
    )
    stddev_product = f"{stable_dispersion('stddev_pop', 'rating')} * {stable_dispersion('stddev_pop', 'score')}"
    return joined.groupBy("model").agg(
        F.count("*").alias("titles"),
        F.expr("avg(rating - score) AS mean_delta"),
        F.expr("avg(abs(rating - score)) AS mean_abs_delta"),
        F.expr(
            f"try_divide(covar_pop(rating, score), {stddev_product}) AS correlation"
        ),
    )


def review_scorecard(
    movies: DataFrame, critics: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize each model's review counts, unfiltered ratings and bias relative to critics.

    ``new_reviews`` counts reviews with a ``request_id``. ``benchmarked`` counts rated reviews of
    movies that critics scored, and ``critic_delta`` is their mean of rating minus mean critic score.
    """
    join_key = title_key(F.col("movie_title"))
    scores = (
        repair_critic_scores(critics)
        .groupBy("link")
        .agg(F.avg("val_rating").alias("score"))
    )
    by_movie = clean_ratings(reviews).groupBy("model", join_key.alias("movie_title"))
    by_movie = by_movie.agg(
        F.count("*").alias("reviews"),
        F.count("request_id").alias("new"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("total"),
        F.count_if(~RATING_SCALE.holds("rating")).alias("off_scale"),
    )
    joined = by_movie.join(
        _first_link_per_title(movies, join_key).join(scores, "link"),
        "movie_title",
        "left",
    )
    benchmarked_sql = "sum(nvl2(score, rated, 0))"
    return joined.groupBy("model").agg(
        F.sum("reviews").alias("review_count"),
        F.sum("new").alias("new_reviews"),
        F.expr("try_divide(sum(total), sum(rated)) AS mean_rating"),
        F.sum("off_scale").alias("out_of_scale"),
        F.expr(f"{benchmarked_sql} AS benchmarked"),
        F.expr(
            f"try_divide(sum(total - rated * score), {benchmarked_sql}) AS critic_delta"
        ),
    )


def align_entries(
    movies: DataFrame, critics: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Align each title's critic scores and generated ratings by zero-based ``entry_index``.

    The shorter series is padded with nulls. Both sources are numbered in a single sort.
    """
    normalized_title = title_key(F.col("movie_title"))
    scores = repair_critic_scores(critics).select(
        F.lit(True), "link", "ordinal", "val_rating"
    )
    ratings = clean_ratings(reviews).select(
        F.lit(False), normalized_title, "review_id", "rating"
    )
    entries = scores.union(ratings).toDF("by_critic", "film", "id", "value").dropna()
    numbered = with_position(entries, ["id"], ["by_critic", "film"])

    title_lookup = (
        _first_link_per_title(movies, F.col("movie_title"))
        .withColumn("key", normalized_title)
        .selectExpr(
            "movie_title", "stack(2, true, link, false, key) AS (by_critic, film)"
        )
    )
    return (
        numbered.join(broadcast_if_small(title_lookup), ["by_critic", "film"])
        .groupBy("movie_title", (F.col("position") - 1).alias("entry_index"))
        .agg(
            F.expr("max(value) FILTER (WHERE by_critic) AS val_rating"),
            F.expr("max(value) FILTER (WHERE NOT by_critic) AS gen_rating"),
        )
    )


def _first_link_per_title(movies: DataFrame, title: Column) -> DataFrame:
    by_title = movies.filter("movie_title IS NOT NULL").groupBy(
        title.alias("movie_title")
    )
    return by_title.agg(F.min_by("link", "ordinal").alias("link"))


def _count_and_mean(column: str, prefix: str) -> list[Column]:
    return [
        F.count(column).alias(f"{prefix}_count"),
        F.avg(column).alias(f"{prefix}_mean"),
    ]
