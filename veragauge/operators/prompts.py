"""Build the price and review requests sent to models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.functions.months import month_at, month_index, month_of
from veragauge.functions.text import fill_template

# Default prompt templates. They specify the fields that the ingest jobs read.
PRICE_TEMPLATE = (
    "Estimate the median house price in {area} for each of the {month_count} months from "
    "{start_month} to {last_month}. Reply with nothing but a JSON array that has one object per "
    'month: {{"area": "{area}", "month": "YYYY-MM", "median_price_usd": whole dollars}}.'
)
REVIEW_TEMPLATE = (
    'Write your own review of the film "{movie_title}". Reply with nothing but one JSON object: '
    '{{"movie": the title, "model": "{model}", "ratings": a number from 1 to 5, '
    '"review": 50 to 100 words}}. Randomness seed: {seed}'
)
# Templates for endpoints that enforce the response format themselves.
BRIEF_PRICE_TEMPLATE = "Give monthly median prices for {area} from {start_month} to {last_month} as a JSON array."
BRIEF_REVIEW_TEMPLATE = (
    'As {model}, rate "{movie_title}" from 1 to 5 and review it in 50 to 100 words, as JSON. '
    "Randomness seed: {seed}"
)

MAX_SEED = 999_999


def last_month() -> Column:
    """Return ``end_month`` capped at the request month, since a model cannot know later prices."""
    return F.least("end_month", month_of(F.col("requested_at")))


def price_requests(specs: DataFrame, template: str = PRICE_TEMPLATE) -> DataFrame:
    """Build the ``prompt`` and ``expected_months`` for each distinct price request.

    ``template`` may reference any column of the result.
    """
    request_cols = (
        "request_id",
        "run_id",
        "model",
        "area",
        "start_month",
        "end_month",
        "requested_at",
    )
    requests = (
        specs.select(*request_cols).distinct().withColumn("last_month", last_month())
    )
    start_index = month_index(F.col("start_month"))
    end_index = month_index(F.col("last_month"))
    months = F.array_join(
        F.transform(F.sequence(start_index, end_index), month_at), ","
    )
    return requests.withColumns(
        {
            "expected_months": F.when(start_index <= end_index, months).otherwise(""),
            "month_count": F.greatest(end_index - start_index + 1, F.lit(0)),
        }
    ).withColumn("prompt", fill_template(template))


def review_requests(
    movies: DataFrame,
    registry: DataFrame,
    template: str = REVIEW_TEMPLATE,
    num_draws: int = 10,
    base_seed: int = 42,
) -> DataFrame:
    """Build ``num_draws`` seeded prompts for each movie title and registered review model.

    Each ``seed`` is a hash of the title, model, draw and ``base_seed``, so it is reproducible.
    """
    models = registry.filter("writes_reviews").select(F.collect_set("model")).scalar()
    seed_hash = F.xxhash64(
        F.lit(base_seed).cast("bigint"), "movie_title", "model", "draw"
    )
    return (
        movies.select("movie_title")
        .dropna()
        .distinct()
        .withColumn("models", models)
        .selectExpr("movie_title", "explode(models) AS model")
        .selectExpr("*", f"explode(sequence(1, {num_draws}, 1)) AS draw")
        .withColumn("seed", (F.pmod(seed_hash, F.lit(MAX_SEED)) + 1).cast("int"))
        .withColumn("prompt", fill_template(template))
    )
