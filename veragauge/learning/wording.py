"""Predict a review's rating, and whether a human wrote it, from its text.

Both are linear MLlib models over hashed bag-of-words features. The texts are read once, and
training and scoring reuse the materialized vectors. One id in five is held out of training to
measure out-of-sample performance. Generated reviews are split by run to avoid leakage, because
reviews from the same run are similar.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.operators.ratings import clean_ratings
from veragauge.rules import RATING_SCALE
from veragauge.scratch import materialize_by_row_count

HOLD_OUT_EVERY = 5
# Default number of hashed ``features``. More features reduce collisions in a large vocabulary, but
# cost eight bytes each per task and iteration.
HASHED_TOKENS = 2**18

# Matches a word, or a symbol that signals writing style, such as an emoji.
_TOKEN = r"\p{L}++|[!?\p{So}]"
# Ridge penalties on standardised features. They keep the fits well conditioned at any size.
_RATING_PENALTY = 0.3
_LIKENESS_PENALTY = 0.05
# Convergence tolerance on the change in loss or gradient. A fit that never converges raises.
_TOLERANCE = 1e-6
_MOST_ITERATIONS = 1000
# Each task holds its feature vectors deserialized and rereads them on every iteration.
_TEXTS_PER_TASK = 2**17


def rating_from_text(reviews: DataFrame, features: int = HASHED_TOKENS) -> DataFrame:
    """Predict a ``text_rating`` from each review's text, with the ``gap`` to its stated rating."""
    rated = clean_ratings(reviews).select(
        "review_id", _is_held_out("run_id"), "rating", "review_text"
    )
    vectors = materialize_by_row_count(
        _vectorize_text(rated, features), _TEXTS_PER_TASK
    )

    training = vectors.filter(~F.col("held_out") & RATING_SCALE.holds("rating"))
    if not training.isEmpty():
        learner = LinearRegression(
            labelCol="rating", regParam=_RATING_PENALTY, solver="l-bfgs"
        )
        scored = _converged_fit(learner, training).transform(vectors)
    else:
        scored = vectors.withColumn(
            "prediction", F.lit((RATING_SCALE.low + RATING_SCALE.high) / 2)
        )
    clamped = F.greatest(
        F.least("prediction", F.lit(RATING_SCALE.high)), F.lit(RATING_SCALE.low)
    )
    return scored.withColumn("text_rating", clamped).selectExpr(
        "review_id", "held_out", "rating", "text_rating", "rating - text_rating AS gap"
    )


def human_likeness(
    reviews: DataFrame, critics: DataFrame, features: int = HASHED_TOKENS
) -> DataFrame:
    """Score how critic-like each text of either ``origin`` is, as a ``human_score`` from 0 to 1."""
    columns = ["origin", "id", "model", "held_out"]
    generated = (
        F.lit("generated"),
        "review_id",
        "model",
        _is_held_out("run_id"),
        "review_text",
    )
    human = (
        F.lit("critic"),
        "ordinal",
        F.lit(None),
        _is_held_out("ordinal"),
        "review_text",
    )
    texts = (
        reviews.select(*generated)
        .union(critics.select(*human))
        .toDF(*columns, "review_text")
    )
    vectors = materialize_by_row_count(
        _vectorize_text(texts, features, binary=True), _TEXTS_PER_TASK
    )

    training = vectors.filter("NOT held_out").selectExpr(
        "*", "double(origin = 'critic') AS label"
    )
    if training.select("label").distinct().count() < 2:
        return vectors.select(*columns, F.lit(0.5).alias("human_score"))
    learner = LogisticRegression(regParam=_LIKENESS_PENALTY)
    scored = _converged_fit(learner, training).transform(vectors)
    return scored.select(
        *columns, vector_to_array("probability")[1].alias("human_score")
    )


def _is_held_out(id_column: str) -> Column:
    return (F.col(id_column) % HOLD_OUT_EVERY == 0).alias("held_out")


def _vectorize_text(rows: DataFrame, features: int, binary: bool = False) -> DataFrame:
    """Replace ``review_text`` with an L2-normalised term frequency vector, dropping null texts."""
    tokens = F.regexp_extract_all(F.lower("review_text"), F.lit(_TOKEN), 0)
    tokenized = rows.filter("review_text IS NOT NULL").withColumn("tokens", tokens)
    hasher = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=features, binary=binary
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    return normalizer.transform(hasher.transform(tokenized)).drop(
        "review_text", "tokens", "counts"
    )


def _converged_fit(learner: Estimator, training: DataFrame) -> Model:
    model = learner.setTol(_TOLERANCE).setMaxIter(_MOST_ITERATIONS).fit(training)
    if model.summary.totalIterations >= _MOST_ITERATIONS:
        raise RuntimeError(f"The fit did not converge in {_MOST_ITERATIONS} iterations")
    return model
