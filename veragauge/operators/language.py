"""Compare the vocabulary of generated reviews with that of human critics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veragauge.functions.text import words
from veragauge.operators.grouping import join_group_summary
from veragauge.scratch import materialize


def language_profile(reviews: DataFrame, critic_reviews: DataFrame) -> DataFrame:
    """Compute each model's word count, vocabulary size, word entropy and divergence from critics.

    ``unseen_share`` is the share of its words that no critic ever used. ``critic_divergence`` is
    the Jensen-Shannon divergence of the two word distributions in bits, from 0 to 1.
    """
    texts = reviews.selectExpr("false AS by_critic", "model", "review_text").union(
        critic_reviews.selectExpr("true", "NULL", "review_text")
    )
    # Split on spaces first, which is cheap, so word extraction only runs on distinct tokens.
    word_counts = materialize(
        texts.withColumn("piece", F.explode(F.split("review_text", " ")))
        .groupBy("by_critic", "model", "piece")
        .count()
        .withColumn("word", F.explode(words(F.col("piece"))))
        .groupBy("by_critic", "model", "word")
        .agg(F.sum("count").alias("uses"))
    )
    totals = word_counts.groupBy("by_critic", "model").agg(F.sum("uses").alias("words"))
    word_probs = join_group_summary(word_counts, totals, ["by_critic", "model"])
    word_probs = word_probs.withColumn("p", F.col("uses") / F.col("words"))

    # Each word has one row per model, so the window for the critics' probability q stays small.
    critic_prob = F.max(F.when(F.col("by_critic"), F.col("p"))).over(
        Window.partitionBy("word")
    )
    model_word_probs = word_probs.withColumn("q", critic_prob).filter("NOT by_critic")
    # Disjoint vocabularies have a divergence of exactly one bit; each shared word reduces it.
    overlap = "sum(p * log2(1 + q / p) + q * log2(1 + p / q)) / 2"
    profile = model_word_probs.groupBy("model", "words").agg(
        F.count("*").alias("vocabulary"),
        F.expr("sum(p * log2(1 / p)) AS word_entropy"),
        F.expr("sum(if(q IS NULL, uses, 0)) / words AS unseen_share"),
        F.expr(f"greatest(1 - coalesce({overlap}, 0), 0) AS critic_divergence"),
    )
    has_critic_words = totals.select(F.bool_or("by_critic")).scalar()
    divergence = F.when(has_critic_words, F.col("critic_divergence"))
    return profile.withColumn("critic_divergence", divergence)
