"""Quality filtering on text statistics: two fixed base rules, then a learned decision list.

Statistics and rules are evaluated as built-in expressions over the full text, with no shuffle.
Words are delimited by ASCII whitespace and are case-sensitive. A null text is treated as empty, so
it has no words and is rejected.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.functions.evaluation import evaluate_once
from veragauge.llm.decision_list import Rule, first_matching_rule, learn_rules

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Window hashes are built by doubling the window size: 2, 4 and then 8 words.
_WINDOW_SHIFTS = (1, 2, 4)
_WINDOW_WORDS = 8

# Features for rule learning, each defined as a (numerator, denominator) pair of count columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_stops": "[.!?]",
}


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from ``doc_id, quality`` labels, where 0 means poor quality.

    Labels with a null field or no matching document are ignored, and conflicting labels resolve to
    the highest quality. Documents that fail the base rules are excluded from training. Returns no
    rules if there are no examples.

    Args:
        max_examples: Maximum number of labelled documents, sampled by id hash, whose statistics are
            collected to the driver to fit the rules.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    targets = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    targets = (
        targets.agg((F.max("quality") == 0).alias("poor"))
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(targets), "doc_id")
    stats = _compute_text_stats(labelled, F.col("doc_id"), F.col("poor")).filter(
        ~F.col("base_failed")
    )
    rows = stats.select("doc_id", "poor", *_RATIOS).distinct()
    rows = rows.orderBy(*sample_order, *_RATIOS).limit(max_examples).collect()
    examples = np.array([row[2:] for row in rows], [(name, float) for name in _RATIOS])
    return learn_rules(examples, np.array([row.poor for row in rows], bool))


def assess_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, text statistics and the quality check result for each input row.

    ``base_failed`` flags texts with fewer than :data:`MIN_WORDS` words, or with more than
    :data:`MAX_REPEATED_PERCENT` percent of their words in repeated 8-word windows.
    ``rejected_by`` describes the first matching rule, and ``kept`` is true if none matches. Null
    ids and duplicate rows are preserved.
    """
    assessed = _compute_text_stats(documents, F.col("doc_id")).withColumn(
        "rejected_by", _rejection_reason(rules)
    )
    return assessed.withColumn("kept", F.isnull("rejected_by"))


def filter_by_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with all input columns."""
    stats = _compute_text_stats(documents, F.struct("*").alias("document"))
    return stats.filter(_rejection_reason(rules).isNull()).select("document.*")


def _rejection_reason(rules: Sequence[Rule]) -> Column:
    return F.when(F.col("base_failed"), "base rules").otherwise(
        first_matching_rule(rules)
    )


def _compute_text_stats(documents: DataFrame, *passthrough: Column) -> DataFrame:
    """Return the ``passthrough`` columns plus each text's counts, ratios and ``base_failed``."""
    text, words, lines, windows = map(F.col, ("text", "words", "lines", "windows"))
    df = documents.select(
        *passthrough, F.coalesce(text.cast("string"), F.lit("")).alias("text")
    )
    passthrough_names = df.columns[:-1]
    derived_cols = {
        "words": F.regexp_extract_all(text, F.lit(r"\S+"), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        "windows": _window_hashes(words, _WINDOW_SHIFTS),
        "counts": _build_counts_struct(text, words, lines, windows),
    }
    for name, expr in derived_cols.items():
        df = df.withColumn(name, evaluate_once(expr))
    ratios = {
        name: F.col(numer) / F.greatest(denom, F.lit(1))
        for name, (numer, denom) in _RATIOS.items()
    }
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return df.select(*passthrough_names, "counts.*").withColumns(
        {**ratios, "base_failed": base_failed}
    )


def _build_counts_struct(
    text: Column, words: Column, lines: Column, windows: Column
) -> Column:
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    consecutive_duplicates = F.filter(
        words, lambda word, i: word == F.get(words, i - 1)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_stutters": F.size(consecutive_duplicates),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            has_repeats, _count_words_in_repeats(windows)
        ).otherwise(0),
        **{
            name: F.regexp_count(text, F.lit(regex))
            for name, regex in _CHARACTER_CLASSES.items()
        },
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _window_hashes(elements: Column, shifts: Sequence[int]) -> Column:
    """Compute a 64-bit hash per sliding window by pairing elements at each offset in ``shifts``."""
    shift, *rest = shifts
    n_pairs = F.greatest(F.size(elements) - shift, F.lit(0))
    halves = F.slice(elements, 1, n_pairs), F.slice(elements, 1 + shift, n_pairs)
    hashes = F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))
    return (
        _bind_once(hashes, lambda bound: _window_hashes(bound, rest))
        if rest
        else hashes
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting by hash to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            neighbours = (
                F.get(sorted_windows, i + offset)["hash"] for offset in (-1, 1)
            )
            return window["hash"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, window_size)
        )

    window_size = F.lit(_WINDOW_WORDS)
    indexed = F.transform(
        windows, lambda key, i: F.struct(key.alias("hash"), i.alias("start"))
    )
    return _bind_once(
        _bind_once(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
