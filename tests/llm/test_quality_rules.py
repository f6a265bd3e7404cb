"""Test text statistics against a Python reference, and learned rules on held-out data."""

import re
from collections import Counter

import numpy as np

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text
from tests.support import (
    assert_rows,
    get_data_dir,
    make_df,
    read_records,
    collect_tuples,
)
from veragauge.llm.decision_list import Rule, Threshold, learn_rules
from veragauge.llm.quality_rules import (
    assess_quality,
    filter_by_quality,
    learn_quality_rules,
)
from veragauge.sources.inputs import read_table

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def make_random_statistics(seed, num_rows):
    values = np.random.default_rng(seed).random((num_rows, 3))
    return values.view([(name, float) for name in "abc"]).ravel()


def test_statistics_match_reference(spark):
    boundary_texts = [
        f"{make_random_text(1, 15)} {make_random_text(2, n_words)} {make_random_text(1, 15)}"
        for n_words in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(make_random_text(seed, seed, vocabulary=2) for seed in range(5, 120, 7)),
        *("a " * count for count in (7, 8, 9, 50_000)),
        "a b\n\n \n \na b\na b \nA b\r\n<a> $#|\x0b\x1c\x85 \xa0",
    ]
    rows = [*enumerate(texts), (None, "a"), (3, "one")]
    result_df = assess_quality(documents(spark, rows), []).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows(
        result_df, [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    )


def test_learns_conjunction_from_noisy_labels():
    def true_labels(rows):
        return (rows["a"] > 0.6) & (rows["b"] <= 0.3) | (rows["c"] > 0.9)

    train_stats = make_random_statistics(1, 4000)
    test_stats = make_random_statistics(2, 4000)
    rules = learn_rules(
        train_stats,
        true_labels(train_stats) ^ (make_random_statistics(3, 4000)["a"] < 0.03),
    )
    predicted = np.logical_or.reduce([rule.covers(test_stats) for rule in rules])
    assert (predicted == true_labels(test_stats)).mean() > 0.99
    assert len(rules) <= 5


def test_learns_no_rules_from_random_labels():
    assert (
        learn_rules(
            make_random_statistics(1, 2000), make_random_statistics(2, 2000)["a"] < 0.2
        )
        == []
    )


def test_reports_first_matching_rule_and_drops_rejected_documents(spark):
    symbol_rule = Rule((Threshold("symbols_per_word", True, 0.2),))
    uppercase_rule = Rule(
        (Threshold("capital_share", True, 0.3), Threshold("digit_share", False, 0.9))
    )
    clean_text = make_random_text(1, 40)
    corpus_df = documents(
        spark,
        enumerate([clean_text, clean_text.upper(), clean_text.upper() + "#" * 9, None]),
    )
    reasons_df = (
        assess_quality(corpus_df, [symbol_rule, uppercase_rule])
        .orderBy("doc_id")
        .select("rejected_by")
    )
    assert [reason for (reason,) in collect_tuples(reasons_df)] == [
        None,
        "capital_share > 0.3 and digit_share <= 0.9",
        "symbols_per_word > 0.2",
        "base rules",
    ]
    filtered_df = filter_by_quality(corpus_df, [symbol_rule, uppercase_rule])
    assert_rows(filtered_df, collect_tuples(corpus_df.filter("doc_id = 0")))


def test_single_threshold_separates_repeated_words_from_prose(spark):
    repetitive_texts = [
        " ".join(f"{word} " * 5 for word in make_random_text(seed, 8).split())
        for seed in range(6)
    ]
    texts = [*repetitive_texts, *(make_random_text(seed, 40) for seed in range(60))]
    labels_df = make_df(
        spark, "doc_id long, quality int", [(n, int(n >= 6)) for n in range(66)]
    )
    rules = learn_quality_rules(documents(spark, enumerate(texts)), labels_df)
    # Midpoint of 32/40 (repetitive texts) and 1/40 (one chance repeat in a prose text).
    assert list(map(str, rules)) == ["stutter_share > 0.4125"]


def test_learned_rules_generalize_to_held_out_labels(spark):
    data_dir = get_data_dir("sf0.01")
    corpus_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(corpus_df, labels_df.filter("doc_id % 3 > 0"))
    assessed_df = assess_quality(corpus_df, rules).filter("n_words >= 20")
    predictions = dict(collect_tuples(assessed_df.select("doc_id", "kept")))
    held_out = [
        row for row in read_records(data_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    correct = [
        predictions[row["doc_id"]] == row["quality"]
        for row in held_out
        if row["doc_id"] in predictions
    ]
    assert rules and np.mean(correct) > 0.97


def test_empty_tables_and_null_or_conflicting_labels(spark):
    labels_df = make_df(
        spark, "doc_id long, quality int", [(1, None), (None, 0), (2, 0), (2, 1)]
    )
    corpus_df = documents(
        spark, [(1, make_random_text(1, 30)), (2, make_random_text(2, 30))]
    )
    assert learn_quality_rules(corpus_df, labels_df) == []
    assert learn_quality_rules(documents(spark, []), labels_df.limit(0)) == []
    assert collect_tuples(assess_quality(documents(spark, []), [])) == []
