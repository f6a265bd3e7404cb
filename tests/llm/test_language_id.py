"""Test language identification on held-out data and against an unhashed naive Bayes reference."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import (
    assert_rows,
    get_data_dir,
    make_df,
    read_records,
    collect_tuples,
)
from veragauge.llm import plans
from veragauge.llm.language_id import (
    NgramHashing,
    identify_languages,
    filter_by_language,
    train_language_classifier,
)
from veragauge.sources.inputs import read_table

TRAINING_ROWS = [
    ("the cat", "en"),
    ("The hat, the mat", "en"),
    ("le chat", "fr"),
    ("кошка", "ru"),
]
INVALID_TRAINING_ROWS = [("il gatto", None), (None, "it"), ("123", "it")]
HASHING = NgramHashing(longest=2, bits=20)


def make_training_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "text string, lang string", rows))


@pytest.fixture(scope="module")
def classifier(spark):
    return train_language_classifier(
        make_training_df(spark, TRAINING_ROWS + INVALID_TRAINING_ROWS), HASHING
    )


def ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter([*normalized, *map(str.__add__, normalized, normalized[1:])])


def reference_posterior(text):
    log_joint, log_likelihood = {}, {}
    for language in ("en", "fr", "ru"):
        texts = [sample for sample, label in TRAINING_ROWS if label == language]
        ngram_counts = sum(map(ngrams, texts), Counter())
        log_likelihood[language] = sum(
            math.log((ngram_counts[ngram] + 0.1) / (ngram_counts.total() + 0.1 * 2**20))
            for ngram in ngrams(text).elements()
        )
        log_joint[language] = math.log(len(texts)) + log_likelihood[language]
    predicted = max(log_joint, key=log_joint.get)
    score = 1 / sum(
        math.exp(value - log_joint[predicted]) for value in log_joint.values()
    )
    return (
        predicted,
        score,
        20 + log_likelihood[predicted] / math.log(2) / ngrams(text).total(),
    )


def test_scores_are_naive_bayes_posteriors(spark, classifier):
    texts = ["c", "at", "LE", "Кошка!", "漢", f"{'1 ' * 200_000}le chat"]
    rows = [*enumerate(texts), (None, "the"), (0, "c")]
    rows_without_letters = [(10, None), (11, ""), (12, "12 + 3 🙂"), (13, "́")]
    expected = [(doc_id, *reference_posterior(text)) for doc_id, text in rows]
    expected += [(doc_id, "und", 0.0, 0.0) for doc_id, _ in rows_without_letters]
    result_df = identify_languages(
        documents(spark, rows + rows_without_letters), classifier
    )
    assert_rows(result_df, expected, tolerance=1e-4)


def test_ngrams_are_counted_once_across_chunks():
    partial_counts = list(
        NgramHashing().counts(pa.array(["ab " * 200_000]), np.zeros(1, int))
    )
    assert len(partial_counts) > 1
    assert sum(count.sum() for _, _, count in partial_counts) == sum(
        range(599_998, 600_002)
    )


def test_filter_drops_low_confidence_documents_and_other_languages(spark, classifier):
    corpus_df = documents(spark, enumerate(["the mat", "le chat", "кошка", "漢", None]))
    filtered_df = filter_by_language(
        corpus_df, classifier, wanted=["en", "ru"], min_score=0.99
    )
    assert filtered_df.columns == corpus_df.columns
    assert_rows(filtered_df.select("doc_id"), [(0,), (2,)])


def test_filter_drops_unseen_scripts_despite_high_posterior(spark):
    training_df = read_table(spark, get_data_dir("sf0.001"), "documents")
    model = train_language_classifier(training_df)
    unseen_script_texts = [
        "Η γάτα κάθεται στο χαλί και κοιτάζει τον κήπο. " * 9,
        "猫坐在垫子上看着花园里的鸟。" * 30,
    ]
    training_text = training_df.filter("n_chars > 1500").orderBy("doc_id").first().text
    corpus_df = documents(spark, enumerate([training_text, *unseen_script_texts]))
    assert all(
        row.score > 0.99 for row in identify_languages(corpus_df, model).collect()
    )
    assert collect_tuples(filter_by_language(corpus_df, model).select("doc_id")) == [
        (0,)
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_classifier(
        make_training_df(spark, [("same", "nn"), ("same", "nb")])
    )
    result_df = identify_languages(documents(spark, [(1, "same")]), tied_model)
    assert collect_tuples(result_df.drop("familiarity")) == [(1, "nb", 0.5)]


def test_empty_tables(spark, classifier):
    assert collect_tuples(identify_languages(documents(spark, []), classifier)) == []
    empty_model = train_language_classifier(make_training_df(spark, []))
    assert collect_tuples(
        identify_languages(documents(spark, [(1, "a")]), empty_model)
    ) == [(1, "und", 0.0, 0.0)]


def test_rejects_oversized_matrix(spark):
    with pytest.raises(ValueError, match="hash bits"):
        train_language_classifier(
            make_training_df(spark, TRAINING_ROWS), NgramHashing(bits=24)
        )


def test_accuracy_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    labels = {row["doc_id"]: row["lang"] for row in read_records(data_dir, "documents")}
    held_out = plans.document_languages(spark, data_dir).filter("held_out").collect()
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.98 * len(
        held_out
    )
