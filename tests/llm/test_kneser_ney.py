"""Test the language model against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    make_random_text,
)
from tests.support import assert_rows, collect_tuples
from veragauge.llm.kneser_ney import (
    LanguageModel,
    score_documents,
    train_language_model,
)

BEGIN, END = " begin", " end"


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for tokens in map(self.tokens, texts):
            for stop in range(2, len(tokens) + 1):
                self.counts.update(
                    tokens[i:stop] for i in range(max(stop - order, 0), stop)
                )
        continuation_counts = Counter(ngram[1:] for ngram in self.counts)
        self.following = defaultdict(dict)
        count_of_counts = defaultdict(Counter)
        for ngram, count in self.counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == BEGIN
                else continuation_counts[ngram]
            )
            self.following[ngram[:-1]][ngram[-1]] = adjusted_count
            count_of_counts[len(ngram)][adjusted_count] += 1
        self.discounts = {
            length: self.estimate(freqs) for length, freqs in count_of_counts.items()
        }
        self.vocabulary = list(self.following[()])

    @staticmethod
    def tokens(text):
        return BEGIN, *reference_tokenize(text), END

    @staticmethod
    def estimate(freqs):
        if not all(freqs[count] for count in (1, 2, 3, 4)):
            return [0, 0.5, 1, 1.5]
        y = freqs[1] / (freqs[1] + 2 * freqs[2])
        discounts = [
            count - (count + 1) * y * freqs[count + 1] / freqs[count]
            for count in (1, 2, 3)
        ]
        return [
            0,
            *(
                value if value > 0 else count / 2
                for count, value in enumerate(discounts, 1)
            ),
        ]

    def probability(self, context, token):
        backoff_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.vocabulary) + 1)
        )
        if not (next_counts := self.following.get(context)):
            return backoff_prob
        discounts = self.discounts[len(context) + 1]
        count = next_counts.get(token, 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def row(self, doc_id, text):
        tokens = self.tokens(text)
        counts = [self.counts[(token,)] for token in tokens[1:]]
        total = sum(self.counts[(token,)] + 1 for token in self.vocabulary) + 1
        log_prob = sum(
            math.log10(
                self.probability(tokens[max(i - self.order + 1, 0) : i], tokens[i])
            )
            for i in range(1, len(tokens))
        )
        unigram_log_prob = sum(math.log10((count + 1) / total) for count in counts)
        n_known = sum(count > 0 for count in counts)
        return (
            doc_id,
            len(counts),
            n_known,
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(counts)),
        )


TRAINING_TEXTS = [
    make_random_text(seed % 50, 5 + seed, 3 + seed % 50 * 8) for seed in range(60)
] + EDGE_CASE_TEXTS * 2
SCORING_ROWS = [
    *enumerate(TRAINING_TEXTS[::5] + EDGE_CASE_TEXTS),
    (None, make_random_text(99, 80, 600)),
    (1, "one"),
    (1, "one"),
]


@pytest.mark.parametrize(
    "context", [(), ("word0",), (BEGIN,), ("word1", "word0"), ("new", "one")]
)
def test_reference_probabilities_sum_to_one(context):
    model = ReferenceKneserNey(TRAINING_TEXTS, 3)
    total = sum(
        model.probability(context, token) for token in [*model.vocabulary, "unknown"]
    )
    assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_saved_model_scores_match_reference(spark, tmp_path, order):
    model_dir = str(tmp_path / "a model")
    train_language_model(
        documents(spark, enumerate(TRAINING_TEXTS)),
        order,
        model_dir,
        shard_bytes=20_000,
    )
    scores_df = score_documents(
        documents(spark, SCORING_ROWS), LanguageModel.load(spark, model_dir)
    )
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    assert_rows(scores_df, [reference.row(*row) for row in SCORING_ROWS])
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, []), order, model_dir)


def test_empty_corpus(spark):
    model = train_language_model(documents(spark, []))
    assert collect_tuples(score_documents(documents(spark, []), model)) == []
    assert_rows(
        score_documents(documents(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )


def test_model_path_supports_special_characters(spark, tmp_path):
    corpus_df, model_dir = (
        documents(spark, [(1, "a b a")]),
        tmp_path / "model #1 (100%)",
    )
    model = train_language_model(corpus_df, order=2, folder=str(model_dir))
    assert len(list(model_dir.glob("*.arrow"))) == 2
    assert score_documents(corpus_df, model).first().n_known == 4
