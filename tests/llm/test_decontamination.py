"""Test benchmark decontamination against a brute-force sliding-window reference."""

import math

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_tokenize,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_dir,
    make_df,
    collect_tuples,
)
from veragauge.llm import plans, plans_sql
from veragauge.llm.decontamination import (
    OverlapSearchConfig,
    drop_contaminated,
    find_contamination,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE = make_random_text(1, 30).split()
BENCHMARK_ITEMS = [
    *enumerate(
        [
            " ".join(PASSAGE[:20]),
            " ".join(PASSAGE[15:]),
            "One",
            "é ß",
            "a b a",
            None,
            "?!",
        ]
    ),
    *(
        (10, " ".join(PASSAGE[:12])),
        (10, make_random_text(2, 7)),
        (10, make_random_text(2, 7)),
        (None, make_random_text(3, 10)),
    ),
    *(
        (100 + seed, make_random_text(seed, 8 + seed, vocabulary=2))
        for seed in range(6)
    ),
]
TEXTS = [
    f"{make_random_text(5, 9)} {', '.join(PASSAGE).upper()}! {make_random_text(2, 7)} {make_random_text(6, 4)} {make_random_text(3, 10)}",
    " ".join(PASSAGE[:9]),
    " ".join(PASSAGE[9:18]),
    replace_random_words(" ".join(PASSAGE), 0, 3),
    f"{make_random_text(7, 3000)} {' '.join(PASSAGE[20:])}",
    *(make_random_text(seed, 150, vocabulary=2) for seed in range(20, 24)),
    *EDGE_CASE_TEXTS,
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", items))


def expected_row(doc_id, text, min_containment):
    words = reference_tokenize(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = reference_tokenize(item, WORD_PATTERN)
        window_size, ngram_size = min(len(item), 10), min(len(item), 3)
        for window in (
            item[i : i + window_size]
            for i in range(len(item) - window_size + 1)
            if item
        ):
            ngram_offsets = range(window_size - ngram_size + 1)
            for start in range(len(words) - window_size + 1):
                word_matches = list(
                    map(str.__eq__, window, words[start : start + window_size])
                )
                n_matched_ngrams = any(word_matches) and sum(
                    all(word_matches[i : i + ngram_size]) for i in ngram_offsets
                )
                if n_matched_ngrams >= math.ceil(min_containment * len(ngram_offsets)):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    stops = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
    spans = [
        {"start": start, "stop": stop}
        for start, stop in zip(starts, stops, strict=True)
    ]
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        spans,
    )


@pytest.mark.parametrize(
    "search",
    [OverlapSearchConfig(), OverlapSearchConfig(min_containment=0.6, block_bytes=1000)],
)
def test_hits_match_sliding_window_reference(spark, search):
    rows = [*enumerate(TEXTS), (None, TEXTS[0]), (0, "one more")]
    result_df = find_contamination(
        documents(spark, rows + rows[:2]), make_benchmark_df(spark), search
    )
    assert_rows(result_df, [expected_row(*row, search.min_containment) for row in rows])


def test_windows_do_not_cross_document_boundaries(spark):
    split_passage_df = make_df(
        spark, "doc_id long, text string", enumerate(TEXTS[1:3])
    ).coalesce(1)
    assert_rows(
        find_contamination(split_passage_df, make_benchmark_df(spark)).select("n_hit"),
        [(0,), (0,)],
    )


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(1, TEXTS[1]), (1, TEXTS[1]), (None, None), (2, "")]
    corpus_df = documents(
        spark, [*clean_rows, (1, TEXTS[0]), (None, "one"), (3, "one"), (3, "one")]
    )
    result_df = drop_contaminated(corpus_df, make_benchmark_df(spark))
    assert result_df.columns == corpus_df.columns
    assert_rows(result_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    assert (
        collect_tuples(
            find_contamination(documents(spark, []), make_benchmark_df(spark))
        )
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "one")]), make_benchmark_df(spark, [])
    )
    assert collect_tuples(result_df) == [(1, 1, 0, [], [])]


def test_plan_matches_reference_sql(spark):
    sample_dir = get_data_dir("sf0.001")
    result_table = plans.benchmark_contamination(spark, sample_dir).toArrow()
    assert any(result_table["contaminated"].to_pylist())
    assert_matches_sql(result_table, sample_dir, plans_sql.BENCHMARK_CONTAMINATION)
