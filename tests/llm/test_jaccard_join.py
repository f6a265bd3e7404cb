"""Test the n-gram Jaccard join against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_tokenize,
    make_random_text,
)
from tests.support import assert_rows, make_df, collect_tuples
from veragauge.llm import incidence
from veragauge.llm.components import connected_components
from veragauge.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)

SMALL_BLOCK_CONFIG = JaccardJoinConfig(block_rows=16, part_entries=2000)


def shingles(text):
    words = reference_tokenize(text)
    starts = range(max(len(words) - 4, min(len(words), 1)))
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def brute_force_similar_pairs(shingle_sets):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)):
            if 7 * len(left & right) >= 3 * (len(left) + len(right)):
                yield i, j


def expected_groups(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in brute_force_similar_pairs(shingle_sets):
        degrees[i] += 1
        degrees[j] += 1
        if components[i] is not components[j]:
            components[i] |= components[j]
            for member in components[j]:
                components[member] = components[i]
    for index, (doc_id, _) in enumerate(rows):
        member_ids = {rows[member][0] for member in components[index]} - {None}
        yield doc_id, len(shingle_sets[index]), min(member_ids, default=None), degrees[
            index
        ]


@pytest.fixture(scope="module")
def rows():
    words = make_random_text(1, 400).split()
    chained_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 10)
    ]
    near_duplicates = [
        replace_random_words(make_random_text(2, 90), seed, seed % 4)
        for seed in range(70)
    ]
    shared_prefix_texts = [
        f"{make_random_text(3, 60)} {make_random_text(seed, seed)}"
        for seed in range(5, 25)
    ]
    small_vocab_texts = [make_random_text(seed, 40, vocabulary=2) for seed in range(30)]
    texts = [
        *chained_texts[::2],
        *near_duplicates,
        *chained_texts[1::2],
        *shared_prefix_texts,
        *small_vocab_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    return [(index * 37 % 1009 - 50, text) for index, text in enumerate(texts)]


def test_groups_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(incidence, "_MOST_COPIED_SETS", 2)
    groups_df = find_near_duplicate_groups(documents(spark, rows), SMALL_BLOCK_CONFIG)
    assert_rows(groups_df, expected_groups(rows))


def test_null_and_duplicate_ids_preserve_edges(spark, rows):
    edge_case_rows = [
        (None if index % 7 == 0 else index % 60, text)
        for index, (_, text) in enumerate(rows)
    ]
    edge_case_rows += edge_case_rows[:20]
    assert_rows(
        find_near_duplicate_groups(documents(spark, edge_case_rows)),
        expected_groups(edge_case_rows),
    )


def test_duplicate_text_with_null_id_preserves_edges(spark, rows):
    edge_case_rows = rows[:40] + [(None, text) for _, text in rows[:40]]
    assert_rows(
        find_near_duplicate_groups(documents(spark, edge_case_rows, partitions=1)),
        expected_groups(edge_case_rows),
    )


def test_frequent_ngram_handling_preserves_groups(spark, monkeypatch):
    rows = [
        (seed, replace_random_words(make_random_text(2, 40), seed, 1 + seed % 2))
        for seed in range(900)
    ]
    rows += rows[:60]
    captured_results = []
    original_fn = incidence._crowded_columns
    monkeypatch.setattr(incidence, "_CROWDED_FROM_SIGHTINGS", 1)
    monkeypatch.setattr(
        incidence,
        "_crowded_columns",
        lambda occurrences: captured_results.append(original_fn(occurrences))
        or captured_results[0],
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), JaccardJoinConfig(part_entries=10_000)
    )
    assert len(captured_results[0].ngrams) > 30
    assert_rows(groups_df, expected_groups(rows))


def test_pairs_are_unique_and_threshold_is_inclusive(spark):
    words = make_random_text(4, 104).split()
    texts = [words, words[:79], words[:78], words, []]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows(pairs_df, [(0, 1, 75, 0.75), (1, 2, 74, 74 / 75)])
    assert_rows(members_df, [(0, 0), (1, 1), (2, 2), (3, 0), (4, 4)])


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = make_random_text(1, 100)
    text_b = make_random_text(2, 100)
    text_c = make_random_text(3, 100)
    expected_kept = [
        (1, text_a),
        (4, text_b),
        (5, text_c),
        (None, "a b"),
        (6, ""),
        (7, ""),
        (8, None),
    ]
    expected_dropped = [
        (2, text_a),
        (5, replace_random_words(text_a, 0, 1)),
        (None, text_a),
        (4, text_b),
        (4, text_b),
    ]
    corpus_df = documents(spark, expected_kept + expected_dropped)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected_kept)


def test_skipping_tiles_within_component_preserves_connectivity(spark, rows):
    expected_ids = [
        (doc_id,) for doc_id, _, min_id, _ in expected_groups(rows) if doc_id == min_id
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), JaccardJoinConfig(block_rows=2)
    )
    assert_rows(deduplicated_df.select("doc_id"), expected_ids)


def test_handles_empty_input(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []


def test_connected_components_on_path_with_unordered_ids(spark):
    path = [index * 7 % 23 for index in range(23)]
    edges = [*zip(path, path[1:]), (40, 41), (41, 40), (50, 50)]
    components_df = connected_components(make_df(spark, "one long, other long", edges))
    assert_rows(components_df, [*((node, 0) for node in path), (40, 40), (41, 40)])
