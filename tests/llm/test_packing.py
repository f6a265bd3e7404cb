"""Test best-fit packing with hand-computed cases and a lossless round trip."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text
from tests.support import assert_rows, collect_tuples
from veragauge.llm.packing import pack_best_fit, pack_documents, sequence_costs
from veragauge.llm.tokenizer import Tokenizer

COSTS = sequence_costs((64, 256, 1024), overhead=16, attention_span=4096)
ROWS = list(
    enumerate(
        [
            *(make_random_text(seed, seed) for seed in range(300)),
            *EDGE_CASE_TEXTS,
            "<|endoftext|>",
        ]
    )
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


def test_best_fit_selects_tightest_bin():
    assert pack_best_fit([7, 5, 4, 1], {10: 1}) == ([0, 1, 1, 1], [10, 10])


def test_best_fit_selects_cheapest_capacity_and_downsizes_bins():
    costs = {4: 5, 8: 8, 16: 20}
    assert pack_best_fit([2, 6, 12, 3, 4, 5], costs) == ([1, 1, 0, 2, 0, 2], [16, 8, 8])
    assert pack_best_fit([7, 3], costs) == ([0, 1], [8, 4])


def test_packed_sequences_decode_to_original_documents(spark, tokenizer):
    sequences = pack_documents(
        documents(spark, ROWS), tokenizer, COSTS, pool_bytes=200_000
    ).collect()
    chunks = defaultdict(dict)
    for sequence in sequences:
        tokens = iter(sequence.token_ids)
        assert (
            sequence.n_tokens == len(sequence.token_ids) == sum(sequence.piece_lengths)
        )
        assert sequence.capacity == min(
            size for size in COSTS if size >= sequence.n_tokens
        )
        for doc_id, start, size in zip(*sequence[3:6], strict=True):
            assert start not in chunks[doc_id] and start % max(COSTS) == 0
            chunks[doc_id][start] = [next(tokens) for _ in range(size)]
    for doc_id, text in ROWS:
        *text_tokens, last_token = (
            token for _, chunk in sorted(chunks[doc_id].items()) for token in chunk
        )
        assert (tokenizer.encoding.decode(text_tokens), last_token) == (
            text or "",
            tokenizer.end_of_text,
        )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) > 0.95 * sum(
        row.capacity for row in sequences
    )

    reordered_df = documents(spark, ROWS[::-1], partitions=3)
    assert_rows(
        pack_documents(reordered_df, tokenizer, COSTS, pool_bytes=200_000), sequences
    )


def test_duplicate_rows_and_null_ids_are_preserved_and_distributed(spark, tokenizer):
    rows = [(1, "the same")] * 900 + [(None, "no id")] * 3
    sequences = pack_documents(
        documents(spark, rows), tokenizer, pool_bytes=20_000
    ).collect()
    assert Counter(doc_id for row in sequences for doc_id in row.doc_ids) == {
        1: 900,
        None: 3,
    }
    assert max(len(row.doc_ids) for row in sequences) < 300


def test_invalid_utf8_bytes_are_replaced(spark, tokenizer):
    # The 0xFF byte is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    (sequence,) = pack_documents(malformed_df, tokenizer).collect()
    assert (
        tokenizer.encoding.decode(sequence.token_ids[:-1])
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_long_whitespace_run_round_trips(tokenizer):
    text = f"a{' ' * 1_100_000}b"
    assert tokenizer.encoding.decode(tokenizer.encode(text)[:-1].tolist()) == text


def test_packing_uses_map_in_arrow_with_expected_partition_count(spark, tokenizer):
    rows = [(doc_id, "x" * 36) for doc_id in range(400)]
    packed_df = pack_documents(documents(spark, rows), tokenizer, pool_bytes=500)
    plan = packed_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("MapInArrow") == 2 and "FlatMapGroups" not in plan
    assert packed_df.rdd.getNumPartitions() == 10
    assert sorted(
        doc_id for row in packed_df.collect() for doc_id in row.doc_ids
    ) == list(range(400))


def test_empty_corpus(spark, tokenizer):
    assert collect_tuples(pack_documents(documents(spark, []), tokenizer)) == []
