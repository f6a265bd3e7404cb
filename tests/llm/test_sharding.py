"""Test that sharding assigns each row exactly once, balances sizes and cuts few edges."""

from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text
from tests.support import assert_rows, make_df, collect_tuples
from veragauge.llm.sharding import ShardingConfig, assign_shards, write_shards


def assert_shard_layout(assignments, rows, num_shards):
    sizes = [(doc_id, len((text or "").encode()) + 16) for doc_id, text in rows]
    assert Counter((row.doc_id, row.size) for row in assignments) == Counter(sizes)
    assert {row.text_crc32 for row in assignments} == {
        crc32((text or "").encode()) for _, text in rows
    }
    mean_shard_size = sum(size for _, size in sizes) / num_shards
    max_doc_size = max(size for _, size in sizes)
    for shard in range(num_shards):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_doc_size
        )


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, tmp_path):
    unique_texts = [make_random_text(seed, 10 + seed % 50) for seed in range(300)]
    hot_text = make_random_text(999, 35)
    rows = [
        *enumerate(
            [
                *unique_texts,
                *unique_texts[:20] * 2,
                *[hot_text] * 170,
                *EDGE_CASE_TEXTS[:-1],
            ]
        )
    ]
    rows += [(None, "no id"), (None, None), rows[50]]
    corpus_df = documents(spark, rows)
    assignments_df = assign_shards(
        corpus_df, sharding=ShardingConfig(shards=5, passes=3)
    )
    assignments = assignments_df.collect()
    assert_shard_layout(assignments, rows, 5)

    shard_counts_by_text = defaultdict(Counter)
    for row in assignments:
        shard_counts_by_text[dict(rows)[row.doc_id]][row.shard] += 1
    assert sum(len(shard_counts_by_text[text]) == 1 for text in unique_texts[:20]) >= 18
    assert 85 < max(shard_counts_by_text[hot_text].values()) < 170

    write_shards(corpus_df, assignments_df, str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), rows
    )


def test_colocates_communities_when_every_document_is_linked(spark):
    rows = [(doc_id, make_random_text(doc_id, 20)) for doc_id in range(240)]
    edges = [
        pair
        for community in range(40)
        for pair in combinations(range(community, 240, 40), 2)
    ]
    edges += [(doc_id, doc_id + 1) for doc_id in range(0, 240, 8)]
    dirty_edges = [(1, 1), (None, 2), (3, 9999), *edges[:5]]
    edges_df = make_df(spark, "one long, other long", edges + dirty_edges)
    config = ShardingConfig(shards=4, passes=4, slack=0.6)
    assignments = assign_shards(documents(spark, rows), edges_df, config).collect()
    assert_shard_layout(assignments, rows, 4)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    # Hash partitioning would cut about 75% of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.2 * len(edges)


def test_document_larger_than_shard(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    assert_shard_layout(assign_shards(documents(spark, rows)).collect(), rows, 40)


def test_empty_corpus(spark):
    assert collect_tuples(assign_shards(documents(spark, []))) == []
