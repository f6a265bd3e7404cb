"""End-to-end pipeline tests with injected edge cases, and checks on operators' physical plans."""

import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import assert_rows, get_data_dir, read_records
from veragauge.llm import plans
from veragauge.sources.inputs import read_table


def test_drops_injected_bad_documents_and_packs_clean_documents(spark, tmp_path):
    sample_dir = get_data_dir("sf0.001")
    rows, benchmark_text = (
        read_records(sample_dir, "documents"),
        read_records(sample_dir, "benchmark")[0]["text"],
    )
    high_quality_ids = {
        row["doc_id"] for row in read_records(sample_dir, "labels") if row["quality"]
    }
    texts = {
        row["text"]
        for row in rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 1500
    }
    # Reversing the word order creates a distinct text with the same language and statistics.
    reversed_texts = [" ".join(text.split(" ")[::-1]) for text in sorted(texts)[::4]]
    expected_kept = {1000: reversed_texts[0], 1001: reversed_texts[1]}
    expected_dropped = {
        1002: reversed_texts[0],
        1003: f"{reversed_texts[1]} a few more words",
        1004: f"{reversed_texts[2]} {benchmark_text}",
        1005: " | ".join(reversed_texts[3].split()),
        1006: " ".join(f"({number})," for number in range(100, 160)),
        1007: None,
    }
    injected_docs = [
        *(expected_kept | expected_dropped).items(),
        (1000, reversed_texts[0]),
    ]
    rows += [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs]
    table = pa.Table.from_pylist(
        [row | dict.fromkeys(CONFLICTING_COLUMNS, 0) for row in rows]
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)

    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed_ids = [
        i
        for row in packed_rows
        for i, start in zip(row.doc_ids, row.doc_starts)
        if start == 0
    ]
    assert sorted(doc_id for doc_id in packed_ids if doc_id >= 1000) == list(
        expected_kept
    )
    assert len(high_quality_ids.intersection(packed_ids)) > 0.7 * len(high_quality_ids)


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    sample_dir, calls = get_data_dir("sf0.001"), []

    def keep_long_docs(spark, docs, data_dir):
        calls.append("long")
        return docs.where("n_chars > 1000")

    def fail_once(spark, docs, data_dir):
        calls.append("ids")
        return docs.selectExpr(
            "doc_id" if len(calls) > 2 else "int(raise_error('lost')) AS doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("long", keep_long_docs), ("ids", fail_once)]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_stages(spark, sample_dir, str(tmp_path))
    resumed_df = corpus_pipeline.run_stages(spark, sample_dir, str(tmp_path))
    assert calls == ["long", "ids", "ids"]
    rows = read_records(sample_dir, "documents")
    assert_rows(resumed_df, [(row["doc_id"],) for row in rows if row["n_chars"] > 1000])
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run_stages(spark, get_data_dir("sf0.01"), str(tmp_path))


@pytest.mark.parametrize(
    "name", ["quality_rules", "language_id", "decontamination", "packing"]
)
def test_stage_handles_empty_input(spark, name):
    sample_dir = get_data_dir("sf0.001")
    empty_df = read_table(spark, sample_dir, "documents").limit(0)
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, sample_dir).isEmpty()


@pytest.mark.parametrize("plan", [plans.document_licenses, plans.quality_verdicts])
def test_row_wise_operators_avoid_python_udfs_and_split_text_once(spark, plan):
    physical_plan = (
        plan(spark, get_data_dir("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", physical_plan)
    assert physical_plan.count("split(text") == 1
