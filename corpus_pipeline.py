"""Pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--stages-dir FOLDER]

``DATA_DIR`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each stage
consumes the previous stage's output. All stages except the last are filters that preserve the input
schema and leave retained rows unchanged. Empty input produces empty output.
"""

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from veragauge.files import HadoopFileSystem
from veragauge.llm.decontamination import drop_contaminated
from veragauge.llm.jaccard_join import drop_near_duplicates
from veragauge.llm.language_id import filter_by_language, train_language_classifier
from veragauge.llm.packing import pack_documents
from veragauge.llm.quality_rules import filter_by_quality, learn_quality_rules
from veragauge.llm.tokenizer import Tokenizer
from veragauge.scratch import scratch_folder, scratch_scope
from veragauge.session import build_session
from veragauge.sources.inputs import read_table, read_table_for_parsing, require_inputs


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from labelled data.

    Null and empty texts are dropped. Duplicate rows get the same result.
    """
    training_dfs = read_table_for_parsing(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return filter_by_quality(docs, learn_quality_rules(*training_dfs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Rows with a null ``lang`` are classified by their text like any other row. Texts with no letters
    or in a script not seen in training are dropped. If no row has a language label, there is no
    training data and the input is returned unchanged.
    """
    classifier = train_language_classifier(docs)
    return filter_by_language(docs, classifier) if classifier.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and pack the tokens into sequences."""
    return pack_documents(docs, Tokenizer.from_file())


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, using a scratch folder that persists until Spark exits."""
    return run_stages(spark, sf_dir, scratch_folder(spark, "corpus"))


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run all stages, checkpointing each as Parquet under ``folder`` for the next stage to read.

    Each completed stage writes a manifest, ``NAME.json``, that points to its output. A rerun resumes
    after the last completed stage and ignores partial output. The input tables must not change
    between runs. Raises ``ValueError`` if ``folder`` contains checkpoints from a different source.
    """
    require_inputs(spark, sf_dir, ["documents", "labels", "benchmark"])
    docs = read_table_for_parsing(spark, sf_dir, "documents")
    source = HadoopFileSystem(spark, sf_dir).address(sf_dir)
    fs = HadoopFileSystem(spark, folder)
    for name, stage in STAGES:
        if not fs.exists(f"{folder}/{name}.json"):
            output_subdir = f"{name}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{folder}/{output_subdir}")
            fs.publish_text(
                folder,
                f"{name}.json",
                json.dumps({"source": source, "rows": output_subdir}),
            )
        manifest = json.loads(fs.read_text(f"{folder}/{name}.json"))
        if manifest["source"] != source:
            raise ValueError(
                f"{name} in {folder} was made from {manifest['source']}, not {source}"
            )
        source = manifest["rows"]
        docs = spark.read.parquet(f"{folder}/{source}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    parser.add_argument(
        "--stages-dir", help="keep each stage here, so that a stopped job resumes"
    )
    arguments = parser.parse_args()
    session = build_session()
    stages_dir = arguments.stages_dir or scratch_folder(session, "corpus")
    run_stages(session, arguments.data_dir, stages_dir).write.parquet(
        arguments.output_dir
    )
