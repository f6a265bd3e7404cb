"""Plans that apply the corpus operators to a directory of tables, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veragauge.llm.decontamination import find_contamination
from veragauge.llm.html_extraction import extract_main_text, fit_block_classifier
from veragauge.llm.jaccard_join import find_near_duplicate_groups
from veragauge.llm.kneser_ney import score_documents, train_language_model
from veragauge.llm.language_id import identify_languages, train_language_classifier
from veragauge.llm.licenses import scan_licenses
from veragauge.llm.packing import pack_documents
from veragauge.llm.quality_rules import assess_quality, learn_quality_rules
from veragauge.llm.sharding import assign_shards
from veragauge.llm.tokenizer import Tokenizer
from veragauge.sources.inputs import read_table, read_table_for_parsing


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table_for_parsing(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    contamination = find_contamination(
        read_table_for_parsing(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return find_near_duplicate_groups(
        read_table_for_parsing(spark, data_dir, "documents")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return pack_documents(
        read_table_for_parsing(spark, data_dir, "documents"), Tokenizer.from_file()
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    documents = read_table_for_parsing(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        documents, train_language_classifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard requires a
    full reshard.
    """
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table_for_parsing(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and the rules learned from the labels."""
    documents = read_table_for_parsing(spark, data_dir, "documents")
    rules = learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", "kept", "rejected_by"]
    return assess_quality(documents, rules).select("doc_id", *count_cols, *result_cols)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, holding one of seven folds out of training."""
    documents = read_table_for_parsing(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
