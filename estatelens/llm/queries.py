"""The package's operators over a folder of Parquet tables.

Each function takes the session and the folder, applies one operator with its
production parameters to a whole table, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import (decontamination, lsh_forest, packing, piece_merges, quality_rules, ranked_search, site_templates,
               suffix_levels, token_counts, toxic_spans, url_filter, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(file: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return url_filter.judge_pages(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    found = quality_rules.judge_documents(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "class_distance", "word_distance")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram piece model."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return site_templates.extract_pages(_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every page's archive record says, read back from normalised archives."""
    return warc.archive_pages(_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one kept."""
    return lsh_forest.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages that occur twice are removed."""
    return suffix_levels.digests(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    return toxic_spans.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    return piece_merges.digests(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
