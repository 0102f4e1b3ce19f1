"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents left by the one before, and the folder of
tables.  Its result is written before the next stage reads it, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import decontamination, lsh_forest, packing, quality_rules, suffix_levels
from estatelens.llm.scratch import Scratch


PASSAGE_BYTES = 300  # about 50 words


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = quality_rules.quality("text", "lang", quality_rules.language_references(docs))
    return docs.withColumn("__verdict", verdict).where("__verdict.kept").drop("__verdict")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates.

    Rows are told apart by a number of their own, since ids can be missing or repeated.
    It is written with them: numbers given anew in each pass could differ.
    """
    scratch = Scratch(spark, "near-duplicates-dropped")
    rows = scratch.keep(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = lsh_forest.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    dropped = scratch.keep(groups.where("NOT kept").select(F.col("doc_id").alias("__row")))
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur twice; characters cut in half by a passage's end go too.

    A text that contains an item of the folder's benchmark stays whole.  With a part of
    the item cut, the next stage could no longer tell that the rest of it is a leak.
    """
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text")).alias("others")
    cut = suffix_levels.remove_repeats(docs.select("doc_id", "text", others), whole_characters=True, length=PASSAGE_BYTES)
    shortened = F.col("cut.n_removed") > 0
    if sf_dir:
        leaks = decontamination.leaking_texts(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
        cut = cut.join(leaks, F.xxhash64("text") == leaks["text_key"], "left")
        shortened &= F.col("text_key").isNull()
    text = F.when(shortened, F.col("cut.kept").cast("string")).otherwise(F.col("text"))
    return cut.select("others.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_leaks(docs, benchmark).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    scratch, docs = Scratch(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
