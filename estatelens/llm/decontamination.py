"""Find benchmark items inside documents, however long these are.

An item is contained in a document that holds ``CONTAINED_PERCENT`` or more of its
five-word shingles.  Containment, unlike similarity, does not fall with the document's
length, and MinHash estimates it from the item's side: the share of the item's minimal
shingles that the document has.  Items are partitioned by size, since one of few
shingles can keep them all while a long one needs only ``HASHES`` minima.

A document that contains an item has at least one of the item's rarest quarter of
shingles.  Only such pairs are looked at, so a phrase that many items share with many
documents brings none together.  Those with enough minima are candidates, and all
shingles then confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import text_arrays as ta
from .bit_filter import BitFilter
from .scratch import Scratch

CONTAINED_PERCENT = 75
WORDS = 5  # of a shingle; an item of fewer is too little evidence
HASHES = 16
# Of 16 minima of an item that is contained to 75 %, fewer than 5 are found once in 250,000 times.
MINIMA_NEEDED = 5

_ROUNDS = ta.mix(np.arange(1, HASHES + 1, dtype=np.uint64))


def minima(shingles: np.ndarray) -> np.ndarray:
    """For how many of the hash functions each different shingle of an item is minimal; 1 for all of a short item."""
    if len(shingles) <= HASHES:
        return np.ones(len(shingles), np.int64)
    return np.bincount([np.argmin(ta.mix(shingles ^ r)) for r in _ROUNDS], minlength=len(shingles))


def item_shingles(benchmark: DataFrame) -> DataFrame:
    """Each item's different shingles: item, its text's key, their number, the shingle, and the minima it stands for.

    Items of fewer than ``WORDS`` words, or without an id, have none; ``items_not_searched`` lists them.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 5]
            for texts in ta.slices(batch.column(1)):
                found = ta.words(texts)
                hashes, begins = ta.shingles(ta.word_hashes(texts, found), found.firsts)
                for text in np.flatnonzero(np.diff(found.firsts) >= WORDS):
                    own = ta.distinct(hashes[begins[text]:begins[text + 1]])
                    key = ta.mix(own).sum(dtype=np.uint64).view(np.int64)
                    rows.append([np.full(len(own), value) for value in (texts.row + text, key, len(own))]
                                + [own.view(np.int64), minima(own)])
            item, *others = map(np.concatenate, zip(*rows))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(item)), *map(pa.array, others)],
                                             ["item_id", "item_key", "n_shingles", "shingle", "minima"])

    return (benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
            .mapInArrow(read, "item_id long, item_key long, n_shingles long, shingle long, minima long").distinct())


def items_not_searched(benchmark: DataFrame) -> DataFrame:
    """The items that are never looked for: null and empty texts, those of fewer than ``WORDS`` words, and those without an id."""
    words = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    return benchmark.where(F.col("item_id").isNull() | (words < WORDS))


def _possible_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The different shingles of each text that may be an item's, by the text's key."""
    may_be_item = BitFilter.of(items.select("shingle"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.slices(batch.column(1)):
                found = ta.words(texts)
                hashes, begins = ta.shingles(ta.word_hashes(texts, found), found.firsts)
                hits = np.flatnonzero(may_be_item(hashes))
                text = np.searchsorted(begins, hits, "right") - 1
                order = np.lexsort((hashes[hits], text))
                text, hits = text[order], hashes[hits][order].view(np.int64)
                new = np.ones(len(hits), bool)
                new[1:] = (text[1:] != text[:-1]) | (hits[1:] != hits[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(texts.row + text[new])), pa.array(hits[new])], ["text_key", "shingle"])

    return docs.select(_text_key(docs).alias("text_key"), "text").mapInArrow(read, "text_key long, shingle long").distinct()


def _text_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"])


def _rarest(items: DataFrame, hits: DataFrame) -> DataFrame:
    """Of each item the shingles that fewest texts have, so many that a text without any can't contain it."""
    texts = hits.groupBy("shingle").agg(F.count("*").alias("texts"))
    order = Window.partitionBy("item_id", "item_key").orderBy(F.coalesce("texts", F.lit(0)), "shingle")
    may_lack = F.col("n_shingles") - F.ceil(F.col("n_shingles") * CONTAINED_PERCENT / 100)
    return (items.join(texts, "shingle", "left").withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= may_lack + 1).where("texts IS NOT NULL").select("item_id", "item_key", "shingle"))


def _contained(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each different text, by its key, with each item that it contains, and how much of it."""
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = scratch.keep(item_shingles(benchmark))
    hits = scratch.keep(_possible_hits(docs, items))
    pair = ["text_key", "item_id", "item_key"]
    met = hits.join(_rarest(items, hits), "shingle").select(*pair).distinct()
    candidates = (met.join(items.where("minima > 0"), ["item_id", "item_key"]).join(hits, ["text_key", "shingle"])
                  .groupBy(*pair, "n_shingles").agg(F.sum("minima").alias("minima"))
                  .where(F.col("minima") >= F.when(F.col("n_shingles") > HASHES, MINIMA_NEEDED)
                         .otherwise(F.ceil(F.col("n_shingles") * CONTAINED_PERCENT / 100)))
                  .select(*pair))
    return scratch.keep(
        candidates.join(items, ["item_id", "item_key"]).join(hits, ["text_key", "shingle"])
        .groupBy(*pair, "n_shingles").agg(F.count("*").alias("n_shared"))
        .where(F.col("n_shared") * 100 >= F.col("n_shingles") * CONTAINED_PERCENT)
        .groupBy("text_key", "item_id").agg(F.max(F.col("n_shared") / F.col("n_shingles")).alias("containment")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document with each item that it contains, and how much of it.

    Null and empty texts contain nothing, and documents without an id can't be named.
    Rows that repeat an id are judged each by its own text and reported once; of several
    texts of one item the most contained counts.
    """
    named = docs.where("doc_id IS NOT NULL")
    return (named.select(F.col("doc_id").cast("long"), _text_key(named).alias("text_key"))
            .join(_contained(named, benchmark), "text_key")
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def leaking_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The hash (``text_key``, of ``xxhash64``) of each different text that contains a benchmark item."""
    return _contained(docs, benchmark).select("text_key").distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text contains no benchmark item, with all their columns.

    Each row is judged by its own text, whether its id is missing or repeated.
    """
    leaks = leaking_texts(docs, benchmark)
    return docs.join(leaks, _text_key(docs) == leaks["text_key"], "left_anti")
