"""Rank all documents for each of many search items, by a pipeline of term owners.

The index is partitioned by terms: each owner holds the posting lists of terms of similar
weight, the rarest terms first.  A bundle of items travels from owner to owner, together
with the scores that documents have so far; each owner adds what its own terms contribute.
After the last one the best documents are selected.

Bundles and posting lists meet in blocks of some megabytes of text, so a task's memory is
bounded however common a term is.  Scores are whole numbers, so their order of addition
doesn't matter.  Between two owners a bundle drops only documents that can't reach the best
of their block any more, even if they held all terms that are still to come.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import text_arrays as ta
from .bit_filter import BitFilter
from .scratch import Scratch

BEST = 50
LENGTH_SHARE = 50  # per cent of a document's length that counts against it
BLOCK_BYTES = 4 << 20
BUNDLE = 256  # about so many items travel together
OWNERS = (6000, 4000, 2000, 0)  # the least weight of each owner's terms: those in 0.2, 2, 14 and 100 % of documents

_BREAKS = np.ones(256, bool)
_BREAKS[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


def item_terms(items: DataFrame) -> DataFrame:
    """The different terms of each item, as hashes; an item without an id can't be named and has none."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.slices(batch.column(1)):
                found = ta.words(texts, _BREAKS)
                own = np.repeat(np.arange(texts.row, texts.row + len(texts)), np.diff(found.firsts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(own)), pa.array(ta.word_hashes(texts, found).view(np.int64))],
                    ["item_id", "term"])

    return (items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
            .mapInArrow(read, "item_id long, term long").distinct())


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Ranges of 32-bit numbers, each as one binary value."""
    data = values.astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(data)])


def _numbers(column: pa.ChunkedArray, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).astype(np.int64)


_INDEX = "block long, term long, places binary, counts binary, doc_ids array<long>, lengths binary, n_docs long, n_terms long"


def block_index(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents in blocks: a row for each block, and one for each wanted term of it with the places of its
    documents in the block and how often they hold the term.

    Terms of other hashes that pass the filter are there too; nothing joins them.
    """
    may_be_wanted = BitFilter.of(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in ta.slices(batch.column(1), BLOCK_BYTES):
                found = ta.words(texts, _BREAKS)
                lengths = np.diff(found.firsts)
                terms = ta.word_hashes(texts, found).view(np.int64)
                own = np.repeat(np.arange(len(texts)), lengths)
                some = may_be_wanted(terms)
                terms, own = terms[some], own[some]
                order = np.lexsort((own, terms))
                terms, own = terms[order], own[order]
                new = np.ones(len(terms), bool)
                new[1:] = (terms[1:] != terms[:-1]) | (own[1:] != own[:-1])
                at = np.flatnonzero(new)
                counts, terms, own = np.diff(np.append(at, len(terms))), terms[at], own[at]
                firsts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else at
                bounds, n = np.append(firsts, len(terms)), len(firsts)
                ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()),
                                               batch.column(0).slice(texts.row, len(texts)))
                columns = [pa.array(np.full(n + 1, number)), pa.array([*terms[firsts].tolist(), None], pa.int64()),
                           pa.concat_arrays([_binary(own, bounds), pa.array([None], pa.binary())]),
                           pa.concat_arrays([_binary(counts, bounds), pa.array([None], pa.binary())]),
                           pa.concat_arrays([pa.nulls(n, ids.type), ids]),
                           pa.array([None] * n + [lengths.astype("<i4").tobytes()], pa.binary()),
                           pa.array([None] * n + [int((lengths > 0).sum())], pa.int64()),
                           pa.array([None] * n + [int(lengths.sum())], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _INDEX.split(", ")])
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, _INDEX)


_BUNDLE = "block long, bundle int, doc_ids array<long>, lengths binary, items binary, places binary, scores binary"
_RESULT = "item_id long, doc_id long, score long"


class _Owner:
    """Adds the contributions of one owner's terms to a bundle in one block."""

    def __init__(self, n_docs: int, n_terms: int, best: int, last: bool):
        self.n_docs, self.n_terms, self.best, self.last = n_docs, max(n_terms, 1), best, last

    def __call__(self, bundle: pa.Table, postings: pa.Table) -> pa.Table:
        if not bundle.num_rows:
            raise ValueError("posting lists of an unknown block")
        state = bundle.to_pylist()[0] | {"doc_ids": None}
        lengths = np.frombuffer(state["lengths"], "<i4").astype(np.int64)
        before = [np.frombuffer(state[name] or b"", "<i8") for name in ("items", "places", "scores")]
        lists = postings["items"].combine_chunks()
        ids = lists.flatten().field("item_id").to_numpy() if len(lists) else np.zeros(0, np.int64)
        items = np.unique(np.concatenate([before[0], ids]))
        scores = np.zeros((len(items), len(lengths)), np.int64)
        scores[np.searchsorted(items, before[0]), before[1]] = before[2]
        rest = np.full(len(items), np.iinfo(np.int64).max // 2)  # unknown where none of an item's terms is here
        if len(lists):
            rows = np.searchsorted(items, ids)
            rest[rows] = lists.flatten().field("rest").to_numpy()
            self._add(scores, lengths, postings, rows, lists.offsets.to_numpy() - lists.offsets[0].as_py())
        return self._selected(items, scores, bundle) if self.last else self._passed_on(items, scores, rest, bundle)

    def _add(self, scores, lengths, postings: pa.Table, rows: np.ndarray, firsts: np.ndarray) -> None:
        places, counts = _numbers(postings["places"]), _numbers(postings["counts"])
        sizes = np.array([len(own) // 4 for own in postings["places"].to_pylist()])
        against = 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths[places] * self.n_docs) // self.n_terms
        parts = np.repeat(postings["weight"].to_numpy(), sizes) * (1_000_000_000 * counts // (1000 * counts + 20 * against))
        ends = np.cumsum(sizes)
        for term, (begin, end) in enumerate(zip(ends - sizes, ends)):
            # Neither an item nor a document occurs twice in a list.
            scores[rows[firsts[term]:firsts[term + 1], None], places[begin:end]] += parts[begin:end]

    def _passed_on(self, items, scores, rest, bundle: pa.Table) -> pa.Table:
        keep = scores > 0
        if scores.shape[1] > self.best:
            least = np.partition(scores, -self.best, axis=1)[:, -self.best]
            keep &= scores >= (least - rest)[:, None]
        item, place = np.nonzero(keep)
        for name, values in (("items", items[item]), ("places", place), ("scores", scores[item, place])):
            at = bundle.column_names.index(name)
            bundle = bundle.set_column(at, name, pa.array([values.astype("<i8").tobytes()], pa.binary()))
        return bundle

    def _selected(self, items, scores, bundle: pa.Table) -> pa.Table:
        ids = bundle["doc_ids"].combine_chunks().flatten()
        by_id = np.argsort(ids.fill_null(np.iinfo(np.int64).min).to_numpy(), kind="stable")
        order = by_id[np.argsort(-scores[:, by_id], axis=1, kind="stable")[:, :self.best]]
        best = np.take_along_axis(scores, order, axis=1)
        item, rank = np.nonzero(best > 0)
        return pa.table([pa.array(items[item]), ids.take(pa.array(order[item, rank])), pa.array(best[item, rank])],
                        ["item_id", "doc_id", "score"])


def _stage(*parameters) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One owner's work as a plain function, which Spark asks for."""
    owner = _Owner(*parameters)
    return lambda bundle, postings: owner(bundle, postings)


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of each item with their rank and score; equal scores are ordered by id.

    A null text has no terms.  Rows that repeat an item's id are one item with the terms of
    all.  Each row of documents is one of its own, also where its id is missing or repeated.
    Documents that score nothing are left out.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ranked-search")
    terms = scratch.keep(item_terms(items))
    index = scratch.keep(block_index(docs, terms.select("term")))
    totals = index.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_terms").alias("n_terms")).first()
    n_docs, n_terms = totals["n_docs"] or 0, totals["n_terms"] or 0

    found_in = F.sum(F.octet_length("places") / 4)
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * found_in + 1))).cast("long")
    weights = index.where("term IS NOT NULL").groupBy("term").agg(weight.alias("weight"))
    owner = F.coalesce(*[F.when(F.col("weight") >= least, number) for number, least in enumerate(OWNERS)])
    n_bundles = -(-terms.select("item_id").distinct().count() // BUNDLE)
    weighted = scratch.keep(terms.join(weights, "term").withColumn("owner", owner)
                            .withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(max(n_bundles, 1))).cast("int")))
    # No term contributes more than its weight times a million.
    later = Window.partitionBy("item_id").orderBy(F.desc("owner")).rangeBetween(Window.unboundedPreceding, -1)
    rest = F.coalesce(F.sum("weight").over(later), F.lit(0)) * 1_000_000
    asked = scratch.keep(weighted.withColumn("rest", rest).groupBy("term", "bundle", "owner", "weight")
                         .agg(F.collect_list(F.struct("item_id", "rest")).alias("items")))

    empty = F.lit(None).cast("binary")
    bundles = (index.where("term IS NULL").withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1))))
               .select("block", "bundle", "doc_ids", "lengths", empty.alias("items"), empty.alias("places"),
                       empty.alias("scores"))) if n_bundles else spark.createDataFrame([], _BUNDLE)
    for number in range(len(OWNERS)):
        last = number == len(OWNERS) - 1
        postings = (index.where("term IS NOT NULL").select("block", "term", "places", "counts")
                    .join(asked.where(F.col("owner") == number), "term")
                    .select("block", "bundle", "weight", "places", "counts", "items")
                    .toDF("block", "bundle", "weight", "places", "counts", "items"))  # apart from the bundles' columns
        bundles = (bundles.groupBy("block", "bundle").cogroup(postings.groupBy("block", "bundle"))
                   .applyInArrow(_stage(n_docs, n_terms, best, last), _RESULT if last else _BUNDLE))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return bundles.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
