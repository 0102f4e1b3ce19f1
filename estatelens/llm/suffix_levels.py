"""Remove long passages that occur more than once in a corpus.

Every byte goes that lies in a string of ``length`` bytes which also starts somewhere
else.  A suffix array over all positions would be several times the corpus, so only
some suffixes are indexed: of each ``length`` bytes, the one whose head, its first 40 %,
has the least hash.  Equal strings choose the same suffix, so none is missed.

The index is a logarithmic family of suffix tables, ordered by head.  A new batch of
documents gets its own table and is merge-scanned against the existing ones for heads
that occur there; tables of equal size are then merged, so a suffix is rewritten only
as often as the logarithm of the number of batches.

Each indexed suffix stands for a run of starts.  Where the bytes around it are equal as
well, the whole run is repeated.  Where a repeated passage begins or ends inside them,
the strings of that run are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .bit_filter import BitFilter
from .scratch import Scratch

LENGTH = 400
HEAD_PERCENT = 40  # of the length, for the part of a string that is indexed
BATCHES = 3
COMPARED_AT_ONCE = 250_000  # strings that a task compares before it passes them on; bounds its memory


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, values.max(), values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def indexed_runs(texts: ta.Texts, spans: ta.SpanHash, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The runs of starts that share an indexed suffix: text, first and last start, the suffix's head, and the
    hash of all bytes that strings from these starts cover."""
    head = length * HEAD_PERCENT // 100
    usable = np.flatnonzero(np.diff(texts.bounds) >= length)
    if not len(usable):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    heads = spans.windows(head)
    # The upper half of a hash and the position: of equal hashes, the first is the least.
    ranked = heads & ~np.uint64(0xFFFFFFFF) | np.arange(len(heads), dtype=np.uint64)
    chosen = (window_minima(ranked, length - head + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins, ends = texts.bounds[usable], texts.bounds[usable + 1] - length
    inside = np.zeros(len(chosen) + 1, np.int64)
    np.add.at(inside, begins, 1)
    np.add.at(inside, ends + 1, -1)
    new = np.ones(len(chosen), bool)
    new[1:] = chosen[1:] != chosen[:-1]
    new[begins] = True
    first = np.flatnonzero(new & (np.cumsum(inside[:-1]) > 0))
    text = np.searchsorted(texts.bounds, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(chosen)) - 1, texts.bounds[text + 1] - length)
    return text, first, last, heads[chosen[first]], spans(first, last + length)


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)


def _run_keys(documents: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A key for each document's run that begins at a start."""
    return ta.mix(ta.mix(documents.view(np.uint64)) + starts.astype(np.uint64)).view(np.int64)


def _runs(batch: pa.RecordBatch, length: int) -> Iterator[tuple[ta.Texts, ta.SpanHash, np.ndarray, tuple[np.ndarray, ...]]]:
    """The runs of a batch of document keys and texts, with the documents' keys."""
    documents = batch.column(0).to_numpy()
    for texts in ta.slices(batch.column(1)):
        spans = ta.SpanHash(texts.data)
        found = indexed_runs(texts, spans, length)
        yield texts, spans, documents[texts.row + found[0]], found


class SuffixFamily:
    """Tables of suffix heads, each about twice as large as the next."""

    def __init__(self, scratch: Scratch):
        self.scratch = scratch
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, heads: DataFrame) -> DataFrame:
        """Index a batch of heads; those that occur twice in it, or in it and before."""
        counted = heads.groupBy("head").agg(F.count("*").alias("n"))
        level = self.scratch.keep(counted.sortWithinPartitions("head"))
        repeated = level.where("n > 1").select("head")
        for _, older in self.levels:
            repeated = repeated.union(level.join(older, "head").select("head"))
        repeated = self.scratch.keep(repeated.distinct())
        size = 1
        while self.levels and self.levels[-1][0] == size:
            _, older = self.levels.pop()
            merged = self.scratch.keep(older.union(level).groupBy("head").agg(F.sum("n").alias("n"))
                                       .sortWithinPartitions("head"))
            self.scratch.drop(older, level)
            size, level = 2 * size, merged
        self.levels.append((size, level))
        return repeated


def _repeated_heads(keyed: DataFrame, scratch: Scratch, length: int) -> DataFrame:
    schema = "part long, head long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, documents, (_, _, _, heads, _) in _runs(batch, length):
                yield _batch(schema, documents % BATCHES, heads)

    heads, family = scratch.keep(keyed.mapInArrow(ta.releasing(read), schema)), SuffixFamily(scratch)
    found = [family.add(heads.where(F.col("part") == part).select("head")) for part in range(BATCHES)]
    scratch.drop(heads, *(level for _, level in family.levels))
    repeated = found[0]
    for more in found[1:]:
        repeated = repeated.union(more)
    return repeated


def repeated_spans(keyed: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document key the byte ranges of its text to remove; documents without any are left out.

    ``keyed`` has the columns ``doc_key`` and ``text``.
    """
    scratch = Scratch(keyed.sparkSession, "suffix-levels")
    may_repeat = BitFilter.of(_repeated_heads(keyed, scratch, length))
    run = "doc_key long, start long, size long, run long, head long, whole long"

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, _, documents, (text, first, last, heads, wholes) in _runs(batch, length):
                some = may_repeat(heads)
                start = first - texts.bounds[text]
                yield _batch(run, *(column[some] for column in (
                    documents, start, last - first + 1, _run_keys(documents, start), heads, wholes)))

    candidates = scratch.keep(keyed.mapInArrow(ta.releasing(runs), run))
    may_repeat.release()
    wholes = scratch.keep(candidates.groupBy("head", "whole").agg(F.count("*").alias("copies"), F.min("run").alias("run")))
    # One run of each kind is compared with the other kinds that have the same head.
    several = wholes.groupBy("head").agg(F.count("*").alias("kinds")).where("kinds > 1").select("head")
    to_compare = BitFilter.of(wholes.join(several, "head").select("run"))
    equal = (candidates.join(wholes.where("copies > 1").select("head", "whole"), ["head", "whole"])
             .select("doc_key", F.col("start").alias("begin"), (F.col("start") + F.col("size") + length - 1).alias("end")))
    return (equal.union(_compared(keyed, to_compare, length)).groupBy("doc_key")
            .agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans")))


def _compared(keyed: DataFrame, to_compare: BitFilter, length: int) -> DataFrame:
    """The repeated ranges of single runs, found by comparing each of their strings."""
    schema = "string long, doc_key long, run_start long, first long, last long, known long"

    def repeats_among(rows: np.ndarray, runs: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Strings to compare with those of other tasks, and for each run what is known to repeat already.

        Of equal strings here only one goes on, so a common passage costs a row per call.
        """
        order = np.argsort(rows[0], kind="stable")
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = rows[0, order[1:]] == rows[0, order[:-1]]
        known = np.zeros(len(order), bool)
        known[order] = same[1:] | same[:-1]
        yield _batch(schema, *rows[:, order[~same[:-1]]])
        least = np.minimum.reduceat(np.where(known, rows[3], np.iinfo(np.int64).max), runs)
        most = np.maximum.reduceat(np.where(known, rows[3], -1), runs)
        some = runs[most >= 0]
        _, documents, run_starts, _, _, _ = rows[:, some]
        yield _batch(schema, _run_keys(documents, run_starts), documents, run_starts, least[most >= 0], most[most >= 0],
                     np.ones(len(some), np.int64))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        runs, count = [np.zeros(0, np.int64)], 0
        for batch in batches:
            for texts, spans, documents, (text, first, last, _, _) in _runs(batch, length):
                some = to_compare(_run_keys(documents, first - texts.bounds[text]))
                if not some.any():
                    continue
                sizes = (last - first + 1)[some]
                begins = np.cumsum(sizes) - sizes
                starts = np.arange(sizes.sum()) + np.repeat(first[some] - begins, sizes)
                base = np.repeat(texts.bounds[text[some]], sizes)
                held.append(np.array([spans(starts, starts + length).view(np.int64), np.repeat(documents[some], sizes),
                                      np.repeat(first[some], sizes) - base, starts - base, starts - base,
                                      np.zeros(len(starts), np.int64)]))
                runs.append(begins + count)
                count += len(starts)
                if count >= COMPARED_AT_ONCE:
                    yield from repeats_among(np.hstack(held), np.concatenate(runs))
                    held, runs, count = [], [np.zeros(0, np.int64)], 0
        if count:
            yield from repeats_among(np.hstack(held), np.concatenate(runs))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((6, 0), np.int64)  # the last row, which the next batch may repeat
        for batch in batches:
            rows = np.hstack([held, [column.to_numpy() for column in batch.columns]])
            same = np.zeros(rows.shape[1] + 1, bool)
            same[1:-1] = rows[0, 1:] == rows[0, :-1]
            yield _batch(schema, *rows[:, same[1:] | same[:-1] | (rows[5] == 1)])
            held = rows[:, -1:]

    partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (keyed.mapInArrow(ta.releasing(strings), schema).repartition(partitions, "string").sortWithinPartitions("string")
            .mapInArrow(ta.releasing(repeated), schema).groupBy("doc_key", "run_start")
            .agg(F.min("first").alias("begin"), (F.max("last") + length).alias("end")).drop("run_start"))


_CUT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _character_start(text: bytes, at: int, step: int) -> int:
    """The closest place before (step -1) or after (1) ``at``, or itself, that divides no character."""
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += step
    return at


def _cut(text: bytes, spans: list[dict] | None, whole_characters: bool = False) -> tuple[int, int, int, bytes]:
    kept, at, number = [], 0, 0
    for span in spans or ():
        begin, end = span["begin"], span["end"]
        if whole_characters:
            begin, end = _character_start(text, begin, -1), _character_start(text, end, 1)
        if begin > at or not number:
            kept.append(text[at:begin])
            number += 1
        at = max(at, end)
    kept.append(text[at:])
    left = b"".join(kept)
    return len(text), len(text) - len(left), number, left


def remove_repeats(docs: DataFrame, whole_characters: bool = False, length: int = LENGTH) -> DataFrame:
    """All documents and columns, with a struct ``cut``: bytes, bytes removed, ranges removed, and the bytes kept.

    Passages of ``length`` bytes or more are removed.

    A passage can end inside a character.  With ``whole_characters`` all of that
    character is removed, so that the bytes kept are text.

    A null text is empty.  Rows that repeat an id are documents of their own, so a
    repeated row is a copy like any other.  A column that is already called ``cut`` is replaced.
    """
    fields = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept", pa.binary())])

    @F.arrow_udf(_CUT)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        names = fields.names
        return pa.array([dict(zip(names, _cut((text.as_py() or "").encode(), own.as_py(), whole_characters)))
                         for text, own in zip(texts, spans)], fields)

    key: Column = F.xxhash64("doc_id", "text").alias("doc_key")
    scratch = Scratch(docs.sparkSession, "repeated-spans")
    spans = scratch.keep(repeated_spans(docs.select(key, "text"), length))
    touched = BitFilter.of(spans.select("doc_key")).column("doc_key")
    keyed = docs.select(F.struct("*").alias("row"), key)
    own = [F.col("row")[name].alias(name) for name in docs.columns if name.lower() != "cut"]
    # Only texts that may lose something are shuffled and cut.  They are written here, since a caller's
    # larger batches would have Python hold thousands of texts at once.
    changed = scratch.keep(keyed.where(touched).join(spans, "doc_key", "left").select(*own, cut("row.text", "spans").alias("cut")))
    text, none = F.coalesce("row.text", F.lit("")), F.lit(0).cast("long")
    whole = F.struct(F.octet_length(text).cast("long").alias("n_bytes"), none.alias("n_removed"),
                     none.alias("n_spans"), text.cast("binary").alias("kept"))
    return changed.union(keyed.where(~touched).select(*own, whole.alias("cut")))


def digests(docs: DataFrame) -> DataFrame:
    """Per document what was removed, and the SHA-256 of what is left."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
