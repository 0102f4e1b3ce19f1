"""Group near-duplicate documents with an LSH forest.

Documents are sets of five-word shingles and are linked if they share 75 % of their
union.  Equal sets are one node, however many copies there are.

A forest holds the MinHash signatures in several sorted orders, each beginning with other
hash functions.  In an order, nodes with equal first ``MIN_DEPTH`` values form a region.
There each meets the node next to it, which shares the longest prefix, and the region's
first, round which a crowd gathers.  The most promising of these pairs are confirmed on
full sets, which brings nearly all near-duplicates together with a few pairs for each node.

Links that the forest misses are then found exactly.  If every set is put in the same order,
rare shingles first, two sets that share 75 % of their union have one in common among the
first quarter of each.  Only nodes of groups that are still apart are compared this way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from . import text_arrays as ta
from .bit_filter import BitFilter
from .components import connected_components
from .scratch import Scratch

SIMILAR_PERCENT = 75
HASHES = 64
MIN_DEPTH = 3  # equal first values of a region; two documents at 75 % share them in an order with probability 0.42
ORDERS = 12
NEIGHBOURS = 16  # rows before it in a region with which a node is compared; only the most similar one makes a pair
EQUAL_NEEDED = 30  # of 64 values, to make a pair in the forest; the last search finds linked pairs with fewer, too
MARKS = 1 << 12  # bits that sum up a set; sets of up to some thousand shingles are told apart by them
PLACES = 1 << 20  # entries of the table of frequencies
PLACES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1_000_000

_MULTIPLY = ta.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_ADD = ta.mix(np.arange(HASHES + 1, 2 * HASHES + 1, dtype=np.uint64))


def _distinct_per_text(hashes: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    return [ta.distinct(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:])]


def _batch(schema: str, *columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), [field.split()[0] for field in schema.split(", ")])


def signatures(docs: DataFrame) -> DataFrame:
    """Per document the size of its set, a digest of it, and its signature (both null for an empty set)."""
    schema = "doc_id long, n_shingles long, set_key binary, signature binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.slices(batch.column(1)):
                found = ta.words(texts)
                hashes, begins = ta.shingles(ta.word_hashes(texts, found), found.firsts)
                sets = _distinct_per_text(hashes, begins)
                filled = np.flatnonzero(np.diff(begins))
                values = np.zeros((len(filled), HASHES), "<u4")
                for number in range(HASHES if len(filled) else 0):
                    values[:, number] = np.minimum.reduceat(
                        (hashes * _MULTIPLY[number] + _ADD[number]) >> np.uint64(32), begins[filled])
                keys: list[bytes | None] = [None] * len(texts)
                signed: list[bytes | None] = [None] * len(texts)
                for text, row in zip(filled, values):
                    keys[text] = hashlib.blake2b(sets[text].tobytes(), digest_size=16).digest()
                    signed[text] = row.tobytes()
                yield _batch(schema, batch.column(0).slice(texts.row, len(texts)), pa.array(map(len, sets), pa.int64()),
                             pa.array(keys, pa.binary()), pa.array(signed, pa.binary()))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ta.releasing(read), schema)


def _signature_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, HASHES)


_ENTRY = "region long, deeper long, node long, brief binary"
_ALIKE = "a long, b long, alike long"
_PAIR = "a long, b long"


def _placed(nodes: DataFrame) -> DataFrame:
    """Every node's place in each order, sorted, with regions divided over tasks where they are large."""
    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _signature_matrix(batch.column(1)).astype(np.int64)
            brief = pa.array([own.tobytes() for own in values.astype(np.uint8)], pa.binary())
            for number in range(ORDERS):
                own = [values[:, (number * MIN_DEPTH + place) % HASHES] for place in range(MIN_DEPTH + 4)]
                region = (own[0] & 0x1FFFFF) << 42 | (own[1] & 0x1FFFFF) << 21 | own[2] & 0x1FFFFF
                region ^= np.int64(ta.mix(np.array([number + 1], np.uint64)).view(np.int64)[0])
                deeper = (own[3] & 0x7FFF) << 48 | (own[4] & 0xFFFF) << 32 | (own[5] & 0xFFFF) << 16 | own[6] & 0xFFFF
                yield _batch(_ENTRY, pa.array(region), pa.array(deeper), batch.column(0), brief)

    return (nodes.select("node", "signature").mapInArrow(ta.releasing(orders), _ENTRY)
            .repartitionByRange(_partitions(nodes), "region", "deeper", "node").sortWithinPartitions("region", "deeper", "node"))


def _partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _ordered_pairs(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    return _batch(_PAIR, pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other)))


def alike_pairs(nodes: DataFrame) -> DataFrame:
    """Pairs of nodes (``a`` < ``b``) with similar signatures that meet in the forest, and how many values are equal.

    In each order a node meets the most similar of those just before it in its region, and the region's first.
    They are compared there by the last byte of each value, so that pairs of unlike nodes are never written.
    """
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, briefs = np.zeros((2, 0), np.int64), np.zeros((0, HASHES), np.uint8)  # the last region's first and last row
        for batch in batches:
            if not len(batch):
                continue
            held = ids.shape[1]
            region, node = (np.concatenate([ids[row], batch.column(column).to_numpy()]) for row, column in ((0, 0), (1, 2)))
            brief = np.vstack([briefs, np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, HASHES)])
            new = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1]]))
            first = np.repeat(new, np.diff(np.append(new, len(node))))
            here = np.arange(max(held, 1), len(node))
            here = here[region[here] == region[here - 1]]
            nearest, most = here - 1, np.zeros(len(here), np.int64)
            for step in range(1, NEIGHBOURS + 1):
                other = np.maximum(here - step, first[here])
                alike = (brief[other] == brief[here]).sum(axis=1)
                nearest, most = np.where(alike > most, other, nearest), np.maximum(alike, most)
            for other in (nearest, first[here]):
                alike = (brief[other] == brief[here]).sum(axis=1)
                some = (alike >= EQUAL_NEEDED) & (node[other] != node[here])
                one, two = node[other[some]], node[here[some]]
                yield _batch(_ALIKE, *map(pa.array, (np.minimum(one, two), np.maximum(one, two), alike[some])))
            last = [first[-1], len(node) - 1]
            ids, briefs = np.array([region[last], node[last]]), brief[last]

    # A pair that a partition's end divides in one order meets in others.
    return _placed(nodes).mapInArrow(ta.releasing(neighbours), _ALIKE).distinct()


def _join_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The pairs with a column of each of their nodes, as ``one`` and ``other``."""
    return (pairs.join(values.select(F.col("node").alias("a"), F.col(column).alias("one")), "a")
            .join(values.select(F.col("node").alias("b"), F.col(column).alias("other")), "b"))


def shingle_sets(docs: DataFrame, ids: DataFrame, written: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> DataFrame:
    """The full sets, as sorted 64-bit hashes or as ``written`` puts them, of the documents with the given ids, and of a few others."""
    schema, wanted = "node long, shingles binary", BitFilter.of(ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted(batch.column(0).to_numpy())))
            for texts in ta.slices(batch.column(1)):
                found = ta.words(texts)
                sets = _distinct_per_text(*ta.shingles(ta.word_hashes(texts, found), found.firsts))
                yield _batch(schema, batch.column(0).slice(texts.row, len(texts)),
                             pa.array([written(own) for own in sets], pa.binary()))

    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return known.mapInArrow(ta.releasing(read), schema)


def marks(own: np.ndarray) -> bytes:
    """A set's size, and a bit for each remainder that occurs among its hashes."""
    bits = np.zeros(MARKS, bool)
    bits[(own & np.uint64(MARKS - 1)).astype(np.int64)] = True
    return len(own).to_bytes(8, "little") + np.packbits(bits).tobytes()


@F.arrow_udf(BooleanType())
def _can_be_linked(one: pa.Array, other: pa.Array) -> pa.Array:
    """False only where two sets certainly share too little: each bit of one alone stands for a shingle of it alone."""
    a, b = (np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 8 + MARKS // 8) for column in (one, other))
    sizes, bits = [np.ascontiguousarray(own[:, :8]).view("<i8")[:, 0] for own in (a, b)], [a[:, 8:], b[:, 8:]]
    most = np.minimum(sizes[0] - np.bitwise_count(bits[0] & ~bits[1]).sum(axis=1, dtype=np.int64),
                      sizes[1] - np.bitwise_count(bits[1] & ~bits[0]).sum(axis=1, dtype=np.int64))
    return pa.array((100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * (sizes[0] + sizes[1]))


def _similar(one: bytes, other: bytes, percent: int) -> bool:
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
    shared = int((a[at] == b).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The pairs whose full sets share ``percent`` of their union."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [_similar(one.as_py(), other.as_py(), percent) for one, other in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return _join_both(pairs, sets, "shingles").select("a", "b", "one", "other").mapInArrow(ta.releasing(read), _PAIR)


def _own_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The ids of some documents, the shingles of their sets one after another, and the size of each set."""
    for batch in batches:
        for texts in ta.slices(batch.column(1)):
            found = ta.words(texts)
            sets = _distinct_per_text(*ta.shingles(ta.word_hashes(texts, found), found.firsts))
            yield batch.column(0).slice(texts.row, len(texts)), np.concatenate(sets), np.array([*map(len, sets)], np.int64)


def _frequencies(docs: DataFrame) -> np.ndarray:
    """About how many documents hold each shingle, by the shingle's last bits; a table of fixed size."""
    schema = "part long, counts binary"

    def parts(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Small numbers take few bytes, and most of these are equal, so that they are compressed well.
        for part, own in enumerate(total.reshape(-1, PLACES_AT_ONCE)):
            if own.any():
                yield _batch(schema, pa.array([part], pa.int64()), pa.array([own.astype("<u4").tobytes()], pa.binary()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES, np.int64)
        for _, shingles, _ in _own_sets(batches):
            np.add.at(total, (shingles & np.uint64(PLACES - 1)).astype(np.int64), 1)
        yield from parts(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES, np.int64)
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part * PLACES_AT_ONCE:(part + 1) * PLACES_AT_ONCE] += np.frombuffer(counts.as_py(), "<u4")
        yield from parts(np.minimum(total, 0xFFFFFFFF))

    counted = (docs.select("doc_id", "text").mapInArrow(ta.releasing(count), schema)
               .repartition("part").mapInArrow(ta.releasing(add), schema).toArrow())
    out = np.zeros(PLACES, np.int64)
    for part, counts in zip(counted["part"].to_pylist(), counted["counts"]):
        out[part * PLACES_AT_ONCE:(part + 1) * PLACES_AT_ONCE] = np.frombuffer(counts.as_py(), "<u4")
    return out


def pairs_with_rare_shingles(docs: DataFrame, groups: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """All pairs of nodes of different groups that may share ``percent`` of their union; no link is missed.

    ``groups`` names each ``node``, the id of a document, and its ``component``.  Two sets
    with such a share have a shingle in common among the rarest of each: those that remain when
    ``percent`` of the set, less one, are taken away.  The first one in common also tells how many
    more there can be, so texts that share a long form and have enough words of their own bring no pairs.
    """
    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(docs))
    prefix, entry = "node long, size long, rarest binary", "shingle long, size long, place long, node long, group_id long"

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles, sizes in _own_sets(batches):
            often = np.minimum(frequencies.value[(shingles & np.uint64(PLACES - 1)).astype(np.int64)], 0x7FFF)
            # How often a shingle occurs comes first, so that sorting puts rare ones in front.
            ranked = often.astype(np.uint64) << np.uint64(48) | shingles >> np.uint64(16)
            ends, counts = np.cumsum(sizes), np.minimum(sizes - -(-sizes * percent // 100) + 1, sizes)
            yield _batch(prefix, ids, pa.array(sizes), pa.array(
                [np.sort(ranked[end - size:end])[:count].tobytes() for end, size, count in zip(ends, sizes, counts)],
                pa.binary()))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2).to_pylist()
            counts = np.array([len(own) // 8 for own in found], np.int64)
            row = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            size, node, group = (batch.column(number).to_numpy()[row] for number in (1, 0, 3))
            yield _batch(entry, *map(pa.array, (np.frombuffer(b"".join(found), np.int64), size, place, node, group)))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), np.int64)  # the last shingle's rows, which may go on in the next batch
        for batch in batches:
            rows = np.hstack([held, [column.to_numpy() for column in batch.columns]])
            end = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            yield from _across_groups(rows[:, :end], percent)
            held = rows[:, end:]
        yield from _across_groups(held, percent)

    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return (known.mapInArrow(ta.releasing(rarest), prefix)
            .join(groups.select("node", F.col("component").alias("group_id")), "node").mapInArrow(ta.releasing(entries), entry)
            .repartition(_partitions(docs), "shingle").sortWithinPartitions("shingle")
            .mapInArrow(ta.releasing(across), _PAIR).distinct())


def _several_groups(rows: np.ndarray) -> np.ndarray:
    """The rows whose shingle occurs in more than one group, ordered by shingle and group."""
    shingle = rows[0]
    same = shingle[1:] == shingle[:-1]
    rows = rows[:, np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    if not rows.shape[1]:
        return rows
    new = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
    several = np.minimum.reduceat(rows[4], new) != np.maximum.reduceat(rows[4], new)
    rows = rows[:, np.repeat(several, np.diff(np.append(new, rows.shape[1])))]
    return rows[:, np.lexsort((rows[4], rows[0]))]


def _across_groups(rows: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs of different groups that have a shingle in common and can share enough others.

    A group that holds most of a shingle's rows is met by all others, but not searched itself.
    """
    rows = _several_groups(rows) if rows.shape[1] else rows
    if not rows.shape[1]:
        return
    new = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
    counts = np.diff(np.append(new, rows.shape[1]))
    number = np.repeat(np.arange(len(new)), counts)
    main = rows[4] == np.repeat(rows[4, new + counts // 2], counts)  # the middle row is of the group that has most
    order = np.lexsort((rows[1], main, number))
    (_, size, place, node, group), main = rows[:, order], main[order]
    part = (2 * number + main) << 32  # sizes are below
    key = part + size
    left = size - place
    least, most = -(-size * percent // 100), np.minimum(size * 100 // percent, (100 + percent) * left // percent - size)
    searching = np.flatnonzero(~main)
    own, mains = part[searching], part[searching] + (1 << 32)
    least, most = least[searching], most[searching]
    for begin, end in ((searching + 1, np.searchsorted(key, own + most, "right")),
                       (np.searchsorted(key, mains + least), np.searchsorted(key, mains + most, "right"))):
        found = np.maximum(end - begin, 0)
        for some in np.array_split(np.arange(len(searching)), found.sum() // PAIRS_AT_ONCE + 1):
            one = np.repeat(searching[some], found[some])
            ends = np.cumsum(found[some])
            other = np.arange(len(one)) - np.repeat(ends - found[some], found[some]) + np.repeat(begin[some], found[some])
            fit = (group[one] != group[other]) & ((100 + percent) * left[other] >= percent * (size[one] + size[other]))
            yield _ordered_pairs(node[one[fit]], node[other[fit]])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's set size, group and whether it is kept.

    The group is the smallest id reachable over links, and that document is kept.  Null
    and empty texts link with nothing.  Rows without an id are kept, and name no group.
    Rows that repeat an id are grouped each by its own text.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    signed = scratch.keep(signatures(docs))
    nodes = scratch.keep(signed.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull()).groupBy("set_key")
                         .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")))

    def links(pairs: DataFrame) -> DataFrame:
        """Those pairs that are linked."""
        ids = pairs.select("a").union(pairs.select("b"))
        return confirmed(pairs, scratch.keep(shingle_sets(docs, ids)))

    def merged(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        """The groups that links between them make of those there are."""
        between = _join_both(pairs, groups, "component").select(F.col("one").alias("a"), F.col("other").alias("b"))
        whole = connected_components(between, scratch).toDF("component", "whole")
        return scratch.keep(groups.join(whole, "component", "left").select(
            "node", F.coalesce("whole", "component").alias("component")))

    def possible(pairs: DataFrame) -> DataFrame:
        """The pairs without those that a small part of what their sets take already rules out; no link is lost."""
        pairs = scratch.keep(pairs)
        summed = scratch.keep(shingle_sets(docs, pairs.select("a").union(pairs.select("b")), marks))
        return scratch.keep(_join_both(pairs, summed, "shingles").where(_can_be_linked("one", "other")).select("a", "b"))

    alike = scratch.keep(alike_pairs(nodes))
    # Each node's most similar one, and the smallest, which many have in common.
    both = alike.union(alike.select("b", "a", "alike")).groupBy("a").agg(
        F.array_distinct(F.array(F.max_by("b", "alike"), F.min("b"))).alias("b")).select("a", F.explode("b").alias("b"))
    best = scratch.keep(both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = merged(nodes.select("node", F.col("node").alias("component")), links(best))
    apart = scratch.keep(_join_both(alike, groups, "component").where("one != other").select("a", "b"))
    groups = merged(groups, links(apart))
    groups = merged(groups, links(possible(pairs_with_rare_shingles(docs, groups))))
    named = nodes.select("set_key", "node").join(groups, "node").select("set_key", F.col("component").alias("component_id"))
    full = signed.where("set_key IS NOT NULL").join(named, "set_key", "left")
    empty = signed.where("set_key IS NULL").withColumn("component_id", F.col("doc_id"))
    return full.unionByName(empty).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
