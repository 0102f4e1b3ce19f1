"""Totals of every subtree of the trie that conversations form by their common beginnings.

A node stands for a sequence of turns with which at least one conversation begins.  It is
named by its smallest conversation and its depth.

Subtree totals come from tree contraction.  Each round takes away all leaves, adding their
totals to their parents (rake), and every second node of unary chains, joining its child to
its parent (compress).  So a trie takes about as many rounds as the logarithm of its size,
however deep it is.  A node that was left out of a chain remembers its child; once all is
contracted, these nodes get their totals back in reverse order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.running import in_ranges, running

from .scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
NODE = ("conv_id", "depth")
DIGEST_PART = 1 << 16  # ids of conversations are joined into parts of about so many bytes


def prefixes(turns: DataFrame) -> DataFrame:
    """Each beginning of each conversation: ``conv_id``, ``depth``, the key of the sequence and of the one a turn shorter.

    Turns are ordered by ``turn``, null first, and equal ones by role and text; null role or
    text is empty.  Rows without a conversation are left out.  Keys are exclusive ors of
    two 64-bit hashes of every turn with its place, so a conversation may be of any length.
    """
    filled = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = ["turn", "role", "text"]
    placed = running(in_ranges(filled, ["conv_id"], order), ["conv_id"], order, depth=F.lit(1))
    own = {"key_xor": F.xxhash64("depth", "role", "text"), "check_xor": F.xxhash64("text", F.lit(7), "depth", "role")}
    hashed = placed.withColumn("n_words", F.regexp_count("text", F.lit(WORD)).cast("long"))
    return running(hashed, ["conv_id"], order, **own).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "key_xor", "check_xor", "n_words",
        F.col("key_xor").bitwiseXOR(own["key_xor"]).alias("parent_key"),
        F.col("check_xor").bitwiseXOR(own["check_xor"]).alias("parent_check"))


class PrefixTrie:
    """The trie's ``nodes``, and the node at which each conversation ``ends``.

    ``nodes``: conv_id, depth, parent_conv_id (null for the root), n_convs, n_children and
    n_words of the last turn.  ``conversations`` lists all ids, since one may have no turns;
    it is then a member of the root alone.  Without it, those that have turns count.
    """

    def __init__(self, turns: DataFrame, conversations: DataFrame | None = None):
        self.scratch = Scratch(turns.sparkSession, "prefix-trie")
        if conversations is None:
            conversations = turns
        every = self.scratch.keep(conversations.where("conv_id IS NOT NULL")
                                  .select(F.col("conv_id").cast("long")).distinct())
        rows = self.scratch.keep(prefixes(turns))
        found = self.scratch.keep(rows.groupBy("depth", "key_xor", "check_xor").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("n_words").alias("n_words"),
            F.first("parent_key").alias("parent_key"), F.first("parent_check").alias("parent_check")))
        first = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()
        above = found.select((F.col("depth") + 1).alias("depth"), F.col("key_xor").alias("parent_key"),
                             F.col("check_xor").alias("parent_check"), F.col("conv_id").alias("parent_conv_id"))
        below = (found.where("depth > 1").join(above, ["depth", "parent_key", "parent_check"])
                 .select(*NODE, "parent_conv_id", "n_convs", "n_words"))
        top = found.where("depth = 1").select(*NODE, F.lit(first["conv_id"]).cast("long").alias("parent_conv_id"),
                                              "n_convs", "n_words")
        root = every.sparkSession.createDataFrame(
            [(first["conv_id"], 0, None, first["n_convs"], 0)] if first["n_convs"] else [],
            "conv_id long, depth long, parent_conv_id long, n_convs long, n_words long")
        linked = self.scratch.keep(root.union(top).union(below))
        children = linked.where("depth > 0").groupBy(
            F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
            F.count("*").alias("n_children"), F.bit_xor("conv_id").alias("child"))
        self._family = self.scratch.keep(linked.join(children, [*NODE], "left").fillna(0, ["n_children", "child"]))
        self.nodes = self._family.drop("child")

        last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "key_xor", "check_xor")).alias("last")).select(
            F.col("conv_id").alias("member"), "last.*")
        ends = last.join(found.select("depth", "key_xor", "check_xor", "conv_id"), ["depth", "key_xor", "check_xor"])
        turnless = every.join(last, F.col("conv_id") == F.col("member"), "left_anti").select(
            F.lit(first["conv_id"]).cast("long"), F.lit(0).cast("long"), "conv_id")
        self.ends = self.scratch.keep(ends.select(*NODE, "member").union(turnless))

    def subtree_totals(self, **values: str) -> DataFrame:
        """Per node the sum of each value over its subtree, itself included.

        A value is an SQL expression of the columns of ``nodes`` that gives a whole number.
        """
        names, keep = list(values), self.scratch.keep
        live = keep(self._family.select(
            *NODE, "parent_conv_id", (F.col("depth") - 1).alias("parent_depth"), F.col("n_children").alias("left"),
            "child", F.when(F.col("n_children") > 0, F.col("depth") + 1).otherwise(0).alias("child_depth"),
            *[F.expr(v).cast("long").alias(n) for n, v in values.items()],
            *[F.lit(0).cast("long").alias(f"above_{n}") for n in names]))
        finished, chained, number = live.limit(0).select(*NODE, *names), [], 0
        while not live.isEmpty():
            finished = finished.union(live.where("left = 0").select(*NODE, *names))
            pairs = keep(self._chained(live, number, names))
            chained.append(pairs)
            live = keep(self._contracted(live, pairs, names))
            number += 1
        totals = keep(finished)
        for pairs in reversed(chained):
            below = totals.select(F.col("conv_id").alias("child"), F.col("depth").alias("child_depth"),
                                  *[F.col(n).alias(f"total_{n}") for n in names])
            totals = keep(totals.union(pairs.join(below, ["child", "child_depth"]).select(
                *NODE, *[(F.col(n) + F.col(f"total_{n}")).alias(n) for n in names])))
        return totals

    @staticmethod
    def _chained(live: DataFrame, number: int, names: list[str]) -> DataFrame:
        """The nodes to leave out: with one child and no such neighbour, by one binary digit of their depth."""
        digit = F.shiftright("depth", number % 40).bitwiseAND(F.lit(1)) == 1
        single = (F.col("left") == 1) & (F.col("depth") > 0) & digit
        below = live.where((F.col("left") > 0) & ~single).select(
            F.col("conv_id").alias("child"), F.col("depth").alias("child_depth"),
            *[F.col(f"above_{n}").alias(f"between_{n}") for n in names])
        # ``n``: the node and what lies between it and its child; ``above_n``: what then lies above that child.
        return live.where(single).join(below, ["child", "child_depth"]).select(
            *NODE, "parent_conv_id", "parent_depth", "child", "child_depth",
            *[(F.col(n) + F.col(f"between_{n}")).alias(n) for n in names],
            *[(F.col(n) + F.col(f"above_{n}")).alias(f"above_{n}") for n in names])

    @staticmethod
    def _contracted(live: DataFrame, pairs: DataFrame, names: list[str]) -> DataFrame:
        """What is left without the leaves and the chained nodes, with their values handed on."""
        def told(rows: DataFrame, conv_id: str, depth: str, **news) -> DataFrame:
            """News for the node of that name; what isn't given stays as it is."""
            columns = ["gone", "raked", "child_change", "depth_change", "new_parent", "new_depth", *names,
                       *[f"above_{n}" for n in names]]
            return rows.select(F.col(conv_id).alias("conv_id"), F.col(depth).alias("depth"), *[
                F.lit(news.get(c, None if c.startswith("new_") else 0)).cast("long").alias(c) for c in columns])

        leaves = live.where("left = 0 AND depth > 0")
        news = (told(leaves, "parent_conv_id", "parent_depth", raked=F.lit(1), child_change=F.col("conv_id"),
                     depth_change=F.col("depth"), **{n: F.col(n) + F.col(f"above_{n}") for n in names})
                .union(told(pairs, "parent_conv_id", "parent_depth",
                            child_change=F.col("conv_id").bitwiseXOR(F.col("child")),
                            depth_change=F.col("depth").bitwiseXOR(F.col("child_depth"))))
                .union(told(pairs, "child", "child_depth", new_parent=F.col("parent_conv_id"),
                            new_depth=F.col("parent_depth"), **{f"above_{n}": F.col(f"above_{n}") for n in names}))
                .union(told(pairs, "conv_id", "depth", gone=F.lit(1)))
                .groupBy(*NODE).agg(
                    F.max("gone").alias("gone"), F.sum("raked").alias("raked"),
                    *[F.bit_xor(c).alias(c) for c in ("child_change", "depth_change")],
                    *[F.max(c).alias(c) for c in ("new_parent", "new_depth")],
                    *[F.sum(c).alias(f"more_{c}") for n in names for c in (n, f"above_{n}")]))
        joined = live.where("left > 0").join(news, [*NODE], "left").where("coalesce(gone, 0) = 0")

        def plus(column: str, more: str):
            return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)

        return joined.select(
            *NODE, F.coalesce("new_parent", "parent_conv_id").alias("parent_conv_id"),
            F.coalesce("new_depth", "parent_depth").alias("parent_depth"),
            (F.col("left") - F.coalesce("raked", F.lit(0))).alias("left"),
            F.col("child").bitwiseXOR(F.coalesce("child_change", F.lit(0))).alias("child"),
            F.col("child_depth").bitwiseXOR(F.coalesce("depth_change", F.lit(0))).alias("child_depth"),
            *[plus(n, f"more_{n}") for n in names], *[plus(f"above_{n}", f"more_above_{n}") for n in names])


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node, joined by commas.

    Tasks first join the ids of each node into parts.  A digest can only be made in order, so
    the parts of one node meet in one task, which reads them one after another.
    """
    part, out = "conv_id long, depth long, member long, ids string", "conv_id long, depth long, ends_sha256 string"

    def batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
        names = [field.split()[0] for field in schema.split(", ")]
        types = [pa.string() if field.endswith("string") else pa.int64() for field in schema.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out, node, size = [], None, 0
            for conv_id, depth, member in zip(*(column.to_pylist() for column in rows.columns)):
                if (conv_id, depth) != node or size > DIGEST_PART:
                    node, size = (conv_id, depth), 0
                    out.append((*node, member, []))
                out[-1][3].append(str(member))
                size += len(out[-1][3][-1]) + 1
            if out:
                yield batch(part, [(*row[:3], ",".join(row[3])) for row in out])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for rows in batches:
            found = []
            for conv_id, depth, _, ids in zip(*(column.to_pylist() for column in rows.columns)):
                if (conv_id, depth) == node:
                    state.update(b",")
                else:
                    if node is not None:
                        found.append((*node, state.hexdigest()))
                    node, state = (conv_id, depth), hashlib.sha256()
                state.update(ids.encode())
            if found:
                yield batch(out, found)
        if node is not None:
            yield batch(out, [(*node, state.hexdigest())])

    partitions = max(int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    order = [*NODE, "member"]
    return (ends.select(*order).repartitionByRange(partitions, *order).sortWithinPartitions(*order)
            .mapInArrow(parts, part).repartition(partitions, *NODE).sortWithinPartitions(*order)
            .mapInArrow(digests, out))


def node_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node with the leaves below it, the words that its subtree saves, and a digest of who ends there.

    A node saves the words of its last turn once for each member but one, since a shared
    beginning needs to be processed once.
    """
    trie = PrefixTrie(turns, conversations)
    totals = trie.subtree_totals(n_leaves="CASE WHEN n_children = 0 THEN 1 ELSE 0 END",
                                 saved_tokens="(n_convs - 1) * n_words")
    return (trie.nodes.drop("n_words").join(totals, [*NODE]).join(member_digests(trie.ends), [*NODE], "left")
            .fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]))
