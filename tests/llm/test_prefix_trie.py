"""Subtree totals of the conversation trie against plain recursion over all beginnings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from estatelens.llm.prefix_trie import PrefixTrie, node_report

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_report(turns: list[tuple], ids: list[int]) -> list[tuple]:
    own: dict[int, list] = {i: [] for i in ids}
    for conv_id, turn, role, text, _ in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {i: tuple(row[2:] for row in sorted(rows)) for i, rows in own.items()}
    members = defaultdict(list)
    for i, sequence in sequences.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(i)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, who in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(who) - 1) * words
            leaves[node[:depth]] += not children[node]
    return sorted((min(who), len(node), min(members[node[:-1]]) if node else None, len(who), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(str(i) for i in sorted(who) if sequences[i] == node).encode())
                   .hexdigest()) for node, who in members.items())


def reported(df) -> list[tuple]:
    return sorted(map(tuple, df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                       "saved_tokens", "ends_sha256").collect()))


def test_same_totals_as_plain_recursion(spark):
    # Made-up turns: few different texts, so that conversations share beginnings of all lengths.
    chance = random.Random(4)
    turns = [(i, turn, chance.choice(["user", "bot"]), chance.choice(["yes", "no it is not"]), "")
             for i in range(150) for turn in range(chance.randint(1, 9))]
    turns += [(200, None, "user", "yes", ""), (200, 0, None, None, ""), (201, 3, "user", "a", ""), (201, 3, "user", "a", ""),
              (None, 0, "user", "yes", "")]
    ids = [*range(150), 200, 201, 300, 301]
    df = spark.createDataFrame(turns, TURNS)
    found = node_report(df, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert reported(found) == plain_report(turns, ids)


def test_long_chains_take_few_rounds(spark, monkeypatch):
    turns = [(1, turn, "user", f"text {turn}", "") for turn in range(300)]
    turns += [(2, turn, "user", f"text {turn}", "") for turn in range(200)] + [(3, 0, "user", "text 0", "")]
    rounds, contract = [], PrefixTrie._contracted
    monkeypatch.setattr(PrefixTrie, "_contracted", staticmethod(lambda *a: rounds.append(1) or contract(*a)))
    assert reported(node_report(spark.createDataFrame(turns, TURNS))) == plain_report(turns, [1, 2, 3])
    assert len(rounds) <= 14


def test_empty_table_has_no_nodes(spark):
    assert not node_report(spark.createDataFrame([], TURNS)).count()
