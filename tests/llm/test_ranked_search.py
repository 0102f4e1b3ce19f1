"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from estatelens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank int"


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))


def scored_one_by_one(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    own = [(row[0], terms(row[1])) for row in docs]
    n_docs, n_terms = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    found_in, out = Counter(t for _, c in own for t in c), []
    asked: dict[int, set] = {}
    for item_id, text, _ in items:
        if item_id is not None:
            asked.setdefault(item_id, set()).update(terms(text))
    for item_id, wanted in asked.items():
        scores = []
        for doc_id, c in own:
            against = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * against)) for t in wanted if t in c)
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    # Made-up texts with common and rare words, so that every owner has terms.
    chance = random.Random(8)
    words = [f"w{n}" for n in range(400)] + ["Ärger", "naïve", "É", "x1"]
    weights = [1 / (n + 1) for n in range(len(words))]
    docs = [(i, " ".join(chance.choices(words, weights, k=chance.randint(1, 80))), "") for i in range(700)]
    docs += [(800, None, ""), (801, "", ""), (802, " .,- ", ""), (803, "W1-w2_w3'w1", ""), (804, "w7 " * 30_000 + "w300", "")]
    docs += [(900 + i, "the same words w5 w6", "") for i in range(30)] + [docs[3], docs[3]]
    items = [(i, " ".join(chance.choices(words, weights, k=12)), 0) for i in range(40)]
    items += [(50, None, 0), (51, "", 0), (52, "unknown", 0), (53, "SAME w5", 0), (53, "w6 words", 0), (None, "w1", 0)]
    return docs, items


@pytest.mark.parametrize("best", [3, 50])
def test_same_documents_as_scoring_one_by_one(spark, rows, best):
    docs, items = rows
    found = ranked_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), best)
    assert sorted(map(tuple, found.collect())) == scored_one_by_one(docs, items, best)


def test_items_in_several_bundles(spark, rows, monkeypatch):
    docs, items = rows
    monkeypatch.setattr(ranked_search, "BUNDLE", 7)
    found = ranked_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 5)
    assert sorted(map(tuple, found.collect())) == scored_one_by_one(docs, items, 5)


def test_documents_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two", ""), (4, "three", "")], DOCS)
    items = spark.createDataFrame([(1, "two", 0)], ITEMS)
    [row] = ranked_search.search(docs, items).collect()
    assert (row.item_id, row.rank, row.doc_id) == (1, 1, None)
    assert not ranked_search.search(docs.limit(0), items).count()
    assert not ranked_search.search(docs, items.limit(0)).count()
