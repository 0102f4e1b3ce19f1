"""Near-duplicates in regions crowded with texts that are almost, but not quite, alike."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from estatelens.llm import lsh_forest

from .test_text_operators import invented


def test_every_partner_is_found_among_texts_of_one_form(spark):
    # Made-up forms: 2,000 texts share 70 % and more of their words; each has one partner that shares nearly 80 %.
    chance, form = random.Random(9), invented(70, 240).split()
    rows = []
    for pair in range(1000):
        own = invented(1000 + pair, 42).split()
        for half in range(2):
            text = form + own[:]
            text[chance.randrange(5, 200)] = f"edit{pair}x{half}"
            rows.append((2 * pair + half, " ".join(text) + f" {invented(5000 + 2 * pair + half, 22)}"))
    sets = [{tuple(text.split()[i:i + 5]) for i in range(len(text.split()) - 4)} for _, text in rows]

    def linked(a: int, b: int) -> bool:
        return 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])

    assert sum(linked(i, i + 1) for i in range(0, 2000, 2)) > 900 and not any(linked(i, i + 2) for i in range(0, 1998))
    found = lsh_forest.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {
        i: i - i % 2 if linked(i - i % 2, i - i % 2 + 1) else i for i, _ in rows}


def test_a_near_copy_of_a_large_group_is_compared_with_all_of_it(spark):
    # Made-up texts: 80 copies of one text with a changed word each, and one that ends in words of its own.
    form = invented(71, 204).split()
    rows = [(i, " ".join(form[:60 + i] + [f"changed{i}"] + form[61 + i:])) for i in range(80)]
    rows.append((80, " ".join(form[:184] + [f"own{place}" for place in range(20)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = docs.selectExpr("doc_id AS node", "IF(doc_id = 80, 80L, 0L) AS component")
    found = lsh_forest.pairs_with_rare_shingles(docs, groups).collect()
    assert sorted(tuple(pair) for pair in found) == [(i, 80) for i in range(80)]


def test_only_promising_pairs_are_compared_on_full_sets(spark, monkeypatch):
    # Made-up texts: 60 in pairs that are nearly equal, and 40 that share a quarter of their words with each of four others.
    rows = []
    for i in range(60):
        own = invented(100 + i // 2, 200).split()
        own[50 + i] = f"edit{i}"
        rows.append((i, " ".join(own)))
    for i in range(40):
        parts = [300 + i, 300 + (i - 1) % 40, 400 + i, 400 + (i - 7) % 40]
        rows.append((60 + i, " ".join(invented(part, 50) for part in parts)))
    compared, confirm = [], lsh_forest.confirmed

    def counted(pairs, sets, *percent):
        compared.extend(tuple(pair) for pair in pairs.select("a", "b").collect())
        return confirm(pairs, sets, *percent)

    monkeypatch.setattr(lsh_forest, "confirmed", counted)
    found = lsh_forest.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 if i < 60 else i for i, _ in rows}
    assert {*compared} == {(i, i + 1) for i in range(0, 60, 2)}


def test_links_are_found_whatever_the_signatures_say(spark, monkeypatch):
    # Made-up texts: 20 in pairs that are nearly equal, with signatures that have no value in common.
    rows = [(i, f"{invented(500 + i // 2, 150)} end{i}") for i in range(20)]
    signed = lsh_forest.signatures

    def unlike(docs):
        own = F.concat(*[F.unhex(F.lpad(F.hex(F.col("doc_id") * 64 + place), 8, "0")) for place in range(lsh_forest.HASHES)])
        return signed(docs).withColumn("signature", F.when(F.col("signature").isNotNull(), own))

    monkeypatch.setattr(lsh_forest, "signatures", unlike)
    found = lsh_forest.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_frequencies_count_every_document(spark):
    # Made-up texts: one phrase in all 300, and words of their own.
    docs = spark.createDataFrame([(i, f"a phrase that all share {invented(i, 9)}") for i in range(300)],
                                 "doc_id long, text string").repartition(7)
    found = lsh_forest._frequencies(docs)
    assert found.max() >= 300 and found.sum() == 300 * 10


def test_the_forest_pairs_each_text_with_its_most_similar_neighbours(spark):
    # Made-up texts: 400 that share most of their words, in twos that are nearly equal, and 50 unlike all others.
    form, rows = invented(72, 160).split(), []
    for i in range(400):
        own = form + invented(2000 + i // 2, 60).split()
        rows.append((i, " ".join(own + [f"end{i}"])))
    rows += [(400 + i, invented(3000 + i, 200)) for i in range(50)]
    nodes = lsh_forest.signatures(spark.createDataFrame(rows, "doc_id long, text string")).selectExpr(
        "doc_id AS node", "signature")
    pairs = lsh_forest.alike_pairs(nodes).collect()
    assert all(pair.alike >= lsh_forest.EQUAL_NEEDED and pair.b < 400 for pair in pairs)
    assert {(i, i + 1) for i in range(0, 400, 2)} <= {(pair.a, pair.b) for pair in pairs}
