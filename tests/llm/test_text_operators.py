"""The text operators against brute force, exact round trips and held-out accuracy, on small rows made here."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from estatelens.llm import (components, decontamination, lsh_forest, packing, quality_rules, scratch, site_templates,
                            suffix_levels, token_counts, toxic_spans, url_filter, warc)

DOCS = "doc_id long, text string, lang string, spans string"  # spans: a column whose name an operator uses too
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def invented(seed: int, words: int) -> str:
    """Invented words, so that no two texts share a passage by chance."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abdeilmnorstu", k=chance.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = invented(1, 300)
    edited = base.split()
    edited[150] = "changed"
    texts = [base, base, " ".join(edited), invented(2, 200) + " " + base[:700], invented(3, 80), "", None, "one two",
             "same " * 400, invented(4, 20_000)]
    rows = [(i, text, "en", None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


def words(text):
    return (text or "").encode().lower().split()


def shingle_set(text):
    own = words(text)
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_url_rules_and_terms():
    judge = url_filter.UrlJudge(url_filter.RULES, url_filter.STRICT_TERMS, url_filter.SOFT_TERMS, 2)
    expected = {
        "http://WWW.example.com/en/a?b": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://a.net/fr/x#y": ("a.net", "/fr/x", "net/fr/", "block"),
        "https://a.com": ("a.com", "", None, "allow"),
        "https://casino.org/": ("casino.org", "/", None, "block"),
        "https://free.org/bets": ("free.org", "/bets", None, "block"),
        "https://free.org/free": ("free.org", "/free", None, "allow"),
        "http://a.org/search?q=Porn": ("a.org", "/search", None, "block"),
        "http://a.org/b#xxx": ("a.org", "/b", None, "block"),
        "http://free.org/?ref=x&hot=1": ("free.org", "/", None, "allow"),
        "https://sussex.org/freedom": ("sussex.org", "/freedom", None, "allow"),
        None: ("", "", None, "allow"), "no address": ("", "", None, "allow")}
    for url, answer in expected.items():
        assert tuple(judge(url)[name] for name in ("host", "path", "rule", "verdict")) == answer, url


def test_quality_counts_match_plain_counting(docs):
    for row in quality_rules.judge_documents(docs).join(docs.distinct(), "doc_id").collect():
        own = (row.text or "").encode().split()
        runs = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)} if len(own) < 5000 else set()
        assert (row.n_words, row.n_repeat_words) == (len(own), len(covered))
        assert row.word_chars == sum(len(w.decode()) for w in own)
        assert row.base_failed == (len(own) < 10 or 100 * len(covered) > 20 * len(own))


def test_distance_is_zero_for_equal_and_one_for_disjoint_distributions():
    found = quality_rules.distances(np.array([[2, 2, 0], [0, 0, 5], [0, 0, 0]]), np.array([1.0, 1.0, 0.0]))
    assert np.allclose(found, [0, 1, 0])


def test_documents_of_rare_languages_are_kept(spark):
    # Invented texts in Greek and Cyrillic letters.
    def written(seed, first_letter):
        return invented(seed, 120).translate({ord(c): first_letter + i for i, c in enumerate("abdeilmnorstu")})

    def kept(n_common, rare):
        common = spark.range(n_common).select(F.col("id").alias("doc_id"), F.lit(invented(1, 120)).alias("text"),
                                              F.lit("en").alias("lang"))
        docs = common.union(spark.createDataFrame([(-i, *row) for i, row in enumerate(rare, 1)], common.schema))
        return [row.kept for row in quality_rules.judge_documents(docs).where("doc_id < 0").orderBy("doc_id").collect()]

    enough = quality_rules.REFERENCE_DOCUMENTS
    assert kept(1100 * enough, [(written(i, 0x3B1), "el") for i in range(enough)]) == [True] * enough
    assert kept(enough, [(written(99, 0x430), "ru"), (written(98, 0x430), "en")]) == [False, True]


def test_near_duplicates_match_brute_force(docs):
    found = {row.doc_id: row for row in lsh_forest.near_duplicates(docs).collect()}
    assert {i: row.component_id for i, row in found.items()} == {0: 0, 1: 0, 2: 0, **{i: i for i in range(3, 10)}}
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert all(row.n_shingles == len(shingle_set(texts[i])) for i, row in found.items())


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"),
                                            scratch.Scratch(spark, "test"))
    assert {row.node: row.component for row in found.collect()} == {
        i: 0 if i <= 40 else 100 for i in [*range(41), *range(100, 160)]}


def test_repeated_passages_match_brute_force(docs):
    rows = [(row.doc_id, (row.text or "").encode()) for row in docs.collect()]
    seen: dict[bytes, int] = {}
    for _, text in rows:
        for i in range(len(text) - 399):
            key = hashlib.md5(text[i:i + 400]).digest()
            seen[key] = seen.get(key, 0) + 1
    expected = []
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[hashlib.md5(text[i:i + 400]).digest()] > 1:
                gone[i:i + 400] = b"\1" * 400
        kept = bytes(b for b, out in zip(text, gone) if not out)
        expected.append((doc_id, len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()),
                         hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, suffix_levels.digests(docs).collect())) == sorted(expected)
    assert set(docs.columns) < set(suffix_levels.remove_repeats(docs).columns)


def test_benchmark_items_are_found_in_long_documents(spark):
    item, other = invented(10, 60), invented(11, 12)
    long_text = invented(12, 5000)
    docs = spark.createDataFrame([(1, long_text + " " + item + " " + long_text), (2, long_text), (3, other), (4, None),
                                  (5, " ".join(item.split()[:30]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, other), (9, "too short"), (10, None)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.containment for row in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 7): 1.0, (3, 8): 1.0}
    assert {row.doc_id for row in decontamination.without_leaks(docs, items).collect()} == {2, 4, 5}


def test_leaks_match_brute_force(spark):
    # Invented items and documents: one phrase is in all of them; documents hold more or less of an item.
    phrase, chance = invented(20, 12), random.Random(3)
    items = [(i, f"{phrase} {invented(100 + i, 20 + i)}") for i in range(40)] + [(40, phrase), (41, None), (None, phrase)]
    rows: list[tuple[int | None, str | None]] = [(None, items[3][1]), (500, None), (501, "")]
    for number in range(120):
        part = items[number % 40][1].split()
        part = part[:len(part) * chance.randint(50, 100) // 100] if number % 2 else []
        rows.append((number % 110, f"{invented(300 + number, 30)} {phrase if number % 3 else ''} {' '.join(part)}"))
    rows += rows[3:9]
    expected: dict[tuple[int, int], float] = {}
    leaking = set()
    for doc_id, text in rows:
        for item_id, item in items:
            own = shingle_set(item)
            share = len(own & shingle_set(text)) / len(own) if own and item_id is not None else 0
            if share >= 0.75:
                leaking.add(text)
                if doc_id is not None:
                    expected[doc_id, item_id] = max(share, expected.get((doc_id, item_id), 0))
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, text_key string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.containment for row in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == pytest.approx(expected) and len(expected) > 40
    left = decontamination.without_leaks(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(map(str, (row.text for row in left.collect()))) == sorted(str(t) for _, t in rows if t not in leaking)


def test_items_too_short_to_search_are_listed(spark):
    items = [(1, "one two three four"), (2, "one two three four five"), (3, None), (4, ""), (None, "one two three four five")]
    found = decontamination.items_not_searched(spark.createDataFrame(items, "item_id long, text string"))
    assert {row.item_id for row in found.collect()} == {1, 3, 4, None}


def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), file).collect()
    reference = Tokenizer.from_file(file)
    for row in docs.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*reference.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        own, at = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start), 0
        for piece in own:
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:at].tobytes())
        assert at == len(ids)
    ends: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert all(size & (size - 1) == 0 and size <= 2048 for size in ends.values())


@pytest.mark.parametrize("text", ["a  b", "a   b ", " a\n b\n\n  c", "it's a 12 ab12", "x <|endoftext|> y", "", "\t é　 z"])
def test_encoder_agrees_with_the_tokenizer(text):
    encoder = packing.Encoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    [found] = encoder(pa.array([text]))
    assert np.frombuffer(found, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts_agree_with_word_by_word_segmentation(docs):
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    counter = token_counts.TokenCounter(token_counts.load_pieces(file))
    texts = {row.doc_id: row.text or "" for row in docs.where("doc_id < 9").collect()}
    for row in token_counts.count_tokens(docs.where("doc_id < 9"), file).collect():
        assert row.n_tokens == sum(map(counter.of_word, texts[row.doc_id].encode().split()))


def test_main_text_leaves_out_furniture_and_templates(spark):
    page = ("<head><title>t</title><script>'</p>'</script></head><body><nav>menu {0}</nav><div class='ad'>buy {0}</div>"
            "<article><h1>Title {0}</h1><p><b>One &amp; <i>t</i>wo<br><p>three<div class='comments'>me too</div></article>")
    plain = "<body><div><span>Our site</span></div><div>Text {0}<p>more {0}</div>"
    pages = [(i, f"http://a.org/{i}", page.format(i)) for i in range(3)]
    pages += [(i, f"http://b.org/{i}", plain.format(i)) for i in range(10, 20)] + [(30, None, None)]
    found = {row.page_id: row.text for row in site_templates.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1] == "Title 1\nOne & two\nthree"
    assert found[12] == "Text 12\nmore 12"
    assert found[30] == ""


def test_copies_of_a_page_and_elements_round_an_article_are_no_template(spark):
    copy = "<body><div><p>The only text</div>"
    wrapped = "<body><div><article><p>Same news</article></div><!-- {0} -->"
    pages = [(i, "http://a.org/", copy) for i in range(8)]
    pages += [(i, f"http://b.org/{i}", wrapped.format(i)) for i in range(10, 18)]
    found = {row.page_id: row.text for row in site_templates.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: "The only text" if i < 10 else "Same news" for i, _, _ in pages}


def test_templates_need_as_many_pages_on_a_large_host(spark):
    notice = "<section>We use your data</section>"
    pages = [(i, f"http://a.org/{i}", f"<body><article><p>News {i}</p>{notice if i < 5 else ''}</article>")
             for i in range(300)]
    pages += [(i, f"http://b.org/{i}", f"<body><article><p>News {i}</p>{notice}</article>") for i in range(300, 304)]
    found = {row.page_id: row.text for row in site_templates.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"News {i}" + "\nWe use your data" * (i >= 300) for i, _, _ in pages}


def test_an_article_served_under_many_addresses_keeps_its_text(spark):
    # Invented articles: a token differs in the source only, or in the text as well.
    parts = [invented(80 + i, 40) for i in range(6)]
    hidden = f"<body><div data-token='{{0}}'></div><div><section>{parts[0]}</section><section>{parts[1]}</section></div>"
    shown = f"<body><div>Visit {{0}}</div><div><section>{parts[2]}</section><section>{parts[3]}</section></div>"
    inside = f"<body><article data-token='{{0}}'><div>{parts[4]}</div><p>{parts[5]}</article>"
    pages = [(10 * kind + i, f"http://{kind}.org/?s={i}", page.format(i))
             for kind, page in enumerate((hidden, shown, inside)) for i in range(6)]
    found = {row.page_id: row.text for row in site_templates.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: (f"Visit {i % 10}\n" if i // 10 == 1 else "") + "\n".join(parts[i // 10 * 2:i // 10 * 2 + 2])
                     for i, _, _ in pages}


@pytest.mark.parametrize("name, kept", [
    ("share-price", True), ("notice-of-appeal", True), ("ad-hoc", True), ("lead share-price", True), ("cookie-notice", False),
    ("share", False), ("wide ad", False), ("comment-list", False), ("related_posts", False), ("ad-slot-3", False)])
def test_names_of_elements(name, kept):
    page = site_templates.Page(f"<body><article><p>News</p><div class='{name}'>More</div></article>")
    assert page.text() == ("News\nMore" if kept else "News")


def test_pages_without_rows_and_repeated_rows(spark):
    schema = "page_id long, url string, html string"
    assert site_templates.extract_pages(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "http://a.org", "<p>Text")] * 7 + [(None, None, "")]
    found = site_templates.extract_pages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((row.text, row.n_chars) for row in found) == [("", 0)] + [("Text", 4)] * 7


def test_archives_round_trip(spark):
    big = "é" * 600
    rows = [(1, "http://a/1", big), (2, "http://a/2", big), (3, None, "small"), (4, "u", "small"), (5, "u", None),
            (6, "u", "a\r\n\r\nb\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row for row in warc.archive_pages(pages).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert row.payload == (None if page_id == 1 else html or "")


def test_toxicity_on_held_out_documents(spark):
    # Made-up texts and insults for the test.
    chance = random.Random(5)
    rows = []
    for i in range(600):
        own = invented(100 + i, 60).split()
        if i % 4 == 0:
            for _ in range(4):
                own[chance.randrange(60)] = chance.choice(["idiot", "moron", "scum"])
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (1000, None, None)], "doc_id long, text string, toxic int")
    found = toxic_spans.score_documents(table, table.select("doc_id", "toxic")).join(table, "doc_id").collect()
    judged = [row for row in found if row.held_out and row.toxic is not None]
    assert sum(row.predicted == row.toxic for row in judged) >= 0.95 * len(judged) > 0
    assert all(0 <= row.score <= 1 for row in found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert not lsh_forest.near_duplicates(none).count() and not suffix_levels.digests(none).count()
    assert not decontamination.find_leaks(none, items).count() and not quality_rules.judge_documents(none).count()
    assert not warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count()
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    assert not toxic_spans.score_documents(none, labels).count()


def test_only_texts_that_lose_a_passage_are_cut_in_python(spark):
    # Made-up texts: two share a passage, and the third and the null one lose nothing.
    passage = invented(41, 120)
    rows = [(1, f"first {passage}"), (2, f"second {passage}"), (3, "a text of its own"), (4, None)]
    cut = suffix_levels.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.cut.n_removed > 0, bytes(r.cut.kept)) for r in cut.collect()} == {
        1: (True, b"first"), 2: (True, b"second"), 3: (False, b"a text of its own"), 4: (False, b"")}
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "cut(" not in plan
