"""The pipeline's stages on small rows made here."""

from __future__ import annotations

import corpus_pipeline

from .test_text_operators import invented

DOCS = "doc_id long, text string, n_chars long"


def test_texts_keep_their_rest_when_a_passage_ends_inside_a_character(spark):
    # Invented texts: é and è share their first byte, é and ĩ their last.
    rests, shared = [invented(seed, 60) for seed in range(51, 55)], [invented(55, 100), invented(56, 100)]
    texts = [f"{rests[0]} {shared[0]}é {rests[0][::-1]}", f"{rests[1]} {shared[0]}è {rests[1][::-1]}",
             f"{rests[2]} é{shared[1]}é {rests[2][::-1]}", f"{rests[3]} ĩ{shared[1]}è {rests[3][::-1]}"]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], DOCS)
    found = {row.doc_id: row for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    for i, rest in enumerate(rests):
        assert found[i].text.split() == f"{rest} {rest[::-1]}".split()
        assert found[i].n_chars == len(found[i].text)


def test_one_row_of_each_group_keeps_its_text(spark):
    # Invented texts: a repeated row, copies without an id, and two texts under one id, of which one is a copy.
    repeated, nameless, first, clean = (invented(seed, 120) for seed in range(60, 64))
    rows = [(1, repeated), (1, repeated), (None, nameless), (None, nameless), (2, first), (3, first), (3, clean), (4, None)]
    docs = spark.createDataFrame([(i, text, len(text or "")) for i, text in rows], DOCS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    found = [row.text for row in corpus_pipeline.cut_repeated_passages(spark, left, "").collect()]
    assert sorted(found, key=str) == sorted([repeated, nameless, first, clean, None], key=str)


def test_columns_named_like_an_operators_own_stay(spark):
    shared = invented(57, 100)
    rows = [(i, f"{invented(70 + i, 30)} {shared}", 0, f"mine {i}", "b", "c") for i in range(2)]
    docs = spark.createDataFrame(rows, DOCS + ", cut string, others string, spans string")
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    assert {(row.cut, row.others, row.spans) for row in found.collect()} == {("mine 0", "b", "c"), ("mine 1", "b", "c")}


def test_passages_of_fifty_words_are_cut_and_leaks_stay_whole(spark, tmp_path):
    # Invented texts: two share 330 bytes, too few for the default length; two others share most of a benchmark item.
    shared, item = invented(58, 90)[:330], invented(59, 90)[:390]
    parts = [shared, shared, item, item[:360]]
    texts = [f"{invented(80 + i, 40)} {i}{part}{i} {invented(90 + i, 40)}" for i, part in enumerate(parts)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], DOCS)
    found = {row.doc_id: row.text for row in corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect()}
    assert [found[0], found[1]] == [f"{invented(80 + i, 40)} {i}{i} {invented(90 + i, 40)}" for i in range(2)]
    assert [found[2], found[3]] == texts[2:]
