"""The vectorised SentencePiece encoder against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from estatelens.llm import piece_merges
from estatelens.llm import text_arrays as ta

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def encoded(texts: list[str | None]) -> tuple[list[list[int]], list[str]]:
    model, ids, decoded = piece_merges.load_model(MODEL), [], []
    for some in ta.slices(pa.array(texts, pa.string()), 1 << 12):
        flat, counts = model.encode(some)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        decoded += model.decode(flat, bounds)
        ids += [flat[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    return ids, decoded


def test_random_mixtures_encode_and_decode_like_the_library(library):
    # Made-up texts of parts that merge in unusual ways: runs of one character, marks, bytes, and several scripts.
    chance = random.Random(3)
    parts = ["the", " ", "  ", " " * 17, "a", "é", "é", "中文", "。", "▁", "<s>", "<0x0A>", "\n", "\t", "\0", "😀", "�",
             "﻿", "ing", "tion", "of ", "aaaa", "....", "----", "123", "привет", "\r\n", "한국", "(self):"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 40))) for _ in range(4000)]
    texts += [c * n for c in " a=" for n in (1, 2, 15, 16, 17, 63, 64, 65, 300, 5000)] + [None, ""]
    ids, decoded = encoded(texts)
    expected = library.encode([text or "" for text in texts])
    assert ids == expected
    assert decoded == [library.decode(own) for own in expected]


def test_digests_of_odd_rows(spark, library):
    long_text = " ".join(str(n * n) for n in range(30_000))
    rows = [(1, "One two", 0), (1, "One two", 0), (None, "three", 0), (2, None, 0), (3, "", 0), (4, long_text, 0)]
    found = piece_merges.digests(spark.createDataFrame(rows, "doc_id long, text string, ids int"), MODEL).collect()

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text, _ in rows:
        own = library.encode(text or "")
        expected.append((doc_id, len(own), digest(",".join(map(str, own))), digest(library.decode(own))))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert not piece_merges.digests(spark.createDataFrame([], "doc_id long, text string"), MODEL).count()
