"""Pack documents into training sequences of several context sizes.

A document's tokens are cut into full windows of the longest size; what is left goes
to the smallest size that holds it.  Each size is packed on its own, longest pieces
first.  Gaps are filled with the longest piece that fits, from the same or any shorter
size, and at last with the head of a piece that is cut.  Only when a task's pieces run
out is a window short; it is then divided into full ones of smaller powers of two, so
no sequence carries padding.

Sequences are dealt to training steps of equal numbers of tokens, each with its share
of every size.
"""

from __future__ import annotations

import heapq
import re
import struct
import sys
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from . import text_arrays as ta

SIZES = (256, 512, 1024, 2048)
END_OF_DOCUMENT = 1
STEP_TOKENS = 32 * 2048
SHELF_TOKENS = 1 << 20  # packed together; bounds a task's memory
SLICE_BYTES = 1 << 20  # texts whose different parts are looked up together
KEPT_PARTS = 200_000  # encoded parts of texts that a worker remembers

# How byte-level tokenizers divide a text before merging bytes.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_GAP = re.compile(r"\s (?:\s|\Z)")  # white space that is one token with a space inside

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_size long, step_id long")

_MAY_GO_ON = ta.IS_SPACE.copy()  # bytes with which white space can go on after a space
_MAY_GO_ON[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (byte for byte in range(256) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class Encoder:
    """Token ids of whole texts by a byte-level BPE file of the ``tokenizers`` library.

    Such a tokenizer never merges across a space that follows a word.  So a text is cut
    at its spaces, and each different part is encoded once and remembered.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        byte = _byte_letters()
        ranks = {bytes(byte[c] for c in token): number for token, number in self.tokenizer.get_vocab(False).items()
                 if token.encode() not in self.special}
        self.parts = tiktoken.Encoding("parts", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[int, bytes] = {}

    def _alone(self, text: str) -> bytes | None:
        """The ids of a text that can't be cut at its spaces; of others None."""
        if any(token.decode() in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.parts.encode_ordinary(text), "<u4").tobytes() if _LONG_GAP.search(text) else None

    def _part(self, key: int, part: bytes) -> bytes:
        ids = self.parts.encode_ordinary(part.decode("utf-8", "replace"))
        found = self.known[key] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        for some in ta.slices(texts, SLICE_BYTES):
            raw, known = some.data.tobytes(), self.known
            if len(known) > KEPT_PARTS:
                known.clear()
            is_space = some.data == ord(" ")
            begins_part = is_space.copy()
            begins_part[some.bounds[:-1][np.diff(some.bounds) > 0]] = True
            starts = np.flatnonzero(begins_part)
            ends = np.append(starts[1:], len(raw))[:len(starts)]
            keys, sample, own = np.unique(ta.SpanHash(some.data)(starts, ends), return_index=True, return_inverse=True)
            parts = [known.get(key) or self._part(key, raw[a:b])
                     for key, a, b in zip(keys.tolist(), starts[sample].tolist(), ends[sample].tolist())]
            ids = np.frombuffer(b"".join(parts), "<u4")
            sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
            first, sizes = (np.cumsum(sizes) - sizes)[own], sizes[own]
            after = np.cumsum(sizes)
            ids = ids[np.arange(after[-1] if len(after) else 0) + np.repeat(first - after + sizes, sizes)]
            bounds = np.append(0, after)[np.searchsorted(starts, some.bounds)]
            goes_on = _MAY_GO_ON[np.append(some.data[1:], 32)[:len(raw)]]
            goes_on[some.bounds[1:][some.bounds[1:] > 0] - 1] = True
            to_check = set((np.searchsorted(some.bounds, np.flatnonzero(is_space & goes_on), "right") - 1).tolist())
            for text in range(len(some)):
                source = raw[some.bounds[text]:some.bounds[text + 1]]
                alone = None
                if text in to_check or any(token in source for token in self.special):
                    alone = self._alone(source.decode("utf-8", "replace"))
                yield ids[bounds[text]:bounds[text + 1]].tobytes() if alone is None else alone


# A piece: its length, its document's number, and the position where it begins.
Piece = tuple[int, int, int]


def pack(lengths: Sequence[int], sizes: Sequence[int] = SIZES) -> list[tuple[int, list[Piece]]]:
    """Full sequences, each with its size and pieces, that hold all tokens of documents of these lengths."""
    longest = max(sizes)
    full: list[tuple[int, list[Piece]]] = []
    tiers: dict[int, list[Piece]] = {size: [] for size in sorted(sizes)}
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        full += [(longest, [(longest, doc, start)]) for start in range(0, whole, longest)]
        if length > whole:
            tiers[min(size for size in tiers if size >= length - whole)].append((length - whole, doc, whole))
    for tier in tiers.values():
        tier.sort()
    for size in sorted(tiers, reverse=True):
        shorter = [tiers[s] for s in sorted(tiers, reverse=True) if s <= size]
        while tiers[size]:
            row, gap = [tiers[size].pop()], size
            gap -= row[0][0]
            while gap and any(shorter):
                for tier in shorter:
                    if at := bisect_right(tier, (gap, sys.maxsize, 0)):
                        row.append(tier.pop(at - 1))
                        break
                else:  # none fits: cut the shortest
                    tier = next(tier for tier in reversed(shorter) if tier)
                    length, doc, start = tier.pop(0)
                    row.append((gap, doc, start))
                    insort(tiers[min(s for s in tiers if s >= length - gap)], (length - gap, doc, start + gap))
                gap -= row[-1][0]
            full += [(size, row)] if not gap else _powers_of_two(row)
    return full


def _powers_of_two(row: list[Piece]) -> list[tuple[int, list[Piece]]]:
    """The pieces of a short sequence, divided into full sequences of powers of two, longest first."""
    out, left = [], sum(length for length, _, _ in row)
    row = row[::-1]
    while left:
        size = 1 << (left.bit_length() - 1)
        own, gap = [], size
        while gap:
            length, doc, start = row.pop()
            own.append((min(length, gap), doc, start))
            if length > gap:
                row.append((length - gap, doc, start + gap))
            gap -= own[-1][0]
        out.append((size, own))
        left -= size
    return out


def deal_steps(sizes: Sequence[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each sequence: the emptiest one, largest sequences first."""
    steps = [(0, step) for step in range(-(-sum(sizes) // step_tokens))]
    out = [0] * len(sizes)
    for number in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        filled, out[number] = steps[0]
        heapq.heapreplace(steps, (filled + sizes[number], out[number]))
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, sizes: Sequence[int] = SIZES,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Every document's pieces with their place: one row per piece.

    Each document ends with token 1, so an empty or null text is one token.  Each scan
    task packs its own documents, ``SHELF_TOKENS`` at a time; nothing is shuffled.
    Documents that repeat an id are packed separately.
    """
    if any(size & (size - 1) for size in sizes):
        raise ValueError("sequence sizes must be powers of two")
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, base = Encoder(tokenizer_file), TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        tokens: list[bytes] = []
        next_sequence = next_step = shelf = 0

        def put_up() -> pa.RecordBatch:
            nonlocal next_sequence, next_step, shelf
            packed = pack([len(t) // 4 for t in tokens], sizes)
            steps = deal_steps([size for size, _ in packed], step_tokens)
            rows = []
            for number, ((size, row), step) in enumerate(zip(packed, steps), next_sequence):
                offset = 0
                for length, doc, start in row:
                    rows.append((ids[doc], start, length, zlib.crc32(tokens[doc][4 * start:4 * (start + length)]),
                                 len(tokens[doc]) // 4, base + number, offset, size, base + next_step + step))
                    offset += length
            next_sequence, next_step, shelf = next_sequence + len(packed), next_step + max(steps, default=-1) + 1, 0
            ids.clear(), tokens.clear()
            columns = zip(*rows) if rows else [()] * 9
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              [field.split()[0] for field in SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids.append(doc_id)
                tokens.append(found + end)
                shelf += len(tokens[-1]) // 4
                if shelf >= SHELF_TOKENS:
                    yield put_up()
        yield put_up()

    return docs.select("doc_id", "text").mapInArrow(ta.releasing(place), SCHEMA)
