"""Encode texts with a byte-pair SentencePiece model, thousands of words at a time.

The library merges, again and again, the adjacent pair of symbols whose union is the
piece of best score, the leftmost of equals.  Here all different words of many texts lie
one after another in a flat array of symbols, and every round makes that merge in each
word at once: the least rank of a word's pairs is found by segments, the merged symbols
are written, and the array is compacted.  Words without a pair left drop out.

A text may be cut between two characters that stand next to each other in no piece,
since no merge can cross that place.  This cuts texts into words, and Chinese text, which
has no spaces, into short runs.

A round may merge all occurrences of a piece in a word, if no better piece can arise from
the merged one.  Otherwise it merges the leftmost only, as the library does.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta

MARK = "▁"  # stands for a space in the pieces
ROUNDS = 64  # words with pairs left after so many rounds, such as a page of spaces, are finished with a priority queue
_NEVER = np.iinfo(np.int32).max
_FILTER = 1 << 22
_UNICODE = 0x110000


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given ranges of some values, one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]


class PieceModel:
    """A byte-pair model with byte fallback, no text normalisation, and a space put before every text."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize(" ﬁ  a ") != f"{MARK}{MARK}ﬁ{MARK}{MARK}a{MARK}":
            raise ValueError(f"{model_file} changes texts before it encodes them, which this encoder can't do")
        ids = range(model.get_piece_size())
        self.byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int64)
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(f"{model_file} has no pieces for single bytes")
        pieces = {model.id_to_piece(i): i for i in ids
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        score = {i: model.get_score(i) for i in pieces.values()}
        self._spell(model, pieces)

        # Symbols are pieces, and numbers after the last id for characters that occur only inside pieces.
        characters = sorted({c for piece in pieces for c in piece})
        symbols = dict(pieces)
        for c in characters:
            symbols.setdefault(c, len(ids) + len(symbols))
        self._base = max(symbols.values(), default=0) + 1
        self._unlisted = {s: c for c, s in symbols.items() if s >= len(ids)}
        self._symbol = -1 - np.arange(_UNICODE, dtype=np.int64)  # a negative number is a character of no piece
        self._class = np.zeros(_UNICODE, np.int64)
        for number, c in enumerate(characters, 1):
            self._symbol[ord(c)], self._class[ord(c)] = symbols[c], number
        self._classes = len(characters) + 1
        self._together = np.zeros(self._classes ** 2, bool)
        for piece in pieces:
            own = self._class[[ord(c) for c in piece]]
            self._together[own[:-1] * self._classes + own[1:]] = True

        ranks = {s: rank for rank, s in enumerate(sorted({*score.values()}, reverse=True))}
        self.rank = np.full(self._base, _NEVER, np.int64)
        self.alone = np.zeros(self._base, bool)
        holders = dict.fromkeys(score.values(), 0)
        for i, s in score.items():
            self.rank[i] = ranks[s]
            holders[s] += 1
        for i, s in score.items():
            self.alone[i] = holders[s] > 1
        pairs = {}
        for piece, i in pieces.items():
            for at in range(1, len(piece)):
                left, right = symbols.get(piece[:at]), symbols.get(piece[at:])
                if left is not None and right is not None:
                    pairs[left * self._base + right] = i
                    for part in (left, right):
                        self.alone[part] |= self.rank[part] >= self.rank[i]
        self._pairs = pairs
        self._keys = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[key] for key in self._keys.tolist()], np.int64)
        self._maybe = np.zeros(_FILTER, bool)
        self._maybe[self._place(self._keys)] = True

    def _spell(self, model, pieces: dict[str, int]) -> None:
        """The bytes that each id stands for in a decoded text."""
        spelt = [b""] * model.get_piece_size()
        spelt[model.unk_id()] = " ⁇ ".encode()
        for piece, i in pieces.items():
            spelt[i] = piece.replace(MARK, " ").encode()
        for byte, i in enumerate(self.byte_ids.tolist()):
            spelt[i] = bytes([byte])
        self._lengths = np.array([*map(len, spelt)], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(spelt), np.uint8)
        self._marked = np.zeros(len(spelt), np.int64)
        self._marked[[i for piece, i in pieces.items() if piece.startswith(MARK)]] = 1

    @staticmethod
    def _place(keys: np.ndarray) -> np.ndarray:
        return (ta.mix(keys.view(np.uint64)) & np.uint64(_FILTER - 1)).astype(np.int64)

    def union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        out = np.full(len(left), -1, np.int64)
        keys = left * self._base + right
        some = np.flatnonzero((left >= 0) & (right >= 0))
        some = some[self._maybe[self._place(keys[some])]]
        if len(some):
            at = np.minimum(np.searchsorted(self._keys, keys[some]), len(self._keys) - 1)
            out[some] = np.where(self._keys[at] == keys[some], self._merged[at], -1)
        return out

    def _ranks(self, merged: np.ndarray) -> np.ndarray:
        return np.where(merged >= 0, self.rank[merged], _NEVER)

    def merge_words(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of each word after all its merges, and their number; words lie one after another."""
        word = np.repeat(np.arange(len(sizes)), sizes)
        done = [(word[:0], symbols[:0])]
        merged = np.full(len(symbols), -1, np.int64)
        inside = np.flatnonzero(word[:-1] == word[1:])
        merged[inside] = self.union(symbols[inside], symbols[inside + 1])
        for _ in range(ROUNDS):
            if not len(word):
                break
            rank = self._ranks(merged)
            firsts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(firsts, len(word)))
            least = np.minimum.reduceat(rank, firsts)
            active = np.repeat(least < _NEVER, lengths)
            done.append((word[~active], symbols[~active]))
            best = np.flatnonzero(active & (rank == np.repeat(least, lengths)))
            if not len(best):
                word = word[:0]
                break
            # Of neighbouring pairs that share a symbol, every second one merges, beginning with the leftmost.
            apart = np.ones(len(best), bool)
            apart[1:] = (best[1:] != best[:-1] + 1) | (word[best[1:]] != word[best[:-1]])
            in_run = np.arange(len(best)) - np.maximum.accumulate(np.where(apart, np.arange(len(best)), 0))
            leftmost = np.concatenate([[True], word[best[1:]] != word[best[:-1]]])
            chosen = best[np.where(self.alone[merged[best]], leftmost, in_run % 2 == 0)]
            symbols[chosen] = merged[chosen]
            active[chosen + 1] = False
            changed = np.zeros(len(word), bool)
            changed[chosen] = True
            symbols, word, merged, changed = symbols[active], word[active], merged[active], changed[active]
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            merged[again] = -1
            again = again[again < len(word) - 1]
            again = again[word[again] == word[again + 1]]
            merged[again] = self.union(symbols[again], symbols[again + 1])
        for rest in np.split(np.arange(len(word)), np.flatnonzero(word[1:] != word[:-1]) + 1) if len(word) else ():
            own = self._merge_by_queue(symbols[rest])
            done.append((np.full(len(own), word[rest[0]]), own))
        word, symbols = map(np.concatenate, zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def _merge_by_queue(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges for one long word, in time that hardly more than follows its length."""
        symbol, count = symbols.tolist(), len(symbols)
        following, before = list(range(1, count + 1)), list(range(-1, count - 1))
        rank, queue = self.rank, []

        def meet(left: int) -> None:
            right = following[left] if left >= 0 else count
            if right < count and symbol[left] >= 0 and symbol[right] >= 0:
                piece = self._pairs.get(symbol[left] * self._base + symbol[right], -1)
                if piece >= 0:
                    heapq.heappush(queue, (int(rank[piece]), left, symbol[left], symbol[right], right, piece))

        for at in range(count - 1):
            meet(at)
        gone = -_UNICODE - 1
        while queue:
            _, left, one, other, right, piece = heapq.heappop(queue)
            if symbol[left] != one or symbol[right] != other or following[left] != right:
                continue
            symbol[left], symbol[right] = piece, gone
            following[left] = following[right]
            if following[left] < count:
                before[following[left]] = left
            meet(before[left])
            meet(left)
        return np.array([s for s in symbol if s != gone], np.int64)

    def encode(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, and how many each text has."""
        codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), "<u4").astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.bounds]
        filled = np.diff(bounds) > 0
        codes = np.insert(np.where(codes == 32, ord(MARK), codes), bounds[:-1][filled], ord(MARK))
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
        kind = self._class[codes]
        begins = np.ones(len(codes), bool)
        begins[1:] = ~self._together[kind[:-1] * self._classes + kind[1:]]
        begins[bounds[bounds < len(codes)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(codes))
        _, first, which = np.unique(ta.SpanHash(codes)(starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[first]
        symbols, counts = self.merge_words(self._symbol[gather(codes, starts[first], sizes)], sizes)
        symbols, counts = self._with_bytes(symbols, counts)
        at = np.cumsum(counts) - counts
        totals = np.concatenate([[0], np.cumsum(counts[which])])
        return gather(symbols, at[which], counts[which]), np.diff(totals[np.searchsorted(starts, bounds)])

    def _with_bytes(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids, with those of its bytes for every character that is no piece."""
        other = np.flatnonzero((symbols < 0) | (symbols >= len(self._lengths)))
        if not len(other):
            return symbols, counts
        spelt = [(self._unlisted.get(s) or chr(-1 - s)).encode() for s in symbols[other].tolist()]
        more = np.ones(len(symbols), np.int64)
        more[other] = [*map(len, spelt)]
        word = np.repeat(np.arange(len(counts)), counts)
        out, at = np.repeat(symbols, more), np.cumsum(more) - more
        out[gather(np.arange(len(out)), at[other], more[other])] = self.byte_ids[np.frombuffer(b"".join(spelt), np.uint8)]
        return out, np.bincount(word, weights=more, minlength=len(counts)).astype(np.int64)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each range of ids."""
        starts, lengths = self._starts[ids], self._lengths[ids]
        first = bounds[:-1][np.diff(bounds) > 0]
        drop = self._marked[ids[first]]  # the space put before the text
        starts[first] += drop
        lengths[first] -= drop
        data = gather(self._bytes, starts, lengths).tobytes()
        at = np.concatenate([[0], np.cumsum(lengths)])[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]


@lru_cache(maxsize=2)
def load_model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of documents its id, the ids of its pieces, and the text that these decode to.

    The ids are those of the sentencepiece library without begin and end.  A null text is
    an empty one, which has no ids.  Each row stands for itself, also where an id is
    missing or repeated.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for batch in batches:
            for texts in ta.slices(batch.column(1)):
                ids, counts = model.encode(texts)
                bounds = np.concatenate([[0], np.cumsum(counts)])
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, len(texts)), lists, pa.array(model.decode(ids, bounds), pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, ids array<int>, decoded string")


def digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document the number of its ids, and SHA-256 digests of the ids and of the decoded text."""
    return encode_documents(docs, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
