"""Count the tokens of texts under a unigram piece model.

The distinct words of some texts form a trie, built one depth at a time.  The best
segmentation of a prefix is found once, at its node, and serves every word below it;
a word takes the count of the node where it ends, and a text the sum over its words.

Pieces come from a SentencePiece vocabulary file.  Such files of byte-pair models
hold ranks instead of probabilities, so a piece of rank r has a probability
proportional to 1 / (r + 10), the usual law of word frequencies.  What no piece
covers costs one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta

WORD_MARK = "▁"  # stands before each word in the vocabulary
SLICE_BYTES = 4 << 20  # texts whose words share one trie
TRIE_DEPTH = 64  # bytes; longer words, such as encoded files, are segmented one by one
_FILTER = 1 << 20


@lru_cache(maxsize=2)
def load_pieces(model_file: str) -> dict[str, float]:
    """Each ordinary piece of a SentencePiece vocabulary with its log probability."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    weight = {model.id_to_piece(i): 1 / (10 - min(0.0, model.get_score(i))) for i in pieces}
    total = math.log(sum(weight.values()))
    return {piece: math.log(w) - total for piece, w in weight.items()}


class _Scores:
    """Log probabilities of pieces, found by their bytes' hashes."""

    def __init__(self, pieces: dict[bytes, float]):
        ends = np.cumsum([0, *map(len, pieces)])
        hashes = ta.SpanHash(np.frombuffer(b"".join(pieces), np.uint8))(ends[:-1], ends[1:])
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array(list(pieces.values()), float)[order]
        self.maybe = np.zeros(_FILTER, bool)
        self.maybe[hashes & np.uint64(_FILTER - 1)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """The scores, minus infinity where there is no such piece."""
        out = np.full(len(hashes), -np.inf)
        some = np.flatnonzero(self.maybe[hashes & np.uint64(_FILTER - 1)])
        if len(some) and len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
            out[some] = np.where(self.hashes[at] == hashes[some], self.scores[at], -np.inf)
        return out


class TokenCounter:
    def __init__(self, pieces: dict[str, float]):
        by_bytes = {piece.encode(): score for piece, score in pieces.items()}
        mark = WORD_MARK.encode()
        self.byte_score = min(pieces.values(), default=0.0) - 10
        self.mark_score = by_bytes.pop(mark, self.byte_score)
        self.first = {p[len(mark):]: s for p, s in by_bytes.items() if p.startswith(mark)}
        self.inner = {p: s for p, s in by_bytes.items() if not p.startswith(mark)}
        self.lengths = {*map(len, self.first), *map(len, self.inner)}
        self.longest = max(self.lengths, default=1)
        self._first, self._inner = _Scores(self.first), _Scores(self.inner)

    def of_word(self, word: bytes) -> int:
        """The tokens of one word, without a trie."""
        best = [(self.mark_score, -1)]
        for end in range(1, len(word) + 1):
            choices = [(best[end - 1][0] + self.byte_score, best[end - 1][1] - 1)]
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if piece in self.inner:
                    choices.append((best[start][0] + self.inner[piece], best[start][1] - 1))
                if not start and piece in self.first:
                    choices.append((self.first[piece], -1))
            best.append(max(choices))
        return -best[-1][1]

    def of_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, spans: ta.SpanHash) -> np.ndarray:
        """The tokens of different words, given as byte ranges of ``data``."""
        counts = np.zeros(len(starts), np.int64)
        sizes = ends - starts
        for word in np.flatnonzero(sizes > TRIE_DEPTH):
            counts[word] = self.of_word(data[starts[word]:ends[word]].tobytes())
        # Of each depth: the node of every word, and the score and the tokens of every node.
        levels = [(np.zeros(len(starts), np.int64), np.array([self.mark_score]), np.ones(1, np.int64))]
        active = np.flatnonzero(sizes <= TRIE_DEPTH)
        for depth in range(1, int(sizes[active].max(initial=0)) + 1):
            active = active[sizes[active] >= depth]
            _, sample, own = np.unique(spans(starts[active], starts[active] + depth),
                                       return_index=True, return_inverse=True)
            sample = active[sample]  # a word below each node
            end = starts[sample] + depth
            node, score, tokens = levels[-1]
            best, count = score[node[sample]] + self.byte_score, tokens[node[sample]] + 1
            for length in sorted(self.lengths & {*range(1, depth + 1)}):
                hashes = spans(end - length, end)
                node, score, tokens = levels[-length]
                choices = [(score[node[sample]] + self._inner(hashes), tokens[node[sample]] + 1)]
                if length == depth:
                    choices.append((self._first(hashes), np.ones(len(sample), np.int64)))
                for value, number in choices:
                    better = (value > best) | ((value == best) & (number < count))
                    best, count = np.where(better, value, best), np.where(better, number, count)
            nodes = np.zeros(len(starts), np.int64)
            nodes[active] = own
            levels = [*levels[-self.longest:], (nodes, best, count)]
            done = sizes[active] == depth
            counts[active[done]] = count[own[done]]
        return counts

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """The tokens of every text."""
        out = []
        for some in ta.slices(texts, SLICE_BYTES):
            found, spans = ta.words(some), ta.SpanHash(some.data)
            _, sample, own = np.unique(spans(found.starts, found.ends), return_index=True, return_inverse=True)
            counts = self.of_words(some.data, found.starts[sample], found.ends[sample], spans)
            out.append(np.diff(np.concatenate([[0], np.cumsum(counts[own])])[found.firsts]))
        return np.concatenate(out) if out else np.zeros(0, np.int64)


@lru_cache(maxsize=2)
def _worker_counter(model_file: str) -> TokenCounter:
    return TokenCounter(load_pieces(model_file))


def token_count(text: Column | str, model_file: str) -> Column:
    """The number of tokens; 0 for an empty or null text."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_worker_counter(model_file)(texts), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Every document with its characters and tokens; documents that repeat an id stay separate rows."""
    return docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_characters"),
                       token_count("text", model_file).alias("n_tokens"))
