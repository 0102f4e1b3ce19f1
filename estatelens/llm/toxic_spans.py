"""Tag toxic passages with a linear-chain conditional random field and score documents by them.

Each word is toxic or not.  Its features are the word and its beginnings, so inflected
forms share weights, and neighbouring words influence each other.  Labels mark whole
documents; from them words are labelled that occur, by one of their features, almost
only in toxic documents.  The field is trained on these, on the driver, from a bounded
sample of short labelled documents.

Forward and backward messages give each word's probability.  A document's score is a
logistic function of its expected number of toxic words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta

WEIGHTS = 1 << 21
PREFIXES = (4, 5, 6)  # bytes
CHAIN = 16  # words of a training chain
SAMPLE_TOXIC, SAMPLE_OTHER, SAMPLE_CHARACTERS = 2000, 4000, 20_000  # documents, and their greatest length
WORD_PRECISION = 0.9  # share of its uses in toxic documents that a feature needs to mark words
WORD_CHANCE = 1e-6  # greatest probability that a feature has only such uses by accident
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def word_features(texts: ta.Texts) -> tuple[ta.Words, np.ndarray]:
    """The words, without punctuation at their ends, and for each the numbers of its features."""
    found, data = ta.words(texts), ta.lower_ascii(texts.data)
    starts, ends = found.starts.copy(), found.ends.copy()
    for _ in range(3 if len(starts) else 0):
        starts += (ends - starts > 1) & _PUNCTUATION[data[starts]]
        ends -= (ends - starts > 1) & _PUNCTUATION[data[ends - 1]]
    spans = ta.SpanHash(data)
    columns = [spans(starts, ends)]
    columns += [spans(starts, np.minimum(starts + size, ends)) + np.uint64(size) for size in PREFIXES]
    return ta.Words(starts, ends, found.firsts), (np.array(columns).T & np.uint64(WEIGHTS - 1)).astype(np.int32)


@dataclass
class Tagger:
    """Weights of the features, log potentials of a toxic word after another and of a change, and the score's curve."""

    weights: np.ndarray
    bias: float = -8.0
    change: float = -1.0
    stay: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def _pass(self, own: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of toxic for each word from those before it; ``first`` marks where texts begin.

        A word that is surely not toxic passes on a constant, so only what follows other
        words is updated, until nothing changes.
        """
        out = own + np.where(first, 0.0, self.change)
        active = np.flatnonzero(~first[1:] & (out[:-1] > -20)) + 1
        while len(active):
            before = out[active - 1]
            new = own[active] + np.logaddexp(self.change, before + self.stay) - np.logaddexp(0, before + self.change)
            changed = np.abs(new - out[active]) > 1e-9
            out[active] = new
            active = active[changed] + 1
            active = active[active < len(out)]
            active = active[~first[active]]
        return out

    def odds(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Log odds that each word is toxic, given its whole text."""
        own = self.weights[features].sum(axis=1) + self.bias
        begins, ends = np.zeros((2, len(own)), bool)
        filled = np.diff(firsts) > 0
        begins[firsts[:-1][filled]] = ends[firsts[1:][filled] - 1] = True
        return self._pass(own, begins) + self._pass(own[::-1], ends[::-1])[::-1] - own

    def expected(self, odds: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The expected number of toxic words of each text, on a log scale.

        Only words more likely toxic than not count: in a long text, the small
        probabilities of unknown words would add up.
        """
        sums = np.concatenate([[0], np.cumsum(np.where(odds > 0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0))])
        return np.log(np.diff(sums[firsts]) + 0.01)

    def score(self, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * expected + self.offset, -30, 30)))


def label_words(features: np.ndarray, firsts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic texts have a feature that occurs almost only in such texts.

    A feature counts once between the same two neighbours, so copies of a text add nothing.
    """
    bad_text = np.repeat(toxic, np.diff(firsts)).astype(np.int64)
    words = features[:, 0].astype(np.uint64)
    around = ta.mix(np.roll(words, 1) << np.uint64(32) | np.roll(words, -1)) & np.uint64(0x7FFFFFFF)
    seen = ta.distinct((features.astype(np.int64) << 32 | (around.astype(np.int64) << 1 | bad_text)[:, None]).ravel())
    feature, bad = seen >> 32, seen & 1 == 1
    needed = np.log(WORD_CHANCE) / np.log(np.clip(bad_text.mean() if len(bad_text) else 0, 0.01, 0.9))
    often = np.bincount(feature[bad], minlength=WEIGHTS)
    telling = (often >= needed) & (often >= WORD_PRECISION * np.bincount(feature, minlength=WEIGHTS))
    return telling[features].any(axis=1) & (bad_text == 1)


def train(texts: list[str], toxic: np.ndarray, rounds: int = 30, rate: float = 0.5) -> Tagger:
    """Fit the field to the words of labelled texts by gradient ascent, then the score to the texts' labels."""
    tagger = Tagger(np.zeros(WEIGHTS))
    parts = [word_features(some) for some in ta.slices(pa.array(texts, pa.string()))]
    if not parts or toxic.all() or not toxic.any():
        tagger.slope, tagger.offset = 0.0, 3.0 if len(toxic) and toxic.all() else -3.0
        return tagger
    features = np.concatenate([own for _, own in parts])
    firsts = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(found.firsts) for found, _ in parts]))])
    labels = label_words(features, firsts, toxic)

    size = len(labels) // CHAIN * CHAIN
    chains, marks = features[:size].reshape(-1, CHAIN, features.shape[1]), labels[:size].reshape(-1, CHAIN)
    marked = marks.any(axis=1)
    others = np.flatnonzero(~marked)
    every = max(1, len(others) // 20_000)  # of the chains without toxic words, each stands for so many
    kept = np.concatenate([np.flatnonzero(marked), others[::every]])
    worth = np.where(marked[kept], 1.0, every)
    used, chains = np.unique(chains[kept], return_inverse=True)
    chains, marks = chains.reshape(len(kept), CHAIN, -1), marks[kept].astype(float)
    weights, squares, globals_ = np.zeros(len(used)), np.ones(len(used)), np.ones(3)
    for _ in range(rounds if len(kept) else 0):
        own = weights[chains].sum(axis=2) + tagger.bias
        # Log messages of state 1 and 0 from the left and from the right.
        pair = np.array([[0.0, tagger.change], [tagger.change, tagger.stay]])
        left, right = np.zeros((2, CHAIN, len(own), 2))
        state = np.stack([np.zeros_like(own), own], axis=2).transpose(1, 0, 2)
        for t in range(1, CHAIN):
            left[t] = np.logaddexp.reduce((left[t - 1] + state[t - 1])[:, :, None] + pair, axis=1)
            right[-t - 1] = np.logaddexp.reduce((right[-t] + state[-t])[:, None, :] + pair, axis=2)
        joint = left + right + state
        total = np.logaddexp.reduce(joint, axis=2)
        error = (marks - np.exp(joint[..., 1] - total).T) * worth[:, None]
        edges = np.exp((left[:-1] + state[:-1])[..., :, None] + pair + (right[1:] + state[1:])[..., None, :]
                       - total[1:][..., None, None]) * worth[:, None, None]
        changes = np.abs(np.diff(marks, axis=1)).sum() - edges[..., 0, 1].sum() - edges[..., 1, 0].sum()
        stays = (marks[:, 1:] * marks[:, :-1]).sum() - edges[..., 1, 1].sum()
        slope = np.bincount(chains.ravel(), np.repeat(error.ravel(), chains.shape[2]), len(used)) - 0.01 * weights
        squares += slope ** 2
        weights += rate * slope / np.sqrt(squares)
        steps = np.array([error.sum(), changes, stays])
        globals_ += steps ** 2
        move = rate * steps / np.sqrt(globals_)
        tagger.bias, tagger.change, tagger.stay = tagger.bias + move[0], tagger.change + move[1], tagger.stay + move[2]
    tagger.weights[used] = weights

    expected = tagger.expected(tagger.odds(features, firsts), firsts)
    curve = np.zeros(2)
    inputs = np.stack([expected, np.ones(len(expected))], axis=1)
    for _ in range(25):  # Newton's method; the penalty keeps the curve finite where the texts are separable
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        curvature = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        curve += np.linalg.solve(curvature, inputs.T @ (toxic - p) - 0.1 * curve)
    tagger.slope, tagger.offset = map(float, curve)
    return tagger


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never used for training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Train on a bounded sample of the labelled documents that are not held out."""
    marked = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", (F.col("toxic") == 1).alias("toxic")))
    texts = docs.where(F.length("text") <= SAMPLE_CHARACTERS).select("doc_id", "text")
    known, order = texts.select("doc_id").join(marked, "doc_id").distinct(), F.xxhash64("doc_id")
    # Chosen by id alone, so that no text is shuffled but those of the sample; it is small enough to broadcast.
    sample = [texts.join(F.broadcast(known.where(where).orderBy(order).limit(size)), "doc_id").orderBy(order)
              .select("text", "toxic").toArrow()
              for where, size in (("toxic", SAMPLE_TOXIC), ("NOT toxic", SAMPLE_OTHER))]
    rows = pa.concat_tables(sample)
    tagger = train(rows["text"].to_pylist(), np.array(rows["toxic"].to_pylist(), bool))
    toxic, other = labels.where(~held_out()).agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)).first()
    if toxic and other and all(map(len, sample)):  # the sample has more toxic documents than the corpus
        tagger.offset += float(np.log(toxic / other) - np.log(len(sample[0]) / len(sample[1])))
    return tagger


def toxicity(text: Column | str, tagger: Tagger) -> Column:
    """A struct with a score from 0 to 1, and the byte ranges of words that are more likely toxic than not.

    A null text is empty, and scored as a text without toxic words.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(tagger)
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])

    def of_slice(texts: ta.Texts) -> Iterator[tuple[float, list[dict]]]:
        found, features = word_features(texts)
        odds = shared.value.odds(features, found.firsts)
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        for word in np.flatnonzero(odds > 0):
            own = int(np.searchsorted(found.firsts, word, "right")) - 1
            begin, end = int(found.starts[word] - texts.bounds[own]), int(found.ends[word] - texts.bounds[own])
            spans[own].append({"begin": begin, "end": end})
        return zip(shared.value.score(shared.value.expected(odds, found.firsts)).tolist(), spans)

    @F.arrow_udf("score double, spans array<struct<begin: long, end: long>>")
    def score(texts: pa.Array) -> pa.Array:
        rows = [row for some in ta.slices(texts) for row in of_slice(some)]
        scores, spans = zip(*rows) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                                          ["score", "spans"])

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's score, prediction and toxic spans; documents that repeat an id stay separate rows."""
    found = docs.select("doc_id", toxicity("text", train_on_labels(docs, labels)).alias("found"))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "found.score",
                        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")
