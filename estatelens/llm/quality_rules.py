"""Reject documents whose text is not distributed like text of any known language.

Two histograms describe a document: its characters by class, and its words over the
common words of the languages (all others share a bin).  Both are compared, by
Jensen-Shannon distance, with what is typical of each language in the whole corpus; a
document is judged by the language it is closest to, whatever it is labelled.  Only
where too few documents have its label to say what is typical, it is not compared.
Short documents have uneven histograms by chance, so each comparison needs a least length.

Plain counts come first: documents of very few words and documents that mostly
repeat themselves fail without a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta

# The most common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "with", "as", "be", "by", "this",
    "are", "at", "from", "have", "or", "not", "you", "he", "his", "but", "they", "which", "we",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "nicht", "dem",
    "ein", "eine", "als", "auch", "es", "an", "werden", "aus", "er", "hat", "dass", "sie", "nach", "wird",
    "de", "la", "le", "et", "les", "en", "un", "du", "une", "que", "pour", "est", "par", "dans", "qui", "avec",
    "pas", "sur", "au", "ne", "se", "ce", "il", "sont", "plus", "son", "ou", "mais",
    "el", "y", "los", "las", "del", "por", "con", "no", "su", "para", "al", "lo", "como", "más", "o", "pero", "sus",
    "ha", "este", "sí", "porque", "esta", "entre")

WORDS_NEEDED = 10
REPEATED_PERCENT = 20
SHINGLE_WORDS = 5
REFERENCE_DOCUMENTS = 20  # fewer give no stable median

# Character classes by byte: lower case, upper case, digits, white space, sentence marks, exclamation and question
# marks, symbols, other ASCII, and the bytes of all other characters.
_CLASSES = np.full(256, 7)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58] = 0, 1, 2
_CLASSES[ta.IS_SPACE] = 3
_CLASSES[list(b".,;:'\"()-")] = 4
_CLASSES[list(b"!?")] = 5
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CLASSES[_SYMBOLS] = 6
_CLASSES[128:] = 8
_N_CLASSES = 9
_SHARE_STEPS = 256
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_IN_WORD = _STARTS_CHARACTER & ~ta.IS_SPACE
_SENTENCE_MARKS = np.zeros(256, bool)
_SENTENCE_MARKS[list(b".,;:!?")] = True


@dataclass(frozen=True)
class Limits:
    """Largest distances from the closest language, and the words that each comparison needs."""

    class_distance: float = 0.21
    class_words: int = 50
    word_distance: float = 0.45
    word_words: int = 100


def _common_word_hashes(common: Sequence[str]) -> np.ndarray:
    texts = next(ta.slices(pa.array([" ".join(common)])))
    return ta.distinct(ta.word_hashes(texts, ta.words(texts)))


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _histogram(bins: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """How often each bin occurs in each text."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return np.bincount(owner * size + bins, minlength=(len(bounds) - 1) * size).reshape(-1, size)


def histograms(texts: ta.Texts, found: ta.Words, common: np.ndarray) -> np.ndarray:
    """Per text the characters of each class, then the uses of each common word, then of all other words."""
    classes = _histogram(_CLASSES[texts.data], texts.bounds, _N_CLASSES)
    ends = found.ends.copy()
    for _ in range(3):  # "word," and "word..." are that word
        marked = (ends > found.starts + 1) & _SENTENCE_MARKS[texts.data[ends - 1]] if len(ends) else ends.astype(bool)
        ends = ends - marked
    hashes = ta.SpanHash(ta.lower_ascii(texts.data))(found.starts, ends)
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return np.hstack([classes, _histogram(np.where(common[at] == hashes, at, len(common)), found.firsts,
                                          len(common) + 1)])


def distances(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance (0 to 1) of each row's distribution from the reference; 0 for empty rows."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / reference.sum()
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    found = np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0, 1))
    return np.where(counts.sum(axis=1) > 0, found, 0)


def language_references(docs: DataFrame, common: Sequence[str] = COMMON_WORDS,
                        words_needed: int = 100) -> dict[str, list[float]]:
    """Each language's typical histograms: of every bin, the median share over its documents.

    All documents labelled with the language and of ``words_needed`` words or more
    count alike, so neither junk nor a few huge documents shift the medians.  Shares
    are counted in steps of their square root.  Labels on fewer than
    ``REFERENCE_DOCUMENTS`` of these documents have no reference, whatever their share.
    """
    hashes = _common_word_hashes(common)
    size = _N_CLASSES + len(hashes) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(1).dictionary_encode()
            owner, seen = languages.indices.to_numpy(), [np.zeros(0, np.int64)]
            for texts in ta.slices(batch.column(0)):
                found = ta.words(texts)
                long_enough = np.diff(found.firsts) >= words_needed
                steps = np.rint(np.hstack([_SHARE_STEPS * np.sqrt(part / np.maximum(part.sum(axis=1, keepdims=True), 1))
                                           for part in np.split(histograms(texts, found, hashes), [_N_CLASSES], axis=1)]))
                rows = owner[texts.row:texts.row + len(texts), None] * size + np.arange(size)
                seen.append((rows * (_SHARE_STEPS + 1) + steps.astype(np.int64))[long_enough].ravel())
            codes, n = np.unique(np.concatenate(seen), return_counts=True)
            rows, steps = np.divmod(codes, _SHARE_STEPS + 1)
            yield pa.RecordBatch.from_arrays([languages.dictionary.take(pa.array(rows // size)), pa.array(rows % size),
                                              pa.array(steps), pa.array(n)], ["lang", "bin", "step", "n"])

    steps = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
             .mapInArrow(count, "lang string, bin long, step long, n long")
             .groupBy("lang", "bin", "step").agg(F.sum("n").alias("n")))
    medians = (steps.groupBy("lang", "bin")
               .agg(F.expr("percentile(step, 0.5, n)").alias("step"), F.sum("n").alias("documents"))
               .groupBy("lang").agg(F.max("documents").alias("documents"),
                                    F.array_sort(F.collect_list(F.struct("bin", "step"))).alias("bins")))
    kept = medians.where(F.col("documents") >= REFERENCE_DOCUMENTS)
    return {row["lang"]: [(b["step"] / _SHARE_STEPS) ** 2 for b in row["bins"]]
            for row in kept.select("lang", "bins").collect()}


def _repeated_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _repeated_words(texts: ta.Texts, found: ta.Words) -> np.ndarray:
    """Words inside a run of five words that occurs twice or more in its text."""
    width = SHINGLE_WORDS
    runs, begins = ta.shingles(ta.word_hashes(texts, found, lower=False), found.firsts, width)
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    keys = ta.mix(runs + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = ta.distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(texts), np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    repeats = np.flatnonzero(twice[at] == keys)
    first_word = found.firsts[owner[repeats]] + repeats - begins[owner[repeats]]
    edges = np.zeros(len(found.starts) + width + 1, np.int64)
    np.add.at(edges, first_word, 1)
    np.add.at(edges, first_word + width, -1)
    return _per_text(np.cumsum(edges)[:len(found.starts)] > 0, found.firsts)


_FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "class_distance": "double", "word_distance": "double",
           "base_failed": "boolean", "kept": "boolean"}


def quality(text: Column | str, lang: Column | str, references: Mapping[str, Sequence[float]],
            limits: Limits = Limits(), common: Sequence[str] = COMMON_WORDS) -> Column:
    """A struct of counts, distances from the closest language, and the verdict ``kept``.

    A null text is empty and fails for its length.  Without references, or with a label
    that has none, only the plain counts decide.  Unlabelled documents are compared.
    """
    hashes = _common_word_hashes(common)
    known = np.array(list(references.values()), float).reshape(-1, _N_CLASSES + len(hashes) + 1)

    def judge(texts: ta.Texts, comparable: np.ndarray) -> list[np.ndarray]:
        found = ta.words(texts)
        n_words, repeated = np.diff(found.firsts), _repeated_words(texts, found)
        counts = histograms(texts, found, hashes)
        by_class = [distances(counts[:, :_N_CLASSES], q[:_N_CLASSES]) for q in known]
        by_word = [distances(counts[:, _N_CLASSES:], q[_N_CLASSES:]) for q in known]
        if len(known):
            closest = np.argmin(np.add(by_class, by_word), axis=0), np.arange(len(texts))
            by_class, by_word = np.array(by_class)[closest], np.array(by_word)[closest]
        else:
            by_class = by_word = np.zeros(len(texts))
        failed = (n_words < WORDS_NEEDED) | (100 * repeated > REPEATED_PERCENT * n_words)
        strange = ((n_words >= limits.class_words) & (by_class > limits.class_distance)
                   | (n_words >= limits.word_words) & (by_word > limits.word_distance))
        raw = texts.data.tobytes()
        lines = [_repeated_lines(raw[a:b]) for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
        return [n_words, _per_text(_IN_WORD[texts.data], texts.bounds), _per_text(_SYMBOLS[texts.data], texts.bounds),
                np.array(lines, np.int64), repeated, by_class, by_word, failed, ~failed & ~(strange & comparable)]

    types = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in _FIELDS.items()))
    def measure(texts: pa.Array, languages: pa.Array) -> pa.Array:
        referenced = pc.is_in(languages, value_set=pa.array([*references, None], languages.type))
        comparable = referenced.to_numpy(zero_copy_only=False)
        parts = [judge(some, comparable[some.row:some.row + len(some)]) for some in ta.slices(texts)]
        columns = [np.concatenate(column) for column in zip(*parts)] if parts else [[]] * len(_FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, types[kind]) for c, kind in zip(columns, _FIELDS.values())],
                                          names=list(_FIELDS))

    return measure(text, lang)


def judge_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Every document's id, counts and verdict; documents that repeat an id stay separate rows."""
    return docs.select("doc_id", quality("text", "lang", language_references(docs), limits).alias("found")).select(
        "doc_id", "found.*")
