"""Label the language of each stretch of a text, and of the text as a whole.

A word's script leaves only the languages written in it. Those are scored by the letter triples of
the word. The best sequence of languages over all words, at a fixed cost for each switch, gives the
spans; single loan words or names don't break a span, but a quoted sentence does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents

#: Texts to learn from per language; this many on average if there are more.
TRAINING_TEXTS = 1500
#: What a switch of language costs, in the unit of the scores (natural logarithm of the odds).
SWITCH = 25.0
UNKNOWN = "und"

#: Scripts by their main Unicode ranges.
SCRIPTS = {
    "Latin": r"A-Za-zÀ-ÖØ-öø-ɏḀ-ỿ",
    "Greek": r"Ͱ-Ͽἀ-῿",
    "Cyrillic": r"Ѐ-ԯ",
    "Armenian": r"԰-֏",
    "Hebrew": r"֐-׿",
    "Arabic": r"؀-ۿݐ-ݿ",
    "Devanagari": r"ऀ-ॿ",
    "Bengali": r"ঀ-৿",
    "Thai": r"฀-๿",
    "Georgian": r"Ⴀ-ჿ",
    "Hangul": r"ᄀ-ᇿ가-힯",
    "Kana": r"぀-ヿ",
    "Han": r"㐀-䶿一-鿿",
}
#: Letter triples are counted in this many cells by a hash.
CELLS = 1 << 16
#: Characters scored at once.
SLICE = 1 << 20


@lru_cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower-case letter, or a blank; and the number of its script, 0 for others."""
    lower = np.full(0x110000, 32, np.uint64)
    for i in range(0x30000):
        if (c := chr(i)).isalpha():
            lower[i] = ord(c.lower()[0])
    script = np.zeros(0x110000, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in re.findall("(.)-(.)", ranges):
            script[ord(first) : ord(last) + 1] = number
    return lower, script


def _words(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a text as words, runs of letters: begins, lengths, scripts, and the cells of all letters' triples."""
    lower, script = _letters()
    for at in range(0, len(text), SLICE):
        points = np.frombuffer(text[at : at + SLICE].encode("utf-32-le", "replace"), np.uint32)
        plain = np.concatenate([[np.uint64(32)], lower[points], [np.uint64(32)]])
        letter = plain != 32
        begins = np.flatnonzero(letter[1:-1] & ~letter[:-2])
        if not len(begins):
            continue
        ends = np.flatnonzero(letter[1:-1] & ~letter[2:]) + 1
        # A triple is a letter between its neighbours, blanks at the ends of the word.
        key = (plain[:-2] * np.uint64(0x9E3779B1) + plain[1:-1]) * np.uint64(0x85EBCA77) + plain[2:]
        cells = ((key * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48)).astype(np.int64)[letter[1:-1]]
        yield begins + at, ends - begins, script[points[begins]], cells


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language the letter triples in each cell, and its letters of script s in cell CELLS + s."""
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            counts = found.setdefault(lang, np.zeros(CELLS + len(SCRIPTS) + 1, np.int64))
            for _, lengths, scripts, cells in _words(text.as_py()):
                counts[:CELLS] += np.bincount(cells, minlength=CELLS)
                counts[CELLS:] += np.bincount(scripts, lengths, minlength=len(SCRIPTS) + 1).astype(np.int64)
    for lang, counts in found.items():
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cell), pa.string()), pa.array(cell), pa.array(counts[cell])], names=["lang", "cell", "n"])


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  #: [CELLS, languages]: logarithm of a triple's probability
    users: np.ndarray  #: [scripts, languages]: whether a language uses a script

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begins, lengths and scores per language of a text's words, the best language's being 0."""
        parts = []
        for begins, lengths, scripts, cells in _words(text):
            scores = np.add.reduceat(self.scores[cells], np.cumsum(lengths) - lengths)
            users = self.users[scripts]
            scores = np.where(users, scores, scores.min(1, keepdims=True) - SWITCH)
            scores[~users.any(1)] = 0  # a script that no language uses says nothing
            parts.append((begins, lengths, scores - scores.max(1, keepdims=True)))
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, len(self.languages)))
        return tuple(np.concatenate(x) for x in zip(*parts))


def learn(texts: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """A model of the languages in ``lang``; rows with a null text or language are left out."""
    texts = texts.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return LanguageModel([], np.zeros((CELLS, 0)), np.zeros((len(SCRIPTS) + 1, 0), bool))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1_000_000)) / 1_000_000
    counts = texts.where(place < shares[F.col("lang")]).select("lang", "text").mapInArrow(_count, "lang string, cell long, n long")
    rows = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).collect()  # at most CELLS per language
    languages = sorted({r["lang"] for r in rows})
    table = np.zeros((CELLS + len(SCRIPTS) + 1, len(languages)))
    for r in rows:
        table[r["cell"], languages.index(r["lang"])] = r["n"]
    triples, letters = table[:CELLS] + 0.5, table[CELLS:]
    return LanguageModel(languages, np.log(triples / triples.sum(0)).astype(np.float32), letters >= 0.01 * letters.sum(0))


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word with the highest total score, less ``switch`` for each change."""
    total = np.cumsum(scores, 0)
    best = int(total[-1].argmax())
    # If no stretch gains more than half a switch over the overall best, staying there is optimal.
    gain = total - total[:, [best]]
    lowest = np.minimum(np.minimum.accumulate(gain, 0), 0)
    lowest = np.concatenate([np.zeros((1, gain.shape[1])), lowest[:-1]])
    if (gain - lowest).max() <= switch / 2:
        return np.full(len(scores), best)
    n, k = scores.shape
    came = np.empty((n, k), np.int16)
    state, stay = np.zeros(k), np.arange(k)
    for i in range(n):
        top = int(state.argmax())
        moved = state[top] - switch > state
        came[i] = np.where(moved, top, stay)
        state = np.where(moved, state[top] - switch, state) + scores[i]
    path = np.empty(n, np.int64)
    at = int(state.argmax())
    for i in range(n - 1, -1, -1):
        path[i] = at
        at = int(came[i, at])
    return path


def _label(text: str, model: LanguageModel) -> tuple[str, float, list[dict]]:
    begins, lengths, scores = model.words(text)
    if not len(begins) or not model.languages:
        return UNKNOWN, 0.0, []
    path = best_path(scores)
    shares = np.bincount(path, lengths, minlength=len(model.languages)) / lengths.sum()
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
    spans = [{"start": int(begins[a]), "end": int(begins[b - 1] + lengths[b - 1]), "lang": model.languages[path[a]]} for a, b in zip(cuts, cuts[1:])]
    return model.languages[int(shares.argmax())], float(shares.max()), spans


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, ``lang_pred``, ``score`` and ``spans`` (start, end, lang).

    ``lang_pred`` labels most of the text's letters and ``score`` is their share. A text without a
    letter, or null, is ``und`` with score 0. Positions are in characters, the end exclusive.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_label(value.as_py() or "", model) for value in batch.column("text")]
            kinds = (pa.string(), pa.float64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else ((), (), ()), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "lang_pred", "score", "spans"])

    kind = "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    return docs.select("doc_id", "text").mapInArrow(label, kind)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learnt from three quarters of them; ``held_out`` marks the rest."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn(docs.where(~held_out))
    return language_spans(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
