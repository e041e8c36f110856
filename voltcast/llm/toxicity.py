"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another. Each model sees which words a text has and the
probabilities of the categories before it. In training those probabilities are out-of-fold: they
come from models that haven't seen the text, as they won't have at prediction time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents

#: Labelled texts to learn from, chosen by a hash of their id; this many on average if there are
#: more. They are the only texts that leave the executors.
TRAINING_TEXTS = 8000
FOLDS = 3
#: Words that fewer of these texts have aren't features; of the others, the most telling ones are.
LEAST_TEXTS = 5
FEATURES = 2000
#: Strength of the penalty on the weights' sizes. It leaves out words that say little, which would
#: add up in long texts.
PENALTY = 1e-4
STEPS = 200
#: The labels at hand, from general to specific; the last one decides.
CATEGORIES = ("quality", "toxic")

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class Sample:
    """Which features each text has, row by row: ``columns`` of text i lie from ``rows[i]`` on."""

    rows: np.ndarray
    columns: np.ndarray
    width: int

    def take(self, chosen: np.ndarray) -> "Sample":
        sizes = np.diff(self.rows)
        return Sample(np.concatenate([[0], np.cumsum(sizes[chosen])]), self.columns[np.repeat(chosen, sizes)], self.width)

    def times(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.columns])])
        return total[self.rows[1:]] - total[self.rows[:-1]]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, np.repeat(values, np.diff(self.rows)), minlength=self.width)


def fit(sample: Sample, before: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the words, and of the earlier probabilities and the constant, by accelerated descent."""
    n, other = len(labels), np.column_stack([before, np.ones(len(labels))])
    having = sample.sums(np.ones(n))
    surplus = np.abs(sample.sums(labels - labels.mean())) / np.sqrt(np.maximum(having, 1))
    chosen = np.argsort(-surplus, kind="stable")[:FEATURES]
    number = np.full(sample.width, -1)
    number[chosen] = np.arange(len(chosen))
    kept = number[sample.columns] >= 0
    edges = np.concatenate([[0], np.cumsum(kept)])[sample.rows]
    small = Sample(edges, number[sample.columns[kept]], len(chosen))
    w, b = np.zeros(len(chosen)), np.zeros(other.shape[1])
    v, c, t = w, b, 1.0
    # The steepest curvature of the loss, by power iteration on the features.
    x, y = np.ones(len(chosen)), np.ones(other.shape[1])
    size = 1.0
    for _ in range(15):
        product = small.times(x) + other @ y
        x, y = small.sums(product) / n, other.T @ product / n
        size = max(float(np.sqrt(x @ x + y @ y)), 1e-9)
        x, y = x / size, y / size
    step = 4 / (1.1 * size)
    for _ in range(STEPS):
        error = _chance(small.times(v) + other @ c) - labels
        moved = v - step * small.sums(error) / n
        new_w, new_b = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0), c - step * other.T @ error / n
        new_t = (1 + np.sqrt(1 + 4 * t * t)) / 2
        v, c = new_w + (t - 1) / new_t * (new_w - w), new_b + (t - 1) / new_t * (new_b - b)
        w, b, t = new_w, new_b, new_t
    weights = np.zeros(sample.width)
    weights[chosen] = w
    return weights, b


@dataclass
class Chain:
    """``weights`` of words per category; ``others`` per category: of earlier ones, then the constant."""

    categories: list[str]
    weights: dict[str, np.ndarray]
    others: list[np.ndarray]

    def predict(self, text: str | None) -> list[float]:
        found = self.weights.keys() & words(text)
        scores = sum((self.weights[w] for w in found), np.zeros(len(self.categories)))
        chances: list[float] = []
        for score, other in zip(scores, self.others):
            chances.append(float(_chance(score + other @ [*chances, 1.0])))
        return chances


def train(texts: Sequence[str | None], labels: np.ndarray, folds: int = FOLDS) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """``labels``: a row per text and a column per category, 0, 1 or nan where unknown."""
    # Words are numbered as they come, so that the driver holds four bytes for each word of a text.
    numbers: dict[str, int] = {}
    found = [np.array([numbers.setdefault(w, len(numbers)) for w in words(t)], np.int32) for t in texts]
    counts = np.bincount(np.concatenate([np.zeros(0, np.int32), *found]), minlength=len(numbers))
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in numbers.items() if counts[n] >= LEAST_TEXTS))}
    place = np.full(len(numbers), -1, np.int64)
    for word, i in vocabulary.items():
        place[numbers[word]] = i
    del numbers
    rows = [np.sort(p[p >= 0]) for p in (place[f] for f in found)]
    sample = Sample(np.cumsum([0, *map(len, rows)]), np.concatenate([np.zeros(0, np.int64), *rows]), len(vocabulary))
    fold = np.arange(len(texts)) % folds
    before, weights, others = np.zeros((len(texts), 0)), [], []
    for label in labels.T:
        known = ~np.isnan(label)
        w, b = fit(sample.take(known), before[known], label[known]) if known.any() else (np.zeros(sample.width), np.zeros(before.shape[1] + 1))
        weights.append(w)
        others.append(b)
        unseen = np.zeros(len(texts))
        for k in range(folds):
            use, rest = known & (fold != k), fold == k
            if use.any():
                fw, fb = fit(sample.take(use), before[use], label[use])
                unseen[rest] = _chance(sample.take(rest).times(fw) + before[rest] @ fb[:-1] + fb[-1])
        before = np.column_stack([before, unseen])
    table = np.stack(weights, 1) if weights else np.zeros((0, 0))
    return {w: table[i] for w, i in vocabulary.items() if table[i].any()}, others


def learn(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES, texts: int = TRAINING_TEXTS) -> Chain:
    """A chain for the 0/1 columns ``categories`` of ``labels`` (by doc_id), null where unknown."""
    share = min(1.0, texts / max(1, labels.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000))
    chosen = labels.select("doc_id", *categories).where(place < share * 1_000_000)  # bounded, so it may be broadcast
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return Chain(list(categories), *train(rows["text"].tolist(), rows[list(categories)].to_numpy(np.float64)))


def toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``p_<category>`` per category and ``toxic``, the verdict of the last one.

    Columns of these names are replaced. A null text counts as one without words.
    """
    names = [f"p_{c}" for c in chain.categories]
    kept = [c for c in docs.columns if c not in names and c != "toxic"]
    fields = docs.select(*[F.col(f"`{c}`") for c in kept]).schema
    for name in names:
        fields = fields.add(name, "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = np.array([chain.predict(t.as_py()) for t in batch.column("text")]).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, chances.T)], names=[*kept, *names])

    scored = docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(score, fields)
    return scored.withColumn("toxic", F.col(names[-1]) >= threshold)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from those that ``labels`` covers."""
    docs = read_documents(spark, folder)
    return toxicity(docs.select("doc_id", "text"), learn(docs, read_labels(spark, folder))).drop("text")
