"""Document quality from random-indexing word vectors and a small network.

Every common token has a sparse random index vector; a token's word vector is
the sum of its neighbours' index vectors over the training texts.  A document
is the mean of its tokens' word vectors.  A two-layer network maps that to a
score, whose temperature is fitted on texts the network did not train on, so
that scores are probabilities.
"""

from __future__ import annotations

import operator
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.language import held_out
from gustline.llm.mixing import uniform
from gustline.llm.tables import documents, read_table, written

# A word, or a run of marks.
TOKEN = re.compile(r"\w+|[^\w\s]+")
# Tokens that stand for what a text does: repeat the last token, or hold a
# rare token of some shape.
AGAIN, CAPITALS, TITLE, LOWER, OTHER = range(5)
SHAPES = 5


class Vocabulary(dict):
    """Token numbers; a rare token has the number of its shape."""

    def __missing__(self, token: str) -> int:
        if token.isupper() and len(token) > 1:
            return CAPITALS
        return TITLE if token.istitle() else LOWER if token.islower() else OTHER


class QualityModel(NamedTuple):
    vocabulary: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def _numbers(tokens: list[str], vocabulary: Vocabulary) -> np.ndarray:
    return np.fromiter(map(vocabulary.__getitem__, tokens), np.int64, len(tokens))


def _pooled(tokens: list[str], numbers: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if not tokens:
        return np.zeros(vectors.shape[1])
    counts = np.bincount(numbers, minlength=0)
    present = np.flatnonzero(counts)
    again = sum(map(operator.eq, tokens, tokens[1:]))
    return (counts[present] @ vectors[present] + again * vectors[AGAIN]) / len(tokens)


def word_vectors(texts: list[np.ndarray], size: int, dimensions: int, reach: int = 2,
                 seed: int = 0) -> np.ndarray:
    """Unit vectors: each token's index vector and its neighbours', summed."""
    random = np.random.default_rng(seed)
    index = (random.integers(0, 2, (size, dimensions)) * 2 - 1) * (
        random.random((size, dimensions)) < 0.15).astype(float)
    joined = np.concatenate([np.concatenate([t, np.full(reach, -1)]) for t in texts])
    vectors = np.zeros((size, dimensions))
    for gap in range(1, reach + 1):
        a, b = joined[:-gap], joined[gap:]
        both = (a >= 0) & (b >= 0)
        a, b = a[both], b[both]
        for d in range(dimensions):
            vectors[:, d] += (np.bincount(a, index[b, d], size) + np.bincount(b, index[a, d], size))
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = index / np.linalg.norm(index, axis=1, keepdims=True).clip(1) + vectors / length.clip(1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)


def _logits(layers: tuple[np.ndarray, ...], inputs: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = layers
    return np.tanh(inputs @ w1 + b1) @ w2 + b2


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _train(inputs: np.ndarray, good: np.ndarray, hidden: int = 24, steps: int = 600,
           rate: float = 0.01, decay: float = 1e-3, seed: int = 0) -> tuple[np.ndarray, ...]:
    """Two layers fitted by Adam on the mean log loss."""
    random = np.random.default_rng(seed)
    layers = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden)),
              np.zeros(hidden), random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    mean, square = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for step in range(1, steps + 1):
        inner = np.tanh(inputs @ layers[0] + layers[1])
        error = (_probability(inner @ layers[2] + layers[3]) - good) / len(good)
        back = np.outer(error, layers[2]) * (1 - inner ** 2)
        slopes = [inputs.T @ back + decay * layers[0], back.sum(0),
                  inner.T @ error + decay * layers[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (
                np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit_quality(texts: list[str], good: list[int], vocabulary: int = 10_000,
                dimensions: int = 64) -> QualityModel | None:
    """A model from texts and their labels (1 good, 0 not); none if the labels
    are all alike, which leaves nothing to tell apart."""
    if len(set(good)) < 2:
        return None
    tokens = [TOKEN.findall(t) for t in texts]
    common = Counter(t for some in tokens for t in some).most_common(vocabulary)
    numbers = Vocabulary({t: i for i, (t, n) in enumerate(common, SHAPES) if n > 1})
    texts_as_numbers = [_numbers(t, numbers) for t in tokens]
    vectors = word_vectors(texts_as_numbers, len(numbers) + SHAPES, dimensions)
    inputs = np.array([_pooled(t, n, vectors) for t, n in zip(tokens, texts_as_numbers)])
    labels = np.array(good, float)
    centre, scale = inputs.mean(0), inputs.std(0) + 1e-6
    inputs = (inputs - centre) / scale
    apart = np.arange(len(labels)) % 5 == 0
    layers = _train(inputs[~apart], labels[~apart])
    logits = _logits(layers, inputs[apart])
    temperatures = np.geomspace(0.25, 8, 60)
    losses = [-np.mean(np.log(np.where(labels[apart] == 1, p, 1 - p).clip(1e-12)))
              for p in (_probability(logits / t) for t in temperatures)]
    return QualityModel(dict(numbers), vectors, centre, scale, layers,
                        float(temperatures[int(np.argmin(losses))]))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 4000, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "quality"
                    ) -> tuple[list[str], list[int]]:
    """The texts and labels of about ``most`` labelled documents, chosen by a
    hash of their ids.  Null labels and texts are left out."""
    labels = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).alias("good")).dropna()
    chance = most / max(1, labels.count())
    chosen = written(labels.where(uniform(2, F.col("labelled_id")) < chance), "label-sample")
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(chosen, F.col("id") == F.col("labelled_id")).dropna(subset=["text"])
            .select("id", "text", "good").collect())
    rows.sort(key=lambda r: r["id"])
    return [r["text"] for r in rows], [int(r["good"]) for r in rows]


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, score)`` per row of ``docs``: the probability of a good text.
    Null and empty texts score as texts without tokens; without a model every
    score is 0.5.  Other columns are ignored."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if model is None:
        return source.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        model = shared.value
        vocabulary = Vocabulary(model.vocabulary)
        for batch in batches:
            inputs = np.zeros((batch.num_rows, model.vectors.shape[1]))
            for i, text in enumerate(batch.column(1)):
                tokens = TOKEN.findall(text.as_py() or "")
                inputs[i] = _pooled(tokens, _numbers(tokens, vocabulary), model.vectors)
            logits = _logits(model.layers, (inputs - model.centre) / model.scale)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_probability(logits / model.temperature))],
                ["id", "score"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scored, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs, labels = documents(spark, base_dir), read_table(spark, base_dir, "labels")
    scores = score_quality(docs, fit_quality(*labelled_sample(docs, labels.where(~held_out()))))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
