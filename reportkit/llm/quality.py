"""Quality classifier on subword embeddings.

A text is the average of the vectors of its words and character n-grams; a softmax layer turns
the average into class probabilities. Vectors are found by hashing, so there is no vocabulary,
and all of them are learned together with the softmax layer by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.columns import with_text_struct
from reportkit.llm.labelled import held_out, training_texts
from reportkit.llm.text import character_ngrams, characters, mix, powers, word_hashes

BUCKETS = 1 << 16
DIMENSIONS = 8
NGRAM_SIZES = (2, 3, 4)
#: Labelled texts used for training at most; bounds the driver's memory and the training time.
TRAINING_ROWS = 4000
#: A document counts as good from this score on.
GOOD_FROM = 0.3


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | int]]:
    """Bucket of each feature, the text it belongs to, and how often it counts; a long text's come in several parts.

    Features are words, character n-grams, and, under a hash of their own, runs of three words
    that occurred in the text before: boilerplate repeats whole runs, prose does not.
    """
    hashes, owner = word_hashes(texts)
    yield _bucket(hashes), owner, 1
    at = np.flatnonzero(owner[2:] == owner[:-2])
    runs = mix(sum(hashes[at + k] * factor for k, factor in enumerate(powers(3)))) ^ mix(owner[at].astype(np.uint64))
    _, first = np.unique(runs, return_index=True)
    again = np.bincount(owner[at], minlength=len(texts)) - np.bincount(owner[at[first]], minlength=len(texts))
    # as many as a run has other features, so that repetition weighs as much as wording
    yield np.full(len(texts), 1, np.int32), np.arange(len(texts)), again * 8
    for hashes, owner in character_ngrams(*characters(texts), NGRAM_SIZES):
        yield _bucket(hashes), owner, 1


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class QualityModel:
    """The vectors and the softmax layer, multiplied out: one number for each bucket, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Probability that a text is good; a text without features gets the bias alone."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, owners, times in features(texts):
            total += np.bincount(owners, self.weights[buckets] * times, len(texts))
            count += np.bincount(owners, np.broadcast_to(times, len(owners)), len(texts))
        count = np.maximum(1, count)
        return {"score": 1 / (1 + np.exp(-np.clip(self.bias + total / count, -30, 30)))}


def _counted(texts: pa.Array) -> dict[str, list]:
    """Each text's distinct buckets and their shares of its features, packed as bytes."""
    found = []
    for buckets, owners, times in features(texts):
        keys, where = np.unique(owners.astype(np.int64) * BUCKETS + buckets, return_inverse=True)
        found.append((keys, np.bincount(where, np.broadcast_to(times, len(where)), len(keys))))
    keys, times = (np.concatenate(x) for x in zip(*found))
    keys, where = np.unique(keys[times > 0], return_inverse=True)
    times = np.bincount(where, times[times > 0], len(keys))
    cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)
    ids, times = (keys % BUCKETS).astype(np.uint16), times.astype(np.float32)
    return {"ids": [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
            "shares": [(times[a:b] / max(1.0, times[a:b].sum())).astype(np.float32).tobytes() for a, b in zip(cuts, cuts[1:])]}


def fit(texts: DataFrame, epochs: int = 12, batch: int = 32, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Train on `text, label` rows, whose number the caller has bounded.

    The features are counted on the executors; the driver gets buckets and shares only. Without
    rows of both classes the model answers with the share of good rows.
    """
    rows = with_text_struct(texts, "text", "seen", "ids binary, shares binary", _counted, ["label"]).select("label", "seen.*").collect()
    rows.sort(key=lambda r: (bytes(r["ids"]), r["label"]))  # the same order in every run
    labels = np.array([r["label"] for r in rows], float)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(BUCKETS), bias)
    ids = [np.frombuffer(r["ids"], np.uint16) for r in rows]
    shares = [np.frombuffer(r["shares"], np.float32) for r in rows]
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer, biases = np.zeros((DIMENSIONS, 2)), np.array([0.0, bias])
    steps = np.full(BUCKETS, 1e-8)
    layer_steps = 1e-8
    for _ in range(epochs):
        for some in np.array_split(random.permutation(len(rows)), max(1, len(rows) // batch)):
            at, share = np.concatenate([ids[i] for i in some]), np.concatenate([shares[i] for i in some])
            row = np.repeat(np.arange(len(some)), [len(ids[i]) for i in some])
            means = np.stack([np.bincount(row, share * vectors[at, k], len(some)) for k in range(DIMENSIONS)], 1)
            out = means @ layer + biases
            out = np.exp(out - out.max(1, keepdims=True))
            error = out / out.sum(1, keepdims=True) - np.stack([1 - labels[some], labels[some]], 1)
            back = error @ layer.T
            slope = means.T @ error / len(some)
            # each bucket's step shrinks with the slopes it has seen, so rare buckets learn too
            used, where = np.unique(at, return_inverse=True)
            moves = np.stack([np.bincount(where, share * back[row, k], len(used)) for k in range(DIMENSIONS)], 1)
            steps[used] += (moves**2).mean(1)
            vectors[used] -= rate * moves / np.sqrt(steps[used])[:, None] * 0.2
            layer_steps += (slope**2).mean()
            layer -= rate * slope / np.sqrt(layer_steps)
            biases -= 0.1 * rate * error.mean(0)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(biases[1] - biases[0]))


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None,
                    name: str = "quality") -> DataFrame:
    """`docs` with a struct `name` that holds the score of each whole text (null and empty ones too)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_struct(docs, text, name, "score double", lambda texts: shared.value.score(texts), keep)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for quality with a model trained on the labelled ones.

    Columns: `doc_id`, `held_out` (its label took no part in training), `score` from 0 to 1, and
    `predicted`, which is 1 from a score of 0.3 on.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit(training_texts(docs, labels, "quality", TRAINING_ROWS))
    rows = score_documents(docs, model, keep=["doc_id"])
    score = F.col("quality.score")
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
                       (score >= GOOD_FROM).cast("int").alias("predicted"))
