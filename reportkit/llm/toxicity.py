"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios.

A feature is whether an n-gram occurs in a text at all, so one insult counts as much in a long
text as in a short one. Each feature is scaled by how much likelier the n-gram is in toxic
texts; a logistic regression on the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.columns import free_name, with_text_struct
from reportkit.llm.labelled import held_out, training_texts
from reportkit.llm.text import character_ngrams, mix, plain_characters, slices

NGRAM_SIZES = (4, 5, 6)
#: Labelled texts used for training at most, and n-grams that the model keeps.
TRAINING_ROWS = 8000
KEPT_NGRAMS = 4096
#: A document counts as toxic from this score on.
TOXIC_FROM = 0.5


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all character n-grams, Latin letters in lower case and white space alike, and their texts, in parts."""
    return character_ngrams(*plain_characters(texts), NGRAM_SIZES)


def distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text, each once, and their texts."""
    def once(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first = np.unique(hashes ^ mix(owners.astype(np.uint64)), return_index=True)
        return hashes[first], owners[first]

    hashes, owners = zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *(once(*part) for part in ngrams(texts)))
    return once(np.concatenate(hashes), np.concatenate(owners))


@dataclass
class ToxicityModel:
    """Sorted n-gram hashes, the weight of each, and a bias."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.sieve = np.zeros(1 << 16, bool)
        self.sieve[(self.hashes & np.uint64(0xFFFF)).astype(np.int64)] = True

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The texts and the model's n-grams in them, each pair once."""
        pairs = [np.zeros(0, np.int64)]
        for hashes, owners in ngrams(texts):
            maybe = np.flatnonzero(self.sieve[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), max(0, len(self.hashes) - 1))
            real = self.hashes[place] == hashes[maybe] if len(self.hashes) else np.zeros(len(maybe), bool)
            pairs.append(np.unique(owners[maybe[real]] * np.int64(len(self.hashes) or 1) + place[real]))
        pairs = np.unique(np.concatenate(pairs))
        return pairs // (len(self.hashes) or 1), pairs % (len(self.hashes) or 1)

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Probability that a text is toxic; a text without known n-grams gets the bias alone."""
        owners, places = self.present(texts)
        total = self.bias + np.bincount(owners, self.weights[places], len(texts))
        return {"score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))}


#: N-grams that a counting task holds before it adds up those that are equal.
_HELD_NGRAMS = 2_000_000


def _add_up(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes and the sums of their counts (one row for clean texts, one for toxic ones)."""
    found, where = np.unique(np.concatenate(hashes), return_inverse=True)
    every = np.concatenate(counts, axis=1)
    return found, np.stack([np.bincount(where, row, len(found)).astype(np.int32) for row in every])


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each n-gram, by label, over one partition."""
    hashes, counts = [], []
    for part in slices(batches, "text"):
        found, owners = distinct_ngrams(part["text"])
        toxic = part["label"].to_numpy(zero_copy_only=False)[owners] == 1
        found, summed = _add_up([found], [np.stack([~toxic, toxic])])
        hashes.append(found)
        counts.append(summed)
        if sum(map(len, hashes)) > _HELD_NGRAMS:
            found, summed = _add_up(hashes, counts)
            if len(found) > _HELD_NGRAMS // 2:
                yield _counted_batch(found, summed)
                hashes, counts = [], []
            else:
                hashes, counts = [found], [summed]
    if hashes:
        yield _counted_batch(*_add_up(hashes, counts))


def _counted_batch(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), *(pa.array(counts[label].astype(np.int64)) for label in (1, 0))], names=["ngram", "toxic", "clean"])


def fit(texts: DataFrame, kept: int = KEPT_NGRAMS) -> ToxicityModel:
    """Train on `text, label` rows, whose number the caller has bounded.

    Spark counts the documents with each n-gram; the `kept` n-grams whose shares among toxic and
    clean documents differ most surely go on. Without rows of both classes the model answers
    with the share of toxic rows.
    """
    n_clean, n_toxic = 0, 0
    for row in texts.groupBy("label").count().collect():
        n_clean, n_toxic = (n_clean, n_toxic + row["count"]) if row["label"] == 1 else (n_clean + row["count"], n_toxic)
    bias = float(np.log((n_toxic + 0.5) / (n_clean + 0.5)))
    if not n_clean or not n_toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias)
    counts = (texts.mapInArrow(_count_ngrams, "ngram long, toxic long, clean long")
              .groupBy("ngram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = (F.col("toxic") + F.col("clean")) / F.lit(float(n_clean + n_toxic))
    surely = F.abs(F.col("toxic") / n_toxic - F.col("clean") / n_clean) / F.sqrt(
        (share * (1 - share) + 1e-9) * (1 / n_toxic + 1 / n_clean))
    best = (counts.filter(F.col("toxic") + F.col("clean") >= 3)
            .orderBy(surely.desc(), "ngram").limit(kept).collect())
    best.sort(key=lambda r: r["ngram"] % (1 << 64))
    hashes = np.array([r["ngram"] for r in best], np.int64).view(np.uint64)
    toxic, clean = (np.array([r[k] for r in best], float) for k in ("toxic", "clean"))
    ratios = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))

    model = ToxicityModel(hashes, ratios, bias)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def present(part: pa.Array) -> dict[str, list]:
        owners, places = shared.value.present(part)
        cuts = np.searchsorted(owners, np.arange(len(part) + 1))
        return {"places": [places[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]}

    rows = with_text_struct(texts, "text", "seen", "places binary", present, ["label"]).select("label", "seen.places").collect()
    rows.sort(key=lambda r: (bytes(r["places"]), r["label"]))
    return ToxicityModel(hashes, *_regress([np.frombuffer(r["places"], np.int32) for r in rows],
                                           np.array([r["label"] == 1 for r in rows], float), ratios, bias))


def _regress(places: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, bias: float,
             rounds: int = 300, rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent with momentum and per-weight steps; weights in n-gram units."""
    at = np.concatenate(places) if places else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(places)), [len(p) for p in places])
    weights, first, second = (np.zeros(len(ratios) + 1) for _ in range(3))
    for t in range(1, rounds + 1):
        scaled = weights[:-1] * ratios
        out = 1 / (1 + np.exp(-np.clip(bias + weights[-1] + np.bincount(row, scaled[at], len(places)), -30, 30)))
        error = (out - labels) / len(labels)
        slope = np.append(np.bincount(at, error[row], len(ratios)) * ratios + decay * weights[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return weights[:-1] * ratios, bias + float(weights[-1])


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None,
                    name: str = "toxicity") -> DataFrame:
    """`docs` with a struct `name` that holds the score of each whole text (null and empty ones too)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_struct(docs, text, name, "score double", lambda texts: shared.value.score(texts), keep)


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` that a model trained on their labels scores below 0.5, with their columns unchanged."""
    model = fit(training_texts(docs, labels, "toxic", TRAINING_ROWS, text))
    name = free_name(docs, "toxicity")
    return score_documents(docs, model, text, name=name).filter(F.col(name)["score"] < TOXIC_FROM).drop(name)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labelled ones.

    Columns: `doc_id`, `held_out` (its label took no part in training), `score` from 0 to 1, and
    `predicted`, which is 1 from a score of 0.5 on.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit(training_texts(docs, labels, "toxic", TRAINING_ROWS))
    rows = score_documents(docs, model, keep=["doc_id"])
    score = F.col("toxicity.score")
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
                       (score >= TOXIC_FROM).cast("int").alias("predicted"))
