"""Draw documents that read like a target collection: importance resampling over hashed word runs.

Every run of words falls into one of a fixed number of buckets by its CRC-32. A bucket's gain is the
log-ratio of its share in the target to its share in the documents; a document's weight is the mean
gain of its runs. Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement, each in proportion to its importance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.columns import with_text_struct
from reportkit.llm.text import slices, word_lists
from reportkit.operators.summaries import number_rows

#: Features are runs of one up to so many words.
RUN_WORDS = 1
BUCKETS = 10_000
#: Only documents with so many words are drawn, and this percentage of them.
LEAST_WORDS, PERCENT = 20, 10
SEED = 2024

#: Lower-cases A-Z and blanks every ASCII byte but letters and digits; bytes of other characters stay.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def run_hashes(text: bytes, run_words: int) -> Iterator[list[int]]:
    """CRC-32 of every run of 1 to `run_words` words joined by a space, in lists of bounded length.

    A run's hash continues that of the run one word shorter, so no run is ever put together.
    """
    carried: list[bytes] = []
    for words in word_lists(text.translate(_PLAIN)):
        old = len(carried)
        words = carried + words
        hashes = list(map(crc32, words))
        yield hashes[old:]
        for size in range(2, run_words + 1):
            hashes = [crc32(word, crc32(b" ", seed)) for seed, word in zip(hashes, words[size - 1:])]
            yield hashes[max(0, old - size + 1):]  # runs that end in the carried words were counted before
        carried = words[max(0, len(words) - run_words + 1):] if run_words > 1 else []


def _as_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text or b"" for text in texts.cast(pa.large_binary()).to_pylist())


def bucket_counts(texts: DataFrame, text: str = "text", run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all rows fall into each bucket.

    Each task adds its counts up and passes on one row for each bucket, so what is shuffled and
    returned depends on the number of buckets, not on the texts.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches, text):
            for document in _as_bytes(part[text]):
                for hashes in run_hashes(document, run_words):
                    seen = Counter(hashes)
                    keys = np.fromiter(seen.keys(), np.int64, len(seen)) % buckets
                    np.add.at(total, keys, np.fromiter(seen.values(), np.int64, len(seen)))
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    rows = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(buckets, np.int64)
    for row in rows:
        found[row.bucket] = row.n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log-ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1,000 times a standard Gumbel value, rounded down, that depends on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text", run_words: int = RUN_WORDS,
             buckets: int = BUCKETS, least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Rank the documents drawn to resemble `target`.

    Returns one row per row of `docs`: `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank`.
    `percent` of the documents with at least `least_words` words are drawn, and `rank` numbers them
    from the highest score, ties by `doc_id`; it is null for the others. Null and empty texts have no
    features and weigh 0. Repeated rows are ranked each for itself; rows without a `doc_id` share
    one noise value. With an empty target all gains follow from the smoothing alone.
    """
    gains = bucket_gains(bucket_counts(docs, text, run_words, buckets), bucket_counts(target, target_text, run_words, buckets))

    def weigh(texts: pa.Array) -> dict[str, object]:
        words, features, weights = (np.zeros(len(texts), np.int64) for _ in range(3))
        for row, document in enumerate(_as_bytes(texts)):
            total = 0
            for number, hashes in enumerate(run_hashes(document, run_words)):
                words[row] += len(hashes) if number % run_words == 0 else 0
                features[row] += len(hashes)
                total += int(gains[np.array(hashes, np.int64) % buckets].sum())
            weights[row] = total // max(1, int(features[row]))
        return {"n_words": words, "n_features": features, "weight": weights}

    weighed = with_text_struct(docs, text, "found", "n_words long, n_features long, weight long", weigh, ["doc_id"])
    scored = weighed.select("doc_id", "found.*").withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    enough = F.col("n_words") >= least_words
    ranked = number_rows(scored, [(~enough).alias("short"), F.col("score").desc(), F.col("doc_id")], "rank")
    drawn = ranked.agg(F.floor(F.count_if(enough) * percent / 100).alias("drawn"))
    return ranked.crossJoin(F.broadcast(drawn)).select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(enough & (F.col("rank") <= F.col("drawn")), F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tenth of the documents that resembles the benchmark most, drawn with noise."""
    found = resample(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
