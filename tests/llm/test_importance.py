"""Importance resampling against a plain Python statement of the same draw."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from reportkit.llm import importance
from reportkit.llm.text import word_lists


def _features(text: str | None, run_words: int) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % importance.BUCKETS for run in runs]


def _draw(docs: list[tuple[int, str | None]], target: list[str | None], run_words: int) -> dict[int, tuple]:
    source = {key: _features(text, run_words) for key, text in docs}
    s = Counter(b for _, buckets in source.values() for b in buckets)
    t = Counter(b for text in target for b in _features(text, run_words)[1])
    size = importance.BUCKETS
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size))))
    rows = {}
    for key, (words, buckets) in source.items():
        weight = sum(map(gain, buckets)) // max(1, len(buckets))
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = (words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((key for key in rows if rows[key][0] >= 20), key=lambda key: (-rows[key][3], key))
    ranks = {key: i for i, key in enumerate(able[: 10 * len(able) // 100], 1)}
    return {key: (*row, ranks.get(key)) for key, row in rows.items()}


@pytest.mark.parametrize("run_words", [1, 3])
def test_draw_equals_a_plain_one(spark, run_words):
    texts = [None, "", "...", "One", "É é 中文 x1-y2", *(" ".join(f"W{i * k % 97}" for k in range(i)) + "\tend." for i in range(5, 90))]
    docs, target = list(enumerate(texts)), [None, "", "w1 w2 w3 w5 w8 w13 w21", "w4 W4"]
    found = importance.resample(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                spark.createDataFrame([(t,) for t in target], "text string"), run_words=run_words)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _draw(docs, target, run_words)


def test_query_equals_a_plain_draw(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("text").collect()]
    found = importance.benchmark_like_documents(spark, sf0001)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == {key: row[1:] for key, row in _draw(docs, target, 1).items()}


def test_odd_rows_stay(spark):
    rows = [(1, "a " * 30, 5), (1, "a " * 30, 5), (None, "b " * 30, 6), (None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    nothing = spark.createDataFrame([], "text string")
    found = importance.resample(docs, nothing, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3] and len(found) == 4
    assert importance.resample(docs.limit(0), nothing).count() == 0


def test_stretches_of_a_long_text_hold_its_words():
    text = b"z" * 30 + b" a  bb ccc " + b"d" * 50 + b"  e f" + b" " * 40 + b"g" * 20
    for limit in range(1, 130):
        assert [word for words in word_lists(text, limit) for word in words] == text.split()
    long = b"one two three four five six seven " * 3
    whole = sorted(h for part in importance.run_hashes(long, 3) for h in part)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(importance, "word_lists", lambda text: word_lists(text, 9))
        assert sorted(h for part in importance.run_hashes(long, 3) for h in part) == whole
