"""Texts longer than one step's share: what is found in their stretches equals what the whole text holds."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reportkit.llm import decontaminate, quality, toxicity
from reportkit.llm.text import SLICE_BYTES, ngram_hashes, characters, plain_characters, split_words, stretches, windows


@pytest.fixture(scope="module")
def long_text() -> str:
    """Random words from a small made-up vocabulary, in several scripts, with odd gaps."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdÉé中😀") for _ in range(draw.randrange(1, 6))) for _ in range(25)]
    return "".join(draw.choice(words) + draw.choice([" ", " ", "\n", " \t  "]) for _ in range(220_000))


def test_stretches_cut_between_words_only(long_text):
    texts = pa.array(["", long_text[:3000], None, "x" * 500, "a b", " " * 300 + "end"])
    for limit in (7, 100, 1000):
        joined = [b""] * len(texts)
        for part, rows in stretches(texts, limit):
            for text, row in zip(part.cast(pa.large_binary()).to_pylist(), rows):
                assert not joined[row] or re.match(rb"[^\t-\r ]", text) and re.search(rb"[\t-\r ]$", joined[row])
                joined[row] += text or b""
        assert joined == [(t or "").encode() for t in texts.to_pylist()]


def test_every_run_lies_in_one_window():
    offsets = np.array([0, 0, 5, 47, 50, 91, 91])
    wanted = Counter((row, at) for row, (a, b) in enumerate(zip(offsets, offsets[1:])) for at in range(a, b - 2))
    found = Counter((row, at) for bounds, rows in windows(offsets, 2, 10)
                    for row, a, b in zip(rows, bounds, bounds[1:]) for at in range(a, b - 2))
    assert found == wanted


def test_characters_of_long_texts(long_text):
    texts = ["a  b", long_text, None, "End"]
    assert len(long_text.encode()) > 2 * SLICE_BYTES
    codes, offsets = characters(pa.array(texts))
    text = lambda i: codes[offsets[i] : offsets[i + 1]].tobytes().decode("utf-32-le")
    assert [text(i) for i in range(4)] == [t or "" for t in texts]
    codes, offsets = plain_characters(pa.array(texts), collapse=True)
    assert [text(i) for i in range(4)] == [re.sub(r"\s+", " ", (t or "").lower()) for t in texts]


def test_quality_score_equals_a_plain_average(long_text):
    model = quality.QualityModel(np.random.default_rng(2).normal(size=quality.BUCKETS), 0.1)
    texts = ["one two three one two three one", long_text, "", None, "ab"]
    for text, score in zip(texts, model.score(pa.array(texts))["score"]):
        text = text or ""
        words = [w.decode() for w in text.encode().split()]
        runs = Counter(zip(words, words[1:], words[2:]))
        total = model.weights[1] * (again := 8 * (sum(runs.values()) - len(runs)))
        count = again + len(words)
        for word, times in Counter(words).items():
            total += times * model.weights[int(split_words(pa.array([word])).hashes()[0]) % quality.BUCKETS]
        for size in quality.NGRAM_SIZES:
            for gram, times in Counter(text[i : i + size] for i in range(len(text) - size + 1)).items():
                total += times * model.weights[int(ngram_hashes(*characters(pa.array([gram])), size)[0][0]) % quality.BUCKETS]
                count += times
        assert score == pytest.approx(1 / (1 + np.exp(-model.bias - total / max(1, count))), abs=1e-9)


def test_toxicity_score_counts_each_known_ngram_once(long_text):
    lower = re.sub(r"\s", " ", long_text.lower())
    grams = sorted({lower[i : i + size] for size in toxicity.NGRAM_SIZES for i in range(0, len(lower) - 9, 9001)} | {"zzzz", "qqqqq"})
    hashes = np.array([ngram_hashes(*plain_characters(pa.array([g])), len(g))[0][0] for g in grams], np.uint64)
    order, weights = np.argsort(hashes), np.random.default_rng(4).normal(size=len(grams)) / 20
    model = toxicity.ToxicityModel(hashes[order], weights[order], -0.2)
    texts = [long_text, None, "a zzzz and ZZZZ", long_text[:5000]]
    for text, score in zip(texts, model.score(pa.array(texts))["score"]):
        seen = re.sub(r"\s", " ", (text or "").lower())
        assert score == pytest.approx(1 / (1 + np.exp(0.2 - sum(w for g, w in zip(grams, weights) if g in seen))), abs=1e-9)


def test_items_are_found_across_windows(long_text):
    item = "the quick brown fox jumps over the lazy dog near the old river bank"
    edited = item.replace("quick", "quack").replace("river", "rivr")
    filler = re.sub(r"\s+", " ", long_text)
    texts = [filler[: SLICE_BYTES - cut] + " " + edited + " " + filler[SLICE_BYTES : SLICE_BYTES + 90_000] for cut in (0, 30, 69)]
    leaks = decontaminate.ItemIndex(pa.array(["nothing like it in any of these texts", item, "42 km"])).find(pa.array([*texts, "it is 42 km", item]))
    assert list(zip(leaks.rows, leaks.items, leaks.edits)) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 2, 0), (4, 1, 0)]
