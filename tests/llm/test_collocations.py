"""Collocations and double-array tries against plain Python counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reportkit.llm import collocations
from reportkit.llm.tries import build_trie


def _plain(docs: list[tuple[str | None, str | None]], least: int, best: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in f.items() if n >= least and len(phrase) > 1}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        kept = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in frequent.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, rank, p.decode(), -a, l, r, total, -s) for rank, (s, a, p, l, r) in enumerate(sorted(kept)[:best], 1)]
    return sorted(rows)


def _texts() -> list[tuple[str | None, str | None]]:
    draw = random.Random(3)
    phrases = ["New York", "new york city", "in the middle of", "é 中文", "the", "of", "a|b", "x\x00y", "New\t York", "york. City", "the,of", "\x0bof"]
    docs = [(draw.choice(["en", "en", "en-x", None, ""]), " ".join(draw.choice(phrases) for _ in range(draw.randrange(40)))) for _ in range(300)]
    return [*docs, docs[0], ("en", None), (None, ""), ("rare", "just once"), ("en", "go " * 500)]


@pytest.mark.parametrize(("best", "trie_bytes", "held"), [(2000, 1 << 24, 1 << 20), (7, 1 << 24, 20), (2000, 0, 1 << 20)])
def test_collocations_equal_plain_counts(spark, monkeypatch, best, trie_bytes, held):
    monkeypatch.setattr(collocations, "TRIE_BYTES", trie_bytes)
    monkeypatch.setattr(collocations, "HELD", held)
    docs = _texts()
    rows = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    found = collocations.collocations(rows, best=best)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _plain(docs, 30, best)


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_query_equals_plain_counts(spark, sf0001):
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, collocations.language_collocations(spark, sf0001).collect())) == _plain(docs, 30, 2000)


def test_tries_know_their_phrases_and_no_others():
    draw = random.Random(1)
    word = lambda letters: bytes(draw.choice(letters) for _ in range(draw.randint(1, 6)))
    for letters in (b"ab", bytes(range(256))):
        phrases = sorted({word(letters) for _ in range(3000)})
        trie = build_trie(phrases)
        for asked in [*phrases, *(word(letters) for _ in range(3000))]:
            state = np.zeros(1, np.int64)
            for byte in asked:
                state = trie.step(state, np.array([byte])) if state[0] >= 0 else state
            number = trie.phrase[state[0]] if state[0] >= 0 else -1
            assert (phrases[number] == asked) if number >= 0 else (asked not in phrases)
    assert build_trie([]).phrase.max() == -1
