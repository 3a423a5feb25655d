"""The registered corpus queries, column by column, against plain Python over tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reportkit.llm import bpe, decontaminate, near_dup, rules, sharding, warc
from test_texts import _measure


@pytest.fixture(scope="module")
def documents(spark, odd):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def test_shards_hold_every_document_once(spark, odd, documents):
    found = sharding.document_shards(spark, odd)
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    rows = found.collect()
    raw = [(key, (text or "").encode()) for key, text in documents]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((key, len(data) + 8, zlib.crc32(data)) for key, data in raw)
    assert {r.law for r in rows} == {"rows"} and {r.grown_shard for r in rows} == {None}
    counts = Counter(r.shard for r in rows)
    assert set(counts) <= set(range(24)) and max(counts.values()) - min(counts[s] for s in range(24)) <= 1
    assert Counter((r.shard, r.slot) for r in rows) == Counter((s, i) for s, n in counts.items() for i in range(n))


def test_tokens_are_those_of_the_tokenizers_library(spark, odd, documents):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    sha = lambda data: hashlib.sha256(data).hexdigest()
    wanted = Counter()
    for key, text in documents:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        wanted[key, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(tokenizer.decode(ids, skip_special_tokens=False).encode())] += 1
    found = bpe.document_tokens(spark, odd)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert Counter(map(tuple, found.collect())) == wanted


def test_near_duplicates_are_those_of_all_pairs(spark, odd, documents):
    sets = []
    for _, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, first in enumerate(sets):
        for b, second in enumerate(sets[:a]):
            if first and 4 * min(len(first), len(second)) >= 3 * max(len(first), len(second)) and group[a] != group[b]:
                if 100 * len(first & second) >= 75 * len(first | second):
                    group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min(documents[i][0] for i, other in enumerate(group) if other == g) for g in set(group)}
    wanted = Counter((documents[i][0], len(sets[i]), smallest[g], documents[i][0] == smallest[g]) for i, g in enumerate(group))
    found = near_dup.document_groups(spark, odd)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert Counter(map(tuple, found.collect())) == wanted


def test_ledger_measures_and_judges_by_the_base_rules(spark, odd, documents):
    wanted = Counter()
    for key, text in documents:
        m = _measure(text)
        failed = m["n_words"] < 50 or 100 * m["n_repeat_words"] > 50 * m["n_words"]
        wanted[key, *(m[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), failed] += 1
    rows = rules.quality_ledger(spark, odd).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows) == wanted
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


def test_captures_tell_payloads_and_revisits(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()]
    last = {}
    for key, data in pages:
        last[data] = max(key, last.get(data, key))
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    wanted = Counter((key, len(data), digest(data), *(("response", None) if key == last[data] else ("revisit", last[data]))) for key, data in pages)
    rows = warc.page_captures(spark, odd).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows) == wanted


def test_leaks_without_edits_are_the_items_that_texts_contain(spark, odd, documents):
    plain = lambda text: re.sub("[ \t\n\v\f\r]+", " ", (text or "").lower())
    items = {(r.item_id, plain(r.text)) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect() if plain(r.text).strip()}
    wanted = {(key, item) for key, text in documents for item, words in items if words in plain(text)}
    found = {(r.doc_id, r.item_id) for r in decontaminate.document_leaks(spark, odd).filter("edits = 0").collect()}
    assert found == wanted
