"""Classifiers on held-out labels, shards, archives, token files, tool calls and the pipeline."""

from __future__ import annotations

import gzip
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reportkit.llm import quality, sharding, token_files, tool_calls, toxicity, warc


@pytest.mark.parametrize(("job", "label", "least"), [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.93)])
def test_held_out_documents_are_told_apart(spark, sf001, job, label, least):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = job(spark, sf001).join(labels, "doc_id").filter("held_out").collect()
    assert len(rows) > 40
    assert sum(r.predicted == r[label] for r in rows) / len(rows) >= least


def test_classifiers_score_empty_texts_and_train_without_labels(spark):
    texts = spark.createDataFrame([], "text string, label int")
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "some words")], "doc_id long, text string")
    for package, name in ((quality, "quality"), (toxicity, "toxicity")):
        scores = [r[name].score for r in package.score_documents(docs, package.fit(texts)).collect()]
        assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, f"g{i % 60}" if i < 180 else "hot" if i < 500 else None) for i in range(1003)] + [(1, "g1")]
    found = sharding.balanced_shards(spark.createDataFrame(rows, "id long, topic string"), "topic", shards=6).collect()
    assert Counter((r.id, r.topic) for r in found) == Counter(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [167, 167, 167, 167, 168, 168]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    spread = defaultdict(set)
    for r in found:
        spread[r.topic].add(r.shard)
    assert sum(len(s) > 1 for g, s in spread.items() if g and g != "hot") <= 6
    assert sharding.balanced_shards(spark.createDataFrame([], "id long, topic string"), "topic").count() == 0


def test_archives_return_what_was_written(spark, scratch):
    pages = [(1, "http://a.org/x", "same\r\n\r\nWARC/1.1\r\n"), (5, "https://www.a.org/x#top", "same\r\n\r\nWARC/1.1\r\n"),
             (2, None, None), (3, "http://b.org", ""), (None, "http://[bad", "é")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    rows = warc.capture_history(spark, f"{scratch}/warc").collect()
    assert {(r.page_id, r.record_type, r.payload_bytes, r.refers_to) for r in rows} == {
        (1, "revisit", 18, 5), (5, "response", 18, None), (2, "revisit", 0, 3), (3, "response", 0, None), (None, "response", 2, None)}
    assert [r.url_key.encode() for r in rows] == sorted(r.url_key.encode() for r in rows)
    assert next(r for r in rows if r.page_id == 3).payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_captures_are_ordered_by_time_and_fetched_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 20)
    # made-up captures: one page most of the time, at times that do not follow the order of the rows
    pages = [(i, f"http://a.org/{'x' if i % 5 else i}", f"{i} " * (i * 300), f"20{i * 37 % 100:02}-01-01T00:00:00Z") for i in range(100)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, at string").repartition(3)
    warc.write_archives(rows, f"{scratch}/warc", F.col("at"))
    found = warc.capture_history(spark, f"{scratch}/warc").collect()
    assert [(r.url_key, r.captured_at, r.page_id) for r in found] == sorted((warc.url_key(url), at, page) for page, url, _, at in pages)
    assert all(r.intact for r in found)
    files = {r.archive: open(f"{scratch}/warc/{r.archive}", "rb").read() for r in found}
    for r in found:
        _, headers, block = next(warc.archived_records(files[r.archive][r.offset :]))
        assert headers["warc-record-id"] == f"<urn:page:{r.page_id}>" and block.endswith(pages[r.page_id][2].encode())
    assert all(gzip.decompress(data).count(b"WARC/1.1\r\n") == sum(r.archive == name for r in found) for name, data in files.items())


def test_archives_compressed_as_a_whole_are_read_and_damage_is_told(spark, tmp_path):
    # made-up records, the second with a digest that its payload does not have
    record = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Date: 2020\r\nContent-Length: {}\r\n{}\r\n{}\r\n\r\n"
    block = "HTTP/1.1 200 OK\r\n\r\nbody"
    texts = [record.format("warcinfo", 2, "", "hi"), record.format("response", len(block), "WARC-Payload-Digest: sha1:AAAA\r\n", block),
             record.format("response", len(block), "", block)]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress("".join(texts).encode()))
    found = warc.capture_history(spark, str(tmp_path)).collect()
    assert [(r.record, r.offset, r.payload_bytes, r.intact) for r in found] == [(1, 0, 4, False), (2, 0, 4, True)]


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(1)
    for count in range(9):
        runs = [sorted((draw.choice("abc"), str(draw.randrange(3)), draw.randrange(9)) for _ in range(draw.randrange(6))) for _ in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(c for run in runs for c in run)


def test_documents_are_found_across_blocks():
    draw = np.random.default_rng(3)
    for length in (0, 1, 7, 40):
        for _ in range(40):
            tokens = draw.integers(0, 4, length)
            wanted, start = [], 0
            for i, token in enumerate(tokens):
                if token == 0:
                    wanted.append((start, i - start))
                    start = i + 1
            wanted += [(start, length - start)] if start < length else []
            assert list(zip(*(x.tolist() for x in token_files.document_bounds(tokens, 0, block=5)))) == wanted


@pytest.mark.parametrize("width", [2, 4])
def test_token_files_round_trip(spark, scratch, width):
    counts = [0, 3, 1, 0, 5]
    rows = [(np.arange(n, dtype=f"<u{width}").tobytes(),) for n in counts] + [(None,)]
    token_files.write_token_files(spark.createDataFrame(rows, "ids binary"), "ids", f"{scratch}/tokens", 50256, width, documents_per_file=2)
    found = token_files.document_spans(spark, f"{scratch}/tokens", 50256, width).collect()
    assert sorted(r.n_tokens for r in found) == sorted([*counts, 0])


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up calls of a made-up tool
    calls = [(1, 1, "a", "add", '{"y": 2, "x": 1}', None), (1, 2, "b", "add", '{"x": "1"}', ["a", "nowhere"]), (1, 2, "b", "add", '{"x": "1"}', ["a"]),
             (1, 3, "c", "other", "{", ["b"]), (1, 4, "d", "add", "{}", ["e"]), (1, 5, "e", "add", "{}", ["d"]), (None, 1, "f", "add", "{}", None)]
    results = [(1, 2, "a", "3"), (1, 9, "a", "late"), (1, 1, "z", "?")]
    schema = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    found = {r.call_id: r for r in tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), schema).collect()}
    assert {k: (r.step, r.status) for k, r in found.items()} == {
        "a": (0, "answered"), "b": (1, "unanswered"), "c": (2, "unanswered"), "d": (None, "unanswered"), "e": (None, "unanswered"), "z": (None, "unasked")}
    assert found["a"].exchange == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert [found[k].errors for k in "abcd"] == [[], ["arguments.x is not of type integer"], ["arguments are not JSON"], ["arguments.x is missing"]]


def test_pipeline_keeps_clean_documents_once(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = corpus_pipeline.run(spark, sf0001)
    assert kept.columns == [*docs.columns, "token_ids", "n_tokens"]
    rows = kept.collect()
    assert 0 < len(rows) == len({r.doc_id for r in rows}) == len({r.text for r in rows})
