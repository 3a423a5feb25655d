"""Near-duplicates and benchmark leaks against brute force, on texts that the tests make up."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from reportkit.llm import decontaminate, near_dup
from reportkit.llm.components import components


def _groups(docs: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for key, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in docs}
    for a in sorted(docs):
        for b in sorted(docs):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def _documents() -> dict[int, str | None]:
    """Originals, copies with a growing number of changed words, short texts and empty ones."""
    draw = random.Random(2)
    docs: dict[int, str | None] = {}
    for _ in range(6):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.randint(60, 200))]
        for changes in (0, 0, 1, 2, 3, 4, 6, 9, 15):
            copy = list(words)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = f"n{draw.randrange(3000)}"
            docs[len(docs) * 3 + 5] = " ".join(copy)
    for text in ("", None, " \n", "one", "One", "one two", "two one", "a b c d e", "A b c d e", "a b c d e f"):
        docs[len(docs) * 3 + 5] = text
    return docs


@pytest.mark.parametrize("block_docs, block_shingles", [(4000, 2_000_000), (7, 2_000_000), (4000, 400)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block_docs, block_shingles):
    monkeypatch.setattr(near_dup, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(near_dup, "BLOCK_SHINGLES", block_shingles)
    docs = _documents()
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dup.near_duplicate_groups(rows).collect()}
    assert found == _groups(docs)


def test_tasks_between_blocks_stay_small_for_long_texts(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK_SHINGLES", 10_000)
    families = spark.range(100).selectExpr("id AS doc_id", "1000L AS n_shingles", "0L AS family", "10L AS blocks", "id % 10 AS block")
    tasks: dict[tuple[int, int], set[int]] = {}
    for row in near_dup._meetings(families, spark.createDataFrame([], "a long, b long")).collect():
        tasks.setdefault((row.block, row.part), set()).add(row.doc_id)
    # a block and a part hold 10 texts each on average
    assert max(map(len, tasks.values())) <= 30
    assert {(a, b) for met in tasks.values() for a in met for b in met} == {(a, b) for a in range(100) for b in range(100)}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(3, text, 1), (2, text.upper(), 2), (2, text.upper(), 2), (None, text, 3), (9, None, 4), (8, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = near_dup.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [2, 3, 4, 5]
    assert near_dup.keep_first(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    first, other, third = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abc")
    near = first.replace("a39", "b39")
    groups = lambda rows: sorted(tuple(r) for r in near_dup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    kept = lambda rows: sorted(tuple(r) for r in near_dup.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    repeated = [(1, first), (2, near), (2, near)]
    assert groups(repeated) == [(1, 36, 1), (2, 36, 1), (2, 36, 1)] and kept(repeated) == [(1, first)]
    unrelated = [(1, first), (1, other), (2, third)]
    assert groups(unrelated) == [(1, 36, 1), (1, 36, 1), (2, 36, 2)] and kept(unrelated) == unrelated
    assert kept([(4, first), (3, other), (3, near), (3, ""), (5, near)]) == [(3, ""), (3, near), (3, other)]


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (8, 9), (9, 8)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 540)} | {8: 8, 9: 8}


def _fewest_edits(item: str, text: str) -> int:
    before = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        now = [i]
        for j, other in enumerate(text, 1):
            now.append(min(before[j - 1] + (letter != other), before[j] + 1, now[j - 1] + 1))
        before = now
    return min(before)


def test_leaks_equal_those_of_full_alignment():
    draw = random.Random(4)
    plain = lambda text: re.sub(" +", " ", text.lower())
    for _ in range(25):
        items = ["".join(draw.choice("abcde ") for _ in range(draw.choice([1, 4, 7, 11, 12, 13, 15, 17, 23, 40, 70]))) for _ in range(5)]
        texts: list[str | None] = [None, ""]
        for _ in range(10):
            text = list(draw.choice(items))
            for _ in range(draw.randint(0, 7)):
                at = draw.randrange(len(text) + 1)
                text[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "B"])
            texts.append("abd" * draw.randint(0, 9) + "".join(text) + "ec " * draw.randint(0, 9))
        index = decontaminate.ItemIndex(pa.array(items))
        wanted = {}
        for row, text in enumerate(texts):
            for number, item in enumerate(items):
                if text and item.strip() and (n := _fewest_edits(plain(item), plain(text))) <= len(plain(item)) // 12:
                    wanted[row, number] = n
        found = index.find(pa.array(texts, pa.string()))
        assert {(a, b): c for a, b, c in zip(found.rows.tolist(), found.items.tolist(), found.edits.tolist())} == wanted


def test_items_in_several_blocks_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", 60)
    items = [f"question number {i} asks for the {word} of it all" for i, word in enumerate(("size", "age", "name", "colour"))]
    docs = spark.createDataFrame([(i, f"Some text. {t.upper()} More.", i) for i, t in enumerate(items)] + [(9, "clean", 9), (None, None, 10)],
                                 "doc_id long, text string, leak int")
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_leaks(docs, benchmark).collect()} >= {(i, i, 0) for i in range(4)}
    assert sorted(r.leak for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [9, 10]
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0
