"""Validity intervals and the similarity join against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from reportkit.operators.runs import run_intervals
from reportkit.operators.similarity import similar_pairs


def _intervals(rows: list[tuple]) -> set[tuple]:
    starts = []
    for row in sorted(rows, key=lambda r: r[:2]):
        if not starts or starts[-1][0] != row[0] or last != row[2]:
            starts.append(row)
        last = row[2]
    after = [*starts[1:], (None, None, None, None)]
    return {(k, at, nxt[1] if nxt[0] == k else None, value, who) for (k, at, value, who), nxt in zip(starts, after)}


@pytest.mark.parametrize("partitions", [1, 4, 40])
def test_intervals_join_across_partitions(spark, partitions):
    draw = random.Random(partitions)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)
    # one busy key, long runs that span partitions, keys with one row, and NULL values
    rows = [("busy", day(n), 1 if n < 150 else draw.choice([1, 1, 1, 2, None]), f"p{n}") for n in range(300)]
    rows += [(f"k{k}", day(n), draw.choice([1, 2]), f"q{n}") for k in range(30) for n in range(draw.randint(1, 6))]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, at timestamp_ntz, v int, who string")
    found = run_intervals(df, "k", "at", "v", ["who"], partitions)
    assert found.columns == ["k", "valid_from", "valid_to", "v", "who"]
    assert {tuple(r) for r in found.collect()} == _intervals(rows)
    assert run_intervals(df.limit(0), "k", "at", "v", [], partitions).count() == 0


def edit_distance(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j - 1] + (x != y), before[j] + 1, now[j - 1] + 1))
        before = now
    return before[-1]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_similar_pairs_equal_those_of_all_pairs(spark, edits):
    draw = random.Random(edits)
    word = lambda: "".join(draw.choice("abж«") for _ in range(draw.randint(0, 7)))
    left, right = [word() for _ in range(60)] + [None, ""], [word() for _ in range(60)] + [None]
    found = similar_pairs(spark.createDataFrame([(w,) for w in left], "a string"), "a",
                          spark.createDataFrame([(w,) for w in right], "b string"), "b", edits).collect()
    wanted = {(a, b, edit_distance(a, b)) for a in left for b in right if a is not None and b is not None}
    assert {tuple(r) for r in found} == {row for row in wanted if row[2] <= edits} and len(found) == len({tuple(r) for r in found})
