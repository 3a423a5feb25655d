"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import os
import random
import statistics
from collections import deque

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import spark_rows
from reportkit.operators.dedup import earliest_per_key, fold_distinct, null_safe_join
from reportkit.operators.joins import containment_join, exists_flag, hot_keys, skew_split_join
from reportkit.operators.summaries import (
    cross_tab, exact_median, flag_first, group_total, number_rows, ordered_concat, placeholder_if_empty, repeated_keys,
    subtotals,
)


def test_containment_join_equals_naive_contains(spark):
    rng = random.Random(7)
    alphabet = "AB"
    needles = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(12)})
    needles += ["", "ab"]  # an empty needle never matches; case is ignored
    hay = ["".join(rng.choice(alphabet + ";") for _ in range(rng.randint(0, 12))) for _ in range(40)]
    hay += [None, "", "aBaB"]
    hs = spark.createDataFrame([(i, h) for i, h in enumerate(hay)], "hid int, hay string")
    nd = spark.createDataFrame([(j, n) for j, n in enumerate(needles)], "nid int, needle string")
    got = {(r.hid, r.nid) for r in containment_join(hs, "hay", nd, "needle", ["hid"], ["nid"]).collect()}
    want = {(i, j) for i, h in enumerate(hay) for j, n in enumerate(needles)
            if h is not None and n and n.upper() in h.upper()}
    assert got == want


def test_number_rows_equals_global_row_number_with_ties(spark):
    rows = [(i, random.Random(i).choice(["b", "a", None, "c", "a"])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, name string").repartition(5)
    got = {r.id: r.rn for r in number_rows(df, [F.col("name").asc_nulls_first(), "id"], "rn", 4).collect()}
    w = Window.orderBy(F.col("name").asc_nulls_first(), "id")
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 301))


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "id int, name string")
    assert number_rows(df, ["name", "id"]).count() == 0


def test_flag_first_sums_to_distinct_keys_and_null_is_one_key(spark):
    rows = [("k1", 1), ("k1", 2), ("k2", 3), (None, 4), (None, 5), ("k3", 6)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = flag_first(df, ["k"], ["v"], "f").collect()
    assert sum(r.f for r in out) == 4
    assert {(r.k, r.v) for r in out if r.f == 1} == {("k1", 1), ("k2", 3), (None, 4), ("k3", 6)}
    totals = {(r.k, r.v): r.t for r in group_total(df, ["k"], "v", "t").collect()}
    assert totals[(None, 5)] == 9 and totals[("k1", 2)] == 3


def test_fold_distinct_keeps_least_spelling(spark):
    rows = [("LLC Alfa", "E1"), ("llc alfa ", "E1"), ("LLC Alfa", "e1"), ("LLC Beta", None), ("LLC Beta", None)]
    df = spark.createDataFrame(rows, "name string, ent string")
    got = sorted(fold_distinct(df).collect(), key=lambda r: r.name)
    assert [(r.name, r.ent) for r in got] == [("LLC Alfa", "E1"), ("LLC Beta", None)]


def test_earliest_per_key_picks_first_delivery(spark):
    rows = [(1, "2024-01-02", "x"), (1, "2024-01-01", "x"), (2, "2024-01-05", "y"), (2, "2024-01-05", "y")]
    df = spark.createDataFrame(rows, "id int, loaded string, v string")
    got = sorted((r.id, r.loaded) for r in earliest_per_key(df, ["id"], "loaded").collect())
    assert got == [(1, "2024-01-01"), (2, "2024-01-05")]


def test_placeholder_only_when_empty(spark):
    df = spark.createDataFrame([("a", 1)], "label string, cnt int")
    assert placeholder_if_empty(df, {"label": "none", "cnt": 0}).collect() == [("a", 1)]
    empty = df.where("cnt > 5")
    assert [tuple(r) for r in placeholder_if_empty(empty, {"label": "none", "cnt": 0}).collect()] == [("none", 0)]


def test_ordered_concat_skips_nulls_and_keeps_empty_groups(spark):
    rows = [("e1", "b", "B"), ("e1", "a", "A"), ("e2", None, None), ("e1", "c", None)]
    df = spark.createDataFrame(rows, "k string, o string, v string")
    got = {r.k: r.list for r in ordered_concat(df, ["k"], "v", ["o"], ",\n").collect()}
    assert got == {"e1": "A,\nB", "e2": None}


def test_subtotals_levels_and_laws(spark):
    rows = [("t1", "s1"), ("t1", "s1"), ("t1", None), ("t2", "s2")]
    df = spark.createDataFrame(rows, "unit_type string, status string")
    got = {(r.unit_type, r.status, r.level): r.units for r in subtotals(df, ["unit_type", "status"]).collect()}
    assert got == {("t1", "s1", 0): 2, ("t1", None, 0): 1, ("t2", "s2", 0): 1,
                   ("t1", None, 1): 3, ("t2", None, 1): 1, (None, None, 2): 4}


def test_cross_tab_counts_every_row_once(spark):
    rows = [("t1", "a"), ("t1", "b"), ("t1", None), ("t2", "a")]
    df = spark.createDataFrame(rows, "t string, s string")
    out = cross_tab(df, ["t"], "s", {"is_a": F.col("s") == "a"}).collect()
    got = {r.t: (r.is_a, r.other, r.total) for r in out}
    assert got == {"t1": (1, 2, 3), "t2": (1, 0, 1)}


def test_repeated_keys_and_exists_flag(spark):
    df = spark.createDataFrame([("c", 1), ("c", 1), ("c", 2), ("d", 3)], "k string, e int")
    assert [r.k for r in repeated_keys(df, ["k"], distinct_col="e").collect()] == ["c"]
    other = spark.createDataFrame([("c",), (None,)], "k2 string")
    flags = {(r.k, r.e): r.has for r in exists_flag(df, F.col("k"), other, F.col("k2"), "has").collect()}
    assert flags[("c", 2)] is True and flags[("d", 3)] is False


def test_null_safe_join_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, v int")
    b = spark.createDataFrame([(None, 10)], "k string, w int")
    assert [(r.k, r.v, r.w) for r in null_safe_join(a, b, ["k"]).collect()] == [(None, 1, 10)]


def _bfs(edges):
    out = {}
    nodes = {a for a, _ in edges}
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    for s in nodes:
        seen = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in seen:
                    seen[v] = seen[u] + 1
                    q.append(v)
        for v, d in seen.items():
            if v != s:
                out[(s, v)] = d
    return out


def test_skew_split_join_equals_plain_join_with_a_hot_key(spark):
    rng = random.Random(11)
    big_rows = [(i, "HOT" if i % 3 == 0 else rng.choice(["a", "b", "c", "d", None, "nomatch"])) for i in range(600)]
    big = spark.createDataFrame(big_rows, "id int, k string")
    small = spark.createDataFrame([("HOT", 1), ("a", 2), ("a", 3), ("b", 4), (None, 5)], "k string, v int")
    assert [r.k for r in hot_keys(big, ["k"], 0.2).collect()] == ["HOT"]
    for how in ("inner", "left"):
        got = spark_rows(skew_split_join(big, small, ["k"], how, salt_column="id", fraction=0.2, salts=4))
        want = spark_rows(big.join(small, ["k"], how))
        assert got == want


def test_exact_median_of_large_small_and_null_groups(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "b", None]), rng.choice([1, 2]), rng.choice([None, *range(50)])) for _ in range(400)] + [("c", 1, 7), ("d", 1, None)]
    groups: dict = {}
    for k, m, v in rows:
        if v is not None:
            groups.setdefault((k, m), []).append(v)
    df = spark.createDataFrame(rows, "k string, m int, v int")
    assert {(r.k, r.m): r.mid for r in exact_median(df, ["k", "m"], "v", "mid").collect()} == {g: statistics.median(v) for g, v in groups.items()}
