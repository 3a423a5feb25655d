"""Suggested party names against plain edit distances, and laws of the follow-up queries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_frame
from reportkit.plans import card_history, compliance, follow_up
from test_plans import plan_text
from test_runs_and_similarity import edit_distance


def _suggestions(source_dir: str) -> set[tuple]:
    key = lambda s: None if s is None else s.rstrip(" ").lower()
    eligible = duckdb_frame(source_dir, compliance.ELIGIBLE_LEGAL_ENTITIES_SQL)
    written = [(key(full), {key(full), key(name)}) for full, name in zip(eligible.full_name, eligible.name) if full]
    known = {key(f"{r.legal_form} {r.name_}") for r in duckdb_frame(
        source_dir, "SELECT legal_form, name AS name_ FROM legal_entities WHERE legal_form IS NOT NULL AND name IS NOT NULL").itertuples()}
    named = duckdb_frame(source_dir, """
        SELECT lower(rtrim(entity_name, ' ')) AS name, count(DISTINCT lower(rtrim(f.filing_id, ' '))) AS statements
        FROM filings f JOIN filing_parties p ON lower(rtrim(f.filing_id, ' ')) = lower(rtrim(p.filing_id, ' '))
        WHERE coalesce(rtrim(f.filing_id, ' '), '') <> '' AND coalesce(rtrim(entity_name, ' '), '') <> ''
          AND lower(rtrim(doc_type, ' ')) = 'vacation reserve calculation statement for accounting'
          AND month(period_date) = 12 AND day(period_date) = 31 GROUP BY 1""")
    rows = set()
    for name, statements in zip(named["name"], named["statements"]):
        if name in {full for full, _ in written}:
            continue
        if name in known:
            rows.add((name, "not eligible", None, None, statements))
            continue
        reached: dict[str, int] = {}
        for full, forms in written:
            near = [edit_distance(name, form) for form in forms if abs(len(form) - len(name)) <= 2]
            if near and min(near) <= 2:
                reached[full] = min(reached.get(full, 9), *near, 9)
        fewest = min(reached.values(), default=None)
        rows |= {(name, "similar", full, n, statements) for full, n in reached.items() if n == fewest} or {(name, "unknown", None, None, statements)}
    return rows


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_suggestions_equal_plain_edit_distances(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = follow_up.party_name_repairs(spark, folder)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == _suggestions(folder) and len(rows) == len(set(rows))
    assert "NestedLoop" not in plan_text(found) and "CartesianProduct" not in plan_text(found)


def test_each_kind_of_misspelling_is_explained(spark):
    # made-up companies and statements
    base = {"active": "1", "category_flag": "1", "position": "1", "status": "10", "country": "Russia", "category_code": "NA", "server": "s",
            "replica_id": "r", "enterprise": "E001"}
    entities = [base | {"entity_id": str(i), "universal_id": str(i), "legal_form": form, "name": name, "country": country} for i, (form, name, country) in
                enumerate([("LLC", "Alpha", "Russia"), ("JSC", "Alpha", "Russia"), ("LLC", "Omega", "Georgia")])]
    schema = "entity_id string, universal_id string, legal_form string, name string, " + ", ".join(f"{c} string" for c in base)
    frame = spark.createDataFrame([tuple(e[c.split()[0]] for c in schema.split(", ")) for e in entities], schema)
    names = ["llc alpha ", "LLC Alhpa", "alpha", "LLC Omega", "nobody", None, " "]
    filings = spark.createDataFrame([("F1", compliance.RESERVE_DOC_TYPE, dt.datetime(2023, 12, 31))], "filing_id string, doc_type string, period_date timestamp_ntz")
    parties = spark.createDataFrame([("f1 ", n) for n in names], "filing_id string, entity_name string")
    assert {tuple(r) for r in follow_up.repaired_names(filings, parties, frame).collect()} == {
        ("llc alhpa", "similar", "llc alpha", 2, 1), ("alpha", "similar", "llc alpha", 0, 1), ("alpha", "similar", "jsc alpha", 0, 1),
        ("llc omega", "not eligible", None, None, 1), ("nobody", "unknown", None, None, 1)}


def test_filed_violations_add_up_over_persons(spark, sf001):
    found = follow_up.violations_by_responsible_person(spark, sf001).agg(F.sum("unconfirmed"), F.sum("late"), F.count_if(F.col("login").isNull())).first()
    graded = compliance.entity_filing_grades(spark, sf001).agg(F.count_if(F.col("type") == 2), F.count_if(F.col("type") == 3)).first()
    assert tuple(found)[:2] == tuple(graded) and found[2] <= 1


def test_stock_never_falls_and_covers_every_month(spark, sf001):
    stock = card_history.card_status_at_month_end(spark, sf001).groupBy("type_label", "month").agg(F.sum("cards").alias("n")).collect()
    for label in {r.type_label for r in stock}:
        months = sorted((r.month, r.n) for r in stock if r.type_label == label)
        assert [n for _, n in months] == sorted(n for _, n in months)
    assert len({r.month for r in stock}) == 30


def test_restated_rows_add_up(spark, sf001):
    months = card_history.access_update_restatements(spark, sf001)
    assert months.where("first_run_rows + late_activations + late_reactivations <> current_rows").isEmpty()
    assert not months.where("late_activations > 0").isEmpty()
