"""The four reports on small hand-built tables whose results are derived by hand.

Columns not given hold values that pass every filter. All names, IDs and logins
below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reportkit.functions.periods import Period, annual_deadline
from reportkit.plans import access_updates, compliance, productivity
from reportkit.sources import SCHEMAS

ADDR = {"server": "S1", "replica_id": "R1"}


def frame(spark, table, rows, defaults=None):
    schema = SCHEMAS[table]
    full = []
    for r in rows:
        values = dict(defaults or {})
        values.update(r)
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def ts(text):
    return dt.datetime.fromisoformat(text)


# Access updates ---------------------------------------------------------------------

def _access_tables(spark):
    cards = frame(spark, "resource_cards", [
        {"card_id": "C1", "type_code": "1", "universal_id": "C1", "name": "Card one"},
        {"card_id": "C2", "type_code": "2", "universal_id": "C2", "name": "Card two"},
        {"card_id": "C3", "type_code": "3", "universal_id": "C3", "name": "Card three"},
        {"card_id": "C4", "type_code": None, "universal_id": "C4", "name": "Card four"},
    ], {**ADDR, "type_name": "Database"})
    ev = [
        (1, "C1", 20, "2024-01-01 00:00:00"), (2, "C1", 20, "2024-01-20 00:00:00"),
        (3, "c1 ", 190, "2024-01-21 00:00:00"),
        (4, "C2", 20, "2024-02-01 23:59:59.997"), (5, "C2", 20, "2024-02-02 00:00:00"),
        (6, "C2", 190, "2024-01-10 00:00:00"),
        (7, "C3", 20, "2024-01-06 00:00:00"), (8, "C3", 20, "2024-01-07 00:00:00"),
        (9, "C3", 190, "2024-01-08 00:00:00"),
        (10, "C4", 20, "2024-01-09 00:00:00"), (11, "C9", 20, "2024-01-09 00:00:00"),
        (4, "C2", 20, "2024-02-01 23:59:59.997"),  # replayed delivery of event 4
    ]
    events = frame(spark, "status_events", [
        {"event_id": e, "card_id": c, "status_code": s, "created_at": ts(t), "actor_name": "Actor",
         "loaded_at": ts("2024-03-01 00:00:00")} for e, c, s, t in ev])
    return events, cards


def test_access_updates_fixture(spark):
    events, cards = _access_tables(spark)
    period = Period.of("2024-01-01", "2024-02-02")
    rows = access_updates.access_updates(events, cards, period).collect()
    assert len(rows) == 7
    labels = sorted(r.type_label for r in rows)
    assert labels.count("Resource type tab missing") == 1
    assert labels.count("Remote access") == 2
    assert all(r.cnt == 1 for r in rows)
    assert len(access_updates.access_updates(events, cards, period, filter_all_statuses=True).collect()) == 4


def test_access_updates_placeholder_on_empty_period(spark):
    events, cards = _access_tables(spark)
    rows = access_updates.access_updates(events, cards, Period.of("2030-01-01", "2030-02-01")).collect()
    assert [tuple(r) for r in rows] == [("No documents found", None, None, None, 0)]


# Equipment inventory ----------------------------------------------------------------


# Deadline compliance -----------------------------------------------------------------

def _compliance_tables(spark):
    org = frame(spark, "org_units", [
        {"unit_id": "H1", "unit_type": "3", "unit_name": "Head of finance and economics unit", "login": "h1"},
        {"unit_id": "H2", "unit_type": "3", "unit_name": "Head of finance and economics unit", "login": "h2"},
        {"unit_id": " ", "unit_type": "3", "unit_name": "Head of finance and economics unit", "login": "h0"},
        {"unit_id": "S1", "unit_type": "2", "matrix_ids": "H1;H2", "person_name": "Orlov", "path": "FIN|A",
         "login": "orlov", "staff_id": "1"},
        {"unit_id": "S2", "unit_type": "2", "matrix_ids": "h1", "person_name": "Belov", "path": "R&D|B",
         "login": "belov", "staff_id": "2"},
        {"unit_id": "S3", "unit_type": "2", "matrix_ids": "H1", "person_name": "Popov", "path": None,
         "login": "popov", "staff_id": "3"},
        {"unit_id": "S4", "unit_type": "2", "matrix_ids": "H9", "person_name": "Titov", "path": "OPS",
         "login": "titov", "staff_id": "4"},
    ], {**ADDR, "active": "1", "enterprise": "P1", "universal_id": "X"})
    ent_defaults = {**ADDR, "active": "1", "category_flag": "1", "position": "1", "status": "10",
                    "country": "Russia", "category_code": "NA", "legal_form": "LLC", "enterprise": "P1"}
    entities = frame(spark, "legal_entities", [
        {"entity_id": "E1", "name": "Alfa", "universal_id": "E1"},
        {"entity_id": "E2", "name": "Bravo", "universal_id": "E2"},
        {"entity_id": "E3", "name": "Charlie", "universal_id": "E3"},
        {"entity_id": "E4", "name": "Delta", "universal_id": "E4"},
        {"entity_id": "E5", "name": "Echo", "universal_id": "E5", "enterprise": "P2"},
        {"entity_id": "E6", "name": "Foxtrot", "universal_id": "E6", "legal_form": "Branch"},
        {"entity_id": "E7", "name": "Golf", "universal_id": "E7", "status": None},
    ], ent_defaults)
    f_defaults = {**ADDR, "doc_type": "Vacation reserve calculation statement for accounting",
                  "period_date": ts("2024-12-31 00:00:00"), "initiator_login": "ini", "initiator_name": "Ivanov",
                  "initiator_path": "ACC|1", "registration_number": "R-1"}
    filings = frame(spark, "filings", [
        {"filing_id": "F1", "universal_id": "F1", "confirmed_at": ts("2025-01-25 18:00:00")},
        {"filing_id": "F2", "universal_id": "F2", "confirmed_at": ts("2025-01-26 00:00:00")},
        {"filing_id": "F3", "universal_id": "F3", "confirmed_at": ts("1900-01-01 00:00:00"), "initiator_path": None},
        {"filing_id": "F4", "universal_id": "F4", "confirmed_at": ts("2024-01-20 00:00:00"),
         "period_date": ts("2023-12-31 00:00:00")},
    ], f_defaults)
    parties = frame(spark, "filing_parties", [
        {"filing_id": "F1", "entity_name": "LLC Alfa"}, {"filing_id": "F1", "entity_name": "LLC Alfa"},
        {"filing_id": "F2", "entity_name": "llc bravo "}, {"filing_id": "F3", "entity_name": "LLC Charlie"},
        {"filing_id": "F4", "entity_name": "LLC Delta"},
    ])
    return org, entities, filings, parties


def test_deadline_compliance_fixture(spark):
    org, entities, filings, parties = _compliance_tables(spark)
    deadline = annual_deadline(dt.datetime(2025, 2, 10, 10, 0))
    f = compliance.reserve_filings(filings, parties, [deadline.period_day])
    grades = compliance.graded_pairs(entities, f, org, [deadline])
    report = {r.row_number: r for r in compliance.deadline_compliance(grades, deadline).collect()}
    assert sorted(report) == [1, 2, 3, 4, 5]
    expected_list = "Belov (R&amp;D\\B),\nOrlov (FIN\\A)"
    got = {n: (r.type, r.rank) for n, r in report.items()}
    assert got == {1: (0, None), 2: (3, "1"), 3: (2, "1"), 4: (1, "3"), 5: (1, "3")}
    assert report[1].rc == "Ivanov (ACC|1)" and report[3].rc is None
    assert report[4].rc == expected_list and report[5].rc is None
    for r in report.values():
        assert (r.qty_vio, r.qty_nrm, r.vio_day, r.nrm_prd) == (4, 1, dt.date(2025, 1, 26), "01.01.2024 - 31.12.2024")
        assert r.period_date == "31.12.2024" and r.norm_date == "25.01.2025"
    assert report[3].stat_confirm_date == "No data" and report[1].stat_confirm_date == "25.01.2025"


def test_deadline_compliance_header_alone_without_entities(spark):
    org, entities, filings, parties = _compliance_tables(spark)
    deadline = annual_deadline(dt.datetime(2025, 2, 10, 10, 0))
    f = compliance.reserve_filings(filings, parties, [deadline.period_day])
    grades = compliance.graded_pairs(entities.where(F.lit(False)), f, org, [deadline])
    rows = compliance.deadline_compliance(grades, deadline).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.qty_vio, r.qty_nrm, r.row_number, r.name_jur, r.type) == (0, 0, None, None, None)


# Approver productivity -----------------------------------------------------------------

def _productivity_tables(spark):
    org = frame(spark, "org_units", [
        {"unit_id": "P1", "login": "ann", "path": "HQ|ASEC|C6|Specialist C6"},
        {"unit_id": "P2", "login": "bob", "path": "HQ|ASEC|C6|Team lead - specialist C6"},
        {"unit_id": "P3", "login": "cy", "path": "HQ|OPS|Clerk"},
    ], {**ADDR, "universal_id": "X", "unit_type": "2", "unit_name": "Position", "active": "0"})
    projects = frame(spark, "projects", [
        {"id": 1, "project_id": "J1", "confirmed_at": ts("2025-03-01 00:00:00")},
        {"id": 2, "project_id": "J2", "confirmed_at": ts("2025-03-31 15:00:00")},
        {"id": 3, "project_id": "J3", "confirmed_at": ts("2025-04-01 00:00:00")},
        {"id": 4, "project_id": "J4", "confirmed_at": ts("2025-03-10 00:00:00")},
    ], {**ADDR, "universal_id": "X", "doc_type": "IT work card", "registration_number": "N"})
    index = spark.createDataFrame([(1,), (2,), (3,)], SCHEMAS["project_index"])
    signs = [("V1", "J1", "ann", "Ann", 1), ("V2", "J3", "ann", "Ann", 1), ("V3", "J4", "ann", "Ann", 1),
             ("V4", "J1", "bob", "Bob", 1), ("V5", "J2", "bob", "Bob", 1), ("V6", "j2 ", "BOB", "Bob", 1),
             ("V7", "J1", "cy", "Cy", 1), ("V8", "J2", "ann", "Ann", 2)]
    approvals = frame(spark, "approvals", [
        {"visa_id": v, "project_id": p, "login": lg, "approver_name": n, "level": lv,
         "created_at": ts("2025-03-15 00:00:00")} for v, p, lg, n, lv in signs])
    return org, index, projects, approvals


def test_approver_productivity_fixture(spark):
    org, index, projects, approvals = _productivity_tables(spark)
    pairs = productivity.signoff_pairs(org, index, projects, approvals, productivity.previous_month("2025-04-11"))
    rows = productivity.approver_productivity(pairs).collect()
    assert sorted(r.fio for r in rows) == ["Ann", "Bob", "Bob", "Bob"]
    assert sum(r.cnt for r in rows) == 2 and sum(r.cnt2 for r in rows) == 2
    assert {r.grand_total for r in rows} == {2}
    assert {(r.fio, r.approver_total) for r in rows} == {("Ann", 1), ("Bob", 1)}


def test_approver_productivity_placeholder(spark):
    org, index, projects, approvals = _productivity_tables(spark)
    pairs = productivity.signoff_pairs(org, index, projects, approvals, productivity.previous_month("2030-01-15"))
    rows = [tuple(r) for r in productivity.approver_productivity(pairs).collect()]
    assert rows == [("No documents found", None, 0, 0, None, None, None, 0, 0)]
