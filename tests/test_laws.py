"""Invariants the query results must satisfy, checked on the sf0.01 and odd tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from reportkit.plans import access_updates, compliance, productivity, quality


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_compliance_counts_cover_detail_rows(spark, tables):
    rows = compliance.deadline_compliance_report(spark, tables).collect()
    detail = [r for r in rows if r.row_number is not None]
    assert all(r.qty_vio + r.qty_nrm == len(detail) for r in rows)
    assert sorted(r.row_number for r in detail) == list(range(1, len(detail) + 1))
    by_ent = compliance.compliance_counts_by_enterprise(spark, tables).collect()
    assert sum(r.total for r in by_ent) == len(detail)
    assert all(r.missing + r.unconfirmed + r.late + r.on_time == r.total for r in by_ent)


def test_compliance_by_year_matches_single_year_header(spark, tables):
    by_year = {(r.period_year, r.type): r.rows for r in compliance.deadline_compliance_by_year(spark, tables).collect()}
    header = compliance.compliance_header(spark, tables).first()
    assert sum(v for (y, t), v in by_year.items() if y == 2024 and t > 0) == header.qty_vio
    assert by_year.get((2024, 0), 0) == header.qty_nrm


def test_access_laws(spark, tables):
    full = access_updates.access_updates_report(spark, tables).collect()
    narrow = access_updates.access_updates_all_statuses(spark, tables).collect()
    keep = {"Information access", "Object access"}

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(map(tuple, narrow), key=key) == sorted((tuple(r) for r in full if r.type_label in keep), key=key)
    actors = access_updates.access_update_actor_counts(spark, tables).collect()
    assert sum(r.total for r in actors) == len([r for r in full if r.cnt == 1])
    for r in access_updates.access_updates_by_month(spark, tables).collect():
        assert r.activations + r.reactivations >= 1
        if r.type_label not in keep:
            assert r.reactivations == 0
    assert all(r.activations >= 2 for r in access_updates.repeat_activation_cards(spark, tables).collect())


def test_productivity_laws(spark, tables):
    rows = productivity.approver_productivity_report(spark, tables).collect()
    if rows[0].fio != "No documents found":
        assert sum(r.cnt for r in rows) == rows[0].grand_total
        assert sum(r.cnt2 for r in rows) == len({r.fio for r in rows})
    for r in productivity.approver_productivity_by_month(spark, tables).collect():
        assert r.projects <= r.signoffs


def _exact(tables, sql):
    con = duckdb.connect()
    for t in ("status_events", "filings", "approvals"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_approx_distinct_cards_within_five_percent(spark, tables):
    exact = dict(_exact(tables, """
        SELECT CAST(date_trunc('month', created_at) AS DATE), count(DISTINCT upper(rtrim(card_id, ' ')))
        FROM status_events WHERE status_code = 20 AND coalesce(rtrim(card_id, ' '), '') <> '' GROUP BY 1"""))
    got = {r.month: r.active_cards for r in quality.approx_distinct_active_cards_by_month(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_within_rank_error(spark, tables):
    values = {}
    for y, d in _exact(tables, """
            SELECT year(period_date), (epoch_us(confirmed_at) - epoch_us(make_timestamp(year(period_date), 12, 31,
                   0, 0, 0))) / 86400000000.0
            FROM filings WHERE lower(rtrim(doc_type, ' ')) = 'vacation reserve calculation statement for accounting'
              AND month(period_date) = 12 AND day(period_date) = 31 AND confirmed_at IS NOT NULL
              AND confirmed_at <> TIMESTAMP '1900-01-01 00:00:00'"""):
        values.setdefault(y, []).append(d)
    for r in compliance.approx_confirmation_delay_quantiles(spark, tables).collect():
        vals = sorted(values[r.period_year])
        n = len(vals)
        assert r.filings == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if math.isclose(v, got, abs_tol=1e-9)]
            assert any(abs(k - q * n) <= max(0.01 * n, 1) for k in ranks)


def test_top_signers_within_bounds(spark, tables):
    exact = _exact(tables, "SELECT lower(rtrim(login, ' ')), count(*) FROM approvals WHERE level = 1 GROUP BY 1")
    counts = dict(exact)
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    got = {r.signer: r.signoffs for r in productivity.approx_top_signers(spark, tables).collect()}
    assert len(got) == min(20, len(counts))
    assert all(abs(got[s] - counts[s]) <= 0.001 * total for s in got)
    assert all(s in got for s, c in counts.items() if c > kth + 0.002 * total)
    assert all(counts[s] >= kth - 0.002 * total for s in got)


def test_enterprise_delays_equal_brute_force(spark, tables):
    grades = compliance.grades_for(spark, tables, compliance.YEARLY_AS_OF).where("filing_id IS NOT NULL").collect()
    groups = {}
    for g in grades:
        groups.setdefault((g.predpr, g.period_year), []).append(g)
    got = {(r.predpr, r.period_year): r for r in compliance.enterprise_confirmation_delays(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        r = got[key]
        days = sorted((g._confirmed_at.date() - g._confirmed_at.date().replace(year=g.period_year, month=12, day=31)).days
                      for g in rows if g._confirmed_at is not None)
        assert (r.statements, r.confirmed, r.late) == (len(rows), len(days), sum(1 for g in rows if g.type == 3))
        assert r.median_days_to_confirm == (days[math.ceil(len(days) / 2) - 1] if days else None)


def test_partitioning_changes_no_result(spark, sf001):

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((spark_rows(compliance.deadline_compliance_report(spark, sf001)),
                            spark_rows(access_updates.access_updates_report(spark, sf001))))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_salting_hot_cards_changes_no_row(spark, tables):
    from reportkit.sources import load

    events, cards = load(spark, tables, "status_events"), load(spark, tables, "resource_cards")
    for filtered in (False, True):
        plain = access_updates.access_update_rows(events, cards, access_updates.REPORT_PERIOD, filtered)
        salted = access_updates.access_update_rows(events, cards, access_updates.REPORT_PERIOD, filtered,
                                                   salt_hot_cards=True)
        assert spark_rows(plain) == spark_rows(salted)


def test_counts_equal_the_rows_of_each_month(spark, tables):
    from reportkit.functions.periods import month_period
    from reportkit.sources import load

    events, cards = load(spark, tables, "status_events"), load(spark, tables, "resource_cards")
    counts = access_updates.access_update_counts(events, cards, None, ["month", "type_label", "actor_name"])
    for month in (3, 11):
        rows = access_updates.access_update_rows(events, cards, month_period(2024, month)).groupBy("type_label", "actor_name").agg(
            F.count_if(F.col("status_code") == 20), F.count_if(F.col("status_code") == 190))
        assert spark_rows(rows) == spark_rows(counts.where(F.month("month") == month).where(F.year("month") == 2024).drop("month"))


def test_turnaround_medians_equal_brute_force(spark, tables):
    from reportkit.sources import load

    first = {}
    for r in load(spark, tables, "approvals").where("level = 1").select("project_id", "created_at").collect():
        k = r.project_id.rstrip(" ").lower()
        first[k] = min(first.get(k, r.created_at), r.created_at)
    groups = {}
    for p in load(spark, tables, "projects").where("confirmed_at IS NOT NULL").collect():
        k = p.project_id.rstrip(" ").lower()
        if k in first:
            kind = p.doc_type.rstrip(" ").lower() if p.doc_type is not None else None
            month = p.confirmed_at.date().replace(day=1)
            hours = (p.confirmed_at - first[k]).total_seconds() / 3600
            groups.setdefault((kind, month), []).append(hours)
    got = {((r.doc_type.rstrip(" ").lower() if r.doc_type is not None else None), r.month): r
           for r in productivity.approval_turnaround_by_kind(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        waits = sorted(v for v in values if v >= 0)
        assert (got[key].documents, got[key].signed_later) == (len(waits), len(values) - len(waits))
        if not waits:
            assert got[key].median_hours is None
            continue
        values = waits
        assert math.isclose(got[key].median_hours, values[math.ceil(len(values) / 2) - 1], abs_tol=1e-6)


def test_workload_shares_sum_to_one_each_month(spark, tables):
    sums = productivity.signer_workload_share(spark, tables).groupBy("month").agg(F.sum("share").alias("s")).collect()
    assert sums and all(math.isclose(r.s, 1.0, abs_tol=1e-9) for r in sums)


def test_delivery_order_changes_no_access_update(spark, odd):
    from reportkit.sources import load

    events, cards = load(spark, odd, "status_events"), load(spark, odd, "resource_cards")
    by = ["month", "type_label", "actor_name"]
    orders = [events.orderBy(order).coalesce(1) for order in (F.col("loaded_at").asc(), F.col("loaded_at").desc())]
    rows = [spark_rows(access_updates.access_update_rows(feed, cards, None)) for feed in orders]
    counts = [spark_rows(access_updates.access_update_counts(feed, cards, None, by)) for feed in orders]
    assert rows[0] == rows[1] and counts[0] == counts[1]
