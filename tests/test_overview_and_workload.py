"""The scorecard against the reports it sums up, and the forecast against plain repetition."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from reportkit.plans import access_updates, workload
from reportkit.sources import load


def test_forecast_beats_repeating_the_month_before_and_knows_no_future(spark, sf001):
    found = workload.specialist_workload_forecast(spark, sf001).collect()
    assert len(found) == 13 * 9 and all(r.forecast >= 0 for r in found)
    assert all((r.actual is None) == (r.month == dt.date(2025, 7, 1)) for r in found)
    tables = [load(spark, sf001, t) for t in ("org_units", "projects", "approvals")]
    known = {(r.month, r._kind): r.actual for r in workload.monthly_workload(*tables).collect()}
    before = lambda r: known.get(((r.month - dt.timedelta(days=1)).replace(day=1), r.doc_type.lower()), 0)
    actual = [r for r in found if r.actual is not None]
    assert sum((r.actual - r.forecast) ** 2 for r in actual) <= 0.9 * sum((r.actual - before(r)) ** 2 for r in actual)

    tables[2] = tables[2].where(F.col("created_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    earlier = {(r.month, r.doc_type): r.forecast for r in workload.forecast_workload(*tables).collect()}
    assert all(earlier[r.month, r.doc_type] == pytest.approx(r.forecast) for r in found if r.month <= dt.date(2025, 1, 1))


def test_backlog_carries_over(spark, sf001):
    rows = {(r.doc_type, r.month): r for r in workload.approval_backlog_by_month(spark, sf001).collect()}
    for (kind, month), row in rows.items():
        before = rows.get((kind, (month - dt.timedelta(days=1)).replace(day=1)))
        if month > dt.date(2023, 1, 1):
            assert row.pending == (before.pending if before else 0) + row.opened - row.closed
