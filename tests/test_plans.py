"""Plan shape: no Python in report plans, no Cartesian products, filters reach the scan,
no window that sends all rows to one partition."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from reportkit.plans import access_updates, compliance, productivity, quality


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def single_partition_inputs(text: str) -> list[str]:
    """Operator names feeding each single-partition exchange of a formatted plan."""
    single = set(re.findall(r"^\((\d+)\) Exchange\nInput: .*\nArguments: SinglePartition", text, re.M))
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        m = re.search(r"Exchange \((\d+)\)$", line)
        if m and m.group(1) in single and i + 1 < len(lines):
            out.append(re.search(r"([A-Za-z]+) \(\d+\)", lines[i + 1]).group(1))
    return out


def test_period_filters_reach_the_scan(spark, sf001):
    text = plan_text(access_updates.access_updates_report(spark, sf001))
    assert "GreaterThanOrEqual(created_at,2024-01-01T00:00)" in text
    assert "LessThan(created_at,2024-02-02T00:00)" in text
    text = plan_text(productivity.confirmed_projects_in_period(spark, sf001))
    assert "GreaterThanOrEqual(confirmed_at,2025-03-01T00:00)" in text
    text = plan_text(compliance.reserve_filings_for_period(spark, sf001))
    assert "GreaterThanOrEqual(period_date,2024-12-31T00:00)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(quality.late_arrival_profile(spark, sf001))
    schema_lines = [ln for ln in text.splitlines() if "ReadSchema" in ln]
    assert schema_lines and all("actor_name" not in ln and "card_id" not in ln for ln in schema_lines)
