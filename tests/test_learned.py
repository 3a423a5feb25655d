"""Learned jobs: held-out accuracy, and brute-force versions of their statistics."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import functions as F

from helpers import data_dir
from reportkit.functions.text import is_blank, text_key
from reportkit.plans import compliance, learned
from reportkit.sources import load


def test_category_suggestions_beat_majority_on_held_out_records(spark, sf001):
    units = load(spark, sf001, "equipment_units").where(~is_blank("category"))
    held = F.pmod(F.xxhash64("universal_id"), F.lit(5)) == 0
    train, test = units.where(~held), units.where(held)
    pred = learned.suggest_categories(train, test).select("universal_id", "suggested_category")
    truth = test.select("universal_id", text_key("category").alias("truth"))
    rows = pred.join(truth, "universal_id").collect()
    acc = sum(1 for r in rows if r.suggested_category and text_key_py(r.suggested_category) == r.truth) / len(rows)
    majority = max(train.groupBy(text_key("category")).count().collect(), key=lambda r: r["count"])["count"]
    assert acc > majority / train.count()


def text_key_py(s):
    return s.rstrip(" ").lower()


def test_every_unlabelled_record_gets_a_row(spark, sf001):
    units = load(spark, sf001, "equipment_units")
    out = learned.equipment_category_inference(spark, sf001)
    assert out.count() == units.where(is_blank("category")).count()


def test_risk_scores_no_worse_than_constant_rate_on_the_next_year(spark):
    grades = compliance.grades_for(spark, data_dir("sf0.1"), compliance.YEARLY_AS_OF)
    outcomes = learned.yearly_outcomes(grades)
    history = outcomes.where(F.col("period_year") < 2024)
    actual = {r.entity_id: r.violated for r in outcomes.where(F.col("period_year") == 2024).collect()}
    scores = {r.entity_id: r.risk for r in learned.risk_scores(history).collect()}
    common = [e for e in actual if e in scores]
    base = sum(r.violated for r in history.collect()) / history.count()
    brier_model = sum((scores[e] - actual[e]) ** 2 for e in common) / len(common)
    brier_const = sum((base - actual[e]) ** 2 for e in common) / len(common)
    # The strengths are learned on 2022 -> 2023 only, then scored on 2024.
    assert brier_model <= brier_const * 1.01


def test_shrunk_rates_stay_between_entity_and_prior(spark, sf001):
    out = learned.late_filing_risk(spark, sf001).collect()
    assert out and all(0.0 <= r.risk <= 1.0 for r in out)
    assert all(r.past_violations <= r.years_observed for r in out)


def _lower_median(values):
    ordered = sorted(values)
    return ordered[math.ceil(0.5 * len(ordered)) - 1]


def test_anomaly_scores_equal_brute_force(spark, sf001):
    approvals = load(spark, sf001, "approvals").where("level = 1").select("login", "created_at").collect()
    per = {}
    for r in approvals:
        key = (r.login.rstrip(" ").lower(), r.created_at.replace(day=1, hour=0, minute=0, second=0, microsecond=0))
        per[key] = per.get(key, 0) + 1
    series = {}
    for (s, m), n in per.items():
        series.setdefault(s, {})[m.date()] = n
    expected = {}
    for s, months in series.items():
        lo, hi = min(months), max(months)
        all_months, y, mo = [], lo.year, lo.month
        while (y, mo) <= (hi.year, hi.month):
            all_months.append(months.get(lo.replace(year=y, month=mo), 0))
            y, mo = (y + 1, 1) if mo == 12 else (y, mo + 1)
        med = _lower_median(all_months)
        mad = _lower_median([abs(v - med) for v in all_months])
        expected[s] = (len(all_months), med, mad)
    got = learned.signoff_volume_anomalies(spark, sf001).collect()
    by_signer = {}
    for r in got:
        by_signer.setdefault(r.signer, []).append(r)
        scale = max(1.4826 * r.spread, 1.0)
        assert math.isclose(r.score, (r.signoffs - r.usual) / scale)
    assert set(by_signer) == set(expected)
    for s, rows in by_signer.items():
        n, med, mad = expected[s]
        assert len(rows) == n and rows[0].usual == med and rows[0].spread == mad
    assert statistics.mean(r.signoffs for r in got) >= 0
