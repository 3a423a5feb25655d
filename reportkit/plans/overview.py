"""Overviews across the reports: every reported parameter by period, and what each person holds and has done."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.functions.periods import Period, annual_deadline
from reportkit.functions.text import not_blank, text_eq, text_in, text_key
from reportkit.plans import compliance, equipment
from reportkit.plans.backfill import access_updates_of_months, productivity_of_months
from reportkit.plans.ingest import split_feed
from reportkit.plans.workload import HISTORY
from reportkit.sources import SOURCE_TABLES, load


# Parameters ----------------------------------------------------------------------------

def scorecard(tables: Mapping[str, DataFrame], months: Period = HISTORY, as_of_dates: Sequence = compliance.YEARLY_AS_OF) -> DataFrame:
    """One row per parameter and period with its value and that of the period before.

    Each parameter is computed for all of its periods in one plan.
    """
    dates, first = [], months.start.date()
    while first < months.end.date():
        first = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
        dates.append(first)
    row = lambda name, start, value: (F.lit(name).alias("parameter"), start.cast("date").alias("period_start"), value.cast("double").alias("value"))
    month = F.add_months("run_date", -1)

    updates = access_updates_of_months(tables["status_events"], tables["resource_cards"], dates)
    updates = updates.groupBy("run_date").agg(F.sum("cnt").alias("n")).select(*row("access_updates", month, F.col("n")))
    signed = productivity_of_months(tables, dates).groupBy("run_date").agg(F.try_divide(F.sum("cnt"), F.sum("cnt2")).alias("n"))
    signed = signed.select(*row("approver_productivity", month, F.col("n")))

    deadlines = [annual_deadline(d) for d in as_of_dates]
    filings = compliance.reserve_filings(tables["filings"], tables["filing_parties"], [d.period_day for d in deadlines])
    grades = compliance.graded_pairs(tables["legal_entities"], filings, tables["org_units"], deadlines)
    # only a year without any eligible entity lacks grades, and then all years do
    years = tables["filings"].sparkSession.range(1).select(F.explode(F.array(*[F.lit(d.period_day.year) for d in deadlines])).alias("period_year"))
    shares = grades.groupBy("period_year").agg(F.avg((F.col("type") == 0).cast("int")).alias("n"))
    shares = years.join(shares, "period_year", "left").select(
        *row("deadline_compliance", F.make_date("period_year", F.lit(1), F.lit(1)), F.col("n")))

    devices = equipment.equipment_inventory(tables["equipment_units"]).agg(F.sum("cnt").alias("n"))
    devices = devices.select(*row("equipment_inventory", F.lit(None), F.col("n")))
    values = updates.unionByName(signed).unionByName(shares).unionByName(devices)
    in_order = Window.partitionBy("parameter").orderBy("period_start")  # one row for each period
    return values.withColumn("previous", F.lag("value").over(in_order))


def parameter_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The value of each reported parameter for every period of the history, for a dashboard."""
    return scorecard({t: load(spark, source_dir, t) for t in SOURCE_TABLES})


# People --------------------------------------------------------------------------------

def _login(column: str) -> Column:
    """Comparison key of a login, NULL if blank."""
    return F.when(not_blank(column), text_key(column)).alias("login")


def handover_profile(history: DataFrame, filings: DataFrame, org: DataFrame, approvals: DataFrame) -> DataFrame:
    """Positions, sign-offs, filings and card events of each login.

    Card events name people only, so they are counted per name first; a name passes its counts to
    its login if all tables together know it under one login alone.
    """
    named = lambda df, name, login: df.where(not_blank(name) & not_blank(login)).select(text_key(name).alias("_name"), _login(login))
    owners = (named(org, "person_name", "login").union(named(filings, "initiator_name", "initiator_login"))
              .union(named(approvals, "approver_name", "login")).groupBy("_name")
              .agg(F.min("login").alias("login"), F.max("login").alias("_other")).where("login = _other").drop("_other"))
    by_name = history.groupBy(text_key("actor_name").alias("_name")).agg(
        F.count(F.lit(1)).alias("card_events"), F.max("created_at").alias("last_active"))

    held = text_eq("active", "1") & text_in("unit_type", ["2", "3"])
    parts = [
        org.groupBy(_login("login")).agg(F.count_if(held).alias("active_positions")),
        approvals.groupBy(_login("login")).agg(F.count(F.lit(1)).alias("signoffs"), F.max("created_at").alias("last_active")),
        filings.groupBy(_login("initiator_login")).agg(F.count(F.lit(1)).alias("initiated")),
        by_name.join(owners, "_name", "left").select("login", "card_events", "last_active"),
    ]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    counts = ["active_positions", "signoffs", "initiated", "card_events"]
    profile = merged.groupBy("login").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.max("last_active").alias("last_active"))
    return profile.where(F.col("login").isNotNull() | (sum(F.col(c) for c in counts) > 0))


def person_handover_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each person holds and has done, so that it can be handed over when they leave."""
    history, _ = split_feed(load(spark, source_dir, "status_events"))
    return handover_profile(history, *[load(spark, source_dir, t) for t in ("filings", "org_units", "approvals")])


# DuckDB statement of the profiles. The scorecard is tested against the single reports.
PERSON_HANDOVER_PROFILE_SQL = """
WITH history AS (
    SELECT DISTINCT ON (event_id) lower(rtrim(actor_name, ' ')) AS name, created_at FROM status_events
    WHERE coalesce(rtrim(card_id, ' '), '') <> '' AND status_code IS NOT NULL ORDER BY event_id, loaded_at
),
named AS (
    SELECT lower(rtrim(name, ' ')) AS name, lower(rtrim(login, ' ')) AS login FROM (
        SELECT person_name AS name, login FROM org_units UNION ALL SELECT initiator_name, initiator_login FROM filings
        UNION ALL SELECT approver_name, login FROM approvals)
    WHERE coalesce(rtrim(name, ' '), '') <> '' AND coalesce(rtrim(login, ' '), '') <> ''
),
owners AS (SELECT name, min(login) AS login FROM named GROUP BY name HAVING count(DISTINCT login) = 1),
deeds AS (
    SELECT login, CAST(lower(rtrim(active, ' ')) = '1' AND lower(rtrim(unit_type, ' ')) IN ('2', '3') AS INTEGER) AS p, 0 AS s, 0 AS i, 0 AS c,
           CAST(NULL AS TIMESTAMP) AS moment FROM org_units
    UNION ALL SELECT login, 0, 1, 0, 0, created_at FROM approvals
    UNION ALL SELECT initiator_login, 0, 0, 1, 0, NULL FROM filings
    UNION ALL SELECT o.login, 0, 0, 0, 1, h.created_at FROM history h LEFT JOIN owners o ON o.name = h.name
)
SELECT nullif(lower(rtrim(login, ' ')), '') AS login, CAST(coalesce(sum(p), 0) AS BIGINT) AS active_positions, CAST(sum(s) AS BIGINT) AS signoffs,
       CAST(sum(i) AS BIGINT) AS initiated, CAST(sum(c) AS BIGINT) AS card_events, max(moment) AS last_active
FROM deeds GROUP BY 1 HAVING nullif(lower(rtrim(login, ' ')), '') IS NOT NULL OR coalesce(sum(p), 0) + sum(s) + sum(i) + sum(c) > 0"""
