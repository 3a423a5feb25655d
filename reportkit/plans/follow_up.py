"""What to do about broken deadlines and controls: whom to remind of missing statements, which
misspelt party name hides a filed one, and which documents were approved against the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.rules import LATE, MISSING, UNCONFIRMED
from reportkit.functions.text import full_name, not_blank, text_key
from reportkit.operators.similarity import similar_pairs
from reportkit.plans.compliance import (
    DEFAULT_AS_OF, VIOLATIONS_BY_RESPONSIBLE_PERSON_SQL, eligible_entities, finance_staff, grades_for, year_end_statements,
)
from reportkit.plans.productivity import FIRST_LEVEL
from reportkit.sources import load

# A party name at most so many edits from an eligible entity's name is taken for a misspelling of it.
MISSPELT_EDITS = 2


# Reminders -----------------------------------------------------------------------------

def answerable_counts(grades: DataFrame, org: DataFrame) -> DataFrame:
    """Violations per login of the person who answers for them; NULL for those nobody answers for.

    The initiator answers for a statement that was filed, the finance staff of the enterprise for
    a missing one. Missing statements are counted per enterprise before they are spread over its
    staff, so the join sees one row for each enterprise, however many entities it has.
    """
    missing = (grades.where(F.col("type") == MISSING).groupBy(text_key("predpr").alias("_ek"))
               .agg(F.count(F.lit(1)).alias("missing")))
    staff = (finance_staff(org).where(F.col("path").isNotNull() & F.col("login").isNotNull())
             .select(text_key("enterprise").alias("_ek"), text_key("login").alias("login")).distinct())
    by_staff = missing.join(staff, "_ek", "left").select(
        "login", "missing", F.lit(0).cast("long").alias("unconfirmed"), F.lit(0).cast("long").alias("late"))
    by_initiator = (grades.where(F.col("type").isin(UNCONFIRMED, LATE)).groupBy(text_key("initiator_login").alias("login"))
                    .agg(F.lit(0).cast("long").alias("missing"), F.count_if(F.col("type") == UNCONFIRMED).alias("unconfirmed"),
                         F.count_if(F.col("type") == LATE).alias("late")))
    counts = ["missing", "unconfirmed", "late"]
    return (by_staff.unionByName(by_initiator).groupBy("login").agg(*[F.sum(c).alias(c) for c in counts])
            .withColumn("total", F.expr(" + ".join(counts))))


def violations_by_responsible_person(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Missing, unconfirmed and late reserve statements for each person who answers for them."""
    return answerable_counts(grades_for(spark, source_dir, [as_of]), load(spark, source_dir, "org_units"))


# Party names ---------------------------------------------------------------------------

def unmatched_names(filings: DataFrame, parties: DataFrame, eligible: DataFrame) -> DataFrame:
    """Party names on year-end statements that are no eligible entity's full name, with their statements."""
    statements = year_end_statements(filings).where(not_blank("filing_id")).select(text_key("filing_id").alias("_fk")).distinct()
    named = (parties.where(not_blank("entity_name")).select(text_key("filing_id").alias("_fk"), text_key("entity_name").alias("entity_name"))
             .distinct().join(statements, "_fk").groupBy("entity_name").agg(F.count(F.lit(1)).alias("statements")))
    return named.join(eligible.select(text_key("full_name").alias("entity_name")), "entity_name", "left_anti")


def repaired_names(filings: DataFrame, parties: DataFrame, entities: DataFrame) -> DataFrame:
    """Why each unmatched party name matches no eligible entity, and which one is probably meant.

    A name is compared with full names and with names that lack the legal form. Suggestions are
    the eligible entities reached with the fewest edits, all of them if several tie.
    """
    eligible = eligible_entities(entities)
    names = unmatched_names(filings, parties, eligible)
    known = entities.select(text_key(full_name("legal_form", "name")).alias("entity_name"), F.lit("not eligible").alias("cause")).distinct()
    names = names.join(known, "entity_name", "left")

    written = (eligible.select(text_key("full_name").alias("suggestion"), F.explode(F.array(text_key("full_name"), text_key("name"))).alias("_written"))
               .where(F.col("suggestion").isNotNull()).distinct())
    near = similar_pairs(names.where(F.col("cause").isNull()), "entity_name", written, "_written", MISSPELT_EDITS)
    reached = near.join(written, "_written").groupBy("entity_name", "suggestion").agg(F.min("edits").alias("edits"))
    fewest = reached.groupBy("entity_name").agg(F.min("edits").alias("edits"))
    suggested = reached.join(fewest, ["entity_name", "edits"])
    return names.join(suggested, "entity_name", "left").select(
        "entity_name", F.coalesce("cause", F.when(F.col("suggestion").isNotNull(), "similar"), F.lit("unknown")).alias("cause"),
        "suggestion", "edits", "statements")


def party_name_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Party names that hide filed statements, with the eligible entity probably meant."""
    return repaired_names(*[load(spark, source_dir, t) for t in ("filings", "filing_parties", "legal_entities")])


# Approval control ----------------------------------------------------------------------

def control_breaches(projects: DataFrame, approvals: DataFrame) -> DataFrame:
    """Confirmed documents without a prior first-level sign-off, signed late, or signed by one person at several levels.

    Sign-offs are summed up per document and signer first. One signer's levels differ if the
    least and the greatest do, so no list of them is kept.
    """
    confirmed = projects.where(F.col("confirmed_at").isNotNull()).select("id", "project_id", "confirmed_at")
    signs = approvals.select(text_key("project_id").alias("_pk"), text_key("login").alias("_login"), "level", "created_at")
    per_signer = (confirmed.select("id", "confirmed_at", text_key("project_id").alias("_pk")).join(signs, "_pk")
                  .groupBy("id", "_login").agg(
                      F.count_if(F.col("created_at") > F.col("confirmed_at")).alias("late"),
                      F.max((F.col("level") == FIRST_LEVEL) & (F.col("created_at") <= F.col("confirmed_at"))).alias("in_time"),
                      (F.min("level") != F.max("level")).alias("repeats")))
    per_document = per_signer.groupBy("id").agg(
        F.sum("late").alias("late_signoffs"), F.max("in_time").alias("_signed"),
        F.count_if(F.col("repeats") & F.col("_login").isNotNull()).alias("repeat_signers"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    audited = confirmed.join(per_document, "id", "left").select(
        "id", "project_id", "confirmed_at", (~F.coalesce("_signed", F.lit(False))).alias("unsigned"),
        count("late_signoffs"), count("repeat_signers"))
    return audited.where("unsigned OR late_signoffs > 0 OR repeat_signers > 0")


def approval_control_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed documents of every kind whose approval broke a control."""
    return control_breaches(load(spark, source_dir, "projects"), load(spark, source_dir, "approvals"))


# DuckDB statements of what these queries return. Party names are tested against plain Python.
APPROVAL_CONTROL_BREACHES_SQL = """
WITH docs AS (SELECT id, project_id, confirmed_at, lower(rtrim(project_id, ' ')) AS pk FROM projects WHERE confirmed_at IS NOT NULL),
signs AS (SELECT lower(rtrim(project_id, ' ')) AS pk, lower(rtrim(login, ' ')) AS lk, level, created_at FROM approvals),
audited AS (
    SELECT id, project_id, confirmed_at,
           NOT EXISTS (SELECT 1 FROM signs s WHERE s.pk = d.pk AND level = 1 AND created_at <= confirmed_at) AS unsigned,
           coalesce((SELECT count(*) FROM signs s WHERE s.pk = d.pk AND created_at > d.confirmed_at), 0) AS late_signoffs,
           (SELECT count(*) FROM (SELECT s.pk, lk FROM signs s GROUP BY s.pk, lk HAVING count(DISTINCT level) > 1) r
            WHERE r.pk = d.pk AND lk IS NOT NULL) AS repeat_signers
    FROM docs d
)
SELECT * FROM audited WHERE unsigned OR late_signoffs > 0 OR repeat_signers > 0"""
