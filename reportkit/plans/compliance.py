"""Deadline compliance: did each legal entity confirm its year-end vacation-reserve
statement by 25 January, and who answers for a missing one?

Steps, each its own function so it can be checked alone:

1. ``eligible_entities``: domestic legal entities whose statement is required.
2. ``reserve_filings``: reserve statements for the reporting day, one row per party.
3. ``finance_staff``: active staff under an active finance-head position, found by a
   containment join on the position matrix.
4. ``responsible_lists``: per enterprise, the ordered and escaped list of that staff.
5. ``graded_pairs``: entities left-joined to statements by full name and graded.
6. ``compliance_header`` and ``deadline_compliance``: summary counts on every row, with
   rows numbered in name order without a single-partition window.

Several reporting years are graded in one pass: entities are crossed with a literal
table of the years (three rows, broadcast) and joined to the statements on
(name, year), instead of running the report once per year.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.functions.periods import AnnualDeadline, annual_deadline, date_literal, on_day, ts_literal
from reportkit.functions.rules import (
    LATE, MISSING, ON_TIME, UNCONFIRMED, deadline_status, sentinel_to_null, severity,
)
from reportkit.functions.text import (
    document_link, full_name, html_anchor, not_blank, path_with_backslashes, text_eq, text_in,
    text_key, text_not_in, xml_escape,
)
from reportkit.operators.dedup import fold_distinct
from reportkit.operators.joins import containment_join
from reportkit.operators.summaries import attach_row, number_rows, ordered_concat
from reportkit.sources import load
from reportkit.sources.tables import literal_rows

# Business literals of the compliance rule.
RESERVE_DOC_TYPE = "Vacation reserve calculation statement for accounting"
FINANCE_HEAD_TITLE = "Head of finance and economics unit"
DOMESTIC_COUNTRY = "Russia"
REQUIRED_CATEGORY = "NA"
EXCLUDED_LEGAL_FORMS = ("", "Foreign legal entity", "Branch")
NO_DATA = "No data"
LIST_SEPARATOR = ",\n"

# The standing run date of the compliance report.
DEFAULT_AS_OF = dt.datetime(2025, 2, 10, 10, 0, 0)

GRADE_COLUMNS = ["name_jur", "predpr", "rc", "account_number", "registration_number", "jur_person_name",
                 "period_date", "norm_date", "stat_confirm_date", "type", "rank"]
HEADER_COLUMNS = ["qty_vio", "qty_nrm", "cur_day", "vio_day", "nrm_prd"]


# 1. Eligible entities ---------------------------------------------------------------

def eligible_entities(entities: DataFrame) -> DataFrame:
    """Entities whose statement is required: entity_id, link, enterprise, legal_form, name, full_name."""
    kept = entities.where(
        text_eq("active", "1") & ~text_eq("category_flag", "2") & ~text_eq("position", "0")
        & ~text_eq("status", "80") & text_eq("country", DOMESTIC_COUNTRY)
        & text_eq("category_code", REQUIRED_CATEGORY) & text_not_in("legal_form", EXCLUDED_LEGAL_FORMS)
        & not_blank("entity_id"))
    rows = kept.select("entity_id", document_link("server", "replica_id", "universal_id").alias("link"),
                       "enterprise", "legal_form", "name")
    return fold_distinct(rows).withColumn("full_name", full_name("legal_form", "name"))


# 2. Reserve statements --------------------------------------------------------------

def reserve_filings(filings: DataFrame, parties: DataFrame, period_days: Sequence[dt.date]) -> DataFrame:
    """Reserve statements dated one of ``period_days``, paired with each named party.

    Adds ``period_year``, the year of the reporting day.
    """
    on_any_day = None
    for day in period_days:
        cond = on_day("period_date", day)
        on_any_day = cond if on_any_day is None else on_any_day | cond
    f = filings.where(on_any_day & not_blank("filing_id") & text_eq("doc_type", RESERVE_DOC_TYPE))
    f = f.select(
        "filing_id", document_link("server", "replica_id", "universal_id").alias("link"),
        "account_number", "registration_number", "period_date",
        sentinel_to_null("confirmed_at").alias("confirmed_at"), "initiator_login",
        F.concat("initiator_name", F.lit(" ("), "initiator_path", F.lit(")")).alias("initiator"),
        text_key("filing_id").alias("_fk"))
    p = parties.select(text_key("filing_id").alias("_fk"), "entity_name")
    paired = f.join(p, "_fk").drop("_fk")
    return fold_distinct(paired).withColumn("period_year", F.year("period_date"))


FILING_COLUMNS = ["filing_id", "link", "account_number", "registration_number", "period_date", "confirmed_at",
                  "initiator_login", "initiator", "entity_name"]


# 3-4. Responsible staff -------------------------------------------------------------

def finance_heads(org: DataFrame) -> DataFrame:
    return org.where(text_eq("active", "1") & text_eq("unit_type", "3")
                     & text_eq("unit_name", FINANCE_HEAD_TITLE) & not_blank("unit_id"))


def qualifying_staff(org: DataFrame) -> DataFrame:
    return org.where(text_eq("active", "1") & text_eq("unit_type", "2")
                     & not_blank("person_name") & not_blank("staff_id"))


def staff_head_pairs(org: DataFrame) -> DataFrame:
    """(staff row, head_id) pairs where the staff row's matrix names the head position."""
    heads = finance_heads(org).select(F.col("unit_id").alias("head_id"))
    return containment_join(qualifying_staff(org), "matrix_ids", heads, "head_id",
                            haystack_keys=["unit_id"], needle_keys=["head_id"])


def finance_staff(org: DataFrame) -> DataFrame:
    """Distinct (login, person_name, path with backslashes, enterprise) of finance staff."""
    rows = staff_head_pairs(org).select(
        "login", "person_name", path_with_backslashes("path").alias("path"), "enterprise")
    return fold_distinct(rows)


def responsible_lists(org: DataFrame) -> DataFrame:
    """Per enterprise key: shown enterprise, and the escaped ordered list of staff (may be NULL).

    One aggregation per enterprise builds the list; items with a NULL part are
    dropped from the list but the enterprise keeps its row.
    """
    staff = finance_staff(org).where(F.col("enterprise").isNotNull())
    item = F.concat("person_name", F.lit(" ("), "path", F.lit(")"))
    lists = ordered_concat(staff, [text_key("enterprise").alias("_ek")], item,
                           [text_key("person_name"), text_key("path"), item], LIST_SEPARATOR, "list",
                           extra=[F.min("enterprise").alias("enterprise")])
    return lists.select("_ek", "enterprise", xml_escape("list").alias("list"))


# 5. Grades --------------------------------------------------------------------------

def deadline_for_year(period_year: Column, due_month: int = 1, due_day: int = 25) -> Column:
    return F.make_date(period_year + 1, F.lit(due_month), F.lit(due_day))


def graded_pairs(entities: DataFrame, filings: DataFrame, org: DataFrame,
                 deadlines: Sequence[AnnualDeadline]) -> DataFrame:
    """Entity x reporting year, left-joined to that year's statements by name and graded.

    Returns the grade columns plus ``period_year``, ``entity_id``, ``filing_id``,
    ``initiator_login`` and the name sort key ``_name_key``.
    """
    spark = entities.sparkSession
    years = literal_rows(spark, T.StructType([T.StructField("period_year", T.IntegerType())]),
                         [(d.period_day.year,) for d in deadlines])
    e = (eligible_entities(entities).crossJoin(F.broadcast(years))
         .select("entity_id", F.col("link").alias("_elink"), "enterprise", "full_name", "period_year",
                 text_key("full_name").alias("_nk"), text_key("enterprise").alias("_ek")))
    f = filings.select(*[F.col(c) for c in FILING_COLUMNS if c != "link"],
                       F.col("link").alias("_flink"), "period_year", text_key("entity_name").alias("_nk"))
    joined = e.join(f, ["_nk", "period_year"], "left")
    lists = responsible_lists(org).select("_ek", "list")
    joined = joined.join(lists, "_ek", "left")

    deadline = deadline_for_year(F.col("period_year"))
    confirmed = F.col("confirmed_at")
    status = deadline_status("filing_id", confirmed, deadline)
    return joined.select(
        html_anchor("_elink", "full_name").alias("name_jur"),
        F.col("enterprise").alias("predpr"),
        F.when(F.col("filing_id").isNotNull(), F.col("initiator")).otherwise(F.col("list")).alias("rc"),
        "account_number",
        F.coalesce(html_anchor("_flink", "registration_number"), F.lit(NO_DATA)).alias("registration_number"),
        F.coalesce("entity_name", F.lit(NO_DATA)).alias("jur_person_name"),
        F.date_format(F.make_date("period_year", F.lit(12), F.lit(31)), "dd.MM.yyyy").alias("period_date"),
        F.date_format(deadline, "dd.MM.yyyy").alias("norm_date"),
        F.coalesce(F.date_format(confirmed, "dd.MM.yyyy"), F.lit(NO_DATA)).alias("stat_confirm_date"),
        status.cast("int").alias("type"),
        severity(status).alias("rank"),
        "period_year", "entity_id", "filing_id", "initiator_login", text_key("full_name").alias("_name_key"),
        F.col("confirmed_at").alias("_confirmed_at"))


def grades_for(spark: SparkSession, source_dir: str, as_of_dates: Sequence) -> DataFrame:
    deadlines = [annual_deadline(a) for a in as_of_dates]
    filings = reserve_filings(load(spark, source_dir, "filings"), load(spark, source_dir, "filing_parties"),
                              [d.period_day for d in deadlines])
    return graded_pairs(load(spark, source_dir, "legal_entities"), filings, load(spark, source_dir, "org_units"),
                        deadlines)


# 6. Header and report ---------------------------------------------------------------

def header_row(grades: DataFrame, deadline: AnnualDeadline) -> DataFrame:
    """One row: violation and compliant counts, run time, first overdue day, period label."""
    return grades.agg(
        F.count_if(F.col("type") > 0).alias("qty_vio"),
        F.count_if(F.col("type") == 0).alias("qty_nrm"),
    ).select("qty_vio", "qty_nrm", ts_literal(deadline.as_of).alias("cur_day"),
             date_literal(deadline.first_overdue_day).alias("vio_day"),
             F.lit(deadline.period_label).alias("nrm_prd"))


def deadline_compliance(grades: DataFrame, deadline: AnnualDeadline) -> DataFrame:
    """Numbered detail rows with the header on each, or the header alone when there are none."""
    numbered = number_rows(grades, [F.col("_name_key").asc_nulls_first(), "entity_id", "filing_id"],
                           "row_number")
    header = header_row(numbered, deadline)
    detail = attach_row(numbered.select(F.col("row_number").cast("int").alias("row_number"), *GRADE_COLUMNS), header)
    detail = detail.select(*HEADER_COLUMNS, "row_number", *GRADE_COLUMNS)
    types = dict(detail.dtypes)
    lone = header.where((F.col("qty_vio") + F.col("qty_nrm")) == 0).select(
        *HEADER_COLUMNS, *[F.lit(None).cast(types[c]).alias(c) for c in ["row_number", *GRADE_COLUMNS]])
    return detail.unionByName(lone)


def deadline_compliance_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every eligible entity's statement graded against the deadline, with summary counts."""
    return deadline_compliance(grades_for(spark, source_dir, [as_of]), annual_deadline(as_of))


def entity_filing_grades(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Entity-statement pairs graded against the deadline (the report's detail columns)."""
    return grades_for(spark, source_dir, [as_of]).select(*GRADE_COLUMNS)


def compliance_header(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The compliance summary row."""
    return header_row(grades_for(spark, source_dir, [as_of]), annual_deadline(as_of))


def eligible_legal_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domestic legal entities whose year-end reserve statement is required."""
    return eligible_entities(load(spark, source_dir, "legal_entities"))


def reserve_filings_for_period(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reserve statements for the year-end reporting day, one row per named party."""
    day = annual_deadline(as_of).period_day
    return reserve_filings(load(spark, source_dir, "filings"), load(spark, source_dir, "filing_parties"),
                           [day]).select(*FILING_COLUMNS)


def finance_head_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active staff reporting through the position matrix to an active finance head."""
    return finance_staff(load(spark, source_dir, "org_units"))


def responsible_party_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per enterprise, the ordered, escaped list of finance staff."""
    return responsible_lists(load(spark, source_dir, "org_units")).select("enterprise", "list")


def compliance_counts_by_enterprise(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Missing, unconfirmed, late and on-time counts per enterprise."""
    g = grades_for(spark, source_dir, [as_of])
    return g.groupBy("predpr").agg(
        F.count_if(F.col("type") == MISSING).alias("missing"),
        F.count_if(F.col("type") == UNCONFIRMED).alias("unconfirmed"),
        F.count_if(F.col("type") == LATE).alias("late"),
        F.count_if(F.col("type") == ON_TIME).alias("on_time"),
        F.count(F.lit(1)).alias("total"))


# The run dates compared across reporting years.
YEARLY_AS_OF = (dt.datetime(2023, 2, 10), dt.datetime(2024, 2, 10), dt.datetime(2025, 2, 10))


def deadline_compliance_by_year(spark: SparkSession, source_dir: str, as_of_dates=YEARLY_AS_OF) -> DataFrame:
    """Graded entity-statement rows per reporting year and grade, all years in one pass."""
    g = grades_for(spark, source_dir, list(as_of_dates))
    return g.groupBy(F.col("period_year").cast("int").alias("period_year"), "type").agg(
        F.count(F.lit(1)).alias("rows"))


def reporting_as_of_dates(filings: DataFrame) -> list[dt.datetime]:
    """A run date (10 February of the next year) for every year whose end some reserve statement reports on."""
    day = F.to_date("period_date")
    ends = filings.where(text_in("doc_type", [RESERVE_DOC_TYPE]) & (F.month(day) == 12) & (F.dayofmonth(day) == 31))
    years = sorted(r[0] for r in ends.select(F.year(day)).distinct().collect())
    return [dt.datetime(year + 1, 2, 10) for year in years]


def enterprise_confirmation_delays(spark: SparkSession, source_dir: str, as_of_dates=None,
                                   accuracy: int = 10_000) -> DataFrame:
    """Per enterprise and reporting year: matched statements, how many were confirmed and
    late, and the median days from 31 December to confirmation.

    Shows which enterprises drift towards the deadline before they start missing it.
    Covers every reporting year in the tables unless ``as_of_dates`` names run dates.
    The median comes from a fixed-size quantile sketch per group.
    """
    dates = as_of_dates or reporting_as_of_dates(load(spark, source_dir, "filings")) or YEARLY_AS_OF
    g = grades_for(spark, source_dir, list(dates)).where(F.col("filing_id").isNotNull())
    days = F.datediff(F.to_date("_confirmed_at"), F.make_date("period_year", F.lit(12), F.lit(31)))
    return (g.groupBy("predpr", F.col("period_year").cast("int").alias("period_year"))
            .agg(F.count(F.lit(1)).alias("statements"),
                 F.count("_confirmed_at").alias("confirmed"),
                 F.count_if(F.col("type") == LATE).alias("late"),
                 F.percentile_approx(days, 0.5, accuracy).alias("median_days_to_confirm")))


def compliance_responsible_coverage(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per enterprise: missing statements, how many name a responsible list, and how many
    people that list holds, to find enterprises that rely on one person.
    """
    g = grades_for(spark, source_dir, [as_of]).where(F.col("type") == MISSING)
    per = g.groupBy("predpr").agg(F.count(F.lit(1)).alias("missing"),
                                  F.count("rc").alias("missing_with_list"),
                                  F.max(F.size(F.split("rc", LIST_SEPARATOR))).alias("_people"))
    return per.select("predpr", "missing", "missing_with_list",
                      F.when(F.col("missing_with_list") > 0, F.col("_people")).cast("int").alias("people_listed"))


def enterprises_without_responsible(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enterprises with eligible entities but no finance staff to name."""
    e = eligible_entities(load(spark, source_dir, "legal_entities")).where(F.col("enterprise").isNotNull())
    per = e.groupBy(text_key("enterprise").alias("_ek")).agg(
        F.min("enterprise").alias("enterprise"), F.count_distinct("entity_id").alias("entities"))
    named = responsible_lists(load(spark, source_dir, "org_units")).where(F.col("list").isNotNull())
    return per.join(named.select("_ek"), "_ek", "left_anti").select("enterprise", "entities")


def head_positions_without_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active finance-head positions that no qualifying staff position reports to."""
    org = load(spark, source_dir, "org_units")
    matched = staff_head_pairs(org).select(F.col("head_id").alias("unit_id")).distinct()
    return finance_heads(org).join(matched, "unit_id", "left_anti").select("unit_id", "enterprise", "path")


def unmatched_filing_parties(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Party names on reserve statements that match no eligible entity's full name."""
    f = reserve_filings_for_period(spark, source_dir, as_of).where(F.col("entity_name").isNotNull())
    names = eligible_legal_entities(spark, source_dir).select(text_key("full_name").alias("_nk"))
    return (f.withColumn("_nk", text_key("entity_name")).join(names, "_nk", "left_anti")
            .select("filing_id", "entity_name", "registration_number"))


def name_variant_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full names that several entities share once case and trailing spaces are ignored."""
    e = load(spark, source_dir, "legal_entities").withColumn("_full", full_name("legal_form", "name"))
    e = e.where(F.col("_full").isNotNull())
    return (e.groupBy(text_key("_full").alias("name_key"))
            .agg(F.count_distinct("entity_id").alias("entities"), F.count_distinct("_full").alias("spellings"))
            .where(F.col("entities") > 1))


def year_end_statements(filings: DataFrame) -> DataFrame:
    """Reserve statements for the last day of any year."""
    return filings.where(text_eq("doc_type", RESERVE_DOC_TYPE) & (F.month("period_date") == 12)
                         & (F.dayofmonth("period_date") == 31))


def filing_confirmation_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year-end statement: on time, late or unconfirmed, and days after the deadline."""
    f = year_end_statements(load(spark, source_dir, "filings")).where(not_blank("filing_id"))
    year = F.year("period_date")
    deadline = deadline_for_year(year)
    confirmed = sentinel_to_null("confirmed_at")
    days = F.datediff(F.to_date(confirmed), deadline)
    state = (F.when(confirmed.isNull(), F.lit("unconfirmed"))
             .when(days > 0, F.lit("late")).otherwise(F.lit("on_time")))
    return f.select("filing_id", year.alias("period_year"), state.alias("state"),
                    days.cast("int").alias("days_after_deadline"))


def approx_confirmation_delay_quantiles(spark: SparkSession, source_dir: str,
                                        accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile confirmation delay (days after 31 December) per year.

    ``percentile_approx`` keeps a bounded sketch per year whatever the number of rows;
    its rank error is at most 1/accuracy of the year's count.
    """
    f = year_end_statements(load(spark, source_dir, "filings"))
    confirmed = sentinel_to_null("confirmed_at")
    f = f.where(confirmed.isNotNull())
    start = F.make_timestamp_ntz(F.year("period_date"), F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0))
    delay = F.timestamp_diff("MICROSECOND", start, confirmed) / F.lit(86_400_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return (f.groupBy(F.year("period_date").alias("period_year"))
            .agg(F.count(F.lit(1)).alias("filings"), q.alias("_q"))
            .select("period_year", "filings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))



# DuckDB statements of what the compliance queries return -----------------------------

def _k(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


def _compliance_ctes(period_years: Sequence[int]) -> str:
    days = " OR ".join(
        f"(f.period_date >= TIMESTAMP '{y}-12-31' AND f.period_date < TIMESTAMP '{y + 1}-01-01')"
        for y in period_years)
    years = ", ".join(f"({y})" for y in period_years)
    return f"""
WITH eligible AS (
    SELECT min(entity_id) AS entity_id, min(link) AS link, min(enterprise) AS enterprise,
           min(legal_form) AS legal_form, min(name) AS name, min(legal_form) || ' ' || min(name) AS full_name
    FROM (SELECT entity_id, 'Notes://' || server || '/' || replica_id || '/0/' || universal_id AS link,
                 enterprise, legal_form, name
          FROM legal_entities
          WHERE {_k('active')} = '1' AND {_k('category_flag')} <> '2' AND {_k('position')} <> '0'
            AND {_k('status')} <> '80' AND {_k('country')} = 'russia' AND {_k('category_code')} = 'na'
            AND {_k('legal_form')} NOT IN ('', 'foreign legal entity', 'branch')
            AND coalesce(rtrim(entity_id, ' '), '') <> '')
    GROUP BY {_k('entity_id')}, {_k('link')}, {_k('enterprise')}, {_k('legal_form')}, {_k('name')}
),
filings_p AS (
    SELECT min(filing_id) AS filing_id, min(link) AS link, min(account_number) AS account_number,
           min(registration_number) AS registration_number, period_date, confirmed_at,
           min(initiator_login) AS initiator_login, min(initiator) AS initiator, min(entity_name) AS entity_name,
           CAST(year(period_date) AS INTEGER) AS period_year
    FROM (SELECT f.filing_id, 'Notes://' || f.server || '/' || f.replica_id || '/0/' || f.universal_id AS link,
                 f.account_number, f.registration_number, f.period_date,
                 CASE WHEN f.confirmed_at = TIMESTAMP '1900-01-01 00:00:00' THEN NULL ELSE f.confirmed_at END
                     AS confirmed_at,
                 f.initiator_login, f.initiator_name || ' (' || f.initiator_path || ')' AS initiator, p.entity_name
          FROM filings f JOIN filing_parties p ON {_k('p.filing_id')} = {_k('f.filing_id')}
          WHERE coalesce(rtrim(f.filing_id, ' '), '') <> ''
            AND {_k('f.doc_type')} = 'vacation reserve calculation statement for accounting'
            AND ({days}))
    GROUP BY {_k('filing_id')}, {_k('link')}, {_k('account_number')}, {_k('registration_number')},
             period_date, confirmed_at, {_k('initiator_login')}, {_k('initiator')}, {_k('entity_name')}
),
heads AS (
    SELECT unit_id, enterprise, path FROM org_units
    WHERE {_k('active')} = '1' AND {_k('unit_type')} = '3'
      AND {_k('unit_name')} = 'head of finance and economics unit' AND coalesce(rtrim(unit_id, ' '), '') <> ''
),
staff_rows AS (
    SELECT s.* FROM org_units s
    WHERE {_k('s.active')} = '1' AND {_k('s.unit_type')} = '2'
      AND coalesce(rtrim(s.person_name, ' '), '') <> '' AND coalesce(rtrim(s.staff_id, ' '), '') <> ''
      AND EXISTS (SELECT 1 FROM heads h WHERE contains(upper(s.matrix_ids), upper(h.unit_id)))
),
staff AS (
    SELECT min(login) AS login, min(person_name) AS person_name, min(path) AS path, min(enterprise) AS enterprise
    FROM (SELECT login, person_name, replace(path, '|', chr(92)) AS path, enterprise FROM staff_rows)
    GROUP BY {_k('login')}, {_k('person_name')}, {_k('path')}, {_k('enterprise')}
),
lists AS (
    SELECT {_k('enterprise')} AS ek, min(enterprise) AS enterprise,
           replace(replace(replace(
               string_agg(person_name || ' (' || path || ')', ',' || chr(10)
                          ORDER BY {_k('person_name')}, {_k('path')}, person_name || ' (' || path || ')'),
               '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS list
    FROM staff WHERE enterprise IS NOT NULL GROUP BY 1
),
years AS (SELECT * FROM (VALUES {years}) AS t(period_year)),
grades AS (
    SELECT '<A HRef="' || e.link || '">' || e.full_name || '</A>' AS name_jur, e.enterprise AS predpr,
           CASE WHEN f.filing_id IS NOT NULL THEN f.initiator ELSE l.list END AS rc,
           f.account_number,
           coalesce('<A HRef="' || f.link || '">' || f.registration_number || '</A>', 'No data')
               AS registration_number,
           coalesce(f.entity_name, 'No data') AS jur_person_name,
           '31.12.' || y.period_year AS period_date, '25.01.' || (y.period_year + 1) AS norm_date,
           coalesce(strftime(f.confirmed_at, '%d.%m.%Y'), 'No data') AS stat_confirm_date,
           CASE WHEN f.filing_id IS NULL THEN 1 WHEN f.confirmed_at IS NULL THEN 2
                WHEN CAST(f.confirmed_at AS DATE) > make_date(y.period_year + 1, 1, 25) THEN 3 ELSE 0 END AS type,
           y.period_year, e.entity_id, f.filing_id, f.initiator_login, {_k('e.full_name')} AS name_key
    FROM eligible e CROSS JOIN years y
    LEFT JOIN filings_p f ON {_k('f.entity_name')} = {_k('e.full_name')} AND f.period_year = y.period_year
    LEFT JOIN lists l ON l.ek = {_k('e.enterprise')}
),
graded AS (
    SELECT *, CASE type WHEN 1 THEN '3' WHEN 2 THEN '1' WHEN 3 THEN '1' END AS rank FROM grades
)
"""


_GRADE_LIST = ("name_jur, predpr, rc, account_number, registration_number, jur_person_name, period_date, "
               "norm_date, stat_confirm_date, type, rank")
_HEADER_SQL = """
header AS (
    SELECT CAST(count(*) FILTER (WHERE type > 0) AS BIGINT) AS qty_vio,
           CAST(count(*) FILTER (WHERE type = 0) AS BIGINT) AS qty_nrm,
           TIMESTAMP '2025-02-10 10:00:00' AS cur_day, DATE '2025-01-26' AS vio_day,
           '01.01.2024 - 31.12.2024' AS nrm_prd
    FROM graded
)
"""

ELIGIBLE_LEGAL_ENTITIES_SQL = _compliance_ctes([2024]) + "SELECT * FROM eligible"
RESERVE_FILINGS_FOR_PERIOD_SQL = _compliance_ctes([2024]) + """
SELECT filing_id, link, account_number, registration_number, period_date, confirmed_at, initiator_login,
       initiator, entity_name FROM filings_p"""
FINANCE_HEAD_STAFF_SQL = _compliance_ctes([2024]) + "SELECT * FROM staff"
RESPONSIBLE_PARTY_LISTS_SQL = _compliance_ctes([2024]) + "SELECT enterprise, list FROM lists"
ENTITY_FILING_GRADES_SQL = _compliance_ctes([2024]) + f"SELECT {_GRADE_LIST} FROM graded"
COMPLIANCE_HEADER_SQL = _compliance_ctes([2024]) + "," + _HEADER_SQL + "SELECT * FROM header"
DEADLINE_COMPLIANCE_REPORT_SQL = _compliance_ctes([2024]) + "," + _HEADER_SQL + f"""
SELECT h.*, CAST(row_number() OVER (ORDER BY g.name_key NULLS FIRST, g.entity_id NULLS FIRST,
                                     g.filing_id NULLS FIRST) AS INTEGER) AS row_number,
       {", ".join("g." + c for c in _GRADE_LIST.split(", "))}
FROM header h CROSS JOIN graded g
UNION ALL
SELECT h.*, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM header h WHERE h.qty_vio + h.qty_nrm = 0
"""
COMPLIANCE_COUNTS_BY_ENTERPRISE_SQL = _compliance_ctes([2024]) + """
SELECT predpr,
       CAST(count(*) FILTER (WHERE type = 1) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE type = 2) AS BIGINT) AS unconfirmed,
       CAST(count(*) FILTER (WHERE type = 3) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE type = 0) AS BIGINT) AS on_time,
       CAST(count(*) AS BIGINT) AS total
FROM graded GROUP BY predpr"""
DEADLINE_COMPLIANCE_BY_YEAR_SQL = _compliance_ctes([2022, 2023, 2024]) + """
SELECT CAST(period_year AS INTEGER) AS period_year, type, CAST(count(*) AS BIGINT) AS rows
FROM graded GROUP BY 1, 2"""
COMPLIANCE_RESPONSIBLE_COVERAGE_SQL = _compliance_ctes([2024]) + """
SELECT predpr, CAST(count(*) AS BIGINT) AS missing, CAST(count(rc) AS BIGINT) AS missing_with_list,
       CAST(max(CASE WHEN rc IS NOT NULL THEN len(string_split(rc, ',' || chr(10))) END) AS INTEGER) AS people_listed
FROM graded WHERE type = 1 GROUP BY predpr"""
ENTERPRISES_WITHOUT_RESPONSIBLE_SQL = _compliance_ctes([2024]) + f"""
SELECT min(enterprise) AS enterprise, CAST(count(DISTINCT entity_id) AS BIGINT) AS entities
FROM eligible e WHERE enterprise IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lists l WHERE l.ek = {_k('e.enterprise')} AND l.list IS NOT NULL)
GROUP BY {_k('enterprise')}"""
HEAD_POSITIONS_WITHOUT_STAFF_SQL = _compliance_ctes([2024]) + """
SELECT h.unit_id, h.enterprise, h.path FROM heads h
WHERE NOT EXISTS (SELECT 1 FROM staff_rows s WHERE contains(upper(s.matrix_ids), upper(h.unit_id)))"""
UNMATCHED_FILING_PARTIES_SQL = _compliance_ctes([2024]) + f"""
SELECT filing_id, entity_name, registration_number FROM filings_p f
WHERE entity_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM eligible e WHERE {_k('e.full_name')} = {_k('f.entity_name')})"""
NAME_VARIANT_COLLISIONS_SQL = f"""
SELECT {_k("legal_form || ' ' || name")} AS name_key, CAST(count(DISTINCT entity_id) AS BIGINT) AS entities,
       CAST(count(DISTINCT legal_form || ' ' || name) AS BIGINT) AS spellings
FROM legal_entities WHERE legal_form IS NOT NULL AND name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT entity_id) > 1"""
FILING_CONFIRMATION_LAGS_SQL = f"""
SELECT filing_id, CAST(year(period_date) AS INTEGER) AS period_year,
       CASE WHEN c IS NULL THEN 'unconfirmed'
            WHEN CAST(c AS DATE) > make_date(year(period_date) + 1, 1, 25) THEN 'late' ELSE 'on_time' END AS state,
       CAST(CAST(c AS DATE) - make_date(year(period_date) + 1, 1, 25) AS INTEGER) AS days_after_deadline
FROM (SELECT *, CASE WHEN confirmed_at = TIMESTAMP '1900-01-01 00:00:00' THEN NULL ELSE confirmed_at END AS c
      FROM filings)
WHERE coalesce(rtrim(filing_id, ' '), '') <> ''
  AND {_k('doc_type')} = 'vacation reserve calculation statement for accounting'
  AND month(period_date) = 12 AND day(period_date) = 31"""
VIOLATIONS_BY_RESPONSIBLE_PERSON_SQL = _compliance_ctes([2024]) + f""",
answers AS (
    SELECT {_k('initiator_login')} AS login, type, 1 AS n FROM graded WHERE type IN (2, 3)
    UNION ALL
    SELECT s.login, 1 AS type, 1 AS n
    FROM graded g LEFT JOIN (SELECT DISTINCT {_k('login')} AS login, {_k('enterprise')} AS ek FROM staff
                             WHERE path IS NOT NULL AND login IS NOT NULL) s ON s.ek = {_k('g.predpr')}
    WHERE g.type = 1
)
SELECT login, CAST(count(*) FILTER (WHERE type = 1) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE type = 2) AS BIGINT) AS unconfirmed,
       CAST(count(*) FILTER (WHERE type = 3) AS BIGINT) AS late, CAST(count(*) AS BIGINT) AS total
FROM answers GROUP BY login"""
