"""Approver productivity: last month's level-1 sign-offs by access specialists on nine
kinds of documents, crediting each document once, with per-approver and overall totals.

A sign-off row pairs an approvals row with a specialist position of the same login (a
login holding two positions gives two rows) and with a confirmed, indexed document.
``cnt`` marks one row per document and ``cnt2`` one row per approver name; both are
found by aggregates joined back instead of windows, so a specialist who signs a third
of all documents is never sorted in one task. Totals are aggregates joined back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.functions.periods import Period, month_start, previous_month
from reportkit.functions.text import described_link, document_link, text_in, text_key
from reportkit.operators.dedup import null_safe_join
from reportkit.operators.summaries import attach_row, placeholder_if_empty
from reportkit.session import checkpoint_dir
from reportkit.sources import load

# Organisation paths of access-specialist positions.
SPECIALIST_PATHS = ("HQ|ASEC|C6|Team lead - specialist C6", "HQ|ASEC|C6|Specialist C6")

# Kinds of documents whose sign-offs count towards productivity.
REPORTED_DOC_TYPES = (
    "IT system administrator manual",
    "Physical access passport",
    "Employee transfer request",
    "Employment application",
    "Order on creating or changing structure",
    "Order on changing structure by board decision",
    "Acting duties appointment request",
    "IT work card",
    "Internship permit for a position",
)
FIRST_LEVEL = 1
NO_DOCUMENTS = "No documents found"

# The standing run date: the report covers the calendar month before it.
DEFAULT_AS_OF = dt.date(2025, 4, 11)

REPORT_COLUMNS = ["fio", "link_plus_fio", "cnt", "cnt2", "link1", "registration_number", "statconfirmdate",
                  "approver_total", "grand_total"]


def specialists(org: DataFrame) -> DataFrame:
    """Access-specialist positions (active or not) with a link to each position."""
    return org.where(text_in("path", SPECIALIST_PATHS)).select(
        "unit_id", "login", "person_name", "path",
        document_link("server", "replica_id", "universal_id").alias("link"),
        "server", "replica_id", "universal_id")


def confirmed_projects(index: DataFrame, projects: DataFrame, period: Period | None) -> DataFrame:
    """Indexed documents of the reported kinds confirmed in ``period`` (any time if None)."""
    kept = projects.where(text_in("doc_type", REPORTED_DOC_TYPES))
    if period is not None:
        kept = kept.where(period.contains("confirmed_at"))
    kept = kept.join(index.select("id"), "id", "left_semi")
    return kept.select(
        "project_id", described_link("server", "replica_id", "universal_id", "doc_type").alias("link1"),
        "registration_number", "confirmed_at")


def signoff_pairs(org: DataFrame, index: DataFrame, projects: DataFrame, approvals: DataFrame,
                  period: Period | None) -> DataFrame:
    """Level-1 sign-offs by specialists on reported documents: one row per (sign-off, position)."""
    pos = specialists(org).select(
        text_key("login").alias("_lk"), F.col("unit_id").alias("_unit"), F.col("path").alias("_path"),
        F.col("server").alias("_ps"), F.col("replica_id").alias("_pr"), F.col("universal_id").alias("_pu"))
    proj = confirmed_projects(index, projects, period).withColumnRenamed("project_id", "_project_id").withColumn(
        "_pk", text_key("_project_id"))
    signs = approvals.where(F.col("level") == FIRST_LEVEL).select(
        "visa_id", "approver_name", text_key("login").alias("_lk"), text_key("project_id").alias("_pk"))
    pairs = signs.join(pos, "_lk").join(proj, "_pk")
    return pairs.select(
        "visa_id", "_unit", "_pk", "_path", "confirmed_at",
        F.col("approver_name").alias("fio"),
        described_link("_ps", "_pr", "_pu", F.concat("approver_name", F.lit(" "), "_path")).alias("link_plus_fio"),
        "link1", "registration_number", F.col("confirmed_at").alias("statconfirmdate"))


def credited_signoffs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The report's rows with credits and totals, each combination of the ``by`` columns a report of its own.

    The pairs are written once to the shared checkpoint folder, because four
    aggregates read them: the first row per document (``cnt``), the first row per
    name (``cnt2``), documents credited per name (``approver_total``) and the
    number of documents (``grand_total``). Each aggregate is joined back on its key.
    """
    checkpoint_dir(pairs.sparkSession)
    pairs = pairs.withColumn("_fio_key", text_key("fio")).checkpoint(eager=True)
    row_by_name = F.struct("_fio_key", "fio", "visa_id", "_unit")
    row_by_project = F.struct("_pk", "visa_id", "_unit")
    first_per_project = pairs.groupBy(*by, "_pk").agg(F.min(row_by_name).alias("_first"))
    credited = first_per_project.select(*by, "_first._fio_key")
    per_name = credited.groupBy(*by, "_fio_key").agg(F.count(F.lit(1)).cast("long").alias("approver_total"))
    first_per_name = pairs.groupBy(*by, "_fio_key").agg(F.min(row_by_project).alias("_first2"))
    grand = first_per_project.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("grand_total"))
    rows = (pairs.join(first_per_project, [*by, "_pk"])
            .transform(lambda d: null_safe_join(d, first_per_name, [*by, "_fio_key"]))
            .transform(lambda d: null_safe_join(d, per_name, [*by, "_fio_key"], "left")))
    return (rows.join(grand, list(by)) if by else attach_row(rows, grand)).select(
        *by, "fio", "link_plus_fio",
        (row_by_name == F.col("_first")).cast("int").alias("cnt"),
        (row_by_project == F.col("_first2")).cast("int").alias("cnt2"),
        "link1", "registration_number", "statconfirmdate",
        F.coalesce("approver_total", F.lit(0)).cast("long").alias("approver_total"), "grand_total")


# The report's only row when there are no sign-offs.
EMPTY_REPORT = {"fio": NO_DOCUMENTS, "cnt": 0, "cnt2": 0, "approver_total": 0, "grand_total": 0}


def approver_productivity(pairs: DataFrame) -> DataFrame:
    """The productivity report: credited rows with totals, or one placeholder row."""
    return placeholder_if_empty(credited_signoffs(pairs), EMPTY_REPORT)


def _pairs_for(spark: SparkSession, source_dir: str, period: Period | None) -> DataFrame:
    return signoff_pairs(load(spark, source_dir, "org_units"), load(spark, source_dir, "project_index"),
                         load(spark, source_dir, "projects"), load(spark, source_dir, "approvals"), period)


def approver_productivity_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last month's specialist sign-offs with once-per-document credit and totals."""
    return approver_productivity(_pairs_for(spark, source_dir, previous_month(as_of)))


def specialist_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positions of access specialists with a link to each."""
    return specialists(load(spark, source_dir, "org_units")).select("unit_id", "login", "person_name", "path",
                                                                    "link")


def confirmed_projects_in_period(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Indexed documents of the reported kinds confirmed in the month before ``as_of``."""
    return confirmed_projects(load(spark, source_dir, "project_index"), load(spark, source_dir, "projects"),
                              previous_month(as_of))


HISTORY = Period.of("2023-01-01", "2025-07-01")


def approver_productivity_by_month(spark: SparkSession, source_dir: str, history: Period = HISTORY) -> DataFrame:
    """Per month and approver name: sign-off rows and distinct documents, all months in one pass."""
    pairs = _pairs_for(spark, source_dir, history)
    return (pairs.groupBy(month_start("confirmed_at").alias("month"), "fio")
            .agg(F.count(F.lit(1)).alias("signoffs"), F.count_distinct("_pk").alias("projects")))


def project_signoff_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per document confirmed last month: level-1 sign-offs, distinct signers, specialist sign-offs."""
    proj = confirmed_projects_in_period(spark, source_dir, as_of).select(
        "project_id", text_key("project_id").alias("_pk"))
    spec = specialists(load(spark, source_dir, "org_units")).select(text_key("login").alias("_lk")).distinct() \
        .withColumn("_spec", F.lit(True))
    signs = (load(spark, source_dir, "approvals").where(F.col("level") == FIRST_LEVEL)
             .select(text_key("project_id").alias("_pk"), text_key("login").alias("_lk"))
             .join(proj.select("_pk"), "_pk", "left_semi")
             .join(spec, "_lk", "left"))
    per = signs.groupBy("_pk").agg(
        F.count(F.lit(1)).alias("level1_signoffs"), F.count_distinct("_lk").alias("signers"),
        F.count_if(F.col("_spec")).alias("specialist_signoffs"))
    out = proj.join(per, "_pk", "left")
    return out.select("project_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                      for c in ["level1_signoffs", "signers", "specialist_signoffs"]])


def org_path_rollup(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last month's specialist sign-offs rolled up to every prefix of the position's path."""
    pairs = _pairs_for(spark, source_dir, previous_month(as_of))
    parts = F.split("_path", r"\|")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.struct(F.array_join(F.slice(parts, 1, i), "|").alias("prefix"),
                                              i.alias("depth")))
    exploded = pairs.where(F.col("_path").isNotNull()).select(F.explode(prefixes).alias("p"), "_pk")
    return (exploded.groupBy("p.prefix", "p.depth")
            .agg(F.count(F.lit(1)).alias("signoffs"), F.count_distinct("_pk").alias("projects"))
            .select("prefix", F.col("depth").cast("int").alias("depth"), "signoffs", "projects"))


def shared_login_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logins holding more than one access-specialist position."""
    pos = specialists(load(spark, source_dir, "org_units"))
    return (pos.groupBy(text_key("login").alias("login"))
            .agg(F.count(F.lit(1)).alias("positions"), F.sort_array(F.collect_list("unit_id")).alias("unit_ids"))
            .where(F.col("positions") > 1))


def approver_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signer logins that appear under more than one approver name."""
    a = load(spark, source_dir, "approvals")
    return (a.groupBy(text_key("login").alias("login"))
            .agg(F.count_distinct("approver_name").alias("names"), F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("approver_name").isNull()).alias("null_names"))
            .where(F.col("names") > 1))


def missing_project_index_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed documents of the reported kinds that the published index leaves out."""
    p = load(spark, source_dir, "projects").where(
        text_in("doc_type", REPORTED_DOC_TYPES) & F.col("confirmed_at").isNotNull())
    return p.join(load(spark, source_dir, "project_index").select("id"), "id", "left_anti").select(
        "id", "project_id", "doc_type", "confirmed_at")


def approval_turnaround_by_kind(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per document kind and month of confirmation: confirmed documents with a level-1
    sign-off by then, and the median hours from the first one to confirmation.

    Documents signed only after their confirmation did not wait for anyone; they are
    counted in ``signed_later`` and take no part in the median.
    Kinds compare ignoring case and trailing spaces and show their least spelling. The
    first sign-off per document is a map-side-combined minimum; the median comes from a
    fixed-size quantile sketch per group.
    """
    first = (load(spark, source_dir, "approvals").where(F.col("level") == FIRST_LEVEL)
             .groupBy(text_key("project_id").alias("_pk")).agg(F.min("created_at").alias("_first")))
    docs = (load(spark, source_dir, "projects").where(F.col("confirmed_at").isNotNull())
            .select(text_key("project_id").alias("_pk"), "doc_type", "confirmed_at"))
    joined = docs.join(first, "_pk")
    waited = F.col("_first") <= F.col("confirmed_at")
    hours = F.when(waited, F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("confirmed_at")) / F.lit(3_600_000_000.0))
    return (joined.groupBy(text_key("doc_type").alias("_kind"), month_start("confirmed_at").alias("month"))
            .agg(F.min("doc_type").alias("doc_type"), F.count_if(waited).alias("documents"),
                 F.percentile_approx(hours, 0.5, accuracy).alias("median_hours"),
                 F.count_if(~waited).alias("signed_later"))
            .select("doc_type", "month", "documents", "median_hours", "signed_later"))


def signer_workload_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of confirmation, each access specialist's level-1 sign-offs on the reported
    document kinds and their share of the team's, to see when one person carries the team.

    A login with several positions counts once. Spellings of one name are one person,
    shown in their least spelling; sign-offs without a name are one group.
    """
    team = specialists(load(spark, source_dir, "org_units")).select(text_key("login").alias("_lk")).distinct()
    docs = confirmed_projects(load(spark, source_dir, "project_index"), load(spark, source_dir, "projects"), None).where(
        F.col("confirmed_at").isNotNull()).select(text_key("project_id").alias("_pk"), month_start("confirmed_at").alias("month"))
    signs = load(spark, source_dir, "approvals").where(F.col("level") == FIRST_LEVEL).select(
        "approver_name", text_key("login").alias("_lk"), text_key("project_id").alias("_pk"))
    counts = (signs.join(team, "_lk", "left_semi").join(docs, "_pk")
              .groupBy("month", text_key("approver_name").alias("_name"))
              .agg(F.min("approver_name").alias("fio"), F.count(F.lit(1)).alias("signoffs")))
    # one row per person and month is left here, so a month's rows are the size of the team
    return counts.select("month", "fio", "signoffs",
                         (F.col("signoffs") / F.sum("signoffs").over(Window.partitionBy("month"))).alias("share"))


def approx_top_signers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` signers with the most level-1 sign-offs, with their counts.

    Counting per signer is a map-side-combined aggregate whose size is the number of
    signers, and the top ``k`` is taken per partition before one merge, so the counts
    come out exact at no more cost than a sketch would need.
    """
    a = load(spark, source_dir, "approvals").where(F.col("level") == FIRST_LEVEL)
    counts = a.groupBy(text_key("login").alias("signer")).agg(F.count(F.lit(1)).alias("signoffs"))
    return counts.orderBy(F.col("signoffs").desc(), F.col("signer")).limit(k)



# DuckDB statements of what the productivity queries return ---------------------------

def _k(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


_SPECIALIST_PATHS_SQL = ", ".join("'" + p.lower() + "'" for p in SPECIALIST_PATHS)
_DOC_TYPES_SQL = ", ".join("'" + t.lower() + "'" for t in REPORTED_DOC_TYPES)


def _pairs_sql(start: str, end: str) -> str:
    return f"""
WITH pos AS (
    SELECT unit_id, login, person_name, path,
           'Notes://' || server || '/' || replica_id || '/0/' || universal_id AS link
    FROM org_units WHERE {_k('path')} IN ({_SPECIALIST_PATHS_SQL})
),
proj AS (
    SELECT project_id,
           '<A HRef="' || 'Notes://' || server || '/' || replica_id || '/0/' || universal_id || '">' || doc_type
               || '</A>' AS link1,
           registration_number, confirmed_at
    FROM projects
    WHERE {_k('doc_type')} IN ({_DOC_TYPES_SQL})
      AND confirmed_at >= TIMESTAMP '{start}' AND confirmed_at < TIMESTAMP '{end}'
      AND id IN (SELECT id FROM project_index)
),
pairs AS (
    SELECT a.visa_id, a.approver_name AS fio,
           '<A HRef="' || pos.link || '">' || a.approver_name || ' ' || pos.path || '</A>' AS link_plus_fio,
           proj.link1, proj.registration_number, proj.confirmed_at AS statconfirmdate,
           {_k('a.project_id')} AS pk, pos.unit_id, pos.path
    FROM approvals a
    JOIN pos ON {_k('a.login')} = {_k('pos.login')}
    JOIN proj ON {_k('a.project_id')} = {_k('proj.project_id')}
    WHERE a.level = 1
)
"""


APPROVER_PRODUCTIVITY_REPORT_SQL = _pairs_sql("2025-03-01", "2025-04-01") + f""",
flagged AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY pk ORDER BY {_k('fio')} NULLS FIRST, fio NULLS FIRST,
                                                 visa_id, unit_id) = 1 THEN 1 ELSE 0 END AS cnt,
              CASE WHEN row_number() OVER (PARTITION BY {_k('fio')} ORDER BY pk, visa_id, unit_id) = 1 THEN 1 ELSE 0 END
                  AS cnt2
    FROM pairs
),
detail AS (
    SELECT fio, link_plus_fio, cnt, cnt2, link1, registration_number, statconfirmdate,
           CAST(sum(cnt) OVER (PARTITION BY {_k('fio')}) AS BIGINT) AS approver_total,
           CAST(sum(cnt) OVER () AS BIGINT) AS grand_total
    FROM flagged
)
SELECT * FROM detail
UNION ALL
SELECT 'No documents found', NULL, 0, 0, NULL, NULL, NULL, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM detail)
"""

SIGNER_WORKLOAD_SHARE_SQL = f"""
WITH team AS (SELECT DISTINCT {_k('login')} AS lk FROM org_units WHERE {_k('path')} IN ({_SPECIALIST_PATHS_SQL})),
counts AS (
    SELECT CAST(date_trunc('month', p.confirmed_at) AS DATE) AS month, min(a.approver_name) AS fio,
           CAST(count(*) AS BIGINT) AS signoffs
    FROM approvals a JOIN projects p ON {_k('a.project_id')} = {_k('p.project_id')}
    WHERE a.level = 1 AND {_k('a.login')} IN (SELECT lk FROM team) AND p.confirmed_at IS NOT NULL
      AND {_k('p.doc_type')} IN ({_DOC_TYPES_SQL}) AND p.id IN (SELECT id FROM project_index)
    GROUP BY 1, {_k('a.approver_name')}
)
SELECT month, fio, signoffs, signoffs / CAST(sum(signoffs) OVER (PARTITION BY month) AS DOUBLE) AS share FROM counts
"""

APPROVER_PRODUCTIVITY_BY_MONTH_SQL = _pairs_sql("2023-01-01", "2025-07-01") + """
SELECT CAST(date_trunc('month', statconfirmdate) AS DATE) AS month, fio,
       CAST(count(*) AS BIGINT) AS signoffs, CAST(count(DISTINCT pk) AS BIGINT) AS projects
FROM pairs GROUP BY 1, 2
"""

ORG_PATH_ROLLUP_SQL = _pairs_sql("2025-03-01", "2025-04-01") + """
SELECT array_to_string(list_slice(string_split(path, '|'), 1, i), '|') AS prefix, CAST(i AS INTEGER) AS depth,
       CAST(count(*) AS BIGINT) AS signoffs, CAST(count(DISTINCT pk) AS BIGINT) AS projects
FROM (SELECT *, unnest(generate_series(1, len(string_split(path, '|')))) AS i FROM pairs WHERE path IS NOT NULL)
GROUP BY 1, 2
"""

SPECIALIST_POSITIONS_SQL = _pairs_sql("2025-03-01", "2025-04-01") + "SELECT unit_id, login, person_name, path, link FROM pos"
CONFIRMED_PROJECTS_IN_PERIOD_SQL = _pairs_sql("2025-03-01", "2025-04-01") + "SELECT * FROM proj"

PROJECT_SIGNOFF_SUMMARY_SQL = _pairs_sql("2025-03-01", "2025-04-01") + f"""
, spec AS (SELECT DISTINCT {_k('login')} AS lk FROM pos)
SELECT p.project_id,
       CAST(count(a.visa_id) AS BIGINT) AS level1_signoffs,
       CAST(count(DISTINCT {_k('a.login')}) AS BIGINT) AS signers,
       CAST(count(a.visa_id) FILTER (WHERE {_k('a.login')} IN (SELECT lk FROM spec)) AS BIGINT)
           AS specialist_signoffs
FROM proj p LEFT JOIN approvals a ON {_k('a.project_id')} = {_k('p.project_id')} AND a.level = 1
GROUP BY p.project_id
"""

SHARED_LOGIN_POSITIONS_SQL = _pairs_sql("2025-03-01", "2025-04-01") + f"""
SELECT {_k('login')} AS login, CAST(count(*) AS BIGINT) AS positions, list_sort(list(unit_id)) AS unit_ids
FROM pos GROUP BY 1 HAVING count(*) > 1
"""

APPROVER_NAME_VARIANTS_SQL = f"""
SELECT {_k('login')} AS login, CAST(count(DISTINCT approver_name) AS BIGINT) AS names,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE approver_name IS NULL) AS BIGINT) AS null_names
FROM approvals GROUP BY 1 HAVING count(DISTINCT approver_name) > 1
"""

MISSING_PROJECT_INDEX_ENTRIES_SQL = f"""
SELECT id, project_id, doc_type, confirmed_at FROM projects
WHERE {_k('doc_type')} IN ({_DOC_TYPES_SQL}) AND confirmed_at IS NOT NULL
  AND id NOT IN (SELECT id FROM project_index)
"""

APPROX_TOP_SIGNERS_SQL = f"""
SELECT {_k('login')} AS signer, CAST(count(*) AS BIGINT) AS signoffs FROM approvals WHERE level = 1
GROUP BY 1 ORDER BY signoffs DESC, signer LIMIT 20
"""
