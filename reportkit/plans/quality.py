"""Data-quality jobs: orphaned references, blank-value and duplicate profiles, feed delays.

Each profile covers every source table in one Spark job: per table a single
aggregation pass computes all of its column counts, and the per-table results are
unioned, so the cost is one scan per table however many columns it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.periods import month_start
from reportkit.functions.text import is_blank, spaces_only, text_key, upper_key
from reportkit.operators.dedup import earliest_per_key
from reportkit.sources import SOURCE_TABLES, load, string_columns

ACTIVE = 20


def first_deliveries(events: DataFrame) -> DataFrame:
    """The status feed with one row per event_id: its earliest delivery."""
    return earliest_per_key(events, ["event_id"], "loaded_at")


def orphan_status_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status events whose card_id names no access-resource card (case and trailing spaces ignored)."""
    ev = first_deliveries(load(spark, source_dir, "status_events").select(
        "event_id", "card_id", "status_code", "created_at", "loaded_at")).where(~is_blank("card_id"))
    cards = load(spark, source_dir, "resource_cards").select(text_key("card_id").alias("_ck"))
    return (ev.withColumn("_ck", text_key("card_id")).join(cards, "_ck", "left_anti")
            .select("event_id", "card_id", "status_code", "created_at"))


def orphan_approvals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-offs whose document or signer cannot be found."""
    a = load(spark, source_dir, "approvals").select("visa_id", "project_id", "login")
    projects = load(spark, source_dir, "projects").select(text_key("project_id").alias("_pk")).distinct() \
        .withColumn("_has_project", F.lit(True))
    logins = load(spark, source_dir, "org_units").select(text_key("login").alias("_lk")).distinct() \
        .withColumn("_has_login", F.lit(True))
    joined = (a.withColumn("_pk", text_key("project_id")).withColumn("_lk", text_key("login"))
              .join(projects, "_pk", "left").join(logins, "_lk", "left"))
    flagged = joined.select("visa_id", "project_id", "login",
                            F.col("_has_project").isNull().alias("missing_project"),
                            F.col("_has_login").isNull().alias("missing_login"))
    return flagged.where(F.col("missing_project") | F.col("missing_login"))


def _blank_profile(df: DataFrame, table: str) -> DataFrame:
    cols = string_columns(table)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), F.count_if(F.col(c) == "").alias(f"e{i}"),
                 F.count_if(spaces_only(c)).alias(f"s{i}")]
    wide = df.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"e{i}").alias("empties"),
                 F.col(f"s{i}").alias("spaces_only"))
        for i, c in enumerate(cols)]))
    return wide.select(F.lit(table).alias("table_name"), "rows", per_col.alias("c")).select(
        "table_name", "c.column_name", "rows", "c.nulls", "c.empties", "c.spaces_only")


def blank_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, empty and space-only counts of every text column of every source table."""
    parts = [_blank_profile(load(spark, source_dir, t), t) for t in SOURCE_TABLES if string_columns(t)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _duplicate_profile(df: DataFrame, table: str) -> DataFrame:
    first = df.columns[0]
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    distinct_ids = df.select(first).distinct().agg(F.count(F.lit(1)).alias("distinct_ids"))
    return (rows.crossJoin(distinct_rows).crossJoin(distinct_ids)
            .select(F.lit(table).alias("table_name"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    (F.col("rows") - F.col("distinct_ids")).alias("repeated_ids")))


def duplicate_row_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows and repeated identifiers of every source table."""
    parts = [_duplicate_profile(load(spark, source_dir, t), t) for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrival_profile(spark: SparkSession, source_dir: str, late_after_hours: int = 24) -> DataFrame:
    """Per day of first arrival: events, events over ``late_after_hours`` late, and the largest delay."""
    ev = first_deliveries(load(spark, source_dir, "status_events").select("event_id", "created_at", "loaded_at"))
    delay_hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("loaded_at")) / F.lit(3_600_000_000.0)
    return (ev.select(F.to_date("loaded_at").alias("load_day"), delay_hours.alias("_h"))
            .groupBy("load_day")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("_h") > late_after_hours).alias("late_events"),
                 F.max("_h").alias("max_delay_hours")))


def approx_distinct_active_cards_by_month(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct activated cards per month (HyperLogLog++, relative error ``rsd``).

    The sketch per month has a fixed size, so replays, hot cards and any volume of
    events cost no more memory than a few kilobytes per month.
    """
    ev = load(spark, source_dir, "status_events").where(
        (F.col("status_code") == ACTIVE) & ~is_blank("card_id"))
    return (ev.groupBy(month_start("created_at").alias("month"))
            .agg(F.approx_count_distinct(upper_key("card_id"), rsd).alias("active_cards")))


def _k(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


# DuckDB statements of what the data-quality queries return.
ORPHAN_STATUS_EVENTS_SQL = f"""
SELECT event_id, card_id, status_code, created_at FROM (
    SELECT DISTINCT ON (event_id) * FROM status_events ORDER BY event_id, loaded_at
) e
WHERE coalesce(rtrim(card_id, ' '), '') <> ''
  AND NOT EXISTS (SELECT 1 FROM resource_cards c WHERE {_k('c.card_id')} = {_k('e.card_id')})
"""

ORPHAN_APPROVALS_SQL = f"""
SELECT * FROM (
    SELECT visa_id, project_id, login,
           NOT EXISTS (SELECT 1 FROM projects p WHERE {_k('p.project_id')} = {_k('a.project_id')}) AS missing_project,
           NOT EXISTS (SELECT 1 FROM org_units o WHERE {_k('o.login')} = {_k('a.login')}) AS missing_login
    FROM approvals a
) WHERE missing_project OR missing_login
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(created_at) > 24 * 3600000000) AS BIGINT)
           AS late_events,
       max((epoch_us(loaded_at) - epoch_us(created_at)) / 3600000000.0) AS max_delay_hours
FROM (SELECT DISTINCT ON (event_id) * FROM status_events ORDER BY event_id, loaded_at)
GROUP BY 1
"""


def _blank_profile_sql() -> str:
    parts = []
    for t in SOURCE_TABLES:
        for c in string_columns(t):
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
                f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS empties, "
                f"CAST(count(*) FILTER (WHERE length({c}) > 0 AND rtrim({c}, ' ') = '') AS BIGINT) AS spaces_only "
                f"FROM {t}")
    return "\nUNION ALL\n".join(parts)


def _duplicate_profile_sql() -> str:
    from reportkit.sources.schemas import SCHEMAS

    parts = []
    for t in SOURCE_TABLES:
        first = SCHEMAS[t].fields[0].name
        parts.append(
            f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {first} FROM {t})) AS BIGINT) AS repeated_ids "
            f"FROM {t}")
    return "\nUNION ALL\n".join(parts)


BLANK_FIELD_PROFILE_SQL = _blank_profile_sql()
DUPLICATE_ROW_PROFILE_SQL = _duplicate_profile_sql()
