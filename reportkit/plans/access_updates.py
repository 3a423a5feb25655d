"""Access updates: which access-resource cards were activated or re-activated in a period.

A row is kept for every activation (status 20) of a card in the period, and for every
put-in-force event (status 190) in the period of an information- or object-access card
that was activated more than once in that period. The status feed repeats events
(replays and re-deliveries), so events count once per ``event_id``.

Scale notes: the period and status filters reach the parquet scan before anything
else; repeats are counted by a map-side-combined aggregate on the card key; the repeat
flag is joined to the cards (both one row per card) so the events take part in one
join. One card can hold a large share of all events: adaptive execution splits that
key's partition in the join, or, with ``salt_hot_cards``, the cards holding over 1% of
the events are salted across many tasks (``skew_split_join``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.periods import Period, month_start
from reportkit.functions.rules import decode_labels
from reportkit.functions.text import described_link, is_blank, text_in, text_key, upper_key
from reportkit.operators.dedup import earliest_per_key
from reportkit.operators.joins import skew_split_join
from reportkit.operators.summaries import placeholder_if_empty, repeated_keys
from reportkit.sources import load

ACTIVE = 20          # status "active": the card was activated
PUT_IN_FORCE = 190   # status "put in force"

# Resource type codes and their labels.
TYPE_LABELS = {"1": "Information access", "2": "Object access", "3": "Remote access"}
MISSING_TYPE_LABEL = "Resource type tab missing"
# Types whose put-in-force events count when the card was activated repeatedly.
REACTIVATION_TYPES = ("1", "2")
NO_DOCUMENTS = "No documents found"
# With explicit salting, a card holding more than this share of the events is salted.
HOT_CARD_SHARE = 0.01

# The standing report period: 1 January 2024 up to, not including, 2 February 2024.
REPORT_PERIOD = Period.of("2024-01-01", "2024-02-02")

REPORT_COLUMNS = ["type_label", "type_name", "link", "actor_name", "cnt"]


def period_events(events: DataFrame, period: Period | None,
                  statuses=(ACTIVE, PUT_IN_FORCE)) -> DataFrame:
    """Activation and put-in-force events in ``period`` that name a card, once per event_id.

    All copies of an event share its status and time, so filtering before the
    deduplication is exact and lets the filters reach the scan. Copies may differ in the
    card and the person: of those that name a card, the earliest delivery counts.
    """
    kept = events.where(F.col("status_code").isin(*statuses) & ~is_blank("card_id"))
    if period is not None:
        kept = kept.where(period.contains("created_at"))
    return earliest_per_key(
        kept.select("event_id", "card_id", "status_code", "created_at", "actor_name", "loaded_at"),
        ["event_id"], "loaded_at").drop("loaded_at")


def repeated_cards(events: DataFrame, key) -> DataFrame:
    """Card keys with more than one distinct activation event."""
    acts = events.where(F.col("status_code") == ACTIVE).select(key.alias("_card"), "event_id")
    return repeated_keys(acts, ["_card"], distinct_col="event_id", min_count=2, count_name="activations")


def linked_cards(cards: DataFrame) -> DataFrame:
    """Cards by comparison key, with type and link."""
    return cards.select(text_key("card_id").alias("_card"), "type_code", "type_name",
                        described_link("server", "replica_id", "universal_id", "name").alias("link"))


def access_update_rows(events: DataFrame, cards: DataFrame, period: Period | None,
                       filter_all_statuses: bool = False, salt_hot_cards: bool = False) -> DataFrame:
    """Kept (event, card) rows with the event's status and the report columns.

    A card holding a large share of the events is split across tasks in the card join
    by adaptive execution; ``salt_hot_cards`` salts such cards explicitly instead, for
    sessions that run without it.
    """
    ev = period_events(events, period).withColumn("_card", text_key("card_id"))
    rep = repeated_cards(ev, F.col("_card")).select("_card", F.lit(True).alias("_repeated"))

    cards_k = linked_cards(cards).join(rep, "_card", "left")
    if salt_hot_cards:
        joined = skew_split_join(ev, cards_k, ["_card"], "inner", salt_column="event_id", fraction=HOT_CARD_SHARE)
    else:
        joined = ev.join(cards_k, "_card", "inner")
    return reported_rows(joined, filter_all_statuses)


def reported_rows(joined: DataFrame, filter_all_statuses: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """The events that the report keeps, from events joined to their cards and to ``_repeated``."""
    repeated = F.coalesce(F.col("_repeated"), F.lit(False))
    type_ok = F.coalesce(text_in("type_code", REACTIVATION_TYPES), F.lit(False))
    keep_active = F.col("status_code") == ACTIVE
    if filter_all_statuses:
        keep_active = keep_active & type_ok
    keep = keep_active | ((F.col("status_code") == PUT_IN_FORCE) & repeated & type_ok)
    return joined.where(keep).select(
        "event_id", "status_code",
        decode_labels("type_code", TYPE_LABELS, MISSING_TYPE_LABEL).alias("type_label"),
        "type_name", "link", "actor_name", F.lit(1).alias("cnt"), *extra)


def access_updates(events: DataFrame, cards: DataFrame, period: Period = REPORT_PERIOD,
                   filter_all_statuses: bool = False) -> DataFrame:
    """The access-update report: detail rows, or one placeholder row when there are none."""
    rows = access_update_rows(events, cards, period, filter_all_statuses).select(*REPORT_COLUMNS)
    return placeholder_if_empty(rows, {"type_label": NO_DOCUMENTS, "cnt": 0})


def access_updates_report(spark: SparkSession, source_dir: str, period: Period = REPORT_PERIOD) -> DataFrame:
    """Access-update report for ``period`` (default: the standing report period)."""
    return access_updates(load(spark, source_dir, "status_events"), load(spark, source_dir, "resource_cards"),
                          period)


def access_updates_all_statuses(spark: SparkSession, source_dir: str,
                                period: Period = REPORT_PERIOD) -> DataFrame:
    """Access updates with the resource-type filter applied to activations as well."""
    return access_updates(load(spark, source_dir, "status_events"), load(spark, source_dir, "resource_cards"),
                          period, filter_all_statuses=True)


def access_update_counts(events: DataFrame, cards: DataFrame, period: Period | None, by: list[str]) -> DataFrame:
    """Activations and put-in-force events that the report keeps, counted by ``by``.

    ``by`` names columns among ``month``, ``type_label`` and ``actor_name``. With ``month``
    every calendar month is its own period, so repeats count within the month. Events are
    counted per card first: the join to the cards sees a few rows for each card, however
    many events it has.
    """
    scope = ["_card"] + (["month"] if "month" in by else [])
    actor = ["actor_name"] if "actor_name" in by else []
    active = F.col("status_code") == ACTIVE
    counted = (period_events(events, period)
               .withColumn("_card", text_key("card_id")).withColumn("month", month_start("created_at"))
               .groupBy(*scope, *actor)
               .agg(F.count_if(active).alias("activations"), F.count_if(~active).alias("reactivations"),
                    # an event without a time is in no month and repeats nothing
                    F.count(F.when(active & F.col("created_at").isNotNull(), F.col("event_id"))).alias("_ids")))
    if actor:
        totals = counted.groupBy(*scope).agg(F.sum("_ids").alias("_ids"))
        counted = counted.drop("_ids").join(totals, scope, "left")
    labelled = counted.withColumn("_repeated", F.coalesce(F.col("_ids") > 1, F.lit(False))).join(cards.select(
        text_key("card_id").alias("_card"), decode_labels("type_code", TYPE_LABELS, MISSING_TYPE_LABEL).alias("type_label"),
        F.coalesce(text_in("type_code", REACTIVATION_TYPES), F.lit(False)).alias("_type_ok")), "_card")
    kept = labelled.withColumn("reactivations", F.when(F.col("_repeated") & F.col("_type_ok"), F.col("reactivations")).otherwise(0))
    return (kept.where("activations + reactivations > 0").groupBy(*by)
            .agg(F.sum("activations").alias("activations"), F.sum("reactivations").alias("reactivations")))


def access_updates_by_month(spark: SparkSession, source_dir: str,
                            history: Period = Period.of("2023-01-01", "2025-07-01")) -> DataFrame:
    """Activations and re-activations per calendar month and resource type, in one pass."""
    return access_update_counts(load(spark, source_dir, "status_events"), load(spark, source_dir, "resource_cards"),
                                history, ["month", "type_label"])


def access_update_actor_counts(spark: SparkSession, source_dir: str,
                               period: Period = REPORT_PERIOD) -> DataFrame:
    """Per person, the activations and put-in-force events recorded in the report."""
    counts = access_update_counts(load(spark, source_dir, "status_events"), load(spark, source_dir, "resource_cards"),
                                  period, ["actor_name"])
    return counts.withColumn("total", F.col("activations") + F.col("reactivations"))


def access_update_actor_months(spark: SparkSession, source_dir: str,
                               history: Period | None = None) -> DataFrame:
    """Per month and person: activations and put-in-force events kept by the monthly rule.

    The workload behind the access-update report, for every month in the tables unless
    ``history`` bounds them; NULL and '' actors are separate groups.
    """
    return access_update_counts(load(spark, source_dir, "status_events"), load(spark, source_dir, "resource_cards"),
                                history, ["month", "actor_name"])


def _card_events(events: DataFrame, period: Period) -> DataFrame:
    ev = period_events(events, period)
    return ev.withColumn("card", upper_key("card_id"))


def in_period_card_events(spark: SparkSession, source_dir: str, period: Period = REPORT_PERIOD) -> DataFrame:
    """Every activation and put-in-force event of the period, flagged when its card repeats."""
    ev = _card_events(load(spark, source_dir, "status_events"), period)
    rep = repeated_cards(ev, F.col("card")).select(F.col("_card").alias("card"), F.lit(True).alias("_r"))
    joined = ev.join(rep, "card", "left")
    return joined.select("event_id", "card", "status_code", "created_at",
                         F.coalesce(F.col("_r"), F.lit(False)).alias("repeated"))


def repeat_activation_cards(spark: SparkSession, source_dir: str, period: Period = REPORT_PERIOD) -> DataFrame:
    """Cards activated more than once in the period, with their number of activations."""
    ev = _card_events(load(spark, source_dir, "status_events"), period)
    return repeated_cards(ev, F.col("card")).select(F.col("_card").alias("card"), "activations")


# DuckDB statements of what the access-update queries return, over tables registered
# under their source names. Tests compare the Spark plans above with them.
_EVENTS_IN_PERIOD_SQL = """
    SELECT DISTINCT ON (event_id) event_id, card_id, status_code, created_at, actor_name
    FROM status_events
    WHERE status_code IN (20, 190) AND coalesce(rtrim(card_id, ' '), '') <> ''
      AND created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2024-02-02'
    ORDER BY event_id, loaded_at
"""

_ACCESS_ROWS_SQL = f"""
WITH ev AS ({_EVENTS_IN_PERIOD_SQL}),
rep AS (
    SELECT lower(rtrim(card_id, ' ')) AS ck FROM ev WHERE status_code = 20
    GROUP BY 1 HAVING count(DISTINCT event_id) > 1
),
detail AS (
    SELECT CASE lower(rtrim(c.type_code, ' '))
               WHEN '1' THEN 'Information access' WHEN '2' THEN 'Object access'
               WHEN '3' THEN 'Remote access' ELSE 'Resource type tab missing' END AS type_label,
           c.type_name,
           '<A HRef="' || 'Notes://' || c.server || '/' || c.replica_id || '/0/' || c.universal_id
               || '">' || c.name || '</A>' AS link,
           e.actor_name, 1 AS cnt, e.status_code
    FROM ev e JOIN resource_cards c ON lower(rtrim(c.card_id, ' ')) = lower(rtrim(e.card_id, ' '))
    WHERE (e.status_code = 20 {{all_statuses}})
       OR (e.status_code = 190 AND lower(rtrim(e.card_id, ' ')) IN (SELECT ck FROM rep)
           AND lower(rtrim(c.type_code, ' ')) IN ('1', '2'))
)
"""

ACCESS_UPDATES_REPORT_SQL = _ACCESS_ROWS_SQL.format(all_statuses="") + """
SELECT type_label, type_name, link, actor_name, cnt FROM detail
UNION ALL
SELECT 'No documents found', NULL, NULL, NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM detail)
"""

ACCESS_UPDATES_ALL_STATUSES_SQL = _ACCESS_ROWS_SQL.format(
    all_statuses="AND lower(rtrim(c.type_code, ' ')) IN ('1', '2')") + """
SELECT type_label, type_name, link, actor_name, cnt FROM detail
UNION ALL
SELECT 'No documents found', NULL, NULL, NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM detail)
"""

ACCESS_UPDATE_ACTOR_COUNTS_SQL = _ACCESS_ROWS_SQL.format(all_statuses="") + """
SELECT actor_name,
       CAST(count(*) FILTER (WHERE status_code = 20) AS BIGINT) AS activations,
       CAST(count(*) FILTER (WHERE status_code = 190) AS BIGINT) AS reactivations,
       CAST(count(*) AS BIGINT) AS total
FROM detail GROUP BY actor_name
"""

ACCESS_UPDATES_BY_MONTH_SQL = """
WITH ev AS (
    SELECT DISTINCT ON (event_id) event_id, card_id, status_code, created_at,
           CAST(date_trunc('month', created_at) AS DATE) AS month
    FROM status_events
    WHERE status_code IN (20, 190) AND coalesce(rtrim(card_id, ' '), '') <> ''
      AND created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2025-07-01'
    ORDER BY event_id, loaded_at
),
rep AS (
    SELECT lower(rtrim(card_id, ' ')) AS ck, month FROM ev WHERE status_code = 20
    GROUP BY 1, 2 HAVING count(DISTINCT event_id) > 1
),
detail AS (
    SELECT e.month, e.status_code,
           CASE lower(rtrim(c.type_code, ' '))
               WHEN '1' THEN 'Information access' WHEN '2' THEN 'Object access'
               WHEN '3' THEN 'Remote access' ELSE 'Resource type tab missing' END AS type_label
    FROM ev e JOIN resource_cards c ON lower(rtrim(c.card_id, ' ')) = lower(rtrim(e.card_id, ' '))
    LEFT JOIN rep r ON r.ck = lower(rtrim(e.card_id, ' ')) AND r.month = e.month
    WHERE e.status_code = 20
       OR (e.status_code = 190 AND r.ck IS NOT NULL AND lower(rtrim(c.type_code, ' ')) IN ('1', '2'))
)
SELECT month, type_label,
       CAST(count(*) FILTER (WHERE status_code = 20) AS BIGINT) AS activations,
       CAST(count(*) FILTER (WHERE status_code = 190) AS BIGINT) AS reactivations
FROM detail GROUP BY 1, 2
"""

ACCESS_UPDATE_ACTOR_MONTHS_SQL = """
WITH ev AS (
    SELECT DISTINCT ON (event_id) event_id, card_id, status_code, created_at, actor_name,
           CAST(date_trunc('month', created_at) AS DATE) AS month
    FROM status_events
    WHERE status_code IN (20, 190) AND coalesce(rtrim(card_id, ' '), '') <> ''
      AND created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2025-07-01'
    ORDER BY event_id, loaded_at
),
rep AS (
    SELECT lower(rtrim(card_id, ' ')) AS ck, month FROM ev WHERE status_code = 20
    GROUP BY 1, 2 HAVING count(DISTINCT event_id) > 1
),
detail AS (
    SELECT e.month, e.status_code, e.actor_name
    FROM ev e JOIN resource_cards c ON lower(rtrim(c.card_id, ' ')) = lower(rtrim(e.card_id, ' '))
    LEFT JOIN rep r ON r.ck = lower(rtrim(e.card_id, ' ')) AND r.month = e.month
    WHERE e.status_code = 20
       OR (e.status_code = 190 AND r.ck IS NOT NULL AND lower(rtrim(c.type_code, ' ')) IN ('1', '2'))
)
SELECT month, actor_name,
       CAST(count(*) FILTER (WHERE status_code = 20) AS BIGINT) AS activations,
       CAST(count(*) FILTER (WHERE status_code = 190) AS BIGINT) AS reactivations
FROM detail GROUP BY 1, 2
"""

_CARD_EVENTS_SQL = """
WITH ev AS (
    SELECT DISTINCT ON (event_id) event_id, upper(rtrim(card_id, ' ')) AS card, status_code, created_at
    FROM status_events
    WHERE status_code IN (20, 190) AND coalesce(rtrim(card_id, ' '), '') <> ''
      AND created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2024-02-02'
    ORDER BY event_id, loaded_at
),
rep AS (
    SELECT card, CAST(count(DISTINCT event_id) AS BIGINT) AS activations FROM ev
    WHERE status_code = 20 GROUP BY card HAVING count(DISTINCT event_id) > 1
)
"""

IN_PERIOD_CARD_EVENTS_SQL = _CARD_EVENTS_SQL + """
SELECT e.event_id, e.card, e.status_code, e.created_at, r.card IS NOT NULL AS repeated
FROM ev e LEFT JOIN rep r USING (card)
"""

REPEAT_ACTIVATION_CARDS_SQL = _CARD_EVENTS_SQL + "SELECT card, activations FROM rep"
