"""What the status feed tells about cards over time: validity intervals, moves between statuses,
month-end stock, neglected cards, and months whose report was incomplete when it was first run.

One card can hold a tenth of all events. Its history is cut by time (``operators.runs``), and the
counts are summed per card, month and status before anything is joined to the cards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.functions.periods import date_literal, month_start, ts_literal
from reportkit.functions.rules import decode_labels
from reportkit.functions.text import described_link, text_in, text_key, upper_key
from reportkit.operators.dedup import null_safe_join
from reportkit.operators.runs import run_intervals
from reportkit.operators.summaries import exact_median
from reportkit.plans.access_updates import ACTIVE, MISSING_TYPE_LABEL, PUT_IN_FORCE, REACTIVATION_TYPES, TYPE_LABELS
from reportkit.plans.ingest import split_feed
from reportkit.sources import load


def status_intervals(history: DataFrame) -> DataFrame:
    """Intervals in which each card kept one status, from an event history with one row per event.

    Of events of a card at the same moment the one with the highest ``event_id`` counts.
    """
    latest = F.max(F.struct("event_id", "status_code", "actor_name")).alias("_e")
    changes = history.groupBy(upper_key("card_id").alias("card"), "created_at").agg(latest).select(
        "card", "created_at", F.col("_e.status_code").alias("status_code"), F.col("_e.actor_name").alias("actor_name"))
    return run_intervals(changes, "card", "created_at", "status_code", ["actor_name"])


def card_status_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The status of every card at any time: one row for each interval, with who set it."""
    history, _ = split_feed(load(spark, source_dir, "status_events"))
    return status_intervals(history)


def month_end_stock(intervals: DataFrame, cards: DataFrame, months: DataFrame) -> DataFrame:
    """Cards per month end, type and status, from status intervals.

    An interval adds one to its status at the end of its first month and takes it back at the end of
    the month in which the next one begins; the stock is the running sum of these changes.
    ``months`` has one row (``first``, ``last``) with the months to cover.
    """
    change = F.explode(F.array(F.struct(month_start("valid_from").alias("month"), F.lit(1).alias("by")),
                               F.struct(month_start("valid_to").alias("month"), F.lit(-1).alias("by"))))
    per_card = (intervals.select(text_key("card").alias("_card"), "status_code", change.alias("c"))
                .where(F.col("c.month").isNotNull())
                .groupBy("_card", "status_code", "c.month").agg(F.sum("c.by").alias("by")).where("by <> 0"))
    typed = cards.select(text_key("card_id").alias("_card"), decode_labels("type_code", TYPE_LABELS, MISSING_TYPE_LABEL).alias("type_label"))
    changes = per_card.join(typed, "_card").groupBy("type_label", "status_code", "month").agg(F.sum("by").alias("by"))

    every = months.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    grid = changes.select("type_label", "status_code").distinct().crossJoin(F.broadcast(every))
    so_far = Window.partitionBy("type_label", "status_code").orderBy("month")  # one row for each month
    stock = (grid.join(changes, ["type_label", "status_code", "month"], "left")
             .withColumn("cards", F.sum(F.coalesce("by", F.lit(0))).over(so_far)))
    return stock.where("cards > 0").select("month", "type_label", "status_code", "cards")


def card_status_at_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many cards of each type stood in each status at every month end of the history."""
    history, _ = split_feed(load(spark, source_dir, "status_events"))
    months = history.agg(month_start(F.min("created_at")).alias("first"), month_start(F.max("created_at")).alias("last"))
    return month_end_stock(status_intervals(history), load(spark, source_dir, "resource_cards"), months)


def restated_months(history: DataFrame, cards: DataFrame) -> DataFrame:
    """Per month and type: rows of the access-update report when first run, and rows it lacked then.

    The first run knows the events loaded before the next month began. Both states of knowledge
    are counted in the same pass over the events, so repeats are found for each of them.
    """
    in_time = F.col("loaded_at") < F.add_months("month", 1).cast("timestamp_ntz")
    active = F.col("status_code") == ACTIVE
    per_card = (history.where(F.col("status_code").isin(ACTIVE, PUT_IN_FORCE))
                .withColumn("month", month_start("created_at"))
                .groupBy(text_key("card_id").alias("_card"), "month")
                .agg(F.count_if(active).alias("acts"), F.count_if(active & in_time).alias("acts_then"),
                     F.count_if(~active).alias("put"), F.count_if(~active & in_time).alias("put_then")))
    typed = cards.select(text_key("card_id").alias("_card"), decode_labels("type_code", TYPE_LABELS, MISSING_TYPE_LABEL).alias("type_label"),
                         F.coalesce(text_in("type_code", REACTIVATION_TYPES), F.lit(False)).alias("_type_ok"))
    counted = lambda acts, put: F.when(F.col("_type_ok") & (F.col(acts) > 1), F.col(put)).otherwise(0)
    sums = (per_card.join(typed, "_card").groupBy("month", "type_label")
            .agg(F.sum("acts").alias("acts"), F.sum("acts_then").alias("acts_then"),
                 F.sum(counted("acts", "put")).alias("put"), F.sum(counted("acts_then", "put_then")).alias("put_then")))
    return sums.where("acts + put > 0").select(
        "month", "type_label", F.expr("acts_then + put_then").alias("first_run_rows"), F.expr("acts + put").alias("current_rows"),
        F.expr("acts - acts_then").alias("late_activations"), F.expr("put - put_then").alias("late_reactivations"))


def access_update_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month's access-update report as first run and as of now, to see which to issue again."""
    history, _ = split_feed(load(spark, source_dir, "status_events"))
    return restated_months(history, load(spark, source_dir, "resource_cards"))


def status_transitions(intervals: DataFrame, cards: DataFrame) -> DataFrame:
    """How often and after how long cards of each type went from one status to another."""
    label = decode_labels("type_code", TYPE_LABELS, MISSING_TYPE_LABEL)
    typed = cards.groupBy(upper_key("card_id").alias("card")).agg(F.min_by(label, "card_id").alias("type_label"))
    after = intervals.select("card", F.col("valid_from").alias("valid_to"), F.col("status_code").alias("to_status"))
    moves = (intervals.where(F.col("valid_to").isNotNull()).join(after, ["card", "valid_to"]).join(typed, "card", "left")
             .select("type_label", F.col("status_code").alias("from_status"), "to_status", "card",
                     (F.timestamp_diff("MICROSECOND", F.col("valid_from"), F.col("valid_to")) / F.lit(3.6e9)).alias("hours")))
    keys = ["type_label", "from_status", "to_status"]
    per_card = moves.groupBy(*keys, "card").count()
    counts = per_card.groupBy(*keys).agg(F.sum("count").alias("transitions"), F.count(F.lit(1)).alias("cards"))
    return null_safe_join(counts, exact_median(moves, keys, "hours", "median_hours"), keys)


def card_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between statuses by resource type, to find where cards get stuck or go in circles."""
    # the intervals are read three times
    intervals = card_status_intervals(spark, source_dir).checkpoint(eager=True)
    return status_transitions(intervals, load(spark, source_dir, "resource_cards"))


def neglected_cards(history: DataFrame, cards: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cards of the reported types that are in force at ``as_of``, with their last activation."""
    event = F.struct("created_at", "event_id", "status_code", "actor_name")
    last = (history.where(F.col("created_at") < ts_literal(as_of)).groupBy(text_key("card_id").alias("_card"))
            .agg(F.max(event)["status_code"].alias("_status"), F.max(F.when(F.col("status_code") == ACTIVE, event)).alias("_act")))
    in_force = last.where(F.col("_status").isin(ACTIVE, PUT_IN_FORCE))
    return (cards.where(text_in("type_code", REACTIVATION_TYPES)).withColumn("_card", text_key("card_id")).join(in_force, "_card")
            .select("card_id", decode_labels("type_code", TYPE_LABELS, MISSING_TYPE_LABEL).alias("type_label"),
                    described_link("server", "replica_id", "universal_id", "name").alias("link"),
                    F.col("_act.created_at").alias("updated_at"), F.col("_act.actor_name").alias("actor_name"),
                    F.datediff(date_literal(as_of.date()), F.to_date("_act.created_at")).alias("days_since_update")))


def access_cards_due_for_update(spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2025, 4, 11)) -> DataFrame:
    """Access resources in force with the days since their last activation, for reminders to their owners."""
    history, _ = split_feed(load(spark, source_dir, "status_events"))
    return neglected_cards(history, load(spark, source_dir, "resource_cards"), as_of)


# DuckDB statements of what these queries return.
_HISTORY_SQL = """
WITH history AS (
    SELECT DISTINCT ON (event_id) event_id, upper(rtrim(card_id, ' ')) AS card, status_code, created_at, actor_name, loaded_at
    FROM status_events WHERE coalesce(rtrim(card_id, ' '), '') <> '' AND status_code IS NOT NULL
    ORDER BY event_id, loaded_at
),
typed AS (
    SELECT upper(rtrim(card_id, ' ')) AS card, lower(rtrim(type_code, ' ')) IN ('1', '2') AS type_ok,
           CASE lower(rtrim(type_code, ' '))
               WHEN '1' THEN 'Information access' WHEN '2' THEN 'Object access'
               WHEN '3' THEN 'Remote access' ELSE 'Resource type tab missing' END AS type_label
    FROM resource_cards
)"""

_INTERVALS_SQL = _HISTORY_SQL + """,
moments AS (SELECT DISTINCT ON (card, created_at) * FROM history ORDER BY card, created_at, event_id DESC),
starts AS (
    SELECT * FROM moments
    QUALIFY lag(status_code) OVER (PARTITION BY card ORDER BY created_at) IS DISTINCT FROM status_code
),
intervals AS (
    SELECT card, created_at AS valid_from, lead(created_at) OVER (PARTITION BY card ORDER BY created_at) AS valid_to,
           status_code, actor_name FROM starts
)"""

CARD_STATUS_INTERVALS_SQL = _INTERVALS_SQL + "SELECT * FROM intervals"

CARD_STATUS_AT_MONTH_END_SQL = _INTERVALS_SQL + """,
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(created_at)), max(created_at), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM history
)
SELECT month, type_label, status_code, CAST(count(*) AS BIGINT) AS cards
FROM months JOIN intervals ON valid_from < month + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
JOIN typed USING (card) GROUP BY ALL"""

ACCESS_UPDATE_RESTATEMENTS_SQL = _HISTORY_SQL + """,
known AS (
    SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month,
           loaded_at < date_trunc('month', created_at) + INTERVAL 1 MONTH AS in_time
    FROM history WHERE status_code IN (20, 190)
),
reported AS (
    SELECT k.month, t.type_label, k.status_code,
           k.status_code = 20 OR (t.type_ok AND (SELECT count(*) FROM known o WHERE o.card = k.card AND o.month = k.month
                                                 AND o.status_code = 20) > 1) AS now,
           k.in_time AND (k.status_code = 20 OR (t.type_ok AND (
               SELECT count(*) FROM known o WHERE o.card = k.card AND o.month = k.month AND o.status_code = 20 AND o.in_time) > 1)) AS first
    FROM known k JOIN typed t USING (card)
)
SELECT month, type_label, CAST(count(*) FILTER (WHERE first) AS BIGINT) AS first_run_rows, CAST(count(*) AS BIGINT) AS current_rows,
       CAST(count(*) FILTER (WHERE NOT first AND status_code = 20) AS BIGINT) AS late_activations,
       CAST(count(*) FILTER (WHERE NOT first AND status_code = 190) AS BIGINT) AS late_reactivations
FROM reported WHERE now GROUP BY ALL"""

CARD_STATUS_TRANSITIONS_SQL = _INTERVALS_SQL + """,
labels AS (SELECT upper(rtrim(card_id, ' ')) AS card, arg_min(type_label, card_id) AS type_label
           FROM resource_cards JOIN typed ON typed.card = upper(rtrim(card_id, ' ')) GROUP BY 1)
SELECT type_label, i.status_code AS from_status, n.status_code AS to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT i.card) AS BIGINT) AS cards, median(epoch_us(i.valid_to) - epoch_us(i.valid_from)) / 3.6e9 AS median_hours
FROM intervals i JOIN intervals n ON n.card = i.card AND n.valid_from = i.valid_to LEFT JOIN labels l ON l.card = i.card
GROUP BY ALL"""

ACCESS_CARDS_DUE_FOR_UPDATE_SQL = _HISTORY_SQL + """,
past AS (SELECT * FROM history WHERE created_at < TIMESTAMP '2025-04-11'),
latest AS (SELECT DISTINCT ON (card) card, status_code FROM past ORDER BY card, created_at DESC, event_id DESC),
activated AS (SELECT DISTINCT ON (card) card, created_at, actor_name FROM past WHERE status_code = 20
              ORDER BY card, created_at DESC, event_id DESC)
SELECT c.card_id, CASE rtrim(c.type_code, ' ') WHEN '1' THEN 'Information access' ELSE 'Object access' END AS type_label,
       '<A HRef="Notes://' || c.server || '/' || c.replica_id || '/0/' || c.universal_id || '">' || c.name || '</A>' AS link,
       a.created_at AS updated_at, a.actor_name, CAST(DATE '2025-04-11' - CAST(a.created_at AS DATE) AS INTEGER) AS days_since_update
FROM resource_cards c JOIN latest l ON l.card = upper(rtrim(c.card_id, ' ')) LEFT JOIN activated a ON a.card = l.card
WHERE rtrim(c.type_code, ' ') IN ('1', '2') AND l.status_code IN (20, 190)"""
