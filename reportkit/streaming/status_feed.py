"""Streaming jobs over the status feed.

* ``dedup_status_events``: continuous ingestion into the event history. Each
  micro-batch is merged with the same idempotent merge as the batch loader (insert
  an event only if its ``(event_day, event_id)`` is absent), so replays, re-deliveries
  and micro-batches re-run after a restart never duplicate an event.
* ``activation_counts_daily``: activations per day and resource type, deduplicated
  with a watermark long enough for the latest arrivals, kept in the state store.
* ``repeat_activation_alerts``: one alert per (card, month) at its second activation,
  revised when a late event changes which activation is second. What is kept per key
  is the two earliest activations, so a hot card costs no more than any other. They are
  stored by month, and a micro-batch reads only the months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.functions.periods import month_start
from reportkit.functions.rules import decode_labels
from reportkit.functions.text import is_blank, text_key, upper_key
from reportkit.plans.access_updates import ACTIVE, MISSING_TYPE_LABEL, TYPE_LABELS
from reportkit.plans.ingest import HISTORY_COLUMNS, HISTORY_SCHEMA, merge_into_history, split_feed
from reportkit.sources.sinks import read_table
from reportkit.streaming.common import (
    changelog_current, earlier_changelog, event_time, read_feed, run_until_caught_up, start, write_changelog,
    write_compacted_changelog,
)

# How late events and re-deliveries may arrive, plus a day of margin for the watermark.
MAX_LATENESS = "46 days"


def dedup_status_events(spark: SparkSession, landing_dir: str, state_dir: str,
                        max_files_per_trigger: int | None = 4) -> DataFrame:
    """Ingest the feed into ``state_dir/history`` until caught up; return the history."""
    feed = read_feed(spark, landing_dir, "status_events", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_into_history(batch, f"{state_dir}/history")
        _, bad = split_feed(batch)
        write_changelog(bad, f"{state_dir}/quarantine", batch_id)
        batch.unpersist()

    run_until_caught_up(start(feed.writeStream.foreachBatch(merge), f"{state_dir}/checkpoints/dedup"))
    history = read_table(spark, f"{state_dir}/history", HISTORY_SCHEMA)
    return (history if history is not None else spark.createDataFrame([], HISTORY_SCHEMA)).select(*HISTORY_COLUMNS)


def activation_counts_daily(spark: SparkSession, landing_dir: str, cards: DataFrame, state_dir: str,
                            max_files_per_trigger: int | None = 4, state_partitions: int | None = None) -> DataFrame:
    """Daily activation counts per resource type, updated as the feed arrives."""
    feed = read_feed(spark, landing_dir, "status_events", max_files_per_trigger)
    once = (feed.where((F.col("status_code") == ACTIVE) & ~is_blank("card_id"))
            .withColumn("_ts", event_time("created_at"))
            .withWatermark("_ts", MAX_LATENESS)
            .dropDuplicatesWithinWatermark(["event_id"]))
    labels = cards.select(text_key("card_id").alias("_card"),
                          decode_labels("type_code", TYPE_LABELS, MISSING_TYPE_LABEL).alias("type_label"))
    joined = once.withColumn("_card", text_key("card_id")).join(labels, "_card")
    # Days come from the local timestamp itself, so they do not depend on the session
    # time zone; the counts state holds one row per (day, label).
    counts = joined.groupBy(F.to_date("created_at").alias("day"), "type_label").agg(
        F.count(F.lit(1)).alias("activations"))
    out = f"{state_dir}/daily_counts"
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_changelog(batch, out, batch_id))
    run_until_caught_up(start(writer, f"{state_dir}/checkpoints/daily", state_partitions=state_partitions))
    current = changelog_current(spark, out, ["day", "type_label"])
    if current is None:
        return spark.createDataFrame([], "day date, type_label string, activations bigint")
    return current


ALERT_SCHEMA = T.StructType([
    T.StructField("card", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("second_activation_at", T.TimestampNTZType()),
])
ALERT_KEYS = ["card", "month"]


def _two_earliest(activations: DataFrame) -> DataFrame:
    """Per (card, month), the two earliest distinct activations in order, as ``kept``.

    Activations are ordered by (created_at, event_id); a repeated delivery counts once. Each task
    passes on two rows of a card at most, so a hot card is never gathered.
    """
    once = activations.groupBy(*ALERT_KEYS, "event_id").agg(F.min("created_at").alias("created_at"))
    place = F.row_number().over(Window.partitionBy(*ALERT_KEYS).orderBy("created_at", "event_id"))
    first = once.withColumn("_place", place).where(F.col("_place") <= 2)
    return first.groupBy(*ALERT_KEYS).agg(F.array_sort(F.collect_list(F.struct("created_at", "event_id"))).alias("kept"))


def repeat_activation_alerts(spark: SparkSession, landing_dir: str, state_dir: str,
                             max_files_per_trigger: int | None = 4, state_partitions: int | None = None) -> DataFrame:
    """Alerts at each card's second activation in a month; revised by late events.

    A micro-batch is merged with the kept activations of the cards and months it touches.
    """
    feed = read_feed(spark, landing_dir, "status_events", max_files_per_trigger)
    acts = feed.where((F.col("status_code") == ACTIVE) & ~is_blank("card_id") & F.col("created_at").isNotNull()).select(
        upper_key("card_id").alias("card"), month_start("created_at").alias("month"), "created_at", "event_id")
    kept_log, out = f"{state_dir}/activations", f"{state_dir}/alerts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = _two_earliest(batch).persist()
        earlier = earlier_changelog(batch.sparkSession, kept_log, batch_id, ALERT_KEYS, only=fresh.select(*ALERT_KEYS))
        if earlier is not None:
            # the folders of other months are not read; the calendar bounds how many there are
            earlier = earlier.where(F.col("month").isin([r[0] for r in fresh.select("month").distinct().collect()]))
        if earlier is None:
            merged = fresh.withColumn("_second", F.lit(None).cast("timestamp_ntz"))
        else:
            both = fresh.unionByName(earlier).select(*ALERT_KEYS, F.explode("kept").alias("_a")).select(*ALERT_KEYS, "_a.*")
            merged = _two_earliest(both).join(
                earlier.select(*ALERT_KEYS, F.get("kept", F.lit(1))["created_at"].alias("_second")), ALERT_KEYS, "left")
        merged = merged.persist()
        write_compacted_changelog(merged.drop("_second"), kept_log, batch_id, ALERT_KEYS, partition_by=["month"])
        # only the time is part of the alert: another event at the same time changes nothing
        second = F.get("kept", F.lit(1))["created_at"]
        write_changelog(merged.where(second.isNotNull() & ~second.eqNullSafe(F.col("_second")))
                        .select(*ALERT_KEYS, second.alias("second_activation_at")), out, batch_id)
        merged.unpersist()
        fresh.unpersist()

    run_until_caught_up(start(acts.writeStream.foreachBatch(merge), f"{state_dir}/checkpoints/alerts",
                              state_partitions=state_partitions))
    current = changelog_current(spark, out, ALERT_KEYS)
    return current if current is not None else spark.createDataFrame([], ALERT_SCHEMA)
