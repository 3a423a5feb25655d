"""Streams over small made-up feeds: final tables, late and repeated events, stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from reportkit.sources import SCHEMAS
from reportkit.streaming.common import changelog_current, write_compacted_changelog
from reportkit.streaming.signoffs import signoff_counts_monthly
from reportkit.streaming.status_feed import activation_counts_daily, repeat_activation_alerts

JANUARY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def deliver(spark, landing: str, table: str, rows: list[dict]) -> None:
    """Land one more file of the feed; columns that a row does not name are NULL."""
    schema = SCHEMAS[table]
    values = [tuple(row.get(name) for name in schema.names) for row in rows]
    spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(landing)


def event(number: int, card: str | None, created: str, status: int = 20) -> dict:
    at = dt.datetime.fromisoformat(created)
    return {"event_id": number, "card_id": card, "status_code": status, "created_at": at, "loaded_at": at}


FIRST_EVENTS = [
    event(1, "A", "2024-01-05 10:00"), event(2, "A", "2024-01-20 09:00"), event(2, "A", "2024-01-20 09:00"),
    event(3, "B", "2024-01-05 11:00"), event(4, None, "2024-01-05 12:00"), event(5, "B", "2024-01-06 12:00", 190),
]
# a late event becomes the second of its month, one is delivered again, one opens a new month
LATER_EVENTS = [event(6, "a ", "2024-01-10 08:00"), event(2, "A", "2024-01-20 09:00"), event(7, "B", "2024-02-01 00:00")]


def test_alerts_are_revised_by_late_events_and_never_repeated(spark, scratch):
    landing, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")

    def run() -> dict:
        alerts = repeat_activation_alerts(spark, landing, state, state_partitions=2)
        return {(r.card, r.month): r.second_activation_at for r in alerts.collect()}

    deliver(spark, landing, "status_events", FIRST_EVENTS)
    assert run() == {("A", JANUARY): dt.datetime(2024, 1, 20, 9)}
    deliver(spark, landing, "status_events", LATER_EVENTS)
    assert run() == {("A", JANUARY): dt.datetime(2024, 1, 10, 8)}
    # another event at the time of the second one leaves the alert as it is
    deliver(spark, landing, "status_events", [event(0, "A", "2024-01-10 08:00")])
    assert run() == {("A", JANUARY): dt.datetime(2024, 1, 10, 8)}
    assert spark.read.parquet(f"{state}/alerts").count() == 2


def test_alerts_count_events_that_arrive_months_late(spark, scratch):
    landing, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    for events in ([event(1, "A", "2024-01-05 10:00")], [event(2, "B", "2024-06-01 10:00")], [event(3, "B", "2024-06-02 10:00")],
                   [event(4, "A", "2024-01-07 10:00"), event(1, "A", "2024-01-05 10:00")]):
        deliver(spark, landing, "status_events", events)
        alerts = repeat_activation_alerts(spark, landing, state, state_partitions=2)
    assert {(r.card, r.month, r.second_activation_at) for r in alerts.collect()} == {
        ("A", JANUARY, dt.datetime(2024, 1, 7, 10)), ("B", dt.date(2024, 6, 1), dt.datetime(2024, 6, 2, 10))}


def test_daily_counts_continue_after_a_restart(spark, scratch):
    landing, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    cards = spark.createDataFrame([("a", "1"), ("B ", "2")], "card_id string, type_code string")

    def run() -> dict:
        counts = activation_counts_daily(spark, landing, cards, state, state_partitions=2)
        return {(r.day.isoformat(), r.type_label): r.activations for r in counts.collect()}

    deliver(spark, landing, "status_events", FIRST_EVENTS)
    first = {("2024-01-05", "Information access"): 1, ("2024-01-05", "Object access"): 1, ("2024-01-20", "Information access"): 1}
    assert run() == first
    deliver(spark, landing, "status_events", LATER_EVENTS)
    assert run() == first | {("2024-01-10", "Information access"): 1, ("2024-02-01", "Object access"): 1}


def test_signoff_counts_continue_after_a_restart(spark, scratch):
    landing, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")

    def visa(number: int, login: str, project: str, created: str, level: int | None = 1) -> dict:
        return {"visa_id": str(number), "login": login, "project_id": project, "level": level,
                "created_at": dt.datetime.fromisoformat(created)}

    def run() -> dict:
        counts = signoff_counts_monthly(spark, landing, state, state_partitions=2)
        return {(r.signer, r.month): (r.signoffs, r.projects) for r in counts.collect()}

    deliver(spark, landing, "approvals", [
        visa(1, "ann", "P1", "2024-01-03"), visa(2, "ANN ", "p1", "2024-01-04"), visa(3, "ann", "P2", "2024-01-05"),
        visa(4, "bob", "P1", "2024-01-05", 2), visa(5, "bob", "P1", "2024-01-05", None)])
    assert run() == {("ann", JANUARY): (3, 2)}
    deliver(spark, landing, "approvals", [visa(6, "ann", "P2", "2024-01-06"), visa(7, "bob", "P3", "2024-02-29")])
    assert run() == {("ann", JANUARY): (4, 2), ("bob", FEBRUARY): (1, 1)}


def test_a_compacted_changelog_needs_only_its_last_whole_table(spark, scratch):
    path, state = os.path.join(scratch, "log"), {}
    for batch_id, changes in enumerate([{"a": 1, "b": 1}, {"a": 2}, {"c": 3, None: 1}, {"b": 4}, {"a": 5, None: 2}, {"d": 6}]):
        state |= changes
        batch = spark.createDataFrame([(key, 1, n) for key, n in changes.items()], "key string, part int, n int")
        for _ in range(2):  # the second time as after a restart
            since = write_compacted_changelog(batch, path, batch_id, ["key", "part"], partition_by=["part"], every=2)
            assert since == batch_id // 2 * 2
            found = changelog_current(spark, path, ["key", "part"], since=since).collect()
            assert {r.key: r.n for r in found} == state and len(found) == len(state)
