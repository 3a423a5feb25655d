"""Monthly level-1 sign-off counts per signer, maintained as sign-offs arrive.

The stream aggregates at the (signer, month, document) grain in the state store and
emits the pairs each micro-batch changed. The micro-batch then recomputes the counts
of only the (signer, month) keys it touched, from the current pair table (reading only
the touched months, by partition), and writes them to the counts changelog. The pair table is
compacted regularly, so what a micro-batch reads does not grow with the stream's age. Both writes
are keyed by the micro-batch id, so a replayed micro-batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.periods import month_start
from reportkit.functions.text import text_key
from reportkit.plans.productivity import FIRST_LEVEL
from reportkit.streaming.common import (
    changelog_current, read_feed, run_until_caught_up, start, write_changelog, write_compacted_changelog,
)

COUNT_COLUMNS = ["signer", "month", "signoffs", "projects"]
PAIR_KEYS = ["signer", "month", "project"]


def signoff_counts_monthly(spark: SparkSession, landing_dir: str, state_dir: str,
                           max_files_per_trigger: int | None = 4, state_partitions: int | None = None) -> DataFrame:
    """Run until caught up; return (signer, month, signoffs, projects)."""
    feed = read_feed(spark, landing_dir, "approvals", max_files_per_trigger)
    pairs = (feed.where(F.col("level") == FIRST_LEVEL)
             .groupBy(text_key("login").alias("signer"), month_start("created_at").alias("month"),
                      text_key("project_id").alias("project"))
             .agg(F.count(F.lit(1)).alias("n")))
    pair_log, count_log = f"{state_dir}/pairs", f"{state_dir}/counts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        since = write_compacted_changelog(batch, pair_log, batch_id, PAIR_KEYS, partition_by=["month"])
        touched = batch.select("signer", "month").distinct()
        # Only the touched months' files are read (the pair log is partitioned by month).
        current = changelog_current(spark, pair_log, PAIR_KEYS, only=touched, since=since)
        counts = (current.groupBy("signer", "month")
                  .agg(F.sum("n").alias("signoffs"), F.count(F.lit(1)).alias("projects")))
        write_changelog(counts, count_log, batch_id)
        batch.unpersist()

    writer = pairs.writeStream.outputMode("update").foreachBatch(apply)
    run_until_caught_up(start(writer, f"{state_dir}/checkpoints/signoffs", state_partitions=state_partitions))
    current = changelog_current(spark, count_log, ["signer", "month"])
    if current is None:
        return spark.createDataFrame([], "signer string, month date, signoffs bigint, projects bigint")
    return current.select(*COUNT_COLUMNS)
