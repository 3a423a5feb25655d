"""Shared pieces of the streaming jobs: feed readers, changelog sinks, run helpers.

Sinks are written from ``foreachBatch`` with the micro-batch id in the path and in
overwrite mode, so a micro-batch replayed after a restart rewrites the same files
instead of appending twice. A changelog table holds, per micro-batch, the new value
of every key that batch changed; the current table is the latest value per key.
Restart state (offsets, commits, operator state) lives in the query's checkpoint
folder under the shared checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reportkit.sources import SCHEMAS
from reportkit.sources.sinks import read_table

#: Micro-batches from one whole table in a compacted changelog to the next.
COMPACT_EVERY = 20


def read_feed(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None = None
              ) -> DataFrame:
    """A stream of ``table`` rows from parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def event_time(c: str) -> F.Column:
    """Watermarks need a zoned timestamp; local times are read as UTC wall clock."""
    return F.col(c).cast("timestamp")


def write_changelog(batch: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write a micro-batch's changed rows under ``path/_batch=<id>`` (replacing a replay).

    ``partition_by`` columns become folders inside the batch folder, so readers that
    filter on them skip the files of other partitions.
    """
    writer = batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/_batch={batch_id}")


def _latest(log: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row of each key with the greatest ``order``, without that column."""
    values = [c for c in log.columns if c not in keys and c != order]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def write_compacted_changelog(batch: DataFrame, path: str, batch_id: int, keys: Sequence[str],
                              partition_by: Sequence[str] = (), every: int = COMPACT_EVERY) -> int:
    """Write a micro-batch's changed rows; every ``every``-th micro-batch writes the whole current table instead.

    Returns the micro-batch from which on the changelog holds every key, for ``changelog_current``:
    however long the stream has run, a reader needs one whole table and fewer than ``every`` changes to it.
    A replayed micro-batch starts from those before it, so it writes the same rows again.
    """
    whole = batch_id - batch_id % every
    if 0 < whole == batch_id:
        earlier = earlier_changelog(batch.sparkSession, path, batch_id, keys, every=every)
        if earlier is not None:
            both = earlier.withColumn("_age", F.lit(0)).unionByName(batch.withColumn("_age", F.lit(1)))
            batch = _latest(both, keys, "_age")
    write_changelog(batch, path, batch_id, partition_by)
    return whole


def changelog_current(spark: SparkSession, path: str, keys: Sequence[str], only: DataFrame | None = None,
                      since: int = 0, before: int | None = None) -> DataFrame | None:
    """Latest row per key over the micro-batches written to the changelog at ``path``.

    ``only`` restricts the result to keys matching its rows (a semi join on its columns).
    Micro-batches before ``since`` and those from ``before`` on are not read.
    """
    log = read_table(spark, path)
    if log is None:
        return None
    if since:
        log = log.where(F.col("_batch") >= since)
    if before is not None:
        log = log.where(F.col("_batch") < before)
    if only is not None:
        log = log.join(only, list(only.columns), "left_semi")
    return _latest(log, keys, "_batch")


def earlier_changelog(spark: SparkSession, path: str, batch_id: int, keys: Sequence[str], only: DataFrame | None = None,
                      every: int = COMPACT_EVERY) -> DataFrame | None:
    """The current table as micro-batch ``batch_id`` finds it in a compacted changelog, also when it is replayed."""
    last = max(batch_id - 1, 0)
    return changelog_current(spark, path, keys, only, since=last - last % every, before=batch_id)


def start(query_writer, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
          ) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets how many partitions its keyed state has.

    Spark fixes the number of state partitions when a query first starts (from
    ``spark.sql.shuffle.partitions``) and keeps it in the checkpoint, so the setting is
    applied only while the query starts and the session setting is restored after.
    """
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if state_partitions is None:
        return writer.start()
    spark = SparkSession.getActiveSession()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
