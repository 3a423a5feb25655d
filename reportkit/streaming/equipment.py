"""The current-equipment table kept up to date from a stream of version records.

Each micro-batch is applied with the batch upsert, using the micro-batch id as the
state version, so a replayed micro-batch rebuilds the same version. It touches only the parts of
the state that its records fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportkit.plans.ingest import UPSERT_COLUMNS, current_equipment, upsert_equipment_batch
from reportkit.streaming.common import read_feed, run_until_caught_up, start


def equipment_current_state(spark: SparkSession, landing_dir: str, state_dir: str,
                            max_files_per_trigger: int | None = 4) -> DataFrame:
    """Run until caught up; return the current table (conflicts are in ``state_dir``)."""
    feed = read_feed(spark, landing_dir, "equipment_units", max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(
        lambda batch, batch_id: upsert_equipment_batch(batch, f"{state_dir}/state", version=batch_id))
    run_until_caught_up(start(writer, f"{state_dir}/checkpoints/equipment"))
    current = current_equipment(spark, f"{state_dir}/state")
    if current is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in UPSERT_COLUMNS))
    return current.select(*UPSERT_COLUMNS)
