"""Validity intervals from a history of changes, without collecting one key's history in a task.

A window per key would sort all rows of the busiest key in one task. Here the rows are range-partitioned
by key and time, so a long history is cut into several partitions. Each partition merges its own runs
of equal values; then the first and last run of every partition, two rows each, settle what crosses
the borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportkit.session import checkpoint_dir


def run_intervals(df: DataFrame, key: str, at: str, value: str, carry: Sequence[str] = (),
                  partitions: int | None = None) -> DataFrame:
    """One row for each run of equal ``value`` in a key's history, in order of ``at``.

    Returns ``key``, ``valid_from`` (``at`` of the run's first row), ``valid_to`` (that of the key's next run,
    NULL for its last), ``value`` and the ``carry`` columns of the run's first row. Key and time must
    not be NULL, and together they must identify a row. NULL values form runs too.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(key).alias("_key"), F.col(at).alias("valid_from"), F.col(value).alias("_value"),
                     *[F.col(c).alias(f"_c_{c}") for c in carry])
    rows = rows.repartitionByRange(n, "_key", "valid_from").withColumn("_part", F.spark_partition_id())

    inside = Window.partitionBy("_part").orderBy("_key", "valid_from")
    before_key, before_value = F.lag("_key").over(inside), F.lag("_value").over(inside)
    starts = (rows.withColumn("_starts", F.coalesce(before_key != F.col("_key"), F.lit(True))
                              | ~before_value.eqNullSafe(F.col("_value"))).where("_starts").drop("_starts"))
    next_key = F.lead("_key").over(inside)
    runs = starts.select("*", (F.row_number().over(inside) == 1).alias("_first"), next_key.isNull().alias("_last"),
                         F.when(next_key == F.col("_key"), F.lead("valid_from").over(inside)).alias("valid_to"))
    runs = runs.checkpoint(eager=True)  # read twice below, and must keep its partitions

    settled = _across_borders(runs.where("_first OR _last"))
    joined = runs.join(F.broadcast(settled), ["_key", "valid_from"], "left")
    return joined.where(~F.coalesce("_continues", F.lit(False))).select(
        F.col("_key").alias(key), "valid_from",
        F.when(F.col("_continues").isNull(), F.col("valid_to")).otherwise(F.col("_until")).alias("valid_to"),
        F.col("_value").alias(value), *[F.col(f"_c_{c}").alias(c) for c in carry])


def _across_borders(borders: DataFrame) -> DataFrame:
    """For the first and last run of each partition: whether it continues the run before, and when it ends.

    There are at most two such runs for each partition, whatever the number of rows.
    """
    order = Window.orderBy("_key", "valid_from")
    same = lambda shift: shift("_key").over(order) == F.col("_key")
    continues = F.lag("_last").over(order) & same(F.lag) & F.lag("_value").over(order).eqNullSafe(F.col("_value"))
    tied = borders.select(
        "_key", "valid_from", F.coalesce(continues, F.lit(False)).alias("_continues"),
        # a partition's last run ends where the next partition begins, if that is still the same key
        F.when(F.col("_last"), F.when(same(F.lead), F.lead("valid_from").over(order))).otherwise(F.col("valid_to")).alias("_end"))
    numbered = tied.withColumn("_run", F.sum((~F.col("_continues")).cast("int")).over(order))
    ends = numbered.groupBy("_run").agg(F.max_by("_end", "valid_from").alias("_until"))
    return numbered.join(ends, "_run").select("_key", "valid_from", "_continues", "_until")
