"""Aggregation-shaped operators: repeats, ordered lists, subtotals, cross-tabs, row
numbers, first-row flags, totals on every row, and placeholders for empty results.

None of them sends all rows, or all rows of one key, to a single task: flags and
totals are aggregates joined back (combined map-side, and the join can be split by
adaptive execution when a key is hot), and global row numbers use range partitions
plus per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportkit.functions.text import ColumnLike, col
from reportkit.operators.dedup import null_safe_join
from reportkit.session import checkpoint_dir


def repeated_keys(df: DataFrame, keys: Sequence[ColumnLike], distinct_col: str | None = None,
                  min_count: int = 2, count_name: str = "n") -> DataFrame:
    """Keys with at least ``min_count`` rows (or distinct ``distinct_col`` values)."""
    counted = F.count_distinct(distinct_col) if distinct_col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.alias(count_name)).where(F.col(count_name) >= min_count)


def ordered_concat(df: DataFrame, keys: Sequence[ColumnLike], value: ColumnLike,
                   order_by: Sequence[ColumnLike], sep: str, name: str = "list",
                   extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key with the key's values joined by ``sep`` in ``order_by`` order.

    NULL values are left out; a key whose values are all NULL keeps its row with a NULL
    list. ``extra`` aggregates are computed in the same pass. Only one key's list is
    built in one task, and the list is the result itself.
    """
    order = [col(c) for c in order_by]
    item = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], col(value).alias("_v"))
    grouped = df.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("_items"), *extra)
    kept = F.filter("_items", lambda x: x["_v"].isNotNull())
    joined = F.when(F.size(kept) > 0, F.array_join(F.transform(kept, lambda x: x["_v"]), sep))
    return grouped.withColumn(name, joined).drop("_items")


def subtotals(df: DataFrame, dims: Sequence[str], measure: ColumnLike | None = None,
              level_name: str = "level", value_name: str = "units") -> DataFrame:
    """ROLLUP over ``dims`` with a level: 0 for detail groups, 1.. as dims roll up."""
    value = F.count(F.lit(1)) if measure is None else F.sum(col(measure))
    rolled = df.rollup(*dims).agg(value.cast("long").alias(value_name),
                                  F.grouping_id(*dims).alias("_gid"))
    # grouping_id sets one bit per rolled-up dim; rollup only rolls up a suffix of dims,
    # so the number of set bits is the level.
    level = F.bit_count(F.col("_gid")).cast("int")
    return rolled.select(*dims, level.alias(level_name), value_name)


def cross_tab(df: DataFrame, rows: Sequence[str], column: ColumnLike,
              buckets: Mapping[str, Column], other_name: str | None = "other",
              total_name: str | None = "total") -> DataFrame:
    """Rows x column buckets of counts, in one aggregation pass.

    ``buckets`` maps an output column to a predicate on the row; a row counts in the
    first bucket it satisfies, else in ``other_name``. Counts are 0, never NULL.
    """
    chosen = None
    for name, cond in buckets.items():
        c = F.coalesce(cond, F.lit(False))
        chosen = F.when(c, F.lit(name)) if chosen is None else chosen.when(c, F.lit(name))
    tagged = df.withColumn("_bucket", chosen)
    aggs = [F.count_if(F.col("_bucket") == F.lit(name)).cast("long").alias(name) for name in buckets]
    if other_name:
        aggs.append(F.count_if(F.col("_bucket").isNull()).cast("long").alias(other_name))
    if total_name:
        aggs.append(F.count(F.lit(1)).alias(total_name))
    return tagged.groupBy(*rows).agg(*aggs)


def number_rows(df: DataFrame, order_by: Sequence[ColumnLike], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Global ROW_NUMBER in ``order_by`` order without a single-partition window.

    Rows are range-partitioned on the order, sorted within partitions and written to
    the shared checkpoint folder, so both passes below see the same partitions. Each
    row's number is its position in its partition plus the row count of all earlier
    partitions (a table of one row per partition, broadcast). ``order_by`` should end
    with unique columns so that ties are numbered deterministically.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = [col(c) for c in order_by]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, F.col("_off") + F.col("_local") + 1).drop(
        "_pid", "_local", "_off")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact median of ``value`` per key, the mean of the two middle values of an even number.

    Rows are numbered in the order of keys and values, and the middle ones are read off by number,
    so the largest group is spread over as many tasks as its size needs. NULL keys form groups, NULL
    values take no part.
    """
    numbered = number_rows(df.where(F.col(value).isNotNull()).select(*keys, value), [*keys, value], "_n")
    sizes = numbered.groupBy(*keys).agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_size"))
    place = F.col("_n") - F.col("_first")
    middle = place.isin(F.expr("(_size - 1) DIV 2"), F.expr("_size DIV 2"))
    return null_safe_join(numbered, sizes, keys).where(middle).groupBy(*keys).agg(F.avg(value).alias(name))


def flag_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], name: str) -> DataFrame:
    """Integer flag: 1 on the first row of each key in ``order_by`` order, else 0.

    NULL keys form one group. The first row of each key is found by an aggregate
    (combined map-side) joined back on the key, so a hot key is never sorted in one
    window task. ``order_by`` must identify rows uniquely within a key.
    """
    order = F.struct(*[col(c).alias(f"_o{i}") for i, c in enumerate(order_by)])
    tagged = df.withColumn("_ord", order)
    first = tagged.groupBy(*keys).agg(F.min("_ord").alias("_first"))
    joined = null_safe_join(tagged, first, keys, "inner")
    return joined.withColumn(name, F.col("_ord").eqNullSafe(F.col("_first")).cast("int")).drop("_ord", "_first")


def group_total(df: DataFrame, keys: Sequence[str], value: ColumnLike, name: str) -> DataFrame:
    """``SUM(value) OVER (PARTITION BY keys)`` as an aggregate joined back (NULL keys one group)."""
    totals = df.groupBy(*keys).agg(F.sum(col(value)).cast("long").alias(name))
    return null_safe_join(df, totals, keys, "inner")


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Repeat the columns of a one-row frame on every row of ``df`` (broadcast)."""
    return df.crossJoin(F.broadcast(one_row))


def placeholder_if_empty(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """``df``, or exactly one row of ``values`` when ``df`` has no rows.

    The emptiness test reads at most one row per partition of ``df`` and stays lazy. It looks at all
    columns, so its shuffles are those of ``df`` itself and Spark runs them once.
    """
    spark = df.sparkSession
    probe = df.select(F.xxhash64(*df.columns).alias("_x")).limit(1)
    lone = spark.range(1).join(probe, F.col("_x").isNotNull(), "left_anti")
    types = dict(df.dtypes)
    row = lone.select(*[F.lit(values.get(c)).cast(types[c]).alias(c) for c in df.columns])
    return df.unionByName(row)
