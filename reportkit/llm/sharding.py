"""Shards of equal size that keep linked rows together: balanced label propagation.

Rows with a common group are neighbours, and a pair of neighbours in different shards is a cut
edge. Every row starts in a random shard. In each round a group looks for the shard that holds
most of its rows and still has room, and the rest of the group asks to move there; a shard that
more rows ask for than it has room for accepts a share of them. At the end rows of overfull
shards, unlinked ones first, fill the gaps of the others, after which counts differ by one at most.

Everything is DataFrame expressions, joins and aggregates. The driver sees one number per shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.session import work_dir

SHARDS = 24
#: Rounds of propagation at most; it ends before that once no row asks to move.
ROUNDS = 6


def _per_shard(values: list, shard: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), shard + 1)


def _chance(*columns: Column) -> Column:
    """A number from 0 to 1 drawn from the columns, the same in every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_003)) / 1_000_003.0


def _propagate(linked: DataFrame, room: int, shards: int, rounds: int, folder: str) -> DataFrame:
    """Move the rows of each group (`group`, `tie`, `loose`, `shard`) towards each other, into shards with less than `room` linked rows.

    Groups marked `loose` could fill a shard. They move row by row, and not out of full shards,
    which they may have filled themselves; other groups move as a whole.
    """
    spark = linked.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    state = stored(linked, "start")
    for number in range(1, rounds + 1):
        load = [0] * shards
        for row in state.groupBy("shard").count().collect():
            load[row["shard"]] = row["count"]
        is_open = [n < room for n in load]
        here = state.groupBy("group", "shard").count().filter(_per_shard(is_open, F.col("shard")))
        best = here.groupBy("group").agg(
            F.max(F.struct("count", F.xxhash64("group", "shard").alias("draw"), "shard"))["shard"].alias("target"))
        asked = stored(state.join(best, "group", "left").withColumn(
            "target", F.when(((F.col("loose") == 0) | _per_shard(is_open, F.col("shard"))) & (F.col("target") != F.col("shard")), F.col("target"))), f"asked-{number}")
        leaving, coming = [0] * shards, [0] * shards
        for row in asked.filter("target is not null").groupBy("shard", "target").count().collect():
            leaving[row["shard"]] += row["count"]
            coming[row["target"]] += row["count"]
        if not sum(coming):
            break
        share = [min(1.0, max(0.0, (room - load[s] + leaving[s]) / coming[s])) if coming[s] else 0.0 for s in range(shards)]
        draw = F.when(F.col("loose") == 1, _chance(F.col("tie"), F.lit(number))).otherwise(_chance(F.col("group"), F.lit(number)))
        moves = F.col("target").isNotNull() & (draw < _per_shard(share, F.col("target")))
        state = asked.withColumn("shard", F.when(moves, F.col("target")).otherwise(F.col("shard"))).drop("target")
        state = stored(state, f"round-{number}")
    return state


def balanced_shards(rows: DataFrame, group: str, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """`rows` with `shard` (0 to `shards` - 1) and `slot`, the row's place in its shard, without gaps from 0.

    Shard sizes in rows differ by one at most. Rows with an equal, non-null `group` are kept
    together as far as that allows. The columns `group`, `tie`, `shard` and `slot` must be free
    unless `group` is the group itself; repeated rows are rows of their own.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "shards", fresh=True)
    columns = rows.columns
    started = rows.withColumn("group", F.col(group)).withColumn("tie", F.xxhash64(*columns))
    started = started.withColumn("shard", F.pmod(F.xxhash64("tie"), F.lit(shards)).cast("int"))
    started.write.parquet(f"{folder}/rows")
    started = spark.read.schema(started.schema).parquet(f"{folder}/rows")
    total = started.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]

    room = max(1, total // shards)
    several = started.filter("group is not null").groupBy("group").count().filter("count > 1").select(
        "group", F.when(F.col("count") * 8 > room, 1).otherwise(0).alias("loose"))
    linked = _propagate(started.join(several, "group"), room, shards, rounds, folder)
    placed = linked.unionByName(started.join(several, "group", "left_anti").withColumn("loose", F.lit(2)))

    # place of each row in its shard; the last ones move if there are too many: unlinked rows, then
    # rows of groups so large that they lie in several shards anyway
    order = ["shard", "loose", "group", "tie"]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    ordered.write.parquet(f"{folder}/ordered")
    ordered = spark.read.schema(ordered.schema).parquet(f"{folder}/ordered")
    runs = ordered.groupBy("shard", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    place = F.col("at") + F.col("shift")
    counted = ordered.join(runs, ["shard", "part"]).withColumn("slot", place)

    load = [0] * shards
    for row in ordered.groupBy("shard").count().collect():
        load[row["shard"]] = row["count"]
    # rows beyond a shard's quota are numbered through all shards, and so are the gaps they fill
    surplus, gaps, over, free = [], [], 0, 0
    for s in range(shards):
        surplus.append(over)
        over += max(0, load[s] - quota[s])
        if load[s] < quota[s]:
            gaps.append((free, s, load[s]))
            free += quota[s] - load[s]
    shard, slot = F.col("shard"), F.col("slot")
    number = _per_shard(surplus, shard) + slot - _per_shard(quota, shard)
    stays = slot < _per_shard(quota, shard)
    new_shard, new_slot = F.when(stays, shard), F.when(stays, slot)
    for start, s, filled in reversed(gaps):
        new_shard, new_slot = new_shard.when(number >= start, F.lit(s)), new_slot.when(number >= start, number - start + filled)
    return counted.select(*columns, new_shard.cast("int").alias("shard"), new_slot.cast("long").alias("slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put all documents into 24 shards of equal row counts, with equal texts together where they fit.

    Columns: `doc_id`, `size` (bytes of the text plus 8), `text_crc32`, `law` (`rows`: counts differ
    by one at most), `shard`, `slot` and `grown_shard`, which this law leaves null.
    """
    text = F.col("text")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"))
    return balanced_shards(docs, "text_hash").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
