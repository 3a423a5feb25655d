"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.session import work_dir


def _ranked(column: str) -> Column:
    """A node under its place in a random order that is the same in every run."""
    return F.struct(F.xxhash64(column).alias("order"), F.col(column).alias("node"))


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of `edges(a long, b long)`: columns `node` and `component`, its smallest node.

    Each round every node steps to the neighbour (or itself) that comes first in a random order,
    which leaves a fraction of the nodes and keeps all connections between them, so the number
    of rounds grows with the logarithm of the longest path. A node with very many neighbours is
    reduced to one candidate per task before the shuffle. Rounds are written to the shared
    working folder, so a lost executor never repeats earlier rounds.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components", fresh=True)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    left = stored(edges.select("a", "b").filter("a <> b").distinct(), "edges-0")
    found, rounds = None, 0
    while not left.isEmpty():
        rounds += 1
        ends = left.union(left.select("b", "a"))
        steps = stored(ends.groupBy("a").agg(F.min(_ranked("b")).alias("best"))
                       .select(F.col("a").alias("node"), F.least("best", _ranked("a"))["node"].alias("to")), f"steps-{rounds}")
        left = stored(left.join(steps.toDF("a", "ta"), "a").join(steps.toDF("b", "tb"), "b")
                      .select(F.col("ta").alias("a"), F.col("tb").alias("b")).filter("a <> b").distinct(), f"edges-{rounds}")
        found = steps if found is None else stored(
            found.join(steps.toDF("to", "further"), "to", "left")
            .select("node", F.coalesce("further", "to").alias("to")), f"found-{rounds}")
    if found is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = found.groupBy("to").agg(F.min("node").alias("component"))
    return stored(found.join(smallest, "to").select("node", "component"), "components")
