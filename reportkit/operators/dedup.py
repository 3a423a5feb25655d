"""Deduplication operators.

All of them are hash-partitioned aggregations on the key, so Spark combines rows
map-side before the shuffle and no key's rows need to meet in one task as a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.functions.text import text_key


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the least ``order_col`` (ties: least remaining values)."""
    others = [c for c in df.columns if c not in keys and c != order_col]
    best = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def fold_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows where text equal ignoring case and trailing spaces counts once.

    Each group keeps, column by column, its least spelling in binary order. Non-text
    columns group exactly.
    """
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    keys: list[Column] = []
    for i, c in enumerate(columns):
        keys.append((text_key(c) if types[c] == "string" else F.col(c)).alias(f"_k{i}"))
    aggs = [F.min(c).alias(c) for c in columns if types[c] == "string"]
    if not aggs:
        return df.select(*columns).distinct()
    grouped = df.select(*columns, *keys).groupBy(*[f"_k{i}" for i in range(len(columns))]).agg(*aggs)
    return grouped.select(*[
        F.col(c) if types[c] == "string" else F.col(f"_k{i}").alias(c)
        for i, c in enumerate(columns)
    ])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named keys where NULL matches NULL; keeps one copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])
