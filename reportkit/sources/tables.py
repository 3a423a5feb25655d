"""Readers for the source tables.

``load`` reads a table from a folder of parquet files (``<folder>/<table>.parquet``, a
file or a folder of part files) or from the catalog, checks that every declared column
is present, and returns exactly the declared columns with their declared types.
Selecting named columns keeps Catalyst's column pruning and filter pushdown intact:
the parquet scan reads only what a report uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.sources.schemas import SCHEMAS


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and cast to it."""
    schema: T.StructType = SCHEMAS[table]
    present = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks declared column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        src = df[present[field.name.lower()]]
        actual = df.schema[present[field.name.lower()]].dataType
        cols.append((src if actual == field.dataType else src.cast(field.dataType)).alias(field.name))
    return df.select(*cols)


def load(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one source table with its declared schema.

    ``source`` is a folder holding ``<table>.parquet``, or ``catalog:<database>`` to read
    ``<database>.<table>`` from the session catalog.
    """
    if source.startswith("catalog:"):
        database = source[len("catalog:"):]
        df = spark.table(f"{database}.{table}" if database else table)
    else:
        df = spark.read.parquet(table_path(source, table))
    return conform(df, table)


def load_many(spark: SparkSession, source: str, *tables: str) -> list[DataFrame]:
    return [load(spark, source, t) for t in tables]


def literal_rows(spark: SparkSession, schema: T.StructType, rows: list[tuple]) -> DataFrame:
    """A small literal table (for labels or rule lists), built without a Python worker."""
    exprs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.explode(F.array(*exprs)).alias("r")).select("r.*")
