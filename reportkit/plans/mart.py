"""Fact tables whose links to documents are resolved once, when they are written.

Source rows name their documents as text that may differ in case or trailing spaces. The fact tables
carry the identifier of the document meant, so later reports join on it directly. Each table is bucketed
by its first link: joins and counts on it read the facts without shuffling them again.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.text import not_blank, text_key
from reportkit.plans.ingest import split_feed
from reportkit.session import work_dir
from reportkit.sources import SCHEMAS, SOURCE_TABLES, load

# Rows of one hot document are dealt to so many tasks when a bucketed table is written.
HOT_SPREAD = 8


@dataclass(frozen=True)
class Link:
    """A fact's text column, and the SQL expression over a table's columns that it names."""

    column: str
    dimension: str
    names: str

    @property
    def identifier(self) -> str:
        return SCHEMAS[self.dimension].fields[0].name

    @property
    def target(self) -> str:
        """Name of the link column in the fact table."""
        return f"{self.dimension}_{self.identifier}"


# The links of each fact table; the first one buckets it.
FACT_LINKS = {
    "card_events": [Link("card_id", "resource_cards", "card_id")],
    "signoffs": [Link("project_id", "projects", "project_id"), Link("login", "org_units", "login")],
    "statement_parties": [Link("filing_id", "filings", "filing_id"), Link("entity_name", "legal_entities", "legal_form || ' ' || name")],
}


def fact_rows(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    history, _ = split_feed(tables["status_events"])
    return {"card_events": history, "signoffs": tables["approvals"], "statement_parties": tables["filing_parties"].distinct()}


def resolve(facts: DataFrame, link: Link, dimension: DataFrame) -> DataFrame:
    """``facts`` with the identifier of the row that ``link`` names: the least if several match, NULL if none.

    The dimension is folded to one row per name first, so a link never adds or drops fact rows.
    """
    name = F.expr(link.names)
    named = (dimension.where(not_blank(name)).groupBy(text_key(name).alias("_name"))
             .agg(F.min(link.identifier).alias(link.target)))
    return facts.withColumn("_name", text_key(link.column)).join(named, "_name", "left").drop("_name")


def build_mart(tables: Mapping[str, DataFrame], database: str, buckets: int | None = None) -> DataFrame:
    """Write the fact tables to ``database``, replacing earlier ones; return linked and unlinked rows per link.

    Tables have as many buckets as the session runs tasks at once, unless ``buckets`` says otherwise.
    """
    spark = tables["status_events"].sparkSession
    buckets = buckets or spark.sparkContext.defaultParallelism
    counts = []
    for fact, rows in fact_rows(tables).items():
        links = FACT_LINKS[fact]
        for link in links:
            rows = resolve(rows, link, tables[link.dimension])
        first = links[0].target
        spread = F.pmod(F.xxhash64(*rows.columns), F.lit(HOT_SPREAD))
        (rows.repartition(buckets, first, spread).write.mode("overwrite").format("parquet")
         .bucketBy(buckets, first).sortBy(first).saveAsTable(f"{database}.{fact}"))
        written = spark.table(f"{database}.{fact}").agg(
            F.count(F.lit(1)).alias("rows"), *[F.count(link.target).alias(link.target) for link in links])
        per_link = F.array(*[F.struct(F.lit(link.dimension).alias("dimension"), F.col(link.target).alias("linked")) for link in links])
        counts.append(written.select(F.lit(fact).alias("fact"), "rows", F.explode(per_link).alias("l"))
                      .select("fact", "l.dimension", "rows", "l.linked", (F.col("rows") - F.col("l.linked")).alias("unlinked")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def reporting_mart_build(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Build the fact tables in ``database`` (a new one in the shared working folder when not given)."""
    if database is None:
        folder = work_dir(spark, "reporting_mart", fresh=True)
        database = folder.rsplit("/", 1)[-1].replace("-", "_")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    return build_mart({t: load(spark, source_dir, t) for t in SOURCE_TABLES}, database)


_FACTS_SQL = {
    "card_events": "(SELECT DISTINCT ON (event_id) * FROM status_events WHERE coalesce(rtrim(card_id, ' '), '') <> '' "
                   "AND status_code IS NOT NULL ORDER BY event_id, loaded_at)",
    "signoffs": "approvals",
    "statement_parties": "(SELECT DISTINCT * FROM filing_parties)",
}

# DuckDB statement of the mart's result: rows and linked rows of each link.
REPORTING_MART_BUILD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{fact}' AS fact, '{link.dimension}' AS dimension, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS linked, CAST(count(*) FILTER (WHERE NOT hit) AS BIGINT) AS unlinked
FROM (SELECT coalesce(rtrim({link.column}, ' '), '') <> '' AND lower(rtrim({link.column}, ' ')) IN (
          SELECT lower(rtrim({link.names}, ' ')) FROM {link.dimension} WHERE {link.names} IS NOT NULL) AS hit
      FROM {_FACTS_SQL[fact]} AS f)"""
    for fact, links in FACT_LINKS.items() for link in links)
