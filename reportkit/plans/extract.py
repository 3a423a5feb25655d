"""A copy of the source tables without people's names, logins and staff IDs.

Testers and outside analysts get the same rows with pseudonyms in the personal columns. Equal values get
equal pseudonyms in every table, so joins and counts per person give what they give on the original.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.pseudonyms import pseudonym
from reportkit.functions.text import not_blank
from reportkit.session import work_dir
from reportkit.sources import SCHEMAS, SOURCE_TABLES, load
from reportkit.sources.sinks import write_table
from reportkit.sources.tables import table_path

# The kind of personal value that each personal column holds.
PERSONAL_COLUMNS = {
    "status_events": {"actor_name": "name"},
    "filings": {"initiator_login": "login", "initiator_name": "name"},
    "org_units": {"login": "login", "person_name": "name", "staff_id": "staff"},
    "approvals": {"login": "login", "approver_name": "name"},
}


def pseudonymised(rows: DataFrame, table: str, key: bytes) -> DataFrame:
    """The rows of a source table with pseudonyms in its personal columns."""
    return rows.withColumns({c: pseudonym(c, kind, key) for c, kind in PERSONAL_COLUMNS.get(table, {}).items()})


def personal_values(rows: DataFrame, table: str) -> DataFrame:
    """``table_name, row_id, column_name, pseudonym`` for each personal value in a pseudonymised table.

    A status event that was delivered several times counts as it was first loaded.
    """
    row_id, columns = SCHEMAS[table].fields[0].name, list(PERSONAL_COLUMNS[table])
    if table == "status_events":
        first = F.min(F.struct("loaded_at", *columns))
        rows = rows.groupBy(row_id).agg(first.alias("first")).select(row_id, *[F.col(f"first.{c}") for c in columns])
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("pseudonym")) for c in columns]))
    return (rows.select(F.lit(table).alias("table_name"), F.col(row_id).cast("string").alias("row_id"), values.alias("v"))
            .select("table_name", "row_id", "v.*").where(not_blank("pseudonym")))


def pseudonymised_extract(spark: SparkSession, source_dir: str, output_dir: str | None = None, key: bytes | None = None) -> DataFrame:
    """Write the pseudonymised copy of all source tables and list the pseudonyms it holds.

    The copy can be read like the source. It has the declared columns only, since others might name
    people too. The same key gives the same pseudonyms in every run; without one, a random key is drawn
    and forgotten, so that nobody can link the copy to another. The key is neither written nor logged.
    ``output_dir`` must not hold a copy yet; by default it is a new folder in the shared working folder.
    """
    out = output_dir or work_dir(spark, "pseudonymised", fresh=True)
    key = key or secrets.token_bytes(32)
    for table in SOURCE_TABLES:
        write_table(pseudonymised(load(spark, source_dir, table), table, key), table_path(out, table), mode="error")
    listed = [personal_values(load(spark, out, table), table) for table in PERSONAL_COLUMNS]
    found = listed[0]
    for values in listed[1:]:
        found = found.unionByName(values)
    return found
