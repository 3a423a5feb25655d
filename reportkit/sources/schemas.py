"""Declared schemas of the ten source tables.

Codes and flags are kept as the text the source stores (quoted digits, blanks), because
reports compare them as text and an empty string must not break a numeric cast.
Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ADDRESS = (("server", S), ("replica_id", S))

SCHEMAS: dict[str, T.StructType] = {
    "status_events": _schema(
        ("event_id", L), ("card_id", S), ("status_code", I), ("created_at", TS),
        ("actor_name", S), ("loaded_at", TS)),
    "resource_cards": _schema(
        ("card_id", S), ("type_code", S), ("type_name", S), ("name", S),
        *ADDRESS, ("universal_id", S)),
    "equipment_units": _schema(
        ("universal_id", S), ("name", S), ("category", S), ("function", S), ("status", S),
        ("location", S), ("owner", S), ("last_version", I), ("deleted", S), *ADDRESS),
    "legal_entities": _schema(
        ("entity_id", S), ("enterprise", S), ("legal_form", S), ("name", S), ("active", S),
        ("category_flag", S), ("position", S), ("status", S), ("country", S),
        ("category_code", S), *ADDRESS, ("universal_id", S)),
    "filings": _schema(
        ("filing_id", S), ("doc_type", S), ("account_number", S), ("registration_number", S),
        ("period_date", TS), ("confirmed_at", TS), ("initiator_login", S),
        ("initiator_name", S), ("initiator_path", S), *ADDRESS, ("universal_id", S)),
    "filing_parties": _schema(("filing_id", S), ("entity_name", S)),
    "org_units": _schema(
        ("unit_id", S), ("active", S), ("unit_type", S), ("unit_name", S), ("matrix_ids", S),
        ("staff_id", S), ("login", S), ("person_name", S), ("path", S), ("enterprise", S),
        *ADDRESS, ("universal_id", S)),
    "project_index": _schema(("id", L)),
    "projects": _schema(
        ("id", L), ("project_id", S), ("doc_type", S), ("registration_number", S),
        ("confirmed_at", TS), *ADDRESS, ("universal_id", S)),
    "approvals": _schema(
        ("visa_id", S), ("project_id", S), ("login", S), ("approver_name", S), ("level", I),
        ("created_at", TS)),
}

# Tables holding documents (everything but the status feed), in load order.
DOCUMENT_TABLES = (
    "resource_cards", "equipment_units", "legal_entities", "filings", "filing_parties",
    "org_units", "project_index", "projects", "approvals",
)

SOURCE_TABLES = ("status_events",) + DOCUMENT_TABLES


def string_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
