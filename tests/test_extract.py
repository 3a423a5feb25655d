"""The pseudonymised copy: same rows, same joins, no personal value, no trace of the key."""

from __future__ import annotations

import base64
import contextlib
import io

import pytest

from helpers import spark_rows
from reportkit.functions.pseudonyms import pseudonym
from reportkit.plans import extract, productivity
from reportkit.sources import SOURCE_TABLES, load

KEY = b"made up for this test only"


def folded(value: str) -> str:
    return value.rstrip(" ").lower()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_values_and_pseudonyms_match_one_to_one(spark, scratch, request, tables):
    source, out = request.getfixturevalue(tables), f"{scratch}/copy"
    listed = {(r.table_name, r.row_id, r.column_name): r.pseudonym for r in extract.pseudonymised_extract(spark, source, out, KEY).collect()}
    meant, personal, wanted = {}, set(), 0
    for table in SOURCE_TABLES:
        rows, columns = load(spark, source, table), extract.PERSONAL_COLUMNS.get(table, {})
        others = [c for c in rows.columns if c not in columns]
        assert spark_rows(load(spark, out, table).select(*others)) == spark_rows(rows.select(*others))
        first = {}
        for row in rows.select(rows.columns[0], *columns, *(["loaded_at"] if table == "status_events" else [])).collect() if columns else []:
            personal |= {row[c] for c in columns if row[c]}
            if row[0] not in first or table == "status_events" and row.loaded_at < first[row[0]].loaded_at:
                first[row[0]] = row
        for row in first.values():
            for column, kind in columns.items():
                if folded(row[column] or ""):
                    wanted += 1
                    found = listed[table, str(row[0]), column]
                    assert meant.setdefault((kind, folded(row[column])), found) == found
    assert wanted == len(listed)
    assert len(set(meant.values())) == len(meant)
    assert not personal & set(listed.values())


def test_sign_offs_meet_their_specialists_on_the_copy_too(spark, sf0001, scratch):
    extract.pseudonymised_extract(spark, sf0001, f"{scratch}/copy", KEY)
    months = lambda folder: spark_rows(productivity.approver_productivity_by_month(spark, folder).groupBy("month").sum("signoffs"))
    assert months(f"{scratch}/copy") == months(sf0001) != []


def test_only_the_key_decides_and_it_shows_nowhere(spark):
    rows = spark.createDataFrame([("Ann Lee",), ("ann lee  ",), (None,), ("",), ("  ",)], "person string")  # made-up name
    made = lambda key: [r[0] for r in rows.select(pseudonym("person", "name", key)).collect()]
    assert made(KEY) == made(KEY) and made(KEY)[0] == made(KEY)[1] != made(KEY[::-1])[0]
    assert made(KEY)[2:] == [None, "", "  "]
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        rows.select(pseudonym("person", "name", KEY)).explain("extended")
    assert "pseudonyms(" in shown.getvalue()
    assert not any(form in shown.getvalue() for form in (KEY.decode(), KEY.hex(), base64.b64encode(KEY).decode()))
    with pytest.raises(ValueError):
        pseudonym("person", "name", b"short")
