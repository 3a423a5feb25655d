"""Column helpers and their SQL twins on hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from reportkit.functions import periods, rules
from reportkit.functions.sql import register_sql_functions
from reportkit.functions.text import (
    document_link, html_anchor, is_blank, spaces_only, text_in, text_key, xml_escape,
)

VALUES = ["Abc", "abc  ", " abc", "", "   ", "\t", " ", None]


def test_text_key_blank_and_spaces(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "s string")
    rows = df.select("s", text_key("s").alias("k"), is_blank("s").alias("b"), spaces_only("s").alias("sp"),
                     text_in("s", ["ABC"]).alias("i")).collect()
    got = {r.s: (r.k, r.b, r.sp, r.i) for r in rows}
    assert got["abc  "] == ("abc", False, False, True)
    assert got[" abc"] == (" abc", False, False, False)
    assert got[""] == ("", True, False, False)
    assert got["   "] == ("", True, True, False)
    assert got["\t"][1:3] == (False, False)
    assert got[" "][1:3] == (False, False)
    assert got[None] == (None, True, None, None)


def test_links_are_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([("S", "R", "D", "cap"), (None, "R", "D", "cap"), ("S", "R", "D", None)],
                               "s string, r string, d string, c string")
    out = [r[0] for r in df.select(html_anchor(document_link("s", "r", "d"), "c")).collect()]
    assert out == ['<A HRef="Notes://S/R/0/D">cap</A>', None, None]


def test_xml_escape_ampersand_first(spark):
    df = spark.createDataFrame([("R&D <x> &amp;",)], "s string")
    assert df.select(xml_escape("s")).first()[0] == "R&amp;D &lt;x&gt; &amp;amp;"


def test_periods():
    assert periods.previous_month("2025-04-11") == periods.Period.of("2025-03-01", "2025-04-01")
    assert periods.previous_month("2025-01-31") == periods.Period.of("2024-12-01", "2025-01-01")
    d = periods.annual_deadline(dt.datetime(2025, 2, 10, 10))
    assert (d.period_day, d.deadline, d.first_overdue_day) == (dt.date(2024, 12, 31), dt.date(2025, 1, 25),
                                                               dt.date(2025, 1, 26))
    assert d.period_label == "01.01.2024 - 31.12.2024"
    assert len(periods.months_between((2023, 1), (2025, 6))) == 30


def test_period_bounds_are_half_open(spark):
    p = periods.Period.of("2024-01-01", "2024-02-02")
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 2, 1, 23, 59, 59, 997000),),
                                (dt.datetime(2024, 2, 2),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(p.contains("t")).collect()] == [True, True, False]


def test_deadline_status_and_severity(spark):
    rows = [(None, None), ("F", None), ("F", dt.datetime(2025, 1, 26, 0, 0)), ("F", dt.datetime(2025, 1, 25, 23))]
    df = spark.createDataFrame(rows, "id string, c timestamp_ntz")
    status = rules.deadline_status("id", "c", dt.date(2025, 1, 25))
    out = [(r[0], r[1]) for r in df.select(status, rules.severity(status)).collect()]
    assert out == [(1, "3"), (2, "1"), (3, "1"), (0, None)]


def test_sentinel_and_decode(spark):
    df = spark.createDataFrame([(dt.datetime(1900, 1, 1), " 1"), (dt.datetime(2024, 1, 1), "1 "), (None, None)],
                               "t timestamp_ntz, code string")
    out = df.select(rules.sentinel_to_null("t"), rules.decode_labels("code", {"1": "one"}, "other")).collect()
    assert [tuple(r) for r in out] == [(None, "other"), (dt.datetime(2024, 1, 1), "one"), (None, "other")]


def test_sql_functions_match_column_helpers(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT text_key('AbC  ') AS k, is_blank('  ') AS b, xml_escape('a&b') AS x, "
                    "described_link('S', 'R', 'D', 'c') AS l, previous_month_start(DATE'2025-04-11') AS s, "
                    "previous_month_end(DATE'2025-04-11') AS e").first()
    assert (row.k, row.b, row.x) == ("abc", True, "a&amp;b")
    assert row.l == '<A HRef="Notes://S/R/0/D">c</A>'
    assert (row.s, row.e) == (dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    plan = spark.sql("SELECT text_key(s) FROM VALUES ('A') AS t(s)")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
