"""The text, link and period helpers as SQL functions, for reports written in SQL.

They are SQL-bodied temporary functions: Spark inlines their bodies into the plan, so
they run as native expressions with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "text_key": "(s STRING) RETURNS STRING RETURN lower(rtrim(s))",
    "is_blank": "(s STRING) RETURNS BOOLEAN RETURN coalesce(rtrim(s), '') = ''",
    "document_link": ("(server STRING, replica STRING, doc STRING) RETURNS STRING "
                      "RETURN concat('Notes://', server, '/', replica, '/0/', doc)"),
    "html_anchor": "(url STRING, caption STRING) RETURNS STRING RETURN concat('<A HRef=\"', url, '\">', caption, '</A>')",
    "described_link": ("(server STRING, replica STRING, doc STRING, caption STRING) RETURNS STRING "
                       "RETURN concat('<A HRef=\"Notes://', server, '/', replica, '/0/', doc, '\">', caption, '</A>')"),
    "xml_escape": ("(s STRING) RETURNS STRING "
                   "RETURN replace(replace(replace(s, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"),
    "previous_month_start": "(d DATE) RETURNS DATE RETURN add_months(trunc(d, 'MM'), -1)",
    "previous_month_end": "(d DATE) RETURNS DATE RETURN last_day(add_months(d, -1))",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the helpers as temporary SQL functions in ``spark``; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
