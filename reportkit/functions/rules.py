"""Rule-based labelling and grading as Column expressions.

A rule list drives both selection and labelling: the same first-match ``CASE`` that
names a row decides whether it is kept, so the two can never disagree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportkit.functions.periods import date_literal, ts_literal
from reportkit.functions.text import ColumnLike, col, text_in, text_key, literal_key


def decode_labels(c: ColumnLike, mapping: Mapping[str, str], default: str | None) -> Column:
    """Map a code to its label (comparing as text keys), else ``default``."""
    key = text_key(c)
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(literal_key(code))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


@dataclass(frozen=True)
class Rule:
    """A label and the values each column must take (any of, compared as text keys)."""

    label: str
    conditions: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def matches(self) -> Column:
        cond = F.lit(True)
        for column, values in self.conditions.items():
            cond = cond & text_in(column, values)
        return cond


def classify(rules: Sequence[Rule], default: str | None = None) -> Column:
    """First matching rule's label; ``default`` (may be NULL) when none matches."""
    expr = None
    for rule in rules:
        m = F.coalesce(rule.matches(), F.lit(False))
        expr = F.when(m, F.lit(rule.label)) if expr is None else expr.when(m, F.lit(rule.label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def any_rule(rules: Sequence[Rule]) -> Column:
    cond = F.lit(False)
    for rule in rules:
        cond = cond | F.coalesce(rule.matches(), F.lit(False))
    return cond


def sentinel_to_null(c: ColumnLike, sentinel: str = "1900-01-01 00:00:00") -> Column:
    """NULL where the timestamp equals the "not set" sentinel."""
    c = col(c)
    return F.when(c == ts_literal(sentinel), F.lit(None).cast("timestamp_ntz")).otherwise(c)


# Grades of a filing against a deadline.
ON_TIME, MISSING, UNCONFIRMED, LATE = 0, 1, 2, 3


def deadline_status(doc_id: ColumnLike, confirmed: ColumnLike, deadline: dt.date | Column) -> Column:
    """1 no document, 2 not confirmed, 3 confirmed after the deadline day, 0 on time.

    Any time on the deadline day is on time. ``deadline`` is a date or a date column.
    """
    confirmed = col(confirmed)
    due = deadline if isinstance(deadline, Column) else date_literal(deadline)
    return (F.when(col(doc_id).isNull(), F.lit(MISSING))
            .when(confirmed.isNull(), F.lit(UNCONFIRMED))
            .when(F.to_date(confirmed) > due, F.lit(LATE))
            .otherwise(F.lit(ON_TIME)))


def severity(status: ColumnLike) -> Column:
    """'3' for a missing document, '1' for unconfirmed or late, NULL when on time."""
    status = col(status)
    return (F.when(status == MISSING, F.lit("3"))
            .when(status.isin(UNCONFIRMED, LATE), F.lit("1")))
