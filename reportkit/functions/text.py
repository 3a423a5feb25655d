"""Text comparison, links and escaping as Column expressions.

Source text may differ from its match elsewhere only in case or trailing spaces, so
reports compare free text through ``text_key``. A NULL never equals anything, and a
NULL inside ``isin`` or ``!=`` makes the test NULL, which a filter drops: this is the
three-valued logic the reports rely on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: ColumnLike) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.lower(F.rtrim(col(c)))


def upper_key(c: ColumnLike) -> Column:
    """Identifier key: trailing spaces removed, upper case (document IDs are upper-case hex)."""
    return F.upper(F.rtrim(col(c)))


def literal_key(value: str) -> str:
    """The ``text_key`` of a literal, computed once on the client."""
    return value.rstrip(" ").lower()


def text_eq(c: ColumnLike, value: str) -> Column:
    return text_key(c) == F.lit(literal_key(value))


def text_in(c: ColumnLike, values: Iterable[str]) -> Column:
    return text_key(c).isin([literal_key(v) for v in values])


def text_not_in(c: ColumnLike, values: Iterable[str]) -> Column:
    return ~text_in(c, values)


def is_blank(c: ColumnLike) -> Column:
    """NULL, empty, or only spaces."""
    return F.coalesce(F.rtrim(col(c)), F.lit("")) == F.lit("")


def not_blank(c: ColumnLike) -> Column:
    return ~is_blank(c)


def spaces_only(c: ColumnLike) -> Column:
    """One or more spaces and nothing else (tabs and no-break spaces do not count)."""
    c = col(c)
    return (F.length(c) > 0) & (F.rtrim(c) == F.lit(""))


def concat_strict(*parts: Column) -> Column:
    """String concatenation where any NULL part gives NULL."""
    return F.concat(*parts)


def document_link(server: ColumnLike, replica_id: ColumnLike, doc_id: ColumnLike,
                  scheme: str = "Notes") -> Column:
    """URL of a document from its address; NULL if any part is NULL."""
    return F.concat(F.lit(f"{scheme}://"), col(server), F.lit("/"), col(replica_id),
                    F.lit("/0/"), col(doc_id))


def html_anchor(url: ColumnLike, caption: ColumnLike, escape: bool = False) -> Column:
    """``<A HRef="url">caption</A>``; NULL if either part is NULL."""
    caption = col(caption)
    if escape:
        caption = xml_escape(caption)
    return F.concat(F.lit('<A HRef="'), col(url), F.lit('">'), caption, F.lit("</A>"))


def described_link(server: ColumnLike, replica_id: ColumnLike, doc_id: ColumnLike,
                   caption: ColumnLike) -> Column:
    """Anchor to a document with a caption."""
    return html_anchor(document_link(server, replica_id, doc_id), caption)


def xml_escape(c: ColumnLike) -> Column:
    """Write ``&``, ``<`` and ``>`` as XML entities (``&`` first)."""
    c = col(c)
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    return F.replace(c, F.lit(">"), F.lit("&gt;"))


def full_name(legal_form: ColumnLike, name: ColumnLike) -> Column:
    """Legal form, a space and the name; NULL if either is NULL."""
    return F.concat(col(legal_form), F.lit(" "), col(name))


def path_with_backslashes(path: ColumnLike) -> Column:
    return F.replace(col(path), F.lit("|"), F.lit("\\"))
