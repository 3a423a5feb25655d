"""Join texts that differ by a few edits, without comparing all pairs.

Two texts within k edits become equal when up to k characters are deleted from each. So every text is
listed under each of its forms with up to k characters deleted, texts that share a form meet, and
the exact edit distance decides. A text of n characters has about n^k / k! forms, so the work grows
with the number of texts, never with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.functions.text import ColumnLike, col


def one_deleted(text: ColumnLike) -> Column:
    """Array of the text's forms with one character deleted."""
    text = col(text)
    forms = F.transform(F.sequence(F.lit(1), F.length(text)),
                        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text) > 0, forms).otherwise(F.array().cast("array<string>"))


def deletion_forms(text: ColumnLike, edits: int) -> Column:
    """Array of the distinct forms of the text with up to ``edits`` characters deleted."""
    forms = latest = F.array(col(text))
    for _ in range(edits):
        latest = F.array_distinct(F.flatten(F.transform(latest, one_deleted)))
        forms = F.array_union(forms, latest)
    return forms


def similar_pairs(left: DataFrame, left_text: str, right: DataFrame, right_text: str, edits: int) -> DataFrame:
    """Distinct pairs of texts at most ``edits`` insertions, deletions or replacements apart.

    Returns ``left_text``, ``right_text`` (which must have different names) and ``edits``. NULL is similar to nothing.
    """
    def listed(df: DataFrame, text: str) -> DataFrame:
        distinct = df.select(text).where(F.col(text).isNotNull()).distinct()
        return distinct.select(text, F.explode(F.transform(deletion_forms(text, edits), lambda form: F.xxhash64(form))).alias("_form"))

    met = listed(left, left_text).join(listed(right, right_text), "_form").select(left_text, right_text).distinct()
    return met.withColumn("edits", F.levenshtein(left_text, right_text)).where(F.col("edits") <= edits)
