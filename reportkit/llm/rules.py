"""Quality rules as a ledger: every rule is evaluated once, policies choose among the outcomes.

A ledger row holds a document's measurements and `failures`, a 64-bit mask with one bit for
each rule that the document fails. A policy is a named, versioned set of rules: its verdict is
one bitwise AND with the mask, so a new policy, or the effect of leaving out one rule, needs no
second look at the texts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.columns import free_name, with_text_struct
from reportkit.llm.text import flat_bytes, mix, shingle_hashes, split_words

#: What is measured of a text. Words are runs of characters other than ASCII white space.
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_marked_words long, n_shouted_words long")

#: Rule names and the SQL condition, over the measurements, under which a text fails. A rule's
#: bit is its place in this table: append rules, never reorder them.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "marked_words": "100 * n_marked_words > 30 * n_words",
    "shouted_words": "100 * n_shouted_words > 50 * n_words",
}

#: Rules that reject a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2025-1": tuple(RULES),
}
CURRENT_POLICY = "2025-1"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
#: Characters that hardly ever stand twice at the end of a written word.
_MARK = _SYMBOL.copy()
_MARK[ord("!")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text; a null text measures 0 throughout."""
    words = split_words(texts)
    data, offsets = words.data, words.offsets
    counts = words.counts
    # code points: bytes that do not continue a character
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = points[words.ends] - points[words.starts]

    # words covered by a window of three that occurs twice or more in its text
    hashes, at = shingle_hashes(words, 3)
    owner = np.repeat(np.arange(len(counts)), counts)
    _, where, times = np.unique(hashes ^ mix(owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = at[times[where] > 1]
    covered = np.zeros(len(words.starts), bool)
    for k in range(3):
        covered[twice + k] = True

    # lines with a word, and those equal to an earlier line of their text
    raw, _ = flat_bytes(texts)
    lines, repeats = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        written = [line for line in raw[start:end].tobytes().split(b"\n") if line.strip()]
        lines[i], repeats[i] = len(written), len(written) - len(set(written))

    last, before = words.ends - 1, np.maximum(words.ends - 2, words.starts)
    marked = _MARK[data[last]] & _MARK[data[before]] & (last > words.starts)
    lower = np.concatenate([[0], np.cumsum((data >= 97) & (data <= 122))])
    upper = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    shouted = (upper[words.ends] - upper[words.starts] > 1) & (lower[words.ends] == lower[words.starts])
    return {
        "n_words": counts, "word_chars": _per_text(word_chars, words.rows), "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": repeats, "n_repeat_words": _per_text(covered, words.rows), "n_lines": lines,
        "n_marked_words": _per_text(marked, words.rows), "n_shouted_words": _per_text(shouted, words.rows),
    }


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(docs: DataFrame, text: str = "text", keep: list[str] | None = None, name: str = "ledger") -> DataFrame:
    """`docs` with a struct `name`: the measurements and the `failures` mask.

    Null and empty texts have no words and fail `few_words`. Repeated rows are judged alike,
    each on its own. `keep` names the columns to carry along (all by default).
    """
    measured = with_text_struct(docs, text, name, MEASURES, measure, keep)
    fields = [f.name for f in measured.schema[name].dataType]
    bits = [F.when(_condition(sql, name, fields), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, sql in enumerate(RULES.values())]
    return measured.withColumn(name, F.col(name).withField("failures", reduce(Column.bitwiseOR, bits)))


def _condition(sql: str, name: str, fields: list[str]) -> Column:
    return F.expr(" ".join(f"`{name}`.{word}" if word in fields else word for word in sql.split()))


def fails(policy: str, name: str = "ledger") -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col(name)["failures"].bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablations(rows: DataFrame, policy: str = CURRENT_POLICY, name: str = "ledger") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects.

    The ledger is first counted by mask, of which there are few, so the work after the first
    aggregation does not depend on the number of documents. An empty ledger gives zeros.
    """
    spark = rows.sparkSession
    chosen = mask(POLICIES[policy])
    masks = rows.groupBy(F.col(name)["failures"].bitwiseAND(F.lit(chosen)).alias("bits")).agg(F.count("*").alias("n"))
    rules = spark.createDataFrame([(rule, mask((rule,))) for rule in POLICIES[policy]], "rule string, bit long")
    return (rules.join(masks, F.col("bits").bitwiseAND(F.col("bit")) != 0, "left")
            .groupBy("rule")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only_this")))


def keep_good(docs: DataFrame, policy: str = CURRENT_POLICY, text: str = "text") -> DataFrame:
    """The rows of `docs` that pass the policy, with their columns unchanged."""
    name = free_name(docs, "ledger")
    return ledger(docs, text, name=name).filter(~fails(policy, name)).drop(name)


def quality_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failure mask and verdict of every document, for audits and policy changes.

    One row per row of `documents`; `base_failed` applies the two base rules, `kept` the
    current policy.
    """
    rows = ledger(spark.read.parquet(f"{source_dir}/documents.parquet"), keep=["doc_id"])
    return rows.select("doc_id", "ledger.*", fails("base").alias("base_failed"), (~fails(CURRENT_POLICY)).alias("kept"))
