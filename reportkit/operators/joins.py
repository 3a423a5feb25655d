"""Join operators Spark has no single primitive for.

``containment_join`` turns "needle occurs inside haystack" into an equi-join, so it
runs as a shuffle (or broadcast) hash join instead of a nested loop over all pairs.
``exists_flag`` turns a correlated EXISTS into a left join against distinct keys.
``skew_split_join`` salts the keys that hold a large share of one side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def containment_join(haystacks: DataFrame, haystack_col: str, needles: DataFrame, needle_col: str,
                     haystack_keys: Sequence[str], needle_keys: Sequence[str],
                     ignore_case: bool = True) -> DataFrame:
    """Pairs (haystack row, needle row) where the needle is a substring of the haystack.

    For each distinct needle length L, every haystack is cut into its substrings of
    length L and equi-joined to the needles. The table of lengths is bounded by the
    longest needle and is broadcast; the number of substrings per haystack is bounded
    by its length, so the work grows linearly with the data and never with
    haystacks x needles. Empty needles never match. Each pair appears once however
    often the needle occurs. Returns the haystack columns and the needle columns
    (needle columns must not share names with haystack columns). ``haystack_keys`` must
    identify a haystack row.
    """
    norm = (lambda c: F.upper(c)) if ignore_case else (lambda c: c)
    nd = (needles
          .where(F.col(needle_col).isNotNull() & (F.length(needle_col) > 0))
          .withColumn("_needle", norm(F.col(needle_col))))
    lengths = nd.select(F.length("_needle").alias("_nlen")).distinct()
    # only keys and substrings are multiplied and shuffled; the other columns join the matches
    hs = haystacks.where(F.col(haystack_col).isNotNull()).select(*haystack_keys, norm(F.col(haystack_col)).alias("_hay"))
    cut = (hs.join(F.broadcast(lengths), F.length("_hay") >= F.col("_nlen"))
           .withColumn("_pos", F.explode(F.sequence(F.lit(1), F.length("_hay") - F.col("_nlen") + 1)))
           .select(*haystack_keys, F.substring(F.col("_hay"), F.col("_pos"), F.col("_nlen")).alias("_needle")))
    pairs = cut.join(nd, "_needle").drop("_needle").dropDuplicates([*haystack_keys, *needle_keys])
    return haystacks.join(pairs, list(haystack_keys))


def exists_flag(df: DataFrame, key, other: DataFrame, other_key, name: str) -> DataFrame:
    """Add boolean ``name``: whether ``key`` equals some ``other_key`` (NULL never matches)."""
    keys = other.select(other_key.alias("_ek")).where(F.col("_ek").isNotNull()).distinct()
    joined = df.join(keys, key == F.col("_ek"), "left")
    return joined.withColumn(name, F.col("_ek").isNotNull()).drop("_ek")


def hot_keys(df: DataFrame, keys: Sequence[str], fraction: float) -> DataFrame:
    """Keys holding more than ``fraction`` of the rows of ``df``.

    At most ``1 / fraction`` keys can qualify, so the result is small by construction
    and safe to broadcast. Counting is a map-side-combined aggregate on the keys.
    """
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("_rows") > F.col("_total") * F.lit(fraction)).select(*keys))


def skew_split_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                    salt_column: str | None = None, fraction: float = 0.01, salts: int = 32) -> DataFrame:
    """Equi-join where keys that hold a large share of ``big`` are spread over many tasks.

    Rows of ``big`` whose key holds more than ``fraction`` of its rows are given a salt
    (a hash of ``salt_column``, so a retried task salts the same rows the same way) and
    join the rows of ``small`` for those keys copied once per salt; all other keys join
    normally. One key holding a third of ``big`` is then handled by ``salts`` tasks
    instead of one. ``how`` is ``inner`` or ``left`` (``big`` on the left).
    """
    hot = F.broadcast(hot_keys(big, keys, fraction))
    big_hot = big.join(hot, list(keys), "left_semi")
    big_cold = big.join(hot, list(keys), "left_anti")
    salt_of = F.pmod(F.xxhash64(F.col(salt_column) if salt_column else F.struct(*big.columns)), F.lit(salts))
    salted_big = big_hot.withColumn("_salt", salt_of)
    salted_small = (small.join(hot, list(keys), "left_semi")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    hot_part = salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
    return big_cold.join(small, list(keys), how).unionByName(hot_part)
