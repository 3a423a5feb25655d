"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

1. Each text becomes its set of word shingles. Texts with equal sets form one class, and only
   the class with its smallest ID goes on, so a text copied a million times costs one entry.
2. The signature of a set is cut into bands. Sets that agree on a band share a bucket; each is
   tied to the smallest of its bucket, never to all others, and what hangs together is a family.
3. Each family's texts are compared in full. Families too large for one task are compared in
   blocks (see `_links_between_blocks`), so nothing is left out and no task grows with the data.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.columns import free_name, with_text_struct
from reportkit.llm.components import components
from reportkit.llm.text import mix, powers, shingle_hashes, slices, split_words
from reportkit.session import work_dir

SHINGLE_WORDS = 5
#: Two sets are linked if 100 * common shingles >= SIMILAR_PERCENT * all shingles of both.
SIMILAR_PERCENT = 75
#: 40 bands of 5 values: two sets at similarity 0.75 miss each other once in 50,000 times.
BANDS, BAND_VALUES = 40, 5
#: What one comparing task holds at most, or twice that between blocks.
BLOCK_DOCS, BLOCK_SHINGLES = 4000, 2_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one after the other, and the cuts between texts."""
    words = split_words(texts, lower=True)
    hashes, at = shingle_hashes(words, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), words.counts)[at]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, cuts: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signature of each set, as rows of `size` numbers.

    In round j every element of a set draws a number between j and j + 1 for one position of its
    own random permutation, and each position keeps its smallest number. Once all positions of a
    set hold numbers below j + 1, later rounds cannot change them, so its elements stop. The
    values of one signature thus depend on each other in a way that lowers the variance of the
    estimated similarity.
    """
    sets = len(cuts) - 1
    best = np.full((sets, size), np.inf)
    owner = np.repeat(np.arange(sets), np.diff(cuts))
    places = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.uint16), (len(hashes), 1))
    row = np.arange(len(hashes))
    for j in range(size):
        if not len(row):
            break
        drawn = mix(hashes[row] + np.uint64((j + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        value = j + (drawn >> np.uint64(12)) / float(1 << 52)
        other = j + (mix(drawn) % np.uint64(size - j)).astype(np.int64)
        place = places[row, other]
        places[row, other] = places[row, j]
        np.minimum.at(best.reshape(-1), owner[row] * size + place, value)
        open_sets = best.max(1) >= j + 1
        row = row[open_sets[owner[row]]]
    return best


def _describe(texts: pa.Array) -> dict[str, object]:
    hashes, cuts = shingle_sets(texts)
    sizes = np.diff(cuts)
    values = signatures(hashes, cuts, BANDS * BAND_VALUES).view(np.uint64).reshape(len(sizes), BANDS, BAND_VALUES)
    keys = mix((mix(values) * powers(BAND_VALUES)).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
    sets = [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(cuts, cuts[1:])]
    return {"n_shingles": sizes, "set_key": sets, "bands": list(keys)}


def linked_roots(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each set the first set it hangs together with, by links of enough similarity.

    Common shingles are counted exactly, through the list of sets that hold each shingle.
    """
    sets, sizes = len(cuts) - 1, np.diff(cuts)
    owner = np.repeat(np.arange(sets), sizes)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    start = np.searchsorted(ordered, hashes)
    holders = owner[order]
    # only sets before the own one: up to the entry's own place in its list
    own_place = np.empty(len(hashes), np.int64)
    own_place[order] = np.arange(len(hashes))
    before = own_place - start
    roots = np.arange(sets)
    for i in range(1, sets):
        here = slice(cuts[i], cuts[i + 1])
        lengths = before[here]
        total = lengths.sum()
        if not total:
            continue
        at = np.arange(total) + np.repeat(start[here] - (np.cumsum(lengths) - lengths), lengths)
        common = np.bincount(holders[at], minlength=i)
        near = np.unique(roots[:i][100 * common >= SIMILAR_PERCENT * (sizes[i] + sizes[:i] - common)])
        if len(near):
            roots[i] = near[0]
            if len(near) > 1:
                roots[np.isin(roots, near)] = near[0]
    return roots


def _compare_group(table: pa.Table) -> pa.Table:
    """Links (a document and the first one it hangs together with) among the texts of one group."""
    table = table.sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    parts = [shingle_sets(part["text"]) for part in slices(table.combine_chunks().to_batches(), "text")]
    sizes = np.concatenate([np.diff(cuts) for _, cuts in parts])
    roots = linked_roots(np.concatenate([hashes for hashes, _ in parts]), np.concatenate([[0], np.cumsum(sizes)]))
    linked = roots != np.arange(len(ids))
    return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[roots[linked]], pa.int64())})


def _blocks_needed() -> Column:
    """Number of blocks that keeps a group of documents within what one task holds, by documents and by shingles."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))


def _meetings(families: DataFrame, inside: DataFrame) -> DataFrame:
    """Which documents of large families are compared in which task (`family`, `block`, `part`).

    `inside` are the links found within blocks. The documents they already tie to the largest
    group of their family need no comparison with each other; only the rest is compared with
    every block, itself in blocks. So each pair of documents not yet known to hang together
    meets in some task.
    """
    groups = components(inside)
    placed = families.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", "family", "blocks", "block", F.coalesce("component", "doc_id").alias("group"))
    sizes = placed.groupBy("family", "group").count()
    largest = sizes.groupBy("family").agg(F.max(F.struct("count", "group"))["group"].alias("largest"))
    placed = placed.join(largest, "family")
    rest = placed.filter("group <> largest")
    parts = rest.groupBy("family").agg(_blocks_needed().alias("parts"))
    placed = placed.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts"))
    all_parts, all_blocks = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    return (placed.select("doc_id", "family", "block", F.explode(all_parts).alias("part"))
            .union(placed.filter("group <> largest").select("doc_id", "family", F.explode(all_blocks).alias("block"), "part"))
            .distinct())


def _links_between_blocks(texts: DataFrame, families: DataFrame, inside: DataFrame) -> DataFrame:
    """Links that cross the blocks of large families; `inside` are the links found within blocks."""
    return (texts.join(_meetings(families, inside), "doc_id").groupBy("family", "block", "part")
            .applyInArrow(lambda table: _compare_group(table.select(["doc_id", "text"])), "a long, b long"))


def _groups(texts: DataFrame) -> DataFrame:
    """As `near_duplicate_groups`, for texts (`doc_id`, `text`) of which no two share a `doc_id`."""
    spark = texts.sparkSession
    folder = work_dir(spark, "near-duplicates", fresh=True)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    described = stored(with_text_struct(texts, "text", "d", "n_shingles long, set_key binary, bands array<long>", _describe, ["doc_id"])
                       .select("doc_id", "d.*"), "described")
    classes = stored(described.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles")), "classes")

    entries = (described.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", F.explode("bands").alias("key")))
    buckets = entries.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b <> last")
    ties = entries.join(buckets, "key").select(F.col("doc_id").alias("a"), "b")
    families = components(ties)

    sizes = classes.select(F.col("first").alias("doc_id"), "n_shingles")
    sized = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).join(sizes, "doc_id")
    blocks = sized.groupBy("family").agg(_blocks_needed().alias("blocks"))
    families = stored(sized.join(blocks, "family").select(
        "doc_id", "family", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")), "families")
    links = stored(texts.join(families, "doc_id").groupBy("family", "block").applyInArrow(
        lambda table: _compare_group(table.select(["doc_id", "text"])), "a long, b long"), "links")
    large = families.filter("blocks > 1")
    if not large.isEmpty():
        inside = links.join(large.select(F.col("doc_id").alias("a")), "a", "left_semi")
        links = components(links.union(_links_between_blocks(texts, large.join(sizes, "doc_id"), inside))).toDF("a", "b")

    groups = classes.select("set_key", "first").join(links.toDF("first", "group"), "first", "left").select(
        "set_key", F.coalesce("group", "first").alias("group"))
    return described.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))


def _numbered(docs: DataFrame, row: str) -> DataFrame | None:
    """`docs` with a number for each row in `row`, written so that it stays; None if no two rows share a `doc_id`."""
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return None
    folder = work_dir(docs.sparkSession, "numbered", fresh=True)
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    numbered.write.parquet(folder)
    return docs.sparkSession.read.schema(numbered.schema).parquet(folder)


def near_duplicate_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns one row per row of `docs` with a `doc_id`: `doc_id`, `n_shingles` (distinct shingles of
    the lower-cased text) and `component_id`, the smallest `doc_id` reachable over links between
    similar documents. Texts without words, and null texts, are linked with nothing. Rows that
    share a `doc_id` are documents of their own: each is grouped by its own text.
    """
    texts = _texts(docs.filter(F.col("doc_id").isNotNull()), "doc_id", text)
    numbered = _numbered(texts, "row")
    if numbered is None:
        return _groups(texts)
    found = _groups(_texts(numbered, "row", "text")).withColumnRenamed("doc_id", "row").join(numbered.select("row", "doc_id"), "row")
    smallest = found.groupBy("component_id").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "component_id").select("doc_id", "n_shingles", F.col("smallest").alias("component_id"))


def keep_first(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates in `docs`: that with the smallest `doc_id`.

    A row goes only if one with an equal or similar text stays, also where rows share a `doc_id`. Rows
    without a `doc_id` stay as they are, and so do texts without words.
    """
    known = docs.filter(F.col("doc_id").isNotNull())
    row = free_name(docs, "row")
    numbered = _numbered(known, row)
    if numbered is None:
        copies = _groups(_texts(known, "doc_id", text)).filter("doc_id <> component_id").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    groups = _groups(_texts(numbered, row, text)).select(F.col("doc_id").alias(row), F.col("component_id").alias("group"))
    first = (numbered.select(row, "doc_id").join(groups, row).groupBy("group")
             .agg(F.min(F.struct("doc_id", row))[row].alias(row)).select(row))
    return (numbered.join(first, row, "left_semi").select(*docs.columns)
            .unionByName(docs.filter(F.col("doc_id").isNull())))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document is the one to keep.

    Columns: `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` of the group) and `kept`.
    One row per row of `documents`.
    """
    groups = near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
