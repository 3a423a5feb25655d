"""Find benchmark items that documents contain, word for word or with some edits.

An item of m characters that occurs in a text with at most k edits shares at least
m + 1 - q(k + 1) of its runs of q characters with it, and all of them lie within k + 1
neighbouring diagonals (place in the text minus place in the item). So shared runs are counted
in bands of 2(k + 1) diagonals, each overlapping the next by half; only bands that reach the
bound are aligned, and the alignment decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.columns import free_name, with_text_struct
from reportkit.llm.text import ngram_hashes, plain_characters, slices, windows

#: Characters in a run, at most.
RUN = 8
#: One edit is allowed for so many characters of an item.
CHARACTERS_PER_EDIT = 12
#: Items are compared in blocks of about this many characters, each of which is broadcast.
BLOCK_CHARACTERS = 2_000_000
#: Cells that one alignment step works on.
_CELLS = 1 << 16


@dataclass
class Leaks:
    """Items found in texts: the text's row, the item's number, and the edits between them."""

    rows: np.ndarray
    items: np.ndarray
    edits: np.ndarray


def edits_allowed(lengths: np.ndarray) -> np.ndarray:
    return lengths // CHARACTERS_PER_EDIT


class ItemIndex:
    """Benchmark items, indexed by their runs of characters.

    An item is looked for by runs short enough that any allowed edits leave one of them whole, so
    items of a few characters have an index of their own. Items without a visible character are left out.
    """

    def __init__(self, texts: pa.Array) -> None:
        codes, offsets = plain_characters(texts, collapse=True)
        self.lengths = np.diff(offsets)
        run = np.clip(self.lengths // (edits_allowed(self.lengths) + 1), 1, RUN)
        shown = np.diff(np.concatenate([[0], np.cumsum(codes != 32)])[offsets]) > 0
        self.parts = []
        for size in np.unique(run[shown]).tolist():
            items = np.flatnonzero(shown & (run == size))
            self.parts.append((items, RunIndex(texts.take(pa.array(items)), size)))

    def find(self, texts: pa.Array) -> Leaks:
        """Every item in every text, once, with its smallest number of edits there."""
        codes, offsets = plain_characters(texts, collapse=True)
        reach = int((self.lengths + edits_allowed(self.lengths)).max(initial=0))  # an item's occurrence is no longer
        rows, found, edits = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for bounds, texts_of in windows(offsets, reach):
            for items, part in self.parts:
                leaks = part.find(codes[bounds[0] : bounds[-1]], bounds - bounds[0])
                rows.append(texts_of[leaks.rows])
                found.append(items[leaks.items])
                edits.append(leaks.edits)
        rows, found, edits = (np.concatenate(x) for x in (rows, found, edits))
        # neighbouring windows may both hold an item
        order = np.lexsort((edits, found, rows))
        rows, found, edits = rows[order], found[order], edits[order]
        first = np.ones(len(rows), bool)
        first[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
        return Leaks(rows[first], found[first], edits[first])


class RunIndex:
    """Items that are looked for by runs of the same length."""

    def __init__(self, texts: pa.Array, run: int) -> None:
        self.run = run
        self.codes, self.offsets = plain_characters(texts, collapse=True)
        self.lengths = np.diff(self.offsets)
        self.budget = edits_allowed(self.lengths)
        self.least = self.lengths + 1 - run * (self.budget + 1)
        hashes, at = ngram_hashes(self.codes, self.offsets, run)
        order = np.argsort(hashes, kind="stable")
        self.runs, first = np.unique(hashes[order], return_index=True)
        self.firsts = np.append(first, len(hashes))
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.item = owner[at[order]]
        self.place = at[order] - self.offsets[self.item]
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[self._short(self.runs)] = True

    @staticmethod
    def _short(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << 20) - 1)).astype(np.int64)

    def find(self, codes: np.ndarray, offsets: np.ndarray) -> Leaks:
        none = np.zeros(0, np.int64)
        hashes, at = ngram_hashes(codes, offsets, self.run)
        maybe = np.flatnonzero(self.sieve[self._short(hashes)])
        if not len(maybe) or not len(self.runs):
            return Leaks(none, none, none)
        run = np.minimum(np.searchsorted(self.runs, hashes[maybe]), len(self.runs) - 1)
        real = self.runs[run] == hashes[maybe]
        run, at = run[real], at[maybe[real]]
        row = np.searchsorted(offsets, at, side="right") - 1

        # one entry for each item that holds the run
        times = self.firsts[run + 1] - self.firsts[run]
        entry = np.arange(times.sum()) + np.repeat(self.firsts[run] - (np.cumsum(times) - times), times)
        item = self.item[entry]
        width = self.budget[item] + 1
        # diagonals start at minus the item's length, and bands at 1, so that none is negative
        band = (np.repeat(at - offsets[row], times) - self.place[entry] + self.lengths[item]) // width + 1
        limit = int(band.max(initial=0)) + 2
        single, counts = np.unique((np.repeat(row, times) * len(self.lengths) + item) * limit + band, return_counts=True)
        # a double band holds the runs of a band and of the next one, either of which may have none
        keys, where = np.unique(np.concatenate([single, single - 1]), return_inverse=True)
        both = np.bincount(where, np.concatenate([counts, counts]), len(keys))
        pair, band = keys // limit, keys % limit
        row, item = pair // len(self.lengths), pair % len(self.lengths)
        enough = both >= self.least[item]
        row, item, band = row[enough], item[enough], band[enough]
        if not len(row):
            return Leaks(none, none, none)

        lowest = (band - 1) * (self.budget[item] + 1) - self.lengths[item]
        step = max(1, _CELLS // (2 * int(self.budget[item].max()) + 2))
        edits = np.concatenate([self._align(codes, offsets, row[i : i + step], item[i : i + step], lowest[i : i + step])
                                for i in range(0, len(row), step)])
        good = edits <= self.budget[item]
        pair, edits = (row * len(self.lengths) + item)[good], edits[good]
        order = np.lexsort((edits, pair))
        pair, first = np.unique(pair[order], return_index=True)
        return Leaks(pair // len(self.lengths), pair % len(self.lengths), edits[order][first])

    def _align(self, codes: np.ndarray, offsets: np.ndarray, row: np.ndarray, item: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Edits between each item and the nearest stretch of its text within 2(k + 1) diagonals from `lowest`.

        All pairs advance together, one character of the items at a time.
        """
        far = 1 << 20
        size = offsets[row + 1] - offsets[row]
        width = 2 * (self.budget[item] + 1)
        cell = np.arange(int(width.max()))
        outside = cell[None, :] >= width[:, None]
        place = lowest[:, None] + cell  # characters of the text used so far, on each diagonal
        cost = np.where(outside | (place < 0) | (place > size[:, None]), far, 0)
        best = np.full(len(row), far)
        for i in range(1, int(self.lengths[item].max()) + 1):
            place = place + 1
            wanted = self.codes[np.minimum(self.offsets[item] + i - 1, len(self.codes) - 1)]
            seen = codes[np.clip(offsets[row][:, None] + place - 1, 0, len(codes) - 1)]
            kept = np.where(place >= 1, cost + (seen != wanted[:, None]), far)
            left_out = np.full_like(cost, far)
            left_out[:, :-1] = cost[:, 1:] + 1
            cost = np.minimum(kept, left_out)
            cost[outside | (place < 0) | (place > size[:, None])] = far
            # characters of the text that the item lacks: costs run on to the right, one for each
            cost = np.minimum.accumulate(cost - cell, axis=1) + cell
            cost[outside | (place > size[:, None])] = far
            done = self.lengths[item] == i
            best[done] = cost[done].min(1)
        return best


def _item_blocks(benchmark: DataFrame, text: str) -> Iterator[list]:
    """The items with text, in blocks that are small enough to broadcast."""
    items = benchmark.filter(F.col(text).isNotNull()).select("item_id", F.col(text).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARACTERS)
    for block in range(blocks):
        yield items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", benchmark_text: str = "text") -> DataFrame:
    """Benchmark items contained in documents: `doc_id`, `item_id`, `edits` and `item_chars`.

    One row for each item that a row of `docs` contains with at most one edit per 12 characters,
    ignoring case and runs of white space; items under 12 characters are found as they are. Null and
    empty texts contain nothing; an item listed twice is found twice.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", F.col(text).alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, edits int, item_chars int"
    found = spark.createDataFrame([], schema)
    for items in _item_blocks(benchmark, benchmark_text):
        index = ItemIndex(pa.array([i["text"] for i in items], pa.string()))
        shared = spark.sparkContext.broadcast((index, pa.array([i["item_id"] for i in items])))

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, names = shared.value
            for part in slices(batches, "text"):
                leaks = index.find(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(leaks.rows)), names.take(pa.array(leaks.items)),
                     pa.array(leaks.edits.astype(np.int32)), pa.array(index.lengths[leaks.items].astype(np.int32))],
                    names=["doc_id", "item_id", "edits", "item_chars"])

        found = found.union(source.mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", benchmark_text: str = "text") -> DataFrame:
    """The rows of `docs` that contain no benchmark item, with their columns unchanged."""
    name = free_name(docs, "leak")
    for items in _item_blocks(benchmark, benchmark_text):
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(pa.array([i["text"] for i in items], pa.string())))

        def compute(texts: pa.Array, shared=shared) -> dict[str, np.ndarray]:
            return {"found": np.bincount(shared.value.find(texts).rows, minlength=len(texts)) > 0}

        docs = with_text_struct(docs, text, name, "found boolean", compute).filter(~F.col(name)["found"]).drop(name)
    return docs


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that the documents contain, with the edits between them."""
    return find_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
