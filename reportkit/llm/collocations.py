"""Phrases whose words stand together more often than their parts suggest, for each language.

Phrases are counted by length. A phrase of k words can only be frequent if its first k - 1 and its
last k - 1 words are (the Apriori property). So the frequent phrases of k - 1 words, as a double-array
trie, go to every task; all word places of its texts walk the trie at the same time, and each two
neighbouring places that both reach the end of a phrase hold a candidate of k words. Candidates are
counted in each task, and the counts of all tasks are added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.llm.text import slices, word_lists
from reportkit.llm.tries import Trie, build_trie
from reportkit.operators.summaries import number_rows
from reportkit.session import work_dir

LONGEST = 4
LEAST_COUNT = 30
BEST = 2000
#: A phrase gives way to a longer one that holds it and is found in so many percent of its places.
COVERED_PERCENT = 80
#: Phrases of a trie, in bytes. It takes up to 24 times that in each task.
TRIE_BYTES = 16 << 20
#: Word places that walk the trie at once, and counts that a task holds before it passes them on.
PLACES, HELD = 1 << 19, 1 << 20
UNKNOWN_LANGUAGE = "und"

_ENDS = b".,;:!?\n\x0b\x0c\r"  # between pieces of text that no phrase crosses
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else 10 if c in _ENDS else 32 if c == 9 else c for c in range(256))
_BLANKED = bytes(32 if c == 10 else c for c in _CLEAN)
COUNTS = "lang string, phrase binary, n long"


def _written(counts: dict[str, Counter]) -> pa.RecordBatch:
    rows = [(lang, phrase, n) for lang, found in counts.items() for phrase, n in found.items()]
    lang, phrase, n = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.binary()), pa.array(n, pa.int64())],
                                      names=["lang", "phrase", "n"])


def _phrases(text: bytes, length: int) -> Iterator[Iterable[bytes]]:
    """All phrases of `length` words, in parts; for single words, parts of bounded size."""
    if length == 1:
        yield from word_lists(text.translate(_BLANKED))
        return
    for piece in text.translate(_CLEAN).split(b"\n"):
        words = piece.split()
        yield map(b" ".join, zip(*(words[i:] for i in range(length))))


def count_phrases(texts: DataFrame, length: int) -> DataFrame:
    """Occurrences of every phrase of `length` words: `lang`, `phrase`, `n`; the empty phrase counts all of a language."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for part in slices(batches, "text"):
            for lang, text in zip(part["lang"].to_pylist(), part["text"].cast(pa.large_binary()).to_pylist()):
                for phrases in _phrases(text or b"", length):
                    counts[lang].update(phrases)
                if sum(map(len, counts.values())) > HELD:
                    yield _written(counts)
                    counts.clear()
        yield _written(counts)

    counted = texts.mapInArrow(count, COUNTS).select("lang", F.col("phrase").cast("string").alias("phrase"), "n")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clean bytes of all texts, the place at which each word starts, and its text.

    One space is left between the words of a piece, and a line feed between pieces and texts.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]).translate(_CLEAN), np.uint8)
    gap = (data == 32) | (data == 10)
    after_gap = np.ones(len(data), bool)
    after_gap[1:] = gap[:-1]
    kept = ~(after_gap & (data == 32))
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    firsts = np.concatenate([[0], np.cumsum(kept)])[ends] if len(ends) else ends
    starts = np.flatnonzero((after_gap & ~gap)[kept])
    return data[kept], starts, np.searchsorted(firsts, starts, side="right")


def phrase_at(data: np.ndarray, starts: np.ndarray, roots: np.ndarray, trie: Trie) -> np.ndarray:
    """The number of the trie's phrase that begins at each word, or -1. `roots` are the states to start from."""
    found = np.full(len(starts), -1, np.int64)
    for first in range(0, len(starts), PLACES):
        word = np.arange(first, min(first + PLACES, len(starts)))
        word = word[roots[word] >= 0]
        place, state = starts[word], roots[word]
        while len(word):
            state = trie.step(state, data[place])
            going = state >= 0
            word, place, state = word[going], place[going] + 1, state[going]
            ended = (trie.phrase[state] >= 0) & ((data[place] == 32) | (data[place] == 10))
            found[word[ended]] = trie.phrase[state[ended]]
            word, place, state = word[~ended], place[~ended], state[~ended]
    return found


def _language_root(trie: Trie, lang: str) -> int:
    """The state from which phrases of a language start, or -1 if there are none."""
    state = np.zeros(1, np.int64)
    for byte in f"{lang}\n".encode():
        state = trie.step(state, np.array([byte])) if state[0] >= 0 else state
    return int(state[0])


def extend_phrases(texts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Occurrences of the phrases one word longer than `shorter`, of which both shorter phrases are in `shorter`.

    The trie is built on the Spark driver; its size is checked by the caller.
    """
    spark = texts.sparkSession
    keyed = number_rows(shorter.select("lang", "phrase", F.concat("lang", F.lit("\n"), "phrase").alias("key")), ["key"], "id")
    keys = [row.key.encode() for row in keyed.select("id", "key").orderBy("id").collect()]
    total = len(keys)
    shared = spark.sparkContext.broadcast(build_trie(keys))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        roots: dict[str, int] = {}
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def added() -> tuple[np.ndarray, np.ndarray]:
            pairs, where = np.unique(np.concatenate([pair for pair, _ in held]), return_inverse=True)
            return pairs, np.bincount(where, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)

        for part in slices(batches, "text"):
            langs = part["lang"].to_pylist()
            roots |= {lang: _language_root(trie, lang) for lang in set(langs) - roots.keys()}
            data, starts, row = _places([text or b"" for text in part["text"].cast(pa.large_binary()).to_pylist()])
            found = phrase_at(data, starts, np.array([roots[lang] for lang in langs], np.int64)[row], trie)
            both = np.flatnonzero((found[:-1] >= 0) & (found[1:] >= 0) & (data[starts[1:] - 1] == 32))
            held.append(np.unique(found[both] * total + found[both + 1], return_counts=True))
            if sum(len(pairs) for pairs, _ in held) > 4 * HELD:
                held = [added()]
                if len(held[0][0]) > 2 * HELD:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, held[0])), names=["pair", "n"])
                    held = []
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, added())), names=["pair", "n"])

    pairs = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    first = keyed.select((F.col("id") - 1).alias("first"), "lang", F.col("phrase").alias("start"))
    last = keyed.select((F.col("id") - 1).alias("last"), F.substring_index("phrase", " ", -1).alias("word"))
    return (pairs.withColumn("first", F.expr(f"pair DIV {max(1, total)}")).withColumn("last", F.col("pair") % max(1, total))
            .join(first, "first").join(last, "last").select("lang", F.concat_ws(" ", "start", "word").alias("phrase"), "n"))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                     least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of 1 to `longest` words found `least` times or more: `lang`, `phrase`, `n` and `length`.

    The row with an empty phrase (`length` 0) counts all words of its language. If the phrases of a
    length are too many for a trie, those one word longer are counted by shuffling them instead.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases", fresh=True)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))

    def stored(frame: DataFrame, length: int) -> DataFrame:
        frame = frame.withColumn("length", F.lit(length))
        frame.write.parquet(f"{folder}/{length}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{length}")

    words = spark.read.schema("lang string, phrase string, n long").parquet(_written_counts(count_phrases(texts, 1), folder))
    found = stored(words.groupBy("lang").agg(F.lit("").alias("phrase"), F.sum("n").alias("n")), 0)
    level = stored(words.filter(F.col("n") >= least), 1)
    for length in range(2, longest + 1):
        found = found.union(level)
        size = level.agg(F.sum(F.octet_length("phrase") + F.octet_length("lang") + 1)).first()[0] or 0
        longer = extend_phrases(texts, level) if size <= TRIE_BYTES else count_phrases(texts, length)
        level = stored(longer.filter(F.col("n") >= least), length)
    return found.union(level)


def _written_counts(counts: DataFrame, folder: str) -> str:
    counts.write.parquet(f"{folder}/words")
    return f"{folder}/words"


def _parts(words: str, start: int, length: int) -> str:
    return f"array_join(slice({words}, {start}, {length}), ' ')"


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT,
                 best: int = BEST, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Each language's `best` phrases of 2 to `longest` words by how closely their words belong together.

    Columns: `lang`, `rank`, `phrase`, `a` (its occurrences), `l` and `r` (those of its two parts), `n` (all
    words of the language) and `score`, 2,000,000 * a / (l + r) rounded down, at the cut where it is
    lowest. Phrases found almost only within one longer phrase are left out. Null texts count as
    empty, a null language as `und`, and repeated rows as often as they are there.
    """
    counted = frequent_phrases(docs, text, lang, longest, least)
    counts = counted.filter("length > 0").select("lang", "phrase", "n")
    phrases = counted.filter("length > 1").withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))

    cuts = phrases.select("lang", "phrase", "a", "words", "length", F.explode(F.expr("sequence(1, length - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr(_parts("words", 1, "k")).alias("left"), F.expr(_parts("words", "k + 1", "length - k")).alias("right"))
    scored = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("CAST(CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r) AS LONG)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = (phrases.filter("length > 2").select("lang", "a", "words", "length", F.explode(F.expr("sequence(2, length - 1)")).alias("size"))
             .select("lang", "a", "words", "size", F.explode(F.expr("sequence(1, length - size + 1)")).alias("start"))
             .groupBy("lang", F.expr(_parts("words", "start", "size")).alias("phrase")).agg(F.max("a").alias("longer")))
    exact = lambda column, factor: F.col(column).cast("decimal(20,0)") * factor
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (exact("longer", 100) < exact("a", covered_percent)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # the best of each part first, so that no language meets in one task as a whole
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    parts = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= best)
    totals = counted.filter("length = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The collocations of every language of the documents."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
