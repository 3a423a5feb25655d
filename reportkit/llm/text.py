"""Words, shingles and n-gram hashes of whole Arrow batches of texts, as flat numpy arrays.

These run inside Spark tasks: Spark cuts and moves the rows, the functions here look at the
bytes. A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, so no multi-byte character is ever cut. A null text counts as an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step works on. `slices` leaves longer texts whole, `stretches` and `windows` cut them.
SLICE_BYTES = 1 << 19
_GAP = re.compile(rb"[\t-\r ]+")

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    """The first `count` powers of the multiplier, modulo 2^64."""
    values = np.full(count, _MULTIPLIER)
    values[:1] = 1
    return np.multiply.accumulate(values)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about `limit` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def stretches(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts in order, with the row of each; texts over twice `limit` bytes come in stretches of about `limit`.

    A stretch ends before a word, so neither words nor runs of white space are cut, however long they are.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = 0
    for row in [*np.flatnonzero(sizes > 2 * limit).tolist(), len(texts)]:
        if start < row or not len(texts):
            yield texts.slice(start, row - start), np.arange(start, row)
        if row < len(texts):
            text, at = memoryview(texts[row].as_buffer()), 0
            while at < len(text):
                gap = _GAP.search(text, at + limit)
                end = gap.end() if gap else len(text)
                yield pa.array([bytes(text[at:end])], pa.large_binary()), np.array([row])
                at = end
        start = row + 1


def windows(offsets: np.ndarray, overlap: int, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Offsets of the texts in order, with the row of each; longer texts come in windows.

    Windows start every `limit` characters and reach `overlap` characters into the next one. So each run
    of `overlap + 1` characters lies in exactly one window, and shorter ones in at least one.
    """
    sizes, start = np.diff(offsets), 0
    for row in [*np.flatnonzero(sizes > limit + overlap).tolist(), len(sizes)]:
        if start < row:
            yield offsets[start : row + 1], np.arange(start, row)
        if row < len(sizes):
            for at in range(int(offsets[row]), int(offsets[row + 1]), limit):
                yield np.array([at, min(at + limit + overlap, offsets[row + 1])]), np.array([row])
        start = row + 1


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, and the offsets at which each starts and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_lists(blanked: bytes, limit: int = 4 * SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in which all separators are spaces, in lists from stretches of about `limit` bytes.

    Stretches end at a space, so no word is cut and a very long text never becomes one list.
    """
    start = 0
    while start < len(blanked):
        end = start + limit
        if end < len(blanked):
            end = blanked.rfind(b" ", start, end)
            if end <= start:  # a word longer than the limit
                end = blanked.find(b" ", start + limit)
        if end < 0:
            end = len(blanked)
        yield blanked[start:end].split()
        start = end


@dataclass
class Words:
    """Words of several texts: word i is `data[starts[i]:ends[i]]`; text t has words `rows[t]` to `rows[t + 1]`."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(first, lengths)
        terms = _BYTE_VALUES[self.data[place + np.repeat(self.starts, lengths)]] * powers(lengths.max())[place]
        return mix(np.add.reduceat(terms, first))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of each text; `lower` turns A-Z into a-z first."""
    data, offsets = flat_bytes(texts)
    inside = _WORD_BYTE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(LOWER[data] if lower else data, offsets, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `size` words, and the word index it starts at.

    A text with fewer words has one run, its whole sequence; a text without words has none.
    """
    hashes, n = words.hashes(), len(words.starts)
    end = np.repeat(words.rows[1:], words.counts)
    first = np.repeat(words.rows[:-1], words.counts)
    at = np.arange(n)
    at = at[(at + size <= end) | (at == first)]
    total = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(powers(size)):
        there = at + k < end[at]
        total[there] += hashes[at[there] + k] * factor
    return mix(total), at


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the text it belongs to."""
    found = []
    for part, rows in stretches(texts):
        words = split_words(part)
        found.append((words.hashes(), np.repeat(rows, words.counts)))
    hashes, owners = zip(*found)
    return np.concatenate(hashes), np.concatenate(owners)


def _decoded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    decoded = [(t or b"").decode("utf-8", "replace") for t in texts.cast(pa.large_binary()).to_pylist()]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum([len(t) for t in decoded])]).astype(np.int64)


def characters(texts: pa.Array, decode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] = _decoded) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in one array, and the offsets at which each text starts and the last ends."""
    found = [(*decode(part), rows) for part, rows in stretches(texts)]
    if len(found) == 1:
        return found[0][:2]
    codes, offsets, rows = zip(*found)
    sizes = np.zeros(len(texts), np.int64)
    np.add.at(sizes, np.concatenate(rows), np.concatenate([np.diff(o) for o in offsets]))
    return np.concatenate(codes), np.concatenate([[0], np.cumsum(sizes)])


def _plain_letters() -> np.ndarray:
    """Lower-case forms of the Latin code points, and a space for every ASCII white space."""
    lower = [chr(code).lower() for code in range(0x250)]
    table = np.array([ord(low) if len(low) == 1 else code for code, low in enumerate(lower)], np.uint32)
    table[[9, 10, 11, 12, 13]] = 32
    return table


_PLAIN = _plain_letters()


def plain_characters(texts: pa.Array, collapse: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """As `characters`, with Latin letters in lower case and white space as spaces; `collapse` leaves one of several."""
    def decode(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, offsets = _decoded(part)
        latin = codes < len(_PLAIN)
        codes = np.where(latin, _PLAIN[np.where(latin, codes, 0)], codes)
        if not collapse:
            return codes, offsets
        kept = np.ones(len(codes), bool)
        kept[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
        kept[offsets[:-1][offsets[:-1] < len(codes)]] = True
        return codes[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]

    return characters(texts, decode)


def ngram_hashes(codes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` characters inside one text, and the character it starts at."""
    values = mix(codes.astype(np.uint64) + _MULTIPLIER)
    n = max(0, len(codes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(size)):
        total += values[k : k + n] * factor
    inside = np.ones(len(codes), bool)
    for k in range(1, size):
        inside[np.maximum(offsets[1:] - k, offsets[:-1])[offsets[1:] > offsets[:-1]]] = False
    at = np.flatnonzero(inside[:n])
    return mix(total[at]), at


def character_ngrams(codes: np.ndarray, offsets: np.ndarray, sizes: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all runs of each of `sizes` characters, and their texts, a bounded number at a time."""
    for size in sizes:
        for bounds, rows in windows(offsets, size - 1):
            hashes, at = ngram_hashes(codes[bounds[0] : bounds[-1]], bounds - bounds[0], size)
            yield hashes, np.repeat(rows, np.diff(bounds))[at]
