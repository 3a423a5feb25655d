"""Byte-level BPE encoding without a merge loop, and decoding by an offset table.

The encoder walks a word from left to right. At each position an Aho-Corasick automaton has
found the longest vocabulary entry. It is taken if the pair with the token before it is
compatible, meaning that BPE would leave exactly these two tokens side by side; otherwise a
shorter prefix is tried, and when none is left the walk steps back one token. Positions proved
dead are never tried again, so the work is linear in the length of the word, and the result
equals that of applying all merges in order.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from reportkit.llm.columns import free_name, with_text_struct

#: How byte-level BPE vocabularies of this family cut a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words and pieces whose tokens a worker remembers, twice: those used last and those before them.
REMEMBERED_PIECES = 150_000
#: Pairs of tokens whose compatibility a worker remembers.
REMEMBERED_PAIRS = 100_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary read from a `tokenizers` JSON file's content."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        letters = _byte_letters()
        model = spec["model"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        ids = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
        self.rank: dict[tuple[int, int], tuple[int, int]] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (ids[bytes(letters[c] for c in part)] for part in (merge if isinstance(merge, list) else merge.split(" ")))
            whole = ids[self._bytes_of(ids, left) + self._bytes_of(ids, right)]
            self.rank[left, right] = (rank, whole)
            self.halves.setdefault(whole, (rank, left, right))
        self.ids = ids
        self.added = added
        self.added_pattern = regex.compile("|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True))) if added else None
        self.word_pattern = regex.compile(WORD_PATTERN)
        self.size = [0] * (max(ids.values()) + 1)
        self.matcher = ahocorasick.Automaton()
        for token, i in ids.items():
            self.size[i] = len(token)
            self.matcher.add_word(token.decode("latin-1"), i)
        self.matcher.make_automaton()
        self.shorter = [-1] * len(self.size)
        for token, i in ids.items():
            self.shorter[i] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), -1)
        everything = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in added.items()}
        last = max(everything)
        lengths = np.array([len(everything.get(i, b"")) for i in range(last + 1)])
        self.token_bytes = np.frombuffer(b"".join(everything.get(i, b"") for i in range(last + 1)), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.compatible = lru_cache(REMEMBERED_PAIRS)(self._compatible)

    def _bytes_of(self, ids: dict[bytes, int], token: int) -> bytes:
        if not hasattr(self, "_names"):
            self._names = {i: t for t, i in ids.items()}
        return self._names[token]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether BPE keeps `left` and `right` apart when it reads their bytes side by side.

        The merges that built both tokens are undone from the latest to the earliest. Each step
        shows a pair of parts that once met at the border; had their own merge come before the
        one undone last, BPE would have joined them.
        """
        undone = len(self.rank) + 1
        from_right = False
        while True:
            merge = self.rank.get((left, right))
            # equal ranks: of overlapping pairs, the one further left merges first
            if merge and (merge[0] < undone or (merge[0] == undone and from_right)):
                return False
            a, b = self.halves.get(left), self.halves.get(right)
            if a is None and b is None:
                return True
            # of the two, the later merge; in a tie the one on the right happened later
            if b is None or (a is not None and a[0] > b[0]):
                undone, left, from_right = a[0], a[2], False
            else:
                undone, right, from_right = b[0], b[1], True

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens of one word."""
        letters, end_of_word = word.decode("latin-1"), len(word)
        longest_from, size, compatible = self.matcher.iter_long, self.size, self.compatible
        alive, tokens, at = [True] * (end_of_word + 1), [], 0
        while at < end_of_word:
            token = next(longest_from(letters, at))[1]
            # taken, or replaced by the next shorter one; with none left, the last token is
            while not (alive[at + size[token]] and (not tokens or compatible(tokens[-1], token))):
                token = self.shorter[token]
                while token < 0:
                    alive[at] = False
                    last = tokens.pop()
                    at -= size[last]
                    token = self.shorter[last]
            tokens.append(token)
            at += size[token]
        return tokens

    def encode(self, text: str) -> np.ndarray:
        """Token IDs of a text; the strings of added tokens become those tokens."""
        found: list[bytes] = []
        start = 0
        for special in self.added_pattern.finditer(text) if self.added_pattern else ():
            self._encode_plain(text[start : special.start()], found)
            found.append(self.added[special[0]].to_bytes(4, "little"))
            start = special.end()
        self._encode_plain(text[start:], found)
        return np.frombuffer(b"".join(found), "<u4")

    def _encode_plain(self, text: str, found: list[bytes]) -> None:
        """Encode a text without added tokens, piece by piece.

        A space before any other character always starts a word, so the text can be cut there;
        what stands between two such cuts is encoded alike wherever it occurs.
        """
        pieces = text.split(" ")
        held = pieces[0]
        for piece in pieces[1:]:
            if piece and not piece[0].isspace():
                found.append(self.recent.get(held) or self._encode_piece(held))
                held = " " + piece
            else:
                held += " " + piece
        found.append(self._encode_piece(held))

    def _encode_piece(self, piece: str) -> bytes:
        packed = self.recent.get(piece) or self.older.get(piece)
        if packed is None:
            packed = b"".join(self._pack(word) for word in self.word_pattern.findall(piece))
        if len(piece) <= 64:
            self._remember(piece, packed)
        return packed

    def _pack(self, word: str) -> bytes:
        packed = self.recent.get(word) or self.older.get(word)
        if packed is None:
            packed = b"".join([t.to_bytes(4, "little") for t in self.encode_word(word.encode())])
            if len(word) <= 64:
                self._remember(word, packed)
        return packed

    def _remember(self, piece: str, packed: bytes) -> None:
        """Keep what was used lately: once the recent pieces are many, those before them are forgotten."""
        if len(self.recent) >= REMEMBERED_PIECES:
            self.older, self.recent = self.recent, {}
        self.recent[piece] = packed

    def decode(self, tokens: np.ndarray) -> str:
        """Text of token IDs: each token's bytes are copied from the table at its offset."""
        starts = self.offsets[tokens]
        lengths = self.offsets[tokens.astype(np.int64) + 1] - starts
        places = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return self.token_bytes[places].tobytes().decode("utf-8", "replace")


@cache
def _vocabulary(content: str) -> ByteBpe:
    """One vocabulary, with its remembered words, for all tasks of a Python worker."""
    return ByteBpe(content)


def with_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: list[str] | None = None,
                name: str = "tokens", width: int = 4) -> DataFrame:
    """`docs` with a struct `name`: `ids` (the tokens as little-endian integers of `width` bytes), their
    number `n_tokens`, the SHA-256 of the tokens as 32-bit integers, and that of the text decoded from them.

    A null text counts as an empty one, which has no tokens. The vocabulary file is read once, on
    the driver, and broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array) -> dict[str, list]:
        vocabulary = _vocabulary(shared.value)
        made: dict[str, list] = {"ids": [], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for raw in texts.cast(pa.large_binary()).to_pylist():
            tokens = vocabulary.encode((raw or b"").decode("utf-8", "replace"))
            packed = tokens.astype("<u4").tobytes()
            made["ids"].append(packed if width == 4 else tokens.astype(f"<u{width}").tobytes())
            made["n_tokens"].append(len(tokens))
            made["ids_sha256"].append(hashlib.sha256(packed).hexdigest())
            made["decoded_sha256"].append(hashlib.sha256(vocabulary.decode(tokens).encode()).hexdigest())
        return made

    return with_text_struct(docs, text, name, "ids binary, n_tokens long, ids_sha256 string, decoded_sha256 string", compute, keep)


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """`docs` with its columns and `token_ids`, an `array<int>` of the text's tokens, and `n_tokens`.

    Columns of `docs` that already have one of these names keep it; the new ones get an underscore.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array) -> dict[str, list]:
        vocabulary = _vocabulary(shared.value)
        tokens = [vocabulary.encode((raw or b"").decode("utf-8", "replace")).astype(np.int32)
                  for raw in texts.cast(pa.large_binary()).to_pylist()]
        return {"ids": tokens, "n": [len(t) for t in tokens]}

    name = free_name(docs, "encoded")
    rows = with_text_struct(docs, text, name, "ids array<int>, n long", compute)
    return rows.withColumns({free_name(docs, "token_ids"): rows[name]["ids"], free_name(docs, "n_tokens"): rows[name]["n"]}).drop(name)


def default_tokenizer() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and content digests of every document, to compare two encodings without shipping tokens.

    Columns: `doc_id`, `n_tokens`, `ids_sha256` (of the token IDs as little-endian unsigned 32-bit
    integers) and `decoded_sha256` (of the text decoded from them, in UTF-8).
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return with_tokens(docs, tokenizer_file or default_tokenizer(), keep=["doc_id"]).select(
        "doc_id", "tokens.n_tokens", "tokens.ids_sha256", "tokens.decoded_sha256")
