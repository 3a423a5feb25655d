"""Word and n-gram kernels, quality rules and BPE against plain Python statements of the same."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reportkit.llm import bpe, rules
from reportkit.llm.text import characters, ngram_hashes, shingle_hashes, split_words

#: Made-up texts with odd content: nothing, white space only, control characters, several scripts.
ODD = [None, "", " \n\t", "a", "one two", "x\x0by\x0cz", "é ñ 中文 😀", "a b c a b c a b c", "A\n\nA\n \nB\nA", "w " * 400, "#* $% &| <>", "\x85 u"]


def test_words_are_runs_between_ascii_white_space():
    words = split_words(pa.array(ODD))
    got = [[words.data[s:e].tobytes() for s, e in zip(words.starts[a:b], words.ends[a:b])] for a, b in zip(words.rows, words.rows[1:])]
    assert got == [(t or "").encode().split() for t in ODD]


def test_equal_shingles_have_equal_hashes_and_only_they():
    hashes, at = shingle_hashes(split_words(pa.array(ODD)), 3)
    wanted = []
    for text in ODD:
        parts = (text or "").encode().split()
        wanted += [tuple(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    assert len(wanted) == len(hashes) == len(at)
    assert len(set(wanted)) == len(set(hashes.tolist())) == len(set(zip(wanted, hashes.tolist())))


def test_character_ngrams_stay_within_their_text():
    codes, offsets = characters(pa.array(ODD))
    hashes, _ = ngram_hashes(codes, offsets, 3)
    wanted = [t[i : i + 3] for t in ODD if t for i in range(len(t) - 2)]
    assert len(wanted) == len(hashes) and len(set(zip(wanted, hashes.tolist()))) == len(set(wanted)) == len(set(hashes.tolist()))


def _measure(text: str | None) -> dict[str, int]:
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)), "n_repeat_words": len(covered), "n_lines": len(lines)}


def test_measurements_match_a_plain_count():
    got = rules.measure(pa.array(ODD))
    for i, text in enumerate(ODD):
        wanted = _measure(text)
        assert {k: int(got[k][i]) for k in wanted} == wanted, repr(text)


def test_ledger_keeps_columns_and_policies_decide(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    rows = [(1, prose, "a"), (1, prose, "a"), (2, None, None), (None, "x " * 100, "b"), (3, prose.replace(" ", "### "), "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ledger string")
    assert sorted(r.doc_id for r in rules.keep_good(docs).collect()) == [1, 1]
    assert rules.keep_good(docs).columns == docs.columns
    assert rules.keep_good(docs.limit(0)).count() == 0
    ledger = rules.ledger(docs, name="outcome")
    found = {r.rule: (r.n_failed, r.n_only_this) for r in rules.ablations(ledger, "base", "outcome").collect()}
    assert found == {"few_words": (1, 1), "repeated_windows": (1, 1)}


@pytest.fixture(scope="module")
def vocabulary() -> tuple[bpe.ByteBpe, Tokenizer]:
    path = bpe.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        return bpe.ByteBpe(file.read()), Tokenizer.from_file(path)


def test_tokens_equal_those_of_the_merge_loop(vocabulary):
    mine, reference = vocabulary
    draw = random.Random(5)
    texts = [t for t in ODD if t] + ["<|endoftext|>a<|endoftext|>", "a" * 2000, "ab" * 700, "<|endoftext"]
    for letters in ("ab", "aehinorst ", "=-_# \n\t", "éèß 12'", "".join(map(chr, range(0x80, 0x3000)))):
        texts += ["".join(draw.choice(letters) for _ in range(draw.randint(1, 60))) for _ in range(300)]
    texts += [reference.decode([draw.randrange(50257) for _ in range(8)]) for _ in range(1000)]
    for text in texts:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert mine.encode(text).tolist() == ids, repr(text)
        assert mine.decode(mine.encode(text)) == reference.decode(ids, skip_special_tokens=False)


def test_encoding_adds_columns_under_free_names(spark):
    docs = spark.createDataFrame([(1, "hello world", 7), (1, None, None)], "doc_id long, text string, n_tokens int")
    found = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert found.columns == ["doc_id", "text", "n_tokens", "token_ids", "n_tokens_"]
    assert sorted(r.n_tokens_ for r in found.collect()) == [0, 2]
