"""Keyed pseudonyms for personal values, as Column expressions."""

from __future__ import annotations

import hmac

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reportkit.functions.text import ColumnLike, col, not_blank, text_key

#: Shorter keys could be found by trying them all.
LEAST_KEY_BYTES = 16


def pseudonym(value: ColumnLike, kind: str, key: bytes) -> Column:
    """``<kind>-<32 hex digits>`` for a value, equal for values equal ignoring case and trailing spaces.

    The digits are a keyed hash (HMAC-SHA-256, cut to 128 bits) of the kind and the text. NULL and blank
    values stay as they are. The key is part of the task's function, never of an expression: a literal
    would show in query plans and event logs.
    """
    if len(key) < LEAST_KEY_BYTES:
        raise ValueError(f"the key needs at least {LEAST_KEY_BYTES} bytes")

    def pseudonyms(texts: pa.Array) -> pa.Array:
        # people recur: each distinct text of a batch is hashed once
        seen = pc.dictionary_encode(texts)
        made = [f"{kind}-{hmac.digest(key, f'{kind}:{text}'.encode(), 'sha256').hex()[:32]}" for text in seen.dictionary.to_pylist()]
        return pa.array(made, pa.string()).take(seen.indices)

    keyed = F.arrow_udf(pseudonyms, "string")
    return F.when(not_blank(value), keyed(text_key(value))).otherwise(col(value))
