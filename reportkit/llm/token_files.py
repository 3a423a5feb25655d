"""Count the tokens of documents in flat token files.

A token file is one document's tokens after the other, each document followed by a separator
token, with no header and no index. Documents are found by searching blocks of tokens for the
separator; a running sum over the blocks' counts numbers the documents, and the last separator
before a block tells where a document that began in an earlier block started.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tokens searched at once.
BLOCK_TOKENS = 1 << 20
SPANS = "file string, document long, first_token long, n_tokens long"


def write_token_files(tokens: DataFrame, column: str, folder: str, separator: int, width: int = 4,
                      documents_per_file: int = 20_000) -> None:
    """Write packed token IDs (little-endian integers of `width` bytes in a binary column) as flat token files.

    Two bytes are enough for vocabularies of up to 65,536 tokens.
    A null entry is a document without tokens. Spark writes the bytes as lines that end with the
    separator token, so the files are committed as a whole or not at all.
    """
    line_end = separator.to_bytes(width, "little").decode("latin-1")
    (tokens.select(F.coalesce(F.col(column), F.lit(b"")).cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", line_end).option("maxRecordsPerFile", documents_per_file).text(folder))


def document_bounds(tokens: np.ndarray, separator: int, block: int = BLOCK_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """First token and number of tokens of each document; tokens after the last separator are a document too."""
    blocks = [np.flatnonzero(tokens[start : start + block] == separator) for start in range(0, len(tokens), block)]
    before = np.concatenate([[0], np.cumsum([len(found) for found in blocks])]).astype(np.int64)
    firsts, counts = np.zeros(before[-1] + 1, np.int64), np.zeros(before[-1] + 1, np.int64)
    carried = 0  # first token of the document that is open where the block begins
    for number, found in enumerate(blocks):
        if len(found):
            ends = found + number * block
            starts = np.concatenate([[carried], ends[:-1] + 1])
            firsts[before[number] : before[number + 1]], counts[before[number] : before[number + 1]] = starts, ends - starts
            carried = ends[-1] + 1
    firsts[-1], counts[-1] = carried, len(tokens) - carried
    return (firsts, counts) if counts[-1] else (firsts[:-1], counts[:-1])


def document_spans(spark: SparkSession, folder: str, separator: int, width: int = 4) -> DataFrame:
    """One row per document in the token files of `folder`.

    Columns: `file`, `document` (its number in the file, from 0), `first_token` and `n_tokens`. `width` is
    the number of bytes of a token. An empty document has 0 tokens; an empty file has no
    documents; bytes after the last whole token are ignored. A file is read by one task, so
    writers bound the size of files, as `write_token_files` does.
    """
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                data = content.as_buffer()
                tokens = np.frombuffer(data, f"<u{width}", count=data.size // width) if data.size >= width else np.zeros(0, np.uint32)
                firsts, counts = document_bounds(tokens, separator)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py().rsplit("/", 1)[-1]] * len(firsts), pa.string()), pa.array(np.arange(len(firsts))),
                     pa.array(firsts), pa.array(counts)], names=["file", "document", "first_token", "n_tokens"])

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(search, SPANS)
