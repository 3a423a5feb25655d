"""Web archives: write pages as WARC records, read them back, and merge their capture indexes.

Every record is a gzip member of its own, so a capture can be fetched alone by its offset. Spark
writes the members as lines that end with an empty member, so files are committed like those of
any other table. Each archive is read by one task, which returns its captures sorted by URL key
and time: a run. The runs are stored, cut at common key ranges of bounded size, and within each
range a loser tree merges them, which gives one globally ordered capture history.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.text import slices
from reportkit.session import work_dir

#: Window bits that make zlib read and write gzip members.
_GZIP = 31
#: Records in one archive at most, so that a task can hold any archive.
RECORDS_PER_ARCHIVE = 20_000
#: Captures that one task merges, about.
CAPTURES_PER_RANGE = 100_000
#: Compressed bytes handed to zlib at once.
_CHUNK = 1 << 14
CAPTURES = ("url_key string, captured_at string, page_id long, record_type string, payload_digest string, "
            "payload_bytes long, refers_to long, archive string, record long, offset long, intact boolean")
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: What orders captures; the last three settle captures of one URL at one time.
_ORDER = ("url_key", "captured_at", "page_id", "archive", "record")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a column in base32: each 5 hexadecimal digits make 4 letters."""
    digits = F.sha1(payload.cast("binary"))
    letters = []
    for start in range(1, 41, 5):
        value = F.conv(F.substring(digits, start, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(value, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def _compress(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=_GZIP)
    return packer.compress(data) + packer.flush()


def _compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "record"):
        yield pa.RecordBatch.from_arrays([pa.array([_compress(r.as_buffer()) for r in part["record"]], pa.binary())], names=["member"])


def write_archives(pages: DataFrame, folder: str, captured_at: Column | str = "2025-01-01T00:00:00Z") -> None:
    """Write one WARC record for each row of `pages(page_id, url, html)` to gzip archives in `folder`.

    `captured_at` is the time of all captures, or a column of `pages` with the time of each as text.

    Of pages with equal payloads the one with the largest `page_id` becomes a response, and the
    others become revisits that refer to it and hold no payload. A null `html` is an empty
    payload, a null `url` leaves the target out, and a null `page_id` is never referred to.
    """
    at = captured_at if isinstance(captured_at, Column) else F.lit(captured_at)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), at.alias("at")).withColumn("digest", sha1_base32(F.col("html")))
    shared = rows.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = rows.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("response") > F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))), F.concat(F.lit("WARC-Date: "), "at"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                                 name(F.col("response")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    records = rows.select(F.concat(head, F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    (records.mapInArrow(_compress_records, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", _compress(b"").decode("latin-1"))
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))


def url_key(url: str) -> str:
    """Sort key of a URL: host names from the right, then path and query; scheme, `www.` and fragment do not count."""
    try:
        parts = urlsplit(url.strip().lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.strip().lower()
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{host}{f':{port}' if port else ''}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            field, _, value = line.decode("utf-8", "replace").partition(":")
            headers[field.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


class _Member(io.RawIOBase):
    """The uncompressed bytes of the gzip member at `end`, which moves on to the member's end as they are read."""

    def __init__(self, archive: memoryview, start: int) -> None:
        self._archive, self.end, self._unpacker = archive, start, zlib.decompressobj(_GZIP)

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        found = b""
        while not found and not self._unpacker.eof:
            packed = self._archive[self.end : self.end + _CHUNK]
            if not packed:
                raise EOFError("the archive ends within a record")
            found = self._unpacker.decompress(packed, len(target))
            left = self._unpacker.unused_data if self._unpacker.eof else self._unpacker.unconsumed_tail
            self.end += len(packed) - len(left)
        target[: len(found)] = found
        return len(found)


def archived_records(archive: bytes | pa.Buffer, start: int = 0) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record from the gzip member at `start` on.

    The offset is that of the record's member; archives that were compressed as a whole have one member.
    """
    view = memoryview(archive)
    while start < len(view):
        member = _Member(view, start)
        for headers, block in read_records(io.BufferedReader(member)):
            yield start, headers, block
        start = member.end


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def _captures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of each archive as one sorted run."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive, run = path.as_py().rsplit("/", 1)[-1], []
            for number, (offset, headers, block) in enumerate(archived_records(content.as_buffer())):
                kind = headers.get("warc-type")
                if kind not in ("response", "revisit"):
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                size, intact = len(payload), None
                if kind == "response":
                    found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    digest, intact = digest or found, found == (digest or found)
                elif length := re.search(rb"(?i)\ncontent-length: *(\d+)", http):
                    size = int(length[1])
                run.append((url_key(headers.get("warc-target-uri", "")), headers.get("warc-date", ""), _page(headers.get("warc-record-id")),
                            kind, digest, size, _page(headers.get("warc-refers-to")), archive, number, offset, intact))
            run.sort(key=_capture_order)
            yield _batch(run)


def _capture_order(capture: tuple) -> tuple:
    """URL key in the order of its bytes, then time, page and place; null pages first, as Spark sorts them."""
    return capture[0].encode(), capture[1], capture[2] is not None, capture[2] or 0, capture[7:9]


def _batch(captures: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in CAPTURES.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    types = [kinds[field.split()[1]] for field in CAPTURES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([c[i] for c in captures], t) for i, t in enumerate(types)], names=names)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of captures with a loser tree.

    Each inner node keeps the run that lost there, so that after a capture is taken only the
    nodes between its run and the root are compared again: one comparison for each level.
    """
    count = len(runs)
    places = [0] * count
    done = (1,)
    key = lambda run: (0, _capture_order(runs[run][places[run]]), run) if places[run] < len(runs[run]) else done
    keys = [key(run) for run in range(count)]
    losers = [-1] * count
    for run in range(count):
        winner, node = run, (run + count) // 2
        while node > 0 and losers[node] >= 0:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner
    while count and keys[winner := losers[0]] != done:
        yield runs[winner][places[winner]]
        places[winner] += 1
        keys[winner] = key(winner)
        node = (winner + count) // 2
        while node > 0:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one key range.

    A run's captures leave the shuffle in their order; where it had to spill and mixed them,
    sorting what is mostly in order takes little.
    """
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for capture in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(capture[7], []).append(capture)
    for run in runs.values():
        run.sort(key=_capture_order)
    merged, some = merge_runs(list(runs.values())), []
    for capture in merged:
        some.append(capture)
        if len(some) == 10_000:
            yield _batch(some)
            some = []
    if some:
        yield _batch(some)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of `folder`, ordered by URL key, time and page over all partitions.

    Besides what the records say, each row names its `archive`, the `record`'s number there and the
    `offset` of its gzip member. `intact` tells whether a response's payload has the digest that its
    record states; revisits have none. Records of other types are left out.
    """
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    stored = work_dir(spark, "capture-runs", fresh=True)
    archives.mapInArrow(_captures, CAPTURES).write.parquet(stored)
    runs = spark.read.schema(CAPTURES).parquet(stored)
    # ranges include time and place, so a URL captured very often is spread over several
    return runs.repartitionByRange(runs.count() // CAPTURES_PER_RANGE + 1, *_ORDER).mapInArrow(_merge_range, CAPTURES)


def page_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what they hold for each page.

    Columns: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, and the place in
    the capture history (`url_key`, `captured_at`) and whether the payload is `intact`. Archives stay in the shared working folder. A page
    stored twice is archived twice: both are responses if no page with a larger ID has the payload.
    """
    folder = work_dir(spark, "archives", fresh=True)
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    return capture_history(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "intact")
