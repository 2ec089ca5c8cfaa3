"""Web archives (WARC 1.1): writing, reading, and a merged index of captures.

Each page becomes one record. Pages with equal payloads are stored once: the one
with the smallest page_id holds the payload, and the others are revisit records
that refer to it. Archives are written by Spark's text sink with the record end
as line separator, so they can go to any file system that Spark knows. Reading
streams them piece by piece; memory holds one record, not a file.

Every task that reads archives gives one index run, sorted by URL key and time.
Runs are divided into key ranges. Each range gets its part of every run in order
and merges these with a loser tree, so the index comes out in global order: the
captures of a URL stand together, oldest first. An entry names the file and the
place in its unpacked text where the record begins.

Defined results: a null html is an empty payload, a null URL an empty target.
Rows without page_id are left out, as no record could name them. Equal rows
give a record each.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.shared import stored

END = "\r\n\r\n"
#: Payload characters that one archive file should hold, about.
FILE_SIZE = 256 << 20
#: Characters that a URL keeps as they are, besides letters, digits and -._~.
PLAIN = "%/:?#[]@!$&()*+,;=~'"
INDEX = "url_key string, captured_at string, page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, file string, offset long"
FIELDS = [f.split()[0] for f in INDEX.split(", ")]


def _record(page_id: int, url: str | None, payload: str, size: int, sha1: str, date: str, refers_to: int | None) -> str:
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}{END}"
    revisit = refers_to is not None
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=PLAIN)}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else size)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head) + END + http + ("" if revisit else payload)


def write_archives(pages: DataFrame, path: str, crawled_at: str, least: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives to the new folder ``path``.

    Payloads of fewer than ``least`` bytes are always stored in full.
    """
    rows = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload").cast("long")).withColumn("sha1", F.sha1(F.col("payload").cast("binary")))
    repeats = rows.where(F.col("size") >= least).groupBy("sha1").agg(F.min("page_id").alias("stored_in"), F.count("*").alias("n")).where("n > 1")
    repeats = stored(repeats.select("sha1", "stored_in"), "repeated-payloads")
    refers_to = F.when(F.col("stored_in") != F.col("page_id"), F.col("stored_in"))
    known = rows.join(repeats, "sha1", "left").select("page_id", "url", F.when(refers_to.isNull(), F.col("payload")).otherwise("").alias("payload"), "size", "sha1", refers_to.alias("refers_to"))

    @F.arrow_udf("string")
    def record(*columns: pa.Array) -> pa.Array:
        return pa.array([_record(i, url, payload, size, sha1, crawled_at, refers) for i, url, payload, size, sha1, refers in zip(*(c.to_pylist() for c in columns))], pa.string())

    files = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // FILE_SIZE), rows.sparkSession.sparkContext.defaultParallelism)
    records = known.select(record("page_id", "url", "payload", "size", "sha1", "refers_to").alias("value"))
    records.repartition(int(files)).write.option("lineSep", END).option("compression", "gzip").text(path)


def _number(urn: str) -> int:
    return int(urn.strip("<>").rpartition(":")[2])


def url_key(url: str) -> str:
    """The host's labels from last to first, then the path and query: pages of a site sort together."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:  # not a URL by the rules for brackets
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + parts.path.lower() + (f"?{parts.query.lower()}" if parts.query else "")


def _parse(cut: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    """Index entries of the records of consecutive archives. ``cut`` is their text,
    cut at every blank line, with the file of each piece; a payload may hold such lines too. After a
    payload that ends in a line break the cut comes early, so that the piece
    with the rest of the record end also holds the next record's head."""
    place = ["", 0]  # the file and how much of it was read before this record

    def begin() -> str | None:
        head, file = next(cut, (None, ""))
        if file != place[0]:
            place[:] = file, 0
        return head

    pieces = (text for text, _ in cut)
    head = begin()
    while head is not None:
        fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
        http = next(pieces)
        full = int(http.rsplit("Content-Length: ", 1)[1])
        left = int(fields["Content-Length"]) - len(http) - len(END)
        parts = [next(pieces).encode()]
        got = len(parts[0])
        while got < left:
            parts.append(next(pieces).encode())
            got += len(END) + len(parts[-1])
        content = END.encode().join(parts)
        payload, rest = content[:left], content[left:]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        kind = fields["WARC-Type"]
        if rest and not rest.startswith(END.encode()) or kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        refers_to = _number(fields["WARC-Refers-To"]) if kind == "revisit" else None
        yield url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], _number(fields["WARC-Record-ID"]), kind, full, digest, refers_to, *place
        place[1] += len(head.encode()) + int(fields["Content-Length"]) + 2 * len(END)
        head = rest[len(END):].decode() or begin()


class LoserTree:
    """Merges sorted runs. Inner nodes hold the loser of each match, so the next
    smallest item costs one comparison for each level."""

    def __init__(self, runs: list[Iterable[tuple]]):
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        size = len(runs)
        winners = [0] * size + list(range(size))
        self.losers = [0] * size
        for node in range(size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._first(a, b) else (b, a)
        self.winner = winners[1] if size > 1 else 0

    def _first(self, a: int, b: int) -> bool:
        return self.heads[b] is None or self.heads[a] is not None and self.heads[a][:3] <= self.heads[b][:3]

    def __iter__(self) -> Iterator[tuple]:
        while self.heads and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.heads)) // 2
            while node:
                if not self._first(run, self.losers[node]):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 5000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


TYPES = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]


def _entries(parts: list[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a run, a few at a time, so that most of it stays in its packed form."""
    for part in parts:
        for at in range(0, part.num_rows, 500):
            yield from zip(*(column.to_pylist() for column in part.slice(at, 500).columns[1:]))


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Merge runs that come one after another, each in order; the first column numbers them."""
    runs: dict[int, list[pa.RecordBatch]] = {}
    for batch in batches:
        number = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
        for i, j in zip(cuts, cuts[1:]):
            if i < j:
                runs.setdefault(int(number[i]), []).append(batch.slice(i, j - i))
    yield from LoserTree([_entries(parts) for parts in runs.values()])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The index of all archives in ``path``, in global order of URL key, time and page_id."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in zip(*(column.to_pylist() for column in batch.columns)))
        yield from _batches(_parse(pieces), FIELDS, TYPES)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(merged(batches), FIELDS, TYPES)

    order = ["url_key", "captured_at", "page_id"]
    text = spark.read.option("lineSep", END).text(path).select("value", F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file"))
    runs = text.mapInArrow(read, INDEX).withColumn("run", F.spark_partition_id())
    runs = stored(runs.sortWithinPartitions(*order), "index-runs")
    # Each range takes the runs one by one, so Spark's sort only puts the parts of a run in their places.
    ranges = runs.select("run", *FIELDS).repartitionByRange(*order).sortWithinPartitions("run", *order)
    return ranges.mapInArrow(merge, INDEX)
