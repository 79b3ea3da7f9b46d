"""Web pages in WARC archives with a two-level capture index.

Every page becomes one gzip member of an archive file. Pages with equal
payloads are stored once: the first is a ``response``, the others ``revisit``
it. The index lists the captures by URL with the host reversed, sorted and
compressed in blocks; a sparse directory has the first key of every block. A
lookup searches the directory and then one block, both by bisection, and reads
only the captures' bytes.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm.storage import locate, task_file

#: Shorter payloads are always stored, as a reference would save nothing.
LEAST_SHARED_BYTES = 100
#: Captures in one compressed block of the index.
BLOCK_LINES = 1000
GZIP_LEVEL = 4

ENTRY = "surt string, page string, url string, file string, position bigint, length bigint"


def surt(url: str | None) -> str:
    """The sort key of a URL: reversed host, then the rest; ``-`` and the text where there is no host."""
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return f"-{url or ''}"
    host = rest.split("/", 1)[0].split("?", 1)[0].split("#", 1)[0]
    name = host.rpartition("@")[2].lower()
    return f"{','.join(reversed(name.split('.')))}){rest[len(host):] or '/'}"


def _record(page: str, url: str | None, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, so the payload's length stays known."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if original is not None else head + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{original}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def parse_record(data: bytes) -> dict:
    """A record's header fields by name, with its ``payload`` (None for a revisit) and ``payload_bytes``."""
    header, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    return fields | {"payload_bytes": size, "payload": body if fields["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", key: str = "page_id",
                   url: str = "url", html: str = "html") -> None:
    """Write the pages to archives and their capture index, all below ``path``.

    A null payload counts as empty, a null URL is an empty one. Of equal
    payloads of at least `LEAST_SHARED_BYTES` bytes the one with the smallest
    key is stored. Rows that repeat a key are captures like any other. Other
    columns are not read.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html), F.lit(""))
    chosen = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("html"),
        F.when(F.octet_length(payload) >= LEAST_SHARED_BYTES, F.sha2(payload.cast("binary"), 256)).alias("digest"))
    firsts = chosen.where("digest is not null").groupBy("digest").agg(
        F.min("key").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    original = F.when(F.col("original") != F.col("key"), F.col("original")).cast("string")
    marked = chosen.join(firsts, "digest", "left").select(
        F.col("key").cast("string").alias("page"), "url", "html", original.alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = locate(path)
        system.create_dir(folder, recursive=True)
        file, out, position = task_file("pages") + ".warc.gz", None, 0
        for batch in batches:
            entries = []
            for row in zip(*(batch.column(c) for c in ("page", "url", "html", "original"))):
                page, address, text, first = (x.as_py() for x in row)
                content = text.encode()
                data = _gzip(_record(page or "", address, content, hashlib.sha256(content).hexdigest(), first, date))
                out = out or system.open_output_stream(f"{folder}/{file}", compression=None)
                out.write(data)
                entries.append((surt(address), page, address, file, position, len(data)))
                position += len(data)
            if entries:
                names = ("surt", "page", "url", "file", "position", "length")
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*entries)))), schema=_ENTRIES)
        if out:
            out.close()

    marked.mapInArrow(write, ENTRY).write.parquet(f"{path}/captures")
    captures = spark.read.parquet(f"{path}/captures")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = locate(path)
        name, out, position, lines, rows = task_file("index"), None, 0, [], []

        def close_block():
            nonlocal out, position
            out = out or system.open_output_stream(f"{folder}/{name}")
            data = zlib.compress("\n".join(json.dumps(line) for line in lines).encode())
            out.write(data)
            rows.append((lines[0][0], name, position, len(data)))
            position += len(data)
            lines.clear()

        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns)):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    close_block()
        if lines:
            close_block()
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict(dict(zip(("first", "file", "position", "length"), map(list, zip(*rows)))))

    ordered = captures.repartitionByRange("surt", "page").sortWithinPartitions("surt", "page", "file", "position")
    ordered.mapInArrow(index, "first string, file string, position bigint, length bigint").write.parquet(
        f"{path}/directory")


_ENTRIES = pa.schema([("surt", pa.string()), ("page", pa.string()), ("url", pa.string()), ("file", pa.string()),
                      ("position", pa.int64()), ("length", pa.int64())])


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """All captures, read from the archives by way of the index.

    Columns: ``page``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` and ``refers_to``, the page that a revisit stands for.
    Stored payloads are checked against their digest.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = locate(path)
        for block in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{folder}/{block['file']}") as file:
                lines = zlib.decompress(file.read_at(block["length"], block["position"])).decode().split("\n")
            yield pa.RecordBatch.from_pydict(
                dict(zip(_ENTRIES.names, map(list, zip(*map(json.loads, lines))))), schema=_ENTRIES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = locate(path)
        name = file = None
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["file"] != name:
                    name, file = entry["file"], system.open_input_file(f"{folder}/{entry['file']}")
                record = parse_record(file.read_at(entry["length"], entry["position"]))
                digest, refers = record["WARC-Payload-Digest"].removeprefix("sha256:"), record.get("WARC-Refers-To")
                if record["payload"] is not None and hashlib.sha256(record["payload"]).hexdigest() != digest:
                    raise ValueError(f"damaged record of page {entry['page']} in {name}")
                rows.append((entry["page"], entry["url"], record["WARC-Type"], record["payload_bytes"], digest,
                             refers and refers[len("<urn:page:") : -1]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _CAPTURED.types)], schema=_CAPTURED)

    found = spark.read.parquet(f"{path}/directory").mapInArrow(entries, ENTRY)
    return found.repartition("file").sortWithinPartitions("file", "position").mapInArrow(
        read, "page string, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to string")


_CAPTURED = pa.schema([("page", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())])


class CaptureIndex:
    """Lookups by URL; only the directory is kept in memory."""

    def __init__(self, path: str):
        self._system, self._folder = locate(path)
        table = pq.read_table(f"{self._folder}/directory", filesystem=self._system)
        self._blocks = sorted(table.to_pylist(), key=lambda b: (b["first"], b["file"], b["position"]))
        self._firsts = [b["first"] for b in self._blocks]

    def find(self, url: str) -> list[dict]:
        """The records of all captures of a URL, as `parse_record` gives them."""
        key, found = surt(url), []
        first = max(0, bisect_left(self._firsts, key) - 1)
        for block in self._blocks[first : bisect_right(self._firsts, key)]:
            lines = [json.loads(x) for x in zlib.decompress(self._read(block)).decode().split("\n")]
            keys = [line[0] for line in lines]
            for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
                if line[2] == url:
                    found.append(parse_record(self._read({"file": line[3], "position": line[4], "length": line[5]})))
        return found

    def _read(self, place: dict) -> bytes:
        with self._system.open_input_file(f"{self._folder}/{place['file']}") as file:
            return file.read_at(place["length"], place["position"])
