"""Executor-side ZIP reading for ``meterbook.sources.archives``.

Archives are read from memory with the standard library; nothing is written to
disk. Every archive gives one row with its directory or a read error. With
``with_text`` a row for each piece of its ``.csv`` entries follows. A piece is
text decoded as UTF-8, with invalid bytes replaced, and ends with a record, so
an entry of any size is read in bounded memory. Only a single quoted field that
is longer than a piece is held whole.

This module is shipped to executors with the task (pickled by value), so it
works on clusters where the library itself is not installed there. It must
therefore import nothing from the library.
"""

from __future__ import annotations

import codecs
import io
import re
import sys
import zipfile
import zlib
from collections import Counter
from datetime import datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle

# Bytes decoded at once; a longer entry becomes several pieces.
PIECE_BYTES = 16 << 20

# Records and fields as in ``meterbook.functions.csvtext``.
_QUOTED = r'[ \t]*+"(?:[^"]++|"")*+"[ \t]*+'
_FIELD = rf"(?:{_QUOTED}(?=[,\r\n]|\Z)|[^,\r\n]*+)"
_RECORD = re.compile(rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+")
_FIELD_OF_RECORD = re.compile(rf",(?:{_QUOTED}(?=,|\Z)|[^,]*+)")
# A record whose end stays the same whatever follows the text: no quote is still open at the text's end.
_SETTLED = rf'(?>{_QUOTED}(?=[,\r\n])|(?![ \t]*+"(?:[^"]++|"")*+(?:"[ \t]*+)?\Z)[^,\r\n]*+)'
_SETTLED_RECORD = re.compile(rf"[\r\n]*+(?=[^\r\n]){_SETTLED}(?:,{_SETTLED})*+[\r\n]")

_ARROW_ENTRY = pa.struct(
    [
        ("name", pa.string()),
        ("is_dir", pa.bool_()),
        ("entry_time", pa.timestamp("us")),
        ("size", pa.int64()),
    ]
)
_ARROW_PIECE = pa.struct(
    [
        ("place", pa.int32()),
        ("text", pa.string()),
        ("header", pa.string()),
        ("before", pa.int64()),
        ("widths", pa.list_(pa.struct([("fields", pa.int32()), ("records", pa.int64())]))),
    ]
)
_ARROW_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("modification_time", pa.timestamp("us")),
        ("read_error", pa.string()),
        ("entries", pa.list_(_ARROW_ENTRY)),
        ("piece", _ARROW_PIECE),
    ]
)


def _entry_time(info: zipfile.ZipInfo):
    try:
        return datetime(*info.date_time)
    except (TypeError, ValueError):
        return None


def _settled_end(text: str) -> int:
    """Where the last settled record ends."""
    if '"' not in text:
        return max(text.rfind("\n"), text.rfind("\r")) + 1
    end = 0
    while found := _SETTLED_RECORD.match(text, end):
        end = found.end()
    return end


def _texts(stream, size: int):
    """The text of a stream in parts of about ``size`` bytes that end with a record."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    text = decoder.decode(stream.read(size)).removeprefix("\ufeff")
    while chunk := stream.read(max(size, len(text))):  # a longer record is read on in steps that double
        end = _settled_end(text)
        if end:
            yield text[:end]
        text = text[end:] + decoder.decode(chunk)
    yield text + decoder.decode(b"", True)


def _width(record: str) -> int:
    return len(_FIELD_OF_RECORD.findall("," + record)) if '"' in record else record.count(",") + 1


def cut_document(stream, size: int):
    """(text, header, widths) of each part of a CSV document that holds records.

    ``widths`` counts the data records by their number of fields. The first part
    has the header in its text, the others get it beside theirs. A line feed in
    front keeps the parser from taking a part's first character for a byte-order mark.
    """
    header = None
    for text in _texts(stream, size):
        if '"' in text:
            records = (found[0] for found in _RECORD.finditer(text))
        else:
            records = iter(text.replace("\r", "\n").split("\n"))
        records = (record for record in records if record.strip(" \t\f"))
        first = next(records, None)
        if first is not None:
            widths = Counter(map(_width, records if header is None else chain([first], records)))
            yield "\n" + text, header, widths
            header = first if header is None else header


def _csv_pieces(archive: zipfile.ZipFile, place: int, info: zipfile.ZipInfo, size: int, totals: Counter):
    if info.file_size <= size:
        text = archive.read(info).decode("utf-8", errors="replace")
        yield {"place": place, "text": text, "header": None, "before": 0, "widths": None}
        return
    total = [{"fields": fields, "records": records} for fields, records in sorted(totals.items())]
    before, some = 0, False
    with archive.open(info) as stream:
        for text, header, widths in cut_document(stream, size):
            some = True
            yield {"place": place, "text": text, "header": header, "before": before, "widths": total}
            before += widths.total()
    if not some:
        yield {"place": place, "text": "", "header": None, "before": 0, "widths": total}


def _checked(archive: zipfile.ZipFile, info: zipfile.ZipInfo, size: int) -> Counter:
    """Read an entry to its end, which checks its sum; a long one's data records by their number of fields."""
    totals = Counter()
    with archive.open(info) as stream:
        if info.file_size > size:
            for _, _, widths in cut_document(stream, size):
                totals += widths
        while stream.read(size):
            pass
    return totals


def _rows_of(blob: bytes | None, size: int, with_text: bool):
    """An archive's directory or read error, then its pieces."""
    if blob is None:
        yield {"read_error": "no content", "entries": []}
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(blob))
        infos = archive.infolist()
        csv = [(k, info) for k, info in enumerate(infos) if with_text and info.filename.lower().endswith(".csv")]
        totals = [_checked(archive, info, size) for _, info in csv]
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError, RuntimeError, ValueError,
            zlib.error) as exc:
        yield {"read_error": f"unreadable archive: {exc}", "entries": []}
        return
    entries = [
        {
            "name": info.filename,
            "is_dir": info.filename.endswith("/"),
            "entry_time": _entry_time(info),
            "size": info.file_size,
        }
        for info in infos
    ]
    yield {"entries": entries}
    for (place, info), total in zip(csv, totals):
        for piece in _csv_pieces(archive, place, info, size, total):
            yield {"entries": entries, "piece": piece}


def archive_batches(batches, with_text: bool = True):
    for batch in batches:
        rows, pending = [], 0
        for path, time, content in zip(*(batch.column(c) for c in ("path", "modification_time", "content"))):
            for row in _rows_of(content.as_py(), PIECE_BYTES, with_text):
                rows.append({"archive": path.as_py(), "modification_time": time.as_py(), **row})
                pending += len(row["piece"]["text"]) if "piece" in row else 0
                if pending >= PIECE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)
                    rows, pending = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


# Names, times and sizes of the entries, without decoding any.
archive_listings = partial(archive_batches, with_text=False)

cloudpickle.register_pickle_by_value(sys.modules[__name__])
