"""Web pages in compressed WARC files.

Each task writes one ``.warc.zst`` file. A Zstandard dictionary is built from the file's first records and
stands in a skippable frame at its beginning; every record is a frame of its own, so that a reader needs only
the dictionary and a record's place. Pages whose payload is archived already become ``revisit`` records; which
these are is told by :mod:`brook.llm.exact_copies`, so it doesn't depend on how the pages are partitioned.

Files are written to a folder that all executors share, under names that no other attempt uses; the index that
is returned lists the files of attempts that succeeded.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.exact_copies import mark_exact_copies
from brook.llm.frames import freeze, tidy

#: The frame that holds the dictionary: its magic number is followed by its length.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 110_000

#: Bytes of records that a file's dictionary is built from at most.
TRAINING_BYTES = 8_000_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name: str, url: str | None, payload: bytes, date: str, refers_to: str | None) -> bytes:
    """A ``response`` record, or a ``revisit`` of the record ``refers_to``, which has the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else name}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"] if refers_to else []),
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC header, the HTTP header and the payload of a record; header names in small letters."""

    def header(lines: bytes) -> dict[str, str]:
        return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}

    top, _, rest = data.partition(b"\r\n\r\n")
    warc = header(top)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, header(http), payload


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary trained on ``records``; where they are too few or too alike for that, the records' own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def write_archive(pages: DataFrame, folder: str, date: str, page_id: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> DataFrame:
    """Archive every row of ``pages`` in ``folder``; returns where each record lies.

    The payload is the page's HTML in UTF-8, a null one empty. Of the rows with equal payloads of ``least``
    bytes or more, that with the smallest ``page_id`` (nulls last) is a response and the others revisit it;
    smaller payloads are all responses. Rows that repeat an identifier are archived each on their own.

    The index has ``file``, ``offset`` and ``length`` of each record. It is written once, to the session's
    checkpoint folder, and fixed from then on.
    """
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).cast("string").alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    again = ~F.col("kept") & (F.octet_length("html") >= least)
    named = mark_exact_copies(rows, text="html", doc_id="page").select(
        F.col("page").cast("string").alias("page"),
        "url",
        "html",
        "kept",
        again.alias("again"),
        F.col("keep_id").cast("string").alias("first_page"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = _open(folder)
        files.create_dir(place, recursive=True)
        name, out, packer, waiting, size = f"{uuid.uuid4().hex}.warc.zst", None, None, [], 0

        def begin() -> None:
            nonlocal out, packer
            dictionary = build_dictionary(waiting)
            out = files.open_output_stream(f"{place}/{name}", compression=None)
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)

        def put(records: list[bytes]) -> pa.RecordBatch:
            offsets, lengths = [], []
            for data in records:
                offsets.append(out.tell())
                lengths.append(out.write(packer.compress(data)))
            return pa.RecordBatch.from_pydict({"file": [name] * len(records), "offset": offsets, "length": lengths})

        for batch in batches:
            for row in batch.to_pylist():
                payload = row["html"].encode()
                # The name of the record that revisits refer to follows from its page and payload, all others are their own.
                digest = payload_digest(payload)
                name_end = digest if row["kept"] else uuid.uuid4().hex
                refers = f"urn:page:{quote(row['first_page'] or '')}:{digest}" if row["again"] else None
                data = record(f"urn:page:{quote(row['page'] or '')}:{name_end}", row["url"], payload, date, refers)
                waiting.append(data)
                size += len(data)
                if size >= TRAINING_BYTES:
                    if out is None:
                        begin()
                    yield put(waiting)
                    waiting, size = [], 0
        if waiting:
            if out is None:
                begin()
            yield put(waiting)
        if out is not None:
            out.close()

    return freeze(named.mapInArrow(tidy(write), "file string, offset long, length long"), "archive-index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, read from the files in ``folder``.

    Returns ``page_id`` as text, ``record_type``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``refers_to`` (the page that a revisit refers to) and ``payload`` (null for revisits).
    """

    def page(name: str | None) -> str | None:
        return unquote(name.strip("<>").split(":")[2]) or None if name else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = _open(folder)
        name, file, unpacker = None, None, None
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for row in batch.slice(at, 500).to_pylist():
                    if row["file"] != name:
                        name = row["file"]
                        file = files.open_input_file(f"{place}/{name}")
                        magic, size = struct.unpack("<II", file.read_at(8, 0))
                        if magic != DICTIONARY_FRAME:
                            raise ValueError(f"{name} doesn't begin with a dictionary")
                        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read_at(size, 8)))
                    warc, http, payload = parse(unpacker.decompress(file.read_at(row["length"], row["offset"])))
                    revisit = warc["warc-type"] == "revisit"
                    digest = warc["warc-payload-digest"].removeprefix("sha1:")
                    if not revisit and payload_digest(payload) != digest:
                        raise ValueError(f"a record at {row['offset']} of {name} doesn't match its digest")
                    out.append((page(warc["warc-record-id"]), warc["warc-type"], int(http["content-length"]), digest, page(warc.get("warc-refers-to")), None if revisit else payload))
                names = ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
                kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    schema = "page_id string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
    return index.mapInArrow(tidy(read), schema)
