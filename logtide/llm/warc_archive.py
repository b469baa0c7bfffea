"""Web pages as WARC archives, compressed record by record with a dictionary.

Every archive is a ``.warc.zst`` file: a skippable frame with a Zstandard
dictionary made from its first records, then a frame for each record, so that one
can be read without those before it.  Pages with the same payload are stored once:
the page with the smallest id as a response, the others as revisits that refer
to it and keep only the HTTP headers.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm import shared_files
from logtide.llm.tables import slices, text_bytes
from logtide.session import checkpointed, shared_dir, ship_package

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Bytes of an archive's first records, at most, that its dictionary is made from.
SAMPLE_BYTES = 4 << 20
#: Time of capture where the pages have none.
CAPTURED = "1970-01-01T00:00:00Z"
_HEADER = struct.Struct("<II")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COLUMNS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record if it refers to another page."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"".join((b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"))


def write_archive(out: BinaryIO, records: Iterable[bytes]) -> None:
    """Write records, their dictionary first; only the records it is made from are held in memory."""
    records, sample, size = iter(records), [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), [r[:1 << 17] for r in sample])
    except (zstandard.ZstdError, ValueError):
        pass  # too few or too small records to make one from: the archive has none
    if dictionary:
        data = dictionary.as_bytes()
        out.write(_HEADER.pack(DICTIONARY_MAGIC, len(data)) + data)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=True)
    for record in chain(sample, records):
        out.write(compressor.compress(record))


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one in memory at a time."""
    head = source.read(_HEADER.size)
    dictionary, rest = None, head
    if len(head) == _HEADER.size and _HEADER.unpack(head)[0] == DICTIONARY_MAGIC:
        dictionary, rest = zstandard.ZstdCompressionDict(source.read(_HEADER.unpack(head)[1])), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while rest or (rest := source.read(1 << 20)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := source.read(1 << 20)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    A response's payload is measured; a revisit has its length in the HTTP
    headers and its digest in the record's.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    if fields["WARC-Type"] == "response":
        return page("WARC-Record-ID"), len(payload), payload_digest(payload), "response", None
    length = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]
    return (page("WARC-Record-ID"), int(length), fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit",
            page("WARC-Refers-To"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write an archive from each part of the pages; returns ``file``, a row per archive.

    A null html is an empty payload.  Rows without page_id are responses, and so
    is every row that repeats the smallest page_id of its payload.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", text_bytes("html").alias("payload"))
    first = (pages.groupBy(F.sha1("payload").alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))
    linked = pages.withColumn("digest", F.sha1("payload")).join(first, "digest", "left")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in zip(*map(list, batch.columns), strict=True))
        start = next(rows, None)
        if start is None:
            return
        uri, out = shared_files.create(folder, ".warc.zst")
        with out:
            write_archive(out, (warc_record(*(value.as_py() for value in row)) for row in chain([start], rows)))
        yield pa.RecordBatch.from_arrays([pa.array([uri])], ["file"])

    return checkpointed(linked.select("page_id", "url", "payload", refers_to.alias("refers_to"))
                        .mapInArrow(run, "file string"))


def read_archives(files: DataFrame) -> DataFrame:
    """What the records of the archives say, as ``COLUMNS``."""
    ship_package(files.sparkSession)
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()], strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri.as_py() for batch in batches for uri in batch.column(0)):
            with shared_files.open_for_reading(uri) as source:
                rows = [dict(zip(names, parse_record(record), strict=True)) for record in read_archive(source)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return files.repartition(max(1, files.count())).mapInArrow(run, COLUMNS)  # an archive in each task


def archive_digest(pages: DataFrame) -> DataFrame:
    """Archive the pages in a new folder under the shared one and describe what the archives hold."""
    return read_archives(write_archives(pages, shared_dir(pages.sparkSession, "archives")))
