"""Web archives of Zstandard-compressed WARC records, written and read in parallel.

An archive begins with a skippable frame that holds the compression
dictionary; every record follows in a frame of its own. The dictionary is
trained on a bounded sample of payloads (``SAMPLE_ROWS`` rows) and may be
empty. Records of equal payload are stored once: the one with the smallest
page id is a response, the others are revisits that refer to it.

The archives are written by Spark's own file writer, so a lost executor
leaves no half-written archive behind. The writer puts a separator behind
every row: an empty skippable frame, which readers pass over.

Reading checks each frame and record: the record's version line, the needed
headers, block and payload lengths and the payload digest. A damaged record
ends the job with an error that names the archive.

Nulls: a null payload is stored as an empty one, a null URL as an empty
target. A page without an id gets a record id of its own; it refers to the
smallest id with its payload, if any page has one. Repeated page ids are kept
apart and refer to the smallest id with their payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.session import fresh_dir

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame; all of its bytes are ASCII, as the text writer needs.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVE_BYTES = 32_000_000
SAMPLE_ROWS = 500
SAMPLE_BYTES = 20_000
DICTIONARY_BYTES = 32_768
LEVEL = 3
NEEDED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest")

RECORD_TYPE = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def headers(lines: dict[str, object]) -> bytes:
    return b"".join(f"{name}: {value}\r\n".encode() for name, value in lines.items())


def write_record(page_id: int | None, url: str, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One WARC record: the HTTP response, or for a revisit its headers alone."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"
    block = b"HTTP/1.1 200 OK\r\n" + headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    ) + b"\r\n"
    fields = {
        "WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if first_id is None or first_id == page_id:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{first_id}>", "WARC-Profile": REVISIT_PROFILE}
    return VERSION + b"\r\n" + headers(fields | {"Content-Length": len(block)}) + b"\r\n" + block + b"\r\n\r\n"


def read_headers(data: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """First line, fields by lower-case name, and what follows the blank line."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.split(b"\r\n")
    if not blank or not all(b":" in line for line in lines):
        raise ValueError("malformed headers")
    fields = (line.decode().partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def page_number(record_id: str) -> int | None:
    """The page id in a record id; null for pages without one."""
    return int(record_id.removeprefix("<urn:page:").removesuffix(">")) if record_id.startswith("<urn:page:") else None


def read_record(data: bytes) -> dict:
    """Check one record and return its ``RECORD_TYPE`` fields; the payload of a revisit is null."""
    version, fields, rest = read_headers(data)
    if version != VERSION or not all(name in fields for name in NEEDED_HEADERS):
        raise ValueError("not a complete WARC record")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} isn't as long as it says")
    _, http, payload = read_headers(rest[:length])
    revisit, digest = fields["warc-type"] == "revisit", fields["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != int(http["content-length"]) or payload_digest(payload) != digest):
        raise ValueError(f"the payload of record {fields['warc-record-id']} was changed")
    return {
        "page_id": page_number(fields["warc-record-id"]), "url": fields.get("warc-target-uri", ""),
        "payload_bytes": int(http["content-length"]), "payload_digest": digest, "record_type": fields["warc-type"],
        "refers_to": page_number(fields["warc-refers-to"]) if revisit else None, "payload": None if revisit else payload,
    }


def train_dictionary(pages: DataFrame, rows: int = SAMPLE_ROWS) -> bytes:
    """A dictionary from the payloads of ``rows`` pages, those with the smallest hash of their id; empty if they don't suffice."""
    few = pages.where("html is not null").orderBy(F.xxhash64("page_id"), "page_id").select("page_id").limit(rows)
    texts = pages.join(F.broadcast(few), "page_id", "left_semi").select(F.substring("html", 1, SAMPLE_BYTES)).limit(rows)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row[0].encode() for row in texts.collect()]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_first_page(pages: DataFrame, archives: int) -> DataFrame:
    """page_id, url, payload and the first page of equal payload, dealt by page id to ``archives`` partitions.

    Pages of equal payload are counted by digest before anything is joined,
    and only repeated payloads take part in the join.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    everything = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    rows, nameless = everything.where("page_id is not null"), everything.where("page_id is null")
    digests = rows.select("page_id", F.sha2("payload", 256).alias("digest"))
    by_digest = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    repeated = by_digest.where("first_id < last_id")
    later = digests.join(repeated, "digest").where("page_id > first_id").groupBy("page_id", "digest").agg(F.min("first_id").alias("first_id"))
    dealt = rows.withColumn("digest", F.sha2("payload", 256)).repartition(archives, "page_id", "digest")
    named = dealt.join(later, ["page_id", "digest"], "left").select("page_id", "url", "payload", F.coalesce("first_id", "page_id").alias("first_id"))
    if nameless.isEmpty():
        return named
    found = nameless.withColumn("digest", F.sha2("payload", 256)).join(by_digest, "digest", "left")
    return named.union(found.select("page_id", "url", "payload", "first_id"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write all pages (page_id, url, html) as archives of about ``archive_bytes`` of payload in the new folder ``path``."""
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    dictionary = train_dictionary(pages)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=True)
        yield pa.record_batch({"frame": pa.array([struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary])})
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = zip(*(column.slice(start, 200) for column in batch.columns))
                packed = [compressor.compress(write_record(*(value.as_py() for value in row), date)) for row in rows]
                yield pa.record_batch({"frame": pa.array(packed, pa.binary())})

    archived = with_first_page(pages, 1 + total // archive_bytes).mapInArrow(frames, "frame binary")
    archived.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(path)


def split_frames(archive: memoryview) -> Iterator[bytes]:
    """Decoded frames of an archive, skippable ones left out."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC or 8 + size > len(archive):
        raise ValueError("the archive doesn't begin with a dictionary")
    dictionary, at = bytes(archive[8 : 8 + size]), 8 + size
    if dictionary[:4] == zstandard.FRAME_HEADER:
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    while at < len(archive):
        if len(archive) - at >= 8 and (head := struct.unpack_from("<II", archive, at))[0] in SKIPPABLE_MAGICS:
            at += 8 + head[1]
            continue
        frame = decompressor.decompressobj()
        parts, end = [], at
        while not frame.eof:
            if end >= len(archive):
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(archive[end : end + 65536]))
            end += 65536
        at = min(end, len(archive)) - len(frame.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, checked, as ``RECORD_TYPE`` rows."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows = []
                try:
                    for record in split_frames(memoryview(content.as_buffer())):
                        rows.append(read_record(record))
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, kind)
                            rows = []
                except (ValueError, KeyError, zstandard.ZstdError) as error:
                    raise ValueError(f"{name}: {error}") from error
                yield pa.RecordBatch.from_pylist(rows, kind)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, RECORD_TYPE)


def archive(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and read all records back."""
    path = fresh_dir(pages.sparkSession, "web_archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
