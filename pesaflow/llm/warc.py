"""WARC archives compressed with Zstandard: one frame per record, with a dictionary for all records of a file.

An archive starts with a skippable frame that holds its dictionary. Each record
follows in a frame of its own, so readers can start at any record. Spark's text
writer puts the frames into files: its line separator is an empty skippable frame,
which readers pass over. So archives go to any storage that Spark reaches, and a
task that is run again leaves nothing half written.

Of pages with the same payload, the first is a response and the others revisit it;
short payloads are always stored. Every row has a record of its own: one without an id
is named ``unknown``, and rows that repeat an id repeat the record's name, so that the
digest tells which of them a revisit means. Null payloads are empty, and null addresses are
left out of the header. The reader reports what is wrong with a record in
``problem`` and goes on with the next one.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir

#: Payload bytes for each archive file, before compression.
ARCHIVE_BYTES = 32 << 20
#: Shorter payloads are stored again instead of revisited.
SHORTEST_REVISITED = 100
DICTIONARY_BYTES = 32 << 10
#: Payload bytes from a file's first records that its dictionary is made from.
SAMPLE_BYTES = 2 << 20

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = re.compile(r"<urn:x-page:(-?\d+|unknown)>")

RECORD = "page_id long, record_type string, refers_to long, uri string, payload_bytes long, payload_digest string, problem string"


def _record(page_id: int | None, uri: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: its header, and the HTTP response that it holds."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:x-page:{'unknown' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too small samples to train from: their text itself serves
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b" "), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of an archive: the dictionary's, then one for each record."""
    first: list[bytes] = []
    compressor = None
    size = 0
    for record in records:
        if compressor is None:
            first.append(record)
            size += len(record)
            if size < SAMPLE_BYTES:
                continue
        else:
            yield compressor.compress(record)
            continue
        known = _dictionary(first)
        compressor = zstandard.ZstdCompressor(dict_data=known)
        yield struct.pack("<II", _DICTIONARY_MAGIC, len(known.as_bytes())) + known.as_bytes()
        yield from map(compressor.compress, first)
        first = []
    if first:
        known = _dictionary(first)
        yield struct.pack("<II", _DICTIONARY_MAGIC, len(known.as_bytes())) + known.as_bytes()
        yield from map(zstandard.ZstdCompressor(dict_data=known).compress, first)


def decompress_records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, each from its own frame."""
    view, at = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if at + 8 <= len(view) else (0, 0)
        if magic in _SKIPPABLE:
            if magic == _DICTIONARY_MAGIC and at == 0:
                known = bytes(view[8 : 8 + size])
                if known[:4] == zstandard.FRAME_HEADER:
                    known = zstandard.ZstdDecompressor().decompressobj().decompress(known)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(view[at : at + 16384]))
            at = min(at + 16384, len(view))
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _headers(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> tuple:
    """A record's fields as in RECORD; ``problem`` says which header or length is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    named = _headers(lines)
    ids = {name: int(m[1]) if (m := _RECORD_ID.fullmatch(named.get(name, ""))) and m[1] != "unknown" else None for name in ("warc-record-id", "warc-refers-to")}
    kind = named.get("warc-type")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _headers(http.decode("utf-8", "replace").split("\r\n")[1:]).get("content-length", "")
    digest = named.get("warc-payload-digest", "").removeprefix("sha256:")
    problem = None
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        problem = "no WARC header"
    elif not _RECORD_ID.fullmatch(named.get("warc-record-id", "")) or kind not in ("response", "revisit") or "warc-date" not in named:
        problem = "a required header is missing or unknown"
    elif named.get("content-length") != str(len(rest) - 4) or rest[-4:] != b"\r\n\r\n":
        problem = "the record's length is not as stated"
    elif kind == "revisit" and (ids["warc-refers-to"] is None or payload or not size.isdigit()):
        problem = "the revisit is incomplete"
    elif kind == "response" and size != str(len(payload)):
        problem = "the payload's length is not as stated"
    elif kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        problem = "the payload's digest is not as stated"
    return ids["warc-record-id"], kind, ids["warc-refers-to"], named.get("warc-target-uri"), int(size) if size.isdigit() else None, digest, problem


def time_written() -> Column:
    """The present time in UTC, as records state it, whatever the session's time zone is."""
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def write_archives(pages: DataFrame, path: str, payload: str = "html", uri: str = "url", id_column: str = "page_id") -> None:
    """Write a record for each page into archives in a new folder."""
    spark = pages.sparkSession
    rows = pages.select(pages[id_column].cast("long").alias("page_id"), pages[uri].alias("uri"), F.coalesce(pages[payload], F.lit("")).alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)}).withColumn("key", F.concat_ws(":", "page_id", "digest"))
    digests = rows.select("key", "page_id", "size", "digest")
    total = digests.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    first = digests.where(F.col("size") >= SHORTEST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("first"))
    known = digests.dropDuplicates(["key"]).join(first, "digest", "left").select("key", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))
    spread = rows.repartition(max(1, math.ceil(total / ARCHIVE_BYTES)), "key")
    records = spread.join(known, "key").withColumn("date", time_written()).select("page_id", "uri", F.encode("payload", "UTF-8").alias("payload"), "size", "digest", "refers_to", "date")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[bytes]:
            for batch in batches:
                for at in range(batch.num_rows):
                    yield _record(*(column[at].as_py() for column in batch.columns))

        for frames in itertools.batched(compress_records(made()), 100):
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    frames = records.mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _EMPTY_FRAME.decode()).option("compression", "none").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, checked; see RECORD."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(RECORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                try:
                    for record in decompress_records(archive.as_py()):
                        rows.append(parse_record(record))
                except (ValueError, zstandard.ZstdError) as e:
                    rows.append((None, None, None, None, None, None, str(e)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)] if rows else [pa.array([], f.type) for f in arrow], schema=arrow)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table, then return what the archives hold."""
    path = new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
