"""Write web pages to WARC archives, and normalise archives for random access.

Many archives are one gzip stream over a whole file, of which no record can be read
alone.  The normaliser inflates such a file once, from start to end, rewrites every
record as a gzip member of its own and writes an index of offsets beside it.  A record
is then read by inflating its member only.

Equal payloads of ``REVISIT_BYTES`` or more are stored once: the page with the largest
id is a response, the others are revisits that refer to it.
"""

from __future__ import annotations

import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.session import work_folder

from .scratch import Scratch

REVISIT_BYTES = 1000
RECORD_END = b"\r\n\r\n"
CHUNK_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_records(pages: DataFrame) -> DataFrame:
    """One WARC record per page as text; a null source is an empty payload.

    Pages without an id are written without one and are responses.
    """
    payload = F.coalesce("html", F.lit(""))
    described = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload.cast("binary")).alias("digest"))
    repeated = (described.where((F.col("payload_bytes") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
                .groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("pages"))
                .where("pages > 1").select("digest", "response_id"))
    # As a written table the repeated payloads have a known size, by which Spark chooses the join.
    repeated = Scratch(pages.sparkSession, "warc-revisits").keep(repeated)
    joined = described.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("response_id") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def urn(page: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">\r\n"))

    return joined.select(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: "), urn("response_id")))
        .otherwise(""),
        F.lit("WARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block).alias("value"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records to ``folder``, one gzip stream per partition."""
    records.write.text(folder, compression="gzip", lineSep=RECORD_END.decode())


def open_file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path and the path on it; a path without a scheme is local."""
    if ":/" not in path:
        return pa.fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return pa.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def inflated(stream: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    member = zlib.decompressobj(31)
    while piece := stream.read(CHUNK_BYTES):
        while piece:
            yield member.decompress(piece, CHUNK_BYTES)
            piece = member.unconsumed_tail
            if member.eof:
                piece, member = member.unused_data.lstrip(b"\0"), zlib.decompressobj(31)
    yield member.flush()


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def split_records(pieces: Iterator[bytes]) -> Iterator[Iterator[bytes]]:
    """Each record of an archive as pieces of its bytes; a record must be read before the next."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    def take(size: int) -> bytes:
        taken = bytes(held[:size])
        del held[:size]
        return taken

    while fill(len(held) + 1) or held:
        while held[:1] in (b"\r", b"\n"):
            del held[:1]
        if not held:
            continue
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill(len(held) + 1):
                raise ValueError("an archive ends within a record's header")
        head = take(end + 4)
        size = int(parse_headers(head[:-4])["content-length"])

        def record(head: bytes = head, left: int = size) -> Iterator[bytes]:
            yield head
            while left:
                if not held and not fill(1):
                    raise ValueError("an archive ends within a record")
                part = take(min(left, len(held), CHUNK_BYTES))
                left -= len(part)
                yield part
            yield RECORD_END

        yield record()


def normalise_file(source: str, target: str, level: int = 6) -> int:
    """Rewrite one archive with a member per record, and its index to ``target`` + ``.index``; the number of records.

    Both files appear under their names only when whole, so that a task that is lost
    or runs twice leaves no part of one.
    """
    read_from, source = open_file_system(source)
    files, path = open_file_system(target)
    files.create_dir(posixpath.dirname(path), recursive=True)
    own, offset, records = f".{uuid.uuid4().hex}", 0, 0
    with (read_from.open_input_stream(source, compression=None) as stream,
          files.open_output_stream(path + own, compression=None) as archive,
          files.open_output_stream(f"{path}.index{own}", compression=None) as index):
        for record in split_records(inflated(stream)):
            member, length = zlib.compressobj(level, wbits=31), 0
            for piece in record:
                length += archive.write(member.compress(piece))
            length += archive.write(member.flush())
            index.write(json.dumps({"file": target, "offset": offset, "length": length}).encode() + b"\n")
            offset += length
            records += 1
    files.move(path + own, path)
    files.move(f"{path}.index{own}", f"{path}.index")
    return records


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Normalise every gzip file of one folder into another; the index, one row per record.

    Spark lists the files and deals them out; a task holds a few MB of a file at a time.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                # A file keeps its whole name, so no two of a folder are written to one.
                yield pa.RecordBatch.from_pydict({"records": [normalise_file(path, f"{target}/{posixpath.basename(path)}")]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    total = files.mapInArrow(rewrite, "records long").agg(F.sum("records")).first()[0]
    if total is None:
        return spark.createDataFrame([], "file string, offset long, length long")
    return spark.read.schema("file string, offset long, length long").json(f"{target}/*.index")


def read_records(index: DataFrame) -> DataFrame:
    """The fields of every indexed record, each read from its own member."""
    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "url string, payload string")

    def page(urn: str) -> int | None:
        number = urn.removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, archive = None, None
        types = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                           ("payload", pa.string())])
        for batch in batches:
            rows, size = [], 0
            for entry in batch.to_pylist():
                if entry["file"] != path:
                    path = entry["file"]
                    files, name = open_file_system(path)
                    archive = files.open_input_file(name)
                record = zlib.decompress(archive.read_at(entry["length"], entry["offset"]), 31)
                head, _, block = record.removesuffix(RECORD_END).partition(b"\r\n\r\n")
                http, _, payload = block.partition(b"\r\n\r\n")
                fields = parse_headers(head)
                revisit = fields["warc-type"] == "revisit"
                rows.append({
                    "page_id": page(fields["warc-record-id"]), "payload_bytes": int(parse_headers(http)["content-length"]),
                    "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                    "record_type": fields["warc-type"],
                    "refers_to": page(fields["warc-refers-to"]) if revisit else None,
                    "url": fields["warc-target-uri"], "payload": None if revisit else payload.decode()})
                size += len(record)
                if size > 8 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, types)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, types)

    return index.select("file", "offset", "length").mapInArrow(read, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, normalise these, and read every record back."""
    spark = pages.sparkSession
    folder = work_folder(spark, "warc")
    write_archives(page_records(pages), f"{folder}/streams")
    return read_records(normalise_archives(spark, f"{folder}/streams", f"{folder}/archives"))
