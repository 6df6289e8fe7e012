"""Web archives: writing ARC files, converting them to WARC, and reading WARC back.

ARC is the older format. A file begins with a block that names its version; each record has
one header line, whose fields depend on that version and end with the record's length.
Conversion gives every record what WARC asks for: an identifier, a timestamp, a type and
digests. A record whose payload another one has already becomes a `revisit` of it and keeps
only its HTTP header.

Archives pass through Spark's own readers and writers, so they may lie in any store. A task
packs records into files of bounded size, one row each; every record is a gzip member of its
own, as tools for these formats expect.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.llm.tables import stored

#: A file ends after this many bytes, and so does a batch of records that is read.
FILE_BYTES = 16_000_000
BATCH_BYTES = 8_000_000

#: The fields of a record's header line, by ARC version.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}

#: When the capture time of a record is not known.
NO_DATE = "19700101000000"

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
KEY_FIELD = "X-Archive-Key"

RECORDS = "key long, url string, ip string, date string, http binary, payload binary, payload_digest string"
ENTRIES = "record_id string, record_type string, url string, date string, key long, payload_bytes long, payload_digest string, refers_to_id string, payload binary"


def digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _member(data: bytes) -> bytes:
    return gzip.compress(data, 1, mtime=0)


def _files(records: Iterator[bytes], first: bytes = b"") -> Iterator[pa.RecordBatch]:
    """Pack gzip members into file contents of about `FILE_BYTES`, each beginning with `first`."""
    content, size = [first], 0
    for record in records:
        content.append(record)
        size += len(record)
        if size >= FILE_BYTES:
            yield pa.record_batch({"content": pa.array([b"".join(content)], pa.binary())})
            content, size = [first], 0
    if size:
        yield pa.record_batch({"content": pa.array([b"".join(content)], pa.binary())})


def _save(files: DataFrame, path: str) -> None:
    """Write each row as a file of its own, byte by byte.

    The text writer ends a row with a separator, for which an empty gzip member serves.
    """
    end = _member(b"").decode("latin-1")
    writer = files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1)
    writer.option("encoding", "ISO-8859-1").option("lineSep", end).text(path)


def _load(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content")


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row["payload"] or b"") + 500
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def write_arc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", version: str = "1") -> None:
    """Write pages as ARC records: HTTP responses whose body is the page in UTF-8, NULL as empty.

    The key of a page goes into a field of its HTTP header; a page without one gets none.
    White space in a URL is percent-encoded, as header lines are split at spaces.
    """
    definition = {"1": "URL IP-address Archive-date Content-type Archive-length", "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    about = f"{version} 0 capstan\n{definition}\n".encode()
    middle = {"1": "", "2": "200 - - 0 - "}[version]
    first = _member(f"filedesc://capstan.arc 0.0.0.0 {NO_DATE} text/plain {middle}{len(about)}\n".encode() + about)

    def record(key: int | None, url: str | None, html: str | None) -> bytes:
        body = (html or "").encode("utf-8", "replace")
        names = "" if key is None else f"{KEY_FIELD}: {key}\r\n"
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{names}Content-Length: {len(body)}\r\n\r\n".encode() + body
        address = re.sub(r"\s", lambda space: "".join(f"%{byte:02X}" for byte in space[0].encode()), url or "about:blank")
        return _member(f"\n{address} 0.0.0.0 {NO_DATE} text/html {middle}{len(http)}\n".encode("utf-8", "replace") + http)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ((batch.column(k) for k in range(3)) for batch in batches)
        yield from _files((record(*(value.as_py() for value in row)) for three in columns for row in zip(*three, strict=True)), first)

    _save(pages.select(F.col(key).cast("long"), F.col(url), F.col(html)).mapInArrow(pack, "content binary"), path)


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file, by the header fields of the version that it names."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    fields = ARC_FIELDS["1"]
    while line := stream.readline():
        if not line.strip():
            continue
        if line.startswith(b"filedesc:"):
            about = stream.read(int(line.rsplit(b" ", 1)[1]))
            fields = ARC_FIELDS[about.split(b" ", 1)[0].decode()]
            continue
        header = dict(zip(fields, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1), strict=True))
        block = stream.read(int(header["length"]))
        http, payload = b"", block
        if block.startswith(b"HTTP/"):
            http, gap, payload = block.partition(b"\r\n\r\n")
            http += gap
        key = re.search(rf"\r\n{KEY_FIELD}: (-?\d+)\r\n".encode(), http)
        yield {
            "key": int(key[1]) if key else None, "url": header["url"], "ip": header["ip"],
            "date": header["date"] + NO_DATE[len(header["date"]) :], "http": http, "payload": payload, "payload_digest": digest(payload),
        }


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC files below `path`, its HTTP header apart from its payload."""
    schema = pa.schema(
        [("key", pa.int64()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("http", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string())]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((row for batch in batches for file in batch.column(0) for row in arc_records(file.as_py())), schema)

    return _load(spark, path).mapInArrow(parse, RECORDS)


def record_id(url: str, date: str, key: int | None, payload_digest: str) -> str:
    """The same record always gets the same identifier, so a repeated conversion agrees."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {key} {payload_digest}')}>"


def _warc_record(row: dict) -> bytes:
    own = record_id(row["url"], row["date"], row["key"], row["payload_digest"])
    first, d = row["first"], row["date"]
    again = first is not None and first["key"] != row["key"]
    block = row["http"] if again else row["http"] + row["payload"]
    kind = "revisit" if again else "response" if row["http"] else "resource"
    lines = [
        "WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {own}", f"WARC-Date: {d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
        f"WARC-Target-URI: {row['url']}", f"WARC-IP-Address: {row['ip']}", f"WARC-Payload-Digest: sha1:{row['payload_digest']}", f"WARC-Block-Digest: sha1:{digest(block)}",
        f"Content-Type: {'application/http; msgtype=response' if row['http'] else 'application/octet-stream'}", f"Content-Length: {len(block)}",
    ]
    if again:
        lines += [f"WARC-Profile: {IDENTICAL_PAYLOAD}", f"WARC-Refers-To: {record_id(first['url'], first['date'], first['key'], row['payload_digest'])}"]
    return _member("\r\n".join([*lines, "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n")


def write_warc(records: DataFrame, path: str, least: int = 0) -> None:
    """Write ARC records as WARC.

    Of records with equal payloads of `least` bytes or more, the one with the smallest key is
    written whole and the others revisit it. The payloads that occur more than once are listed
    first; while that list is small, Spark sees its size and sends it to the records, which
    then stay where they are. Records without a key are always written whole.
    """
    narrow = records.where((F.octet_length("payload") >= least) & F.col("key").isNotNull())
    firsts = narrow.groupBy("payload_digest").agg(F.min(F.struct("key", "url", "date")).alias("first"), F.count("*").alias("n"))
    firsts = stored(firsts.where("n > 1").drop("n"), "repeated-payloads")
    small = F.when((F.octet_length("payload") >= least) & F.col("key").isNotNull(), F.col("first"))
    marked = records.join(firsts, "payload_digest", "left").withColumn("first", small)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _files(_warc_record(row) for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())

    _save(marked.mapInArrow(pack, "content binary"), path)


def warc_entries(content: bytes) -> Iterator[dict]:
    """The records of one WARC file. A revisit has the payload's declared size but no payload."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        block = stream.read(int(header["content-length"]))
        http, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        http += gap
        key = re.search(rf"\r\n{KEY_FIELD}: (-?\d+)\r\n".encode(), http)
        again = header["warc-type"] == "revisit"
        size = re.search(rb"\r\nContent-Length: (\d+)\r\n", http) if again else None
        yield {
            "record_id": header["warc-record-id"], "record_type": header["warc-type"], "url": header.get("warc-target-uri"), "date": header["warc-date"],
            "key": int(key[1]) if key else None, "payload_bytes": int(size[1]) if size else None if again else len(payload),
            "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:") if again else digest(payload),
            "refers_to_id": header.get("warc-refers-to"), "payload": None if again else payload,
        }


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files below `path`; digests of whole payloads are computed anew.

    Without `payloads` that column is NULL, which keeps an index of an archive small.
    """
    types = {"key": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, types.get(name, pa.string())) for name in (field.split()[0] for field in ENTRIES.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (row for batch in batches for file in batch.column(0) for row in warc_entries(file.as_py()))
        yield from _batches((row if payloads else row | {"payload": None} for row in entries), schema)

    return _load(spark, path).mapInArrow(parse, ENTRIES)
