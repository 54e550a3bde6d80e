"""Conversion of legacy ARC web archives into WARC.

An ARC file opens with a block that names its version and the fields of the header lines; each
record follows as one header line, whose last field declares the length of what comes next.
WARC needs more than ARC holds: record ids are derived from a record's place in its archive,
dates are rewritten, and digests are computed. Records whose payload another record holds
become revisits of it and are stored without the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.workers import ship_library

NUMBER_HEADER = "X-Record-Number"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 8 << 20


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    """The archive's bytes as a stream, unpacked on the way if they are gzip members."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _header_number(head: bytes) -> int | None:
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        if name.strip().lower() == NUMBER_HEADER.lower().encode() and value.strip().removeprefix(b"-").isdigit():
            return int(value)
    return None


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers (with the blank line that ends them) and payload; a block without headers is all payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (b"", block)


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file: header fields by name, ``offset`` and ``block``."""
    stream, fields, offset = _opened(content), None, 0
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if not line.strip():
            continue
        values = line.rstrip(b"\r\n").decode("utf-8", "replace").split(" ")
        length = int(values[-1]) if values[-1].isdigit() else 0
        block = stream.read(length)
        offset += len(block)
        if values[0].startswith("filedesc:"):
            fields = block.decode("utf-8", "replace").splitlines()[1].split(" ")
            continue
        if fields is None or len(values) < len(fields):
            raise ValueError(f"no ARC header line at byte {start}: {values[0][:80]}")
        # Only a URL can hold blanks, so surplus parts belong to the first field.
        surplus = len(values) - len(fields) + 1
        yield dict(zip(fields, [" ".join(values[:surplus]), *values[surplus:]], strict=True)) | {"offset": start, "block": block, "truncated": len(block) < length}


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row.values() if isinstance(v, bytes)) + 500
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_ARC_TYPES = pa.schema([("record_id", pa.string()), ("number", pa.int64()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("truncated", pa.bool_()),
                        ("head", pa.binary()), ("payload", pa.binary()), ("block_digest", pa.string()), ("head_digest", pa.string()), ("payload_digest", pa.string())])


def _convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                name = path.as_py().rpartition("/")[2]
                for record in arc_records(content.as_py()):
                    head, payload = split_http(record["block"])
                    d = record["Archive-date"].ljust(14, "0")
                    yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{record["offset"]}')}", "number": _header_number(head),
                           "url": record["URL"], "ip": record["IP-address"], "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z", "truncated": record["truncated"],
                           "head": head, "payload": payload, "block_digest": base32_sha1(record["block"]), "head_digest": base32_sha1(head), "payload_digest": base32_sha1(payload)}
    return _in_batches(rows(), _ARC_TYPES)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files under ``path`` with the fields that WARC needs.

    ``number`` is the whole number in the payload's ``X-Record-Number`` header, if it has one. Files
    may be gzipped. A record shorter than declared is marked ``truncated``; anything else that is no
    ARC raises ValueError.
    """
    ship_library(spark)
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        _convert, "record_id string, number long, url string, ip string, date string, truncated boolean, head binary, payload binary, block_digest string, head_digest string, payload_digest string")


def write_warc(records: DataFrame, path: str, least_revisit_bytes: int = 0, compression: str = "gzip") -> None:
    """Write ``records`` (of ``read_arc``) as WARC files.

    Among records with equal payloads of at least ``least_revisit_bytes`` bytes the one with the
    largest ``number`` (then record id) is the response, and the others revisit it.
    """
    sized = records.withColumn("size", F.octet_length("payload"))
    held = (sized.filter(F.col("size") >= least_revisit_bytes).groupBy("payload_digest")
            .agg(F.max_by(F.struct("record_id", "url", "date"), F.struct("number", "record_id")).alias("original")))
    joined = sized.join(held, "payload_digest", "left")
    revisit = (F.col("size") >= least_revisit_bytes) & (F.col("original.record_id") != F.col("record_id"))
    end = "\r\n"

    def header(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(end))

    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    lines = F.concat(
        F.lit(f"WARC/1.1{end}"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), header("WARC-Date", F.col("date")),
        header("WARC-Target-URI", F.col("url")), header("WARC-IP-Address", F.col("ip")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        header("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.when(revisit, F.col("head_digest")).otherwise(F.col("block_digest")))),
        F.when(F.col("truncated"), F.lit(f"WARC-Truncated: length{end}")).otherwise(F.lit("")),
        F.when(revisit, F.concat(header("WARC-Profile", F.lit(REVISIT_PROFILE)), header("WARC-Refers-To", F.concat(F.lit("<"), "original.record_id", F.lit(">"))),
                                 header("WARC-Refers-To-Target-URI", F.col("original.url")), header("WARC-Refers-To-Date", F.col("original.date")))).otherwise(F.lit("")),
        header("Content-Type", F.lit("application/http; msgtype=response")), header("Content-Length", F.octet_length(block).cast("string")), F.lit(end))
    # Two line ends close a WARC record, which is what the text writer puts after each value.
    record = F.concat(lines.cast("binary"), block).cast("string").alias("value")
    joined.select(record).write.option("lineSep", end * 2).option("compression", compression).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of one WARC file."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


_WARC_TYPES = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to_id", pa.string()), ("number", pa.int64()), ("url", pa.string()),
                         ("date", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("intact", pa.bool_())])


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for content in batch.column(0):
                for headers, block in warc_records(content.as_py()):
                    head, payload = split_http(block)
                    revisit = headers["warc-type"] == "revisit"
                    yield {"record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"], "refers_to_id": headers.get("warc-refers-to", "").strip("<>") or None,
                           "number": _header_number(head), "url": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
                           "payload_digest": headers["warc-payload-digest"].partition(":")[2] if revisit else base32_sha1(payload),
                           "payload_bytes": None if revisit else len(payload), "intact": headers.get("warc-block-digest") == f"sha1:{base32_sha1(block)}"}
    return _in_batches(rows(), _WARC_TYPES)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``, without payloads.

    ``payload_digest`` and ``payload_bytes`` are those of the full payload: of a response computed from
    what the file holds, of a revisit taken from the response that it refers to. ``refers_to`` is
    that response's ``number``; ``intact`` tells whether the block matches its digest.
    """
    ship_library(spark)
    rows = stored(spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        _read_back, "record_id string, record_type string, refers_to_id string, number long, url string, date string, payload_digest string, payload_bytes long, intact boolean"), "warc-index")
    originals = rows.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("number").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"))
    return (rows.join(originals, "refers_to_id", "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes"))
