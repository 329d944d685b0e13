"""Conversion of legacy ARC archives to WARC.

An ARC file begins with a version record; version 1 headers have five
fields, version 2 headers ten, and both end with the record's length in
bytes. Each record becomes a WARC response with a record id made from its
place, its capture time and digests. A record whose payload an earlier
record has too becomes a revisit of that one, without the payload.

Archives are read whole, one file per row, as neither format can be split.
WARC files are written by Spark's text writer, whose line end is the last
line end of a record, so a folder is complete or absent as for any table.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.links import shared_keys
from ledgerflow.sources.tables import write_table

#: Fields of a record's header line by the version in the file's first record.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
_BATCH_BYTES = 8 << 20
_RECORDS = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the name space of URLs


def _plain(content: bytes) -> bytes:
    """A file's bytes; gzip members, one or many, are unpacked."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts) if parts else content


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP message, with its blank line, and its payload. A
    block that is no HTTP message is all payload."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end], block[end:]) if end >= 4 else (b"", block)


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, header fields and block of each record after the version record.

    A header that does not have its version's fields, or a block that ends
    early, raises ValueError: what follows could not be told from payload.
    """
    data, at, fields = _plain(content), 0, None
    while True:
        while data[at : at + 1] == b"\n":
            at += 1
        if at >= len(data):
            return
        end = data.find(b"\n", at)
        line = data[at:end].decode("utf-8", "surrogateescape")
        length = line.rpartition(" ")[2]
        if end < 0 or not length.isdigit() or end + 1 + int(length) > len(data):
            raise ValueError(f"ARC record at byte {at} is cut off or has no length")
        block = data[end + 1 : end + 1 + int(length)]
        if fields is None:
            version = int(block.split(maxsplit=1)[0])
            fields = ARC_FIELDS[version]
        else:
            values = line.rsplit(" ", len(fields) - 1)
            if len(values) != len(fields):
                raise ValueError(f"ARC record at byte {at} has {len(values)} header fields, not {len(fields)}")
            yield at, dict(zip(fields, values, strict=True)), block
        at = end + 1 + int(length)


def _record_id(path: str, place: int) -> str:
    return f"urn:uuid:{uuid.uuid5(_RECORDS, f'{path}#{place}')}"


def _time(date: str) -> str:
    """A 14-digit ARC date (shorter ones: its begin) as WARC writes it."""
    d = (date if date.isdigit() else "").ljust(14, "x")[:14]
    parts = [p if p.isdigit() else other for p, other in zip((d[:4], d[4:6], d[6:8], d[8:10], d[10:12], d[12:]), ("1970", "01", "01", "00", "00", "00"), strict=True)]
    return "{}-{}-{}T{}:{}:{}Z".format(*parts)


def arc_records(spark: SparkSession, arc_path: str) -> DataFrame:
    """What tells records apart: path, record_id, url, date, http_head,
    payload_digest and payload_bytes; the payloads stay in the archive."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                for place, header, block in parse_arc(content):
                    head, payload = split_http(block)
                    rows.append((path, _record_id(path, place), header["url"], header["date"], head.decode("latin-1"), payload_digest(payload), len(payload)))
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

    names = ["path", "record_id", "url", "date", "http_head", "payload_digest", "payload_bytes"]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
    files = spark.read.format("binaryFile").load(arc_path).select("path", "content")
    return files.mapInArrow(parse, "path string, record_id string, url string, date string, http_head string, payload_digest string, payload_bytes long")


def _warc_record(kind: str, record_id: str, time: str, block: bytes, fields: dict[str, str]) -> bytes:
    """A record without its last line end."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": time, **fields, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogateescape") + b"\r\n" + block + b"\r\n"


def _converted(path: str, content: bytes, revisits: dict[str, dict[str, str]]) -> Iterator[bytes]:
    """The WARC records of an ARC file, each without its last line end.
    ``revisits`` has the earlier record for each record id that has one."""
    about = f"format: WARC File Format 1.1\r\nconvertedFrom: {path}\r\n".encode()
    yield _warc_record("warcinfo", _record_id(path, -1), _time(""), about, {"Content-Type": "application/warc-fields"})
    for place, header, block in parse_arc(content):
        head, payload = split_http(block)
        record_id = _record_id(path, place)
        fields = {"WARC-Target-URI": header["url"], "WARC-IP-Address": header["ip"], "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
        kind = "response" if head else "resource"
        if first := revisits.get(record_id):
            kind, block = "revisit", head
            fields |= {
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": f"<{first['record_id']}>",
                "WARC-Refers-To-Target-URI": first["url"],
                "WARC-Refers-To-Date": _time(first["date"]),
            }
        fields["WARC-Block-Digest"] = f"sha1:{payload_digest(block)}"
        fields["Content-Type"] = "application/http;msgtype=response" if head else header["type"]
        yield _warc_record(kind, record_id, _time(header["date"]), block, fields)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, work_path: str, *, order: Column | None = None, least_bytes: int = 0) -> None:
    """Write the ARC files under ``arc_path`` as gzipped WARC files.

    Of records with equal payloads of ``least_bytes`` or more, the first by
    ``order`` (an expression over :func:`arc_records`; by default the date)
    is the response, ties going to the smaller record id; the others revisit
    it. ``warc_path`` must not exist. A file's records stay together, so each
    archive must fit a task's memory; no payload is in a shuffle unless its
    whole archive is.
    """
    value = F.struct((F.col("date") if order is None else order).alias("order"), "record_id", "url", "date").alias("value")
    records = arc_records(spark, arc_path).where(F.col("payload_bytes") >= least_bytes)
    records = write_table(records.select("path", F.col("payload_digest").alias("key"), value), f"{work_path}/records")
    again = records.join(shared_keys(records, f"{work_path}/shared"), "key").where("value.record_id <> first.record_id")
    of = F.struct(F.col("value.record_id").alias("id"), F.struct("first.record_id", "first.url", "first.date").alias("first"))
    lists = write_table(again.groupBy("path").agg(F.collect_list(of).alias("revisits")), f"{work_path}/revisits")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                path, content, revisits = (batch.column(i)[row].as_py() for i in range(3))
                known = {r["id"]: r["first"] for r in revisits or ()}
                held, size = [], 0
                for record in _converted(path, content, known):
                    held.append(record)
                    size += len(record)
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])
                        held, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])

    files = spark.read.format("binaryFile").load(arc_path).select("path", "content").join(lists, "path", "left")
    # Text is written byte for byte, so a record's bytes pass as they are.
    lines = files.mapInArrow(convert, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\r\n").option("compression", "gzip").text(warc_path)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    data, at = _plain(content), 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/", at) or end < 0:
            raise ValueError(f"no WARC record at byte {at}")
        lines = data[at:end].decode("utf-8", "surrogateescape").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        block = data[end + 4 : end + 4 + length]
        if len(block) < length:
            raise ValueError(f"WARC record at byte {at} is cut off")
        yield fields, block
        at = end + 4 + length + 4


def read_warc(spark: SparkSession, warc_path: str) -> DataFrame:
    """The captures of WARC files: record_id, record_type, target_uri, date,
    refers_to (a record id), http_head, and payload_digest and payload_bytes
    of the payload that the record itself holds. NULL where a field is not
    in the record; a revisit's digest is the one it declares."""
    fields = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date", "refers_to": "warc-refers-to"}
    schema = pa.schema([*((name, pa.string()) for name in fields), ("http_head", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for header, block in parse_warc(content.as_py()):
                    if header["warc-type"] == "warcinfo":
                        continue
                    head, payload = split_http(block)
                    row = {name: header.get(field) for name, field in fields.items()} | {"http_head": head.decode("latin-1")}
                    row["record_id"], row["refers_to"] = (v and v.strip("<>") for v in (row["record_id"], row["refers_to"]))
                    if row["record_type"] == "revisit":
                        row |= {"payload_digest": header["warc-payload-digest"].removeprefix("sha1:"), "payload_bytes": None}
                    else:
                        row |= {"payload_digest": payload_digest(payload), "payload_bytes": len(payload)}
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = ", ".join(f"{f.name} {'long' if f.name == 'payload_bytes' else 'string'}" for f in schema)
    return spark.read.format("binaryFile").load(warc_path).select("content").mapInArrow(parse, names)


def captures(warc: DataFrame, work_path: str) -> DataFrame:
    """:func:`read_warc` with ``first_head``, the HTTP head of the record a
    revisit refers to, and that record's payload size."""
    warc = write_table(warc, f"{work_path}/warc")
    firsts = warc.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("http_head").alias("first_head"), F.col("payload_bytes").alias("_bytes")
    )
    joined = warc.join(firsts, "refers_to", "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")).select(*warc.columns, "first_head")
