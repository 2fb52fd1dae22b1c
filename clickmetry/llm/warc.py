"""Web archives (WARC) as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Every record is a gzip member of its own that states its length in an "sl" extra
field. A reader therefore inflates only the first bytes of a record, tests its
headers against the pushed-down filters, and jumps over a record that it does
not need without inflating the payload. Members without that field, as other
programs write them, are read through.

A write leaves a list of its files and split points in ``_index.json``; files of failed
attempts are not on it. Folders without the list are read file by file. Files are opened with Arrow's
file systems, so paths may be local or in HDFS or an object store.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
_ARROW = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "date", "refers_to", "payload_digest")]
                   + [("payload_length", pa.int64()), ("payload", pa.binary())])
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
            "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
SPLIT_BYTES, BATCH_BYTES, HEAD_BYTES = 32 << 20, 4 << 20, 4096
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(row: dict) -> bytes:
    """One record as text and payload, before compression; a revisit holds the HTTP headers only."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    values = {key: " ".join(str(row[key]).split()) for key in _HEADERS if row[key] is not None}
    for key in ("record_id", "refers_to"):
        if key in values:
            values[key] = f"<{values[key]}>"
    if "payload_digest" in values:
        values["payload_digest"] = "sha1:" + base64.b32encode(bytes.fromhex(values["payload_digest"])).decode()
    lines = ["WARC/1.1", *(f"{_HEADERS[key]}: {value}" for key, value in values.items())]
    lines += [f"WARC-Profile: {_REVISIT}"] * (row["record_type"] == "revisit")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int = 1) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, 24 + len(body) + 8, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _headers(head: bytes) -> tuple[dict, int]:
    """A record's headers by lower-case name, and where its block begins."""
    end = head.index(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head[:end].decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, end + 4


def _fields(headers: dict) -> dict:
    row = {key: headers.get(name.lower()) for key, name in _HEADERS.items()}
    for key in ("record_id", "refers_to"):
        row[key] = row[key] and row[key].strip("<>")
    algorithm, _, digest = (row["payload_digest"] or "").partition(":")
    row["payload_digest"] = base64.b32decode(digest).hex() if algorithm == "sha1" and len(digest) == 32 else digest or None
    return row


def _wanted(row: dict, filters: list[Filter]) -> bool:
    for f in filters:
        value = row[f.attribute[0]]
        if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
            return False
        if isinstance(f, StringStartsWith) and not (value or "").startswith(f.value):
            return False
    return True


@dataclass
class Split(InputPartition):
    file: str
    start: int
    end: int


@dataclass
class Written(WriterCommitMessage):
    file: str | None
    splits: list[int]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.filters = path, payloads, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in _HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[Split]:
        files, folder = fs.FileSystem.from_uri(self.path)
        if files.get_file_info(f"{folder}/_index.json").type == fs.FileType.File:
            with files.open_input_stream(f"{folder}/_index.json") as index:
                listed = json.loads(index.read())
        else:
            found = files.get_file_info(fs.FileSelector(folder, recursive=True))
            listed = [[f.path.removeprefix(f"{folder}/"), [0, f.size]] for f in found if f.path.endswith(".warc.gz")]
        return [Split(name, a, b) for name, cuts in listed for a, b in zip(cuts, cuts[1:])]

    def _records(self, source, split: Split) -> Iterator[dict]:
        source.seek(split.start)
        held, at = b"", split.start
        while at < split.end:
            if len(held) < HEAD_BYTES:
                held += source.read(max(HEAD_BYTES, min(BATCH_BYTES, split.end - at - len(held))))
            skip = struct.unpack_from("<I", held, 16)[0] if held[3:4] == b"\x04" and held[12:14] == b"sl" else 0
            if len(held) < skip:
                held += source.read(skip - len(held))
            unpacker = zlib.decompressobj(31)
            head, rest = unpacker.decompress(held, HEAD_BYTES), unpacker.unconsumed_tail
            while b"\r\n\r\n" not in head and rest:
                head, rest = head + unpacker.decompress(rest, HEAD_BYTES), unpacker.unconsumed_tail
            headers, begin = _headers(head)
            row = _fields(headers)
            wanted = _wanted(row, self.filters)
            if not skip or wanted and (self.payloads or b"\r\n\r\n" not in head[begin:]):
                parts = [head, unpacker.decompress(rest)]
                while not unpacker.eof:
                    held = source.read(BATCH_BYTES)
                    parts.append(unpacker.decompress(held))
                head, rest = b"".join(parts), unpacker.unused_data
                at = source.tell() - len(rest)
                held = rest
            else:
                at, held = at + skip, held[skip:]
            if wanted:
                length = int(headers.get("content-length", 0))
                block = head[begin:begin + length]
                http, body = {}, 0
                full = row["record_type"] != "revisit"
                if block.startswith(b"HTTP/") and (row["record_type"] in ("response", "revisit")
                                                   or headers.get("content-type", "").startswith("application/http")):
                    http, body = _headers(block)
                row["payload_length"] = int(http["content-length"]) if "content-length" in http else length - body if full else None
                row["payload"] = block[body:] if full and self.payloads else None
                yield row

    def read(self, partition: Split | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without records
            return
        files, folder = fs.FileSystem.from_uri(self.path)
        with files.open_input_file(f"{folder}/{partition.file}") as source:
            rows, size = [], 0
            for row in self._records(source, partition):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        name, at, cuts = f"part-{uuid.uuid4().hex}.warc.gz", 0, [0]
        with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for row in range(len(batch)):
                    member = gzip_member(record_bytes(batch.slice(row, 1).to_pylist()[0]))
                    out.write(member)
                    at += len(member)
                    if at - cuts[-1] >= SPLIT_BYTES:
                        cuts.append(at)
        return Written(name, cuts + [at] * (at > cuts[-1]))

    def commit(self, messages: list[Written]) -> None:
        files, folder = fs.FileSystem.from_uri(self.path)
        with files.open_output_stream(f"{folder}/_index.json", compression=None) as out:
            out.write(json.dumps([[m.file, m.splits] for m in messages if m]).encode())


class WarcSource(DataSource):
    """Options: ``path``, the folder as a URI; ``payloads``, "false" to read headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session, and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records with the columns of ``SCHEMA`` to a new folder."""
    register(records.sparkSession)
    records.select(*_ARROW.names).write.format("warc").mode("append").save(path)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of a folder; a revisit has the length and digest of the payload that it refers to, but no payload."""
    register(spark)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)
