"""WARC archives as a Spark data source, read headers first.

Writing gives one gzip member for each record, with its length in the member's header (the
`sl` field), and a manifest of the files of finished tasks.  Reading plans whole files into
partitions, unpacks only the start of a record to see its headers, and steps over records
that the pushed-down filters on headers rule out without inflating their payload.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
                                    StringStartsWith, WriterCommitMessage)

from shelfcast.llm.stages import stage_path, write_stage

SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
DATE = "2000-01-01T00:00:00Z"
MANIFEST = "_files-"
PARTITION_BYTES = 128 << 20
_BLOCK = 4 << 20
_HEAD = 4096
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def encode_record(record: dict[str, str | None], payload: bytes) -> bytes:
    """One response or revisit record as a gzip member that tells its own length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = record["record_type"] == "revisit"
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Date: {DATE}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    lines += [f"WARC-Profile: {_REVISIT}"] if revisit else []
    for column, name in HEADERS.items():
        if record[column] is not None:
            lines.append(f"{name}: " + "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode()) for c in record[column]))
    raw = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(raw) + packer.flush() + struct.pack("<II", zlib.crc32(raw), len(raw) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, len(body) + 24, len(raw) & 0xFFFFFFFF) + body


@dataclass
class Written(WriterCommitMessage):
    file: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                columns = {c: batch.column(c).to_pylist() for c in (*HEADERS, "payload")}
                for i in range(batch.num_rows):
                    record, payload = {c: columns[c][i] for c in HEADERS}, columns["payload"][i] or b""
                    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    out.write(encode_record(record | {"payload_digest": digest}, payload))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}") as out:
            out.write(json.dumps([m.file for m in messages if m]).encode())


@dataclass
class Files(InputPartition):
    paths: list[str]


class _Window:
    """Bytes of a file at any place, through one buffered block."""

    def __init__(self, file):
        self.file, self.size, self.at, self.block = file, file.size(), 0, b""

    def get(self, at: int, n: int) -> bytes:
        if at < self.at or at + n > self.at + len(self.block):
            self.at, self.block = at, self.file.read_at(min(max(n, _BLOCK), self.size - at), at)
        return self.block[at - self.at : at - self.at + n]


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record(head: dict[str, str], block: bytes | None) -> tuple:
    values = [head.get(h) for h in HEADERS.values()]
    values[-1] = values[-1] and values[-1].removeprefix("sha1:")
    if block is None:
        return (*values, None, None)
    http, found, payload = block.partition(b"\r\n\r\n") if "application/http" in head.get("content-type", "") else (b"", b"", block)
    length = _headers(http).get("content-length") if found else None
    return (*values, int(length) if length and length.isdigit() else len(payload), None if head.get("warc-type") == "revisit" else payload)


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path, self.tests = path, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = HEADERS.get(f.attribute[0]) if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) else None
            if name is None or name == "warc-payload-digest":
                yield f
            else:
                self.tests.append((name, type(f).__name__, getattr(f, "value", None)))

    def _wanted(self, head: dict[str, str]) -> bool:
        tests = {"EqualTo": lambda a, b: a == b, "In": lambda a, b: a in b, "IsNotNull": lambda a, b: True, "StringStartsWith": lambda a, b: a.startswith(b)}
        return all(head.get(name) is not None and tests[kind](head[name], value) for name, kind, value in self.tests)

    def partitions(self) -> list[Files]:
        system, folder = _open(self.path)
        found = system.get_file_info(fs.FileSelector(folder))
        listed = [json.loads(system.open_input_stream(i.path).read()) for i in found if i.base_name.startswith(MANIFEST)]
        known = {name for names in listed for name in names}
        groups, room = [], 0
        for info in sorted(found, key=lambda i: -(i.size or 0)):
            if info.base_name in known or not listed and info.base_name.endswith((".warc", ".warc.gz")):
                if room < info.size or not groups:
                    groups, room = [*groups, Files([])], PARTITION_BYTES
                groups[-1].paths.append(info.path)
                room -= info.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        system = _open(self.path)[0]
        for path in partition.paths:
            with system.open_input_file(path) as file:
                yield from self._records(_Window(file), path.endswith(".gz"))

    def _records(self, window: _Window, packed: bool) -> Iterator[tuple]:
        at = 0
        while at < window.size:
            start = window.get(at, min(_HEAD, window.size - at))
            own = packed and start[3] == 4 and start[12:14] == b"sl"
            size = struct.unpack("<I", start[16:20])[0] if own else 0
            unpacker = zlib.decompressobj(31)
            text, read = (unpacker.decompress(start, _HEAD), len(start)) if packed else (start, len(start))
            while b"\r\n\r\n" not in text and at + read < window.size:
                more = window.get(at + read, min(_HEAD, window.size - at - read))
                text, read = text + (unpacker.decompress(unpacker.unconsumed_tail + more) if packed else more), read + len(more)
            lines, _, block = text.partition(b"\r\n\r\n")
            head = _headers(lines.lstrip())
            length, wanted = int(head.get("content-length", 0)), self._wanted(head)
            if not packed:
                begin = at + len(lines) + 4
                if wanted:
                    yield _record(head, window.get(begin, length))
                at = begin + length + 4
                continue
            if own:
                if wanted:
                    raw = zlib.decompress(window.get(at, size), 31)
                    yield _record(head, raw[len(lines) + 4 :][:length])
                at += size
                continue
            block += unpacker.decompress(unpacker.unconsumed_tail)
            while not unpacker.eof and at + read < window.size:  # without a length, only inflating finds the end
                more = window.get(at + read, min(_BLOCK, window.size - at - read))
                block, read = block + unpacker.decompress(more), read + len(more)
            if wanted:
                yield _record(head, block[:length])
            at += read - len(unpacker.unused_data)


class WarcSource(DataSource):
    """`spark.read.format("warc").load(folder)` and `df.write.format("warc").save(folder)`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder.  Turns on filter push-down for Python sources in this session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(path)


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Archive pages (page_id, url, html): payloads of at least `least_bytes` are stored once.

    The page with the smallest id keeps the payload as a response, later ones revisit it.
    Null html is an empty payload, a null url leaves the header out, and rows that share
    the smallest id are all responses.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = write_stage(stored.where("n > 1").drop("n"), "repeated-payloads")
    page = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    records = rows.join(repeated, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), page(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"), F.when(again, page(F.col("first"))).alias("refers_to"), F.lit(None).cast("string").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), "payload")
    pages.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back."""
    path = stage_path(spark, "archives")
    write_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_warc(spark, path).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                         number("refers_to").alias("refers_to"))
