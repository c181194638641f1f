"""Web archives (WARC 1.1): writing pages to them and reading them as a Spark data source.

Records are compressed one by one.  Each compressed record tells its own size
in a gzip extra field, so a reader can decompress only the first bytes, look at
the headers, and go on to the next record without touching the rest.  Archives
without that field are read too, at the cost of decompressing every record.
"""

from __future__ import annotations

import struct
import time
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from lifebook.llm.shared import output_batch
from lifebook.operators.joins import small_side
from lifebook.sources.storage import saved, scratch_path

FILE_BYTES = 256 << 20      # an archive is closed once it has grown beyond this
LEAST_REVISIT = 100         # bytes of a payload from which an equal one is not stored again
_HEAD = 4096                # compressed bytes that usually hold a record's headers
_SIZE_FIELD = b"SZ"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, "
          "http_length long, payload binary")
_HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
            "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One compressed record, with its own size in the gzip header."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}", "", ""]
    plain = "\r\n".join(lines).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS)
    packed = packer.compress(plain) + packer.flush()
    size = 10 + 2 + 12 + len(packed) + 8
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHQ", 12, _SIZE_FIELD, 8, size) + packed
            + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF))


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        system.create_dir(base)
        out, name, size, records = None, "", 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size, records = system.open_output_stream(f"{base}/{name}", compression=None), 0, 0
                payload = row["payload"].encode()  # empty for a revisit, which still tells the length
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['length']}\r\n\r\n".encode()
                again = row["record_type"] == "revisit"
                done = record({
                    "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
                    "WARC-Target-URI": quote(row["target_uri"], safe="!#$%&'()*+,/:;=?@[]~") if row["target_uri"] else None,
                    "WARC-Payload-Digest": f"sha256:{row['digest']}", "WARC-Refers-To": f"<{row['refers_to']}>" if again else None,
                    "WARC-Profile": _PROFILE if again else None, "Content-Type": "application/http;msgtype=response",
                }, http if again else http + payload)
                out.write(done)
                size, records = size + len(done), records + 1
                if size >= FILE_BYTES:
                    out.close()
                    yield output_batch({"file": ([f"{folder}/{name}"], pa.string()), "records": ([records], pa.int64())})
                    out = None
        if out is not None:
            out.close()
            yield output_batch({"file": ([f"{folder}/{name}"], pa.string()), "records": ([records], pa.int64())})
    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (record_id, target_uri, payload text) as archives under ``folder``: their file and number of records.

    Of pages with equal payloads of at least LEAST_REVISIT bytes the one with
    the smallest record_id is stored; the others, repeated rows included, revisit
    it, without a payload.  A repeated page gets a record id of its own.
    A null payload counts as empty, and a page without record_id is stored
    under a name made of its digest.  A task that runs twice leaves a file
    that the result does not name.
    """
    text = F.coalesce("payload", F.lit(""))
    rows = pages.select("record_id", "target_uri", text.alias("payload"), F.sha2(text.cast("binary"), 256).alias("digest"),
                        F.monotonically_increasing_id().alias("row"))  # tells repeated pages apart
    named = F.when(F.col("record_id").isNotNull(), F.struct("record_id", "row"))
    first = (rows.filter(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
             .agg(F.min(named).alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null")
             .select(F.col("digest").alias("same"), "first"))
    again = F.col("first").isNotNull() & (F.col("row") != F.col("first.row"))
    repeated = small_side(rows.groupBy(F.col("record_id").alias("id")).agg(F.min("row").alias("original"), F.count("*").alias("n"))
                          .filter("n > 1 and id is not null"))
    copy = F.when(F.col("row") > F.col("original"), F.concat(F.lit(":"), "row")).otherwise("")
    typed = rows.join(first, F.col("digest") == F.col("same"), "left").join(repeated, F.col("record_id") == F.col("id"), "left").select(
        F.coalesce(F.concat(F.lit("urn:page:"), "record_id", copy), F.concat_ws(":", F.lit("urn:sha256"), "digest", "row")).alias("record_id"),
        "target_uri", F.octet_length("payload").alias("length"), F.when(again, "").otherwise(F.col("payload")).alias("payload"), "digest",
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit("urn:page:"), "first.record_id").alias("refers_to"))
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    return saved(typed.mapInArrow(_writer(folder, date), "file string, records long"), "archives")


class _Member:
    """One compressed record of an open archive, decompressed as far as asked for."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.size = file, at, 0
        file.seek(at)
        self.head = file.read(_HEAD)
        if self.head[:3] != b"\x1f\x8b\x08":
            raise ValueError(f"no gzip record at byte {at}")
        if len(self.head) >= 24 and self.head[3] & 4 and self.head[12:14] == _SIZE_FIELD:
            self.size = struct.unpack("<Q", self.head[16:24])[0]
        self.unpacker = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self.read = len(self.head)
        self.plain = bytearray(self.unpacker.decompress(self.head))

    def more(self) -> bool:
        """Decompress the next stretch; False at the end of the record."""
        if self.unpacker.eof:
            return False
        self.file.seek(self.at + self.read)
        data = self.file.read(1 << 20)
        if not data:
            raise ValueError(f"the record at byte {self.at} is cut off")
        self.read += len(data)
        self.plain += self.unpacker.decompress(data)
        return True

    def headers(self) -> tuple[dict[str, str], int]:
        """The record's headers, names in lower case, and where its block begins."""
        while (end := self.plain.find(b"\r\n\r\n")) < 0 and self.more():
            pass
        lines = bytes(self.plain[:end]).decode("utf-8", "replace").split("\r\n")[1:]
        return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, end + 4

    def next(self) -> int:
        """Where the next record begins."""
        if self.size:
            return self.at + self.size
        while self.more():
            pass
        return self.at + self.read - len(self.unpacker.unused_data)


class ArchiveReader(DataSourceReader):
    """Reads archives file by file and skips the records that pushed-down filters exclude."""

    def __init__(self, options: dict[str, str]):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() != "false"
        self.files = set(options["files"].split(",")) if "files" in options else None
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality with constants on the columns that WARC headers fill."""
        for one in filters:
            name = one.attribute[0] if isinstance(one, (EqualTo, In)) and len(one.attribute) == 1 else None
            if name in _HEADERS:
                values = {one.value} if isinstance(one, EqualTo) else set(one.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        system, base = _open(self.path)
        found = [system.get_file_info(base)]
        if found[0].type != fs.FileType.File:
            found = system.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
        return [InputPartition(x.path) for x in sorted(found, key=lambda x: x.path)
                if (x.path.endswith(".warc.gz") if self.files is None else x.base_name in self.files)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark's stand-in where there are no files
            return
        system, _ = _open(self.path)
        rows, held = [], 0
        with system.open_input_file(partition.value) as file:
            at, size = 0, file.size()
            while at < size:
                member = _Member(file, at)
                headers, block = member.headers()
                row = {k: headers.get(h) for k, h in _HEADERS.items()}
                for k in ("record_id", "refers_to"):
                    row[k] = row[k] and row[k].strip("<>")
                if all(row[k] in values for k, values in self.wanted.items()):
                    rows.append(row | self._block(member, headers, block))
                    held += len(rows[-1]["payload"] or b"") + 500
                at = member.next()
                if held > 8 << 20:
                    yield self._batch(rows)
                    rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _block(self, member: _Member, headers: dict[str, str], begin: int) -> dict:
        """The length that the HTTP headers state, and the payload if it is asked for and stored."""
        length, end = int(headers.get("content-length", 0)), begin
        if headers.get("content-type", "").startswith("application/http"):
            while (end := member.plain.find(b"\r\n\r\n", begin)) < 0 and member.more():
                pass
            end += 4
        stated = [x.partition(b":")[2] for x in bytes(member.plain[begin:end]).lower().split(b"\r\n") if x.startswith(b"content-length:")]
        payload = None
        if self.payload and headers.get("warc-type") != "revisit":
            while len(member.plain) < begin + length and member.more():
                pass
            payload = bytes(member.plain[end: begin + length])
        return {"http_length": int(stated[0]) if stated else begin + length - end, "payload": payload}

    @staticmethod
    def _batch(rows: list[dict]) -> pa.RecordBatch:
        kinds = [(k, pa.string()) for k in _HEADERS] + [("http_length", pa.int64()), ("payload", pa.binary())]
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))


class ArchiveSource(DataSource):
    """``spark.read.format("warc").load(folder)``: a row for each record of the archives in a folder or file.

    Option ``payload`` set to false leaves payloads null and does not
    decompress them.  Filters on header columns are applied while reading,
    which needs spark.sql.python.filterPushdown.enabled.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(dict(self.options))


def read_archives(spark: SparkSession, folder: str, payload: bool = True, files: list[str] | None = None) -> DataFrame:
    """The records of the archives in ``folder``, or only of the named files there.

    Turns on filter pushdown to Python data sources in the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    source = spark.read.format("warc").option("payload", str(payload).lower())
    return (source if files is None else source.option("files", ",".join(files))).load(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stored pages and read them back.

    Returns for each page page_id, payload_bytes and payload_digest (of the
    whole payload), record_type and refers_to (the page that holds the payload
    of a revisit).
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    target = scratch_path(spark, "warc")
    written = write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload")), target)
    # a task that ran twice leaves a file that the writer does not name: it is skipped
    files = [r.file.rsplit("/", 1)[1] for r in written.select("file").collect()]
    records = read_archives(spark, target, files=files)

    def page(column: str):
        return F.regexp_extract(column, r"^urn:page:(-?\d+)(?::\d+)?$", 1).try_cast("long")

    stored = F.col("payload").isNotNull()
    return records.select(
        page("record_id").alias("page_id"), F.when(stored, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
