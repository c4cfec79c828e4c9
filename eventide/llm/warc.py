"""WARC archives as a Spark data source, read and written in parallel.

``spark.read.format("warc")`` plans one partition per file (small files share
one), takes over predicates on the record type and other headers, parses each
record's headers first and seeks past payloads that nobody wants.
``df.write.format("warc")`` writes one file per task; files appear under their
final names only when the whole write commits, so retried tasks leave nothing.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from eventide.llm.components import stored

SCHEMA = "record_id string, record_type string, target_uri string, warc_date string, payload_digest string, refers_to string, payload_bytes long, payload binary"
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_ARROW = pa.schema([*((k, pa.string()) for k in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SHARED_FILES_BYTES = 64 << 20
BATCH_BYTES = 8 << 20


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


@dataclass
class Files(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    """The temporary file a task has written."""

    path: str


def _clean(value: str) -> str:
    """A header value without line breaks and other controls, which would end the header."""
    return re.sub("[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(row: dict) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP headers only."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", *(f"{name}: {_clean(row[key])}" for key, name in HEADERS.items() if row.get(key) is not None)]
    lines += [f"WARC-Profile: {_REVISIT}"] * revisit
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _header_block(source) -> dict[str, str] | None:
    """The next headers of a WARC record or HTTP message, by lower-case name; None at the end."""
    line = source.readline()
    while line in (b"\r\n", b"\n"):
        line = source.readline()
    if not line:
        return None
    found = {}
    while (line := source.readline().rstrip(b"\r\n")) != b"":
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(source, wanted: dict[str, set], payloads: bool) -> Iterator[dict]:
    """Records of one open archive whose headers pass ``wanted``; others are skipped unread."""
    while (head := _header_block(source)) is not None:
        length = int(head.get("content-length", 0))
        end = source.tell() + length
        row = {key: head.get(name.lower()) for key, name in HEADERS.items()}
        if all(row[key] in values for key, values in wanted.items()):
            row["payload_bytes"], row["payload"] = length, None
            if head.get("content-type", "").startswith("application/http"):
                http = _header_block(source) or {}
                row["payload_bytes"] = int(http.get("content-length", end - source.tell()))
            if payloads and row["record_type"] != "revisit":
                row["payload"] = source.read(end - source.tell())
            yield row
        source.seek(end)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.payloads = options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                key = f.attribute[0]
                self.wanted[key] = self.wanted.get(key, values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        storage, path = _storage(self.path)
        info = storage.get_file_info(path)
        found = [info] if info.is_file else storage.get_file_info(fs.FileSelector(path, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and re.search(r"(^|/)[^_./][^/]*\.warc(\.gz)?$", f.path))
        parts: list[Files] = []
        room = 0
        for name, size in files:
            if not parts or size > room:
                parts.append(Files([]))
                room = SHARED_FILES_BYTES
            parts[-1].paths.append(name)
            room -= size
        return parts or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        storage, _ = _storage(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with storage.open_input_file(path) as raw:
                source = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 16)
                for row in read_records(source, self.wanted, self.payloads):
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.suffix = ".warc.gz" if options.get("compression", "none") == "gzip" else ".warc"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        storage, path = _storage(self.path)
        storage.create_dir(path, recursive=True)
        target = f"{path}/_{uuid.uuid4().hex}{self.suffix}"
        with storage.open_output_stream(target, compression=None) as out:
            for batch in iterator:
                for k in range(batch.num_rows):
                    record = record_bytes(batch.slice(k, 1).to_pylist()[0])
                    out.write(gzip.compress(record, 1) if self.suffix.endswith("gz") else record)
        return Written(target)

    def commit(self, messages: list[Written | None]) -> None:
        storage, _ = _storage(self.path)
        for message in filter(None, messages):
            folder, _, name = message.path.rpartition("/")
            storage.move(message.path, f"{folder}/part-{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        storage, _ = _storage(self.path)
        for message in filter(None, messages):
            storage.delete_file(message.path)


class WarcDataSource(DataSource):
    """Options: ``path``; for reading ``payload`` (false leaves payloads undecoded); for writing ``compression`` (none or gzip)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added: use mode('append')")
        return WarcWriter(dict(self.options))


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session and let it take over predicates."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def base32_sha1(data: Column) -> Column:
    """SHA-1 as 32 upper-case base-32 characters, the form of WARC digests."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> None:
    """Write one record per page into the archive folder ``path``.

    Of pages with equal payloads of ``least_bytes`` and more, the one with the
    largest id is a response and the others are revisits of it; all other pages
    are responses.  A null payload is empty, a null url is left out, and a page
    without an id is always a response without a record id.  Only digests that
    occur twice are joined back, so payloads are not shuffled for a few copies.
    """
    register_warc(pages.sparkSession)
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    large = (F.octet_length("payload") >= least_bytes) & F.col("id").isNotNull()
    # Stored first, so that the join below knows its size and leaves the payloads in place while it is small.
    copied = stored(rows.filter(large).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1"), "page-copies")
    joined = rows.join(copied.select(F.col("digest").alias("copied"), "first"), (F.col("digest") == F.col("copied")) & large, "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c), F.lit(">"))
    joined.select(
        name("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("warc_date"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(revisit, name("first")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    ).write.format("warc").mode("append").save(path)


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """What an archive of pages holds: a row per record, digests taken from the stored payloads.

    A revisit stores no payload; its size and digest come from its headers.
    """
    register_warc(spark)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = spark.read.format("warc").load(path).filter(F.col("record_type").isin("response", "revisit"))
    return records.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
