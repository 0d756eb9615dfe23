"""Web archives: writing WARC files and reading them back, damaged or not.

The writer makes one gzip member per record, so that a reader can start at any
record. Payloads that occur again are written once as a response; the others
become revisit records that refer to it.

The reader checks every record. After a failed check it searches for the next
place where a valid record begins (a gzip member, or a version line in plain
files), goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from io import BytesIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources import table_path, work_dir

VERSION = b"WARC/1.1\r\n"
KNOWN_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
GZIP_MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Bytes read from an archive at a time.
CHUNK = 1 << 20

#: Payload bytes that a batch of results holds, about.
BATCH_BYTES = 8 << 20

PAGE_URN = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in bare upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page: object, uri: str, date: str, payload: bytes, refers_to: object = None) -> bytes:
    """One WARC record: version line, header fields, block, two line ends.

    A revisit names the page it refers to and leaves the payload out; length
    and digest are of the whole payload all the same.
    """
    again = refers_to is not None
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = head if again else head + payload
    fields = {"WARC-Type": "revisit" if again else "response", "WARC-Record-ID": f"<{PAGE_URN}{page}>", "WARC-Date": date}
    if uri:
        fields["WARC-Target-URI"] = "%20".join(uri.split())
    fields |= {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Payload-Length": len(payload)}
    if again:
        fields |= {"WARC-Refers-To": f"<{PAGE_URN}{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"WARC-Block-Digest": f"sha1:{payload_digest(block)}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(data) + packer.flush()


class _Window:
    """The part of a stream that is being looked at, read as it is asked for."""

    def __init__(self, stream):
        self.stream, self.base, self.at, self.data = stream, 0, 0, b""

    def more(self) -> bool:
        got = self.stream.read(CHUNK)
        if got:
            self.base, self.data, self.at = self.base + self.at, self.data[self.at :] + got, 0
        return bool(got)

    def has(self, n: int) -> bool:
        while len(self.data) - self.at < n:
            if not self.more():
                return False
        return True

    def search(self, marks: tuple[bytes, ...]) -> bool:
        """Go to the next of these byte strings after the current byte, or to the end."""
        self.at += 1
        while True:
            found = [i for mark in marks if (i := self.data.find(mark, self.at)) >= 0]
            if found:
                self.at = min(found)
                return True
            self.at = max(self.at, len(self.data) - max(map(len, marks)) + 1)
            if not self.more():
                self.at = len(self.data)
                return False


def parse_record(window: _Window) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and length of the record the window stands at.

    Raises ``ValueError`` where there is no whole, sound record.
    """
    window.has(len(VERSION))
    if not window.data.startswith(KNOWN_VERSIONS, window.at):
        raise ValueError("no version line")
    seen = 0
    while (end := window.data.find(b"\r\n\r\n", window.at + seen)) < 0:
        seen = max(len(window.data) - window.at - 3, 0)
        if not window.more():
            raise ValueError("no end of the header")
    head = end + 4 - window.at
    lines = window.data[window.at : end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no content length")
    total = head + int(length) + 4
    if not window.has(total):
        raise ValueError("the block is cut short")
    block = window.data[window.at + head : window.at + total - 4]
    if not window.data.startswith(b"\r\n\r\n", window.at + total - 4):
        raise ValueError("the block does not end where it should")
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != payload_digest(block):
        raise ValueError("the block differs from its digest")
    return fields, block, total


def _parse_member(window: _Window) -> tuple[dict[str, str], bytes, int]:
    """The same for a record in a gzip member; the length is the packed one."""
    unpacker, out, fed = zlib.decompressobj(wbits=31), [], 0
    while not unpacker.eof:
        if not window.has(fed + 1):
            raise ValueError("the member is cut short")
        part = window.data[window.at + fed : window.at + fed + CHUNK]
        out.append(unpacker.decompress(part))
        fed += len(part)
    plain = _Window(BytesIO(b"".join(out)))
    fields, block, used = parse_record(plain)
    if plain.has(used + 1):
        raise ValueError("the member holds more than a record")
    return fields, block, fed - len(unpacker.unused_data)


def salvage(stream) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | None, str | None]]:
    """Records and gaps of one archive, in order, together covering every byte.

    Yields ``(offset, length, fields, block, reason)``: a record has no
    reason, a gap has neither fields nor block.
    """
    window, gap, reason = _Window(stream), None, ""
    while window.has(1):
        at = window.base + window.at
        window.has(len(GZIP_MAGIC))
        packed = window.data.startswith(GZIP_MAGIC, window.at)
        try:
            fields, block, length = (_parse_member if packed else parse_record)(window)
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, reason = at, str(error)
            window.search((GZIP_MAGIC, *KNOWN_VERSIONS))
            continue
        if gap is not None:
            yield gap, at - gap, None, None, reason
            gap = None
        yield at, length, fields, block, None
        window.at += length
    if gap is not None:
        yield gap, window.base + window.at - gap, None, None, reason


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html", date: str = "1970-01-01T00:00:00Z", least_revisit: int = 0) -> DataFrame:
    """Write one record per row into WARC files under ``folder``.

    Of rows with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest id becomes a response and the others revisit it. Payloads
    are UTF-8 text or binary; null counts as empty. ``folder`` must be one that
    all executors share, in a store that Arrow can write to. Each task writes
    a file of its own, under a new name on every attempt; only the files of
    the attempts that succeeded are in the result ``(path, records, bytes)``,
    which is worked out once. An empty table gives no files. Ids should be
    unique, since record ids derive from them.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(uri_column).cast("string").alias("uri"), payload.alias("payload"))
    digests = rows.where(F.octet_length("payload") >= least_revisit).select("id", F.sha2("payload", 256).alias("digest"))
    responses = digests.groupBy("digest").agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(responses, "digest").where("id <> response").select(F.col("id").alias("again"), "response").distinct()
    planned = rows.join(revisits, F.col("id") == F.col("again"), "left").select("id", "uri", "payload", "response")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, records, size = f"{folder}/part-{uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for page, target, payload, response in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    store, path = FileSystem.from_uri(uri)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                packed = gzip_member(record_bytes(page, target or "", date, payload, response))
                out.write(packed)
                records, size = records + 1, size + len(packed)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [uri], "records": [records], "bytes": [size]})

    return planned.mapInArrow(write, "path string, records long, bytes long").checkpoint()


RECORD_SCHEMA = (
    "path string, offset long, length long, record_id string, record_type string, target_uri string, "
    "payload_digest string, payload_bytes long, refers_to string, payload binary, problem string"
)


def _named(value: str | None) -> str | None:
    return value.strip("<>").removeprefix(PAGE_URN) if value else None


def _read_archive(path: str) -> Iterator[tuple]:
    store, place = FileSystem.from_uri(path)
    with store.open_input_stream(place, compression=None) as stream:
        for offset, length, fields, block, problem in salvage(stream):
            if fields is None:
                yield (path, offset, length, *[None] * 7, problem)
                continue
            payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
            kind, digest, size = fields.get("warc-type"), fields.get("warc-payload-digest"), fields.get("payload-length")
            if kind != "revisit":
                found = payload_digest(payload)
                if digest and digest.startswith("sha1:") and digest[5:] != found:
                    problem = "the payload differs from its digest"
                digest, size = found, len(payload)
            else:
                digest, payload = digest and digest.removeprefix("sha1:"), None
            yield (
                path, offset, length, _named(fields.get("warc-record-id")), kind, fields.get("warc-target-uri"),
                digest, None if size is None else int(size), _named(fields.get("warc-refers-to")), payload, problem,
            )


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the archives named in the column ``path``.

    One row per record with its place in the file, ids, digest, payload length
    and payload (null for revisits, whose digest and length are those of the
    payload they refer to). Bytes that no sound record covers come as rows with
    a ``problem`` and no record: the gaps to keep for a later look. Plain and
    gzip archives are told apart by their bytes. An empty file has no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for row in _read_archive(path):
                    rows.append(row)
                    size += len(row[9] or b"") + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    arrow = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, kinds = zip(*((name, arrow[kind]) for name, kind in (x.split() for x in RECORD_SCHEMA.split(", "))), strict=True)
    # a number of its own, so that the short rows are not put together in one task
    return paths.select("path").repartition(max(paths.count(), 1)).mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it stands in the archives: written to WARC files, then read back."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    written = write_archives(pages, work_dir(spark, "warc"))
    return read_archives(written).where("record_id is not null").select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
