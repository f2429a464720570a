"""WARC archives: a deterministic, sharded writer and a reader.

Records are sorted into shards by id range. A shard's records go to gzip files that roll over at
a compressed size, one gzip member per record, with headers and digests made anew. Each file is
written under a temporary name and renamed when complete, and a manifest lists the files that
count; what a lost attempt leaves behind is in no manifest. The same input gives the same files.
"""

from __future__ import annotations

import base64
import contextlib
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.session import new_run_dir
from starledger.sources.tables import read_table, write_table

#: Compressed size at which a file is closed, and payload bytes that a shard covers about.
FILE_BYTES, SHARD_BYTES = 1 << 30, 1 << 30

#: Ids are counted in this many equal ranges to cut shards; small archives get up to LEAST_SHARDS.
ID_RANGES, LEAST_SHARDS = 4_096, 48

#: Time of capture in the headers where the pages have none.
CAPTURED_AT = "2027-01-01T00:00:00Z"

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes | None, payload_bytes: int, payload_digest: str,
                  refers_to: int | None, captured_at: str = CAPTURED_AT) -> bytes:
    """One record: a response with its payload, or a revisit that names the response with the same one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + (payload or b"") if refers_to is None else http
    name = "" if page_id is None else page_id
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "") or f"urn:page:{name}",
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


class _ArchiveFile:
    """A file that appears under its name only once it is complete."""

    def __init__(self, root: str, name: str):
        self._fs, folder = fs.FileSystem.from_uri(root)
        self.name, self.records, self.size = name, 0, 0
        self._path, self._temporary = f"{folder}/{name}", f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
        self._out = self._fs.open_output_stream(self._temporary, compression=None)

    def add(self, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        self._out.write(member)
        self.records, self.size = self.records + 1, self.size + len(member)

    def commit(self) -> None:
        self._out.close()
        try:
            self._fs.move(self._temporary, self._path)
        except OSError:
            # Another attempt of this task has put the same file there.
            if self._fs.get_file_info(self._path).size != self.size:
                raise
            self._fs.delete_file(self._temporary)

    def abandon(self) -> None:
        with contextlib.suppress(OSError):
            self._out.close()
            self._fs.delete_file(self._temporary)


def _shard_of_ranges(pages: DataFrame) -> tuple[Column, DataFrame, int]:
    """Cut the ids into consecutive shards of about equal payload.

    Returns a row's id range, the shard of each range (``_range``, ``_shard``) and the number of
    shards. The driver gets one count per range, at most ID_RANGES of them. Rows without an id are
    in the first range.
    """
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // ID_RANGES))
    place = F.coalesce(F.floor((F.col("page_id") - F.lit(low or 0)) / width), F.lit(0)).cast("int")
    sizes = dict(pages.groupBy(place.alias("r")).agg(F.sum(F.col("payload_bytes") + 500)).collect())
    total = sum(sizes.values())
    count = max(total // SHARD_BYTES, min(LEAST_SHARDS, total >> 20), 1)
    order = sorted(sizes)
    ends = np.cumsum([sizes[r] for r in order])
    shard = ((ends - 1) * count // max(total, 1)).tolist()
    return place, pages.sparkSession.createDataFrame(list(zip(order, shard, strict=True)), "_range int, _shard int"), count


def write_archives(pages: DataFrame, root: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   file_bytes: int = FILE_BYTES, captured_at: str = CAPTURED_AT) -> DataFrame:
    """Write one record per page under ``root`` and return the manifest (file, shard, records, bytes).

    Of pages with equal payloads the one with the largest id is stored in full; the others are
    revisits of it without a payload. A null html is an empty payload. Rows that
    repeat that largest id are all stored in full, as are pages without an id if none has one.
    ``root`` must be a new folder that all executors reach. Beside the archives it holds their
    manifest and an index of each page's payload size and hashes.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    # SHA-1 can be made to collide, so a hash of another kind stands beside it.
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("bigint"), "sha1": F.unhex(F.sha1("payload")), "check": F.xxhash64("payload")})
    index = write_table(rows.select("page_id", "payload_bytes", "sha1", "check"), f"{root}/index")
    place, ranges, shards = _shard_of_ranges(index)

    # Only ids and hashes meet to find equal payloads. What comes of it travels as a note that
    # sorts right before its page's record, so that a payload is moved once.
    content = ["sha1", "check"]
    stored = index.groupBy(*content).agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    notes = index.join(stored, content).filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    rows = rows.withColumn("is_record", F.lit(True)).unionByName(
        notes.select("page_id", *content, "refers_to", F.lit(False).alias("is_record")), allowMissingColumns=True)
    rows = rows.withColumn("_range", place).join(F.broadcast(ranges), "_range")
    rows = rows.select("_shard", "page_id", *content, "is_record", "url", "payload", "payload_bytes", "refers_to")
    rows = rows.repartitionById(shards, "_shard").sortWithinPartitions("_shard", "page_id", *content, "is_record", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, part, out, done, noted = None, 0, None, [], None
        try:
            for batch in batches:
                for i in range(batch.num_rows):
                    at, page_id, sha1, check, is_record = (c[i].as_py() for c in batch.columns[:5])
                    if not is_record:
                        noted = page_id, sha1, check, batch.column(8)[i].as_py()
                        continue
                    refers_to = noted[3] if noted and noted[:3] == (page_id, sha1, check) else None
                    url, size = batch.column(5)[i].as_py(), batch.column(7)[i].as_py()
                    payload = batch.column(6)[i].as_py() if refers_to is None else None
                    if out and (at != shard or out.size >= file_bytes):
                        out.commit()
                        done.append((out.name, shard, out.records, out.size))
                        part, out = part + 1, None
                    if at != shard:
                        shard, part = at, 0
                    out = out or _ArchiveFile(root, f"pages-{shard:06d}-{part:05d}.warc.gz")
                    out.add(format_record(page_id, url, payload, size, base64.b32encode(sha1).decode(), refers_to, captured_at))
            if out:
                out.commit()
                done.append((out.name, shard, out.records, out.size))
                out = None
        finally:
            if out:
                out.abandon()
        columns = list(zip(*done, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
            ["file", "shard", "records", "bytes"])

    fs_root, folder = fs.FileSystem.from_uri(root)
    fs_root.create_dir(folder)
    manifest = f"{root}/manifest"
    rows.mapInArrow(write, "file string, shard int, records bigint, bytes bigint").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def _members(source: pa.NativeFile) -> Iterator[bytes]:
    """The gzip members of a file, one at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := source.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("an archive ends inside a record")


def parse_record(record: bytes) -> dict:
    """A record's page, type, payload with size and digest, and the page that it refers to."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    stored = headers["WARC-Type"] == "response"
    if f"sha1:{_sha1(block)}" != headers["WARC-Block-Digest"] or stored and (len(payload) != size or _sha1(payload) != digest):
        raise ValueError(f"a record is damaged: {headers['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        found = re.search(r"urn:page:(-?\d+)", headers.get(name, ""))
        return int(found[1]) if found else None

    return {"page_id": page("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "payload": payload if stored else None, "payload_bytes": size,
            "payload_digest": digest, "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def read_archives(manifest: DataFrame, root: str, with_payload: bool = True) -> DataFrame:
    """The records of all files that the manifest lists, each checked against its digests."""
    schema = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    fields = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(found: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[f] for r in found], t) for f, t in zip(fields, types, strict=True)], fields)

        files, folder = fs.FileSystem.from_uri(root)
        for batch in batches:
            for name, records in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found, count, size = [], 0, 0
                with files.open_input_stream(f"{folder}/{name}", compression=None) as source:
                    for member in _members(source):
                        record = parse_record(member)
                        if not with_payload:
                            record["payload"] = None
                        found.append(record)
                        count, size = count + 1, size + len(record["payload"] or b"") + 200
                        if size >= 4 << 20:
                            yield batch_of(found)
                            found, size = [], 0
                if count != records:
                    raise ValueError(f"{name} has {count} records, its manifest {records}")
                yield batch_of(found)

    # A given number of partitions, since Spark would merge so few rows into one task.
    return manifest.select("file", "records").repartition(max(1, manifest.count()), "file").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, read them back, and report each record without its payload."""
    root = f"{new_run_dir(spark, 'archives')}/warc"
    manifest = write_archives(read_table(spark, folder, "pages"), root)
    return read_archives(manifest, root, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
