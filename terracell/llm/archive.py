"""Web archives (WARC) of crawled pages: a deterministic sharded writer and a reader.

Pages are sorted by their id and cut into shards of about ``SHARD_BYTES`` of payload, at ids that follow from the sizes
of all pages, so the same pages always give the same files. One task writes a shard as a stream and starts a new file
where the last one has reached ``file_bytes`` when compressed. Headers, lengths and digests are made anew from the
payload. Of pages with equal payloads, the one with the largest id keeps it; the others become ``revisit`` records that
refer to it.

A task writes under temporary names. Its list of finished files counts only if the task is the one that Spark accepts;
those files then get their final names, and the manifest, written last, names every file of the archive. A reader opens
what the manifest names, so files of failed or repeated tasks are never read.

A missing payload counts as an empty one. Pages without an id come first; among pages with the same id and payload,
the first one keeps the payload. An empty table gives a manifest without files.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from terracell.llm.ordering import number_rows
from terracell.operators.scratch import Scratch

SHARD_BYTES = 64 << 20
FILE_BYTES = 1 << 28
BLOCK = 1024  # pages whose sizes are summed before shards are cut between them
READ_BYTES = 1 << 24  # payload handed on at once by the reader
READERS = 10_000  # tasks among which the files are dealt out
CRAWLED = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "shard long, number long, temporary string, name string, records long, bytes long"
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def digest_of(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str, copy: int = 0) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {copy}')}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, date: str, copy: int = 0,
                revisits: tuple[int | None] | None = None) -> bytes:
    """One record with its headers; ``revisits`` holds the id of the page that keeps the payload, if another does."""
    digest, page = digest_of(payload), lambda number: "" if number is None else str(number)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits else http + payload
    fields = {"WARC-Type": "revisit" if revisits else "response",
              "WARC-Record-ID": record_id(page_id, digest, copy),
              "WARC-Date": date,
              "WARC-Target-URI": "%20".join((url or "").split()),
              "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Block-Digest": f"sha1:{digest_of(block)}",
              "Page-ID": page(page_id),
              "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if revisits:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(revisits[0], digest), "Refers-To-Page-ID": page(revisits[0])}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an uncompressed archive file; a payload that doesn't match its digest or length is an error."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError("a record does not start where the one before it ends")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.decode().rpartition("Content-Length:")[2])
        digest, whole = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
        if stream.read(4) != b"\r\n\r\n" or (whole and (len(payload), digest_of(payload)) != (size, digest)):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield {"page_id": int(fields["Page-ID"]) if fields["Page-ID"] else None, "url": fields["WARC-Target-URI"],
               "record_type": fields["WARC-Type"], "refers_to": int(fields["Refers-To-Page-ID"]) if fields.get("Refers-To-Page-ID") else None,
               "payload_digest": digest, "payload_bytes": size, "payload": payload if whole else None}


class ShardWriter:
    """Writes records into files of one shard each, every record compressed by itself."""

    def __init__(self, folder: str, temporary: str, file_bytes: int):
        self.store, self.folder = storage(folder)
        self.temporary, self.file_bytes, self.attempt = temporary, file_bytes, uuid.uuid4().hex
        self.out, self.file, self.done = None, None, []

    def add(self, shard: int, data: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(data) + packer.flush()
        if self.file and (self.file["shard"] != shard or self.file["bytes"] + len(packed) > self.file_bytes):
            self.close()
        if not self.file:
            number = self.done[-1]["number"] + 1 if self.done and self.done[-1]["shard"] == shard else 0
            name = f"pages-{shard:08d}-{number:05d}.warc.gz"
            self.file = {"shard": shard, "number": number, "temporary": f"{self.temporary}/{name}.{self.attempt}",
                         "name": name, "records": 0, "bytes": 0}
            self.out = self.store.open_output_stream(f"{self.folder}/{self.file['temporary']}", compression=None)
        self.out.write(packed)
        self.file["records"] += 1
        self.file["bytes"] += len(packed)

    def close(self) -> None:
        if self.file:
            self.out.close()
            self.done.append(self.file)
            self.file = None


def shard_starts(sizes: DataFrame, shard_bytes: int, scratch: Scratch) -> np.ndarray:
    """The smallest page id of every shard but the first: one number for each ``shard_bytes`` of payload."""
    blocks = (number_rows(sizes, ["page_id", "bytes"], scratch, "ordered").groupBy(F.expr(f"position div {BLOCK}").alias("block"))
              .agg(F.sum("bytes").alias("bytes"), F.min("page_id").alias("first")))
    before = F.coalesce(F.sum("bytes").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = blocks.select("first", F.floor(before / shard_bytes).alias("shard")).where("shard > 0").groupBy("shard").agg(F.min("first").alias("first"))
    return np.array(sorted({row["first"] for row in shards.collect()} - {None}), dtype=np.int64)


def write_archive(pages: DataFrame, folder: str, date: str = CRAWLED, min_revisit_bytes: int = 0,
                  shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as a new archive in ``folder``; returns its manifest.

    Pages carry no crawl time, so all records get ``date``. Payloads under ``min_revisit_bytes`` are always kept. Larger
    shards give larger files; a task needs no more memory for them.
    """
    spark, (store, root) = pages.sparkSession, storage(folder)
    scratch, temporary = Scratch(spark, "archive"), f"temporary-{uuid.uuid4().hex}"
    store.create_dir(f"{root}/{temporary}")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("key", F.unhex(F.sha2("payload", 256)))
    sizes = scratch.save(keyed.select("page_id", "key", F.octet_length("payload").cast("long").alias("bytes")), "sizes")
    repeated = scratch.save(sizes.where(F.col("bytes") >= min_revisit_bytes).groupBy("key")
                            .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"), "repeated")
    first = shard_starts(sizes.select("page_id", "bytes"), shard_bytes, scratch)
    starts = spark.sparkContext.broadcast(first)

    @F.pandas_udf("long")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.where(page_id.isna(), 0, np.searchsorted(starts.value, page_id.fillna(0).astype("int64"), "right")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, last, copy = ShardWriter(folder, temporary, file_bytes), None, 0
        for batch in batches:
            for shard, page_id, url, data, key, original, copies in zip(*batch.columns):
                page_id, data, original = page_id.as_py(), data.as_py(), original.as_py()
                copy = copy + 1 if last == (page_id, key) else 0
                last = (page_id, key)
                again = copies.is_valid and (page_id != original or copy > 0)
                writer.add(shard.as_py(), make_record(page_id, url.as_py(), data, date, copy, (original,) if again else None))
        writer.close()
        yield pa.RecordBatch.from_pylist(writer.done, schema=files)

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        for batch in batches:
            for file in batch.to_pylist():
                if store.get_file_info(f"{root}/{file['temporary']}").is_file:  # else an earlier attempt has moved it
                    store.move(f"{root}/{file['temporary']}", f"{root}/{file['name']}")
            yield batch

    files = pa.schema([(name, pa.string() if name in ("temporary", "name") else pa.int64())
                       for name in ("shard", "number", "temporary", "name", "records", "bytes")])
    placed = (keyed.join(repeated, "key", "left").select(shard_of("page_id").alias("shard"), "page_id", "url", "payload", "key", "original", "copies")
              .repartitionById(len(first) + 1, F.col("shard").cast("int")).sortWithinPartitions("shard", "page_id", "key", "url"))
    written = scratch.save(placed.mapInArrow(write, FILES), "written")
    written.mapInArrow(publish, FILES).drop("temporary").write.json(f"{folder}/manifest")
    store.delete_dir(f"{root}/{temporary}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of an archive with their numbers of records and compressed sizes."""
    return spark.read.schema("shard long, number long, name string, records long, bytes long").json(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive, with the payload where the record holds it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{root}/{name}", compression=None) as packed, gzip.open(packed) as stream:
                held, size = [], 0
                for record in read_records(stream):
                    held.append(record)
                    size += len(record["payload"] or b"") + 200
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema=RECORDS)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=RECORDS)

    files = read_manifest(spark, folder).select("name")
    return files.repartition(max(1, min(files.count(), READERS))).mapInArrow(read, from_arrow_schema(RECORDS))


def restore_pages(records: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``html`` of every record; revisits take the payload of the page they refer to."""
    kept = records.where("record_type = 'response'").select(F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest"),
                                                            F.col("payload").alias("_payload"))
    whole = records.where("record_type = 'response'").select("page_id", "url", "payload")
    again = (records.where("record_type = 'revisit'")
             .join(kept, F.col("refers_to").eqNullSafe(F.col("_page")) & (F.col("payload_digest") == F.col("_digest")), "left")
             .select("page_id", "url", F.col("_payload").alias("payload")))
    return whole.unionByName(again).select("page_id", "url", F.decode("payload", "UTF-8").alias("html"))
