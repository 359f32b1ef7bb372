"""Web archives written in parallel: sorted shards, rolled files and a manifest.

Records are sorted by key and cut into shards of equal size.  Each task writes its shard to files of
its own, begins a new one when the compressed size passes a limit, and makes all headers and digests
anew from the payload.  A file is written under a temporary name and takes its final name
when it is complete; the files that count are those listed in the manifest, which Spark
commits when all tasks are done.  Names and contents depend on the rows alone, so a task that
runs twice leaves the same files.

Payloads that occur more than once are stored once; the other records refer to the first.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.operators.ordering import cumulative_sums
from featurework.session import fresh_dir, read_table

#: Compressed bytes after which a file is closed and the next one begun.
FILE_BYTES = 256 << 20
#: Payload bytes for each shard, which one task writes.
SHARD_BYTES = 32 << 20
#: Shorter payloads are always stored, as a reference would save nothing.
MIN_SHARED = 100
CAPTURED = "1970-01-01T00:00:00Z"

MANIFEST = "file string, records long, compressed_bytes long, sha256 string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")


def references(pages: DataFrame) -> DataFrame:
    """(page_id, first_id, digest) of pages whose payload, if not short, is also that of a smaller key.

    Only digests are compared, so no payload moves; one that fills much of the table is reduced to
    a row before the join.
    """
    digests = pages.where(F.octet_length("body") >= MIN_SHARED).select("page_id", F.sha2("body", 256).alias("digest"))
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return digests.join(repeated, "digest").where("page_id != first_id").select("page_id", "first_id", "digest").distinct()


def shard_starts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first key of each shard but the first, in order; they follow from keys and payload sizes alone."""
    sizes = pages.where("page_id is not null").groupBy(F.lit(0).alias("all"), "page_id").agg(F.sum(F.octet_length("body")).alias("size"))
    running = cumulative_sums(sizes, ["all"], "page_id", ["size"])
    shard = F.floor((F.col("__cum_size") - F.col("size")) / shard_bytes).alias("shard")
    starts = running.groupBy(shard).agg(F.min("page_id").alias("start")).orderBy("start").collect()
    return np.array([r["start"] for r in starts[1:]], np.int64)


def _record(page_id: int | None, url: str | None, body: bytes, first: int | None) -> bytes:
    """One WARC record; a reference has the payload's digest and length but not the payload."""
    revisit = first is not None
    block = b"" if revisit else body
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Refers-To": f"<urn:page:{first}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(body).hexdigest(),
        "WARC-Block-Digest": "sha256:" + hashlib.sha256(block).hexdigest(),
        "Payload-Length": str(len(body)),
        "Content-Type": "text/html",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _File:
    """One archive file: written under a temporary name, renamed when complete."""

    def __init__(self, folder: str, name: str) -> None:
        self.store, root = pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            pafs.LocalFileSystem(), folder)
        self.name, self.path = name, posixpath.join(root, name)
        self.temporary = f"{self.path}.{uuid.uuid4().hex}.tmp"
        self.out = self.store.open_output_stream(self.temporary, compression=None)
        self.records = self.size = 0
        self.digest = hashlib.sha256()

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, 6, mtime=0)
        self.out.write(packed)
        self.digest.update(packed)
        self.records += 1
        self.size += len(packed)

    def commit(self) -> tuple:
        self.out.close()
        self.store.move(self.temporary, self.path)
        return self.name, self.records, self.size, self.digest.hexdigest()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html",
                   file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Writes a record per row to archives in ``folder``, which must exist, and returns the manifest.

    A null body is an empty payload; a null address or key is left out of the headers.  Repeated
    rows are written once each.  A record refers to an earlier one only if its own payload is the same,
    so rows that share a key but not their text are all stored.
    """
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.encode(F.col(body), "UTF-8"), F.lit(b"")).alias("body"))
    starts = shard_starts(rows, shard_bytes)

    @F.arrow_udf("int")
    def shard(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    # A reference travels as a row of its own and stands before its page, so payloads move once.
    notes = references(rows).select("page_id", F.col("digest").alias("url"), F.lit(None).cast("binary").alias("body"), "first_id")
    rows = rows.withColumn("first_id", F.lit(None).cast("long")).unionByName(notes)
    rows = rows.repartitionById(len(starts) + 1, shard(F.coalesce("page_id", F.lit(-(1 << 63))))).sortWithinPartitions(
        "page_id", F.col("first_id").desc_nulls_last(), "url", "body")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, number, file, done = TaskContext.get().partitionId(), 0, None, []
        noted, firsts = None, {}
        for batch in batches:
            for page_id, address, payload, reference in zip(
                    batch.page_id.astype("Int64"), batch.url, batch.body, batch.first_id.astype("Int64")):
                if reference is not pd.NA:
                    if noted != page_id:
                        noted, firsts = page_id, {}
                    firsts[address] = reference
                    continue
                if file is None:
                    file = _File(folder, f"pages-{shard:06d}-{number:04d}.warc.gz")
                    number += 1
                known, payload = page_id is not pd.NA, bytes(payload)
                first = firsts.get(hashlib.sha256(payload).hexdigest()) if known and page_id == noted else None
                file.add(_record(page_id if known else None, address, payload, first))
                if file.size >= file_bytes:
                    done.append(file.commit())
                    file = None
        if file:
            done.append(file.commit())
        yield pd.DataFrame(done, columns=["file", "records", "compressed_bytes", "sha256"])

    path = f"{folder}/manifest"
    rows.mapInPandas(write, MANIFEST).write.parquet(path)
    return pages.sparkSession.read.schema(MANIFEST).parquet(path)


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut short")
        yield headers, block


def _number(reference: str | None) -> int | None:
    digits = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of all files in a manifest, one row each; a block that fails its digest is an error.

    The payload of a reference is null; its length and digest are those of the record it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            pafs.LocalFileSystem(), folder)
        for name in (name for batch in batches for name in batch.file):
            rows, size = [], 0
            with store.open_input_stream(posixpath.join(root, name), compression=None) as packed:
                for headers, block in read_records(io.BufferedReader(gzip.GzipFile(fileobj=packed))):
                    if "sha256:" + hashlib.sha256(block).hexdigest() != headers["WARC-Block-Digest"]:
                        raise ValueError(f"{name}: {headers['WARC-Record-ID']} does not match its digest")
                    kind = headers["WARC-Type"]
                    rows.append((_number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), kind,
                                 _number(headers.get("WARC-Refers-To")), int(headers["Payload-Length"]),
                                 headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 block if kind == "response" else None))
                    size += len(block)
                    if size > 8 << 20:
                        yield _frame(rows)
                        rows, size = [], 0
            yield _frame(rows)

    # A number keeps Spark from gathering the short list of names in one task.
    files = manifest.select("file").repartition(max(manifest.count(), 1), "file")
    return files.mapInPandas(read, RECORDS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[x.split(" ")[0] for x in RECORDS.split(", ")])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``pages`` written to archives and read back from them."""
    folder = fresh_dir(spark, "archives")
    manifest = write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
