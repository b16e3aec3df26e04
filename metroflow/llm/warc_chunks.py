"""WARC archives written and read as tables of chunks.

A payload is a run of rows (record, chunk number, bytes). Writing and reading take one chunk at a time, so
no task ever holds a whole record. Digests are carried along: each chunk row has the digest of the payload
up to its end. A payload that an earlier record holds already is written as a revisit of that record.

Archives are gzip files with one member per record, below the shared work folder. Tasks name them anew in
each attempt, and only files of finished tasks enter the list of archives that is read back.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.common import fresh_dir
from metroflow.llm.groups import stored

CHUNK_BYTES = 1 << 20
CHUNKS = ("record_id string, target_uri string, record_type string, refers_to string, chunk_no int, data binary, "
          "is_last boolean, payload_bytes long, payload_digest string")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1, from hexadecimal digits taken five at a time."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def payload_chunks(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk rows of each page's record. Chunks of a record follow one another in order.

    Of pages with equal payloads of at least `least_bytes` bytes, the one with the smallest id is a
    response and the others revisit it, with one row and no data. Null payloads are empty. Rows that
    repeat an id are records of their own; a null id is written as an empty one.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    digest = base32_sha1(F.col("payload"))
    size = F.octet_length("payload").cast("long")
    marked = rows.select("id", digest.alias("digest"), size.alias("size")).where(F.col("size") >= least_bytes).distinct()
    firsts = marked.groupBy("digest").agg(F.min("id").alias("first"))
    revisits = marked.join(firsts, "digest").where(~F.col("id").eqNullSafe(F.col("first"))).select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), "first")
    rows = rows.withColumn("payload_digest", digest).withColumn("payload_bytes", size)
    rows = rows.join(revisits, F.col("id").eqNullSafe(F.col("_id")) & (F.col("payload_digest") == F.col("_digest")), "left")
    last = F.when(F.col("_digest").isNotNull(), 0).otherwise(
        F.greatest(F.lit(0), F.ceil(F.col("payload_bytes") / chunk_bytes) - 1)).cast("int")
    return rows.withColumn("last", last).withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.col("last")))).select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record_id"), "target_uri",
        F.when(F.col("_digest").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("first").cast("string").alias("refers_to"), "chunk_no",
        F.when(F.col("_digest").isNull(), F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)))
        .alias("data"), (F.col("chunk_no") == F.col("last")).alias("is_last"), "payload_bytes", "payload_digest")


def _place(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def write_archives(chunks: DataFrame) -> DataFrame:
    """Write chunk rows, here with the whole payload's size and digest on each, as archives; lists (path, records)."""
    folder = fresh_dir(chunks.sparkSession, "warc")
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def header(row: dict) -> bytes:
        http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}"
                "\r\n\r\n").encode()
        revisit = row["record_type"] == "revisit"
        lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <urn:record:{row['record_id']}>",
                 f"WARC-Date: {written_at}", f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
                 "Content-Type: application/http;msgtype=response",
                 f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}"]
        if row["target_uri"] is not None:
            lines.append(f"WARC-Target-URI: {quote(row['target_uri'], safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
        if revisit:
            lines += [f"WARC-Refers-To: <urn:record:{row['refers_to']}>",
                      "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + http

    def run(batches):
        out, records, member = None, 0, None
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for row in batch.slice(start, 64).to_pylist():
                    if out is None:
                        system, base = _place(folder)
                        system.create_dir(base, recursive=True)
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = system.open_output_stream(f"{base}/{name}", compression=None)
                    if row["chunk_no"] == 0:
                        member = zlib.compressobj(1, zlib.DEFLATED, 31)
                        out.write(member.compress(header(row)))
                    if row["data"]:
                        out.write(member.compress(row["data"]))
                    if row["is_last"]:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                        records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return stored(chunks.mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk rows of all records in the listed archives.

    payload_bytes and payload_digest tell of the payload up to the end of the chunk, so the last chunk's
    are the record's. A revisit has one row without data and the values of the payload it stands for. A
    payload that does not match its record's digest raises an error.
    """

    def name_of(urn: str | None) -> str | None:
        return urn and urn.removeprefix("<urn:record:").removesuffix(">")

    def fields(stream) -> dict[str, str]:
        found = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            found[name] = value
        return found

    def records(path: str):
        system, base = _place(path)
        with system.open_input_stream(base, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
            while stream.readline():
                warc, http = fields(stream), fields(stream)
                size, digest = int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:")
                row = [name_of(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), warc["WARC-Type"],
                       name_of(warc.get("WARC-Refers-To"))]
                if warc["WARC-Type"] == "revisit":
                    yield [*row, 0, None, True, size, digest]
                else:
                    sha, done, number = hashlib.sha1(), 0, 0
                    while done < size or not number:
                        data = stream.read(min(chunk_bytes, size - done))
                        if not data and done < size:
                            raise ValueError(f"{path}: record {row[0]} is cut short")
                        sha.update(data)
                        done += len(data)
                        so_far = base64.b32encode(sha.digest()).decode()
                        yield [*row, number, data, done == size, done, so_far]
                        number += 1
                    if so_far != digest:
                        raise ValueError(f"{path}: the payload of record {row[0]} does not match its digest")
                stream.read(4)

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for row in records(path):
                    rows.append(row)
                    size += len(row[5] or b"") + 200
                    if size >= 8 * CHUNK_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    kinds = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.bool_(), pa.int64(), pa.string()]
    names = [x.split()[0] for x in CHUNKS.split(", ")]

    def table(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(parts, "path").mapInArrow(run, CHUNKS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write every page to archives and read them back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    chunks = read_archives(write_archives(payload_chunks(pages)))
    return chunks.where("is_last").select(
        F.expr("try_cast(record_id AS bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
