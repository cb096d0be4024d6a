"""Web archives with an index of byte ranges."""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.llm.scratch import Scratch, small_broadcast

_END = "\r\n\r\n"
INDEX = "path string, offset bigint, length bigint, url string, payload_digest string, record_id string"
RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def sha1_base32(data: Column) -> Column:
    """Upper-case base32 of the SHA-1; five hex digits make four of its characters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record for every page below ``path``, a new folder; each task writes a file.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest id is written
    whole; the others are revisit records that name it.  Null html is an empty payload.
    Rows that share both id and payload with that page are written whole, too.  An empty table gives no records.
    Pages without id are only ever revisits of others, or whole records if no page with an id has their payload.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), "[\r\n]", "%0A").alias("url"),
                        html.alias("html")).withColumn("n", F.octet_length("html")).withColumn("digest", sha1_base32(F.col("html").cast("binary")))
    repeated = (rows.where(F.col("n") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages"))
                .where("pages > 1 and first is not null").select("digest", "first"))
    repeated = small_broadcast(Scratch(pages.sparkSession, "payloads").save(repeated))
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    body = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n"), F.lit(_END))
    common = F.concat(F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">\r\nWARC-Date: " + date + "\r\nWARC-Target-URI: "),
                      F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nX-Payload-Length: "), F.col("n"),
                      F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "))
    record = F.when(revisit, F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
        F.col("first"), F.lit(">"), common, F.octet_length(body), F.lit(_END), body)).otherwise(F.concat(
            F.lit("WARC/1.1\r\nWARC-Type: response"), common, F.octet_length(body) + F.col("n"), F.lit(_END), body, F.col("html")))
    rows.join(repeated, "digest", "left").select(record.alias("value")).write.option("lineSep", _END).text(path)


def arrow_uri(path: str) -> str:
    """A path as Spark lists it, in Arrow's spelling: three slashes before local files, and s3 for Hadoop's s3a and s3n."""
    scheme, colon, rest = path.partition(":")
    if scheme == "file" and not rest.startswith("//"):
        return f"file://{rest}"
    return f"s3:{rest}" if colon and scheme in ("s3a", "s3n") else path


def _open(path: str) -> pa.NativeFile:
    """A file in any store that Arrow knows."""
    system, inner = fs.FileSystem.from_uri(arrow_uri(path))
    return system.open_input_file(inner)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().strip().split("\r\n")[1:])


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the archives below ``path``: path, offset, length, url, payload_digest, record_id.

    Each file is read once from front to end by one task.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0").select("path")
             .repartition("path"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, offset = [], 0
            with BufferedReader(_open(name), 1 << 20) as file:
                while line := file.readline():
                    head = [line]
                    while (line := file.readline()) != b"\r\n":
                        head.append(line)
                    fields = _fields(b"".join(head))
                    rest = int(fields["Content-Length"]) + len(_END)
                    length = sum(map(len, head)) + 2 + rest
                    file.seek(offset + length)
                    rows.append((name, offset, length, fields["WARC-Target-URI"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Record-ID"].strip("<>")))
                    offset += length
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=[c.split()[0] for c in INDEX.split(", ")])

    return files.mapInArrow(scan, INDEX)


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return (fields["WARC-Record-ID"].strip("<>"), fields["WARC-Target-URI"], fields["WARC-Type"],
            fields.get("WARC-Refers-To", "").strip("<>") or None, digest,
            len(payload) if whole else int(fields["X-Payload-Length"]), payload if whole else None)


def read_records(index: DataFrame, gap: int = 64 << 10, most_bytes: int = 8 << 20) -> DataFrame:
    """Read the records of the given index rows.

    Rows are sorted by place, and ranges no more than ``gap`` bytes apart are read as one, up to
    ``most_bytes``.  A payload that doesn't match its digest is an error.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(n, types.get(n, pa.string())) for n in names])
        opened, file = None, None
        for batch in batches:
            wanted = list(zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True))
            k = 0
            while k < len(wanted):
                path, begin, length = wanted[k]
                end, last = begin + length, k + 1
                while last < len(wanted) and wanted[last][0] == path and wanted[last][1] - end <= gap and (
                        wanted[last][1] + wanted[last][2] - begin <= most_bytes):
                    end, last = max(end, wanted[last][1] + wanted[last][2]), last + 1
                if path != opened:
                    if file is not None:
                        file.close()
                    opened, file = path, _open(path)
                file.seek(begin)
                data = file.read(end - begin)
                rows = [_parse(data[at - begin:at - begin + size]) for _, at, size in wanted[k:last]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                k = last
        if file is not None:
            file.close()

    return (index.select("path", "offset", "length").repartition("path").sortWithinPartitions("path", "offset")
            .mapInArrow(read, RECORD))
