"""Write pages to WARC archives, deterministically and sharded, and read them back.

Records are range-sorted by page and compressed one by one; files are cut
where the running compressed size passes a limit, so the same pages give the
same files on any cluster. Spark writes them under a temporary name; they are
renamed, and a manifest written last says which files belong to the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tables import if_small, stored
from rollcall.session import new_work_dir
from rollcall.sources.tables import read_table

FILE_BYTES = 16 << 20
_STEP = 1 << 14
RECORD_ID = "urn:page:"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member that ends in a NUL byte."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    uri = "".join(c for c in url or "" if c > " ")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>", "WARC-Date": date,
        **({"WARC-Target-URI": uri} if uri else {}),
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "WARC-Block-Digest": "sha1:" + payload_digest(block),
        **({} if refers_to is None else {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    member = gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)
    # The member's last byte is 0 below 16 MB; an empty member after a larger one ends in 0 too.
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def _with_first_page(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest page with the same payload, where that is another page."""
    payload = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    first = stored(named.filter(F.octet_length("html") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"), "payloads")
    return named.join(if_small(first), "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("refers_to"))


def write_warc(pages: DataFrame, folder: str, min_bytes: int = 0, file_bytes: int = FILE_BYTES,
               date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder`` and return the manifest.

    Payloads are the html in UTF-8, null as empty. Of equal payloads of at
    least ``min_bytes`` the page with the smallest id is a response and the
    others revisit it; rows that repeat that id are responses too. A file
    closes after the record that takes it past ``file_bytes``; a longer record
    is not cut. A page without an id cannot be named and is left out. An empty
    table gives an empty manifest.
    """
    spark = pages.sparkSession

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64).to_pylist()
                yield pa.record_batch({
                    "page_id": pa.array([r["page_id"] for r in rows], pa.int64()),
                    "member": pa.array([record(r["page_id"], r["url"], r["html"].encode(), r["refers_to"], date)
                                        for r in rows], pa.binary())})

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the partition and the compressed size of the records before this one in it."""
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = total + np.cumsum(np.array(batch.column("size")), dtype=np.int64)
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "part": pa.array(np.full(batch.num_rows, part, np.int32)),
                "before": pa.array(ends - np.array(batch.column("size"))),
                "size": batch.column("size"), "member": batch.column("member")})
            total = int(ends[-1]) if len(ends) else total

    # Records are compressed before they are moved. Those that repeat an id go by their content.
    order = ["page_id", "content"]
    members = stored(
        _with_first_page(pages.filter("page_id IS NOT NULL"), min_bytes)
        .mapInArrow(build, "page_id long, member binary")
        .withColumns({"content": F.xxhash64("member"), "size": F.octet_length("member").cast("long")})
        .repartitionByRange(*order).sortWithinPartitions(*order).select("page_id", "size", "member")
        .mapInArrow(place, "page_id long, part int, before long, size long, member binary"), "records")
    offsets, total = [], 0
    for part, size in sorted(members.groupBy("part").agg(F.sum("size")).collect()):
        offsets.append((part, total))
        total += size
    starts = spark.createDataFrame(offsets, "part int, start long")
    cut = members.join(F.broadcast(starts), "part").withColumn("place", F.col("start") + F.col("before")) \
        .withColumn("file", F.floor(F.col("place") / file_bytes))

    draft = f"{folder}/_temporary-records"
    # Rows are written as they are, each followed by the NUL that was its last byte.
    cut.repartition("file").sortWithinPartitions("file", "place").select(
        "file", F.expr("substring(member, 1, length(member) - 1)").cast("string").alias("value")
    ).write.option("lineSep", "\0").partitionBy("file").text(draft)
    manifest = cut.groupBy("file").agg(
        F.count("*").alias("records"), F.sum("size").alias("bytes"),
        F.min("page_id").alias("first_page"), F.max("page_id").alias("last_page")) \
        .withColumn("name", F.format_string("pages-%08d.warc.gz", "file")).drop("file")

    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(draft).getFileSystem(spark._jsc.hadoopConfiguration())

    def publish(found) -> None:
        number = int(found.getParent().getName().removeprefix("file="))
        if not fs.rename(found, path(f"{folder}/pages-{number:08d}.warc.gz")):
            raise OSError(f"could not rename {found}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(publish, [f.getPath() for f in fs.globStatus(path(f"{draft}/file=*/part-*")) or []]))
    fs.delete(path(draft), True)
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record, one gzip member at a time."""
    view, at = memoryview(archive), 0
    while at < len(view):
        member, parts = zlib.decompressobj(31), []
        # In small steps, since what follows the member is copied each time.
        while not member.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(view[at:at + _STEP]))
            at = min(at + _STEP, len(view))
        at -= len(member.unused_data)
        data = b"".join(parts)
        if data:
            head, _, body = data.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, body[:int(fields["Content-Length"])]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archive that the manifest names, with their digests verified."""
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in parse_records(content.as_py()):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response = fields["WARC-Type"] == "response"
                    if payload_digest(block) != fields["WARC-Block-Digest"].removeprefix("sha1:") \
                            or response and payload_digest(payload) != digest:
                        raise ValueError(f"{fields['WARC-Record-ID']} does not match its digest")
                    numbers = [int(fields[k].strip("<>").removeprefix(RECORD_ID)) if k in fields else None
                               for k in ("WARC-Record-ID", "WARC-Refers-To")]
                    rows.append((numbers[0], int(http.rpartition(b"Content-Length: ")[2]), digest,
                                 fields["WARC-Type"], numbers[1]))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = [f"{folder}/{r.name}" for r in spark.read.parquet(f"{folder}/manifest").select("name").toLocalIterator()]
    if not files:
        return spark.createDataFrame([], RECORDS)
    return spark.read.format("binaryFile").load(files).select("content").mapInArrow(parse, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to a new archive in the shared folder, and list the records read back from it."""
    folder = new_work_dir(spark, "archive")
    write_warc(read_table(spark, root, "pages"), folder)
    return read_warc(spark, folder)
