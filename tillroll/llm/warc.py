"""Web archives (WARC 1.1) in which a repeated payload is stored once and then revisited."""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from tillroll.llm.storage import broadcast_if_small, new_path, staged

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAK = "\r\n\r\n"
#: Archive files are read whole, so they are cut near the first size and stay below the second.
FILE_BYTES, MOST_BYTES = 64 << 20, 1 << 30
#: Pages from this size on go to files of their own.
LARGE_PAGE = 100_000
#: Room for the header lines of a record.
HEADER_BYTES = 1000
_HEADER = re.compile(rb"^([A-Za-z-]+): (.*?)\r?$", re.MULTILINE)
_PAGE = re.compile(rb"<page:(-?\d+)>")


@arrow_udf(StringType())
def base32(hex_digests: pa.Array) -> pa.Array:
    return pa.array([b32encode(bytes.fromhex(x.as_py())).decode() for x in hex_digests])


def originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Per digest that several pages of at least min_bytes share: the smallest page_id."""
    headers = pages.where((F.col("n_bytes") >= min_bytes) & F.col("page_id").isNotNull())
    shared = headers.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    return shared.where("n > 1").select("digest", "first_id")


def resolved(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """pages as page_id, url, payload, n_bytes, digest and refers_to.

    Of pages with equal payloads of at least min_bytes, the one with the
    smallest page_id is stored and the others refer to it. A null html is an
    empty payload; a page without page_id is always stored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumns({
        "n_bytes": F.octet_length("payload").cast("long"), "digest": F.sha1(F.col("payload").cast("binary")),
    })
    firsts = broadcast_if_small(staged(originals(rows, min_bytes), "originals"), 80)
    refers = (F.col("n_bytes") >= min_bytes) & (F.col("page_id") != F.col("first_id"))
    joined = rows.join(firsts, "digest", "left").withColumn("refers_to", F.when(refers, F.col("first_id")))
    return joined.select("page_id", "url", "payload", "n_bytes", base32("digest").alias("digest"), "refers_to")


def record(date: str) -> Column:
    """A page's WARC record as text, without the break that ends it.

    A revisit keeps the HTTP header, and with it the payload's length, but not
    the payload.
    """
    def page(column: str) -> Column:
        return F.concat(F.lit("<page:"), F.col(column).cast("string"), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n_bytes"), F.lit(BREAK)
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    lines = {
        "WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        "WARC-Record-ID": F.coalesce(page("page_id"), F.lit("<page:>")),
        "WARC-Date": F.lit(date),
        # White space would break the header line.
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": page("refers_to"),
        "WARC-Profile": F.when(revisit, F.lit(PROFILE)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    # concat_ws leaves out the lines whose value is null.
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in lines.items()))
    return F.concat(header, F.lit(BREAK), block)


def records_per_file(rows: DataFrame) -> dict[bool, int]:
    """How many records a file takes, for pages below LARGE_PAGE (False) and for the others (True), where there are any.

    A file holds FILE_BYTES on average, and never over MOST_BYTES, even if all its pages are as long as the longest.
    """
    sizes = rows.groupBy((F.octet_length("html") >= LARGE_PAGE).alias("large")).agg(
        F.avg(F.octet_length("html")).alias("mean"), F.max(F.octet_length("html")).alias("longest")
    )
    found = {}
    for r in sizes.collect():
        fitting = min(FILE_BYTES // int((r.mean or 0) + HEADER_BYTES), MOST_BYTES // ((r.longest or 0) + HEADER_BYTES))
        large = bool(r.large)
        found[large] = min(found.get(large, fitting), max(1, fitting))
    return found


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write deduplicated archives of pages (page_id, url, html) to the new folder path.

    Large pages have files of their own, so that a few of them do not make all files short.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows, sizes = resolved(pages, min_bytes), records_per_file(pages)
    for mode, large in (("errorifexists", False), ("append", True)):
        if not large or large in sizes:
            records = rows.where((F.col("n_bytes") >= LARGE_PAGE) == large).select(record(date))
            records.write.mode(mode).option("lineSep", BREAK).option("maxRecordsPerFile", sizes.get(large, 1)).text(path)


def parse_records(content: memoryview) -> Iterator[dict]:
    """The records of an archive, one after another by their stated lengths."""
    data, at = bytes(content), 0
    while at < len(data):
        start = data.index(b"\r\n\r\n", at) + 4
        fields = dict(_HEADER.findall(data, at, start - 2))
        end = start + int(fields[b"Content-Length"])
        body = data.index(b"\r\n\r\n", start, end) + 4
        http = dict(_HEADER.findall(data, start, body - 2))
        page, refers = _PAGE.match(fields[b"WARC-Record-ID"]), _PAGE.match(fields.get(b"WARC-Refers-To", b""))
        stored = fields[b"WARC-Type"] == b"response"
        yield {
            "page_id": int(page[1]) if page else None,
            "payload_bytes": end - body if stored else int(http[b"Content-Length"]),
            "payload_digest": b32encode(sha1(data[body:end]).digest()).decode() if stored
            else fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode(),
            "record_type": fields[b"WARC-Type"].decode(),
            "refers_to": int(refers[1]) if refers else None,
        }
        at = end + len(BREAK)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    kinds = pa.schema([
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()),
    ])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield pa.RecordBatch.from_pylist(list(parse_records(content.as_buffer())), kinds)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in new files in the shared folder and read the records back."""
    path = new_path(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path)
