"""Web archives: writing pages as WARC records, and reading captures back.

A capture is three records: the request, the response, and metadata. Request and
metadata name the response in WARC-Concurrent-To, and the reader puts captures
together by that identifier, wherever in the archives their records lie. Of pages
with equal payloads one is stored as a response; the others are revisits, which
refer to it and hold no payload.

Archives are written by Spark's text sink, so any storage that Spark knows will
do: the record separator, two line ends, is the sink's line separator. A compressed file
is one gzip stream.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: Pages per archive file, at most; a reader holds one compressed file in memory.
PAGES_PER_FILE = 5_000

RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, uri string, page string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes: four groups of 40 bits, eight digits each."""
    digest = F.sha1(text)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, name: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its separator; headers that are null are left out."""
    lines = [
        F.concat(F.lit("WARC/1.1" + END + "WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
        F.concat(F.lit("WARC-Record-ID: <"), name, F.lit(">")),
        *(F.concat(F.lit(f"{key}: "), value) for key, value in headers),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(END, *lines), F.lit(END * 2), block)


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_revisit_bytes: int = 0, compression: str = "gzip",
) -> None:
    """Writes a capture per page to WARC files in the new folder `path`.

    Null html is an empty payload. Of equal payloads of at least
    min_revisit_bytes, the page with the smallest id is the response. Rows that
    repeat an id are one capture; a page without an id is named after its content.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    named = F.coalesce(F.col("id").cast("string"), F.concat(F.lit("-"), F.sha1(F.concat("url", "html"))))
    captures = (
        rows.groupBy(named.alias("name")).agg(F.min(F.struct("id", "url", "html")).alias("page"))
        .select("name", "page.*").withColumn("digest", base32_sha1(F.col("html")))
    )
    large = captures.where(F.octet_length("html") >= min_revisit_bytes).select("name", "id", "digest")
    first = large.groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "name"))["name"].alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    revisits = large.join(first, "digest").where("name <> first").select("name", "first")

    urn = lambda name, kind: F.concat(F.lit("urn:page:"), F.col(name), F.lit(f":{kind}"))
    response, uri = urn("name", "response"), F.regexp_replace("url", r"\s", "%20")
    again = F.col("first").isNotNull()
    common = [("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))), ("WARC-Target-URI", uri)]
    concurrent = [*common, ("WARC-Concurrent-To", F.concat(F.lit("<"), response, F.lit(">")))]
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length("html").cast("string"), F.lit(END * 2),
    )
    records = F.array(
        _record("request", urn("name", "request"), [*concurrent, (
            "Content-Type", F.lit("application/http; msgtype=request"))],
            F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{END * 2}"))),
        _record(F.when(again, "revisit").otherwise("response"), response, [
            *common, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Refers-To", F.when(again, F.concat(F.lit("<"), urn("first", "response"), F.lit(">")))),
            ("WARC-Profile", F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
            ("Content-Type", F.lit("application/http; msgtype=response"))],
            F.concat(http, F.when(again, "").otherwise(F.col("html")))),
        _record("metadata", urn("name", "metadata"), [*concurrent, (
            "Content-Type", F.lit("application/warc-fields"))],
            F.concat(F.lit("page: "), "name", F.lit(END))),
    )
    captures.join(revisits, "name", "left").select(F.explode(records)).write.option("lineSep", END * 2).option(
        "compression", compression
    ).option("maxRecordsPerFile", 3 * PAGES_PER_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, compressed or not, with the digest of each payload it holds.

    Records are cut by their Content-Length, whatever a payload contains.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(":")
            headers[key.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        record = {
            "record_id": headers["warc-record-id"].strip("<>"), "type": headers["warc-type"],
            "concurrent_to": headers.get("warc-concurrent-to", "").strip("<>") or None,
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None, "uri": headers.get("warc-target-uri"),
        }
        if record["type"] in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            fields = dict(f.lower().split(b":", 1) for f in http.split(b"\r\n")[1:])
            record["payload_bytes"] = int(fields[b"content-length"])
            record["payload_digest"] = headers["warc-payload-digest"].removeprefix("sha1:")
            if record["type"] == "response":
                found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if (len(payload), found) != (record["payload_bytes"], record["payload_digest"]):
                    raise ValueError(f"damaged payload in {record['record_id']}")
                record["payload"] = payload
        elif record["type"] == "metadata":
            record["page"] = block.decode().partition("page:")[2].split("\r\n")[0].strip()
        yield record


def read_captures(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One nested row per capture: (capture, request, response, metadata), from all archives in a folder.

    response covers revisits. A record that is missing is null. Payloads are
    checked against their digests in either case; without with_payload they are
    then left behind, which saves moving them.
    """
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(content.as_py()):
                    if not with_payload:
                        record.pop("payload", None)
                    rows.append(record)
                    size += len(record.get("payload", b"")) + 500
                    if size > 16_000_000:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {c: pa.array([r.get(c) for r in rows], kinds.get(c, pa.string())) for c in columns}
        )

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)
    part = lambda kind, *names: F.first(F.when(kind, F.struct(*names)), ignorenulls=True)
    kind = F.col("type")
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(
        part(kind == "request", "record_id", "uri").alias("request"),
        part(kind.isin("response", "revisit"), "record_id", "type", "uri", "refers_to", "payload_bytes",
             "payload_digest", "payload").alias("response"),
        part(kind == "metadata", "record_id", "page").alias("metadata"),
    )
