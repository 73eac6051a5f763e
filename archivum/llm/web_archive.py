"""Write web pages as WARC files and assemble captures from such files."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archivum.llm.frames import identify
from archivum.session import materialize

EOL = "\r\n"
RECORD = ("record_id string, type string, url string, date string, concurrent_to string, refers_to string, "
          "status int, payload_bytes bigint, payload_digest string, payload binary, fields map<string,string>")


def _record_id(kind: str, row_id: Column, page_id: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(kind), row_id.cast("string"), page_id.cast("string")).cast("binary"))
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """One WARC record without the two line ends that close it. Headers that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in headers.items()]
    return F.concat(F.concat_ws(EOL, F.lit("WARC/1.1"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))),
                    F.lit(EOL * 2), block)


def write_archive(pages: DataFrame, path: str, *, date: str = "2024-01-01T00:00:00Z", least_revisit: int = 1000) -> None:
    """Write each page (``page_id``, ``url``, ``html``) as a request, a response and a metadata record.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the largest ``page_id`` keeps
    the payload; the others become revisit records that refer to it. Which one it is comes from a maximum per
    digest, so many equal pages are no burden. Files are gzipped, one for each task.

    Null html: an empty payload. Null url or id: no such header. Of repeated rows one keeps the payload.
    """
    html = F.coalesce("row.html", F.lit(""))
    numbered = identify(pages, "page_id", "html").select(
        "row_id", F.col("row.page_id").alias("page_id"),
        F.regexp_replace("row.url", r"[\r\n]", "").alias("url"), html.alias("html"),
        F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    keepers = materialize(numbered.where(F.col("bytes") >= least_revisit)
                          .groupBy("digest").agg(F.max(F.struct("page_id", "row_id")).alias("keeper"), F.count(F.lit(1)).alias("n"))
                          .where("n > 1").select("digest", "keeper"))
    pages = numbered.join(keepers, "digest", "left")
    revisit = F.col("keeper").isNotNull() & (F.col("keeper.row_id") != F.col("row_id"))
    own = _record_id("response", F.col("row_id"), F.col("page_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(EOL * 2))
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    response = _record(
        {"WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": own, **common,
         "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
         "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
         "WARC-Refers-To": F.when(revisit, _record_id("response", F.col("keeper.row_id"), F.col("keeper.page_id"))),
         "Content-Type": "application/http;msgtype=response"},
        F.concat(http, F.when(revisit, "").otherwise(F.col("html"))))
    address = F.concat(F.lit("GET "), F.coalesce(F.nullif(F.regexp_extract("url", r"^\w+://[^/]*(/.*)$", 1), F.lit("")), F.lit("/")),
                       F.lit(f" HTTP/1.1{EOL}Host: "), F.coalesce(F.regexp_extract("url", r"^\w+://([^/]*)", 1), F.lit("")), F.lit(EOL * 2))
    request = _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("row_id"), F.col("page_id")), **common,
                       "WARC-Concurrent-To": own, "Content-Type": "application/http;msgtype=request"}, address)
    about = F.concat(F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(EOL)), F.lit("")), F.lit(f"charset: utf-8{EOL}"))
    metadata = _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("row_id"), F.col("page_id")), **common,
                        "WARC-Concurrent-To": own, "Content-Type": "application/warc-fields"}, about)
    # The line separator of the text writer closes each record, as the format asks.
    (pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", EOL * 2).option("compression", "gzip").text(path))


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an uncompressed WARC stream, one after another; blocks are taken by their stated length."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        head = _headers(lines)
        block = stream.read(int(head.get("content-length", 0)))
        kind, payload, size, status, fields = head.get("warc-type"), None, None, None, {}
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind in ("response", "revisit"):
            top, _, payload = block.partition(b"\r\n\r\n")
            first, *rest = top.split(b"\r\n")
            status = int(first.split()[1]) if len(first.split()) > 1 and first.split()[1].isdigit() else None
            size = len(payload)
            if kind == "revisit":
                payload, size = None, int(_headers(rest).get("content-length", 0))
            else:
                digest = hashlib.sha1(payload).hexdigest()
        elif kind == "metadata":
            fields = _headers(block.split(b"\r\n"))
        yield {"record_id": head.get("warc-record-id"), "type": kind, "url": head.get("warc-target-uri"), "date": head.get("warc-date"),
               "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"), "status": status,
               "payload_bytes": size, "payload_digest": digest, "payload": payload, "fields": fields}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped WARC files in ``path``. A task holds one compressed file and few records."""
    names = [part.split()[0] for part in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows, held = [], 0
                with gzip.open(io.BytesIO(content)) as stream:
                    for record in parse_records(stream):
                        rows.append(record)
                        held += len(record["payload"] or b"") + 500
                        if held > 8 << 20:
                            yield pd.DataFrame(rows, columns=names).astype({"status": "Int32", "payload_bytes": "Int64"})
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype({"status": "Int32", "payload_bytes": "Int64"})

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInPandas(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, with its ``request`` and ``metadata`` where there are any.

    Requests and metadata name the response as concurrent. Several metadata records of one response are merged:
    for each field the last value in alphabetical order counts.
    """
    responses = records.where(F.col("type").isin("response", "revisit"))
    beside = records.where("concurrent_to is not null")
    request = (beside.where("type = 'request'").groupBy("concurrent_to")
               .agg(F.min(F.struct("record_id", "url", "date")).alias("request")))
    metadata = (beside.where("type = 'metadata'").select("concurrent_to", F.explode("fields").alias("name", "value"))
                .groupBy("concurrent_to", "name").agg(F.max("value").alias("value"))
                .groupBy("concurrent_to").agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("metadata")))
    nested = responses.select(F.col("record_id").alias("concurrent_to"), F.struct(*[
        c for c in records.columns if c not in ("concurrent_to", "fields")]).alias("response"))
    return nested.join(request, "concurrent_to", "left").join(metadata, "concurrent_to", "left").drop("concurrent_to")
