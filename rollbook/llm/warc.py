"""WARC archives without repeated payloads.

Payload digests are compared without the payloads: they decide which page keeps its
payload as a ``response`` record; the other pages with the same payload become
``revisit`` records that refer to it. Only page ids then meet the pages themselves,
so a payload that most pages share is no hot key. Every record gets fresh headers. Archives
are written and read by Spark's text source with the blank line that ends a WARC
record as line separator, so they can lie in any store and failed tasks are
simply repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import stored

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_type string, page_id long, refers_to long, url string, digest string, payload binary"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as WARC headers state it."""
    text = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(text, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, url, html) with ``digest`` and ``refers_to``. Other columns have no
    place in an archive and are left out.

    Of pages with equal payloads of at least ``min_bytes`` the one with the
    largest id is the original (``refers_to`` null); the others refer to it. A
    null html is an empty payload. Repeated rows are repeated records.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", payload_digest(payload).alias("digest"),
                           F.octet_length(payload).alias("size"))
    originals = stored(digests.where(F.col("size") >= min_bytes).groupBy("digest")
                       .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1").drop("n"), "warc-originals")
    revisits = stored(digests.join(originals, "digest").where("page_id != refers_to")
                      .select("page_id", "digest", "refers_to").distinct(), "warc-revisits")
    return pages.withColumn("digest", payload_digest(payload)).join(revisits, ["page_id", "digest"], "left")


def write_archives(resolved: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row of ``resolve_revisits`` to gzip-compressed WARC files."""
    def uri(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))

    html = F.coalesce(F.col("html"), F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(html).cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(html))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), uri(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(
            F.coalesce(F.col("url"), F.lit("about:blank")), r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri(F.col("refers_to")))),
        F.when(revisit, f"WARC-Profile: {PROFILE}"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)
    resolved.select(record.alias("value")).write.option("lineSep", END) \
        .option("compression", "gzip").text(path)


def parse_records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive cut at its blank lines.

    Blocks may hold blank lines themselves: parts are put together again up to
    the record's stated length.
    """
    end = END.encode()
    head, block, size, need = None, [], 0, 0
    for part in parts:
        while True:
            if head is None:
                part = part.lstrip(b"\r\n")
                if not part:
                    break
                named = (line.split(": ", 1) for line in part.decode().split("\r\n")[1:])
                head = {name.lower(): value for name, value in named}
                block, size, need = [], -len(end), int(head["content-length"])
                break
            block.append(part)
            size += len(part) + len(end)
            if size < need:
                break
            whole = end.join(block)
            yield head, whole[:need]
            head, part = None, whole[need:]
    if head is not None:
        yield head, (end.join(block) + end)[:need]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``: record_type, page_id, refers_to, url, digest and
    payload (null for revisits, whose payload is that of the page referred to)."""
    def page(uri: str | None) -> int | None:
        return int(uri.strip("<>").rpartition(":")[2]) if uri else None

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        rows, size = [], 0
        for head, block in parse_records(p for b in batches for p in b["value"]):
            revisit = head["warc-type"] == "revisit"
            payload = None if revisit else block.partition(END.encode())[2]
            rows.append((head["warc-type"], page(head["warc-record-id"]),
                         page(head.get("warc-refers-to")), head["warc-target-uri"],
                         head["warc-payload-digest"].removeprefix("sha1:"), payload))
            size += len(block)
            if len(rows) >= 5000 or size > 1 << 24:
                yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
                rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    lines = spark.read.option("lineSep", END).text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInPandas(records, RECORD)
