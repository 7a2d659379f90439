"""Derived WARC records: metadata and plain text for every archived response.

A response record is followed by a metadata record (title, language, links, the response's
own headers) and a conversion record (its text). Both name the response in WARC-Refers-To
and carry digests, so a reader can go back from text to source. Record ids follow from the
content: running the job again gives the same ids.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape
from urllib.parse import urljoin
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = ("record_id string, warc_type string, target_uri string, refers_to string, headers map<string,string>, "
           "block string, block_digest string")
HIDDEN = re.compile(r"<(?:!--|(script|style|noscript|template|head)\b)", re.I)
CLOSED = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head", "title")}
CLOSED["!--"] = re.compile("-->")
BLOCKS = ("p|div|br|hr|li|ul|ol|dl|dt|dd|table|caption|thead|tbody|tfoot|tr|td|th|h[1-6]|section|article|main|aside|nav|header|footer|"
          "address|figure|figcaption|form|fieldset|option|details|summary|blockquote|pre")
BREAK = re.compile(rf"</?(?:{BLOCKS})\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>", re.I)
PAGE = re.compile(r"<html\b[^>]*>", re.I)
LANGUAGE = re.compile(r"""\blang\s*=\s*["']?([A-Za-z-]+)""", re.I)
ANCHOR = re.compile(r"<a\b[^>]*>", re.I)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"[^\S\n]+")


def digest(body: str) -> str:
    return "sha1:" + b32encode(sha1(body.encode()).digest()).decode()


def record_id(*parts: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, chr(0).join(parts))}>"


def visible(html: str) -> str:
    """The page without its head, comments, scripts and styles.

    An element that is never closed stays. Its end is looked for once, so the time grows
    with the page's length even if nothing is closed.
    """
    parts, kept, at, unclosed = [], 0, 0, set()
    while start := HIDDEN.search(html, at):
        name = (start[1] or "!--").lower()
        end = None if name in unclosed else CLOSED[name].search(html, start.end())
        if end:
            parts.append(html[kept:start.start()])
            kept = at = end.end()
        else:
            unclosed.add(name)
            at = start.end()
    return " ".join([*parts, html[kept:]])


def tagged(html: str) -> str:
    """The page up to its last tag: in it, whatever begins like a tag also ends."""
    return html[:html.rfind(">") + 1]


def page_title(html: str) -> str:
    start = TITLE.search(tagged(html))
    end = start and CLOSED["title"].search(html, start.end())
    return SPACE.sub(" ", unescape(html[start.end():end.start()])).strip().replace("\n", " ") if end else ""


def page_language(html: str) -> str:
    page = PAGE.search(tagged(html))
    found = page and LANGUAGE.search(page[0])
    return found[1].lower() if found else ""


def plain_text(body: str) -> str:
    """Text of a visible page, with a line for each block element and table cell."""
    tags = tagged(body)
    lines = unescape(TAG.sub("", BREAK.sub("\n", tags)) + body[len(tags):]).split("\n")
    return "\n".join(line for line in (SPACE.sub(" ", line).strip() for line in lines) if line)


def links(body: str, base: str) -> list[str]:
    """Absolute targets of a visible page's links, each once, in order; malformed ones are kept as they stand."""
    found = {}
    for anchor in ANCHOR.finditer(tagged(body)):
        match = LINK.match(body, anchor.start())
        if not match:
            continue
        target = unescape(next(g for g in match.groups() if g is not None)).strip()
        try:
            found[urljoin(base, target)] = None
        except ValueError:
            found[target] = None
    return list(found)


def derived_records(identity: str, url: str, headers: dict[str, str], html: str) -> list[tuple]:
    """The response record and the two records made from it."""
    payload, body = digest(html), visible(html)
    source = record_id("response", identity, url, payload)
    response = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": payload}
    facts = [("title", page_title(html)), ("language", page_language(html)),
             *((f"source-{name.lower()}", value) for name, value in sorted(headers.items())),
             *(("outlink", link) for link in links(body, url))]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in facts if value)
    text = plain_text(body)
    status = "HTTP/1.1 200 OK\r\n" + "".join(f"{name}: {value}\r\n" for name, value in sorted(headers.items())) + "\r\n"
    back = {"WARC-Source-Payload-Digest": payload}
    return [(source, "response", url, None, response, status + html),
            (record_id("metadata", source), "metadata", url, source, {"Content-Type": "application/warc-fields", **back}, metadata),
            (record_id("conversion", source), "conversion", url, source, {"Content-Type": "text/plain; charset=utf-8", **back}, text)]


def derive(responses: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", headers: str | None = None) -> DataFrame:
    """Three linked records for every response: (key, record_id, warc_type, target_uri, refers_to, headers, block, block_digest).

    ``headers`` may name a map column with the response's HTTP headers. A NULL url or page
    counts as empty and still gives its three records; equal rows give equal records.
    """
    kind = responses.schema[key].dataType.simpleString()
    given = F.col(headers) if headers else F.create_map(F.lit("Content-Type"), F.lit("text/html; charset=utf-8"))
    rows = responses.select(F.col(key).alias("key"), F.coalesce(url, F.lit("")).alias("url"),
                            F.coalesce(html, F.lit("")).alias("html"), F.coalesce(given, F.create_map()).alias("headers"))
    schema = f"key {kind}, {COLUMNS}"
    types = [pa.string()] * 4 + [pa.map_(pa.string(), pa.string())] + [pa.string()] * 2

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", *(part.split()[0] for part in re.split(r", (?=\w+ )", COLUMNS))]
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                found = [(*record[:4], list(record[4].items()), record[5], digest(record[5]))
                         for row in part.to_pylist()
                         for record in derived_records(str(row["key"]), row["url"], dict(row["headers"]), row["html"])]
                keys = part.column("key").take(pa.array([i for i in range(part.num_rows) for _ in range(3)]))
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), types, strict=True))], names=names)

    return rows.mapInArrow(convert, schema).withColumnRenamed("key", key)


def write_warc(records: DataFrame, folder: str, date: str) -> None:
    """Write the records as gzipped WARC/1.1 files, dated ``date`` (UTC, as in 2024-05-01T00:00:00Z)."""
    fields = F.array_join(F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"])), "\r\n")

    def line(name: str, column: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), column, F.lit("\r\n")), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("warc_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("target_uri")), line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Block-Digest", F.col("block_digest")), line("Content-Length", F.octet_length("block").cast("string")), fields)
    records.select(F.concat(head, F.lit("\r\n\r\n"), F.col("block"))).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").text(folder)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Response, metadata and conversion records of every page."""
    return derive(spark.read.parquet(f"{folder}/pages.parquet"))
