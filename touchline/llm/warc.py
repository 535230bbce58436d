"""Derived WARC records: metadata and plain text of stored HTTP responses.

For each ``response`` record two new records are made: a ``metadata`` record with the response's
status, headers, title and links, and a ``conversion`` record with its plain text. Both name the
response in WARC-Refers-To, repeat its target and date, and carry digests of their own blocks; the
metadata keeps the digests that the source record had.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import html_text
from touchline.session import ship_package

FORMAT = "WARC/1.1"
RECORD = "record_id string, type string, refers_to string, target_uri string, date string, content_type string, block_digest string, content_length long, block string"
READ_BYTES = 1 << 16
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the URL namespace of RFC 4122
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_NOT_TEXT = frozenset(("script", "style", "template", "noscript", "head", "title", "iframe", "textarea", "noembed", "noframes"))


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def read_response(message: bytes) -> tuple[str, list[tuple[str, str]], bytes, bytes]:
    """Status line, headers, payload and decoded body of an HTTP response.

    The payload is the message without its transfer coding. Gzip and deflate are decoded in the body
    alone; a damaged one is kept as far as it can be read.
    """
    head, gap, body = message.partition(b"\r\n\r\n")
    if not gap:
        head, _, body = message.partition(b"\n\n")
    first, *lines = head.decode("latin-1").splitlines() or [""]
    headers = [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines) if k.strip()]
    lower = {k.lower(): v.lower() for k, v in headers}
    if "chunked" in lower.get("transfer-encoding", ""):
        parts, at = [], 0
        while (end := body.find(b"\r\n", at)) >= 0:
            size = re.match(rb"\s*([0-9a-fA-F]+)", body[at:end])
            if not size or not (n := int(size[1], 16)):
                break
            parts.append(body[end + 2 : end + 2 + n])
            at = end + 4 + n
        body = b"".join(parts) or body
    return first, headers, body, _decompressed(body, lower.get("content-encoding", ""))


def _decompressed(body: bytes, coding: str) -> bytes:
    """The content of all members of a gzip or deflate body, as far as they can be read; any other body as it is."""
    for bits in {"gzip": (47,), "x-gzip": (47,), "deflate": (15, -15)}.get(coding, ()):
        parts, at, reader = [], 0, zlib.decompressobj(bits)
        try:
            while at < len(body):
                part = body[at : at + READ_BYTES]
                parts.append(reader.decompress(part))
                at += len(part) - len(reader.unused_data)
                if reader.eof:
                    reader = zlib.decompressobj(bits)
        except zlib.error:
            if not any(parts):
                continue
        return b"".join(parts)
    return body


def _decode(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _one_line(value: str) -> str:
    return " ".join(value.split())


def _derive(record_id: str | None, uri: str | None, date: str | None, block: bytes | None, block_digest: str | None, payload_digest: str | None) -> Iterator[tuple]:
    status, headers, payload, body = read_response(block or b"")
    kind = next((v for k, v in headers if k.lower() == "content-type"), "")
    text, title, links = "", "", []
    if "html" in kind.lower() or not kind:
        root = html_text.parse(_decode(body, kind))
        text = "\n".join(html_text.blocks(root, lambda e: e.name in _NOT_TEXT))
        for element in html_text.elements(root):
            if element.name == "title" and not title:
                title = _one_line("".join(html_text.blocks(element, lambda e: False)))
            elif element.name == "a" and (link := element.attribute("href")):
                try:
                    links.append(urljoin(uri or "", link))
                except ValueError:
                    links.append(link)
    elif kind.lower().startswith("text/"):
        text = _decode(body, kind)
    fields = [("source-record", record_id), ("source-block-digest", block_digest or digest(block or b"")), ("source-payload-digest", payload_digest or digest(payload)), ("http-status", status)]
    fields += [(f"http-header-{k.lower()}", v) for k, v in headers] + [("title", title)] + [("outlink", x) for x in dict.fromkeys(links)]
    metadata = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields if v)
    for name, content_type, content in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=utf-8", text)):
        raw = content.encode("utf-8", "replace")
        own = f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{name} {record_id} {digest(raw)}')}>"
        yield own, name, record_id, uri, date, content_type, digest(raw), len(raw), raw.decode()


def derive_records(responses: DataFrame) -> DataFrame:
    """Two linked records for every response.

    ``responses`` has record_id, target_uri, date (ISO 8601) and block (the whole HTTP message, binary);
    it may have block_digest and payload_digest, which are computed where missing or null. Record
    ids follow from the source id and the content, so a repeated task makes the same ones. A response
    that is not text gives an empty conversion; a null block counts as an empty message. Other
    columns are ignored, and repeated rows give repeated records.
    """
    ship_package(responses.sparkSession)
    text = lambda c: F.col(c).cast("string").alias(c) if c in responses.columns else F.lit(None).cast("string").alias(c)
    rows = responses.select(text("record_id"), text("target_uri"), text("date"), F.col("block").cast("binary").alias("block"), text("block_digest"), text("payload_digest"))
    names = [part.split()[0] for part in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = [r for row in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)) for r in _derive(*row)]
                types = [pa.int64() if n == "content_length" else pa.string() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    return rows.mapInArrow(run, RECORD)


def write_warc(records: DataFrame, path: str, compression: str = "none") -> None:
    """Write records as WARC files, one per partition, with Spark's text writer."""
    fields = {
        "WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri",
        "WARC-Date": "date", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length",
    }
    lines = [F.concat(F.lit(f"{name}: "), F.col(column), F.lit("\r\n")) for name, column in fields.items()]
    head = F.concat(F.lit(f"{FORMAT}\r\n"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit("\r\n"))
    records.select(F.concat(head, "block").alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path)
