"""Metadata and plain-text records derived from web captures.

Every response record of a WARC archive gives two new ones: a metadata record
(title, language, links, and the HTTP headers of the source) and a conversion
record with the page's text. Both name the response they refer to, with its
address, date and payload digest, so that the three stay linked.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript)\b[^>]*(?:>|$).*?(?:</\1\s*>|$)", re.S | re.I)
HEAD = re.compile(r"<head\b.*?(?:</head\s*>|(?=<body\b)|$)", re.S | re.I)
BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*(?:>|$)", re.I)
TAG = re.compile(r"<[!/?a-zA-Z][^>]*(?:>|$)")  # what begins a tag belongs to it up to the end, so no part of a page is read twice
NAMED = re.compile(r"<(title|html|a)\b[^>]*(?:>|$)", re.I)
TITLE_END = re.compile(r"</title", re.I)
LANGUAGE = re.compile(r"""\blang\s*=\s*["']?([\w-]+)""", re.I)
ADDRESS = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Headers that every record has of its own, or that describe the block of the source only.
OWN = {"warc-type", "warc-record-id", "warc-refers-to", "warc-refers-to-target-uri", "warc-refers-to-date", "warc-target-uri", "warc-date", "warc-source-payload-digest",
       "warc-block-digest", "warc-payload-digest", "content-type", "content-length", "warc-truncated", "warc-identified-payload-type",
       "warc-segment-number", "warc-segment-origin-id", "warc-segment-total-length"}

RECORD = "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, payload_digest string, block_digest string, content_type string, content_length long, headers string, block string"


def one_line(text: str) -> str:
    return " ".join(text.split())


def plain_text(page: str) -> str:
    """The visible text of a page, a line for each block; malformed markup reads as far as it goes."""
    shown = TAG.sub("", BREAK.sub("\n", HEAD.sub("", HIDDEN.sub("", page))))
    return "\n".join(line for line in map(one_line, html.unescape(shown).split("\n")) if line)


def described(page: str) -> tuple[str | None, str | None, list[str]]:
    """Title, language and link addresses, from the page's tags in one pass."""
    title, language, links = None, None, []
    for tag in NAMED.finditer(page):
        name = tag[1].lower()
        if name == "a" and (link := ADDRESS.search(tag[0])):
            links.append(html.unescape(next(filter(None, link.groups()), "")))
        elif name == "html" and language is None and (found := LANGUAGE.search(tag[0])):
            language = found[1]
        elif name == "title" and title is None:
            end = TITLE_END.search(page, tag.end())
            title = html.unescape(page[tag.end() : end.start()]) if end else ""
    return title or None, language, links


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def fields(pairs: list[tuple[str, str | None]]) -> str:
    return "".join(f"{name}: {one_line(value)}\r\n" for name, value in pairs if value)


def join_address(base: str | None, link: str) -> str:
    try:
        return urljoin(base or "", link)
    except ValueError:
        return link


def derive(record_id: str | None, uri: str | None, date: str | None, http_headers: str | None, payload: str | None,
           warc_headers: str | None = None, payload_digest: str | None = None) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    page = payload or ""
    given = [line for line in re.split(r"\r?\n(?![ \t])", warc_headers or "") if ":" in line]
    named = [(line.split(":", 1)[0].strip().lower(), line) for line in given]
    stated = next((line.split(":", 1)[1].strip() for name, line in named if name == "warc-payload-digest"), None)
    source = payload_digest or stated or digest(page.encode("utf-8", "replace"))
    carried = "".join(f"{line}\r\n" for name, line in named if name not in OWN)
    shown = HIDDEN.sub("", page)
    title, language, links = described(shown)
    links = dict.fromkeys(join_address(uri, link) for link in links)
    about = fields([("title", title), ("language", language)]
                   + [("http-header", line) for line in (http_headers or "").splitlines()] + [("outlink", f"{link} L a/@href") for link in links])
    about += "".join(f"warc-header: {line}\r\n" for line in given)
    out = []
    for kind, content_type, block in (("metadata", "application/warc-fields", about), ("conversion", "text/plain; charset=utf-8", plain_text(page))):
        body = block.encode("utf-8", "replace")
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {uri} {date} {source} {kind}')}>"
        headers = "WARC/1.1\r\n" + fields([
            ("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", record_id), ("WARC-Refers-To-Target-URI", uri), ("WARC-Refers-To-Date", date),
            ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Source-Payload-Digest", source), ("WARC-Block-Digest", digest(body)),
            ("Content-Type", content_type), ("Content-Length", str(len(body)))]) + carried
        out.append((own, kind, record_id, uri, date, source, digest(body), content_type, len(body), headers, block))
    return out


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response: its columns (but the payload) under ``source``, and the record's fields.

    ``responses`` has record_id, target_uri, warc_date (all strings),
    http_headers and payload (the decoded body). It may have warc_headers, the
    header lines of the source record, and payload_digest, its digest in the
    archive. Both are copied unchanged: the metadata record lists all headers,
    and both records carry those that don't describe the source alone. A digest
    is computed from the decoded body only where none is given. Missing values leave their
    fields out; an empty or null payload gives an empty text. Records have the
    same id in every run. ``headers``, an empty line and ``block`` make the
    record as it stands in an archive.
    """
    @F.pandas_udf(f"array<struct<{RECORD.replace(' ', ':').replace(',:', ',')}>>")
    def build(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        for columns in batches:
            yield pd.Series([[dict(zip(names, x, strict=True)) for x in derive(*(None if pd.isna(v) else v for v in row))] for row in zip(*columns, strict=True)], dtype=object)

    read = ["record_id", "target_uri", "warc_date", "http_headers", "payload"]
    optional = [F.col(c) if c in responses.columns else F.lit(None).cast("string") for c in ("warc_headers", "payload_digest")]
    rows = responses.withColumn("_records", build(*[F.col(c) for c in read], *optional))
    return rows.select(F.struct(*[c for c in responses.columns if c != "payload"]).alias("source"), F.inline("_records"))
