"""Derived WARC records of crawled pages: link metadata and plain text.

Each response gives two records. The metadata record lists the page's title, language and
outgoing links; the conversion record holds its visible text. Both refer to the response
by its record id, carry its target and its header fields, and have digests of their own
block and of the payload they were made from, so every derived text can be traced back.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.page_tree import read_page, visible_text

RECORD_END = "\r\n\r\n"
LINK = re.compile(r"<(a|area|img|link|script|iframe)\b[^>]*?\s(href|src)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title|\Z)", re.I | re.S)
LANGUAGE = re.compile(r"<html\b[^>]*?\slang\s*=\s*[\"']?([A-Za-z0-9-]+)", re.I)

SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, content_type string, "
    "source_payload_digest string, block_digest string, block string"
)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_urn(*parts: str) -> str:
    """A record id that is the same whenever the same record is derived again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def page_fields(url: str, source: str) -> str:
    """The metadata block: one ``name: value`` line for title, language and each link in page order."""
    lines = []
    if (title := TITLE.search(source)) and (words := " ".join(html.unescape(title.group(1)).split())):
        lines.append(f"title: {words}")
    if language := LANGUAGE.search(source):
        lines.append(f"language: {language.group(1)}")
    for tag, attribute, *values in LINK.findall(source):
        link = "".join(html.unescape("".join(values)).split())
        try:
            target = urljoin(url, link)
        except ValueError:  # not a URL, such as an unclosed bracket
            target = link
        lines.append(f"outlink: {target} {tag.lower()}/@{attribute.lower()}")
    return "".join(line + "\r\n" for line in lines)


def _derive(url: str | None, source: str | None, given_id: str | None) -> list[tuple]:
    url, source = url or "", source or ""
    payload = digest(source.encode("utf-8", "replace"))
    refers_to = given_id or record_urn("response", url, payload)
    blocks = (
        ("metadata", "application/warc-fields", page_fields(url, source)),
        ("conversion", "text/plain; charset=utf-8", visible_text(read_page(source))),
    )
    return [
        (kind, record_urn(kind, refers_to), refers_to, url, media, payload, digest(block.encode("utf-8", "replace")), block)
        for kind, media, block in blocks
    ]


def derive_records(responses: DataFrame, url: str = "url", payload: str = "html", record_id: str | None = None) -> DataFrame:
    """Two rows for every response: its metadata record and its conversion record.

    All other columns of the response, its header fields among them, are kept as a struct
    ``source``. Without a ``record_id`` column the response's id is derived from its URL and
    payload, so equal captures share it. NULL URLs and payloads count as empty.
    """

    @F.pandas_udf(f"array<struct<{SCHEMA.replace(' string', ':string')}>>")
    def derive(urls: pd.Series, payloads: pd.Series, ids: pd.Series) -> pd.Series:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pd.Series([[dict(zip(names, r)) for r in _derive(*row)] for row in zip(urls, payloads, ids)], dtype=object)

    given = F.col(record_id) if record_id else F.lit(None)
    source = F.struct(*[F.col(c) for c in responses.columns if c not in (url, payload)] or [F.lit(None).alias("none")])
    return responses.select(source.alias("source"), F.explode(derive(F.col(url), F.col(payload), given.cast("string"))).alias("r")).select("source", "r.*")


def serialized(records: DataFrame, date: str) -> DataFrame:
    """The records as WARC text in one column ``value``; ``date`` is the time of derivation, as 2024-01-31T00:00:00Z.

    Header fields of the source are repeated with the prefix ``WARC-Source-``. Written with
    ``.write.option("lineSep", RECORD_END).text(path)`` each file is a WARC file.
    """
    fields = [
        ("WARC-Type", F.col("record_type")),
        ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Refers-To", F.col("refers_to")),
        ("WARC-Target-URI", F.nullif(F.col("target_uri"), F.lit(""))),
        ("WARC-Block-Digest", F.col("block_digest")),
        ("WARC-Source-Payload-Digest", F.col("source_payload_digest")),
        *[(f"WARC-Source-{name}", F.col("source")[name].cast("string")) for name in records.schema["source"].dataType.names],
        ("Content-Type", F.col("content_type")),
        ("Content-Length", F.octet_length("block").cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields]
    return records.select(F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit("\r\n"), "block").alias("value"))
