"""WARC derivatives: metadata and plain-text records for archived responses.

A web archive holds one response record per capture.  From each, this module
builds two records that refer to it: ``metadata`` with the capture's HTTP
status, source headers and digest, and ``conversion`` with the page as plain
text.  Record ids are derived from the response's id, so building the records
twice gives the same archive.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
DERIVATIVES = ("metadata", "conversion")
_HIDDEN = re.compile(r"<(script|style|head)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.I | re.S)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol"
                    r"|p|pre|section|table|td|th|tr|ul)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*(?:>|\Z)")
_CHARSET = re.compile(r"charset=\"?([\w.:-]+)", re.I)
_CHUNK_SIZE = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")

OUTPUT = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
          "content_type string, payload_digest string, record binary")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)], body


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; one that is not chunked stays as it is."""
    chunks, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        begin, length = size.end(), int(size[1], 16)
        if not length:
            return b"".join(chunks)
        chunks.append(body[begin:begin + length])
        at = begin + length + 2
    return b"".join(chunks) or body


def _inflated(data: bytes, window: int) -> bytes:
    """Decompressed data, as far as it is intact; data that is not compressed stays as it is."""
    out, coder = [], zlib.decompressobj(window)
    try:
        for at in range(0, len(data), 4096):
            piece = data[at:at + 4096]
            while piece:
                out.append(coder.decompress(piece))
                piece = coder.unused_data
                if coder.eof:
                    coder = zlib.decompressobj(window)
    except zlib.error:
        pass
    return b"".join(out) if any(out) else data


def decoded_body(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The body without the chunks, gzip and deflate codings its headers name; other codings stay."""
    for header in ("transfer-encoding", "content-encoding"):
        codings = ",".join(value for name, value in headers if name.lower() == header).lower().split(",")
        for coding in reversed([c.strip() for c in codings]):
            if coding == "chunked":
                body = _joined_chunks(body)
            elif coding in ("gzip", "x-gzip"):
                body = _inflated(body, 31)
            elif coding == "deflate":
                # some servers leave out the zlib header
                wrapped = len(body) > 1 and body[0] & 15 == 8 and int.from_bytes(body[:2]) % 31 == 0
                body = _inflated(body, 15 if wrapped else -15)
    return body


def plain_text(body: bytes, content_type: str) -> str:
    """The visible text of a page, one line per block, character references decoded."""
    charset = _CHARSET.search(content_type)
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    if "html" in content_type.lower():
        text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", text))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def write_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record; the length and the block's digest are added."""
    fields = [*fields, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in fields)]
    return b"\r\n".join([*lines, b"", block, b"", b""])


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and block of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.decode().split(": ", 1) for line in head.split(b"\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def derive(record_id: str, uri: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response, as rows of ``OUTPUT``."""
    status, headers, body = split_http(block or b"")
    source = {name.lower(): value for name, value in headers}
    payload, rows = digest(body), []
    kept = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in headers),
            ("source-payload-digest", payload)]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in kept)),
              "conversion": ("text/plain; charset=utf-8", plain_text(decoded_body(body, headers),
                                                                      source.get("content-type", "text/html")))}
    for kind in DERIVATIVES:
        content_type, text = blocks[kind]
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>"
        fields = [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", record_id),
                  ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Payload-Digest", payload),
                  ("Content-Type", content_type)]
        record = write_record([(k, " ".join(v.split())) for k, v in fields if v is not None], text.encode("utf-8", "replace"))
        rows.append((own_id, kind, record_id, uri, date, content_type, payload, record))
    return rows


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for every response.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` (text) and
    ``block`` (the HTTP response as bytes); other columns are ignored.  The
    result has the new record's fields and ``record``, the complete WARC
    record to append to an archive.  Chunked, gzip and deflate bodies are decoded
    for the text; ``payload_digest`` is that of the source's bytes as stored.  A
    null or empty block gives records with an empty status and text, null
    fields are left out of the record, and a null id is written as an empty
    reference.
    """
    names = [part.split()[0] for part in OUTPUT.split(", ")]
    kinds = [pa.string()] * 7 + [pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [row for values in zip(*(c.to_pylist() for c in part.columns)) for row in derive(*values)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return responses.select(F.coalesce("record_id", F.lit("")), "target_uri", "warc_date", "block") \
        .mapInArrow(run, OUTPUT)
