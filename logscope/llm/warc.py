"""Web pages as WARC archives: writing them, and putting segmented records together again.

A page's HTTP response is sent in chunks, as web servers do, and cut into segments
where it is long, so that neither side holds a large record. Reading groups the
continuation records by the record they continue, orders them, checks the total
length and removes the framing of the chunks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
#: Bytes of a page per chunk of its response, and of a response per record.
CHUNK, SEGMENT = 8192, 65_536
#: Shorter pages are stored whole even if another page is equal.
LEAST_REVISIT = 1000
#: What stands before a page's id and digest in the id of its record.
RECORD = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes) -> bytes:
    """``payload`` in the framing of a chunked transfer.

    The line that begins a record never occurs in the result, as a chunk ends within it.
    """
    parts = []
    for at in range(0, len(payload), CHUNK):
        pieces = payload[at : at + CHUNK].split(VERSION)
        for nth, piece in enumerate(pieces):
            piece = (VERSION[4:] if nth else b"") + piece + (VERSION[:4] if nth < len(pieces) - 1 else b"")
            parts += [b"%x\r\n" % len(piece), piece, b"\r\n"] if piece else []
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked transfer; None if it is damaged. Extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        at, size = end + 2, int(size, 16)
        if size == 0:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            return None
        parts.append(body[at : at + size])
        at += size + 2


def _record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return VERSION + "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(page: str, url: str | None, payload: bytes, digest: str, original: str | None, date: str) -> Iterator[bytes]:
    """The records of one page: a revisit of ``original``, or a response with its continuations."""
    name = f"<{RECORD}{page}:{digest}>"
    fields = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
    kind = "application/http; msgtype=response"
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original is not None:
        refers = {"WARC-Refers-To": f"<{RECORD}{original}:{digest}>", "WARC-Profile": SAME_PAYLOAD, "Content-Type": kind}
        yield _record("revisit", fields | refers, f"{head}Content-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    cuts = range(0, len(block), SEGMENT)
    whole = len(cuts) == 1
    yield _record("response", fields | {"Content-Type": kind, "WARC-Segment-Number": None if whole else "1"}, block[:SEGMENT])
    for number, at in enumerate(cuts[1:], 2):
        own = {"WARC-Record-ID": f"<{RECORD}{page}:{digest}:{number}>", "WARC-Date": date, "WARC-Target-URI": url}
        own |= {"WARC-Segment-Origin-ID": name, "WARC-Segment-Number": str(number)}
        last = {"WARC-Segment-Total-Length": str(len(block))} if number == len(cuts) else {}
        yield _record("continuation", own | last, block[at : at + SEGMENT])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record per row of ``pages`` into gzipped archives at ``folder``, one per task.

    Of equal pages of at least ``LEAST_REVISIT`` bytes, only that with the largest id is
    stored; the others become revisits of it. A NULL page is an empty one. Rows that
    repeat an id and its page repeat its record. A row without an id gets a record without
    one, and is a revisit if an equal page has an id.
    """
    payload = F.coalesce(F.encode(html_col, "utf-8"), F.lit(b""))
    url = F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = rows.where(F.octet_length("payload") >= LEAST_REVISIT).select("id", "digest")
    # Only pages that have an equal one need to look it up.
    latest = large.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
    repeated = latest.select(F.col("digest").alias("_digest"), "original")
    joined = rows.join(repeated, (F.col("digest") == F.col("_digest")) & (F.octet_length("payload") >= LEAST_REVISIT), "left")
    original = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original"))

    def name(value: Column) -> Column:
        return F.url_encode(value.cast("string"))

    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    source = joined.select(F.coalesce(name(F.col("id")), F.lit("")), "url", "payload", "digest", name(original), date)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            records = [record for row in rows for record in page_records(*row)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # Spark's text writer takes any bytes, and the separator is the end of a record.
    records = source.mapInArrow(write, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _fields(lines: bytes) -> dict[bytes, bytes]:
    """Header fields by their lower-cased names."""
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed_record(record: bytes) -> tuple[dict[bytes, bytes], bytes | None]:
    """Header and block of a record without its version line; the block is None if it is cut short."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = fields.get(b"content-length", b"")
    whole = size.isdigit() and rest[int(size) :].strip(b"\r\n") == b"" and len(rest) >= int(size)
    return fields, rest[: int(size)] if whole else None


def page_of(fields: dict[bytes, bytes], block: bytes | None) -> dict:
    """The page in a response or revisit record whose whole block is ``block``.

    A revisit has no payload; its HTTP header tells the length. ``intact`` is false if the
    block is damaged or the payload does not have the digest that the record names.
    """
    head, _, body = (block or b"").partition(b"\r\n\r\n")
    http = _fields(head)
    digest = fields.get(b"warc-payload-digest", b"").removeprefix(b"sha1:").decode()
    revisit = fields[b"warc-type"] == b"revisit"
    payload = None
    if block is not None and not revisit:
        payload = unchunked(body) if http.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    size = http.get(b"content-length", b"")
    return {
        "record": fields.get(b"warc-record-id", b"").decode(errors="replace"),
        "refers": fields[b"warc-refers-to"].decode(errors="replace") if b"warc-refers-to" in fields else None,
        "url": fields[b"warc-target-uri"].decode(errors="replace") if b"warc-target-uri" in fields else None,
        "record_type": fields[b"warc-type"].decode(errors="replace"),
        "payload": payload,
        "payload_bytes": len(payload) if payload is not None else int(size) if revisit and size.isdigit() else None,
        "payload_digest": digest or None,
        "intact": block is not None if revisit else payload is not None and digest in ("", hashlib.sha1(payload).hexdigest()),
    }


PAGE = pa.schema(
    [(name, pa.string()) for name in ("record", "refers", "url", "record_type")]
    + [("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())]
)
PAGE_COLUMNS = "record string, refers string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, intact boolean"


def _whole_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = map(parsed_record, batch.column(0).to_pylist())
        wanted = (r for r in records if r[0].get(b"warc-type") in (b"response", b"revisit") and b"warc-segment-number" not in r[0])
        yield pa.RecordBatch.from_pylist([page_of(*r) for r in wanted], PAGE)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments by the id of the record that they continue or, for the first one, are."""
    for batch in batches:
        rows = []
        for record in batch.column(0).to_pylist():
            fields, _ = parsed_record(record)
            number = fields.get(b"warc-segment-number", b"")
            if number.isdigit():
                origin = fields.get(b"warc-segment-origin-id", fields.get(b"warc-record-id", b""))
                rows.append((origin, int(number), record))
        origin, number, record = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(origin, pa.binary()), pa.array(number, pa.int32()), pa.array(record, pa.binary())], ["origin", "number", "record"]
        )


def reassembled(segments: list[bytes]) -> dict | None:
    """The page whose segments are ``segments`` in order; None if the first is missing.

    It is damaged unless the numbers run from 1 without gaps and the last segment names the total length.
    """
    parts = [parsed_record(s) for s in segments]
    first = parts[0][0]
    if first.get(b"warc-segment-number") != b"1":
        return None
    numbers = [int(fields[b"warc-segment-number"]) for fields, _ in parts]
    blocks = [block for _, block in parts]
    total = parts[-1][0].get(b"warc-segment-total-length")
    whole = numbers == list(range(1, len(parts) + 1)) and None not in blocks and total == b"%d" % sum(map(len, blocks))
    return page_of(first, b"".join(blocks) if whole else None)


def _joined_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = []
        for segments in batch.column(0).to_pylist():
            by_number = {s["number"]: s["record"] for s in segments}
            page = reassembled([by_number[n] for n in sorted(by_number)])
            # A repeated row of pages has repeated all of its segments.
            pages += [page] * sum(s["number"] == 1 for s in segments) if page else []
        yield pa.RecordBatch.from_pylist(pages, PAGE)


def read_archives(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """The pages in the archives at ``folder``, one row per response or revisit record.

    Returns ``page_id`` and ``refers_to`` (of ``id_type``; NULL for records with ids that
    ``write_archives`` did not give), ``url``, ``record_type``, ``payload``, ``payload_bytes``,
    ``payload_digest`` and ``intact``. Damaged records have no payload. Continuations whose
    first record is missing give no row.
    """
    lines = spark.read.option("lineSep", VERSION.decode()).text(folder)
    segmented = lines.where(F.contains("value", F.lit("WARC-Segment-Number:")))
    records = [part.select(F.col("value").cast("binary").alias("record")) for part in (lines, segmented)]
    grouped = records[1].mapInArrow(_segments, "origin binary, number int, record binary").groupBy("origin")
    joined = grouped.agg(F.collect_list(F.struct("number", "record")).alias("segments")).select("segments")
    pages = records[0].mapInArrow(_whole_pages, PAGE_COLUMNS).union(joined.mapInArrow(_joined_pages, PAGE_COLUMNS))

    def page_id(record: str) -> Column:
        name = F.regexp_extract(record, f"^<{RECORD}([^:]+):[0-9a-f]+>$", 1)
        return F.url_decode(F.when(name != "", name)).cast(id_type)

    return pages.select(
        page_id("record").alias("page_id"),
        page_id("refers").alias("refers_to"),
        *[name for name in PAGE.names if name not in ("record", "refers")],
    )
