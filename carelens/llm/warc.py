"""Write web pages to WARC archives and read archives back, reassembling segmented records."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.tables import map_batches, written
from carelens.session import run_folder
from carelens.sources.tables import read_table

VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: Blocks longer than this are split into continuation records.
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 0
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "record_id string, record_type string, refers_to string, payload_digest string, segment int, total_length long, payload_bytes long, problem string, block binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    parts = [payload[at : at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; broken framing raises ValueError."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        if end < 0:
            raise ValueError("chunk without a size line")
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2 + size
        if not size:
            return b"".join(parts)
        if body[at : at + 2] != b"\r\n":
            raise ValueError("chunk of another size than stated")
        parts.append(body[end + 2 : at])
        at += 2


def _record(kind: str, name: str, block: bytes, **fields: str) -> bytes:
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return VERSION + "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def page_records(name: str, uri: str, payload: bytes, refers_to: str | None, segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    about = {"WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        return [_record("revisit", name, HTTP_HEAD, WARC_Refers_To=f"<{refers_to}>", WARC_Profile=REVISIT_PROFILE, **about)]
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record("response", name, block, **about)]
    records = [_record("response", name, block[:segment_bytes], WARC_Segment_Number="1", **about)]
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        total = {"WARC_Segment_Total_Length": str(len(block))} if at + segment_bytes >= len(block) else {}
        records.append(_record("continuation", f"{name}:{number}", block[at : at + segment_bytes], WARC_Segment_Number=str(number), WARC_Segment_Origin_ID=f"<{name}>", **total))
    return records


def write_archive(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files under ``path``.

    Of pages with equal payloads the one with the largest id is stored; the
    others become revisit records that refer to it.  A null page is empty, a
    null address too.  Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = pages.filter(F.length("payload") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("n"))
    owners = written(repeated.filter("n > 1").drop("n"), "warc-repeated-payloads")
    linked = pages.join(owners, "digest", "left").select("page_id", "url", "payload", F.when(F.col("owner") != F.col("page_id"), F.col("owner")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, url, payload, owner in zip(*(c.to_pylist() for c in batch.columns)):
                url = url.replace("\r", "%0D").replace("\n", "%0A")
                rows += page_records(f"urn:page:{page}", url, payload, None if owner is None else f"urn:page:{owner}")
            yield pa.record_batch([pa.array(rows, pa.binary())], names=["record"])

    # The text writer ends every record with the archive's own record separator.
    records = linked.transform(map_batches, run, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _parse(stream: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a stream of bytes."""
    held, size, needed = [], 0, 1
    for data in stream:
        held.append(data)
        size += len(data)
        if size < needed:
            continue
        buffer, at = b"".join(held), 0
        while True:
            while buffer.startswith(VERSION, at):
                at += len(VERSION)
            end = buffer.find(b"\r\n\r\n", at)
            if end < 0:
                needed = len(buffer) - at + 1
                break
            fields = dict(line.partition(": ")[::2] for line in buffer[at:end].decode().split("\r\n"))
            stop = end + 4 + int(fields["Content-Length"])
            if stop > len(buffer):
                needed = stop - at
                break
            yield fields, buffer[end + 4 : stop]
            at = min(stop + 4, len(buffer))
        held = [buffer[at:]]
        size = len(held[0])


def _finish(block: bytes, stated: str | None) -> tuple[int | None, str | None, str | None]:
    """Payload length, digest and problem of a whole HTTP block."""
    head, _, body = block.partition(b"\r\n\r\n")
    try:
        payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    except ValueError as error:
        return None, None, str(error)
    digest = payload_digest(payload)
    return len(payload), digest, None if stated in (None, digest) else "payload differs from its digest"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per page stored in the gzipped WARC files under ``path``.

    Continuation records are grouped by the record they continue, ordered by
    segment number and joined; the whole must have the stated length.  Then
    chunked framing is undone and the payload checked against its digest.
    Returns ``record_id``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` (of the record referred to, for a
    revisit) and ``problem``, null for a sound record.
    """
    # Split where records begin; the parser puts back what a payload may hold of that mark.
    lines = spark.read.option("lineSep", VERSION.decode()).text(path).select(F.col("value").cast("binary"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (VERSION.join([*batch.column(0).to_pylist(), b""]) for batch in batches)
        rows: list[tuple] = []
        held = 0
        for fields, block in _parse(stream):
            kind, name = fields["WARC-Type"], fields["WARC-Record-ID"][1:-1]
            digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
            segment = int(fields["WARC-Segment-Number"]) if "WARC-Segment-Number" in fields else None
            total = int(fields["WARC-Segment-Total-Length"]) if "WARC-Segment-Total-Length" in fields else None
            if kind == "revisit":
                rows.append((name, kind, fields.get("WARC-Refers-To", "<>")[1:-1], digest, None, None, None, None, None))
            elif segment is None:
                length, found, problem = _finish(block, digest)
                rows.append((name, kind, None, found or digest, None, None, length, problem, None))
            else:
                rows.append((fields.get("WARC-Segment-Origin-ID", f"<{name}>")[1:-1], kind, None, digest, segment, total, None, None, block))
                held += len(block)
            if len(rows) >= 5_000 or held >= 16 << 20:
                yield _record_batch(rows)
                rows, held = [], 0
        if rows:
            yield _record_batch(rows)

    records = written(lines.transform(map_batches, parse, RECORDS), "warc-records")
    segments = records.filter("segment is not null").repartition("record_id").sortWithinPartitions("record_id", "segment")
    whole = records.filter("segment is null").unionByName(segments.transform(map_batches, _reassemble, RECORDS)).drop("block", "segment", "total_length")
    stored = whole.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"))
    revisits = whole.filter("record_type = 'revisit'").drop("payload_bytes").join(stored, "refers_to", "left").withColumnRenamed("_bytes", "payload_bytes")
    return whole.filter("record_type <> 'revisit'").unionByName(revisits)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    text, long = pa.string(), pa.int64()
    types = [text, text, text, text, pa.int32(), long, long, text, pa.binary()]
    names = [column.split(" ")[0] for column in RECORDS.split(", ")]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted segments into whole records."""
    current, parts, digest, total, numbers = None, [], None, None, []

    def finished() -> tuple:
        block = b"".join(parts)
        if numbers != list(range(1, len(numbers) + 1)) or total is None:
            length, found, problem = None, None, "segments are missing or repeated"
        elif total != len(block):
            length, found, problem = None, None, "segments have another total length than stated"
        else:
            length, found, problem = _finish(block, digest)
        return current, "response", None, found or digest, None, None, length, problem, None

    for batch in batches:
        for row in batch.select(["record_id", "payload_digest", "segment", "total_length", "block"]).to_pylist():
            if row["record_id"] != current:
                if current is not None:
                    yield _record_batch([finished()])
                current, parts, digest, total, numbers = row["record_id"], [], None, None, []
            parts.append(row["block"])
            numbers.append(row["segment"])
            digest = digest or row["payload_digest"]
            total = total or row["total_length"]
    if current is not None:
        yield _record_batch([finished()])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archive holds of each: an index to look pages up in."""
    path = f"{run_folder(spark, 'warc')}/archive"
    write_archive(read_table(spark, data_dir, "pages"), path)
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read_archive(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )
