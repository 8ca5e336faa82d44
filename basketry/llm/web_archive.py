"""Write pages as WARC files and read WARC files back as a table of payload chunks.

A payload longer than a chunk becomes several WARC segments: the first in the
page's own record, the rest in ``continuation`` records.  Writer and reader
pass segments on as rows of record and chunk number with the digest of the
payload so far, so neither holds a whole long record.  Payloads seen before
are stored once and referred to by ``revisit`` records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.workers import prepare_workers
from basketry.session import job_dir

#: Payload bytes of a segment, about; segments end between characters.
CHUNK = 1 << 20
#: Payloads below this many bytes are stored again each time.
REVISIT_FROM = 1000
LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: int, chunk: int = 0) -> str:
    return f"<urn:page:{page_id}{f':{chunk}' if chunk else ''}>"


def _segments(date: str, chunk_bytes: int):
    """Turn pages into WARC records, one row for each, all but the final line end."""

    def head(fields: dict[str, object], length: int) -> bytes:
        lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {length}"]
        return (LINE.join(lines) + 2 * LINE).encode()

    def records(page_id: int, url: str | None, payload: memoryview, digest: str, origin: int | None) -> Iterator[bytes]:
        http = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: {len(payload)}{2 * LINE}".encode()
        url = None if url is None else "".join(url.split())
        fields = {
            "WARC-Type": "response" if origin is None else "revisit",
            "WARC-Record-ID": _name(page_id),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if origin is not None:
            yield head(fields | {"WARC-Refers-To": _name(origin), "WARC-Profile": PROFILE}, len(http)) + http
            return
        at, chunk = 0, 0
        while True:
            end = min(at + chunk_bytes, len(payload))
            while end < len(payload) and payload[end] & 0xC0 == 0x80:
                end += 1
            body, last = bytes(payload[at:end]), end == len(payload)
            if chunk:
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": _name(page_id, chunk),
                    "WARC-Date": date,
                    "WARC-Segment-Origin-ID": _name(page_id),
                    "WARC-Segment-Number": chunk + 1,
                    "WARC-Segment-Total-Length": len(http) + len(payload) if last else None,
                }
            elif not last:
                fields["WARC-Segment-Number"] = 1
            body = body if chunk else http + body
            yield head(fields, len(body)) + body
            if last:
                return
            at, chunk = end, chunk + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, urls, digests, origins = (batch.column(k).to_pylist() for k in (0, 1, 3, 4))
            out, size = [], 0
            for k, page_id in enumerate(ids):
                payload = memoryview(batch.column(2)[k].as_buffer() or b"")
                for record in records(page_id, urls[k], payload, digests[k], origins[k]):
                    out.append(record + LINE.encode())
                    size += len(record)
                    if size > 8 * CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()).cast(pa.string())], ["value"])
                        out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()).cast(pa.string())], ["value"])

    return run


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", chunk_bytes: int = CHUNK) -> None:
    """Write ``page_id, url, html`` as gzipped WARC files below ``path``.

    A null html is an empty payload.  Of pages with equal payloads of at least
    1000 bytes the one with the largest ``page_id`` is stored, the others refer
    to it.  ``date`` goes into every record.  Rows without a ``page_id`` are
    left out; rows that repeat one are all written.
    """
    prepare_workers(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    long = rows.where(F.octet_length("payload") >= REVISIT_FROM).select("page_id", "digest")
    groups = long.groupBy("digest").agg(F.max("page_id").alias("origin"), F.min("page_id").alias("least")).where("least < origin")
    again = long.join(groups.select("digest", "origin"), "digest").where("page_id < origin").distinct()
    records = rows.join(again, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "origin")
    # The text writer ends each row with the line end that completes a record.
    lines = records.mapInArrow(_segments(date, chunk_bytes), "value string")
    lines.write.option("lineSep", LINE).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def _page(name: str) -> int:
    return int(name.strip("<>").split(":")[2])


def _chunks(with_payload: bool):
    """Parse the lines of whole archive files into payload chunks."""
    names = ["page_id", "chunk", "record_type", "refers_to", "stated_digest", "bytes_so_far", "digest_so_far", "last", "payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields: dict[str, str] = {}
        http: dict[str, str] | None = None
        state, left, page = "between", 0, None
        out, size, body = [], 0, []

        def flush() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for line in pc.cast(batch.column(0), pa.binary()):
                line = line.as_buffer()
                if state == "between":
                    if line.size:
                        fields, state = {}, "head"
                    continue
                if state == "head":
                    if line.size:
                        key, _, value = line.to_pybytes().decode().partition(": ")
                        fields[key] = value
                        continue
                    left, state = int(fields["Content-Length"]), "body"
                    if fields["WARC-Type"] == "continuation":
                        page["chunk"] += 1
                    else:
                        page = {"id": _page(fields["WARC-Record-ID"]), "chunk": 0, "bytes": 0, "sha1": hashlib.sha1(), "head": fields}
                        http = {}
                    body, first = [], True
                    continue
                # a body: lines up to its length, with the line ends between them
                if http is not None:
                    left -= line.size + 2
                    if line.size:
                        key, _, value = line.to_pybytes().decode().partition(": ")
                        http[key] = value
                        if left > 0:
                            continue
                    page["length"], http = int(http["Content-Length"]), None
                    if left > 0:
                        continue
                    if left == 0 and page["head"]["WARC-Type"] != "revisit":
                        continue  # the empty payload's own line follows
                else:
                    if not first:
                        page["sha1"].update(b"\r\n")
                        page["bytes"] += 2
                        left -= 2
                        body.append(b"\r\n")
                    first = False
                    page["sha1"].update(line)
                    page["bytes"] += line.size
                    left -= line.size
                    if with_payload:
                        body.append(line.to_pybytes())
                    if left > 0:
                        continue
                head = page["head"]
                revisit = head["WARC-Type"] == "revisit"
                last = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
                origin = _page(head["WARC-Refers-To"]) if revisit else None
                stated = head["WARC-Payload-Digest"].removeprefix("sha1:")
                so_far = (page["length"], stated) if revisit else (page["bytes"], page["sha1"].hexdigest())
                out.append((page["id"], page["chunk"], head["WARC-Type"], origin, stated, *so_far, last, b"".join(body) if with_payload else None))
                size += so_far[0] if with_payload else 0
                state = "between"
                if len(out) >= 10_000 or size > 8 * CHUNK:
                    yield flush()
                    out, size = [], 0
        yield flush()

    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the archives below ``path`` as a row per record and chunk.

    Returns ``page_id, chunk, record_type, refers_to, stated_digest,
    bytes_so_far, digest_so_far, last, payload``.  Size and SHA-1 cover the
    payload up to and with the chunk; those of the ``last`` chunk are the whole
    payload's.  A revisit has no payload and states its original's figures.
    """
    prepare_workers(spark)
    schema = (
        "page_id long, chunk long, record_type string, refers_to long, stated_digest string, "
        "bytes_so_far long, digest_so_far string, last boolean, payload binary"
    )
    return spark.read.option("lineSep", LINE).text(path).mapInArrow(_chunks(with_payload), schema)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive the pages in a new folder and describe each page from what the archives hold."""
    path = job_dir(pages.sparkSession, "web_archive")
    write_archives(pages, path)
    return (
        read_archives(pages.sparkSession, path, with_payload=False)
        .where("last")
        .select("page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to")
    )
