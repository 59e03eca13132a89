"""Web archives: writing, normalising and reading WARC files.

Crawlers often leave an archive as one long gzip stream, which can only be read
from its beginning.  The normaliser inflates such a file once and writes every
record as a gzip member of its own, with an index of offsets beside it, so that
any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterator
from itertools import batched, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.files import attempt_name, open_folder
from cardflow.llm.landing import join_spread, landed, scratch_path

GZIP = 16 + zlib.MAX_WBITS
CHUNK = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "file string, offset long, length long"
RECORD_COLUMNS = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest")
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_urn(page_id: int | None) -> str:
    return "<urn:page:none>" if page_id is None else f"<urn:page:{page_id}>"


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


def _one_line(value: str | None) -> str:
    """A header value can't hold line ends or other control characters."""
    return "".join(c if c >= " " else f"%{ord(c):02X}" for c in value or "")


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, whose length is the full payload's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_page_urn(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {_one_line(url)}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_page_urn(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """Fields of one record; a response's length and digest come from its payload itself."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "page_id": _page_of(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _page_of(fields.get("warc-refers-to")),
        "payload_bytes": int(_headers(http)["content-length"]) if revisit else len(payload),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload": None if revisit else payload,
    }


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Cut an inflated archive into records; holds one record and one chunk at a time."""
    held = bytearray()
    wanted = 0
    for chunk in chunks:
        held += chunk
        while True:
            if not wanted:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                wanted = end + 4 + int(_headers(bytes(held[:end]))["content-length"]) + 4
            if len(held) < wanted:
                break
            yield bytes(held[:wanted])
            del held[:wanted]
            wanted = 0
    if held:
        raise ValueError(f"archive ends inside a record: {len(held)} bytes are left")


def inflate(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, in bounded pieces."""
    engine = zlib.decompressobj(GZIP)
    data = stream.read(CHUNK)
    while data:
        piece = engine.decompress(data, CHUNK)
        if piece:
            yield piece
        data = engine.unconsumed_tail
        if engine.eof:
            data, engine = engine.unused_data, zlib.decompressobj(GZIP)
        data = data or stream.read(CHUNK)


def write_archives(pages: DataFrame, folder: str, *, level: int = 1) -> DataFrame:
    """Write rows of ``page_id, url, html, first_id, revisit`` as WARC files.

    Each task writes one file, a single gzip stream.  Returns ``file``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(len(batch))):
            if out is None:
                system, path = open_folder(folder)
                name = attempt_name("crawl", ".warc.gz")
                out = system.open_output_stream(f"{path}/{name}", compression=None)
                engine = zlib.compressobj(level, zlib.DEFLATED, GZIP)
            payload = (row["html"] or "").encode()
            out.write(engine.compress(format_record(row["page_id"], row["url"], payload, row["first_id"], row["revisit"])))
        if out is not None:
            out.write(engine.flush())
            out.close()
            yield pa.record_batch({"file": pa.array([name])})

    return landed(pages.mapInArrow(write, "file string"), "crawls")


def normalise_archives(files: DataFrame, source: str, target: str, *, level: int = 6) -> DataFrame:
    """Rewrite whole-stream archives with one gzip member per record.

    ``files`` names the archives in ``source``.  Beside each new file in ``target``
    lies ``.idx``, one JSON line of ``offset, length, id, type`` per record.  Returns
    the index, ``file, offset, length``.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for old in (name for batch in batches for name in batch["file"]):
            (read, src), (write, dst) = open_folder(source), open_folder(target)
            name = attempt_name(old.removesuffix(".warc.gz"), ".warc.gz")
            rows, offset = [], 0
            with (
                read.open_input_stream(f"{src}/{old}", compression=None) as stream,
                write.open_output_stream(f"{dst}/{name}", compression=None) as out,
                write.open_output_stream(f"{dst}/{name}.idx", compression=None) as index,
            ):
                for record in split_records(inflate(stream)):
                    engine = zlib.compressobj(level, zlib.DEFLATED, GZIP)
                    member = engine.compress(record) + engine.flush()
                    out.write(member)
                    fields = _headers(record.partition(b"\r\n\r\n")[0])
                    entry = {"offset": offset, "length": len(member), "id": fields["warc-record-id"], "type": fields["warc-type"]}
                    index.write(json.dumps(entry).encode() + b"\n")
                    rows.append((name, offset, len(member)))
                    offset += len(member)
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=["file", "offset", "length"])
                        rows = []
            yield pd.DataFrame(rows, columns=["file", "offset", "length"])

    spread = files.repartition(max(files.count(), 1), "file")
    return landed(spread.mapInPandas(rewrite, INDEX), "offsets")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, each read alone from its offset."""

    numbers = dict.fromkeys(("page_id", "refers_to", "payload_bytes"), pa.int64())
    schema = pa.schema([(name, numbers.get(name, pa.string())) for name in RECORD_COLUMNS] + [("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            rows = sorted(batch.to_pylist(), key=lambda r: r["file"])
            for name, group in groupby(rows, key=lambda r: r["file"]):
                with system.open_input_file(f"{path}/{name}") as file:
                    for part in batched(group, 500):
                        found = [parse_record(zlib.decompress(file.read_at(r["length"], r["offset"]), GZIP)) for r in part]
                        yield pa.RecordBatch.from_pylist(found, schema=schema)

    return index.mapInArrow(read, RECORD)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``first_id``, the smallest ``page_id`` with an equal payload, and ``revisit``.

    Payloads under ``min_bytes`` are never revisits.  Pages repeated with the
    same id and payload are all responses.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    firsts = keyed.filter(F.octet_length("html") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    repeated = landed(firsts.filter("n > 1").drop("n"), "payloads")
    revisit = F.coalesce(~F.equal_null("page_id", "first_id"), F.lit(False)) & F.col("first_id").isNotNull()
    return join_spread(keyed, repeated, "digest", "page_id").select("page_id", "url", "html", "first_id", revisit.alias("revisit"))


def archive_pages(pages: DataFrame, folder: str | None = None, *, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as WARC files and return the records read back.

    Files go to ``folder`` (below the session's checkpoint folder by default):
    the crawl as it was written in ``crawl``, the normalised archives with
    their indexes in ``records``.

    Null html is an empty payload, a null url an empty address.  Of equal
    payloads the smallest ``page_id`` is the response that the others refer to;
    a null ``page_id`` is never the smallest.  Other columns are ignored; an
    empty table gives no records.
    """
    folder = folder or scratch_path(pages.sparkSession, "archive")
    crawls = write_archives(mark_revisits(pages, min_revisit_bytes), f"{folder}/crawl")
    index = normalise_archives(crawls, f"{folder}/crawl", f"{folder}/records")
    return read_records(index, f"{folder}/records")
