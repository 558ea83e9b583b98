"""Write pages as WARC archives, and read archives in parallel from any byte on.

An archive is a row of gzip members, one for each record, so a reader can start at any member.  The
reader gives each task a range of bytes.  The task looks for the gzip magic number, decodes what
follows to see whether a record begins there, and owns the records that start within its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.llm.shipping import ship_package
from locuspick.session import materialize, new_run_dir

# Payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000

_MAGIC = b"\x1f\x8b\x08"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URI = "urn:page:"
_READ_BYTES = 1 << 20

RECORD_SCHEMA = ("path string, offset long, record_type string, target_uri string, page_id long, refers_to long, "
                 "payload_bytes long, payload_digest string, payload binary, intact boolean")


def plan_records(pages: DataFrame) -> DataFrame:
    """Which pages are stored and which only refer to an equal payload.

    Takes ``page_id``, ``url`` and ``html``.  Of equal payloads of at least ``MIN_REVISIT_BYTES``
    bytes, the page with the largest identifier is stored; rows that repeat it are stored too.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    stored = (rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    refers = F.when(F.coalesce(F.col("page_id") != F.col("stored_id"), F.col("stored_id").isNotNull()), F.col("stored_id"))
    return (rows.join(stored, "payload_digest", "left")
            .select("page_id", "url", "payload_digest", "payload_bytes", refers.alias("refers_to"),
                    F.when(refers.isNull(), F.col("payload")).alias("payload")))


def _one_line(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A")


def encode_record(page_id, url, digest: str, size: int, refers_to, payload: bytes | None, date: str) -> bytes:
    """One record as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"") if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <{_PAGE_URI}{'' if page_id is None else page_id}>"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_one_line(url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_PAGE_URI}{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per task below ``folder`` and return ``path``, ``bytes`` and ``records`` of each.

    The folder must be one that all executors share.  Each attempt of a task writes a file of its
    own and only the files of the attempts that succeeded are returned, so a lost executor leaves
    no half archive among them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = pafs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz"
        count = size = 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for r in batch.to_pylist():
                    member = encode_record(r["page_id"], r["url"], r["payload_digest"], r["payload_bytes"],
                                           r["refers_to"], r["payload"], date)
                    out.write(member)
                    count, size = count + 1, size + len(member)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size], "records": [count]})

    ship_package(records.sparkSession)
    return materialize(records.mapInArrow(run, "path string, bytes long, records long"))


# A record's header, with the two fields that none may lack.
_HEADER = re.compile(rb"WARC/1\.\d\r\n(?=(?:.+\r\n)*?warc-type:)(?=(?:.+\r\n)*?content-length: *\d)(?:.+\r\n)+\r\n", re.IGNORECASE)


class _Window:
    """Bytes of a file from a moving position on."""

    def __init__(self, file, position: int):
        self.file, self.start, self.data = file, position, bytearray()
        file.seek(position)

    def more(self) -> bool:
        piece = self.file.read(_READ_BYTES)
        self.data += piece
        return bool(piece)

    def drop(self, count: int) -> None:
        del self.data[:count]
        self.start += count


def _decode(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The record of the gzip member at ``at`` and where the member ends; None if none begins there."""
    reader, parts, known = zlib.decompressobj(31), [], b""
    piece, fed = window.data[at:], len(window.data)
    while True:
        try:
            parts.append(reader.decompress(piece))
        except zlib.error:
            return None
        if len(known) < 7:
            known += parts[-1][:7]
            if not b"WARC/1.".startswith(known[:7]):
                return None
        if reader.eof:
            return b"".join(parts), len(window.data) - len(reader.unused_data)
        if not window.more():
            return None
        piece, fed = window.data[fed:], len(window.data)


def records_in_range(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each record that starts at ``start`` or later and before ``end``."""
    window = _Window(file, start)
    while window.start < end:
        at = window.data.find(_MAGIC)
        if at < 0:
            # Keep two bytes: the magic number may go on in the next piece.
            window.drop(max(0, len(window.data) - 2))
            if not window.more():
                return
            continue
        if window.start + at >= end:
            return
        found = _decode(window, at)
        # A member inside a payload that was stored as it is may begin like a record.
        if found is None or not _HEADER.match(found[0]):
            window.drop(at + 1)
        else:
            yield window.start + at, found[0]
            window.drop(found[1])


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_PAGE_URI)
    return int(number) if number.lstrip("-").isdigit() else None


def _sha1_of(stated: str | None) -> str | None:
    """A digest header's value in hexadecimal; None if it is missing or of another kind."""
    kind, _, value = (stated or "").partition(":")
    if kind.strip().lower() != "sha1":
        return None
    value = value.strip()
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def parse_record(record: bytes) -> dict:
    """The columns of one record of any type and any writer.

    The payload of an HTTP response or request is what follows its header; that of other records is
    their whole block.  ``intact`` tells whether the payload has the SHA-1 that the record states, and
    is null if it states none.  A revisit has no payload, so its size and digest are those stated.
    """
    head, _, body = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    block = body[:int(fields["content-length"])]
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    revisit, stated = fields["warc-type"] == "revisit", _sha1_of(fields.get("warc-payload-digest"))
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    digest = stated if revisit else hashlib.sha1(payload).hexdigest()
    return {"record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
            "page_id": _page_of(fields.get("warc-record-id")), "refers_to": _page_of(fields.get("warc-refers-to")),
            "payload_bytes": (sizes[0] if sizes else None) if revisit else len(payload), "payload_digest": digest,
            "payload": None if revisit else payload, "intact": None if revisit or stated is None else digest == stated}


def read_archives(files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Records of the archives in ``files`` (``path``, ``bytes``), one task per ``split_bytes`` of a file."""
    ranges = files.where("bytes > 0").select("path", F.explode(
        F.expr(f"sequence(0L, bytes - 1, {split_bytes}L)")).alias("start"))
    tasks = max(1, ranges.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                system, path = pafs.FileSystem.from_uri(r["path"])
                with system.open_input_file(path) as file:
                    held, size = [], 0
                    for offset, record in records_in_range(file, r["start"], r["start"] + split_bytes):
                        held.append({"path": r["path"], "offset": offset, **parse_record(record)})
                        size += len(record)
                        if size > 8 * _READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema=_ARROW_SCHEMA)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema=_ARROW_SCHEMA)

    ship_package(files.sparkSession)
    return ranges.repartition(tasks, "path", "start").mapInArrow(run, RECORD_SCHEMA)


_ARROW_SCHEMA = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()),
                           ("target_uri", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("intact", pa.bool_())])


def round_trip(pages: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Archive all pages in the shared work folder and read the records back."""
    folder = new_run_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(plan_records(pages), folder), split_bytes)
