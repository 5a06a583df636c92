"""Writing web pages to WARC archives and reading archives back, damaged ones too.

Archives are written by Spark's own text writer, so they land in any store it
reaches and a repeated task leaves no half file.  Every record is a gzip member
of its own.  A text file ends each row with a separator; a gzip member ends with
the high byte of its size, which is 0 for records under 16 MiB, so a zero byte
serves as separator and the file is a plain series of members.

The reader checks each record: its compression, version line, lengths and
digests.  After a failed check it looks for the next place where a member or an
uncompressed version line starts and holds, goes on from there, and reports the
bytes between as a quarantined gap.  It does the same within the content of a
member, of which damage leaves what was decompressed before it.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.corpus import read_corpus
from agora.workspace import run_folder

#: Pages per archive, at most.
PAGES = 5_000
#: Compressed bytes handed to the decompressor at once.
PIECE = 16 << 10

_EMPTY_MEMBER = zlib.compressobj(1, zlib.DEFLATED, 31).flush()
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(kind: str, headers: dict[str, str], payload: bytes) -> bytes:
    """One uncompressed WARC record; header values lose control characters."""
    lines = [f"WARC-Type: {kind}", *(f"{k}: {_CONTROL.sub('', v)}" for k, v in headers.items()), f"Content-Length: {len(payload)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """``data`` as gzip members whose last byte is 0."""
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    out = packer.compress(data) + packer.flush()
    return out if out[-1] == 0 else out + _EMPTY_MEMBER


def _page_records(batches, written_at: str):
    for batch in batches:
        out = []
        for page, url, html, digest, first in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to"))):
            payload = (html or "").encode()
            own = f"<urn:sha1:{digest}>" if page is None else f"<urn:page:{page}>"
            headers = {"WARC-Record-ID": own, "WARC-Date": written_at, "WARC-Target-URI": url or "", "WARC-Payload-Digest": f"sha1:{digest}"}
            if first is None:
                data = record("response", headers, payload)
            else:
                profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                data = record("revisit", headers | {"WARC-Profile": profile, "WARC-Refers-To": f"<urn:page:{first}>"}, b"")
            out.append(member(data)[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])


def _digested(batches):
    for batch in batches:
        digests = [payload_digest(t or b"") for t in batch["html"].cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], [*batch.schema.names, "digest"])


def write_archives(pages: DataFrame, folder: str, pages_per_archive: int = PAGES) -> None:
    """Write ``(page_id, url, html)`` as WARC records to new archives in ``folder``.

    A null html is an empty payload.  Of records with equal payloads the one
    with the largest ``page_id`` holds it, and the others are revisits that
    refer to it; rows that repeat that id all hold it.  Each archive is read by one
    task, so very large pages call for fewer ``pages_per_archive``.
    """
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    signed = pages.select("page_id", "url", "html").mapInArrow(_digested, "page_id long, url string, html string, digest string")
    again = signed.groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = signed.join(again, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    records = rows.mapInArrow(lambda batches: _page_records(batches, written_at), "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\0").option("maxRecordsPerFile", pages_per_archive).text(folder)


def _unzipped(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """The content of the gzip member at ``at``, where it ends, and whether it is whole; damage ends it early."""
    reader, view, content, start = zlib.decompressobj(31), memoryview(data), [], at
    try:
        # Piece by piece: the reader copies all that it is given beyond the member's end.
        while at < len(data) and not reader.eof:
            content.append(reader.decompress(view[at : at + PIECE]))
            at += PIECE
    except zlib.error:
        return _before_damage(view, start, at)
    return b"".join(content), min(at, len(data)) - len(reader.unused_data), reader.eof


def _before_damage(view: memoryview, start: int, at: int) -> tuple[bytes, int, bool]:
    """As ``_unzipped``, for a member whose damage shows in the piece at ``at``: an error discards all that its call decompressed."""
    reader = zlib.decompressobj(31)
    content = [reader.decompress(view[start:at])]
    try:
        while at < len(view):
            content.append(reader.decompress(view[at : at + 1]))
            at += 1
    except zlib.error:
        pass
    return b"".join(content), at, False


def _payload(headers: dict[str, str], block: bytes) -> bytes:
    """A record's content without the HTTP headers that came with it, if any."""
    if headers.get("content-type", "").lower().startswith("application/http") and block.startswith(b"HTTP/"):
        return block.partition(b"\r\n\r\n")[2]
    return block


def _differs(digest: str, content: bytes) -> bool:
    """Whether ``digest`` is one that can be checked and isn't that of ``content``."""
    kind, _, value = digest.partition(":")
    if kind.lower() != "sha1":
        return False
    return value.lower() != (sha1(content).hexdigest() if len(value) == 40 else payload_digest(content).lower())


def _parsed(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, payload and end of the uncompressed record at ``at``, or None if a check fails."""
    head = data.find(b"\r\n\r\n", at)
    if not data.startswith(_VERSION, at) or head < 0:
        return None
    fields = [line.partition(":") for line in data[at:head].decode("utf-8", "replace").split("\r\n")[1:]]
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None
    block, end = data[head + 4 : head + 4 + int(length)], head + 8 + int(length)
    if data[end - 4 : end] != b"\r\n\r\n":
        return None
    payload = _payload(headers, block)
    if _differs(headers.get("warc-block-digest", ""), block) or headers.get("warc-type") == "response" and _differs(headers.get("warc-payload-digest", ""), payload):
        return None
    return headers, payload, end


def _records(content: bytes):
    """Yield ``(headers, payload)`` for each sound record in a member's content and ``(None, bytes)`` for what lies between."""
    at, gap = 0, None
    while at < len(content):
        parsed = _parsed(content, at)
        if parsed is None:
            gap = at if gap is None else gap
            following = _VERSION_LINE.search(content, at + 1)
            at = following.start() if following else len(content)
            continue
        if gap is not None:
            yield None, content[gap:at]
            gap = None
        yield parsed[:2]
        at = parsed[2]
    if gap is not None:
        yield None, content[gap:]


def salvaged(data: bytes):
    """Yield ``(offset, end, headers, payload)`` for each sound record and ``(offset, end, None, bytes)`` for each gap.

    Records and gaps within a gzip member have the member's place; such a gap
    holds its decompressed bytes.  Other gaps have None.
    """
    at, gap = 0, None
    while at < len(data):
        found, end = [], None
        if data.startswith(_MEMBER, at):
            content, stop, whole = _unzipped(data, at)
            found = list(_records(content))
            if any(headers is not None for headers, _ in found) or whole and not content:
                # A member cut short runs into the next one.
                following = -1 if whole else data.find(_MEMBER, at + 1, stop + len(_MEMBER))
                end = stop if following < 0 else following
        else:
            parsed = _parsed(data, at)
            if parsed is not None:
                found, end = [parsed[:2]], parsed[2]
        if end is None:
            gap = at if gap is None else gap
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, None, None
            gap = None
        for headers, payload in found:
            yield at, end, headers, payload
        at = end
    if gap is not None:
        yield gap, len(data), None, None


_SCHEMA = (
    "archive string, offset long, end long, record_type string, record_id string, target_uri string, "
    "payload_digest string, refers_to string, payload binary"
)


def _read(batches):
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
            rows, size = [], 0
            for at, end, headers, payload in salvaged(content):
                get = (headers or {}).get
                kind = "gap" if headers is None else get("warc-type")
                rows.append((path, at, end, kind, get("warc-record-id"), get("warc-target-uri"), get("warc-payload-digest"), get("warc-refers-to"), payload))
                size += len(payload or b"")
                if size > 16 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.binary()]
    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records and gaps of all archives in ``folder``, as ``archive, offset, end, record_type, ...``.

    A gap has ``record_type`` ``gap`` and spans the quarantined bytes ``offset`` to
    ``end``, or is the ``payload`` if it lies within the gzip member there.  Each archive is read by one task and must fit into its memory.
    """
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(_read, _SCHEMA)


def archived_pages(records: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)``; a revisit takes its size from the record it refers to."""
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    rows = records.where("record_type <> 'gap'").select(
        number("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("own_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
    held = rows.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("own_bytes").alias("held_bytes"))
    revisits = rows.where("record_type = 'revisit'").join(held, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (
        rows.where("record_type <> 'revisit'").withColumnRenamed("own_bytes", "payload_bytes").select(columns)
        .unionByName(revisits.withColumnRenamed("held_bytes", "payload_bytes").select(columns))
    )


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to archives and read back."""
    folder = run_folder(spark, "archives")
    write_archives(read_corpus(spark, root, "pages"), folder)
    return archived_pages(read_archives(spark, folder))
