"""Write web pages to WARC archives and read archives record by record.

An archive is a series of gzip members, one for each record. The reader goes
through it once, inflates piece by piece, takes each record's block by its
content length and checks the digests. So it needs memory for one record, not
for an archive. It reads all record types of the standard, whoever wrote them,
also from files that are compressed as a whole or not at all.

Pages with equal payloads are stored once: one page has the payload in a
``response`` record, and the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellpress.llm.hot_keys import look_up
from cellpress.workspace import run_root

#: An archive is closed when it has grown to this size.
ARCHIVE_BYTES = 1 << 30

#: Smaller payloads are always stored, since a reference takes as much room.
LEAST_SHARED_BYTES = 1000

_READ_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Headers of our own: the page of a record, and the page whose payload a revisit repeats.
_PAGE, _REFERS = "Page-ID", "Refers-To-Page-ID"


class DamagedArchiveError(ValueError):
    """An archive ends early, or a record's length or digest doesn't fit its content."""


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, first_url: str | None, date: str) -> bytes:
    """One record as a gzip member. With ``refers_to`` it is a revisit of ``first_url``, whose block has the HTTP header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    uri = lambda u: quote(u or "about:blank", safe=":/?#[]@!$&()*+,;=%~" + chr(39))
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri(url)}", *([f"{_PAGE}: {page_id}"] if page_id is not None else []),
        *([f"WARC-Refers-To-Target-URI: {uri(first_url)}", f"{_REFERS}: {refers_to}", f"WARC-Profile: {_PROFILE}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: {_digest(payload)}",
        f"WARC-Block-Digest: {_digest(block)}", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def inflated(stream) -> Iterator[bytes]:
    """The content of a stream piece by piece: that of its gzip members, or the stream itself if it isn't compressed."""
    inflater, rest, packed = None, stream.read(_READ_BYTES), None
    while rest:
        packed = rest[:2] == b"\x1f\x8b" if packed is None else packed
        if not packed:
            yield rest
        else:
            inflater = inflater or zlib.decompressobj(31)
            try:
                # A piece can inflate to a thousand times its size, so that is bounded too.
                while piece := inflater.decompress(rest, _READ_BYTES):
                    yield piece
                    if inflater.eof:
                        break
                    rest = inflater.unconsumed_tail
            except zlib.error as e:
                raise DamagedArchiveError(str(e)) from e
            if inflater.eof:
                rest, inflater = inflater.unused_data, None
                if rest:
                    continue
        rest = stream.read(_READ_BYTES)
    if inflater:
        raise DamagedArchiveError("the archive ends inside a record")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a stream."""
    pieces, content = inflated(stream), bytearray()

    def upto(n: int) -> bool:
        """Whether the next ``n`` bytes are at hand."""
        while len(content) < n:
            if (piece := next(pieces, None)) is None:
                return False
            content.extend(piece)
        return True

    while upto(1):
        seen = 0
        while (end := content.find(b"\r\n\r\n", seen)) < 0:
            seen = max(0, len(content) - 3)
            if not upto(len(content) + 1):
                raise DamagedArchiveError("the archive ends inside a record's headers")
        head = bytes(content[:end])
        fields = _headers(head)
        length = fields.get("content-length", "")
        if not head.startswith(b"WARC/") or not length.isdecimal():
            raise DamagedArchiveError("a record has no version or no length")
        start, end = end + 4, end + 4 + int(length)
        if not upto(end + 4) or content[end:end + 4] != b"\r\n\r\n":
            raise DamagedArchiveError("a record's length doesn't fit its content")
        yield fields, bytes(memoryview(content)[start:end])
        del content[:end + 4]


def _headers(head: bytes) -> dict[str, str]:
    """Header fields by their names in lower case; a line that begins with white space goes on with the one before."""
    lines = head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _unchunked(body: bytes) -> bytes:
    """The content of a body in HTTP chunks. Some crawlers store it unchunked under the old headers; that is left as it is."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].partition(b";")[0].strip()
        if not size or size.strip(b"0123456789abcdefABCDEF") or end + 2 + int(size, 16) > len(body):
            break
        if not int(size, 16):
            return b"".join(out)
        out.append(body[end + 2:end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return body


def _stated(digest: str) -> tuple[str, str] | None:
    """Algorithm and hexadecimal value of a digest such as ``sha1:...``, which may be in base 32; None if it can't be checked."""
    name, _, value = digest.partition(":")
    name = name.lower().replace("-", "")
    if name not in hashlib.algorithms_guaranteed or not (size := hashlib.new(name).digest_size):
        return None
    if len(value) != 2 * size:
        value = base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex()
    return name, value.lower()


def parse(fields: dict[str, str], block: bytes) -> dict:
    """What a record says, after its digests have been checked. Only its type is required."""
    kind, record_id = fields.get("warc-type", ""), fields.get("warc-record-id", "").strip("<>")
    http, body = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, body = block.partition(b"\r\n\r\n")
        http = _headers(head)
    payload = _unchunked(body) if http.get("transfer-encoding", "").lower() == "chunked" else body
    stored, whole = kind != "revisit", "warc-truncated" not in fields
    of_block, of_payload = (_stated(fields.get(f"warc-{part}-digest", "")) for part in ("block", "payload"))
    fits = lambda stated, *data: any(hashlib.new(stated[0], d).hexdigest() == stated[1] for d in data)
    # Some tools take the digest of the body in chunks.
    if of_block and not fits(of_block, block) or stored and whole and of_payload and not fits(of_payload, payload, body):
        raise DamagedArchiveError(f"digests of {record_id} don't fit")
    number = lambda text: int(text) if text and text.lstrip("-").isdecimal() else None
    sha1 = hashlib.sha1(payload).hexdigest() if stored else of_payload[1] if of_payload and of_payload[0] == "sha1" else None
    return {"record_id": record_id or None, "record_type": kind, "date": fields.get("warc-date"), "url": fields.get("warc-target-uri", "").strip("<>") or None,
            "page_id": number(fields.get(_PAGE.lower())), "refers_to": number(fields.get(_REFERS.lower())),
            "refers_to_url": fields.get("warc-refers-to-target-uri"), "payload_bytes": len(payload) if stored else number(http.get("content-length")),
            "payload_digest": sha1, "payload": payload if stored else None}


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload`` with ``refers_to`` and ``first_url``: of pages with equal payloads, the one with the largest id; null for that page itself."""
    key = F.when(F.length("payload") >= LEAST_SHARED_BYTES, F.sha1("payload"))
    pages = pages.select("page_id", "url", "payload", key.alias("sha1"))
    shared = (pages.where("sha1 is not null").groupBy("sha1").agg(F.max("page_id").alias("first"), F.max_by("url", "page_id").alias("first_url"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    return look_up(pages, shared, "sha1", ["page_id", "url"]).select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"), "first_url")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each page to archives in ``folder``; returns their ``path``, ``records`` and ``bytes``.

    ``folder`` is a path or URI that every executor can write to. A task that
    runs again writes new files, and only the files listed in the result count.
    A null html is an empty payload. Rows that repeat the id and the payload of a
    response are responses themselves. Ids are whole numbers or null.
    """
    rows = mark_revisits(pages.select(F.col(f"`{id_col}`").cast("bigint").alias("page_id"), F.col(f"`{url_col}`").cast("string").alias("url"),
                                      F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit("")).cast("binary").alias("payload")))

    def write(batches):
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        date, out, done = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), None, []
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5))):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                out.write(record(*(x.as_py() for x in row), date))
                records += 1
                if out.tell() >= archive_bytes:
                    done.append((f"{folder}/{name}", records, out.tell()))
                    out = out.close()
        if out is not None:
            done.append((f"{folder}/{name}", records, out.tell()))
            out.close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["path", "records", "bytes"])

    return rows.mapInArrow(write, "path string, records bigint, bytes bigint").checkpoint()


_RECORD = pa.schema([*[(c, pa.string()) for c in ("record_id", "record_type", "date", "url")], ("page_id", pa.int64()), ("refers_to", pa.int64()),
                     ("refers_to_url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives named in ``path``, of any type.

    ``payload`` is the HTTP body without its chunks, or the whole block of a record that isn't HTTP, and ``payload_digest`` its SHA-1 in
    hexadecimal digits. Revisits have no payload, but its size and digest if they state them. ``page_id`` and ``refers_to``
    are those of ``write_archives``; other archives have none. A damaged archive is an error.
    """
    def read(batches):
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for fields, block in records(stream):
                    rows.append(parse(fields, block))
                    size += len(block)
                    if size >= _READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return archives.select("path").mapInArrow(read, from_arrow_schema(_RECORD))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list what reading them back finds."""
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), run_root(spark, "warc")[0])
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
