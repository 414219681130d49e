"""Web pages as WARC archives, with a two-level index from addresses to captures.

Archives are written by the tasks that hold the pages, each record compressed by
itself so that it can be read alone. The index sorts captures by their address
with the host reversed, so that pages of one site lie together, and packs
consecutive captures into compressed blocks. A sparse directory names the first
key of each block. A lookup searches the directory, reads one block, and finds
there where in which archive the capture is.

A task that runs again writes new files; only files named in the result of a
finished task are ever read, so a lost executor leaves nothing wrong behind.
"""

from __future__ import annotations

import base64
import bisect
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.plans.lineage import cut

# Equal payloads from this size on are stored once.
MIN_SHARED_BYTES = 1_000
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 3_000
# The index is written in this many files, each with a directory of its own.
INDEX_FILES = 32

CAPTURES = "key binary, page_id long, archive string, offset long, length long"
RECORDS = "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop writes file:/path where the URI standard has file:///path.
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(folder)


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def capture_key(url: str | None, page_id: int | None) -> bytes:
    """``com,example)/path?query`` and the page's id, as bytes that sort like the index.

    Scheme, a leading ``www.`` and the case of the host make no difference. What
    is not an address is a key as it is.
    """
    url = url or ""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        host = ""
    if host:
        query = f"?{parts.query}" if parts.query else ""
        url = ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + query
    number = 0 if page_id is None else page_id + (1 << 63) + 1
    return url.encode() + b"\0" + number.to_bytes(9, "big")


def _record(page_id, url, payload: bytes, size: int, digest: str, refers_to) -> bytes:
    """One WARC 1.1 record; a revisit has headers only."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "X-Payload-Length": size,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return (
        number("WARC-Record-ID"),
        None if revisit else rest[: int(fields["Content-Length"])],
        int(fields["X-Payload-Length"]),
        base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
        fields["WARC-Type"],
        number("WARC-Refers-To"),
    )


def _batch(rows: list[tuple], kind: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(kind.names, r)) for r in rows], kind)


_CAPTURES = pa.schema(
    [("key", pa.binary()), ("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)
_RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` and return where each one is, as ``CAPTURES``.

    Of equal payloads of at least ``MIN_SHARED_BYTES``, the page with the largest
    id has the payload and the others refer to it. Null html is an empty payload.
    Repeated rows have a record each; a page without an id never holds what others refer to,
    unless none of them has an id, and then each has its own payload.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload").cast("long")).withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")
    )
    rows = rows.join(shared.where("n > 1").drop("n"), "digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    rows = rows.select("page_id", "url", "payload", "size", "digest", refers.alias("refers_to"))
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        out, name, at = None, "", 0
        for batch in batches:
            captures = []
            for page_id, url, payload, size, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                data = _gzip(_record(page_id, url, payload, size, digest, refers_to))
                out.write(data)
                captures.append((capture_key(url, page_id), page_id, name, at, len(data)))
                at += len(data)
            yield _batch(captures, _CAPTURES)
        if out is not None:
            out.close()

    _open(folder)[0].create_dir(_open(folder)[1], recursive=True)
    return cut(rows.mapInArrow(write, CAPTURES))


def write_index(captures: DataFrame, folder: str) -> list[tuple[bytes, str, int, int]]:
    """Write the index of ``captures`` and return, per index file, its first key, name and directory place.

    That list has at most ``INDEX_FILES`` entries, in order of keys; the directories stay in the files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        name = f"index-{uuid.uuid4().hex}.gz"
        directory, lines, at = [], [], 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:

            def flush() -> None:
                nonlocal at, lines
                data = _gzip("\n".join(json.dumps(x) for x in lines).encode())
                out.write(data)
                directory.append((lines[0][0], at, len(data)))
                at, lines = at + len(data), []

            for batch in batches:
                for key, *place in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append((key.hex(), *place))
                    if len(lines) == BLOCK_LINES:
                        flush()
            if lines:
                flush()
            data = _gzip(json.dumps(directory).encode())
            out.write(data)
        if directory:
            first = bytes.fromhex(directory[0][0])
            kind = pa.schema([("first", pa.binary()), ("name", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
            yield _batch([(first, name, at, len(data))], kind)

    ordered = captures.repartitionByRange(INDEX_FILES, "key").sortWithinPartitions("key")
    found = ordered.mapInArrow(write, "first binary, name string, offset long, length long")
    return sorted((bytes(r.first), r.name, r.offset, r.length) for r in cut(found).collect())


class _Index:
    """Reads captures by key; keeps the directory and the block it used last, as lookups come in order."""

    def __init__(self, folder: str, index: list[tuple[bytes, str, int, int]]) -> None:
        self.files, self.root = _open(folder)
        self.index, self.firsts = index, [x[0] for x in index]
        self.have: dict[str, tuple] = {"directory": (None, None), "block": (None, None)}

    def _read(self, slot: str, name: str, offset: int, length: int) -> list:
        if self.have[slot][0] != (name, offset):
            with self.files.open_input_file(f"{self.root}/{name}") as f:
                f.seek(offset)
                text = zlib.decompress(f.read(length), 31).decode()
            value = json.loads(text) if slot == "directory" else [json.loads(x) for x in text.split("\n")]
            self.have[slot] = ((name, offset), value)
        return self.have[slot][1]

    def find(self, key: bytes) -> Iterator[tuple]:
        """Every capture with exactly this key."""
        wanted = key.hex()
        # Equal keys may begin in the file or block before the one that starts with them.
        at = max(0, bisect.bisect_left(self.firsts, key) - 1)
        for _, name, offset, length in self.index[at : bisect.bisect_right(self.firsts, key)]:
            directory = self._read("directory", name, offset, length)
            firsts = [x[0] for x in directory]
            block = max(0, bisect.bisect_left(firsts, wanted) - 1)
            for _, start, size in directory[block : bisect.bisect_right(firsts, wanted)]:
                lines = self._read("block", name, start, size)
                line = bisect.bisect_left(lines, wanted, key=lambda x: x[0])
                while line < len(lines) and lines[line][0] == wanted:
                    yield (key, *lines[line][1:])
                    line += 1


def look_up(addresses: DataFrame, folder: str, index: list[tuple[bytes, str, int, int]]) -> DataFrame:
    """The captures, as ``CAPTURES``, of each different ``url`` and ``page_id``; none for unknown ones."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [capture_key(u, p) for u, p in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["key"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Index(folder, index)
        for batch in batches:
            yield _batch([c for key in batch.column(0).to_pylist() for c in reader.find(key)], _CAPTURES)

    wanted = addresses.select("url", F.col("page_id").cast("long")).mapInArrow(keys, "key binary").distinct()
    return wanted.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(find, CAPTURES)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the given places, as ``RECORDS``; each is read by itself, in order within an archive.

    The size and digest are those of the full payload, which a revisit does not hold.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        name, archive = None, None
        for batch in batches:
            records = []
            for _, _, wanted, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted != name:
                    if archive is not None:
                        archive.close()
                    name, archive = wanted, files.open_input_file(f"{root}/{wanted}")
                archive.seek(offset)
                records.append(_parsed(zlib.decompress(archive.read(length), 31)))
            yield _batch(records, _RECORDS)
        if archive is not None:
            archive.close()

    ordered = captures.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, RECORDS)
