"""WARC archives: writing, normalising whole-file gzip streams, and reading by offset.

Some writers compress a whole archive as one gzip stream, so no record can be
read without inflating all before it.  The normaliser inflates such a stream
once, rewrites every record as a gzip member of its own, and writes a sidecar
index of offsets; readers then fetch single records.
"""

from __future__ import annotations

import base64
import gzip
import json
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.common import stored, text_slices
from storecast.session import workspace
from storecast.sources.tables import read_table

_CHUNK = 1 << 20
_PAGE = "urn:x-page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, digest: str, payload: bytes, refers_to: int | None,
           date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record; a revisit keeps the HTTP headers but not the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=string.punctuation)}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_PAGE}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next record's header, raw and by lower-case name; empty at the end of the stream."""
    raw, fields = b"", {}
    while line := stream.readline():
        if not raw and not line.strip():
            continue
        raw += line
        if not line.strip():
            return raw, fields
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    if raw:
        raise ValueError("the archive ends inside a record header")
    return raw, fields


def normalise(source: BinaryIO, target: BinaryIO, level: int = 6) -> Iterator[dict]:
    """Rewrite a gzip archive with one member per record; yields each record's place.

    The source is inflated once, front to back, and memory holds one chunk of
    a record, not the record.
    """
    offset = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while True:
            raw, fields = read_head(stream)
            if not raw:
                return
            packer = zlib.compressobj(level, zlib.DEFLATED, 31)
            length = target.write(packer.compress(raw))
            left = int(fields["content-length"])
            while left:
                chunk = stream.read(min(left, _CHUNK))
                if not chunk:
                    raise ValueError("the archive ends inside a record")
                length += target.write(packer.compress(chunk))
                left -= len(chunk)
            length += target.write(packer.compress(b"\r\n\r\n") + packer.flush())
            yield {"offset": offset, "length": length, "type": fields.get("warc-type"),
                   "id": fields.get("warc-record-id"), "uri": fields.get("warc-target-uri")}
            offset += length


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    firsts = (pages.filter(F.length("payload") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1").drop("copies"))
    return (pages.join(firsts, "digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") < F.col("kept"), F.col("kept"))).drop("kept"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as whole-file gzip archives; one row per archive.

    Of equal payloads of at least ``min_bytes``, the largest page id is stored
    and the others are revisits of it.  Null pages count as empty, repeated rows
    are written each, and other columns are ignored.  Files are named at random and count
    only once listed in the result, so a task that runs twice does no harm.
    """
    def run(batches):
        files, base = fs.FileSystem.from_uri(folder)
        out = raw = None
        for batch in text_slices(batches, "payload"):
            for row in batch.to_pylist():
                if out is None:
                    path = f"{base}/{uuid.uuid4().hex}.warc.gz"
                    raw = files.open_output_stream(path, compression=None)
                    out, size = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0), 0
                digest = base64.b32encode(row["digest"]).decode()
                size += out.write(record(row["page_id"], row["url"], digest, row["payload"], row["refers_to"]))
                if size >= archive_bytes:
                    out.close(), raw.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [path]})
        if out is not None:
            out.close(), raw.close()
            yield pa.RecordBatch.from_pydict({"archive": [path]})

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    return stored(_with_revisits(pages, min_bytes).mapInArrow(run, "archive string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` below ``folder`` with a member per record and a ``.idx`` sidecar of JSON lines."""
    def run(batches):
        files, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                new = f"{base}/{uuid.uuid4().hex}.warc.gz"
                with files.open_input_stream(path, compression=None) as source, \
                        files.open_output_stream(new, compression=None) as target, \
                        files.open_output_stream(new + ".idx", compression=None) as index:
                    for place in normalise(source, target):
                        index.write(json.dumps(place).encode() + b"\n")
                yield pa.RecordBatch.from_pydict({"archive": [new]})

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    spread = archives.repartition(max(archives.count(), 1), "archive")
    return stored(spread.mapInArrow(run, "archive string"), "archives")


def read_members(source: BinaryIO, lengths: list[int], payloads: bool = True,
                 batch_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Parse the next members of an archive, as batches of about ``batch_bytes``
    inflated bytes; a longer record has a batch to itself."""
    found, held = [], 0
    for length in lengths:
        data = zlib.decompress(source.read(length), 31)
        if found and held + len(data) > batch_bytes:
            yield pa.RecordBatch.from_pylist(found, _RECORD)
            found, held = [], 0
        fields = parse(data)
        found.append(fields if payloads else fields | {"payload": None})
        held += len(data)
    if found:
        yield pa.RecordBatch.from_pylist(found, _RECORD)


def read_archives(archives: DataFrame, folder: str, records_per_task: int = 4096, payloads: bool = True) -> DataFrame:
    """Every record of normalised archives, fetched by the offsets of their sidecars.

    A record without a page id has a null one; revisits have a null payload, and so
    has every record when ``payloads`` is false.  No archives give no rows.
    """
    def places(batches):
        files, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                with files.open_input_stream(path + ".idx", compression=None) as index:
                    rows = [json.loads(x) for x in index.read().splitlines()]
                for start in range(0, len(rows), records_per_task):
                    part = rows[start:start + records_per_task]
                    yield pa.RecordBatch.from_pydict({"archive": [path], "offset": [part[0]["offset"]],
                                                      "lengths": [[r["length"] for r in part]]})

    def run(batches):
        files, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with files.open_input_file(part["archive"]) as source:
                    source.seek(part["offset"])
                    yield from read_members(source, part["lengths"], payloads)

    return (archives.mapInArrow(places, "archive string, offset long, lengths array<long>")
            .repartition("archive", "offset")
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                             "refers_to long, url string, payload binary"))


_RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                     ("payload", pa.binary())])


def parse(data: bytes) -> dict:
    """The fields of one record as written by ``record``."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.partition(": ")[::2] for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = {k: fields.get(k, "").strip("<>").removeprefix(_PAGE) for k in ("WARC-Record-ID", "WARC-Refers-To")}
    return {"page_id": int(page["WARC-Record-ID"]) if page["WARC-Record-ID"] else None,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": fields["WARC-Type"],
            "refers_to": int(page["WARC-Refers-To"]) if page["WARC-Refers-To"] else None,
            "url": fields["WARC-Target-URI"], "payload": payload if fields["WARC-Type"] == "response" else None}


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list their records as read back.

    A null page is archived as an empty one; repeated rows are archived each;
    an empty table gives an empty result.
    """
    folder = workspace(spark, "llm", "warc", fresh=True)
    raw = write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/raw")
    normal = normalise_archives(raw, f"{folder}/records")
    return read_archives(normal, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest",
                                                                "record_type", "refers_to")
