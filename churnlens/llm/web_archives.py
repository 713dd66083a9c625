"""Web archives packaged as ZIP files: written by tasks, read back by ranges.

Each task packs its pages into one ZIP file with two stored (uncompressed) members: the WARC
records, each its own gzip member, and an index of their places. Readers never unpack a file.
They parse the central directory (and the ZIP64 one of large files) from its end, read the
index, and then fetch single records by their byte range, so one large archive can be read by
many tasks. Files are reached through ``pyarrow.fs`` by the URI of the shared folder.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.llm.frames import small, stored, table
from churnlens.session import scratch_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads shorter than this are stored again instead of referring to an equal one.
MIN_REVISIT_BYTES = 100
#: Records of one archive are read by several tasks in ranges of about this size.
RANGE_BYTES = 16 << 20

RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                 "payload binary")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record, gzipped: the full HTTP response, or its header for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else json.dumps(url)[1:-1],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields and payload of a gzipped record. A payload that does not match its digest is an error."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")

    def number(value: str | None) -> int | None:
        return int(value[10:-1]) if value and value.startswith("<urn:page:") else None

    return {"page_id": number(fields["WARC-Record-ID"]), "url": None if url is None else json.loads(f'"{url}"'),
            "payload_bytes": length, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number(fields.get("WARC-Refers-To")), "payload": None if revisit else payload}


def pack_archives(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that writes its pages to one new ZIP file in ``folder`` and yields the file's URI.

    A retried task writes another file; only files whose URI was returned are ever read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        places, at = [], 0
        with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as member:
                for batch in chain([first], batches):
                    at = write_records(batch, member, places, at)
            archive.writestr(INDEX, "".join(f"{json.dumps(place)}\n" for place in places))
        yield pa.RecordBatch.from_arrays([pa.array([uri])], names=["archive"])

    return pack


def write_records(batch: pa.RecordBatch, member, places: list[dict], at: int) -> int:
    for row in batch.to_pylist():
        record = warc_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["refers_to"])
        member.write(record)
        places.append({"offset": at, "length": len(record)})
        at += len(record)
    return at


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in the shared folder; one row per archive.

    Of equal payloads the one with the smallest page_id is stored, the others refer to it.
    """
    body = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", "html", F.sha2(body, 256).alias("digest"))
    first = stored(hashed.where(F.octet_length(body) >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"), "equal-payloads")
    rows = hashed.join(small(first), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))
    folder = scratch_path(pages.sparkSession, "archives")
    return stored(rows.mapInArrow(pack_archives(folder), "archive string"), "archive-list")


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Names of a ZIP file's stored members with where their bytes start and how many they are."""
    size = file.size()
    tail = read_range(file, max(0, size - 65_557), 65_557)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<2L", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        large = read_range(file, struct.unpack_from("<Q", tail, end - 12)[0], 56)
        length, start = struct.unpack_from("<2Q", large, 40)
    directory, at, members = read_range(file, start, length), 0, {}
    while at < length:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<2L3H", directory, at + 20)
        header, = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            tag, n = struct.unpack_from("<2H", extra)
            if tag == 1:  # the 64-bit values of those fields that are all ones, in this order
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(values) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            local = read_range(file, header, 30)
            members[name] = header + 30 + sum(struct.unpack_from("<2H", local, 26)), packed
        at += 46 + n_name + n_extra + n_comment
    return members


def list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Absolute byte ranges of all records of each archive."""
    for batch in batches:
        for uri in batch.column("archive").to_pylist():
            system, path = fs.FileSystem.from_uri(uri)
            with system.open_input_file(path) as file:
                members = zip_members(file)
                start, _ = members[RECORDS]
                places = [json.loads(line) for line in read_range(file, *members[INDEX]).splitlines()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([uri] * len(places)), pa.array([start + p["offset"] for p in places], pa.int64()),
                 pa.array([p["length"] for p in places], pa.int64())], names=["archive", "offset", "length"])


def fetch_records(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    """Read and parse the records at the given ranges, a few megabytes at a time."""
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    opened, file = None, None
    for batch in batches:
        rows, size = [], 0
        for place in batch.to_pylist():
            if place["archive"] != opened:
                opened = place["archive"]
                system, path = fs.FileSystem.from_uri(opened)
                file = system.open_input_file(path)
            rows.append(parse_record(read_range(file, place["offset"], place["length"])))
            size += rows[-1]["payload_bytes"]
            if not with_payload:
                rows[-1]["payload"] = None
            if size > RANGE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=kind)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=kind)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives (column ``archive``: their URIs). A revisit has no payload of its own."""
    places = archives.mapInArrow(list_records, "archive string, offset long, length long")
    ranged = places.repartition("archive", F.floor(F.col("offset") / RANGE_BYTES)).sortWithinPartitions("archive", "offset")
    return ranged.mapInArrow(partial(fetch_records, with_payload=with_payload), RECORD_SCHEMA)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold. A null page is an empty payload."""
    archives = write_archives(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
