"""Web archives: WARC records in ZIP packages, with an index that finds them.

Every task writes one package, a ZIP file with two stored members: an archive of
WARC records, each compressed by itself, and an index with the place and size of each.
A page whose payload another page has too is written as a revisit that refers to it.

Readers never unpack a package. They read its central directory (with the ZIP64 fields of
large packages), find the members in it, and fetch runs of records by their bytes.

Defined results: a null payload is an empty one. Of pages with equal payloads the one with
the largest id is the response; rows that share this id are responses alike. A page
without an id refers to others, but none refers to it. Rows may repeat.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.joining import join_once_per_key
from tabulon.session import filesystem, ship_package
from tabulon.sources.staging import staged

ARCHIVE_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.tsv"
#: Bytes that one request fetches; a longer record comes whole.
RUN_BYTES = 4 << 20

_RECORD_ID = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PACKAGES = "path string, records bigint, bytes bigint"
_RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def write_packages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every page below ``folder``; returns the packages with their number of records.

    Payloads shorter than ``least_revisit_bytes`` are always written out.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = staged(
        rows.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest").agg(
            F.count(F.lit(1)).alias("copies"), F.max("page_id").alias("response")).where("copies > 1"), "repeated-payloads")
    total = repeated.agg(F.sum("copies")).first()[0] or 0
    marked = join_once_per_key(rows, repeated, "digest", "copies", total, "left") if total else rows.withColumn("response", F.lit(None))
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("response")), F.col("response")).cast("bigint")
    records = marked.select("page_id", "url", refers_to.alias("refers_to"), "digest", F.octet_length("payload").cast("bigint").alias("size"),
                            F.when(refers_to.isNull(), F.col("payload")).alias("payload"))
    # Only packages named here are read, so what a lost or repeated task leaves behind does not count.
    return staged(records.mapInArrow(_package_writer(folder, datetime.now(timezone.utc)), _PACKAGES), "web-archive-packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the ``packages`` (a table with their ``path``), in any order.

    ``payload`` is null for revisits; size and digest are always those of the full payload.
    """
    ship_package(packages.sparkSession)
    runs = packages.select("path").mapInArrow(_find_runs, "path string, start bigint, sizes array<bigint>")
    return runs.repartition(F.col("path"), F.col("start")).mapInArrow(_read_runs, _RECORDS)


# --- writing -------------------------------------------------------------------

def _package_writer(folder: str, date: datetime):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        files, root = filesystem(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        index, at = [], 0
        with files.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE_MEMBER, "w", force_zip64=True) as archive:
                for batch in chain([first], batches):
                    for i in range(len(batch)):
                        data = _compressed(record(*(column[i].as_py() for column in batch.columns), date))
                        archive.write(data)
                        index.append(f"{at}\t{len(data)}\n")
                        at += len(data)
            package.writestr(INDEX_MEMBER, "".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)], "bytes": [at]})
    return write


def record(page_id: int | None, url: str | None, refers_to: int | None, digest: bytes, size: int, payload: bytes | None,
           date: datetime) -> bytes:
    """A WARC record. The HTTP header of a revisit keeps the length of the payload it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": None if url is None else _escape(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Refers-To": None if refers_to is None else f"<{_RECORD_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else _REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _escape(url: str) -> str:
    """A line break would end the field, so control characters, spaces and percent signs of odd addresses are escaped."""
    return re.sub(r"[\x00-\x20\x7f]|%(?=[01][0-9A-F]|20|25|7F)", lambda m: f"%{ord(m[0]):02X}", url)


def _unescape(url: str) -> str:
    return re.sub(r"%([01][0-9A-F]|20|25|7F)", lambda m: chr(int(m[1], 16)), url)


def _compressed(data: bytes) -> bytes:
    squeeze = zlib.compressobj(wbits=31)
    return squeeze.compress(data) + squeeze.flush()


# --- reading -------------------------------------------------------------------

def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file of ``size`` bytes lie: first byte and length by name.

    ``file`` reads a number of bytes at a place (``read_at``). Only the directory at the end and
    the headers of the members are read.
    """
    tail_start = max(0, size - 22 - 0xFFFF - 20)
    tail = file.read_at(size - tail_start, tail_start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no central directory")
    entries, length, start = struct.unpack_from("<HII", tail, end + 10)
    if (entries == 0xFFFF or 0xFFFFFFFF in (length, start)) and tail[end - 20:end - 16] == b"PK\6\7":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        entries, length, start = struct.unpack_from("<QQQ", file.read_at(56, at), 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(entries):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        packed, header = _large_fields(extra, full, packed, header)
        if method == zipfile.ZIP_STORED:
            # Name and extra fields of the member's own header may be longer than those of the directory.
            sizes = struct.unpack_from("<HH", file.read_at(30, header), 26)
            members[name] = (header + 30 + sum(sizes), packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def _large_fields(extra: bytes, full: int, packed: int, header: int) -> tuple[int, int]:
    """Packed size and header place of a member, from its ZIP64 field where they exceed 32 bits."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            large = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            _, packed, header = (next(large) if value == 0xFFFFFFFF else value for value in (full, packed, header))
        at += 4 + size
    return packed, header


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring records of about ``RUN_BYTES``, found in each package's index."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            files, name = filesystem(path)
            with files.open_input_file(name) as file:
                members = stored_members(file, file.size())
                first, _ = members[ARCHIVE_MEMBER]
                start, length = members[INDEX_MEMBER]
                index = file.read_at(length, start).decode()
            starts, sizes, held = [], [], 0
            for line in io.StringIO(index):
                at, size = map(int, line.split("\t"))
                if not starts or held + size > RUN_BYTES:
                    starts.append(first + at)
                    sizes.append([])
                    held = 0
                sizes[-1].append(size)
                held += size
            yield pa.RecordBatch.from_pydict({"path": [path] * len(starts), "start": starts, "sizes": sizes})


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for path, start, sizes in zip(*[column.to_pylist() for column in batch.columns]):
            files, name = filesystem(path)
            with files.open_input_file(name) as file:
                data = memoryview(file.read_at(sum(sizes), start))
            rows, held = [], 0
            for end, size in zip(accumulate(sizes), sizes):
                rows.append(parse_record(zlib.decompress(data[end - size:end], wbits=31)))
                held += len(rows[-1][-1] or b"")
                if held > RUN_BYTES or end == len(data):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0


def parse_record(data: bytes) -> tuple:
    """The columns of a record, its payload last. A payload that does not match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    url = fields.get("WARC-Target-URI")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit:
        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}: its payload has the digest {found}, not {digest}")
    return (_page(fields["WARC-Record-ID"]), None if url is None else _unescape(url), fields["WARC-Type"],
            _page(fields.get("WARC-Refers-To", "")), size, digest, None if revisit else payload)


def _page(record_id: str) -> int | None:
    number = record_id.strip("<>").removeprefix(_RECORD_ID)
    return int(number) if number else None
