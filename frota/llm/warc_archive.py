"""WARC archives: writing, normalising to one gzip member for each record, reading.

Crawlers often compress a whole archive as one gzip stream, which can only be
read from its start. ``normalise`` inflates such a stream once, rewrites every
record as a member of its own, and writes an index of their offsets beside it,
so that each record can be read alone. On the way, records whose payload another
record holds become revisits, which keep the headers and drop the payload.

Archives lie in a folder that all executors reach. Each attempt of a task writes
files of its own; the tables of written records name those that count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.llm.tables import shared_folder, stored

PART = 1 << 20  # bytes copied at once
ARCHIVE = 1 << 28  # payload bytes after which a new archive begins

WRITTEN = "archive string, place long, page_id long, payload_bytes long, payload_digest string"
INDEXED = "archive string, place long, offset long, length long"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def opened(path: str, mode: str) -> BinaryIO:
    files, name = fs.FileSystem.from_uri(path)
    return files.open_input_stream(name, compression=None) if mode == "rb" else files.open_output_stream(name, compression=None)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, archive: str, place: int) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{archive.rsplit('/', 1)[-1]}:{place}>"


def page_of(record: str) -> int | None:
    number = record.split(":")[2]
    return int(number) if number else None


def head(fields: dict[str, str]) -> bytes:
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode()


def parse_head(stream: BinaryIO) -> dict[str, str] | None:
    """Fields of the next record, or None at the end."""
    version = stream.readline()
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        fields[name.decode()] = value.strip().decode()
    return fields


def response(page_id: int | None, url: str | None, payload: bytes, archive: str, place: int) -> tuple[bytes, str]:
    """A response record and its payload's digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = digest_of(payload)
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id(page_id, archive, place), "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%"), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    return head(fields) + http + payload + b"\r\n\r\n", digest


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write pages as whole-file gzip archives, a few for each task; return a row for each record."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size, place, path = None, 0, 0, ""
        for batch in batches:
            rows = []
            for page_id, url, html in zip(batch["id"].astype("Int64"), batch["url"], batch["html"]):
                if out is None or size > ARCHIVE:
                    if out is not None:
                        out.close()
                        raw.close()
                    path, size, place = f"{folder}/{uuid4().hex}.warc.gz", 0, 0
                    raw = opened(path, "wb")
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=4, filename="", mtime=0)
                payload = (html or "").encode()
                page_id = None if pd.isna(page_id) else int(page_id)
                record, digest = response(page_id, url, payload, path, place)
                out.write(record)
                rows.append((path, place, page_id, len(payload), digest))
                size, place = size + len(payload), place + 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in WRITTEN.split(", ")]).astype({"page_id": "Int64"})
        if out is not None:
            out.close()
            raw.close()

    new_folder(folder)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return stored(rows.mapInPandas(write, WRITTEN), "archive-records")


def new_folder(folder: str) -> None:
    files, name = fs.FileSystem.from_uri(folder)
    files.create_dir(name, recursive=True)


def first_copies(records: DataFrame, least: int) -> DataFrame:
    """``records`` with ``first``, the record that holds the payload if another one does.

    Of records with equal payloads of ``least`` bytes or more, that with the largest page id keeps it.
    """
    large = records.where(F.col("payload_bytes") >= least)
    kept = (large.groupBy("payload_digest", "payload_bytes")
            .agg(F.max(F.struct("page_id", "archive", "place")).alias("first"), F.count("*").alias("n"))
            .where(F.col("n") > 1).drop("n"))
    joined = records.join(kept, ["payload_digest", "payload_bytes"], "left")
    own = (F.col("first.archive") == F.col("archive")) & (F.col("first.place") == F.col("place"))
    return joined.withColumn("first", F.when(~own, F.col("first")))


class Member:
    """One record as one gzip member of an archive."""

    def __init__(self, out: BinaryIO, offset: int):
        self.out, self.offset, self.length = out, offset, 0
        self.deflate = zlib.compressobj(4, zlib.DEFLATED, 31)

    def write(self, data: bytes) -> None:
        self.length += self.out.write(self.deflate.compress(data))

    def close(self) -> tuple[int, int]:
        self.length += self.out.write(self.deflate.flush())
        return self.offset, self.length


def copy_record(stream: BinaryIO, fields: dict[str, str], member: Member, first: str | None) -> None:
    """Copy a record's block, or make it a revisit of ``first`` that keeps only the HTTP headers."""
    left = int(fields["Content-Length"])
    if first is None:
        member.write(head(fields))
        while left:
            part = stream.read(min(PART, left))
            member.write(part)
            left -= len(part)
    else:
        http = b""
        while not http.endswith(b"\r\n\r\n") and len(http) < left:
            http += stream.readline(left - len(http))
        left -= len(http)
        while left:
            left -= len(stream.read(min(PART, left)))
        fields = fields | {"WARC-Type": "revisit", "WARC-Refers-To": first, "Content-Length": str(len(http)),
                           "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        member.write(head(fields) + http)
    stream.read(4)
    member.write(b"\r\n\r\n")


def normalise(records: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives record by record into ``folder``; return each record's place, offset and length.

    ``records`` names every record of each archive, with ``first`` as made by ``first_copies``.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, closing = None, []
        for batch in batches:
            rows = []
            for archive, first in zip(batch["archive"], batch["first"]):
                if archive != source:
                    finish(closing)
                    source, place, offset = archive, 0, 0
                    target = f"{folder}/{uuid4().hex}.warc.gz"
                    raw, out, index = opened(archive, "rb"), opened(target, "wb"), opened(f"{target}.index", "wb")
                    stream = gzip.GzipFile(fileobj=raw, mode="rb")
                    closing = [stream, raw, out, index]
                fields = parse_head(stream)
                member = Member(out, offset)
                copy_record(stream, fields, member, first)
                _, length = member.close()
                index.write(f"{offset}\t{length}\t{fields['WARC-Record-ID']}\n".encode())
                rows.append((target, place, offset, length))
                place, offset = place + 1, offset + length
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEXED.split(", ")])
        finish(closing)

    def finish(files: list[BinaryIO]) -> None:
        for f in files:
            f.close()

    new_folder(folder)
    name = F.when(F.col("first").isNotNull(), F.concat(
        F.lit("<urn:page:"), F.coalesce(F.col("first.page_id").cast("string"), F.lit("")), F.lit(":"),
        F.substring_index("first.archive", "/", -1), F.lit(":"), F.col("first.place").cast("string"), F.lit(">")))
    rows = records.select("archive", "place", name.alias("first"))
    rows = one_task_each(rows).sortWithinPartitions("archive", "place")
    return stored(rows.mapInPandas(rewrite, INDEXED), "archive-index")


def one_task_each(rows: DataFrame) -> DataFrame:
    """Deal archives to as many tasks as there are archives: a row is short, but stands for a large file."""
    return rows.repartition(max(1, rows.select("archive").distinct().count()), "archive")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the archives named in column ``archive``.

    The digest and size of a response are worked out from its payload; those of
    a revisit are in its headers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in READ.split(", ")]
        for path in (p for batch in batches for p in batch["archive"]):
            with opened(path, "rb") as raw, gzip.GzipFile(fileobj=raw, mode="rb") as stream:
                rows = []
                while (fields := parse_head(stream)) is not None:
                    rows.append(described(fields, stream))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return one_task_each(archives.select("archive").distinct()).mapInPandas(read, READ)


def described(fields: dict[str, str], stream: BinaryIO) -> tuple:
    left, size = int(fields["Content-Length"]), 0
    while (line := stream.readline()) not in (b"\r\n", b""):
        left -= len(line)
        if line.lower().startswith(b"content-length:"):
            size = int(line.split(b":")[1])
    left -= len(line)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    first = fields.get("WARC-Refers-To")
    if fields["WARC-Type"] == "response":
        sha, size = hashlib.sha1(), left
        while left:
            part = stream.read(min(PART, left))
            sha.update(part)
            left -= len(part)
        if (found := base64.b32encode(sha.digest()).decode()) != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} has digest {found}, not {digest}")
    stream.read(4)
    return page_of(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], page_of(first) if first else None


def archive_pages(pages: DataFrame, least: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive pages, normalise the archives, and read them back: one row for each page.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``. A null page is an empty payload. Of equal payloads of
    ``least`` bytes or more, the one with the largest id is the response; among
    rows with that same id it is one of them.
    """
    folder = shared_folder(pages.sparkSession, "archives")
    records = write_archives(pages, f"{folder}/whole", id_col, url_col, html_col)
    return read_archives(normalise(first_copies(records, least), f"{folder}/records"))
