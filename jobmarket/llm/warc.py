"""WARC archives: a writer that stores equal payloads once, and a reader that salvages damaged files.

An archive is a row of gzip members with one record each. When a member or record fails a check,
the reader looks for the next place at which a valid record starts, goes on there and reports the
bytes that it had to pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.common import stored, text_of

MIN_SHARED_BYTES = 1000
READ_BYTES = 1 << 18
MOST_TASKS = 10_000
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
ID_PREFIX = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within."""
    if re.match(r"file:/|/", path):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def record(page_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record: the whole response, or for a revisit only its HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [f"{VERSION.decode()}1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{ID_PREFIX}{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if uri:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per page into new archives in ``folder`` and returns ``path, records``.

    Of equal payloads of 1000 bytes or more the page with the largest id keeps the payload and
    the others refer to it. Rows that repeat this id each keep theirs. A null page is empty and a
    null id blank. A task that runs again writes another file, so read only the returned ones.
    """
    html = text_of(html_col)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"))
    large = F.octet_length("html") >= MIN_SHARED_BYTES
    # Stored, so that the join is a broadcast while few payloads are shared, and can split a common one otherwise.
    shared = stored(rows.filter(large).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
                    .filter("copies > 1").drop("copies"), "shared-payloads")
    # Small pages stay out of the join: many of them are empty, which would bring them together.
    marked = rows.filter(large).join(shared, "digest", "left").unionByName(rows.filter(~large), allowMissingColumns=True).select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder").cast("string")).alias("refers_to"))  # null without a holder

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, within = open_store(folder)
        store.create_dir(within, recursive=True)
        path, records, out = f"part-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or store.open_output_stream(f"{within}/{path}", compression=None)
            for row in batch.itertuples(index=False):
                pack = zlib.compressobj(4, wbits=31)
                out.write(pack.compress(record(row.page_id, row.url, row.html.encode(), row.digest, row.refers_to, date)) + pack.flush())
            records += len(batch)
        if out:
            out.close()
            yield pd.DataFrame({"path": [f"{folder.rstrip('/')}/{path}"], "records": [records]})

    return stored(marked.mapInPandas(write, "path string, records long"), "archives")


@dataclass
class Found:
    """A record, or a gap if it has no headers: where it starts and its length in the file."""

    start: int
    length: int
    headers: dict[str, str] | None = None
    payload: bytes = b""


class Damaged(Exception):
    """What stands here is no valid record."""


class Archive:
    """Reads an archive front to back and salvages what follows damaged places."""

    def __init__(self, file: BinaryIO, size: int):
        self.file, self.size = file, size

    def bytes_from(self, at: int) -> Iterator[bytes]:
        while at < self.size:
            self.file.seek(at)
            chunk = self.file.read(min(READ_BYTES, self.size - at))
            if not chunk:
                return
            at += len(chunk)
            yield chunk

    def member(self, at: int) -> tuple[bytes, int]:
        """The content of the gzip member at a place, and its end."""
        unpack, parts, end = zlib.decompressobj(wbits=31), [], at
        for chunk in self.bytes_from(at):
            try:
                parts.append(unpack.decompress(chunk))
            except zlib.error as error:
                raise Damaged(str(error)) from error
            if end == at and not VERSION.startswith(parts[0][:len(VERSION)]):
                raise Damaged("not a record")
            end += len(chunk)
            if unpack.eof:
                return b"".join(parts), end - len(unpack.unused_data)
        raise Damaged("the member has no end")

    def plain(self, at: int) -> tuple[bytes, int]:
        """The uncompressed record at a place, and its end."""
        data = b""
        for chunk in self.bytes_from(at):
            data += chunk
            if not data.startswith(VERSION):
                break
            if (cut := data.find(b"\r\n\r\n")) >= 0:
                length = re.search(rb"(?i)\r\nContent-Length: *(\d+)", data[:cut])
                if not length:
                    break
                end = cut + 8 + int(length[1])
                if at + end > self.size:
                    break
                self.file.seek(at)
                return self.file.read(end), at + end
        raise Damaged("no whole record")

    def record(self, at: int) -> Found:
        self.file.seek(at)
        data, end = (self.member if self.file.read(3) == MEMBER else self.plain)(at)
        head, _, rest = data.partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        length = headers.get("content-length", "")
        if not head.startswith(VERSION) or not length.isdigit() or rest[int(length):] != b"\r\n\r\n":
            raise Damaged("header and content disagree")
        payload = rest[:int(length)]
        if headers.get("content-type", "").startswith("application/http"):
            http, _, payload = payload.partition(b"\r\n\r\n")
            sizes = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
            headers["payload-length"] = sizes[1].decode() if sizes else str(len(payload))
        digest = headers.get("warc-payload-digest", "")
        if headers.get("warc-type") != "revisit" and digest.startswith("sha1:") and digest[5:] != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise Damaged("the payload does not have its digest")
        return Found(at, end - at, headers, payload)

    def next_start(self, at: int) -> int:
        """The next place at which a member or a version line may start."""
        tail = b""
        for chunk in self.bytes_from(at):
            data = tail + chunk
            hits = [hit for hit in (data.find(MEMBER), data.find(VERSION)) if hit >= 0]
            if hits:
                return at - len(tail) + min(hits)
            at += len(chunk)
            tail = data[-len(VERSION):]
        return self.size

    def __iter__(self) -> Iterator[Found]:
        at, gap = 0, None
        while at < self.size:
            try:
                found = self.record(at)
            except Damaged:
                gap = at if gap is None else gap
                at = self.next_start(at + 1)
                continue
            if gap is not None:
                yield Found(gap, at - gap)
                gap = None
            yield found
            at += found.length
        if gap is not None:
            yield Found(gap, self.size - gap)


def read_archives(archives: DataFrame) -> DataFrame:
    """Everything in the archives named by ``path``: one row per record and per damaged gap.

    Returns ``path, start, length, record_type, page_id, url, refers_to, payload_bytes,
    payload_digest, payload``. A gap has the type ``gap`` and nulls after it. A revisit has the
    size and digest of the payload that it refers to, and no payload. Each file is read in
    pieces, so only one record at a time is in memory.
    """
    def own(value: str | None) -> str | None:
        return value[len(ID_PREFIX) + 1:-1] or None if value else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["path", "start", "length", "record_type", "page_id", "url", "refers_to", "payload_bytes", "payload_digest", "payload"]
        for path in (path for batch in batches for path in batch["path"]):
            store, within = open_store(path)
            rows, held = [], 0
            with store.open_input_file(within) as file:
                for found in Archive(file, file.size()):
                    head = found.headers
                    if head is None:
                        rows.append((path, found.start, found.length, "gap", *[None] * 6))
                    else:
                        digest = head.get("warc-payload-digest", "")
                        revisit = head.get("warc-type") == "revisit"
                        rows.append((path, found.start, found.length, head.get("warc-type"), own(head.get("warc-record-id")), head.get("warc-target-uri"),
                                     own(head.get("warc-refers-to")), int(head.get("payload-length", len(found.payload))),
                                     base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else hashlib.sha1(found.payload).hexdigest(),
                                     None if revisit else found.payload))
                    held += len(found.payload)
                    if held > 1 << 23 or len(rows) >= 5000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    tasks = min(max(archives.count(), 1), MOST_TASKS)
    return archives.select("path").coalesce(1).repartition(tasks).mapInPandas(  # the list is small, the files are not
        read, "path string, start long, length long, record_type string, page_id string, url string, refers_to string, "
              "payload_bytes long, payload_digest string, payload binary")
