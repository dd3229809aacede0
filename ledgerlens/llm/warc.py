"""WARC archives: deduplicating writer and a reader that salvages damaged files.

Every record is a gzip member of its own, as the format recommends. Spark's text
writer stores the members, so archives can lie in any file system that Spark
writes, and a lost task never leaves half a file behind.

The reader checks each member and record. After a failed check it searches for the
next member that opens with a version line (or, in plain archives, the next version
line whose record is whole), goes on from there, and reports the bytes between as a
quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.shared import scratch_path, stage

#: Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 1000
#: Bytes after which an archive file ends, with the record that reaches them. A file is read as a whole by one task.
FILE_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
GZIP_START, VERSION = b"\x1f\x8b\x08", b"WARC/1."
END = b"\r\n\r\n"

RECORD_SCHEMA = ("path string, start long, stop long, record_type string, record_id string, "
                 "refers_to string, url string, payload_bytes long, payload_digest string, "
                 "payload binary, gap string")


def payload_digests(pages: DataFrame, id_col: str, html_col: str) -> DataFrame:
    """(id, bytes, digest): size and SHA-1 of each payload; a null payload is empty."""
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    return pages.select(F.col(id_col).alias("id"), F.length(payload).cast("long").alias("bytes"),
                        F.sha1(payload).alias("digest"))


def revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
             min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(id, refers_to) of the pages whose payload a page with a larger id holds too."""
    digests = stage(payload_digests(pages, id_col, html_col).filter(F.col("bytes") >= min_bytes)
                    .select("id", "digest"), "payload-digests")
    groups = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return digests.join(groups.filter("n > 1").drop("n"), "digest") \
        .filter("id < refers_to").select("id", "refers_to")


def gzip_member(data: bytes) -> bytes:
    """A gzip member that ends in a zero byte.

    The last byte of a member is the high byte of its data's length, zero below
    16 MiB. Longer data get an empty member behind them, which ends in a zero too.
    """
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    packed = packer.compress(data) + packer.flush()
    return packed if packed[-1] == 0 else packed + gzip_member(b"")


def warc_record(page_id: int, url: str | None, html: bytes, refers_to: int | None) -> bytes:
    """One response record, or a revisit record that holds the HTTP header alone."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(html).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(html)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + html
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{RECORD_ID}{page_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Payload-Digest": digest, "Content-Type": "application/http; msgtype=response",
              "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + END


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per page into gzip WARC files under a new folder.

    Of pages with equal payloads of at least `min_bytes`, the one with the largest id
    is stored as a response and the others as revisits of it. A null url is left out of
    the record; white space in a url is percent-encoded. An empty table makes no record.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per file. The writer ends it with the zero byte that its last member lacks here."""
        members, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                members.append(gzip_member(warc_record(*(x.as_py() for x in row))))
                size += len(members[-1])
                if size >= FILE_BYTES:
                    yield pa.RecordBatch.from_pydict({"file": pa.array([b"".join(members)[:-1]], pa.binary())})
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_pydict({"file": pa.array([b"".join(members)[:-1]], pa.binary())})

    pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                 F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("html")) \
        .join(revisits(pages, id_col, html_col, min_bytes), "id", "left") \
        .mapInArrow(pack, "file binary").select(F.col("file").cast("string")) \
        .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def inflate(data: bytes, start: int) -> tuple[bytes, int | None]:
    """Content and end of the gzip member at `start`; no end if it is damaged or cut off."""
    unpacker, parts, at, step = zlib.decompressobj(31), [], start, 65536
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(parts), None
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[at:at + step]))
            at += step
        except zlib.error:
            # Smaller steps give what stands before the damage.
            if step == 1:
                return b"".join(parts), None
            unpacker, step = before, step // 16
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data)


def parse_record(data: bytes, start: int) -> tuple[dict, int] | str:
    """Record at `start` of plain WARC bytes and its end, or why it can't be trusted."""
    head_end = data.find(END, start)
    if not data.startswith(VERSION, start) or head_end < 0:
        return "no record header"
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (x.partition(":") for x in data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:])}
    if not fields.get("content-length", "").isdecimal():
        return "no content length"
    begin = head_end + 4
    stop = begin + int(fields["content-length"])
    # Data may be cut off inside the line ends behind a whole record.
    if len(data) < stop or data[stop:stop + 4] != END[:len(data) - stop]:
        return "record does not end where its length says"
    block = data[begin:stop]
    claimed = fields.get("warc-block-digest", "")
    if claimed.startswith("sha1:") and claimed[5:] != base64.b32encode(hashlib.sha1(block).digest()).decode():
        return "block digest differs"
    return fields | {"block": block}, min(stop + 4, len(data))


def describe(fields: dict) -> dict:
    """Columns of a parsed record; a revisit tells the size and digest of the full payload."""
    kind, block = fields.get("warc-type"), fields["block"]
    http, _, payload = block.partition(END) if block.startswith(b"HTTP/") else (b"", b"", block)
    length = re.search(rb"(?mi)^content-length:\s*(\d+)", http)
    claimed = fields.get("warc-payload-digest", "")
    stored = kind != "revisit"
    digest = hashlib.sha1(payload).hexdigest() if stored else \
        base64.b32decode(claimed[5:]).hex() if re.fullmatch("sha1:[A-Z2-7]{32}", claimed) else None
    return {"record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "url": fields.get("warc-target-uri"), "payload_digest": digest,
            "payload_bytes": len(payload) if stored else int(length[1]) if length else None,
            "payload": payload if stored else None}


def salvage(data: bytes) -> Iterator[dict]:
    """Records of one archive with their byte ranges, and the gaps that could not be read."""
    at, bad = 0, None
    while at < len(data):
        packed = data.startswith(GZIP_START, at)
        content, stop = inflate(data, at) if packed else (data, None)
        found, why, inner = [], "", 0 if packed else at
        while 0 <= inner < len(content):
            got = parse_record(content, inner)
            if isinstance(got, str):
                why = why or got
                inner = content.find(VERSION, inner + 1) if packed else -1
            else:
                found.append(describe(got[0]))
                inner = got[1]
            if not packed:
                stop = None if why else inner
                break
        if stop is None:
            why = "damaged gzip member" if packed else why
            # Plain records behind a member whose records were read could be the same ones, stored unpacked.
            ahead = [data.find(x, at + 1) for x in ((GZIP_START,) if found else (GZIP_START, VERSION))]
            stop = min((x for x in ahead if x > 0), default=len(data))
        if bad and (found or not why):
            yield {"start": bad[0], "stop": at, "gap": bad[1]}
            bad = None
        for record in found:
            yield {"start": at, "stop": stop} | record
        if why:
            bad = bad or (at, why)
        at = stop
    if bad:
        yield {"start": bad[0], "stop": len(data), "gap": bad[1]}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under a path (gzip or plain), and gaps as rows with `gap` set.

    A gap row has the byte range that was passed over and the first failed check. An
    empty folder gives an empty result.
    """
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n in ("start", "stop", "payload_bytes") else
                             pa.binary() if n == "payload" else pa.string()) for n in names])
        for batch in batches:
            for file, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"path": file.as_py()} | row)
                    size += len(row.get("payload") or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path) \
        .select("path", "content").mapInArrow(read, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages into archives in the shared folder and return the records read back."""
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
