"""Web archives (WARC 1.1) from and to tables of chunks.

A payload travels as rows of record number and chunk number, never as a whole:
writers compress chunk after chunk into the archive, readers give back
chunks as they unpack them, each with the digest and the length of the
payload up to there. So no task holds a whole record, however large. Records
whose payload another record has already are written as revisits, without
payload. Every record is a gzip member of its own.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm.common import read_table, stored, written
from hoopcast.llm.files import new_folder, open_input, open_output

CHUNK_BYTES = 1 << 20
#: Smaller payloads are stored even if they repeat: a revisit record would not be shorter.
MIN_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "<urn:page:{}>"
#: Header fields of our own: the id of a record's page, and of the page whose payload a revisit refers to.
PAGE, REFERS_TO_PAGE = "Page-ID", "Refers-To-Page-ID"
READ = ("record long, id long, chunk long, data binary, payload_bytes long, payload_digest string, last boolean, record_type string, "
        "refers_to_record long, refers_to long, url string")


def numbered(pages: DataFrame, id_col: str, url_col: str, payload_col: str) -> DataFrame:
    """(record, id, url, payload) for every row of ``pages``: a number of its own,
    written with the row so that it stays the same, and the payload in UTF-8."""
    return written(pages.select(
        F.monotonically_increasing_id().alias("record"), F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"),
        F.encode(F.coalesce(F.col(f"`{payload_col}`"), F.lit("")), "UTF-8").alias("payload")))


def as_chunks(source: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(record, id, chunk, data, url): payloads cut into rows of ``chunk_bytes`` at most. An empty payload is one empty chunk."""
    last = F.greatest(F.ceil(F.octet_length("payload") / chunk_bytes), F.lit(1)) - 1
    cut = source.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return cut.select("record", "id", "chunk", F.expr(f"substring(payload, cast(chunk * {chunk_bytes} + 1 as int), {chunk_bytes})").alias("data"), "url")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(record, id, payload_bytes, payload_digest) from chunks in order, one record after the other."""
    sha, size, record, id_ = None, 0, None, None
    rows: list[dict] = []

    def close() -> None:
        if sha is not None:
            rows.append({"record": record, "id": id_, "payload_bytes": size, "payload_digest": sha.hexdigest()})

    schema = pa.schema([("record", pa.int64()), ("id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    for batch in batches:
        for i in range(batch.num_rows):
            if batch.column(2)[i].as_py() == 0:
                close()
                sha, size, record, id_ = hashlib.sha1(), 0, batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            data = batch.column(3)[i].as_buffer()
            sha.update(data)
            size += data.size
        yield pa.RecordBatch.from_pylist(rows, schema)
        rows.clear()
    close()
    yield pa.RecordBatch.from_pylist(rows, schema)


def record_plan(chunks: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(record, payload_bytes, payload_digest, refers_to): of records with equal
    payloads of at least ``min_bytes``, all but one with the largest page id refer
    to that one, by its page ``id`` and its ``record`` number."""
    digests = stored(chunks.select("record", "id", "chunk", "data").mapInArrow(_digests, "record long, id long, payload_bytes long, payload_digest string"))
    same = ["payload_digest", "payload_bytes"]
    repeated = stored(digests.where(F.col("payload_bytes") >= min_bytes).groupBy(*same).agg(F.max(F.struct("id", "record")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    other = F.when(F.col("first.record") != F.col("record"), F.col("first"))
    return digests.join(repeated, same, "left").select("record", *same, other.alias("refers_to"))


def _headers(record: int, id_: int | None, size: int, digest: str, refers_to: dict | None, url: str | None, date: str) -> bytes:
    """The record's header and the HTTP header that its block starts with."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": RECORD.format(record), "WARC-Date": date, PAGE: id_,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": RECORD.format(refers_to["record"]) if revisit else None,
        REFERS_TO_PAGE: refers_to["id"] if revisit else None, "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (0 if revisit else size),
    }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n" + http).encode()


def _archived(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """One archive of a task's chunks, which come in order."""
    stream = member = path = None
    n = 0
    for batch in batches:
        for i in range(batch.num_rows):
            record, id_, chunk, data, url, size, digest, refers_to = (batch.column(k)[i] for k in range(8))
            if stream is None:
                path, stream = open_output(folder, "pages", ".warc.gz")
            if chunk.as_py() == 0:
                if member:
                    stream.write(member.compress(b"\r\n\r\n") + member.flush())
                member, n = zlib.compressobj(5, wbits=31), n + 1
                stream.write(member.compress(_headers(record.as_py(), id_.as_py(), size.as_py(), digest.as_py(), refers_to.as_py(), url.as_py(), date)))
            if data.is_valid:
                stream.write(member.compress(data.as_buffer()))
    if stream:
        stream.write(member.compress(b"\r\n\r\n") + member.flush())
        stream.close()
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})


def write_archives(pages: DataFrame, folder: str, date: str | None = None, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write a record for every row of ``pages``; returns (path, records) for each archive.

    ``date`` is the capture time (default: now). Null payloads are empty; a
    null URL or id is left out. Ids may repeat: records have numbers of their own.
    An empty table gives no archive. Other columns are not read.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = as_chunks(numbered(pages, id_col, url_col, payload_col), chunk_bytes)
    plan = stored(record_plan(chunks))
    planned = chunks.join(plan, "record").where("refers_to is null or chunk = 0")
    payload = F.when(F.col("refers_to").isNull(), F.col("data"))
    rows = planned.select("record", "id", "chunk", payload.alias("data"), "url", "payload_bytes", "payload_digest", "refers_to")
    ordered = rows.repartition("record").sortWithinPartitions("record", "chunk")
    return stored(ordered.mapInArrow(partial(_archived, folder=folder, date=date), "path string, records long"))


class _Unpacked:
    """Reads a file of gzip members as one stream, a bounded piece at a time."""

    def __init__(self, file):
        self.file, self.gzip, self.packed, self.data = file, zlib.decompressobj(wbits=31), b"", b""

    def _more(self) -> bool:
        while True:
            if self.gzip.eof:
                self.packed, self.gzip = self.gzip.unused_data, zlib.decompressobj(wbits=31)
            self.packed = self.packed or self.file.read(CHUNK_BYTES)
            if not self.packed:
                return False
            data = self.gzip.decompress(self.packed, CHUNK_BYTES)
            self.packed = self.gzip.unconsumed_tail
            if data:
                self.data += data
                return True

    def take(self, size: int) -> bytes:
        """Up to ``size`` bytes, fewer only at the end."""
        while len(self.data) < size and self._more():
            pass
        out, self.data = self.data[:size], self.data[size:]
        return out

    def head(self) -> dict[str, str]:
        """Header fields up to the empty line, in lower case; none at the end."""
        while b"\r\n\r\n" not in self.data and self._more():
            pass
        head, _, self.data = self.data.partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)} | ({"": str(len(head) + 4)} if head else {})


def _number(field: str | None) -> int | None:
    """The number that a field is or, as a record's URI, ends in."""
    return int(field.strip("<>").rpartition(":")[2]) if field else None


def _unpacked(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    names = [c.split(" ")[0] for c in READ.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    rows: list[tuple] = []

    def batch_of_rows() -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        for path in batch.column(0).to_pylist():
            with open_input(path) as file:
                stream, held = _Unpacked(file), 0
                while head := stream.head():
                    http = stream.head()
                    left = int(head["content-length"]) - int(http[""])
                    kind, sha, size, chunk = head["warc-type"], hashlib.sha1(), 0, 0
                    written = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                    common = (kind, _number(head.get("warc-refers-to")), _number(head.get(REFERS_TO_PAGE.lower())), head.get("warc-target-uri"))
                    while True:
                        data = stream.take(min(left, chunk_bytes))
                        sha.update(data)
                        left, size, held = left - len(data), size + len(data), held + len(data)
                        total, digest = (int(http["content-length"]), written) if kind == "revisit" else (size, sha.hexdigest())
                        if not left and digest != written:
                            raise ValueError(f"{path}: payload of {head['warc-record-id']} does not match its digest")
                        rows.append((_number(head["warc-record-id"]), _number(head.get(PAGE.lower())), chunk, data, total, digest, not left, *common))
                        chunk += 1
                        if held > 8 * CHUNK_BYTES:
                            yield batch_of_rows()
                            rows, held = [], 0
                        if not left:
                            break
                    stream.take(4)
            yield batch_of_rows()
            rows = []


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of all records of the archives (path): ``record``, the page's ``id``,
    ``chunk``, ``data``, the running ``payload_bytes`` and ``payload_digest``
    (final where ``last``), ``record_type``, the record and the page that it
    refers to (``refers_to_record``, ``refers_to``) and ``url``. For revisits, which have no
    data, length and digest are those of the payload they refer to."""
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(partial(_unpacked, chunk_bytes=chunk_bytes), READ)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives written from all pages say about each page."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), new_folder(spark, "archives"))
    return read_archives(archives).where("last").select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
