"""WARC archives: written by Spark's tasks, read back in byte ranges.

``write_archives`` turns pages into records, each a gzip member of its own.
Of pages with equal payloads, the one with the largest id is stored and the
others become ``revisit`` records that refer to it.  Every task writes one
file under a name of its own and reports it; only files reported by finished
tasks are in the table of archives, so a lost or repeated task leaves nothing
that is read.

``read_archives`` splits files into byte ranges.  A task looks for the gzip
magic number in its range, takes a place for a record only if it decodes and
starts with a WARC header, and owns the records that start inside.

A missing payload counts as empty.  Repeated rows with the largest id are all
stored; rows without an id refer to the largest one there is.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.plans.output import persist_table
from cabmetrics.workspace import run_folder

MAGIC = b"\x1f\x8b\x08"
GZIP = 16 + zlib.MAX_WBITS
RANGE_BYTES = 32 << 20
BLOCK_BYTES, STEP_BYTES = 4 << 20, 16 << 10


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, compressed.  A revisit keeps the HTTP header, with the payload's length, and leaves out the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_name(refers_to)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines) if k}


def parse_record(raw: bytes) -> dict:
    """The fields of a decompressed record, its payload checked against its digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    revisit = fields["warc-type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"record {fields['warc-record-id']} is damaged: its payload has another digest")
    return {
        "page_id": number("warc-record-id"), "url": fields.get("warc-target-uri", ""), "record_type": fields["warc-type"],
        "refers_to": number("warc-refers-to"), "payload_digest": digest,
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload), "payload": payload,
    }


def full_address(spark: SparkSession, folder: str) -> str:
    """``folder`` with the store that Spark would use for it, as every task can open it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    scheme, _, place = store.makeQualified(path).toString().partition(":")
    # A local path has one slash here.
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{place if place.startswith('//') else '//' + place}"


def _write(batches: Iterator[pd.DataFrame], folder: str, date: str) -> Iterator[pd.DataFrame]:
    store, path = fs.FileSystem.from_uri(folder)
    name, count, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
    out = None
    for batch in batches:
        for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            packed = record(
                None if pd.isna(page_id) else int(page_id), url, (html or "").encode("utf-8", "surrogatepass"),
                None if pd.isna(refers_to) else int(refers_to), date,
            )
            out.write(packed)
            count, size = count + 1, size + len(packed)
    if out is not None:
        out.close()
        yield pd.DataFrame({"file": [f"{folder}/{name}"], "records": [count], "bytes": [size]})


def write_archives(pages: DataFrame, date: str, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) and return the table of archives: ``file``, ``records``, ``bytes``.

    ``folder`` must be new and seen by all nodes; the default lies in the shared folder of the session.
    """
    spark = pages.sparkSession
    folder = full_address(spark, run_folder(spark, "warc", folder))
    keyed = pages.select(
        "page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")
    )
    # Only payloads that occur twice have a row here; adaptive execution splits the ones that are very common.
    repeated = (
        keyed.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to")
    written = keyed.join(repeated, "digest", "left").select("page_id", "url", "html", refers_to).mapInPandas(
        partial(_write, folder=folder, date=date), "file string, records long, bytes long"
    )
    return persist_table(spark, written, "warc", "archives")


class _Reader:
    """Reads a file at any place through one block held in memory."""

    def __init__(self, file):
        self.file, self.size, self.start, self.block = file, file.size(), 0, b""

    def at(self, place: int, length: int) -> bytes:
        """Up to ``length`` bytes from ``place`` on."""
        inside = place - self.start
        if not (0 <= inside and inside + min(length, self.size - place) <= len(self.block)):
            self.file.seek(place)
            self.start, self.block, inside = place, self.file.read(max(BLOCK_BYTES, length)), 0
        return self.block[inside : inside + length]

    def member(self, place: int) -> tuple[bytes, int] | None:
        """The record whose gzip member starts at ``place`` and the member's end, or None if there is none."""
        unpacker, out, read = zlib.decompressobj(GZIP), [], place
        try:
            while not unpacker.eof:
                packed = self.at(read, STEP_BYTES)
                if not packed:
                    return None
                read += len(packed)
                out.append(unpacker.decompress(packed))
                if len(out) == 1 and len(out[0]) >= 5 and not out[0].startswith(b"WARC/"):
                    return None
        except zlib.error:
            return None
        raw = b"".join(out)
        return (raw, read - len(unpacker.unused_data)) if raw.startswith(b"WARC/") else None


def records_in(file, start: int, end: int) -> Iterator[dict]:
    """The records that start in [start, end) of an open file."""
    reader, place = _Reader(file), start
    while place < end:
        found = reader.at(place, STEP_BYTES).find(MAGIC)
        if found < 0:
            # A magic number may lie across two steps.
            place += STEP_BYTES - len(MAGIC) + 1
            continue
        place += found
        if place >= end:
            return
        member = reader.member(place)
        if member is None:
            place += 1
            continue
        yield parse_record(member[0])
        place = member[1]


def _read(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, start, end in zip(batch["file"], batch["start"], batch["end"]):
            store, path = fs.FileSystem.from_uri(name)
            rows, size = [], 0
            with store.open_input_file(path) as file:
                for found in records_in(file, start, end):
                    rows.append([found[c] for c in columns])
                    size += len(found["payload"]) if "payload" in columns else 500
                    if size > BLOCK_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)


FIELDS = {
    "page_id": "long", "url": "string", "record_type": "string", "refers_to": "long", "payload_digest": "string",
    "payload_bytes": "long", "payload": "binary",
}


def read_archives(archives: DataFrame, columns: tuple[str, ...] = tuple(FIELDS), range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of ``archives`` (``file``, ``bytes``), with the ``columns`` asked for."""
    ranges = (
        archives.filter("bytes > 0")
        .select("file", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
        .select("file", "start", F.least(F.col("start") + range_bytes, "bytes").alias("end"))
    )
    # A task for each range: the table of ranges is too small for Spark to see the work behind it.
    ranges = ranges.repartition(max(1, ranges.count()))
    return ranges.mapInPandas(partial(_read, columns=list(columns)), ", ".join(f"{c} {FIELDS[c]}" for c in columns))
