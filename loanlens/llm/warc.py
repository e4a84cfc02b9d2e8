"""WARC archives compressed with Zstandard and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary. Each record follows as
one frame of its own, so a reader can decode records one by one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import cut_lineage, stage_path, table_exists

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that archives use for dictionaries
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32 << 10
SAMPLES = 200  # first pages of an archive that its dictionary learns from
ARCHIVE_BYTES = 16 << 20  # an archive is closed once it is this large
READ_BYTES = 16 << 10
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")

RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary, error string")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_of(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response, or a revisit that only repeats the response's HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {urllib.parse.quote(url, safe=chr(37) + ':/?#[]@!$&()*+,;=~' + chr(39))}"] if url else []),
        f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


FINISHED = "_finished"  # the list of archives, in a folder that Spark's readers pass over


def first_frame(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """The dictionary's frame and a compressor that uses it. Too few or too uniform samples
    give no dictionary; such an archive starts with its first record."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor()
    content = dictionary.as_bytes()
    return struct.pack("<II", DICTIONARY_FRAME, len(content)) + content, zstandard.ZstdCompressor(dict_data=dictionary)


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` for pages whose html, told by its ``digest``, equals that
    of a page with a larger id."""
    digests = pages.select("page_id", "digest")
    last = cut_lineage(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return digests.join(last, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> int:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) into
    archives in ``folder``, which all executors reach, and return how many records there
    are. Of pages with equal html the one with the largest ``page_id`` is the response and
    the others revisit it. A null html is an empty payload; rows without page_id are left
    out, and repeated ones get a record each.

    The archives of finished tasks are listed in a table beside them. What a task left behind
    that failed, or an earlier run in the same folder, is in no list and never read."""
    pages = pages.where("page_id IS NOT NULL").select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    marked = pages.join(cut_lineage(revisits(pages)), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        rows = (row for batch in batches for row in zip(*(batch[x].to_pylist() for x in ("page_id", "url", "html", "refers_to"))))
        number, archives, ahead = 0, [], next(rows, None)
        while ahead is not None:
            first = [ahead]
            for row in rows:
                first.append(row)
                if len(first) == SAMPLES:
                    break
            head, compressor = first_frame([(x[2] or "").encode()[:8192] for x in first])
            name, written = f"part-{part:05d}-{number:04d}-{attempt}.warc.zst", 0
            with store.open_output_stream(f"{base}/{name}", compression=None) as out:
                out.write(head)
                for row in first:
                    out.write(compressor.compress(record_of(row[0], row[1], (row[2] or "").encode(), row[3], date)))
                    written += 1
                ahead = next(rows, None)
                while ahead is not None and out.tell() < ARCHIVE_BYTES:
                    out.write(compressor.compress(record_of(ahead[0], ahead[1], (ahead[2] or "").encode(), ahead[3], date)))
                    written, ahead = written + 1, next(rows, None)
            archives.append((name, written))
            number += 1
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in archives], pa.string()), pa.array([x[1] for x in archives], pa.int64())], ["archive", "records"])

    marked.mapInArrow(write, "archive string, records long").write.mode("overwrite").parquet(f"{folder}/{FINISHED}")
    return pages.sparkSession.read.parquet(f"{folder}/{FINISHED}").agg(F.sum("records")).first()[0] or 0


def frames(content: bytes) -> Iterator[bytes]:
    """The decoded records of one archive."""
    at, dictionary = 0, None
    if len(content) >= 8 and struct.unpack("<I", content[:4])[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack("<I", content[4:8])[0]
        held = content[8:at]
        if held.startswith(ZSTD_MAGIC):
            held = zstandard.ZstdDecompressor().decompress(held)
        dictionary = zstandard.ZstdCompressionDict(held)
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(content):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise zstandard.ZstdError("the archive ends inside a record")
            piece = content[at:at + READ_BYTES]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def headers_of(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed(record: bytes) -> dict[str, object]:
    """A record's fields; ``error`` says what is wrong with it, if anything."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = headers_of(head)
    row = {"record_id": headers.get("warc-record-id"), "record_type": headers.get("warc-type"), "url": headers.get("warc-target-uri"),
           "refers_to": headers.get("warc-refers-to"), "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    if not head.startswith(b"WARC/"):
        return row | {"error": "no WARC version"}
    if missing := [x for x in REQUIRED if x not in headers]:
        return row | {"error": f"no {missing[0]}"}
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"error": "wrong content-length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = headers_of(http).get("content-length", "")
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(length) if length.isdigit() else None, "error": None if length.isdigit() else "no payload length"}
    if length != str(len(payload)):
        return row | {"error": "wrong payload length"}
    if row["payload_digest"] and digest_of(payload) != row["payload_digest"]:
        return row | {"error": "wrong payload digest"}
    return row | {"payload_bytes": len(payload), "payload": payload}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ``.warc.zst`` archives in ``folder``, or of those that
    ``write_archives`` finished, if it wrote them. A revisit has no payload
    but the digest and length of the one that it refers to. A record with missing headers
    or wrong lengths keeps its row, with ``error``; so does an archive that can't be
    decoded any further."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(x, pa.string()) for x in ("record_id", "record_type", "url", "refers_to", "payload_digest")] + [
            ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("error", pa.string())])
        for batch in batches:
            for content in batch["content"]:
                rows, records = [], frames(content.as_py())
                while True:
                    try:
                        rows.append(parsed(next(records)))
                    except StopIteration:
                        break
                    except zstandard.ZstdError as problem:
                        rows.append({"error": str(problem)})
                        break
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    if table_exists(spark, f"{folder}/{FINISHED}"):
        finished = spark.read.parquet(f"{folder}/{FINISHED}").select("archive")
        files = files.join(finished, F.element_at(F.split("path", "/"), -1) == F.col("archive"), "left_semi")
    return files.select("content").mapInArrow(read, RECORDS)


def round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a fresh shared folder and read the records back."""
    folder = stage_path(pages.sparkSession, "warc")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
