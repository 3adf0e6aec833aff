"""Web archives: WARC records in Zstandard files, written and read by Spark.

Each record is a frame of its own, compressed with a dictionary that stands in
a skippable frame at the file's start. A payload that occurs several times is
stored once; the other records refer to it. Files go through Spark's own
writer and reader, so any storage that Spark reaches will do, and a lost
executor's part is written again.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import itertools
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Magic number of a skippable frame that holds an archive's dictionary, and of frames without meaning.
DICTIONARY_MAGIC, EMPTY_MAGIC = 0x184D2A5D, 0x184D2A50
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
# Spark's text writer ends each row with a separator: here a skippable frame of no bytes, which readers pass over.
SEPARATOR = struct.pack("<II", EMPTY_MAGIC, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
ID = "urn:page:"


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(key: str, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record. Its HTTP header states the payload's size, whether or not the payload follows."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode() + END + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{ID}{quote(key)}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: quote(m[0]), url)}")
    if refers_to:
        lines += [f"WARC-Refers-To: <{ID}{quote(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END + block + END


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on an archive's first records; None where they are too few or too short."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to archives under ``path``, a folder that doesn't exist yet.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest key becomes a response and the others revisit it; so do rows
    without a key. Rows that share the largest key are all responses. A null
    payload is empty, a null URL is left out, and further columns are ignored.
    An archive holds what one task gets, which Spark keeps near
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("payload"))
    # Short payloads are told apart by their keys, so they refer to nothing.
    group = F.when(F.length("payload") >= least_bytes, F.sha2("payload", 256)).otherwise(F.concat(F.lit("row "), F.coalesce(F.col("key").cast("string"), F.lit(""))))
    rows = rows.withColumn("content", group)
    stored = rows.groupBy("content").agg(F.max("key").alias("stored"))
    refers_to = F.when(~F.col("key").eqNullSafe(F.col("stored")), F.col("stored").cast("string"))
    joined = rows.join(stored.withColumnRenamed("content", "of"), F.col("content") == F.col("of")).select(
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"),
        "url",
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
        F.length("payload").cast("long").alias("size"),
        F.sha1("payload").alias("sha1"),
        refers_to.alias("refers_to"),
    )
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in zip(*batch.columns):
                    key, url, payload, size, sha1, refers_to = (v.as_py() for v in row)
                    yield _record(key, url, payload, size, base64.b32encode(bytes.fromhex(sha1)).decode(), refers_to, date)

        waiting, sample, held = records(), [], 0
        for record in waiting:
            sample.append(record)
            held += len(record)
            if held >= SAMPLE_BYTES:
                break
        dictionary = _dictionary(sample)
        if dictionary:
            content = dictionary.as_bytes()
            yield pa.record_batch([pa.array([struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content], pa.binary())], names=["frame"])
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        for part in itertools.batched(itertools.chain(sample, waiting), 64):
            yield pa.record_batch([pa.array([compressor.compress(r) for r in part], pa.binary())], names=["frame"])

    packed = joined.mapInArrow(frames, "frame binary")
    packed.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


def _dictionary_at_start(data: memoryview) -> tuple[zstandard.ZstdCompressionDict | None, int]:
    """The dictionary in an archive's leading skippable frame, if it has one, and where records begin."""
    if len(data) < 8 or struct.unpack_from("<I", data)[0] != DICTIONARY_MAGIC:
        return None, 0
    end = 8 + struct.unpack_from("<I", data, 4)[0]
    content = bytes(data[8:end])
    if content[:4] == ZSTD_MAGIC:  # the dictionary may be compressed itself
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content), end


def frames_of(data: bytes) -> Iterator[tuple[int, bytes | None]]:
    """(offset, content) of every frame of an archive; a frame that can't be read has no content and ends it."""
    view = memoryview(data)
    dictionary, at = _dictionary_at_start(view)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(view):
        if len(view) - at >= 8 and struct.unpack_from("<I", view, at)[0] & ~0xF == EMPTY_MAGIC:
            at += 8 + struct.unpack_from("<I", view, at + 4)[0]
            continue
        frame, parts, end = decompressor.decompressobj(), [], at
        try:
            while not frame.eof and end < len(view):
                parts.append(frame.decompress(view[end : end + 16_384]))
                end += 16_384
        except zstandard.ZstdError:
            pass
        if not frame.eof:
            yield at, None
            return
        yield at, b"".join(parts)
        at = min(end, len(view)) - len(frame.unused_data)


def _headers(lines: list[bytes]) -> dict[str, str]:
    named = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in named}


def parse_record(record: bytes | None) -> dict:
    """A record's fields. ``problem`` says what is wrong with it, null for a sound one."""
    if record is None:
        return {"problem": "the frame is damaged or cut off"}
    head, _, rest = record.partition(END)
    version, *lines = head.split(b"\r\n")
    headers = _headers(lines)
    if not version.startswith(b"WARC/"):
        return {"problem": "no WARC version line"}
    key = re.fullmatch(rf"<(?:{ID})?(.*)>", headers.get("warc-record-id", ""))
    refers = re.fullmatch(rf"<(?:{ID})?(.*)>", headers.get("warc-refers-to", ""))
    found = {"record_id": key and key[1], "record_type": headers.get("warc-type"), "target_uri": headers.get("warc-target-uri"), "refers_to": refers and refers[1]}
    if missing := [name for name in REQUIRED if name not in headers]:
        return found | {"problem": f"no {', '.join(missing)}"}
    length = headers["content-length"]
    if not length.isascii() or not length.isdigit() or len(rest) != int(length) + len(END) or not rest.endswith(END):
        return found | {"problem": "the block isn't as long as stated"}
    block = rest[: int(length)]
    found["payload_digest"] = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if not headers.get("content-type", "").startswith("application/http"):
        return found | {"payload": block, "payload_bytes": len(block)}
    http, _, payload = block.partition(END)
    stated = _headers(http.split(b"\r\n")[1:]).get("content-length", "")
    size = int(stated) if stated.isascii() and stated.isdigit() else None
    found["payload_bytes"] = len(payload) if size is None and found["record_type"] != "revisit" else size
    if found["record_type"] != "revisit":
        found["payload"] = payload
        if size is not None and size != len(payload):
            return found | {"problem": "the payload isn't as long as stated"}
        if found["payload_digest"] and _sha1(payload) != found["payload_digest"]:
            return found | {"problem": "the payload has another digest"}
    return found


FIELDS = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the Zstandard archives under ``path``.

    Returns archive and offset (where the record lies), record_id, record_type,
    target_uri, refers_to, payload_digest, payload_bytes, payload (null for
    revisits) and problem: null, or what is wrong with a record whose headers,
    lengths or digest don't hold. A damaged frame is reported once and ends its
    archive. One task reads a whole archive and decodes a record at a time.
    """
    types = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.string()]
    names = ["archive", "offset", *FIELDS]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                held, rows = 0, []
                for offset, record in frames_of(content.as_buffer()):
                    found = parse_record(record)
                    rows.append((name.as_py(), offset, *map(found.get, FIELDS)))
                    held += len(record or b"")
                    if held >= SAMPLE_BYTES:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        held, rows = 0, []
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(decode, "archive string, offset long, record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string")
