"""Web archives (WARC) with one Zstandard frame per record.

Each archive starts with a skippable frame that holds the compression
dictionary, followed by one frame per record, so a record can be read alone.
The reader streams an archive frame by frame, checks each record's headers and
lengths, and reports what is wrong instead of guessing.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SKIPPABLE = 0x184D2A5D     # frame type that archives use for their dictionary
LEVEL = 3
BLOCK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_ROWS, DICTIONARY_BYTES = 1000, 65536
RECORD = pa.schema([
    ("path", pa.string()), ("record_offset", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("payload", pa.binary()), ("problem", pa.string())])
NAMES = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def make_dictionary(payloads: list[bytes]) -> bytes:
    """A compression dictionary from sample payloads; raw content if they are too few to train on."""
    payloads = [p for p in payloads if p]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(payloads)[:DICTIONARY_BYTES] or b"WARC/1.1\r\n"


def record_bytes(record_id: str, uri: str | None, date: str, payload: bytes, payload_bytes: int, digest: str,
                 refers_to: str | None) -> bytes:
    """One record; a revisit has the HTTP headers of its response but no payload."""
    uri = "".join(c if ord(c) > 32 and ord(c) != 127 else f"%{ord(c):02X}" for c in uri or record_id)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Target-URI: {uri}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", smallest_revisit: int = 100,
                   archive_bytes: int = 32 << 20) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) into archives under
    ``folder``, which all executors share, and return their paths.

    Of equal payloads of at least ``smallest_revisit`` bytes one of the page with
    the smallest ``page_id`` is stored and all others refer to it, repeated rows
    included.  Null html is an empty payload, a null url is replaced by the
    record's id, a null ``page_id`` gives an id without a number.  An archive is
    closed once it has ``archive_bytes``.  Only archives of tasks that ended
    well are listed, so a repeated task leaves no double records."""
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page")  # as text, ids stay exact in pandas
    known = pages.select("page_id", page, F.octet_length(body).alias("size"), F.unhex(F.sha2(body, 256)).alias("digest")).checkpoint()
    shared = (known.where(F.col("size") >= smallest_revisit).groupBy("digest")
              .agg(F.coalesce(F.min("page_id").cast("string"), F.lit("")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    revisits = known.join(shared, "digest").select("page", "digest", "first").distinct()
    total = max(known.count(), 1)
    sample = pages.where(F.pmod(F.xxhash64("page_id", "url", F.lit("dictionary")), F.lit(total)) < DICTIONARY_ROWS)
    dictionary = make_dictionary([bytes(r[0]) for r in sample.select(F.substring(body, 1, 16384)).limit(2 * DICTIONARY_ROWS).collect()])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trained = zstandard.ZstdCompressionDict(dictionary)
        trained.precompute_compress(level=LEVEL)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained)
        out = path = None
        for batch in batches:
            for page, url, payload, digest, first in zip(*(batch[c] for c in ("page", "url", "payload", "digest", "first"))):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    store, place = _store(path)
                    store.create_dir(place.rpartition("/")[0])
                    out = store.open_output_stream(place)
                    out.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
                again = None if pd.isna(first) else f"urn:page:{first}"
                record = record_bytes(f"urn:page:{page}", url, date, b"" if again else payload, len(payload), digest.hex(), again)
                out.write(packer.compress(record))
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path]})

    rows = pages.select(page, "url", body.alias("payload"), F.unhex(F.sha2(body, 256)).alias("digest")).join(revisits, ["page", "digest"], "left")
    stored = (F.col("page") == F.col("first")) & (F.row_number().over(Window.partitionBy("page", "digest").orderBy("url")) == 1)
    rows = rows.withColumn("stored", stored).withColumn("first", F.when(~F.col("stored"), F.col("first")))
    return rows.drop("stored").mapInPandas(write, "path string").checkpoint()


class Malformed(ValueError):
    """A record or frame that breaks the format."""


def frames(path: str) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every frame after the dictionary."""
    store, place = _store(path)
    with store.open_input_stream(place) as source:
        head = source.read(8)
        if len(head) < 8 or struct.unpack("<I", head[:4])[0] != SKIPPABLE:
            raise Malformed("no dictionary frame at the start")
        size = struct.unpack("<I", head[4:])[0]
        dictionary = source.read(size)
        if len(dictionary) < size:
            raise Malformed("the dictionary frame is cut short")
        if dictionary[:4] == zstandard.FRAME_HEADER:
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        offset, rest = 8 + size, b""
        while rest := rest or source.read(BLOCK):
            frame, parts, used = reader.decompressobj(), [], 0
            while not frame.eof:
                if not rest and not (rest := source.read(BLOCK)):
                    raise Malformed(f"the frame at byte {offset} is cut short")
                try:
                    parts.append(frame.decompress(rest))
                except zstandard.ZstdError as error:
                    raise Malformed(f"the frame at byte {offset} can't be read: {error}") from error
                used += len(rest) - len(frame.unused_data)
                rest = frame.unused_data
            yield offset, b"".join(parts)
            offset += used


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_record(data: bytes) -> dict:
    """Fields of one record.  ``payload_bytes`` is that of the full payload,
    which for a revisit its HTTP headers state."""
    head, end, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not end or not version.startswith(b"WARC/1."):
        raise Malformed("no WARC header")
    fields = _headers(lines)
    if lacking := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise Malformed(f"the header lacks {', '.join(sorted(lacking))}")
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise Malformed(f"the content length {length} does not match the record")
    http, split, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = _headers(http).get("content-length", "") if split else ""
    revisit = fields["warc-type"] == "revisit"
    if not split:
        payload = rest[:-4]
    elif not revisit and stated != str(len(payload)):
        raise Malformed(f"the HTTP content length {stated} does not match the payload")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": fields.get("warc-payload-digest"), "payload": payload,
            "payload_bytes": int(stated) if revisit and stated.isdecimal() else len(payload)}


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of the archives named in ``paths`` (``path``).

    A record that breaks the format has null fields and a ``problem``; after a
    broken frame the rest of its archive can't be read, which its last row
    says."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                try:
                    for offset, data in frames(path):
                        row = {"path": path, "record_offset": offset}
                        try:
                            row |= parse_record(data)
                        except Malformed as error:
                            row["problem"] = str(error)
                        rows.append(row)
                        size += len(data)
                        if size > 16 * BLOCK:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, size = [], 0
                except Malformed as error:
                    rows.append({"path": path, "problem": str(error)})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    return paths.select("path").mapInArrow(read, ", ".join(f"{f.name} {NAMES[f.type]}" for f in RECORD))
