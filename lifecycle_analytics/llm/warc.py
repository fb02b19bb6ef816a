"""Zstandard WARC archives: a writer for tables of web pages, and a reader.

An archive is a run of Zstandard frames.  The first one is a skippable frame
that holds a dictionary; each later one is a single WARC record, compressed
with it.  The reader decodes frame by frame and checks every record's version
line, headers, lengths and digest.

Spark's own text writer commits the archives, so they can lie in any storage
that Spark writes to.  Its line separator is an empty skippable frame, which
Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 4 << 20
_TRAINING_PART = 16 << 10

#: Magic number of the skippable frame that holds a dictionary, and an empty skippable frame.
_DICTIONARY = bytes.fromhex("5d2a4d18")
_EMPTY = bytes.fromhex("502a4d1800000000")

_VERSION = b"WARC/1.1"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COLUMNS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
            "payload_bytes long, error string")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id, url: str | None, payload: bytes, original, captured: str) -> bytes:
    """A response record, or without its payload a revisit of record ``original``."""
    uri = re.sub(r"[\s\x00-\x1f<>]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "about:blank")
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = [("WARC-Type", "response" if original is None else "revisit"),
               ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", captured),
               ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
               ("Content-Type", "application/http; msgtype=response")]
    if original is None:
        body += payload
    else:
        headers += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", f"<urn:page:{original}>")]
    headers.append(("Content-Length", str(len(body))))
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return _VERSION + b"\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def compress_records(records: Iterator[bytes], limit: int) -> Iterator[tuple[int, bytes]]:
    """(archive number, frame) of each record; an archive starts with its dictionary.

    The dictionary is trained on the archive's first records.  With too few of
    them for that, the archive has none.
    """
    archive, waiting = 0, next(records, None)
    while waiting is not None:
        first, size = [], 0
        while waiting is not None and size < TRAINING_BYTES:
            first.append(waiting)
            size += len(waiting)
            waiting = next(records, None)
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:_TRAINING_PART] for r in first], level=3)
            content = trained.as_bytes()
            yield archive, _DICTIONARY + len(content).to_bytes(4, "little") + content
        except zstandard.ZstdError:
            trained = None
        packer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        written = 0
        for record in first:
            frame = packer.compress(record)
            written += len(frame)
            yield archive, frame
        while waiting is not None and written < limit:
            frame = packer.compress(waiting)
            written += len(frame)
            yield archive, frame
            waiting = next(records, None)
        archive += 1


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisit: int = 0, captured: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per row to archives below ``path``.

    The payload is the page's UTF-8 text; a null one is empty.  Among equal
    payloads of at least ``least_revisit`` bytes, the record with the smallest
    id holds the payload and the others revisit it; rows that repeat that id
    hold it as well, and so do rows without an id.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    keyed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                         F.sha1(html.cast("binary")).alias("digest"))
    repeated = (keyed.where(F.octet_length("html") >= least_revisit).groupBy("digest")
                .agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    revisits = (keyed.select("id", "digest").join(repeated.select("digest", "original"), "digest")
                .where("id > original").distinct())
    records = keyed.join(revisits, ["id", "digest"], "left")

    def run(batches):
        def texts():
            for batch in batches:
                html = batch["html"].cast(pa.large_binary())
                for i, url, original, payload in zip(batch["id"], batch["url"], batch["original"], html):
                    yield format_record(i.as_py(), url.as_py(), payload.as_buffer().to_pybytes(), original.as_py(),
                                        captured)

        rows, size, place = [], 0, 0
        for archive, frame in compress_records(texts(), archive_bytes):
            rows.append((archive, place, frame))
            place, size = place + 1, size + len(frame)
            if size > 4 << 20:
                yield _frames(rows)
                rows, size = [], 0
        if rows:
            yield _frames(rows)

    (records.select("id", "url", "html", "original").mapInArrow(run, "archive int, place long, frame binary")
     .sortWithinPartitions("archive", "place").select("archive", F.col("frame").cast("string").alias("value"))
     .write.partitionBy("archive").option("lineSep", _EMPTY.decode()).text(path))


def _frames(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary()))],
                                      names=["archive", "place", "frame"])


def frame_size(data: memoryview) -> int:
    """Bytes of the Zstandard frame at the start of ``data``, from its header and block headers."""
    at = zstandard.frame_header_size(data[:18])
    last = False
    while not last:
        block = int.from_bytes(data[at:at + 3], "little")
        if at + 3 > len(data):
            raise ValueError("a frame is cut short")
        last, kind = bool(block & 1), block >> 1 & 3
        at += 3 + (1 if kind == 1 else block >> 3)
    at += 4 * zstandard.get_frame_parameters(data[:18]).has_checksum
    if at > len(data):
        raise ValueError("a frame is cut short")
    return at


def read_frames(content: bytes) -> Iterator[bytes]:
    """The decompressed content of each frame of an archive but the skippable ones."""
    data, at = memoryview(content), 0
    reader = zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at:at + 4], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            size = int.from_bytes(data[at + 4:at + 8], "little")
            if at + 8 + size > len(data):
                raise ValueError("a skippable frame is cut short")
            if at == 0 and bytes(data[:4]) == _DICTIONARY:
                raw = bytes(data[8:8 + size])
                if raw[:4] == bytes.fromhex("28b52ffd"):
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
            at += 8 + size
            continue
        size = frame_size(data[at:])
        yield reader.decompressobj().decompress(data[at:at + size])
        at += size


def parse_headers(block: bytes, first: bytes) -> dict[str, str]:
    """Header fields by lower-case name; ``first`` is what the first line must start with."""
    lines = block.split(b"\r\n")
    if not lines[0].startswith(first):
        raise ValueError(f"not a {first.decode()} block")
    fields = {}
    for line in lines[1:]:
        name, colon, value = line.partition(b":")
        if not colon or not name.strip():
            raise ValueError("a header line has no name")
        fields[name.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
    return fields


def parse_record(record: bytes) -> tuple:
    """The columns of a checked record, and its payload."""
    head, end, rest = record.partition(b"\r\n\r\n")
    if not end:
        raise ValueError("the record's headers have no end")
    fields = parse_headers(head, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError("missing header " + ", ".join(sorted(missing)))
    if not fields["content-length"].isdecimal() or int(fields["content-length"]) != len(rest) - 4 \
            or rest[-4:] != b"\r\n\r\n":
        raise ValueError("the record's length is not its Content-Length")
    body, size, payload = rest[:-4], int(fields["content-length"]), rest[:-4]
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = body.partition(b"\r\n\r\n")
        length = parse_headers(head, b"HTTP/").get("content-length")
        size = int(length) if length and length.isdecimal() else len(payload)
    else:
        size = len(payload)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields["warc-type"] != "revisit":
        if size != len(payload):
            raise ValueError("the payload's length is not its Content-Length")
        if stated and stated != digest(payload):
            raise ValueError("the payload does not have its stated digest")
    refers = fields.get("warc-refers-to")
    return (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"),
            refers and refers.strip("<>"), stated, size, None), payload


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record of all archives below ``path``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full
    payload, which a revisit record does not hold itself.  A record that fails
    a check is a row with only ``error`` set; after a damaged frame the rest of
    that archive cannot be read, and its row says so.
    """
    columns = _COLUMNS + (", payload binary" if with_payload else "")
    names = [c.split()[0] for c in columns.split(", ")]
    kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]

    def rows(content: bytes) -> Iterator[tuple]:
        try:
            for record in read_frames(content):
                try:
                    fields, payload = parse_record(record)
                    yield (*fields, payload) if with_payload else fields
                except ValueError as error:
                    yield (*[None] * 6, str(error), *[None] * with_payload)
        except (ValueError, zstandard.ZstdError) as error:
            yield (*[None] * 6, f"damaged archive: {error}", *[None] * with_payload)

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                waiting = []
                for row in rows(content.as_buffer()):
                    waiting.append(row)
                    if len(waiting) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*waiting), kinds)], names)
                        waiting = []
                if waiting:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*waiting), kinds)], names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(run, columns)


def archive_catalogue(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` below ``path`` and list what the archives hold, read back from them.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to
    and target_uri.  An archive that fails a check stops the job.
    """
    write_archives(pages, path)
    found = read_archives(pages.sparkSession, path)

    def page(column: str):
        return F.regexp_extract(column, r"^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    kind = F.when(F.col("error").isNotNull(), F.raise_error(F.col("error"))).otherwise(F.col("record_type"))
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                        kind.alias("record_type"), page("refers_to").alias("refers_to"), "target_uri")
