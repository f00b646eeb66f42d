"""WARC archives compressed record by record with a Zstandard dictionary.

An archive starts with a skippable frame that holds a dictionary trained on its own
records, then comes one Zstandard frame a record, so that any record can be read alone.
Pages with equal payloads are archived once; the others refer to that record.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm.buffers import blocks

#: Page bytes in one archive, before compression; a larger page has an archive of its own.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 48 << 10
#: Record bytes that a dictionary is trained on, taken evenly from the archive's records.
TRAINING_BYTES = 2 << 20
#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame. Its bytes are plain text, so Spark's text writer can end each archive with it.
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(text: str) -> str:
    return " ".join(text.split())


def record(page: str, url: str | None, payload: bytes, digest: bytes, first: str | None, date: str) -> bytes:
    """One WARC record. ``first`` names the page that holds an equal payload already."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{quote(page, safe='')}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_header(url or '') or f'urn:page:{quote(page, safe="")}'}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        fields += [f"WARC-Refers-To: <urn:page:{quote(first, safe='')}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress_archive(records: list[bytes], level: int = 3) -> bytes:
    """An archive of the records. Where they are too few to train a dictionary, it has none."""
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=256, d=8)
        lead = zstandard.ZstdCompressor(level=19).compress(trained.as_bytes())
        head = DICTIONARY_FRAME.to_bytes(4, "little") + len(lead).to_bytes(4, "little") + lead
        trained.precompute_compress(level=level)
    except zstandard.ZstdError:
        trained, head = None, b""
    compressor = zstandard.ZstdCompressor(level=level, dict_data=trained, write_checksum=True)
    return head + b"".join(map(compressor.compress, records))


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    trained = None
    if archive[:4] == DICTIONARY_FRAME.to_bytes(4, "little"):
        lead = archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
        trained = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(lead))
    data = zstandard.ZstdDecompressor(dict_data=trained).stream_reader(archive, read_across_frames=True).read()
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in data[at:end].decode().split("\r\n")[1:])}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]
        at += 4


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record a page into archives below ``path``, each file a whole archive.

    Of pages with equal payloads the one with the smallest key is a response and the
    others revisit it.  A NULL page is an empty payload, a NULL url is named after the
    key, rows that repeat the smallest key are all responses, other columns are left out
    and an empty table gives no archive.  Spark's own writer commits the files, so any
    file system will do and a lost task leaves nothing behind.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select(
        pages[key].alias("page"), pages[url].alias("url"), F.encode(F.coalesce(pages[html], F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    firsts = payloads.groupBy("digest").agg(F.min("page").alias("first"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "payload", ARCHIVE_BYTES):
            columns = [block.column(name).to_pylist() for name in ("page", "url", "payload", "digest", "first")]
            archive = compress_archive([record(*row, date) for row in zip(*columns, strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], ["archive"])

    rows = payloads.join(firsts, "digest").select(
        F.col("page").cast("string"), "url", "payload", "digest", F.when(F.col("page") != F.col("first"), F.col("first").cast("string")).alias("first")
    )
    archives = rows.mapInArrow(run, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def _page(record_id: str) -> str:
    return unquote(record_id.removeprefix("<urn:page:").removesuffix(">"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: page, url, type, digest, the payload's size, the page referred to and the payload.

    The payload of a revisit is NULL, but its size and digest are those of the full
    payload.  A response whose payload does not fit its digest raises an error.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in read_records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    whole = fields["warc-type"] == "response"
                    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"the payload of record {fields['warc-record-id']} does not fit its digest")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    refers = fields.get("warc-refers-to")
                    rows.append((_page(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], digest, size, _page(refers) if refers else None, payload if whole else None))
                if not rows:
                    continue
                names = ["page", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
                kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    schema = "page string, url string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary"
    return files.mapInArrow(run, schema)
