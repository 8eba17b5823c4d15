"""WARC archives of web pages, compressed with a Zstandard dictionary that the file carries.

Each archive begins with a skippable frame that holds a dictionary built from its own records; then
every record is a Zstandard frame of its own, so readers can begin at any record.  A payload that
another record already holds is archived as a ``revisit`` of it.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.common import ship_package, stored
from civicflow.llm.files import read_all, write_new
from civicflow.session import scratch_path

#: Payloads below this size are always stored; a reference would save nothing.
REVISIT_BYTES = 100
DICTIONARY_BYTES = 64 * 1024
#: A file's dictionary is built from its first records, up to so many bytes.
SAMPLE_BYTES = 4 * 1024 * 1024
#: Bytes of records after which a task closes a file and begins the next; bounds its memory.
FILE_BYTES = 128 * 1024 * 1024
_DICTIONARY_FRAME = 0x184D2A5D
_PAGE = "urn:page:"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload binary, "
           "payload_bytes long, payload_digest string")


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page ``refers_to`` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
             f"WARC-Record-ID: <{_PAGE}{page_id or ''}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {''.join(url.split())}")
    if refers_to:
        lines += [f"WARC-Profile: {_IDENTICAL}", f"WARC-Refers-To: <{_PAGE}{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of what the first ``SAMPLE_BYTES`` of records share; of a few, their own bytes."""
    sample, size = [], 0
    for one in records:
        sample.append(one[: SAMPLE_BYTES - size])
        size += len(sample[-1])
        if size >= SAMPLE_BYTES:
            break
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:  # too few or too small records to learn from
        return zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def compress(records: list[bytes]) -> list[bytes]:
    """The dictionary frame and one frame for each record."""
    dictionary = build_dictionary(records)
    content = dictionary.as_bytes()
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    return [struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content, *map(packer.compress, records)]


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8: 8 + size]))
    stream = io.BufferedReader(unpacker.stream_reader(archive[8 + size:], read_across_frames=True), 1 << 20)
    while stream.readline():  # WARC/1.1
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        stream.read(4)
        yield fields, block


def write_archives(pages: DataFrame, date: str, folder: str | None = None) -> DataFrame:
    """Archive every page and list the archives.

    ``pages`` has ``page_id``, ``url`` and ``html``, the payload (null: empty); other columns are
    ignored.  Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, that with the smallest
    ``page_id`` is stored and the others refer to it; rows that repeat this id are stored again.
    ``date`` is the records' ``WARC-Date``.  Files go to ``folder``, by default a new one below the
    shared folder.  Returns ``path, records``; an empty table has no archives.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or scratch_path(spark, "archives")
    keyed = pages.select("page_id", "url", "html", F.sha2(F.encode("html", "UTF-8"), 256).alias("digest"))
    first = (keyed.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    rows = keyed.join(first, "digest", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, held, size = TaskContext.get().partitionId(), [], 0

        def close() -> pd.DataFrame:
            path = write_new(folder, f"pages-{task:05d}", ".warc.zst", compress(held))
            return pd.DataFrame([(path, len(held))], columns=["path", "records"])

        for frame in frames:
            for page_id, url, html, refers_to in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                held.append(record(page_id, url, (html or "").encode(), refers_to, date))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield close()
                    held, size = [], 0
        if held:
            yield close()

    return stored(rows.mapInPandas(write, "path string, records long"), "archive-list")


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """All records of the archives that ``write_archives`` lists.

    Returns ``page_id, url, record_type`` (response or revisit), ``refers_to, payload`` (null for
    revisits), and the ``payload_bytes`` and hexadecimal SHA-256 ``payload_digest`` of the full payload:
    taken from the payload itself, or from a revisit's header fields.
    """
    ship_package(spark)

    def page(field: str | None) -> str | None:
        return (field or "").strip("<>").removeprefix(_PAGE) or None

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                rows = []
                for fields, block in read_records(read_all(path)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kept = fields["warc-type"] == "response"
                    size = len(payload) if kept else int(http.lower().partition(b"content-length:")[2].split()[0])
                    digest = hashlib.sha256(payload).hexdigest() if kept else fields["warc-payload-digest"][7:]
                    rows.append((page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                                 page(fields.get("warc-refers-to")), payload if kept else None, size, digest))
                yield pd.DataFrame(rows, columns=[part.split()[0] for part in RECORDS.split(", ")])

    listed = archives.select("path").repartition(max(1, archives.count()), "path")
    as_text = RECORDS.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    return listed.mapInPandas(read, as_text).withColumns(
        {name: F.col(name).cast("long") for name in ("page_id", "refers_to")})
