"""Write pages to dictionary-compressed WARC archives and read them back.

Each archive starts with a skippable frame that holds a Zstandard dictionary
built from the archived pages.  Every record follows as a frame of its own,
so a record can be read without those before it.  Payloads that occur several
times are stored once; the other records refer to that one.

Archives are written through ``pyarrow.fs``, so a folder may be local, shared
or in an object store.  A task that is run again writes a new file, and only
files of finished tasks are listed.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm.tables import read_table, stage_compressed
from carryover.llm.workers import ship_package
from carryover.session import work_path

DICTIONARY_FRAME = 0x184D2A5D
LEVEL = 6


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" in uri or uri.startswith("file:"):
        return fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and
                                      not uri.startswith("file://") else uri)
    return fs.LocalFileSystem(), uri


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  is_revisit: bool, archived: str) -> bytes:
    """A WARC/1.1 record.  A revisit keeps the HTTP head, whose Content-Length
    is the payload's, and leaves out the payload."""
    digest = payload_digest(payload)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if is_revisit else payload)

    def record_id(page: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}:{digest}')}>"

    fields = [("WARC-Type", "revisit" if is_revisit else "response"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", archived), ("WARC-Target-URI", " ".join((url or "about:blank").split())),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if page_id is not None:
        fields.append(("Page-ID", str(page_id)))
    if is_revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", record_id(refers_to)), ("Refers-To-Page-ID", str(refers_to))]
    fields.append(("Content-Length", str(len(block))))
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The fields of a record, those of its HTTP head, and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode("utf-8").split("\r\n")[1:]), payload


def build_dictionary(pages: DataFrame, html_col: str = "html", *, examples: int = 400,
                     example_chars: int = 16_384, size: int = 65_536) -> bytes:
    """A dictionary from a bounded sample of the pages: the first characters of
    the ``examples`` different pages that come first in the order of a hash.
    Empty when there is too little to learn from."""
    order = F.xxhash64(F.lit("example"), html_col)
    filled = pages.filter(F.length(html_col) > 0)
    # only hashes are ranked; texts are fetched for the chosen ones
    chosen = [r[0] for r in filled.select(order.alias("order")).distinct().orderBy("order").limit(examples).collect()]
    rows = (filled.filter(order.isin(chosen))
            .select(order.alias("order"), F.substring(html_col, 1, example_chars).alias("html"))
            .dropDuplicates(["order"]).collect())
    rows.sort(key=lambda r: r.order)
    try:
        return zstandard.train_dictionary(size, [r.html.encode("utf-8", "replace") for r in rows], k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def mark_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                  least_bytes: int = 0) -> DataFrame:
    """Add ``response_id``: the page that holds this page's payload, if another.

    Of equal payloads of at least ``least_bytes`` bytes the page with the
    largest id holds the payload.  Rows that share that id all do.  Payloads are
    compared by SHA-256: different ones with the same SHA-1, the digest that
    records carry, can be made on purpose.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    digest = F.unhex(F.sha2(payload.cast("binary"), 256))
    holders = stage_compressed(
        pages.filter(F.octet_length(payload) >= least_bytes)
        .select(digest.alias("held"), F.col(id_col).alias("response_id")).groupBy("held")
        .agg(F.max("response_id").alias("response_id"), F.count("*").alias("n")).filter("n > 1").drop("n"), "payloads")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col("url"), payload.alias("html"), digest.alias("digest"))
    matched = rows.join(holders, F.col("digest") == F.col("held"), "left")
    return matched.select("page_id", "url", "html", F.when(
        ~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id")).alias("response_id"))


def write_archives(pages: DataFrame, folder: str, dictionary: bytes, archived: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` and ``response_id`` to archives in
    ``folder``, one per partition; return their ``path`` and ``records``."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if shared:
            shared.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
        system, base = _folder(folder)
        system.create_dir(base, recursive=True)
        path, out, n = f"{base}/pages-{uuid.uuid4().hex}.warc.zst", None, 0
        for batch in batches:
            for page_id, url, html, response_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    out = system.open_output_stream(path)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(compressor.compress(format_record(
                    page_id, url, html.encode("utf-8", "replace"), response_id, response_id is not None, archived)))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], names=["path", "records"])

    return pages.select("page_id", "url", "html", "response_id").mapInArrow(run, "path string, records long")


def _frames(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The records of an archive, read in bounded steps."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    dictionary = stream.read(size)
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    left, frame, parts = b"", decompressor.decompressobj(), []
    while data := left or stream.read(chunk):
        parts.append(frame.decompress(data))
        left = b""
        if frame.eof:
            yield b"".join(parts)
            left, frame, parts = frame.unused_data, decompressor.decompressobj(), []


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives, with its payload (empty for
    revisits).  Payloads that are there must match their digest."""
    ship_package(archives.sparkSession)
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = _folder(folder)[0]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_stream(path) as stream:
                    for record in _frames(stream):
                        fields, http, payload = parse_record(record)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                        page, other = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
                        rows.append((int(page) if page else None, fields["WARC-Target-URI"], int(http["Content-Length"]),
                                     digest, fields["WARC-Type"], int(other) if other else None, payload))
                        held += len(payload)
                        if held > 1 << 24 or len(rows) == 5000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    # one task per archive, as far as there are slots
    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long, payload binary")


def archive_pages(pages: DataFrame, folder: str, *, least_bytes: int = 0,
                  archived: datetime | None = None) -> DataFrame:
    """Archive every page in ``folder`` and return the list of archives.

    NULL pages have an empty payload; NULL ids and urls are left out of the
    record; an empty table writes no archive.
    """
    moment = (archived or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    marked = mark_revisits(pages, least_bytes=least_bytes)
    return stage_compressed(write_archives(marked, folder, build_dictionary(pages), moment), "archives")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages in the shared work area and list what the archives hold."""
    folder = work_path(spark, "warc")
    archives = archive_pages(read_table(spark, source_dir, "pages"), folder)
    return read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
