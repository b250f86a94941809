"""Web archives (WARC 1.1) whose records can be read one by one.

Archives are often compressed as one gzip stream, which only reads from the start. The
normaliser inflates each file once, writes every record as a gzip member of its own, and
keeps an index of their offsets beside the archives. With it, any record is one seek away,
and one archive can be read by many tasks.

Pages are written as such whole-file streams by Spark's own text writer: its line separator
is the end of a record. Equal payloads are stored once; later ones are revisit records.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.shared import saved

END = "\r\n\r\n"
LEAST_REVISIT_BYTES = 100
READ_BYTES = 4 << 20
_CHUNK = 1 << 20
_INDEX = "archive string, offset long, length long, record_id string, record_type string"


def _lines(*lines: Column | str) -> Column:
    return F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in lines])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record per page to gzip files in ``folder``, each a single stream.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is a
    response and the others revisit it. A null payload is empty. Rows that repeat the smallest
    id are responses too, and null ids come last. ``date`` is the time of the crawl.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    rows = rows.withColumn("size", F.octet_length("html")).withColumn("digest", F.unhex(F.sha2(F.col("html").cast("binary"), 256)))
    equal = rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    # Stored, so that Spark knows their size: few are broadcast, many are joined by shuffling.
    equal = saved(equal.where("copies > 1 and first is not null").drop("copies"), "equal-payloads")
    rows = rows.join(equal, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), "size"), "", "")
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    headers = _lines(
        "WARC/1.1",
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("first"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        f"WARC-Date: {date}",
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.lower(F.hex("digest"))),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
        "", "",
    )
    records = rows.withColumn("block", block).select(F.concat(headers, "block").alias("value"))
    records.write.option("compression", "gzip").option("lineSep", END).text(folder)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{os.path.abspath(path)}")


def _inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces of bounded size."""
    inflate, data = zlib.decompressobj(31), b""
    while data or (data := stream.read(_CHUNK)):
        yield inflate.decompress(data, _CHUNK)
        data = inflate.unconsumed_tail
        if inflate.eof:
            data, inflate = inflate.unused_data, zlib.decompressobj(31)
    yield inflate.flush()


class _Records:
    """Reads records from pieces of bytes without ever holding a whole block."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.buffer = pieces, b""

    def headers(self) -> tuple[bytes, dict[str, str]] | None:
        """The next record's header as written, and its fields; None at the end."""
        end = END.encode()
        while end not in self.buffer.lstrip(b"\r\n"):
            piece = next(self.pieces, None)
            if piece is None:
                if self.buffer.strip():
                    raise ValueError("the archive ends inside a record")
                return None
            self.buffer += piece
        head, self.buffer = self.buffer.lstrip(b"\r\n").split(end, 1)
        fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return head + end, {name.strip().lower(): value.strip() for name, _, value in fields}

    def block(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.buffer:
                self.buffer = next(self.pieces, None)
                if self.buffer is None:
                    raise ValueError("the archive ends inside a record")
            own, self.buffer = self.buffer[:size], self.buffer[size:]
            size -= len(own)
            yield own


def normalise_archive(source: str, target: str) -> Iterator[tuple[int, int, str, str]]:
    """Rewrites one archive with a gzip member per record: yields offset, length, id and type of each."""
    (from_fs, from_path), (to_fs, to_path) = _open(source), _open(target)
    with from_fs.open_input_stream(from_path, compression=None) as read, to_fs.open_output_stream(to_path, compression=None) as write:
        records = _Records(_inflated(read))
        while found := records.headers():
            head, fields = found
            start, member = write.tell(), zlib.compressobj(6, zlib.DEFLATED, 31)
            write.write(member.compress(head))
            for piece in records.block(int(fields["content-length"])):
                write.write(member.compress(piece))
            write.write(member.compress(END.encode()) + member.flush())
            yield start, write.tell() - start, fields.get("warc-record-id", ""), fields.get("warc-type", "")


def normalise(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Normalises all gzip archives of ``folder`` into ``target`` and returns the offset index.

    Each attempt of a task writes a file of its own; the index, stored in ``target``, names the
    files of the attempts that counted.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")

    def rewrite(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                archive = f"{target}/{uuid.uuid4().hex}.warc.gz"
                rows = list(zip(*normalise_archive(path, archive), strict=True)) or [[]] * 4
                types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([archive] * len(rows[0]), pa.string()), *map(pa.array, rows, types)], [f.split()[0] for f in _INDEX.split(", ")]
                )

    fs_, path = _open(target)
    fs_.create_dir(path, recursive=True)
    index = files.repartition(max(1, files.count())).mapInArrow(rewrite, _INDEX)
    index.write.parquet(f"{target}/index")
    return spark.read.schema(_INDEX).parquet(f"{target}/index")


def read_records(index: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Reads the records that ``index`` lists, each from its own offset.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``uri``, ``payload_bytes``,
    ``payload_digest`` and, if asked for, the ``payload``. A revisit record has the size and
    digest of the payload that it refers to, and no payload. A response whose payload does not
    have its digest fails the read.
    """
    names = ["record_id", "record_type", "refers_to", "uri", "payload_bytes", "payload_digest", "payload"]

    def read(batches):
        path, stream = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if archive != path:
                    store, inner = _open(archive)
                    path, stream = archive, store.open_input_file(inner)
                stream.seek(offset)
                records = _Records(iter([zlib.decompress(stream.read(length), 31)]))
                _, fields = records.headers()
                http, _, payload = b"".join(records.block(int(fields["content-length"]))).partition(END.encode())
                digest, kind = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"]
                size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                if kind == "response" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
                    raise ValueError(f"damaged record {fields['warc-record-id']} in {archive}")
                rows.append((fields["warc-record-id"], kind, fields.get("warc-refers-to"), fields["warc-target-uri"], size, digest, payload if keep_payload and kind == "response" else None))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    order = ["archive", "offset"]
    # The index is small but what it points to isn't: tasks are numbered by the bytes that they read.
    tasks = max(1, -(-(index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES))
    rows = index.select("archive", "offset", "length").repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    found = rows.mapInArrow(read, "record_id string, record_type string, refers_to string, uri string, payload_bytes long, payload_digest string, payload binary")
    return found if keep_payload else found.drop("payload")


def page_id(record: str) -> Column:
    """The page's id in a record's id."""
    return F.nullif(F.regexp_extract(record, r"^<urn:page:(.*)>$", 1), F.lit(""))
