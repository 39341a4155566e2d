"""WARC archives of web pages, and making one-stream archives readable record by record.

Many tools compress a whole archive as a single gzip stream, which can only be read from its start.
``normalise`` inflates such a stream once, writes every record as a gzip member of its own, and writes an index of
the records' places beside the archive. Any record can then be read alone, so reading splits into as many tasks as needed.
Streams are copied in pieces; no archive or record is held whole while it is rewritten.

``write_archives`` makes archives from a table of pages. A page whose content equals that of a page with a smaller id is
written as a ``revisit`` that refers to it, if the content has ``REVISIT_BYTES`` or more.

Defined results: null content is empty. Repeated rows with the smallest id of their content are all responses. A
page without an id gets a record without a number and is never referred to, unless no page with the same content has an
id. A null address becomes the record's own name. An empty table gives empty archives. Extra columns are ignored. An archive that
is cut short or damaged fails the job.
"""

from __future__ import annotations

import gzip
import math
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.sources.scratch import new_folder, stored
from widerow.sources.tables import landing

REVISIT_BYTES = 100
PIECE = 1 << 20
ROWS = 5_000
#: Compressed bytes of records that one reading task takes.
TASK_BYTES = 64 << 20
NAME = "urn:page:"
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arrow_path(path: str) -> str:
    """A Spark path as Arrow names it: Hadoop's names for S3 are ``s3``, and ``dbfs:/`` is mounted at ``/dbfs``."""
    path = re.sub("^s3[an]://", "s3://", path)
    return re.sub("^dbfs:/+", "/dbfs/", path)


def file_store(path: str) -> tuple[FileSystem, str]:
    """The store that holds ``path``, and its place there; a ValueError where Arrow cannot open such paths."""
    return FileSystem.from_uri(arrow_path(path))


def _create(path: str):
    files, place = file_store(path)
    return files.open_output_stream(place, compression=None)


def header_block(first: str, fields: dict[str, str]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items())]).encode() + END


def page_record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, written_at: str) -> bytes:
    """The WARC record of one page: a response, or a revisit when ``refers_to`` is given."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    name = f"{NAME}{'' if page_id is None else page_id}"
    content = header_block("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": written_at}
    fields["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else name
    fields["WARC-Payload-Digest"] = f"sha256:{digest}"
    if refers_to is None:
        content += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{NAME}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(content))}
    return header_block("WARC/1.1", fields) + content + END


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as one-stream archives, one for each task; returns ``archive`` (their paths)."""
    # Also refuses a store that the tasks could not write to, before any of them starts.
    files, place = file_store(folder)
    files.create_dir(place)
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", "html", F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("size"))
    shared = (
        hashed.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("digest", "first_id")
    )
    revisits = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    records = hashed.join(stored(shared, "shared-pages"), "digest", "left").select("page_id", "url", "html", "digest", revisits.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{uuid4().hex}.warc.gz"
        with _create(path) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as stream:
            for batch in batches:
                for row in batch.to_pylist():
                    stream.write(page_record(**row, written_at=written_at))
        yield pa.RecordBatch.from_pydict({"archive": [path]})

    return stored(records.mapInArrow(write, "archive string"), "archives")


def fields_of(head: bytes) -> dict[str, str]:
    """The named fields of a header block, names in lower case."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def rewrite(stream: BinaryIO, out: BinaryIO, level: int = 6) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Copy the records of an inflated archive to ``out``, each as its own gzip member; yields offset, length and header fields."""
    offset = 0
    while True:
        line = stream.readline()
        while line in (b"\r\n", b"\n"):
            line = stream.readline()
        if not line:
            return
        head = line
        while line not in (b"\r\n", b"\n"):
            line = stream.readline()
            if not line:
                raise EOFError("the archive ends inside a record's header")
            head += line
        fields = fields_of(head)
        member, length = zlib.compressobj(level, zlib.DEFLATED, 31), 0
        length += out.write(member.compress(head))
        left = int(fields["content-length"])
        while left:
            piece = stream.read(min(left, PIECE))
            if not piece:
                raise EOFError("the archive ends inside a record")
            length += out.write(member.compress(piece))
            left -= len(piece)
        length += out.write(member.compress(END) + member.flush())
        yield offset, length, fields
        offset += length


INDEX = "archive string, offset long, length long, record_type string, record_id string"


def normalise(archives: DataFrame) -> DataFrame:
    """Rewrite each of ``archives`` (paths) with one gzip member a record; returns the index of all records (``INDEX``).

    The new archive lies beside the old one, and so does its part of the index, as tab-separated lines.
    The returned index names only complete archives; a lost task may leave others behind.
    """

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["archive"].to_pylist()):
            files, place = file_store(path)
            target = f"{path.removesuffix('.warc.gz')}-records-{uuid4().hex[:8]}.warc.gz"
            with files.open_input_stream(place, compression=None) as source, _create(target) as out, _create(f"{target}.idx") as index:
                rows = []
                for offset, length, fields in rewrite(gzip.GzipFile(fileobj=source), out):
                    rows.append((target, offset, length, fields.get("warc-type"), fields.get("warc-record-id", "").strip("<>")))
                    index.write("\t".join(map(str, rows[-1][1:])).encode() + b"\n")
                    if len(rows) == ROWS:
                        yield _batch(rows, INDEX)
                        rows = []
                yield _batch(rows, INDEX)

    store = F.regexp_extract("archive", "^[a-z0-9]+:", 0)
    for one in archives.groupBy(store).agg(F.min("archive").alias("archive")).collect():
        file_store(one["archive"])
    spread = archives.repartitionByRange(max(1, archives.count()), "archive")
    return stored(spread.mapInArrow(rewritten, INDEX), "archive-index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [pa.field(name, types[kind]) for name, kind in (column.split() for column in schema.split(", "))]
    return pa.RecordBatch.from_pylist([dict(zip((f.name for f in fields), row)) for row in rows], pa.schema(fields))


RECORD = "record_id string, record_type string, refers_to string, address string, digest string, payload_bytes long, payload binary"


def read_records(index: DataFrame) -> DataFrame:
    """The records of ``index`` (``RECORD``); a revisit has no payload but tells the size and digest of the one it stands for."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        rows, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["archive"] != opened:
                    files, place = file_store(row["archive"])
                    opened, source = row["archive"], files.open_input_file(place)
                source.seek(row["offset"])
                head, _, content = zlib.decompress(source.read(row["length"]), 31).partition(END)
                fields = fields_of(head)
                http, _, payload = content[: int(fields["content-length"])].partition(END)
                revisit = fields["warc-type"] == "revisit"
                size = int(fields_of(http).get("content-length", 0)) if revisit else len(payload)
                names = [fields.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri")]
                rows.append((*names, fields.get("warc-payload-digest"), size, None if revisit else payload))
                held += len(payload)
                if held >= 8 * PIECE or len(rows) == ROWS:
                    yield _batch(rows, RECORD)
                    rows, held = [], 0
        yield _batch(rows, RECORD)

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES))
    places = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD)


def archived_pages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, rewrite the archives record by record, and read each page's record back through the index."""
    archives = write_archives(landing(spark, tables_dir, "pages"), new_folder(spark, "warc"))

    def page_id(name: str) -> Column:
        return F.expr(f"try_cast(substring({name}, {len(NAME) + 1}) AS bigint)")

    return read_records(normalise(archives)).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.when(F.col("payload").isNull(), F.substring_index("digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )
