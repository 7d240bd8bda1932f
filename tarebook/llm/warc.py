"""Write pages to `.warc.gz` web archives and read archives into a DataFrame.

Executors stream the files directly, through any file system that PyArrow supports, so a task
buffers only a few megabytes of records regardless of file size.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarebook.llm.batches import (
    SLICE_BYTES,
    ddl_to_arrow_schema,
    to_record_batch,
    ship_package,
    iter_slices,
)
from tarebook.llm.warc_format import (
    Record,
    encode_record,
    labelled_digest,
    read_records,
)
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.sizing import checkpoint
from tarebook.sources.files import Location, to_arrow_uri

RECORD_SCHEMA = """file STRING, offset LONG, record_id STRING, record_type STRING, url STRING,
    refers_to STRING, headers MAP<STRING, STRING>, payload BINARY, payload_bytes LONG,
    payload_digest STRING, fault STRING"""

_FILE_STATS_SCHEMA = "file STRING, records LONG, bytes LONG"
_NAMED_HEADERS = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 20
_ROW_OVERHEAD = 1 << 10


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    file_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per `(page_id, url, html)` row into an empty folder.

    Payloads of at least `revisit_bytes` are deduplicated: the page with the largest `page_id` is
    stored as a response and its duplicates as revisit records. Record ids end in `:<page_id>>`.
    Files become visible only once complete, and a retried task reuses the same file names.

    Null html becomes an empty payload and a null url becomes `about:blank`. Whitespace and
    non-ASCII characters in a url are percent-encoded. A page with a null id is written as a
    response with a random record id. Duplicate rows are all written, extra columns are ignored,
    and an empty DataFrame produces no files.

    Returns one `(file, records, bytes)` row per file written.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    target.make_folder()
    ship_package(spark)

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    can_deduplicate = (F.length(payload) >= revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    # Deduplicate on SHA-256, because SHA-1 has known collisions.
    content_hash = F.when(can_deduplicate, F.unhex(F.sha2(payload, 256)))
    hashed = pages.select(
        payload.alias("payload"), "page_id", "url", content_hash.alias("content")
    )
    originals = (
        hashed.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("content").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = skew_aware_join(hashed, originals, ["content"], "left")
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write = partial(
        _write_files, str(target), file_bytes, f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    )
    return checkpoint(
        joined.select("payload", "page_id", "url", "original").mapInArrow(
            write, _FILE_STATS_SCHEMA
        )
    )


def list_warc(spark: SparkSession, folder: str) -> DataFrame:
    """List the `.warc.gz` files under a folder in a `file` column, partitioned by file size."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).selectExpr("path AS file")


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read and verify the archives in a `file` column, returning one `RECORD_SCHEMA` row per record.

    The payload of an HTTP record is its raw body, and `payload_digest` is its SHA-1 in hex. A
    revisit has its declared digest and no payload; see `resolve_revisits`. If `payloads` is False,
    payloads are still read and verified but not returned.

    A corrupt record produces a row with only its file, offset and `fault`: `bad_gzip`, `truncated`,
    `bad_header`, `bad_length`, `bad_block_digest`, `bad_payload_digest` or `unreadable_digest`.
    Subsequent records are read as usual. A null path or an empty file produces no rows.
    """
    ship_package(files.sparkSession)
    read = partial(_read_files, ddl_to_arrow_schema(RECORD_SCHEMA), payloads)
    return files.select("file").dropna().mapInArrow(read, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's `payload_bytes` from the record it refers to.

    A revisit whose original is missing or has a different digest gets the fault `dangling_revisit`.
    `records` is scanned three times, so pass a materialized DataFrame.
    """
    keys = ["refers_to", "payload_digest"]
    revisit_keys = records.where("record_type = 'revisit'").select(*keys).distinct()
    originals = records.where("record_type <> 'revisit'").selectExpr(
        "record_id AS refers_to", "payload_digest", "payload_bytes AS _original_bytes"
    )
    joined = skew_aware_join(
        records,
        skew_aware_join(originals, revisit_keys, keys, "semi").distinct(),
        keys,
        "left",
    )
    is_dangling = F.expr("record_type = 'revisit' AND _original_bytes IS NULL")
    resolved_columns = {
        "payload_bytes": F.coalesce("payload_bytes", "_original_bytes"),
        "fault": F.when(is_dangling, "dangling_revisit").otherwise(F.col("fault")),
    }
    return joined.withColumns(resolved_columns).select(*records.columns)


def _write_files(
    folder: str, file_bytes: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = arrow_fs.FileSystem.from_uri(to_arrow_uri(folder))
    members = (
        _encode_page_record(date, *page)
        for batch in batches
        for batch_slice in iter_slices(batch.columns, SLICE_BYTES)
        for page in zip(*(column.to_pylist() for column in batch_slice))
    )
    for file_index, first_member in enumerate(members):
        name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        record_count = 0
        size = 0
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as output:
            for member in chain([first_member], members):
                output.write(member)
                record_count, size = record_count + 1, size + len(member)
                if size >= file_bytes:
                    break
        filesystem.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"file": [f"{folder}/{name}"], "records": [record_count], "bytes": [size]}
        )


def _encode_page_record(
    date: str,
    payload: bytes,
    page_id: int | None,
    url: str | None,
    original_id: int | None,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original_id in (None, page_id):
        return encode_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original_id),
    }
    return encode_record(headers | revisit_headers, http_headers)


def _record_id(date: str, page_id: int | None) -> str:
    return (
        f"<{uuid.uuid4().urn}>"
        if page_id is None
        else f"<urn:tarebook:{date}:{page_id}>"
    )


def _read_files(
    layout: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        filesystem, path = arrow_fs.FileSystem.from_uri(to_arrow_uri(uri))
        with filesystem.open_input_file(path) as file:
            for record in read_records(file):
                rows.append(_record_to_row(uri, record, payloads))
                buffered_bytes += _ROW_OVERHEAD + len(record.payload or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield to_record_batch(zip(*rows), layout)
                    rows, buffered_bytes = [], 0
    if rows:
        yield to_record_batch(zip(*rows), layout)


def _record_to_row(file: str, record: Record, with_payload: bool) -> tuple:
    return (
        file,
        record.offset,
        *map(record.headers.get, _NAMED_HEADERS),
        list(record.headers.items()),
        record.payload if with_payload else None,
        None if record.payload is None else len(record.payload),
        record.payload_digest,
        record.fault,
    )
