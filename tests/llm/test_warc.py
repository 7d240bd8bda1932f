import gzip
import hashlib
import io
import random

import duckdb
import pytest

from tarebook.catalog import get_reference_sql
from tarebook.llm import queries, warc
from tarebook.llm.warc_format import encode_record, labelled_digest, read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"


def make_record(block: bytes) -> bytes:
    headers = {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(block)}
    return encode_record(headers, block)


def make_modified_record(old: bytes, new: bytes) -> bytes:
    uncompressed = gzip.decompress(make_record(b"middle"))
    assert old in uncompressed
    return gzip.compress(uncompressed.replace(old, new, 1))


def read(content: bytes) -> list:
    return [
        record.fault or record.payload for record in read_records(io.BytesIO(content))
    ]


def test_blocks_are_framed_by_length_regardless_of_content():
    random_bytes = random.Random(0).randbytes(3 << 20)
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        make_record(b"nested"),
        random_bytes,
        bytes(5 << 20),
    ]
    members = [make_record(block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(5)
    ]
    assert read(b"") == []


# Each case is synthetically corrupted.
@pytest.mark.parametrize(
    "member, fault",
    [
        (make_modified_record(b"middle", b"muddle"), "bad_block_digest"),
        (
            make_modified_record(
                labelled_digest(b"middle").encode(), b"sha1:" + b"0" * 40
            ),
            "bad_payload_digest",
        ),
        (make_modified_record(b"sha1:", b"crc7:"), "unreadable_digest"),
        (make_modified_record(b"Length: 6", b"Length: 5"), "bad_length"),
        (make_modified_record(b"Length: 6", b"Length: 999999999999"), "bad_length"),
        (make_modified_record(b"middle\r\n\r\n", b"middle\r\n\r\nmore"), "bad_length"),
        (make_modified_record(b"Length: 6", b"Length: six"), "bad_header"),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "bad_header"),
        (make_record(b"middle")[:-8] + bytes(8), "bad_gzip"),
        (b"no gzip at all" * 5000, "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(member, fault):
    assert read(make_record(b"first") + member + make_record(b"last")) == [
        b"first",
        fault,
        b"last",
    ]


def test_truncated_file_keeps_complete_records():
    last_record = make_record(b"last")
    for length in range(1, len(last_record)):
        assert read(make_record(b"first") + last_record[:length]) == [
            b"first",
            "truncated",
        ]


def test_reads_folded_headers_and_hex_digests_from_other_writers():
    digest = hashlib.sha256(b"hi").hexdigest()
    uncompressed = (
        f"WARC/1.0\r\nwarc-type: metadata\r\nNote: a\r\n b\r\nWARC-Block-Digest: SHA-256:{digest}"
        "\r\ncontent-length:2\r\n\r\nhi\r\n\r\n"
    )
    [record] = read_records(io.BytesIO(gzip.compress(uncompressed.encode())))
    assert (record.fault, record.payload, record.headers["note"]) == (
        None,
        b"hi",
        "a b",
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 300_000)]
    pages = [(n, f"http://example.org/{n}", text) for n, text in enumerate(texts)]
    pages += [*[(-1, None, "twice")] * 2, (None, "http://é.org/\r\nA: b", "x" * 20_000)]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, pages), "payload", "original"
    ).coalesce(2)
    files_df = warc.write_warc(pages_df, str(tmp_path / "crawl"), file_bytes=2000)
    assert files_df.count() == len(list(tmp_path.glob("crawl/*"))) > 2

    records = warc.read_warc(warc.list_warc(spark, str(tmp_path / "crawl"))).collect()
    assert {(row.record_type, row.fault) for row in records} == {("response", None)}
    assert sorted(row.payload for row in records) == sorted(
        (page[2] or "").encode() for page in pages
    )
    assert {"about:blank", "http://%C3%A9.org/%0D%0AA:%20b"} <= {
        row.url for row in records
    }
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(tmp_path / "crawl"))


def assert_pages_match_sql(spark, data_dir: str, glob_suffix: str) -> None:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet{glob_suffix}'"
    )
    expected = connection.sql(
        get_reference_sql(queries.archived_pages)
    ).to_arrow_table()
    assert collect_sorted_rows(
        queries.archived_pages(spark, data_dir)
    ) == collect_sorted_rows(expected)


def test_archived_pages_match_reference_sql_on_sample_data(spark, data_dir):
    assert_pages_match_sql(spark, data_dir, "")


@pytest.mark.parametrize("count", [0, 120])
def test_duplicates_of_at_least_1000_bytes_become_revisits_of_last_copy(
    spark, tmp_path, either_size, count
):
    bodies = ["é" * 500, "é" * 500, "a" * 999, "b" * 5000, None]
    pages = [(n - 50, "http://example.org/", bodies[n % 5]) for n in range(count)]
    make_df(spark, PAGES_SCHEMA, pages).write.parquet(f"{tmp_path}/pages.parquet")
    assert_pages_match_sql(spark, str(tmp_path), "/*.parquet")


def test_revisit_without_original_is_flagged_as_dangling(spark, tmp_path):
    pages_df = make_df(spark, PAGES_SCHEMA, [(n, None, "c" * 1000) for n in (1, 2)])
    revisits_df = warc.read_warc(warc.write_warc(pages_df, str(tmp_path))).where(
        "payload IS NULL"
    )
    resolved_df = warc.resolve_revisits(revisits_df)
    assert collect_sorted_rows(resolved_df, "payload_bytes", "fault") == [
        (None, "dangling_revisit")
    ]
