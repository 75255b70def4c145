"""Test that WARC archives round-trip and that reads skip data a query does not need."""

import gzip
import hashlib
import io
import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loamwatch.llm import frames
from loamwatch.llm.page_archive import archive_pages, read_pages
from loamwatch.llm.warc import WarcReader, WarcWriter, read_warc, write_warc
from loamwatch.llm.warc_records import decode_message, encode_record, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
NESTED_RECORD = encode_record({"WARC-Type": "response"}, b"inner", None)
BLOCKS = [
    b"",
    b"short",
    NESTED_RECORD,
    gzip.compress(NESTED_RECORD),
    random.Random(0).randbytes(3_000_000),
    b"z",
]


def records(compression_level: int | None) -> list[bytes]:
    return [
        encode_record({"N": str(n)}, block, compression_level)
        for n, block in enumerate(BLOCKS)
    ]


def read(archive: bytes, predicate=lambda headers: True) -> list:
    return [
        block
        for _, block in read_records(io.BufferedReader(io.BytesIO(archive)), predicate)
    ]


LAYOUTS = {
    "plain": lambda: b"".join(records(None)),
    "members with lengths": lambda: b"".join(records(1)),
    "members without lengths": lambda: b"".join(map(gzip.compress, records(None))),
    "one member": lambda: gzip.compress(b"".join(records(None))),
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", ["012345", "135", "024", ""])
def test_reads_selected_blocks_in_every_layout(layout, wanted):
    expected = [block if str(n) in wanted else None for n, block in enumerate(BLOCKS)]
    assert read(LAYOUTS[layout](), lambda headers: headers["n"] in wanted) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [True, False])
def test_truncated_archive_raises(layout, wanted):
    with pytest.raises(ValueError, match="cut off"):
        read(LAYOUTS[layout]()[:2_000_000], lambda headers: wanted)


def test_skipped_payload_is_not_decompressed():
    # Simulate corruption in the large block.
    archive = bytearray(LAYOUTS["members with lengths"]())
    archive[1_000_000:1_100_000] = bytes(100_000)
    assert read(bytes(archive), lambda headers: headers["n"] == "5")[-1] == b"z"
    with pytest.raises(ValueError, match="damaged"):
        read(bytes(archive))


def test_http_bodies_are_dechunked_and_decompressed():
    compressed = gzip.compress(b"hello")
    headers = b"HTTP/1.1 404 No\r\nContent-Type: text/plain;\r\n a=b\r\nContent-Encoding: gzip\r\n"
    chunks = b"3;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    headers += b"Transfer-Encoding: chunked\r\n\r\n"
    assert decode_message(headers + chunks) == (404, "text/plain; a=b", b"hello")
    assert decode_message(headers + b"already plain")[2] == b"already plain"
    assert decode_message(b"") == (None, None, b"")


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("crawl") / "with space")
    record_type = F.lit(["response", "request", "metadata"])[F.col("id") % 3]
    df = spark.range(0, 60, 1, 2).select(
        record_type.alias("record_type"),
        F.when(F.col("id") % 4 > 0, F.format_string("http://h%d.test/", "id")).alias(
            "target_uri"
        ),
        F.repeat(F.lit("x"), F.col("id").cast("int")).cast("binary").alias("payload"),
    )
    write_warc(df, path, file_bytes=2000)
    return path


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'response' AND target_uri LIKE 'http://h1%'",
        "record_type IN ('request', 'metadata') AND content_length >= 30",
        "target_uri NOT LIKE '%5%' AND target_uri != 'http://h1.test/'",
        "target_uri IS NULL AND NOT record_type <=> 'request'",
    ],
)
def test_header_predicate_pushdown_preserves_sql_semantics(spark, crawl, condition):
    columns = ["record_id", "record_type", "target_uri", "content_length", "payload"]
    pushdown_df = read_warc(spark, crawl, columns, where=condition)
    unfiltered_df = spark.createDataFrame(read_warc(spark, crawl, columns).toArrow())
    assert re.findall("Filter (.*)", get_physical_plan(pushdown_df)) == [
        "(SPARK_PARTITION_ID() >= 0)"
    ]
    assert unfiltered_df.count() == 60
    assert (
        sorted(pushdown_df.collect())
        == sorted(unfiltered_df.where(condition).collect())
        != []
    )


def test_dataframe_can_be_reused_with_different_filters(spark, crawl):
    df = read_warc(spark, crawl, ["record_type"], where="record_type != 'metadata'")
    responses_df = df.where("record_type = 'response'")
    assert responses_df.union(df.where("record_type = 'other'")).count() == 20
    assert df.count() == 40


def test_archives_can_be_written_and_read_from_separate_threads(spark, tmp_path):
    def run_in_new_thread(func):
        with ThreadPoolExecutor(1) as pool:
            return pool.submit(func).result()

    df = spark.range(0, 3, 1, 1).select(F.lit(b"page").alias("payload"))
    run_in_new_thread(lambda: write_warc(df, str(tmp_path)))
    stored_df = run_in_new_thread(lambda: read_warc(spark, str(tmp_path), ["payload"]))
    assert run_in_new_thread(stored_df.collect) == df.collect()


def test_files_are_packed_into_partitions_by_size(crawl):
    large_partitions, small_partitions = (
        WarcReader(crawl, ["file"], size).partitions() for size in (2**27, 2000)
    )
    assert len(large_partitions) < len(small_partitions)
    assert [f for part in large_partitions for f in part.value] == [
        f for part in small_partitions for f in part.value
    ]


def test_only_committed_task_attempts_are_visible(tmp_path):
    writer = WarcWriter(str(tmp_path), None, 2**20)
    input_batch = pa.record_batch({"payload": [b"a"]})
    _ = writer.write(iter([input_batch]))
    retry_message = writer.write(iter([input_batch]))
    writer.commit([retry_message])
    reader = WarcReader(str(tmp_path), ["payload", "http_status"], 2**20)
    actual = [
        batch.to_pylist() for part in reader.partitions() for batch in reader.read(part)
    ]
    assert actual == [[{"payload": b"a", "http_status": 200}]]


@pytest.mark.parametrize("broadcast_rows", [1000, -1])
def test_pages_round_trip_with_duplicates_as_revisits(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (100 + n, "http://a.test/\r\nWARC-Type: x", html)
        for n, html in enumerate(EDGE_CASE_TEXTS)
    ]
    pages += [(n, None, large_html) for n in (None, 1, 1, 2, 3, 3)] + [
        (4, "u", small_html),
        (5, "u", small_html),
    ]
    archive_pages(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        str(tmp_path),
    )
    actual = (
        read_pages(spark, str(tmp_path), digest=F.sha1("payload")).drop("url").collect()
    )

    def build_expected_row(page_id, _, html):
        record_fields = (
            ("revisit", 3)
            if html == large_html and page_id != 3
            else ("response", None)
        )
        return page_id, *record_fields, hashlib.sha1((html or "").encode()).hexdigest()

    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(*page) for page in pages
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert archive_bytes.count(large_html.encode()) == 2


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "new"))
    assert read_pages(spark, str(tmp_path / "new")).count() == 0
