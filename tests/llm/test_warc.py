"""Test reading WARC archives through their index and as plain gzip files."""

import gzip
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import random_text, table, with_clashing_columns
from ticketrail.errors import InvalidInputError
from ticketrail.llm import queries, queries_sql, warc

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages, some of which contain text that looks like WARC syntax.
EDGE_CASE_PAGES = [
    *[
        (page_id, f"http://example.org/{page_id}", "é" * 500)
        for page_id in (1, 3, 3, 2, None)
    ],
    *[(page_id, "http://example.org/small", "x" * 999) for page_id in (4, 5)],
    (6, None, None),
    (
        7,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (8, "", random_text(1, 400_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("web archive"))
    warc.write_archive(
        with_clashing_columns(table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)).coalesce(2),
        archive_dir,
        file_bytes=900,
    )
    return archive_dir


def test_pages_round_trip(spark, archive):
    expected = [
        {"page_id": page_id, "url": url, "html": html or ""}
        for page_id, url, html in EDGE_CASE_PAGES
    ]
    assert_same_rows(
        warc.read_pages(warc.read_index(spark, archive), archive), expected
    )


def test_resolves_revisit_record_from_filtered_index(spark, archive):
    filtered_index = warc.read_index(spark, archive).where(
        "url = 'http://example.org/1'"
    )
    assert collect_sorted_tuples(
        warc.read_records(filtered_index, archive), "record_type", "payload"
    ) == [("revisit", None)]
    assert collect_sorted_tuples(warc.read_pages(filtered_index, archive), "html") == [
        ("é" * 500,)
    ]


def test_index_covers_files_without_gaps(spark, archive):
    entries = warc.read_index(spark, archive).orderBy("offset").collect()
    warc_files = list(Path(archive, "records").iterdir())
    assert len(warc_files) > 2
    for file in warc_files:
        members = [
            file.read_bytes()[row.offset : row.offset + row.length]
            for row in entries
            if row.file == file.name
        ]
        assert b"".join(members) == file.read_bytes()
        assert all(
            gzip.decompress(member).startswith(b"WARC/1.1\r\nWARC-Type: ")
            for member in members
        )


def test_coalesces_reads_of_nearby_records():
    byte_ranges = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 100), (140, 1)]
    reads = warc.coalesce_reads(
        [{"offset": offset, "length": length} for offset, length in byte_ranges], 5, 50
    )
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 10, 25],
        [36],
        [40],
        [140],
    ]


def test_rejects_invalid_offsets_and_archive_overwrite(spark, archive):
    shifted = warc.read_index(spark, archive).selectExpr(
        "file", "offset + 1 AS offset", "length", "payload_digest"
    )
    with pytest.raises(PythonException, match="not a whole WARC record"):
        warc.read_records(shifted, archive).collect()
    with pytest.raises(InvalidInputError):
        warc.write_archive(table(spark, [], PAGES_SCHEMA), archive)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_PAGES, [], None], ids=["odd", "empty", "sample"]
)
def test_round_trip_query_matches_reference_sql(spark, sample_dir, root, rows):
    pages = (
        queries.load(spark, sample_dir, "pages")
        if rows is None
        else table(spark, rows, PAGES_SCHEMA)
    )
    pages.write.parquet(f"{root}/pages.parquet")
    with duckdb.connect() as connection:
        connection.register("pages", pages.toArrow())
        expected = pa.table(connection.sql(queries_sql.WARC_ROUND_TRIP)).to_pylist()
    assert_same_rows(queries.warc_round_trip(spark, root), expected)
