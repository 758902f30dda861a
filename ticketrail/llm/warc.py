"""Store web pages in indexed WARC archives, so that selective reads fetch only the byte ranges they need.

An archive is a folder with ``records/*.warc.gz`` and the Parquet table ``index``, which has each record's file,
offset, length, URL and payload digest. Filter the index with any DataFrame operation and pass it to
``read_records``. Tasks open the files through PyArrow, so the folder may be on shared storage, HDFS, S3 or GCS.
"""

import math
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_valid_utf8, sha1, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from ticketrail.errors import InvalidInputError, require_columns, require_positive
from ticketrail.llm.warc_records import decode_record, encode_record
from ticketrail.llm.words import limit_arrow_batch_size, to_utf8
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.partitioning import shuffle_partitions
from ticketrail.sources import files
from ticketrail.sources.scratch import stage_to_parquet
from ticketrail.sources.tables import read_table, write_parquet

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 2**30
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 2**22

INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_TASK_BYTES = 2**27
_ENTRIES_PER_BATCH = 4096


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write a WARC record for every row of ``page_id``, ``url`` and ``html``, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest id become response
    records and the rest become revisit records that refer to them. Null html is an empty payload, a null id sorts
    lowest, and a null URL is written as ``about:blank``; the index keeps URLs exactly as given.

    Each task attempt writes uniquely named files and the index references only those from successful attempts, so
    retries are safe. Raises ``InvalidInputError`` if the folder already contains a complete archive.
    """
    require_columns(("the pages", pages, ["page_id", "url", "html"]))
    require_positive(file_bytes=file_bytes)
    spark = pages.sparkSession
    if files.is_complete(spark, files.join(folder, "index")):
        raise InvalidInputError(f"there already is an archive in {folder}")
    files.make_folder(spark, files.join(folder, "records"))

    limit_arrow_batch_size(pages)
    page_id = col("page_id").cast("long")
    df = pages.select(
        page_id, make_valid_utf8("url").alias("url"), to_utf8("html").alias("payload")
    )
    df = df.withColumns(
        {"payload_digest": sha1("payload"), "payload_bytes": F.length("payload")}
    )
    large_payloads = df.where(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    duplicates = large_payloads.agg(
        F.max("page_id").alias("response"), count("*").alias("copies")
    ).where("copies > 1")
    df = lookup_join(
        df,
        stage_to_parquet(duplicates.drop("copies"), "repeated-payloads"),
        ["payload_digest"],
    )
    df = df.withColumn(
        "refers_to", when(~page_id.eqNullSafe(col("response")), col("response"))
    )
    df = df.withColumn(
        "record_type", when(col("refers_to").isNull(), "response").otherwise("revisit")
    )

    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, _records_uri(spark, folder), date, file_bytes
    )
    return write_parquet(
        df.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)),
        files.join(folder, "index"),
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index table."""
    return read_table(
        spark,
        files.join(folder, "index"),
        from_arrow_schema(INDEX_SCHEMA),
        "the archive's index",
    )


def read_records(
    index_df: DataFrame,
    folder: str,
    max_gap_bytes: int = MAX_GAP_BYTES,
    max_read_bytes: int = MAX_READ_BYTES,
) -> DataFrame:
    """Read the record for each row of ``index_df``. A corrupt record or a mismatch with the index fails the job.

    Records are sorted by file and offset, and those at most ``max_gap_bytes`` apart are fetched with one request.
    """
    entries = index_df.select("file", "offset", "length", "payload_digest")
    num_partitions = max(
        shuffle_partitions(entries),
        math.ceil((entries.agg(F.sum("length")).first()[0] or 0) / _TASK_BYTES),
    )
    sorted_entries = entries.repartitionByRange(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    read_partition = partial(
        _read_files,
        _records_uri(index_df.sparkSession, folder),
        max_gap_bytes,
        max_read_bytes,
    )
    return sorted_entries.mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each row of ``index_df``. Each distinct payload is read once."""
    pages = index_df.select("page_id", "url", "payload_digest")
    responses = read_index(index_df.sparkSession, folder).where(
        col("record_type") == "response"
    )
    matched = lookup_join(
        responses, pages.select("payload_digest").distinct(), ["payload_digest"], "semi"
    )
    locations = matched.groupBy("payload_digest").agg(
        F.min(struct("file", "offset", "length")).alias("place")
    )
    records = read_records(
        stage_to_parquet(locations.select("payload_digest", "place.*"), "responses"),
        folder,
    )
    payloads = records.select(
        "payload_digest", col("payload").cast("string").alias("html")
    )
    return lookup_join(pages, payloads, ["payload_digest"]).drop("payload_digest")


def coalesce_reads(
    entries: Iterable[dict], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by offset, into range reads. An oversized record is read on its own."""
    group = []
    for entry in entries:
        within_gap = group and entry["offset"] - _end_offset(group[-1]) <= max_gap_bytes
        if group and not (
            within_gap and _end_offset(entry) - group[0]["offset"] <= max_read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _records_uri(spark: SparkSession, folder: str) -> str:
    scheme, rest = files.qualify_path(spark, files.join(folder, "records")).split(
        ":", 1
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def _write_files(
    uri: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    pages = (page for batch in batches for page in batch.to_pylist())
    entries = []
    for first_page in pages:
        filename, offset = f"{uuid4().hex}.warc.gz", 0
        with fs.open_output_stream(
            f"{folder}/{filename}", compression=None, buffer_size=2**20
        ) as file:
            for page in chain([first_page], pages):
                length = file.write(encode_record(page, date))
                entries.append(
                    page
                    | {
                        "payload": None,
                        "file": filename,
                        "offset": offset,
                        "length": length,
                    }
                )
                if len(entries) == _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)
                    entries = []
                if (offset := offset + length) >= file_bytes:
                    break
    yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _read_files(
    uri: str, max_gap_bytes: int, max_read_bytes: int, batches: Iterable[pa.RecordBatch]
):
    fs, folder = FileSystem.from_uri(uri)
    for filename, entries in groupby(
        (entry for batch in batches for entry in batch.to_pylist()), itemgetter("file")
    ):
        with fs.open_input_file(f"{folder}/{filename}") as file:
            for group in coalesce_reads(entries, max_gap_bytes, max_read_bytes):
                start = group[0]["offset"]
                data = file.read_at(_end_offset(group[-1]) - start, start)
                records = [
                    decode_record(
                        data[entry["offset"] - start : _end_offset(entry) - start]
                    )
                    for entry in group
                ]
                if any(
                    record["payload_digest"] != entry["payload_digest"]
                    for record, entry in zip(records, group)
                ):
                    raise InvalidInputError(
                        f"{filename} does not match the index after offset {start}"
                    )
                yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)
