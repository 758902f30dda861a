"""Read restaurant CSV exports into a DataFrame with the ``source_files`` schema.

Files that are compressed or larger than ``MAX_WHOLE_FILE_BYTES`` are split into chunks that share a ``file_id``. Each
chunk carries the header and a ``records_before`` offset, so the chunks parse to the same records as the whole file.
"""

import logging
import re
from collections import Counter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)

from ticketrail import schemas
from ticketrail.errors import InvalidInputError, MissingInputError
from ticketrail.functions.csv_text import first_record
from ticketrail.operators.joins import lookup_join
from ticketrail.sources import files
from ticketrail.sources.csv_files import concat_lines, with_record_numbers
from ticketrail.sources.scratch import stage_to_parquet
from ticketrail.sources.tables import MAX_WHOLE_FILE_BYTES, read_table
from ticketrail.sources.text_files import read_lines

log = logging.getLogger(__name__)

RECORDS_PER_CHUNK = 1_000
MANIFEST_SCHEMA = schemas.build_schema(
    path=schemas.TEXT, restaurant_id=schemas.TEXT, kind=schemas.TEXT
)
OTHER_KIND = "other"

_COMPRESSION_SUFFIX_PATTERN = r"\.(?:gz|bz2)"
_CSV_SUFFIX_PATTERN = re.compile(rf"(?i:\.csv)(?:{_COMPRESSION_SUFFIX_PATTERN})?\Z")
_FILE_KIND_PATTERN = re.compile(r"(?is)(.*[-_. ])?(order|price)s?(?:[-_. ].*)?")
_EMPTY_AUTHORITY_PATTERN = r"(?<=:)//(?=/)"

FileLabel = tuple[str, str | None, str]


def read_exports(
    spark: SparkSession, location: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read all files under a folder, labelled by :func:`infer_file_label`, or a ``source_files`` Parquet table.

    No file is silently skipped: a CSV file with an ambiguous path fails the job, and non-CSV files get the
    kind ``other`` so that they appear in the loaded files report.
    """
    description = "the folder of raw exports"
    files.require_input(spark, location, description)
    paths = [
        re.sub(_EMPTY_AUTHORITY_PATTERN, "", unquote(path))
        for path in _scan_binary_files(spark, [location]).inputFiles()
    ]
    csv_paths = [path for path in paths if _CSV_SUFFIX_PATTERN.search(path)]
    if not csv_paths:
        return read_table(spark, location, schemas.SOURCE_FILES, description)

    root = files.qualify_path(
        spark,
        location if files.is_folder(spark, location) else files.join(location, ".."),
    )
    labels = {
        path: infer_file_label(path[len(root) :].lstrip("/")) for path in csv_paths
    }
    _raise_for_paths(
        InvalidInputError,
        "cannot tell the restaurant and kind of",
        [path for path in csv_paths if not labels[path]],
    )
    if non_csv_count := len(paths) - len(csv_paths):
        log.warning(
            "%d files below %s are not CSV and are not read", non_csv_count, location
        )
    file_labels = [(path, *labels.get(path, (None, OTHER_KIND))) for path in paths]
    return _read_file_contents(
        spark,
        [location],
        file_labels,
        max_whole_bytes,
        only=_CSV_SUFFIX_PATTERN.pattern,
    )


def read_manifest(
    spark: SparkSession, location: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read and label the files listed in a manifest table of ``path``, ``restaurant_id`` and ``kind``.

    Relative paths are resolved against the manifest's folder. Raises an error naming any files that are
    missing, duplicated, or hidden from Spark because their names start with a dot or an underscore.
    """
    entries = read_table(spark, location, MANIFEST_SCHEMA, "the manifest").collect()
    _raise_for_paths(
        InvalidInputError,
        "the manifest has empty fields in",
        [str(tuple(row)) for row in entries if not all(row)],
    )
    manifest_folder = files.join(location, "..")
    paths = [
        (
            row.path
            if re.match(r"/|\w+:/", row.path)
            else files.join(manifest_folder, row.path)
        )
        for row in entries
    ]
    paths = [files.qualify_path(spark, path) for path in paths]
    _raise_for_paths(
        InvalidInputError,
        "the manifest repeats",
        [path for path, count in Counter(paths).items() if count > 1],
    )
    _raise_for_paths(
        MissingInputError,
        "listed files are missing:",
        [path for path in paths if not files.is_file(spark, path)],
    )
    _raise_for_paths(
        InvalidInputError,
        "cannot read the hidden",
        [path for path in paths if re.search("/[._][^/]*$", path)],
    )
    if not paths:
        raise InvalidInputError(f"the manifest lists no files: {location}")
    file_labels = [
        (path, row.restaurant_id, row.kind) for path, row in zip(paths, entries)
    ]
    return _read_file_contents(
        spark,
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths],
        file_labels,
        max_whole_bytes,
    )


def infer_file_label(relative_path: str) -> tuple[str, str] | None:
    """Infer ``(restaurant_id, kind)`` from a path relative to the source folder, or return None if it is ambiguous.

    The kind comes from the last ``order(s)`` or ``price(s)`` token in the file name. Ignoring dates, the folders and
    the prefix before that token must identify exactly one restaurant: ``north-1-orders.csv``,
    ``north_1/2024/orders-june.csv`` and ``north-1-products-price.csv`` all map to ``north_1``.
    """
    *folders, stem = _CSV_SUFFIX_PATTERN.sub("", relative_path).split("/")
    if not (match := _FILE_KIND_PATTERN.fullmatch(stem)):
        return None
    prefix = re.sub(r"(?i)(?:(?:^|[-_. ])products?)?[-_. ]\Z", "", match[1] or "")
    kind = f"{match[2].lower()}s"
    candidate_ids = {part.replace("-", "_") for part in [*folders, prefix] if part}
    candidate_ids = {
        part for part in candidate_ids if not re.fullmatch(r"[\d_.]+", part)
    } or candidate_ids
    # An order file also parses as a valid price list, so mislabelling it would go undetected downstream.
    may_contain_orders = kind == "prices" and re.search(
        r"(?i)(?<![a-z])orders?(?![a-z])", relative_path
    )
    return (
        (candidate_ids.pop(), kind)
        if len(candidate_ids) == 1 and not may_contain_orders
        else None
    )


def _raise_for_paths(
    error_type: type[Exception], message: str, paths: list[str]
) -> None:
    if paths:
        raise error_type(f"{message} {', '.join(paths)}")


def _scan_binary_files(spark: SparkSession, locations: list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(locations, recursiveFileLookup=True)


def _normalize_path(path_column: str) -> Column:
    return regexp_replace(
        url_decode(replace(path_column, lit("+"), lit("%2B"))),
        _EMPTY_AUTHORITY_PATTERN,
        "",
    )


def _read_file_contents(
    spark: SparkSession,
    locations: list[str],
    file_labels: list[FileLabel],
    max_whole_bytes: int,
    only: str = "",
) -> DataFrame:
    """Read the labelled files. Files whose path does not match the ``only`` regex get empty content."""
    columns = [pa.array(column, pa.string()) for column in zip(*file_labels)]
    labels_df = spark.createDataFrame(pa.table(columns, MANIFEST_SCHEMA.names))
    path = col("_metadata.file_path")
    size = col("_metadata.file_size")
    needs_chunking = (size > max_whole_bytes) | path.rlike(
        f"{_COMPRESSION_SUFFIX_PATTERN}$"
    )
    files_df = _scan_binary_files(spark, locations).where(path.rlike(only))
    files_df = files_df.withColumns(
        {
            "path": _normalize_path("_metadata.file_path"),
            "records_before": lit(0).cast("long"),
        }
    )
    contents_df = files_df.where(~needs_chunking).select(
        "path", col("content").cast("string"), "records_before"
    )
    if not files_df.where(needs_chunking).isEmpty():
        contents_df = contents_df.unionByName(
            _chunk_csv_lines(
                read_lines(spark, locations, path.rlike(only) & needs_chunking)
            )
        )
    unmatched_df = labels_df.join(contents_df.select("path"), "path", "left_anti")
    return (
        contents_df.join(labels_df, "path")
        .unionByName(unmatched_df, allowMissingColumns=True)
        .select(
            xxhash64("path").alias("file_id"),
            "restaurant_id",
            "kind",
            make_valid_utf8(coalesce("content", lit(""))).alias("content"),
            "path",
            coalesce("records_before", lit(0)).alias("records_before"),
        )
    )


def _chunk_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Group the lines of large files into small CSV chunks, splitting only at record boundaries."""
    record_offset = (
        floor(greatest(col("record_number") - 1, lit(0)) / RECORDS_PER_CHUNK)
        * RECORDS_PER_CHUNK
    )
    chunks = with_record_numbers(lines_df).groupBy(
        "path", record_offset.alias("records_before")
    )
    chunks = chunks.agg(concat(concat_lines(), lit("\n")).alias("content"))
    chunks = stage_to_parquet(
        chunks.withColumn("path", _normalize_path("path")), "export-pieces"
    )
    is_first_chunk = col("records_before") == 0
    headers_df = chunks.where(is_first_chunk).select(
        "path", first_record(col("content")).alias("header")
    )
    content_with_header = when(is_first_chunk, col("content")).otherwise(
        concat("header", lit("\n"), "content")
    )
    return (
        lookup_join(chunks, stage_to_parquet(headers_df, "headers"), ["path"])
        .withColumn("content", content_with_header)
        .drop("header")
    )
