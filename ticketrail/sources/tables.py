"""Read and overwrite tables stored as Parquet, CSV with a header, or JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    raise_error,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructField, StructType

from ticketrail import schemas
from ticketrail.errors import InvalidInputError, require_columns
from ticketrail.functions.csv_text import field_value, split_fields
from ticketrail.functions.json_text import DATE_FORMAT, TIME_FORMAT
from ticketrail.sources import files
from ticketrail.sources.csv_files import concat_lines, with_record_numbers
from ticketrail.sources.scratch import stage_to_parquet
from ticketrail.sources.text_files import read_lines

# CSV files above this size are split across multiple tasks.
MAX_WHOLE_FILE_BYTES = 64 * 2**20

# Spark's reader cannot split multiline CSV files, so cap their size. This many order lines take about 35 MB.
MAX_CSV_FILE_ROWS = 250_000

# RFC 4180 CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": TIME_FORMAT,
    "dateFormat": DATE_FORMAT,
}
_CSV_WRITE = {
    **_CSV,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ = {**_CSV, "multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}

# A Unicode noncharacter as the null sentinel lets the reader distinguish an empty field from a quoted empty string.
_CSV_KEEP_EMPTY_TEXT = {"nullValue": "\uffff"}

# Reruns and readers rely on static overwrite and _SUCCESS markers, so set both regardless of cluster defaults.
_REPLACE_WHOLE = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_WRITTEN_BY_SPARK = "{part-*,_SUCCESS,_temporary,.*.crc,.spark-staging-*,*=*}"


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    what: str,
    allow_absent_columns: bool = False,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read the columns of ``schema``, matched by name, from Parquet or from CSV with a header.

    ``what`` describes the table in errors about a missing path or missing columns. In CSV,
    empty strings are read as null unless ``keep_empty_text`` is set.
    """
    files.require_input(spark, location, what)
    if location.endswith(".csv") or files.count_matching(spark, location, "*.csv"):
        header = spark.read.options(**_CSV_READ).csv(location).columns
        fields = [
            schema[name] if name in schema.names else StructField(name, schemas.TEXT)
            for name in header
        ]
        read_fn = _read_large_csv if _has_large_file(spark, location) else read_csv
        df = read_fn(spark, location, StructType(fields), keep_empty_text)
    else:
        df = spark.read.parquet(location)
    if not allow_absent_columns:
        require_columns((what, df, schema.names))
    return conform_to_schema(
        df, StructType([field for field in schema if field.name in df.columns])
    )


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema. A header mismatch or malformed value fails the job."""
    options = {**_CSV_READ, **(_CSV_KEEP_EMPTY_TEXT if keep_empty_text else {})}
    return spark.read.options(**options).schema(schema).csv(location)


def _has_large_file(spark: SparkSession, location: str) -> bool:
    if files.get_total_bytes(spark, location) <= MAX_WHOLE_FILE_BYTES:
        return False
    return (
        not spark.read.format("binaryFile")
        .load(location)
        .where(col("length") > MAX_WHOLE_FILE_BYTES)
        .isEmpty()
    )


def _read_large_csv(
    spark: SparkSession, location: str, schema: StructType, keep_empty_text: bool
) -> DataFrame:
    """Read the same rows as :func:`read_csv` in parallel, avoiding multiline mode's limit of one task per file."""
    records = with_record_numbers(read_lines(spark, location)).groupBy(
        "path", "record_number"
    )
    records = records.agg(regexp_replace(concat_lines(), r"\r\z", "").alias("record"))
    header_matches = transform(split_fields(col("record")), field_value) == lit(
        schema.names
    )
    is_data = when(col("record_number") > 0, True).when(header_matches, False)
    records = records.where(
        is_data.otherwise(raise_error(concat(lit("another header in "), "path")))
    )
    options = {
        **_CSV,
        "mode": "FAILFAST",
        **(_CSV_KEEP_EMPTY_TEXT if keep_empty_text else {}),
    }
    return stage_to_parquet(
        records.select(from_csv("record", schema.toDDL(), options).alias("row")).select(
            "row.*"
        ),
        "csv",
    )


def read_table_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    what: str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read a Parquet file or landing folder as a stream, oldest file first.

    Each micro-batch reads up to ``batch_bytes``, but always at least one file.
    """
    files.require_input(spark, location, what)
    is_folder = files.is_folder(spark, location)
    if not is_folder or files.count_matching(spark, location, "*.parquet"):
        require_columns((what, spark.read.parquet(location), schema.names))
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source only accepts folders and globs, so pass a single file as a glob that matches only that file.
    return reader.parquet(location if is_folder else f"{location[:-1]}[{location[-1]}]")


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return rows.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from ``values``, for example to record progress."""
    return spark.range(0, 1, numPartitions=1).select(
        [lit(value).alias(name) for name, value in values.items()]
    )


def create_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``folder``.

    Spark clears the folder first, so this raises if it contains anything other than previous
    Spark output, or any of the input files of ``rows``.
    """
    spark = rows.sparkSession
    if files.exists(spark, folder):
        has_non_spark_files = files.count_matching(
            spark, folder, "*"
        ) > files.count_matching(spark, folder, _WRITTEN_BY_SPARK)
        if has_non_spark_files or not files.is_folder(spark, folder):
            raise InvalidInputError(
                f"refusing to replace {folder}: it is not a table written by Spark"
            )
        files.require_no_source_overlap(spark, folder, rows.inputFiles())
    return rows.write.mode("overwrite").options(**_REPLACE_WHOLE)


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    create_overwrite_writer(rows, folder).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_days(rows: DataFrame, folder: str, keep_other_days: bool) -> None:
    """Overwrite a Parquet table partitioned by ``order_date``.

    With ``keep_other_days``, only the partitions present in ``rows`` are overwritten.
    """
    mode = "dynamic" if keep_other_days else "static"
    create_overwrite_writer(rows, folder).option(
        "partitionOverwriteMode", mode
    ).partitionBy("order_date").parquet(folder)


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite a folder of UTF-8 CSV files with headers. Sort order is preserved when files are read in name order.

    Each file holds at most ``MAX_CSV_FILE_ROWS`` rows, or the session's ``maxRecordsPerFile`` limit if that is lower.
    """
    session_limit = int(rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    max_records = (
        session_limit if 0 < session_limit < MAX_CSV_FILE_ROWS else MAX_CSV_FILE_ROWS
    )
    create_overwrite_writer(rows, folder).options(
        **_CSV_WRITE, maxRecordsPerFile=max_records
    ).csv(folder)


def write_lines(lines: DataFrame, folder: str, compression: str | None = None) -> None:
    """Overwrite a folder of text files with one line per row of a single-column DataFrame."""
    create_overwrite_writer(lines, folder).text(folder, compression)
