"""Write the order stream to the raw JSONL archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from ticketrail.jobs.support import observe_metrics
from ticketrail.jobs.transfers import TransferMetrics
from ticketrail.operators.events import archived_content, with_archive_line
from ticketrail.operators.ordering import count_and_range_partition
from ticketrail.schemas import LONG, TEXT, build_schema
from ticketrail.sources import files
from ticketrail.sources.archive import RAW_ZONE
from ticketrail.sources.batches import get_batch_path
from ticketrail.sources.tables import create_empty_df, write_lines
from ticketrail.sources.text_files import ROW_BITS, read_lines, with_line_numbers
from ticketrail.streaming.job import StreamJob, cached

_RECEIPT_SCHEMA = build_schema(
    sequence_number=LONG,
    wrapped=BooleanType(),
    batch_number=LONG,
    part=LONG,
    line_number=LONG,
)
# Patterns that extract the batch number and partition ID from an output file's path.
_PATH_NUMBER_PATTERNS = {
    "batch_number": r"/batch=(\d+)/[^/]*$",
    "part": r"/part-(\d+)-[^/]*$",
}


class Archiver(StreamJob):
    """Archive each record's payload as one JSON line under ``raw/ingest_run=<stamp>``, in stream order.

    The lines contain only the messages. The ``receipts`` table maps each sequence number to its
    file and line number. ``transfer`` holds the metrics for the current run.
    """

    source_table = "stream_records"

    def __init__(self, spark: SparkSession, root: str, compression: str | None = None):
        super().__init__(spark, root)
        self.compression = compression
        self.raw = files.join(root, RAW_ZONE)
        self.receipts = self.append_table("receipts", _RECEIPT_SCHEMA)
        self.transfer = TransferMetrics("consume")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        self.transfer = TransferMetrics("consume")
        return super().start(stream_df, every)

    def fixed_settings(self) -> dict[str, object]:
        return {"receipts": "line_numbers"}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("sequence_number", "payload")

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        # Bounded range partitions also cap file size, which matters because readers cannot split compressed files.
        record_count, partitioned_df = count_and_range_partition(
            batch_df, "sequence_number"
        )
        if not record_count:
            return
        # The sort is a total order, so line numbers are deterministic across task retries.
        sorted_df = with_archive_line(
            partitioned_df.sortWithinPartitions("sequence_number", "payload")
        ).drop("payload")
        position_columns = {
            "batch_number": lit(batch_number),
            "part": spark_partition_id(),
            "line_number": monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1),
        }
        with cached(sorted_df.withColumns(position_columns)) as lines_df:
            write_lines(
                lines_df.select("line"), self._folder_of(batch_number), self.compression
            )
            observed_df, observation = observe_metrics(
                lines_df, records=count("*"), failed=count_if("wrapped")
            )
            self.receipts.write(observed_df, batch_number)
        self.transfer.add(**observation.get)

    def lines(self) -> DataFrame:
        """Return the ``line`` of every archived message."""
        committed_batches = self.receipts.batch_numbers()
        if not committed_batches:
            return create_empty_df(self.spark, build_schema(line=TEXT))
        return (
            self.spark.read.text(self.raw)
            .where(col("batch") <= committed_batches[-1])
            .select(col("value").alias("line"))
        )

    def result(self) -> DataFrame:
        committed_batches = self.receipts.batch_numbers()
        if not committed_batches:
            return create_empty_df(
                self.spark,
                build_schema(sequence_number=LONG, wrapped=BooleanType(), content=TEXT),
            )
        file_keys = {
            name: _extract_path_number("path", name) for name in _PATH_NUMBER_PATTERNS
        }
        is_committed = (
            _extract_path_number("_metadata.file_path", "batch_number")
            <= committed_batches[-1]
        )
        lines_df = with_line_numbers(
            read_lines(self.spark, self.raw, is_committed).withColumns(file_keys),
            list(file_keys),
        )
        archived_df = self.receipts.read(before=committed_batches[-1] + 1).join(
            lines_df, [*file_keys, "line_number"], "left"
        )
        return archived_df.select(
            "sequence_number", "wrapped", archived_content().alias("content")
        )

    def _folder_of(self, batch_number: int) -> str:
        """Return a batch's output folder, reusing the existing one if an interrupted run already started the batch."""
        existing_paths = files.matching(
            self.spark, self.raw, get_batch_path("ingest_run=*", batch_number)
        )
        return (
            existing_paths[0]
            if existing_paths
            else get_batch_path(
                files.join(self.raw, f"ingest_run={self.transfer.run}"), batch_number
            )
        )


def _extract_path_number(path_column: str, pattern_name: str) -> Column:
    return regexp_extract(path_column, _PATH_NUMBER_PATTERNS[pattern_name], 1).try_cast(
        "long"
    )
