"""Jobs whose result depends on the order in which the stream's records are read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from ticketrail.errors import InvalidInputError
from ticketrail.operators.partitioning import count_and_max, compute_range_bounds
from ticketrail.schemas import LONG, build_schema
from ticketrail.sources.tables import create_single_row_df
from ticketrail.streaming.job import StreamJob

RECORDS_PER_BATCH = 200_000_000


class SequencedJob(StreamJob):
    """Base class for jobs that require records in sequence order.

    Live sources deliver records in order. A stored table's files may be unordered, so process it with ``replay``.
    """

    source_table = "stream_records"

    def replay(
        self, records: DataFrame, batch_records: int = RECORDS_PER_BATCH
    ) -> DataFrame:
        """Process a stored table in ascending sequence number ranges, resuming where the last replay stopped."""
        self.claim_root("replay")
        progress_table = self.state_table(
            "replayed", build_schema(reached=LONG, records=LONG)
        )
        sequence = col("sequence_number")
        last_sequence, processed_count = progress_table.last_batch().first() or (
            None,
            0,
        )
        if (
            processed_count
            and records.where(sequence <= last_sequence).count() != processed_count
        ):
            raise InvalidInputError(
                f"the records up to {last_sequence} are no longer those that {self.root} has processed"
            )
        pending_df = (
            records.where(sequence > last_sequence) if processed_count else records
        )
        for batch_id, (upper_bound, cumulative_count) in enumerate(
            _steps(pending_df, batch_records), len(progress_table.batch_numbers())
        ):
            self.store(pending_df.where(sequence <= upper_bound), batch_id)
            progress_table.write(
                create_single_row_df(
                    self.spark,
                    reached=upper_bound,
                    records=processed_count + cumulative_count,
                ),
                batch_id,
            )
            pending_df = records.where(sequence > upper_bound)
        return self.result()


def _steps(records: DataFrame, batch_records: int) -> list[tuple[int, int]]:
    """Return each range's last sequence number and cumulative record count. The last range covers the remainder."""
    stats = count_and_max(records, "sequence_number")
    upper_bounds = compute_range_bounds(
        records, "sequence_number", batch_records, stats
    )
    count_exprs = [
        count_if(col("sequence_number") <= upper_bound)
        for upper_bound in upper_bounds[:-1]
    ]
    cumulative_counts = records.agg(*count_exprs).first() if count_exprs else []
    return list(zip(upper_bounds, [*cumulative_counts, stats.total]))
