"""Publish the prepared history as JSON order events."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, struct, xxhash64

from ticketrail.errors import InvalidInputError
from ticketrail.jobs.support import observe_metrics
from ticketrail.jobs.transfers import TransferMetrics
from ticketrail.operators import events
from ticketrail.operators.ordering import with_row_number
from ticketrail.operators.partitioning import in_range_of, compute_range_bounds
from ticketrail.operators.ranking import get_earliest_lines
from ticketrail.schemas import LONG, PUBLISHED_MESSAGES, STREAM_RECORDS, build_schema
from ticketrail.sources import files
from ticketrail.sources.batches import AppendTable
from ticketrail.sources.scratch import checkpoint, scratch_folder, stage_to_parquet
from ticketrail.sources.tables import (
    conform_to_schema,
    read_table,
    read_table_stream,
    create_single_row_df,
    write_lines,
)

MESSAGES = "messages"
JSONL_COPY = "events_jsonl"
PREVIEW = "first_events_jsonl"
SENT_RANGES = "sent_ranges"

EVENTS_PER_STEP = 10_000_000

# Parquet encodings do not shrink JSON payloads, so their size depends only on the compression codec.
MESSAGE_CODEC = "zstd"

_PUBLISHED_DESCRIPTION = "the published events"
_HISTORY_MISMATCH_MESSAGE = "differ from those published; send a renumbered or corrected history to a new output"


@dataclass(frozen=True)
class FolderSink:
    """Sink that writes Parquet files under ``root``, in a new directory for each run.

    A high-volume restaurant spans multiple files, ordered by file name. Files that consumers may have
    read are never rewritten.
    """

    root: str

    @property
    def location(self) -> str:
        """The parent path of the run directories."""
        return files.join(self.root, MESSAGES)

    def send(self, lines: DataFrame) -> int:
        """Append events not yet published by any earlier run, complete or partial, and return their count.

        The entire input is rejected if a published event's payload or position within its key has changed.
        """
        run_count = files.count_matching(lines.sparkSession, self.location, "run=*")
        messages_df, metrics = observe_metrics(
            self._unsent(lines) if run_count else events.to_keyed_messages(lines),
            sent=count("*"),
        )
        messages_df.write.parquet(
            files.join(self.location, f"run={run_count}"), compression=MESSAGE_CODEC
        )
        return metrics.get["sent"]

    def _unsent(self, lines: DataFrame) -> DataFrame:
        """Return unpublished messages, ranking and comparing only ids and digests to avoid shuffling published payloads."""
        digests_df = lines.select(
            "event_id",
            "restaurant_id",
            xxhash64(events.event_payload()).alias("digest"),
        )
        numbered_df = with_row_number(
            stage_to_parquet(digests_df, "digests"),
            ["event_id"],
            ["restaurant_id"],
            "key_position",
        )
        published_df = lines.sparkSession.read.schema(PUBLISHED_MESSAGES).parquet(
            self.location
        )
        sent_fingerprint = struct(
            "key_position", xxhash64("payload").alias("digest")
        ).alias("sent")
        joined_df = numbered_df.join(
            published_df.select("event_id", sent_fingerprint), "event_id", "left"
        )
        unmatched_df = joined_df.where("NOT sent <=> struct(key_position, digest)")
        unmatched_df = stage_to_parquet(
            unmatched_df.select("event_id", "key_position", "sent"), "unsent"
        )
        changed_count, first_changed_id = (
            unmatched_df.where("sent IS NOT NULL")
            .agg(count("*"), F.min("event_id"))
            .first()
        )
        if changed_count:
            raise InvalidInputError(
                f"{changed_count} events from id {first_changed_id} on {_HISTORY_MISMATCH_MESSAGE}"
            )
        unsent_df = lines.where(in_range_of(unmatched_df, "event_id")).join(
            unmatched_df, "event_id"
        )
        messages_df = unsent_df.select(
            "event_id", "restaurant_id", "key_position", events.event_payload()
        )
        return messages_df.toDF(*PUBLISHED_MESSAGES.names).orderBy(
            "partition_key", "key_position"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the published messages."""
        return read_table(
            spark, self.location, PUBLISHED_MESSAGES, _PUBLISHED_DESCRIPTION
        )

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the published messages in the ``stream_records`` schema."""
        return _to_stream_records(self.read(spark))

    def subscribe(
        self, spark: SparkSession, batch_bytes: int | None = None
    ) -> DataFrame:
        """Read the published messages as a streaming DataFrame in the ``stream_records`` schema."""
        return _to_stream_records(
            read_table_stream(
                spark,
                self.location,
                PUBLISHED_MESSAGES,
                _PUBLISHED_DESCRIPTION,
                batch_bytes,
            )
        )


def _to_stream_records(messages_df: DataFrame) -> DataFrame:
    """Map partition key to shard, event id to sequence number, and file modification time to arrival time."""
    records_df = messages_df.withColumns(
        {
            "sequence_number": col("event_id"),
            "shard_id": col("partition_key"),
            "arrival_time": col("_metadata.file_modification_time"),
        }
    )
    return conform_to_schema(records_df, STREAM_RECORDS)


@dataclass(frozen=True)
class ConnectorSink:
    """Sink for any Spark data source that accepts ``key`` and ``value`` columns, such as ``kafka``.

    Brokers guarantee per-key ordering only within one producer, so the history is sent in sequential batches
    of about ``step_events`` consecutive ids, with each restaurant's events in a batch written by a single task.
    Completed id ranges are checkpointed under ``root``, so a rerun resends only the interrupted batch.
    """

    source_format: str
    options: Mapping[str, str] = field(default_factory=dict)
    root: str | None = None
    step_events: int = EVENTS_PER_STEP

    def send(self, lines: DataFrame) -> int:
        """Verify that the checkpointed ranges are unchanged, then publish later events and return their count."""
        spark = lines.sparkSession
        event_id = col("event_id")
        digest = bit_xor(xxhash64("payload"))
        checkpoint_path = files.join(
            self.root or scratch_folder(spark, "connector"), SENT_RANGES
        )
        sent_ranges = AppendTable(
            spark, checkpoint_path, build_schema(last_id=LONG, events=LONG, digest=LONG)
        )
        messages_df = lines.select(event_id, "restaurant_id", events.event_payload())
        last_id, *expected_stats = (
            sent_ranges.read()
            .agg(F.max("last_id"), F.sum("events"), bit_xor("digest"))
            .first()
        )
        actual_stats_df = messages_df.where(event_id <= last_id).agg(count("*"), digest)
        if last_id is not None and list(actual_stats_df.first()) != expected_stats:
            raise InvalidInputError(
                f"the events up to id {last_id} {_HISTORY_MISMATCH_MESSAGE}"
            )

        unsent_df = (
            messages_df if last_id is None else messages_df.where(event_id > last_id)
        )
        sent_count = 0
        for upper_bound in compute_range_bounds(
            unsent_df, "event_id", self.step_events
        ):
            batch_df = (
                unsent_df.where(event_id <= upper_bound)
                .repartition("restaurant_id")
                .sortWithinPartitions(event_id)
            )
            batch_df, metrics = observe_metrics(
                batch_df, events=count("*"), digest=digest
            )
            writer = (
                batch_df.select("restaurant_id", "payload").toDF("key", "value").write
            )
            writer.format(self.source_format).options(**self.options).mode(
                "append"
            ).save()
            sent_ranges.append(
                create_single_row_df(spark, last_id=upper_bound, **metrics.get)
            )
            unsent_df = messages_df.where(event_id > upper_bound)
            sent_count = sent_count + metrics.get["events"]
        return sent_count


def publish_events(
    lines: DataFrame,
    sink: FolderSink | ConnectorSink,
    jsonl_root: str | None = None,
    echo: int = 0,
) -> TransferMetrics:
    """Publish every line as an event keyed by restaurant. A failed write fails the job.

    If ``jsonl_root`` is set, a JSONL copy sorted by id is written there. The first ``echo`` events are printed.
    """
    metrics = TransferMetrics("publish")
    metrics.add(sink.send(events.to_events(lines)))
    if jsonl_root:
        sorted_df = events.to_events(lines).orderBy("event_id")
        write_lines(
            sorted_df.select(events.event_payload()), files.join(jsonl_root, JSONL_COPY)
        )
    if echo:
        _print_payloads(_first_events(lines, echo))
    return metrics


def export_first_events(
    lines: DataFrame, root: str, limit: int = events.PREVIEW_EVENTS, echo: bool = False
) -> DataFrame:
    """Overwrite the preview under ``root`` with one JSONL file of the ``limit`` earliest events, and return them."""
    preview_df = checkpoint(_first_events(lines, limit))
    write_lines(preview_df.select("payload"), files.join(root, PREVIEW))
    if echo:
        _print_payloads(preview_df)
    return preview_df


def _first_events(lines: DataFrame, limit: int) -> DataFrame:
    earliest_df = (
        get_earliest_lines(events.to_events(lines), limit)
        .repartition(1)
        .sortWithinPartitions("position")
    )
    return earliest_df.select(
        col("position").alias("line_number"), "event_id", events.event_payload()
    )


def _print_payloads(messages_df: DataFrame) -> None:
    for message in messages_df.toLocalIterator():
        print(message.payload)
