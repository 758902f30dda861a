"""Transport queries: publish order events as JSON, consume them from a stream and store them in the raw archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ticketrail.functions.json_text import decode_utf8_lossy
from ticketrail.jobs import archive, publish_events, transfers
from ticketrail.operators import events
from ticketrail.operators.partitioning import spread
from ticketrail.schemas import ORDER_ITEMS
from ticketrail.sources import files
from ticketrail.sources.catalog import MAX_BATCH_BYTES, load, load_stream
from ticketrail.sources.scratch import scratch_folder, stage_to_parquet
from ticketrail.sources.tables import create_empty_df
from ticketrail.streaming.archiver import Archiver
from ticketrail.streaming.records import (
    IngestCounters,
    LateEvents,
    SourceInspection,
    UniqueEvents,
)


def _create_compressed_archiver(spark: SparkSession, root: str) -> Archiver:
    """Create a gzip archiver. JSONL repeats every field name, so uncompressed it is many times the source size."""
    return Archiver(spark, root, compression="gzip")


def publish_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one JSON message per order line, keyed by restaurant and ordered within each key."""
    sink = publish_events.FolderSink(scratch_folder(spark, "publish"))
    publish_events.publish_events(
        load(spark, data_dir, "order_items", allow_absent_columns=True), sink
    )
    return sink.read(spark)


def export_first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 50 earliest events as a JSONL preview for consumer developers and return its lines."""
    return publish_events.export_first_events(
        load(spark, data_dir, "order_items"), scratch_folder(spark, "preview")
    )


def compact_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each historical order line as a nine-field JSON event."""
    lines_df = load(spark, data_dir, "order_items", allow_absent_columns=True)
    lines_df = spread(
        lines_df.unionByName(
            create_empty_df(spark, ORDER_ITEMS), allowMissingColumns=True
        ),
        "event_id",
    )
    return lines_df.select(
        "event_id", "restaurant_id", events.compact_payload(lines_df)
    )


def decode_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stream record and classify it as a typed event, other JSON or malformed text."""
    decoded_df = events.decode_events(
        spread(load(spark, data_dir, "stream_records"), "sequence_number")
    )
    raw_data = when(col("status") == "malformed", decode_utf8_lossy(col("payload")))
    return decoded_df.select(
        "sequence_number",
        "status",
        *events.EVENT_COLUMNS,
        raw_data.alias(events.RAW_FIELD)
    )


def peek_stream_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 oldest records of each shard without consuming them."""
    return events.peek_shards(load(spark, data_dir, "stream_records"))


def inspect_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's partition keys with their burst rates and latest message, without consuming records."""
    records_df = load_stream(spark, data_dir, "stream_records")
    return SourceInspection(spark, scratch_folder(spark, "inspection")).catch_up(
        records_df
    )


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stream into the raw archive and return the archived entry for each record."""
    records_df = load_stream(spark, data_dir, "stream_records")
    return _create_compressed_archiver(
        spark, scratch_folder(spark, "archive")
    ).catch_up(records_df)


def event_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order history, consume it into the raw archive and return the decoded events."""
    sink = publish_events.FolderSink(scratch_folder(spark, "publish"))
    publish_events.publish_events(load(spark, data_dir, "order_items"), sink)
    archiver = _create_compressed_archiver(spark, scratch_folder(spark, "archive"))
    archiver.start(sink.subscribe(spark, MAX_BATCH_BYTES)).awaitTermination()
    return events.decode_events(archiver.lines(), "line").select(events.EVENT_COLUMNS)


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw archive's overlapping runs into a typed, deduplicated event table."""
    return archive.compact_archive(
        load(spark, data_dir, "archive_lines"), scratch_folder(spark, "compact")
    ).events


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute processed and failed record counts, payload bytes and arrival rate per shard and hour."""
    records_df = load_stream(spark, data_dir, "stream_records")
    return IngestCounters(spark, scratch_folder(spark, "counters")).catch_up(records_df)


def live_ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the duration and throughput of two runs: archiving the stream and republishing its events."""
    root = scratch_folder(spark, "rates")
    archiver = _create_compressed_archiver(spark, files.join(root, "archive"))
    archiver.start(load_stream(spark, data_dir, "stream_records")).awaitTermination()
    transfers.record_transfer(spark, archiver.transfer, root)

    # Materialize the decoded events first so that the second run measures only publishing.
    archived_df = (
        events.decode_events(archiver.lines(), "line")
        .where(events.is_event())
        .select(events.EVENT_COLUMNS)
    )
    publish_stats = publish_events.publish_events(
        stage_to_parquet(archived_df.distinct(), "events"),
        publish_events.FolderSink(root),
    )
    transfers.record_transfer(spark, publish_stats, root)
    return transfers.transfer_rates(spark, root)


def stream_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw stream into a typed, deduplicated event table and quarantine non-event messages."""
    records_df = load_stream(spark, data_dir, "stream_records")
    return UniqueEvents(spark, scratch_folder(spark, "unique-events")).catch_up(
        records_df
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that arrive more than ten minutes behind the latest event time seen in their shard."""
    return LateEvents(spark, scratch_folder(spark, "late-events")).replay(
        load(spark, data_dir, "stream_records")
    )
