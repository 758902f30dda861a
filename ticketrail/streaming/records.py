"""Streaming jobs over raw records, whose binary payloads may not be valid events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, octet_length, when
from pyspark.sql.types import DoubleType

from ticketrail.errors import InvalidInputError
from ticketrail.functions.clock import (
    HOUR,
    MINUTE,
    to_wall_clock_seconds,
    floor_time,
    seconds_between,
)
from ticketrail.functions.json_text import is_json, decode_utf8_lossy
from ticketrail.operators.events import (
    EVENT_COLUMNS,
    decode_events,
    deduplicate_events,
    is_event,
)
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.ordering import with_preceding_max
from ticketrail.operators.partitioning import spread
from ticketrail.schemas import (
    LONG,
    ORDER_EVENTS,
    STREAM_RECORDS,
    TEXT,
    TIMESTAMP,
    concat_schemas,
    only,
    build_schema,
    drop_fields,
)
from ticketrail.sources.buckets import IDS_PER_BUCKET, RangeBuckets
from ticketrail.streaming.job import StreamJob, cached
from ticketrail.streaming.sequenced import SequencedJob


class IngestCounters(StreamJob):
    """Track record count, invalid JSON count, payload bytes and arrival rate per shard and clock hour."""

    source_table = "stream_records"
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = build_schema(
            shard_id=TEXT,
            hour_start=TIMESTAMP,
            processed=LONG,
            failed=LONG,
            payload_bytes=LONG,
            records_per_second=DoubleType(),
        )
        self.counters = self.upsert_table(
            "counters", schema, ["shard_id", "hour_start"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(
            "shard_id", floor_time(col("arrival_time"), HOUR).alias("hour_start")
        ).agg(
            count("*").alias("processed"),
            count_if(~is_json(col("payload"))).alias("failed"),
            F.sum(octet_length("payload")).alias("payload_bytes"),
            (count("*") / HOUR).alias("records_per_second"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counters.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counters.read()


class SourceInspection(StreamJob):
    """Report record count, peak records per second and latest payload for each shard and partition key.

    The job uses its own checkpoint, so it does not affect other consumers' offsets.
    """

    source_table = "stream_records"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        key_schema = only(STREAM_RECORDS, "shard_id", "partition_key")
        self._key = key_schema.names
        self.seconds = self.append_table(
            "seconds", concat_schemas(key_schema, build_schema(second=LONG, count=LONG))
        )
        self.ends = self.append_table(
            "ends",
            concat_schemas(key_schema, build_schema(first=LONG, last=LONG, text=TEXT)),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_second = to_wall_clock_seconds(col("arrival_time")).alias("second")
        sequence = col("sequence_number")
        self.seconds.write(
            batch_df.groupBy(*self._key, arrival_second).count(), batch_id
        )
        latest_payload = decode_utf8_lossy(max_by("payload", sequence)).alias("text")
        sequence_bounds = batch_df.groupBy(self._key).agg(
            F.min(sequence).alias("first"),
            F.max(sequence).alias("last"),
            latest_payload,
        )
        self.ends.write(sequence_bounds, batch_id)

    def result(self) -> DataFrame:
        counts_per_second = (
            self.seconds.read()
            .groupBy(*self._key, "second")
            .agg(F.sum("count").alias("count"))
        )
        key_stats = counts_per_second.groupBy(self._key).agg(
            F.sum("count").alias("record_count"), F.max("count").alias("peak")
        )
        key_stats = lookup_join(
            key_stats,
            key_stats.groupBy("shard_id").agg(F.sum("record_count").alias("in_shard")),
            ["shard_id"],
        )
        shard_share = (col("record_count") / col("in_shard")).alias("shard_share")
        key_stats = key_stats.select(
            *self._key,
            "record_count",
            shard_share,
            col("peak").alias("peak_per_second"),
        )
        sequence_bounds = self.ends.read().groupBy(self._key)
        sequence_bounds = sequence_bounds.agg(
            F.min("first").alias("first_sequence_number"),
            F.max("last").alias("last_sequence_number"),
            max_by("text", "last").alias("last_payload_text"),
        )
        return lookup_join(key_stats, sequence_bounds, self._key)


class UniqueEvents(StreamJob):
    """Decode records into a typed event table, deduplicating by event ID and keeping the lowest sequence number.

    The table also serves as deduplication state: a record is written only if no earlier duplicate is stored.
    Records that are not valid events are written to the ``quarantine`` table with their payload.
    """

    source_table = "stream_records"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = concat_schemas(ORDER_EVENTS, build_schema(sequence_number=LONG))
        self.events = self.upsert_table(
            "events", schema, ["event_id"], RangeBuckets("event_id", IDS_PER_BUCKET)
        )
        self.quarantine = self.append_table(
            "quarantine", concat_schemas(STREAM_RECORDS, build_schema(status=TEXT))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store_events(batch_df, batch_id)

    def store_events(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the events that are new or replace a duplicate with a higher sequence number."""
        decoded_df = decode_events(spread(batch_df, "sequence_number"))
        with cached(
            decoded_df.withColumn("payload", when(~is_event(), col("payload")))
        ) as records:
            self.quarantine.write(records.where(~is_event()), batch_id)
            incoming_events = records.where(is_event()).select(
                *EVENT_COLUMNS, "sequence_number"
            )
            stored_events = self.events.around(incoming_events, before=batch_id)
            stored_keys = stored_events.select("event_id", "sequence_number").toDF(
                "stored_id", "stored_from"
            )
            is_duplicate = (col("stored_id") == col("event_id")) & (
                col("stored_from") <= col("sequence_number")
            )
            return self.events.write(
                deduplicate_events(incoming_events, "sequence_number").join(
                    stored_keys, is_duplicate, "left_anti"
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.events.read()


class LateEvents(SequencedJob):
    """Detect events more than ``allowed_seconds`` behind the maximum event time previously seen in their shard.

    Streams have few shards, so the running maximum is computed over ranges rather than in one task per shard.
    The only state between batches is one row per shard with its maximum sequence number and event time.
    """

    def __init__(
        self, spark: SparkSession, root: str, allowed_seconds: int = 10 * MINUTE
    ):
        super().__init__(spark, root)
        self.allowed_seconds = allowed_seconds
        record_schema = build_schema(
            sequence_number=LONG, shard_id=TEXT, event_id=LONG, event_time=TIMESTAMP
        )
        self.late = self.append_table(
            "late_events",
            concat_schemas(
                record_schema, build_schema(newest_seen=TIMESTAMP, seconds_behind=LONG)
            ),
        )
        self.progress = self.state_table(
            "shard_progress", drop_fields(record_schema, "event_id")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        progress_df = self.progress.last_batch(before=batch_id)
        decoded_df = decode_events(spread(batch_df, "sequence_number")).where(
            is_event()
        )
        with cached(decoded_df.select(*progress_df.columns, "event_id")) as events:
            # Include each shard's saved progress as an extra row with a null event ID.
            records = events.unionByName(progress_df, allowMissingColumns=True)
            if batch_id:
                _require_sequence_order(records)
            lateness_df = with_preceding_max(
                records, ["sequence_number"], "event_time", "newest_seen", ["shard_id"]
            )
            lateness_df = lateness_df.withColumn(
                "seconds_behind", seconds_between(col("event_time"), col("newest_seen"))
            )
            self.late.write(
                lateness_df.where(col("seconds_behind") > self.allowed_seconds),
                batch_id,
            )
            max_exprs = [
                F.max(name).alias(name) for name in ("sequence_number", "event_time")
            ]
            self.progress.write(records.groupBy("shard_id").agg(*max_exprs), batch_id)

    def result(self) -> DataFrame:
        return self.late.read()


def _require_sequence_order(records: DataFrame) -> None:
    """Raise if a record is at or before its shard's saved sequence number, as lateness would be incorrect."""
    is_progress = col("event_id").isNull()
    sequence = col("sequence_number")
    shard_offsets = records.groupBy("shard_id").agg(
        F.max(when(is_progress, sequence)).alias("reached"),
        F.min(when(~is_progress, sequence)).alias("next"),
    )
    if shard := shard_offsets.where(col("next") <= col("reached")).first():
        raise InvalidInputError(
            f"shard {shard.shard_id} delivered record {shard.next} after record {shard.reached}"
        )
