"""Read from a message broker using its installed Spark connector."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftleft

from ticketrail import schemas
from ticketrail.sources.tables import conform_to_schema

# Offsets are unique only within a partition, so the partition ID goes in the low bits of the sequence number.
_PARTITION_BITS = 16


def read_broker_stream(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream all partitions of a topic with the ``stream_records`` schema, from the earliest offset by default."""
    reader = spark.readStream.format(source_format).options(
        **{"startingOffsets": "earliest", **options}
    )
    return to_stream_records(reader.load())


def read_broker(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read the topic's current contents as a batch DataFrame without advancing any consumer offsets."""
    return to_stream_records(spark.read.format(source_format).options(**options).load())


def to_stream_records(messages_df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to ``stream_records``, with arrival times in the session time zone."""
    records_df = messages_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias(
            "sequence_number"
        ),
        col("partition").alias("shard_id"),
        col("key").alias("partition_key"),
        col("timestamp").alias("arrival_time"),
        coalesce("value", lit(b"")).alias("payload"),
    )
    return conform_to_schema(records_df, schemas.STREAM_RECORDS)
