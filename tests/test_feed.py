"""Tests for event feed deduplication, including large or null IDs and duplicates with differing values."""

from datetime import datetime, timedelta

import pytest

from tests.helpers import line, collect_sorted_tuples, write_table
from ticketrail import schemas
from ticketrail.streaming.feed import deduplicate_events

EVENING = datetime(2024, 3, 2, 18)


def event(event_id: int | None, quantity: int, minutes: int = 0) -> dict:
    return line(1, quantity=quantity) | {
        "event_id": event_id,
        "event_time": EVENING + timedelta(minutes=minutes),
    }


def collect_accepted_quantities(
    spark, base_dir, lateness_seconds, *batches
) -> list[int]:
    """Return the sorted quantities of the deduplicated events, restarting the query for each batch."""
    (base_dir / "feed").mkdir()
    for batch_index, events in enumerate(batches):
        write_table(
            base_dir / "feed" / f"{batch_index}.parquet", events, schemas.ORDER_ITEMS
        )
        stream_df = spark.readStream.schema(schemas.ORDER_ITEMS).parquet(
            str(base_dir / "feed")
        )
        writer = deduplicate_events(
            stream_df, ["quantity"], lateness_seconds
        ).writeStream.trigger(availableNow=True)
        writer.start(
            str(base_dir / "unique"),
            "parquet",
            checkpointLocation=str(base_dir / "state"),
        ).awaitTermination()
    return sorted(
        quantity
        for (quantity,) in collect_sorted_tuples(
            spark.read.parquet(str(base_dir / "unique"))
        )
    )


def test_large_ids_remain_distinct_in_batch_with_null_id(spark, tmp_path):
    events = [event(2**60, 1), event(2**60 + 1, 2), event(None, 3), event(2**60, 4)]
    assert collect_accepted_quantities(spark, tmp_path, None, events) == [1, 2, 3]


@pytest.mark.parametrize(
    ("lateness_seconds", "quantities"), [(None, [1, 3, 4]), (600, [1, 3])]
)
def test_drops_duplicate_with_corrected_event_time(
    spark, tmp_path, lateness_seconds, quantities
):
    second_batch = [
        event(1, 2, minutes=1),
        event(2, 3, minutes=-5),
        event(3, 4, minutes=-60),
    ]
    assert (
        collect_accepted_quantities(
            spark, tmp_path, lateness_seconds, [event(1, 1)], second_batch
        )
        == quantities
    )
