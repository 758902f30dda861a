"""Compare the stored history with the live feed: new events, upserts, id gaps and data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ticketrail import schemas
from ticketrail.functions.clock import derive_calendar_fields
from ticketrail.operators.cleaning import order_key
from ticketrail.operators.ordering import with_row_number, with_previous
from ticketrail.operators.partitioning import in_range_of
from ticketrail.operators.stations import assign_stations
from ticketrail.sources.scratch import stage_to_parquet

_EVENT_VALUE_COLUMNS = schemas.drop_fields(schemas.ORDER_EVENTS, "event_id").names
_OUTCOMES = ["matching", "differing", "history_only", "feed_only"]


def unique_events(events: DataFrame) -> DataFrame:
    """Deduplicate feed events by ``event_id``. Duplicates in the feed are always exact copies."""
    return events.dropDuplicates(["event_id"])


def get_new_events(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the deduplicated events whose id is not in ``existing``."""
    existing_ids = existing.where(in_range_of(events, "event_id")).select("event_id")
    return unique_events(events).join(existing_ids, "event_id", "left_anti")


def _join_history_and_feed(
    history: DataFrame, events: DataFrame, how: str
) -> DataFrame:
    """Join on ``event_id``, with history values in the ``stored`` struct and feed values in ``fed``."""
    history_values = history.select(
        "event_id", "original_order_id", struct(*_EVENT_VALUE_COLUMNS).alias("stored")
    )
    feed_values = unique_events(events).select(
        "event_id", struct(*_EVENT_VALUE_COLUMNS).alias("fed")
    )
    return history_values.join(feed_values, "event_id", how)


def feed_changes(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return the history rows that the feed inserts or updates, with their ``merge_action``."""
    joined = _join_history_and_feed(
        history.where(in_range_of(events, "event_id")), events, "right"
    )
    action = when(col("stored").isNull(), "inserted").otherwise("updated")
    changed = joined.where(~col("stored").eqNullSafe(col("fed")))
    return changed.select(
        "event_id", "original_order_id", "fed.*", action.alias("merge_action")
    )


def upsert_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the history by ``event_id``."""
    in_change_range = in_range_of(changes, "event_id")
    unchanged = history.where(in_change_range).join(
        changes.select("event_id"), "event_id", "left_anti"
    )
    return (
        history.where(~in_change_range)
        .unionByName(unchanged)
        .unionByName(changes.select(history.columns))
    )


def with_merge_action(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``merge_action`` from ``changes`` to a merged history, defaulting to ``unchanged``."""
    in_change_range = in_range_of(changes, "event_id")
    labelled = merged.where(in_change_range).join(
        changes.select("event_id", "merge_action"), "event_id", "left"
    )
    combined = labelled.unionByName(
        merged.where(~in_change_range), allowMissingColumns=True
    )
    return combined.fillna({"merge_action": "unchanged"})


def reconcile(history: DataFrame, events: DataFrame) -> DataFrame:
    """Count matching, differing, history-only and feed-only events per restaurant and day."""
    in_feed_range = in_range_of(events, "event_id")
    history_values = col("stored")
    feed_values = col("fed")
    outcome = (
        when(feed_values.isNull(), "history_only")
        .when(history_values.isNull(), "feed_only")
        .when(history_values == feed_values, "matching")
        .otherwise("differing")
    )
    group_keys = ["restaurant_id", "order_date"]
    in_range = _join_history_and_feed(
        history.where(in_feed_range), events, "full"
    ).select(
        *[
            coalesce(history_values, feed_values)[name].alias(name)
            for name in group_keys
        ],
        outcome.alias("outcome"),
        (feed_values["order_item_value"] - history_values["order_item_value"]).alias(
            "difference"
        ),
    )
    out_of_range = history.where(~in_feed_range).select(
        *group_keys, lit("history_only").alias("outcome")
    )
    compared = in_range.unionByName(out_of_range, allowMissingColumns=True)
    return compared.groupBy(group_keys).agg(
        *[count_if(col("outcome") == name).alias(name) for name in _OUTCOMES],
        coalesce(F.sum("difference"), lit(0)).cast("double").alias("value_difference"),
    )


def build_id_mapping(history: DataFrame, events: DataFrame) -> DataFrame:
    """Map the combined history and feed ids to new ids, 1..N in event time order."""
    sort_columns = ["event_time", "restaurant_id", "order_id", "event_id"]
    all_events = history.select(sort_columns).unionByName(
        stage_to_parquet(
            get_new_events(events.select(sort_columns), history), "new-events"
        )
    )
    return with_row_number(all_events, sort_columns, name="new_event_id").select(
        "event_id", "event_time", "new_event_id"
    )


def _follows_gap() -> Column:
    return col("previous.event_id") + 1 < col("event_id")


def find_id_gaps(events: DataFrame) -> DataFrame:
    """Return each range of missing ids, with the timestamps of the events before and after it."""
    deduplicated = stage_to_parquet(
        unique_events(events.select("event_id", "event_time")), "present-events"
    )
    after_gap = with_previous(deduplicated, "event_id", deduplicated.columns).where(
        _follows_gap()
    )
    return after_gap.select(
        (col("previous.event_id") + 1).alias("first_missing_id"),
        (col("event_id") - 1).alias("last_missing_id"),
        (col("event_id") - 1 - col("previous.event_id")).alias("missing_count"),
        col("previous.event_time").alias("time_before"),
        col("event_time").alias("time_after"),
    )


def audit(history: DataFrame) -> DataFrame:
    """Validate the prepared history, returning the failing row count and first failing id per check."""
    calendar_fields = derive_calendar_fields(col("event_time"))
    row_checks = {
        "line_value": ~col("order_item_value").eqNullSafe(
            col("quantity") * col("product_price")
        ),
        "calendar": struct(*calendar_fields)
        != struct(*[value.alias(name) for name, value in calendar_fields.items()]),
        "order_key": coalesce(col("order_id") != order_key(), lit(True)),
        "station": col("kitchen_station") != col("routed_to"),
        "quantity": col("quantity") <= 0,
        "price": col("product_price") <= 0,
    }
    sequence_checks = {
        "id_gap": _follows_gap(),
        "time_order": col("previous.event_time") > col("event_time"),
    }
    # Shuffle only ids and timestamps for the sequence checks; row checks run directly on the scan.
    event_times = history.select("event_id", "event_time")
    return _summarize_failures(
        assign_stations(history, name="routed_to"), row_checks
    ).unionByName(
        _summarize_failures(
            with_previous(event_times, "event_id", event_times.columns), sequence_checks
        )
    )


def _summarize_failures(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    failing_ids = df.select(
        [
            when(is_invalid, col("event_id")).alias(name)
            for name, is_invalid in checks.items()
        ]
    )
    results = array(
        *[struct(lit(name), count(name), F.min(name)) for name in checks]
    ).alias("results")
    return (
        failing_ids.agg(results)
        .select(inline("results"))
        .toDF("check_name", "failing_rows", "first_event_id")
    )
