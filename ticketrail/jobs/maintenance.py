"""Table maintenance jobs. Each is safe to rerun after an interruption at any point."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from ticketrail import schemas
from ticketrail.jobs.support import observe_metrics
from ticketrail.operators import cleaning, history, pricing, stations
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.partitioning import in_range_of, spread
from ticketrail.operators.preparation import enrich_lines, assign_event_ids
from ticketrail.sources import files, zones
from ticketrail.sources.batches import AppendTable, get_batch_path
from ticketrail.sources.scratch import stage_to_parquet
from ticketrail.sources.tables import (
    conform_to_schema,
    create_empty_df,
    read_csv,
    write_csv,
    write_days,
    write_parquet,
)

log = logging.getLogger(__name__)

GROWING_HISTORY = "processed/order_deliveries"
HISTORY_CSV = "processed/combined_orders_csv"
MERGED_PRICES = "processed/merged_prices"
PENDING_DAYS = "processed/upserts"


@dataclass(frozen=True)
class AppendResult:
    """The full history after an append, the appended row count, and rejected raw line counts by reason."""

    history: DataFrame
    appended_rows: int
    left_out: dict[str, int]


def get_or_create_history(
    spark: SparkSession, root: str, initial: DataFrame | None = None
) -> AppendTable:
    """Return the append-only history table under ``root``, seeding a new table with ``initial`` if given."""
    table = AppendTable(spark, files.join(root, GROWING_HISTORY), schemas.ORDER_ITEMS)
    if initial is not None and not table.batch_numbers():
        table.append(initial)
    return table


def append_new_orders(
    raw_df: DataFrame, price_lists: DataFrame, table: AppendTable
) -> AppendResult:
    """Prepare raw lines and append orders missing from the history, assigning event ids after its current maximum.

    The append is atomic, so a rerun never sees a partially written order.
    """
    history_df = table.read()
    # Filter the history to the incoming order ids first to keep the lookup join small.
    incoming_ids_df = raw_df.select(cleaning.order_key().alias("order_id")).distinct()
    known_ids_df = (
        history_df.select("order_id")
        .distinct()
        .join(incoming_ids_df, "order_id", "left_semi")
    )
    rejection_reason = (
        when(col("event_time").isNull(), "invalid_date")
        .when(col("order_id").isNull(), "missing_order_id")
        .when(col("is_known"), "known_order")
    )
    parsed_df = cleaning.parse_raw_lines(spread(raw_df, "line_id"))
    flagged_df = lookup_join(
        parsed_df, known_ids_df.withColumn("is_known", lit(True)), ["order_id"]
    )
    lines = stage_to_parquet(
        enrich_lines(
            flagged_df.withColumn("reason", rejection_reason),
            pricing.distinct_prices(price_lists),
        ),
        "delivery",
    )

    rejected_df = lines.where(col("reason").isNotNull())
    rejected_counts = dict(
        rejected_df.groupBy("reason").agg(count_distinct("line_id")).collect()
    )
    accepted_df = lines.where(col("reason").isNull())
    appended_count = accepted_df.count()
    if appended_count:
        max_event_id = history_df.agg(coalesce(F.max("event_id"), lit(0))).first()[0]
        table.append(
            assign_event_ids(
                accepted_df, ["line_id", "product_price"], after=max_event_id
            )
        )
    log.info(
        "%d rows appended; raw lines left out: %s", appended_count, rejected_counts
    )
    return AppendResult(table.read(), appended_count, rejected_counts)


def upsert_events(history_df: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """Upsert events into a copy of the history under ``root``, and return it with a ``merge_action`` column.

    The source is not modified. The copy is partitioned by date, ready for :func:`upsert_in_place`.
    """
    changes_df = stage_to_parquet(
        history.feed_changes(history_df, events), "feed-changes"
    )
    merged_df = conform_to_schema(
        history.upsert_changes(history_df, changes_df), schemas.ORDER_ITEMS
    )
    write_days(merged_df, zones.PREPARED_ORDERS.location(root), keep_other_days=False)
    return history.with_merge_action(
        zones.PREPARED_ORDERS.read(history_df.sparkSession, root), changes_df
    )


def upsert_in_place(events: DataFrame, root: str) -> DataFrame:
    """Upsert events into the history under ``root``, and return it with a ``merge_action`` column.

    Once the history is partitioned by date, only partitions with added, removed or updated rows are overwritten.
    They are staged in full first, so the next run can complete an interrupted overwrite.
    """
    spark = events.sparkSession
    _commit_staged_partitions(spark, root)
    history_df = zones.PREPARED_ORDERS.read(spark, root)
    changes_df = stage_to_parquet(
        history.feed_changes(history_df, events), "feed-changes"
    )
    matched_df = history_df.where(in_range_of(changes_df, "event_id")).join(
        changes_df, "event_id", "left_semi"
    )
    affected_dates = [
        row[0]
        for row in changes_df.select("order_date")
        .union(matched_df.select("order_date"))
        .distinct()
        .collect()
    ]
    if affected_dates:
        affected_df = (
            history_df.where(col("order_date").isin(affected_dates))
            if _has_date_partitions(spark, root)
            else history_df
        )
        merged_df = conform_to_schema(
            history.upsert_changes(affected_df, changes_df), schemas.ORDER_ITEMS
        )
        # Add a marker row with a null id for each matched partition, since the upsert may leave it empty.
        partition_markers_df = matched_df.select("order_date").distinct()
        write_parquet(
            merged_df.unionByName(partition_markers_df, allowMissingColumns=True),
            _get_staging_path(spark, root),
        )
        _commit_staged_partitions(spark, root)
    return history.with_merge_action(
        zones.PREPARED_ORDERS.read(spark, root), changes_df
    )


def _has_date_partitions(spark: SparkSession, root: str) -> bool:
    table_path = zones.PREPARED_ORDERS.location(root)
    return (
        files.is_complete(spark, table_path)
        and files.count_matching(spark, table_path, "order_date=*") > 0
    )


def _get_staging_path(spark: SparkSession, root: str) -> str:
    staging_root = files.join(root, PENDING_DAYS)
    return get_batch_path(
        staging_root, files.count_matching(spark, staging_root, "*.applied")
    )


def _commit_staged_partitions(spark: SparkSession, root: str) -> None:
    staging_path = _get_staging_path(spark, root)
    table_path = zones.PREPARED_ORDERS.location(root)
    if not files.is_complete(spark, staging_path):
        return
    staged_df = spark.read.schema(schemas.ORDER_ITEMS).parquet(staging_path)
    empty_df = create_empty_df(spark, schemas.ORDER_ITEMS)
    write_days(
        staged_df.where(col("event_id").isNotNull()),
        table_path,
        keep_other_days=_has_date_partitions(spark, root),
    )
    for partition in (
        staged_df.groupBy("order_date")
        .agg(count("event_id").alias("lines"))
        .where("lines = 0")
        .collect()
    ):
        write_parquet(
            empty_df.drop("order_date"),
            files.join(table_path, f"order_date={partition.order_date}"),
        )
    files.make_folder(spark, f"{staging_path}.applied")


def merge_price_lists(
    existing_df: DataFrame, incoming_df: DataFrame, root: str
) -> DataFrame:
    """Upsert incoming prices into the existing ones, write the result under ``root`` and return it."""
    action_counts = {
        action: count_if(col("merge_action") == action)
        for action in ("inserted", "updated", "unchanged")
    }
    merged_df, metrics = observe_metrics(
        pricing.merge_prices(existing_df, incoming_df), **action_counts
    )
    stored_df = write_parquet(merged_df, files.join(root, MERGED_PRICES))
    log.info("prices merged: %s", metrics.get)
    return stored_df


def reclassify_stations(
    history_df: DataFrame, rules: DataFrame, root: str
) -> DataFrame:
    """Write a copy of the history reclassified by ``rules`` under ``root``; return each line's old and new station."""
    reclassified_df = stations.apply_rules(
        history_df.withColumn("previous_station", col("kitchen_station")), rules
    )
    zones.PREPARED_ORDERS.write(reclassified_df, root)
    station_changed = col("kitchen_station") != col("previous_station")
    return reclassified_df.select(
        "event_id",
        "previous_station",
        "kitchen_station",
        "rule_id",
        station_changed.alias("changed"),
    )


def export_history_csv(history_df: DataFrame, root: str) -> DataFrame:
    """Export the history as CSV with a header under ``root``, then read it back and return it."""
    output_path = files.join(root, HISTORY_CSV)
    write_csv(conform_to_schema(history_df, schemas.ORDER_ITEMS), output_path)
    return read_csv(history_df.sparkSession, output_path, schemas.ORDER_ITEMS)
