"""Job entry points that take paths and settings. Each is exposed as a CLI subcommand.

``source`` is always the input location and ``output`` the root output directory. Any DataFrame that a
command returns is displayed to the user.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.errors import InvalidInputError
from ticketrail.jobs import archive as archive_jobs
from ticketrail.jobs import daily_workload, layers, maintenance, transfers
from ticketrail.jobs import publish_zones as zone_jobs
from ticketrail.jobs.prepare import prepare_orders
from ticketrail.jobs.publish_events import (
    ConnectorSink,
    FolderSink,
    export_first_events,
    publish_events,
)
from ticketrail.operators import events, reports, serving, windows
from ticketrail.operators.exports import read_price_lists
from ticketrail.operators.ranking import get_earliest_lines
from ticketrail.plans.directory import QUERIES
from ticketrail.sources import files, zones
from ticketrail.sources.archive import read_archive
from ticketrail.sources.brokers import read_broker, read_broker_stream
from ticketrail.sources.catalog import MAX_BATCH_BYTES, TABLE_SCHEMAS
from ticketrail.sources.exports import read_exports, read_manifest
from ticketrail.sources.scratch import checkpoint, scratch_folder
from ticketrail.sources.tables import read_table, read_table_stream, write_parquet
from ticketrail.streaming.archiver import Archiver
from ticketrail.streaming.records import SourceInspection

Options = dict[str, str]


def open_table(
    spark: SparkSession, path: str, table_name: str = "order_items"
) -> DataFrame:
    """Read Parquet, or CSV with a header row, using the schema of the named input table."""
    return read_table(spark, path, TABLE_SCHEMAS[table_name], f"table {table_name}")


def open_stream(
    spark: SparkSession,
    table_name: str,
    source: str | None,
    connector: str | None,
    option: Options | None,
) -> DataFrame:
    """Open a job's input stream from a broker, a ``publish`` output directory or a landing directory.

    The first two provide raw records, which are parsed if the job expects typed events.
    """
    _require_exactly_one(source=source, connector=connector)
    if connector:
        records_df = read_broker_stream(spark, connector, option or {})
    elif files.is_folder(spark, FolderSink(source).location):
        records_df = FolderSink(source).subscribe(spark, MAX_BATCH_BYTES)
    else:
        return read_table_stream(
            spark,
            source,
            TABLE_SCHEMAS[table_name],
            f"table {table_name}",
            MAX_BATCH_BYTES,
        )
    if table_name not in ("stream_records", "order_events"):
        raise InvalidInputError(f"this job reads {table_name}, not published events")
    return (
        records_df
        if table_name == "stream_records"
        else events.parse_event_records(records_df)
    )


def open_records(
    spark: SparkSession,
    source: str | None,
    connector: str | None = None,
    option: Options | None = None,
) -> DataFrame:
    """Batch-read the raw records currently in a broker, a ``publish`` output directory or a stored table."""
    _require_exactly_one(source=source, connector=connector)
    if connector:
        return read_broker(spark, connector, option or {})
    sink = FolderSink(source)
    return (
        sink.records(spark)
        if files.is_folder(spark, sink.location)
        else open_table(spark, source, "stream_records")
    )


def _open_exports(
    spark: SparkSession, source: str | None, manifest: str | None
) -> DataFrame:
    _require_exactly_one(source=source, manifest=manifest)
    return read_manifest(spark, manifest) if manifest else read_exports(spark, source)


def _require_exactly_one(**alternatives: str | None) -> None:
    if sum(map(bool, alternatives.values())) != 1:
        raise InvalidInputError(f"give either a {' or a '.join(alternatives)}")


def prepare(
    spark: SparkSession,
    output: str,
    source: str | None = None,
    manifest: str | None = None,
    strict: bool = False,
    one_price_per_item: bool = False,
) -> DataFrame:
    """Build the prepared order history from the raw order and price CSV files in a directory or manifest."""
    orders_df = prepare_orders(
        _open_exports(spark, source, manifest), output, strict, one_price_per_item
    ).orders
    return reports.value_frequencies(orders_df)


def batch(
    spark: SparkSession, source: str, output: str, top_items: int = reports.TOP_ITEMS
) -> DataFrame:
    """Compute and write the five batch reports for the full order history."""
    return reports.stack_reports(
        layers.run_batch_layer(open_table(spark, source), output, top_items)
    )


def speed(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = windows.RECENT_LINES,
    window: int = windows.WINDOW_SIZE,
    threshold: int = windows.OVERLOAD_THRESHOLD,
) -> DataFrame:
    """Aggregate the latest order lines into windows, with overload alerts."""
    layers.run_speed_layer(open_table(spark, source), output, limit, window, threshold)
    return zones.SPEED_VIEW.read(spark, output)


def serve(
    spark: SparkSession,
    output: str,
    workload: str | None = None,
    speed_view: str | None = None,
    busy: float = serving.BUSY_SHARE,
    overloaded: float = serving.OVERLOADED_SHARE,
) -> DataFrame:
    """Compute each station's status from the stored station workload and speed view."""
    return layers.run_serving_layer(
        spark, output, workload, speed_view, busy, overloaded
    )


def run_all(
    spark: SparkSession,
    output: str,
    source: str | None = None,
    manifest: str | None = None,
    strict: bool = False,
    one_price_per_item: bool = False,
) -> DataFrame:
    """Run the full pipeline: prepare, batch, speed and serve."""
    return layers.run_all_layers(
        _open_exports(spark, source, manifest), output, strict, one_price_per_item
    )


def publish_zones(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Copy completed tables from the source root into the zones of an existing output root."""
    return zone_jobs.publish_zones(
        spark, zone_jobs.read_result_tables(spark, source), output
    )


def publish(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int | None = None,
    connector: str | None = None,
    option: Options | None = None,
    jsonl: bool = False,
    echo: int = 0,
) -> None:
    """Publish the order history, or its earliest lines, as JSON events to a directory or through a connector."""
    lines_df = read_table(
        spark,
        source,
        TABLE_SCHEMAS["order_items"],
        "table order_items",
        allow_absent_columns=True,
    )
    if limit is not None:
        lines_df = checkpoint(get_earliest_lines(events.to_events(lines_df), limit))
    sink = (
        ConnectorSink(connector, option or {}, output)
        if connector
        else FolderSink(output)
    )
    transfers.record_transfer(
        spark, publish_events(lines_df, sink, output if jsonl else None, echo), output
    )


def preview(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = events.PREVIEW_EVENTS,
    echo: bool = False,
) -> None:
    """Write the earliest events in the order history to a single JSONL file."""
    export_first_events(open_table(spark, source), output, limit, echo)


def archive(
    spark: SparkSession,
    output: str,
    source: str | None = None,
    connector: str | None = None,
    option: Options | None = None,
    every: str | None = None,
    compression: str | None = None,
) -> None:
    """Ingest new stream records into the raw JSONL archive."""
    archiver = Archiver(spark, output, compression)
    archiver.start(
        open_stream(spark, archiver.source_table, source, connector, option), every
    ).awaitTermination()
    if archiver.transfer.records:
        transfers.record_transfer(spark, archiver.transfer, output)


def peek(
    spark: SparkSession,
    source: str | None = None,
    connector: str | None = None,
    option: Options | None = None,
    max_records: int = events.PEEK_RECORDS,
) -> DataFrame:
    """Show the oldest records of every shard without consuming them."""
    return events.peek_shards(
        open_records(spark, source, connector, option), max_records
    )


def inspect(
    spark: SparkSession,
    source: str | None = None,
    connector: str | None = None,
    option: Options | None = None,
) -> DataFrame:
    """Show the record count, peak traffic and latest message per shard and key, without consuming records."""
    job = SourceInspection(spark, scratch_folder(spark, "inspection"))
    key_stats_df = job.catch_up(
        open_stream(spark, job.source_table, source, connector, option)
    )
    return key_stats_df.orderBy("record_count", ascending=False)


def rates(spark: SparkSession, source: str) -> DataFrame:
    """Show the duration and throughput of the publish and archive runs recorded under a root directory."""
    return transfers.transfer_rates(spark, source).orderBy("run", ascending=False)


def compact_archive(spark: SparkSession, source: str, output: str) -> None:
    """Compact the raw archive into a typed, deduplicated event table."""
    archive_jobs.compact_archive(read_archive(spark, source), output)


def serve_archive(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Rebuild the batch, speed and serving layers from the raw archive alone."""
    return archive_jobs.serve_from_archive(read_archive(spark, source), output)


def append(
    spark: SparkSession,
    source: str,
    prices: str,
    output: str,
    history: str | None = None,
) -> None:
    """Append new orders from raw lines to the history table, optionally seeded from an existing history."""
    history_table = maintenance.get_or_create_history(
        spark, output, open_table(spark, history) if history else None
    )
    raw_df = open_table(spark, source, "raw_order_lines")
    prices_df = open_table(spark, prices, "price_lists")
    maintenance.append_new_orders(raw_df, prices_df, history_table)


def upsert(
    spark: SparkSession, source: str, output: str, history: str | None = None
) -> None:
    """Upsert a feed's events into the output's history in place, or into a copy of another history."""
    feed_df = open_table(spark, source, "order_events")
    target_path = zones.PREPARED_ORDERS.location(output)
    if history and files.qualify_path(spark, history) != files.qualify_path(
        spark, target_path
    ):
        maintenance.upsert_events(open_table(spark, history), feed_df, output)
    else:
        maintenance.upsert_in_place(feed_df, output)


def refresh_workload(
    spark: SparkSession, source: str, history: str, output: str
) -> None:
    """Refresh the stored daily workload with a feed's events."""
    feed_df = open_table(spark, source, "order_events")
    daily_workload.refresh_daily_workload(open_table(spark, history), feed_df, output)


def merge_prices(spark: SparkSession, source: str, prices: str, output: str) -> None:
    """Merge a directory of new price files with the stored price lists and write the result."""
    new_prices_df = read_price_lists(read_exports(spark, source))
    maintenance.merge_price_lists(
        open_table(spark, prices, "price_lists"), new_prices_df, output
    )


def reclassify(spark: SparkSession, source: str, rules: str, output: str) -> DataFrame:
    """Write a copy of the history with stations reassigned by custom keyword rules, and count the changed lines."""
    history_df = open_table(spark, source)
    rules_df = open_table(spark, rules, "station_rules")
    changed_df = maintenance.reclassify_stations(history_df, rules_df, output).where(
        "changed"
    )
    return (
        changed_df.groupBy("previous_station", "kitchen_station")
        .count()
        .orderBy("count", ascending=False)
    )


def export_csv(spark: SparkSession, source: str, output: str) -> None:
    """Export the order history as CSV with a header row."""
    maintenance.export_history_csv(open_table(spark, source), output)


def query(
    spark: SparkSession, name: str, source: str, output: str | None = None
) -> DataFrame:
    """Run a named query over a directory of input tables, and optionally write its result as Parquet."""
    if name not in QUERIES:
        raise InvalidInputError(
            f"there is no query {name}; choose from {', '.join(QUERIES)}"
        )
    result_df = QUERIES[name](spark, source)
    return write_parquet(result_df, files.join(output, name)) if output else result_df


COMMANDS = [
    prepare,
    batch,
    speed,
    serve,
    run_all,
    publish_zones,
    publish,
    preview,
    archive,
    peek,
    inspect,
    rates,
    compact_archive,
    serve_archive,
    append,
    upsert,
    refresh_workload,
    merge_prices,
    reclassify,
    export_csv,
    query,
]
