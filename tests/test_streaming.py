"""Streaming jobs must produce the same result regardless of micro-batch boundaries and restarts."""

import json
import os
import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    NOON,
    assert_matches_sql,
    make_df,
    read_input_rows,
    line,
    settings,
    read_text_lines,
    collect_sorted_tuples,
    write_table,
)
from ticketrail import schemas
from ticketrail.errors import InvalidInputError
from ticketrail.plans import live_sql, transport, transport_sql
from ticketrail.plans.output import cast_totals_to_double
from ticketrail.sources import batches, files
from ticketrail.sources.archive import read_archive
from ticketrail.sources.buckets import RangeBuckets
from ticketrail.sources.catalog import TABLE_SCHEMAS, load
from ticketrail.sources.tables import read_table_stream
from ticketrail.streaming.alerts import OverloadAlerts
from ticketrail.streaming.archiver import Archiver
from ticketrail.streaming.job import STATE_STORE_CONF
from ticketrail.streaming.lines import PreparedLines
from ticketrail.streaming.records import IngestCounters, LateEvents, UniqueEvents
from ticketrail.streaming.sessions import RushSessions
from ticketrail.streaming.totals import (
    KitchenWorkload,
    LoadAgainstHistory,
    OrderCompletion,
    PopularItems,
)
from ticketrail.streaming.windows import CountWindows, LiveServingView, TimeWindows

# The sketch's counts are exact when there are fewer distinct items than counters.
POPULAR_ITEMS = """
    SELECT kitchen_station, item_name, (sum(count(*)) OVER (PARTITION BY kitchen_station))::BIGINT AS station_lines,
        count(*) AS approx_lines
    FROM (SELECT DISTINCT * FROM order_events) WHERE item_name IS NOT NULL
    GROUP BY kitchen_station, item_name QUALIFY approx_lines >= 0.0075 * station_lines"""


class LandingZone:
    """A streaming source directory where each file becomes one micro-batch."""

    def __init__(self, spark, tmp_path: Path, table: str = "order_events"):
        self.spark = spark
        self.folder = tmp_path / "landing"
        self.schema = TABLE_SCHEMAS[table]
        self.files = 0

    def land(self, *micro_batches: list[dict]):
        """Write one file per micro-batch and return a stream over the whole directory."""
        for rows in micro_batches:
            self.files += 1
            staging_path = self.folder / "_arriving"
            write_table(staging_path, rows, self.schema)
            os.utime(staging_path, (staging_path.stat().st_mtime + self.files,) * 2)
            staging_path.rename(self.folder / f"{self.files}.parquet")
        return read_table_stream(
            self.spark, str(self.folder), self.schema, "the stream", batch_bytes=1
        )


def crash_before_commit(job, stream) -> None:
    """Fail a micro-batch after its output is written but before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("crash staged by the test")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="crash staged"):
        job.catch_up(stream)


def make_line_at_minute(event_id: int, minutes: float, **overrides) -> dict:
    return line(event_id, event_time=NOON + timedelta(minutes=minutes), **overrides)


def record(sequence_number: int, payload: bytes) -> dict:
    return dict(
        zip(
            TABLE_SCHEMAS["stream_records"].names,
            (sequence_number, "shard-0", "north", NOON, payload),
        )
    )


def event_record(sequence_number: int, event_id: int, quantity: int = 1) -> dict:
    event = {
        "event_id": event_id,
        "event_time": "2024-05-07 12:00:00",
        "quantity": quantity,
    }
    return record(sequence_number, json.dumps(event).encode())


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("job_type", "options", "sql"),
    [
        (CountWindows, {}, live_sql.STREAM_COUNT_WINDOWS),
        (TimeWindows, {}, live_sql.STREAM_TUMBLING_WINDOWS),
        (TimeWindows, {"slide_seconds": 5}, live_sql.STREAM_SLIDING_WINDOWS),
        (LiveServingView, {"history": "order_items"}, live_sql.STREAM_SERVING_VIEW),
        (KitchenWorkload, {}, live_sql.STREAM_KITCHEN_WORKLOAD),
        (OverloadAlerts, {}, live_sql.STREAM_OVERLOAD_ALERTS),
        (
            LoadAgainstHistory,
            {"history": "order_items"},
            live_sql.STREAM_LOAD_AGAINST_HISTORY,
        ),
        (RushSessions, {}, live_sql.STREAM_RUSH_SESSIONS),
        (OrderCompletion, {}, live_sql.STREAM_ORDER_COMPLETION),
        (PopularItems, {}, POPULAR_ITEMS),
        (PreparedLines, {"price_lists": "price_lists"}, live_sql.STREAM_PREPARE_LINES),
        (IngestCounters, {}, transport_sql.INGEST_COUNTERS),
        (UniqueEvents, {}, transport_sql.STREAM_UNIQUE_EVENTS),
        (LateEvents, {}, transport_sql.STREAM_LATE_EVENTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_is_unaffected_by_batching_crash_and_compaction(
    spark, awkward_dir, tiny_slices, tmp_path_factory, job_type, options, sql
):
    tmp_path = tmp_path_factory.mktemp("stream")

    def make_job():
        tables = {
            name: load(spark, awkward_dir, value)
            for name, value in options.items()
            if value in TABLE_SCHEMAS
        }
        return job_type(spark, str(tmp_path / "job"), **(options | tables))

    rows = read_input_rows(awkward_dir, job_type.source_table)
    landing = LandingZone(spark, tmp_path, job_type.source_table)
    make_job().catch_up(landing.land(rows[:60], rows[60:250]))
    crash_before_commit(make_job(), landing.land(rows[250:-10]))
    make_job().compact()
    assert_matches_sql(
        cast_totals_to_double(make_job().catch_up(landing.land(rows[-10:]))),
        awkward_dir,
        sql,
    )


def test_archiver_recovers_from_crash_and_writes_nothing_when_idle(
    spark, awkward_dir, tmp_path, root
):
    rows = read_input_rows(awkward_dir, "stream_records")
    landing = LandingZone(spark, tmp_path, "stream_records")
    archiver = Archiver(spark, root)
    archiver.catch_up(landing.land(rows[:300]))
    assert archiver.transfer.records == 300
    crash_before_commit(Archiver(spark, root), landing.land(rows[300:700]))
    archived_rows = collect_sorted_tuples(archiver.catch_up(landing.land(rows[700:])))
    assert archived_rows == collect_sorted_tuples(
        transport.archive_stream(spark, awkward_dir)
    )

    raw_dir = Path(root, "raw")
    assert all(
        re.fullmatch(r"ingest_run=\d{8}_\d{6}", run_dir.name)
        for run_dir in raw_dir.iterdir()
    )
    lines = read_text_lines(raw_dir)
    assert [json.loads(text) for text in lines] == [
        {"raw_data": content} if is_wrapped else json.loads(content)
        for _, is_wrapped, content in archived_rows
    ]
    assert [
        text for *_, text in collect_sorted_tuples(read_archive(spark, root))
    ] == lines

    paths_before = sorted(raw_dir.rglob("*"))
    archiver.catch_up(landing.land())
    archiver.catch_up(landing.land([]))
    assert sorted(raw_dir.rglob("*")) == paths_before and archiver.transfer.records == 0


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_sequence_numbers_match_archived_lines_across_files_and_splits(
    spark, tmp_path, root, compression
):
    contents = [(i // 2, "0" if i % 3 == 0 else str(7**i)) for i in range(300)]
    rows = [
        record(sequence_number, content.encode())
        for sequence_number, content in contents
    ]
    stream = LandingZone(spark, tmp_path, "stream_records").land(
        rows[:250][::-1], rows[250:]
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxRecordsPerFile": "20",
            "spark.sql.files.maxPartitionBytes": "1000",
        },
    ):
        archived_df = Archiver(spark, root, compression).catch_up(stream)
        assert collect_sorted_tuples(
            archived_df, "sequence_number", "content"
        ) == sorted(contents)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "numbers",
    [
        [5],
        [None, None],
        [7] * 12,
        [None, -(2**63), -1, 3, 3, 2**53, 2**53 + 1, 2**63 - 2, 2**63 - 1, 2**63 - 1],
    ],
)
def test_null_duplicate_and_extreme_sequence_numbers_are_archived_in_order(
    spark, tmp_path_factory, numbers
):
    tmp_path = tmp_path_factory.mktemp("archive")
    contents = [
        (sequence_number, str(100 + i)) for i, sequence_number in enumerate(numbers)
    ]
    rows = [
        record(sequence_number, content.encode())
        for sequence_number, content in reversed(contents)
    ]
    archived_df = Archiver(spark, str(tmp_path / "job")).catch_up(
        LandingZone(spark, tmp_path, "stream_records").land(rows)
    )
    assert collect_sorted_tuples(archived_df, "sequence_number", "content") == contents
    assert read_text_lines(tmp_path / "job" / "raw") == [
        content for _, content in contents
    ]


def test_count_windows_start_at_first_id_and_persist_partial_windows(
    spark, tmp_path, root
):
    job = CountWindows(spark, root, size=3, first_id=11, threshold=3)
    landing = LandingZone(spark, tmp_path)
    columns = ["window_number", "order_count", "overload_alert"]
    assert collect_sorted_tuples(
        job.catch_up(landing.land([line(13), line(14)])), *columns
    ) == [(1, 1, "NO"), (2, 1, "NO")]
    stream = landing.land([line(11), line(13), line(12)])
    assert collect_sorted_tuples(job.catch_up(stream), *columns) == [
        (1, 3, "YES"),
        (2, 1, "NO"),
    ]
    with pytest.raises(
        InvalidInputError, match="holds the state of CountWindows,size=3"
    ):
        CountWindows(spark, root, size=4).start(stream)


def test_count_windows_evict_events_when_full_and_deduplicate_by_id(
    spark, tmp_path, root
):
    batches = (
        [line(1, quantity=2), line(1, quantity=9), line(3)],
        [line(2), line(3, quantity=0)],
        [line(2, quantity=9)],
    )
    job = CountWindows(spark, root, size=2)
    windows_df = job.catch_up(LandingZone(spark, tmp_path).land(*batches))
    assert collect_sorted_tuples(
        windows_df, "window_number", "order_count", "total_quantity"
    ) == [(1, 2, 3), (2, 1, 1)]
    assert dict(
        job.contents.read().select("window_number", "events.event_id").collect()
    ) == {1: None, 2: [3]}


def test_serving_view_snapshot_remains_readable_after_next_batch(spark, tmp_path, root):
    job = LiveServingView(spark, root, make_df(spark, [line(1)]))
    landing = LandingZone(spark, tmp_path)
    snapshot_df = job.catch_up(landing.land([line(2)]))
    assert collect_sorted_tuples(
        job.catch_up(landing.land([line(3)])), "recent_order_count"
    ) == [(2,)]
    assert collect_sorted_tuples(snapshot_df, "recent_order_count") == [(1,)]


def test_bucket_pruning_bounds_files_listed_and_read_per_batch(
    spark, root, monkeypatch
):
    table = batches.AppendTable(
        spark, root, schemas.build_schema(pane=schemas.LONG), RangeBuckets("pane", 10)
    )
    for batch_id in range(300):
        write_table(
            Path(root, f"batch={batch_id}", "part-0.parquet"),
            [{"pane": -1 - batch_id}],
            table.schema,
        )
        Path(
            root, "_buckets", str(4095 - batch_id // 10), "0", f"batch={batch_id}"
        ).mkdir(parents=True)
    listings, original_matching = [], files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listings.append(paths := original_matching(*args)) or paths,
    )
    monkeypatch.setattr(batches, "MAX_MARKS", 3)
    for step in range(8):
        new_df = table.write(
            spark.range(step, step + 11, 10, 1).toDF("pane"), 300 + step
        )
        prior_df = table.around(
            new_df if step % 4 == 3 else new_df.where("pane < 10"),
            before=300 + step,
            margin=step,
        )
        expected_panes = [
            *range(step),
            *[
                pane
                for pane in range(10, 10 + step)
                if step % 4 == 3 or pane <= 2 * step
            ],
        ]
        assert collect_sorted_tuples(prior_df) == [(pane,) for pane in expected_panes]
        assert len(prior_df.inputFiles()) <= 4
    assert max(map(len, listings)) <= 4


def test_order_status_is_unknown_when_total_products_is_null(spark, tmp_path, root):
    orders_df = OrderCompletion(spark, root).catch_up(
        LandingZone(spark, tmp_path).land([line(1, total_products=None)])
    )
    assert collect_sorted_tuples(orders_df, "order_status") == [("unknown",)]


def test_table_replay_preserves_sequence_order_across_restart(
    spark, awkward_dir, tmp_path, root
):
    rows = read_input_rows(awkward_dir, "stream_records")
    landing = LandingZone(spark, tmp_path, "stream_records")
    landing.land(rows[1::2], rows[::2])
    records_df = spark.read.parquet(str(landing.folder))
    failing_job = LateEvents(spark, root)
    failing_job.store = lambda df, batch_id: LateEvents.store(
        failing_job, df, batch_id
    ) or 1 / (1 - batch_id)
    with pytest.raises(ZeroDivisionError):
        failing_job.replay(records_df, batch_records=len(rows) // 4)
    late_df = LateEvents(spark, root).replay(records_df, batch_records=len(rows) // 2)
    assert_matches_sql(late_df, awkward_dir, transport_sql.STREAM_LATE_EVENTS)
    with pytest.raises(InvalidInputError, match="no longer those"):
        LateEvents(spark, root).replay(records_df.limit(5))


@pytest.mark.concurrent
@pytest.mark.parametrize(("duration", "slide"), [(60, 5), (50, 15), (60, 60)])
def test_batch_rewrites_only_affected_time_windows_even_with_nulls(
    spark, tmp_path_factory, duration, slide
):
    def make_line(event_id, seconds, **overrides):
        return line(event_id, event_time=NOON + timedelta(seconds=seconds), **overrides)

    def get_window_starts(seconds):
        return {
            NOON + timedelta(seconds=start)
            for start in range(-60, 300, slide)
            if 0 <= seconds - start < duration
        }

    null_time_row = line(9) | {"event_time": None}
    null_names_row = make_line(3, 85, item_name=None, kitchen_station=None)
    batches = (
        [make_line(1, 0), make_line(2, 45), make_line(2, 45), null_time_row],
        [],
        [make_line(1, 0), null_names_row, make_line(None, 200)],
    )
    tmp_path = tmp_path_factory.mktemp("windows")
    job = TimeWindows(spark, str(tmp_path / "job"), duration, slide)
    windows_df = job.catch_up(LandingZone(spark, tmp_path).land(*batches))

    non_null_counts = Counter(
        start for seconds in (0, 45, 200) for start in get_window_starts(seconds)
    )
    line_counts = non_null_counts + Counter(get_window_starts(85))
    expected = [
        (start, line_counts[start], non_null_counts[start], non_null_counts[start])
        for start in sorted(line_counts)
    ]
    assert (
        collect_sorted_tuples(
            windows_df,
            "window_start",
            "order_count",
            "top_station_count",
            "top_item_count",
        )
        == expected
    )
    assert [
        start for start, *_ in collect_sorted_tuples(job.windows.last_batch())
    ] == sorted(get_window_starts(85) | get_window_starts(200))


def test_watermark_drops_late_events_and_evicts_old_ids(spark, tmp_path, root):
    job = TimeWindows(
        spark, root, duration_seconds=90, slide_seconds=60, lateness_seconds=600
    )
    batches = (
        [make_line_at_minute(1, 0.25), make_line_at_minute(2, 60.75)],
        [make_line_at_minute(2, 60.75)],
        [make_line_at_minute(3, 0), make_line_at_minute(4, 55.5)],
    )
    query = job.start(LandingZone(spark, tmp_path).land(*batches))
    query.awaitTermination()
    window_counts = [
        (start - NOON, count)
        for start, count in collect_sorted_tuples(
            job.result(), "window_start", "order_count"
        )
    ]
    assert window_counts == [
        (timedelta(minutes=minutes), 1) for minutes in (-1, 0, 55, 60)
    ]
    [state] = query.lastProgress.stateOperators
    assert state.numRowsTotal == 2 and "rocksdbGetCount" in state.customMetrics
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_watermark_evicts_closed_hourly_windows_from_state(
    spark, empty_dir, tmp_path, root
):
    job = LoadAgainstHistory(
        spark, root, load(spark, empty_dir, "order_items"), lateness_seconds=600
    )
    query = job.start(
        LandingZone(spark, tmp_path).land(
            [
                make_line_at_minute(1, 0),
                make_line_at_minute(2, 5),
                make_line_at_minute(3, 200),
            ]
        )
    )
    query.awaitTermination()
    assert collect_sorted_tuples(job.result(), "hour_start", "order_count") == [
        (NOON, 2),
        (NOON + timedelta(hours=3), 1),
    ]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]


def test_late_event_merges_two_stored_sessions(spark, tmp_path, root):
    job = RushSessions(spark, root)
    landing = LandingZone(spark, tmp_path)
    order = {"original_order_id": "7"}
    assert (
        job.catch_up(
            landing.land(
                [
                    make_line_at_minute(1, 0, **order),
                    make_line_at_minute(2, 30, **order),
                    make_line_at_minute(3, 45.01),
                ]
            )
        ).count()
        == 3
    )
    sessions_df = job.catch_up(
        landing.land([make_line_at_minute(4, 15)], [make_line_at_minute(4, 15)])
    )
    assert collect_sorted_tuples(
        sessions_df, "session_end", "order_count", "unique_orders"
    ) == [
        (NOON + timedelta(minutes=30), 3, 2),
        (NOON + timedelta(minutes=45.01), 1, 1),
    ]


def test_alert_is_raised_once_and_later_events_update_its_metrics(
    spark, tmp_path, root
):
    job = OverloadAlerts(spark, root, threshold=3)
    landing = LandingZone(spark, tmp_path)
    assert job.catch_up(
        landing.land([make_line_at_minute(1, 5), make_line_at_minute(2, 6)])
    ).isEmpty()
    crash_before_commit(
        OverloadAlerts(spark, root, threshold=3),
        landing.land([make_line_at_minute(3, 7)]),
    )
    alerts_df = job.catch_up(
        landing.land([make_line_at_minute(4, 1), make_line_at_minute(3, 7)])
    )
    assert collect_sorted_tuples(job.raised.read(), "order_count", "reached_at") == [
        (3, NOON + timedelta(minutes=7))
    ]
    assert collect_sorted_tuples(alerts_df, "order_count", "reached_at") == [
        (4, NOON + timedelta(minutes=6))
    ]


def test_deduplication_keeps_lowest_sequence_number_even_if_it_arrives_last(
    spark, tmp_path, root
):
    job = UniqueEvents(spark, root)
    landing = LandingZone(spark, tmp_path, "stream_records")
    stream = landing.land(
        [event_record(5, 1), record(6, b"\xff")],
        [event_record(9, 1, 9)],
        [event_record(2, 1, 2)],
    )
    assert collect_sorted_tuples(
        job.catch_up(stream), "event_id", "quantity", "sequence_number"
    ) == [(1, 2, 2)]
    assert collect_sorted_tuples(
        job.quarantine.read(), "sequence_number", "payload", "status"
    ) == [(6, b"\xff", "malformed")]


def test_late_events_job_fails_on_out_of_order_shard(spark, tmp_path, root):
    stream = LandingZone(spark, tmp_path, "stream_records").land(
        [event_record(5, 1)], [event_record(4, 2)]
    )
    with pytest.raises(
        StreamingQueryException, match="delivered record 4 after record 5"
    ):
        LateEvents(spark, root).catch_up(stream)


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path, root):
    job = KitchenWorkload(spark, root)
    landing = LandingZone(spark, tmp_path)
    query = job.start(landing.land([line(1)]), every="100 milliseconds")
    try:
        query.processAllAvailable()
        landing.land([line(1), line(2)])
        query.processAllAvailable()
        assert collect_sorted_tuples(job.result(), "order_count") == [(2,)]
    finally:
        query.stop()
