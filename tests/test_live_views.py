"""Tests for live layers, order queues, window corrections and source inspection against pure-Python references."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.helpers import (
    NOON,
    assert_same_rows,
    make_df,
    read_input_rows,
    parametrize_tables,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.test_streaming import LandingZone, crash_before_commit, record
from ticketrail.plans import live, transport
from ticketrail.plans.output import cast_totals_to_double
from ticketrail.schemas import STREAM_RECORDS
from ticketrail.streaming.corrections import WindowCorrections
from ticketrail.streaming.layers import LiveLayers
from ticketrail.streaming.queues import OrderQueues
from ticketrail.streaming.records import SourceInspection


def group_rows(rows, key_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def event_records(spark, data_dir) -> list[dict]:
    return collect_dicts(
        transport.decode_stream_records(spark, data_dir)
        .where("status = 'event'")
        .sort("sequence_number")
    )


def totals(events) -> list:
    return [
        len(events),
        *(
            sum(event[name] or 0 for event in events)
            for name in ("quantity", "order_item_value")
        ),
    ]


def stations_of(events) -> Counter:
    return Counter(
        event["kitchen_station"]
        for event in events
        if event["kitchen_station"] is not None
    )


def expected_layers(spark, data_dir):
    events = [
        group[0]
        for _, group in sorted(
            group_rows(
                event_records(spark, data_dir), lambda row: row["event_id"]
            ).items()
        )
    ]
    windows = list(
        group_rows(events, lambda event: (event["event_id"] - 1) // 50).values()
    )
    windows_by_top_station = group_rows(
        filter(stations_of, windows[-10:]),
        lambda window: stations_of(window).most_common(1)[0][0],
    )
    recent_counts = Counter(
        {
            station: sum(stations_of(window)[station] for window in group)
            for station, group in windows_by_top_station.items()
        }
    )
    for station, station_events in group_rows(
        events, lambda event: event["kitchen_station"]
    ).items():
        alert_count = sum(stations_of(window)[station] >= 40 for window in windows)
        load_ratio = recent_counts[station] / max([*recent_counts.values(), 1])
        status = (
            "Overloaded"
            if load_ratio >= 0.6
            else "Busy" if load_ratio >= 0.3 else "Normal"
        )
        recent_metrics = (
            recent_counts[station],
            sum(totals(window)[2] for window in windows_by_top_station[station]),
            len(windows_by_top_station[station]),
        )
        yield station, *totals(station_events), alert_count, *recent_metrics, round(
            100 * recent_counts[station] / max(recent_counts.total(), 1), 2
        ), status


def expected_corrections(spark, data_dir):
    windows = defaultdict(lambda: ([], []))
    seen_ids = set()
    max_event_time = None
    close_after = timedelta(minutes=11)
    for event in event_records(spark, data_dir):
        window_start = event["event_time"].replace(second=0)
        max_event_time = max(max_event_time or event["event_time"], event["event_time"])
        if event["event_id"] not in seen_ids:
            seen_ids.add(event["event_id"])
            windows[window_start][max_event_time - window_start >= close_after].append(
                event
            )
    for window_start, (on_time, late) in windows.items():
        alerts = [
            "YES" if max([*stations_of(events).values(), 0]) >= 40 else "NO"
            for events in (on_time, on_time + late)
        ]
        yield window_start, max_event_time - window_start >= close_after, *totals(
            on_time
        ), alerts[0], *totals(late), alerts[1]


def expected_queues(spark, data_dir):
    events = {
        event["event_id"]: event for event in read_input_rows(data_dir, "order_events")
    }.values()
    for station_key, station_events in group_rows(
        events, lambda event: (event["restaurant_id"], event["kitchen_station"])
    ).items():
        intervals, window_counts, finish_time = [], Counter(), None
        for event in sorted(
            station_events,
            key=lambda event: (
                event["event_time"].replace(microsecond=0),
                event["event_id"],
            ),
        ):
            event_time = event["event_time"].replace(microsecond=0)
            finish_time = max(finish_time or event_time, event_time) + timedelta(
                minutes=max(event["quantity"], 0)
            )
            intervals.append((event["event_time"], finish_time))
            window_counts[
                event_time.replace(minute=event_time.minute // 15 * 15, second=0)
                + timedelta(minutes=15)
            ] += 1
        for window_end, count in window_counts.items():
            pending = [
                (event_time, finish_time)
                for event_time, finish_time in intervals
                if event_time < window_end < finish_time
            ]
            backlog_seconds = max(
                [
                    (finish_time - window_end) // timedelta(seconds=1)
                    for _, finish_time in pending
                ],
                default=0,
            )
            yield *station_key, window_end, count, len(pending), backlog_seconds, min(
                pending, default=[None]
            )[0]


def expected_inspection(spark, data_dir):
    records = sorted(
        read_input_rows(data_dir, "stream_records"),
        key=lambda record: record["sequence_number"],
    )
    shard_counts = Counter(record["shard_id"] for record in records)
    for key, group in group_rows(
        records, lambda record: (record["shard_id"], record["partition_key"])
    ).items():
        peak_per_second = max(
            Counter(
                record["arrival_time"].replace(microsecond=0) for record in group
            ).values()
        )
        boundary_fields = (
            group[0]["sequence_number"],
            group[-1]["sequence_number"],
            group[-1]["payload"].decode(errors="replace"),
        )
        yield *key, len(group), len(group) / shard_counts[
            key[0]
        ], peak_per_second, *boundary_fields


def assert_rows(result_df, expected):
    double_columns = {name for name, dtype in result_df.dtypes if dtype == "double"}
    expected_dicts = (
        dict(zip(result_df.columns, row, strict=True)) for row in expected
    )
    assert_same_rows(
        result_df,
        [
            row | {name: float(row[name]) for name in double_columns}
            for row in expected_dicts
        ],
    )


CASES = {
    LiveLayers: (live.stream_all_layers, expected_layers),
    WindowCorrections: (live.stream_window_corrections, expected_corrections),
    OrderQueues: (live.stream_order_queues, expected_queues),
    SourceInspection: (transport.inspect_stream_source, expected_inspection),
}


@parametrize_tables("awkward", "sample", "empty")
@pytest.mark.parametrize("job_type", CASES)
def test_single_run_matches_reference(spark, folders, tables, job_type):
    query, reference_fn = CASES[job_type]
    assert_rows(query(spark, folders[tables]), reference_fn(spark, folders[tables]))


@pytest.mark.concurrent
@pytest.mark.parametrize("job_type", CASES)
def test_incremental_runs_match_reference_after_crash_recovery(
    spark, sample_dir, tmp_path_factory, job_type
):
    tmp_path = tmp_path_factory.mktemp("live")
    root = str(tmp_path / "job")
    landing_zone = LandingZone(spark, tmp_path, job_type.source_table)
    rows = read_input_rows(sample_dir, job_type.source_table)
    ordered_batches = [rows[:1500], rows[1500:3000], rows[3000:]]
    first, second, third = (
        ordered_batches
        if job_type is WindowCorrections
        else [rows[1::2], rows[3000::2], rows[:3000:2]]
    )
    job_type(spark, root).catch_up(landing_zone.land(first))
    crash_before_commit(job_type(spark, root), landing_zone.land(second))
    result_df = job_type(spark, root).catch_up(landing_zone.land(third))
    assert_rows(cast_totals_to_double(result_df), CASES[job_type][1](spark, sample_dir))


def test_replay_tracks_progress_and_watermark_with_invalid_and_duplicate_records(
    spark, root
):
    def make_event(sequence_number, event_id, minutes):
        document = {
            "event_id": event_id,
            "event_time": str(NOON + timedelta(minutes=minutes)),
        }
        return record(sequence_number, json.dumps(document).encode())

    # The malformed payloads are synthetic.
    invalid_records = [record(1, b"{"), record(1, None), make_event(None, 9, 90)]
    later_records = [
        make_event(2, 1, 0),
        make_event(3, 1, 11),
        record(4, b""),
        record(5, b"7"),
        make_event(6, 2, 0),
        make_event(6, 2, 0),
    ]
    job = WindowCorrections(spark, root)
    assert job.replay(make_df(spark, invalid_records, STREAM_RECORDS)).isEmpty()
    windows_df = job.replay(
        make_df(spark, invalid_records + later_records, STREAM_RECORDS), batch_records=2
    )
    assert collect_sorted_tuples(
        windows_df, "window_start", "closed", "order_count", "late_count"
    ) == [(NOON, True, 1, 1)]
    assert collect_sorted_tuples(
        job.closed_windows.read(), "window_start", "order_count"
    ) == [(NOON, 1)]
    assert collect_sorted_tuples(job.late_events.read(), "event_id") == [(2,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{root}/replayed"), "reached", "records"
    ) == [(1, 2), (3, 4), (5, 6), (6, 8)]
