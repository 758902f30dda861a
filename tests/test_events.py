"""Tests for JSON event serialization, validated against Python's json module. Malformed payloads are synthetic."""

import gzip
import json
import os
import re
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import BinaryType, DateType, DecimalType, IntegerType

from tests.awkward_tables import event_document
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_input_rows,
    line,
    parametrize_tables,
    collect_dicts,
    read_text_lines,
    collect_sorted_tuples,
)
from ticketrail import schemas
from ticketrail.jobs.publish_events import (
    JSONL_COPY,
    PREVIEW,
    ConnectorSink,
    FolderSink,
    export_first_events,
    publish_events,
)
from ticketrail.operators import events, partitioning
from ticketrail.plans import transport
from ticketrail.plans.transport_sql import EVENT_ROUND_TRIP
from ticketrail.sources.brokers import to_stream_records
from ticketrail.sources.catalog import load
from ticketrail.streaming.archiver import Archiver

pytestmark = pytest.mark.usefixtures("tiny_slices")

NOT_JSON = object()


def parse_payload(payload: bytes):
    try:
        return json.loads(payload.decode(), parse_float=Decimal)
    except ValueError:
        return NOT_JSON


def expected_typed_value(value, data_type):
    if data_type == schemas.TEXT:
        return value if isinstance(value, str) else None
    if data_type in (schemas.TIMESTAMP, DateType()):
        python_type, pattern = (
            (date, "9999-99-99")
            if data_type == DateType()
            else (datetime, "9999-99-99 99:99:99")
        )
        try:
            return (
                python_type.fromisoformat(value)
                if re.sub("[0-9]", "9", value) == pattern
                else None
            )
        except (TypeError, ValueError):
            return None
    if isinstance(data_type, DecimalType):
        in_range = type(value) in (int, Decimal) and abs(value) < 10 ** (
            data_type.precision - 2
        ) - Decimal("0.005")
        return (
            Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if in_range
            else None
        )
    bound = 2**31 if data_type == IntegerType() else 2**63
    return value if type(value) is int and -bound <= value < bound else None


def expected_decoded_record(payload: bytes) -> dict:
    document = parse_payload(payload)
    fields = document if isinstance(document, dict) else {}
    event = {
        field.name: expected_typed_value(fields.get(field.name), field.dataType)
        for field in schemas.ORDER_EVENTS
    }
    if event["event_id"] is not None and event["event_time"] is not None:
        return event | {"status": "event", "raw_data": None}
    if document is NOT_JSON:
        return dict.fromkeys(event) | {
            "status": "malformed",
            "raw_data": payload.decode(errors="replace"),
        }
    return dict.fromkeys(event) | {"status": "other_json", "raw_data": None}


def read_sorted_history(data_dir: str) -> list[dict]:
    return sorted(
        read_input_rows(data_dir, "order_items"), key=lambda row: row["event_id"]
    )


def parse_ordered_fields(payload: str) -> list:
    assert "\n" not in payload and "\r" not in payload
    return list(json.loads(payload).items())


@parametrize_tables("awkward", "sample", "empty")
def test_decoded_records_match_python_parser(spark, folders, tables):
    data_dir = folders[tables]
    expected = [
        record | expected_decoded_record(record["payload"])
        for record in read_input_rows(data_dir, "stream_records")
    ]
    assert_same_rows(transport.decode_stream_records(spark, data_dir), expected)


def test_type_mismatch_does_not_affect_other_fields(spark):
    numbers = [
        "7",
        "-0",
        "7.0",
        "1e2",
        "1.005",
        "-2.675",
        "1e400",
        "2147483648",
        "9223372036854775808",
    ]
    large_decimals = ["9999999999.99", "9999999999.995", "1234567890123456.78"]
    strings = [
        '"7"',
        '"1.50"',
        '""',
        '"true"',
        '"NaN"',
        '"[1]"',
        '"2024-05-07"',
        '"2024-05-07 12:00:00"',
        '"\\u00e9\\n"',
    ]
    invalid_times = [
        '"2024-05-07 12:00:00.5"',
        '"2024-05-07 24:00:00"',
        '"2024-02-30"',
        '" 2024-05-07"',
    ]
    valid_fields = {
        name: json.dumps(value) for name, value in event_document(line(1)).items()
    }
    payloads = [
        (
            "{"
            + ",".join(
                f'"{key}":{text}'
                for key, text in (valid_fields | {name: value}).items()
            )
            + "}"
        ).encode()
        for name in valid_fields
        for value in numbers
        + large_decimals
        + strings
        + invalid_times
        + ["null", "true", "[]", "[1]", '{"event_id":2}']
    ]
    valid_json = payloads[0]
    payloads += [
        b"[" + valid_json + b"]",
        valid_json + b" x",
        valid_json + b"," + valid_json,
        b"\xef\xbb\xbf" + valid_json,
        b"\r\n" + valid_json,
    ]
    payloads += [valid_json[:length] for length in range(len(valid_json))] + [
        b'{"a":01}',
        b'"a\tb"',
        b"[1,]",
        b"1 2",
        b"]",
    ]
    records_df = make_df(
        spark,
        [{"payload": payload} for payload in payloads],
        schemas.build_schema(payload=BinaryType()),
    )
    assert_same_rows(
        events.decode_events(records_df),
        [
            expected_decoded_record(payload) | {"payload": payload}
            for payload in payloads
        ],
    )


@parametrize_tables("awkward", "sample", "empty")
def test_archive_preserves_all_records(spark, folders, tables):
    data_dir = folders[tables]

    def to_archive_row(record):
        text = record["payload"].decode(errors="replace")
        wrapped = parse_payload(record["payload"]) is NOT_JSON
        return record | {
            "wrapped": wrapped,
            "content": text if wrapped else re.sub("[\r\n]", " ", text),
        }

    expected = [
        to_archive_row(record) for record in read_input_rows(data_dir, "stream_records")
    ]
    assert_same_rows(transport.archive_stream(spark, data_dir), expected)


@parametrize_tables("awkward", "sample", "empty")
def test_peek_returns_oldest_records_per_shard(spark, folders, tables):
    data_dir = folders[tables]
    ranked_records, shard_counts = [], Counter()
    for record in sorted(
        read_input_rows(data_dir, "stream_records"),
        key=lambda record: record["sequence_number"],
    ):
        shard_counts[record["shard_id"]] += 1
        text = record["payload"].decode(errors="replace")
        ranked_records.append(
            record
            | {"shard_position": shard_counts[record["shard_id"]], "payload_text": text}
        )
    expected = [record for record in ranked_records if record["shard_position"] <= 20]
    assert_same_rows(transport.peek_stream_shards(spark, data_dir), expected)


@parametrize_tables("awkward", "sample", "empty")
def test_published_events_round_trip_and_are_sequenced_per_restaurant(
    spark, folders, tables
):
    data_dir = folders[tables]
    expected, key_counts = [], Counter()
    for row in read_sorted_history(data_dir):
        key = row["restaurant_id"]
        key_counts[key] += 1
        expected.append(
            (row["event_id"], key, key_counts[key], list(event_document(row).items()))
        )
    published = collect_sorted_tuples(transport.publish_order_events(spark, data_dir))
    assert [
        (*metadata, parse_ordered_fields(payload)) for *metadata, payload in published
    ] == expected


@parametrize_tables("awkward", "sample", "empty")
def test_compact_events_round_trip(spark, folders, tables):
    data_dir = folders[tables]
    field_names = ["event_id", "restaurant_id", "order_id", "event_time", "item_name"]
    field_names += ["quantity", "product_price", "order_item_value", "kitchen_station"]
    expected = [
        (
            document["event_id"],
            document["restaurant_id"],
            [(name, document[name]) for name in field_names],
        )
        for document in map(event_document, read_sorted_history(data_dir))
    ]
    encoded = collect_sorted_tuples(transport.compact_event_json(spark, data_dir))
    assert [
        (*keys, parse_ordered_fields(payload)) for *keys, payload in encoded
    ] == expected


@parametrize_tables("awkward", "sample", "empty")
def test_preview_contains_earliest_events(spark, folders, tables):
    data_dir = folders[tables]
    expected = [
        (n, row["event_id"], event_document(row))
        for n, row in enumerate(read_sorted_history(data_dir)[:50], 1)
    ]
    preview = collect_sorted_tuples(transport.export_first_events(spark, data_dir))
    assert [(*keys, json.loads(payload)) for *keys, payload in preview] == expected


@parametrize_tables("awkward", "sample", "empty")
def test_ingest_rates_report_counts_and_throughput_per_job(spark, folders, tables):
    data_dir = folders[tables]
    records = [
        expected_decoded_record(record["payload"])
        for record in read_input_rows(data_dir, "stream_records")
    ]
    malformed_count = sum(record["status"] == "malformed" for record in records)
    distinct_events = {
        tuple(record.values()) for record in records if record["status"] == "event"
    }
    runs_df = transport.live_ingest_rates(spark, data_dir)
    expected = [
        ("consume", len(records), malformed_count),
        ("publish", len(distinct_events), 0),
    ]
    assert collect_sorted_tuples(runs_df, "job", "records", "failed") == expected
    for run in runs_df.collect():
        assert run.records_per_second * run.elapsed_seconds == pytest.approx(
            run.records
        )


def test_preview_writes_single_file_sorted_by_event_id(spark, root, capsys):
    lines_df = make_df(spark, [line(id_) for id_ in (9, 2, 5, 7)])
    export_first_events(lines_df, root)
    export_first_events(lines_df, root, limit=3, echo=True)
    output_lines = read_text_lines(Path(root, PREVIEW))
    assert len(list(Path(root, PREVIEW).glob("part-*"))) == 1
    assert [json.loads(text)["event_id"] for text in output_lines] == [2, 5, 7]
    assert capsys.readouterr().out.splitlines() == output_lines


def test_message_files_preserve_per_key_order(spark, awkward_dir, tiny_slices, root):
    sink = FolderSink(root)
    stats = publish_events(
        load(spark, awkward_dir, "order_items"), sink, jsonl_root=root
    )
    part_files = sorted(Path(sink.location).rglob("part-*"))
    messages = [
        message
        for part_file in part_files
        for message in pq.read_table(part_file).to_pylist()
    ]
    sort_keys = [
        (message["partition_key"], message["event_id"]) for message in messages
    ]
    assert (
        len(part_files) > 1
        and sort_keys == sorted(sort_keys)
        and stats.records == len(sort_keys)
    )
    sorted_messages = sorted(messages, key=lambda message: message["event_id"])
    assert read_text_lines(Path(root, JSONL_COPY)) == [
        message["payload"] for message in sorted_messages
    ]


def test_interrupted_publish_resumes_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, root
):
    history_df = load(spark, awkward_dir, "order_items")
    sink = FolderSink(root)
    archiver = Archiver(spark, str(tmp_path / "archive"))
    total_records = publish_events(history_df, sink).records
    for uncommitted_file in sorted(Path(sink.location).rglob("part-*"))[::2]:
        uncommitted_file.unlink()
    archiver.catch_up(sink.subscribe(spark))

    assert (
        publish_events(history_df, sink).records
        == total_records - archiver.transfer.records
    )
    assert publish_events(history_df, sink).records == 0
    archiver.catch_up(sink.subscribe(spark))
    archived_df = events.decode_events(archiver.lines(), "line").select(
        events.EVENT_COLUMNS
    )
    assert_matches_sql(archived_df, awkward_dir, EVENT_ROUND_TRIP)


def test_round_trip_writes_compressed_files_with_bounded_row_counts(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        transport, "scratch_folder", lambda _, label: str(tmp_path / label)
    )
    monkeypatch.setattr(partitioning, "MAX_SORTED_ROWS", 1500)
    assert_matches_sql(
        transport.event_round_trip(spark, sample_dir), sample_dir, EVENT_ROUND_TRIP
    )

    file_contents = [
        gzip.decompress(part_file.read_bytes())
        for part_file in sorted(Path(tmp_path, "archive", "raw").rglob("part-*"))
    ]
    archived_events = [
        json.loads(text) for content in file_contents for text in content.splitlines()
    ]
    assert archived_events == [
        event_document(row) for row in read_sorted_history(sample_dir)
    ]
    assert max(content.count(b"\n") for content in file_contents) < 2 * 1500
    assert (
        sum(part_file.stat().st_size for part_file in tmp_path.rglob("part-*"))
        < sum(map(len, file_contents)) / 4
    )


def test_connector_sink_writes_keyed_messages_and_propagates_errors(spark, root):
    lines_df = make_df(spark, [line(2), line(1)])
    assert publish_events(lines_df, ConnectorSink("json", {"path": root})).records == 2
    messages = [json.loads(text) for text in read_text_lines(root)]
    keyed_ids = [
        (message["key"], json.loads(message["value"])["event_id"])
        for message in messages
    ]
    assert keyed_ids == [("north", 1), ("north", 2)]
    with pytest.raises(Exception, match="no_such_connector"):
        publish_events(lines_df, ConnectorSink("no_such_connector"))


def test_publish_rejects_renumbered_or_modified_history(spark, tmp_path):
    first = line(1, item_name="A")
    second = line(2, item_name="B")
    renumbered = [
        line(1, item_name="earlier"),
        first | {"event_id": 2},
        second | {"event_id": 3},
    ]
    connector = ConnectorSink(
        "json", {"path": str(tmp_path / "topic")}, str(tmp_path / "progress")
    )
    for sink in (FolderSink(str(tmp_path)), connector):
        assert publish_events(make_df(spark, [first, second]), sink).records == 2
        for history in (renumbered, [first, second | {"quantity": 9}]):
            with pytest.raises(ValueError, match="differ from those published"):
                publish_events(make_df(spark, history), sink)
        assert (
            publish_events(make_df(spark, [first, second, line(3)]), sink).records == 1
        )


def test_connector_sink_splits_large_restaurant_into_ordered_batches(spark, root):
    lines_df = make_df(spark, [line(event_id) for event_id in range(60, 0, -1)])
    assert (
        publish_events(
            lines_df, ConnectorSink("json", {"path": root}, step_events=20)
        ).records
        == 60
    )
    batches = [
        part_file.read_text().splitlines()
        for part_file in sorted(Path(root).glob("part-*"), key=os.path.getmtime)
    ]
    assert max(map(len, batches)) <= 25
    assert [
        json.loads(json.loads(text)["value"])["event_id"]
        for batch in batches
        for text in batch
    ] == [*range(1, 61)]


@pytest.mark.parametrize("absent", ["event_id", "restaurant_id", "event_time"])
def test_compact_events_encode_missing_column_as_null(spark, root, absent):
    make_df(spark, [line(1)]).drop(absent).write.parquet(f"{root}/order_items.parquet")
    payload = json.loads(transport.compact_event_json(spark, root).first().payload)
    assert [name for name, value in payload.items() if value is None] == [absent]


def test_missing_columns_use_defaults_in_full_events_and_null_in_compact_events(spark):
    lines_df = make_df(spark, [line(1, item_name=None)]).select("event_id", "item_name")
    full_event = json.loads(events.to_keyed_messages(lines_df).first().payload)
    assert [
        full_event[name]
        for name in ("item_name", "event_time", "quantity", "product_price")
    ] == [None, "", 0, 0.0]
    compact_event = json.loads(
        lines_df.select(events.compact_payload(lines_df)).first().payload
    )
    assert compact_event == dict.fromkeys(schemas.COMPACT_EVENTS.names) | {
        "event_id": 1
    }


def test_broker_offsets_become_unique_sequence_numbers(spark):
    messages_df = spark.sql(
        """SELECT binary('north') AS key, binary(value) AS value, partition, offset, now() AS timestamp
        FROM VALUES ('{}', 0, 5L), (NULL, 1, 5L), ('1', 0, 6L) AS messages (value, partition, offset)"""
    )
    records = collect_dicts(to_stream_records(messages_df).orderBy("sequence_number"))
    assert len({record["sequence_number"] for record in records}) == 3
    assert [(record["shard_id"], record["payload"]) for record in records] == [
        ("0", b"{}"),
        ("1", b""),
        ("0", b"1"),
    ]
