"""Tests that table maintenance jobs are idempotent and recover from interruptions."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import dayofmonth, lit, spark_partition_id

from tests.helpers import (
    NOON,
    assert_matches_sql,
    read_csv_rows,
    make_df,
    read_input_rows,
    line,
    settings,
    collect_sorted_tuples,
)
from ticketrail import schemas
from ticketrail.errors import InvalidInputError, MissingInputError
from ticketrail.jobs import daily_workload, maintenance
from ticketrail.plans.maintenance_sql import APPEND_NEW_ORDERS, FACT_CSV_ROUND_TRIP
from ticketrail.sources import tables, zones
from ticketrail.sources.catalog import load
from ticketrail.sources.scratch import get_shared_folder
from ticketrail.sources.tables import read_table, write_parquet


def make_line_on_day(event_id: int, day_offset: int, **overrides) -> dict:
    return line(event_id, event_time=NOON + timedelta(days=day_offset), **overrides)


def test_append_is_idempotent_and_retries_uncommitted_batch(spark, awkward_dir, root):
    def run_append():
        table = maintenance.get_or_create_history(
            spark, root, load(spark, awkward_dir, "order_items")
        )
        raw_lines_df = load(spark, awkward_dir, "raw_order_lines")
        price_lists_df = load(spark, awkward_dir, "price_lists")
        return maintenance.append_new_orders(raw_lines_df, price_lists_df, table)

    first_run = run_append()
    assert set(first_run.left_out) == {
        "invalid_date",
        "missing_order_id",
        "known_order",
    }
    Path(root, maintenance.GROWING_HISTORY, "batch=1", "_SUCCESS").unlink()
    assert run_append().appended_rows == first_run.appended_rows

    rerun = run_append()
    assert rerun.appended_rows == 0
    assert sum(rerun.left_out.values()) == len(
        read_input_rows(awkward_dir, "raw_order_lines")
    )
    assert_matches_sql(rerun.history, awkward_dir, APPEND_NEW_ORDERS)


def test_upsert_events_is_idempotent(spark, awkward_dir, tmp_path, root):
    events_df = load(spark, awkward_dir, "order_events")
    maintenance.upsert_events(load(spark, awkward_dir, "order_items"), events_df, root)
    assert set(spark.read.parquet(zones.PREPARED_ORDERS.location(root)).schema) == set(
        schemas.ORDER_ITEMS
    )
    first_run_df = zones.PREPARED_ORDERS.read(spark, root)
    rerun_df = maintenance.upsert_events(
        first_run_df, events_df, str(tmp_path / "twice")
    )
    assert first_run_df.schema == schemas.ORDER_ITEMS
    assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(
        first_run_df.withColumn("merge_action", lit("unchanged"))
    )


def test_merge_price_lists_is_idempotent(spark, awkward_dir, tmp_path, root):
    incoming_df = load(spark, awkward_dir, "price_lists")
    first_run_df = maintenance.merge_price_lists(
        incoming_df.limit(0), incoming_df, root
    )
    stored_df = read_table(
        spark, f"{root}/{maintenance.MERGED_PRICES}", schemas.PRICE_LISTS, "the prices"
    )
    rerun_df = maintenance.merge_price_lists(
        stored_df, incoming_df, str(tmp_path / "twice")
    )
    assert collect_sorted_tuples(rerun_df.groupBy("merge_action").count()) == [
        ("unchanged", first_run_df.count())
    ]


def test_refresh_rewrites_only_affected_partitions_and_restores_missing_partition(
    spark, root
):
    history_df, table_path = make_df(
        spark, [make_line_on_day(1, 0), make_line_on_day(2, 1)]
    ), Path(root, daily_workload.DAILY_WORKLOAD)

    def refresh(*events):
        workload_df = daily_workload.refresh_daily_workload(
            history_df, make_df(spark, events, schemas.ORDER_EVENTS), root
        )
        return collect_sorted_tuples(
            workload_df,
            dayofmonth("order_date"),
            "order_count",
            "total_quantity",
            "new_lines",
        )

    def get_partition_days(part_files):
        return {part_file.parent.name[-2:] for part_file in part_files}

    assert refresh(
        make_line_on_day(2, 1, quantity=9),
        make_line_on_day(3, 2),
        make_line_on_day(3, 2),
    ) == [(7, 1, 1, 0), (8, 1, 1, 0), (9, 1, 1, 1)]
    files_before = set(table_path.rglob("part-*"))
    expected = [(7, 1, 1, 0), (8, 2, 2, 1), (9, 1, 1, 1)]
    assert refresh(make_line_on_day(3, 2), make_line_on_day(4, 1)) == expected
    rewritten_files = set(table_path.rglob("part-*")) - files_before
    assert get_partition_days(rewritten_files) == {"08"}

    for part_file in rewritten_files:
        part_file.unlink()
    assert refresh() == expected

    history_df = history_df.union(make_df(spark, [make_line_on_day(3, 2)]))
    assert refresh(make_line_on_day(5, 2)) == [*expected[:2], (9, 2, 2, 2)]


def test_upsert_overwrites_only_affected_partitions_recovers_and_propagates_to_workload(
    spark, root, monkeypatch
):
    zones.PREPARED_ORDERS.write(
        make_df(
            spark,
            [make_line_on_day(1, 0), make_line_on_day(2, 1), make_line_on_day(3, 2)],
        ),
        root,
    )
    table_path = Path(zones.PREPARED_ORDERS.location(root))
    original_write_days = maintenance.write_days

    def make_events_df(*events):
        return make_df(spark, events, schemas.ORDER_EVENTS)

    def refresh(*events):
        workload_df = daily_workload.refresh_daily_workload(
            zones.PREPARED_ORDERS.read(spark, root), make_events_df(*events), root
        )
        return collect_sorted_tuples(
            workload_df, dayofmonth("order_date"), "order_count", "total_quantity"
        )

    def delete_partition_and_fail(*_, **__):
        for part_file in table_path.glob("*-09/part-*"):
            part_file.unlink()
        raise OSError("stop staged by the test")

    assert refresh(make_line_on_day(4, 3)) == [
        (7, 1, 1),
        (8, 1, 1),
        (9, 1, 1),
        (10, 1, 1),
    ]
    maintenance.upsert_in_place(make_events_df(make_line_on_day(5, 2)), root)
    assert refresh(make_line_on_day(5, 2)) == [
        (7, 1, 1),
        (8, 1, 1),
        (9, 2, 2),
        (10, 1, 1),
    ]

    unaffected_files = set(Path(root).rglob("*-07/part-*"))
    updates_df = make_events_df(
        make_line_on_day(2, 2, quantity=5), make_line_on_day(4, 4, quantity=7)
    )
    monkeypatch.setattr(maintenance, "write_days", delete_partition_and_fail)
    with pytest.raises(OSError, match="staged"):
        maintenance.upsert_in_place(updates_df, root)
    monkeypatch.setattr(maintenance, "write_days", original_write_days)
    merged_df = maintenance.upsert_in_place(updates_df, root)
    assert collect_sorted_tuples(merged_df, "event_id", dayofmonth("order_date")) == [
        (1, 7),
        (2, 9),
        (3, 9),
        (4, 11),
        (5, 9),
    ]
    assert refresh() == [(7, 1, 1), (9, 3, 7), (11, 1, 7)]
    assert (
        set(Path(root).rglob("*-07/part-*")) == unaffected_files
        and len(unaffected_files) == 2
    )


def test_exported_csv_is_readable_by_standard_parser(spark, awkward_dir, root):
    maintenance.export_history_csv(load(spark, awkward_dir, "order_items"), root)
    header, *records = read_csv_rows(Path(root, maintenance.HISTORY_CSV))
    expected = [
        [
            "" if value is None else str(value)
            for value in (row | {"event_time": f"{row['event_time']:%F %T}"}).values()
        ]
        for row in read_input_rows(awkward_dir, "order_items")
    ]
    assert header == schemas.ORDER_ITEMS.names and sorted(records) == sorted(expected)


def test_single_partition_csv_export_is_read_back_in_parallel(
    spark, awkward_dir, root, monkeypatch
):
    history_df = load(spark, awkward_dir, "order_items").coalesce(1)
    monkeypatch.setattr(tables, "MAX_CSV_FILE_ROWS", 100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        exported_df = maintenance.export_history_csv(history_df, root)
        assert max(
            collect_sorted_tuples(
                exported_df.groupBy(spark_partition_id()).count(), "count"
            )
        ) == (100,)
        assert_matches_sql(exported_df, awkward_dir, FACT_CSV_ROUND_TRIP)
    _, *records = read_csv_rows(Path(root, maintenance.HISTORY_CSV))
    assert [int(record[0]) for record in records] == [
        row["event_id"] for row in read_input_rows(awkward_dir, "order_items")
    ]


def test_write_rejects_overwriting_its_input_or_non_spark_files(spark, tmp_path, root):
    stored_df = write_parquet(spark.range(3), str(tmp_path / "a table"))
    with pytest.raises(InvalidInputError, match="own input"):
        write_parquet(stored_df.where("id > 0"), str(tmp_path / "a table"))
    Path(root, "notes.txt").write_text("keep me")
    with pytest.raises(InvalidInputError, match="not a table written by Spark"):
        write_parquet(stored_df, root)
    assert stored_df.count() == 3 and Path(root, "notes.txt").exists()


def test_load_rejects_missing_table_partial_write_and_missing_columns(spark, root):
    with pytest.raises(MissingInputError, match="table order_items was not found"):
        load(spark, root, "order_items")
    Path(root, "order_items.parquet", "_temporary").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="not written completely"):
        load(spark, root, "order_items")
    write_parquet(
        make_df(spark, []).drop("quantity", "day_name"), f"{root}/order_items.parquet"
    )
    with pytest.raises(InvalidInputError, match="lacks the columns day_name, quantity"):
        load(spark, root, "order_items")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
