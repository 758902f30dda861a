"""Test the query plan properties that let jobs scale to large, skewed inputs."""

import re
import shutil
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tests.helpers import NOON, assert_matches_sql, line, settings, write_table
from ticketrail import schemas
from ticketrail.jobs.publish_events import FolderSink, publish_events
from ticketrail.operators import partitioning
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.windows import WINDOW_SIZE, assign_windows, merge_tallies
from ticketrail.plans import (
    kitchen,
    layers,
    live,
    maintenance,
    preparation,
    sales,
    transport,
)
from ticketrail.plans.layers_sql import HISTORY_COUNT_WINDOWS
from ticketrail.plans.live_sql import STREAM_SLIDING_WINDOWS
from ticketrail.sources.catalog import load, load_stream
from ticketrail.streaming.archiver import Archiver
from ticketrail.streaming.corrections import WindowCorrections
from ticketrail.streaming.totals import KitchenWorkload


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "query",
    [
        preparation.read_order_files,
        preparation.clean_order_lines,
        preparation.price_backfill,
        preparation.station_assignment,
        transport.decode_stream_records,
        layers.history_count_windows,
        maintenance.lost_event_ranges,
        layers.restaurant_serving_views,
        maintenance.renumber_events,
        kitchen.sliding_count_alerts,
        kitchen.station_queue_wait,
        sales.item_pairs,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, sample_dir, query
):
    plan = executed_plan(query(spark, sample_dir))
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[_slice#\d+\]", exchange_child)


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet or checkpointed during a test."""
    plans, df_class = [], type(spark.range(0))

    def capture_plans(method, get_df):
        def wrapper(instance, *args, **kwargs):
            plans.append(
                get_df(instance)._jdf.queryExecution().executedPlan().toString()
            )
            return method(instance, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        capture_plans(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    monkeypatch.setattr(
        df_class, "checkpoint", capture_plans(df_class.checkpoint, lambda df: df)
    )
    return plans


@pytest.mark.parametrize(
    "query",
    [
        preparation.prepare_orders,
        sales.frequent_item_sets,
        sales.item_name_groups,
        transport.archive_stream,
    ],
)
def test_materialized_plans_avoid_cross_joins_and_row_wise_udfs(
    spark, sample_dir, stored_plans, query
):
    query(spark, sample_dir)
    assert stored_plans
    assert [
        plan
        for plan in stored_plans
        if re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plan)
    ] == []


def test_speed_layer_pushes_down_event_id_filter(spark, sample_dir):
    plan = executed_plan(layers.speed_run_summary(spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(event_id,\d+\)", plan)


def test_restaurant_speed_views_apply_group_limit_before_shuffle(spark, sample_dir):
    plan = executed_plan(layers.restaurant_speed_views(spark, sample_dir))
    assert (
        re.search("WindowGroupLimit .* 500, Partial", plan)
        and plan.count("Exchange ") == 1
    )


def max_partition_total(df, column) -> int:
    return (
        df.groupBy(spark_partition_id())
        .agg(F.sum(column).alias("amount"))
        .agg(F.max("amount"))
        .first()[0]
    )


def test_window_assignment_and_aggregation_scale_partitions_with_input(
    spark, sample_dir, monkeypatch
):
    limit = 20 * WINDOW_SIZE
    monkeypatch.setattr(partitioning, "MAX_GROUPED_ROWS", limit)
    windows_df = layers.history_count_windows(spark, sample_dir)
    assert max_partition_total(windows_df, "order_count") < 2 * limit
    assert_matches_sql(windows_df, sample_dir, HISTORY_COUNT_WINDOWS)

    monkeypatch.setattr(partitioning, "MAX_SORTED_ROWS", 2 * limit)
    sparse_ids_df = load(spark, sample_dir, "order_items").withColumn(
        "event_id", col("event_id") * 3
    )
    assert max_partition_total(assign_windows(sparse_ids_df), lit(1)) < 3 * limit


def test_partial_aggregates_are_shuffled_before_sliding_window_explode(
    spark, awkward_dir, stored_plans
):
    live.stream_sliding_windows(spark, awkward_dir)
    post_explode_plan = re.split(r"Generate .*\[start#", stored_plans[-1])[0]
    assert re.findall(
        r"Exchange hashpartitioning\((.*?)#\w+, \d+\)", post_explode_plan
    ) == ["start"]


@pytest.mark.parametrize("seconds_apart", [0, 7], ids=["one_rush", "steady"])
def test_sliding_window_partitions_scale_with_aggregate_count(
    spark, empty_dir, tmp_path, monkeypatch, seconds_apart
):
    shutil.copytree(empty_dir, tmp_path, dirs_exist_ok=True)
    times = [NOON + timedelta(seconds=index * seconds_apart) for index in range(2000)]
    events = [
        line(index, event_time=time, item_name=f"Dish {index % 1500}")
        for index, time in enumerate(times)
    ]
    write_table(tmp_path / "order_events.parquet", events, schemas.ORDER_EVENTS)
    limit, max_partition_sizes = 600, []

    def measure_and_merge(partial_aggs_df, window):
        max_partition_sizes.append(max_partition_total(partial_aggs_df, lit(1)))
        return merge_tallies(partial_aggs_df, window)

    monkeypatch.setattr("ticketrail.streaming.windows.merge_tallies", measure_and_merge)
    monkeypatch.setattr("ticketrail.streaming.windows.MAX_WINDOW_TALLIES", limit)
    assert_matches_sql(
        live.stream_sliding_windows(spark, str(tmp_path)),
        str(tmp_path),
        STREAM_SLIDING_WINDOWS,
    )
    assert max(max_partition_sizes) < 5 * limit


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts rows read across all passes."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_publish_events_counts_and_samples_large_input_in_one_pass(spark, root):
    num_rows = 210_000
    restaurant_expr = "CASE WHEN id % 3 > 0 THEN string(id % 50) END AS restaurant_id"
    lines_df = spark.range(num_rows).selectExpr(
        "nullif(id div 6, 7) AS event_id", restaurant_expr
    )
    (instrumented_df, rows_read), sink = with_read_counter(lines_df), FolderSink(root)
    assert publish_events(instrumented_df, sink).records == num_rows
    assert rows_read.value == 3 * num_rows

    position = row_number().over(
        Window.partitionBy("restaurant_id").orderBy("event_id")
    )
    assert (
        lines_df.withColumn("key_position", position)
        .exceptAll(sink.read(spark).drop("payload"))
        .isEmpty()
    )
    assert (
        max(
            count
            for _, count in sink.read(spark)
            .groupBy(input_file_name())
            .count()
            .collect()
        )
        < num_rows / 6
    )


def test_archiver_counts_batch_and_finds_balanced_ranges_in_one_pass(spark, root):
    num_rows, archiver = 4000, Archiver(spark, root)
    records_df, rows_read = with_read_counter(
        spark.range(num_rows).selectExpr(
            "id * id AS sequence_number", "binary('1') AS payload"
        )
    )
    archiver.store(records_df, 0)
    assert rows_read.value == 2 * num_rows and archiver.transfer.records == num_rows
    assert (
        max(
            count
            for _, count in archiver.receipts.read().groupBy("part").count().collect()
        )
        < num_rows / 6
    )


def test_replay_scans_input_once_to_plan_and_once_to_process(spark, awkward_dir, root):
    records_df = load(spark, awkward_dir, "stream_records")
    instrumented_df, rows_read = with_read_counter(records_df)
    assert not WindowCorrections(spark, root).replay(instrumented_df).isEmpty()
    assert rows_read.value == 2 * records_df.count()


def test_lookup_join_between_aggregations_splits_skewed_key(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 300_000, numPartitions=8).withColumn("key", join_key)
    simulated_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, simulated_scale_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").sum("id", "count").where("`sum(count)` > 1")
        )


def test_events_are_partially_deduplicated_before_shuffle(spark, tmp_path, root):
    write_table(
        tmp_path / "order_events.parquet",
        [line(1), line(1), line(2)] * 20_000,
        schemas.ORDER_EVENTS,
    )
    job = KitchenWorkload(spark, root)
    query = job.start(load_stream(spark, str(tmp_path), "order_events"))
    query.awaitTermination()
    [dedup_operator] = [
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 100
    assert job.result().first().order_count == 2
