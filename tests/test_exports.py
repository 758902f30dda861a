"""Tests for CSV ingestion: consistent parsing at any file size, per-file load status, and strict label inference."""

import csv
import gzip
from datetime import datetime
from random import Random

import pytest

from tests.helpers import read_csv_rows, settings, collect_sorted_tuples
from ticketrail import schemas
from ticketrail.errors import MissingInputError
from ticketrail.jobs.prepare import LOADED_FILES, prepare_orders
from ticketrail.operators.exports import read_order_lines
from ticketrail.operators.history import audit
from ticketrail.plans import preparation
from ticketrail.sources import tables
from ticketrail.sources.catalog import load
from ticketrail.sources.exports import infer_file_label, read_exports, read_manifest

HEADER = "Order Number,Order Date,Item Name,Quantity,Product Price,Total Products\n"
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "4000"}


@pytest.mark.parametrize(
    ("path", "label"),
    [
        ("SOUTH-ORDERS.CSV", ("SOUTH", "orders")),
        ("zed-orders.csv.gz", ("zed", "orders")),
        ("best-price-pizza-orders.csv", ("best_price_pizza", "orders")),
        ("east/2024/orders.csv", ("east", "orders")),
        ("2024-06/west/orders-june.csv", ("west", "orders")),
        ("north-1/north-1-products-price.csv", ("north_1", "prices")),
        ("17/product_prices.csv", ("17", "prices")),
        ("north/june-orders.csv", None),
        ("north-orders-by-price.csv", None),
        ("17/2024/orders.csv", None),
        ("orders.csv", None),
        ("north-borders.csv", None),
    ],
)
def test_infers_file_label_from_path(path, label):
    assert infer_file_label(path) == label


def test_split_and_whole_file_reads_return_same_records(spark, tmp_path):
    # Synthetic malformed CSV: stray, doubled and unclosed quotes mixed with quoted line breaks and empty lines.
    rng = Random(1)
    tokens = [
        '12" pizza',
        '"a\nb"',
        '"',
        '""',
        ",",
        ",",
        "x",
        "\n",
        "\r\n",
        "\n\n",
        '"\n"',
    ]
    (tmp_path / "mixed-orders.csv").write_text(
        HEADER + "".join(rng.choices(tokens, k=15_000)) + "end", newline=""
    )
    (tmp_path / "open-orders.csv").write_text(
        f'\n\n{HEADER}1,,"never closed\n' + '2,,Tea,""\n' * 2_500
    )
    expected = collect_sorted_tuples(
        read_order_lines(read_exports(spark, str(tmp_path)))
    )
    with settings(spark, SMALL_SPLITS_CONF):
        chunks_df = read_exports(spark, str(tmp_path), max_whole_bytes=100)
    assert collect_sorted_tuples(read_order_lines(chunks_df)) == expected
    assert chunks_df.where("restaurant_id = 'open'").count() == 3


def test_every_file_in_directory_is_loaded_or_reported(spark, tmp_path_factory, root):
    exports_dir = tmp_path_factory.mktemp("exports")
    order_csv = f"{HEADER}1,1/5/2024,Tea,1,1,1\n"
    (exports_dir / "zed-orders.csv.gz").write_bytes(gzip.compress(order_csv.encode()))
    for name, content in {
        "SOUTH-ORDERS.CSV": order_csv,
        "notes.txt": "hello",
        "empty-prices.csv": "",
    }.items():
        (exports_dir / name).write_text(content)
    (exports_dir / "huge-orders.csv").write_text(
        f"{HEADER}1,1/5/2024,Tea,999999999,999999999,1\n"
    )
    result = prepare_orders(read_exports(spark, str(exports_dir)), root, strict=True)
    assert set(
        collect_sorted_tuples(result.files, "restaurant_id", "status", "prepared_rows")
    ) == {
        *[(name, "loaded", 1) for name in ("zed", "SOUTH", "huge")],
        ("empty", "rejected", 0),
        (None, "unknown_kind", 0),
    }
    assert (
        result.lines_without_value
        == audit(result.orders).where("check_name = 'line_value'").first().failing_rows
        == 1
    )


def test_manifest_labels_files_regardless_of_name(spark, tmp_path, root):
    manifest_files = {
        "a [1]*.txt": (
            "orders",
            f"{HEADER}1,2/5/2024,Tea,1,,1\n2,junk,Tea,1,1,1\n3,1/5/2024,Naan,1,1,1",
        ),
        "south-orders.csv": ("prices", "Item Name,Price\nTea,1\nTea,2\nTea,2"),
        "b": ("orders", "Item Name\nTea"),
        "c": ("Orders", HEADER),
    }
    with (tmp_path / "manifest.csv").open("w", newline="") as manifest:
        rows = [[name, "north", kind] for name, (kind, _) in manifest_files.items()]
        csv.writer(manifest).writerows([["path", "restaurant_id", "kind"], *rows])
    with pytest.raises(MissingInputError, match=r"south-orders.csv, .*/b, .*/c$"):
        read_manifest(spark, str(tmp_path / "manifest.csv"))
    for name, (_, content) in manifest_files.items():
        (tmp_path / name).write_text(content)
    result = prepare_orders(read_manifest(spark, str(tmp_path / "manifest.csv")), root)
    assert {row.path.rsplit("/")[-1]: row[4:] for row in result.files.collect()} == {
        "a [1]*.txt": ("loaded", 3, 1, 3, datetime(2024, 5, 1), datetime(2024, 5, 2)),
        "south-orders.csv": ("loaded", 3, 0, 0, None, None),
        "b": ("rejected", 0, 0, 0, None, None),
        "c": ("unknown_kind", 0, 0, 0, None, None),
    }
    assert collect_sorted_tuples(result.orders, "order_id") == [
        ("north_1",),
        ("north_1",),
        ("north_3",),
    ]
    assert len(read_csv_rows(f"{root}/{LOADED_FILES}")) == 5


def test_sample_load_report_reconciles_with_history(spark, sample_dir):
    report_df = preparation.load_manifest_files(spark, sample_dir)
    assert collect_sorted_tuples(
        report_df, *report_df.columns[:3]
    ) == collect_sorted_tuples(load(spark, sample_dir, "source_files").drop("content"))
    assert (
        report_df.groupBy().sum("prepared_rows").first()[0]
        == preparation.prepare_orders(spark, sample_dir).count()
    )


def test_large_history_file_is_split_across_tasks(
    spark, awkward_dir, root, monkeypatch
):
    tables.write_csv(load(spark, awkward_dir, "order_items").coalesce(1), root)
    expected = collect_sorted_tuples(
        tables.read_table(spark, root, schemas.ORDER_ITEMS, "the history")
    )
    monkeypatch.setattr(tables, "MAX_WHOLE_FILE_BYTES", 100)
    with settings(
        spark,
        SMALL_SPLITS_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        split_df = tables.read_table(spark, root, schemas.ORDER_ITEMS, "the history")
    assert (
        collect_sorted_tuples(split_df) == expected and len(split_df.inputFiles()) == 8
    )
