"""Test the CLI end to end, from CSV files on disk to the serving view."""

import gzip
import json
from pathlib import Path

import pytest

from tests.helpers import read_csv_rows, read_text_lines
from ticketrail.cli import STREAM_JOBS, main
from ticketrail.commands import COMMANDS
from ticketrail.plans.directory import QUERIES
from ticketrail.sources import zones

EXPORTS = {
    "north-1-orders.csv": (
        "\ufeffOrder Number,Order Date,Item Name,Quantity,Product Price,Total products\n"
        '630,01/09/2015 14:42,"Naan, plain",2,,2\n630,01/09/2015 14:42,Pilau Rice,1,2.95,2\n631,soon,Tea,1,1,1\n'
    ),
    "north-1-products-price.csv": 'Item Name,Product Price\n"Naan, plain",2.60\n',
    "south/orders-june.csv": (
        "ITEM NAME,Order ID,Order Date,Product Price,Quantity,Total Products\r\nGarlic Naan,630,2015-09-02,3.10,1,1\r\n"
    ),
}
EXPECTED_SERVING_ROWS = [
    ["Bread Station", "2", "3", "8.30", "2", "11.25", "1", "100.0", "Overloaded"],
    ["Rice Station", "1", "1", "2.95", "0", "0.00", "0", "0.0", "Normal"],
]


def run(*args, **flags) -> int:
    flag_args = [
        token
        for name, value in flags.items()
        for token in ("--" + name.replace("_", "-"), str(value))
    ]
    return main([*args, *flag_args])


def read_serving_rows(root) -> list[list[str]]:
    return read_csv_rows(zones.SERVING_VIEW.location(str(root)))[1:]


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> Path:
    exports_dir = tmp_path_factory.mktemp("exports")
    (exports_dir / "south").mkdir()
    for name, content in EXPORTS.items():
        (exports_dir / name).write_bytes(content.encode())
    return exports_dir


@pytest.fixture(scope="module")
def history(exports, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("prepared")
    assert run("prepare", source=exports, output=root) == 0
    return zones.PREPARED_ORDERS.location(str(root))


def test_runs_each_layer_from_exported_csv_history(history, tmp_path, root, capsys):
    assert run("export-csv", source=history, output=tmp_path) == 0
    csv_dir = tmp_path / "processed" / "combined_orders_csv"
    assert [row[2] for row in read_csv_rows(csv_dir)[1:]] == [
        "north_1_630",
        "north_1_630",
        "south_630",
    ]
    assert run("batch", source=csv_dir, output=root) == 0
    assert (
        run("speed", source=csv_dir, output=root, limit=10, window=5, threshold=2) == 0
    )
    assert run("serve", output=root, busy=0.2) == 0
    assert read_serving_rows(root) == EXPECTED_SERVING_ROWS
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("popular_items|", "YES|", "Overloaded|"))


def test_run_all_and_publish_zones_write_all_tables(exports, tmp_path, root):
    assert run("run-all", source=exports, output=tmp_path / "work") == 0
    assert run("publish-zones", source=tmp_path / "work", output=root) == 0
    assert read_serving_rows(root) == EXPECTED_SERVING_ROWS
    assert all(
        Path(table.location(root), "_SUCCESS").exists() for table in zones.ALL_TABLES
    )


def test_builds_serving_view_from_archived_stream(history, tmp_path, root, capsys):
    stream_dir = tmp_path / "stream"
    archive_dir = tmp_path / "archive"
    assert run("publish", source=history, output=stream_dir, limit=2, echo=1) == 0
    assert json.loads(capsys.readouterr().out)["item_name"] == "Naan, plain"
    assert run("archive", source=stream_dir, output=archive_dir) == 0
    assert run("publish", source=history, output=stream_dir) == 0
    assert len(read_text_lines(archive_dir / "raw")) == 2
    assert (
        run("archive", source=stream_dir, output=archive_dir, compression="gzip") == 0
    )
    assert (
        sum(
            gzip.decompress(part.read_bytes()).count(b"\n")
            for part in archive_dir.rglob("part-*.gz")
        )
        == 1
    )
    assert run("serve-archive", source=archive_dir, output=root) == 0
    assert read_serving_rows(root) == EXPECTED_SERVING_ROWS
    assert run("rates", source=archive_dir) == 0
    assert capsys.readouterr().out.count("consume") == 2


def test_builds_streaming_serving_view_from_deduplicated_events(
    history, tmp_path, root, capsys
):
    stream_dir = tmp_path / "stream"
    deduplicated_dir = tmp_path / "unique"
    assert run("publish", source=history, output=stream_dir) == 0
    assert run("peek", source=stream_dir, max_records=1) == 0
    assert capsys.readouterr().out.count('{"event_id"') == 2
    assert (
        run("stream", "unique-events", source=stream_dir, output=deduplicated_dir) == 0
    )
    flags = {
        "source": deduplicated_dir / "events",
        "history": history,
        "output": root,
        "recent_windows": 3,
    }
    assert run("stream", "serving-view", **flags) == 0
    assert run("stream", "serving-view", "--compact", **flags) == 0
    assert read_serving_rows(root) == EXPECTED_SERVING_ROWS


def test_streaming_jobs_read_publish_output_directly(history, tmp_path, root, capsys):
    assert run("publish", source=history, output=tmp_path) == 0
    assert (
        run("stream", "serving-view", source=tmp_path, history=history, output=root)
        == 0
    )
    assert read_serving_rows(root) == EXPECTED_SERVING_ROWS
    assert (
        run(
            "stream", "window-corrections", source=tmp_path, output=tmp_path / "minutes"
        )
        == 0
    )
    assert run("inspect", source=tmp_path) == 0
    stdout = capsys.readouterr().out
    assert "2015-09-01 14:42:00|  true|" in stdout and stdout.count('{"event_id"') == 2


def test_peek_reads_from_connector(spark, root, capsys):
    columns = [
        "binary('k') AS key",
        "binary('hello') AS value",
        "0 AS partition",
        "id AS offset",
        "now() AS timestamp",
    ]
    spark.range(5).selectExpr(*columns).write.parquet(f"{root}/topic")
    assert (
        run("peek", connector="parquet", option=f"path={root}/topic", max_records=2)
        == 0
    )
    assert capsys.readouterr().out.count("hello") == 2


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("command", "tables", "written"),
    [
        (
            "append",
            {"source": "raw_order_lines", "prices": "price_lists"},
            "processed/order_deliveries",
        ),
        (
            "upsert",
            {"source": "order_events", "history": "order_items"},
            "processed/combined_orders",
        ),
        (
            "refresh-workload",
            {"source": "order_events", "history": "order_items"},
            "batch-results/daily_workload",
        ),
        (
            "merge-prices",
            {"source": "source_files", "prices": "price_lists"},
            "processed/merged_prices",
        ),
        (
            "reclassify",
            {"source": "order_items", "rules": "station_rules"},
            "processed/combined_orders",
        ),
        ("compact-archive", {"source": "archive_lines"}, "quarantine/archive_lines"),
        ("preview", {"source": "order_items"}, "first_events_jsonl"),
    ],
)
def test_commands_write_output_tables(
    spark, awkward_dir, tmp_path, command, tables, written
):
    root = tmp_path / command
    assert (
        run(
            command,
            output=root,
            **{flag: f"{awkward_dir}/{name}.parquet" for flag, name in tables.items()},
        )
        == 0
    )
    assert list(Path(root, written).rglob("part-*"))


def test_query_and_peek_print_results(spark, awkward_dir, capsys):
    assert run("query", name="dataset_profile", source=awkward_dir) == 0
    assert (
        run("peek", source=f"{awkward_dir}/stream_records.parquet", max_records=1) == 0
    )
    stdout = capsys.readouterr().out
    assert "unique_orders" in stdout and stdout.count("shard-") == 4


def test_user_error_prints_one_line_and_returns_exit_code_1(spark, root, capsys):
    assert run("prepare", source=f"{root}/nowhere", output=root) == 1
    assert (
        capsys.readouterr().err
        == f"error: the folder of raw exports was not found: {root}/nowhere\n"
    )


def test_prepare_fails_on_unrecognised_source_file(spark, tmp_path, root, capsys):
    (tmp_path / "june.csv").write_text("Item Name,Price\n")
    assert run("prepare", source=tmp_path, output=root) == 1
    assert (
        f"cannot tell the restaurant and kind of file:{tmp_path}/june.csv"
        in capsys.readouterr().err
    )


def test_readme_lists_every_query_and_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    names = [
        *QUERIES,
        *STREAM_JOBS,
        *[command.__name__.replace("_", "-") for command in COMMANDS],
    ]
    assert [name for name in names if f"`{name}" not in readme] == []


def test_every_command_has_help(capsys):
    commands = [[command.__name__.replace("_", "-")] for command in COMMANDS]
    for args in [
        [],
        ["stream"],
        *commands,
        *[["stream", name] for name in STREAM_JOBS],
    ]:
        with pytest.raises(SystemExit, match="0"):
            run(*args, "--help")
        assert capsys.readouterr().out.startswith("usage: ticketrail")
