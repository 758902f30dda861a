"""Publish the prepared order history and each layer's result tables to their storage zones."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ticketrail.errors import MissingInputError
from ticketrail.jobs.layers import build_report_tables
from ticketrail.jobs.support import run_concurrently
from ticketrail.operators.reports import KITCHEN_WORKLOAD, batch_reports
from ticketrail.operators.serving import busiest_first, serving_view
from ticketrail.operators.windows import build_speed_view
from ticketrail.sources import files, zones
from ticketrail.sources.scratch import checkpoint

log = logging.getLogger(__name__)

Tables = Mapping[zones.ZoneTable, DataFrame]


def read_result_tables(spark: SparkSession, root: str) -> Tables:
    """Read the result tables that upstream jobs have finished writing under ``root``."""
    files.require_input(spark, root, "the folder of results")
    readable_tables = [
        table
        for table in zones.ALL_TABLES
        if files.is_readable(spark, table.location(root))
    ]
    return {table: table.read(spark, root) for table in readable_tables}


def compute_result_tables(order_lines: DataFrame) -> Tables:
    """Compute all eight result tables from the prepared order history."""
    spark = order_lines.sparkSession
    reports, speed_df = run_concurrently(
        spark,
        lambda: batch_reports(order_lines),
        lambda: checkpoint(build_speed_view(order_lines)),
    )
    return {
        zones.PREPARED_ORDERS: order_lines,
        **build_report_tables(reports),
        zones.SPEED_VIEW: speed_df.orderBy("window_number"),
        zones.SERVING_VIEW: busiest_first(
            serving_view(reports[KITCHEN_WORKLOAD], speed_df)
        ),
    }


def publish_zones(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Overwrite each given table in its zone and return a manifest that marks the others as ``skipped``.

    ``root`` must already exist, so that a mistyped path does not silently create a second set of zones.
    The manifest's row counts come from reading the published tables back.
    """
    if not root or not files.is_folder(spark, root):
        raise MissingInputError(
            f"the root folder to publish to was not found: {root!r}"
        )
    run_concurrently(
        spark, *[partial(table.write, df, root) for table, df in tables.items()]
    )
    log.info(
        "%d tables published below %s, %d skipped",
        len(tables),
        root,
        len(zones.ALL_TABLES) - len(tables),
    )

    def build_manifest_row(table: zones.ZoneTable) -> DataFrame:
        table_columns = [lit(table.name), lit(table.zone)]
        if table in tables:
            return table.read(spark, root).select(
                *table_columns, count("*"), lit("published")
            )
        return spark.range(1, numPartitions=1).select(
            *table_columns, lit(None).cast("long"), lit("skipped")
        )

    return reduce(DataFrame.union, map(build_manifest_row, zones.ALL_TABLES)).toDF(
        "table_name", "zone", "row_count", "status"
    )
