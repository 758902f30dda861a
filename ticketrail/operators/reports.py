"""Batch layer reports over the full history.

In all reports, ``order_count`` counts order lines, not orders.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from ticketrail import schemas
from ticketrail.errors import require_columns
from ticketrail.operators.ordering import with_row_number
from ticketrail.operators.ranking import descending, top_n_per_group
from ticketrail.sources.scratch import checkpoint

TOP_ITEMS = 10


@dataclass(frozen=True)
class Report:
    """A batch report definition. Ranks by the first measure descending, or by group key if ``group_order`` is set."""

    name: str
    group: str
    measures: tuple[str, ...]
    group_order: bool = False
    top_only: bool = False

    def order(self) -> list[Column]:
        """Return the report's ascending sort expressions, with the group key as tiebreaker."""
        return [
            col(self.group) if self.group_order else -col(self.measures[0]),
            col(self.group),
        ]


KITCHEN_WORKLOAD = Report(
    "kitchen_workload",
    "kitchen_station",
    ("order_count", "total_quantity", "total_value"),
)
REPORTS = [
    Report("orders_by_restaurant", "restaurant_id", ("order_count",)),
    Report("orders_by_hour", "order_hour", ("order_count",), group_order=True),
    Report("popular_items", "item_name", ("total_quantity",), top_only=True),
    Report("revenue_by_restaurant", "restaurant_id", ("total_value",)),
    KITCHEN_WORKLOAD,
]


def line_totals() -> list[Column]:
    """Return the aggregates shared by most reports: line count, total quantity and total value."""
    return [
        count("*").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("order_item_value").alias("total_value"),
    ]


def summed_totals() -> list[Column]:
    """Return the aggregates that roll up rows pre-aggregated with :func:`line_totals`."""
    return [F.sum(name).alias(name) for name in schemas.LINE_TOTALS.names]


def kitchen_workload(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate line count, quantity and value by ``keys`` and kitchen station."""
    return lines.groupBy(*keys, "kitchen_station").agg(*line_totals())


def batch_reports(lines: DataFrame, top_n: int = TOP_ITEMS) -> dict[Report, DataFrame]:
    """Return an unsorted DataFrame for each of the five reports.

    A single job computes them all. Each aggregation scans only the columns it needs, which takes half the
    time of grouping sets over a shared scan.
    """

    def aggregate_by(group_key: str) -> DataFrame:
        measures = dict.fromkeys(
            name
            for report in REPORTS
            if report.group == group_key
            for name in report.measures
        )
        return (
            lines.groupBy(group_key)
            .agg(*line_totals())
            .select(lit(group_key).alias("grouped_by"), group_key, *measures)
        )

    totals = checkpoint(
        _union_by_name(
            [
                aggregate_by(group_key)
                for group_key in dict.fromkeys(report.group for report in REPORTS)
            ]
        )
    )

    def build_report(report: Report) -> DataFrame:
        df = totals.where(col("grouped_by") == report.group).select(
            report.group, *report.measures
        )
        return (
            top_n_per_group(df, report.order(), top_n).drop("position")
            if report.top_only
            else df
        )

    return {report: build_report(report) for report in REPORTS}


def stack_reports(reports: dict[Report, DataFrame]) -> DataFrame:
    """Union the reports and rank the rows within each one. Measures missing from a report are null."""
    report_dfs = [
        df.select(
            lit(report.name).alias("report"),
            col(report.group).cast("string").alias("group_value"),
            report.order()[0].cast(schemas.MONEY_TOTAL).alias("sort_value"),
            *report.measures,
        )
        for report, df in reports.items()
    ]
    ranked = with_row_number(
        checkpoint(_union_by_name(report_dfs)),
        ["sort_value", "group_value"],
        ["report"],
        "report_rank",
    )
    return ranked.select(
        "report", "report_rank", "group_value", *schemas.LINE_TOTALS.names
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def dataset_profile(lines: DataFrame) -> DataFrame:
    """Return one row with the history's row count, exact distinct order and item counts, and time range."""
    return lines.agg(
        count("*").alias("total_rows"),
        count_distinct("order_id").alias("unique_orders"),
        count_distinct("item_name").alias("unique_items"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def value_frequencies(
    lines: DataFrame, columns: Sequence[str] = ("restaurant_id", "kitchen_station")
) -> DataFrame:
    """Count each non-null value in the given columns, ranked per column by descending frequency."""
    require_columns(("the table to profile", lines, columns))
    string_values = lines.select([col(column).cast("string") for column in columns])
    counts = (
        string_values.unpivot([], list(columns), "column_name", "column_value")
        .where(col("column_value").isNotNull())
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"))
    )
    most_frequent_first = [descending("row_count"), "column_value"]
    return with_row_number(
        checkpoint(counts), most_frequent_first, ["column_name"], "frequency_rank"
    )
