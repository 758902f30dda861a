"""Storage locations and formats of each layer's output tables under a common root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from ticketrail import schemas
from ticketrail.schemas import LONG, MONEY_TOTAL, TEXT, build_schema
from ticketrail.sources import files
from ticketrail.sources.tables import (
    conform_to_schema,
    read_csv,
    write_csv,
    write_parquet,
)


@dataclass(frozen=True)
class ZoneTable:
    """An output table in a storage zone."""

    zone: str
    name: str
    schema: StructType
    is_report: bool = True

    def location(self, root: str) -> str:
        """Return the table's path under ``root``."""
        return files.join(root, self.zone, self.name)

    def write(self, df: DataFrame, root: str) -> None:
        """Overwrite the table, using human-readable CSV with a header for reports and Parquet otherwise."""
        write_fn = write_csv if self.is_report else write_parquet
        write_fn(conform_to_schema(df, self.schema), self.location(root))

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table stored under ``root``."""
        location = self.location(root)
        files.require_input(spark, location, self.name)
        if self.is_report:
            return read_csv(spark, location, self.schema, keep_empty_text=True)
        return (
            spark.read.schema(self.schema).parquet(location).select(self.schema.names)
        )


PREPARED_ORDERS = ZoneTable(
    "processed", "combined_orders", schemas.ORDER_ITEMS, is_report=False
)

BATCH_REPORTS = {
    report: ZoneTable("batch-results", f"batch_{report}", schema)
    for report, schema in {
        "orders_by_restaurant": build_schema(restaurant_id=TEXT, order_count=LONG),
        "orders_by_hour": build_schema(order_hour=IntegerType(), order_count=LONG),
        "popular_items": build_schema(item_name=TEXT, total_quantity=LONG),
        "revenue_by_restaurant": build_schema(
            restaurant_id=TEXT, total_revenue=MONEY_TOTAL
        ),
        "kitchen_workload": schemas.KITCHEN_WORKLOAD,
    }.items()
}
KITCHEN_WORKLOAD = BATCH_REPORTS["kitchen_workload"]

SPEED_VIEW = ZoneTable("speed-results", "speed_layer_results", schemas.SPEED_VIEW)

SERVING_VIEW = ZoneTable("serving-results", "serving_view", schemas.SERVING_VIEW)

ALL_TABLES = [PREPARED_ORDERS, *BATCH_REPORTS.values(), SPEED_VIEW, SERVING_VIEW]
