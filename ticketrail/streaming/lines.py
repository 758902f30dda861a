"""Clean and enrich raw order lines as they arrive."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.jobs.support import observe_metrics
from ticketrail.operators import cleaning
from ticketrail.operators.partitioning import spread
from ticketrail.operators.preparation import enrich_lines
from ticketrail.operators.pricing import highest_prices
from ticketrail.schemas import (
    LONG,
    ORDER_ITEMS,
    TEXT,
    concat_schemas,
    build_schema,
    drop_fields,
)
from ticketrail.sources.scratch import stage_to_parquet
from ticketrail.streaming.job import StreamJob, cached

log = logging.getLogger(__name__)


class PreparedLines(StreamJob):
    """Clean, price and route raw lines per micro-batch. Event IDs are not assigned because more lines may arrive.

    The ``dropped_lines`` table counts lines without a parseable date per batch and restaurant.
    """

    source_table = "raw_order_lines"

    def __init__(self, spark: SparkSession, root: str, price_lists: DataFrame):
        super().__init__(spark, root)
        self.price_lists = price_lists
        self.lines = self.append_table(
            "lines",
            concat_schemas(
                build_schema(line_id=LONG), drop_fields(ORDER_ITEMS, "event_id")
            ),
        )
        self.dropped = self.append_table(
            "dropped_lines", build_schema(restaurant_id=TEXT, dropped_lines=LONG)
        )

    @cached_property
    def prices(self) -> DataFrame:
        """The highest price per item, materialized once per run to avoid recomputing it for every batch."""
        return stage_to_parquet(highest_prices(self.price_lists), "prices")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(cleaning.parse_raw_lines(spread(batch_df, "line_id"))) as parsed_df:
            self.lines.write(
                enrich_lines(cleaning.drop_undated(parsed_df), self.prices), batch_id
            )
            dropped_counts, observation = observe_metrics(
                cleaning.count_undated(parsed_df), lines=F.sum("dropped_lines")
            )
            self.dropped.write(dropped_counts, batch_id)
        log.info(
            "batch %d: %d lines dropped for an invalid date",
            batch_id,
            observation.get["lines"],
        )

    def result(self) -> DataFrame:
        return self.lines.read()
