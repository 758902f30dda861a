"""Final transformations from parsed order lines to the prepared order history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticketrail import schemas
from ticketrail.operators.ordering import with_row_number
from ticketrail.operators.pricing import LISTED_PRICE_COLUMN, backfill_prices
from ticketrail.operators.stations import assign_stations


def enrich_lines(parsed_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Backfill missing prices and add each line's value and kitchen station."""
    return assign_stations(backfill_prices(parsed_lines, prices)).drop(
        LISTED_PRICE_COLUMN, "backfilled"
    )


def assign_event_ids(
    lines: DataFrame,
    tiebreakers: Sequence[str],
    after: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Convert enriched lines to history rows with consecutive ids starting at ``after + 1``.

    Ids are ordered by event time, restaurant and order number. Lines of the same order share all three,
    so the ``tiebreakers`` columns determine their sequence.
    """
    numbered = with_row_number(
        lines,
        ["event_time", "restaurant_id", "original_order_id", *tiebreakers],
        row_count=row_count,
    )
    return numbered.withColumn("event_id", col("position") + after).select(
        schemas.ORDER_ITEMS.names
    )
