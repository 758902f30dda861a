"""Output type conversions for query results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MONEY_TOTAL_COLUMNS = [
    "total_value",
    "historical_order_value",
    "recent_order_value",
    "late_value",
]


def cast_totals_to_double(df: DataFrame) -> DataFrame:
    """Cast monetary totals to double for output. They are aggregated and stored as exact decimals."""
    return df.withColumns(
        {
            name: col(name).cast("double")
            for name in MONEY_TOTAL_COLUMNS
            if name in df.columns
        }
    )
