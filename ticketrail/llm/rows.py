"""Shared operator helpers for packing, updating and sampling rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

ROW = "row"


def pack_rows(df: DataFrame, **derived: Column) -> DataFrame:
    """Pack the input columns into one struct to avoid name collisions, and add the ``derived`` columns."""
    return df.select(
        struct("*").alias(ROW),
        *[column.alias(name) for name, column in derived.items()]
    )


def unpack_rows(df: DataFrame, **results: Column | str) -> DataFrame:
    """Restore the original columns and append ``results``, which replace columns of the same name."""
    original_columns = [
        col(ROW)[name].alias(name)
        for name in df.schema[ROW].dataType.names
        if name.lower() not in results
    ]
    result_columns = [
        (col(column) if isinstance(column, str) else column).alias(name)
        for name, column in results.items()
    ]
    return df.select(*original_columns, *result_columns)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` field of packed documents, and update ``n_chars`` if present."""
    row = col(ROW).withField("text", text)
    if "n_chars" in docs.schema[ROW].dataType.names:
        row = row.withField("n_chars", coalesce(length(text), lit(0)).cast("long"))
    return docs.withColumn(ROW, row)


def bounded_sample(
    df: DataFrame, size: Column, max_rows: int, max_size: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows for model training, with total ``size`` capped at roughly ``max_size``.

    Rows are selected and ordered by a hash of their values, so the sample does not depend on partitioning.
    """
    row_count, total_size = df.agg(count("*"), F.sum(size)).first()
    fraction = min(max_rows / max(row_count, 1), max_size / max(total_size or 0, 1))
    row_hash = xxhash64(*df.columns)
    return (
        df.where(shiftrightunsigned(row_hash, 11) < fraction * 2.0**53)
        .orderBy(row_hash)
        .limit(max_rows)
    )
