"""Lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``lookup_df`` to ``df`` on ``join_keys``, avoiding stragglers on skewed keys.

    There is no broadcast hint, as the lookup table may grow with the data. Adaptive query execution (AQE)
    broadcasts it if it is small at runtime, and otherwise splits skewed partitions across tasks.
    AQE can only split a join that does not share its shuffle with an upstream or downstream aggregation,
    and a null-safe join never shares it.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
