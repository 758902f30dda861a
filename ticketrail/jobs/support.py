"""Shared job helpers for running independent writes concurrently and collecting write metrics."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, lit


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small ones can use idle cores, and return their results.

    Every step runs to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return ``df`` with an observation that collects metrics during the write, avoiding a second pass.

    Metrics default to 0 for empty input.
    """
    observation = Observation()
    metrics = [
        coalesce(aggregate, lit(0)).alias(name)
        for name, aggregate in aggregates.items()
    ]
    return df.observe(observation, *metrics), observation
