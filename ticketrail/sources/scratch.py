"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ticketrail.errors import InvalidInputError
from ticketrail.sources import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
KEEP_SCRATCH_CONF_KEY = "spark.ticketrail.keepScratch"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise InvalidInputError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
            )
        folder = files.make_unique_folder(
            spark, tempfile.gettempdir(), "ticketrail", not _should_keep_scratch(spark)
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder, deleted on application exit unless ``KEEP_SCRATCH_CONF_KEY`` is enabled."""
    return files.make_unique_folder(
        spark,
        get_shared_folder(spark),
        f"ticketrail-{label}",
        not _should_keep_scratch(spark),
    )


def _should_keep_scratch(spark: SparkSession) -> bool:
    return spark.conf.get(KEEP_SCRATCH_CONF_KEY, "false").lower() == "true"


def stage_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet. Use for large results whose readers benefit from column pruning."""
    spark = df.sparkSession
    folder = files.join(scratch_folder(spark, label), "rows")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Use for aggregates and iterative algorithms."""
    get_shared_folder(df.sparkSession)
    # toDF gives the columns new expression IDs; otherwise a join back to the source can fail to resolve.
    return df.toDF(*df.columns).checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each job instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)
