"""Record counts and throughput for each publisher or consumer run."""

import logging
import time
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, try_divide
from pyspark.sql.types import DoubleType

from ticketrail.schemas import LONG, TEXT, build_schema
from ticketrail.sources import files
from ticketrail.sources.archive import run_stamp
from ticketrail.sources.tables import conform_to_schema, read_table

log = logging.getLogger(__name__)

RUN_LOG = "reports/transfers"

_RUN_LOG_SCHEMA = build_schema(
    job=TEXT, run=TEXT, records=LONG, failed=LONG, elapsed_seconds=DoubleType()
)


@dataclass
class TransferMetrics:
    """Counters for one run, timed from instantiation. ``failed`` counts records that were not valid JSON."""

    job: str
    run: str = field(default_factory=run_stamp)
    records: int = 0
    failed: int = 0
    elapsed_seconds: float = 0.0

    def __post_init__(self) -> None:
        self._started = time.monotonic()

    def add(self, records: int, failed: int = 0) -> None:
        """Add newly written records to the counters and log progress."""
        self.records += records
        self.failed += failed
        self.elapsed_seconds = time.monotonic() - self._started
        rate = self.records / self.elapsed_seconds
        log.info(
            "%s run %s: %d records, %d failed, in %.1f s (%.0f per second)",
            *asdict(self).values(),
            rate
        )


def record_transfer(spark: SparkSession, metrics: TransferMetrics, root: str) -> None:
    """Append a completed run's metrics to the run log under ``root``."""
    columns = [lit(value).alias(name) for name, value in asdict(metrics).items()]
    run_df = conform_to_schema(
        spark.range(1, numPartitions=1).select(columns), _RUN_LOG_SCHEMA
    )
    run_df.write.mode("append").parquet(files.join(root, RUN_LOG))


def transfer_rates(spark: SparkSession, root: str) -> DataFrame:
    """Return every logged run with its throughput in records per second."""
    runs_df = read_table(
        spark, files.join(root, RUN_LOG), _RUN_LOG_SCHEMA, "the log of transfers"
    )
    return runs_df.withColumn(
        "records_per_second",
        coalesce(try_divide("records", "elapsed_seconds"), lit(0.0)),
    )
