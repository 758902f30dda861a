"""Parquet tables written in numbered batches to make writes idempotent.

Each batch has its own folder, ``batch=<number>``. Retrying a batch after a failure overwrites
that folder, and readers load only the folders that Spark has marked as complete.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, create_map, lit, max_by, struct
from pyspark.sql.types import StructType

from ticketrail import schemas
from ticketrail.sources import files
from ticketrail.sources.buckets import MAX_MARKS, RangeBuckets
from ticketrail.sources.tables import (
    conform_to_schema,
    create_empty_df,
    create_overwrite_writer,
)

_BATCH = "batch="
_SNAPSHOT = "_snapshots/until="
_MERGED = "merged"
_VERSION = "written_in_batch"


def _list_batch_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(
        int(path.rsplit("=", 1)[1])
        for path in files.matching(spark, folder, f"{prefix}*")
    )


def get_batch_path(folder: str, batch_id: int) -> str:
    """Return the path of one batch of the table in ``folder``."""
    return files.join(folder, f"{_BATCH}{batch_id}")


class AppendTable:
    """An append-only table that is the union of its batches. ``buckets`` enables range reads at a bounded cost."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        buckets: RangeBuckets | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.buckets = buckets
        self._stored_schema = schema

    def batch_numbers(self) -> list[int]:
        """Return the IDs of the complete batches in ascending order. Only the latest batch can be incomplete."""
        batch_ids = _list_batch_numbers(self.spark, self.folder, _BATCH)
        if batch_ids and not files.is_complete(
            self.spark, get_batch_path(self.folder, batch_ids[-1])
        ):
            batch_ids.pop()
        return batch_ids

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write ``df`` as one batch, overwriting any earlier attempt, and return the stored rows."""
        batch_path = get_batch_path(self.folder, batch)
        df = conform_to_schema(df, self._stored_schema)
        observation = Observation()
        if self.buckets:
            df = df.observe(
                observation, collect_set(self.buckets.number()).alias("buckets")
            )
        create_overwrite_writer(df, batch_path).parquet(batch_path)
        for bucket in observation.get["buckets"] if self.buckets else []:
            files.make_folder(
                self.spark, get_batch_path(self._generation(bucket), batch)
            )
        return self._load([batch_path]).select(self.schema.names)

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the batch after the last complete one. Concurrent writers are not supported."""
        return self.write(df, max(self.batch_numbers(), default=-1) + 1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches earlier than ``before``."""
        return self._load(self._folders(before))

    def last_batch(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables in which each batch holds the full state."""
        batch_ids = self.batch_numbers() if before is None else range(before)
        return self._load(
            [get_batch_path(self.folder, batch_id) for batch_id in batch_ids[-1:]]
        )

    def around(self, df: DataFrame, before: int, margin: int = 0) -> DataFrame:
        """Read the rows within ``margin`` of the values in ``df``, from batches earlier than ``before``.

        The result may include other rows from the same buckets.
        """
        buckets, is_in_range = (
            self.buckets.around(df, margin) if before else ([], lit(False))
        )
        return self.in_buckets(buckets, before).where(is_in_range)

    def in_buckets(self, buckets: Iterable[int], before: int) -> DataFrame:
        """Read the rows in ``buckets`` from batches earlier than ``before``.

        Only the table's writer may call this, because it also compacts buckets.
        """
        merged_paths, batches_by_bucket = [], {}
        for bucket in buckets:
            generation_path = self._generation(bucket)
            bucket_paths = [
                path
                for path in [files.join(generation_path, _MERGED)]
                if files.exists(self.spark, path)
            ]
            marked_batch_ids = _list_batch_numbers(self.spark, generation_path, _BATCH)
            if (
                len(
                    batch_ids := [
                        batch_id for batch_id in marked_batch_ids if batch_id < before
                    ]
                )
                >= MAX_MARKS
            ):
                generation_path = self._generation(bucket, ahead=1)
                for unmerged_id in marked_batch_ids[len(batch_ids) :]:
                    files.make_folder(
                        self.spark, get_batch_path(generation_path, unmerged_id)
                    )
                merged_df = self._assembled(bucket_paths, {bucket: batch_ids}).orderBy(
                    self.buckets.column
                )
                bucket_paths = [files.join(generation_path, _MERGED)]
                batch_ids = []
                create_overwrite_writer(merged_df, bucket_paths[0]).parquet(
                    bucket_paths[0]
                )
            merged_paths += bucket_paths
            batches_by_bucket |= {bucket: batch_ids} if batch_ids else {}
        return self._assembled(merged_paths, batches_by_bucket).select(
            self.schema.names
        )

    def _generation(self, bucket: int, ahead: int = 0) -> str:
        """Return the generation folder that holds a bucket's markers, offset by ``ahead`` generations.

        The current generation is the latest whose merged data is complete. Generation 0 has no merged data.
        """
        bucket_path = files.join(self.folder, "_buckets", str(bucket))
        merge_count = files.count_matching(
            self.spark, bucket_path, files.join("*", _MERGED, files.SUCCESS_MARKER)
        )
        return files.join(bucket_path, str(merge_count + ahead))

    def _assembled(
        self, merged_paths: list[str], batches_by_bucket: dict[int, list[int]]
    ) -> DataFrame:
        """Union the merged data with each bucket's rows from the batches that it has not merged yet."""
        if not batches_by_bucket:
            return self._current(self._load(merged_paths))
        paths = {
            get_batch_path(self.folder, batch_id)
            for batch_ids in batches_by_bucket.values()
            for batch_id in batch_ids
        }
        first_batch_by_bucket = create_map(
            *[
                lit(value)
                for bucket, batch_ids in batches_by_bucket.items()
                for value in (bucket, batch_ids[0])
            ]
        )
        unmerged_df = (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        unmerged_df = unmerged_df.where(
            col("batch") >= first_batch_by_bucket[self.buckets.number()]
        ).select(self._stored_schema.names)
        return self._current(self._load(merged_paths).union(unmerged_df))

    def compact(self) -> None:
        """Compact the older batches into one snapshot, which readers then load instead.

        This can run concurrently with the table's writer. The latest batch is excluded because a
        restart may replay it. The snapshot is sorted by the first column, so that a filter on that
        column skips most of its files.
        """
        batch_ids = self.batch_numbers()
        if batch_ids and len(paths := self._folders(before=batch_ids[-1])) > 1:
            snapshot_path = self._snapshot(batch_ids[-1])
            snapshot_df = self._current(self._load(paths)).orderBy(self.schema.names[0])
            create_overwrite_writer(snapshot_df, snapshot_path).parquet(snapshot_path)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _snapshot(self, until: int) -> str:
        return files.join(self.folder, f"{_SNAPSHOT}{until}")

    def _folders(self, before: int | None) -> list[str]:
        """Return the paths of the latest usable snapshot, if any, and the batches that follow it."""
        upper_bound = math.inf if before is None else before
        batch_ids = [
            batch_id for batch_id in self.batch_numbers() if batch_id < upper_bound
        ]
        for until in reversed(_list_batch_numbers(self.spark, self.folder, _SNAPSHOT)):
            if until <= upper_bound and files.is_complete(
                self.spark, self._snapshot(until)
            ):
                batch_paths = [
                    get_batch_path(self.folder, batch_id)
                    for batch_id in batch_ids
                    if batch_id >= until
                ]
                return [self._snapshot(until), *batch_paths]
        return [get_batch_path(self.folder, batch_id) for batch_id in batch_ids]

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)


class UpsertTable(AppendTable):
    """A merge-on-read table: each batch holds the changed rows, and reads return the latest row per key.

    Write cost depends on the size of the change, not the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: RangeBuckets | None = None,
    ):
        super().__init__(spark, folder, schema, buckets)
        self.keys = list(keys)
        self._stored_schema = schemas.concat_schemas(
            schema, schemas.build_schema(**{_VERSION: schemas.LONG})
        )

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        return super().write(df.withColumn(_VERSION, lit(batch)), batch)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row per key, optionally considering only batches earlier than ``before``."""
        paths = self._folders(before)
        stored_df = self._load(paths)
        return (self._current(stored_df) if len(paths) > 1 else stored_df).select(
            self.schema.names
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        values = struct(*[name for name in stored_df.columns if name not in self.keys])
        latest_df = stored_df.groupBy(self.keys).agg(
            max_by(values, _VERSION).alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*").select(stored_df.columns)
