"""File system helpers built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession

from ticketrail.errors import InvalidInputError, MissingInputError

SUCCESS_MARKER = "_SUCCESS"
_WORK_IN_PROGRESS = "_temporary"


def join(root: str, *parts: str) -> str:
    """Join path segments onto ``root``."""
    return "/".join([root.rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with its file system scheme."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing folder."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file."""
    return exists(spark, location) and not is_folder(spark, location)


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def make_unique_folder(
    spark: SparkSession, parent: str, label: str, remove_at_exit: bool
) -> str:
    """Create a uniquely named folder under ``parent`` and return its path."""
    location = join(parent, f"{label}-{uuid4().hex}")
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)
    if remove_at_exit:
        fs.deleteOnExit(path)
    return location


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, join(folder, pattern))
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under ``folder`` that match a glob pattern, without fetching their names."""
    fs, path = _resolve_hadoop_path(spark, join(folder, pattern))
    return len(fs.globStatus(path) or [])


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def is_readable(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is not partial output from an interrupted write."""
    if not exists(spark, location):
        return False
    return not exists(spark, join(location, _WORK_IN_PROGRESS)) or is_complete(
        spark, location
    )


def require_input(spark: SparkSession, location: str, what: str) -> None:
    """Fail fast if an input is missing or partially written."""
    if not is_readable(spark, location):
        reason = (
            "was not written completely" if exists(spark, location) else "was not found"
        )
        raise MissingInputError(f"{what} {reason}: {location}")


def require_no_source_overlap(
    spark: SparkSession, target: str, sources: list[str]
) -> None:
    """Raise if overwriting ``target`` would delete any of its own source files."""
    fs, path = _resolve_hadoop_path(spark, target)
    target_uri = urlsplit(join(fs.makeQualified(path).toUri().toString(), ""))
    if any(
        uri[:2] == target_uri[:2] and uri.path.startswith(target_uri.path)
        for uri in map(urlsplit, sources)
    ):
        raise InvalidInputError(
            f"refusing to replace {target}: it holds the job's own input"
        )
