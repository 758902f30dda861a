"""Command-line interface. Each command's flags are generated from the signature of its function or job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from ticketrail.commands import COMMANDS, Options, open_records, open_stream, open_table
from ticketrail.errors import TicketrailError
from ticketrail.session import build_session
from ticketrail.streaming.alerts import OverloadAlerts
from ticketrail.streaming.corrections import WindowCorrections
from ticketrail.streaming.job import StreamJob
from ticketrail.streaming.layers import LiveLayers
from ticketrail.streaming.lines import PreparedLines
from ticketrail.streaming.queues import OrderQueues
from ticketrail.streaming.records import IngestCounters, LateEvents, UniqueEvents
from ticketrail.streaming.sequenced import SequencedJob
from ticketrail.streaming.sessions import RushSessions
from ticketrail.streaming.totals import (
    KitchenWorkload,
    LoadAgainstHistory,
    OrderCompletion,
    PopularItems,
)
from ticketrail.streaming.windows import CountWindows, LiveServingView, TimeWindows

STREAM_JOBS = {
    "count-windows": CountWindows,
    "time-windows": TimeWindows,
    "serving-view": LiveServingView,
    "kitchen-workload": KitchenWorkload,
    "overload-alerts": OverloadAlerts,
    "load-against-history": LoadAgainstHistory,
    "rush-sessions": RushSessions,
    "order-completion": OrderCompletion,
    "order-queues": OrderQueues,
    "popular-items": PopularItems,
    "prepare-lines": PreparedLines,
    "ingest-counters": IngestCounters,
    "unique-events": UniqueEvents,
    "late-events": LateEvents,
    "all-layers": LiveLayers,
    "window-corrections": WindowCorrections,
}

# Static input tables for streaming jobs, keyed by parameter name.
_STATIC_TABLES = {"history": "order_items", "price_lists": "price_lists"}

_FLAG_HELP = {
    "source": "where to read",
    "output": "the root folder to write below",
    "history": "the prepared history",
    "manifest": "a table of path, restaurant_id and kind that lists the files to read",
    "prices": "the stored price lists",
    "strict": "stop if an order file has missing or ambiguous columns",
    "one_price_per_item": "use only the highest listed price, so that conflicting lists repeat no lines",
    "threshold": "the lines for one station that raise an alert",
    "connector": "the name of a Spark data source, such as kafka",
    "option": "a setting for the connector; may be repeated",
    "every": "keep running at this interval, such as '30 seconds', instead of stopping when caught up",
    "compression": "a codec for the archive files, such as gzip",
    "lateness_seconds": "drop events later than this, which bounds the ids that must be remembered",
    "compact": "do not read the stream; merge the batches that the job has stored",
}


class _CollectOptions(argparse.Action):
    def __call__(self, parser, namespace, key_value, option_string=None) -> None:
        key, _, value = key_value.partition("=")
        setattr(
            namespace, self.dest, {**(getattr(namespace, self.dest) or {}), key: value}
        )


def _run_stream(
    job_type: type[StreamJob],
    spark: SparkSession,
    output: str,
    source: str | None = None,
    connector: str | None = None,
    option: Options | None = None,
    every: str | None = None,
    compact: bool = False,
    **settings: object,
) -> DataFrame | None:
    for name in _STATIC_TABLES.keys() & settings:
        settings[name] = open_table(spark, settings[name], _STATIC_TABLES[name])
    job = job_type(spark, output, **settings)
    if compact:
        return job.compact()
    if isinstance(job, SequencedJob) and not (connector or every):
        return job.replay(open_records(spark, source))
    job.start(
        open_stream(spark, job.source_table, source, connector, option), every
    ).awaitTermination()
    return job.result()


def _add_flags(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if name in ("spark", "root", "settings"):
            continue
        flag = "--" + name.replace("_", "-")
        help_text = _FLAG_HELP.get(name, "")
        arg_type = parameter.annotation
        arg_type = (
            get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
        )
        if parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, help=help_text)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif arg_type == Options:
            parser.add_argument(
                flag, action=_CollectOptions, metavar="KEY=VALUE", help=help_text
            )
        else:
            default_suffix = (
                "" if parameter.default is None else f" (default: {parameter.default})"
            )
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help=help_text + default_suffix,
            )


def _add_command(subparsers, name: str, handler: Callable, *targets: Callable) -> None:
    summary = inspect.getdoc(targets[-1]).splitlines()[0].replace("``", "")
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(run=handler)
    for target in targets:
        _add_flags(parser, target)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "ticketrail", description="Restaurant order and kitchen workload analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        help="the number of result rows to print (default: 100)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(subparsers, command.__name__.replace("_", "-"), command, command)
    stream_subparsers = subparsers.add_parser(
        "stream", help="Run a streaming job."
    ).add_subparsers(required=True, metavar="JOB")
    for name, job_type in STREAM_JOBS.items():
        handler = partial(_run_stream, job_type)
        _add_command(stream_subparsers, name, handler, handler, job_type)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    handler = args.pop("run")
    master = args.pop("master")
    num_rows = args.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ticketrail").setLevel(logging.INFO)
    try:
        result_df = handler(
            SparkSession.getActiveSession() or build_session(master), **args
        )
    except TicketrailError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result_df is not None and num_rows:
        result_df.show(num_rows, truncate=80)
    return 0
