"""Render conversations as training text, with a loss mask over the assistant's messages."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from ticketrail.errors import InvalidInputError, require_columns, require_positive
from ticketrail.llm.template_compiler import Template
from ticketrail.llm.words import limit_arrow_batch_size, to_utf8
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.ordering import with_row_number
from ticketrail.sources.scratch import stage_to_parquet

TURNS_PER_PART = 4096

TAGS = {"turn_start": "<turn>", "text_start": "<text>", "turn_end": "</turn>"}
TAGGED_TEMPLATE = r"""
{%- for message in messages -%}
    {{ turn_start }}{{ message.role | escape }}{{ text_start }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ turn_end ~ '\n' }}
{%- endfor -%}
"""

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "piece": pa.int32(),
        "opens": pa.bool_(),
        "closes": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_ROWS_PER_BATCH = 256
_CHARS_PER_BATCH = 2**22


class ChatFormat:
    """A chat template with an ``escape`` filter that keeps control strings out of message text.

    Backslashes and the first character of each control string are escaped as ``\\x<hex code>;``. This leaves no
    control string for a tokenizer to match, and ``unescape`` restores the original text exactly.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str],
        constants: Mapping | None = None,
    ):
        if not all(
            re.fullmatch(r"[^\w;\\][^\\]*", control) for control in control_strings
        ):
            raise InvalidInputError(
                "a control string must start with a sign other than ';' and have no backslash"
            )
        escape_patterns = [
            r"\\",
            *(f"(?={re.escape(control)})." for control in control_strings),
        ]
        self._risky = re.compile("|".join(escape_patterns), re.DOTALL)
        self.template = Template(source, constants, {"escape": self.escape})

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``."""
        return self._risky.sub(lambda match: f"\\x{ord(match[0]):x};", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` and return the original text."""
        return re.sub(r"\\x([0-9a-f]+);", lambda match: chr(int(match[1], 16)), text)


def tagged_format() -> ChatFormat:
    """Return the format that renders each turn as ``<turn>role<text>text</turn>`` followed by a newline."""
    return ChatFormat(TAGGED_TEMPLATE, list(TAGS.values()), TAGS)


def parse_tagged(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``tagged_format`` into one ``(role, content)`` pair per turn."""
    turns = re.findall(
        "{turn_start}(.*?){text_start}(.*?){turn_end}\n".format(**TAGS), text, re.DOTALL
    )
    return [
        (ChatFormat.unescape(role), ChatFormat.unescape(content))
        for role, content in turns
    ]


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``text`` and ``loss_spans`` (in code points).

    The template receives ``messages``, each with ``role`` and ``content``, ordered by turn (nulls last), then role
    and text. A null role or text is treated as empty. Duplicate rows are kept as repeated turns, and all rows with
    a null ``conv_id`` form one conversation.

    A conversation of up to ``turns_per_part`` turns produces one row, regardless of turn numbering. A longer one is
    split into ``part``s of that many distinct turn numbers, and further into ``piece``s if a part still has too many
    rows. ``opens`` and ``closes`` flag a conversation's first and last row, and are also passed to the template.
    """
    require_columns(("the conversations", turns, ["conv_id", "turn", "role", "text"]))
    require_positive(turns_per_part=turns_per_part)
    limit_arrow_batch_size(turns)
    turn = col("turn").cast("long")
    df = turns.select(
        col("conv_id").cast("long"),
        turn,
        to_utf8("role").alias("role"),
        to_utf8("text").alias("text"),
    )
    df = _with_parts(df, turns_per_part).repartition("conv_id", "part")
    sorted_df = df.sortWithinPartitions(
        "conv_id", "part", asc_nulls_last("turn"), "role", "text"
    )
    return sorted_df.mapInArrow(
        partial(_format_batches, chat_format.template, turns_per_part),
        from_arrow_schema(FORMATTED_SCHEMA),
    )


def _with_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part`` and its conversation's ``last_part``. Turns are ranked only in long conversations."""
    single_part_df = df.withColumns(
        dict.fromkeys(["part", "last_part"], lit(0).cast("long"))
    )
    turn_counts = df.groupBy("conv_id").count()
    long_conv_ids = stage_to_parquet(
        turn_counts.where(col("count") > turns_per_part).select("conv_id"),
        "long-conversations",
    )
    if long_conv_ids.isEmpty():
        return single_part_df
    long_conv_df = lookup_join(df, long_conv_ids, ["conv_id"], "semi")
    turn_numbers = stage_to_parquet(
        long_conv_df.select("conv_id", "turn").distinct(), "turn-numbers"
    )
    ranked_df = with_row_number(
        turn_numbers, [col("turn").isNull(), "turn"], ["conv_id"]
    )
    parts = stage_to_parquet(
        ranked_df.selectExpr(
            "conv_id", "turn", f"(position - 1) div {turns_per_part} AS part"
        ),
        "parts",
    )
    parts = lookup_join(
        parts,
        parts.groupBy("conv_id").agg(F.max("part").alias("last_part")),
        ["conv_id"],
    )
    return lookup_join(single_part_df, long_conv_ids, ["conv_id"], "anti").unionByName(
        lookup_join(long_conv_df, parts, ["conv_id", "turn"])
    )


def _format_batches(
    template: Template, max_turns: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for piece in _pieces(
        template, max_turns, (row for batch in batches for row in batch.to_pylist())
    ):
        buffer.append(piece)
        buffered_chars += len(piece["text"])
        if len(buffer) == _ROWS_PER_BATCH or buffered_chars >= _CHARS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, FORMATTED_SCHEMA)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, FORMATTED_SCHEMA)


def _pieces(template: Template, max_turns: int, rows: Iterable[dict]) -> Iterator[dict]:
    for (conv_id, part, last_part), part_rows in groupby(
        rows, itemgetter("conv_id", "part", "last_part")
    ):
        message_iter = map(_row_to_message, part_rows)
        piece = 0
        messages = list(islice(message_iter, max_turns))
        while messages:
            next_messages = list(islice(message_iter, max_turns))
            boundary_flags = {
                "opens": part == piece == 0,
                "closes": part == last_part and not next_messages,
            }
            text, spans = template.render(messages=messages, **boundary_flags)
            yield {
                "conv_id": conv_id,
                "part": part,
                "piece": piece,
                **boundary_flags,
                "text": text,
                "loss_spans": spans,
            }
            piece, messages = piece + 1, next_messages


def _row_to_message(row: dict) -> dict:
    return {
        "role": row["role"].decode(errors="replace"),
        "content": row["text"].decode(errors="replace"),
    }
