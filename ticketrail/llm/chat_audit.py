"""Parse and checksum formatted conversations to verify that no turn was lost and the loss mask is aligned."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from ticketrail.llm.chat import FORMATTED_SCHEMA, ChatFormat, parse_tagged
from ticketrail.sources.scratch import stage_to_parquet

_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_OR_PIECES_SCHEMA = pa.unify_schemas([_DIGESTS_SCHEMA, FORMATTED_SCHEMA])
_ROWS_PER_BATCH = 4096


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss-span text of each tagged-format conversation.

    A turn is hashed as its role and its text, each followed by a newline. Hashing is sequential, so all rows of
    a split conversation stream through one task; unsplit conversations are hashed without a shuffle.
    """
    staged_df = stage_to_parquet(
        formatted_df.mapInArrow(
            _digest_unsplit_conversations, from_arrow_schema(_DIGESTS_OR_PIECES_SCHEMA)
        ),
        "digests",
    )
    split_df = (
        staged_df.where(col("text").isNotNull())
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
    )
    unsplit_digests = staged_df.where(col("text").isNull()).select(
        _DIGESTS_SCHEMA.names
    )
    return unsplit_digests.union(
        split_df.mapInArrow(_digest_batches, from_arrow_schema(_DIGESTS_SCHEMA))
    )


def _digest_unsplit_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash unsplit conversations and pass split ones through unchanged, so that the input is computed only once."""
    for batch in batches:
        rows = [
            (
                _digest_conversation(row["conv_id"], [row])
                if row["opens"] and row["closes"]
                else row
            )
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _DIGESTS_OR_PIECES_SCHEMA)


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )
    while rows := [
        _digest_conversation(*conversation)
        for conversation in islice(conversations, _ROWS_PER_BATCH)
    ]:
        yield pa.RecordBatch.from_pylist(rows, _DIGESTS_SCHEMA)


def _digest_conversation(conv_id: int | None, pieces: Iterable[dict]) -> dict:
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for piece in pieces:
        counts["formatted_chars"] += len(piece["text"])
        for role, content in parse_tagged(piece["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in piece["loss_spans"]:
            loss_text = ChatFormat.unescape(piece["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
