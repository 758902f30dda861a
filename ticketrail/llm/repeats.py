"""Exact substring deduplication across documents, using a suffix array that is never fully materialised.

1. Suffixes are partitioned by content into buckets of bounded size (``fragments``). Identical fragments are
   combined map-side, so even a passage that occurs in a third of all documents is shuffled only once per batch.
2. Each task sorts one bucket at a time, breaking ties on long prefixes by cover-sample rank (``difference_cover``).
   Adjacent suffixes that share a window form a run, in which all but those with the lowest id are marked as repeats.
3. The marks are grouped by document and merged into byte spans.

Hashes only determine how suffixes are partitioned. Repeats are detected by comparing bytes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    desc,
    exists,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from ticketrail.errors import InvalidInputError, require_columns, require_positive
from ticketrail.llm.arrays import (
    groups,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    find_runs,
)
from ticketrail.llm.difference_cover import SuffixSorter
from ticketrail.llm.fragments import (
    MARK_DTYPE,
    Fragmenter,
    concat_records,
    make_marks,
    merged,
)
from ticketrail.llm.rows import ROW, pack_rows, unpack_rows, with_text
from ticketrail.llm.words import limit_arrow_batch_size, to_utf8
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.partitioning import shuffle_partitions
from ticketrail.sources.scratch import releasing_shuffles, stage_to_parquet

MIN_BYTES = 50
BUCKET_FRAGMENTS = 400_000

# Maximum number of blocks per batch, which keeps blocks large enough to compress. A corpus with
# more buckets than this is partitioned over multiple shuffles.
FAN_OUT = 4096
MAX_HEAVY_ANCHORS = 2**20

_BATCH_BYTES = 2**24
_SORTED_BYTES = 2**21
_BUCKETS_PER_TASK = 8
_SAMPLED_PER_BUCKET = 256
_DOCS_PER_BATCH = 4096
_LAST_ID = 2**63 - 1
_MARKS = "doc long, variant long, start int, count int, distance int"
_PARCELS = f"bucket long, block binary, {_MARKS}"
_SPANS = "array<struct<start: int, end: int>>"


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_fragments: int = BUCKET_FRAGMENTS,
) -> DataFrame:
    """Add a ``repeated`` column with the maximal byte ranges of ``text`` covered by substrings of ``min_bytes``
    UTF-8 bytes that also occur in a document with a smaller ``doc_id``.

    Substrings are matched against the original input and never cross document boundaries. Repeats confined to one
    document are not marked. Null, empty and short texts have no spans. Rows that share an id are evaluated
    separately and never match each other, and null ids sort last. ``bucket_fragments`` controls per-task memory use.
    """
    return unpack_rows(
        _with_spans(docs, min_bytes, bucket_fragments), repeated="repeated"
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_fragments: int = BUCKET_FRAGMENTS,
) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from each document.

    Characters partially covered by a span are removed entirely, and fully duplicated documents are dropped.
    Null and empty texts pass through unchanged.
    """
    spans = col("repeated")
    text = col(ROW)["text"]
    is_fully_repeated = exists(
        spans, lambda span: span["end"] - span["start"] == octet_length(text)
    )
    deduped_text = when(
        text.isNotNull(), arrow_udf(_remaining_text, "string")(to_utf8(text), spans)
    )
    return unpack_rows(
        with_text(
            _with_spans(docs, min_bytes, bucket_fragments).where(~is_fully_repeated),
            deduped_text,
        )
    )


def remaining_bytes(text: Column | str, spans: Column | str) -> Column:
    """Return the UTF-8 bytes of ``text`` that fall outside ``spans``."""
    return arrow_udf(_remaining_bytes, "binary")(to_utf8(text), spans)


def _with_spans(docs: DataFrame, min_bytes: int, bucket_fragments: int) -> DataFrame:
    require_columns(("the corpus", docs, ["doc_id", "text"]))
    require_positive(bucket_fragments=bucket_fragments)
    if not 16 <= min_bytes <= 1024:
        raise InvalidInputError(f"min_bytes must be from 16 to 1024, not {min_bytes}")
    limit_arrow_batch_size(docs)
    doc_id = coalesce(col("doc_id").cast("long"), lit(_LAST_ID))
    text_bytes, has_duplicate_ids = docs.agg(
        F.sum(octet_length("text")), F.count("*") > count_distinct(doc_id)
    ).first()
    # A hash distinguishes texts that share an id. Skip it when ids are unique, as it would only enlarge every fragment.
    keyed_docs = pack_rows(
        docs,
        doc=doc_id,
        variant=xxhash64("text") if has_duplicate_ids else lit(0).cast("long"),
    )
    texts = keyed_docs.select("doc", "variant", to_utf8(col(ROW)["text"]).alias("text"))

    fragment_count = (text_bytes or 0) * Fragmenter(min_bytes).fragments_per_byte
    num_tasks = max(
        shuffle_partitions(docs),
        math.ceil(fragment_count / bucket_fragments / _BUCKETS_PER_TASK),
    )
    buckets = num_tasks * max(
        1, math.ceil(fragment_count / bucket_fragments / num_tasks)
    )
    fragmenter = Fragmenter(
        min_bytes, _heavy_anchors(texts, min_bytes, fragment_count / buckets)
    )
    marks = _find_repeat_marks(texts, fragmenter, buckets, num_tasks).repartition(
        num_tasks, "doc", "variant"
    )
    spans = marks.sortWithinPartitions("doc", "variant").mapInArrow(
        partial(_build_document_spans, min_bytes),
        f"doc long, variant long, repeated {_SPANS}",
    )
    with releasing_shuffles(docs.sparkSession):
        spans = stage_to_parquet(spans, "repeats")
    docs_with_spans = lookup_join(keyed_docs, spans, ["doc", "variant"])
    return docs_with_spans.withColumn(
        "repeated", coalesce("repeated", array().cast(_SPANS))
    )


def _heavy_anchors(
    texts: DataFrame, min_bytes: int, fragments_per_bucket: float
) -> np.ndarray:
    """Estimate from a sample which anchors are hot keys that would fill at least a quarter of a bucket.

    The estimate is only used to mitigate skew and does not affect the results.
    """
    fragmenter = Fragmenter(min_bytes)

    def extract_anchor_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fragments in _coalesce_fragments(_fragment_texts(fragmenter, batches)):
            keys = fragmenter.anchor_keys(fragmenter.combine(fragments)[0])
            yield pa.record_batch({"anchor": keys.view(np.int64)})

    fraction = _SAMPLED_PER_BUCKET / max(fragments_per_bucket, _SAMPLED_PER_BUCKET)
    counts = (
        texts.sample(fraction, seed=1)
        .mapInArrow(extract_anchor_keys, "anchor long")
        .groupBy("anchor")
        .count()
    )
    hot_keys = (
        counts.where(col("count") >= _SAMPLED_PER_BUCKET // 4)
        .orderBy(desc("count"))
        .limit(MAX_HEAVY_ANCHORS)
    )
    return hot_keys.toArrow()["anchor"].to_numpy().view(np.uint64)


def _find_repeat_marks(
    texts: DataFrame, fragmenter: Fragmenter, buckets: int, num_tasks: int
) -> DataFrame:
    """Partition the suffixes into buckets and sort each bucket to find repeats.

    Each shuffle row holds either a block of fragments for a bucket or a pass-through mark. Map-side combining
    depends on row order, so rows are sorted first to make the shuffle output deterministic across task retries.
    """
    stride = 1
    while stride * FAN_OUT < buckets:
        stride *= FAN_OUT
    shuffle_rows = texts.sortWithinPartitions("doc", "variant").mapInArrow(
        partial(_partition_texts, fragmenter, buckets, stride), _PARCELS
    )
    while stride > 1:
        repartitioned = _shuffle_blocks(
            shuffle_rows,
            num_tasks,
            tasks_per_bucket=math.ceil(num_tasks * stride / buckets),
        )
        stride //= FAN_OUT
        shuffle_rows = repartitioned.sortWithinPartitions("bucket", "block").mapInArrow(
            partial(_repartition_fragments, fragmenter, buckets, stride), _PARCELS
        )
    repartitioned = _shuffle_blocks(
        shuffle_rows, num_tasks, tasks_per_bucket=1
    ).sortWithinPartitions("bucket")
    return repartitioned.mapInArrow(partial(_sort_buckets, fragmenter), _MARKS)


def _shuffle_blocks(
    shuffle_rows: DataFrame, num_tasks: int, tasks_per_bucket: int
) -> DataFrame:
    partition_id = col("bucket") * tasks_per_bucket + pmod(
        xxhash64("block"), lit(tasks_per_bucket)
    )
    partition_id = pmod(
        coalesce(partition_id, xxhash64("doc", "start")), lit(num_tasks)
    )
    return shuffle_rows.repartitionById(num_tasks, partition_id.cast("int"))


def _fragment_texts(
    fragmenter: Fragmenter, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for fragments in fragmenter.cut(
            batch["doc"].to_numpy(), batch["variant"].to_numpy(), batch["text"]
        ):
            yield fragmenter.split_heavy(fragments)


def _coalesce_fragments(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            batch = concat_records(buffer)
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffered_bytes:
        yield concat_records(buffer)


def _partition_texts(
    fragmenter: Fragmenter, buckets: int, stride: int, batches: Iterable[pa.RecordBatch]
):
    for fragments in _coalesce_fragments(_fragment_texts(fragmenter, batches)):
        yield from _pack_shuffle_blocks(fragmenter, buckets, stride, fragments)


def _repartition_fragments(
    fragmenter: Fragmenter, buckets: int, stride: int, batches: Iterable[pa.RecordBatch]
):
    for bucket, contents in _unpack_buckets(fragmenter, batches):
        if bucket is None:
            yield from map(_marks_to_shuffle_batch, contents)
        else:
            for fragments in _coalesce_fragments(contents):
                yield from _pack_shuffle_blocks(fragmenter, buckets, stride, fragments)


def _unpack_buckets(
    fragmenter: Fragmenter, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int | None, Iterator]]:
    """Group a partition's unpacked fragments by bucket. Pass-through marks come first, under the key ``None``."""

    def iter_contents():
        for batch in batches:
            if batch["bucket"].null_count:
                yield None, batch.select(MARK_DTYPE.names).filter(
                    batch["bucket"].is_null()
                )
            bucket_ids = batch["bucket"].drop_null().to_numpy()
            blocks = batch["block"].drop_null()
            for start, count in zip(*find_runs(bucket_ids)):
                yield int(bucket_ids[start]), fragmenter.unpack(
                    blocks.slice(start, count).to_pylist()
                )

    return (
        (bucket, map(itemgetter(1), group))
        for bucket, group in groupby(iter_contents(), itemgetter(0))
    )


def _pack_shuffle_blocks(
    fragmenter: Fragmenter, buckets: int, stride: int, fragments: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield marks for the fragments eliminated by combining, then one block per ``stride`` consecutive buckets."""
    fragments, marks = fragmenter.combine(fragments)
    yield _marks_to_shuffle_batch(_marks_to_batch(marks))
    bucket_ids = (fragmenter.routes(fragments) % buckets // stride).astype(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    run_starts, run_lengths = find_runs(bucket_ids[order])
    blocks = fragmenter.pack(fragments.take(order), run_lengths)
    null_mark_columns = {
        name: pa.nulls(len(blocks), pa.from_numpy_dtype(MARK_DTYPE[name]))
        for name in MARK_DTYPE.names
    }
    yield pa.record_batch(
        {
            "bucket": bucket_ids[order[run_starts]],
            "block": pa.array(blocks, pa.binary()),
            **null_mark_columns,
        }
    )


def _marks_to_batch(marks: np.ndarray) -> pa.RecordBatch:
    marks = merged(marks)
    return pa.record_batch({name: marks[name] for name in MARK_DTYPE.names})


def _marks_to_shuffle_batch(marks: pa.RecordBatch) -> pa.RecordBatch:
    null_block_columns = {
        "bucket": pa.nulls(len(marks), pa.int64()),
        "block": pa.nulls(len(marks), pa.binary()),
    }
    return pa.record_batch(
        null_block_columns | dict(zip(MARK_DTYPE.names, marks.columns))
    )


def _sort_buckets(
    fragmenter: Fragmenter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket, contents in _unpack_buckets(fragmenter, batches):
        if bucket is None:
            yield from contents
            continue
        fragments, marks = fragmenter.combine(
            fragmenter.with_partners(concat_records(list(contents)))
        )
        yield _marks_to_batch(marks)
        fragments = fragmenter.with_partners(fragments)
        chunk_ids = (fragmenter.routes(fragments) >> 40) % (
            fragments.nbytes // _SORTED_BYTES + 1
        )
        for chunk_id in np.unique(chunk_ids):
            yield _marks_to_batch(
                _mark_repeated_suffixes(fragmenter, fragments[chunk_ids == chunk_id])
            )


def _mark_repeated_suffixes(
    fragmenter: Fragmenter, fragments: np.ndarray
) -> np.ndarray:
    """Scan the suffix array and mark every suffix whose run of identical windows contains a lower document id."""
    fragment_indices, offsets, suffixes = fragmenter.suffixes(fragments)
    doc_ids = fragments["doc"][fragment_indices]
    variants = fragments["variant"][fragment_indices]
    sorter = SuffixSorter(fragmenter.text(fragments))
    is_repeat = np.zeros(len(suffixes), bool)
    for bucket in sorter.buckets(suffixes):
        suffix_indices = np.searchsorted(suffixes, bucket)
        is_run_start = ~sorter.continues(bucket, fragmenter.length)
        min_doc_ids = np.minimum.reduceat(
            doc_ids[suffix_indices], np.flatnonzero(is_run_start)
        )
        is_repeat[suffix_indices] = (
            doc_ids[suffix_indices] > min_doc_ids[np.cumsum(is_run_start) - 1]
        )
    starts = fragments["start"][fragment_indices] + offsets
    return make_marks(doc_ids[is_repeat], variants[is_repeat], starts[is_repeat], 1, 0)


def _build_document_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    marks_by_doc = groups(batches, ["doc", "variant"])
    for _, chunk in groupby(
        enumerate(marks_by_doc), lambda pair: pair[0] // _DOCS_PER_BATCH
    ):
        rows = [
            (
                marks["doc"][0].as_py(),
                marks["variant"][0].as_py(),
                *_merge_marks_into_spans(marks, length),
            )
            for _, marks in chunk
        ]
        doc_ids, variants, starts, ends = zip(*rows)
        spans = pa.StructArray.from_arrays(
            [np.concatenate(starts), np.concatenate(ends)], ["start", "end"]
        )
        repeated = to_list_array(
            spans, np.array([len(doc_starts) for doc_starts in starts])
        )
        yield pa.record_batch(
            {
                "doc": pa.array(doc_ids),
                "variant": pa.array(variants),
                "repeated": repeated,
            }
        )


def _merge_marks_into_spans(
    marks: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one text's repeated windows into maximal byte ranges and return their start and end offsets."""
    starts, counts, distances = (
        marks[name].to_numpy() for name in ("start", "count", "distance")
    )
    is_direct = distances == 0
    is_repeat = np.zeros((starts + counts).max() + 1, bool)
    is_repeat[concat_ranges(starts[is_direct], counts[is_direct])] = True
    for start, count, distance in sorted(
        np.column_stack([starts, counts, distances])[~is_direct].tolist()
    ):
        source_mask = is_repeat[start - distance :][: min(count, distance)]
        if source_mask.any():
            is_repeat[start : start + count] |= np.resize(source_mask, count)
    run_lengths = find_runs(is_repeat)[1]
    boundaries = counts_to_offsets(run_lengths)[0 if is_repeat[0] else 1 : -1].astype(
        np.int32
    )
    span_starts = boundaries[0::2]
    span_ends = boundaries[1::2] + (length - 1)
    merge_indices = np.flatnonzero(span_starts[1:] <= span_ends[:-1])
    return np.delete(span_starts, merge_indices + 1), np.delete(
        span_ends, merge_indices
    )


def _pieces(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        starts, ends = [0, *(span["end"] for span in doc_spans)], [
            *(span["start"] for span in doc_spans),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(starts, ends)]


def _remaining_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(segments) for segments in _pieces(texts, spans)], pa.binary()
    )


def _remaining_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded = [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _pieces(texts, spans)
    ]
    return pa.array(decoded, pa.string())
