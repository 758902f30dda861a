"""Near-duplicate detection using DartMinHash LSH banding and exact verification.

Each text is represented as a set of word shingles weighted by frequency. Words are split on whitespace and lowercased.
Texts whose signatures match in a band share a bucket. Duplicate classes are built without capping bucket sizes or
expanding buckets into all pairs:

1. Deduplicate identical texts.
2. Compare each text with the representative (smallest id) of each of its buckets. This resolves highly similar
   groups of any size in linear time.
3. Prune the buckets that still contain several classes. A text can only match another class if nearly all its
   shingles occur outside its own class, which rules out texts that merely share a common passage.
4. Compare the remaining candidates exactly in bounded tiles, skipping pairs within the bucket's largest class.
   Each tile returns only the links that merge classes.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ticketrail.errors import InvalidInputError, require_columns, require_positive
from ticketrail.llm.arrays import (
    groups,
    to_list_array,
    label_components,
    counts_to_offsets,
    list_parent_indices,
    find_runs,
    value_counts_per_list,
)
from ticketrail.llm.darts import band_keys, dart_signatures, split_weight_units
from ticketrail.llm.rows import ROW, pack_rows, unpack_rows
from ticketrail.llm.words import (
    encode_texts,
    encode_lowercase,
    make_text_udf,
    iter_text_chunks,
    split_words,
    limit_arrow_batch_size,
    to_utf8,
    hash_word_ngrams,
)
from ticketrail.operators.components import connected_components
from ticketrail.operators.joins import lookup_join
from ticketrail.sources.scratch import stage_to_parquet

THRESHOLD = 0.8
SHINGLE_WORDS = 5

# A tile is a pair of blocks. Each text counts as its size plus a fixed overhead, which also bounds the rows per block.
BLOCK_BYTES = 2**21
_BYTES_PER_TEXT = 2**12
_MATRIX_COLUMNS = 2**12


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = 32,
    band_rows: int = 6,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``kept`` (true when the two ids are equal).

    Texts are linked when their weighted Jaccard similarity is at least ``threshold``, and ``class_id`` is the smallest
    id in the connected component. There are no false positive links. The default banding misses 6 in 100,000 pairs
    at a similarity of exactly 0.8.

    A text shorter than a shingle counts as one shingle. Null is treated as empty, and a text without words only
    matches its exact duplicates. Rows with a null id are not compared: they get a null class and are kept. Rows with
    duplicate ids each produce an output row, and texts with the same smallest id belong to the same class.
    """
    require_columns(("the corpus", docs, ["doc_id", "text"]))
    require_positive(shingle_words=shingle_words, bands=bands, band_rows=band_rows)
    if not 0 < threshold <= 1:
        raise InvalidInputError(
            f"threshold must be above 0 and at most 1, not {threshold}"
        )
    limit_arrow_batch_size(docs)
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), to_utf8("text").alias("text")
    )
    buckets = make_text_udf(
        partial(_buckets, shingle_words, bands, band_rows), "array<long>"
    )("text")
    digest = when(col("node").isNotNull(), unhex(sha2("text", 256)))
    sketches = stage_to_parquet(
        texts.select("node", digest.alias("digest"), buckets.alias("buckets")),
        "sketches",
    )
    by_digest = sketches.where(col("digest").isNotNull()).groupBy("digest")

    members = _shared_buckets(
        by_digest.agg(F.min("node").alias("node"), first("buckets").alias("buckets"))
    )
    candidate_texts = stage_to_parquet(
        lookup_join(
            texts, members.select("node").distinct(), ["node"], "semi"
        ).distinct(),
        "candidates",
    )
    classes = connected_components(
        _link_to_bucket_representatives(
            members, candidate_texts, threshold, shingle_words
        )
    )
    merge_candidates = _find_merge_candidates(
        _with_class_id(members, classes), candidate_texts, threshold, shingle_words
    )
    if not merge_candidates.isEmpty():
        tiles = lookup_join(
            _assign_tiles(merge_candidates), candidate_texts, ["node"], "inner"
        ).withColumn("tile", explode("tiles"))
        tiles = (
            tiles.select("tile", "class_id", "text")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        merge_links = tiles.mapInArrow(
            partial(_find_cross_class_links, threshold, shingle_words),
            "node long, component long",
        )
        classes = connected_components(
            classes.union(stage_to_parquet(merge_links, "merges"))
        )

    doc_digests = sketches.select(col("node").alias("doc_id"), "digest")
    doc_classes = _with_class_id(
        lookup_join(
            doc_digests, by_digest.agg(F.min("node").alias("node")), ["digest"]
        ),
        classes,
    )
    return doc_classes.select(
        "doc_id", "class_id", col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each class found by ``near_duplicate_classes``.

    If several rows have that id, one whose text sorts first is kept. Rows with a null id are deduplicated by text.
    """
    doc_id = col("doc_id").cast("long")
    canonical_keys = (
        near_duplicate_classes(docs, **options)
        .where("kept")
        .select(doc_id.cast("string").alias("key"), "kept")
    )
    rows = pack_rows(
        docs,
        has_id=doc_id.isNotNull(),
        key=coalesce(doc_id.cast("string"), sha2(to_utf8("text"), 256)),
    )
    # Spark also applies the window group limit before the shuffle, so heavily duplicated rows do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(col(ROW)["text"])
    )
    rows = rows.withColumn("place", row_number).where("place = 1")
    return unpack_rows(
        rows.join(canonical_keys.distinct(), "key", "left").where("kept OR NOT has_id")
    )


def _shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's smallest node id as ``first``."""
    members = unique_sketches.select("node", explode("buckets").alias("bucket"))
    node_bounds = members.groupBy("bucket").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    shared_buckets = node_bounds.where(col("first") != col("last")).drop("last")
    return stage_to_parquet(
        lookup_join(members, shared_buckets, ["bucket"], "inner"), "buckets"
    )


def _link_to_bucket_representatives(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    def compute_jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(
            _iter_occurrence_sets(shingle_words, left_texts),
            _iter_occurrence_sets(shingle_words, right_texts),
        )
        sizes = [
            (
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left) + len(right),
            )
            for left, right in pairs
        ]
        return pa.array(
            [overlap / max(total - overlap, 1) for overlap, total in sizes],
            pa.float64(),
        )

    pairs = (
        members.where(col("node") != col("first")).select("node", "first").distinct()
    )
    pairs = lookup_join(
        lookup_join(pairs, texts, ["node"], "inner"),
        texts.toDF("first", "first_text"),
        ["first"],
        "inner",
    )
    return pairs.where(
        arrow_udf(compute_jaccard, "double")("text", "first_text") >= threshold
    ).select("node", "first")


def _with_class_id(df: DataFrame, classes: DataFrame) -> DataFrame:
    return (
        lookup_join(df, classes, ["node"])
        .withColumn("class_id", coalesce("component", "node"))
        .drop("component")
    )


def _find_merge_candidates(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return members of multi-class buckets that share enough shingles with other classes to potentially match one."""

    def hash_occurrences(chunk: list[str]) -> pa.Array:
        hashes, counts = _hash_shingle_occurrences(shingle_words, chunk)
        return to_list_array(hashes.view(np.int64), counts)

    members = stage_to_parquet(
        _filter_multi_class_groups(members.drop("first"), "bucket"), "mixed-buckets"
    )
    candidates = lookup_join(
        texts, members.select("node", "class_id").distinct(), ["node"], "inner"
    )
    candidates = candidates.select(
        "node",
        "class_id",
        length("text").alias("bytes"),
        make_text_udf(hash_occurrences, "array<long>")("text").alias("units"),
    )
    candidates = stage_to_parquet(
        candidates.withColumn("mass", F.size("units")), "shingles"
    )
    shingles = candidates.select(
        "node", "class_id", "bytes", "mass", explode("units").alias("unit")
    )
    overlap_counts = (
        _filter_multi_class_groups(shingles, "unit")
        .groupBy("node", "bytes", "mass")
        .count()
    )
    eligible_nodes = overlap_counts.where(
        col("count") / col("mass") >= threshold
    ).select("node", "bytes")
    return stage_to_parquet(
        lookup_join(members, eligible_nodes, ["node"], "inner"), "doubtful"
    )


def _filter_multi_class_groups(df: DataFrame, key: str) -> DataFrame:
    group_flags = df.groupBy(key).agg(
        (F.min("class_id") != F.max("class_id")).alias("is_mixed")
    )
    return lookup_join(df, group_flags.where("is_mixed"), [key], "semi")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its comparison ``tiles``. Buckets with identical members are tiled only once.

    Each bucket is split into blocks, with those of its largest class numbered last. Each block outside that class
    is paired with every later block to form a tile.
    """
    row_bytes = col("bytes").cast("long") + _BYTES_PER_TEXT
    fingerprint = xxhash64("node", "bytes")
    class_stats = members.groupBy("bucket", "class_id").agg(
        F.sum(row_bytes).alias("weight"), bit_xor(fingerprint).alias("fingerprint")
    )
    layouts = class_stats.groupBy("bucket").agg(
        max_by("class_id", struct("weight", "class_id")).alias("largest"),
        ceil(F.max("weight") / BLOCK_BYTES).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_BYTES).alias("outer"),
        bit_xor("fingerprint").alias("fingerprint"),
    )
    layouts = layouts.where(col("outer") > 0).groupBy(
        "fingerprint", "largest", "inner", "outer"
    )
    members_with_layout = lookup_join(
        members, layouts.agg(F.min("bucket").alias("bucket")), ["bucket"], "inner"
    )

    largest_class_blocks = col("inner")
    other_blocks = col("outer")
    in_largest_class = col("class_id") == col("largest")
    block = when(
        in_largest_class, other_blocks + pmod(fingerprint, largest_class_blocks)
    ).otherwise(pmod(fingerprint, other_blocks))
    paired_blocks = array_remove(
        sequence(
            lit(0),
            when(in_largest_class, other_blocks).otherwise(
                other_blocks + largest_class_blocks
            )
            - 1,
        ),
        block,
    )
    tiles = transform(
        paired_blocks,
        lambda other: xxhash64("bucket", least(block, other), greatest(block, other)),
    )
    return members_with_layout.select("node", "class_id", tiles.alias("tiles"))


def _hash_shingles(
    shingle_words: int, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(
        encode_texts(
            texts,
            lambda character: 0 if character.isspace() else encode_lowercase(character),
        )
    )
    return hash_word_ngrams(words, shingle_words, keep_short=True)


def _buckets(
    shingle_words: int, bands: int, band_rows: int, texts: Sequence[str]
) -> pa.Array:
    shingles, weights, counts = value_counts_per_list(
        *_hash_shingles(shingle_words, texts)
    )
    signatures = dart_signatures(shingles, weights, counts, bands * band_rows)
    return to_list_array(
        band_keys(signatures[counts > 0], bands).ravel(), (counts > 0) * bands
    )


def _hash_shingle_occurrences(
    shingle_words: int, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each occurrence of a shingle separately, so that set intersection gives the weighted overlap."""
    shingles, counts = _hash_shingles(shingle_words, texts)
    return split_weight_units(*value_counts_per_list(shingles, counts)[:2])[0], counts


def _iter_occurrence_sets(shingle_words: int, texts: pa.Array) -> Iterator[np.ndarray]:
    for _, chunk in iter_text_chunks(texts):
        hashes, counts = _hash_shingle_occurrences(shingle_words, chunk)
        yield from np.split(hashes, counts_to_offsets(counts)[1:-1])


def _find_cross_class_links(
    threshold: float, shingle_words: int, batches: Iterable[pa.RecordBatch]
):
    for tile in groups(batches, ["tile"]):
        class_ids, class_indices = np.unique(
            tile["class_id"].to_numpy(), return_inverse=True
        )
        occurrence_sets = list(_iter_occurrence_sets(shingle_words, tile["text"]))
        set_sizes = np.array([len(hashes) for hashes in occurrence_sets])
        overlaps = _count_pairwise_overlaps(
            np.concatenate(occurrence_sets),
            list_parent_indices(set_sizes),
            class_indices,
        )
        left, right = np.nonzero(
            overlaps / np.maximum(set_sizes[:, None] + set_sizes - overlaps, 1)
            >= threshold
        )
        component_ids = class_ids[
            label_components(len(class_ids), class_indices[left], class_indices[right])
        ]
        if (is_merged := component_ids != class_ids).any():
            yield pa.record_batch(
                {"node": class_ids[is_merged], "component": component_ids[is_merged]}
            )


def _count_pairwise_overlaps(
    units: np.ndarray, text_indices: np.ndarray, class_indices: np.ndarray
) -> np.ndarray:
    """Count the occurrence hashes (``units``) shared by each pair of texts in a tile, ignoring single-class hashes."""
    order = np.argsort(units)
    text_indices, (run_starts, run_lengths) = text_indices[order], find_runs(
        units[order]
    )
    is_multi_class = np.minimum.reduceat(
        class_indices[text_indices], run_starts
    ) != np.maximum.reduceat(class_indices[text_indices], run_starts)
    text_indices = text_indices[np.repeat(is_multi_class, run_lengths)]
    column_indices = list_parent_indices(run_lengths[is_multi_class])
    overlaps = np.zeros((len(class_indices), len(class_indices)))
    for start, size in zip(*find_runs(column_indices // _MATRIX_COLUMNS)):
        chunk_columns = column_indices[start : start + size] % _MATRIX_COLUMNS
        incidence_matrix = np.zeros(
            (len(class_indices), chunk_columns[-1] + 1), np.float32
        )
        incidence_matrix[text_indices[start : start + size], chunk_columns] = 1
        overlaps += incidence_matrix @ incidence_matrix.T
    return overlaps
