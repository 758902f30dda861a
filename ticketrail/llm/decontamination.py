"""Detect documents that contain benchmark test items, even when fragmented, reordered or lightly edited.

A token is a lowercased run of letters and digits, or a single character in scripts written without spaces. A seed
is an n-gram of ``min_match`` tokens. Documents and items are joined on their seeds. For candidate pairs that share
enough seeds, greedy string tiling measures the fraction of the item's tokens that the document covers. Candidate
generation never misses a pair that could reach the threshold.
"""

import re
import warnings
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    shiftright,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ticketrail.errors import InvalidInputError, require_columns, require_positive
from ticketrail.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
    find_runs,
)
from ticketrail.llm.rows import pack_rows, unpack_rows
from ticketrail.llm.tiling import greedy_string_tiling
from ticketrail.llm.words import (
    TokenizedTexts,
    encode_texts,
    encode_lowercase,
    make_text_udf,
    iter_text_chunks,
    span_hashes,
    limit_arrow_batch_size,
    to_utf8,
    hash_word_ngrams,
)
from ticketrail.operators.joins import lookup_join
from ticketrail.sources.scratch import stage_to_parquet

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# Benchmarks up to this size are broadcast to avoid shuffling the corpus; larger ones use a shuffle join.
BROADCAST_BYTES = 2**24

_BYTES_PER_ITEM = 32
_SLOTS_PER_SEED = 256
_MAX_SLOT_BITS = 28
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_OVERLAPS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(
            pa.struct(
                {
                    "item_start": pa.int32(),
                    "doc_start": pa.int32(),
                    "length": pa.int32(),
                }
            )
        ),
    }
)

# Flag bit above the range of character codes, set for characters that form a token on their own.
_SINGLE_CHAR_TOKEN_FLAG = 2**31
_UNSEGMENTED_SCRIPTS = re.compile(
    "["
    r"\u3005-\u303c\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"  # Han
    r"\u3040-\u30ff\u31f0-\u31ff\uff66-\uff9f\U0001aff0-\U0001b16f"  # Kana
    r"\u3100-\u312f\u31a0-\u31bf\ua000-\ua48f"  # Bopomofo, Yi
    r"\U00017000-\U00018d7f\U0001b170-\U0001b2ff"  # Tangut, Khitan, Nushu
    r"\u0e00-\u109f\u1780-\u17ff\ua9e0-\ua9ff\uaa60-\uaa7f"  # Thai, Lao, Tibetan, Myanmar, Khmer
    r"\u1950-\u19df\u1a20-\u1aaf\uaa80-\uaadf"  # Tai scripts
    r"\u1a00-\u1a1f\u1b00-\u1b7f\u1bc0-\u1bff\ua980-\ua9df"  # Buginese, Balinese, Batak, Javanese
    "]"
)


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs with ``coverage >= min_coverage``, and their ``tiles`` in tokens.

    Null text is treated as empty. Items and documents with fewer than ``min_match`` tokens never match, so a document
    that contains such an item in full is not flagged. A warning reports the number of these items, and
    ``unmatchable_items`` lists them. Rows are deduplicated, and ``text_hash`` distinguishes documents with a
    duplicate or null id.
    """
    require_columns(
        ("the corpus", docs, ["doc_id", "text"]),
        ("the benchmark", benchmark, ["item_id", "text"]),
    )
    require_positive(min_match=min_match)
    if not 0 < min_coverage <= 1:
        raise InvalidInputError(
            f"min_coverage must be above 0 and at most 1, not {min_coverage}"
        )
    limit_arrow_batch_size(docs)
    texts = docs.select(
        *[key.alias(name) for name, key in _document_key_columns().items()],
        to_utf8("text").alias("text"),
    )
    items = benchmark.select(
        col("item_id").cast("long"), to_utf8("text").alias("item_text")
    ).distinct()
    items = items.withColumn("item", xxhash64("item_id", "item_text"))
    seeds = _select_candidate_seeds(items, min_coverage, min_match)
    item_sizes = items.select(
        F.length("item_text").alias("size"),
        _has_no_seed("item_text", min_match).alias("is_short"),
    )
    total_bytes, short_count, item_count = item_sizes.agg(
        F.sum(col("size") + _BYTES_PER_ITEM), count_if("is_short"), count("*")
    ).first()
    if short_count:
        warnings.warn(
            f"benchmark items of fewer than {min_match} tokens cannot be found in any document: {short_count} of {item_count}; "
            "unmatchable_items lists them",
            stacklevel=2,
        )
    if (total_bytes or 0) <= broadcast_bytes:
        input_df = texts
        match_fn = partial(
            _match_broadcast,
            seeds.toArrow().sort_by("seed"),
            items.toArrow().sort_by("item"),
        )
    else:
        input_df = _join_on_seeds(
            texts, items, stage_to_parquet(seeds, "seeds"), min_match
        )
        match_fn = _match_joined
    return input_df.mapInArrow(
        partial(match_fn, min_coverage, min_match), from_arrow_schema(_OVERLAPS_SCHEMA)
    ).distinct()


def with_contamination(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the highest ``coverage`` with its ``item_id`` from ``benchmark_overlaps``.

    Each row is evaluated on its own text. Uncontaminated rows get coverage 0 and a null ``item_id``. Ties are
    broken by the highest item id.
    """
    overlaps = benchmark_overlaps(docs, benchmark, **settings).groupBy(*_DOCUMENT_KEYS)
    overlaps = overlaps.agg(
        count("*").alias("n_items"), F.max(struct("coverage", "item_id")).alias("best")
    )
    return unpack_rows(
        lookup_join(
            pack_rows(docs, **_document_key_columns()),
            stage_to_parquet(overlaps, "contaminated"),
            _DOCUMENT_KEYS,
        ),
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        coverage=coalesce("best.coverage", lit(0.0)),
        item_id="best.item_id",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the documents matched by ``benchmark_overlaps`` and return the remaining rows unchanged."""
    contaminated_keys = stage_to_parquet(
        benchmark_overlaps(docs, benchmark, **settings).select(*_DOCUMENT_KEYS),
        "contaminated",
    )
    return unpack_rows(
        lookup_join(
            pack_rows(docs, **_document_key_columns()),
            contaminated_keys,
            _DOCUMENT_KEYS,
            "anti",
        )
    )


def unmatchable_items(benchmark: DataFrame, min_match: int = MIN_MATCH) -> DataFrame:
    """Return the benchmark rows too short to match: those with null text or fewer than ``min_match`` tokens."""
    require_columns(("the benchmark", benchmark, ["text"]))
    require_positive(min_match=min_match)
    return benchmark.where(_has_no_seed(to_utf8("text"), min_match))


def _document_key_columns() -> dict:
    return {"doc_id": col("doc_id").cast("long"), "text_hash": xxhash64("text")}


def _encode_character(character: str) -> int:
    if not character.isalnum():
        return 0
    return encode_lowercase(character) | (
        _SINGLE_CHAR_TOKEN_FLAG if _UNSEGMENTED_SCRIPTS.match(character) else 0
    )


def _tokens(texts: Sequence[str]) -> TokenizedTexts:
    codes, offsets = encode_texts(texts, _encode_character)
    in_token = codes != 0
    is_single_char = codes >= _SINGLE_CHAR_TOKEN_FLAG
    is_boundary = (
        (in_token[1:] != in_token[:-1]) | is_single_char[1:] | is_single_char[:-1]
    )
    starts = np.flatnonzero(is_boundary & in_token[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_token[:-1]) + 1
    return TokenizedTexts(
        span_hashes(codes, starts, ends),
        np.diff(np.searchsorted(starts, offsets)),
        starts,
        ends,
    )


def _hash_tokens(text: pa.Scalar) -> np.ndarray:
    return _tokens([text.as_py().decode(errors="replace")]).hashes


class _SeedFilter:
    """A single-hash Bloom filter of at most 32 MB that accepts every benchmark seed and rejects most others."""

    def __init__(self, seed_count: int):
        self._shift = 64 - min(
            (max(seed_count, 1) * _SLOTS_PER_SEED).bit_length(), _MAX_SLOT_BITS
        )
        self._words = np.zeros(2 ** (58 - self._shift), np.int64)

    @classmethod
    def of_array(cls, seeds: np.ndarray) -> "_SeedFilter":
        seed_filter = cls(len(seeds))
        slots = seeds >> seed_filter._shift
        np.bitwise_or.at(seed_filter._words, slots >> 6, 1 << (slots & 63))
        return seed_filter

    @classmethod
    def of_table(cls, seeds: DataFrame) -> "_SeedFilter":
        """Build the bitmap on the executors and collect only its non-zero words to the driver."""
        seed_filter = cls(seeds.count())
        slot = shiftright("seed", seed_filter._shift)
        bit = call_function(
            "shiftleft", lit(1).cast("long"), slot.bitwiseAND(63).cast("int")
        )
        word_idx, words = (
            seeds.groupBy(shiftright(slot, 6)).agg(bit_or(bit)).toArrow().columns
        )
        seed_filter._words[word_idx.to_numpy()] = words.to_numpy()
        return seed_filter

    def passing(
        self, seeds: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the seeds that may be in the benchmark, and the number remaining for each text."""
        slots = seeds >> self._shift
        positions = np.flatnonzero(self._words[slots >> 6] >> (slots & 63) & 1)
        return seeds[positions], np.diff(
            np.searchsorted(positions, counts_to_offsets(counts))
        )


def _seed_lists(
    tokens: TokenizedTexts, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = hash_word_ngrams(tokens, min_match)
    return hashes.view(np.int64), counts


def _seeds(
    text: Column | str, min_match: int, seed_filter: _SeedFilter | None = None
) -> Column:
    def extract_seeds(texts: list[str]) -> pa.Array:
        seed_lists = _seed_lists(_tokens(texts), min_match)
        return to_list_array(
            *(seed_filter.passing(*seed_lists) if seed_filter else seed_lists)
        )

    return make_text_udf(extract_seeds, "array<long>")(text)


def _has_no_seed(text: Column | str, min_match: int) -> Column:
    return size(_seeds(text, min_match)) == 0


def _select_candidate_seeds(
    items: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Return the item seeds to join on, one row per position, with the number of matches ``needed`` for a candidate.

    A seed covers at most ``min_match`` tokens, which gives a lower bound on the matches required. All but one of
    those can be assumed to match, so the most frequent seeds, such as a boilerplate question, are pruned within
    that limit to keep the join from exploding. ``needed`` is reduced accordingly.
    """
    seeds = items.select("item", _seeds("item_text", min_match).alias("seeds"))
    required_matches = ceil(
        (size("seeds") + min_match - 1) * min_coverage / min_match - 1e-9
    )
    seeds = seeds.withColumn("needed", required_matches).select(
        "item", "needed", posexplode("seeds").alias("place", "seed")
    )
    seeds = lookup_join(
        seeds, seeds.groupBy("seed").agg(count("*").alias("uses")), ["seed"]
    )
    item_window = Window.partitionBy("item")
    rank = row_number().over(item_window.orderBy(desc("uses"), "place"))
    seeds = seeds.withColumn("granted", (col("uses") > 1) & (rank < col("needed")))
    seeds = seeds.withColumn(
        "needed", col("needed") - count_if("granted").over(item_window)
    )
    return seeds.where(~col("granted")).select("seed", "item", "needed")


def _join_on_seeds(
    texts: DataFrame, items: DataFrame, seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return each candidate document followed by the items it shares enough seeds with.

    The text of non-candidate documents is never shuffled.
    """
    filtered_seeds = array_distinct(
        _seeds("text", min_match, _SeedFilter.of_table(seeds))
    )
    doc_seeds = stage_to_parquet(
        texts.select(*_DOCUMENT_KEYS, filtered_seeds.alias("seeds")), "likely-seeds"
    )
    doc_seeds = doc_seeds.select(*_DOCUMENT_KEYS, explode("seeds").alias("seed"))
    match_counts = (
        lookup_join(doc_seeds, seeds, ["seed"], "inner")
        .groupBy(*_DOCUMENT_KEYS, "item", "needed")
        .count()
    )
    candidate_pairs = stage_to_parquet(
        match_counts.where(col("count") >= col("needed")).select(
            *_DOCUMENT_KEYS, "item"
        ),
        "seeded-pairs",
    )
    candidate_docs = lookup_join(
        texts, candidate_pairs.select(*_DOCUMENT_KEYS), _DOCUMENT_KEYS, "semi"
    ).distinct()
    candidate_items = lookup_join(candidate_pairs, items, ["item"], "inner").drop(
        "item"
    )
    combined_df = candidate_docs.unionByName(
        candidate_items, allowMissingColumns=True
    ).repartition(*_DOCUMENT_KEYS)
    return combined_df.sortWithinPartitions(*_DOCUMENT_KEYS, col("text").isNull())


class _SeedTable:
    """A sorted lookup table of a small benchmark's candidate seeds, used for a map-side join."""

    def __init__(self, seeds: pa.Table, items: pa.Table):
        self._seeds = seeds["seed"].to_numpy()
        self._needed = seeds["needed"].to_numpy()
        self._items = np.searchsorted(
            items["item"].to_numpy(), seeds["item"].to_numpy()
        )
        self._known = _SeedFilter.of_array(self._seeds)

    def pairs(self, seeds: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the (document index, item index) pairs that share enough seeds."""
        seeds, counts = self._known.passing(seeds, counts)
        doc_idx, seeds = np.unique(
            np.stack([list_parent_indices(counts), seeds]), axis=1
        )
        hit_starts = np.searchsorted(self._seeds, seeds)
        hit_counts = np.searchsorted(self._seeds, seeds, "right") - hit_starts
        doc_idx = np.repeat(doc_idx, hit_counts)
        hits = concat_ranges(hit_starts, hit_counts)
        hits = hits[np.lexsort((self._items[hits], doc_idx))]
        starts, match_counts = find_runs(doc_idx, self._items[hits])
        starts = starts[match_counts >= self._needed[hits[starts]]]
        return zip(doc_idx[starts].tolist(), self._items[hits[starts]].tolist())


class _IndexedDocument:
    """A document with a sorted seed index, which avoids a full scan per item when it contains many benchmark items."""

    def __init__(self, tokens: np.ndarray, min_match: int):
        self._tokens, self._min_match = tokens, min_match
        seeds = self._seeds_of(tokens)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def overlap(self, item_tokens: np.ndarray, min_coverage: float) -> dict | None:
        """Return the item's coverage and tiles, or None if the coverage is below ``min_coverage``.

        Only spans containing one of the item's seeds are tiled, separated by a sentinel token found in neither text.
        """
        seeds = np.unique(self._seeds_of(item_tokens))
        starts, ends = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        positions = np.unique(
            self._starts[concat_ranges(starts, ends - starts)][:, None]
            + np.arange(self._min_match)
        )
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        span_tokens, positions = np.insert(self._tokens[positions], gaps, 0), np.insert(
            positions, gaps, -1
        )
        tiles = sorted(greedy_string_tiling(item_tokens, span_tokens, self._min_match))
        if (
            coverage := sum(tile.length for tile in tiles) / len(item_tokens)
        ) < min_coverage:
            return None
        return {
            "coverage": coverage,
            "tiles": [
                (item_start, int(positions[span_offset]), length)
                for item_start, span_offset, length in tiles
            ],
        }

    def _seeds_of(self, tokens: np.ndarray) -> np.ndarray:
        starts = np.arange(len(tokens) - self._min_match + 1)
        return span_hashes(tokens, starts, starts + self._min_match)


def _match_broadcast(
    seeds: pa.Table, items: pa.Table, min_coverage: float, min_match: int, batches
):
    seed_table = _SeedTable(seeds, items)
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            tokens, overlaps = _tokens(texts), []
            offsets = counts_to_offsets(tokens.counts)
            for doc_idx, pairs in groupby(
                seed_table.pairs(*_seed_lists(tokens, min_match)), itemgetter(0)
            ):
                document = _IndexedDocument(
                    tokens.hashes[offsets[doc_idx] : offsets[doc_idx + 1]], min_match
                )
                doc_keys = {
                    name: batch[name][rows.start + doc_idx].as_py()
                    for name in _DOCUMENT_KEYS
                }
                for _, item_idx in pairs:
                    if overlap := document.overlap(
                        _hash_tokens(items["item_text"][item_idx]), min_coverage
                    ):
                        overlaps.append(
                            {
                                **doc_keys,
                                "item_id": items["item_id"][item_idx].as_py(),
                                **overlap,
                            }
                        )
            if overlaps:
                yield pa.RecordBatch.from_pylist(overlaps, _OVERLAPS_SCHEMA)


def _match_joined(
    min_coverage: float, min_match: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    document = None
    for batch in batches:
        overlaps = []
        pairs = batch.select([*_DOCUMENT_KEYS, "item_id"]).to_pylist()
        for pair_keys, doc_text, item_text in zip(
            pairs, batch["text"], batch["item_text"]
        ):
            if doc_text.is_valid:
                document = _IndexedDocument(_hash_tokens(doc_text), min_match)
            elif overlap := document.overlap(_hash_tokens(item_text), min_coverage):
                overlaps.append(pair_keys | overlap)
        yield pa.RecordBatch.from_pylist(overlaps, _OVERLAPS_SCHEMA)
