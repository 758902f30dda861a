"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are stored
as one table with a bit per language in every slot, so ANDing an n-gram's three slots gives a bitmask of the matching
languages. Summing each bit over a text gives the hit count per language. Fuller filters produce more false
positives, so the expected number is subtracted before languages are compared.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from ticketrail.errors import InvalidInputError, require_columns
from ticketrail.llm.arrays import list_parent_indices, find_runs
from ticketrail.llm.words import (
    encode_texts,
    encode_lowercase,
    make_text_udf,
    iter_text_chunks,
    limit_arrow_batch_size,
    to_utf8,
)
from ticketrail.operators.joins import lookup_join
from ticketrail.sources.scratch import stage_to_parquet

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
MAX_LANGUAGES = 512

_SLOTS_PER_NGRAM = 8
# Odd multipliers from xxHash: the first extends the rolling hash by one character, the others select the filter slots.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = np.array([0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters, one per language.

    Bit ``i % 8`` of ``planes[i // 8]`` stores the filter for ``languages[i]``, and ``false_hits[i]`` is its false
    positive rate.
    """

    languages: list[str]
    planes: np.ndarray
    false_hits: np.ndarray

    def shares(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated fraction of matching n-grams per language, and its total n-gram count."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        ngram_totals = np.zeros(len(texts))
        for ngrams, counts in _hash_ngrams(texts):
            slots = _slots(ngrams, self.planes.shape[1])
            bin_offsets = list_parent_indices(counts) * 256
            for plane_idx, plane in enumerate(self.planes):
                mask_counts = np.bincount(
                    bin_offsets + np.bitwise_and.reduce(plane.take(slots)),
                    minlength=len(texts) * 256,
                )
                hits[:, plane_idx] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
            ngram_totals += counts
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(ngram_totals, 1)[:, None]
        )
        return (hit_rates - self.false_hits) / (1 - self.false_hits), ngram_totals


def train_language_filters(
    docs: DataFrame, min_frequency: float = 2e-6, min_ratio: float = 0.25
) -> LanguageFilters:
    """Build per-language Bloom filters from the n-gram counts of all rows that have a ``text`` and a ``lang``.

    An n-gram is added to a language's filter if its relative frequency in that language is at least ``min_frequency``
    and at least ``min_ratio`` times its highest relative frequency in any language. The first threshold bounds the
    filter size regardless of corpus size. The second excludes n-grams that are only quoted from other languages.
    """
    require_columns(("the corpus", docs, ["text", "lang"]))
    limit_arrow_batch_size(docs)
    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", to_utf8("text").alias("text")
    )
    counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram int, count long"
    ).groupBy("lang", "gram")
    counts = stage_to_parquet(
        counts.agg(F.sum("count").alias("count")), "language-grams"
    )
    counts = lookup_join(
        counts, counts.groupBy("lang").agg(F.sum("count").alias("total")), ["lang"]
    )
    frequency = col("count") / col("total")
    frequent_ngrams = counts.where(frequency >= min_frequency)
    frequent_ngrams = frequent_ngrams.withColumn(
        "top", F.max(frequency).over(Window.partitionBy("gram"))
    )
    selected_ngrams = stage_to_parquet(
        frequent_ngrams.where(frequency >= min_ratio * col("top")).select(
            "lang", "gram"
        ),
        "typical-grams",
    )

    vocab_sizes = dict(
        selected_ngrams.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(vocab_sizes) > MAX_LANGUAGES:
        raise InvalidInputError(f"the corpus has more than {MAX_LANGUAGES} languages")
    languages = list(vocab_sizes) or [UNDETERMINED]
    planes = _build_bit_planes(
        selected_ngrams,
        languages,
        2 ** (max([*vocab_sizes.values(), 1024]) * _SLOTS_PER_NGRAM).bit_length(),
    )
    fill_ratios = (
        np.concatenate(
            [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in planes]
        )
        / planes.shape[1]
    )
    return LanguageFilters(
        languages, planes, fill_ratios[: len(languages)] ** len(_PROBE_MULTIPLIERS)
    )


def detect_language(filters: LanguageFilters, text: Column | str = "text") -> Column:
    """Detect the language of each whole text, returning a struct of ``lang`` and ``score``.

    The score is the fraction of the text's n-grams that match the language. Ties are broken by language name in code
    point order. Null texts and texts without letters return ``und`` with score 0, as does every text if the filters
    were trained on no languages.
    """

    def detect_batch(texts: list[str]) -> pa.Array:
        scores, ngram_totals = filters.shares(texts)
        labels = pa.array([*filters.languages, UNDETERMINED])
        predictions = labels.take(
            np.where(ngram_totals > 0, scores.argmax(axis=1), len(filters.languages))
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores.max(axis=1).clip(0, 1))], ["lang", "score"]
        )

    return make_text_udf(detect_batch, "struct<lang: string, score: double>")(
        to_utf8(text)
    )


def _hash_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes of the space-padded words and the n-gram count per text, for each size from 2 up."""
    codes, offsets = encode_texts(
        texts,
        lambda character: encode_lowercase(character) if character.isalpha() else 0,
    )
    is_letter = codes != 0
    hashes = codes
    is_in_word = is_letter[:-1] | is_letter[1:]
    for size in range(2, MAX_NGRAM_SIZE + 1):
        hashes = hashes[:-1] * _ROLLING_HASH_MULTIPLIER + codes[size - 1 :]
        ngram_starts = np.flatnonzero(is_in_word)
        yield hashes.take(ngram_starts), np.diff(np.searchsorted(ngram_starts, offsets))
        is_in_word = is_in_word[:-1] & is_letter[size - 1 : -1]


def _slots(ngrams: np.ndarray, slot_count: int) -> np.ndarray:
    return (
        _PROBE_MULTIPLIERS[:, None] * (ngrams ^ (ngrams >> 15))
        >> 33 - slot_count.bit_length()
    ).astype(np.intp)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            chunks = iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            partial_counts = [
                np.unique(ngrams, return_counts=True)
                for _, texts in chunks
                for ngrams, _ in _hash_ngrams(texts)
            ]
            ngrams, counts = map(np.concatenate, zip(*partial_counts))
            order = np.argsort(ngrams)
            run_starts = find_runs(ngrams[order])[0]
            ngrams, counts = ngrams[order[run_starts]].view(np.int32), np.add.reduceat(
                counts[order], run_starts
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def _build_bit_planes(
    selected_ngrams: DataFrame, languages: list[str], slot_count: int
) -> np.ndarray:
    """Set the filter bits on the executors, then collect the fixed-size table as its non-zero 64-bit words."""

    def compute_bitmasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plane_idx, bit_idx = np.divmod(
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64),
                8,
            )
            word_idx, byte_idx = np.divmod(
                plane_idx * slot_count
                + _slots(batch["gram"].to_numpy().view(np.uint32), slot_count),
                8,
            )
            yield pa.record_batch(
                {
                    "word": word_idx.ravel(),
                    "bits": (1 << byte_idx * 8 + bit_idx).ravel(),
                }
            )

    bitmasks = (
        selected_ngrams.mapInArrow(compute_bitmasks, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
    )
    word_indices, word_values = (
        column.to_numpy() for column in bitmasks.toArrow().columns
    )
    planes = np.zeros(((len(languages) + 7) // 8, slot_count), np.uint8)
    planes.ravel().view("<i8")[word_indices] = word_values
    return planes
