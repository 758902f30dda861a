"""Encode texts as arrays of character codes and word hashes, processing each batch in small chunks.

A chunk holds at least one whole text, so task memory scales with the longest text rather than the partition size.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from ticketrail.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, concat_ranges

CHUNK_BYTES = 2**18
_BYTES_PER_ROW = 1024
_BATCH_BYTES = 2**22
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

CharEncoder = Callable[[str], int]


class EncodedTexts(NamedTuple):
    """Concatenated texts as character codes. A 0 separates words and delimits the texts at each offset in ``bounds``."""

    codes: np.ndarray
    bounds: np.ndarray


class TokenizedTexts(NamedTuple):
    """The words of several texts: their hashes, the word count per text, and their start and end character offsets."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default lets a batch of documents reach tens of megabytes, with two copies held off-heap on the executor.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to the UTF-8 bytes that tasks receive, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield the row slice and decoded texts of each chunk of a UTF-8 binary column. Invalid bytes become U+FFFD."""
    offsets = counts_to_offsets(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1,
        )
        yield slice(start, end), [
            text.decode(errors="replace") for text in texts[start:end].to_pylist()
        ]
        start = end


def make_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk of decoded texts in a UTF-8 binary column."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_chunks(texts)])

    return arrow_udf(apply, return_type)


def encode_lowercase(character: str) -> int:
    """Return a nonzero code for the lowercased character."""
    return ord(character.lower()[0]) + 1


def encode_texts(texts: Sequence[str], encoder: CharEncoder) -> EncodedTexts:
    """Encode every character with ``encoder``, which must map a space to 0."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        encoder(chr(code_point)) for code_point in distinct_code_points.tolist()
    ]
    return EncodedTexts(
        lookup.take(code_points),
        counts_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)),
    )


def split_words(encoded: EncodedTexts) -> TokenizedTexts:
    """Split encoded texts on separators and hash each word."""
    in_word = encoded.codes != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    return TokenizedTexts(
        span_hashes(encoded.codes, starts, ends),
        np.diff(np.searchsorted(starts, encoded.bounds)),
        starts,
        ends,
    )


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent hash of each ``values[start:end]`` using polynomial prefix sums."""
    size = len(values)
    powers = np.cumprod(np.full(size + 1, GOLDEN_GAMMA))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mix64(
        (sums[ends] - sums[starts])
        * powers[size - starts]
        * np.uint64(pow(int(GOLDEN_GAMMA), -size, 2**64))
    )


def hash_word_ngrams(
    words: TokenizedTexts, size: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of ``size`` words within each text, and the n-gram count per text.

    With ``keep_short``, a shorter non-empty text produces a single n-gram of all its words.
    """
    sizes = (
        np.clip(words.counts, 1, size)
        if keep_short
        else np.full(len(words.counts), size)
    )
    counts = np.maximum(words.counts - sizes + 1, 0)
    starts = concat_ranges(counts_to_offsets(words.counts)[:-1], counts)
    return span_hashes(words.hashes, starts, starts + np.repeat(sizes, counts)), counts
