"""Document quality scoring with a naive Bayes support vector machine (NBSVM) trained on labelled documents.

Features are binary indicators of word unigrams and bigrams, and of word-shape n-grams of length 1 to 3. A word
shape encodes the word's character classes, its trailing punctuation or symbol, and whether it repeats the previous
word. Shapes generalise to words and languages missing from the training sample. Feature hashing lets every n-gram
contribute while keeping the model size fixed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from ticketrail.errors import require_columns, require_positive
from ticketrail.llm.arrays import to_list_array, mix64, list_parent_indices, find_runs
from ticketrail.llm.rows import bounded_sample
from ticketrail.llm.svm import Indicators, NaiveBayesSvm, fit_calibrated
from ticketrail.llm.words import (
    encode_texts,
    make_text_udf,
    split_words,
    limit_arrow_batch_size,
    to_utf8,
    hash_word_ngrams,
)
from ticketrail.operators.joins import lookup_join
from ticketrail.sources.scratch import stage_to_parquet

THRESHOLD = 0.7
SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 2**25

_FEATURE_BITS = 20
_KIND_BITS = 4
_UPPER, _LETTER, _DIGIT, _SIGN = 1, 2, 4, 8


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    cost: float = 1.0,
) -> NaiveBayesSvm:
    """Train a text classifier for the binary ``quality`` label, joining ``docs`` to ``labels`` on ``doc_id``.

    Training uses a hash-based sample of at most ``sample_rows`` labelled documents and about ``sample_bytes`` of
    untruncated text. Null ids, labels other than 0 or 1, and ids with conflicting labels are ignored, and rows are
    deduplicated. The model always scores 1 if the sample has no negative examples, and 0 if it has only negatives.
    """
    require_columns(
        ("the corpus", docs, ["doc_id", "text"]),
        ("the labels", labels, ["doc_id", "quality"]),
    )
    require_positive(sample_rows=sample_rows, sample_bytes=sample_bytes)
    limit_arrow_batch_size(docs)
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    ).groupBy("doc_id")
    valid_labels = valid_labels.agg(avg("quality").alias("quality")).where(
        col("quality").isin(0, 1)
    )
    texts = docs.select(
        "doc_id", xxhash64("text").alias("variant"), to_utf8("text").alias("text")
    )
    text_sizes = texts.select(
        "doc_id", "variant", length("text").alias("bytes")
    ).distinct()
    labelled = stage_to_parquet(
        lookup_join(text_sizes, valid_labels, ["doc_id"], "inner"), "labelled"
    )
    # Broadcast the sampled keys (at most sample_rows narrow rows) to avoid shuffling the corpus.
    sampled_keys = broadcast(
        bounded_sample(labelled, col("bytes"), sample_rows, sample_bytes)
    )
    sample = texts.join(sampled_keys, ["doc_id", "variant"]).dropDuplicates(
        ["doc_id", "variant"]
    )
    features = make_text_udf(
        lambda batch: to_list_array(*extract_features(batch)), "array<int>"
    )("text").alias("features")
    table = sample.select("doc_id", "variant", "quality", features).toArrow()
    table = table.sort_by([("variant", "ascending"), ("doc_id", "ascending")])
    examples = Indicators(
        *(
            kernel(table["features"]).to_numpy()
            for kernel in (pc.list_flatten, pc.list_value_length)
        )
    )
    return fit_calibrated(
        examples, table["quality"].to_numpy() == 1, 2**_FEATURE_BITS, cost
    )


def quality_score(model: NaiveBayesSvm, text: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality. Null and blank texts have no features and score the same."""
    return make_text_udf(
        lambda batch: pa.array(model.probabilities(extract_features(batch))), "double"
    )(to_utf8(text))


def keep_good_documents(
    docs: DataFrame, model: NaiveBayesSvm, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, unchanged."""
    return docs.where(quality_score(model) >= threshold)


def extract_features(texts: Sequence[str]) -> Indicators:
    """Return the distinct hashed n-grams of each text.

    Word shapes form a separate feature group so that word features do not dominate them in long texts.
    """
    encoded = encode_texts(texts, _encode_character)
    words = split_words(encoded)
    last_char_codes = encoded.codes[words.ends - 1]
    char_classes = np.bitwise_or.reduceat(encoded.codes, words.starts) % 2**_KIND_BITS
    shapes = (
        np.where(last_char_codes & _SIGN, last_char_codes, 0) << _KIND_BITS
        | char_classes
    ).astype(np.uint64) * 2
    shapes[1:] += (words.hashes[1:] == words.hashes[:-1]) & (
        np.diff(list_parent_indices(words.counts)) == 0
    )
    shapes = words._replace(hashes=mix64(shapes))

    packed_keys = []
    for tokens, ngram_size in [
        (words, 1),
        (words, 2),
        (shapes, 1),
        (shapes, 2),
        (shapes, 3),
    ]:
        ngram_hashes, counts = hash_word_ngrams(tokens, ngram_size)
        features = (ngram_hashes >> 65 - _FEATURE_BITS).view(np.int64) * 2 + (
            tokens is shapes
        )
        packed_keys.append(list_parent_indices(counts) << _FEATURE_BITS | features)
    packed_keys = np.sort(
        np.concatenate(packed_keys).astype(
            np.min_scalar_type(len(texts) << _FEATURE_BITS)
        )
    )
    text_indices, features = np.divmod(
        packed_keys[find_runs(packed_keys)[0]].astype(np.int64), 2**_FEATURE_BITS
    )
    return Indicators(
        features.astype(np.int32), np.bincount(text_indices, minlength=len(texts))
    )


def _encode_character(character: str) -> int:
    if character.isspace():
        return 0
    if character.isalpha():
        return ord(character) << _KIND_BITS | (
            _UPPER if character.isupper() else _LETTER
        )
    return ord(character) << _KIND_BITS | (_DIGIT if character.isdigit() else _SIGN)
