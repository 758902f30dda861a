"""Test DartMinHash against weighted Jaccard similarity, and near-duplicate classes against an all-pairs comparison."""

import hashlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import read_input_rows, collect_sorted_tuples
from tests.llm.corpus import (
    reference_components,
    replace_random_words,
    random_text,
    table,
    with_clashing_columns,
)
from ticketrail.llm import near_duplicates, queries
from ticketrail.llm.arrays import mix64
from ticketrail.llm.darts import dart_signatures


def expected_classes(rows) -> dict:
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = text.lower().split()
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    bag_sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}

    def weighted_jaccard(a, b):
        intersection = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        return intersection / (bag_sizes[a] + bag_sizes[b] - intersection)

    return reference_components(
        bags, [pair for pair in candidate_pairs if weighted_jaccard(*pair) >= 0.8]
    )


def collect_class_ids(df) -> dict:
    return {row.doc_id: row.class_id for row in df.collect()}


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 0.3), (5, 40), (300, 1), (20_000, 2)]
)
def test_signature_match_rate_estimates_weighted_jaccard(elements, scale):
    weights_a, weights_b = np.random.default_rng(elements).random((2, elements)) * scale
    hashes = np.tile(mix64(np.arange(elements, dtype=np.uint64)), 2)
    signatures = dart_signatures(
        hashes,
        np.concatenate([weights_a, weights_b]),
        np.array([elements, 0, elements]),
        4096,
    )
    assert np.isinf(signatures[1]).all() and np.isfinite(signatures[[0, 2]]).all()
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_classes_match_reference_for_chained_edits_and_shared_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 60_000)
    texts = [random_text("base", 120)]
    for seed in range(150):
        texts.append(
            replace_random_words(texts[seed * 7 % len(texts) // 2], seed, 1 + seed % 4)
        )
    texts += [
        f"{random_text('passage', 60)} {random_text(seed, 5 + seed % 20)}"
        for seed in range(100)
    ]
    rows = [(index * 37 % 251, text) for index, text in enumerate(texts)]
    assert collect_class_ids(
        near_duplicates.near_duplicate_classes(table(spark, rows))
    ) == expected_classes(rows)


def test_similarity_threshold_and_edge_cases(spark):
    words = random_text(1, 14).split()
    long_text = random_text(2, 200_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, " ".join(words[3:])),
        (4, "A b"),
        (5, "a\nB"),
    ]
    rows += [
        (6, None),
        (7, ""),
        (8, " "),
        (None, "A b"),
        (9, long_text),
        (10, replace_random_words(long_text, 1, 900)),
        (5, "a\nB"),
    ]
    rows += [(11, "la " * 50), (12, "la " * 500)]
    result = near_duplicates.near_duplicate_classes(table(spark, rows)).cache()
    assert collect_class_ids(result) == {doc_id: doc_id for doc_id, _ in rows} | {
        2: 1,
        5: 4,
        7: 6,
        10: 9,
    }
    assert result.count() == len(rows)


def test_md5_collisions_are_not_treated_as_duplicates(spark):
    # A published pair of printable strings with the same MD5.
    texts = [
        f"TEXTCOLLBYfGiJUETHQ4h{letter}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
        for letter in "AE"
    ]
    assert len({hashlib.md5(text.encode()).digest() for text in texts}) == 1
    docs = table(spark, [*enumerate(texts), *((None, text) for text in texts)])
    assert near_duplicates.drop_near_duplicates(docs).count() == 4


def test_keeps_one_row_per_class(spark):
    text = random_text(1, 100)
    docs = with_clashing_columns(
        table(
            spark,
            [
                (2, text),
                (2, text),
                (3, replace_random_words(text, 1, 1)),
                (None, "x"),
                (4, None),
            ],
        )
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(None,), (2,), (4,)]


def test_handles_empty_input(spark):
    assert near_duplicates.drop_near_duplicates(table(spark, [])).count() == 0


def test_near_duplicate_documents_query_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(sample_dir, "documents")
    ]
    assert collect_class_ids(
        queries.near_duplicate_documents(spark, sample_dir)
    ) == expected_classes(rows)
