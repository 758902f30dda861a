"""Tests that compare multi-index cell ordering and embedding near-duplicate detection with brute-force results."""

import math

import numpy as np
import pyarrow as pa

from tests.helpers import read_input_rows, collect_sorted_tuples
from tests.llm.corpus import reference_components, table, with_clashing_columns
from ticketrail.llm import embedding_duplicates, queries
from ticketrail.llm.embedding_duplicates import embedding_components
from ticketrail.llm.multi_index import MultiIndex

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_components(rows) -> tuple[dict, dict]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors = vectors.astype(np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    return dict(zip(ids.tolist(), adjacency.sum(axis=1))), reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )


def test_cells_are_visited_nearest_first():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 9))
    index = MultiIndex.fit(vectors, 6, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected_order = np.argsort(
        ((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1
    )
    for depth in (1, 4, 36):
        assert (index.nearest_cells(vectors, depth) == expected_order[:, :depth]).all()
    assert (index.depths_to(vectors, expected_order[:, 10]) == 11).all()


def test_recall_for_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = (
        np.repeat(rng.normal(size=(1500, 48)), 2, axis=0)
        + rng.normal(size=(3000, 48)) * 0.27
    )
    rows = [(index, vector, 0) for index, vector in enumerate(vectors.tolist())]
    expected_degrees, _ = brute_force_components(rows)
    actual = dict(
        embedding_components(table(spark, rows, EMBEDDINGS_SCHEMA))
        .select("vec_id", "n_links")
        .collect()
    )
    assert all(actual[vec_id] <= degree for vec_id, degree in expected_degrees.items())
    assert 0.95 * sum(expected_degrees.values()) <= sum(actual.values()) < 3000


def test_recall_for_high_dimensional_vectors_with_small_training_sample(spark):
    rng = np.random.default_rng(4)
    vectors = (
        np.repeat(rng.normal(size=(6000, 384)), 2, axis=0)
        + rng.normal(size=(12_000, 384)) * 0.265
    )
    vectors = vectors.astype(np.float32)
    arrow_table = pa.table(
        {
            "vec_id": np.arange(12_000),
            "embedding": list(vectors),
            "label": np.zeros(12_000, np.int32),
        }
    )
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    expected_degrees = np.concatenate(
        [
            (block @ normalized.T >= 0.93).sum(axis=1) - 1
            for block in np.split(normalized, 12)
        ]
    )
    actual = (
        embedding_components(spark.createDataFrame(arrow_table), sample_rows=1200)
        .toArrow()
        .sort_by("vec_id")
    )
    actual = actual["n_links"].to_numpy()
    assert expected_degrees.sum() > 8000 and (actual <= expected_degrees).all()
    assert actual.sum() / expected_degrees.sum() >= 0.95


def test_skewed_cell_is_split_into_blocks_without_double_counting(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 64)
    rng = np.random.default_rng(3)
    dense_cluster = rng.normal(size=16) + rng.normal(size=(300, 16)) * 0.02
    vectors = [
        *dense_cluster.tolist(),
        *rng.normal(size=(500, 16)).tolist(),
        *[dense_cluster[0].tolist()] * 100,
    ]
    rows = [(index, vector, index % 2) for index, vector in enumerate(vectors)]
    expected_degrees, components = brute_force_components(rows)
    for row in embedding_components(
        table(spark, rows, EMBEDDINGS_SCHEMA), target_recall=1
    ).collect():
        assert tuple(row)[1:] == (
            expected_degrees[row.vec_id],
            components[row.vec_id],
            components[row.vec_id] == row.vec_id,
        )


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(index, vector, 1) for index, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 2.0], 1)]
    duplicates = [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [1e30, 2e30], 1)]
    result_df = embedding_components(
        with_clashing_columns(table(spark, rows + duplicates, EMBEDDINGS_SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    expected = [*singletons, (30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
    assert sorted(collect_sorted_tuples(result_df), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input_and_one_dimensional_vectors(spark):
    assert embedding_components(table(spark, [], EMBEDDINGS_SCHEMA)).count() == 0
    result_df = embedding_components(
        table(spark, [(1, [2.0], 0), (2, [3.0], 0), (3, [-1.0], 0)], EMBEDDINGS_SCHEMA)
    )
    assert dict(result_df.select("vec_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_handles_single_distinct_vector_with_empty_holdout_set(spark):
    result_df = embedding_components(
        table(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], EMBEDDINGS_SCHEMA)
    )
    assert sorted(collect_sorted_tuples(result_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_near_duplicate_query_recall_on_sample_data(spark, large_sample_dir):
    expected_degrees, components = brute_force_components(
        [tuple(row.values()) for row in read_input_rows(large_sample_dir, "embeddings")]
    )
    actual = queries.near_duplicate_embeddings(spark, large_sample_dir).collect()
    assert all(
        row.n_links <= expected_degrees[row.vec_id]
        and components[row.component_id] == components[row.vec_id]
        for row in actual
    )
    assert sum(row.n_links for row in actual) >= 0.99 * sum(expected_degrees.values())
    assert len(actual) == len(expected_degrees)
