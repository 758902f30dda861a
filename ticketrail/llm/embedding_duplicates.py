"""Near-duplicate embedding detection, using an inverted multi-index for candidates and exact verification.

Each distinct vector is indexed in one cell and probes as many of its nearest cells as the target recall requires.
A cell's queries are compared with its indexed vectors in bounded tiles, which spreads a skewed cell across many
tasks. Each tile returns per-vector link counts and a spanning forest instead of the matching pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ticketrail.errors import InvalidInputError, require_columns, require_positive
from ticketrail.llm.arrays import (
    groups,
    to_list_array,
    label_components,
    list_parent_indices,
    concat_ranges,
)
from ticketrail.llm.multi_index import MultiIndex
from ticketrail.llm.rows import bounded_sample
from ticketrail.operators.components import connected_components
from ticketrail.operators.joins import lookup_join
from ticketrail.sources.scratch import stage_to_parquet

THRESHOLD = 0.93
BLOCK_VECTORS = 1024

_MAX_CENTROIDS = 2**12
_SAMPLE_COMPONENTS = 2**24
_SAMPLED_PER_CENTROID = 64
_TEST_QUERIES = 1024


def embedding_components(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    target_recall: float = 0.97,
    cell_vectors: int = 32,
    sample_rows: int = 2**17,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Vectors with the same label and dimension are linked if the index finds them and their double-precision cosine
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected component; that row is kept.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or has a null or
    non-finite element. Exact duplicates are linked to each other, and distinct vectors with the same smallest id share
    a component. The codebooks are fitted on at most ``sample_rows`` vectors, targeting ``cell_vectors`` vectors per cell.
    """
    require_columns(("the embeddings", embeddings, ["vec_id", "embedding", "label"]))
    require_positive(cell_vectors=cell_vectors, sample_rows=sample_rows)
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise InvalidInputError(
            "threshold and target_recall must be above 0 and at most 1"
        )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    is_valid &= exists("embedding", lambda x: x != 0)
    digest = when(
        is_valid,
        struct(
            *[xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in "ab"]
        ),
    )
    hashed_df = embeddings.select(
        col("vec_id").cast("long"), "label", "embedding", digest.alias("digest")
    )
    first_aggs = [first(name).alias(name) for name in ("label", "embedding")]
    vectors = hashed_df.where(col("digest").isNotNull()).groupBy("digest")
    vectors = vectors.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies"), *first_aggs
    )
    vectors = stage_to_parquet(vectors.withColumn("key", col("digest.a")), "vectors")

    index, depth = _tune_index(
        vectors, threshold, target_recall, cell_vectors, sample_rows
    )
    tiles = (
        _assign_tiles(vectors, index, depth)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .select("*", "tile.*")
    )
    matches = tiles.drop("tile").mapInArrow(
        partial(_compare_tiles, threshold),
        "key long, node long, links long, lowest long",
    )
    matches = stage_to_parquet(matches, "links")
    link_counts = matches.groupBy("key", "node").agg(F.sum("links").alias("links"))
    results = lookup_join(
        vectors.select("digest", "key", "node", "copies"), link_counts, ["key", "node"]
    )
    results = lookup_join(
        results, connected_components(matches.select("node", "lowest")), ["node"]
    )
    component_id = coalesce("component", "node", "vec_id")
    return lookup_join(
        hashed_df.select("vec_id", "digest"), results, ["digest"]
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _unit_vectors(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return L2-normalised vectors. Other sizes are padded or wrapped to ``dimensions``, which only routing needs."""
    sizes = pc.list_value_length(column).to_numpy()
    values = pc.list_flatten(column).to_numpy().astype(np.float64)
    if (sizes != dimensions).any():
        flat_indices = (
            list_parent_indices(sizes) * dimensions
            + concat_ranges(0, sizes) % dimensions
        )
        values = np.bincount(flat_indices, values, len(sizes) * dimensions)
    return _normalise(values.reshape(len(sizes), dimensions))


def _normalise(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _tune_index(
    vectors: DataFrame,
    threshold: float,
    recall: float,
    cell_vectors: int,
    sample_rows: int,
):
    """Return the fitted index and a probe depth that reaches ``recall`` for both actual and worst-case neighbours.

    The test queries, at most half of the sample, are held out of the fit. Centroids are biased towards the training
    vectors, so those need fewer probes to find their neighbours than the rest of the table does.
    """
    vectors = vectors.select(
        "node", xxhash64("label", size("embedding")).alias("space"), "embedding"
    )
    max_group_size = vectors.groupBy("space").count().agg(F.max("count")).first()[0]
    if max_group_size is None:
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1))), 1
    num_centroids = min(
        math.ceil(math.sqrt(max_group_size / cell_vectors)), _MAX_CENTROIDS
    )
    sample_size = min(
        sample_rows, _TEST_QUERIES + _SAMPLED_PER_CENTROID * num_centroids
    )
    sample = bounded_sample(
        vectors, size("embedding"), sample_size, _SAMPLE_COMPONENTS
    ).toArrow()
    sample = sample if len(sample) else vectors.orderBy("node").limit(1).toArrow()
    points = _unit_vectors(
        sample["embedding"],
        pc.mode(pc.list_value_length(sample["embedding"]))[0]["mode"].as_py(),
    )
    rng = np.random.default_rng(0)
    holdout_size = min(_TEST_QUERIES, len(points) // 2)
    index = MultiIndex.fit(points[holdout_size:], num_centroids, rng)
    if index.cell_count == 1:
        return index, 1
    measured_depth = _measure_probe_depth(
        vectors, sample.slice(0, holdout_size), index, threshold, recall
    )
    return index, max(
        measured_depth,
        _estimate_depth_at_threshold(
            points[:holdout_size], index, threshold, recall, rng
        ),
    )


def _estimate_depth_at_threshold(
    points: np.ndarray, index: MultiIndex, threshold: float, recall: float, rng
) -> int:
    """Estimate the probe depth needed to match test queries with synthetic neighbours exactly at the threshold."""
    queries = points[rng.integers(len(points), size=_TEST_QUERIES)]
    noise = rng.normal(size=queries.shape)
    orthogonal = _normalise(
        noise - (noise * queries).sum(axis=1, keepdims=True) * queries
    )
    neighbours = threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
    forward_depths = index.depths_to(queries, index.nearest_cells(neighbours, 1)[:, 0])
    reverse_depths = index.depths_to(neighbours, index.nearest_cells(queries, 1)[:, 0])
    return int(
        np.quantile(np.minimum(forward_depths, reverse_depths), recall, method="higher")
    )


def _measure_probe_depth(
    vectors: DataFrame,
    queries: pa.Table,
    index: MultiIndex,
    threshold: float,
    recall: float,
) -> int:
    """Return the probe depth at which test queries reach ``recall`` against a brute-force search of all vectors."""
    points = _unit_vectors(queries["embedding"], index.dimensions)
    spaces = queries["space"].to_numpy()[:, None]
    nodes = queries["node"].to_numpy()[:, None]

    def compute_probe_depths(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(BLOCK_VECTORS)
        ):
            candidates = _unit_vectors(block["embedding"], index.dimensions)
            is_comparable = (spaces == block["space"].to_numpy()) & (
                nodes != block["node"].to_numpy()
            )
            query_indices, neighbour_indices = np.nonzero(
                is_comparable & (points @ candidates.T >= threshold)
            )
            neighbour_cells = index.nearest_cells(candidates, 1)[neighbour_indices, 0]
            probe_keys, pair_counts = np.unique(
                query_indices * index.cell_count + neighbour_cells, return_counts=True
            )
            query_indices, cells = np.divmod(probe_keys, index.cell_count)
            yield pa.record_batch(
                {
                    "depth": index.depths_to(points[query_indices], cells),
                    "pairs": pair_counts,
                }
            )

    counts = (
        vectors.mapInArrow(compute_probe_depths, "depth long, pairs long")
        .groupBy("depth")
        .agg(F.sum("pairs").alias("pairs"))
    )
    depths, pair_counts = (column.to_numpy() for column in counts.toArrow().columns)
    return (
        int(np.quantile(depths, recall, weights=pair_counts, method="inverted_cdf"))
        if len(depths)
        else 1
    )


def _assign_tiles(vectors: DataFrame, index: MultiIndex, depth: int) -> DataFrame:
    """Return one row per vector and tile in which it is a query (``visits``) or an indexed vector (``resides``).

    A tile pairs one block of a cell's queries with one block of its indexed vectors.
    """

    def find_nearest_cells(column: pa.Array) -> pa.Array:
        cells = index.nearest_cells(_unit_vectors(column, index.dimensions), depth)
        return to_list_array(cells.ravel(), np.full(len(cells), depth))

    cells = arrow_udf(find_nearest_cells, "array<int>")("embedding")
    probes = vectors.withColumns({"size": size("embedding"), "cells": cells})
    probes = probes.select("*", posexplode_outer("cells").alias("place", "cell"))
    is_nearest_cell = col("place") == 0
    block_counts = probes.groupBy("label", "size", "cell").agg(
        ceil(count("*") / BLOCK_VECTORS).alias("rows"),
        ceil(count_if(is_nearest_cell) / BLOCK_VECTORS).alias("columns"),
    )
    probes = lookup_join(
        probes,
        stage_to_parquet(block_counts.where("rows > 1"), "crowded-cells"),
        ["label", "size", "cell"],
    )

    num_rows = greatest("rows", lit(1))
    num_columns = greatest("columns", lit(1))
    tile_row = pmod("key", num_rows)
    tile_column = pmod(col("digest.b"), num_columns)
    query_tiles = sequence(tile_row * num_columns, (tile_row + 1) * num_columns - 1)
    indexed_tiles = sequence(
        tile_column, tile_column + (num_rows - 1) * num_columns, num_columns
    )
    tile_numbers = when(
        is_nearest_cell, array_union(query_tiles, indexed_tiles)
    ).otherwise(query_tiles)
    return probes.withColumn("number", explode(tile_numbers)).select(
        struct("label", "size", "cell", "number").alias("tile"),
        "key",
        "node",
        "copies",
        "embedding",
        when(is_nearest_cell, col("cells"))
        .otherwise(F.slice("cells", 1, 1))
        .alias("cells"),
        (floor(col("number") / num_columns) == tile_row).alias("visits"),
        (is_nearest_cell & (col("number") % num_columns == tile_column)).alias(
            "resides"
        ),
    )


def _compare_tiles(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in groups(batches, ["label", "size", "cell", "number"]):
        query_rows, indexed_rows = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("visits", "resides")
        )
        points = _unit_vectors(tile["embedding"], tile["size"][0].as_py())
        is_similar = points[query_rows] @ points[indexed_rows].T >= threshold
        query_matches, indexed_matches = np.nonzero(
            is_similar & (query_rows[:, None] != indexed_rows)
        )
        if len(query_matches):
            yield _summarise_links(
                tile, query_rows[query_matches], indexed_rows[indexed_matches]
            )


def _summarise_links(
    tile: pa.Table, query_rows: np.ndarray, indexed_rows: np.ndarray
) -> pa.RecordBatch:
    """Return each linked vector's link count and smallest connected id.

    If two vectors probe each other's cells, only the probe from the lower key is counted.
    """
    keys, nodes, copies = (tile[name].to_numpy() for name in ("key", "node", "copies"))
    sizes = pc.list_value_length(tile["cells"]).to_numpy()
    cells, cell_indices = np.unique(
        pc.list_flatten(tile["cells"]).to_numpy(), return_inverse=True
    )
    probe_mask = np.zeros((len(tile), len(cells)), bool)
    probe_mask[list_parent_indices(sizes), cell_indices] = True
    assigned_cells = cell_indices[np.cumsum(sizes) - sizes]
    is_counted = ~probe_mask[indexed_rows, assigned_cells[query_rows]] | (
        keys[query_rows] < keys[indexed_rows]
    )
    query_rows = query_rows[is_counted]
    indexed_rows = indexed_rows[is_counted]

    degrees = np.bincount(query_rows, copies[indexed_rows], len(tile)) + np.bincount(
        indexed_rows, copies[query_rows], len(tile)
    )
    ids, id_indices = np.unique(nodes, return_inverse=True)
    min_ids = ids[
        label_components(len(ids), id_indices[query_rows], id_indices[indexed_rows])[
            id_indices
        ]
    ]
    summary = pa.record_batch(
        {
            "key": keys,
            "node": nodes,
            "links": degrees.astype(np.int64),
            "lowest": min_ids,
        }
    )
    return summary.filter(degrees > 0)
