"""Tests for greedy string tiling against a reference implementation, and for detecting injected benchmark items."""

import re
import time
from functools import partial
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import read_input_rows, collect_sorted_tuples
from tests.llm.corpus import random_text, table, with_clashing_columns
from ticketrail.llm import decontamination, queries, tiling
from ticketrail.llm.tiling import greedy_string_tiling
from ticketrail.llm.words import span_hashes

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tiles(pattern, text, min_length):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length in range(len(pattern), min_length - 1, -1):
        for i in range(len(pattern) - length + 1):
            for j in range(len(text) - length + 1):
                if pattern[i : i + length] == text[j : j + length]:
                    tiles.append((i, j, length))
                    pattern[i : i + length], text[j : j + length] = [
                        "taken"
                    ] * length, ["used"] * length
    return tiles


@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=50),
    st.integers(1, 4),
)
def test_tiling_matches_reference(pattern, text, min_length):
    assert greedy_string_tiling(pattern, text, min_length) == reference_tiles(
        pattern, text, min_length
    )


@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=50),
    st.integers(1, 4),
)
def test_tiling_is_unaffected_by_hash_collisions(pattern, text, min_length):
    with patch.object(tiling, "span_hashes", lambda *args: span_hashes(*args) % 7):
        assert greedy_string_tiling(pattern, text, min_length) == reference_tiles(
            pattern, text, min_length
        )


@pytest.mark.parametrize(
    ("pattern", "text", "tiles"),
    [
        ([7, 8, *[1] * 200, 9], [1] * 500_000, [(2, 0, 200)]),
        (
            [1, 2] * 99,
            [1, 2, 1, 2, 1, 2, 9] * 50_000,
            [(6 * i, 7 * i, 6) for i in range(33)],
        ),
    ],
    ids=["one token", "a period"],
)
def test_repetitive_texts_do_not_stall_tiling(pattern, text, tiles):
    start_time = time.process_time()
    assert greedy_string_tiling(pattern, text, 5) == tiles
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_detects_injected_benchmark_items(spark, broadcast_bytes):
    words = random_text("item", 40).split()
    boilerplate = "which of the following is most true"

    def join_spans(*spans):
        return " filler ".join(" ".join(words[start:end]) for start, end in spans)

    items = [
        (1, join_spans((0, 40))),
        (1, join_spans((0, 40))),
        (2, None),
        (3, "too short"),
        (None, "la " * 12),
    ]
    items += [
        (10 + seed, f"{boilerplate} {random_text(seed, 9)}") for seed in range(20)
    ]
    docs = [
        (
            1,
            f"{random_text(100, 200_000)} {join_spans((0, 40)).title().replace('Ss', 'ß').replace(' ', ', ')}",
            1.0,
        ),
        (2, join_spans((30, 40), (10, 20), (20, 30), (0, 10)), 1.0),
        (3, join_spans((0, 20)), 0.5),
        (4, join_spans((0, 19), (20, 24)), 0.0),
        (5, join_spans((0, 10), (0, 10), (5, 15)), 0.0),
        (6, f"{boilerplate} {random_text(4, 1)}", 0.5),
        (7, boilerplate, 0.0),
        (8, None, 0.0),
        (8, "la " * 20_000, 1.0),
        (None, "too short", 0.0),
        *[(9, join_spans((0, 30)), 0.75)] * 2,
    ]
    docs_df = with_clashing_columns(
        table(spark, docs, "doc_id long, text string, wanted double")
    )
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)
    actual = decontamination.with_contamination(
        docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
    ).collect()
    assert [(row.coverage, row.n_items) for row in actual] == [
        (row.wanted, row.wanted > 0) for row in actual
    ]
    assert len(actual) == len(docs)
    overlap_df = decontamination.benchmark_overlaps(
        docs_df.where("doc_id = 2"), benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert list(map(tuple, overlap_df.first().tiles)) == [
        (0, 33, 10),
        (10, 11, 10),
        (20, 22, 10),
        (30, 0, 10),
    ]


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_detects_all_benchmark_items_in_one_document(spark, broadcast_bytes):
    items = [(item_id, random_text(item_id, 30)) for item_id in range(3000)]
    docs_df = table(spark, [(1, "\n".join(text for _, text in items))])
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)
    actual = decontamination.benchmark_overlaps(
        docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
    ).collect()
    assert {row.item_id: row.tiles for row in actual} == {
        item_id: [(0, 30 * item_id, 30)] for item_id, _ in items
    }


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_detects_items_in_scripts_without_spaces(spark, broadcast_bytes):
    # The questions and documents are synthetic test data.
    items = [
        "世界上最高的山是哪一座，它有多高？",
        "にほんでいちばんたかいタワーはどれですか",
        "แมวของเราชอบปลาอะไร",
        "用SQL求前10名",
    ]
    docs = [(doc_id, f"abc{item}def") for doc_id, item in enumerate(items)]
    docs += [
        (4, "请问世界上最高的山是什么"),
        (5, "世界上最高的楼在哪里"),
        (6, "世界上最高\n的山是哪一座 它有多高"),
    ]
    benchmark_df = table(spark, enumerate(items), BENCHMARK_SCHEMA)
    actual = decontamination.benchmark_overlaps(
        table(spark, docs), benchmark_df, broadcast_bytes=broadcast_bytes
    ).collect()
    assert {row.doc_id: (row.item_id, row.coverage, row.tiles) for row in actual} == {
        0: (0, 1.0, [(0, 1, 15)]),
        1: (1, 1.0, [(0, 1, 20)]),
        2: (2, 1.0, [(0, 1, 19)]),
        3: (3, 1.0, [(0, 1, 6)]),
        4: (0, 8 / 15, [(0, 2, 8)]),
        6: (0, 1.0, [(0, 0, 15)]),
    }


def test_warns_about_items_shorter_than_min_match(spark, recwarn):
    short_items = [(1, None), (2, "?!"), (3, random_text(3, 4)), (4, "一二三四")]
    docs_df = table(spark, [(1, "clean")])
    benchmark_df = table(
        spark,
        [*short_items, (5, random_text(5, 5)), (6, "一二三四五")],
        BENCHMARK_SCHEMA,
    )
    with pytest.warns(UserWarning, match="fewer than 5 tokens.*: 4 of 6"):
        decontamination.benchmark_overlaps(docs_df, benchmark_df)
    assert (
        collect_sorted_tuples(decontamination.unmatchable_items(benchmark_df))
        == short_items
    )
    decontamination.benchmark_overlaps(
        docs_df, benchmark_df.where("item_id > 2"), min_match=4
    )
    assert not [warning for warning in recwarn if "fewer than" in str(warning.message)]


def test_seed_filter_has_no_false_negatives_and_few_false_positives(spark):
    seeds, other_seeds = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 20_000))
    seeds_df = table(spark, zip(seeds.tolist()), "seed long")
    counts = np.array([5_000, 0, 15_000])
    for seed_filter in (
        decontamination._SeedFilter.of_array(seeds),
        decontamination._SeedFilter.of_table(seeds_df),
    ):
        assert all(
            map(np.array_equal, seed_filter.passing(seeds, counts), (seeds, counts))
        )
        assert len(seed_filter.passing(other_seeds, counts)[0]) < 100


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, -1])
def test_drops_contaminated_rows_and_handles_empty_inputs(spark, broadcast_bytes):
    drop_contaminated = partial(
        decontamination.drop_contaminated, broadcast_bytes=broadcast_bytes
    )
    docs_df = table(spark, [(1, random_text(1, 20)), (1, "clean"), (2, None)])
    benchmark_df = table(spark, [(1, random_text(1, 20))], BENCHMARK_SCHEMA)
    assert collect_sorted_tuples(drop_contaminated(docs_df, benchmark_df)) == [
        (1, "clean"),
        (2, None),
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_contamination_query_matches_substring_search_on_sample_data(spark, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = [normalize_text(row) for row in read_input_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_input_rows(sample_dir, "documents")
    }
    actual = dict(
        queries.benchmark_contamination(spark, sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(actual.values())
