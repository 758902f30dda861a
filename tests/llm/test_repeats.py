"""Test suffix sorting against Python's sort, and repeated spans against a brute-force sliding-window reference."""

import hashlib
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import read_input_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    CLASHING_NAMES,
    replace_random_words,
    random_text,
    table,
    with_clashing_columns,
)
from ticketrail.llm import queries, repeats
from ticketrail.llm.difference_cover import COVER, PERIOD, SuffixSorter
from ticketrail.llm.fragments import Fragmenter


def expected_spans(rows, length=50) -> list[list[tuple[int, int]]]:
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    spans = []
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_doc_by_window[text[start : start + length]] < doc_id:
                repeat_mask[start : start + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", repeat_mask)])
    return spans


def assert_spans_match(spark, rows, length=50, **options):
    actual = repeats.with_repeated_spans(
        table(spark, rows).repartition(3), length, **options
    ).collect()
    assert len(actual) == len(rows)
    expected = expected_spans([(row.doc_id, row.text) for row in actual], length)
    assert [list(map(tuple, row.repeated)) for row in actual] == expected


def make_edge_case_rows():
    passage = random_text("passage", 30)
    rows = [
        (1, "x" * 49),
        (2, "x" * 49),
        (3, "y" * 50),
        (4, "y" * 50),
        (5, None),
        (6, ""),
        (-7, passage),
    ]
    rows += [
        (10, passage[:30]),
        (11, passage[30:]),
        (12, "ab" * 40_000),
        (13, "é" + "ab" * 25 + "-" + "ba" * 50_000),
    ]
    rows += [
        (14, random_text(1, 20) * 3),
        (15, "\0" * 120),
        (16, "\0" * 51),
        (17, random_text(2, 30_000)),
    ]
    rows += [
        (18, replace_random_words(random_text(2, 30_000), 1, 2_000)),
        (19, "z" * 100_000),
        (20, "q" + "z" * 70_000),
    ]
    return rows + [
        (
            100 + seed,
            f"{random_text(seed + 5, 9)} {passage} {random_text(seed + 500, 9)}",
        )
        for seed in range(150)
    ]


def test_cover_is_perfect_difference_set():
    assert sorted((a - b) % PERIOD for a in COVER for b in COVER if a != b) == [
        *range(1, PERIOD)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=70),
    st.integers(1, 6),
    st.integers(1, 3),
)
def test_concatenated_buckets_equal_suffix_array(pattern, repetitions, step):
    text = bytes(pattern) * repetitions
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(0, len(text), step), bucket_suffixes=16
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(0, len(text), step), key=lambda start: text[start:]
    )


def test_fragments_round_trip_for_any_subset_of_blocks():
    fragmenter = Fragmenter(50)
    ids = np.array([2**63 - 1, -(2**63), 7, 0])
    fragments = next(
        fragmenter.cut(
            ids,
            ids[::-1],
            pa.array([random_text(seed, 50).encode() for seed in range(4)]),
        )
    )
    blocks = fragmenter.pack(fragments, np.array([1, 20, len(fragments) - 21]))
    assert fragmenter.unpack(blocks).tobytes() == fragments.tobytes()
    assert (
        fragmenter.unpack([blocks[2], blocks[0]]).tobytes()
        == fragments[21:].tobytes() + fragments[:1].tobytes()
    )


def test_spans_match_reference_for_edge_cases(spark):
    assert_spans_match(spark, make_edge_case_rows())


def test_spans_match_reference_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FAN_OUT", 4)
    assert_spans_match(spark, make_edge_case_rows(), bucket_fragments=900)


def test_frequent_passage_is_distributed_across_buckets(spark):
    rows = [
        (
            seed,
            f"{random_text(seed, 7)} {random_text('line', 11)} {random_text(-seed - 1000, 7)}",
        )
        for seed in range(400)
    ]
    texts = table(spark, rows).selectExpr(
        "doc_id AS doc", "0L AS variant", "CAST(text AS binary) AS text"
    )
    assert len(repeats._heavy_anchors(texts, 50, fragments_per_bucket=400))
    assert_spans_match(spark, rows)


@pytest.mark.parametrize("length", [16, 33])
def test_spans_match_reference_for_binary_alphabet(spark, length):
    rng = Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", [1, 7], k=rng.randint(0, 300))))
        for doc_id in range(120)
    ]
    assert_spans_match(spark, rows, length)


def test_handles_duplicate_and_null_ids(spark):
    text_a = random_text(1, 40)
    text_b = random_text(2, 40)
    assert_spans_match(
        spark,
        [
            (1, text_a),
            (1, text_a),
            (2, text_a),
            (2, text_b),
            (None, text_b),
            (None, random_text(3, 40)),
            (2, text_a),
        ],
    )


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    shared = "s" * 60
    rows = [(1, f"é{shared}ü"), (2, f"aũ{shared}öb"), (3, shared), (4, None), (5, "")]
    docs = with_clashing_columns(table(spark, rows).selectExpr("*", "-1L AS n_chars"))
    deduplicated_df = repeats.remove_repeated_spans(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "n_chars"
    ) == collect_sorted_tuples(
        table(
            spark,
            [(1, rows[0][1], 62), (2, "ab", 2), (4, None, 0), (5, "", 0)],
            "a long, b string, c long",
        )
    )
    assert list(deduplicated_df.first()[3:]) == CLASHING_NAMES


def test_handles_empty_input(spark):
    assert repeats.remove_repeated_spans(table(spark, [])).count() == 0


def test_repeated_passages_query_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(sample_dir, "documents")
    ]
    actual = {
        row.pop("doc_id"): tuple(row.values())
        for row in collect_dicts(queries.repeated_passages(spark, sample_dir))
    }
    for (doc_id, text), spans in zip(rows, expected_spans(rows)):
        remaining = bytearray(text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        size = len(text.encode())
        assert actual[doc_id] == (
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
