"""Held-out accuracy tests for the quality and language classifiers, and unit tests for the SVM solver and filters."""

import zlib

import numpy as np
import pytest

from tests.helpers import read_input_rows
from tests.llm.corpus import random_text, table, with_clashing_columns
from ticketrail.llm import language, quality, queries, svm

LABELS_SCHEMA = "doc_id long, quality int"


def test_log_count_ratios_match_hand_computed_values():
    examples = svm.Indicators(np.array([0, 1, 0, 1, 2]), np.array([2, 1, 2]))
    ratios = svm.log_count_ratios(examples, np.array([True, True, False]), 4)
    assert np.exp(ratios) == pytest.approx(
        [(3 / 6) / (1 / 5), (2 / 6) / (2 / 5), (1 / 6) / (2 / 5), 1]
    )


def test_coordinate_descent_minimises_the_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 4))
    labels = np.sign(features @ [1, -2, 0, 1] + 0.5 + rng.normal(size=200))
    weights, bias = svm.dual_coordinate_descent(
        [(np.arange(4), row) for row in features], labels, 4, cost=0.5
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5
            * np.maximum(0, 1 - labels * (features @ params[:4] + params[4])).sum()
        )

    solution = np.array([*weights, bias])
    assert objective(solution) <= 1.005 * min(
        objective(solution + step) for step in rng.normal(size=(2000, 5)) * 0.05
    )


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample_dir, "labels")
    }
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_quality_model_handles_edge_case_rows(spark):
    good = [random_text(seed, 40) for seed in range(30)]
    bad = [random_text(seed, 40).replace(" ", "!! ") for seed in range(30, 60)]
    labels = [(index, int(index < 30)) for index in range(60)]
    labels += [(0, 1), (1, 0), (None, 1), (2, None), (99, 1), (60, 7)]
    unseen = [
        (60, None),
        (61, ""),
        (None, random_text(70, 300_000)),
        (62, "BUY!! " * 300_000),
        (63, good[5]),
        (63, good[5]),
    ]
    docs_df = with_clashing_columns(table(spark, [*enumerate(good + bad), *unseen]))
    model = quality.train_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    scores = dict(docs_df.select("doc_id", quality.quality_score(model)).collect())
    assert 0 <= scores[60] == scores[61] <= 1
    filtered_df = quality.keep_good_documents(docs_df.where("text != ''"), model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [*range(30), None, 63, 63]


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_quality_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = table(spark, [(1, "one"), (2, None)])
    model = quality.train_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert [
        row[0] for row in docs_df.select(quality.quality_score(model)).collect()
    ] == [score, score]


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_language_detection_supports_more_than_eight_languages(spark):
    alphabets = {
        f"l{index:02}": "".join(chr(0x4E00 + 5 * index + offset) for offset in range(7))
        for index in range(19)
    }
    train_rows = [
        (random_text(lang, 400, alphabet), lang) for lang, alphabet in alphabets.items()
    ]
    train_rows += [(None, "l00"), ("123", "digits"), ("unlabelled", None)]
    filters = language.train_language_filters(
        with_clashing_columns(table(spark, train_rows * 2, "text string, lang string"))
    )
    assert filters.languages == list(alphabets)
    test_rows = [
        (random_text(1, 8, alphabet), lang) for lang, alphabet in alphabets.items()
    ]
    test_rows += [
        (None, "und"),
        ("", "und"),
        ("12 - ½!", "und"),
        (random_text(2, 300_000, alphabets["l09"]), "l09"),
    ]
    actual = (
        table(spark, test_rows, "text string, lang string")
        .select("lang", language.detect_language(filters))
        .collect()
    )
    assert all(
        prediction.lang == lang and (prediction.score == 0) == (lang == "und")
        for lang, prediction in actual
    )


def test_saturated_bloom_filter_is_corrected_for_false_positives():
    bit_planes = (np.random.default_rng(1).random((1, 2**16)) < 0.8).astype(np.uint8)
    hit_rates, _ = language.LanguageFilters(
        ["full"], bit_planes, np.array([0.8**3])
    ).shares([random_text(1, 5000)])
    assert abs(hit_rates[0, 0]) < 0.05


def test_language_is_undetermined_without_training_data(spark):
    filters = language.train_language_filters(
        table(spark, [], "text string, lang string")
    )
    assert tuple(
        table(spark, [(1, "words")])
        .select(language.detect_language(filters))
        .first()[0]
    ) == ("und", 0)
