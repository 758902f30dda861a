"""Test source mixing against hand-computed targets and check that word budgets are met exactly."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.helpers import settings, collect_sorted_tuples
from tests.llm.corpus import DOCUMENTS_SCHEMA, random_text, table, with_clashing_columns
from ticketrail.llm import mixing, queries

# In order, the sources have weights 1, 2, 3, 1 and 2, and contain 900, 10, 0, 60 and 30 words. The second and the null
# source are capped at 30 and 90, then the fourth at 180, and the first is allocated the remaining 700.
ROWS = [
    *[(doc_id, random_text(doc_id, 9), "B") for doc_id in range(98)],
    *[(98, "same\tnine words\nin two rows with\rone id", "B")] * 2,
    (200, random_text(200, 10), "a"),
    (201, None, "z"),
    (202, " \n", "z"),
    (None, random_text(203, 60), "é"),
    (204, "no\N{NO-BREAK SPACE}break " * 30, None),
]
TARGETS = {"B": 700, "a": 30, "z": 0, "é": 180, None: 90}


def sampled_totals_by_source(rows) -> dict:
    totals = Counter()
    for row in rows:
        totals[row.source] += row.taken
    return dict(totals)


def test_redistributes_excess_budget(spark):
    docs = with_clashing_columns(table(spark, ROWS, DOCUMENTS_SCHEMA))
    rows = mixing.allocate_word_budget(docs, mixing.cyclic_weights(docs)).collect()
    assert (
        {row.source: row.target for row in rows}
        == sampled_totals_by_source(rows)
        == TARGETS
    )
    assert Counter(row.taken for row in rows if row.source == "B") == {
        9: 77,
        7: 1,
        0: 22,
    }


def test_mixture_word_counts_match_allocation(spark):
    docs = table(spark, ROWS, DOCUMENTS_SCHEMA)
    mix = (
        mixing.mix_sources(docs, mixing.cyclic_weights(docs))
        .withColumn("words", mixing.word_count("text"))
        .collect()
    )
    assert all(row.words == row.taken for row in mix)
    assert sampled_totals_by_source(mix) | {"z": 0} == TARGETS
    assert sorted(row.epoch for row in mix if row.doc_id == 200) == [1, 2, 3]


def test_custom_weights_with_budget_exceeding_available_words(spark):
    weights = table(spark, [("a", 0.5), ("é", 0.0)], "source string, weight double")
    rows = mixing.allocate_word_budget(
        table(spark, ROWS, DOCUMENTS_SCHEMA), weights, total_share=9, max_epochs=2
    ).collect()
    assert sampled_totals_by_source(rows) == dict.fromkeys(TARGETS, 0) | {"a": 20}


def test_truncates_long_text_and_handles_empty_input(spark):
    docs = table(spark, [(1, random_text(1, 300_000), "a")], DOCUMENTS_SCHEMA)
    assert mixing.mix_sources(
        docs, mixing.cyclic_weights(docs), total_share=0.5
    ).first().text == random_text(1, 150_000)
    assert (
        mixing.mix_sources(docs.limit(0), mixing.cyclic_weights(docs.limit(0))).count()
        == 0
    )


def test_budget_cutoff_among_duplicate_rows_is_exact_without_skew(spark):
    source = when(col("id") % 2 == 0, "a").alias("source")
    docs = (
        spark.range(0, 40_000, numPartitions=8)
        .select(source)
        .selectExpr("1 AS doc_id", "'x y z' AS text", "source")
    )
    weights = table(
        spark, [("a", 10_001.0), (None, 109_999.0)], "source string, weight double"
    )
    rows = mixing.allocate_word_budget(with_clashing_columns(docs), weights)
    rows = rows.select("source", "taken", spark_partition_id().alias("task")).collect()
    expected = {
        ("a", 3): 3333,
        ("a", 2): 1,
        ("a", 0): 16_666,
        (None, 6): 16_666,
        (None, 4): 1,
        (None, 3): 3333,
    }
    assert Counter(row[:2] for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5


def test_does_not_shuffle_document_text(spark, sample_dir):
    docs = queries.load(spark, sample_dir, "documents")
    plan = (
        mixing.mix_sources(docs, mixing.cyclic_weights(docs))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert " Exchange " not in plan


def test_source_mix_query_on_sample_data(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir).cache()
    rows = result.join(queries.load(spark, sample_dir, "documents"), "doc_id").collect()
    assert all(
        row.size == len(row.text.encode().split()) and 0 <= row.taken <= 3 * row.size
        for row in rows
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert sampled_totals_by_source(rows) == {
        source: math.floor(target + 0.5) for source, target in targets.items()
    }
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert collect_sorted_tuples(
            queries.source_mix(spark, sample_dir)
        ) == collect_sorted_tuples(result)
