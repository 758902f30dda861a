"""Test the pipeline stages in sequence on a corpus containing one test case per stage."""

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    random_text,
    table,
    with_clashing_columns,
)
from ticketrail.sources.scratch import stage_to_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_produces_expected_output(spark, root):
    texts = {doc_id: random_text(doc_id, 150) for doc_id in range(30)}
    texts |= {
        doc_id: random_text(doc_id, 150).replace(" ", "### ")
        for doc_id in range(30, 50)
    }
    labels = [(doc_id, int(doc_id < 30)) for doc_id in texts]
    texts |= {
        60: texts[1],
        61: replace_random_words(texts[2], 1, 1),
        62: f"{random_text(62, 80)} {random_text(3, 60)}",
    }
    texts |= {
        63: f"{random_text(63, 80)} {random_text('item', 30)}",
        None: random_text(64, 150),
        70: None,
        71: "",
    }
    docs = [
        (doc_id, text, None, ["a", None][doc_id == 5], len(text or ""))
        for doc_id, text in texts.items()
    ]
    write_tables(spark, root, docs + docs[:1], labels, [(1, random_text("item", 30))])

    df, outputs = (
        with_clashing_columns(spark.read.parquet(f"{root}/documents.parquet")),
        [],
    )
    for stage_name, stage_fn in corpus_pipeline.STAGES:
        assert df.dtypes[:5] == table(spark, [], DOCUMENTS_SCHEMA).dtypes
        df = stage_to_parquet(stage_fn(spark, df, root), stage_name)
        outputs.append({row.doc_id: row.text for row in df.collect() if row.text})

    clean = {*range(30), None}
    assert list(map(set, outputs[:4])) == [
        clean | {60, 61, 62, 63},
        clean | {62, 63},
        clean | {62, 63},
        clean | {62},
    ]
    assert outputs[3] == {doc_id: texts[doc_id] for doc_id in clean} | {
        62: random_text(62, 80) + " "
    }
    mix = df.collect()
    assert sum(len(row.text.split()) for row in mix) == 31 * 150 + 80
    assert sorted(row.epoch for row in mix if row.doc_id == 5) == [1, 2, 3]
    assert all(row.n_chars == len(row.text) and row["a.b"] == "a.b" for row in mix)


def test_handles_empty_tables(spark, root):
    write_tables(spark, root, [], [], [])
    assert corpus_pipeline.run(spark, root).count() == 0
