"""Named queries that apply each operator to a whole table and return a result that is easy to audit.

Each query takes a SparkSession and a directory containing the tables ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``pages`` as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    when,
)

from ticketrail.llm import (
    chat,
    decontamination,
    extraction,
    language,
    mixing,
    quality,
    repeats,
    warc,
)
from ticketrail.llm.chat_audit import conversation_digests
from ticketrail.llm.embedding_duplicates import embedding_components
from ticketrail.llm.near_duplicates import near_duplicate_classes
from ticketrail.llm.words import to_utf8
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.partitioning import spread
from ticketrail.sources import files
from ticketrail.sources.scratch import scratch_folder, stage_to_parquet


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    path = files.join(data_dir, f"{name}.parquet")
    files.require_input(spark, path, f"table {name}")
    return spark.read.parquet(path)


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations with tagged turns, then hash the turns and masked text parsed from the output."""
    return conversation_digests(chat.format_conversations(turns, chat.tagged_format()))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication statistics and a digest of the remaining bytes.

    Bytes are removed when covered by a 50-byte substring that also occurs in an earlier document.
    """
    docs = spread(load(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")
    removed_bytes = aggregate(
        "repeated",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.with_repeated_spans(docs).select(
        "doc_id",
        length(to_utf8("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("repeated").cast("long").alias("n_spans"),
        sha2(repeats.remaining_bytes("text", "repeated"), 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back their metadata, resolving each revisit to its referenced response."""
    archive_dir = scratch_folder(spark, "warc")
    records = warc.read_records(
        warc.write_archive(load(spark, data_dir, "pages"), archive_dir), archive_dir
    )
    payload_record_id = coalesce("refers_to_record", "record_id").alias("stored_in")
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    records = stage_to_parquet(
        records.select(
            "page_id", "record_type", payload_record_id, payload_bytes, "payload_digest"
        ),
        "records",
    )
    responses = (
        records.where(col("record_type") == "response").drop("record_type").distinct()
    )
    pages = records.select("page_id", "record_type", "stored_in")
    pages = lookup_join(
        pages, responses.withColumnRenamed("page_id", "response"), ["stored_in"]
    )
    refers_to = when(col("record_type") == "revisit", col("response")).alias(
        "refers_to"
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is retained as the cluster's representative."""
    return near_duplicate_classes(
        spread(load(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.93) and its connected component."""
    return embedding_components(load(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a word budget equal to the corpus size across documents, with source weights cycling through 1, 2, 3."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.allocate_word_budget(docs, mixing.cyclic_weights(docs)).drop(
        "text", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` fold (one of four) from training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, of=4)
    score = quality.quality_score(
        quality.train_quality_model(
            docs, load(spark, data_dir, "labels").where(~held_out)
        )
    )
    scored = spread(docs, "doc_id").select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (one of three) from training."""
    docs = spread(
        load(spark, data_dir, "documents").select("doc_id", "text", "lang"), "doc_id"
    )
    held_out = _in_fold(1, of=3)
    predictions = docs.withColumn(
        "found",
        language.detect_language(
            language.train_language_filters(docs.where(~held_out))
        ),
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that cover at least half of a benchmark item, and report the item with the highest coverage."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.with_contamination(
        docs, load(spark, data_dir, "benchmark")
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    text = extraction.extract_main_text(extraction.train_extractor(pages)).alias("text")
    return (
        spread(pages, "page_id")
        .select("page_id", "url", text)
        .withColumn("n_chars", length("text").cast("long"))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id) % of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
