"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.llm import decontamination, mixing, near_duplicates, quality, repeats
from ticketrail.llm.queries import load
from ticketrail.operators.partitioning import spread
from ticketrail.sources.scratch import stage_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on ``labels`` and drop documents scoring below 0.7. Null text is scored as empty."""
    model = quality.train_quality_model(docs, load(spark, sf_dir, "labels"))
    return quality.keep_good_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Null and empty texts form one cluster."""
    return near_duplicates.drop_near_duplicates(spread(docs, "doc_id"))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that appear in an earlier document, and drop documents left empty."""
    return repeats.remove_repeated_spans(spread(docs, "doc_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any ``benchmark`` item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input word count with cyclic source weights 1, 2, 3. Return one row per document and epoch."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
