"""Weighted source mixing by word count, upsampling small sources when needed.

Each document gets a pseudorandom key from a hash of its id and text. A source contributes as many full epochs as
its word budget allows, then documents in key order until the budget is met exactly. Keys are uniformly distributed,
so equal-width key ranges partition a source of any size evenly without sampling. Prefix sums across the range totals
and within each range give the word offset of every key. Only keys and sizes are sorted. The documents are not
shuffled, just compared with their source's cutoff key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ticketrail.errors import InvalidInputError, require_columns
from ticketrail.llm.rows import ROW, pack_rows, unpack_rows, with_text
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.ordering import with_row_number
from ticketrail.operators.partitioning import shuffle_partitions
from ticketrail.sources.scratch import stage_to_parquet

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = stage_to_parquet(docs.select("source").distinct(), "sources")
    ranked = with_row_number(sources, [col("source").isNull(), "source"])
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        get(weights, ((col("position") - 1) % len(cycle)).cast("int")).alias("weight"),
    )


def allocate_word_budget(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add each document's word count (``size``), ``source_size``, source ``target`` and allocated words (``taken``).

    The total budget is ``total_share`` of the corpus word count, split according to the ``source`` and ``weight``
    columns of ``weights``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed. Each source contributes its target, rounded to the nearest word.

    A null source is treated like any other, and sources without a positive weight contribute nothing. Null and blank
    texts have size 0. Duplicate rows and ids are all counted. The result is independent of partitioning and row order,
    except that rows with the same id, text and source may swap allocations.
    """
    allocations = _compute_allocations(docs, weights, total_share, max_epochs, seed)
    return unpack_rows(
        allocations,
        size="size",
        source_size="source_size",
        target="target",
        taken="taken",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix planned by ``allocate_word_budget``: one row per document and ``epoch``, with the words ``taken``.

    The document that exhausts a source's budget is truncated after its last allocated word. Documents without words
    are dropped.
    """
    size = col("size")
    allocated = col("taken")
    text = col(ROW)["text"]
    sampled = _compute_allocations(docs, weights, total_share, max_epochs, seed).where(
        allocated > 0
    )
    sampled = sampled.withColumn(
        "epoch", explode(sequence(lit(1), ceil(allocated / size).cast("int")))
    )
    sampled = sampled.withColumn(
        "taken", least(size, allocated - (col("epoch") - 1) * size)
    )
    truncated_text = array_join(
        F.slice(
            regexp_extract_all(text, lit(rf"\G{SPACE}*{WORD}"), 0),
            1,
            allocated.cast("int"),
        ),
        "",
    )
    return unpack_rows(
        with_text(sampled, when(allocated < size, truncated_text).otherwise(text)),
        epoch="epoch",
        taken="taken",
    )


def _compute_allocations(
    docs: DataFrame, weights: DataFrame, total_share: float, max_epochs: int, seed: int
) -> DataFrame:
    require_columns(
        ("the corpus", docs, ["doc_id", "text", "source"]),
        ("the weights", weights, ["source", "weight"]),
    )
    if total_share < 0 or max_epochs < 1:
        raise InvalidInputError(
            "total_share must not be negative, and max_epochs must be at least 1"
        )
    key = xxhash64(lit(seed), "doc_id", "text")
    rows = pack_rows(docs, source=col("source"), key=key, size=word_count("text"))
    cutoffs = _compute_cutoffs(rows, weights, total_share, max_epochs)
    rows = _with_copy_numbers(lookup_join(rows, cutoffs, ["source"]), cutoffs)

    size = col("size")
    key = col("key")
    cutoff_key = col("cut")
    words_at_cutoff = greatest(
        least(col("left") - (col("copy") - 1) * size, size), lit(0)
    )
    partial_epoch_words = (
        when(key < cutoff_key, size)
        .when(key == cutoff_key, words_at_cutoff)
        .otherwise(0)
    )
    return rows.withColumn("taken", col("whole_epochs") * size + partial_epoch_words)


def _compute_cutoffs(
    rows: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``whole_epochs``, partial-epoch cutoff key (``cut``) and word budget ``left`` for that key."""
    key_stats = stage_to_parquet(
        rows.groupBy("source", "key").agg(
            F.sum("size").alias("words"), count("*").alias("copies")
        ),
        "keys",
    )
    key_range = shiftright("key", 62 - shuffle_partitions(rows).bit_length())
    # A struct join key makes the join null-safe on source and lets the window reuse the join's shuffle.
    key_stats = key_stats.withColumn(
        "stretch", struct("source", key_range.alias("range"))
    ).drop("source")
    range_totals = stage_to_parquet(
        key_stats.groupBy("stretch")
        .agg(F.sum("words").alias("total"))
        .select("*", "stretch.*"),
        "key-ranges",
    )

    sources = range_totals.groupBy("source").agg(F.sum("total").alias("source_size"))
    sources = lookup_join(
        sources,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    sources = _with_targets(
        stage_to_parquet(sources, "source-sizes"), total_share, max_epochs
    ).drop("weight")
    sources = sources.withColumns(
        {
            "whole_epochs": call_function("div", budget, epoch_size),
            "rest": budget % epoch_size,
        }
    )

    range_totals = range_totals.withColumn(
        "before",
        _exclusive_prefix_sum("total", Window.partitionBy("source").orderBy("range")),
    )
    key_stats = key_stats.join(
        lookup_join(range_totals, sources, ["source"]), "stretch"
    )
    remaining_budget = (
        col("rest")
        - col("before")
        - _exclusive_prefix_sum("words", Window.partitionBy("stretch").orderBy("key"))
    )
    cutoffs = key_stats.withColumn("left", remaining_budget).where(
        col("left").between(0, col("words") - 1)
    )
    cutoffs = cutoffs.select("source", col("key").alias("cut"), "left", "copies")
    return stage_to_parquet(
        lookup_join(sources.drop("rest"), cutoffs, ["source"]), "cuts"
    )


def _with_copy_numbers(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``copy``, a distributed row number over the duplicate rows at each cutoff key. All other rows get 1."""
    unnumbered = rows.withColumn("copy", lit(1))
    has_duplicates = col("copies") > 1
    if cutoffs.where(has_duplicates).isEmpty():
        return unnumbered
    is_tied = (has_duplicates & (col("key") == col("cut"))).eqNullSafe(True)
    # Duplicates differ only by position. Materialize the generated id so that it is stable across task retries.
    tied_rows = stage_to_parquet(
        rows.where(is_tied).withColumn("place", monotonically_increasing_id()),
        "tied-rows",
    )
    return unnumbered.where(~is_tied).unionByName(
        with_row_number(tied_rows, ["place"], ["source"], "copy").drop("place")
    )


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    word_cap = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = weight * level >= word_cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, word_cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (total_words * total_share - capped_words)
                / uncapped_weight
            )
            <= level
        ):
            return sources.withColumn(
                "target", least(weight * level, word_cap.cast("double"))
            )
        level = next_level
