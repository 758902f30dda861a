"""Group spelling variants of item names without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    inline,
    length,
    levenshtein,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from ticketrail.operators.components import connected_components
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.partitioning import shuffle_partitions
from ticketrail.operators.ranking import descending
from ticketrail.sources.scratch import checkpoint

MIN_TYPO_LENGTH = 8


def normalize_name(name: Column) -> Column:
    """Lowercase a name, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(name), r"[ \t\r\n]+", " "))


def group_similar_names(
    lines: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return each item name with its group's canonical (most frequent) name, size and units sold.

    Names are linked if their normalized forms are equal, or if both have at least ``min_typo_length``
    characters and are one edit apart. Groups are the connected components of these links.
    """
    names = (
        lines.where(col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(count("*").alias("order_count"), F.sum("quantity").alias("quantity"))
        .withColumn("form", normalize_name(col("item_name")))
    )
    names = checkpoint(names)
    # Checkpoint the nondeterministic ids so that they stay stable across task retries.
    normalized_names = checkpoint(
        names.select("form")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    components = connected_components(
        find_single_edit_links(
            normalized_names.where(length("form") >= min_typo_length)
        )
    )
    group_ids = normalized_names.join(components, "node", "left").select(
        "form", coalesce("component", "node").alias("group")
    )
    members = lookup_join(names, group_ids, ["form"]).drop("form")
    group_stats = members.groupBy("group").agg(
        F.min(struct(descending("order_count"), "item_name"))["item_name"].alias(
            "canonical_name"
        ),
        count("*").alias("group_size"),
        F.sum("quantity").alias("group_quantity"),
    )
    return lookup_join(members, group_stats, ["group"]).drop("quantity", "group")


def find_single_edit_links(normalized_names: DataFrame) -> DataFrame:
    """Return enough edges to connect all nodes whose ``form`` values have an edit distance of 1.

    Two strings are within one edit if and only if they share the prefix and suffix around an edit position,
    which is either a character or an insertion point. That pair is the blocking key. All strings in a block
    match each other, so linking each to the block's lowest node gives the same components as all pairs would.

    Prefixes and suffixes are represented by a running XOR of (character, position) hashes, which keeps the
    work linear in the name length. Each edge is verified on the strings to rule out hash collisions.
    """
    characters = normalized_names.repartition(
        shuffle_partitions(normalized_names), "node"
    ).select(
        "node",
        length("form").alias("length"),
        posexplode(split("form", "")).alias("place", "character"),
    )
    forward_hash = xxhash64("character", "place")
    reverse_hash = xxhash64("character", col("length") - col("place"))
    node_window = Window.partitionBy("node").orderBy("place")
    running_window = node_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hashed = characters.withColumns(
        {
            "through": bit_xor(forward_hash).over(running_window),
            "after": bit_xor(reverse_hash)
            .over(full_window)
            .bitwiseXOR(bit_xor(reverse_hash).over(running_window)),
        }
    )

    def build_blocking_key(prefix: Column, suffix: Column) -> Column:
        return struct(prefix.alias("head"), suffix.alias("tail"))

    inclusive_prefix_hash = col("through")
    suffix_hash = col("after")
    prefix_hash = inclusive_prefix_hash.bitwiseXOR(forward_hash)
    edit_keys = [
        build_blocking_key(prefix_hash, suffix_hash),
        build_blocking_key(inclusive_prefix_hash, suffix_hash),
    ]
    leading_insert_key = build_blocking_key(
        prefix_hash, suffix_hash.bitwiseXOR(reverse_hash)
    )
    position_keys = when(
        col("place") == 0, array(leading_insert_key, *edit_keys)
    ).otherwise(array(*edit_keys))
    blocking_keys = hashed.select("node", inline(position_keys))

    # Strings that share a blocking key differ by one character, so the alphabet size bounds each window partition.
    candidate_edges = (
        blocking_keys.select(
            "node",
            F.min("node").over(Window.partitionBy("head", "tail")).alias("other"),
        )
        .where(col("node") != col("other"))
        .distinct()
    )
    other_names = normalized_names.select(
        col("node").alias("other"), col("form").alias("other_form")
    )
    verified_edges = (
        candidate_edges.join(normalized_names, "node")
        .join(other_names, "other")
        .where(levenshtein("form", "other_form", 1) >= 0)
    )
    return verified_edges.select("node", "other")
