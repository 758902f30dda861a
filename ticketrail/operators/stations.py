"""Assign items to kitchen stations by matching keywords in item names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    length,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sequence,
    substring,
    transform,
    when,
)

from ticketrail.operators.joins import lookup_join

# Default routing rules: the keywords for each station, with stations listed in priority order.
STATION_KEYWORDS = {
    "Bread Station": ["naan", "roti", "paratha", "chapati", "puree", "kulcha"],
    "Rice Station": ["rice", "pilau", "biryani"],
    "Hot Kitchen": [
        "curry",
        "masala",
        "korma",
        "balti",
        "madras",
        "vindaloo",
        "bhuna",
        "jalfrezi",
        "dupiaza",
        "dansak",
        "pathia",
        "saag",
    ],
    "Grill Station": ["tikka", "kebab", "tandoori", "grill"],
    "Fryer": ["samosa", "pakora", "chips", "fried", "puri"],
    "Drinks": ["coke", "lemonade", "water", "cobra", "beer", "bottle", "diet", "drink"],
    "Condiments": [
        "sauce",
        "chutney",
        "pickle",
        "raitha",
        "raita",
        "salad",
        "papadum",
        "papadom",
        "mint",
    ],
}
DEFAULT_STATION = "General Kitchen"

WORD = r"[\p{L}\p{M}]+"

MAX_INLINE_RULES = 200
_KEYWORD_PREFIX_LENGTH = 4


def _first_match(
    name: Column, cases: Sequence[tuple[str, Column]], default: Column
) -> Column:
    """Return the value of the first case whose keyword occurs in ``name``, or ``default`` if none matches."""
    return coalesce(
        *[when(name.contains(keyword), value) for keyword, value in cases], default
    )


def assign_stations(
    lines: DataFrame,
    station_keywords: Mapping[str, Sequence[str]] = STATION_KEYWORDS,
    name: str = "kitchen_station",
) -> DataFrame:
    """Assign the first station with a keyword in the item name, using a case-insensitive substring match."""
    cases = [
        (keyword.lower(), lit(station))
        for station, keywords in station_keywords.items()
        for keyword in keywords
    ]
    station = _first_match(col("_lower_name"), cases, lit(DEFAULT_STATION))
    return (
        lines.withColumn("_lower_name", lower("item_name"))
        .withColumn(name, station)
        .drop("_lower_name")
    )


def apply_rules(
    lines: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Set ``kitchen_station`` and ``rule_id`` from the matching keyword rule with the lowest ID.

    A small rule table is inlined as an expression to avoid shuffling the lines. A larger one is joined
    with the distinct item names.
    """
    valid_rules = rules.where(col("keyword") != "").withColumn(
        "keyword", lower("keyword")
    )
    collected_rules = valid_rules.orderBy("rule_id").take(max_inline_rules + 1)
    if len(collected_rules) <= max_inline_rules:
        cases = [
            (rule.keyword, lit(index)) for index, rule in enumerate(collected_rules)
        ]
        routed_lines = (
            lines.withColumn("_lower_name", lower("item_name"))
            .withColumn("_rule", _first_match(col("_lower_name"), cases, lit(-1)))
            .withColumn(
                "rule_id",
                get(lit([rule.rule_id for rule in collected_rules]), "_rule").cast(
                    "long"
                ),
            )
            .withColumn(
                "kitchen_station",
                get(lit([rule.kitchen_station for rule in collected_rules]), "_rule"),
            )
            .drop("_lower_name", "_rule")
        )
    else:
        best_matches = _find_best_matching_rules(
            lines.select("item_name").distinct(), valid_rules
        )
        routed_lines = lookup_join(
            lines.drop("kitchen_station"), best_matches, ["item_name"]
        )
    return routed_lines.withColumn(
        "kitchen_station", coalesce("kitchen_station", lit(DEFAULT_STATION))
    )


def _find_best_matching_rules(item_names: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the matching rule with the lowest ID for each item name, omitting unmatched names.

    A name can only contain a keyword if it contains the keyword's prefix, so candidates come from an
    equi-join of name n-grams with keyword prefixes. Each candidate is then checked against the full keyword.
    """
    ngram_lengths = explode(sequence(lit(1), lit(_KEYWORD_PREFIX_LENGTH)))
    start_positions = sequence(lit(1), length("lower"))
    ngrams = transform(
        start_positions, lambda start: substring("lower", start, col("length"))
    )
    exploded_names = item_names.select(
        "item_name", lower("item_name").alias("lower"), ngram_lengths.alias("length")
    )
    return (
        exploded_names.withColumn("anchor", explode(array_distinct(ngrams)))
        .join(
            rules.withColumn("anchor", substring("keyword", 1, _KEYWORD_PREFIX_LENGTH)),
            "anchor",
        )
        .where(col("lower").contains(col("keyword")))
        .groupBy("item_name")
        .agg(
            F.min("rule_id").alias("rule_id"),
            min_by("kitchen_station", "rule_id").alias("kitchen_station"),
        )
    )


def find_unclassified_words(lines: DataFrame) -> DataFrame:
    """Return the words in unclassified item names, with line and restaurant counts for each word."""
    item_counts = lines.groupBy("restaurant_id", "item_name").agg(
        count("*").alias("lines")
    )
    words = array_distinct(regexp_extract_all(lower("item_name"), lit(WORD), 0))
    is_unclassified = col("kitchen_station") == DEFAULT_STATION
    word_counts = (
        assign_stations(item_counts)
        .withColumn("word", explode(words))
        .groupBy("word")
        .agg(
            F.sum(when(is_unclassified, col("lines"))).alias("unclassified_lines"),
            count_distinct(when(is_unclassified, col("restaurant_id"))).alias(
                "restaurants"
            ),
            F.sum("lines").alias("all_lines"),
        )
    )
    return word_counts.where(col("unclassified_lines").isNotNull())
