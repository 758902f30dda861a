"""Synthetic corpus builders and reference implementations for testing the corpus operators."""

from random import Random

from pyspark.sql.types import StructType

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that could collide with the operators' internal columns.
CLASHING_NAMES = [
    "row",
    "key",
    "doc",
    "variant",
    "node",
    "digest",
    "size",
    "kept",
    "stretch",
    "part",
    "a.b",
]


def table(spark, rows, ddl: str = "doc_id long, text string"):
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def with_clashing_columns(df):
    """Add a literal column for each entry in ``CLASHING_NAMES``, using the column name as its value."""
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in CLASHING_NAMES])


def random_text(
    seed, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}
