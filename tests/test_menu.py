"""Test item name grouping and itemset mining against brute-force reference implementations."""

import itertools
import random
import re
from collections import Counter

import pytest

from tests.helpers import (
    assert_same_rows,
    make_df,
    read_input_rows,
    line,
    parametrize_tables,
    collect_sorted_tuples,
)
from ticketrail.operators.baskets import find_item_pairs
from ticketrail.operators.components import connected_components
from ticketrail.operators.item_sets import find_frequent_item_sets
from ticketrail.operators.names import group_similar_names
from ticketrail.plans.sales import item_name_groups
from ticketrail.schemas import LONG, build_schema


def are_linked(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if left == right or len(shorter) < 8 or len(longer) - len(shorter) > 1:
        return left == right
    first_diff = next(
        (
            index
            for index, pair in enumerate(zip(shorter, longer))
            if pair[0] != pair[1]
        ),
        len(shorter),
    )
    return (
        longer[first_diff + 1 :]
        == shorter[first_diff + (len(shorter) == len(longer)) :]
    )


def expected_groups(rows: list[dict]) -> list[dict]:
    counts, quantities = Counter(), Counter()
    for row in rows:
        counts[row["item_name"]] += 1
        quantities[row["item_name"]] += row["quantity"]
    normalized = {
        name: re.sub("[ \t\r\n]+", " ", name.lower()).strip(" ")
        for name in counts
        if name is not None
    }
    groups = []
    for name, normalized_name in normalized.items():
        linked = [
            group
            for group in groups
            if any(are_linked(normalized_name, normalized[member]) for member in group)
        ]
        groups = [group for group in groups if group not in linked] + [
            [name, *itertools.chain(*linked)]
        ]
    return [
        {
            "item_name": name,
            "order_count": counts[name],
            "canonical_name": min(group, key=lambda member: (-counts[member], member)),
            "group_size": len(group),
            "group_quantity": sum(quantities[member] for member in group),
        }
        for group in groups
        for name in group
    ]


@parametrize_tables("awkward", "sample", "empty")
def test_name_groups_match_brute_force(spark, folders, tables):
    data_dir = folders[tables]
    assert_same_rows(
        item_name_groups(spark, data_dir),
        expected_groups(read_input_rows(data_dir, "order_items")),
    )


def test_groups_near_duplicate_names(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("aA🌶é", k=rng.randint(7, 9))) for _ in range(700)]
    base = "ab" * 4_000
    names += [
        base,
        base + "c",
        "c" + base,
        base[:4_001] + "c" + base[4_002:],
        base[2:],
        "ba" + base[2:],
    ]
    rows = [line(index, item_name=name) for index, name in enumerate(names)]
    assert_same_rows(group_similar_names(make_df(spark, rows)), expected_groups(rows))


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(5).sample(range(200), 200)
    edges = [
        {"one": src, "other": dst}
        for src, dst in [*zip(nodes, nodes[1:]), (901, 900), (7, 7)]
    ]
    components_df = connected_components(
        make_df(spark, edges, build_schema(one=LONG, other=LONG))
    )
    assert collect_sorted_tuples(components_df) == [
        (node, 0) for node in range(1, 200)
    ] + [(901, 900)]


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    rng = random.Random(9)
    menu = [f"dish {index:02}" for index in range(14)]
    return [
        rng.choices(menu, range(1, 15), k=rng.choice([1, 2, 3, 5, 12]))
        for _ in range(60)
    ] + [menu, menu]


def order_lines(spark, baskets):
    rows = [
        line(0, original_order_id=str(n), item_name=name)
        for n, basket in enumerate(baskets)
        for name in basket
    ]
    return make_df(spark, rows)


def count_itemsets(baskets, sizes) -> Counter:
    return Counter(
        items
        for basket in baskets
        for size in sizes
        for items in itertools.combinations(sorted(set(basket)), size)
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(("min_orders", "max_basket"), [(5, 4), (5, 1), (1, 4)])
def test_pair_counts_are_exact_for_large_baskets(
    spark, baskets, min_orders, max_basket
):
    expected = sorted(
        (*pair, count)
        for pair, count in count_itemsets(baskets, [2]).items()
        if count >= min_orders
    )
    pairs_df = find_item_pairs(order_lines(spark, baskets), min_orders, max_basket)
    assert (
        collect_sorted_tuples(pairs_df, "item_a", "item_b", "pair_orders") == expected
    )


def test_finds_frequent_itemsets_of_all_sizes(spark, baskets):
    counts = count_itemsets(baskets, range(2, 15))
    expected = sorted(
        (list(items), count)
        for items, count in counts.items()
        if count >= 0.05 * len(baskets)
    )
    itemsets_df = find_frequent_item_sets(
        order_lines(spark, baskets), min_support=0.05, min_orders=2, max_candidates=300
    )
    assert collect_sorted_tuples(itemsets_df, "item_names", "set_orders") == expected


def test_basket_with_all_items_counts_toward_support(spark):
    menu = [f"dish {index:04}" for index in range(3_000)]
    lines_df = order_lines(
        spark, [menu] + [[name] for name in menu] * 4 + [menu[:2]] * 4 + [menu[2:4]] * 3
    )
    assert collect_sorted_tuples(
        find_item_pairs(lines_df), "item_a", "item_b", "pair_orders"
    ) == [(*menu[:2], 5)]
    assert collect_sorted_tuples(
        find_frequent_item_sets(lines_df, 0, 5), "item_names", "set_orders"
    ) == [(menu[:2], 5)]
