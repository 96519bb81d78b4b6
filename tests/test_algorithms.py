"""Test graph, similarity and itemset operators against brute-force results on skewed inputs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from listenlake.operators import graph
from listenlake.operators.graph import pagerank, with_components
from listenlake.operators.itemsets import frequent_itemsets, generate_candidates
from listenlake.operators.set_similarity import nearest_sets, similar_sets
from listenlake.operators.spelling import one_edit_pairs
from listenlake.sources.workspace import materialize
from tests.comparison import assert_same_rows, final_plan, create_df
from tests.work import count_shuffled_rows


def generate_skewed_sets(
    seed: int, num_sets: int = 90, num_tokens: int = 60
) -> dict[int, set[int]]:
    """Generate sets, including duplicates, where token 0 is in every set and higher tokens are rarer."""
    rng = random.Random(seed)
    sets = {
        n: {t for t in range(num_tokens) if rng.random() < 2 / (t + 2)}
        for n in range(num_sets)
    }
    return (
        sets | {-n: sets[1] for n in range(1, 15)} | {num_sets: set(range(num_tokens))}
    )


def create_membership_df(spark, sets, schema="id bigint, token bigint"):
    return create_df(
        spark, [(n, token) for n, tokens in sets.items() for token in tokens], schema
    )


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(1000, 2000), 150)
    edges = [
        *pairwise(chain),
        *[(500, leaf) for leaf in range(-5, 100)],
        (700, 700),
        (0, 500),
    ]
    nodes_df = create_df(
        spark, [(n,) for n in [*chain, *range(-5, 100), 500, 700, 701]], "id bigint"
    )
    components_df = with_components(
        nodes_df, "id", create_df(spark, edges, "a bigint, b bigint")
    )
    expected = [(n, min(chain), 150) for n in chain]
    expected += [(n, -5, 106) for n in [*range(-5, 100), 500]]
    assert_same_rows(components_df, [*expected, (700, 700, 1), (701, 701, 1)])


@pytest.mark.parametrize("max_broadcast_nodes", [0, graph.MAX_BROADCAST_NODES])
def test_pagerank_matches_power_iteration(spark, monkeypatch, max_broadcast_nodes):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", max_broadcast_nodes)
    edges = [(0, 1, 0.25), (0, 2, 0.75), (1, 0, 1.0), (3, 2, 0.5), (3, 0, 0.5)]
    nodes, dangling_nodes = range(5), (2, 4)
    scores = [1 / 5] * 5
    for _ in range(7):
        base = (0.2 + 0.8 * sum(scores[n] for n in dangling_nodes)) / 5
        scores = [
            base + 0.8 * sum(scores[s] * p for s, t, p in edges if t == n)
            for n in nodes
        ]
    ranks_df = pagerank(
        create_df(spark, [(n,) for n in nodes], "node bigint"),
        create_df(spark, edges, "source bigint, target bigint, probability double"),
        damping=0.8,
        iterations=7,
    )
    assert_same_rows(ranks_df, zip(nodes, scores, [2, 1, 2, 0, 0], [2, 1, 0, 2, 0]))


def test_pagerank_supports_full_bigint_id_range(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    cycle = [(min_id, 0, 1.0), (0, -1, 1.0), (-1, max_id, 1.0), (max_id, min_id, 1.0)]
    edges_df = create_df(
        spark, cycle, "source bigint, target bigint, probability double"
    )
    ranks_df = pagerank(edges_df.selectExpr("source AS node"), edges_df, iterations=2)
    assert_same_rows(ranks_df, [(node, 0.25, 1, 1) for node, _, _ in cycle])


@pytest.mark.parametrize(
    ("threshold", "min_shared", "min_size"), [(0.2, 3, 1), (0.5, 1, 5), (0.1, 1, 1)]
)
def test_similar_sets_matches_brute_force(spark, threshold, min_shared, min_size):
    sets = generate_skewed_sets(1)
    expected = []
    for a, b in combinations(sorted(n for n in sets if len(sets[n]) >= min_size), 2):
        overlap = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if overlap >= min_shared and Fraction(overlap, union_size) >= Fraction(
            str(threshold)
        ):
            expected.append((a, b, overlap, overlap / union_size))
    actual_df = similar_sets(
        create_membership_df(spark, sets), threshold, min_shared, min_size, tile_rows=7
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("crowded_above", [0, 20, 1000])
def test_nearest_sets_is_exact_for_any_hot_token_threshold(spark, crowded_above):
    sets = generate_skewed_sets(2)
    expected = []
    for a, tokens in sets.items():
        scored = [
            (b, len(tokens & s), len(tokens & s) / len(tokens | s))
            for b, s in sets.items()
        ]
        neighbors = [row for row in scored if row[0] != a and row[1] >= 2]
        neighbors.sort(key=lambda row: (-row[2], -row[1], row[0]))
        expected += [(a, rank, *row) for rank, row in enumerate(neighbors[:4], 1)]
    assert_same_rows(
        nearest_sets(create_membership_df(spark, sets), 4, 2, crowded_above), expected
    )


@pytest.mark.parametrize("long_above", [5, 1000])
def test_frequent_itemsets_includes_long_baskets(spark, long_above):
    baskets = {
        n: items for n, items in generate_skewed_sets(3, 60, 10).items() if n >= 0
    }
    baskets |= {100 + i: {3, 7, 20, 21} for i in range(30)}
    support_counts = Counter(
        subset
        for items in baskets.values()
        for size in range(2, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    actual_df = frequent_itemsets(
        create_membership_df(spark, baskets, "basket int, item bigint"), 10, long_above
    )
    assert_same_rows(
        actual_df,
        [(items, count) for items, count in support_counts.items() if count >= 10],
    )


def test_frequent_itemsets_is_exact_with_many_long_baskets(spark):
    rng = random.Random(6)
    baskets = {n: set(rng.sample(range(1500), 210)) for n in range(40)}
    baskets_by_item = {
        item: {n for n in baskets if item in baskets[n]} for item in range(1500)
    }
    level, expected = {
        (item,): basket_ids
        for item, basket_ids in baskets_by_item.items()
        if len(basket_ids) >= 6
    }, []
    while level := {
        (*items, item): shared_ids
        for items, basket_ids in level.items()
        for item in range(items[-1] + 1, 1500)
        if len(shared_ids := basket_ids & baskets_by_item[item]) >= 6
    }:
        expected += [(items, len(basket_ids)) for items, basket_ids in level.items()]
    assert expected
    baskets_df = create_membership_df(spark, baskets, "basket int, item bigint")
    assert_same_rows(frequent_itemsets(baskets_df, 6, long_above=100), expected)


def test_long_basket_candidates_are_distributed_across_partitions(spark):
    schema = "basket int, weight int, prefix array<int>, endings array<int>"
    pairs_df = generate_candidates(
        create_df(spark, [(1, 1, [], list(range(2000)))], schema)
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2000 * 1999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_duplicate_long_sessions_generate_pairs_once(spark):
    membership_df = create_membership_df(
        spark, {song: range(60) for song in range(150)}
    )
    actual = []
    shuffled_rows = count_shuffled_rows(
        spark, lambda: actual.extend(nearest_sets(membership_df, 1, 2).collect())
    )
    assert_same_rows(
        actual, [(song, 1, int(song == 0), 60, 1.0) for song in range(150)]
    )
    assert shuffled_rows < 3 * 150**2


def test_one_edit_pairs(spark):
    rng = random.Random(4)
    texts = {
        ("x", "".join(rng.choices("abc", k=rng.randint(0, 5)))) for _ in range(120)
    }
    long_text = "ab" * 900
    texts |= {
        ("x", long_text),
        ("x", long_text + "c"),
        ("x", long_text[:-2] + "ba"),
        ("y", long_text[1:]),
    }
    rows = [(n, scope, text) for n, (scope, text) in enumerate(sorted(texts))]

    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(
            b[:i] + b[i + 1 :] == a for i in range(len(b))
        )

    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    ]
    actual_df = one_edit_pairs(
        create_df(spark, rows, "id int, scope string, text string")
    )
    assert_same_rows(actual_df, expected)


def test_one_edit_pairs_avoids_broadcast_for_small_materialized_table(spark):
    rows = [(1, "x", "abcdef"), (2, "x", "abcdeg"), (3, "x", "uvwxyz")]
    materialized_df = materialize(
        create_df(spark, rows, "id int, scope string, text string"), "texts"
    )
    pairs_df = one_edit_pairs(materialized_df)
    assert pairs_df.collect() == [(1, 2)]
    assert "Broadcast" not in final_plan(pairs_df)


def test_dissimilar_candidate_pairs_of_small_sets_are_not_shuffled(spark):
    rng = random.Random(7)
    sets = {n: set(rng.sample(range(100), 10)) for n in range(1_500)}
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    expected = [
        (a, b, overlap, overlap / (20 - overlap))
        for a, b, overlap in overlaps
        if overlap >= 5
    ]
    membership_df = create_membership_df(spark, sets)
    actual = []
    shuffled_rows = count_shuffled_rows(
        spark, lambda: actual.extend(similar_sets(membership_df, 0.3).collect())
    )
    assert_same_rows(actual, expected)
    assert shuffled_rows < 15 * 10 * len(sets)
