"""Tests for connected components and review bundles, using depth-first search as a reference implementation."""

import random
from collections import defaultdict

import pytest

from ordermart.operators import components
from ordermart.reports.findings import review_bundles
from tests.comparison import assert_same_rows
from tests.marketplaces import make_df


def brute_force_component_roots(edges):
    adjacency, roots = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += adjacency[node]
    return [(node, root) for node, root in roots.items() if node != root]


@pytest.fixture
def passes(monkeypatch):
    """Spy on `materialize` and return a list that records one call per materialization of the edges."""
    calls, materialize = [], components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda *args: calls.append(args) or materialize(*args),
    )
    return calls


def test_path_star_and_random_graphs_converge_in_few_iterations(spark, passes):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1_000), 1_000)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((n, n + 1) for n in range(2_000, 3_000)),
        *((5_500, n) for n in range(5_000, 6_000)),
        *(
            (rng.randrange(7_000, 8_000), rng.randrange(7_000, 8_000))
            for _ in range(600)
        ),
    ]
    components_df = components.connected_components(
        make_df(spark, "a int, b int", edges)
    )
    assert_same_rows(components_df.collect(), brute_force_component_roots(edges))
    assert len(passes) <= 14


def test_ignores_self_loops_and_null_endpoints(spark):
    assert components.connected_components(
        make_df(spark, "a int, b int", [(1, 1), (2, None), (None, 3)])
    ).isEmpty()


def test_bundles_group_orders_transitively_by_shared_review_id(spark):
    reviews = [
        ("r1", "c"),
        ("r1", "b"),
        ("r1", "b"),
        ("r2", "c"),
        ("r2", "a"),
        ("r3", "a"),
        ("r4", "d"),
    ]
    null_key_reviews = [
        (None, "a"),
        (None, "d"),
        (None, "e"),
        ("r4", None),
        ("r1", None),
    ]
    assert_same_rows(
        review_bundles(
            make_df(
                spark, "review_id string, order_id string", reviews + null_key_reviews
            )
        ).collect(),
        [("a", "a", 3, 3), ("b", "a", 3, 3), ("c", "a", 3, 3), ("d", "d", 1, 1)],
    )
