"""Sums over the pairs of each user's items."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

from plover.operators import cooccurrence as co
from plover.operators.graph import link_suggestions

# Made-up interactions: user 0 has every item, the others have a few, and some rows come twice.
ROWS = [(0, item) for item in range(11)] + [(u, (u * k) % 11) for u in range(1, 9) for k in range(1, 5)] + [(1, 2), (1, 2), (3, 6)]


@pytest.mark.parametrize("block", [1, 3, 2048])
def test_supports_equal_a_count_of_all_pairs(spark, block):
    counts = Counter(ROWS)
    totals = Counter(item for _, item in ROWS)
    expected = Counter()
    for user in {u for u, _ in ROWS}:
        for a, b in combinations(sorted(i for u, i in counts if u == user), 2):
            expected[a, b] += counts[user, a] * counts[user, b]
    found = co.pair_supports(spark.createDataFrame(ROWS, "user long, item long"), block).collect()
    assert sorted(map(tuple, found)) == sorted((a, b, n, totals[a], totals[b]) for (a, b), n in expected.items())


def test_single_pairs_are_not_shuffled(spark):
    interactions = spark.createDataFrame(ROWS, "user long, item long").selectExpr("*", "1.0D AS w")
    for table in (co.binary_cosine(interactions), co.cooccurrence_scores(interactions), co.corated_cosine(interactions, "w")):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(item_\w+#\d+L?, item_\w+#\d+L?,", plan)


def test_linked_nodes_are_not_suggested_and_pairs_not_shuffled(spark):
    links = spark.createDataFrame([(1, 2), (1, 3), (4, 2), (4, 3), (2, 3), (3, 2), (5, 5)], "src long, dst long")
    found = link_suggestions(links, 10)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 4, 2), (4, 1, 1, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(item_\w+#\d+L?, item_\w+#\d+L?,", plan)


def test_out_weights_need_no_pairs(spark):
    # User 3 has one item only, so item 9 has no edge; rows without a user or an item count for nobody.
    rows = [(1, 5), (1, 5), (1, 6), (1, 7), (2, 6), (2, 7), (2, 7), (3, 9), (3, 9), (None, 5), (2, None)]
    views = co.interactions_of(spark.createDataFrame(rows, "u long, i long"), "u", "i")
    edges = co.cooccurrence_edges(co.cooccurrence_scores(views).select("item_a", "item_b", "support"))
    weights = co.out_weights_of_users(views)
    assert {tuple(r) for r in weights.collect()} == {tuple(r) for r in co.out_weights(edges).collect()} == {(5, 4), (6, 5), (7, 5)}
    assert sorted(co.transition_probabilities(edges, weights).collect()) == sorted(co.transition_probabilities(edges).collect())
