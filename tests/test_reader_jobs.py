"""Reader jobs, link suggestions and the backtest on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from plover.operators import cooccurrence as co
from plover.operators.graph import link_suggestions


def test_suggestions_around_a_hub_equal_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    links = {(0, n) for n in range(1, 60)} | {(draw.randint(1, 70), draw.randint(1, 70)) for _ in range(150)}
    near = {n: {b if a == n else a for a, b in links if n in (a, b)} - {n} for n in range(71)}
    expected = set()
    for n in near:
        shared = sorted((-len(near[n] & near[c]), c) for c in near if c != n and c not in near[n] and near[n] & near[c])
        expected |= {(n, rank, c, -s) for rank, (s, c) in enumerate(shared[:3], 1)}
    table = spark.createDataFrame([*links, (0, 1), (5, 5)], "src long, dst long")
    assert {tuple(r) for r in link_suggestions(table, 3).collect()} == expected


def test_scores_that_differ_by_rounding_are_ties(spark):
    matrix = spark.createDataFrame([(1, 9, 0.3, 1), (1, 5, 0.1 + 0.2, 1), (5, 9, 0.0, 1)], "item_a long, item_b long, score double, support long")
    owned = spark.createDataFrame([(7, 1)], "user long, item long")
    assert [r.item for r in co.recommend_for_users(owned, matrix, 2, digits=9).orderBy("rank").collect()] == [5, 9]
