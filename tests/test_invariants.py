"""Invariants and brute-force checks for the operators that have no single reference SQL."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.operators import cooccurrence as co
from plover.plans import model, prose, purchases, ratings, views
from plover.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_frame


def test_blocking_does_not_change_the_matrix(spark, sf001):
    inter = co.interactions_of(read_table(spark, sf001, "ratings"), "user_id", "item_id")
    whole = co.binary_cosine(inter)
    blocked = co.binary_cosine(inter, block=3)
    assert_same_rows(blocked, whole.toPandas(), rel=0)


def test_anchored_rows_equal_the_full_matrix(spark, sf001):
    inter = co.interactions_of(read_table(spark, sf001, "ratings"), "user_id", "item_id")
    full = co.binary_cosine(inter).where((F.col("item_a") == 191) | (F.col("item_b") == 191))
    expect = full.select(
        F.when(F.col("item_a") == 191, F.col("item_b")).otherwise(F.col("item_a")).alias("other"), "score", "support"
    )
    assert_same_rows(co.anchored_binary_cosine(inter, 191), expect.toPandas(), rel=1e-12)
    assert_same_rows(co.anchored_binary_cosine(inter, 191, max_users=0), expect.toPandas(), rel=1e-12)


def test_one_item_queries_send_users_to_the_rows(spark, sf001):
    inter = co.interactions_of(read_table(spark, sf001, "ratings"), "user_id", "item_id", "rating")
    for found in (co.anchored_binary_cosine(inter, 191), co.anchored_corated_cosine(inter, 191, "rating")):
        assert "strategy=broadcast" in found._jdf.queryExecution().optimizedPlan().toString()


def _transition(spark, base):
    p = views.article_transition_probabilities(spark, base).toPandas()
    ids = sorted(set(p["src"]) | set(p["dst"]))
    index = {v: i for i, v in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    for s, d, pr in zip(p["src"], p["dst"], p["probability"].astype(float)):
        m[index[s], index[d]] = pr
    return ids, index, m


def test_damped_rank_is_the_fixed_point(spark, sf001):
    ids, index, m = _transition(spark, sf001)
    n = len(ids)
    exact = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    got = {r.article_id: r.rank for r in views.article_rank(spark, sf001).collect()}
    assert len(got) == n
    for v, i in index.items():
        assert math.isclose(got[v], exact[i], rel_tol=1e-4)


def test_personalized_rank_is_the_fixed_point(spark, sf001):
    ids, index, m = _transition(spark, sf001)
    source = views.most_viewed_article(spark, sf001)
    t = np.zeros(len(ids))
    t[index[source]] = 0.15
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * m.T, t)
    got = views.article_personalized_rank(spark, sf001).collect()
    assert [r.rank for r in got] == list(range(1, 21))
    for r in got:
        assert math.isclose(r.score, exact[index[r.article_id]], rel_tol=1e-4)
    best = sorted((v for v in ids if v != source), key=lambda v: (-exact[index[v]], v))[:20]
    assert [r.article_id for r in got] == best


def _rank_ok(values, sorted_pop, p):
    m = len(sorted_pop)
    target = math.ceil(p * m)
    ranks = [i + 1 for i, v in enumerate(sorted_pop) if v == values]
    return any(abs(r - target) <= 0.01 * m for r in ranks)


def test_approx_percentiles_are_within_rank_error(spark, sf001):
    pop = sorted(
        float(r.total) for r in purchases.total_spend_by_customer(spark, sf001).collect() if r.total is not None
    )
    for r in purchases.approx_customer_spend_percentiles(spark, sf001).collect():
        assert _rank_ok(r.value, pop, r.p)
    per_user = sorted(r.n_rows for r in ratings.user_activity_counts(spark, sf001).collect())
    got = ratings.approx_user_activity_percentiles(spark, sf001).collect()
    assert [r.p for r in got] == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        assert _rank_ok(r.value, per_user, r.p)


def test_approx_distinct_counts_are_close(spark, sf001):
    exact_words = duckdb_frame(sf001, "SELECT count(*) AS c FROM (" + prose.WORD_COUNTS_NORMALIZED_SQL + ") WHERE word <> ''")
    est = prose.approx_distinct_words(spark, sf001).first()[0]
    assert abs(est - exact_words["c"][0]) <= 0.05 * exact_words["c"][0]
    exact = duckdb_frame(
        sf001,
        "SELECT article_id, count(DISTINCT user_key) AS c FROM article_views WHERE article_id IS NOT NULL GROUP BY 1",
    )
    want = dict(zip(exact["article_id"], exact["c"]))
    got = {r.article_id: r.viewers for r in views.approx_distinct_viewers_per_article(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, c in want.items():
        assert abs(got[k] - c) <= (2 if c < 20 else 0.1 * c)


def test_heavy_hitters_bounds(spark, sf001):
    exact = duckdb_frame(sf001, "SELECT article_id, count(*) AS c FROM article_views WHERE article_id IS NOT NULL GROUP BY 1")
    n = int(exact["c"].sum())
    got = {r.article_id: r.views for r in views.approx_heavy_hitter_articles(spark, sf001).collect()}
    for a, c in zip(exact["article_id"], exact["c"]):
        if c >= 0.01 * n:
            assert a in got and abs(got[a] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert a not in got


def test_rating_model_beats_item_means(spark, sf001, tmp_path):
    report = model.run_rating_model(spark, read_table(spark, sf001, "ratings"), str(tmp_path / "model"))
    assert report["test_rmse"] <= 0.97 * report["baseline_rmse"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [ratings.item_binary_cosine_matrix, views.article_binary_cosine_matrix, ratings.corated_cosine_weighted, prose.word_counts_normalized],
)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_avoids_a_global_sort(spark, sf001):
    plan = _plan(purchases.top_customers_by_spend(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    df = ratings.rating_mean_by_item(spark, sf001)
    text = _plan(df)
    assert "ReadSchema: struct<item_id:bigint,rating:int>" in text
    assert "GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,5)]" in text


def test_components_on_a_long_chain_and_isolated_vertices(spark):
    # Made-up graph: a 300-vertex path, a separate triangle, a self-loop and a vertex without links.
    from plover.operators.graph import connected_components

    path = [(i, i + 1) for i in range(1, 300)]
    rows = path + [(1000, 1001), (1001, 1002), (1002, 1000), (2000, 2000)]
    links = spark.createDataFrame(rows, "src bigint, dst bigint")
    vertices = spark.createDataFrame([(v,) for v in [*range(1, 301), 1000, 1001, 1002, 2000, 3000]], "node bigint")
    got = {r.node: (r.component, r.size) for r in connected_components(vertices, links).collect()}
    assert all(got[v] == (1, 300) for v in range(1, 301))
    assert got[1000] == got[1001] == got[1002] == (1000, 3)
    assert got[2000] == (2000, 1) and got[3000] == (3000, 1)


def test_recommendations_are_the_same_with_and_without_the_broadcast(spark, sf0001):
    inter = co.interactions_of(read_table(spark, sf0001, "ratings"), "user_id", "item_id")
    matrix = co.binary_cosine(inter)
    broadcast = co.recommend_for_users(inter, matrix, 5)
    shuffled = co.recommend_for_users(inter, matrix, 5, broadcast_max_rows=0)
    assert_same_rows(shuffled, broadcast.toPandas(), rel=1e-12)
