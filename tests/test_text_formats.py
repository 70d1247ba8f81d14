"""Readers and operators on small text files in the line formats they are built for.

All rows are made up for these tests; the expected values are worked out by hand.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from plover.functions.tokens import word_tokens
from plover.operators import cooccurrence as co
from plover.operators import graph as gops
from plover.operators import readings as rops
from plover.operators.aggregates import exact_total, top_k, truncated_mean, value_counts
from plover.functions.tokens import split_dropping_trailing
from plover.operators.dictionaries import attach, dense_ids, latest_by_key
from plover.operators.text import filtered_word_counts, raw_word_counts, word_counts
from plover.sources import text_files as tf


def _file(content: str | bytes, name: str = "data.txt") -> str:
    folder = tempfile.mkdtemp(prefix="plover-text-")
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(content if isinstance(content, bytes) else content.encode("utf-8"))
    return path


PEOPLE = "0,Ada,30,10\n1,Bo,30,15\n2,Ada,41,7\n3,Cy,9,-3\n4,Cy,9,-4\n"
PEOPLE_FIELDS = [(1, "name", "string"), (2, "age", "int"), (3, "friends", "int")]


def test_truncated_mean_by_age_and_name(spark):
    people = tf.read_delimited(spark, _file(PEOPLE), ",", PEOPLE_FIELDS)
    by_age = [tuple(r) for r in truncated_mean(people, "age", "friends").collect()]
    assert by_age == [(9, -3), (30, 12), (41, 7)]
    by_name = [tuple(r) for r in truncated_mean(people, "name", "friends").collect()]
    assert by_name == [("Ada", 8), ("Bo", 15), ("Cy", -3)]


@pytest.mark.parametrize("bad_line", ["5,Di,x,1", "5,Di"])
def test_bad_people_lines_fail_the_job(spark, bad_line):
    people = tf.read_delimited(spark, _file(PEOPLE + bad_line + "\n"), ",", PEOPLE_FIELDS)
    with pytest.raises(Exception):
        truncated_mean(people, "age", "friends").collect()


WEATHER = (
    "S1,18000101,TMAX,-75,,extra\nS1,18000102,TMAX,13\nS1,18000101,TMIN,-148\nS1,18000102,TMIN,-125\n"
    "S1,18000103,PRCP,40\nS1,18000102,PRCP,40\nS2,18000101,PRCP,0\nS2,18000101,tmax,999\n"
)
WEATHER_FIELDS = [(0, "station", "string"), (1, "obs_date", "string"), (2, "element", "string"), (3, "value", "float")]


def test_station_extremes_in_float32(spark):
    w = tf.read_delimited(spark, _file(WEATHER), ",", WEATHER_FIELDS)
    mins = [(r.station, r.min_temp) for r in rops.min_reading(w).collect()]
    assert mins == [("S1", pytest.approx(-14.8, abs=1e-6))]
    maxs = rops.max_reading(w).select("station", F.col("max_temp").cast("double")).collect()
    assert [tuple(r) for r in maxs] == [("S1", 1.3000000715255737)]
    peaks = sorted(tuple(r) for r in rops.peak_reading(w).collect())
    assert peaks == [("S1", "18000102", 4.0), ("S2", "18000101", 0.0)]


def test_exact_totals_keep_every_cent(spark):
    text = "1,100,10.25\n2,101,0.10\n2,102,0.20\n1,103,5.50\n3,104,16777216\n3,105,1\n"
    p = tf.read_delimited(spark, _file(text), ",", [(0, "customer", "int"), (2, "amount", "decimal(12,2)")])
    rows = [(r.customer, str(r.total)) for r in exact_total(p, "customer", "amount").collect()]
    assert rows == [(2, "0.30"), (1, "15.75"), (3, "16777217.00")]


def test_value_counts_treat_quotes_as_text(spark):
    text = 'a,b,c,d,e,f,g,X\na,b,c,d,e,f,g,Y,z\n"a,b",c,d,e,f,g,X\n'
    df = tf.read_delimited(spark, _file(text), ",", [(7, "category", "string")])
    assert [tuple(r) for r in value_counts(df, "category").collect()] == [("Y", 1), ("X", 2)]


RATINGS = "1\t10\t5\n1\t20\t3\n1\t30\t4\n2\t10\t4\n2\t20\t5\n3\t10\t1\n3\t30\t2\n4\t40\t5\n"
RATING_FIELDS = [(0, "user", "bigint"), (1, "item", "bigint"), (2, "weight", "double")]


@pytest.fixture()
def ratings(spark):
    return tf.read_delimited(spark, _file(RATINGS), "\t", RATING_FIELDS)


def _matrix(df):
    return {(r.item_a, r.item_b): (r.score, r.support) for r in df.collect()}


def test_binary_and_corated_cosines(spark, ratings):
    assert _matrix(co.binary_cosine(ratings)) == {
        (10, 20): (0.8164965809277259, 2),
        (10, 30): (0.8164965809277259, 2),
        (20, 30): (0.4999999999999999, 1),
    }
    unit = _matrix(co.corated_cosine(ratings))
    assert unit == {(10, 20): (0.9999999999999998, 2), (10, 30): (0.9999999999999998, 2), (20, 30): (1.0, 1)}
    weighted = _matrix(co.corated_cosine(ratings, weight="weight"))
    assert weighted == {(10, 20): (0.9374252720097652, 2), (10, 30): (0.9647638212377322, 2), (20, 30): (1.0, 1)}
    zero = co.corated_cosine(ratings.withColumn("weight", F.lit(0.0)), weight="weight")
    assert {r.score for r in zero.collect()} == {0.0}
    raw = _matrix(co.cooccurrence_scores(ratings))
    assert raw == {(10, 20): (2.0, 2), (10, 30): (2.0, 2), (20, 30): (1.0, 1)}


def test_similar_items_thresholds_and_order(spark, ratings):
    def ids(cands, score, support):
        return [r.other for r in co.rank_similar(cands, score, support, 10).collect()]

    anchored = co.anchored_binary_cosine(ratings, 20)
    assert ids(anchored, 0.4, 0) == [10, 30]
    assert ids(anchored, 0.4, 1) == [10]
    corated = co.anchored_corated_cosine(ratings, 10, "weight")
    assert ids(corated, 0.9, 1) == [30, 20]


def test_popularity_with_names_last_line_wins(spark, ratings):
    names = tf.read_names(spark, _file(b"10|Old|x\n20|Same\n30|Same\n10|Caf\xe9\n40|\njunk\n"))
    current = latest_by_key(names, "id", "line_order", ["name"])
    assert {r.id: r.name for r in current.collect()} == {10: "Caf�", 20: "Same", 30: "Same"}
    counts = value_counts(ratings, "item")
    assert [tuple(r) for r in counts.collect()] == [(40, 1), (20, 2), (30, 2), (10, 3)]
    named = attach(counts, current, "item", "id", ["name"]).orderBy("n", "item")
    assert [tuple(r) for r in named.select("item", "name", "n").collect()] == [
        (40, None, 1), (20, "Same", 2), (30, "Same", 2), (10, "Caf�", 3),
    ]


VIEWS = "user,article\nzed,10\nzed,10\nzed,20\nzed,20\namy,10\namy,30\nkim,40\n"


def test_string_user_cosine_and_cooccurrence_graph(spark):
    lines = tf.read_lines_skipping_header(spark, _file(VIEWS))
    views = tf.parse_fields(lines, ",", [(0, "user", "string"), (1, "item", "bigint")])
    m = _matrix(co.binary_cosine(views))
    assert m == {(10, 20): (1.6329931618554518, 4), (10, 30): (0.5773502691896258, 1)}
    edges = co.cooccurrence_edges(co.cooccurrence_scores(views))
    assert {(r.src, r.dst): r.weight for r in edges.collect()} == {(10, 20): 4, (20, 10): 4, (10, 30): 1, (30, 10): 1}
    assert {tuple(r) for r in co.out_weights(edges).collect()} == {(10, 5), (20, 4), (30, 1)}
    probs = {(r.src, r.dst): r.probability for r in co.transition_probabilities(edges).collect()}
    assert probs[(20, 10)] == 1.0 and probs[(30, 10)] == 1.0
    assert math.isclose(probs[(10, 20)], 0.8, rel_tol=1e-7) and math.isclose(probs[(10, 30)], 0.2, rel_tol=1e-7)


def test_dense_ids_follow_first_appearance(spark):
    lines = tf.with_line_order(tf.read_lines_skipping_header(spark, _file(VIEWS)))
    users = lines.select(F.split("value", ",")[0].alias("user"), "line_order")
    ids = {r.user: r.idx for r in dense_ids(users, "user", "line_order", buckets=3).collect()}
    assert ids == {"zed": 0, "amy": 1, "kim": 2}


def test_adjacency_degrees_and_top_nodes(spark):
    adj = _file("1 2 3 \n1 3 4\n2 1\n3\n4 4 1\n")
    lines = tf.read_lines(spark, adj).select(F.col("value").alias("line"))
    degrees = {r.node: r.degree for r in gops.node_degrees(lines).collect()}
    assert degrees == {1: 4, 2: 1, 3: 0, 4: 2}
    parsed = sorted((r.node, r.neighbors) for r in tf.read_adjacency(spark, adj).collect())
    assert parsed == [(1, ["2", "3"]), (1, ["3", "4"]), (2, ["1"]), (3, []), (4, ["4", "1"])]
    names = tf.read_quoted_names(spark, _file('1 "ALPHA, THE"\n2 "BETA"\n3 "GAMMA"\n4 "DELTA\n5 ""\nno quotes\n'))
    current = latest_by_key(names, "id", "line_order", ["name"])
    assert {r.id for r in current.collect()} == {1, 2, 3, 4}
    top = top_k(gops.node_degrees(lines), [F.col("degree").desc(), F.col("node").asc()], 2)
    named = attach(top, current, "node", "id", ["name"]).orderBy("rank")
    assert [tuple(r) for r in named.select("node", "name", "degree").collect()] == [(1, "ALPHA, THE", 4), (4, "DELTA", 2)]


PROSE = ["The cat, the hat.", "", '"You"  don\'t', "...", "café x_1 "]


def test_word_count_tokenisers(spark):
    lines = spark.createDataFrame([(t,) for t in PROSE], "text string")
    raw = {r.word: r.n for r in raw_word_counts(lines).collect()}
    assert raw == {"": 2, "The": 1, "cat,": 1, "the": 1, "hat.": 1, '"You"': 1, "don't": 1, "...": 1, "café": 1, "x_1": 1}
    norm = {r.word: r.n for r in word_counts(lines).collect()}
    assert norm == {"": 2, "THE": 2, "CAT": 1, "HAT": 1, "YOU": 1, "DON": 1, "T": 1, "CAF": 1, "X_1": 1}
    filtered = [(r.word, r.n) for r in filtered_word_counts(lines).collect()]
    assert filtered == [("CAF", 1), ("CAT", 1), ("DON", 1), ("HAT", 1), ("T", 1), ("X_1", 1), ("", 2)]


def test_long_delimiter_runs_inside_a_line_take_linear_time(spark):
    line = "one" + "-" * 100_000 + "two" + "-" * 100_000
    row = spark.createDataFrame([(line,)], "t string").select(word_tokens(F.col("t")).alias("w")).first()
    assert row.w == ["ONE", "TWO"]


def test_separators_of_several_characters(spark):
    row = spark.range(1).select(
        *[split_dropping_trailing(F.lit(text), ", ").alias(name) for name, text in {"a": "a, , ", "b": ", a, b, ", "c": "a,b ", "d": ", "}.items()]
    ).first()
    assert tuple(row) == (["a"], ["", "a", "b"], ["a,b "], [])
