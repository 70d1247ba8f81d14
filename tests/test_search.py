"""The search index: look-ups, phrases, and how little of the index a look-up reads."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from plover.plans import search
from plover.plans.storage import read_published

# Made-up lines.
LINES = ["The cat saw the dog.", "", "the DOG, the-dog!", "A dog_house; cat", "The end", "the  \t the"]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    lines = spark.createDataFrame([*enumerate(LINES, 1), (9, "x " * 5_000 + "the")], "line_no long, text string")
    return search.build_index(lines, str(tmp_path_factory.mktemp("index")))


def test_a_word_has_its_places_and_weight(spark, index):
    rows = {r.line_no: r for r in search.find_word(spark, index, "dog").collect()}
    assert {n: (r.n, r.positions) for n, r in rows.items()} == {1: (1, [5]), 3: (2, [2, 4])}
    assert rows[3].weight == pytest.approx(2 * math.log(7 / 2))
    assert [r.line_no for r in search.find_word(spark, index, "Dog").collect()] == [3, 1]
    assert search.find_word(spark, index, "missing").count() == 0


def test_phrases_stand_in_order(spark, index):
    found = [(r.line_no, r.position) for r in search.find_phrase(spark, index, "the dog").collect()]
    assert found == [(1, 4), (3, 1), (3, 3)]
    assert search.find_phrase(spark, index, " ?! ").count() == 0


def test_a_lookup_reads_one_bucket_and_pushes_the_word_down(spark, index):
    plan = search.find_word(spark, index, "dog")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,DOG)" in plan
    files = search.find_word(spark, index, "dog").select(F.input_file_name().alias("f")).distinct().count()
    assert files == 1 < read_published(spark, index).select(F.input_file_name().alias("f")).distinct().count()


def test_an_empty_book_has_an_empty_index(spark, tmp_path):
    out = search.build_index(spark.createDataFrame([], "line_no long, text string"), str(tmp_path))
    assert search.find_word(spark, out, "dog").count() == 0
