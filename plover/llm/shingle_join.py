"""Similarity self-join of documents on word n-grams, exact for any Jaccard threshold.

Two sets that are similar enough share a token among their first few, in whatever order all tokens of
the corpus are put, as long as it is one order for all. One order alone lets many unlike pairs
through. Here candidates must share such a prefix token under several different orders; only pairs
that pass all of them have their whole sets compared.

All orders put common shingles last, by their counts in the corpus, so passages that many documents
share hardly ever make candidates. They differ in how they order shingles that are equally common.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from plover.llm.common import WorkTables, read_columns
from plover.llm.linking import linked_groups

# Shingle counts are kept by hash bucket: 1 MB to broadcast, whatever the corpus size.
COUNT_BUCKETS = 1 << 18
CANDIDATE_BUCKETS = 1 << 23
# The token order that pairs found by the first one must pass too.
OTHER_ORDER = 1
# Two sets can't share more tokens than both have in each of so many hash cells.
SPREAD = 512
# In a large bucket so many documents are compared with so many at a time.
BLOCK = 1_024
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


@dataclass(frozen=True)
class Shingling:
    """``words`` per shingle, and the percentage of shared shingles from which documents link."""

    words: int = 5
    percent: int = 80


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed permutation of 64-bit numbers for each seed."""
    x = (values ^ _ODD[seed % 4]) * _ODD[(seed + 1) % 4]
    x ^= x >> np.uint64(32)
    x *= _ODD[(seed + 2) % 4]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A shorter text is one
    shingle; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = mixed(total + hashes[i : len(hashes) - width + 1 + i], i)
    return np.unique(total)


def prefix(tokens: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """The tokens that a similar enough set must share one of, when all are ordered by ``rank``."""
    length = len(tokens) - -(-percent * len(tokens) // 100) + 1
    return tokens[np.argpartition(rank, length - 1)[:length]] if length < len(tokens) else tokens


def _sets(documents: DataFrame, shape: Shingling, make, schema: str) -> DataFrame:
    """Rows that ``make`` forms of the ids and shingle sets of each batch of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from make(batch.column("doc_id"), (shingle_set(t.as_py(), shape.words) for t in batch.column("text")))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def set_id(tokens: np.ndarray) -> int:
    """One number for a whole set; copies share it."""
    return int((mixed(tokens, 3).sum(dtype=np.uint64) ^ np.uint64(len(tokens))).astype(np.int64))


def _long_lists(lists: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    flat = np.concatenate(lists) if lists else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _cells(spreads: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(spreads), np.uint8).reshape(-1, SPREAD)


def shared_at_most(spread_a: np.ndarray, spread_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most tokens that two sets can share, from how both spread over hash cells (a full cell is open-ended)."""
    low = np.minimum(spread_a, spread_b)
    bound = np.where(low.max(axis=1) == 255, np.iinfo(np.int64).max, low.sum(axis=1, dtype=np.int64))
    return np.minimum(bound, np.minimum(n_a, n_b))


@F.pandas_udf(LongType())
def most_shared(spread_a: pd.Series, spread_b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    return pd.Series(shared_at_most(_cells(spread_a), _cells(spread_b), n_a.to_numpy(), n_b.to_numpy()))


def possible_pairs(some: DataFrame, others: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of rows of ``some`` and ``others`` in one bucket that have unlike labels and may be similar.

    Documents meet block by block inside tasks, so that only pairs that pass the bound on shared tokens
    become rows. A bucket of any size is spread over as many tasks as it has pairs of blocks.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    columns = ["bucket", "id", "label"]
    left = some.select(*columns, own.alias("i"), every.alias("j"), F.lit(True).alias("asks"))
    right = others.select(*columns, own.alias("j"), every.alias("i"), F.lit(False).alias("asks"))
    rows = left.unionByName(right).join(known.select("id", "n", "spread"), "id")

    def compare(table: pa.Table) -> pa.Table:
        ids, labels, n, asks = (table.column(c).to_numpy() for c in ("id", "label", "n", "asks"))
        cells = _cells(table.column("spread").to_pylist())
        at = np.flatnonzero(~asks)
        inner = cells[at]
        found = []
        for x in np.flatnonzero(asks):
            most = shared_at_most(cells[x], inner, n[x], n[at])
            hits = at[(100 * most >= percent * (n[x] + n[at] - most)) & (labels[at] != labels[x])]
            found.append(np.stack([np.full(len(hits), ids[x]), ids[hits]]))
        a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def commonness(documents: DataFrame, shape: Shingling) -> np.ndarray:
    """For every hash bucket a level from 0 (no more shingles than usual) upwards, over all documents."""

    def count(ids: pa.Array, sets: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        tokens = np.concatenate([np.empty(0, np.uint64), *sets])
        total = np.bincount((tokens % np.uint64(COUNT_BUCKETS)).astype(np.int64), minlength=COUNT_BUCKETS)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit.astype(np.int32)), pa.array(total[hit])], names=["bucket", "n"])

    rows = _sets(documents, shape, count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNT_BUCKETS)
    total[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    usual = max(1.0, float(np.median(total)))
    above = np.maximum(0, total - usual - 6 * np.sqrt(usual))
    return np.minimum(63, np.ceil(np.log2(1 + above))).astype(np.uint8)


def jaccard_groups(documents: DataFrame, shape: Shingling = Shingling()) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id, text``).

    Documents link when ``100 * shared >= percent * all`` of their distinct shingles; the component is
    the smallest ``doc_id`` that links lead to. Texts without words link with nothing. Rows that share a
    ``doc_id`` are one document. A row without an id only joins its exact copies; if none of them has an
    id, its component is null.
    """
    spark = documents.sparkSession
    work = WorkTables(spark, "shingle-join")
    levels = spark.sparkContext.broadcast(commonness(documents, shape))
    percent = shape.percent

    def rank(tokens: np.ndarray, order: int) -> np.ndarray:
        level = levels.value[(tokens % np.uint64(COUNT_BUCKETS)).astype(np.int64)].astype(np.uint64)
        return (level << np.uint64(58)) | (mixed(tokens, order) >> np.uint64(6))

    def first_tokens(ids: pa.Array, sets: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes, keys, lists = [], [], []
        for tokens in sets:
            sizes.append(len(tokens))
            keys.append(set_id(tokens))
            lists.append(prefix(tokens, rank(tokens, 0), percent))
        yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), _long_lists(lists)], names=["doc_id", "n_shingles", "set_id", "first"])

    rows = work.save(_sets(documents, shape, first_tokens, "doc_id long, n_shingles long, set_id long, first array<long>"), "documents")
    # Of equal sets only the one with the smallest document id looks for partners.
    filled = rows.where("n_shingles > 0")
    copies = work.save(filled.groupBy("set_id").agg(F.min("doc_id").alias("id")), "copies")
    sources = filled.join(copies.where("id is not null"), "set_id").where("doc_id = id")
    members = sources.select(F.explode("first").alias("bucket"), "id", F.col("n_shingles").cast("int").alias("trait"))

    def of_wanted(wanted: DataFrame, columns: str, make: Callable[[list[np.ndarray]], list[pa.Array]]) -> DataFrame:
        """``id`` and what ``make`` finds out about the sets of the wanted documents.

        A bitmap of fixed size tells tasks which documents may be wanted; others that it lets through do no harm.
        """
        hits = wanted.select(F.pmod("id", F.lit(CANDIDATE_BUCKETS)).cast("int").alias("hit")).distinct().toPandas()["hit"]
        marks = np.zeros(CANDIDATE_BUCKETS, bool)
        marks[hits.to_numpy(np.int64)] = True
        bits = spark.sparkContext.broadcast(np.packbits(marks))
        names = ["id", *[c.split()[0] for c in columns.split(", ")]]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column("doc_id").to_numpy() % CANDIDATE_BUCKETS
                few = batch.filter(pa.array((bits.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)))
                sets = [shingle_set(t.as_py(), shape.words) for t in few.column("text")]
                yield pa.RecordBatch.from_arrays([few.column("doc_id"), *make(sets)], names=names)

        ids = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
        return ids.mapInArrow(run, f"id long, {columns}")

    def describe(wanted: DataFrame) -> DataFrame:
        """Of every candidate its size, its prefix under the other order, and how its tokens spread over cells."""

        def make(sets: list[np.ndarray]) -> list[pa.Array]:
            first = [(prefix(t, rank(t, OTHER_ORDER), percent) >> np.uint64(32)).astype(np.uint32).view(np.int32) for t in sets]
            spread = [np.minimum(255, np.bincount((t >> np.uint64(20)).astype(np.int64) % SPREAD, minlength=SPREAD)) for t in sets]
            return [pa.array(list(map(len, sets)), pa.int64()), pa.array(first, pa.list_(pa.int32())), pa.array([x.astype(np.uint8).tobytes() for x in spread], pa.binary())]

        return of_wanted(wanted, "n long, first array<int>, spread binary", make).where("n > 0")

    def similar(pairs: DataFrame, known: DataFrame) -> DataFrame:
        """Pairs that pass the other order and the bound on shared tokens, and then the comparison of whole sets."""
        step = next(rounds)

        def both(pairs: DataFrame, known: DataFrame, columns: list[str]) -> DataFrame:
            for side in ("a", "b"):
                pairs = pairs.join(known.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
            return pairs

        near = both(pairs, known, ["n", "first", "spread"]).where(F.arrays_overlap("first_a", "first_b"))
        most = most_shared("spread_a", "spread_b", "n_a", "n_b")
        near = work.save(near.where(100 * most >= percent * (F.col("n_a") + F.col("n_b") - most)).select("a", "b").distinct(), f"near-{step}")
        needed = work.save(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"needed-{step}")
        sets = of_wanted(needed, "n long, tokens array<long>", lambda sets: [pa.array(list(map(len, sets)), pa.int64()), _long_lists(sets)])
        sets = work.save(sets, f"sets-{step}")
        shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
        links = both(near, sets, ["n", "tokens"]).where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared))
        links = work.save(links.select("a", "b"), f"similar-{step}")
        for done in ("near", "needed", "sets"):
            work.drop(f"{done}-{step}")
        return links

    def of_like_size(n: Column, m: Column) -> Column:
        return 100 * F.least(n, m) >= percent * F.greatest(n, m)

    rounds = itertools.count()
    labels = linked_groups(members, of_like_size, describe, similar, work, lambda some, others, known: possible_pairs(some, others, known, percent))
    placed = work.save(copies.join(labels, "id", "left").select("set_id", F.coalesce("label", "id").alias("component")), "components")
    work.drop_all_but("documents", "components")
    # A document with several rows may lead from one group to another; all rows take the smallest.
    return (
        rows.select("doc_id", "n_shingles", "set_id")
        .join(placed, "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def one_per_group(documents: DataFrame, shape: Shingling = Shingling()) -> DataFrame:
    """``documents`` with one row for each group of similar texts: that of the smallest ``doc_id``.

    Of rows that share an id one stays. Rows without an id can't stand for a group; they all stay, as do
    texts without words.
    """
    groups = jaccard_groups(documents.select("doc_id", "text"), shape)
    kept = groups.where("doc_id = component_id").select("doc_id")
    chosen = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(documents.where("doc_id is null"))


def document_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their distinct four-word shingles."""
    return jaccard_groups(read_columns(spark, folder, "documents", ["doc_id", "text"]), Shingling(words=4, percent=85))
