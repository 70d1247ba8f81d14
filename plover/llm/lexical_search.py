"""Ranked search: the documents that best match the terms of each item.

An item's score for a document adds up, over the item's distinct terms, the term's rarity weight times a
saturating function of how often the document holds it, damped for long documents. All of it is integer
arithmetic, so equal scores really are ties.

Only terms that some item holds can score, so items are taken in blocks with a compact vocabulary, and

1. every document becomes its counts of those terms (the one pass over the texts of a block);
2. term weights and the mean length are worked out from these counts, over all documents;
3. tiles of documents x terms (their impacts) times terms x items (0 or 1) give the scores of all items
   for all documents of the tile. The products run in float64, in vocabulary tiles whose sums stay below
   2^53, and are therefore exact;
4. every task keeps the best rows of each item, and one ranking per item merges them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.common import WorkTables, read_columns
from plover.operators.aggregates import top_k_per_group

# Separators are the ASCII characters other than letters and digits; only A-Z are lower-cased.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
# About so many items and (item, term) pairs share one pass over the documents.
BLOCK_ITEMS = 1_024
BLOCK_PAIRS = 200_000
# Documents and terms of one matrix product.
TILE_DOCUMENTS = 1_024
TILE_TERMS = 2_048
# Candidates that a task gathers for one item, on average, before it drops all but the best.
SPARE = 4


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order, repeats included."""
    return (text or b"").translate(FOLDED).split()


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(set(terms(t))) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.binary()))], names=["item_id", "terms"])


def _matched_terms(vocabulary: dict[bytes, int]):
    """Counts of the vocabulary's terms in each document, and the number of all its terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, which, times = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                ids = np.fromiter((vocabulary.get(w, -1) for w in words), np.int32, len(words))
                found, n = np.unique(ids[ids >= 0], return_counts=True)
                lengths.append(len(words))
                which.append(found)
                times.append(n)
            arrays = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(which, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "length", "terms", "times"])

    return count


def best_per_item(items: np.ndarray, docs: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each item's ``k`` best rows, by falling score and then rising document id."""
    order = np.lexsort((docs, -scores, items))
    ranked = items[order]
    first = np.searchsorted(ranked, ranked, "left")
    return order[np.arange(len(order)) - first < k]


def _search(weights: np.ndarray, pair_terms: np.ndarray, pair_items: np.ndarray, n_items: int, documents: int, all_terms: int, k: int):
    """Best documents of every item among those of one task."""
    tile = max(1, min(TILE_TERMS, 2**53 // (10**6 * max(1, int(weights.max())))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = range(0, len(weights), tile)
        holds = []
        for start in starts:
            inside = (pair_terms >= start) & (pair_terms < start + tile)
            matrix = np.zeros((min(tile, len(weights) - start), n_items))
            matrix[pair_terms[inside] - start, pair_items[inside]] = 1
            holds.append(matrix)
        found = [np.empty(0, np.int64)] * 3
        mark = np.ones(n_items, np.int64)  # a document needs this score to be among an item's best so far

        def keep_best() -> None:
            best = best_per_item(*found, k)
            found[:] = [a[best] for a in found]
            full = np.flatnonzero(np.bincount(found[0], minlength=n_items) >= k)
            least = np.full(n_items, 2**62)
            np.minimum.at(least, found[0], found[2])
            mark[full] = least[full]

        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(at, TILE_DOCUMENTS)
                docs = part.column("doc_id").to_numpy(zero_copy_only=False)
                damping = 50 + 50 * part.column("length").to_numpy() * documents // all_terms
                rows = np.repeat(np.arange(len(docs)), part.column("terms").value_lengths().to_numpy())
                which, times = part.column("terms").flatten().to_numpy(), part.column("times").flatten().to_numpy()
                impact = weights[which] * (10**9 * times // (1_000 * times + 20 * damping[rows]))
                scores = np.zeros((len(docs), n_items), np.int64)
                for start, matrix in zip(starts, holds):
                    inside = (which >= start) & (which < start + tile)
                    dense = np.zeros((len(docs), len(matrix)))
                    dense[rows[inside], which[inside] - start] = impact[inside]
                    scores += (dense @ matrix).astype(np.int64)
                doc, item = np.nonzero(scores >= mark)
                found[:] = [np.concatenate(pair) for pair in zip(found, (item, docs[doc], scores[doc, item]))]
                if len(found[0]) > SPARE * k * n_items:
                    keep_best()
        keep_best()
        yield pa.RecordBatch.from_arrays([pa.array(found[0].astype(np.int32)), pa.array(found[1]), pa.array(found[2])], names=["item", "doc_id", "score"])

    return search


def ranked_documents(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each item.

    ``documents`` holds ``doc_id, text`` and ``items`` holds ``item_id, text``; null texts have no terms.
    Equal scores rank by the smaller ``doc_id``. Rows that share an ``item_id`` (null included) are one item
    with the terms of all of them. Every row of ``documents`` is a document of its own, also if it repeats
    another; rows without a ``doc_id`` take no part. Empty tables give no rows.
    """
    spark = documents.sparkSession
    work = WorkTables(spark, "ranked-search")
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    item_type = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", F.col("text").cast("binary").alias("text")).mapInArrow(_item_terms, f"item_id {item_type}, terms array<binary>")
    pairs = work.save(found.select("item_id", F.explode("terms").alias("term")).distinct(), "item-terms")
    size = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.countDistinct(F.struct("item_id")).alias("items")).first()
    blocks = max(1, -(-size["items"] // BLOCK_ITEMS), -(-size["pairs"] // BLOCK_PAIRS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    results = [_search_block(documents, pairs.where(block == b), work, f"{b}", k) for b in range(blocks)]
    merged = results[0]
    for result in results[1:]:
        merged = merged.unionAll(result)
    return merged


def _search_block(documents: DataFrame, pairs: DataFrame, work: WorkTables, name: str, k: int) -> DataFrame:
    """Ranking for the items of one block, whose terms fit in every task."""
    spark = documents.sparkSession
    rows = pairs.collect()
    item_ids = sorted({r["item_id"] for r in rows}, key=lambda i: (i is None, i))
    item_at = {item: n for n, item in enumerate(item_ids)}
    vocabulary = {term: n for n, term in enumerate(sorted({bytes(r["term"]) for r in rows}))}
    counted = work.save(documents.mapInArrow(_matched_terms(vocabulary), "doc_id long, length long, terms array<int>, times array<long>"), f"counts-{name}")
    total = counted.agg(F.count(F.when(F.col("length") > 0, 1)).alias("documents"), F.sum("length").alias("terms")).first()
    schema = f"item_id {pairs.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    if not rows or not total["terms"]:
        return spark.createDataFrame([], schema)
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1_000 * math.log((2 * total["documents"] + 2) / (2 * int(n) + 1))) for n in holding])
    search = _search(
        weights, np.array([vocabulary[bytes(r["term"])] for r in rows]), np.array([item_at[r["item_id"]] for r in rows]),
        len(item_ids), total["documents"], total["terms"], k,
    )
    best = counted.where("size(terms) > 0").mapInArrow(search, "item int, doc_id long, score long")
    ranked = top_k_per_group(best, ["item"], [F.desc("score"), F.asc("doc_id")], k)
    names = spark.createDataFrame(list(enumerate(item_ids)), f"item int, item_id {pairs.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return ranked_documents(read_columns(spark, folder, "documents", ["doc_id", "text"]), read_columns(spark, folder, "benchmark", ["item_id", "text"]), k=50)
