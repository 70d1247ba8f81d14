"""Exact nearest vectors by inner product, with a KD-tree in each shard.

Each shard of the vectors is one KD-tree: median splits along the widest axis, and the tight bounding box of
every node. The best inner product that a box can hold is known from its corners, so a search visits
boxes from the most promising one on and stops when the next can't reach the k-th result. Queries, in
blocks, first search one shard each; the k-th score found there goes along to all others as the mark to reach.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.llm.common import WorkTables, read_columns
from plover.llm.vectors import BLOCK_ROWS, QUERY_ROWS, block_of, usable_vectors

LEAF_ROWS = 64
SCALE = 256
# Products of larger components would not fit a 64-bit integer.
LARGEST = float(1 << 20)


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row order, nodes (first row, end, first child or 0) and boxes (lows, then highs) of a KD-tree.

    Equal points are split by position, so leaves stay small whatever repeats.
    """
    order = np.arange(len(points))
    nodes, boxes = [[0, len(points), 0]], []
    for node in nodes:  # grows while it runs
        first, end, _ = node
        rows = points[order[first:end]]
        low, high = rows.min(axis=0), rows.max(axis=0)
        boxes.append(np.concatenate([low, high]))
        if end - first > LEAF_ROWS:
            half = (end - first) // 2
            order[first:end] = order[first:end][np.argpartition(rows[:, np.argmax(high - low)], half)]
            node[2] = len(nodes)
            nodes += [[first, first + half, 0], [first + half, end, 0]]
    return order, np.array(nodes), np.array(boxes)


def search_tree(ids, points, nodes, boxes, query_ids, queries, marks, k: int) -> Iterator[tuple[int, int, int]]:
    """Up to ``k`` results ``(query id, row id, score)`` of each query, none with a score below its mark.

    All queries walk the tree together: a box is opened for those that it can still give a result, and the rows
    of a leaf are multiplied with all of these at once.
    """
    lows, highs = np.split(boxes, 2, axis=1)
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    promise = bounds.max(axis=0)
    marks = marks.copy()
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]  # heaps of (score, -id): the worst result first
    waiting = [(-promise[0], 0)]
    while waiting:
        node = heapq.heappop(waiting)[1]
        asking = np.flatnonzero(bounds[:, node] >= marks)
        if not len(asking):
            continue
        first, end, child = nodes[node]
        if child:
            for c in (child, child + 1):
                heapq.heappush(waiting, (-promise[c], c))
            continue
        scores = queries[asking] @ points[first:end].T
        least = marks[asking]
        if end - first > k + 1:  # one more than k, since a query's own row doesn't count
            least = np.maximum(least, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
        for row, at in zip(*np.nonzero(scores >= least[:, None])):
            query = asking[row]
            found = (int(scores[row, at]), -int(ids[first + at]))
            if -found[1] == query_ids[query]:
                continue
            heap = best[query]
            if len(heap) < k:
                heapq.heappush(heap, found)
            elif found > heap[0]:
                heapq.heapreplace(heap, found)
            if len(heap) == k:
                marks[query] = max(marks[query], heap[0][0])
    for own, heap in zip(query_ids, best):
        yield from ((int(own), -negative, score) for score, negative in heap)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the largest inner product.

    Both tables hold ``id, vector (array<long>), size``; a query meets vectors of its own size except the row
    with its own id. Equal scores rank by the smaller id. Queries with fewer candidates get them all.
    """
    spark = vectors.sparkSession
    work = WorkTables(spark, "kd-trees")
    shards = max(1, -(-vectors.count() // BLOCK_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    as_bytes = lambda a: np.ascontiguousarray(a, dtype=np.int64).tobytes()
    as_rows = lambda b, width: np.frombuffer(b, np.int64).reshape(-1, width)

    def plant(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(rows["vector"].to_numpy())
        order, nodes, boxes = build_tree(points)
        return pd.DataFrame([[rows["size"].iat[0], rows["shard"].iat[0], *map(as_bytes, (rows["id"].to_numpy()[order], points[order], nodes, boxes))]])

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[rows["size"].iat[0], rows["block"].iat[0], *map(as_bytes, (rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()), rows["mark"].to_numpy()))]])

    trees = work.save(
        vectors.withColumn("shard", block_of(F.col("id"), shards))
        .groupBy("size", "shard")
        .applyInPandas(plant, "size int, shard int, ids binary, points binary, nodes binary, boxes binary"),
        "trees",
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                points, asked = as_rows(row.points, row.size), as_rows(row.queries, row.size)
                # Floating-point products are exact, and much faster, while all sums fit 53 bits.
                if float(np.abs(points).max()) * float(np.abs(asked).max()) * row.size < 2**53:
                    points, asked = points.astype(np.float64), asked.astype(np.float64)
                found = search_tree(
                    as_rows(row.ids, 1)[:, 0], points, as_rows(row.nodes, 3), as_rows(row.boxes, 2 * row.size).astype(points.dtype),
                    as_rows(row.query_ids, 1)[:, 0], asked, as_rows(row.marks, 1)[:, 0], k,
                )
                yield pd.DataFrame(list(found), columns=["query_id", "vec_id", "score"])

    def ask(rows: DataFrame, home: bool) -> DataFrame:
        packed = rows.groupBy("size", "block").applyInPandas(pack, "size int, block int, query_ids binary, queries binary, marks binary")
        own = F.col("block") % shards
        at = F.array(own) if home else F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != own)
        sent = packed.withColumn("shard", F.explode(at)).withColumnRenamed("size", "width")
        # Spark estimates neither the copies of the queries nor trees that are compressed on disk, and would
        # broadcast them through the driver however large they are. A merge join moves each to its shard only.
        pairs = sent.hint("merge").join(trees, (F.col("width") == trees["size"]) & (sent["shard"] == trees["shard"])).drop(sent["shard"]).drop("width")
        return pairs.mapInPandas(search, "query_id long, vec_id long, score long")

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asked = queries.withColumn("block", block_of(F.col("id"), blocks))
    found = work.save(ask(asked.withColumn("mark", F.lit(-(2**62))), home=True), "home")
    marks = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("reached"))
    asked = asked.join(marks, "id", "left").withColumn("mark", F.coalesce("reached", F.lit(-(2**62))))
    ranked = found.unionAll(ask(asked, home=False)).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def scaled_vectors(table: DataFrame) -> DataFrame:
    """Vectors with each component x turned into the integer ``floor(256 x)``."""
    return usable_vectors(table, below=LARGEST).withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE)))


def integer_vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by inner product of integer components."""
    vectors = scaled_vectors(read_columns(spark, folder, "embeddings", ["vec_id", "embedding"]))
    return nearest(vectors, vectors.where("id % 50 = 0"), k=5)
