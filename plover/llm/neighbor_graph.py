"""Approximate nearest vectors by inner product over a neighbour graph built by NN-descent.

1. Random hyperplanes cut the vectors into blocks several times over; each vector's best partners within its
   blocks are its first neighbours.
2. NN-descent: neighbours of a vector are likely neighbours of each other. Each round joins every vector's
   neighbourhood with itself and keeps what beats the lists so far.
3. A query starts at its own neighbours and keeps moving to the neighbours of the best vectors found.

Equal vectors are one node of the graph, so thousands of copies can't crowd out everything else. The graph is
built on half-precision numbers; results are ranked by exact products of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.llm.common import WorkTables, read_columns
from plover.llm.vectors import BLOCK_ROWS, usable_vectors

NEIGHBOURS = 24
SEED_CUTS = 8
DESCENT_ROUNDS = 2
SEARCH_ROUNDS = 2
BEAM = 40

_NEAR = "near array<struct<score: float, id: long>>"
_NEAR_TYPE = pa.list_(pa.struct([("score", pa.float32()), ("id", pa.int64())]))


def _near_lists(scores: np.ndarray, ids: np.ndarray, above: np.ndarray, most: int) -> pa.Array:
    """For each row its ``most`` highest scores over ``above``, as lists of score and id."""
    if scores.shape[1] > most:
        best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        scores, ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
    kept = scores > above[:, None]
    ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]).astype(np.int32)
    # Products of a pair can differ in the last digits from block to block; rounded, they are equal.
    cells = pa.StructArray.from_arrays([pa.array(np.round(scores[kept].astype(np.float32), 5)), pa.array(ids[kept])], names=["score", "id"])
    return pa.ListArray.from_arrays(pa.array(ends), cells)


def _merged(lists: DataFrame, most: int) -> DataFrame:
    """One list of the best partners for each ``id`` from all its lists."""
    every = F.array_distinct(F.flatten(F.collect_list("near")))
    return lists.groupBy("id").agg(F.slice(F.sort_array(every, asc=False), 1, most).alias("near"))


def _halves(vectors: list) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float16).reshape(len(vectors), -1).astype(np.float32)


def first_neighbours(points: DataFrame, count: int, width: int, seed: int = 5) -> DataFrame:
    """Neighbours of each of the ``count`` points (``id, half``) within blocks cut by random hyperplanes."""
    planes = max(0, int(np.ceil(np.log2(max(1, count) / BLOCK_ROWS))))
    cuts = SEED_CUTS if planes else 1
    normals = np.random.default_rng(seed).normal(size=(width, cuts * planes)).astype(np.float32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = _halves(batch.column("half").to_pylist()) @ normals if len(batch) else np.empty((0, cuts * planes))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("half"), pa.array(list(sides.astype(np.float64)), pa.list_(pa.float64()))], names=["id", "half", "sides"])

    rows = points.select("id", "half").mapInArrow(project, "id long, half binary, sides array<double>")
    # Every plane goes through the median, so that blocks stay about equal whatever the vectors' centre.
    medians = rows.agg(*[F.percentile_approx(F.col("sides")[i], 0.5).alias(f"m{i}") for i in range(cuts * planes)]).first() if planes else []
    code = lambda cut: sum((F.when(F.col("sides")[i] > medians[i], 1 << (i % planes)).otherwise(0) for i in range(cut * planes, (cut + 1) * planes)), F.lit(cut << planes))
    placed = rows.select("id", "half", F.explode(F.array(*[code(c).cast("long") for c in range(cuts)])).alias("block"))
    # Blocks that came out too large for one task are dealt into parts.
    sizes = placed.groupBy("block").count().where(F.col("count") > 2 * BLOCK_ROWS).collect()
    parts = F.lit(1)
    for row in sizes:
        parts = F.when(F.col("block") == row["block"], -(-row["count"] // BLOCK_ROWS)).otherwise(parts)

    def pair_up(block: pa.Table) -> pa.Table:
        ids, vectors = block.column("id").to_numpy(), _halves(block.column("half").to_pylist())
        out = []
        for at in range(0, len(ids), 256):
            scores = vectors[at : at + 256] @ vectors.T
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
            lists = _near_lists(scores, np.broadcast_to(ids, scores.shape), np.full(len(scores), -np.inf), NEIGHBOURS)
            out.append(pa.Table.from_arrays([pa.array(ids[at : at + 256]), lists], names=["id", "near"]))
        return pa.concat_tables(out)

    dealt = placed.withColumn("part", F.pmod(F.xxhash64("id"), parts))
    return _merged(dealt.groupBy("block", "part").applyInArrow(pair_up, f"id long, {_NEAR}"), NEIGHBOURS)


def neighbourhoods(points: DataFrame, graph: DataFrame) -> DataFrame:
    """``centre, members`` of each point: its neighbours, and points that it is a neighbour of.

    At most ``NEIGHBOURS`` of the latter, picked by hash, stand for the many that the middle of a cluster has.
    Members carry their vectors and the lowest score of their own lists.
    """
    pairs = graph.select("id", F.explode("near.id").alias("other"))
    at_random = Window.partitionBy("centre").orderBy(F.xxhash64("centre", "id"), "id")
    back = pairs.select(F.col("other").alias("centre"), "id").withColumn("n", F.row_number().over(at_random)).where(F.col("n") <= NEIGHBOURS)
    pairs = pairs.select(F.col("id").alias("centre"), F.col("other").alias("id")).unionAll(back.select("centre", "id")).distinct()
    worst = F.when(F.size("near") >= NEIGHBOURS, F.element_at("near", -1)["score"]).otherwise(float("-inf"))
    facts = points.select("id", "half").join(graph.select("id", worst.cast("float").alias("worst")), "id")
    return pairs.join(facts, "id").groupBy("centre").agg(F.collect_list(F.struct("id", "half", "worst")).alias("members"))


def descend(around: DataFrame) -> DataFrame:
    """Partners that beat a member's list so far, found among the other members of each neighbourhood."""

    def local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                cells = members.values
                ids, worst = cells.field("id").to_numpy(), cells.field("worst").to_numpy()
                vectors = _halves(cells.field("half").to_pylist())
                scores = vectors @ vectors.T
                np.fill_diagonal(scores, -np.inf)
                near = _near_lists(scores, np.broadcast_to(ids, scores.shape), worst + 1e-5, NEIGHBOURS)
                kept = near.value_lengths().to_numpy() > 0
                if kept.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[kept]), near.filter(pa.array(kept))], names=["id", "near"])

    return around.select("members").mapInArrow(local_join, f"id long, {_NEAR}")


def search(queries: DataFrame, graph: DataFrame, around: DataFrame, work: WorkTables) -> DataFrame:
    """``id, near``: the best points found from each query (``id, half``) by greedy search of the graph."""

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries, asked, worst = _halves(batch.column("half").to_pylist()) if len(batch) else [], batch.column("id"), batch.column("worst").to_numpy()
            for at, members in enumerate(batch.column("members")):
                ids, vectors = members.values.field("id").to_numpy(), _halves(members.values.field("half").to_pylist())
                scores = np.where(ids == asked[at].as_py(), -np.inf, vectors @ queries[at])
                near = _near_lists(scores[None], ids[None], worst[at : at + 1] + 1e-5, BEAM)
                if len(near[0]):
                    yield pa.RecordBatch.from_arrays([asked.slice(at, 1), near], names=["id", "near"])

    beam = work.save(queries.select("id").join(graph, "id"), "beam-0")
    visited = None
    for step in range(1, SEARCH_ROUNDS + 1):
        steps = beam.select("id", F.explode("near.id").alias("centre"))
        new = steps if visited is None else steps.join(visited, ["id", "centre"], "left_anti")
        new = work.save(new, f"steps-{step}")
        visited = new if visited is None else visited.unionAll(new)
        worst = F.when(F.size("near") >= BEAM, F.element_at("near", -1)["score"]).otherwise(float("-inf"))
        ahead = new.join(queries, "id").join(beam.select("id", worst.cast("float").alias("worst")), "id").join(around, "centre")
        found = ahead.select("id", "half", "worst", "members").mapInArrow(look_around, f"id long, {_NEAR}")
        beam = work.save(_merged(beam.unionAll(found), BEAM), f"beam-{step}")
    return beam


def inner_product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def graph_neighbours(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` rows with the largest inner product to each query.

    ``vectors`` holds ``id, vector (array<double>), size`` and must contain the queries; a query never finds the
    row with its own id. Equal scores rank by the smaller id. Vectors of another length than most are left
    out, and so are zero vectors. Lists are best where vectors are about equally long.
    """
    work = WorkTables(vectors.sparkSession, "neighbour-graph")
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    common = vectors.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    width = common["size"] if common else 0
    vectors = work.save(vectors.where(F.col("size") == width).select("id", "vector"), "vectors")

    # Of equal vectors the first k + 1 ids are enough for every list.
    copies = Window.partitionBy("vector").orderBy("id")
    firsts = vectors.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
    nodes = work.save(firsts.groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("ids")), "nodes")

    @F.pandas_udf("binary")
    def half(values: pd.Series) -> pd.Series:
        return values.map(lambda v: (v / max(1e-300, np.abs(v).max()) if np.abs(v).max() > 1e3 else v).astype(np.float16).tobytes())

    points = work.save(nodes.select("id", half("vector").alias("half")), "points")
    graph = work.save(first_neighbours(points, points.count(), width), "graph-0")
    around = work.save(neighbourhoods(points, graph), "around-0")
    for step in range(1, DESCENT_ROUNDS + 1):
        graph = work.save(_merged(graph.unionAll(descend(around)), NEIGHBOURS), f"graph-{step}")
        around = work.save(neighbourhoods(points, graph), f"around-{step}")
        work.drop(f"around-{step - 1}")

    asked = work.save(vectors.where(is_query).join(nodes.select("vector", F.col("id").alias("node")), "vector").select(F.col("id").alias("query_id"), "node", "vector"), "queries")
    found = search(points.join(asked.select(F.col("node").alias("id")).distinct(), "id"), graph, around, work)
    found = found.select(F.col("id").alias("node"), F.explode(F.array_union("near.id", F.array("id"))).alias("other"))
    scored = (
        asked.join(found, "node")
        .join(nodes.select(F.col("id").alias("other"), F.col("vector").alias("other_vector"), "ids"), "other")
        .select("query_id", F.explode("ids").alias("vec_id"), inner_product(F.col("vector"), F.col("other_vector")).alias("score"))
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.where("query_id != vec_id").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth vector, by inner product."""
    vectors = usable_vectors(read_columns(spark, folder, "embeddings", ["vec_id", "embedding"]))
    return graph_neighbours(vectors, F.col("id") % 20 == 0, k=20)
