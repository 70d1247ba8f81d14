"""Stationary ranks on a weighted directed graph: damped ranks and random walks with restart.

Power iteration over DataFrames. Each round multiplies the rank vector by the transition
probabilities with a join and a per-vertex sum (combined map-side). The rank vector is broadcast to
the edge partitions only when the vertex count, measured once before the first round, is below
``broadcast_max_vertices``; otherwise both sides are shuffled by vertex. Every round's vector is
checkpointed to the shared checkpoint folder, which keeps plans small and makes executor loss cost
at most one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import ensure_checkpoint_dir

DAMPING = 0.85
# Largest rank vector shipped whole to every task.
BROADCAST_MAX_VERTICES = 2_000_000


def _iterate(
    edges: DataFrame,
    vertices: DataFrame,
    teleport: DataFrame,
    damping: float,
    tol: float,
    max_rounds: int,
    check_every: int,
    broadcast_ok: bool,
) -> DataFrame:
    ranks = teleport.select("node", F.col("t").alias("rank")).checkpoint(eager=True)
    base = vertices.join(teleport, "node", "left").select(
        "node", (F.lit(1.0 - damping) * F.coalesce(F.col("t"), F.lit(0.0))).alias("base")
    )
    base = base.checkpoint(eager=True)
    for round_no in range(1, max_rounds + 1):
        vec = F.broadcast(ranks) if broadcast_ok else ranks
        flow = (
            edges.join(vec.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        new = (
            base.join(flow, "node", "left")
            .select("node", (F.col("base") + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"))
            .join(ranks.withColumnRenamed("rank", "_old"), "node", "left")
            .withColumn("_delta", F.abs(F.col("rank") - F.coalesce("_old", F.lit(0.0))))
            .withColumn("_scale", F.greatest(F.abs("rank"), F.lit(1e-300)))
            .drop("_old")
            .checkpoint(eager=True)
        )
        ranks = new.select("node", "rank")
        if round_no % check_every == 0:
            worst = new.agg(F.max(F.col("_delta") / F.col("_scale"))).first()[0]
            if worst is None or worst < tol:
                break
    return ranks


def _prepare(probabilities: DataFrame, src: str, dst: str, prob: str):
    spark = probabilities.sparkSession
    ensure_checkpoint_dir(spark)
    edges = probabilities.select(
        F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(prob).cast("double").alias("p")
    ).checkpoint(eager=True)
    edges.persist(StorageLevel.MEMORY_AND_DISK)
    vertices = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    vertices = vertices.checkpoint(eager=True)
    n = vertices.count()
    return edges, vertices, n


def damped_rank(
    probabilities: DataFrame,
    src: str = "src",
    dst: str = "dst",
    prob: str = "probability",
    damping: float = DAMPING,
    tol: float = 1e-9,
    max_rounds: int = 1000,
    check_every: int = 5,
    broadcast_max_vertices: int = BROADCAST_MAX_VERTICES,
) -> DataFrame:
    """Ranks with ``rank(v) = (1 - d) / N + d * sum over u->v of rank(u) * p(u, v)``.

    Iterates until the largest relative change of a round is below ``tol``.
    """
    edges, vertices, n = _prepare(probabilities, src, dst, prob)
    teleport = vertices.select("node", F.lit(1.0 / n if n else 0.0).alias("t"))
    ranks = _iterate(edges, vertices, teleport, damping, tol, max_rounds, check_every, n <= broadcast_max_vertices)
    edges.unpersist()
    return ranks


def restart_rank(
    probabilities: DataFrame,
    source,
    src: str = "src",
    dst: str = "dst",
    prob: str = "probability",
    restart: float = 0.15,
    tol: float = 1e-9,
    max_rounds: int = 1000,
    check_every: int = 5,
    broadcast_max_vertices: int = BROADCAST_MAX_VERTICES,
) -> DataFrame:
    """Random walk with restart to ``source``: ``s(v) = r [v = source] + (1 - r) sum s(u) p(u, v)``."""
    edges, vertices, n = _prepare(probabilities, src, dst, prob)
    teleport = vertices.where(F.col("node") == F.lit(source)).select("node", F.lit(1.0).alias("t"))
    ranks = _iterate(
        edges, vertices, teleport, 1.0 - restart, tol, max_rounds, check_every, n <= broadcast_max_vertices
    )
    edges.unpersist()
    return ranks
