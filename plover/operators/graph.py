"""Adjacency-list graphs: parsing, degrees, neighbourhoods, reachability and components.

An adjacency line lists a node followed by its connections; a node may span several lines.
Iterative algorithms (reachability, components) run one DataFrame job per round and cut
the lineage with reliable checkpoints in the session's shared checkpoint folder, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.tokens import parse_integer_token, whitespace_tokens
from plover.operators.aggregates import top_k_per_group
from plover.operators.cooccurrence import both_directions, item_columns, pair_sums
from plover.session import ensure_checkpoint_dir

# Rounds between lineage cuts in iterative algorithms.
CHECKPOINT_EVERY = 4


def tokenised_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines with their white-space tokens, the node token parsed, and a ``usable`` flag."""
    toks = lines.withColumn("_tokens", whitespace_tokens(F.col(line)))
    node = parse_integer_token(F.get(F.col("_tokens"), 0))
    return toks.withColumn("_node", node).withColumn("_usable", F.col("_node").isNotNull())


def adjacency_edges(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(line_no, line)`` rows into edges and a quarantine.

    Returns ``(edges, unusable)``: ``edges`` has one row per further token of a usable line
    (``line_no, pos, node, neighbor``, with ``pos`` the 1-based position after the node);
    ``unusable`` holds the lines without a leading base-10 integer.
    """
    t = tokenised_lines(lines)
    edges = t.where("_usable").select(
        "line_no",
        F.col("_node").alias("node"),
        F.posexplode(F.slice(F.col("_tokens"), 2, F.greatest(F.size("_tokens") - 1, F.lit(0)))).alias("_p", "neighbor"),
    )
    edges = edges.select("line_no", (F.col("_p") + 1).cast("int").alias("pos"), "node", "neighbor")
    unusable = t.where(~F.col("_usable")).select("line_no", "line")
    return edges, unusable


def node_degrees(lines: DataFrame) -> DataFrame:
    """Degree per node: tokens after the node summed over all its usable lines.

    Computed from per-line token counts, so the lines are never exploded.
    """
    t = tokenised_lines(lines).where("_usable")
    return t.groupBy(F.col("_node").alias("node")).agg(F.sum(F.size("_tokens") - 1).cast("bigint").alias("degree"))


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """Number of nodes per degree, by degree ascending."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("nodes")).orderBy("degree")


def integer_edges(edges: DataFrame) -> DataFrame:
    """Directed ``src -> dst`` edges of the rows whose neighbour token is a base-10 integer."""
    dst = parse_integer_token(F.col("neighbor"))
    return edges.select(F.col("node").alias("src"), dst.alias("dst")).where(F.col("dst").isNotNull())


def distinct_neighbours(lines: DataFrame) -> DataFrame:
    """Distinct integer neighbours other than the node itself, for every node with a usable line."""
    edges, _ = adjacency_edges(lines)
    links = integer_edges(edges).where(F.col("src") != F.col("dst")).distinct()
    counts = links.groupBy("src").agg(F.count(F.lit(1)).alias("distinct_neighbors"))
    nodes = node_degrees(lines).select("node")
    return nodes.join(counts.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("distinct_neighbors", F.lit(0)).cast("bigint").alias("distinct_neighbors")
    )


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def shortest_hops(links: DataFrame, start, max_rounds: int = 10_000) -> DataFrame:
    """Fewest hops from ``start`` to every reachable vertex along directed ``src -> dst`` links.

    Breadth-first search by frontier expansion: each round joins the frontier to the links and
    keeps the vertices not reached before. It stops when a round reaches nothing new.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    links = links.select("src", "dst").distinct().checkpoint(eager=True)
    reached = spark.range(1).select(F.lit(start).cast("bigint").alias("node"), F.lit(0).alias("hops"))
    frontier = reached.select("node")
    hops = 0
    while hops < max_rounds:
        hops += 1
        nxt = (
            frontier.join(links, frontier["node"] == links["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
        ).checkpoint(eager=True)
        if nxt.isEmpty():
            break
        reached = _cut(reached.unionByName(nxt.withColumn("hops", F.lit(hops))), hops)
        frontier = nxt
    else:
        raise RuntimeError(f"nodes more than {max_rounds} hops away are left")
    return reached.select(F.col("node").cast("bigint"), F.col("hops").cast("int"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _canonical(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).where(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # Every neighbour larger than u is linked to the least member of u's closed neighbourhood.
    adj = _both_ways(edges)
    least = adj.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _canonical(adj.join(least, "u").where(F.col("v") > F.col("u")), "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    # u and its smaller neighbours are all linked to the least of them.
    adj = _both_ways(edges).where(F.col("v") < F.col("u"))
    least = adj.groupBy("u").agg(F.min("v").alias("m"))
    leaves = adj.join(least, "u").select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
    return _canonical(leaves, "v", "m")


def connected_components(vertices: DataFrame, links: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Smallest vertex id of each vertex's undirected component, and the component size.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) turn every component into a star around its smallest vertex in
    O(log^2 n) rounds, independent of the diameter. Each round is a few joins and aggregations
    over the edge list and is checkpointed. Vertices without links form components of size 1.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    edges = _canonical(links, "src", "dst").checkpoint(eager=True)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(edges)).checkpoint(eager=True)
        diff = nxt.withColumn("_new", F.lit(1)).join(edges.withColumn("_old", F.lit(1)), ["a", "b"], "full_outer")
        unchanged = diff.where(F.col("_new").isNull() | F.col("_old").isNull()).isEmpty()
        edges = nxt
        if unchanged:
            break
    else:
        raise RuntimeError(f"components aren't complete after {max_rounds} rounds")
    star = _both_ways(edges).groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label"))
    labels = (
        vertices.select("node")
        .distinct()
        .join(star.withColumnRenamed("u", "node"), "node", "left")
        .select("node", F.coalesce("label", "node").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").cast("bigint"), F.col("label").cast("bigint").alias("component"), F.col("size").cast("bigint")
    )


def link_suggestions(links: DataFrame, k: int) -> DataFrame:
    """``node, rank, candidate, shared``: the unlinked nodes that share most neighbours with each node.

    Links count once whatever their direction. Two nodes meet at each neighbour they share. Linked nodes also
    meet at their link, which rules them out in the same sum, so the many pairs are never joined with the links.
    """
    pairs = _canonical(links, "src", "dst")
    place = lambda u, v: F.struct(F.col(u).alias("u"), v.cast("bigint").alias("v")).alias("user")
    at_neighbours = _both_ways(pairs).select(place("u", F.lit(None)), F.col("v").alias("item"), F.lit(0).alias("link"))
    at_links = pairs.select(place("a", F.col("b")), F.explode(F.array("a", "b")).alias("item"), F.lit(1).alias("link"))
    sums = {"met": F.count(F.lit(1)), "linked": F.max("link_x")}
    unlinked = pair_sums(at_neighbours.unionByName(at_links), ["link"], sums).where("linked = 0").select(*item_columns(), F.col("met").alias("shared"))
    directed = both_directions(unlinked, "item_a", "item_b", ["shared"], "node", "candidate")
    ranked = top_k_per_group(directed, ["node"], [F.desc("shared"), F.asc("candidate")], k)
    return ranked.select("node", "rank", "candidate", "shared")


def core_numbers(vertices: DataFrame, links: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``node, links, core``: distinct linked nodes, and the densest core that still holds the node.

    Every node first takes its number of links as its core. In each round it takes the greatest ``k`` for which
    ``k`` of its neighbours have at least ``k``; once nothing changes, these are the core numbers (Lü et al.,
    "The H-index of a network node and its relation to degree and coreness", 2016). Neighbours are counted by
    value before they move, so a hub sends as many rows as its neighbours have values, not one for each link.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    sides = _both_ways(_canonical(links, "src", "dst")).checkpoint(eager=True)
    degrees = sides.groupBy(F.col("u").alias("node")).agg(F.count(F.lit(1)).alias("links")).checkpoint(eager=True)
    found = degrees.select("node", F.col("links").alias("core"))
    total = found.agg(F.sum("core")).first()[0]
    at_least = F.sum("n").over(Window.partitionBy("u").orderBy(F.desc("core")))
    for _ in range(max_rounds):
        counts = sides.join(found, sides["v"] == found["node"]).groupBy("u", "core").agg(F.count(F.lit(1)).alias("n"))
        reached = counts.select(F.col("u").alias("node"), F.least("core", at_least).alias("core"))
        found = reached.groupBy("node").agg(F.max("core").alias("core")).checkpoint(eager=True)
        before, total = total, found.agg(F.sum("core")).first()[0]
        if total == before:
            break
    else:
        raise RuntimeError(f"core numbers still change after {max_rounds} rounds")
    rows = vertices.select("node").distinct().join(degrees, "node", "left").join(found, "node", "left")
    return rows.select("node", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("links", "core")])


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every node and every integer neighbour of parsed adjacency edges."""
    links = integer_edges(edges)
    return (
        edges.select("node")
        .unionByName(links.select(F.col("dst").alias("node")))
        .distinct()
    )
