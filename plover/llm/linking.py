"""Groups of rows that a pairwise test links, found without emitting all pairs of any group.

Candidate search puts rows into buckets (a shared token, an equal block of a hash); a test then says
whether two rows of a bucket really link. A bucket of ``g`` copies has ``g * g / 2`` pairs, yet ``g - 1``
links join it. So the search runs in three steps and still finds exactly the groups that testing every
pair would find:

1. every row is tested against one pivot of each of its buckets, and linked rows form groups;
2. a few of the rows that their pivot's group left out are pivots in turn, which joins near copies that
   only link through each other;
3. only pairs whose rows still lie in different groups are tested.

A large bucket whose rows link with hardly any other would still form most of its pairs in step 3. An operator
that can rule pairs out inside a task passes ``screen``, which then takes over the large buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.common import WorkTables
from plover.operators.graph import connected_components

# Further pivots of each bucket.
MORE_PIVOTS = 8
# Buckets with more rows go to ``screen``, where there is one.
LARGE_BUCKET = 32


def group_links(links: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """``id, label`` for every id in ``links`` (``a < b``): the smallest id that links lead to.

    Most ids hang on a single smaller one. They take over its label in the end, so the rounds of the
    components search only see the ids that others hang on, however large a group is.
    """
    links = work.save(links.distinct(), f"{name}-edges")
    parents = work.save(links.groupBy("b").agg(F.min("a").alias("parent")).withColumnRenamed("b", "id"), f"{name}-parents")
    hubs = work.save(links.select(F.col("a").alias("id")).distinct(), f"{name}-hubs")
    between = links.join(parents, links["b"] == parents["id"]).where("a != parent").select(F.col("a").alias("src"), F.col("parent").alias("dst"))
    above = parents.join(hubs, "id").select(F.col("id").alias("src"), F.col("parent").alias("dst"))
    found = connected_components(hubs.withColumnRenamed("id", "node"), between.unionAll(above).distinct())
    labels = work.save(found.select(F.col("node").alias("id"), F.col("component").alias("label")), f"{name}-hub-labels")
    leaves = parents.join(hubs, "id", "left_anti").join(labels.withColumnRenamed("id", "parent"), "parent").select("id", "label")
    grouped = work.save(labels.unionAll(leaves), f"{name}-labels")
    for part in ("edges", "parents", "hubs", "hub-labels"):
        work.drop(f"{name}-{part}")
    return grouped


def linked_groups(
    members: DataFrame,
    may_link: Callable[[Column, Column], Column],
    describe: Callable[[DataFrame], DataFrame],
    test: Callable[[DataFrame, DataFrame], DataFrame],
    work: WorkTables,
    screen: Callable[[DataFrame, DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``id, label`` of every id with a link, where ``members`` (``bucket, id, trait``) holds the candidates.

    ``may_link`` compares the traits of two ids right where they meet, so that hopeless pairs go no further.
    ``describe`` gets the ids that share a bucket with another and returns what the test needs to know of
    each, one row per ``id``. ``test`` gets distinct pairs ``a < b`` and those rows, and returns the pairs
    that link. Ids that link with nothing have no row in the result.

    ``screen`` gets some rows of the large buckets, all rows of these, and what ``describe`` knows. It returns
    the pairs ``a, b`` of a row of the first with one of the second table that have unlike labels and may link.
    """
    # Buckets with a single id have no pairs; the smallest id of the others is their pivot.
    pivots = members.groupBy("bucket").agg(F.min(F.struct("id", "trait")).alias("pivot"), F.max("id").alias("last"), F.count(F.lit(1)).alias("size")).where("pivot.id != last")
    shared = work.save(members.join(work.save(pivots.drop("last"), "pivots"), "bucket").distinct(), "shared")
    known = work.save(describe(work.save(shared.select("id").distinct(), "candidates")), "known")
    work.drop("pivots")
    work.drop("candidates")
    with_pivot = shared.where((F.col("id") != F.col("pivot.id")) & may_link(F.col("pivot.trait"), F.col("trait")))
    first = work.save(test(with_pivot.select(F.col("pivot.id").alias("a"), F.col("id").alias("b")).distinct(), known), "pivot-links")
    labels = group_links(first, work, "pivot")

    placed = _place(shared, labels, work, "placed")
    more = work.save(test(_apart(placed, may_link, known, screen, few=True), known), "more-pivot-links")
    if not more.isEmpty():
        first = work.save(first.unionAll(more), "links")
        labels = group_links(first, work, "more-pivots")
        placed = _place(shared, labels, work, "placed-again")
        work.drop("placed")
    work.drop("shared")
    rest = work.save(test(_apart(placed, may_link, known, screen), known), "other-links")
    return labels if rest.isEmpty() else group_links(first.unionAll(rest), work, "all")


def _place(shared: DataFrame, labels: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """Every row of a bucket with its group's ``label`` and that of the bucket's pivot, ``main``."""
    placed = shared.select("bucket", "size", "id", "trait", F.col("pivot.id").alias("pivot")).join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    heads = shared.select("bucket", F.col("pivot.id").alias("id")).distinct().join(labels, "id", "left").select("bucket", F.coalesce("label", "id").alias("main"))
    return work.save(placed.join(heads, "bucket"), name)


def _apart(placed: DataFrame, may_link: Callable[[Column, Column], Column], known: DataFrame, screen: Callable | None, few: bool = False) -> DataFrame:
    """Pairs ``a < b`` of a bucket that lie in different groups; with ``few``, only those of some rows outside the pivot's group.

    A pair in different groups has at least one row outside the pivot's group. Pairs with the pivot itself are done.
    """
    others = placed.where("id != pivot")
    outside = placed.where("label != main")
    if few:
        row = F.struct("id", *[c for c in placed.columns if c not in ("id", "bucket")])
        outside = outside.groupBy("bucket", F.pmod(F.xxhash64("id"), F.lit(MORE_PIVOTS)).alias("n")).agg(F.min(row).alias("row")).select("bucket", "row.*")
    large = F.col("size") > (LARGE_BUCKET if screen else float("inf"))
    xs = outside.where(~large).select("bucket", F.struct("id", "label", "trait").alias("x"))
    ys = others.where(~large).select("bucket", F.struct("id", "label", "trait").alias("y"), (F.col("label") == F.col("main")).alias("in_main"))
    # Where all outer rows are taken, each pair of them comes up twice.
    once = F.lit(few) | F.col("in_main") | (F.col("x.id") < F.col("y.id"))
    pairs = xs.join(ys, "bucket").where((F.col("x.label") != F.col("y.label")) & once & may_link(F.col("x.trait"), F.col("y.trait")))
    pairs = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    if screen:
        pairs = pairs.unionAll(screen(outside.where(large), others.where(large), known).select("a", "b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
