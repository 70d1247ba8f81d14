"""Mixing sources to target weights under a token budget, in DataFrame operations only.

Documents hang on a tree of levels, here domain, language and source. The budget runs down the tree by
weight. What a branch can't supply goes to its siblings first and only moves up when they are
exhausted too. Each leaf then gives whole passes over its documents (epochs), and of the last epoch the
documents that come first in a seeded order until the leaf's budget is used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.llm.common import ROW, WorkTables, packed, read_columns

# A leaf's last epoch is cut within one of so many slices of its seeded order.
SLICES = 4_096

# Weights of the built-in mixture. Branches without an entry weigh 1; languages and sources are equal.
DOMAIN_WEIGHTS = {"note": 1.0, "article": 4.0, "book": 2.0}
BUDGET_SHARE = 0.8
EPOCHS = 2


def text_domain(text: Column) -> Column:
    """Kind of text by its length: notes, articles and book-length texts."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 500, "note").when(size < 20_000, "article").otherwise("book")


def word_count(text: Column) -> Column:
    return F.when(F.trim(text) == "", 0).otherwise(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))).cast("long")


def _weight(node: Column, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(F.try_element_at(known, node), F.lit(1.0)).cast("double")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], budget: float, epochs: int) -> DataFrame:
    """``leaves`` (levels and ``tokens``) with the ``budget`` of each.

    At each node, the children share its budget by weight, but none gets more than its documents supply
    in all epochs. The fair share per weight follows from sorting siblings by supply per weight: those
    that run short come first, and what they leave is spread over the rest.
    """
    plan = leaves.withColumn("supply", F.col("tokens").cast("double") * epochs).withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        above, path = levels[:depth], levels[: depth + 1]
        nodes = plan.groupBy(*path).agg(F.sum("supply").alias("node_supply"), F.first("budget").alias("to_share"))
        nodes = nodes.withColumn("weight", _weight(F.col(level), weights.get(level, {}))).where("weight > 0")
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        order = siblings.orderBy(F.col("node_supply") / F.col("weight"), level)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        rate = (F.col("to_share") - F.coalesce(F.sum("node_supply").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
        nodes = nodes.withColumn("rate", rate).withColumn("rate", F.max("rate").over(siblings))
        nodes = nodes.select(*[F.col(c).alias(f"node_{c}") for c in path], F.least("node_supply", F.col("rate") * F.col("weight")).alias("share"))
        plan = plan.drop("budget").join(nodes, [F.col(c).eqNullSafe(F.col(f"node_{c}")) for c in path])
        plan = plan.withColumnRenamed("share", "budget").drop(*[f"node_{c}" for c in path])
    return plan.drop("supply")


def mix_sources(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    budget: float | None = None,
    budget_share: float = BUDGET_SHARE,
    epochs: int = EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Documents chosen for the mixture, once for each epoch that they are in, as ``row`` and ``epoch``.

    ``levels`` names the tree's levels from the top, each a function of the columns of ``documents``;
    ``weights`` holds a weight for values of a level, 1 if missing; a weight of 0 leaves the branch out.
    ``budget`` is a number of words, or else ``budget_share`` of all words. Null is a value of its own at
    every level. Texts without words cost nothing and come along whenever their place in the order does.
    Repeated rows share a place, so they are taken or left together. The words taken from a leaf never
    exceed its budget.
    """
    work = WorkTables(documents.sparkSession, "mixing")
    names = [f"level_{i}" for i in range(len(levels))]
    own = [c.alias(n) for n, c in zip(names, levels.values())]
    cost, mark = word_count(F.col("text")), F.xxhash64(F.lit(seed), "doc_id", "text")
    slim = work.save(documents.select(*own, mark.alias("mark"), cost.alias("tokens")), "costs")

    leaves = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    if budget is None:
        budget = budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    by_name = {n: weights.get(level, {}) for n, level in zip(names, levels)}
    plan = leaf_budgets(leaves, names, by_name, budget, epochs)
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    plan = plan.withColumn("passes", F.least(passes, F.lit(epochs))).withColumn("rest", F.col("budget") - F.col("passes") * F.col("tokens"))
    plan = work.save(plan.select(F.struct(*names).alias("leaf"), "passes", "rest"), "plan")

    # Where each leaf's last epoch ends: first the slice, from sums per slice, then the place within it.
    place = F.xxhash64("mark", "passes")
    slice_no = F.pmod(F.shiftright("place", 40), F.lit(SLICES))
    ordered = slim.select(F.struct(*names).alias("leaf"), "mark", "tokens").join(plan, "leaf").where("rest > 0")
    ordered = ordered.select("leaf", "rest", "tokens", place.alias("place")).withColumn("slice", slice_no)
    sums = ordered.groupBy("leaf", "slice").agg(F.sum("tokens").alias("slice_tokens"), F.first("rest").alias("rest"))
    up_to = F.sum("slice_tokens").over(Window.partitionBy("leaf").orderBy("slice"))
    cut = sums.withColumn("up_to", up_to).where("up_to > rest").groupBy("leaf").agg(F.min(F.struct("slice", (F.col("up_to") - F.col("slice_tokens")).alias("used"))).alias("cut"))
    cut = work.save(cut.select("leaf", F.col("cut.slice").alias("last_slice"), F.col("cut.used").alias("used")), "slices")
    within = ordered.join(cut, "leaf").where("slice = last_slice")
    running = F.col("used") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place"))
    ends = within.withColumn("running", running).where("running <= rest").groupBy("leaf").agg(F.max("place").alias("last_place"))
    plan = work.save(plan.join(cut, "leaf", "left").join(ends, "leaf", "left"), "cuts")

    # The plan has a row per leaf. Spark broadcasts it if it is small, so that no text is shuffled.
    rows = documents.select(packed(documents), F.struct(*own).alias("leaf"), mark.alias("mark")).join(plan, "leaf")
    rows = rows.withColumn("place", place).withColumn("slice", slice_no)
    in_last = (F.col("rest") > 0) & (
        F.col("last_slice").isNull() | (F.col("slice") < F.col("last_slice")) | ((F.col("slice") == F.col("last_slice")) & (F.col("place") <= F.col("last_place")))
    )
    taken = F.col("passes") + F.coalesce(in_last, F.lit(False)).cast("int")
    return rows.withColumn("taken", F.least(taken, F.lit(epochs))).where("taken > 0").select(ROW, F.explode(F.sequence(F.lit(1), F.col("taken"))).alias("epoch"))


def standard_levels() -> dict[str, Column]:
    return {"domain": text_domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a mixture with fixed weights per domain and equal ones per language and source."""
    documents = read_columns(spark, folder, "documents", ["doc_id", "text", "lang", "source", "n_chars"])
    chosen = mix_sources(documents, standard_levels(), {"domain": DOMAIN_WEIGHTS})
    text = F.col(f"{ROW}.text")
    return chosen.select(f"{ROW}.doc_id", text_domain(text).alias("domain"), f"{ROW}.lang", f"{ROW}.source", "epoch", word_count(text).alias("words"))
