"""Item-to-item co-occurrence: pair supports, cosine similarities and co-occurrence graphs.

Definitions over (user, item) interaction rows, duplicates kept:

* ``c(u, i)``  - rows of user ``u`` for item ``i``;
* ``n(i)``     - sum over users of ``c(u, i)`` (users with a single item count too);
* ``support(a, b)`` - sum over users of ``c(u, a) * c(u, b)``, over pairs ``a < b``.

The quadratic step pairs each user's items. It is done on per-(user, item) pre-aggregates, and each
user is cut into blocks of at most ``block`` items, so that no task pairs more than ``block x block``
items of a user who holds a third of all rows.

Sums over pairs never move single pairs (:func:`pair_sums`): each item of a user is sent once, with the
list of the user's items that come after it, and the lists are taken apart where they are summed. Items
are in order of popularity, rare ones first, so a viral item has short lists and its pairs are summed with
the many items it meets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.numeric import cosine, cosine_or_zero, float32_ratio
from plover.operators.aggregates import top_k, top_k_per_group
from plover.operators.recommend import ITEMS_PER_BLOCK, best_unseen_items
from plover.session import ensure_checkpoint_dir

# Items per block of one user's item list in the pair self-join.
DEFAULT_BLOCK = 2048
# Pairs that one task sums up, on average. The number of tasks follows from the data, so that no task grows with it.
PAIRS_PER_TASK = 4_000_000


def interactions_of(df: DataFrame, user: str, item: str, *extra: str) -> DataFrame:
    """``(user, item, *extra)`` rows with a non-null user and item."""
    return df.where(F.col(user).isNotNull() & F.col(item).isNotNull()).select(
        F.col(user).alias("user"), F.col(item).alias("item"), *extra
    )


def user_item_counts(interactions: DataFrame) -> DataFrame:
    """``c(u, i)`` per (user, item) from ``(user, item)`` rows."""
    return interactions.groupBy("user", "item").agg(F.count(F.lit(1)).alias("c"))


def item_totals(counts: DataFrame) -> DataFrame:
    """``n(i)`` per item from ``c(u, i)`` rows."""
    return counts.groupBy("item").agg(F.sum("c").alias("n"))


def block_pairs(
    left: DataFrame, right: DataFrame, payload: Sequence[str], block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Pairs ``item_a < item_b`` of one user's ``left`` items with the same user's ``right`` items.

    Both inputs have one row per (user, item) and the ``payload`` columns; the result has columns
    ``user``, ``item_a`` (from ``left``), ``item_b`` (from ``right``) and the payload suffixed
    ``_a`` and ``_b``. A user with ``dl`` left and ``dr`` right items is cut into
    ``ceil(dl / block)`` x ``ceil(dr / block)`` blocks, each its own join key, so no task pairs
    more than ``block x block`` items; users below ``block`` items are not replicated.
    """
    dl = left.groupBy("user").agg(F.count(F.lit(1)).alias("_dl"))
    dr = right.groupBy("user").agg(F.count(F.lit(1)).alias("_dr"))
    salts = dl.join(dr, "user").select(
        "user",
        F.greatest(F.lit(1), F.ceil(F.col("_dl") / F.lit(block))).cast("int").alias("_sl"),
        F.greatest(F.lit(1), F.ceil(F.col("_dr") / F.lit(block))).cast("int").alias("_sr"),
    )
    lrows = left.join(salts, "user").select(
        "user",
        F.pmod(F.xxhash64("item"), F.col("_sl")).cast("int").alias("_la"),
        F.explode(F.sequence(F.lit(0), F.col("_sr") - 1)).alias("_rb"),
        F.col("item").alias("item_a"),
        *[F.col(p).alias(f"{p}_a") for p in payload],
    )
    rrows = right.join(salts, "user").select(
        "user",
        F.explode(F.sequence(F.lit(0), F.col("_sl") - 1)).alias("_la"),
        F.pmod(F.xxhash64("item"), F.col("_sr")).cast("int").alias("_rb"),
        F.col("item").alias("item_b"),
        *[F.col(p).alias(f"{p}_b") for p in payload],
    )
    # Many rows share a join key, so a hash table on either side would hold long chains; the
    # sort-merge join streams them instead, and it never tries to broadcast a growing side.
    joined = lrows.hint("merge").join(rrows, ["user", "_la", "_rb"]).where(F.col("item_a") < F.col("item_b"))
    return joined.drop("_la", "_rb")


def block_self_pairs(per_user_item: DataFrame, payload: Sequence[str], block: int = DEFAULT_BLOCK) -> DataFrame:
    """All pairs ``item_a < item_b`` of each user's items (see :func:`block_pairs`)."""
    return block_pairs(per_user_item, per_user_item, payload, block)


def pair_sums(per_user_item: DataFrame, payload: Sequence[str], sums: dict[str, Column], block: int = DEFAULT_BLOCK) -> DataFrame:
    """``item_x, item_y`` and ``sums`` over the users who have both items; each pair comes once, in either order.

    ``per_user_item`` has one row per (user, item) with the ``payload`` columns; ``sums`` are aggregates of these,
    suffixed ``_x`` and ``_y``.
    """
    spark = per_user_item.sparkSession
    sizes = per_user_item.groupBy("user").agg(F.count(F.lit(1)).cast("double").alias("d"))
    pairs = sizes.agg(F.sum(F.col("d") * (F.col("d") - 1) / 2)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, int(pairs // PAIRS_PER_TASK) + 1)

    popularity = per_user_item.groupBy("item").agg(F.count(F.lit(1)).alias("_users"))
    by_user = Window.partitionBy("user")
    place = F.row_number().over(by_user.orderBy("_users", "item")) - 1
    placed = per_user_item.join(popularity, "item").select("user", "item", *payload, place.alias("_place"))
    values = ["item", *payload]
    blocks = (
        placed.groupBy("user", F.floor(F.col("_place") / block).cast("int").alias("_block"))
        .agg(F.sort_array(F.collect_list(F.struct("_place", *values))).alias("_rows"))
        .select("user", "_block", F.max("_block").over(by_user).alias("_last"), *[F.col(f"_rows.{v}").alias(v) for v in values])
    )
    # Every block of a user meets itself and the later ones, each time under a key of its own.
    keys = ["user", "_one", "_other"]
    one = blocks.select("user", F.col("_block").alias("_one"), F.explode(F.sequence("_block", "_last")).alias("_other"), *[F.col(v).alias(f"{v}_x") for v in values])
    other = blocks.select("user", F.explode(F.sequence(F.lit(0), "_block")).alias("_one"), F.col("_block").alias("_other"), *[F.col(v).alias(f"{v}_y") for v in values])
    met = one.repartition(tasks, *keys).hint("merge").join(other.repartition(tasks, *keys), keys)

    first_after = F.when(F.col("_one") == F.col("_other"), F.col("_at") + 2).otherwise(1)
    lists = met.select("*", F.posexplode("item_x").alias("_at", "_item")).select(
        F.col("_item").alias("item_x"),
        *[F.get(f"{v}_x", F.col("_at")).alias(f"{v}_x") for v in payload],
        *[F.slice(f"{v}_y", first_after, F.lit(block)).alias(f"{v}_y") for v in values],
    )
    # Partitioned by the first item, all lists that hold a pair are in one task.
    listed = lists.where(F.size("item_y") > 0).repartition(tasks, "item_x")
    single = listed.select("*", F.posexplode("item_y").alias("_at", "_item")).select(
        "item_x", F.col("_item").alias("item_y"), *[f"{v}_x" for v in payload], *[F.get(f"{v}_y", F.col("_at")).alias(f"{v}_y") for v in payload]
    )
    return single.groupBy("item_x", "item_y").agg(*[total.alias(name) for name, total in sums.items()])


def _in_order(of_x: str, of_y: str) -> tuple[Column, Column]:
    """What belongs to the smaller and to the greater item of a pair from :func:`pair_sums`."""
    x_first = F.col("item_x") < F.col("item_y")
    return F.when(x_first, F.col(of_x)).otherwise(F.col(of_y)), F.when(x_first, F.col(of_y)).otherwise(F.col(of_x))


def item_columns() -> list[Column]:
    """The items of a pair from :func:`pair_sums`, the smaller one first."""
    return [F.least("item_x", "item_y").alias("item_a"), F.greatest("item_x", "item_y").alias("item_b")]


def pair_supports(interactions: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``item_a, item_b, support, n_a, n_b`` for every pair ``a < b`` with a common user.

    ``n(i)`` rides along with each (user, item) row, so the very large pair table is never joined
    again to look item totals up.
    """
    counts = user_item_counts(interactions)
    with_totals = counts.join(item_totals(counts), "item")
    sums = {"support": F.sum(F.col("c_x") * F.col("c_y")), "n_x": F.max("n_x"), "n_y": F.max("n_y")}
    n_a, n_b = _in_order("n_x", "n_y")
    return pair_sums(with_totals, ["c", "n"], sums, block).select(*item_columns(), "support", n_a.alias("n_a"), n_b.alias("n_b"))


def binary_cosine(interactions: DataFrame, block: int = DEFAULT_BLOCK, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """``support / (sqrt(n(a)) * sqrt(n(b)))`` for every pair; duplicates can lift it above 1."""
    sup = pair_supports(interactions, block)
    return sup.select(
        F.col("item_a").alias(a),
        F.col("item_b").alias(b),
        cosine(F.col("support"), F.col("n_a"), F.col("n_b")).alias("score"),
        F.col("support").cast("bigint").alias("support"),
    )


def cooccurrence_scores(interactions: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Raw co-occurrence score (support as double) for every pair ``a < b``."""
    sup = pair_sums(user_item_counts(interactions), ["c"], {"support": F.sum(F.col("c_x") * F.col("c_y"))}, block)
    return sup.select(*item_columns(), F.col("support").cast("double").alias("score"), F.col("support").cast("bigint"))


def corated_cosine(interactions: DataFrame, weight: str | None = None, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Cosine over co-rating users: ``sum(xy) / (sqrt(sum(x^2)) * sqrt(sum(y^2)))``.

    Every pair of one user's rows with items ``a < b`` is one occurrence with ``x`` the weight of
    the ``a`` row and ``y`` that of the ``b`` row (1.0 when ``weight`` is None). The sums factor
    per (user, item): with ``k`` rows, ``s = sum(w)`` and ``q = sum(w^2)`` on each side,
    ``sum(xy) = s_a * s_b``, ``sum(x^2) = q_a * k_b``, ``sum(y^2) = k_a * q_b`` and the occurrence
    count is ``k_a * k_b``. A zero denominator gives 0.0.
    """
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    rows = interactions if weight is None else interactions.where(F.col(weight).isNotNull())
    per = rows.groupBy("user", "item").agg(
        F.count(F.lit(1)).alias("k"), F.sum(w).alias("s"), F.sum(w * w).alias("q")
    )
    sums = {
        "xy": F.sum(F.col("s_x") * F.col("s_y")),
        "xx": F.sum(F.col("q_x") * F.col("k_y")),
        "yy": F.sum(F.col("k_x") * F.col("q_y")),
        "support": F.sum(F.col("k_x") * F.col("k_y")),
    }
    squares = _in_order("xx", "yy")
    return pair_sums(per, ["k", "s", "q"], sums, block).select(
        *item_columns(), cosine_or_zero(F.col("xy"), *squares).alias("score"), F.col("support").cast("bigint")
    )


# --------------------------------------------------------------------------------------------
# One-item queries: only rows of the anchor's users are looked at, so the cost is linear in the input.

# Most users of one item that are sent to every task; with more, rows and users are shuffled instead.
ANCHOR_BROADCAST_MAX_USERS = 2_000_000


def _with_anchor(rows: DataFrame, anchor, sums: dict[str, Column], max_users: int) -> DataFrame:
    """``rows`` of the anchor's users for other items, with ``sums`` over the user's rows for the anchor.

    The users are counted first. As long as there are at most ``max_users``, they go to where the rows are
    read, and no row is shuffled.
    """
    users = rows.where(F.col("item") == F.lit(anchor)).groupBy(F.col("user").alias("_user")).agg(*[c.alias(n) for n, c in sums.items()])
    if users.count() <= max_users:
        users = F.broadcast(users)
    return rows.where(F.col("item") != F.lit(anchor)).join(users, F.col("user") == F.col("_user"))


def anchored_binary_cosine(interactions: DataFrame, anchor, max_users: int = ANCHOR_BROADCAST_MAX_USERS) -> DataFrame:
    """Rows of :func:`binary_cosine` that contain ``anchor``, as ``other, score, support``.

    ``support`` adds up, over the rows of the anchor's users, how many rows the user has for the anchor.
    ``n(i)`` comes from the whole input.
    """
    shared = _with_anchor(interactions.select("user", "item"), anchor, {"c_x": F.count(F.lit(1))}, max_users)
    supports = shared.groupBy("item").agg(F.sum("c_x").alias("support"))
    totals = interactions.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    n_x = interactions.where(F.col("item") == F.lit(anchor)).count()
    return supports.join(totals, "item").select(
        F.col("item").alias("other"),
        cosine(F.col("support"), F.lit(n_x), F.col("n")).alias("score"),
        F.col("support").cast("bigint"),
    )


def anchored_corated_cosine(interactions: DataFrame, anchor, weight: str, max_users: int = ANCHOR_BROADCAST_MAX_USERS) -> DataFrame:
    """Rows of :func:`corated_cosine` (weighted) that contain ``anchor``, as ``other, score, support``."""
    rows = interactions.where(F.col(weight).isNotNull()).select("user", "item", F.col(weight).cast("double").alias("w"))
    sums = {"k_x": F.count(F.lit(1)), "s_x": F.sum("w"), "q_x": F.sum(F.col("w") * F.col("w"))}
    agg = _with_anchor(rows, anchor, sums, max_users).groupBy(F.col("item").alias("other")).agg(
        F.sum(F.col("w") * F.col("s_x")).alias("xy"),
        F.sum("q_x").alias("xx"),
        F.sum(F.col("k_x") * F.col("w") * F.col("w")).alias("yy"),
        F.sum("k_x").alias("support"),
    )
    return agg.select(
        "other", cosine_or_zero(F.col("xy"), F.col("xx"), F.col("yy")).alias("score"), F.col("support").cast("bigint")
    )


def rank_similar(candidates: DataFrame, score_above: float, support_above: int, k: int) -> DataFrame:
    """Strict thresholds on unrounded values, then the first ``k`` by score, support, other."""
    kept = candidates.where((F.col("score") > F.lit(score_above)) & (F.col("support") > F.lit(support_above)))
    order = [F.col("score").desc(), F.col("support").desc(), F.col("other").asc()]
    return top_k(kept, order, k).select("rank", "other", "score", "support")


# --------------------------------------------------------------------------------------------
# Matrix-wide neighbour lists and graphs


def both_directions(matrix: DataFrame, a: str, b: str, value_cols: Sequence[str], src: str, dst: str) -> DataFrame:
    """Each pair row as two directed rows ``src -> dst`` and ``dst -> src``, computing ``matrix`` only once."""
    twice = matrix.select(a, b, *value_cols, F.explode(F.array(F.lit(False), F.lit(True))).alias("_back"))
    return twice.select(
        F.when(F.col("_back"), F.col(b)).otherwise(F.col(a)).alias(src), F.when(F.col("_back"), F.col(a)).otherwise(F.col(b)).alias(dst), *value_cols
    )


def neighbours_topk(
    matrix: DataFrame,
    a: str,
    b: str,
    k: int,
    key: str,
    score_above: float = 0.0,
    support_above: int = 0,
) -> DataFrame:
    """For every item, its first ``k`` neighbours by score desc, support desc, other asc."""
    kept = matrix.where((F.col("score") > F.lit(score_above)) & (F.col("support") > F.lit(support_above)))
    directed = both_directions(kept, a, b, ["score", "support"], key, "other")
    order = [F.col("score").desc(), F.col("support").desc(), F.col("other").asc()]
    return top_k_per_group(directed, [key], order, k).select(key, "rank", "other", "score", "support")


def cooccurrence_edges(supports: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` weighted by support, both directions, no self-loops."""
    return both_directions(
        supports.select("item_a", "item_b", F.col("support").cast("bigint").alias("weight")),
        "item_a",
        "item_b",
        ["weight"],
        "src",
        "dst",
    )


def out_weights(edges: DataFrame) -> DataFrame:
    """Total outgoing weight per source vertex."""
    return edges.groupBy("src").agg(F.sum("weight").cast("bigint").alias("out_weight"))


def out_weights_of_users(interactions: DataFrame) -> DataFrame:
    """:func:`out_weights` of the co-occurrence edges of ``interactions``, without forming a pair.

    A user adds ``c(u, a)`` times the rows that the user has for other items.
    """
    counts = user_item_counts(interactions)
    others = counts.groupBy("user").agg(F.sum("c").alias("all")).join(counts, "user").withColumn("w", F.col("c") * (F.col("all") - F.col("c")))
    return others.groupBy(F.col("item").alias("src")).agg(F.sum("w").cast("bigint").alias("out_weight")).where("out_weight > 0")


def transition_probabilities(edges: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """``float32(weight) / float32(out_weight(src))`` per edge, as float32.

    ``weights`` are the out-weights of ``edges``. Without them ``edges`` is read twice, so it should be stored.

    The out-weights have one row per vertex; joining them (broadcast at runtime when small) keeps
    a vertex with many edges from landing in a single window partition.
    """
    joined = edges.join(out_weights(edges) if weights is None else weights, "src")
    return joined.select("src", "dst", "weight", float32_ratio(F.col("weight"), F.col("out_weight")).alias("probability"))


def association_rules(baskets: DataFrame, least_percent: int = 5) -> DataFrame:
    """``item_a, item_b, item_c, users, confidence, lift``: users with the first two items mostly have the third.

    ``baskets`` has distinct (user, item) rows. A rule needs all three items in ``least_percent`` of the baskets
    and in more than half of those that hold ``item_a`` and ``item_b``. Items and pairs that are too rare go
    before larger sets are formed. What is left of a basket is small: no more than ``100 / least_percent`` times
    the mean basket's items are common enough.
    """
    ensure_checkpoint_dir(baskets.sparkSession)
    everyone = baskets.select("user").distinct().count()

    def common(sets: DataFrame, *items: str) -> DataFrame:
        return sets.groupBy(*items).agg(F.count(F.lit(1)).alias("n")).where(100 * F.col("n") >= least_percent * everyone)

    items = common(baskets, "item").checkpoint(eager=True)
    pairs = block_self_pairs(baskets.join(items.select("item"), "item"), [])
    pair_counts = common(pairs, "item_a", "item_b").checkpoint(eager=True)
    pairs = pairs.join(pair_counts.drop("n"), ["item_a", "item_b"])
    further = pairs.select("user", F.col("item_a").alias("item_b"), F.col("item_b").alias("item_c"))
    triples = common(pairs.join(further, ["user", "item_b"]), "item_a", "item_b", "item_c").withColumnRenamed("n", "users")
    a, b, c = (F.col(x) for x in ("item_a", "item_b", "item_c"))
    # Each of the three items can be what the other two lead to.
    sides = F.explode(F.array(*[F.struct(x.alias("item_a"), y.alias("item_b"), z.alias("item_c")) for x, y, z in ((a, b, c), (a, c, b), (b, c, a))]))
    rules = triples.select("users", sides.alias("rule")).select("rule.*", "users").join(pair_counts, ["item_a", "item_b"])
    rules = rules.where(2 * F.col("users") > F.col("n")).withColumn("confidence", F.col("users") / F.col("n")).drop("n")
    return rules.join(items.withColumnRenamed("item", "item_c"), "item_c").select(
        "item_a", "item_b", "item_c", "users", "confidence", (F.col("confidence") * everyone / F.col("n")).alias("lift")
    )


def recommend_for_users(
    interactions: DataFrame,
    matrix: DataFrame,
    k: int,
    broadcast_max_rows: int = ITEMS_PER_BLOCK,
    digits: int | None = None,
) -> DataFrame:
    """For each user, the ``k`` items outside the user's items with the greatest summed similarity.

    ``score(u, j)`` sums, over the distinct items ``i`` of ``u``, the score of pair ``(i, j)``. Every part of the
    matrix meets the items of all users, up to ``broadcast_max_rows`` of them; with more, users are cut into
    blocks (see :func:`best_unseen_items`). ``matrix`` is read twice, so it should be a stored table.

    With ``digits``, scores that agree to so many decimals are ties, whatever order they were summed in.
    """
    owned = interactions.select("user", "item").distinct().withColumn("leads", F.lit(True))
    links = both_directions(matrix, "item_a", "item_b", ["score"], "src", "dst")
    return best_unseen_items(owned, links, k, digits, broadcast_max_rows)
