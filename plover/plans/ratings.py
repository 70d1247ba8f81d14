"""Ratings and the title catalog: popularity, titles, item similarity and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.times import utc_day
from plover.operators import cooccurrence as co
from plover.operators.aggregates import lookup_count, value_counts
from plover.operators.dictionaries import attach, latest_by_key
from plover.operators.graph import connected_components
from plover.operators.sketches import approx_percentiles
from plover.operators.validation import valid_rating_rows
from plover.plans.storage import dataset_folder, publish, read_published, write_table
from plover.sources.tables import read_table

# Parameters of the one-item similarity queries.
SIMILAR_ITEM = 191
SIMILAR_SCORE_ABOVE = 0.5
SIMILAR_SUPPORT_ABOVE = 5
CORATED_ITEM = 50
CORATED_SCORE_ABOVE = 0.9
CORATED_SUPPORT_ABOVE = 10


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ratings")


def _interactions(spark: SparkSession, base: str, *extra: str) -> DataFrame:
    return co.interactions_of(_ratings(spark, base), "user_id", "item_id", *extra)


def current_titles(titles: DataFrame) -> DataFrame:
    """One row per item id from its catalog line with the greatest ``line_no``."""
    return latest_by_key(titles, "item_id", "line_no", ["title", "released", "genres"])


def title_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Current title, release text and genres per item id."""
    return current_titles(read_table(spark, base, "titles"))


def _title_names(spark: SparkSession, base: str) -> DataFrame:
    return current_titles(read_table(spark, base, "titles")).select("item_id", "title")


def rating_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per stored rating value (null and out-of-range values included), least frequent first."""
    return value_counts(_ratings(spark, base), "rating")


def item_popularity_named(spark: SparkSession, base: str) -> DataFrame:
    """Rows per rated item with its current title, least popular first.

    The count is taken first and the titles are attached to the (much smaller) counts.
    """
    counts = _ratings(spark, base).where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    named = attach(counts, _title_names(spark, base), "item_id", "item_id", ["title"])
    return named.select("item_id", "title", "n").orderBy("n", "item_id")


def item_count_lookup(spark: SparkSession, base: str, item: int = 645) -> DataFrame:
    """Exactly one row: ``item`` and its number of ratings rows."""
    return lookup_count(_ratings(spark, base), "item_id", item, "item_id")


def rating_mean_by_item(spark: SparkSession, base: str) -> DataFrame:
    """Count and mean of the valid ratings (1..5) per item."""
    valid = valid_rating_rows(_ratings(spark, base))
    return valid.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), (F.sum("rating") / F.count(F.lit(1))).cast("double").alias("mean_rating")
    )


def user_activity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct non-null items per user."""
    return _ratings(spark, base).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("item_id").alias("n_items")
    )


def items_never_rated(spark: SparkSession, base: str) -> DataFrame:
    """Catalog items without any valid rating, with their current titles."""
    rated = valid_rating_rows(_ratings(spark, base)).select("item_id").distinct()
    return _title_names(spark, base).join(rated, "item_id", "left_anti")


def shared_titles(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty current titles held by two or more item ids."""
    names = _title_names(spark, base).where(F.col("title").isNotNull() & (F.col("title") != ""))
    grouped = names.groupBy("title").agg(F.count(F.lit(1)).alias("items"), F.min("item_id").alias("min_item"))
    return grouped.where(F.col("items") >= 2)


def approx_user_activity_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate percentiles of the rows per user."""
    per_user = _ratings(spark, base).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return approx_percentiles(per_user, "n_rows", [0.5, 0.9, 0.99, 0.999], "bigint")


def item_rolling_7day_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per item and day with valid ratings: that day's count and the count of the 7 days to it.

    Daily counts are taken first; the 7-day sum is then a range window over at most one row per
    item and day, so the window input is tiny compared with the ratings.
    """
    valid = valid_rating_rows(_ratings(spark, base))
    daily = valid.groupBy("item_id", utc_day("rated_at").alias("day")).agg(F.count(F.lit(1)).alias("n_day"))
    w = Window.partitionBy("item_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("item_id", "day", "n_day", F.sum("n_day").over(w).cast("bigint").alias("n_7d"))


def item_genre_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Valid ratings, distinct raters, rated items and mean rating per genre of the current titles.

    Ratings are reduced to (item, user) first, so the join with the (catalog-sized) item-genre
    table touches one row per rater and item, and each genre's distinct raters come from
    (genre, user) pairs that Spark de-duplicates map-side.
    """
    valid = valid_rating_rows(_ratings(spark, base))
    per_rater = valid.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    genres = current_titles(read_table(spark, base, "titles")).select(
        "item_id", F.explode(F.array_distinct("genres")).alias("genre")
    )
    tagged = per_rater.join(genres, "item_id")
    return tagged.groupBy("genre").agg(
        F.sum("n").alias("ratings"),
        F.countDistinct("user_id").alias("raters"),
        F.countDistinct("item_id").alias("items"),
        (F.sum("s") / F.sum("n")).cast("double").alias("mean_rating"),
    )


# --------------------------------------------------------------------------------------------
# Similarity


def item_binary_cosine_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Binary cosine of every item pair with a common user (lazy, not written)."""
    return co.binary_cosine(_interactions(spark, base))


def item_binary_cosine(spark: SparkSession, base: str) -> DataFrame:
    """Write the binary cosine matrix to the dataset's output folder and return it."""
    path = f"{dataset_folder(spark, base)}/item_binary_cosine"
    write_table(item_binary_cosine_matrix(spark, base), path)
    return spark.read.parquet(path)


def item_association_rules(spark: SparkSession, base: str) -> DataFrame:
    """Third items that most users who rated two items have rated too, with titles."""
    rules = co.association_rules(_interactions(spark, base).select("user", "item").distinct())
    named = attach(rules, _title_names(spark, base), "item_c", "item_id", ["title"])
    return named.select("item_a", "item_b", "item_c", "title", "users", "confidence", "lift")


def item_series(
    spark: SparkSession, base: str, score_above: float = SIMILAR_SCORE_ABOVE, support_above: int = SIMILAR_SUPPORT_ABOVE
) -> DataFrame:
    """Items that largely the same users rate, grouped: chains of pairs above both thresholds."""
    matrix = item_binary_cosine_matrix(spark, base)
    close = matrix.where((F.col("score") > F.lit(score_above)) & (F.col("support") > F.lit(support_above)))
    # Few pairs are left of a matrix that is costly to compute, and the grouping reads them again and again.
    path = f"{dataset_folder(spark, base)}/item_series_pairs"
    write_table(close.select(F.col("item_a").alias("src"), F.col("item_b").alias("dst")), path)
    links = spark.read.parquet(path)
    members = links.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(members, links)
    titles = current_titles(read_table(spark, base, "titles")).select("item_id", "title")
    named = attach(groups, titles, "node", "item_id", ["title"])
    return named.select(F.col("node").alias("item_id"), F.col("component").alias("series"), "size", "title")


def similar_item_ids(
    spark: SparkSession,
    base: str,
    item: int = SIMILAR_ITEM,
    score_above: float = SIMILAR_SCORE_ABOVE,
    support_above: int = SIMILAR_SUPPORT_ABOVE,
    k: int = 10,
) -> DataFrame:
    """Top ``k`` neighbours of ``item`` by binary cosine above strict thresholds."""
    return co.rank_similar(co.anchored_binary_cosine(_interactions(spark, base), item), score_above, support_above, k)


def similar_items_for_item(
    spark: SparkSession,
    base: str,
    item: int = SIMILAR_ITEM,
    score_above: float = SIMILAR_SCORE_ABOVE,
    support_above: int = SIMILAR_SUPPORT_ABOVE,
    k: int = 10,
) -> DataFrame:
    """:func:`similar_item_ids` with the current title of each neighbour."""
    ranked = similar_item_ids(spark, base, item, score_above, support_above, k)
    named = attach(ranked, _title_names(spark, base), "other", "item_id", ["title"])
    return named.select("rank", "other", "title", "score", "support")


def corated_cosine_unit(spark: SparkSession, base: str) -> DataFrame:
    """Co-rater cosine with unit weights (every score is 1 up to rounding)."""
    return co.corated_cosine(_interactions(spark, base))


def corated_cosine_weighted(spark: SparkSession, base: str) -> DataFrame:
    """Co-rater cosine weighted by the stored rating value."""
    return co.corated_cosine(_interactions(spark, base, "rating"), weight="rating")


def similar_items_corated(
    spark: SparkSession,
    base: str,
    item: int = CORATED_ITEM,
    score_above: float = CORATED_SCORE_ABOVE,
    support_above: int = CORATED_SUPPORT_ABOVE,
    k: int = 10,
) -> DataFrame:
    """Top ``k`` neighbours of ``item`` on the rating-weighted co-rater cosine, with titles."""
    cands = co.anchored_corated_cosine(_interactions(spark, base, "rating"), item, "rating")
    ranked = co.rank_similar(cands, score_above, support_above, k)
    named = attach(ranked, _title_names(spark, base), "other", "item_id", ["title"])
    return named.select("rank", "other", "title", "score", "support")


def item_cooccurrence_scores(spark: SparkSession, base: str) -> DataFrame:
    """Support (as score) of every item pair with a common user."""
    return co.cooccurrence_scores(_interactions(spark, base))


def similar_items_all_topk(
    spark: SparkSession, base: str, k: int = 10, score_above: float = 0.0, support_above: int = 0
) -> DataFrame:
    """Every item's ``k`` best neighbours, published as a new table version in one step."""
    table = co.neighbours_topk(
        item_binary_cosine_matrix(spark, base), "item_a", "item_b", k, "item_id", score_above, support_above
    )
    path = f"{dataset_folder(spark, base)}/similar_items_all_topk"
    publish(table, path)
    return read_published(spark, path)


def user_recommendations_topk(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For each user, the ``k`` unrated items with the greatest summed similarity."""
    path = f"{dataset_folder(spark, base)}/user_recommendations_matrix"
    write_table(item_binary_cosine_matrix(spark, base), path)
    recs = co.recommend_for_users(_interactions(spark, base), spark.read.parquet(path), k)
    return recs.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("item_id"), "score")


# --------------------------------------------------------------------------------------------
# Reference SQL

RATING_VALUE_COUNTS_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"

TITLE_CTE = """
WITH cur AS (SELECT item_id, arg_max(struct_pack(title), line_no).title AS title FROM titles GROUP BY item_id)
"""

ITEM_POPULARITY_NAMED_SQL = TITLE_CTE + """
SELECT r.item_id, cur.title, r.n
FROM (SELECT item_id, count(*) AS n FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id) r
LEFT JOIN cur ON r.item_id = cur.item_id
"""

ITEM_COUNT_LOOKUP_SQL = "SELECT CAST(645 AS BIGINT) AS item_id, count(*) FILTER (WHERE item_id = 645) AS n FROM ratings"

RATING_MEAN_BY_ITEM_SQL = """
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM ratings WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY item_id
"""

USER_ACTIVITY_COUNTS_SQL = (
    "SELECT user_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_items FROM ratings GROUP BY user_id"
)

ITEMS_NEVER_RATED_SQL = TITLE_CTE + """
SELECT item_id, title FROM cur
WHERE item_id NOT IN (SELECT item_id FROM ratings WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5)
"""

TITLE_DICTIONARY_SQL = """
SELECT item_id, l.title, l.released, l.genres
FROM (SELECT item_id, arg_max(struct_pack(title, released, genres), line_no) AS l FROM titles GROUP BY item_id)
"""

SHARED_TITLES_SQL = TITLE_CTE + """
SELECT title, count(*) AS items, min(item_id) AS min_item FROM cur
WHERE title IS NOT NULL AND title <> '' GROUP BY title HAVING count(*) >= 2
"""

ITEM_ROLLING_7DAY_RATINGS_SQL = """
WITH d AS (SELECT item_id, CAST(rated_at AS DATE) AS day, count(*) AS n_day FROM ratings
           WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY 1, 2)
SELECT a.item_id, a.day, a.n_day, CAST(sum(b.n_day) AS BIGINT) AS n_7d
FROM d a JOIN d b ON a.item_id = b.item_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.item_id, a.day, a.n_day
"""

_PAIRS_CTE = """
WITH c AS (SELECT user_id, item_id, count(*) AS c FROM ratings
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT item_id, sum(c) AS n FROM c GROUP BY 1),
s AS (SELECT x.item_id AS item_a, y.item_id AS item_b, sum(x.c * y.c) AS support
      FROM c x JOIN c y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY 1, 2)
"""

ITEM_BINARY_COSINE_SQL = _PAIRS_CTE + """
SELECT item_a, item_b, CAST(support AS DOUBLE) / (sqrt(na.n) * sqrt(nb.n)) AS score, CAST(support AS BIGINT) AS support
FROM s JOIN n na ON na.item_id = s.item_a JOIN n nb ON nb.item_id = s.item_b
"""

ITEM_COOCCURRENCE_SCORES_SQL = _PAIRS_CTE + """
SELECT item_a, item_b, CAST(support AS DOUBLE) AS score, CAST(support AS BIGINT) AS support FROM s
"""

_CORATED = """
WITH r AS (SELECT user_id, item_id, {w} AS w FROM ratings
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL {cond}),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, sum(x.w * y.w) AS xy, sum(x.w * x.w) AS xx,
             sum(y.w * y.w) AS yy, count(*) AS support
      FROM r x JOIN r y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY 1, 2)
SELECT item_a, item_b,
       CASE WHEN sqrt(xx) * sqrt(yy) = 0 THEN 0.0 ELSE xy / (sqrt(xx) * sqrt(yy)) END AS score, support
FROM p
"""

CORATED_COSINE_UNIT_SQL = _CORATED.format(w="1.0::DOUBLE", cond="")
CORATED_COSINE_WEIGHTED_SQL = _CORATED.format(w="CAST(rating AS DOUBLE)", cond="AND rating IS NOT NULL")

SIMILAR_ITEM_IDS_SQL = "WITH m AS (" + ITEM_BINARY_COSINE_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY score DESC, support DESC, other) AS INTEGER) AS rank, other, score, support
FROM (SELECT CASE WHEN item_a = 191 THEN item_b ELSE item_a END AS other, score, support FROM m
      WHERE (item_a = 191 OR item_b = 191) AND score > 0.5 AND support > 5)
ORDER BY rank LIMIT 10
"""

SIMILAR_ITEMS_ALL_TOPK_SQL = (
    "SELECT item_id, CAST(rank AS INTEGER) AS rank, other, score, support FROM ("
    "SELECT item_id, other, score, support, row_number() OVER (PARTITION BY item_id "
    "ORDER BY score DESC, support DESC, other) AS rank FROM ("
    "SELECT item_a AS item_id, item_b AS other, score, support FROM m UNION ALL "
    "SELECT item_b, item_a, score, support FROM m)) WHERE rank <= 10"
)
SIMILAR_ITEMS_ALL_TOPK_SQL = "WITH m AS (" + ITEM_BINARY_COSINE_SQL + ") " + SIMILAR_ITEMS_ALL_TOPK_SQL

SIMILAR_ITEMS_FOR_ITEM_SQL = (
    TITLE_CTE
    + ", ids AS ("
    + SIMILAR_ITEM_IDS_SQL
    + ") SELECT ids.rank, ids.other, cur.title, ids.score, ids.support FROM ids LEFT JOIN cur ON cur.item_id = ids.other"
)

SIMILAR_ITEMS_CORATED_SQL = (
    TITLE_CTE
    + ", m AS ("
    + CORATED_COSINE_WEIGHTED_SQL
    + """), ids AS (
SELECT CAST(row_number() OVER (ORDER BY score DESC, support DESC, other) AS INTEGER) AS rank, other, score, support
FROM (SELECT CASE WHEN item_a = 50 THEN item_b ELSE item_a END AS other, score, support FROM m
      WHERE (item_a = 50 OR item_b = 50) AND score > 0.9 AND support > 10)
ORDER BY rank LIMIT 10)
SELECT ids.rank, ids.other, cur.title, ids.score, ids.support FROM ids LEFT JOIN cur ON cur.item_id = ids.other"""
)

USER_RECOMMENDATIONS_TOPK_SQL = (
    "WITH m AS ("
    + ITEM_BINARY_COSINE_SQL
    + """),
d AS (SELECT item_a AS i, item_b AS j, score FROM m UNION ALL SELECT item_b, item_a, score FROM m),
o AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
s AS (SELECT o.user_id, d.j AS item_id, sum(d.score) AS score FROM o JOIN d ON o.item_id = d.i GROUP BY 1, 2),
f AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.user_id = s.user_id AND o.item_id = s.item_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM f)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM r WHERE rank <= 10
"""
)

STREAMING_ITEM_POPULARITY_SQL = """
SELECT item_id, count(*) AS n FROM (SELECT DISTINCT * FROM ratings WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5)
GROUP BY item_id
"""

ITEM_GENRE_POPULARITY_SQL = """
WITH g AS (SELECT item_id, unnest(list_distinct(l.genres)) AS genre
           FROM (SELECT item_id, arg_max(struct_pack(genres), line_no) AS l FROM titles GROUP BY item_id)),
v AS (SELECT * FROM ratings WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT g.genre, count(*) AS ratings, count(DISTINCT v.user_id) AS raters, count(DISTINCT v.item_id) AS items,
       avg(v.rating) AS mean_rating
FROM v JOIN g ON v.item_id = g.item_id GROUP BY g.genre
"""

ITEM_ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT user_id AS u, item_id AS i FROM ratings WHERE item_id IS NOT NULL),
t AS (SELECT count(DISTINCT u) AS everyone FROM b),
n AS (SELECT i, count(*) AS n FROM b GROUP BY 1 HAVING 20 * count(*) >= (SELECT everyone FROM t)),
f AS (SELECT * FROM b WHERE i IN (SELECT i FROM n)),
p AS (SELECT x.i AS a, y.i AS b, count(*) AS n FROM f x JOIN f y ON x.u = y.u AND x.i < y.i GROUP BY 1, 2),
s AS (SELECT x.i AS a, y.i AS b, z.i AS c, count(*) AS users FROM f x JOIN f y ON x.u = y.u AND x.i < y.i
      JOIN f z ON x.u = z.u AND y.i < z.i GROUP BY 1, 2, 3 HAVING 20 * count(*) >= (SELECT everyone FROM t)),
r AS (SELECT a, b, c, users FROM s UNION ALL SELECT a, c, b, users FROM s UNION ALL SELECT b, c, a, users FROM s),
l AS (SELECT item_id, arg_max(coalesce(title, chr(0)), line_no) AS title FROM titles GROUP BY 1)
SELECT r.a AS item_a, r.b AS item_b, r.c AS item_c, nullif(l.title, chr(0)) AS title, r.users,
       r.users / p.n AS confidence, r.users / p.n * (SELECT everyone FROM t) / n.n AS lift
FROM r JOIN p ON r.a = p.a AND r.b = p.b JOIN n ON n.i = r.c LEFT JOIN l ON l.item_id = r.c WHERE 2 * r.users > p.n
"""

ITEM_SERIES_SQL = (
    "WITH RECURSIVE m AS ("
    + ITEM_BINARY_COSINE_SQL
    + """),
l AS (SELECT item_a AS a, item_b AS b FROM m WHERE score > 0.5 AND support > 5
      UNION SELECT item_b, item_a FROM m WHERE score > 0.5 AND support > 5),
w AS (SELECT DISTINCT a AS item, a AS reached FROM l UNION SELECT w.item, l.b FROM w JOIN l ON l.a = w.reached),
s AS (SELECT item AS item_id, min(reached) AS series, count(*) AS size FROM w GROUP BY 1),
cur AS (SELECT item_id, arg_max(struct_pack(title), line_no).title AS title FROM titles GROUP BY item_id)
SELECT s.item_id, s.series, s.size, cur.title FROM s LEFT JOIN cur USING (item_id)
"""
)
