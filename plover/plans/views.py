"""Article views: popularity, similarity, the co-occurrence graph, ranks, dense ids and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.times import utc_day
from plover.operators import cooccurrence as co
from plover.operators.aggregates import top_k, top_k_per_group, value_counts
from plover.operators.dictionaries import attach, dense_ids
from plover.operators.ranking import damped_rank, restart_rank
from plover.operators.sessions import sessionize
from plover.operators.sketches import approx_distinct_per_key, heavy_hitters
from plover.operators.validation import split_valid, views_reason
from plover.plans.storage import dataset_folder, write_table
from plover.sources.tables import read_table

VIEW_COLUMNS = ["user_key", "article_id", "viewed_at", "received_at"]
SIMILAR_SCORE_ABOVE = 0.5
SIMILAR_SUPPORT_ABOVE = 5


def _views(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "article_views")


def _interactions(spark: SparkSession, base: str) -> DataFrame:
    return co.interactions_of(_views(spark, base), "user_key", "article_id")


def most_viewed_article(spark: SparkSession, base: str):
    """The article with the most views (ties by smallest id): the default anchor of one-article queries."""
    counts = _views(spark, base).where(F.col("article_id").isNotNull()).groupBy("article_id").count()
    row = counts.orderBy(F.col("count").desc(), F.col("article_id").asc()).first()
    return None if row is None else row["article_id"]


def article_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Logged views per article (null article included), least popular first."""
    return value_counts(_views(spark, base), "article_id", "views")


def article_daily_views(spark: SparkSession, base: str) -> DataFrame:
    """Views and exact distinct viewers per article and UTC day of viewing."""
    v = _views(spark, base).where(F.col("article_id").isNotNull())
    return v.groupBy("article_id", utc_day("viewed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("user_key").alias("viewers")
    )


def section_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Views and distinct viewers per article section (null for unknown articles or sections)."""
    v = _views(spark, base).where(F.col("article_id").isNotNull())
    sections = read_table(spark, base, "articles").select("article_id", "section")
    tagged = attach(v, sections, "article_id", "article_id", ["section"])
    return tagged.groupBy("section").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("user_key").alias("viewers")
    )


def approx_distinct_viewers_per_article(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per article."""
    return approx_distinct_per_key(_views(spark, base), "article_id", "user_key", "viewers", rsd=0.01)


def approx_heavy_hitter_articles(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Articles with at least ``share`` of all views that name an article."""
    return heavy_hitters(_views(spark, base), "article_id", share, "views")


# --------------------------------------------------------------------------------------------
# Similarity and the co-occurrence graph


def article_binary_cosine_matrix(spark: SparkSession, base: str) -> DataFrame:
    return co.binary_cosine(_interactions(spark, base), a="article_a", b="article_b")


def article_binary_cosine(spark: SparkSession, base: str) -> DataFrame:
    """Write the article binary cosine matrix and return it."""
    path = f"{dataset_folder(spark, base)}/article_binary_cosine"
    write_table(article_binary_cosine_matrix(spark, base), path)
    return spark.read.parquet(path)


def similar_articles_topk(
    spark: SparkSession, base: str, k: int = 10, score_above: float = 0.0, support_above: int = 0
) -> DataFrame:
    """Every article's ``k`` best neighbours with the neighbour's headline."""
    ranked = co.neighbours_topk(
        article_binary_cosine_matrix(spark, base), "article_a", "article_b", k, "article_id", score_above, support_above
    )
    heads = read_table(spark, base, "articles").select("article_id", "headline")
    named = attach(ranked, heads, "other", "article_id", ["headline"])
    return named.select("article_id", "rank", "other", "headline", "score", "support")


def similar_article_ids(
    spark: SparkSession,
    base: str,
    article: int | None = None,
    score_above: float = SIMILAR_SCORE_ABOVE,
    support_above: int = SIMILAR_SUPPORT_ABOVE,
    k: int = 10,
) -> DataFrame:
    """Top ``k`` neighbours of ``article`` (default: the most viewed one) above strict thresholds."""
    if article is None:
        article = most_viewed_article(spark, base)
    cands = co.anchored_binary_cosine(_interactions(spark, base), article)
    return co.rank_similar(cands, score_above, support_above, k)


def _supports(spark: SparkSession, base: str, interactions: DataFrame | None = None) -> DataFrame:
    inter = interactions if interactions is not None else _interactions(spark, base)
    return co.cooccurrence_scores(inter).select("item_a", "item_b", "support")


def article_cooccurrence_edges(spark: SparkSession, base: str) -> DataFrame:
    """Directed co-occurrence edges weighted by support, both directions."""
    return co.cooccurrence_edges(_supports(spark, base))


def article_out_weights(spark: SparkSession, base: str) -> DataFrame:
    """Total outgoing co-occurrence weight per article."""
    return co.out_weights(co.cooccurrence_edges(_supports(spark, base)))


def article_transition_probabilities(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """Row-normalised co-occurrence graph as float32; optionally the first ``limit`` edges."""
    edges, weights = co.cooccurrence_edges(_supports(spark, base)), co.out_weights_of_users(_interactions(spark, base))
    probs = co.transition_probabilities(edges, weights).select("src", "dst", "probability")
    return probs.orderBy("src", "dst").limit(limit) if limit else probs


def article_rank(spark: SparkSession, base: str) -> DataFrame:
    """Damped stationary rank of every article on the transition graph."""
    ranks = damped_rank(article_transition_probabilities(spark, base))
    return ranks.select(F.col("node").alias("article_id"), "rank")


def article_personalized_rank(
    spark: SparkSession, base: str, article: int | None = None, k: int = 20, restart: float = 0.15
) -> DataFrame:
    """The ``k`` articles most related to ``article`` by a random walk with restart."""
    if article is None:
        article = most_viewed_article(spark, base)
    scores = restart_rank(article_transition_probabilities(spark, base), article, restart=restart)
    others = scores.where(F.col("node") != F.lit(article)).select(F.col("node").alias("article_id"), F.col("rank").alias("score"))
    return top_k(others, [F.col("score").desc(), F.col("article_id").asc()], k).select("rank", "article_id", "score")


# --------------------------------------------------------------------------------------------
# Dense ids and sessions


def user_key_dense_ids_table(spark: SparkSession, base: str) -> DataFrame:
    return dense_ids(_views(spark, base), "user_key", "received_at", "user_idx", "first_seen")


def user_key_dense_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dense ids for user keys in first-seen order; the mapping table is written."""
    path = f"{dataset_folder(spark, base)}/user_key_dense_ids"
    write_table(user_key_dense_ids_table(spark, base), path)
    return spark.read.parquet(path)


def article_views_dense_encoded(spark: SparkSession, base: str) -> DataFrame:
    """The view log with user keys replaced by their dense ids (repeats kept)."""
    v = _views(spark, base).where(F.col("user_key").isNotNull() & F.col("article_id").isNotNull())
    ids = user_key_dense_ids_table(spark, base).select("user_key", "user_idx")
    return v.join(ids, "user_key").select("user_idx", "article_id", "viewed_at")


def article_view_sessions(spark: SparkSession, base: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Sessions of each exact user key, split at gaps over ``gap_seconds``."""
    v = _views(spark, base).where(F.col("user_key").isNotNull())
    return sessionize(v, "user_key", "viewed_at", "article_id", gap_seconds)


# --------------------------------------------------------------------------------------------
# Ingest and the graph job


def run_views_ingest(views: DataFrame, articles: DataFrame, out: str) -> tuple[str, str]:
    """Write distinct valid views partitioned by view date and the quarantine with reasons."""
    valid, quarantine = split_valid(views_reason(views, articles), VIEW_COLUMNS)
    write_table(valid.withColumn("view_date", utc_day("viewed_at")), f"{out}/valid", partition_by=["view_date"])
    write_table(quarantine, f"{out}/quarantine")
    return f"{out}/valid", f"{out}/quarantine"


def article_views_ingest_validated(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the view log and return the clean table."""
    valid_path, _ = run_views_ingest(
        _views(spark, base), read_table(spark, base, "articles"), f"{dataset_folder(spark, base)}/views_ingest"
    )
    return spark.read.parquet(valid_path).select(*VIEW_COLUMNS)


def run_article_graph_refresh(spark: SparkSession, input_base: str, out: str) -> str:
    """Whole job: ingest views, write edges, out-weights and transition probabilities.

    Each step reads the previous step's written table, so a rerun recomputes from stable inputs
    and writes the same tables again.
    """
    valid_path, _ = run_views_ingest(
        read_table(spark, input_base, "article_views"), read_table(spark, input_base, "articles"), f"{out}/ingest"
    )
    inter = co.interactions_of(spark.read.parquet(valid_path), "user_key", "article_id")
    edges = co.cooccurrence_edges(co.cooccurrence_scores(inter).select("item_a", "item_b", "support"))
    write_table(edges, f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    write_table(co.out_weights(edges), f"{out}/out_weights")
    write_table(co.transition_probabilities(edges), f"{out}/graph")
    return f"{out}/graph"


def article_graph_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Edges with weight and transition probability, from the refreshed graph."""
    path = run_article_graph_refresh(spark, base, f"{dataset_folder(spark, base)}/article_graph")
    return spark.read.parquet(path).select("src", "dst", "weight", "probability")


def trending_articles(views: DataFrame, k: int) -> DataFrame:
    """For every day, the ``k`` articles whose views rose most above a seventh of those in the week before.

    Views are counted by article and day first, so a window holds at most one row per day, however many
    views an article draws. Sevenfold rises are whole numbers, so ties are exact.
    """
    daily = views.groupBy("article_id", utc_day("viewed_at").alias("day")).agg(F.count(F.lit(1)).alias("views"))
    week_before = Window.partitionBy("article_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    sevenfold = 7 * F.col("views") - F.coalesce(F.sum("views").over(week_before), F.lit(0))
    rising = daily.withColumn("sevenfold", sevenfold).where("sevenfold > 0")
    first = top_k_per_group(rising, ["day"], [F.desc("sevenfold"), F.asc("article_id")], k)
    return first.select("day", "rank", "article_id", "views", (F.col("sevenfold") / 7).alias("rise"))


def run_trending_articles(spark: SparkSession, input_base: str, out: str, k: int = 10) -> str:
    """Whole job: ingest views, then write every day's rising articles to ``out/trending``.

    All days are worked out from the stored views, so late rows correct the lists of their own day and of the
    week after it, and a rerun over the same input writes the same table.
    """
    articles = read_table(spark, input_base, "articles")
    valid_path, _ = run_views_ingest(read_table(spark, input_base, "article_views"), articles, f"{out}/ingest")
    trending = attach(trending_articles(spark.read.parquet(valid_path), k), articles, "article_id", "article_id", ["headline"])
    write_table(trending.select("day", "rank", "article_id", "headline", "views", "rise"), f"{out}/trending")
    return f"{out}/trending"


def trending_articles_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Each day's ten articles that rose most above their week before, from the published table."""
    return spark.read.parquet(run_trending_articles(spark, base, f"{dataset_folder(spark, base)}/trending"))


# --------------------------------------------------------------------------------------------
# Reference SQL

TRENDING_ARTICLES_REFRESH_SQL = """
WITH v AS (SELECT DISTINCT v.user_key, v.article_id, v.viewed_at, v.received_at FROM article_views v
           WHERE v.user_key IS NOT NULL AND v.article_id IN (SELECT article_id FROM articles)),
d AS (SELECT article_id, CAST(viewed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS views FROM v GROUP BY 1, 2),
r AS (SELECT a.article_id, a.day, a.views, 7 * a.views - coalesce(sum(b.views), 0) AS sevenfold
      FROM d a LEFT JOIN d b ON a.article_id = b.article_id AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY sevenfold DESC, article_id) AS rank FROM r WHERE sevenfold > 0)
SELECT day, CAST(rank AS INTEGER) AS rank, article_id, headline, views, CAST(sevenfold AS DOUBLE) / 7 AS rise
FROM k JOIN articles USING (article_id) WHERE rank <= 10
"""

ARTICLE_POPULARITY_SQL = "SELECT article_id, count(*) AS views FROM article_views GROUP BY article_id"

ARTICLE_DAILY_VIEWS_SQL = """
SELECT article_id, CAST(viewed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS views,
       count(DISTINCT user_key) AS viewers
FROM article_views WHERE article_id IS NOT NULL GROUP BY 1, 2
"""

SECTION_POPULARITY_SQL = """
SELECT a.section, count(*) AS views, count(DISTINCT v.user_key) AS viewers
FROM article_views v LEFT JOIN articles a ON v.article_id = a.article_id
WHERE v.article_id IS NOT NULL GROUP BY 1
"""

_PAIRS_CTE = """
WITH c AS (SELECT user_key, article_id, count(*) AS c FROM article_views
           WHERE user_key IS NOT NULL AND article_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT article_id, sum(c) AS n FROM c GROUP BY 1),
s AS (SELECT x.article_id AS a, y.article_id AS b, sum(x.c * y.c) AS support
      FROM c x JOIN c y ON x.user_key = y.user_key AND x.article_id < y.article_id GROUP BY 1, 2)
"""

ARTICLE_BINARY_COSINE_SQL = _PAIRS_CTE + """
SELECT a AS article_a, b AS article_b, CAST(support AS DOUBLE) / (sqrt(na.n) * sqrt(nb.n)) AS score,
       CAST(support AS BIGINT) AS support
FROM s JOIN n na ON na.article_id = s.a JOIN n nb ON nb.article_id = s.b
"""

ARTICLE_COOCCURRENCE_EDGES_SQL = _PAIRS_CTE + """
SELECT a AS src, b AS dst, CAST(support AS BIGINT) AS weight FROM s
UNION ALL SELECT b, a, CAST(support AS BIGINT) FROM s
"""

ARTICLE_OUT_WEIGHTS_SQL = (
    "SELECT src, CAST(sum(weight) AS BIGINT) AS out_weight FROM (" + ARTICLE_COOCCURRENCE_EDGES_SQL + ") GROUP BY src"
)

ARTICLE_TRANSITION_PROBABILITIES_SQL = (
    "WITH e AS (" + ARTICLE_COOCCURRENCE_EDGES_SQL + "), o AS (SELECT src, sum(weight) AS w FROM e GROUP BY src) "
    "SELECT e.src, e.dst, CAST(CAST(e.weight AS FLOAT) / CAST(o.w AS FLOAT) AS FLOAT) AS probability "
    "FROM e JOIN o ON e.src = o.src"
)

USER_KEY_DENSE_IDS_SQL = """
SELECT user_key, CAST(row_number() OVER (ORDER BY first_seen, user_key) - 1 AS BIGINT) AS user_idx, first_seen
FROM (SELECT user_key, min(received_at) AS first_seen FROM article_views WHERE user_key IS NOT NULL GROUP BY 1)
"""

ARTICLE_VIEWS_DENSE_ENCODED_SQL = (
    "WITH d AS (" + USER_KEY_DENSE_IDS_SQL + ") SELECT d.user_idx, v.article_id, v.viewed_at "
    "FROM article_views v JOIN d ON v.user_key = d.user_key WHERE v.article_id IS NOT NULL"
)

ARTICLE_VIEW_SESSIONS_SQL = """
WITH o AS (SELECT user_key, article_id, viewed_at,
                  CASE WHEN lag(viewed_at) OVER w IS NULL OR viewed_at - lag(viewed_at) OVER w > INTERVAL 30 MINUTE
                       THEN 1 ELSE 0 END AS new_s
           FROM article_views WHERE user_key IS NOT NULL WINDOW w AS (PARTITION BY user_key ORDER BY viewed_at)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY user_key ORDER BY viewed_at ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_key, min(viewed_at) AS session_start, max(viewed_at) AS session_end, count(*) AS views,
       count(DISTINCT article_id) AS articles
FROM s GROUP BY user_key, sid
"""

ARTICLE_VIEWS_INGEST_VALIDATED_SQL = """
SELECT DISTINCT v.user_key, v.article_id, v.viewed_at, v.received_at FROM article_views v
WHERE v.user_key IS NOT NULL AND v.article_id IN (SELECT article_id FROM articles)
"""

ARTICLE_GRAPH_REFRESH_SQL = """
WITH d AS (SELECT DISTINCT v.user_key, v.article_id, v.viewed_at, v.received_at FROM article_views v
           WHERE v.user_key IS NOT NULL AND v.article_id IN (SELECT article_id FROM articles)),
c AS (SELECT user_key, article_id, count(*) AS c FROM d GROUP BY 1, 2),
s AS (SELECT x.article_id AS a, y.article_id AS b, sum(x.c * y.c) AS support
      FROM c x JOIN c y ON x.user_key = y.user_key AND x.article_id < y.article_id GROUP BY 1, 2),
e AS (SELECT a AS src, b AS dst, CAST(support AS BIGINT) AS weight FROM s
      UNION ALL SELECT b, a, CAST(support AS BIGINT) FROM s),
o AS (SELECT src, sum(weight) AS w FROM e GROUP BY src)
SELECT e.src, e.dst, e.weight, CAST(CAST(e.weight AS FLOAT) / CAST(o.w AS FLOAT) AS FLOAT) AS probability
FROM e JOIN o ON e.src = o.src
"""

_MOST_VIEWED = "(SELECT article_id FROM article_views WHERE article_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, article_id LIMIT 1)"

SIMILAR_ARTICLE_IDS_SQL = (
    "WITH m AS ("
    + ARTICLE_BINARY_COSINE_SQL
    + f"""), x AS {_MOST_VIEWED}
SELECT CAST(row_number() OVER (ORDER BY score DESC, support DESC, other) AS INTEGER) AS rank, other, score, support
FROM (SELECT CASE WHEN article_a = (SELECT article_id FROM x) THEN article_b ELSE article_a END AS other, score, support
      FROM m WHERE (article_a = (SELECT article_id FROM x) OR article_b = (SELECT article_id FROM x))
        AND score > 0.5 AND support > 5)
ORDER BY rank LIMIT 10
"""
)

SIMILAR_ARTICLES_TOPK_SQL = (
    "WITH m AS ("
    + ARTICLE_BINARY_COSINE_SQL
    + """),
d AS (SELECT article_a AS article_id, article_b AS other, score, support FROM m WHERE score > 0 AND support > 0
      UNION ALL SELECT article_b, article_a, score, support FROM m WHERE score > 0 AND support > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, support DESC, other) AS rank FROM d)
SELECT r.article_id, CAST(r.rank AS INTEGER) AS rank, r.other, a.headline, r.score, r.support
FROM r LEFT JOIN articles a ON a.article_id = r.other WHERE r.rank <= 10
"""
)

STREAMING_ARTICLE_VIEWS_DEDUP_SQL = "SELECT DISTINCT * FROM article_views"

STREAMING_HOURLY_ARTICLE_VIEWS_SQL = """
SELECT article_id, date_trunc('hour', viewed_at) AS hour_start, count(*) AS views
FROM article_views WHERE article_id IS NOT NULL GROUP BY 1, 2
"""
