"""Rating prediction with a learned latent-factor model.

The model is a biased matrix factorisation: a global mean, regularised item and user offsets,
and Spark ML's alternating least squares (ALS) fitted to what the offsets leave unexplained.
ALS trains on executors with blocked factor updates, so the ratings never meet on one machine.
Ids are mapped to dense 32-bit indices first, because ALS takes integer ids and the data's ids
are 64-bit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.dictionaries import dense_ids
from plover.operators.validation import valid_rating_rows
from plover.plans.storage import dataset_folder, write_table
from plover.session import ensure_checkpoint_dir
from plover.sources.tables import read_table

CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
ITEM_SHRINK = 10.0
USER_SHRINK = 10.0


def current_values(valid: DataFrame) -> DataFrame:
    """Per (user, item): the valid row with the greatest rated_at, then received_at."""
    best = F.max_by(F.struct("rating", "rated_at"), F.struct("rated_at", "received_at", "rating"))
    return valid.groupBy("user_id", "item_id").agg(best.alias("_b")).select(
        "user_id", "item_id", F.col("_b.rating").alias("rating"), F.col("_b.rated_at").alias("rated_at")
    )


def split_by_time(ratings: DataFrame, cutoff: dt.datetime = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: current values before ``cutoff``, and pairs whose current value is after it."""
    valid = valid_rating_rows(ratings)
    cut = F.lit(cutoff).cast("timestamp")
    train = current_values(valid.where(F.col("rated_at") < cut))
    test = current_values(valid).where(F.col("rated_at") >= cut)
    return train, test


def fit_biased_als(train: DataFrame, rank: int = 12, reg: float = 0.08, iterations: int = 15, seed: int = 7):
    """Fit offsets and ALS on ``train``; returns the pieces needed to predict."""
    ensure_checkpoint_dir(train.sparkSession)
    users = dense_ids(train, "user_id", "user_id", "u", "_f").select("user_id", F.col("u").cast("int").alias("u"))
    items = dense_ids(train, "item_id", "item_id", "i", "_f").select("item_id", F.col("i").cast("int").alias("i"))
    mu = train.agg(F.avg("rating")).first()[0]
    item_bias = train.groupBy("item_id").agg(
        (F.sum(F.col("rating") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(ITEM_SHRINK))).alias("bi")
    )
    with_bi = train.join(item_bias, "item_id")
    user_bias = with_bi.groupBy("user_id").agg(
        (F.sum(F.col("rating") - F.lit(mu) - F.col("bi")) / (F.count(F.lit(1)) + F.lit(USER_SHRINK))).alias("bu")
    )
    resid = (
        with_bi.join(user_bias, "user_id")
        .join(users, "user_id")
        .join(items, "item_id")
        .select("u", "i", (F.col("rating") - F.lit(mu) - F.col("bi") - F.col("bu")).alias("r"))
    )
    als = ALS(
        rank=rank,
        regParam=reg,
        maxIter=iterations,
        userCol="u",
        itemCol="i",
        ratingCol="r",
        coldStartStrategy="nan",
        seed=seed,
        checkpointInterval=5,
    )
    return {"mu": mu, "item_bias": item_bias, "user_bias": user_bias, "users": users, "items": items, "als": als.fit(resid)}


def predict(model: dict, pairs: DataFrame) -> DataFrame:
    """Predicted rating for each (user_id, item_id) of ``pairs``, clipped to 1..5."""
    keyed = pairs.join(model["users"], "user_id", "left").join(model["items"], "item_id", "left")
    scored = model["als"].transform(keyed.withColumn("u", F.coalesce("u", F.lit(-1))).withColumn("i", F.coalesce("i", F.lit(-1))))
    scored = scored.join(model["item_bias"], "item_id", "left").join(model["user_bias"], "user_id", "left")
    raw = (
        F.lit(model["mu"])
        + F.coalesce("bi", F.lit(0.0))
        + F.coalesce("bu", F.lit(0.0))
        + F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.lit(0.0)).otherwise(F.col("prediction"))
    )
    return scored.withColumn("predicted", F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw)))


def item_mean_baseline(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each item's training mean, or the overall training mean for items unseen in training."""
    mu = train.agg(F.avg("rating")).first()[0]
    means = train.groupBy("item_id").agg(F.avg("rating").alias("_m"))
    return pairs.join(means, "item_id", "left").withColumn("baseline", F.coalesce("_m", F.lit(mu)))


def rmse(df: DataFrame, predicted: str, truth: str = "rating") -> float:
    return df.agg(F.sqrt(F.avg((F.col(predicted) - F.col(truth)) ** 2))).first()[0]


def run_rating_model(spark: SparkSession, ratings: DataFrame, out: str) -> dict:
    """Train on the earlier ratings, predict the later ones, save the model and the error report."""
    train, test = split_by_time(ratings)
    train = train.checkpoint(eager=True)
    test = test.checkpoint(eager=True)
    model = fit_biased_als(train)
    model["als"].write().overwrite().save(f"{out}/als")
    write_table(model["item_bias"], f"{out}/item_bias")
    write_table(model["user_bias"], f"{out}/user_bias")
    write_table(model["users"], f"{out}/user_index")
    write_table(model["items"], f"{out}/item_index")
    scored = predict(model, test).select("user_id", "item_id", "rating", "predicted")
    scored = item_mean_baseline(train, scored).checkpoint(eager=True)
    write_table(scored.select("user_id", "item_id", "predicted"), f"{out}/predictions")
    report = {"test_rmse": rmse(scored, "predicted"), "baseline_rmse": rmse(scored, "baseline"), "mu": model["mu"]}
    spark.createDataFrame([report]).write.mode("overwrite").json(f"{out}/report")
    return report


def load_als(path: str) -> ALSModel:
    return ALSModel.load(path)


def rating_prediction_learned(spark: SparkSession, base: str) -> DataFrame:
    """Predicted rating for every later (user, item) pair from a model trained on earlier ones."""
    out = f"{dataset_folder(spark, base)}/rating_model"
    run_rating_model(spark, read_table(spark, base, "ratings"), out)
    return spark.read.parquet(f"{out}/predictions")
