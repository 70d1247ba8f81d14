"""Toxicity of documents by a factorization machine over hashed terms.

A document is the set of its terms: lower-case words and their first four and five letters, which
catch inflected forms never seen in training. Each term has a weight and a short vector; the score adds
the weights of all terms and the inner products of every pair of vectors. The pairs learn what single
weights miss, such as a word that is only an insult next to the mention of a group.

Terms are known by their 32-bit hashes. The model keeps those that tell the classes apart best.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from plover.llm.common import WorkTables, held_out, read_columns
from plover.llm.labelled import training_sample

# Labelled documents per class that the model learns from, terms it keeps, and numbers per term vector.
TRAINING_DOCUMENTS = 6_000
KEPT_TERMS = 2_048
FACTORS = 4
TOXIC_FROM = 0.7
CACHED_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> tuple[int, ...]:
    """Hashes of a word and of its beginnings."""
    return tuple(crc32(t.encode()) for t in {word, *(f"{word[:n]}*" for n in (4, 5) if len(word) > n)})


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def document_terms(text: str | None) -> list[int]:
    return sorted({t for w in words_of(text) for t in word_terms(w)})


@dataclass(frozen=True)
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of terms of the inner product of their vectors``."""

    terms: dict[int, int]  # hash -> row of ``weights``
    bias: float
    weights: np.ndarray  # a row per term: its weight, then its vector

    def margin(self, rows: np.ndarray) -> float:
        own = self.weights[rows]
        total = own.sum(axis=0)
        return float(self.bias + total[0] + 0.5 * (total[1:] @ total[1:] - (own[:, 1:] ** 2).sum()))

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        known: dict[str, tuple[int, ...]] = {}
        out = []
        for text in texts:
            rows: set[int] = set()
            for word in words_of(text):
                found = known.get(word)
                if found is None:
                    found = known[word] = tuple(self.terms[t] for t in word_terms(word) if t in self.terms)
                if found:
                    rows.update(found)
            if len(known) > CACHED_WORDS:
                known.clear()
            margin = self.margin(np.fromiter(rows, np.int64, len(rows)))
            out.append(float(1 / (1 + np.exp(-np.clip(margin, -500, 500)))))
        return out


def telling_terms(sample: DataFrame) -> list[int]:
    """The terms with the largest chi-square between holding the term and being toxic, rare ones left out.

    ``sample`` holds ``terms, label`` of each document.
    """
    n, positive = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = sample.select(F.explode("terms").alias("term"), "label").groupBy("term").agg(F.count(F.lit(1)).alias("seen"), F.sum("label").alias("both"))
    gap = (F.col("both") * n - F.col("seen") * positive).cast("double")
    best = (
        counts.where(F.col("seen").between(min(4, max(2, n // 1_000)), n - 1))
        .withColumn("spread", gap * gap / (F.col("seen") * (n - F.col("seen"))))
        .where("spread > 0")
        .orderBy(F.desc("spread"), "term")
        .limit(KEPT_TERMS)
    )
    return [row.term for row in best.select("term").collect()]


def fit_machine(documents: list[np.ndarray], toxic: np.ndarray, toxic_share: float, seed: int = 7) -> FactorizationMachine:
    """Fit on term lists and 0/1 labels; ``toxic_share`` is the share of toxic documents outside the sample.

    With documents of only one class, or none, there is nothing to tell apart, and every document gets
    the share as its score.
    """
    if len(documents) == 0 or toxic.min() == toxic.max():
        share = min(max(toxic_share, 1e-3), 1 - 1e-3)
        return FactorizationMachine({}, float(np.log(share / (1 - share))), np.zeros((0, 1 + FACTORS)))
    kept = np.unique(np.concatenate(documents))
    lists = [np.searchsorted(kept, d) for d in documents]
    cells = np.concatenate(lists).astype(np.int64)
    of = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    weigh = np.where(toxic == 1, toxic_share / toxic.sum(), (1 - toxic_share) / (1 - toxic).sum())
    add = lambda index, values, size: np.stack([np.bincount(index, v, size) for v in values.T], axis=1)
    theta = np.random.default_rng(seed).normal(0, 0.05, (len(kept) + 1, 1 + FACTORS))
    theta[:, 0] = 0  # the last row's first number is the bias
    speed, scale = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, 301):
        own = theta[cells]
        total = add(of, own, len(lists))
        squares = np.bincount(of, (own[:, 1:] ** 2).sum(axis=1), len(lists))
        margin = theta[-1, 0] + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(axis=1) - squares)
        error = weigh * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic)
        slopes = np.concatenate([np.ones((len(cells), 1)), total[of, 1:] - own[:, 1:]], axis=1) * error[of, None]
        slope = np.zeros_like(theta)
        slope[:-1] = add(cells, slopes, len(kept))
        slope[-1, 0] = error.sum()
        slope[:-1] += 1e-6 * theta[:-1]
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        theta -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine({int(t): i for i, t in enumerate(kept)}, float(theta[-1, 0]), theta[:-1])


@F.pandas_udf(ArrayType(LongType()))
def terms_column(texts: pd.Series) -> pd.Series:
    return texts.map(document_terms)


def train_toxicity(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit the machine on a bounded sample of ``labels`` (``doc_id, toxic``)."""
    sample, sizes = training_sample(documents, labels, "toxic", TRAINING_DOCUMENTS)
    sample = WorkTables(documents.sparkSession, "toxicity").save(sample.select(terms_column("text").alias("terms"), "label"), "sample")
    kept = F.array(*[F.lit(t).cast("long") for t in telling_terms(sample)]).cast("array<bigint>")
    rows = sample.select(F.array_intersect("terms", kept).alias("terms"), "label").toPandas()
    lists = [np.asarray(t, dtype=np.int64) for t in rows["terms"]]
    return fit_machine(lists, rows["label"].to_numpy(dtype=np.int64), sizes.get(1, 0) / max(1, sum(sizes.values())))


def toxicity_score(machine: FactorizationMachine, text: Column) -> Column:
    """Chance from 0 to 1 that a whole text is toxic; null and empty texts hold no terms."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(machine.scores(texts), dtype="float64")

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the decision to flag it and whether it was held out."""
    documents = read_columns(spark, folder, "documents", ["doc_id", "text"])
    machine = train_toxicity(documents, read_columns(spark, folder, "labels", ["doc_id", "toxic"]))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(machine, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )
