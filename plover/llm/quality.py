"""Document quality by pairwise preference: a Bradley-Terry ranking over properties of the text.

Every pair of one good and one poor document is a match that the good one wins. The model gives each
document a strength, linear in its features, and the chance of winning is the logistic function of
the difference in strength. Fitting it is logistic regression on feature differences. A quantile of
the training documents' strengths, the share of poor documents, then parts good from poor.

Features describe how a text is built, not what it is about: repetition, symbols, capitals, word and
line shapes. They work for every language and for words never seen in training.
"""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from plover.llm.common import held_out, read_columns
from plover.llm.labelled import training_sample

# Labelled documents per class that the ranking learns from, and matches drawn among them.
TRAINING_DOCUMENTS = 6_000
MATCHES = 60_000
BINS = 8

_LETTERS = string.ascii_letters.encode()
_UPPER = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_MARKS = string.punctuation.encode()
_PLAIN_MARKS = b".,;:'\"()-?"
_FIRST_LETTER = re.compile(r"[^\W\d_]")


def text_features(text: str | None) -> list[float]:
    """Properties of a whole text, each from 0 to about 1 but for the logarithms of its lengths."""
    raw = (text or "").encode("utf-8", "replace")
    words, lines = (text or "").split(), (text or "").split("\n")
    n, size, total = max(1, len(words)), max(1, len(raw)), len(raw)
    share = lambda chars: (total - len(raw.translate(None, chars))) / size
    counts = Counter(words)
    pairs = set(zip(words, words[1:]))
    unmarked = [w for w in counts if not _FIRST_LETTER.search(w)]
    return [
        np.log1p(len(words)),
        np.log1p(total),
        share(_UPPER) / max(share(_LETTERS), 1e-3),
        share(_DIGITS),
        share(_MARKS),
        share(_MARKS) - share(_PLAIN_MARKS),
        total / n / 10,
        len(counts) / n**0.85,
        len(pairs) / n,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(counts[w] for w in unmarked) / n,
        sum(1 for w in words if not w[-1].isalnum()) / n,
        sum(map(str.istitle, words)) / n,
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
        len(zlib.compress(raw, 1)) / size,
    ]


@dataclass(frozen=True)
class Ranking:
    """A fitted ranking: bin edges of every feature, a weight for every bin, and the dividing strength."""

    edges: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return binned(features, self.edges) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 at the dividing strength."""
        return 1 / (1 + np.exp(-np.clip(self.strength(features) - self.threshold, -500, 500)))


def binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One indicator for each quantile edge that a feature exceeds, so that weights can bend anywhere."""
    return (features[:, :, None] > edges[None]).reshape(len(features), -1).astype(np.float32)


def fit_ranking(features: np.ndarray, good: np.ndarray, poor_share: float, seed: int = 7) -> Ranking:
    """Bradley-Terry strengths from matches between good and poor documents.

    ``poor_share`` is the share of poor documents among all labelled ones; the sample may hold another.
    With documents of only one class there are no matches, and every document scores 0.5 or more if
    that class is the good one, else less.
    """
    if not len(features) or good.all() or not good.any():
        width = features.shape[1] if features.size else len(text_features(""))
        return Ranking(np.zeros((width, 1)), np.zeros(width, np.float32), -1.0 if len(good) == 0 or good.all() else 1.0)
    # Quantiles of either class: a rare kind of poor text still gets edges of its own.
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = np.sort(np.concatenate([np.quantile(features[good == c], [0.01, *steps, 0.99], axis=0) for c in (True, False)]).T, axis=1)
    x = binned(features, edges)
    draw = np.random.default_rng(seed)
    gap = x[draw.choice(np.flatnonzero(good), MATCHES)] - x[draw.choice(np.flatnonzero(~good), MATCHES)]
    w = np.zeros(x.shape[1], np.float32)
    speed, scale = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, 301):  # Adam on the mean logistic loss with a small ridge
        slope = -(gap.T @ (1 / (1 + np.exp(gap @ w)))) / MATCHES + 1e-4 * w
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        w -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    strength = x @ w
    order = np.argsort(strength)
    weight = np.where(good, (1 - poor_share) / good.sum(), poor_share / (~good).sum())[order]
    cut = min(int(np.searchsorted(np.cumsum(weight), poor_share, side="right")), len(order) - 1)
    return Ranking(edges, w, float((strength[order[max(cut - 1, 0)]] + strength[order[cut]]) / 2))


@F.pandas_udf(ArrayType(DoubleType()))
def text_features_column(texts: pd.Series) -> pd.Series:
    return texts.map(text_features)


def train_quality(documents: DataFrame, labels: DataFrame) -> Ranking:
    """Fit the ranking on a bounded sample of ``labels`` (``doc_id, quality``)."""
    sample, sizes = training_sample(documents, labels, "quality", TRAINING_DOCUMENTS)
    rows = sample.select(text_features_column("text").alias("x"), "label").toPandas()
    features = np.array(rows["x"].tolist(), dtype=np.float64).reshape(len(rows), len(text_features("")))
    return fit_ranking(features, rows["label"].to_numpy() == 1, sizes.get(0, 0) / max(1, sum(sizes.values())))


def quality_score(ranking: Ranking, text: Column) -> Column:
    """Score of a whole text from 0 to 1; null and empty texts are scored like any other."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranking.score(np.array([text_features(t) for t in texts], dtype=np.float64)) if len(texts) else [])

    return score(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the decision to keep it and whether it was held out."""
    documents = read_columns(spark, folder, "documents", ["doc_id", "text"])
    ranking = train_quality(documents, read_columns(spark, folder, "labels", ["doc_id", "quality"]))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(ranking, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
