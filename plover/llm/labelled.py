"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.common import held_out


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of the training fold, one row per document.

    Rows without an id or a 0/1 label, and documents labelled both ways, teach nothing and are left out.
    """
    return (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .select("doc_id", "label")
    )


def training_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """At most ``per_class`` labelled documents of each class, and how many of each class there are.

    The same documents are picked each time: those whose ids have the smallest hashes. Returns
    ``text, label`` rows; at most ``2 * per_class`` ids are broadcast to find the texts.
    """
    known = training_labels(labels, label)
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    picked = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    texts = documents.select("doc_id", "text").where("text is not null")
    return texts.join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id").select("text", "label"), sizes
