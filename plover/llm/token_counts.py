"""Token counts of whole documents without making any token ids.

A document's count is the sum over its pre-tokens of ``frequency x pieces``. How many pieces a
pre-token has is worked out once for the whole corpus, not once for each time it stands in a text:

1. every document becomes its pre-token frequencies;
2. very common pre-tokens, found on a bounded sample of documents, are counted once and broadcast, so
   that their many occurrences are added up where the document is read and never shuffled;
3. every other distinct pre-token is counted once, joined to the frequencies, and summed.

The sample only decides which of two equal ways a pre-token takes; the counts don't depend on it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import pieces
from plover.llm.common import WorkTables, read_columns, tokenizer_file

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# Documents that vote on which pre-tokens are common, and how many of those are broadcast (about 4 MB).
SAMPLE_DOCUMENTS = 4_000
COMMON_PRETOKENS = 200_000


def _piece_counts(model: bytes, pretokens: list[str]) -> list[int]:
    return list(map(len, pieces.pretoken_ids(pieces.load(model), pretokens)))


def _common_pretokens(documents: DataFrame, model: bytes) -> dict[str, int]:
    """Pieces of the commonest pre-tokens of a bounded sample (an empty result is fine too)."""
    cut = pieces.splitter(model)
    seen: Counter = Counter()
    sample = documents.where("text is not null").select(F.substring("text", 1, 20_000).alias("text")).limit(SAMPLE_DOCUMENTS)
    for row in sample.toLocalIterator():
        seen.update(set(cut.findall(pieces.marked(row.text))))
    words = [w for w, _ in seen.most_common(COMMON_PRETOKENS)]
    return dict(zip(words, _piece_counts(model, words))) if words else {}


def token_counts(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``documents`` (``doc_id, text``).

    Null and empty texts have no tokens. Repeated rows each keep a row. Texts are never cut short.
    """
    pieces.check_plain(model)
    spark = documents.sparkSession
    work = WorkTables(spark, "token-counts")
    common = spark.sparkContext.broadcast((model, _common_pretokens(documents, model)))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto, known = common.value
        cut = pieces.splitter(proto)
        for batch in batches:
            done, rare, times = [], [], []
            for text in batch.column("text").to_pylist():
                found = Counter(cut.findall(pieces.marked(text or "")))
                left = [w for w in found if w not in known]
                done.append(sum(n * known.get(w, 0) for w, n in found.items()))
                rare.append(left)
                times.append([found[w] for w in left])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("n_bytes"),
                    pa.array(done, pa.int64()),
                    pa.array(rare, pa.list_(pa.string())),
                    pa.array(times, pa.list_(pa.int32())),
                ],
                names=["doc_id", "n_bytes", "done", "rare", "times"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    split = work.save(
        texts.mapInArrow(frequencies, "doc_id long, n_bytes long, done long, rare array<string>, times array<int>").withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "frequencies",
        compression="zstd",
    )

    @F.pandas_udf("int")
    def piece_count(words: pd.Series) -> pd.Series:
        return pd.Series(_piece_counts(common.value[0], words.tolist()))

    pairs = split.select("row", F.explode(F.arrays_zip(F.col("rare").alias("pretoken"), F.col("times").alias("times"))).alias("p")).select("row", "p.*")
    counted = pairs.select("pretoken").distinct().select("pretoken", piece_count("pretoken").alias("pieces"))
    rest = pairs.join(counted, "pretoken").groupBy("row").agg(F.sum(F.col("times").cast("long") * F.col("pieces")).alias("rest"))
    return split.join(rest, "row", "left").select("doc_id", "n_bytes", (F.col("done") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit of 4,096 tokens."""
    counts = token_counts(read_columns(spark, folder, "documents", ["doc_id", "text"]), tokenizer_file(MODEL_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
