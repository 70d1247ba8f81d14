"""Language-model scores of whole documents by context-tree weighting.

A text is the sequence of its words, lower-cased (A-Z only), each followed by a space, and an end mark.
Every byte of it is eight binary decisions. A decision's contexts are the last 0, 1, ... ``DEPTH`` bytes; at
each of them a Krichevsky-Trofimov estimate follows from how the decision went there in the training
texts. The weighting mixes the estimates of all depths, by how well each depth predicted the training texts
(Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method", 1995). A context that training never
showed passes on the estimate of the longest one that it did. The logarithm of a text's probability is its
code length, up to the unit.

The model grows with the corpus and no task ever holds it whole:

1. one pass over the texts packs them into chunks and lists the distinct byte strings of ``DEPTH + 1`` bytes
   and the distinct words of each chunk, with their counts in training texts;
2. the counts meet per byte string. Subtrees of contexts that share their last three bytes are worked out
   independently (each has at most 2^24 strings), then the contexts of two bytes, one by one. Only the 257
   contexts above those are known to every task;
3. each chunk receives the probabilities of just its own byte strings, and adds them up per document.

Words travel as 63-bit hashes. Ten million distinct words share one with a chance of about 1 in 200,000.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.common import WorkTables, read_columns

DEPTH = 5
END = b"\n"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Bytes of text in a chunk, and of those worked on at a time.
CHUNK_BYTES = 32 * 2**20
PIECE_BYTES = 2**20
# Byte strings in one block of subtrees, on average.
BLOCK_STRINGS = 1_000_000
# What the pass over the texts writes: chunks with their documents, and keys of words (below 0) and byte
# strings with their counts.
PACKED = "chunk long, doc_ids array<long>, sizes array<long>, texts binary, key long, n long"
# Values that a task gathers before it packs them for their chunks.
SHIPPED = 4_000_000


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LOWER).split()


def word_key(word: bytes) -> int:
    return ~(xxhash.xxh3_64_intdigest(word) >> 1)


def byte_strings(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the texts and, for each of their bytes, the byte behind its ``DEPTH`` predecessors as one integer."""

    def of(parts: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(p for _, p in parts), np.uint8)
        sizes = np.array([len(p) for _, p in parts])
        packed = np.zeros(len(data) - DEPTH, np.int64)
        for i in range(DEPTH + 1):
            packed = packed << 8 | data[i : len(data) - DEPTH + i]
        predicted = np.ones(len(data), bool)
        predicted[(np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)] = False
        return np.repeat([n for n, _ in parts], sizes - DEPTH), packed[predicted[DEPTH:]]

    parts, size = [], 0
    for n, text in enumerate(texts):
        text = END * DEPTH + text
        for at in range(0, len(text) - DEPTH, PIECE_BYTES):
            parts.append((n, text[at : at + PIECE_BYTES + DEPTH]))
            size += len(parts[-1][1])
            if size >= PIECE_BYTES:
                yield of(parts)
                parts, size = [], 0
    if parts:
        yield of(parts)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED`` for the documents of one task."""
    names = [c.split()[0] for c in PACKED.split(", ")]
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.int64(), pa.int64()]

    def rows(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in zip(names, types)], names=names)

    def chunk(ids: list, texts: list[bytes], learn: list[bool], number: int) -> Iterator[pa.RecordBatch]:
        yield rows(1, chunk=[number], doc_ids=[ids], sizes=[[len(t) for t in texts]], texts=[pa.compress(b"".join(texts), "zstd", asbytes=True)])
        counts: Counter = Counter()
        for text, training in zip(texts, learn):
            found = text.split() + [END]
            if training:
                counts.update(found)
            else:
                counts.update(dict.fromkeys(found, 0))
        yield rows(len(counts), chunk=np.full(len(counts), number), key=list(map(word_key, counts)), n=list(counts.values()))
        del counts
        training, seen = np.array(learn), []
        for text, strings in byte_strings(texts):
            marked, n = np.unique(strings << 1 | training[text], return_counts=True)
            seen.append(pa.table({"string": marked >> 1, "n": n * (marked & 1)}))
        found = pa.concat_tables(seen).group_by("string", use_threads=False).aggregate([("n", "sum")])
        strings, n = found["string"].combine_chunks(), found["n_sum"].combine_chunks()
        yield rows(len(strings), chunk=np.full(len(strings), number), key=strings, n=n)

    ids, texts, learn, size = [], [], [], 0
    number = None
    parts = (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500))
    for part in parts:
        for doc_id, text, training, first in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "learn", "row"))):
            number = first if number is None else number
            found = words_of(text)
            ids.append(doc_id)
            texts.append(b" ".join([*found, END]))
            learn.append(training)
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield from chunk(ids, texts, learn, number)
                ids, texts, learn, size, number = [], [], [], 0, None
    if ids:
        yield from chunk(ids, texts, learn, number)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, seven steps up from ``x``, where it is exact to about 1e-12."""
    steps = np.prod([x + i for i in range(7)], axis=0)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(steps)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Level:
    """The nodes of one depth for one of a byte's eight decisions.

    ``below`` is the sum of the logarithmic weighted probabilities of each node's children; None at the leaves.
    """

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        own = log_estimate(zeros, ones)
        self.weighted = own if below is None else np.logaddexp(own, below) - math.log(2)
        self.seen = zeros + ones > 0
        self.one = (ones + 0.5) / (zeros + ones + 1)
        # How far the mixture trusts this depth rather than deeper ones.
        self.trust = np.ones(len(own)) if below is None else np.where(self.seen, np.exp(own - math.log(2) - self.weighted), 1.0)


def _decisions(strings: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight decisions: the path to it within the byte (1 to 255), and its outcome."""
    byte = strings & 255
    for i in range(8):
        yield 1 << i | byte >> 8 - i, byte >> 7 - i & 1


def _levels(strings: np.ndarray, n: np.ndarray, path: np.ndarray, bit: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, Level]]:
    """From depth ``DEPTH`` up to 3: the nodes (context and path), each string's node, and their estimates."""
    found = []
    for depth in range(DEPTH, 2, -1):
        context = strings >> 8 & (1 << 8 * depth) - 1
        nodes, at = np.unique(context << 8 | path, return_inverse=True)
        ones = np.bincount(at, n * bit, len(nodes))
        below = None
        if found:
            deeper, _, level = found[-1]
            parent = (deeper >> 8 & (1 << 8 * depth) - 1) << 8 | deeper & 255
            below = np.bincount(np.searchsorted(nodes, parent), level.weighted, len(nodes))
        found.append((nodes, at, Level(np.bincount(at, n, len(nodes)) - ones, ones, below)))
    return found


def _upwards(rows: pa.Table) -> pa.Table:
    """What the subtrees of one block add to the nodes of depth 2."""
    strings, n = rows["string"].to_numpy(), rows["n"].to_numpy().astype(np.float64)
    out = []
    for path, bit in _decisions(strings):
        nodes, at, level = _levels(strings, n, path, bit)[-1]
        above, up = np.unique(nodes & 0xFFFFFF, return_inverse=True)
        total, ones = (np.bincount(up, np.bincount(at, x, len(nodes))) for x in (n, n * bit))
        out.append((above, total - ones, ones, np.bincount(up, level.weighted)))
    return pa.table(dict(zip(("node", "zeros", "ones", "below"), map(np.concatenate, zip(*out)))))


def _level_of(batch: pa.RecordBatch) -> tuple[np.ndarray, Level]:
    return batch["node"].to_numpy(), Level(*(batch[c].to_numpy() for c in ("zeros", "ones", "below")))


def _further_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What nodes of depth 2 add to those of depth 1."""
    for batch in batches:
        node, level = _level_of(batch)
        yield pa.RecordBatch.from_arrays([pa.array(node & 0xFFFF), batch["zeros"], batch["ones"], pa.array(level.weighted)], names=["node", "zeros", "ones", "below"])


def _top(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From the nodes of depth 1: what the two upper levels make of a deeper estimate ``q`` (``a + b * q``),
    and their own estimate, by last byte and path."""
    zeros, ones, below = np.zeros((3, 2**16))
    for r in rows:
        zeros[r["node"]], ones[r["node"]], below[r["node"]] = r["zeros"], r["ones"], r["below"]
    first = Level(zeros, ones, below)
    paths = np.arange(2**16) & 255
    root = Level(*(np.bincount(paths, x) for x in (zeros, ones, first.weighted)))
    trust, one = root.trust[paths], root.one[paths]
    own = np.where(first.seen, first.one, one)
    return trust * one + (1 - trust) * first.trust * own, (1 - trust) * (1 - first.trust), own


def _downwards(top: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """The same for nodes of depth 2 and the levels above them."""

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, level = _level_of(batch)
            offset, factor, above = (x[node & 0xFFFF] for x in top)
            own = np.where(level.seen, level.one, above)
            arrays = [batch["node"], *map(pa.array, (offset + factor * level.trust * own, factor * (1 - level.trust), own))]
            yield pa.RecordBatch.from_arrays(arrays, names=["node", "offset", "factor", "own"])

    return mix


def _string_scores(rows: pa.Table, above: pa.Table) -> pa.Table:
    """log10 of the probability of each string's last byte behind the others; ``above`` comes from ``_downwards``."""
    strings, n = rows["string"].to_numpy(), rows["n"].to_numpy().astype(np.float64)
    above = above.sort_by("node")
    total = np.zeros(len(strings))
    for path, bit in _decisions(strings):
        levels = _levels(strings, n, path, bit)
        last = np.searchsorted(above["node"].to_numpy(), (strings >> 8 & 0xFFFF) << 8 | path)
        offset, factor, estimate = (above[c].to_numpy()[last] for c in ("offset", "factor", "own"))
        estimates = []
        for _, at, level in reversed(levels):
            estimate = np.where(level.seen[at], level.one[at], estimate)
            estimates.append(estimate)
        mixed = estimates[-1]
        for (_, at, level), own in zip(levels, reversed(estimates)):
            mixed = level.trust[at] * own + (1 - level.trust[at]) * mixed
        mixed = offset + factor * mixed
        total += np.log10(np.where(bit == 1, mixed, 1 - mixed))
    # Single precision is plenty here, and takes half the space.
    return pa.table({"key": strings, "value": total.astype(np.float32).astype(np.float64)})


def _ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk with all the keys and values that a task has for it."""

    def pack(gathered: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk, key, value = (np.concatenate([b[c].to_numpy() for b in gathered]) for c in ("chunk", "key", "value"))
        order = np.lexsort((key, chunk))
        chunks, first = np.unique(chunk[order], return_index=True)
        squeeze = lambda a: pa.compress(a.tobytes(), "zstd", asbytes=True)
        parts = np.split(order, first[1:])
        arrays = [pa.array(chunks), pa.array([len(p) for p in parts]), pa.array([squeeze(key[p]) for p in parts], pa.binary()), pa.array([squeeze(value[p]) for p in parts], pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, names=["chunk", "size", "keys", "values"])

    gathered, size = [], 0
    for batch in batches:
        gathered.append(batch)
        size += batch.num_rows
        if size >= SHIPPED:
            yield pack(gathered)
            gathered, size = [], 0
    if size:
        yield pack(gathered)


def _document_scores(train_tokens: int, distinct: int):
    """Adds up the scores of one chunk's documents from those of its words and byte strings."""

    def score(chunk: pa.Table, parts: pa.Table) -> pa.Table:
        ids, sizes = chunk["doc_ids"].combine_chunks().flatten(), chunk["sizes"].combine_chunks().flatten().to_numpy()
        data = pa.decompress(chunk["texts"][0].as_buffer(), int(sizes.sum()), "zstd", asbytes=True)
        ends = np.cumsum(sizes)
        texts = lambda: (data[end - size : end] for size, end in zip(sizes, ends))
        unpack = lambda column, kind: np.concatenate([np.frombuffer(pa.decompress(b.as_buffer(), 8 * n, "zstd"), kind) for b, n in zip(parts[column], parts["size"].to_pylist())])
        keys, values = unpack("keys", np.int64), unpack("values", np.float64)
        n_tokens, n_known, base, total = np.zeros((4, len(sizes)))

        words = {END}
        for text in texts():
            words.update(text.split())
        at = pd.Index(keys[keys < 0]).get_indexer(np.fromiter(map(word_key, words), np.int64, len(words)))
        counts = dict(zip(words, values[keys < 0][at].tolist()))  # a set keeps its order while nothing is added
        for i, text in enumerate(texts()):
            found = text.split() + [END]
            times = np.fromiter(map(counts.__getitem__, found), np.float64, len(found))
            n_tokens[i], n_known[i] = len(found), np.count_nonzero(times)
            base[i] = np.log10((times + 1) / (train_tokens + distinct + 1)).sum()
        del counts, words

        strings, values = pd.Index(keys[keys >= 0]), values[keys >= 0]
        for text, found in byte_strings(texts()):
            total += np.bincount(text, values[strings.get_indexer(found)], len(sizes))
        return pa.table([ids, n_tokens.astype(np.int64), n_known.astype(np.int64), base, total], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return score


def _values(strings: DataFrame, work: WorkTables) -> DataFrame:
    """``key, value``: the score of every byte string, from their counts ``n`` in training texts."""
    blocks = max(1, -(-strings.count() // BLOCK_STRINGS))
    strings = strings.withColumn("block", F.pmod(F.xxhash64(F.shiftright("string", 8).bitwiseAND(0xFFFFFF)), F.lit(blocks)))
    schema = "node long, zeros double, ones double, below double"
    totals = [F.sum(c).alias(c) for c in ("zeros", "ones", "below")]
    second = work.save(strings.groupBy("block").applyInArrow(_upwards, schema).groupBy("node").agg(*totals), "contexts")
    first = second.mapInArrow(_further_up, schema).groupBy("node").agg(*totals).collect()
    mixed = second.mapInArrow(_downwards(_top(first)), "node long, offset double, factor double, own double")
    # Each block gets the two-byte contexts above its subtrees.
    pair = lambda node: F.shiftright(node, 8).bitwiseAND(0xFFFF).alias("pair")
    needed = strings.select(pair("string"), F.col("block").alias("needed_by")).distinct()
    above = needed.join(mixed.withColumn("pair", pair("node")), "pair").drop("pair")
    return strings.groupBy("block").cogroup(above.groupBy("needed_by")).applyInArrow(_string_scores, "key long, value double")


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``documents``.

    ``score`` is the log10 probability of the whole text under the weighted context trees, learnt from the
    rows where ``learn`` holds. ``base_score`` is that of a word model with one added to every count, for
    comparison. Null and empty texts consist of the end mark alone; repeated rows each count and keep a row.
    Without rows to learn from, every byte is equally likely. Empty tables give no rows.
    """
    spark = documents.sparkSession
    work = WorkTables(spark, "context-trees")
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"), F.monotonically_increasing_id().alias("row"))
    packed = work.save(rows.mapInArrow(_pack, PACKED), "packed", compression="zstd")

    counts = work.save(packed.where("key is not null").groupBy("key").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("key < 0")
    seen = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    strings = work.save(_values(counts.where("key >= 0").withColumnRenamed("key", "string"), work), "strings")
    values = words.select("key", F.col("n").cast("double").alias("value")).unionAll(strings)
    wanted = packed.where("key is not null").select("chunk", "key").join(values, "key").select("chunk", "key", "value")
    parts = wanted.mapInArrow(_ship, "chunk long, size long, keys binary, values binary")
    chunks = packed.where("texts is not null").select("chunk", "doc_ids", "sizes", "texts")
    scored = chunks.groupBy("chunk").cogroup(parts.groupBy("chunk")).applyInArrow(
        _document_scores(seen["tokens"], seen["distinct"]), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(seen["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score by a model of six sevenths of the documents; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_columns(spark, folder, "documents", ["doc_id", "text"]), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
