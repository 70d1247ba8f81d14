"""SentencePiece encoding, with the N most probable segmentations of whole texts, and decoding.

Every text gets the tokenizer's own ids. Training with subword regularisation also wants other ways to cut
the same text, the most probable first. The pieces that fit a text form a lattice; a segmentation is a path through it and its score the sum of
its pieces' log-probabilities. A forward pass (Viterbi) gives the best score up to every position. These are exact
heuristics for an A* search from the end of the text back to its start, which therefore yields the best,
second best and further paths in order, without visiting much else.

No piece crosses the border between two pre-tokens, so each distinct pre-token is searched on its own,
and the best paths of a text are the best sums over its pre-tokens.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import pieces
from plover.llm.common import read_columns, tokenizer_file

MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 3
# Pre-tokens whose paths a task remembers (some 200 MB).
CACHED_PRETOKENS = 300_000

Path = tuple[float, tuple[int, ...]]


def piece_lookup(vocabulary: pieces.Vocabulary) -> dict:
    """All pieces as a tree: each character leads to what may follow it, and to the score and ids of a piece that ends there."""
    root: dict = {}
    for piece, (i, score) in vocabulary.pieces.items():
        following = root
        for character in piece[:-1]:
            following = following.setdefault(character, ({}, None))[0]
        following[piece[-1]] = (following.get(piece[-1], ({}, None))[0], (score, (i,)))
    return root


def best_paths(text: str, lookup: dict, vocabulary: pieces.Vocabulary, n: int) -> list[Path]:
    """The ``n`` best segmentations of ``text`` as (score, piece ids), best first; fewer if there are no more.

    A character without a piece becomes its UTF-8 bytes, at a score below that of any piece.
    """
    size = len(text)
    best = [0.0] + [-np.inf] * size
    ends: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
    for i in range(size):
        so_far = best[i]
        following = lookup
        for j in range(i, size):
            step = following.get(text[j])
            if step is None:
                break
            following, piece = step
            if piece:
                score, ids = piece
                ends[j + 1].append((i, score, ids))
                if so_far + score > best[j + 1]:
                    best[j + 1] = so_far + score
        single = text[i] in lookup and lookup[text[i]][1]
        if not single:
            raw = text[i].encode("utf-8", "replace")
            ids = tuple(vocabulary.byte_ids[b] for b in raw) if vocabulary.byte_ids else (vocabulary.unknown_id,)
            ends[i + 1].append((i, vocabulary.unknown_score, ids))
            best[i + 1] = max(best[i + 1], so_far + vocabulary.unknown_score)
    # Entries: loss of score, then the smaller position first so that equal paths are finished one by one. Every
    # entry stands for other paths, the best of which has just its score. So with as many entries as
    # paths are still wanted, whatever is worse than all of them can go.
    waiting: list = [(-best[size], size, 0, 0.0, ())]
    found: list[Path] = []
    made = 0
    while waiting and len(found) < n:
        _, at, _, behind, path = waiting.pop(0)
        if at == 0:
            ids: list[int] = []
            while path:
                ids.extend(path[0])
                path = path[1]
            found.append((behind, tuple(ids)))
            continue
        wanted = n - len(found)
        for start, score, ids in ends[at]:
            made += 1
            total = behind + score
            loss = -(best[start] + total)
            if len(waiting) == wanted:
                last = waiting[-1]
                if loss > last[0] or (loss == last[0] and start >= last[1]):
                    continue
                waiting.pop()
            insort(waiting, (loss, start, made, total, (ids, path)))
    return found


def best_sums(firsts: np.ndarray, options: Callable[[int], tuple[float, ...]], n: int) -> list[tuple[float, dict[int, int]]]:
    """The ``n`` smallest ways to lose score by giving up first choices, but for the free one.

    ``firsts[i]`` is what slot ``i`` loses with its second choice (infinite if it has none), ``options(i)`` the
    losses of all its further choices, rising. Returns each total loss with the option (from 1) of every
    changed slot.
    """
    few = np.argpartition(firsts, n - 1)[:n] if len(firsts) > n else np.arange(len(firsts))
    slots = [int(i) for i in few[np.argsort(firsts[few], kind="stable")] if np.isfinite(firsts[i])]
    losses = [options(i) for i in slots]
    out: list[tuple[float, dict[int, int]]] = []
    waiting: list = [(losses[0][0], 0, 0, {0: 1})] if slots else []
    made = 0
    while waiting and len(out) < n:
        loss, _, at, chosen = heappop(waiting)
        out.append((loss, {slots[i]: o for i, o in chosen.items()}))
        option = chosen[at]
        # Each set of changes has one way to it: raise the last slot's option, add the next slot, or move on to it.
        nexts = []
        if option < len(losses[at]):
            nexts.append((loss + losses[at][option] - losses[at][option - 1], at, {**chosen, at: option + 1}))
        if at + 1 < len(slots):
            nexts.append((loss + losses[at + 1][0], at + 1, {**chosen, at + 1: 1}))
            if option == 1:
                nexts.append((loss + losses[at + 1][0] - losses[at][0], at + 1, {**{i: o for i, o in chosen.items() if i != at}, at + 1: 1}))
        for total, where, choice in nexts:
            made += 1
            heappush(waiting, (total, made, where, choice))
    return out


ENCODED = (
    "ids array<int>, restored boolean, best array<int>, score double, "
    "alternatives array<struct<score: double, changes: array<struct<at: int, length: int, ids: array<int>>>>>"
)


class Encoder:
    """Encodes whole texts; remembers the paths of pre-tokens that it has seen lately."""

    def __init__(self, model: bytes, n: int):
        self.vocabulary, self.cut, self.n = pieces.vocabulary(model), pieces.splitter(model), n
        self.library = pieces.load(model)
        self.lookup = piece_lookup(self.vocabulary)
        self.known: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def _paths(self, pretoken: str, own: list[int]) -> tuple:
        """Best ids, best score, what the next path loses, all those losses, the other paths' ids, and the library's ids."""
        (score, ids), *others = best_paths(pretoken, self.lookup, self.vocabulary, self.n)
        losses = tuple(score - s for s, _ in others)
        return ids, score, losses[0] if losses else np.inf, losses, tuple(i for _, i in others), tuple(own)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, float, list[dict]]:
        """The library's ids, ids and score of the best segmentation, and the next ones as changes to it."""
        parts = self.cut.findall(pieces.marked(text or ""))
        if len(self.known) > CACHED_PRETOKENS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = []
        for part in set(parts).difference(known):
            if part in older:
                known[part] = older[part]
            else:
                new.append(part)
        if new:
            for part, own in zip(new, pieces.pretoken_ids(self.library, new)):
                known[part] = self._paths(part, own)
        paths = [known[p] for p in parts]
        ids, best = (np.fromiter(chain.from_iterable(map(itemgetter(k), paths)), np.int32) for k in (5, 0))
        score = float(sum(map(itemgetter(1), paths)))
        others = []
        if self.n > 1 and paths:
            firsts = np.fromiter(map(itemgetter(2), paths), np.float64, len(paths))
            for loss, chosen in best_sums(firsts, lambda i: paths[i][3], self.n - 1):
                changes = [{"at": sum(len(p[0]) for p in paths[:i]), "length": len(paths[i][0]), "ids": list(paths[i][4][o - 1])} for i, o in sorted(chosen.items())]
                others.append({"score": score - loss, "changes": changes})
        return ids, best, score, others


@lru_cache(maxsize=2)
def encoder(model: bytes, n: int) -> Encoder:
    """One encoder per Python process: the tasks that a process runs in turn share what it remembers."""
    return Encoder(model, n)


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32)), pa.array(np.concatenate(ids)))


def encode(documents: DataFrame, model: bytes, n: int = N_BEST) -> DataFrame:
    """``doc_id, ids, restored, best, score, alternatives`` for every row of ``documents`` (``doc_id, text``).

    ``ids`` are the tokenizer's; ``restored`` says whether decoding them gives the text back. ``best`` is the
    most probable segmentation, with ``score`` as its log-probability. Each alternative has its score and the
    changes that turn ``best`` into it: from position ``at``, ``length`` ids give way to others
    (:func:`alternative_ids` applies them). Null and empty texts have no ids. Repeated rows each keep a row.
    """
    pieces.check_plain(model)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, spelt = encoder(shared.value, n), spellings(shared.value)
        kinds = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
        for whole in batches:
            for at in range(0, len(whole), 1_000):  # ids take more room than text
                batch = whole.slice(at, 1_000)
                ids, best, scores, others = zip(*[own.encode(t.as_py()) for t in batch.column("text")])
                ids, best = _id_lists(ids), _id_lists(best)
                restored = pc.equal(decoded(ids, spelt), pc.fill_null(batch.column("text"), "").cast(pa.large_string()))
                columns = [batch.column("doc_id"), ids, restored, best, pa.array(scores, pa.float64()), pa.array(others, kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "restored", "best", "score", "alternatives"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {ENCODED}")


def alternative_ids(ids: Column, changes: Column) -> Column:
    """A whole alternative segmentation: ``ids`` with ``changes`` made, the last one first."""
    tail = lambda done, c: F.slice(done, c["at"] + c["length"] + 1, F.greatest(F.lit(0), F.size(done)))
    return F.aggregate(F.reverse(changes), ids, lambda done, c: F.concat(F.slice(done, F.lit(1), c["at"]), c["ids"], tail(done, c)))


@lru_cache(maxsize=2)
def spellings(model: bytes) -> pa.LargeBinaryArray:
    """What each id stands for in a text, as bytes."""
    sp = pieces.load(model)
    spelt = [b"" if sp.is_control(i) else sp.id_to_piece(i).replace(pieces.SPACE, " ").encode() for i in range(sp.get_piece_size())]
    for byte, i in enumerate(pieces.vocabulary(model).byte_ids):
        spelt[i] = bytes([byte])
    return pa.array(spelt, pa.large_binary())


def decoded(lists: pa.ListArray, spelt: pa.LargeBinaryArray) -> pa.LargeStringArray:
    """The texts of whole lists of ids: what the ids stand for already lies end to end in memory."""
    parts = spelt.take(lists.flatten())
    starts = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset : parts.offset + len(parts) + 1]
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    ends = np.ascontiguousarray(starts[np.cumsum([0, *lengths])])
    whole = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(ends), parts.buffers()[2])
    # The tokenizer put a space before the first word.
    return pc.if_else(lists.is_valid(), pc.utf8_slice_codeunits(whole, 1), None)


def decode(ids: Column, model: bytes) -> Column:
    """The text that a list of ids stands for."""

    @F.pandas_udf("string")
    def run(lists: pd.Series) -> pd.Series:
        return decoded(pa.array(lists, pa.list_(pa.int32())), spellings(model)).to_pandas()

    return run(ids)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, whether they decode to its text, and its most probable segmentations."""
    documents = read_columns(spark, folder, "documents", ["doc_id", "text"])
    return encode(documents, tokenizer_file(MODEL_FILE))
