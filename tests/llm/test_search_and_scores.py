"""Ranked search, centroid clustering and context-tree scores against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.llm import centroids, context_tree, lexical_search
from tests.llm.test_corpus import ODD, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts: dict[int, str | None], items: dict, k: int) -> set[tuple]:
    docs = {i: Counter(plain_terms(t)) for i, t in texts.items()}
    n_docs, all_terms = sum(bool(d) for d in docs.values()), sum(map(Counter.total, docs.values()))
    holding = Counter(t for d in docs.values() for t in d)
    found = set()
    for item, text in items.items():
        scores = []
        for i, d in docs.items():
            m = 50 + 50 * d.total() * n_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 20 * m)) for t in set(plain_terms(text)) if d[t])
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_ranked_documents_equal_plain_scores(spark, monkeypatch):
    # Tiles and blocks so small that every merge of partial results happens.
    for name, value in {"TILE_DOCUMENTS": 7, "TILE_TERMS": 5, "SPARE": 1, "BLOCK_ITEMS": 3}.items():
        monkeypatch.setattr(lexical_search, name, value)
    draw = random.Random(1)
    words = ["One", "two", "TWO", "3", "élan", "漢字", "İx", "a_b", "rare", "x" * 50]
    texts = [*ODD, *[draw.choice([" ", "-", "\x00"]).join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(60)]]
    texts += texts[-20:]  # repeated texts: equal scores
    items = {0: "one", 1: "two three TWO", 2: None, 3: "", 4: "élan 漢字 b", 5: "missing", None: "rare 3", 7: "same text here word"}
    table = spark.createDataFrame([*items.items(), (4, "élan a")], "item_id long, text string")
    rows = lexical_search.ranked_documents(documents(spark, texts).repartition(3), table, 6).collect()
    expected = plain_search(dict(enumerate(texts)), items | {4: "élan 漢字 b a"}, 6)
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    assert lexical_search.ranked_documents(documents(spark, texts).limit(0), table, 6).count() == 0
    assert lexical_search.ranked_documents(documents(spark, texts), table.limit(0), 6).count() == 0


def plain_clusters(vectors: list[tuple[int, list[int]]], k: int, rounds: int) -> list[tuple]:
    first = sorted(vectors, key=lambda v: (hashlib.sha256(f"1:{v[0]}".encode()).hexdigest(), v[1]))[:k]
    means = [v for _, v in first]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(means))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in vectors:
            groups[nearest(v)[1]].append(v)
        means = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(means)]
    found = [(i, *nearest(v)[::-1]) for i, v in vectors]
    within = Counter()
    for _, c, d in found:
        within[c] += d
    digest = lambda c: hashlib.sha256(",".join(map(str, means[c])).encode()).hexdigest()
    return sorted((i, c, d, within[c], within.total(), digest(c)) for i, c, d in found)


@pytest.mark.parametrize("spread", [0.01, 1.0, 5_000.0])
def test_clusters_equal_plain_ones(spark, spread):
    draw = np.random.default_rng(2)
    vectors = [(i, (draw.normal(size=4) * spread).tolist()) for i in range(300)]
    vectors += [(i + 300, v) for i, v in vectors[:50]] + [(7, vectors[7][1]), (900, [0.5] * 4), (901, [0.5] * 4)]
    unusable = [(902, None), (903, []), (904, [1.0] * 3), (905, [1.0, None, 1.0, 1.0]), (906, [math.nan] * 4), (907, [math.inf] * 4), (None, [1.0] * 4)]
    table = spark.createDataFrame([(i, v, "own") for i, v in vectors + unusable], "vec_id long, embedding array<double>, cluster string")
    options = dict(k=16, rounds=3, scale=64, dims=4, seed=1)
    rows = centroids.cluster_vectors(table.repartition(3), **options).collect()
    assert sorted(map(tuple, rows)) == plain_clusters([(i, [math.floor(64 * x) for x in v]) for i, v in vectors], 16, 3)
    few = centroids.cluster_vectors(table.where("vec_id in (1, 2, 902)"), **options).collect()
    assert sorted(r.distance for r in few) == [0, 0]
    assert centroids.cluster_vectors(table.limit(0), **options).count() == 0


def test_distances_beyond_64_bits_are_an_error(spark):
    table = spark.createDataFrame([(1, [1e30] * 4), (2, [0.0] * 4)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="do not fit 64 bits"):
        centroids.cluster_vectors(table, k=2, rounds=1, scale=64, dims=4, seed=1).collect()


class PlainTree:
    """Context-tree weighting as defined, one node at a time."""

    def __init__(self, texts: list[bytes], depth: int):
        self.depth, self.counts, self.children, self.known = depth, defaultdict(lambda: [0, 0]), defaultdict(set), {}
        for context, path, bit in (step for t in texts for step in self.steps(t)):
            for d in range(depth + 1):
                self.counts[context[depth - d :], path][bit] += 1
                if d:
                    self.children[context[depth - d + 1 :], path].add(context[depth - d :])

    def steps(self, text: bytes):
        text = b"\n" * self.depth + text
        for at in range(self.depth, len(text)):
            bits = f"{text[at]:08b}"
            for i in range(8):
                yield text[at - self.depth : at], bits[:i], int(bits[i])

    def weighted(self, context: bytes, path: str) -> tuple[float, float]:
        if (context, path) not in self.known:
            a, b = self.counts.get((context, path), (0, 0))
            own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
            both = own
            if len(context) < self.depth:
                both = np.logaddexp(own, sum(self.weighted(c, path)[1] for c in self.children[context, path])) - math.log(2)
            self.known[context, path] = own, both
        return self.known[context, path]

    def score(self, text: bytes) -> float:
        total = 0.0
        for context, path, bit in self.steps(text):
            estimate, mixed, rest = 0.5, 0.0, 1.0
            for d in range(self.depth + 1):
                node = context[self.depth - d :], path
                a, b = self.counts.get(node, (0, 0))
                if not a + b and d:
                    break
                estimate = (b + 0.5) / (a + b + 1)
                own, both = self.weighted(*node)
                trust = 1.0 if d == self.depth else math.exp(own - math.log(2) - both)
                mixed += rest * trust * estimate
                rest *= 1 - trust
            mixed += rest * estimate
            total += math.log10(mixed if bit else 1 - mixed)
        return total


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_scores_equal_a_plain_context_tree(spark):
    texts = [*ODD, *[prose(i, 40) for i in range(12)], prose(3, 40), "The END of It"]
    learns = lambda i: i % 4 != 1
    table = documents(spark, texts).repartition(2)
    rows = {r.doc_id: r for r in context_tree.score_texts(table, F.col("doc_id") % 4 != 1).collect()}
    tokens = [plain_words(t) for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if learns(i) for w in t)
    tree = PlainTree([" ".join(t).encode() for i, t in enumerate(tokens) if learns(i)], context_tree.DEPTH)
    assert set(rows) == set(range(len(texts)))
    for i, found in enumerate(tokens):
        row = rows[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(counts[w] > 0 for w in found), counts.total())
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in found))
        assert row.score == pytest.approx(tree.score(" ".join(found).encode()), rel=1e-6)


def test_scores_without_training_texts_or_rows(spark):
    table = documents(spark, ["ab", "", None])
    rows = {r.doc_id: r for r in context_tree.score_texts(table, F.lit(False)).collect()}
    assert [rows[i].score for i in range(3)] == pytest.approx([4 * 8 * math.log10(0.5), 8 * math.log10(0.5), 8 * math.log10(0.5)])
    assert context_tree.score_texts(table.limit(0), F.lit(True)).count() == 0


def test_held_out_prose_is_likelier_than_noise(spark):
    words = prose(9, 300).split()
    draw = random.Random(5)
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(60)]
    noise = "".join(draw.choice("aeioulnrst ") for _ in range(len(texts[0])))
    rows = {r.doc_id: r for r in context_tree.score_texts(documents(spark, [noise, *texts]), F.col("doc_id") > 10).collect()}
    a_byte = lambda i, t: rows[i].score / len(t)
    assert a_byte(0, noise) < 1.5 * max(a_byte(i, texts[i - 1]) for i in range(1, 11))
