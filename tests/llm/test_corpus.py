"""Corpus operators on small made-up rows: brute force, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from plover.llm import linking, mixing, neighbor_graph, pieces, quality, segmentation, shingle_join, token_counts, toxicity, vector_topk, warc
from plover.llm.common import WorkTables, tokenizer_file
from plover.llm.vectors import usable_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, label string"


@pytest.fixture(scope="module")
def model() -> bytes:
    return tokenizer_file(token_counts.MODEL_FILE)


def documents(spark, texts, ids=None):
    """Rows with extra columns whose names operators use themselves."""
    ids = ids or range(len(texts))
    rows = [(i, t, "en", f"s{n % 2}", None if t is None else len(t), "own", None) for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(words))


ODD = ["", None, " \n\t ", "one", "a  b\n\nc.", "é① 漢字 \x00", "word " * 3_000, "same text here", "same text here"]


def test_token_counts_equal_the_library(spark, model):
    texts = [*ODD, prose(1, 400), "x▁y  ..!! (a).b"]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(documents(spark, texts), model).collect()}
    library = pieces.load(model)
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
    assert token_counts.token_counts(documents(spark, texts).limit(0), model).count() == 0


def test_ids_equal_the_library(spark, model):
    texts = [*ODD, prose(2, 300), "The government of the people, by the people.", "x▁y  ..!! (a).b"]
    rows = {r.doc_id: r for r in segmentation.encode(documents(spark, texts), model).collect()}
    library = pieces.load(model)
    assert {i: r.ids for i, r in rows.items()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {i for i, r in rows.items() if not r.restored} == {i for i, t in enumerate(texts) if "▁" in (t or "")}
    assert segmentation.encode(documents(spark, texts).limit(0), model).count() == 0


def test_best_segmentations_equal_the_library(model):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    # The library only lists N best segmentations where probabilities decide, not merges.
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for i, score in pieces.vocabulary(model).pieces.values():
        proto.pieces[i].score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    own = segmentation.Encoder(model, 6)
    score = lambda ids: sum(map(library.get_score, ids))
    for text in ["hello world", "the same words again and again", prose(3, 12)]:
        _, ids, best, others = own.encode(text)
        found = [ids.tolist()]
        for other in others:
            changed = ids.tolist()
            for c in reversed(other["changes"]):
                changed[c["at"] : c["at"] + c["length"]] = c["ids"]
            found.append(changed)
            assert score(changed) == pytest.approx(other["score"], abs=1e-3)
        assert best == pytest.approx(score(found[0]), abs=1e-3)
        assert [score(f) for f in found] == pytest.approx([score(f) for f in library.nbest_encode_as_ids(text, 6)], abs=1e-3)
        assert len(set(map(tuple, found))) == 6


def test_encoded_texts_decode_to_themselves(spark, model):
    texts = [*ODD, prose(4, 300)]
    encoded = segmentation.encode(documents(spark, texts), model)
    other = F.when(F.size("alternatives") > 0, segmentation.alternative_ids(F.col("best"), F.col("alternatives")[0]["changes"])).otherwise(F.col("best"))
    for row in encoded.select("doc_id", segmentation.decode(F.col("ids"), model).alias("a"), segmentation.decode(other, model).alias("b")).collect():
        assert row.a == row.b == (texts[row.doc_id] or "")


@pytest.mark.parametrize("large_bucket,block", [(linking.LARGE_BUCKET, shingle_join.BLOCK), (1, 2)])
def test_shingle_groups_equal_brute_force(spark, monkeypatch, large_bucket, block):
    monkeypatch.setattr(linking, "LARGE_BUCKET", large_bucket)
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    base = prose(5, 60).split()
    texts = [*ODD, *[" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 60, 7)], " ".join(base), " ".join(base).upper(), " ".join(base[:30])]
    sets = [set(shingle_join.shingle_set(t, 4).tolist()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    rows = shingle_join.jaccard_groups(documents(spark, texts), shingle_join.Shingling(4, 85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = shingle_join.one_per_group(documents(spark, texts), shingle_join.Shingling(4, 85))
    assert kept.columns == documents(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, g in enumerate(group) if i == g}


def test_budget_goes_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, tokens long")
    rows = mixing.leaf_budgets(leaves, ["top", "leaf"], {"top": {"a": 3.0}}, 400, 1).collect()
    assert {r.leaf: round(r.budget) for r in rows} == {"x": 10, "y": 290, "z": 100}


def test_mixture_keeps_to_its_budget(spark):
    docs = documents(spark, [prose(i, 20) for i in range(60)] + ODD)
    chosen = mixing.mix_sources(docs, {"source": F.col("source")}, {}, budget=500, seed=3)
    spent = chosen.groupBy("row.source").agg(F.sum(mixing.word_count(F.col("row.text"))).alias("n")).collect()
    assert len(spent) == 2 and all(200 < r.n <= 250 for r in spent)
    assert mixing.mix_sources(docs.limit(0), {"source": F.col("source")}, {}).count() == 0


def vectors(spark, count: int, size: int = 6):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(size=size)], 0) for i in range(count)]
    rows += [(count + i, rows[0][1], 0) for i in range(9)]
    odd = [None, [], [None] * size, [math.nan] * size, [math.inf] * size]
    return spark.createDataFrame(rows + [(10_000 + i, v, 0) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, label int")


@pytest.mark.parametrize("whole", [True, False])
def test_nearest_vectors_equal_brute_force(spark, whole):
    table = vectors(spark, 300)
    points = {r.vec_id: np.array(r.embedding, dtype=np.float64) for r in table.where("vec_id < 10000").collect()}
    if whole:
        points = {i: np.floor(256 * v) for i, v in points.items()}
        usable = vector_topk.scaled_vectors(table)
        got = vector_topk.nearest(usable, usable.where("id % 50 = 0"), 5)
    else:
        got = neighbor_graph.graph_neighbours(usable_vectors(table), F.col("id") % 50 == 0, 5)
    want = set()
    for q in range(0, 301, 50):
        ranked = sorted((round(-float(v @ points[q]), 6), i) for i, v in points.items() if i != q)
        want |= {(q, n + 1, i) for n, (_, i) in enumerate(ranked[:5])}
    assert {(r.query_id, r.rank, r.vec_id) for r in got.collect()} == want


def test_queries_and_trees_of_several_shards_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_topk, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_topk, "QUERY_ROWS", 3)
    table = vector_topk.scaled_vectors(vectors(spark, 300))
    points = {r.id: np.array(r.vector) for r in table.collect()}
    got = vector_topk.nearest(table, table.where("id % 50 = 0"), 5)
    want = set()
    for q in range(0, 301, 50):
        ranked = sorted((-int(v @ points[q]), i) for i, v in points.items() if i != q and len(v) == len(points[q]))
        want |= {(q, n + 1, i, -score) for n, (score, i) in enumerate(ranked[:5])}
    assert {tuple(r) for r in got.collect()} == want
    final_plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    joins = [line for line in final_plan.splitlines() if "Join" in line and "shard" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_archives_give_back_every_page(spark):
    html = ["<p>é</p>" * 50, "<p>é</p>" * 50, None, "", "short", "short", "x" * 17_000_000]
    pages = spark.createDataFrame([(i, f"http://a.example/ {i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    work = WorkTables(spark, "warc-test")
    warc.write_archives(pages, f"{work.path}/archives", work)
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{work.path}/archives").collect()}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 0) if i == 1 else ("response", None))
        assert i == 1 or bytes(rows[i].payload) == raw


def test_damaged_archives_are_refused():
    record = warc.record_bytes(1, None, b"content", hashlib.sha256(b"content").hexdigest(), None)
    with pytest.raises(ValueError):
        list(warc.members(record[:-9]))
    with pytest.raises(ValueError):
        warc.read_record(next(warc.members(record)).replace(b"\r\n\r\ncontent", b"\r\n\r\nCONTENT"))


def test_machine_learns_what_single_terms_miss():
    # Toxic exactly when one of both terms stands alone: no sum of weights can tell.
    lists = [np.array(x, dtype=np.int64) for x in ([1], [2], [1, 2], [3])] * 50
    toxic = np.array([1, 1, 0, 0] * 50)
    fitted = toxicity.fit_machine(lists, toxic, 0.5)
    scores = [1 / (1 + np.exp(-fitted.margin(np.searchsorted([1, 2, 3], x)))) for x in lists[:4]]
    assert min(scores[:2]) > 0.7 and max(scores[2:]) < 0.5


@pytest.mark.parametrize("query,label", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_documents_are_judged_well(spark, data_root, query, label):
    base = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", label)
    right = query(spark, base).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.97


def test_models_without_labels_still_score(spark):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert docs.select(quality.quality_score(quality.train_quality(docs, none), F.col("text")).alias("s")).where("s between 0 and 1").count() == len(ODD)
    assert docs.select(toxicity.toxicity_score(toxicity.train_toxicity(docs, none), F.col("text")).alias("s")).where("s between 0 and 1").count() == len(ODD)
