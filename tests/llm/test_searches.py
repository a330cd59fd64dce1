"""Ranked text search and inner-product search against brute force, on small rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ballotmap.llm import inner_products, ranked_search
from ballotmap.llm.inner_products import top_inner_products
from ballotmap.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_hand(docs, queries, k):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    lengths = [sum(b.values()) for _, b in bags]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item_id, text in set(queries):
        scored = []
        for (doc_id, bag), n in zip(bags, lengths):
            score = 0
            for t in terms(text):
                if bag[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    score += w * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * (75 + 25 * n * n_docs // total)))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = [f"{c}{k}" for c in "abcdeñ" for k in range(60)] + ["the"] * 200 + ["Of"] * 100
    docs = [(k * 2, " ".join(rng.choices(words, k=rng.randrange(1, 80)))) for k in range(900)]
    docs += [(2_000 + k, docs[5][1]) for k in range(40)]
    docs += [(3_000, None), (3_001, ""), (3_002, "... --"), (None, "a1 a2 a3"), (3_003, "the " * 50_000), (0, "a1 again ñ1"), (3_004, "\x00語 x_y")]
    queries = [(f"q{k}", " ".join(rng.choices(words, k=12))) for k in range(30)]
    queries += [("copy", docs[5][1]), ("copy", docs[5][1]), (None, "A1-a2, A3"), ("two", "a1"), ("two", "語 x"), ("none", "unheard"), ("null", None), ("empty", "")]
    return docs, queries


@pytest.mark.parametrize(("segment", "block"), [(4_000_000, 8_000_000), (500, 700)])
def test_ranked_search_agrees_with_scoring_every_document(spark, monkeypatch, corpus, segment, block):
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block)
    docs, queries = corpus
    table = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, item string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id string, text string, doc_id int")
    got = sorted((tuple(r) for r in rank_documents(table, asked, 20).collect()), key=str)
    assert got == ranked_by_hand(docs, queries, 20)


def test_lists_are_read_only_until_no_other_document_can_win(monkeypatch):
    rng = np.random.default_rng(4)
    held = rng.random((3_000, 6)) < 0.5
    impact = rng.integers(1, 1_000, held.shape) * held
    impact[7:12] = 999_000  # five clear winners with equal scores
    doc, term = np.nonzero(impact)
    lists = ranked_search.ImpactLists(len(impact), doc, term, impact[doc, term], 6)
    factors = np.array([5, 1, 2, 9])
    totals = impact[:, [0, 2, 3, 5]] @ factors
    for depth in (1, 64):
        monkeypatch.setattr(ranked_search, "FIRST_DEPTH", depth)
        for k in (5, 9, 4_000):
            docs, scores = lists.search(np.array([0, 2, 3, 5]), factors, k, 1)
            kth = np.sort(totals)[-min(k, len(totals))]
            assert sorted(docs) == np.flatnonzero((totals >= kth) & (totals > 0)).tolist()
            assert (scores == totals[docs]).all()
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 8)
    read = []
    monkeypatch.setattr(ranked_search.np, "unique", lambda x, unique=np.unique: read.append(len(x)) or unique(x))
    lists.search(np.array([0, 2, 3, 5]), factors, 5, 1)
    assert sum(read) < 100


def test_ranked_search_of_nothing(spark, corpus):
    docs = spark.createDataFrame(corpus[0][:3], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "a1 b2 the")], "item_id string, text string")
    assert rank_documents(docs.where("false"), asked).count() == 0
    assert rank_documents(docs, asked.where("false")).count() == 0


def products_by_hand(rows, queries, k):
    def whole(v):
        if v is None or any(x is None or not math.isfinite(x) for x in v):
            return None
        return tuple(math.floor(256 * x) for x in v)

    known = [(i, whole(v)) for i, v in rows if i is not None and whole(v) is not None]
    out = []
    for q, v in {(i, whole(v)) for i, v in queries if i is not None and whole(v) is not None}:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in known if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4_000_000, 40])
def test_inner_products_agree_with_comparing_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(inner_products, "BLOCK_COMPONENTS", block)
    rng = random.Random(2)
    rows = [(k, [rng.choice([0.0, rng.uniform(-1, 1)]) for _ in range(rng.choice([8, 8, 8, 3, 11]))]) for k in range(600)]
    rows += [(1_000 + k, rows[10][1]) for k in range(30)]
    rows += [(2_000, None), (2_010, [1.0, None]), (2_020, [float("nan")]), (2_030, [1.0, float("inf")]), (2_040, []), (2_050, [0.0] * 8), (None, [1.0] * 8), (2_060, [-0.001] * 8)]
    schema = "vec_id long, embedding array<float>, score string"
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], schema).repartition(3)
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    asked = table.where("vec_id % 10 = 0")
    got = sorted(tuple(r) for r in top_inner_products(table, asked.union(asked)).collect())
    assert got == products_by_hand(rows, [r for r in rows if r[0] is not None and r[0] % 10 == 0], 5)
    assert top_inner_products(table.where("false"), table.where("false")).count() == 0
    assert top_inner_products(table.where("vec_id < 3"), table.where("vec_id = 1")).count() == 2


def test_codes_and_links_are_not_broadcast(spark):
    from ballotmap.llm.embedding_dedup import _near_codes, _verified

    codes = spark.createDataFrame([(1, 2, 0, [5, 6]), (2, 2, 0, [5, 9])], "vec_id long, length int, print long, values array<long>")
    pairs = _near_codes(codes, 20, 0.9)
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1])], "vec_id long, embedding array<float>")
    found = _verified(pairs, vectors, 0.9)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
