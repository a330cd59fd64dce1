"""Operators on pages, vectors and whole corpora, on small rows made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ballotmap.llm.components import connected_components
from ballotmap.llm.embedding_dedup import link_vectors
from ballotmap.llm.mixing import mix_sources, planned_copies
from ballotmap.llm.pseudonyms import Pseudonymiser, _luhn, pseudonymise
from ballotmap.llm.sharding import assign_shards
from ballotmap.llm.warc import read_archives, write_archives


def test_components_match_a_search(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 460)] + [(5, 5), (None, 3)]
    own = {x: x for a, b in links if a is not None and a != b for x in (a, b)}
    for a, b in links:
        if a is not None and a != b:
            x, y = own[a], own[b]
            own = {k: min(x, y) if v in (x, y) else v for k, v in own.items()}
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == own
    assert got.count() == len(own)


@pytest.mark.parametrize("range_bytes", [50, 999, 1 << 26])
def test_archives_come_back(spark, scratch, range_bytes):
    """Any byte range works, also one far smaller than a record."""
    rng = random.Random(2)
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 40_000, "<p>é</p>", "\r\n\r\n", "".join(chr(rng.randrange(32, 900)) for _ in range(3000))]
    rows = [(k + 3, h, "http://a.example/\r\nX: y", "z") for k, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, digest string").repartition(2)
    manifest = write_archives(pages, scratch)
    got = {r["page_id"]: r for r in read_archives(manifest, range_bytes).collect()}
    assert len(got) == len(html) == sum(r["records"] for r in manifest.collect())
    first = {}
    for page_id, text, *_ in rows:
        payload = (text or "").encode()
        refers = first.get(payload)
        first.setdefault(payload, page_id)
        r = got[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == ("response" if refers is None else "revisit", refers)
        assert r["payload"] == (payload.decode() if refers is None else None)
    for r in manifest.collect():
        with gzip.open(r["path"].removeprefix("file:")) as f:
            assert f.read().count(b"WARC/1.1\r\n") == r["records"]


def test_archives_of_odd_rows(spark, scratch):
    schema = "page_id long, html string"
    assert read_archives(write_archives(spark.createDataFrame([], schema), scratch)).count() == 0
    got = read_archives(write_archives(spark.createDataFrame([(None, "a"), (4, "a"), (5, "bb"), (6, "bb")], schema), scratch, least_bytes=2))
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in got.collect()) == [
        (0, "response", None), (4, "response", None), (5, "response", None), (6, "revisit", 5)]


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 32))
    vectors = np.concatenate([centres, *(centres[:40] + rng.normal(scale=s, size=(40, 32)) for s in (0.05, 0.15, 0.3)), centres[:9], centres[:1] * 2]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(1000 + k, v, None) for k, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(rows)
    found = sum(got[k]["n_links"] for k in range(len(vectors)))
    assert 0.9 * linked.sum() <= found <= linked.sum()
    assert all(got[k]["n_links"] <= linked[k].sum() for k in range(len(vectors)))
    assert all((got[1000 + k]["n_links"], got[1000 + k]["component_id"], got[1000 + k]["kept"]) == (0, 1000 + k, True) for k in range(len(odd)))
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in got.values())
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(5)
    rows = []
    for length in (3, 24, 70):  # three texts' embeddings of each model, each with a close copy
        centres = rng.normal(size=(150, length))
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        rows += [v.tolist() for v in np.concatenate([centres, centres + rng.normal(scale=0.02 / np.sqrt(length), size=centres.shape)])]
    rows += [[1.0, 2.0], [2.0, 4.0], [1.0, 2.0, 0.0]]
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    for first in (0, 300, 600):
        assert all(got[first + k]["component_id"] == got[first + k + 150]["component_id"] for k in range(150))
        assert {got[first + k]["component_id"] // 300 for k in range(300)} == {first // 300}
    assert [got[900 + k]["n_links"] for k in range(2)] == [1, 1]


@pytest.mark.parametrize("shared", [0.0, 0.3])
def test_vectors_near_the_threshold_are_linked(spark, shared):
    """Pairs at cosine 0.90 to 0.92 in 64 dimensions, also where all vectors have a large mean in common."""
    rng = np.random.default_rng(7)
    mean = np.full(64, np.sqrt(shared / 64))

    def draw(n):
        x = rng.normal(size=(n, 64))
        x = mean + x * np.sqrt(1 - shared) / np.linalg.norm(x, axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    one, other, cosine = draw(1000), draw(1000), rng.uniform(0.9001, 0.92, (1000, 1))
    other -= (other * one).sum(axis=1, keepdims=True) * one
    two = cosine * one + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([one, two]))]
    got = {r["vec_id"]: r["component_id"] for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(got[k] == got[k + 1000] for k in range(1000)) >= 970


def test_shards_are_even_and_move_little(spark):
    docs = spark.createDataFrame([(k if k % 50 else None, f"t{k}", "old") for k in range(4003)], "doc_id long, text string, shard string")
    got = assign_shards(docs, 16)
    assert got.columns == ["doc_id", "text", "shard", "slot"]
    slots = defaultdict(list)
    for r in got.collect():
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 16 and {len(s) for s in slots.values()} == {250, 251}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    before, after = ({r["text"]: r["shard"] for r in assign_shards(docs, n, slack=0.25).collect()} for n in (16, 17))
    assert sum(before[t] != after[t] for t in before) < 0.3 * len(before)
    assert max(Counter(before.values()).values()) <= 1.25 * 4003 / 16
    assert assign_shards(docs.limit(0), 16).count() == 0


def test_mixture_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(k, " ".join("w" * rng.randrange(1, 3) for _ in range(rng.randrange(0, 60))), s) for k, s in enumerate(["a"] * 2000 + ["b"] * 900 + ["Z"] * 50 + [None] * 300)]
    rows += [(9000, None, "a"), (None, "x y", "b"), (7, "x y z", "b"), (7, "x y z", "b")]
    docs = spark.createDataFrame([(*r, 1, "q") for r in rows], "doc_id long, text string, source string, size int, copies string")
    size = Counter()
    for _, text, source in rows:
        size[source] += len((text or "").split())
    got = planned_copies(docs).collect()
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r["copies"] <= 3 and r["source_size"] == size[r["row"]["source"]]
        taken[r["row"]["source"]] += r["copies"] * r["size"]
        target[r["row"]["source"]] = r["target"]
    assert len(got) == len(rows)
    # Z stands first with weight 5 and null last with weight 5 again; both stop at three times their size.
    total = sum(size.values())
    rest = total - 3 * size["Z"] - 3 * size[None]
    assert target == pytest.approx({"Z": 3 * size["Z"], None: 3 * size[None], "a": rest * 2 / 3, "b": rest / 3})
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in got)
    assert planned_copies(docs.limit(0)).count() == 0


def test_pseudonyms_keep_formats(spark):
    """All values are made up for the test."""
    values = {
        "card": "4111 1111 1111 1111", "card2": "9807915762804490", "mail": "Jo.smith-7@mail3.example.com", "ip": "97.51.17.173", "phone": "+1 (017) 555-7713",
        "date": "2024-02-29", "date2": "31.12.1999", "iban": "GB82 WEST 1234 5698 7654 32", "national": "123-45-6789", "secret": "b44e15e09fd311c3cf3163b66d5a9875b883d8ce",
    }
    text = "; ".join(f"{v}." for v in values.values())
    plain = "version 3.0 of 2021, 12:30, 300.1.2.3, 2023-02-30, GB82 WEST 1234 5698 7654 33"
    docs = spark.createDataFrame([(1, text, "a"), (2, f"{values['card']} again", "b"), (3, plain, "c"), (4, None, "d"), (5, "", "e")], "doc_id long, text string, n_replaced string")
    got = {r["doc_id"]: r for r in pseudonymise(docs, "key").collect()}
    new = [v.removesuffix(".") for v in got[1]["text"].split("; ")]
    assert got[1]["n_replaced"] == len(values)
    for old, v in zip(values.values(), new, strict=True):
        assert v != old and len(v) == len(old) or "." in old
        if "@" not in old and "." not in old:
            assert [c.isdigit() or c.isalpha() for c in v] == [c.isdigit() or c.isalpha() for c in old]
    digits = new[0].replace(" ", "")
    assert (_luhn(digits[:-1]) + int(digits[-1])) % 10 == 0
    assert got[2]["text"] == f"{new[0]} again"
    assert (got[3]["text"], got[3]["n_replaced"]) == (plain, 0)
    assert (got[4]["text"], got[4]["n_replaced"], got[5]["text"]) == (None, 0, "")


def test_neighbouring_values_keep_their_pseudonyms():
    """All values are made up for the test."""
    worker = Pseudonymiser(b"key")
    values = [
        "+1 (826) 555-4081", "+1 826 555 4081", "+49 30 5550 4081", "190.137.223.204", "2024-02-29", "31.12.1999", "123-45-6789", "9807915762804490", "4111 1111 1111 1111",
        "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32", "NO9386011117947", "jo@mail3.example.com",
    ]
    alone = {v: worker.replace(v) for v in values}
    assert all(new != v and n == 1 for v, (new, n) in alone.items())
    for a in values:
        for b in values:
            assert worker.replace(f"{a} {b}") == (f"{alone[a][0]} {alone[b][0]}", 2), (a, b)
    for a in ("+1 (826) 555-4081", "9807915762804490", "ES91 2100 0418 4502 0005 1332"):
        for word in ("USD", "42", "2021", "2.5", "EURO 7"):
            assert worker.replace(f"{a} {word}") == (f"{alone[a][0]} {word}", 1), (a, word)


def test_permutations_are_one_to_one():
    worker = Pseudonymiser(b"key")
    for size in (1, 2, 10, 1000, 73_049 // 20):
        assert sorted(worker.permute(k, size, "date") for k in range(size)) == list(range(size))
