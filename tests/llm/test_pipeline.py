"""Stages of the corpus pipeline on repeated rows, shared and missing ids and empty tables. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from ballotmap.llm.decontaminate import find_benchmark_items
from ballotmap.llm.language_id import identify, learn_prototypes
from ballotmap.llm.pseudonyms import Pseudonymiser

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def say(rng, parts=("the", "ing", "er", "sh", "wo"), words=40):
    return " ".join("".join(rng.choices(parts, k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(12)
    near = say(rng).split()
    other = [*near[:20], "changed", *near[21:]] * 1
    rows = [(k, say(rng), "en", "a", 1) for k in range(30)]
    rows += [(50, " ".join(near), "en", "a", 1), (51, " ".join(near), "en", "b", 1), (None, " ".join(near), "en", "a", 1), (52, " ".join(other * 5), None, "a", 1)]
    rows += [(51, "another text under an id that a duplicate has", "en", "a", 1)]
    rows += [(60, "a row that is there twice with all its columns", "en", "a", 1)] * 2
    rows += [(None, None, None, None, None), (70, None, "en", "a", 1), (71, "", "en", "a", 1), (72, " . ", "en", None, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_one_row_of_each_group_stays(spark, docs, scratch_dir):
    before, after = texts(docs), texts(pipeline.one_of_each_group(spark, docs, ""))
    gone = before - after
    assert not after - before
    copies = [k for k in before if k[0] in (51, None) and k[1] and len(k[1]) > 100]
    assert gone == Counter([*copies, (60, "a row that is there twice with all its columns")])
    docs.write.parquet(f"{scratch_dir}/d")
    read = spark.read.parquet(f"{scratch_dir}/d")
    assert texts(pipeline.one_of_each_group(spark, read, "")) == after
    assert pipeline.one_of_each_group(spark, read, "").columns == docs.columns
    assert pipeline.one_of_each_group(spark, docs.where("false"), "").count() == 0


def test_rows_with_benchmark_texts_go_whatever_their_ids(spark, scratch_dir):
    rng = random.Random(2)
    item, clean = say(rng, words=30), say(rng, words=60)
    spark.createDataFrame([("i", item), (None, None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, f"{clean} {item}"), (None, f"{clean} {item}"), (1, clean), (None, clean), (2, None), (2, item), (2, item)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], SCHEMA)
    assert texts(pipeline.no_benchmark_items(spark, docs, scratch_dir)) == Counter([(1, clean), (None, clean), (2, None)])
    assert pipeline.no_benchmark_items(spark, docs.where("false"), scratch_dir).count() == 0


def test_language_stage_uses_what_it_recognises(spark):
    rng = random.Random(3)
    rows = [(k, say(rng), "aa", "s", 1) for k in range(40)] + [(100 + k, say(rng, ("ung", "ich", "tz", "ö")), "bb", "s", 1) for k in range(40)]
    rows += [(200, say(rng), None, "s", 1), (None, say(rng, ("ung", "ich", "tz", "ö")), None, "s", 1), (201, "語" * 300, None, "s", 1), (202, "12 34", "aa", "s", 1), (203, None, "aa", "s", 1), (204, "xq", None, "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc_id, r.lang) for r in pipeline.known_language(spark, docs, "").collect()}
    assert {(i, lang) for i, _, lang, *_ in rows[:80]} < got
    assert {(200, "aa"), (None, "bb")} < got and {i for i, _ in got if i and i > 200} == {204}
    assert pipeline.known_language(spark, docs.where("false"), "").count() == 0
    clash = docs.withColumnsRenamed({"source": "found", "n_chars": "row"})
    assert identify(clash, *learn_prototypes(clash)).columns == ["doc_id", "text", "lang", "found", "row", "lang_pred", "score"]


def test_whole_run(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.where("false").write.parquet(f"{scratch_dir}/none/documents.parquet")
    for folder in (scratch_dir, f"{scratch_dir}/none"):
        spark.createDataFrame([("i", "five words are needed here at least")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = pipeline.run(spark, scratch_dir)
    assert got.columns == [*docs.columns, "shard", "slot"]
    rows = got.collect()
    assert 0 < len(rows) and {r.text for r in rows} <= {r.text for r in docs.collect()}
    shards = Counter(r.shard for r in rows)
    assert max(shards.values()) - min(shards[k] for k in range(16)) <= 1
    assert pipeline.run(spark, f"{scratch_dir}/none").count() == 0


def test_benchmark_items_agree_with_comparing_every_window(spark):
    rng = random.Random(21)
    words = [f"w{k}" for k in range(60)]
    items = [(f"i{k}", " ".join(rng.choices(words, k=rng.choice([8, 8, 15, 30])))) for k in range(12)]
    docs = []
    for k in range(60):
        text = rng.choices(words, k=rng.randrange(0, 60))
        if k % 2:
            passage = rng.choice(items)[1].split()
            for _ in range(rng.randrange(0, 3)):
                passage[rng.randrange(len(passage))] = "x"
            text[5:5] = passage
        docs.append((k, " ".join(text)))
    runs = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    expected = {}
    for doc_id, text in docs:
        for item_id, item in items:
            own, n = runs(item.split()), len(item.split())
            for start in range(max(1, len(text.split()) - n + 1)):
                window = runs(text.split()[start : start + n])
                shared = sum((window & own).values())
                score = shared / max(1, sum((window | own).values()))
                if score >= 0.8:
                    expected[doc_id, item_id] = max(score, expected.get((doc_id, item_id), 0))
    got = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert {(r.doc_id, r.item_id): pytest.approx(r.similarity) for r in got.collect()} == expected
    assert len(expected) > 5


def test_long_names_and_time_stamps():
    worker = Pseudonymiser(b"made up for this test")
    for size in (260, 1_000):
        text, count = worker.replace("a" * size + "@example.com")
        assert count == 1 and len(text) == size + 12 and text.endswith("@example.com") and not text.startswith("aaaa")
    for stamp in ("1712345678901", "20240115123045"):
        assert worker.replace(f"at {stamp}.") == (f"at {stamp}.", 0)
    assert worker.replace("card 4111111111111111")[1] == 1


@pytest.fixture()
def scratch_dir(scratch):
    os.makedirs(scratch, exist_ok=True)
    return scratch
