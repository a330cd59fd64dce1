"""Operators on documents against brute-force versions, on small rows made up for the test."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ballotmap.llm import ngram_join
from ballotmap.llm.decontaminate import find_benchmark_items, remove_contaminated
from ballotmap.llm.language_id import identify, learn_prototypes, predict_languages
from ballotmap.llm.ngram_join import linked_groups
from ballotmap.llm.pieces import pieces
from ballotmap.llm.token_counts import token_counts
from ballotmap.llm.token_ids import EliasFano, PieceEncoder, read_token_ids, write_token_ids
from ballotmap.session import BATCH_BYTES, materialize

DOCS = "doc_id long, text string, shard int, slot string, component long, size string"


def made_up(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Near copies, exact copies, short, blank, null and very long texts, all made up."""
    rng = random.Random(3)
    out: list[str | None] = [None, "", "  \n", "One", "one", "two words", "Two  words", "a b c", "<|endoftext|> a  b\n c"]
    for _ in range(12):
        base = made_up(rng, rng.randrange(20, 120)).split()
        out += [" ".join(base)] * rng.choice([1, 1, 3])
        for _ in range(6):
            near = base[:]
            for _ in range(rng.randrange(1, 5)):
                near[rng.randrange(len(near))] = "edit" + str(rng.randrange(9))
            out.append(" ".join(near).upper() if rng.random() < 0.3 else "\t".join(near))
    out += [made_up(rng, 20_000), made_up(rng, 5)]
    return out


def table(spark, texts):
    return spark.createDataFrame([(k * 7, t, 1, "x", 2, "y") for k, t in enumerate(texts)], DOCS).repartition(5)


def groups_by_hand(texts, width, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    own = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = own[a], own[b]
                own = [min(x, y) if k in (x, y) else k for k in own]
    return {k * 7: (len(s), own[k] * 7) for k, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_match_all_pairs(spark, texts, width, percent):
    got = {r[0]: (r[1], r[2]) for r in linked_groups(table(spark, texts), width, percent).collect()}
    assert got == groups_by_hand(texts, width, percent)


def test_groups_of_a_large_near_copy_cluster(spark, monkeypatch):
    """Many near copies of one text, in blocks far smaller than the group."""
    from ballotmap.llm import ngram_join

    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 8)
    rng = random.Random(5)
    base = made_up(rng, 60).split()
    near = []
    for k in range(90):
        own = base[:]
        for _ in range(rng.randrange(0, 5)):
            own[rng.randrange(60)] = f"edit{k}"
        near.append(" ".join(own))
    got = {r[0]: (r[1], r[2]) for r in linked_groups(table(spark, near), 4, 85).collect()}
    assert got == groups_by_hand(near, 4, 85)


def test_groups_of_odd_rows(spark):
    assert linked_groups(spark.createDataFrame([], DOCS)).count() == 0
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (3, "c d"), (2, "A  b")], "doc_id long, text string")
    assert sorted(map(tuple, linked_groups(rows).collect()), key=str) == sorted([(1, 1, 1), (1, 1, 1), (None, 1, None), (3, 1, 3), (2, 1, 1)], key=str)


def test_linking_hands_workers_small_batches(spark, monkeypatch):
    """Blocks of documents are large rows; the session's own limit holds again afterwards."""
    limits, before = [], spark.conf.get(BATCH_BYTES)
    monkeypatch.setattr(ngram_join, "materialize", lambda df, name: limits.append(spark.conf.get(BATCH_BYTES)) or materialize(df, name))
    linked_groups(table(spark, ["a b c d e f g h", "a b c d e f g h", "i j"])).collect()
    assert set(limits) == {"8m"}
    assert spark.conf.get(BATCH_BYTES) == before != "8m"


def test_benchmark_items_are_found(spark):
    rng = random.Random(8)
    items = [made_up(rng, n) for n in (15, 30, 57)] + [None, "too short", ""]
    near = items[2].split()
    near[3] = "changed"
    docs = [
        made_up(rng, 40) + ". " + items[0].upper() + "! " + made_up(rng, 40), items[1], items[0] + " " + items[2], made_up(rng, 300), None, "", " ".join(near),
        made_up(rng, 8000) + " " + items[1], items[2][: len(items[2]) // 2], "too short",
    ]
    bench = spark.createDataFrame([(k, t, "x") for k, t in enumerate(items)], "item_id long, text string, doc_id string")
    found = find_benchmark_items(table(spark, docs), bench).collect()
    assert sorted((r["doc_id"] // 7, r["item_id"]) for r in found) == [(0, 0), (1, 1), (2, 0), (2, 2), (6, 2), (7, 1)]
    assert {r["start"] for r in found if r["doc_id"] == 0} == {40}
    kept = remove_contaminated(table(spark, docs), bench)
    assert kept.columns == table(spark, docs).columns
    assert sorted(r["doc_id"] // 7 for r in kept.collect()) == [3, 4, 5, 8, 9]
    assert find_benchmark_items(table(spark, docs), bench.limit(0)).count() == 0
    assert find_benchmark_items(table(spark, []), bench).count() == 0


def test_repeated_benchmark_items_are_found(spark):
    """A repeated row, one id with two texts, a null id, and a document id with two texts."""
    rng = random.Random(9)
    items = [made_up(rng, 30) for _ in range(4)]
    bench = spark.createDataFrame([(0, items[0]), (0, items[0]), (5, items[0]), (1, items[1]), (1, items[2]), (None, items[3])], "item_id long, text string")
    rows = [(k, t) for k, t in enumerate([*items, made_up(rng, 50)])] + [(9, items[0]), (9, items[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r["doc_id"], r["item_id"], r["similarity"]) for r in find_benchmark_items(docs, bench).collect()]
    assert sorted(found, key=str) == [(0, 0, 1.0), (0, 5, 1.0), (1, 1, 1.0), (2, 1, 1.0), (3, None, 1.0), (9, 0, 1.0), (9, 1, 1.0), (9, 5, 1.0)]
    assert [r["doc_id"] for r in remove_contaminated(docs, bench).collect()] == [4]


def test_pieces_join_to_the_text():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "b'", " ", " ", "\n", "\x01", "\xa0", "é"], k=rng.randrange(12)))
        cut = pieces(text)
        assert "".join(cut) == text
        assert all(c[0] == " " for c in cut[1:])


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(texts):
    rng = random.Random(2)
    parts = ["a", "b", "'s", "'", "  ", " ", "\n", "\t", "é", "日本", "1", "23", "!", "...", "<|endoftext|>", "aaaaaaaa", "don't", "\x1c", "\x85", "🙂", "  \n "]
    return [*texts, *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)), "x" * 30_000]


def test_token_counts_equal_the_library(spark, texts, vocabulary):
    texts = odd_texts(texts)
    library = Tokenizer.from_file(vocabulary)
    for r in token_counts(table(spark, texts), vocabulary).collect():
        text = texts[r["doc_id"] // 7] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 512)
    assert token_counts(table(spark, []), vocabulary).count() == 0


def test_token_ids_come_back(spark, texts, vocabulary, scratch):
    texts = odd_texts(texts)
    library, start = Tokenizer.from_file(vocabulary), 0
    manifest = write_token_ids(table(spark, texts), vocabulary, scratch)
    got = {r["doc_id"]: r for r in read_token_ids(spark, manifest).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        r = got[k * 7]
        assert (r["start"], r["n_tokens"], r["ids_crc32"], bytes(r["ids"])) == (start, len(ids), zlib.crc32(packed), packed)
        start += len(ids)
    empty = write_token_ids(table(spark, []), vocabulary, scratch)
    assert read_token_ids(spark, empty).count() == 0


def test_document_boundaries_come_back():
    import numpy as np

    rng = np.random.default_rng(4)
    for values in (np.array([0]), np.array([0, 0, 0]), np.cumsum(rng.integers(0, 900, 3000)), np.array([5, 10**12]), np.cumsum(rng.integers(0, 2, 500))):
        kept, size = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
        assert size == len(EliasFano.encode(values).to_bytes())
        assert kept.values().tolist() == values.tolist()
        assert [kept[k] for k in range(len(values))] == values.tolist()


def test_words_are_encoded_once_with_and_without_punctuation(vocabulary):
    """Texts made up for the test, with contractions, special tokens and unusual white space."""
    texts = ["the cat, the cat! a cat", "don't y'all/z a'b c_d é'sx", "w<|endoftext|>x, y", "a  b\n\nc\x01d", "", "x.\ny\n"]
    with open(vocabulary, encoding="utf-8") as f:
        encoder = PieceEncoder(f.read())
    whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, f"<u{encoder.width}").tolist() for ids in encoder.encode(texts)] == whole
    assert " cat" in encoder.known and " cat," not in encoder.known


def test_few_texts_of_a_batch_are_held_at_once():
    from ballotmap.llm import language_id

    class Column(list):
        def slice(self, start, length):
            return Column(self[start : start + length])

        def to_pylist(self):
            assert len(self) <= language_id.HELD_TEXTS
            return list(self)

    rows = range(3 * language_id.HELD_TEXTS + 1)
    assert [r for (r,) in language_id._slices(Column(rows))] == list(rows)


def test_languages(spark):
    """Two invented languages with letters in common; every fourth document or so is held out."""
    rng = random.Random(6)
    say = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40)).capitalize()
    languages = {"aa": ["the", "ing", "er", "sh"], "bb": ["ung", "ich", "er", "sch"]}
    rows = [(k, say(languages[lang]), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None), (None, say(languages["aa"]), None)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, lang string, score string")
    got = predict_languages(docs).collect()
    assert all(r["lang_pred"] == r["lang"] for r in got if r["doc_id"] is not None and r["doc_id"] < 900)
    assert {(r["lang_pred"], r["score"]) for r in got if r["doc_id"] in (900, 901, 902)} == {("und", 0.0)}
    assert [r["lang_pred"] for r in got if r["doc_id"] is None] == ["aa"]
    assert all(0 <= r["score"] <= 1 for r in got)
    assert predict_languages(docs.limit(0)).count() == 0
    nothing = identify(docs, *learn_prototypes(docs.withColumn("lang", F.lit(None).cast("string"))))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    """One document in 3,000 is enough; the texts are made up."""
    rows = [(f"the thing {k}", "aa") for k in range(3000)] + [("ich sung", "bb"), ("12 !", "cc")]
    languages, _ = learn_prototypes(spark.createDataFrame(rows, "text string, lang string"), fit_rows=20)
    assert languages == ["aa", "bb"]


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_labels_stay(spark, label):
    texts = ["the first text", "日本", None, "", "12 !"]
    docs = spark.createDataFrame([(k, t, label) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]
