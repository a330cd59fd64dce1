"""Fill-in-the-middle texts against a plain version, one text at a time. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ballotmap.llm.fill_middle import fill_in_middle, restored_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text, fim=50, spm=80):
    text = text or ""
    tokens, digest = TOKEN.findall(text), hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(tokens)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= fim:
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(tokens[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < spm:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = random.Random(5)
    alphabet = ["a", "ñ", "語", "🙂", "<", "P>", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x00"]
    texts = [None, "", " ", "\n\n ", "word", " word ", "a <P> b", "x<M>", "<S>", "<P", "P> <S", "<", "same text here", "same text here"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(400)]
    return [*texts, "long ñ text\n" * 150_000]


@pytest.mark.parametrize(("fim", "spm"), [(50, 80), (100, 50)])
def test_agrees_with_cutting_one_text_at_a_time(spark, fim, spm):
    rows = [(k * 3, t, "kept", 7) for k, t in enumerate(made_up_texts())] + [(None, "no id at all", "kept", 7), (3, "an id again", "kept", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, arranged int").repartition(3)
    got = fill_in_middle(docs, fim_percent=fim, spm_percent=spm).withColumn("restored", restored_text())
    assert got.columns == ["doc_id", "text", "arranged", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
    found = got.collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc_id, r.text, fim, spm)
        assert r.restored == (r.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_other_markers_and_an_empty_table(spark):
    marks = ("⟨prefix⟩", "⟨suffix⟩", "⟨middle⟩")
    docs = spark.createDataFrame([(k, f"one two <P> three {k}") for k in range(50)], "doc_id long, text string")
    got = fill_in_middle(docs, fim_percent=100, markers=marks).withColumn("restored", restored_text(markers=marks)).collect()
    assert all(r.restored == r.text and r.form != "plain" and all(m in r.output for m in marks) for r in got)
    assert fill_in_middle(docs.where("false")).withColumn("restored", restored_text()).count() == 0
    with pytest.raises(ValueError, match="markers"):
        fill_in_middle(docs, markers=("<a<", "<b", "<c"))
    assert fill_in_middle(docs.withColumn("text", F.lit(None).cast("string"))).where("form != 'plain' or n != 0").count() == 0
