"""Token counts of byte-level BPE vocabularies, by merging many pieces of text at once.

A text is cut before each blank that follows a non-blank character; no pre-token of a byte-level
vocabulary crosses such a cut. The distinct pieces a worker has not met yet are split into
pre-tokens and held as one ragged array of symbols. In each step every pre-token merges its own pair
of lowest rank, all at the same time, until no pair has a rank. The symbols left are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.llm.pieces import pieces

#: Split pattern of byte-level vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A worker remembers the counts of pieces up to so many characters in all.
REMEMBERED_CHARS = 32_000_000
NONE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class MergeTable:
    """Merge ranks of a byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        before = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without normalizer or added leading blank are supported")
        ids = spec["model"]["vocab"]
        self.size = max(ids.values()) + 1
        self.bytes = np.array([ids[c] for c in byte_symbols()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, int] = {}
        self.held = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge_counts(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each non-empty pre-token."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        symbol = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), counts)
        rank = np.full(len(symbol), NONE)  # of the pair that starts here
        pair = np.flatnonzero(word[1:] == word[:-1])
        rank[pair] = self._rank(symbol[pair], symbol[pair + 1])
        while len(symbol):
            start = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, start), np.diff(start, append=len(word)))
            live = least < NONE
            if not live.all():
                symbol, word, rank, least = symbol[live], word[live], rank[live], least[live]
            hit = np.flatnonzero(rank == least)
            if not len(hit):
                break
            # In a run such as aaaa with the pair (a, a), every other place merges, from the left.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            counts -= np.bincount(word[hit], minlength=len(counts))
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[hit] = True
            symbol, word, rank, changed = symbol[keep], word[keep], rank[keep], changed[keep]
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            inner = again[again < len(word) - 1]
            inner = inner[word[inner] == word[inner + 1]]
            rank[again] = NONE
            rank[inner] = self._rank(symbol[inner], symbol[inner + 1])
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text; special tokens inside a text count as one each."""
        cut = [pieces(t) for t in texts]
        new = list(set().union(*cut).difference(self.known))
        if self.held > REMEMBERED_CHARS:
            self.known, self.held = {}, 0
            new = list(set().union(*cut))
        words, owner, total = [], [], np.zeros(len(new), np.int64)
        for k, piece in enumerate(new):
            parts = [piece]
            if self.special.search(piece):
                parts = self.special.split(piece)
                total[k] = len(parts) - 1
            for part in parts:
                found = PRE_TOKEN.findall(part)
                words += found
                owner += [k] * len(found)
        if words:
            counts = self.merge_counts([w.encode() for w in words])
            total += np.bincount(owner, counts, len(new)).astype(np.int64)
        self.known.update(zip(new, total.tolist(), strict=True))
        self.held += sum(map(len, new))
        return [sum(map(self.known.__getitem__, c)) for c in cut]


_TABLES: dict[int, MergeTable] = {}


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text, ...).

    ``vocabulary_path`` is a byte-level BPE file that the driver can read; its content travels with
    the job. Counts equal those of the tokenizers library without added special tokens. A null text
    counts as empty (0 tokens). Repeated rows and ids stay as they are, other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(vocabulary.value)
        if key not in _TABLES:
            _TABLES[key] = MergeTable(vocabulary.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                n = _TABLES[key].count(part.column(2).to_pylist())
                yield pa.record_batch({"doc_id": part.column(0), "n_bytes": part.column(1), "n_tokens": pa.array(n, pa.int64())})

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
