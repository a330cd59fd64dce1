"""Token-id files: flat id arrays with Elias-Fano coded document boundaries.

A shard is two files. ``.ids`` holds the ids of all its documents one after the other, as
little-endian unsigned integers of 2 bytes if the vocabulary allows it, else of 4, ready to be mapped
into memory. ``.docs`` holds where each document starts: the low bits of every boundary packed
together and the high bits in unary, about 2 bits plus log2(ids per document) for each document.
Every 64th one-bit's position is kept, so that a boundary is found without reading the others. The
doc_ids follow in the same form, counted from the smallest.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballotmap.llm.pieces import MARK, line_pieces, mark_lines
from ballotmap.llm.storage import create_file, open_file
from ballotmap.session import materialize

SAMPLE = 64
#: A shard is closed after so many ids or documents.
SHARD_IDS, SHARD_DOCS = 1 << 26, 1 << 20
#: A worker remembers the ids of pieces up to so many characters in all.
REMEMBERED_CHARS = 16_000_000
#: So many pieces are encoded as one text.
JOINED = 64
#: Texts are encoded in slices of at most so many rows and about so many characters.
SLICE_ROWS, SLICE_CHARS = 4096, 8_000_000
#: A piece of words in Latin letters, perhaps with full stops, commas and line ends: its pre-tokens are plain.
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+[.,]?(?:\n[A-Za-zÀ-ÖØ-öø-ɏ]+[.,]?)*")
_WORD_END = r"(\p{L})([!-/:-@\[-`{-~])"
MANIFEST = "part int, shard int, path string, docs long, ids long, width int"
_ENCODERS: dict[int, PieceEncoder] = {}


class EliasFano:
    """An ascending list of integers from 0 to 2^64 - 1 in near-minimal space, with access by index."""

    def __init__(self, n: int, bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.bits, self.low, self.high, self.samples = n, bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, values = len(values), values.astype(np.uint64)
        bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def values(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Values ``start`` to ``stop``, selected from the nearest sampled one-bits on."""
        stop = self.n if stop is None else min(stop, self.n)
        if start >= stop:
            return np.zeros(0, np.uint64)
        first, last = start // SAMPLE, (stop - 1) // SAMPLE + 1
        place = int(self.samples[first])
        end = int(self.samples[last]) if last < len(self.samples) else 8 * len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[place // 8 : (end + 7) // 8], bitorder="little")[place % 8 :]) + place
        high = (ones[start - first * SAMPLE : stop - first * SAMPLE] - np.arange(start, stop)).astype(np.uint64)
        place, end = start * self.bits, stop * self.bits
        low = np.unpackbits(self.low[place // 8 : (end + 7) // 8], bitorder="little")[place % 8 :][: end - place]
        return (high << np.uint64(self.bits)) + low.reshape(stop - start, self.bits).astype(np.uint64) @ (np.uint64(1) << np.arange(self.bits, dtype=np.uint64))

    def __getitem__(self, i: int) -> int:
        return int(self.values(i, i + 1)[0])

    def to_bytes(self) -> bytes:
        head = struct.pack("<5q", self.n, self.bits, len(self.low), len(self.high), len(self.samples))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The list at the start of ``data`` and the number of bytes it takes."""
        n, bits, low, high, samples = struct.unpack_from("<5q", data)
        parts = np.frombuffer(data, np.uint8, low + high, 40)
        end = 40 + low + high
        return cls(n, bits, parts[:low], parts[low:], np.frombuffer(data, "<u4", samples, end)), end + 4 * samples


def _byte_names() -> dict[int, int]:
    """Characters by which byte-level vocabularies write bytes: printable ones stand for themselves, the others follow from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)} | {1: 1, 2: 2}  # these mark cuts


BYTE_NAMES = _byte_names()


class PieceEncoder:
    """Ids of whole texts as packed integers; recurring pieces of text are encoded once."""

    def __init__(self, vocabulary: str):
        # A task has one core; the library would start a thread for each core of the machine in every worker.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        spec = json.loads(vocabulary)
        before = spec["pre_tokenizer"] or {}
        self.cut = line_pieces if before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not spec["normalizer"] else lambda text: [text]
        sizes = [(i, len(token)) for token, i in spec["model"]["vocab"].items()] + [(t["id"], len(t["content"].encode())) for t in spec["added_tokens"]]
        special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.mark = (lambda text: None if special.search(text) else mark_lines(text)) if self.cut is line_pieces else lambda text: None
        self.bytes = np.zeros(max(i for i, _ in sizes) + 1, np.int64)
        for i, size in sizes:
            self.bytes[i] = size
        self.known: dict[str, bytes] = {}
        self.held = 0
        # The same model for text that is cut into pre-tokens already, without the search for them.
        marks = {"type": "Split", "pattern": {"String": "\x01"}, "behavior": "Removed", "invert": False}
        self.words = Tokenizer.from_str(json.dumps(spec | {"pre_tokenizer": marks, "added_tokens": [], "post_processor": None}))

    def _learn(self, new: list[str]) -> None:
        """Encode pieces in runs if their pre-tokens are the same wherever they stand, and the others alone."""
        words = [p for p in new if _WORD.fullmatch(p)] if self.cut is line_pieces else []
        others = set(new).difference(words)
        runs = [p for p in others if p[:1] == " " and not p[-1].isspace()] if self.cut is line_pieces else []
        alone = list(others.difference(runs))
        marked = "\x02".join("\x01".join(words[k : k + JOINED]) for k in range(0, len(words), JOINED))
        for mark, cut in ((".", "\x01."), (",", "\x01,"), ("\n", "\x01\n\x01")):
            marked = marked.replace(mark, cut)
        self._learn_runs(self.words, words, marked.encode().decode("latin-1").translate(BYTE_NAMES).split("\x02"))
        self._learn_runs(self.tokenizer, runs, ["".join(runs[k : k + JOINED]) for k in range(0, len(runs), JOINED)])
        for piece, e in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            self.known[piece] = np.array(e.ids, f"<u{self.width}").tobytes()

    def _learn_runs(self, tokenizer: Tokenizer, pieces: list[str], runs: list[str]) -> None:
        """Encode ``runs`` of the pieces; their ids fall into those of the pieces by length in bytes."""
        if pieces:
            ids = np.concatenate([np.array(e.ids, f"<u{self.width}") for e in tokenizer.encode_batch_fast(runs, add_special_tokens=False)])
            ends = np.cumsum(np.fromiter((len(p.encode()) for p in pieces), np.int64, len(pieces)))
            cuts = ((np.searchsorted(np.cumsum(self.bytes[ids]), ends) + 1) * self.width).tolist()
            packed = ids.tobytes()
            self.known.update(zip(pieces, (packed[a:b] for a, b in zip([0, *cuts], cuts)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        marked = [self.mark(t) for t in texts]
        odd = [k for k, m in enumerate(marked) if m is None]
        usual = pa.array([m for m in marked if m is not None], pa.string())
        # A pre-token of letters ends before punctuation, so words are the same pieces with and without it.
        usual = pc.split_pattern(pc.replace_substring_regex(usual, _WORD_END, rf"\1{MARK}\2"), MARK)
        lists = [usual, pa.array([self.cut(texts[k]) for k in odd], pa.list_(pa.string()))]
        # Each distinct piece is looked up once; the ids of all pieces are then gathered by its number.
        pieces = pa.concat_arrays([x.flatten() for x in lists]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.known]
        self._learn(new)
        packed = [self.known[p] for p in distinct]
        if self.held < REMEMBERED_CHARS:
            self.held += sum(map(len, new))
        else:  # what came first, and so is likely to be frequent, stays
            for piece in new:
                del self.known[piece]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // self.width
        number = pieces.indices.to_numpy()
        count = sizes[number]
        ends = np.cumsum(count)
        total = int(ends[-1]) if len(ends) else 0
        place = np.repeat(((np.cumsum(sizes) - sizes)[number] - (ends - count)).astype(np.int32), count)
        place += np.arange(total, dtype=np.int32)
        ids = np.frombuffer(b"".join(packed), f"<u{self.width}")[place]
        lengths = np.concatenate([pc.list_value_length(x).to_numpy(zero_copy_only=False) for x in lists]).astype(np.int64)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        found = {k: ids[a:b].tobytes() for k, a, b in zip([k for k, m in enumerate(marked) if m is not None] + odd, bounds, bounds[1:], strict=False)}
        return [found[k] for k in range(len(texts))]


def write_token_ids(docs: DataFrame, vocabulary_path: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write the token ids of all texts below ``folder`` in ascending doc_id order; return the manifest.

    The manifest has a row for each shard: (part, shard, path, docs, ids, width), in the order of
    the documents by (part, shard). Each document ends with ``end_id``. A null text counts as empty.
    Rows without doc_id come first, rows with equal doc_ids lie together in any order. An empty table
    writes no shard. Files of a task that failed are not in the manifest.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(vocabulary.value)
        if key not in _ENCODERS:
            _ENCODERS[key] = PieceEncoder(vocabulary.value)
        encoder = _ENCODERS[key]
        end = end_id.to_bytes(encoder.width, "little")
        part, shard, out = TaskContext.get().partitionId(), 0, None
        path, doc_ids, ends = "", [], [0]

        def closed() -> pa.RecordBatch:
            out.close()
            missing = sum(x is None for x in doc_ids)
            with create_file(f"{path}.docs") as index:
                known = np.array(doc_ids[missing:], np.int64)
                least = known[:1].sum()
                index.write(EliasFano.encode(np.array(ends, np.int64)).to_bytes())
                index.write(struct.pack("<2q", missing, least) + EliasFano.encode(known.view(np.uint64) - least.view(np.uint64)).to_bytes())
            return pa.record_batch([pa.array([x]) for x in (part, shard, path, len(doc_ids), ends[-1], encoder.width)], ["part", "shard", "path", "docs", "ids", "width"])

        for batch in batches:
            chars = np.cumsum(pc.utf8_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
            start = stop = 0
            while start < len(batch):
                before = chars[start - 1] if start else 0
                stop = min(start + SLICE_ROWS, max(start + 1, int(np.searchsorted(chars, before + SLICE_CHARS, "right"))))
                if out is None:
                    path, doc_ids, ends = f"{folder}/{part:06d}-{shard:04d}-{uuid.uuid4().hex}", [], [0]
                    out = create_file(f"{path}.ids")
                rows = batch.slice(start, stop - start)
                start = stop
                doc_ids += rows.column(0).to_pylist()
                for packed in encoder.encode(rows.column(1).to_pylist()):
                    out.write(packed + end)
                    ends.append(ends[-1] + len(packed) // encoder.width + 1)
                if ends[-1] >= SHARD_IDS or len(doc_ids) >= SHARD_DOCS:
                    yield closed().cast(_MANIFEST)
                    out, shard = None, shard + 1
        if out is not None:
            yield closed().cast(_MANIFEST)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return materialize(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST), "manifest")


_MANIFEST = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()), ("docs", pa.int64()), ("ids", pa.int64()), ("width", pa.int32())])


def read_token_ids(spark: SparkSession, manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """Read the shards of a written manifest back: (doc_id, start, n_tokens, ids_crc32, ids).

    ``start`` is the number of ids before the document over all shards, ``ids`` its ids as packed
    little-endian unsigned 32-bit integers and ``ids_crc32`` their checksum. Without ``with_ids`` all
    ids are read and checked, but the column ids is left out.
    """
    # One row for each task that wrote; the sums fit any driver.
    parts = manifest.groupBy("part").agg(F.sum("ids").alias("ids")).orderBy("part").collect()
    before = dict(zip((r["part"] for r in parts), np.cumsum([0, *(r["ids"] for r in parts)]).tolist(), strict=False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(f"{row['path']}.docs") as f:
                    data = memoryview(f.read())
                bounds, at = EliasFano.from_bytes(data)
                missing, least = struct.unpack_from("<2q", data, at)
                doc_ids, _ = EliasFano.from_bytes(data[at + 16 :])
                first = before[row["part"]] + row["earlier"]
                with open_file(f"{row['path']}.ids") as f:
                    for k in range(0, row["docs"], 256):
                        cuts = bounds.values(k, k + 257).astype(np.int64)
                        known = (doc_ids.values(max(0, k - missing), max(0, k + 256 - missing)) + np.int64(least).view(np.uint64)).view(np.int64)
                        own_ids = [None] * min(256, max(0, missing - k)) + known.tolist()
                        ids = np.frombuffer(f.read(int(cuts[-1] - cuts[0]) * row["width"]), f"<u{row['width']}").astype("<u4").tobytes()
                        own = [ids[a:b] for a, b in zip(((cuts[:-1] - cuts[0]) * 4).tolist(), ((cuts[1:] - cuts[0]) * 4).tolist(), strict=True)]
                        columns = {
                            "doc_id": pa.array(own_ids, pa.int64()), "start": first + cuts[:-1], "n_tokens": np.diff(cuts),
                            "ids_crc32": pa.array(map(zlib.crc32, own), pa.int64()),
                        }
                        yield pa.record_batch(columns | ({"ids": pa.array(own, pa.binary())} if with_ids else {}))

    shards = manifest.alias("m").join(manifest.alias("e"), F.expr("m.part = e.part and e.shard < m.shard"), "left")
    shards = shards.groupBy("m.part", "m.shard", "m.path", "m.docs", "m.width").agg(F.coalesce(F.sum("e.ids"), F.lit(0)).alias("earlier"))
    # One task for each writing task: adaptive execution would put these few small rows into a single one.
    return shards.repartition(max(len(parts), 1)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)
