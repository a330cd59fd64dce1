"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its letters'
vectors, each rotated by its place. A text's profile is the sum of its trigrams' vectors, a language's
prototype the sum of the profiles of known texts. The prototype with the largest cosine wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
#: Each language's prototype is learned from about so many of its documents, chosen by a hash of their text.
FIT_ROWS = 10_000
#: A worker remembers the vectors of so many trigrams.
REMEMBERED = 60_000
#: A worker holds so many texts at once as Python strings; an Arrow batch may have thousands of long ones.
HELD_TEXTS = 256
UNKNOWN = "und"
_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


class Profiles:
    """Trigram vectors and text profiles; all workers draw the same letter vectors from the seed."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 0):
        self.dimensions, self.seed = dimensions, seed
        self.letters: dict[int, np.ndarray] = {}
        self.clear()

    def clear(self) -> None:
        self.codes, self.places = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.vectors = np.empty((REMEMBERED, self.dimensions), np.int8)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng([self.seed, code]).integers(0, 2, self.dimensions).astype(np.int8) * 2 - 1
        return self.letters[code]

    def trigram(self, code: int) -> np.ndarray:
        a, b, c = code >> 42, (code >> 21) & 0x1FFFFF, code & 0x1FFFFF
        return np.roll(self.letter(a), 2) * np.roll(self.letter(b), 1) * self.letter(c)

    def _places(self, codes: np.ndarray) -> np.ndarray:
        """Rows of ``vectors`` that hold these trigrams."""
        at = np.minimum(np.searchsorted(self.codes, codes), max(len(self.codes) - 1, 0))
        new = codes[self.codes[at] != codes] if len(self.codes) else codes
        if len(new):
            if len(self.codes) + len(new) > REMEMBERED:
                self.clear()
                new = codes
            first = len(self.codes)
            for k, code in enumerate(new.tolist()):
                self.vectors[first + k] = self.trigram(code)
            joined = np.concatenate([self.codes, new])
            order = np.argsort(joined)
            self.places = np.concatenate([self.places, np.arange(first, first + len(new))])[order]
            self.codes = joined[order]
            at = np.searchsorted(self.codes, codes)
        return self.places[at]

    def profile(self, text: str | None) -> np.ndarray | None:
        """Profile of the whole text, or None without any letter. Other characters count as one gap."""
        code = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        code = np.where(_LETTER[code], code, 0)
        if not code.any():
            return None
        code = np.concatenate([[0], code, [0]])
        code = code[(code != 0) | (np.concatenate([[1], code[:-1]]) != 0)]
        trigrams, counts = np.unique((code[:-2] << 42) | (code[1:-1] << 21) | code[2:], return_counts=True)
        total = np.zeros(self.dimensions, np.float32)
        for start in range(0, len(trigrams), REMEMBERED // 2):
            part = slice(start, start + REMEMBERED // 2)
            total += counts[part].astype(np.float32) @ self.vectors[self._places(trigrams[part])].astype(np.float32)
        return total


_PROFILES: list[Profiles] = []


def _profiles() -> Profiles:
    if not _PROFILES:
        _PROFILES.append(Profiles())
    return _PROFILES[0]


def _slices(*columns: pa.Array) -> Iterator[tuple]:
    """Rows of Arrow columns, of which only a few are Python objects at a time."""
    for start in range(0, len(columns[0]), HELD_TEXTS):
        yield from zip(*(c.slice(start, HELD_TEXTS).to_pylist() for c in columns), strict=True)


def learn_prototypes(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages in order of their names, and a unit prototype for each, from ``labelled`` (text, lang).

    Each language is learned from about ``fit_rows`` of its texts, or all if it has fewer, so that rare
    languages are learned from tables of any size. Texts labelled ``und`` are of no known language and
    teach nothing.
    """
    known = labelled.where(F.col("text").rlike(r"\p{L}")).where(F.col("lang") != UNKNOWN).select("text", F.col("lang").cast("string").alias("lang"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    # The text with the lowest hash is always taken.
    parts = known.groupBy("lang").agg(F.greatest(F.min(place), (F.least(F.lit(1.0), fit_rows / F.count("*")) * (1 << 30)).cast("long")).alias("part"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in _slices(*batch.columns):
                if (profile := _profiles().profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + profile.astype(np.float64) / (np.linalg.norm(profile) or 1)
        yield pa.record_batch({"lang": pa.array(list(sums), pa.string()), "profile": pa.array(list(sums.values()), pa.list_(pa.float64()))})

    sample = known.join(F.broadcast(parts), "lang").where(place <= F.col("part")).select("text", "lang")
    sums = sample.mapInArrow(bundle, "lang string, profile array<double>")
    sums = sums.select("lang", F.posexplode("profile").alias("k", "value")).groupBy("lang", "k").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("k", "value")))["value"].alias("profile")).orderBy("lang").collect()
    prototypes = np.array([r["profile"] for r in rows]).reshape(len(rows), DIMENSIONS)
    return [r["lang"] for r in rows], prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12) if rows else prototypes


def identify(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine with the prototype, 0 to 1) to ``docs`` (text, ...).

    A text that is null or has no letter gets ``und`` and 0, as does every text if no language was
    learned. Equal scores go to the first language by name. Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for (text,) in _slices(texts):
            profile = _profiles().profile(text) if languages else None
            if profile is None:
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            cosines = prototypes @ profile / (np.linalg.norm(profile) or 1)
            best = int(np.argmax(cosines))
            found.append(languages[best])
            scores.append(float(min(max(cosines[best], 0.0), 1.0)))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return docs.select(F.struct(*kept).alias("row"), predict(F.col("text").cast("string")).alias("found")).select("row.*", "found.*")


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that no prototype is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(docs: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Learn from the labelled documents that are not held out, then identify the language of all.

    ``docs`` has (doc_id, text, lang, ...); its columns are returned with lang_pred and score.
    """
    return identify(docs, *learn_prototypes(docs.where(~held_out()), fit_rows))
