"""Finding benchmark items inside documents by SimHash fingerprints of item-sized windows.

A window has as many words as some item and lies where a word shingle of the document also occurs in
an item of that size; similar passages always share one. Windows and items get 64-bit SimHash
fingerprints of their weighted shingles. Fingerprints are cut into one block more than the search
radius has bits, so two within the radius agree on a whole block. Pairs found this way are verified by
the exact similarity of their weighted shingles. All of it runs as built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.session import materialize

#: Fingerprints of passages with similarity 0.8 differ in 10 of 64 bits on average, rarely in over 18.
RADIUS = 20
#: Shingles of items that are broadcast at once; more items are searched for in several passes.
BROADCAST_SHINGLES = 1_000_000


def _shingles(text: str, width: int):
    """Hashes of all runs of ``width`` words; words are runs of letters and digits in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    run = ", ".join(f"words[i + {k}]" for k in range(width))
    return words, F.expr(f"case when size(words) < {width} then array() else transform(sequence(0, size(words) - {width}), i -> xxhash64({run})) end")


def _weights(df: DataFrame, keys: list[str], shingles: str) -> DataFrame:
    """A row for each distinct shingle, weighted by its number of occurrences."""
    return df.select(*keys, F.explode(shingles).alias("shingle")).groupBy(*keys, "shingle").agg(F.count("*").alias("weight"))


def _fingerprints(weights: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash: bit k is set if the shingles with bit k outweigh the others."""
    bit = lambda k: F.shiftright("shingle", k).bitwiseAND(F.lit(1))
    sums = weights.groupBy(*keys).agg(F.sum("weight").alias("total"), *(F.sum(F.col("weight") * (2 * bit(k) - 1)).alias(f"bit{k}") for k in range(64)))
    bits = (F.when(F.col(f"bit{k}") > 0, F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0)) for k in range(64))
    return sums.select(*keys, "total", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("print"))


def _blocks(prints: DataFrame, radius: int) -> DataFrame:
    """A row for each block of each fingerprint."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    blocks = [F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value")) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return prints.select("*", F.inline(F.array(*blocks)))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """Return (doc_id, item_id, start, n_words, similarity) for each benchmark item found in a document.

    ``docs`` has (doc_id, text, ...), ``benchmark`` (item_id, text, ...). A match is a run of
    ``n_words`` words from word ``start`` on whose ``width``-word shingles, weighted by occurrence,
    have at least the given Jaccard similarity with the item's; the best run is returned for each
    pair. Texts that are null or have fewer than ``width`` words never match. Repeated items or
    documents give one row for each pair of ids, and different texts under one id are each compared.
    Items without item_id are found too, as one with a null id. Other columns are ignored.
    """
    words, shingles = _shingles("text", width)
    owned = benchmark.select("item_id", words.alias("words")).select("item_id", F.size("words").cast("long").alias("n_words"), shingles.alias("shingles"))
    owned = materialize(owned.where(F.col("n_words") >= width).withColumn("item", F.xxhash64("shingles")), "owned")
    # Each distinct text is searched for once, under a key of its own; its ids are joined to the matches.
    items = materialize(owned.groupBy("item").agg(F.first("n_words").alias("n_words"), F.first("shingles").alias("shingles")), "items")
    size = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    passes = -(-size // BROADCAST_SHINGLES) or 1
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), words.alias("words")).select("doc_id", "version", shingles.alias("shingles"))
    found = None
    for k in range(passes):
        own = items.where(F.pmod("item", F.lit(passes)) == k)
        places = own.select("item", "n_words", F.posexplode("shingles").alias("offset", "shingle")).distinct()
        # The plain posexplode adds a filter that computes the shingles of a text once more for each word.
        hits = texts.select("doc_id", "version", "shingles", F.posexplode_outer("shingles").alias("place", "shingle")).join(F.broadcast(places), "shingle")
        start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("offset"), F.size("shingles") - F.col("n_words").cast("int") + width - 1))
        hits = hits.select("doc_id", "version", "n_words", "item", start.alias("start"), F.slice("shingles", start + 1, F.col("n_words").cast("int") - width + 1).alias("shingles"))
        found = hits if found is None else found.union(hits)
    key = ["doc_id", "version", "start", "n_words"]
    found = materialize(found, "hits")
    windows = materialize(found.groupBy(*key).agg(F.first("shingles").alias("shingles")), "windows")
    # Fingerprints are compared only where window and item share a shingle.
    pairs = materialize(found.select(F.struct(*key).alias("window"), "item").distinct(), "pairs")
    of_windows, of_items = _weights(windows, key, "shingles"), _weights(items, ["item"], "shingles")
    # Written first: the optimiser would copy the 64 terms of a fingerprint into every block.
    prints = materialize(_fingerprints(of_windows, key), "prints")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"window.{c}")) for c in key))
    left = _blocks(prints.join(pairs, same).drop("window"), radius)
    right = _blocks(materialize(_fingerprints(of_items, ["item"]), "prints"), radius).select("item", "block", "value", F.col("print").alias("other"), F.col("total").alias("item_total"))
    near = left.join(right, ["item", "block", "value"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= radius)
    near = near.select(*key, "item", "total", "item_total").distinct()
    shared = (
        near.join(of_windows, key).join(of_items.withColumnRenamed("weight", "item_weight"), ["item", "shingle"])
        .groupBy(*key, "item", "total", "item_total").agg(F.sum(F.least("weight", "item_weight")).alias("shared"))
    )
    score = F.col("shared") / (F.col("total") + F.col("item_total") - F.col("shared"))
    best = F.max_by(F.struct("start", "n_words", "similarity"), F.struct("similarity", -F.col("start"), -F.col("n_words"))).alias("best")
    matches = shared.withColumn("similarity", score).where(F.col("similarity") >= similarity)
    return matches.join(owned.select("item", "item_id").distinct(), "item").groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item was found.

    Rows are judged by their text alone: equal texts go or stay together, also without doc_id, and other
    texts under the same doc_id stay. Rows without text stay.
    """
    key = F.xxhash64("text")
    found = find_benchmark_items(docs.select(key.alias("doc_id"), "text"), benchmark, width, similarity).select(F.col("doc_id").alias("found")).distinct()
    return docs.join(found, key == F.col("found"), "left_anti")
