"""Shards by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points of each shard on the ring.
NODES = 64
#: A position of the ring holds about so many rows at most, up to four million positions.
POSITION_ROWS = 4096


def _ring(shards: int, nodes: int, rows: int) -> tuple[int, list[int]]:
    """Number of bits of a ring position, and the shard that owns each position.

    There are more positions for more rows, so that the rows of one stay few.

    A position belongs to the first node at or after it, clockwise.
    """
    bits = min(22, max(12, (4 * shards * nodes - 1).bit_length(), (rows // POSITION_ROWS).bit_length()))
    at: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            place = int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big") >> (64 - bits)
            at.setdefault(place, shard)
    owners, owner = [0] * (1 << bits), at[min(at)]
    for place in range((1 << bits) - 1, -1, -1):
        owner = at.get(place, owner)
        owners[place] = owner
    return bits, owners


def place_loads(loads: dict[int, int], shards: int, slack: float, owners: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Share out the rows of each ring position: (position, from rank, to rank, shard, first slot).

    A shard takes rows of its own positions up to its bound; the others go on clockwise to the next
    shard with room. Without slack the bounds add up to the number of rows, so that all are met.
    """
    total = sum(loads.values())
    room = [max(total // shards + (s < total % shards), int(total * (1 + slack) / shards)) for s in range(shards)]
    used, out, over = [0] * shards, [], []

    def take(place: int, start: int, stop: int, shard: int) -> int:
        end = min(stop, start + room[shard] - used[shard])
        if end > start:
            out.append((place, start, end, shard, used[shard]))
            used[shard] += end - start
        return max(start, end)

    for place in sorted(loads):
        if (done := take(place, 0, loads[place], owners[place])) < loads[place]:
            over.append((place, done))
    for place, done in over:
        step = place
        while done < loads[place]:
            step = (step + 1) % len(owners)
            done = take(place, done, loads[place], owners[step])
    return out


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0, nodes: int = NODES) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Rows are placed by doc_id. No shard gets more than (1 + ``slack``) times its equal share of rows;
    with no slack the counts of any two shards differ by one at most. More slack moves fewer rows
    when the number of shards changes. Rows with equal doc_ids share a position on
    the ring and fill slots like others; those without one are placed by all their columns. Columns named shard or slot are replaced; an empty table
    stays empty. The driver holds one count for each ring position, whatever the number of rows.
    """
    bits, owners = _ring(shards, nodes, docs.count())
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(*kept))
    place = F.shiftrightunsigned(key, 64 - bits)
    loads = {r["place"]: r["count"] for r in docs.select(place.alias("place")).groupBy("place").count().collect()}
    shares = docs.sparkSession.createDataFrame(
        place_loads(loads, shards, slack, owners), "place long, start long, stop long, shard int, first long"
    )
    tie = F.xxhash64(*(f"row.`{c}`" for c in kept))
    ranked = docs.select(F.struct(*kept).alias("row"), place.alias("place")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("place").orderBy(F.xxhash64("row.doc_id"), "row.doc_id", tie)) - 1
    )
    joined = ranked.join(F.broadcast(shares), (ranked["place"] == shares["place"]) & (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("stop")))
    return joined.select("row.*", "shard", (F.col("first") + F.col("rank") - F.col("start")).alias("slot"))
