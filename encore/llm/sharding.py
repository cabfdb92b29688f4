"""Contiguous shards of nearly equal size, with equal texts kept together.

Texts are ordered by a 64-bit hash, and all copies of a text form one atomic group. The smallest
shard capacity for which a greedy left-to-right fill needs no more than the wanted shards is found
by binary search, and the shards are cut where that fill cuts.

The search never sees single groups unless it must. It starts from the total size of 4,096 hash
ranges. A range that a cut falls into is split further by one aggregation, until the capacity that
holds if ranges can be cut anywhere equals the capacity that holds if they can't be cut at all; it
is then the exact answer for the groups. The driver holds a few thousand range totals at most,
whatever the size of the corpus, and documents are assigned by comparing their hash with the cuts.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored

# Bits of the hash that name a range at first, and that each further split adds.
FIRST_BITS, SPLIT_BITS = 12, 6
# Parts of a shard that are numbered on their own, so that no task numbers a whole shard.
SLICES = 512


class KeyRange(NamedTuple):
    """Total size of the groups whose hashes share all but their lowest ``shift`` bits."""

    prefix: int
    shift: int
    last: int
    size: int
    whole: bool


def _cuts(ends: list[int], ranges: list[KeyRange], capacity: int, shards: int, fluid: bool) -> list[int] | None:
    """Sizes from the left at which a greedy fill cuts, or None if it needs more than ``shards``.

    ``fluid``: a range of several groups may be cut anywhere, which bounds the answer from below.
    """
    cuts, at = [], 0
    while ends and at < ends[-1]:
        if len(cuts) == shards:
            return None
        k = bisect_right(ends, at + capacity)
        reach = ends[k - 1] if k else 0
        if fluid and k < len(ends) and not ranges[k].whole:
            reach = at + capacity
        if reach <= at:
            return None
        cuts.append(reach)
        at = reach
    return cuts


def _smallest_capacity(ranges: list[KeyRange], shards: int, fluid: bool) -> tuple[int, list[int]]:
    ends = list(accumulate(r.size for r in ranges))
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _cuts(ends, ranges, middle, shards, fluid) is None:
            low = middle + 1
        else:
            high = middle
    return low, _cuts(ends, ranges, low, shards, fluid)


def _totals(items: DataFrame, prefix: Column, shift: Column) -> list[KeyRange]:
    rows = (items.select(prefix.alias("prefix"), shift.alias("shift"), "key", "size").where("prefix is not null")
            .groupBy("prefix", "shift").agg(F.min("key").alias("first"), F.max("key").alias("last"),
                                            F.sum("size").alias("size")).collect())
    return [KeyRange(r["prefix"], r["shift"], r["last"], r["size"], r["first"] == r["last"]) for r in rows]


def minimax_cuts(items: DataFrame, shards: int) -> list[int]:
    """Last hash of each shard in the contiguous partition whose largest shard is smallest.

    ``items`` has ``key`` and ``size``; rows with equal keys stay together.
    """
    bits = max(FIRST_BITS, (16 * shards).bit_length())
    ranges = sorted(_totals(items, F.shiftright("key", 64 - bits), F.lit(64 - bits)), key=lambda r: r.last)
    if not ranges:
        return []
    while True:
        ends = list(accumulate(r.size for r in ranges))
        low, loose = _smallest_capacity(ranges, shards, fluid=True)
        high, exact = _smallest_capacity(ranges, shards, fluid=False)
        if low == high:
            return [ranges[bisect_right(ends, cut) - 1].last for cut in exact]
        # The true cuts lie between those of the two bounds; only ranges around them need more detail.
        upper = _cuts(ends, ranges, high, shards, fluid=True)
        split = set()
        for k, cut in enumerate(loose):
            first = max(0, bisect_right(ends, min(cut, exact[k] if k < len(exact) else cut)) - 1)
            last = bisect_right(ends, upper[k] if k < len(upper) else ends[-1])
            split |= {r for r in ranges[first:last + 1] if not r.whole}
        prefix = shift = None
        for old in sorted({r.shift for r in split}):
            new = max(0, old - SPLIT_BITS)
            inside = F.shiftright("key", old).isin([r.prefix for r in split if r.shift == old])
            prefix = (F.when(inside, F.shiftright("key", new)) if prefix is None
                      else prefix.when(inside, F.shiftright("key", new)))
            shift = F.when(inside, F.lit(new)) if shift is None else shift.when(inside, F.lit(new))
        ranges = sorted([r for r in ranges if r not in split] + _totals(items, prefix, shift), key=lambda r: r.last)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  overhead: int = 8) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's UTF-8 length plus ``overhead``. A text with so many copies that it alone
    exceeds an equal share gets a shard of its own, and the others share the rest evenly. ``slot``
    numbers each shard's rows from 0 without gaps. A null text counts as no bytes (CRC 0), and null
    texts form a group like any other. Equal rows get slots of their own. Fewer groups than shards
    leave shards empty, and an empty table gives an empty result. Other columns are ignored.
    """
    text = F.col(text_col)
    items = stored(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.xxhash64(text).alias("key")), "shard-sizes")

    largest = items.groupBy("key").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "key").limit(shards).collect()
    rest, left, alone = items.agg(F.sum("size")).first()[0] or 0, shards, []
    for group in largest:
        if left > 1 and group["size"] * left >= rest:
            alone.append(group["key"])
            rest, left = rest - group["size"], left - 1
    others = items.where(~F.col("key").isin(alone)) if alone else items
    shard = sum(((F.col("key") > last).cast("int") for last in minimax_cuts(others, left)[:-1]), F.lit(0))
    for number, key in enumerate(alone, start=left):
        shard = F.when(F.col("key") == key, F.lit(number)).otherwise(shard)

    placed = items.withColumn("shard", shard).withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(SLICES)))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "slice").count()
              .select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("id", "text_crc32"))
    # At most SLICES rows a shard are broadcast.
    return (placed.withColumn("place", within).join(F.broadcast(starts), ["shard", "slice"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot")))
