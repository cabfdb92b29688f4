"""Runs: maximal stretches of a text in which the same words come round again and again.

All suffixes of a text that begin with the same words form a class. Classes are united by decreasing
number of shared words, as Kruskal's algorithm unites trees by edge length, and each keeps its places in
order. When two places become neighbours in a class, no place between them shares as many words. If they
are no further apart than the words they share, what lies between them repeats at least once: they seed
a run whose period is their distance. The seed with nothing repeated before it gives the run's start.

A run of ``least`` words and two periods at least shares half of them between its first two
periods, so only places that share that many words with another place take part.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.groups import text_slices

BLOCK = 512
FAR = 1 << 60


class Places:
    """Ordered set of places, kept in blocks so that adding one to a large set stays cheap."""

    def __init__(self, place: int) -> None:
        self.blocks, self.firsts, self.size = [[place]], [place], 1

    def add(self, place: int) -> tuple[int, int]:
        """Add a new place and return its neighbours, or far-off numbers where it has none."""
        k = max(0, bisect_right(self.firsts, place) - 1)
        block = self.blocks[k]
        at = bisect_right(block, place)
        before = block[at - 1] if at else -FAR
        after = block[at] if at < len(block) else self.firsts[k + 1] if k + 1 < len(self.firsts) else FAR
        block.insert(at, place)
        self.firsts[k] = block[0]
        self.size += 1
        if len(block) > 2 * BLOCK:
            self.blocks[k:k + 1] = block[:BLOCK], block[BLOCK:]
            self.firsts.insert(k + 1, block[BLOCK])
        return before, after

    def descending(self) -> Iterator[int]:
        return chain.from_iterable(map(reversed, reversed(self.blocks)))


def shared_words(ids: np.ndarray, text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted order of each text's suffixes, and how many words they share, if ``depth`` or more.

    ``ids`` numbers the words of several texts, ``text`` says whose they are. Each text must be followed by
    a number that occurs once, and the last one by at least ``2 * depth`` of them. Suffixes are sorted by
    doubling the number of words compared.
    """
    places = len(ids) - 2 * depth
    mixed = text[:places].astype(np.uint64)
    for k in range(depth):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + places].astype(np.uint64)
        mixed ^= mixed >> np.uint64(29)
    # Equal hashes only choose the places to sort; the words themselves decide.
    again = np.flatnonzero(pd.Series(mixed).duplicated(keep=False).to_numpy())
    if not len(again):
        return again, again, again
    at = np.union1d(again, again + depth)  # where a comparison can go on after words that occur again
    slot = np.full(len(ids), -1, dtype=np.int32)
    slot[at] = np.arange(len(at))

    columns = [text[at], *(ids[at + k] for k in range(depth))]
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(at), dtype=bool)
    for c in columns:
        new[1:] |= np.diff(c[order]) != 0
    rank = np.empty(len(at), dtype=np.int64)
    rank[order] = np.cumsum(new)
    ranks, size = [rank], depth
    while True:
        several = np.flatnonzero(np.bincount(rank)[rank] > 1)
        if not len(several):
            break
        key = rank * (len(at) + 1)
        key[several] += rank[slot[at[several] + size]] + 1
        rank = np.unique(key, return_inverse=True)[1]
        ranks.append(rank)
        size *= 2

    order = np.argsort(rank)
    close = np.diff(ranks[0][order]) == 0
    left, right = at[order[:-1][close]], at[order[1:][close]]
    shared = np.zeros(len(left), dtype=np.int64)
    for rank in reversed(ranks):
        equal = rank[slot[left + shared]] == rank[slot[right + shared]]
        shared[equal] += size
        size //= 2
    going = np.ones(len(left), dtype=bool)
    for _ in range(depth - 1):
        going &= ids[left + shared] == ids[right + shared]
        shared += going
    return left, right, shared


def seeds(left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Rows of (place, distance to the next, words shared) for places that become neighbours at a distance within the words they share."""
    parent: dict[int, int] = {}
    classes: dict[int, Places] = {}

    def root(place: int) -> int:
        if place not in parent:
            parent[place], classes[place] = place, Places(place)
            return place
        top = place
        while parent[top] != top:
            top = parent[top]
        while parent[place] != top:
            parent[place], place = top, parent[place]
        return top

    found = []
    order = np.argsort(-shared, kind="stable")
    for a, b, common in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist()):
        small, large = root(a), root(b)
        if classes[small].size > classes[large].size:
            small, large = large, small
        parent[small], into, last = large, classes[large], FAR
        # From the end on, the next place of the small class is there already and never passed over.
        for place in classes.pop(small).descending():
            before, after = into.add(place)
            if place - before <= common:
                found.append((before, place - before, common))
            if after != last and after - place <= common:
                found.append((place, after - place, common))
            last = place
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def find_runs(texts: list[list[bytes]], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, length and period of each run in lists of words, sorted."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    words, _ = pd.factorize(np.array(list(chain.from_iterable(texts)), dtype=object))
    depth = max(1, (least + 1) // 2)
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    # Every place that holds no word gets a number of its own.
    ids = np.arange(starts[-1] + 2 * depth, dtype=np.int64) + len(words)
    text = np.repeat(np.arange(len(texts) + 1), [*(sizes + 1), 2 * depth])
    ids[np.arange(len(words)) + np.repeat(np.arange(len(texts)), sizes)] = words
    place, period, common = seeds(*shared_words(ids, text, depth)).T
    length = common + period
    first = (ids[place - 1] != ids[place - 1 + period]) & (length >= least)
    place, period, length = place[first], period[first], length[first]
    order = np.lexsort((period, place))
    place, period, length = place[order], period[order], length[order]
    return text[place], place - starts[text[place]], length, period


def _collapse(words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """The words joined by spaces, without those that a run contains after its first period."""
    if len(start):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, start + length, -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words``, ``runs`` and ``collapsed``.

    Words are what ASCII white space separates. A run is a stretch of at least ``least`` words and two
    periods that repeats its first ``period`` words (the smallest such number) and can't be extended.
    ``runs`` lists ``start`` (a word number from 0), ``length`` and ``period``, sorted. ``collapsed`` has the
    words joined by single spaces, without those that a run contains after its first period.

    A null or blank text has no words and no runs, and ``collapsed`` is empty. Repeated ids are judged
    row by row, and an empty table gives an empty result. Other columns are ignored.
    """
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])), pa.string()]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(text_slices(b, 1) for b in batches):
            texts = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
            text, *runs = find_runs(texts, least)
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            collapsed = [_collapse(words, *(c[a:b] for c in runs)) for words, a, b in zip(texts, ends, ends[1:])]
            columns = [batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                       pa.ListArray.from_arrays(ends.astype(np.int32), pa.StructArray.from_arrays([pa.array(c) for c in runs], fields=list(kinds[2].value_type))),
                       pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "runs", "collapsed"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(collapse, "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
            .withColumnRenamed("id", id_col))


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """``collapse_runs`` rows with the longest run's figures and digests in place of lists and texts.

    Of equally long runs the first counts, then the one with the smallest period; without a run its
    columns are null. ``runs_sha256`` covers a line 'start,length,period' per run.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (collapsed.withColumn("_longest", longest)
            .select(*[c for c in collapsed.columns if c not in ("runs", "collapsed")], F.size("runs").cast("long").alias("n_runs"),
                    F.col("_longest.start").alias("start"), (-F.col("_longest.less")).alias("length"), F.col("_longest.period").alias("period"),
                    F.expr("-1000 * _longest.less div _longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256")))
