"""Repeated passages: bytes covered by a long string that already occurs earlier in the corpus.

Suffixes are sorted into buckets only as far as the question needs. Every place gets an identifier of
its ``SEED`` bytes, and the identifier of twice as many bytes is made of those of the place itself and
of a later offset, again and again up to the full length, as bucket-pointer refinement does.

Few places have to be compared across documents. Of the seeds inside a string, the one with the
smallest identifier is its anchor; both copies of a string have the same anchor at the same place, and
neighbouring strings mostly share theirs. Anchors with equal seeds form the first buckets. These are
refined by the identifier of everything that an anchor's strings cover: rows that agree repeat the
earliest of them as a whole. Where a bucket still holds different surroundings, at the edges of repeated
passages, the same is done with small groups of strings, and at last with single ones.

Identifiers have 64 bits, and a bucket and its refinement are compared together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.groups import whole_groups
from encore.llm.storage import stored, with_unique_ids

SEED = 16
BLOCKS = (16, 1)  # strings compared together at each further level
LETTERS = np.random.default_rng(1).integers(1, 2 ** 63, 256, dtype=np.uint64)
# What an anchor still needs: to be compared, nothing as an equal one came earlier, or single strings.
OPEN, REPEATED, MIXED = 0, 1, 2
# Strings start from ``first`` to ``first + more``; their anchor is ``place`` bytes after ``first``.
ANCHORS = "bucket long, surround long, id long, first int, more int, place int, state int"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def identifiers(data: bytes, *lengths: int) -> list[np.ndarray]:
    """For each of ``lengths``, identifiers of so many bytes from each place of ``data`` on."""
    now, size, made = LETTERS[np.frombuffer(data, dtype=np.uint8)], 1, {}
    while True:
        for length in lengths:
            if size <= length < 2 * size:
                made[length] = now if size == length else _join(now[:size - length], now[length - size:])
        if 2 * size > max(lengths):
            return [made[length] for length in lengths]
        now, size = _join(now[:-size], now[size:]), 2 * size


def _surround(strings: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Identifier of all bytes that the strings from ``first`` to ``last`` cover, and of the anchor's place in them."""
    return _join(_join(strings[first], strings[last]), ((last - first << 16) + anchor - first).astype(np.uint64))


def anchors(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """(seed, surround, first start, last start, place) per anchor of the strings of ``length`` bytes in ``data``."""
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    seeds, strings = identifiers(data, SEED, length)
    # The place in the low bits makes the first of equal seeds win.
    low = np.uint64((1 << max(1, len(data).bit_length())) - 1)
    least = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)
    width, span = 1, length - SEED + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.concatenate((first[1:], [len(at)])) - 1
    return seeds[at[first]], _surround(strings, first, last, at[first]), first, last, at[first]


def blocks(data: bytes, length: int, size: int, first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Like ``anchors``, for groups of at most ``size`` strings with equal distances to their anchor.

    Copies of any string of a group share what is common to the whole group, its core, so the core's
    identifier takes the seed's place. Where copies end, most groups then stand alone.
    """
    cores, strings = identifiers(data, length - size + 1, length)
    low, high = (anchor - last) // size, (anchor - first) // size
    times = high - low + 1
    row = np.repeat(np.arange(len(first)), times)
    block = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    place = anchor[row]
    start, end = np.maximum(first[row], place - (block + 1) * size + 1), np.minimum(last[row], place - block * size)
    return _join(cores[place - block * size], block.astype(np.uint64)), _surround(strings, start, end, place), start, end, place


def _settle(bucket: np.ndarray, surround: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray,
            ids: np.ndarray) -> pa.RecordBatch:
    """Rows of ``ANCHORS`` for one batch, with the states that the batch itself tells.

    Rows that need no others go to buckets of their own. A bucket thus gathers at most one row from
    each batch, however many documents share a seed.
    """
    order = np.lexsort((first, ids, surround, bucket))
    bucket, surround, ids, first, last, anchor = (c[order] for c in (bucket, surround, ids, first, last, anchor))
    opens = np.concatenate(([True], bucket[1:] != bucket[:-1]))[:len(bucket)]
    new = opens | np.concatenate(([True], surround[1:] != surround[:-1]))[:len(bucket)]
    group = np.cumsum(opens) - 1
    mixed = np.bincount(group[new], minlength=1)[group] > 1
    state = np.where(~new, REPEATED, np.where(mixed, MIXED, OPEN))
    alone = _join(ids.astype(np.uint64), first.astype(np.uint64))
    columns = (np.where(opens, bucket, alone).view(np.int64), surround.view(np.int64), ids.astype(np.int64),
               *(c.astype(np.int32) for c in (first, last - first, anchor - first, state)))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                      names=["bucket", "surround", "id", "first", "more", "place", "state"])


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle whole buckets: equals of an earlier row are ``REPEATED``, the rest of a varied bucket ``MIXED``."""
    for bucket, surround, ids, first, more, place, state in whole_groups(batches):
        opens = np.concatenate(([True], bucket[1:] != bucket[:-1]))[:len(bucket)]
        new = opens | np.concatenate(([True], surround[1:] != surround[:-1]))[:len(bucket)]
        group = np.cumsum(opens) - 1
        # A mixed row speaks for others of its batch that have buckets of their own.
        mixed = ((np.bincount(group[new]) > 1) | (np.bincount(group, state == MIXED) > 0))[group]
        state = np.where(~new, REPEATED, np.where((state == OPEN) & mixed, MIXED, state))
        keep = state != OPEN
        yield pa.RecordBatch.from_arrays([pa.array(ids[keep])] + [pa.array(c[keep].astype(np.int32)) for c in (first, more, place, state)],
                                         names=["id", "first", "more", "place", "state"])


def _settled(rows: DataFrame) -> DataFrame:
    return (rows.repartition("bucket").sortWithinPartitions("bucket", "surround", "id", "first")
            .mapInArrow(_refine, "id long, first int, more int, place int, state int"))


def _rows(divide):
    """Arrow function that settles what ``divide`` makes of each text and, if given, its open spans."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for key, text, *spans in zip(*(c.to_pylist() for c in batch.columns)):
                columns = divide((text or "").encode(), *(np.array(s, dtype=np.int64).T for s in spans))
                parts.append((*columns, np.full(len(columns[0]), key, dtype=np.int64)))
            if parts:
                yield _settle(*map(np.concatenate, zip(*parts)))
    return emit


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode()
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                if spans:
                    first, more = np.array(spans, dtype=np.int64).T
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + more + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((key, len(data), len(data) - len(kept), starts, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return cut


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``kept``.

    A byte of a text in UTF-8 is removed if a string of ``length`` bytes covers it that also starts
    earlier: in a document with a smaller id, or further ahead in the same one. Strings are judged on
    the texts as given and don't cross documents. ``kept`` holds the remaining bytes, ``n_spans``
    counts the removed runs. A null text is empty, and texts shorter than ``length`` stay whole.
    Rows that share an id count as documents of their own, in the order of their texts. Null ids come
    first. An empty table gives an empty result, and other columns are ignored.
    """
    if length < 2 * SEED:
        raise ValueError(f"length must be at least {2 * SEED}")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts, put_back = with_unique_ids(texts)

    def by_document(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("id").agg(F.collect_list(F.array(*columns)).alias("spans"))

    # Each level only looks at what the one before it left mixed.
    level = stored(_settled(texts.mapInArrow(_rows(lambda data: anchors(data, length)), ANCHORS)), "anchors")
    repeated = level.where(F.col("state") == REPEATED)
    for size in BLOCKS:
        def divide(data: bytes, spans: np.ndarray, size: int = size) -> tuple[np.ndarray, ...]:
            first, more, place = spans
            return blocks(data, length, size, first, first + more, first + place)

        mixed = texts.join(by_document(level.where(F.col("state") == MIXED), "first", "more", "place"), "id")
        level = stored(_settled(mixed.select("id", "text", "spans").mapInArrow(_rows(divide), ANCHORS)), f"strings-by-{size}")
        repeated = repeated.union(level.where(F.col("state") == REPEATED))
    cut = (texts.join(by_document(repeated, "first", "more"), "id", "left").select("id", "text", "spans")
           .mapInArrow(_cut(length), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
    return put_back(cut).withColumnRenamed("id", id_col)
