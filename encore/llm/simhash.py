"""Near duplicates by SimHash: fingerprints that differ in few bits are linked.

All distinct fingerprints are compared exactly, in tiles. A tile holds the fingerprints with equal
population counts in each 16-bit quarter. Two fingerprints within the radius have counts that differ by
no more than the radius in total, so only such tiles are compared: a fingerprint is sent to its own
tile and to the neighbouring tiles on one side. Inside a task, numpy exclusive-or and bit counts do
the comparison in blocks of bounded size. A tile reports each fingerprint's link to the smallest one
of its local group instead of all pairs, which keeps every connection and stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.graph import components
from encore.llm.groups import whole_groups
from encore.llm.storage import stored

QUARTER = 0xFFFF
BLOCK_CELLS = 1 << 21


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of the text's ``width``-word shingles as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[width - 1:] if len(words) >= width else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k:k + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``fingerprint``) of every row."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")
    return docs.select(F.col(id_col).alias("id"), simhash(text_col).alias("fingerprint"))


def _close(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of the comparison matrix: first row, and where it is within the radius."""
    a, b = a.view(np.uint64), b.view(np.uint64)  # of a signed number, numpy counts the absolute value's bits
    rows = max(1, BLOCK_CELLS // max(1, len(b)))
    for k in range(0, len(a), rows):
        yield k, np.bitwise_count(a[k:k + rows, None] ^ b[None, :]) <= radius


def _local_links(own: np.ndarray, guests: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a tile's fingerprints and its guests as all pairs within the radius would.

    Guests are only compared with the tile's own fingerprints.
    """
    everyone = np.concatenate((own, guests))
    linked = np.zeros(len(everyone), dtype=bool)
    for k, near in _close(everyone, own, radius):
        at = np.arange(k, min(k + len(near), len(own)))
        near[at - k, at] = False
        linked[k:k + len(near)] |= near.any(1)
        linked[:len(own)] |= near.any(0)
    rows, cols = np.flatnonzero(linked), np.flatnonzero(linked[:len(own)])
    label = np.arange(len(everyone))
    changed = len(rows) > 0
    while changed:
        before = label.copy()
        for k, near in _close(everyone[rows], own[cols], radius):
            part = rows[k:k + len(near)]
            label[part] = np.minimum(label[part], np.where(near, label[cols][None, :], len(label)).min(1))
            label[cols] = np.minimum(label[cols], np.where(near, label[part][:, None], len(label)).min(0))
        label = label[label]
        changed = bool((label != before).any())
    moved = np.flatnonzero(label != np.arange(len(label)))
    return everyone[moved], everyone[label[moved]]


def _compare_tiles(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            for tile in np.split(table, np.flatnonzero(np.diff(table[0])) + 1, axis=1):
                guest = tile[1] == 1
                a, b = _local_links(tile[2][~guest], tile[2][guest], radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return compare


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct ``fingerprint`` values that connect exactly those within
    ``radius`` bits, directly or through others."""
    counts = [F.bit_count(F.shiftright("fingerprint", 16 * k).bitwiseAND(QUARTER)).cast("long") for k in range(4)]
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0,) * 4]
    visits = F.array(*[
        F.when(F.forall(F.array(*[c + d for c, d in zip(counts, step)]), lambda x: x.between(0, 16)),
               F.struct(sum((c + d) * 17 ** k for k, (c, d) in enumerate(zip(counts, step))).alias("tile"),
                        F.lit(int(any(step))).cast("long").alias("guest")))
        for step in steps])
    return (distinct.select("fingerprint", F.inline(F.filter(visits, lambda v: v.isNotNull())))
            .select("tile", "guest", "fingerprint").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(_compare_tiles(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    Rows belong together if a chain of links of at most ``radius`` differing bits joins them;
    ``component_id`` is the smallest id of the group. Words are lower-cased (A-Z) and split at
    spaces, tabs and line ends. Null, empty and wordless texts have fingerprint zero and are
    linked like any other. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, width, id_col, text_col), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "classes")
    roots = components(fingerprint_links(classes, radius))
    rooted = (classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return (prints.join(groups.select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate with a smaller id."""
    later = near_duplicates(docs, id_col=id_col, **options).where(F.col(id_col) > F.col("component_id"))
    return docs.join(later.select(id_col), id_col, "left_anti").select(docs.columns)
