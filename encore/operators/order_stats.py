"""Exact order statistics without funnelling a column through one task.

Exact medians, modes, ranks and running totals are global questions. The obvious Spark forms (an
unpartitioned window, or one aggregate buffer holding every distinct value) put the whole column in
a single task. Here the work is split instead:

1. values are first reduced to ``(value, count)`` with a map-side combined ``groupBy``;
2. the distinct values are range-partitioned and sorted by ``orderBy`` and checkpointed, so every
   later pass sees the same partitions;
3. one small job totals each partition (one row per partition and group, never per value);
4. offsets derived from those totals turn per-partition cumulative sums into global ones.

Only per-partition totals and the few selected rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import materialize

_PART = "_part"


def running_total(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str],
                  group_col: str | None = None) -> DataFrame:
    """Add ``cum_<c>``, the inclusive running sum of each ``sum_cols`` column in the global order
    of ``order_cols`` (restarting per ``group_col`` if given).

    Rows should be distinct in ``(group_col, order_cols)``; equal keys would be summed in an
    arbitrary order. ``group_col`` is meant for a handful of groups, such as column names.
    """
    return running_total_with_totals(df, order_cols, sum_cols, group_col)[0]


def running_total_with_totals(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str],
                              group_col: str | None = None) -> tuple[DataFrame, dict[object, list[float]]]:
    """``running_total`` and, per group (``None`` without ``group_col``), the grand total of each
    ``sum_cols`` column, known from the per-partition totals without another pass."""
    keys = ([group_col] if group_col else []) + list(order_cols)
    sorted_df = materialize(df.orderBy(*keys).withColumn(_PART, F.spark_partition_id()))
    gkey = group_col if group_col else None
    agg_cols = [F.sum(c).alias(c) for c in sum_cols]
    group_by = [_PART] + ([gkey] if gkey else [])
    totals = sorted_df.groupBy(*group_by).agg(*agg_cols).collect()
    # Offsets: for each (partition, group), the sums over earlier partitions of the same group.
    offsets: dict[tuple, list[float]] = {}
    acc: dict[object, list[float]] = {}
    for row in sorted(totals, key=lambda r: r[_PART]):
        g = row[gkey] if gkey else None
        base = acc.setdefault(g, [0] * len(sum_cols))
        offsets[(row[_PART], g)] = list(base)
        acc[g] = [b + (row[c] or 0) for b, c in zip(base, sum_cols)]

    out_fields = list(sorted_df.schema.fields)
    cum_types = []
    for c in sum_cols:
        dtype = sorted_df.schema[c].dataType
        cum_type = T.LongType() if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType,
                                                      T.ByteType)) else T.DoubleType()
        cum_types.append(cum_type)
        out_fields.append(T.StructField(f"cum_{c}", cum_type, True))
    schema = T.StructType(out_fields)
    names = list(sum_cols)

    def add_cumulative(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        running: dict[tuple, list[float]] = {}
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                yield pdf.assign(**{f"cum_{c}": pd.Series(dtype="float64") for c in names})
                continue
            part = int(pdf[_PART].iloc[0])
            # Rows arrive in sorted order, so each group is one contiguous run.
            if gkey is None:
                runs = [(0, n, None)]
            else:
                g = pdf[gkey].reset_index(drop=True)
                starts = np.flatnonzero(g.ne(g.shift()).to_numpy())
                ends = np.append(starts[1:], n)
                runs = [(int(a), int(b), g.iloc[a]) for a, b in zip(starts, ends)]
            out = {c: np.zeros(n, dtype="float64") for c in names}
            for a, b, gv in runs:
                key = (part, gv)
                base = running.get(key)
                if base is None:
                    base = offsets.get(key, [0] * len(names))
                new_base = []
                for i, c in enumerate(names):
                    vals = pdf[c].iloc[a:b].fillna(0).to_numpy(dtype="float64")
                    cs = np.cumsum(vals) + float(base[i])
                    out[c][a:b] = cs
                    new_base.append(float(cs[-1]))
                running[key] = new_base
            cols = {}
            for c, t in zip(names, cum_types):
                arr = out[c]
                cols[f"cum_{c}"] = np.rint(arr).astype("int64") if isinstance(t, T.LongType) else arr
            yield pdf.assign(**cols)

    return sorted_df.mapInPandas(add_cumulative, schema).drop(_PART), acc


def value_counts_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(name, value, cnt)`` for every column in ``cols`` and each of its non-null values,
    values cast to double. One shuffle for all columns, combined map-side."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols]))
    return (df.select(pairs.alias("kv")).select("kv.name", "kv.value")
            .where(F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy("name", "value").agg(F.count(F.lit(1)).alias("cnt")))


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each numeric column over its non-null values, the mean of the two middle
    values for an even count; None for an all-null column."""
    return exact_quantiles(df, cols, [0.5])[0.5]


def exact_quantiles(df: DataFrame, cols: Sequence[str],
                    probs: Sequence[float]) -> dict[float, dict[str, float | None]]:
    """Exact quantiles with linear interpolation between closest ranks, as ``numpy.quantile``'s
    default: position ``p * (n - 1)`` in the 0-based ascending order."""
    counts = value_counts_long(df, cols)
    ranked, totals = running_total_with_totals(counts, ["value"], ["cnt"], group_col="name")
    sizes = {name: int(t[0]) for name, t in totals.items() if t[0]}
    wanted: dict[str, set[int]] = {}
    for name, n in sizes.items():
        for p in probs:
            pos = p * (n - 1)
            lo, hi = int(pos // 1), int(-(-pos // 1))
            wanted.setdefault(name, set()).update({lo + 1, hi + 1})  # 1-based ranks
    result: dict[float, dict[str, float | None]] = {p: {c: None for c in cols} for p in probs}
    if not wanted:
        return result
    cond = F.lit(False)
    for name, ranks in wanted.items():
        in_rank = F.lit(False)
        for k in ranks:
            in_rank = in_rank | ((F.col("cum_cnt") - F.col("cnt") < k) & (F.col("cum_cnt") >= k))
        cond = cond | ((F.col("name") == name) & in_rank)
    rows = ranked.where(cond).select("name", "value", "cnt", "cum_cnt").collect()

    def at_rank(name: str, k: int) -> float:
        for r in rows:
            if r["name"] == name and r["cum_cnt"] - r["cnt"] < k <= r["cum_cnt"]:
                return r["value"]
        raise RuntimeError(f"rank {k} of {name} not found")

    for name, n in sizes.items():
        for p in probs:
            pos = p * (n - 1)
            lo, hi = int(pos // 1), int(-(-pos // 1))
            a, b = at_rank(name, lo + 1), at_rank(name, hi + 1)
            result[p][name] = a + (b - a) * (pos - lo)
    return result


def exact_mode(df: DataFrame, col: str) -> tuple[object, int] | tuple[None, None]:
    """Most frequent non-null value of ``col`` and its count, the lowest value on ties.

    The final step is a top-1, so each partition keeps one candidate row.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))
    top = counts.orderBy(F.col("cnt").desc(), F.col(col).asc()).limit(1).collect()
    if not top:
        return None, None
    return top[0][col], top[0]["cnt"]
