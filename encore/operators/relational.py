"""Join and selection operators.

Dimension and lookup tables are broadcast only after their row count has been checked against a
bound; above it the join is left to a shuffle join, where AQE splits skewed partitions. Lookup
sides are always one row per key, so a skewed key on the large side never multiplies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that joins are allowed to broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    The count is an action; call this on dimension tables and aggregated lookups, whose plans are
    cheap to run, not on fact tables.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   right_prefix: str = "") -> Column:
    """Join condition on ``keys`` where null equals null (``<=>``)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[right_prefix + k])
        cond = c if cond is None else cond & c
    return cond


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a one-row-per-key ``lookup`` onto ``df``, broadcasting it when its size allows."""
    return df.join(bounded_broadcast(lookup, max_rows), on=on, how=how)


def keep_last_per_key(df: DataFrame, key: str, order_cols: Sequence[str],
                      value_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order_cols`` (compared in
    order, lexicographically).

    Expressed as an aggregate of ``max(struct(order..., values...))`` rather than a window, so a
    key holding a large share of all rows is reduced map-side instead of landing in one task.
    """
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in value_cols])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in list(order_cols) + list(value_cols)])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, raising if a name is absent."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"no such columns: {missing}")
    return df.drop(*cols)


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the text (``kind='text'``) or numeric (``kind='numeric'``) columns of ``df``."""
    from pyspark.sql import types as T
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        is_text = isinstance(f.dataType, T.StringType)
        is_num = isinstance(f.dataType, T.NumericType)
        if (kind == "text" and is_text) or (kind == "numeric" and is_num):
            out.append(f.name)
    return out
