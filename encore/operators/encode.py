"""Categorical encoding, standardization and the entity split.

* Label codes number each text column's distinct values 0..k-1 in code-point order. The
  vocabulary is ranked with the distributed running total, never collected, and is applied with a
  join (broadcast when its size allows); unseen values get -1.
* The scaler centres on the mean and divides by the population deviation of non-null values, one
  aggregation for all columns; nulls stay null.
* The entity split ranks ids by a seeded hash. The exact cut at ceil(f * n) is found from a
  histogram of hash prefixes, so only one prefix bucket is ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.order_stats import running_total
from encore.operators.relational import BROADCAST_ROW_LIMIT

NULL_TEXT = "nan"  # how a missing text value is spelled when it is coded
UNSEEN_CODE = -1


def fit_label_vocabularies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, code, rows)`` for each column in ``cols`` and each distinct value
    (null read as 'nan'), codes 0..k-1 in ascending code-point order."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)).alias("value"))
                                for c in cols]))
    counts = (df.select(pairs.alias("p")).select("p.column_name", "p.value")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("one", F.lit(1).cast("long")))
    ranked = running_total(counts, ["value"], ["one"], group_col="column_name")
    return ranked.select("column_name", "value", (F.col("cum_one") - 1).cast("int").alias("code"), "rows")


def apply_label_codes(df: DataFrame, vocab: DataFrame, cols: Sequence[str],
                      suffix: str = "", broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Replace (or, with ``suffix``, add) each column in ``cols`` by its code; values missing from
    the vocabulary get -1 and null is looked up as 'nan'.

    A vocabulary of up to ``broadcast_rows`` values is broadcast. Of a larger one only the most frequent
    values are, and the rest is joined: a value such as 'Unknown', which many rows share, is never a join key.
    """
    # One small job sizes every column's vocabulary.
    sizes = {r["column_name"]: r["n"] for r in vocab.where(F.col("column_name").isin(list(cols)))
             .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for c in cols:
        lookup = vocab.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        columns = out.columns
        out = out.withColumn(f"_k_{c}", F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)))
        found = [F.col(f"_code_{c}")]
        if sizes.get(c, 0) > broadcast_rows:
            frequent = (vocab.where(F.col("column_name") == c).orderBy(F.desc("rows"), "value").limit(broadcast_rows)
                        .select(F.col("value").alias(f"_fv_{c}"), F.col("code").alias(f"_fcode_{c}")))
            out = out.join(F.broadcast(frequent), F.col(f"_k_{c}") == F.col(f"_fv_{c}"), "left")
            # Rows that have their code are spread over other keys; the code they have goes first whatever these match.
            spread = F.concat(F.lit("\0"), F.xxhash64(*columns).cast("string"))
            out = out.withColumn(f"_k_{c}", F.when(F.col(f"_fcode_{c}").isNull(), F.col(f"_k_{c}")).otherwise(spread))
            found.insert(0, F.col(f"_fcode_{c}"))
        else:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, F.col(f"_k_{c}") == F.col(f"_v_{c}"), "left")
        coded = F.coalesce(*found, F.lit(UNSEEN_CODE)).cast("int")
        out = out.withColumn(c + suffix, coded).drop(f"_k_{c}", f"_v_{c}", f"_code_{c}", f"_fv_{c}", f"_fcode_{c}")
    return out


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, float | int | None]]:
    """Per column: non-null ``rows``, ``mean``, population ``scale`` (1 when 0) and the scaled
    minimum ``scaled_min``; one aggregation for all columns."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}")]
    row = df.agg(*aggs).collect()[0]
    stats = {}
    for i, c in enumerate(cols):
        mean, std, lo = row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"]
        scale = 1.0 if (std is None or std == 0) else float(std)
        stats[c] = {"rows": int(row[f"n{i}"]), "mean": mean, "scale": scale,
                    "scaled_min": None if (lo is None or mean is None) else (lo - mean) / scale}
    return stats


def apply_scaler(df: DataFrame, stats: dict[str, dict], cols: Sequence[str] | None = None) -> DataFrame:
    """Standardize columns with fitted stats: (value - mean) / scale as double; null stays null."""
    cols = list(cols or stats)
    return df.withColumns({
        c: ((F.col(c).cast("double") - F.lit(stats[c]["mean"]).cast("double")) / F.lit(stats[c]["scale"]))
        for c in cols})


def split_hash(id_col: str, seed: int) -> F.Column:
    """Seeded hash of an id as 32 hex digits (MD5 of '<seed>:<id>')."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def entity_side(ids: DataFrame, id_col: str, seed: int, holdout_fraction: float = 0.2, prefix_len: int = 4) -> F.Column:
    """The side of each id, as ``entity_split`` divides the distinct ones, told from the id alone.

    So a wide table gets its sides without a join. The cut is found from counts of hash prefixes (at most
    16 ** prefix_len rows reach the driver) and one sorted bucket.
    """
    hashed = ids.select(F.col(id_col)).distinct().withColumn("_h", split_hash(id_col, seed))
    frac = Fraction(str(holdout_fraction))
    buckets = (hashed.groupBy(F.substring("_h", 1, prefix_len).alias("_p"))
               .agg(F.count(F.lit(1)).alias("cnt")).collect())
    n = sum(r["cnt"] for r in buckets)
    k = -((-n * frac.numerator) // frac.denominator)  # ceil(n * fraction) in exact arithmetic
    if k == 0:
        return F.lit("train")
    before = 0
    for r in sorted(buckets, key=lambda r: r["_p"]):
        if before + r["cnt"] >= k:
            bucket, offset = r["_p"], k - before
            break
        before += r["cnt"]
    cut = (hashed.where(F.substring("_h", 1, prefix_len) == bucket).orderBy("_h", id_col)
           .offset(offset - 1).limit(1).collect()[0])
    h, h_cut, id_cut = split_hash(id_col, seed), cut["_h"], cut[id_col]
    in_holdout = (h < F.lit(h_cut)) | ((h == F.lit(h_cut)) & (F.col(id_col) <= F.lit(id_cut)))
    return F.when(in_holdout, "holdout").otherwise("train")


def entity_split(ids: DataFrame, id_col: str, seed: int, holdout_fraction: float = 0.2,
                 prefix_len: int = 4) -> DataFrame:
    """``(id, side)`` for each distinct id: 'holdout' for exactly ceil(fraction * n) ids, the
    smallest by (seeded hash, id); 'train' for the rest.

    Depends only on the seed and the id set, never on partitioning.
    """
    side = entity_side(ids, id_col, seed, holdout_fraction, prefix_len)
    return ids.select(F.col(id_col)).distinct().select(id_col, side.alias("side"))


def balanced_class_weights(labels: DataFrame, label_col: str = "label") -> dict[int, tuple[int, float]]:
    """label -> (rows, weight): weight is the largest class count over this class's count."""
    counts = {r[label_col]: r["rows"] for r in labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows")).collect()}
    if not counts:
        return {}
    top = max(counts.values())
    return {lab: (n, top / n) for lab, n in counts.items()}
