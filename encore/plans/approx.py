"""Approximate statistics for very large tables: bounded-memory sketches instead of exact sorts.

* medians and quantiles: ``percentile_approx`` (a mergeable quantile sketch) with rank error at
  most ``1 / accuracy`` of the rows;
* distinct counts: ``approx_count_distinct`` (HyperLogLog++);
* ROC AUC: a quantile-binned score histogram - one sketch pass, one aggregation into a bounded
  number of bins, tied values kept in their own bins;
* heavy hitters: a map-side combined count per account, kept above the share threshold.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import season_year
from encore.plans.features import GEO_COLUMNS, with_postal_geography
from encore.sources.tables import read_table, read_tables

QUANTILE_ACCURACY = 10_000


def approx_geo_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate medians over accounts of their postal code's coordinates and census figures."""
    t = read_tables(spark, base_dir, "accounts", "zipcodes")
    geo = with_postal_geography(t["accounts"], t["zipcodes"])
    return geo.agg(*[F.percentile_approx(c, 0.5, QUANTILE_ACCURACY).alias(c) for c in GEO_COLUMNS])


def approx_distinct_buyers_per_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact line counts and HyperLogLog estimates of distinct buyers per season year."""
    tickets = read_table(spark, base_dir, "tickets")
    lines = tickets.withColumn("season_year", season_year("season")).where(F.col("season_year").isNotNull())
    return lines.groupBy("season_year").agg(F.count(F.lit(1)).alias("lines"),
                                            F.approx_count_distinct("account_id", 0.01).alias("buyers"))


def approx_ticket_price_quantiles(spark: SparkSession, base_dir: str,
                                  probs: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate price-level quantiles per venue."""
    tickets = read_table(spark, base_dir, "tickets").where(F.col("price_level").isNotNull())
    per_venue = tickets.groupBy("location").agg(
        F.percentile_approx("price_level", list(probs), QUANTILE_ACCURACY).alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("qs").alias("price_level"))
    return per_venue.select("location", F.explode(pairs).alias("p")).select(
        "location", F.col("p.q").alias("q"), F.col("p.price_level").alias("price_level"))


def binned_roc_auc(scored: DataFrame, label_col: str = "label", score_col: str = "score",
                   bins: int = 2000) -> tuple[int, int, float | None]:
    """(positives, negatives, approximate AUC) from a quantile-binned histogram of scores.

    Bin edges are approximate score quantiles; every edge value gets a bin of its own, so heavily
    tied scores stay exact ties and only scores strictly between two edges are treated as tied.
    Only ``2 * bins`` histogram rows reach the driver.
    """
    s = scored.select(F.col(label_col).alias("label"), F.col(score_col).cast("double").alias("score"))
    probs = [i / bins for i in range(1, bins)]
    edges = s.agg(F.percentile_approx("score", probs, QUANTILE_ACCURACY * 10).alias("e")).collect()[0]["e"]
    edges = sorted(set(e for e in (edges or []) if e is not None and not math.isnan(e)))
    splits = [-math.inf]
    for e in edges:
        splits.extend([e, float(np.nextafter(e, math.inf))])
    splits.append(math.inf)
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="bin", handleInvalid="keep").transform(s)
    hist = bucketed.groupBy("bin").agg(F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
                                       F.count(F.when(F.col("label") == 0, 1)).alias("neg")).collect()
    hist.sort(key=lambda r: r["bin"])
    pos_total = sum(r["pos"] for r in hist)
    neg_total = sum(r["neg"] for r in hist)
    if pos_total == 0 or neg_total == 0:
        return pos_total, neg_total, None
    below, acc = 0, 0.0
    for r in hist:
        acc += r["pos"] * (below + r["neg"] / 2.0)
        below += r["neg"]
    return pos_total, neg_total, acc / (pos_total * neg_total)


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate ROC AUC of lifetime donations against labels of labelled accounts."""
    t = read_tables(spark, base_dir, "accounts", "train_accounts")
    scored = t["train_accounts"].join(t["accounts"].select(
        "account_id", F.coalesce("amount_donated_lifetime", F.lit(0.0)).alias("score")), "account_id", "inner")
    pos, neg, auc = binned_roc_auc(scored)
    return spark.createDataFrame([(pos, neg, auc)], "positives bigint, negatives bigint, auc double")


def approx_top_ticket_accounts(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Accounts holding more than ``min_share`` of all ticket lines, with their line counts.

    Counts are combined map-side, so even an account holding a third of all lines costs one row
    per partition in the shuffle.
    """
    tickets = read_table(spark, base_dir, "tickets")
    total = tickets.count()
    counts = tickets.groupBy("account_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") > F.lit(min_share * total))
