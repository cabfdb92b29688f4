"""Evaluation metrics as distributed aggregations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.order_stats import running_total


def roc_auc(scored: DataFrame, label_col: str = "label", score_col: str = "score") -> tuple[int, int, float | None]:
    """(positives, negatives, exact ROC AUC) with tied scores counting one half.

    Rows are reduced to (score, positives, negatives) per distinct score, then a distributed
    running total of negatives over ascending scores gives, for each score, how many negatives lie
    strictly below: AUC = sum(pos * (below + neg / 2)) / (P * N). AUC is None with one class.
    """
    per_score = (scored.select(F.col(score_col).cast("double").alias("score"), F.col(label_col).alias("label"))
                 .groupBy("score").agg(F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
                                       F.count(F.when(F.col("label") == 0, 1)).alias("neg")))
    ranked = running_total(per_score, ["score"], ["neg"])
    row = ranked.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                     F.sum(F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") / 2.0)).alias("hits")
                     ).collect()[0]
    pos, neg = int(row["P"] or 0), int(row["N"] or 0)
    if pos == 0 or neg == 0:
        return pos, neg, None
    return pos, neg, float(row["hits"]) / (pos * neg)


def roc_auc_by(scored: DataFrame, group_col: str, label_col: str = "label", score_col: str = "score") -> dict[object, float | None]:
    """Exact ROC AUC of each group, all groups in one pass; for a handful of groups, such as models."""
    per_score = (scored.select(group_col, F.col(score_col).cast("double").alias("score"), F.col(label_col).alias("label"))
                 .groupBy(group_col, "score").agg(F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
                                                  F.count(F.when(F.col("label") == 0, 1)).alias("neg")))
    below = F.col("cum_neg") - F.col("neg") / 2
    rows = (running_total(per_score, ["score"], ["neg"], group_col).groupBy(group_col)
            .agg(F.try_divide(F.sum(F.col("pos") * below), F.sum("pos") * F.sum("neg")).alias("auc")).collect())
    return {r[group_col]: r["auc"] for r in rows}


def log_loss(scored: DataFrame, label_col: str = "label", prob_col: str = "probability",
             weight_col: str | None = None, eps: float = 1e-15) -> float | None:
    """(Weighted) mean binary log loss, natural log, probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(prob_col).cast("double"), F.lit(eps)), F.lit(1 - eps))
    loss = F.when(F.col(label_col) == 1, -F.log(p)).otherwise(-F.log(1 - p))
    w = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    row = scored.agg(F.sum(loss * w).alias("l"), F.sum(w).alias("w")).collect()[0]
    if not row["w"]:
        return None
    return float(row["l"]) / float(row["w"])


def constant_rate_log_loss(labels: DataFrame, label_col: str = "label") -> tuple[int, float | None, float | None]:
    """(rows, positive rate p, log loss of predicting p for every row); loss None with one class."""
    row = labels.agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(F.col(label_col) == 1, 1)).alias("pos")).collect()[0]
    n, pos = int(row["n"]), int(row["pos"])
    if n == 0:
        return 0, None, None
    p = pos / n
    if pos == 0 or pos == n:
        return n, p, None
    return n, p, -(pos * math.log(p) + (n - pos) * math.log(1 - p)) / n
