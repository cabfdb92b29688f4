"""Training, validation and scoring jobs of the subscription-propensity model.

``train_and_validate`` fits the class-balanced boosted trees on the train side of the seeded split
and saves the fitted state (vocabularies, scaler, model, seed, loss curve) below the session's
output root. Scoring, the loss curve and the importance ranking load that state instead of
refitting; if it is absent they train it first.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.models.symmetric_trees import fit_trees
from encore.models.training import DEFAULT_SEED, FittedState, encode_and_scale, null_counts, prepare_matrix, with_class_weights
from encore.operators.encode import (apply_label_codes, balanced_class_weights, entity_split,
                                     fit_label_vocabularies, fit_scaler)
from encore.operators.metrics import constant_rate_log_loss, roc_auc as exact_roc_auc
from encore.plans.features import (FEATURE_INPUTS, account_ticket_base, build_account_profile,
                                   build_last_ticket, build_ticket_history, feature_table)
from encore.session import materialize, output_root
from encore.sources.files import file_versions
from encore.sources.tables import read_table, read_tables, table_path

CODED_TEXT = ("billing_city", "marketing_source")
SCALED_ACCOUNT_FEATURES = ("amount_donated_2013", "amount_donated_lifetime", "no_donations_lifetime")


def inputs_tag(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> str:
    """Identifies the input files (path, size and modification time) for cached fitted state."""
    versions = file_versions(spark, [table_path(base_dir, n) for n in names])
    return hashlib.sha1(repr(versions).encode()).hexdigest()[:16]


def state_path(spark: SparkSession, base_dir: str, seed: int, kind: str = "validated") -> str:
    tag = inputs_tag(spark, base_dir, FEATURE_INPUTS + ("train_accounts",))
    return os.path.join(output_root(spark), "models", f"{tag}-{kind}-seed{seed}")


def labelled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of labelled accounts (inner join on account_id), with ``label``; checkpointed."""
    labels = read_table(spark, base_dir, "train_accounts")
    return materialize(feature_table(spark, base_dir).join(labels, "account_id", "inner"))


# --- fitted pieces as their own jobs ----------------------------------------------------------

def _account_text(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "accounts", "zipcodes", "subscriptions", "tickets", "concerts")
    profile = build_account_profile(t["accounts"], t["zipcodes"], t["subscriptions"])
    last = build_last_ticket(build_ticket_history(t["tickets"], t["concerts"]))
    return account_ticket_base(profile, last).select("account_id", *CODED_TEXT)


def _fit_codes(spark: SparkSession, base_dir: str, text: DataFrame) -> DataFrame:
    labelled = text.join(read_table(spark, base_dir, "train_accounts"), "account_id", "inner")
    return fit_label_vocabularies(labelled, CODED_TEXT)


def label_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted vocabularies of billing_city and marketing_source over labelled accounts."""
    return _fit_codes(spark, base_dir, _account_text(spark, base_dir))


def label_codes_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of test accounts' billing_city and marketing_source; unseen values give -1."""
    text = materialize(_account_text(spark, base_dir))  # read for fitting and for coding
    vocab = materialize(_fit_codes(spark, base_dir, text))
    ids = read_table(spark, base_dir, "test_accounts").select(F.col("id").alias("account_id")).distinct()
    coded = apply_label_codes(text.join(ids, "account_id", "inner"), vocab, CODED_TEXT, suffix="_code")
    return coded.select(F.col("account_id").alias("id"), "billing_city_code", "marketing_source_code")


def scaling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population scale of four numeric features over labelled accounts."""
    labels = read_table(spark, base_dir, "train_accounts").select("account_id")
    rows = feature_table(spark, base_dir).join(labels, "account_id", "inner")
    cols = list(SCALED_ACCOUNT_FEATURES) + ["distance_from_orchestra"]
    stats = fit_scaler(rows, cols)
    return spark.createDataFrame([(c, stats[c]["rows"], stats[c]["mean"], stats[c]["scale"]) for c in cols],
                                 "feature string, rows bigint, mean double, scale double")


def _known_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "accounts", "train_accounts")
    return t["train_accounts"].join(t["accounts"].select("account_id"), "account_id", "inner")


def entity_split_job(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded 80/20 split of labelled account ids that have an account row."""
    return entity_split(_known_labels(spark, base_dir).select("account_id"), "account_id", seed)


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights of labelled accounts."""
    weights = balanced_class_weights(_known_labels(spark, base_dir))
    return spark.createDataFrame([(int(k), n, w) for k, (n, w) in weights.items()],
                                 "label int, rows bigint, weight double")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of lifetime donations (null as 0) against labels of labelled accounts."""
    t = read_tables(spark, base_dir, "accounts", "train_accounts")
    scored = t["train_accounts"].join(t["accounts"].select(
        "account_id", F.coalesce("amount_donated_lifetime", F.lit(0.0)).alias("score")), "account_id", "inner")
    pos, neg, auc = exact_roc_auc(scored)
    return spark.createDataFrame([(pos, neg, auc)], "positives bigint, negatives bigint, auc double")


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log loss of the constant base-rate prediction over labelled accounts."""
    n, p, loss = constant_rate_log_loss(_known_labels(spark, base_dir))
    return spark.createDataFrame([(n, p, loss)], "rows bigint, positive_rate double, log_loss double")


# --- training matrix and the boosted-tree model --------------------------------------------------

def training_matrix_with_state(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                               holdout_fraction: float | None = 0.2) -> tuple[DataFrame, FittedState]:
    matrix, state = prepare_matrix(labelled_features(spark, base_dir), seed, holdout_fraction)
    matrix = materialize(matrix)
    state.extra["null_counts"] = null_counts(matrix.where(F.col("side") == "train"), state.feature_cols)
    return matrix, state


def training_matrix(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Labelled, label-coded, split and standardized feature rows; the fitted vocabularies and
    scaler are saved beside the model state."""
    matrix, state = training_matrix_with_state(spark, base_dir, seed)
    path = state_path(spark, base_dir, seed, "matrix")
    state.save(path)
    matrix.write.mode("overwrite").parquet(os.path.join(path, "rows"))
    return matrix


def fit_validated_model(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> tuple[DataFrame, FittedState]:
    """Fit (or load) the validated model; returns the training matrix and the fitted state."""
    path = state_path(spark, base_dir, seed)
    if FittedState.exists(spark, path):
        state = FittedState.load(spark, path)
        if state.model is not None:
            return spark.read.parquet(os.path.join(path, "rows")), state
    matrix, state = training_matrix_with_state(spark, base_dir, seed)
    state.model = fit_trees(with_class_weights(matrix.where(F.col("side") == "train")), state.feature_cols)[0]
    holdout = state.model.predict(matrix.where(F.col("side") == "holdout"))
    pos, neg, auc = exact_roc_auc(holdout, score_col="predicted")
    counts = {r["side"]: r["n"] for r in matrix.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    state.extra.update({"n_train": counts.get("train", 0), "n_holdout": counts.get("holdout", 0),
                        "holdout_positives": pos, "auc": auc})
    matrix.write.mode("overwrite").parquet(os.path.join(path, "rows"))
    state.save(path)
    return matrix, state


def train_and_validate(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train the class-balanced boosted trees and report hold-out ROC AUC."""
    _, state = fit_validated_model(spark, base_dir, seed)
    e = state.extra
    return spark.createDataFrame([(e["n_train"], e["n_holdout"], e["holdout_positives"], e["auc"])],
                                 "n_train bigint, n_holdout bigint, holdout_positives bigint, auc double")


def training_loss_curve(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Class-weighted training log loss after each boosting round."""
    _, state = fit_validated_model(spark, base_dir, seed)
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(state.model.losses)],
                                 "round int, train_log_loss double")


def feature_importance(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Importance of each feature in the validated boosted-tree model, ranked."""
    _, state = fit_validated_model(spark, base_dir, seed)
    rows = sorted(state.model.importance().items(), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(c, v, i + 1) for i, (c, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def accounts_to_score(spark: SparkSession, base_dir: str, state: FittedState) -> DataFrame:
    """Coded and scaled features of each distinct test id that has an account row."""
    ids = read_table(spark, base_dir, "test_accounts").select(F.col("id").alias("account_id")).distinct()
    return encode_and_scale(feature_table(spark, base_dir).join(ids, "account_id", "inner"), state)


def score_accounts(spark: SparkSession, base_dir: str, state: FittedState, out_path: str) -> DataFrame:
    """Score each distinct test id that has an account row and write ``ID,Predicted`` CSV files,
    replacing earlier output. The id travels with its features through scoring."""
    scored = state.model.predict(accounts_to_score(spark, base_dir, state))
    out = scored.select(F.col("account_id").alias("ID"), F.col("predicted").alias("Predicted"))
    out.write.mode("overwrite").option("header", True).csv(out_path)
    written = spark.read.schema("ID string, Predicted double").option("header", True).csv(out_path)
    return written.select(F.col("ID").alias("id"), F.col("Predicted").alias("predicted"))


def score_test_accounts(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                        out_path: str | None = None) -> DataFrame:
    """Score the test accounts with the validated model's fitted state."""
    _, state = fit_validated_model(spark, base_dir, seed)
    out_path = out_path or os.path.join(state_path(spark, base_dir, seed), "predictions")
    return score_accounts(spark, base_dir, state, out_path)


def score_reasons(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How much each feature raised or lowered the score of each test account."""
    _, state = fit_validated_model(spark, base_dir, seed)
    rows = accounts_to_score(spark, base_dir, state).withColumnRenamed("account_id", "id")
    return state.model.explain(rows, ["id"])


def refit_all_labelled(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                       out_path: str | None = None) -> DataFrame:
    """Fit encoders, scaler and model on every labelled account and score the test accounts."""
    path = state_path(spark, base_dir, seed, "all")
    if FittedState.exists(spark, path):
        state = FittedState.load(spark, path)
    else:
        matrix, state = training_matrix_with_state(spark, base_dir, seed, holdout_fraction=None)
        state.model = fit_trees(with_class_weights(matrix), state.feature_cols)[0]
        state.save(path)
    return score_accounts(spark, base_dir, state, out_path or os.path.join(path, "predictions"))
