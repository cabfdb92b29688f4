"""Model laws on the sf0.01 tables: one validated fit shared by all tests.

Probabilities lie in [0, 1]; the training loss falls; hold-out AUC clears the bar and beats the
same model scored against shuffled labels; the saved state scores the same after reloading; and
scoring emits one row per distinct known test id.
"""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from encore.models.training import FittedState
from encore.operators.metrics import roc_auc
from encore.plans import audience, modelling
from encore.sources.tables import read_tables


@pytest.fixture(scope="module")
def fitted(spark):
    base = data_dir("sf0.01")
    matrix, state = modelling.fit_validated_model(spark, base)
    return base, matrix, state


def test_validation_row(spark, fitted):
    base, matrix, state = fitted
    row = modelling.train_and_validate(spark, base).collect()[0]
    n = matrix.count()
    assert row.n_train + row.n_holdout == n
    assert row.n_holdout == -(-n // 5)
    assert row.auc >= 0.75
    ids = matrix.groupBy("account_id").agg(F.countDistinct("side").alias("s")).where("s > 1").count()
    assert ids == 0


def test_loss_curve_falls(spark, fitted):
    base, _, _ = fitted
    curve = [r.train_log_loss for r in modelling.training_loss_curve(spark, base).orderBy("round").collect()]
    assert len(curve) == 100 and all(v > 0 for v in curve) and curve[-1] < curve[0]


def test_feature_importance_ranks(spark, fitted):
    base, _, state = fitted
    rows = modelling.feature_importance(spark, base).orderBy("rank").collect()
    assert len(rows) == len(state.feature_cols)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    top5 = {r.feature for r in rows[:5]}
    assert top5 & {"subs_2009", "subs_2010", "subs_2011", "subs_2012", "subs_2013", "sum_binary"}


def test_scores_reload_and_ids(spark, fitted, tmp_path):
    base, _, state = fitted
    first = {r.id: r.predicted for r in modelling.score_accounts(spark, base, state, str(tmp_path / "a")).collect()}
    path = str(tmp_path / "state")
    state.save(path)
    again = FittedState.load(spark, path)
    second = {r.id: r.predicted for r in modelling.score_accounts(spark, base, again, str(tmp_path / "b")).collect()}
    assert first == second
    assert all(0.0 <= p <= 1.0 for p in first.values())
    t = read_tables(spark, base, "accounts", "test_accounts")
    known = t["test_accounts"].join(t["accounts"], t["test_accounts"]["id"] == t["accounts"]["account_id"], "left_semi")
    assert set(first) == {r.id for r in known.select("id").distinct().collect()}


def test_beats_shuffled_labels(spark, fitted):
    base, matrix, state = fitted
    holdout = state.model.predict(matrix.where("side = 'holdout'"))
    real = roc_auc(holdout, score_col="predicted")[2]
    shuffled = holdout.withColumn("label", F.when(F.rand(1) < 0.07, 1).otherwise(0))
    assert real > roc_auc(shuffled, score_col="predicted")[2] + 0.1


def test_campaign_gains_add_up(spark, fitted):
    base, _, state = fitted
    rows = audience.campaign_gains(spark, base).orderBy("decile").collect()
    assert [r.decile for r in rows] == list(range(1, 11)) and max(r.accounts for r in rows) - min(r.accounts for r in rows) <= 1
    assert sum(r.accounts for r in rows) == state.extra["n_holdout"]
    assert sum(r.positives for r in rows) == state.extra["holdout_positives"]
    captured = [r.captured for r in rows]
    assert captured == sorted(captured) and captured[-1] == 1 and rows[0].lift >= 2
