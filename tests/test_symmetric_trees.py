import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.models import symmetric_trees
from encore.models.symmetric_trees import SymmetricTrees, TreeSettings, best_split, fit_trees, predict_all
from encore.operators.metrics import roc_auc, roc_auc_by

FEATURES = ["a", "b", "c"]


def made_up_rows(n, seed=1):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        a, b = rng.choice([None, 0.0, 1.0, 2.0, 3.0]), float(rng.randrange(6))
        label = int(rng.random() < (0.7 if a is None else 0.15 * a) + 0.04 * b)
        rows.append((k, a, b, rng.choice([None, 5.0]), label, rng.choice([0.0, 1.0, 2.5])))
    return rows


SCHEMA = "id int, a double, b double, c double, label int, weight double"


def plain_fit(rows, settings):
    """Trees by trying every split on every level, row by row."""
    rows = [r for r in rows if r[5]]
    penalty = settings.penalty * sum(r[5] for r in rows) / len(rows)
    x = [[-1.0 if v is None else v for v in r[1:4]] for r in rows]
    values = [sorted({v[f] for v in x}) for f in range(3)]
    margin, trees = [0.0] * len(rows), []
    for _ in range(settings.rounds):
        p = [1 / (1 + np.exp(-m)) for m in margin]
        g = [r[5] * (q - r[4]) for r, q in zip(rows, p)]
        h = [r[5] * q * (1 - q) for r, q in zip(rows, p)]
        leaf, tree = [0] * len(rows), []
        for _ in range(settings.depth):
            found = []
            for f in range(3):
                for cut in values[f][:-1]:
                    side = [2 * at + (v[f] > cut) for at, v in zip(leaf, x)]
                    score = sum(sum(b for s, b in zip(side, g) if s == at) ** 2 / (sum(b for s, b in zip(side, h) if s == at) + penalty)
                                for at in set(side))
                    found.append((-round(score, 6), f, cut, side))
            _, f, cut, leaf = min(found)
            tree.append((f, cut))
        step = {at: -settings.rate * sum(b for s, b in zip(leaf, g) if s == at) / (sum(b for s, b in zip(leaf, h) if s == at) + penalty)
                for at in set(leaf)}
        margin = [m + step[at] for m, at in zip(margin, leaf)]
        trees.append(tree)
    return trees, {r[0]: 1 / (1 + np.exp(-m)) for r, m in zip(rows, margin)}


@pytest.mark.parametrize("depth, partitions", [(1, 1), (3, 4)])
def test_splits_and_probabilities_match_an_exhaustive_search(spark, depth, partitions):
    rows, settings = made_up_rows(700), TreeSettings(rounds=6, rate=0.5, depth=depth, penalty=1.0)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    model = fit_trees(frame, FEATURES, [settings])[0]
    trees, want = plain_fit(rows, settings)
    cuts = [[(f, -1.0 if c == 0 else model.borders[f][c - 1]) for f, c in t] for t in model.splits]
    assert cuts == trees
    got = {r.id: r.predicted for r in SymmetricTrees.from_json(model.to_json()).predict(frame).collect()}
    assert all(got[k] == pytest.approx(p, abs=1e-5) for k, p in want.items())
    assert model.losses == sorted(model.losses, reverse=True) and sum(model.importance().values()) == pytest.approx(1)
    assert all(sum(s) == pytest.approx(1) for s in model.shares)


def test_models_grown_together_equal_single_fits(spark):
    frame = spark.createDataFrame(made_up_rows(900, 3), SCHEMA).withColumn("other", F.lit(2.5) - F.col("weight"))
    settings = [TreeSettings(12, depth=4), TreeSettings(9, depth=2, rate=0.3, weight="other"), TreeSettings(12, depth=4, left_out=("a",))]
    together = fit_trees(frame.repartition(5), FEATURES, settings)
    for model, one in zip(together, settings):
        alone = fit_trees(frame, FEATURES, [one])[0]
        assert (model.splits, model.values, model.gains) == (alone.splits, alone.values, alone.gains)
    assert together[2].gains[0] == 0 and all(f != 0 for t in together[2].splits for f, _ in t)
    scored = predict_all(together, frame, ["label"])
    aucs = roc_auc_by(scored, "model", score_col="predicted")
    for k, model in enumerate(together):
        assert aucs[k] == pytest.approx(roc_auc(model.predict(frame), score_col="predicted")[2])


def test_many_rows_take_one_guess_and_kept_log_odds(spark, monkeypatch):
    frame = spark.createDataFrame(made_up_rows(1500, 4), SCHEMA)
    settings = [TreeSettings(7, depth=3, rate=0.3), TreeSettings(5, depth=4)]
    want = fit_trees(frame, FEATURES, settings)
    asked, guess = [], symmetric_trees._Growing.guess
    monkeypatch.setattr(symmetric_trees._Growing, "guess", lambda self, most: (asked.append((most, len(self.splits) - self.kept)), guess(self, most)))
    for name, value in (("PASS", 1), ("KEPT", 2), ("BLOCK_ROWS", 100), ("JOINT_CODES", 60), ("TASK", 500)):
        monkeypatch.setattr(symmetric_trees, name, value)
    got = fit_trees(frame, FEATURES, settings)
    assert [(m.splits, m.values, m.shares) for m in got] == [(m.splits, m.values, m.shares) for m in want]
    assert {most for most, _ in asked} == {1} and max(trees for _, trees in asked) < 2


def test_bundles_hold_each_feature_once():
    sizes = [40, 3, 60, 200, 5]
    together = symmetric_trees.bundles(sizes, 100)
    assert sorted(f for bundle in together for f in bundle) == [0, 1, 2, 3, 4] and [3] in together
    assert all(len(bundle) == 1 or np.prod([sizes[f] for f in bundle]) <= 100 for bundle in together)


def test_nothing_to_learn(spark):
    empty = fit_trees(spark.createDataFrame([], SCHEMA), FEATURES, [TreeSettings(2)])[0]
    row = spark.createDataFrame([(1, None, 2.0, None, 1, 1.0)], SCHEMA)
    assert empty.predict(row).first().predicted == 0.5


def test_ties_go_to_the_first_feature():
    sums = np.tile(np.array([[[3.0, 1.0], [-3.0, 1.0]]]), (1, 2, 1))
    split, left, gain = best_split(sums, [2, 2], (), 1.0)
    assert split == (0, 0) and left.tolist() == [[3.0, 1.0]] and gain == 9.0
    assert best_split(sums, [2, 2], (0,), 1.0)[0] == (1, 0)


def test_reasons_match_all_orders_of_three_features(spark):
    rows = made_up_rows(300, 5)
    frame = spark.createDataFrame(rows, SCHEMA)
    model = fit_trees(frame, FEATURES, [TreeSettings(5, rate=0.5, depth=4, penalty=1.0)])[0]
    codes = model.codes(frame.select(*FEATURES).toPandas())

    def worth(row, known):
        def below(tree, t, level, node):
            if level == len(tree):
                return model.values[t][node], model.shares[t][node]
            (left, a), (right, b) = (below(tree, t, level + 1, 2 * node + side) for side in (0, 1))
            f, code = tree[level]
            chosen = [left, right][int(codes[f, row] > code)] if f in known else (left * a + right * b) / (a + b) if a + b else (left + right) / 2
            return chosen, a + b
        return sum(below(tree, t, 0, 0)[0] for t, tree in enumerate(model.splits))

    got = {}
    for r in model.explain(frame, ["id"]).collect():
        got.setdefault(r.id, {})[r.feature] = r
    for row in range(0, 300, 17):
        for k, f in enumerate(FEATURES):
            steps = [worth(row, {*order[:order.index(k) + 1]}) - worth(row, {*order[:order.index(k)]}) for order in permutations(range(3))]
            assert got[row][f].contribution == pytest.approx(sum(steps) / 6, abs=1e-9)
            assert got[row][f].base == pytest.approx(worth(row, set()))
        p = got[row]["a"].predicted
        assert got[row]["a"].base + sum(r.contribution for r in got[row].values()) == pytest.approx(np.log(p / (1 - p)))


def test_blocks_keep_labels_and_weights_short():
    rng = np.random.default_rng(4)
    codes, label = rng.integers(0, 40, (3, 1001)).astype(np.uint8), rng.integers(0, 2, 1001).astype(float)
    for weights in (np.stack((label * 12 + 1, 2 - label)), rng.random((2, 1001))):
        block = symmetric_trees._block(codes, label, weights, np.tile(label, (4, 1)))
        (codes_again, label_again, weights_again, margins), = symmetric_trees._blocks([block], 3)
        assert (codes_again == codes).all() and (label_again == label).all() and (np.stack(weights_again) == weights).all() and margins.shape == (4, 1001)
        if len(np.unique(weights)) < 10:
            assert sum(len(block.column(c)[0].as_buffer()) for c in ("kinds", "kind")) < 1100


def test_borders_are_quantiles_and_summaries_keep_ranks(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = [(float(v), None if k % 3 else float(k % 5), None) for k, v in enumerate(rng.lognormal(size=6000))]
    frame = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    ranks = np.ceil(np.array(symmetric_trees.QUANTILES) * len(rows)).astype(int)
    want = np.sort([a for a, _, _ in rows])
    monkeypatch.setattr(symmetric_trees, "FEW_ROWS", 0)
    a, b, c = symmetric_trees.feature_borders(frame, FEATURES, len(rows))
    assert a == want[ranks - 1].tolist() and b == [0.0, 1.0, 2.0, 3.0, 4.0] and c == []
    values, counts = symmetric_trees.summary(np.array([a for a, _, _ in rows]), 500)
    assert len(values) == 500 and counts.sum() == len(rows)
    assert np.abs(np.searchsorted(want, values) - (np.cumsum(counts) - counts / 2)).max() <= 2


def test_rows_are_coded_in_small_pieces(spark):
    frame = spark.createDataFrame([(k, float(k), 1.0, 2.0, k % 2, 1.0) for k in range(5000)], SCHEMA)
    pieces = [len(p["codes"][0].as_buffer()) // 3 for p in symmetric_trees._code([[10.0, 20.0]] * 3)(frame.drop("id").toArrow().to_batches())]
    assert sum(pieces) == 5000 and max(pieces) <= symmetric_trees.PIECE_ROWS
