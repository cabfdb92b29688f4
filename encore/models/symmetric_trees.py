"""Gradient-boosted symmetric trees, grown for many models in the same passes over the rows.

A symmetric tree asks all rows the same question on each level, so ``depth`` questions lead to
``2 ** depth`` leaves. Rows are reduced once to small codes: 0 for a missing value, which thus sorts
lowest, and the number of a value range otherwise. One pass over them adds up gradients per leaf and
code for every model that is still growing; sums are whole numbers, so a fit doesn't depend on how rows
are partitioned.

Successive trees are much alike. A pass therefore divides the rows as earlier trees did, for a few
guesses at once. From the sums of the lowest level follow those of all levels above, so each level whose
guess proves right is settled by the same pass, and the first wrong one is put right by it. The
trees are those of a search level by level, with fewer passes. Models that differ in the features left out
share their sums for as long as they have made the same splits.

Value ranges come from summaries that each task makes of its own rows, and rows are coded before they
move between tasks. On many rows a pass costs more than starting it, so it follows fewer guesses. Neither the work nor the sums
that a pass sends on grow with the number of trees or tasks: blocks of rows carry the log-odds of the trees
up to some round, and there are only as many tasks as run at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from encore.session import materialize

# Borders between value ranges are these quantiles of the train rows, closer together at both ends.
TAILS = (0.001, 0.002, 0.005, 0.01, 0.02)
QUANTILES = (*TAILS, *(k / 32 for k in range(1, 32)), *(1 - t for t in reversed(TAILS)))
QUANTILE_ACCURACY = 10_000
# Of more rows than FEW_ROWS, they are found from summaries of so many rows at a time, which is faster and as accurate:
# each is off by at most half a share, one rank in 10,000.
FEW_ROWS = 500_000
SUMMARY_ROWS, SUMMARY_VALUES = 400_000, 5_000
# Gradients are rounded to this fraction, which keeps their sums exact.
STEP = 2.0 ** -20
# Guesses that one pass follows, over all models, and at most for one of them.
MOST_GUESSES, GUESSES_PER_MODEL = 60, 4
# Rows times models times guesses that a core handles in about the time it takes to start a pass.
PASS = 300_000
TASK, MOST_ROWS = 60_000, 4_000_000  # least rows times models for one task, and most rows
PIECE_ROWS = 2_048  # rows that move together when they are divided evenly among tasks
BLOCK_ROWS = 16_384  # small enough for a processor's cache, like the tables of sums by joint codes
FEW_SUMS = 64  # so many sums of one model, of some 100 kB each, are settled without another stage of tasks
KEPT = 25  # rounds between two writes of the log-odds
JOINT_CODES = 256
NO_SPLIT = (0, 255)  # sends every row to the left


@dataclass(frozen=True)
class TreeSettings:
    """How one model is fitted. ``weight`` names the column with its row weights; 0 or null leaves a row out."""
    rounds: int = 100
    rate: float = 0.02
    depth: int = 6
    penalty: float = 10.0
    weight: str = "weight"
    left_out: tuple[str, ...] = ()


def value_codes(values: np.ndarray, borders: Sequence[float]) -> np.ndarray:
    return np.where(np.isnan(values), 0, np.searchsorted(borders, values) + 1).astype(np.uint8)


def leaf_numbers(codes: np.ndarray, splits: Sequence[Sequence[int]], sides: dict | None = None) -> np.ndarray:
    """Leaf of each column of ``codes``; a split (feature, code) sends greater codes to the right."""
    sides = {} if sides is None else sides
    leaf = np.zeros(codes.shape[1], dtype=np.uint8)
    for f, c in splits:
        if (f, c) not in sides:
            sides[f, c] = (codes[f] > c).view(np.uint8)
        leaf = 2 * leaf + sides[f, c]
    return leaf


@dataclass
class SymmetricTrees:
    """A fitted model. ``values`` are what each leaf adds to the log-odds, ``shares`` its part of the train weight."""
    features: list[str]
    borders: list[list[float]]
    splits: list[list[list[int]]]
    values: list[list[float]]
    gains: list[float]
    shares: list[list[float]] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)

    def codes(self, rows: pd.DataFrame) -> np.ndarray:
        return np.stack([value_codes(rows[f].to_numpy(dtype=float, na_value=np.nan), b) for f, b in zip(self.features, self.borders)])

    def margins(self, codes: np.ndarray) -> np.ndarray:
        """Log-odds of label 1."""
        return _margins(codes, self.splits, self.values, {})

    def predict(self, rows: DataFrame, out_col: str = "predicted") -> DataFrame:
        """``rows`` with the probability of label 1 as ``out_col``; the feature columns may hold nulls."""
        @pandas_udf("double")
        def probability(part: pd.DataFrame) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-self.margins(self.codes(part)))))
        return rows.withColumn(out_col, probability(F.struct(*self.features)))

    def explain(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns, ``feature``, ``contribution``, ``base`` and ``predicted`` per row and feature.

        Contributions are Shapley values of the log-odds: what a feature adds when it becomes known, averaged
        over all orders. Unknown features follow the shares of the train weight. With ``base``, the value
        when nothing is known, they add up to the log-odds.
        """
        base, tables = reasons(self)

        @pandas_udf("array<double>")
        def contributions(part: pd.DataFrame) -> pd.Series:
            codes, sides = self.codes(part), {}
            total = np.zeros((len(part), len(self.features)))
            for tree, table in zip(self.splits, tables):
                total += table[leaf_numbers(codes, map(tuple, tree), sides)]
            return pd.Series(list(total))
        scored = self.predict(rows, "predicted").withColumn("_reasons", contributions(F.struct(*self.features)))
        return (scored.select(*keep, "predicted", F.posexplode("_reasons").alias("_feature", "contribution"))
                .select(*keep, F.element_at(F.lit(self.features), F.col("_feature") + 1).alias("feature"), "contribution",
                        F.lit(base).alias("base"), "predicted"))

    def importance(self) -> dict[str, float]:
        """Each feature's share of what all splits gained."""
        total = sum(self.gains) or 1.0
        return {f: g / total for f, g in zip(self.features, self.gains)}

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @staticmethod
    def from_json(text: str) -> SymmetricTrees:
        return SymmetricTrees(**json.loads(text))


def predict_all(models: Sequence[SymmetricTrees], rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, ``model`` (number) and ``predicted`` for each of several models fitted together."""
    first = models[0]

    @pandas_udf("array<double>")
    def probabilities(part: pd.DataFrame) -> pd.Series:
        codes, sides = first.codes(part), {}
        margins = np.stack([_margins(codes, m.splits, m.values, sides) for m in models], axis=1)
        return pd.Series(list(1 / (1 + np.exp(-margins))))
    return (rows.select(*keep, probabilities(F.struct(*first.features)).alias("_all"))
            .select(*keep, F.posexplode("_all").alias("model", "predicted")))


def reasons(model: SymmetricTrees) -> tuple[float, list[np.ndarray]]:
    """Log-odds when no feature is known and, per tree, the Shapley values of all features for a row in each leaf.

    A row's leaf tells its side at every split, so all rows of a leaf have the same values.
    """
    base, tables = 0.0, []
    for tree, values, shares in zip(model.splits, model.values, model.shares):
        used, depth = sorted({f for f, _ in tree}), len(tree)
        known = np.arange(1 << len(used))  # sets of features, one bit each
        leaf = np.arange(1 << depth)
        # [set, row's leaf, node]: from the leaves up, each node takes one branch or the mean of both.
        worth, weight = np.broadcast_to(np.array(values), (len(known), len(leaf), len(leaf))), np.array(shares)
        for level in reversed(range(depth)):
            pair = weight.reshape(-1, 2)
            weight = pair.sum(axis=1)
            right = np.divide(pair[:, 1], weight, out=np.full(len(pair), 0.5), where=weight > 0)
            follows = (known >> used.index(tree[level][0]) & 1)[:, None, None]
            side = (leaf >> depth - 1 - level & 1)[None, :, None]
            to_right = np.where(follows, side, right)
            worth = worth[..., ::2] * (1 - to_right) + worth[..., 1::2] * to_right
        worth = worth[..., 0]
        table, n = np.zeros((len(leaf), len(model.features))), len(used)
        size = np.bitwise_count(known)
        for k, f in enumerate(used):
            without = known[known >> k & 1 == 0]
            chance = np.array([1 / (n * comb(n - 1, int(m))) for m in size[without]])
            table[:, f] = chance @ (worth[without | 1 << k] - worth[without])
        base += float(worth[0, 0])
        tables.append(table)
    return base, tables


def _margins(codes: np.ndarray, splits: Sequence, values: Sequence, sides: dict, before: np.ndarray | None = None) -> np.ndarray:
    """Log-odds, those of earlier trees being ``before``."""
    margin = np.zeros(codes.shape[1]) if before is None else before.copy()
    for tree, leaf_values in zip(splits, values):
        margin += np.asarray(leaf_values)[leaf_numbers(codes, map(tuple, tree), sides)]
    return margin


# --- choosing splits ---------------------------------------------------------------------------------

def best_split(sums: np.ndarray, sizes: Sequence[int], barred: Sequence[int], penalty: float) -> tuple[tuple[int, int], np.ndarray, float]:
    """The split with the highest score, the sums of its left sides, and what it gains.

    ``sums`` holds gradient and curvature per leaf and code, feature after feature with ``sizes`` codes
    each. A side scores gradient ** 2 / (curvature + ``penalty``). The first feature and the lowest code
    win ties.
    """
    ends = np.cumsum(sizes)
    running = np.cumsum(sums, axis=1)
    before = np.concatenate((np.zeros_like(running[:, :1]), running[:, ends[:-1] - 1]), axis=1)
    left = running - np.repeat(before, sizes, axis=1)
    whole = left[:, ends[:1] - 1]
    right = whole - left

    def score(side: np.ndarray) -> np.ndarray:
        return (side[..., 0] ** 2 / (side[..., 1] + penalty)).sum(axis=0)
    scores = score(left) + score(right)
    scores[ends - 1] = -np.inf
    for f in barred:
        scores[ends[f] - sizes[f]:ends[f]] = -np.inf
    at = int(scores.argmax())
    f = int(np.searchsorted(ends, at, side="right"))
    return (f, at - int(ends[f] - sizes[f])), left[:, at], max(0.0, float(scores[at] - score(whole)[0])) if scores[at] > -np.inf else 0.0


def settle(sums: np.ndarray, sizes: Sequence[int], done: Sequence[tuple[int, int]], guess: Sequence[tuple[int, int]],
           barred: Sequence[int], penalty: float) -> tuple[list[tuple[int, int]], list[float], np.ndarray | None]:
    """Splits that ``sums`` settle beyond ``done``, their gains and, if the tree is complete, the leaves' sums.

    ``sums`` belong to the leaves below ``done`` and ``guess``. The first split that differs from its
    guess is right itself, but the levels below it need another pass.
    """
    depth = int(sums.shape[0]).bit_length()
    splits, gains = [], []
    for level in range(len(done), depth):
        folded = sums.reshape(1 << level, -1, *sums.shape[1:]).sum(axis=1)
        split, left, gain = best_split(folded, sizes, barred, penalty)
        splits.append(split)
        gains.append(gain)
        if level == depth - 1:
            whole = folded[:, :sizes[0]].sum(axis=1)
            return splits, gains, np.stack((left, whole - left), axis=1).reshape(-1, 2)
        if split != guess[level - len(done)]:
            break
    return splits, gains, None


def guesses(trees: Sequence[Sequence[tuple[int, int]]], done: Sequence[tuple[int, int]], depth: int,
            most: int = GUESSES_PER_MODEL) -> list[tuple[tuple[int, int], ...]]:
    """How the tree may go on to its last but one level: as the latest trees did that began, or at least asked, the same."""
    found: dict[tuple, None] = {}
    same = (t[len(done):depth - 1] for t in reversed(trees) if list(t[:len(done)]) == list(done))
    alike = ([s for s in t if s not in done][:depth - 1 - len(done)] for t in reversed(trees) if set(done) <= set(t))
    latest = ([s for s in t if s not in done][:depth - 1 - len(done)] for t in trees[-1:])
    for source in (same, alike, latest):
        for guess in source:
            if len(found) < most:
                found[*guess, *[NO_SPLIT] * (depth - 1 - len(done) - len(guess))] = None
    return list(found) or [(NO_SPLIT,) * (depth - 1 - len(done))]


@dataclass
class _Growing:
    """A model between two passes."""
    settings: TreeSettings
    weight: int
    penalty: float
    barred: tuple[int, ...]
    splits: list = field(default_factory=list)
    values: list = field(default_factory=list)
    gains: np.ndarray | None = None
    done: list = field(default_factory=list)
    guesses: list = field(default_factory=list)
    kept: int = 0  # trees whose log-odds the blocks carry

    def margins(self, codes: np.ndarray, before: np.ndarray, sides: dict) -> np.ndarray:
        return _margins(codes, self.splits[self.kept:], self.values[self.kept:], sides, before)

    def past(self) -> tuple:
        """Models with the same past have the same sums."""
        return replace(self.settings, left_out=()), str(self.splits), str(self.done)

    def guess(self, most: int) -> None:
        self.guesses = guesses(self.splits, self.done, self.settings.depth, most)

    def take(self, splits: list[tuple[int, int]], gains: list[float], leaves: list[float] | None) -> None:
        for (f, _), gain in zip(splits, gains):
            self.gains[f] += gain
        self.done += splits
        if leaves is not None:
            self.splits.append(self.done)
            self.values.append(leaves)
            self.done = []


# --- passes over the rows ----------------------------------------------------------------------------

def bundles(sizes: Sequence[int], most: int = JOINT_CODES) -> list[list[int]]:
    """Features put together, largest first, so that those of each bundle have at most ``most`` codes between them, if one alone has."""
    found: list[tuple[int, list[int]]] = []
    for f in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
        k = next((k for k, (size, _) in enumerate(found) if size * sizes[f] <= most), None)
        if k is None:
            found.append((sizes[f], [f]))
        else:
            found[k] = found[k][0] * sizes[f], [*found[k][1], f]
    return [together for _, together in found]


def joint_codes(codes: np.ndarray, bundle: Sequence[int], sizes: Sequence[int], apart: int) -> np.ndarray:
    """One number for the codes of several features, ``apart`` from the next."""
    joint = codes[bundle[0]].astype(np.intp)
    for f in bundle[1:]:
        joint *= sizes[f]
        joint += codes[f]
    joint *= apart
    return joint


def _add_up(growing: dict[int, _Growing], sizes: list[int]):
    """Per model and guess, the task's sums of gradient and curvature by leaf and code.

    They are added up by the codes of several features at once, and divided among these at the end.
    """
    ends, together = np.cumsum([0, *sizes]), bundles(sizes)
    shapes = [tuple(sizes[f] for f in bundle) for bundle in together]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {(m, g): [np.zeros((2, (1 << s.settings.depth - 1) * int(np.prod(shape)))) for shape in shapes]
                 for m, s in growing.items() for g in range(len(s.guesses))}
        for codes, label, weights, margins in _blocks(batches, len(sizes)):
            sides: dict = {}
            # Where each row's sums begin, by the number of leaves; adding its leaf is all that is left to do per model.
            starts = {leaves: [joint_codes(codes, bundle, sizes, leaves) for bundle in together]
                      for leaves in {1 << s.settings.depth - 1 for s in growing.values()}}
            at = np.empty(codes.shape[1], dtype=np.intp)
            for m, state in growing.items():
                weight = weights[state.weight]
                p = 1 / (1 + np.exp(-state.margins(codes, margins[m], sides)))
                steps = np.rint(np.stack((weight * (p - label), weight * p * (1 - p))) / STEP)
                for g, guess in enumerate(state.guesses):
                    leaf = leaf_numbers(codes, (*state.done, *guess), sides).astype(np.intp)
                    for sums, start in zip(total[m, g], starts[1 << state.settings.depth - 1]):
                        np.add(start, leaf, out=at)
                        for k in range(2):
                            sums[k] += np.bincount(at, steps[k], sums.shape[1])
        for (m, g), parts in total.items():
            sums = np.zeros((1 << growing[m].settings.depth - 1, ends[-1], 2))
            for part, bundle, shape in zip(parts, together, shapes):
                part = part.reshape(2, *shape, len(sums))
                for axis, f in enumerate(bundle, 1):
                    others = tuple(a for a in range(1, part.ndim - 1) if a != axis)
                    sums[:, ends[f]:ends[f + 1]] = part.sum(axis=others).T
            yield pa.RecordBatch.from_arrays([pa.array([m], pa.int32()), pa.array([g], pa.int32()), pa.array([sums.tobytes()], pa.binary())],
                                             names=["model", "guess", "sums"])
    return add


def _choose(growing: dict[int, _Growing], sharing: dict[int, dict[int, tuple[int, ...]]], sizes: list[int]):
    """Add up one model's sums over all tasks and settle as many levels as the best guess allows.

    ``sharing`` has the features left out of each model that shares the sums.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for m, g, sums in zip(*(c.to_pylist() for c in batch.columns)):
                total[g] = total.get(g, 0) + np.frombuffer(sums).reshape(-1, sum(sizes), 2)
        state = growing[m]
        for one, barred in sharing[m].items():
            splits, gains, leaves = max((settle(total[g] * STEP, sizes, state.done, guess, barred, state.penalty)
                                         for g, guess in enumerate(state.guesses)), key=lambda s: len(s[0]))
            values = None if leaves is None else (-state.settings.rate * leaves[:, 0] / (leaves[:, 1] + state.penalty)).tolist()
            yield pa.RecordBatch.from_arrays([pa.array([one], pa.int32()), pa.array([[x for s in splits for x in s]], pa.list_(pa.int32())),
                                              pa.array([gains], pa.list_(pa.float64())), pa.array([values], pa.list_(pa.float64()))],
                                             names=["model", "splits", "gains", "leaves"])
    return choose


BLOCKS = "codes binary, kinds binary, kind binary, margins binary"


def _block(codes: np.ndarray, label: np.ndarray, weights: np.ndarray, margins: np.ndarray) -> pa.RecordBatch:
    """Labels and weights are mostly alike, so a block names the different ones once and numbers them."""
    kinds, kind = np.unique(np.vstack((label, weights)), axis=1, return_inverse=True)
    kind = kind.astype(np.min_scalar_type(kinds.shape[1]))
    return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (codes, kinds, kind, margins)],
                                      names=["codes", "kinds", "kind", "margins"])


def _blocks(batches: Iterator[pa.RecordBatch], features: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]]:
    for batch in batches:
        for codes, kinds, kind, margins in zip(*batch.columns):
            codes = np.frombuffer(codes.as_buffer(), dtype=np.uint8).reshape(features, -1)
            rows = codes.shape[1]
            kind = np.frombuffer(kind.as_buffer(), dtype=f"u{kind.as_buffer().size // rows}")
            label, *weights = (values[kind] for values in np.frombuffer(kinds.as_buffer()).reshape(-1, np.max(kind) + 1))
            yield codes, label, weights, np.frombuffer(margins.as_buffer()).reshape(-1, rows)


def _code(borders: list[list[float]]):
    """Rows of (features, label, weights) to small pieces of codes, a fraction of their size."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PIECE_ROWS):
                columns = [_floats(c) for c in batch.slice(start, PIECE_ROWS).columns]
                codes = np.stack([value_codes(c, b) for c, b in zip(columns, borders)])
                known = np.nan_to_num(np.stack(columns[len(borders):]))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (codes, known)], names=["codes", "known"])
    return code


def _pack(features: int, models: int):
    """Pieces of codes to blocks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            codes, known = (np.concatenate(parts, axis=1) for parts in zip(*waiting))
            waiting.clear()
            return _block(codes, known[0], known[1:], np.zeros((models, known.shape[1])))
        for batch in batches:
            for codes, known in zip(*batch.columns):
                codes = np.frombuffer(codes.as_buffer(), dtype=np.uint8).reshape(features, -1)
                waiting.append((codes, np.frombuffer(known.as_buffer()).reshape(-1, codes.shape[1])))
                if sum(codes.shape[1] for codes, _ in waiting) >= BLOCK_ROWS:
                    yield block()
        if waiting:
            yield block()
    return pack


def _keep(models: dict[int, _Growing], features: int):
    """Blocks that carry the log-odds of all trees so far."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, label, weights, margins in _blocks(batches, features):
            sides: dict = {}
            yield _block(codes, label, np.stack(weights), np.stack([state.margins(codes, margins[m], sides) for m, state in models.items()]))
    return keep


def _review(growing: dict[int, _Growing], features: int):
    """Per model: the weight of each leaf of each tree, then the weighted log loss after each round."""
    def review(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {m: np.zeros((len(s.splits), (1 << s.settings.depth) + 1)) for m, s in growing.items()}
        for codes, label, weights, _ in _blocks(batches, features):
            sides: dict = {}
            for m, state in growing.items():
                weight, margin = weights[state.weight], np.zeros(len(label))
                for t, (tree, values) in enumerate(zip(state.splits, state.values)):
                    leaf = leaf_numbers(codes, tree, sides)
                    margin += np.asarray(values)[leaf]
                    total[m][t, :-1] += np.bincount(leaf, weight, len(values))
                    total[m][t, -1] += (weight * np.logaddexp(0, np.where(label == 1, -margin, margin))).sum()
        for m, sums in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([m], pa.int32()), pa.array([sums.tobytes()], pa.binary())], names=["model", "sums"])
    return review


def _floats(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(float)


def summary(values: np.ndarray, most: int = SUMMARY_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Ascending values and how many each stands for: all different ones, or the middles of ``most`` equal shares."""
    different, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    if len(different) <= most:
        return different, counts
    ends = np.arange(1, most + 1) * counts.sum() // most
    counts = np.cumsum(counts)
    sizes = np.diff(ends, prepend=0)
    return different[np.searchsorted(counts, ends - sizes // 2)], sizes


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature, summaries of up to about SUMMARY_ROWS values at a time."""
    waiting: list[pa.RecordBatch] = []

    def summaries() -> pa.RecordBatch:
        found = [summary(np.concatenate([_floats(c) for c in parts])) for parts in zip(*(b.columns for b in waiting))]
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), pa.array([v.tobytes() for v, _ in found], pa.binary()),
                                           pa.array([n.astype(np.int64).tobytes() for _, n in found], pa.binary())],
                                          names=["feature", "value", "count"])
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= SUMMARY_ROWS:
            yield summaries()
    if waiting:
        yield summaries()


def _borders(summaries: pa.Table) -> pa.Table:
    """One feature's quantiles: the value at rank ceil(quantile * rows)."""
    values, counts = (np.concatenate([np.frombuffer(x.as_buffer(), dtype) for x in summaries[c]])
                      for c, dtype in (("value", np.float64), ("count", np.int64)))
    order = np.argsort(values, kind="stable")
    ranks = np.cumsum(counts[order])
    at = np.searchsorted(ranks, np.ceil(np.array(QUANTILES) * ranks[-1])) if len(ranks) else []
    return pa.table({"feature": summaries["feature"][:1], "borders": pa.array([np.unique(values[order][at]) if len(ranks) else []], pa.list_(pa.float64()))})


def feature_borders(rows: DataFrame, features: Sequence[str], count: int) -> list[list[float]]:
    """Per feature of ``count`` rows, the values that end its value ranges; none if it is always null."""
    if count <= FEW_ROWS:
        found = rows.agg(*[F.percentile_approx(F.col(f).cast("double"), list(QUANTILES), QUANTILE_ACCURACY).alias(f"b{k}")
                           for k, f in enumerate(features)]).first()
        return [sorted(set(b or ())) for b in found]
    found = (rows.select(*[F.col(f).cast("double").alias(f"b{k}") for k, f in enumerate(features)])
             .mapInArrow(_summarize, "feature int, value binary, count binary")
             .groupBy("feature").applyInArrow(_borders, "feature int, borders array<double>").collect())
    borders = {r["feature"]: r["borders"] for r in found}
    return [borders.get(k, []) for k in range(len(features))]


def fit_trees(rows: DataFrame, features: Sequence[str], settings: Sequence[TreeSettings] = (TreeSettings(),),
              label_col: str = "label") -> list[SymmetricTrees]:
    """Fit one model per entry of ``settings`` on ``rows``, whose features are numbers or null and whose labels are 0 or 1.

    All models share the passes over the rows. Only splits, leaf values and sums per leaf reach the driver.
    Without rows that have a weight, leaves add nothing and every probability is one half.
    """
    features = list(features)
    if any(not 1 <= s.depth <= 8 for s in settings):
        raise ValueError("trees have 1 to 8 levels")
    columns = sorted({s.weight for s in settings})
    about = rows.agg(F.count("*").alias("n"), *[F.avg(F.when(F.col(c) > 0, F.col(c))).alias(f"w{k}") for k, c in enumerate(columns)]).first()
    borders = feature_borders(rows, features, about["n"])
    sizes = [len(b) + 2 for b in borders]
    work, parallel = about["n"] * len(settings), rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(work // TASK, about["n"] // 500, max(parallel, about["n"] // MOST_ROWS)))
    blocks = materialize(rows.select(*[F.col(f).cast("double") for f in features], F.col(label_col).cast("double").alias("_label"),
                                     *[F.col(c).cast("double").alias(f"_w{k}") for k, c in enumerate(columns)])
                         .mapInArrow(_code(borders), "codes binary, known binary").repartition(tasks)
                         .mapInArrow(_pack(len(features), len(settings)), BLOCKS)).persist()

    models = {}
    for m, s in enumerate(settings):
        weight = columns.index(s.weight)
        models[m] = _Growing(s, weight, s.penalty * (about[f"w{weight}"] or 1.0), tuple(features.index(f) for f in s.left_out),
                             gains=np.zeros(len(features)))
    while unfinished := {m: state for m, state in models.items() if len(state.splits) < state.settings.rounds}:
        if any(len(state.splits) - state.kept >= KEPT for state in unfinished.values()):
            earlier, blocks = blocks, materialize(blocks.mapInArrow(_keep(models, len(features)), BLOCKS)).persist()
            earlier.unpersist()
            for state in models.values():
                state.kept = len(state.splits)
        alike: dict[tuple, list[int]] = {}
        for m, state in unfinished.items():
            alike.setdefault(state.past(), []).append(m)
        growing = {ms[0]: models[ms[0]] for ms in alike.values()}
        sharing = {ms[0]: {m: models[m].barred for m in ms} for ms in alike.values()}
        most = min(MOST_GUESSES, PASS * tasks // max(about["n"], 1)) // len(growing)
        for state in growing.values():
            state.guess(max(1, min(GUESSES_PER_MODEL, most)))
        sums = blocks.mapInArrow(_add_up(growing, sizes), "model int, guess int, sums binary")
        choose = _choose(growing, sharing, sizes)
        if len(growing) == 1 and tasks * len(next(iter(growing.values())).guesses) <= FEW_SUMS:
            settled = pa.Table.from_batches(choose(sums.toArrow().to_batches())).to_pylist()
        else:  # as many tasks as there are models to settle, however small their sums are
            settled = (sums.repartition(min(len(growing), parallel), "model").groupBy("model")
                       .applyInArrow(choose, "model int, splits array<int>, gains array<double>, leaves array<double>").collect())
        for m, splits, gains, leaves in ([r[c] for c in ("model", "splits", "gains", "leaves")] for r in settled):
            models[m].take(list(zip(splits[::2], splits[1::2])), gains, leaves)

    sums: dict[int, np.ndarray] = {}
    for m, part in blocks.mapInArrow(_review(models, len(features)), "model int, sums binary").collect():
        sums[m] = sums.get(m, 0) + np.frombuffer(part).reshape(len(models[m].splits), -1)
    blocks.unpersist()
    fitted = []
    for m, state in models.items():
        weight = np.maximum(sums[m][:, :-1].sum(axis=1, keepdims=True), 1e-300)
        fitted.append(SymmetricTrees(features, borders, [[list(s) for s in t] for t in state.splits], state.values, state.gains.tolist(),
                                     (sums[m][:, :-1] / weight).tolist(), (sums[m][:, -1:] / weight)[:, 0].tolist()))
    return fitted
