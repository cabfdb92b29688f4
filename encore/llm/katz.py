"""A language model with Katz backoff over runs of words of any order, counted, stored and applied as tables.

A run of words (an n-gram) that was seen has its Good-Turing discounted relative frequency. The
probability left over in a context is spread over all other words in proportion to what the next
shorter context gives them, by a weight that makes each context's probabilities add up to exactly one.
Single words have add-one smoothed frequencies, with one share for all unknown words.

Texts are split into words once and stored in slices of some megabytes, as numbers. A slice asks for
each of its different runs once, however often it holds them, so a frequent run is no hot key. Runs
travel as 64-bit hashes in packed arrays, grouped by their first bits; ``PASSES`` passes over the slices
each take a share of the runs of two or more, which bounds the disk in use. What comes back are counts and weights, from
which a slice works out the probability of every token, order by order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.groups import text_slices
from encore.llm.storage import discard, stored

# Words can't hold white space, so these stand for no word.
START, END = b"\n", b"\r"
PASSES = 4
PART_TOKENS = 19  # a part of the hashes has about two to this power of tokens
DISCOUNTED = 5  # counts up to this one are discounted

SLICES = "slice long, tokens long, ids array<long>, lengths binary, words binary, codes binary"
# Rows without a slice belong to the model: sorted keys with their values. The others ask, or answer in the order of the keys asked.
PACKED = "slice long, part long, keys binary, value binary, weight binary"


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def run_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of each context followed by a word."""
    x = (context * np.uint64(0x9E3779B97F4A7C15) + word) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def packed(values: np.ndarray) -> bytes:
    """Compressed numbers: the first bytes of all, then the second ones, and so on, as high bytes are mostly alike."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type = np.float64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, as the steps between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each value of a sorted array starts."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(ordered)])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of texts: each text's start, words and end as places in the slice's sorted word hashes."""
    number, hashes = TaskContext.get().partitionId() << 32, _Hashes()
    for batch in (part for whole in batches for part in text_slices(whole, 1)):
        texts = []
        for text in batch.column(1).to_pylist():
            split = [START, *(text or "").encode().lower().split(), END]
            texts.append(np.fromiter(map(hashes.__getitem__, split), dtype=np.uint64, count=len(split)))
        words, codes = np.unique(np.concatenate(texts), return_inverse=True)
        ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
        lengths = np.array([len(t) for t in texts])
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(codes)]), ids, *[
            pa.array([c]) for c in (packed(lengths), packed_keys(words), packed(codes.astype(np.int32)))]], names=["slice", "tokens", "ids", "lengths", "words", "codes"])
        number += 1


class _Slice:
    """The tokens of one slice, and what is known of their runs."""

    def __init__(self, row: dict, answers: pa.Table | None = None):
        self.number, self.ids = row["slice"], row["ids"]
        self.lengths = unpacked(row["lengths"], np.int64)
        self.word = unpacked_keys(row["words"])[unpacked(row["codes"], np.int32)]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.word)) - np.repeat(self.starts, self.lengths)
        self.answers = {}
        if answers is not None:
            for a in sorted(answers.to_pylist(), key=lambda a: a["part"]):
                for column in ("value", "weight"):
                    if a[column] is not None:
                        self.answers.setdefault((a["table"], column), []).append(a[column])

    def runs(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of the last word, key, key of the context) of all runs of ``order`` words."""
        keys = context = self.word
        for _ in range(order - 1):
            context = np.concatenate((keys[:1], keys[:-1]))
            keys = run_keys(context, self.word)
        at = np.flatnonzero(self.place >= order - 1)
        return at, keys[at], context[at]

    def answer(self, table: str, column: str = "value") -> np.ndarray:
        """One value for each different run, in the order of their keys."""
        return np.concatenate([np.zeros(0), *map(unpacked, self.answers.get((table, column), []))])

    def log_probabilities(self, order: int, factors: dict[int, dict[int, float]], size: int) -> Iterator[np.ndarray]:
        """log10 probability of every token by runs of one word, of two, and so on up to ``order``."""
        _, runs = np.unique(self.word, return_inverse=True)
        at, result = np.arange(len(self.word)), np.log10((np.abs(self.answer("count1"))[runs] + 1) / size)
        yield result
        for k in range(2, order + 1):
            # The context of a token is the shorter run that ends before it.
            total, weight = np.zeros(len(self.word) + 1), np.zeros(len(self.word) + 1)
            total[at + 1], weight[at + 1] = (self.answer(f"context{k - 1}", c)[runs] for c in ("value", "weight"))
            at, keys, _ = self.runs(k)
            runs = np.unique(keys, return_inverse=True)[1]
            n = np.abs(self.answer(f"count{k}"))[runs]
            seen = n > 0
            result = result + np.where(self.place >= k - 1, weight[:-1], 0)
            result[at[seen]] = np.log10(discounted(n[seen], factors[k]) / total[at[seen]])
            yield result


def _divided(number: int | None, keys: np.ndarray, columns: list[np.ndarray | None], bits: int) -> pa.RecordBatch:
    """Sorted keys and their values, as one row for each value of the keys' first ``bits`` bits."""
    parts = keys >> np.uint64(64 - bits)
    starts = _firsts(parts)
    rows = [[None] * len(starts) if c is None else [pack(x) for x in np.split(c, starts[1:])][:len(starts)]
            for c, pack in zip((keys, *columns), (packed_keys, packed, packed))]
    return pa.RecordBatch.from_arrays([pa.array([number] * len(starts), pa.int64()), pa.array(parts[starts].view(np.int64)),
                                       *[pa.array(c, pa.binary()) for c in rows]], names=["slice", "part", "keys", "value", "weight"])


def _shares(order: int) -> range:
    """A slice has far fewer different words than runs of them, so one pass is enough for those."""
    return range(1 if order == 1 else PASSES)


def _ask(order: int, bits: int, share: int) -> Callable:
    """The different runs of each slice that belong to one share, and how often the slice has them."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens = _Slice(row)
            _, keys, _ = tokens.runs(order)
            keys, times = np.unique(keys[(keys >> np.uint64(64 - bits)) % np.uint64(len(_shares(order))) == share], return_counts=True)
            if order == 1:  # the start of a text is only ever a context
                times[keys == xxhash.xxh64_intdigest(START)] = 0
            yield _divided(tokens.number, keys, [times.astype(np.float64), None], bits)
    return ask


def _add_up(asked: pa.Table) -> pa.Table:
    """Total of every run in one part, and an answer for each slice, negative where another slice has named the run before."""
    rows = asked.to_pylist()
    named = [unpacked_keys(r["keys"]) for r in rows]
    keys, first, runs = np.unique(np.concatenate(named), return_index=True, return_inverse=True)
    n = np.bincount(runs, weights=np.concatenate([unpacked(r["value"]) for r in rows]), minlength=len(keys))
    answer = -n[runs]
    answer[first] = n
    ends = np.cumsum([len(k) for k in named])
    part = rows[0]["part"]
    answers = [(r["slice"], part, None, packed(a), None) for r, a in zip(rows, np.split(answer, ends[:-1]))]
    return _packed_table([(None, part, packed_keys(keys), packed(n), None), *answers])


def _packed_table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["slice", "part", "keys", "value", "weight"])


def _find(group: pa.Table) -> pa.Table:
    """Answers to all slices that ask about one part: the model's values, or zero for runs it doesn't know."""
    rows = group.to_pylist()
    model = [r for r in rows if r["slice"] is None]
    keys = np.concatenate([np.zeros(0, np.uint64), *[unpacked_keys(r["keys"]) for r in model]])
    order = np.argsort(keys, kind="stable")
    keys = np.append(keys[order], np.uint64(0))
    columns = {c: np.append(np.concatenate([np.zeros(0), *[unpacked(r[c]) for r in model]])[order], 0) for c in ("value", "weight") if not model or model[0][c] is not None}
    answers = []
    for r in (r for r in rows if r["slice"] is not None):
        asked = unpacked_keys(r["keys"])
        at = np.searchsorted(keys[:-1], asked)
        at[keys[at] != asked] = len(keys) - 1
        answers.append((r["slice"], r["part"], None, *[packed(columns[c][at]) if c in columns else None for c in ("value", "weight")]))
    return _packed_table(answers)


def _part_bits(tokens: int) -> int:
    return max(5, (tokens >> PART_TOKENS).bit_length())


def _count(slices: DataFrame, order: int, bits: int) -> DataFrame:
    """Counts of all runs of ``order`` words in the slices, with an answer for each slice."""
    return reduce(DataFrame.union, [
        stored(slices.mapInArrow(_ask(order, bits, share), PACKED).groupBy("part").applyInArrow(_add_up, PACKED), f"runs-of-{order}")
        for share in _shares(order)])


def _look_up(slices: DataFrame, model: DataFrame, order: int, bits: int) -> DataFrame:
    """For each slice, the model's values of all its runs of ``order`` words."""
    def divide(share: int) -> Callable:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for r in (r for batch in batches for r in batch.to_pylist()):
                keys = unpacked_keys(r["keys"])
                mine = (keys >> np.uint64(64 - bits)) % np.uint64(len(_shares(order))) == share
                yield _divided(None, keys[mine], [None if r[c] is None else unpacked(r[c])[mine] for c in ("value", "weight")], bits)
        return rows

    return reduce(DataFrame.union, [
        stored(slices.mapInArrow(_ask(order, bits, share), PACKED)
               .select("slice", "part", "keys", F.lit(None).cast("binary").alias("value"), "weight").union(model.mapInArrow(divide(share), PACKED))
               .groupBy("part").applyInArrow(_find, PACKED), f"answers-{order}")
        for share in _shares(order)])


def _with_answers(slices: DataFrame, answers: dict[str, DataFrame], work: Callable[[_Slice], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to every slice together with the answers to it."""
    known = reduce(DataFrame.union, [rows.where("slice IS NOT NULL").select("slice", "part", F.lit(name).alias("table"), "value", "weight")
                                     for name, rows in answers.items()])
    return slices.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(
        lambda texts, found: work(_Slice(texts.to_pylist()[0], found)), schema)


def good_turing(numbers: dict[int, int]) -> dict[int, float]:
    """Factor for each count up to ``DISCOUNTED``, from how many runs have each count.

    Where a small corpus gives factors outside 0 to 1, half an occurrence is taken off each count.
    """
    factors = {}
    if all(numbers.get(r) for r in range(1, DISCOUNTED + 2)):
        common = (DISCOUNTED + 1) * numbers[DISCOUNTED + 1] / numbers[1]
        factors = {r: ((r + 1) * numbers[r + 1] / numbers[r] / r - common) / (1 - common) if common < 1 else 0
                   for r in range(1, DISCOUNTED + 1)}
    if not factors or not all(0 < f <= 1 for f in factors.values()):
        factors = {r: (r - 0.5) / r for r in range(1, DISCOUNTED + 1)}
    return factors


def discounted(n: np.ndarray, factors: dict[int, float]) -> np.ndarray:
    by_count = np.array([1.0, *[factors[r] for r in range(1, DISCOUNTED + 1)], 1.0])
    return n * by_count[np.minimum(n, DISCOUNTED + 1).astype(np.int64)]


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many runs have each count, with all counts above the discounted ones and the next together, and their sum."""
    for r in (r for batch in batches for r in batch.to_pylist()):
        n = unpacked(r["value"])
        found = np.bincount(np.minimum(n, DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found),
                                          pa.array(np.where(np.arange(len(found)) == 0, int(n.sum()), 0))], names=["n", "runs", "tokens"])


class KatzModel(NamedTuple):
    """``counts`` of runs of one word, two, and so on; ``contexts`` has the total and the backoff weight of those that words follow.

    Both are tables of packed, sorted keys. ``factors`` are the Good-Turing factors of each order from two.
    """

    counts: list[DataFrame]
    contexts: list[DataFrame]
    factors: dict[int, dict[int, float]]
    tokens: int
    size: int


def train(texts: DataFrame, text_col: str = "text", order: int = 2) -> KatzModel:
    """Fit a model of runs of up to ``order`` words to all of ``texts``. A null text is an empty one."""
    slices = stored(texts.select(F.lit(0).cast("long"), F.col(text_col)).mapInArrow(_encode, SLICES), "training-texts")
    bits = _part_bits(slices.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0])
    model, answers, factors, tokens, size = {}, {}, {}, 0, 1
    for k in range(1, order + 1):
        answers[f"count{k}"] = counted = _count(slices, k, bits)
        model[f"count{k}"] = counted.where("slice IS NULL")
        found = model[f"count{k}"].mapInArrow(_numbers, "n long, runs long, tokens long").groupBy("n").agg(F.sum("runs"), F.sum("tokens")).collect()
        numbers = {n: runs for n, runs, _ in found}
        if k == 1:
            tokens = sum(n for *_, n in found)
            size = tokens + sum(runs for n, runs in numbers.items() if n) + 1
            continue
        factors[k] = good_turing(numbers)
        model[f"context{k - 1}"] = _contexts(slices, answers, k, factors, size, bits)
        if k < order:
            answers[f"context{k - 1}"] = _look_up(slices, model[f"context{k - 1}"], k - 1, bits)
    discard(slices)
    return KatzModel([model[f"count{k}"] for k in range(1, order + 1)], [model[f"context{k}"] for k in range(1, order)], factors, tokens, size)


def _contexts(slices: DataFrame, answers: dict[str, DataFrame], order: int, factors: dict, size: int, bits: int) -> DataFrame:
    """Total and backoff weight of every context of ``order - 1`` words."""
    def sums(tokens: _Slice) -> pa.Table:
        *_, shorter = tokens.log_probabilities(order - 1, factors, size)
        at, keys, context = tokens.runs(order)
        first, n = np.unique(keys, return_index=True)[1], tokens.answer(f"count{order}")
        first, n = first[n > 0], n[n > 0]  # each run counts in one slice only
        by_context = np.argsort(context[first], kind="stable")
        first, n = first[by_context], n[by_context]
        starts = _firsts(context[first])
        values = [np.add.reduceat(v, starts) if len(starts) else v for v in (n, discounted(n, factors[order]), 10 ** shorter[at[first]])]
        return pa.table([context[first][starts].view(np.int64), *values], names=["key", "total", "mass", "p"])

    def pack(rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_numpy().view(np.uint64)
        ranks = np.argsort(keys)
        return _packed_table([(None, rows["part"][0].as_py(), packed_keys(keys[ranks]), *[packed(rows[c].to_numpy()[ranks]) for c in ("total", "weight")])])

    added = _with_answers(slices, answers, sums, "key long, total double, mass double, p double").groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("total", "mass", "p")])
    # If runs with undiscounted counts are all that a context has, one more occurrence makes room for others.
    added = added.withColumn("total", F.when(F.col("mass") > F.col("total") - 1e-6, F.col("total") + 1).otherwise(F.col("total")))
    weight = F.log10((1 - F.col("mass") / F.col("total")) / (1 - F.col("p")))
    return stored(added.select("key", F.shiftrightunsigned("key", 64 - bits).alias("part"), "total", weight.alias("weight"))
                  .groupBy("part").applyInArrow(pack, PACKED), f"contexts-{order - 1}")


def score(docs: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    Both scores are log10 probabilities of the whole text with its end, by single words alone and by
    the model. A null text is an empty one, of one token. Rows that share an id, or have none, are scored
    one by one. Other columns are ignored.
    """
    slices = stored(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_encode, SLICES), "texts-to-score")
    bits = _part_bits(max(model.tokens, slices.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]))
    answers = {f"{name}{k}": _look_up(slices, table, k, bits)
               for name, tables in (("count", model.counts), ("context", model.contexts)) for k, table in enumerate(tables, 1)}
    order, factors, size = len(model.counts), model.factors, model.size

    def evaluate(tokens: _Slice) -> pa.Table:
        scores = list(tokens.log_probabilities(order, factors, size))
        runs = np.unique(tokens.word, return_inverse=True)[1]
        known = (tokens.answer("count1")[runs] > 0).astype(np.int64)
        sums = [np.add.reduceat(np.where(tokens.place > 0, v, 0), tokens.starts) for v in (known, scores[0], scores[-1])]
        return pa.table([pa.array(tokens.ids, pa.int64()), tokens.lengths - 1, *sums], names=["id", "n_tokens", "n_known", "base_score", "score"])

    return _with_answers(slices, answers, evaluate, "id long, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("id", id_col)
