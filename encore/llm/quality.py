"""Quality rules whose cutoffs are chosen so that few good documents are rejected.

Each rule rejects texts on which one statistic is too high. Labelled documents are split in two by
a hash of their id. For each stratum (a language), the first half puts the cutoffs of all rules in one
order, those that catch most bad texts for each good one lost first; each step makes one rule stricter.
The second half certifies a part of that order: step by step, the hypothesis "the rules together reject
more than the allowed share of good documents" is tested with its exact binomial tail, and the walk ends
at the first step that can't refute it. Testing in a fixed order needs no correction within a walk; over
the strata the error level is divided by their number (Bonferroni). With probability ``1 - error`` the
rules together reject at most the ``risk`` share of good documents in every stratum. A stratum with too
few labels gets no cutoffs, so its documents pass.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.storage import free_name, stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50


class Rule(NamedTuple):
    """Rejects texts whose statistic exceeds a cutoff; ``grid`` holds the cutoffs, lenient first."""

    statistic: str
    grid: tuple[float, ...]


SHARES = tuple(round(1 - k / 40, 3) for k in range(1, 40))
RULES = (
    Rule("symbol_ratio", tuple(round(2 * 0.85 ** k, 4) for k in range(30))),
    Rule("dup_line_ratio", SHARES),
    Rule("repeat_ratio", SHARES),
    Rule("upper_ratio", SHARES),
    Rule("word_length", tuple(20 - k / 4 for k in range(64))),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    data = text.encode()
    words = data.split()  # on bytes: spaces and \t to \r only
    triples = list(zip(words, words[1:], words[2:]))
    times = Counter(triples)
    repeated = 0
    if len(times) < len(triples):
        covered = -1
        for k, triple in enumerate(triples):
            if times[triple] > 1:
                repeated += k + 2 - max(covered, k - 1)
                covered = k + 2
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = sum(map(data.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    upper = sum(map(str.isupper, text)) if text != text.lower() else 0
    return (len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), upper)


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    """Counts of a whole text. Words are runs without spaces, tabs or line ends; a word counts as
    repeated if a three-word window around it occurs again in the text."""
    return pd.DataFrame([_counts(t) for t in texts], columns=COUNTS)


def statistics(counts: Column) -> dict[str, Column]:
    """The rules' statistics; 0 for a text without words."""
    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0))
    return {"symbol_ratio": ratio("n_symbols", "n_words"), "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
            "repeat_ratio": ratio("n_repeat_words", "n_words"), "upper_ratio": ratio("n_upper", "word_chars"),
            "word_length": ratio("word_chars", "n_words")}


def base_failed(counts: Column) -> Column:
    """Fewer than 50 words, or more than half of the words repeated."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def binomial_tail(hits: int, trials: int, rate: float) -> float:
    """P(X <= hits) for X binomial, exactly up to rounding."""
    if hits >= trials:
        return 1.0
    logs = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            + k * math.log(rate) + (trials - k) * math.log1p(-rate) for k in range(hits + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def cutoff_order(bad: list[list[int]], good: list[list[int]]) -> list[tuple[int, int]]:
    """Steps (rule, cutoff), from how many bad and good texts each rule rejects at each of its cutoffs."""
    order, at = [], [-1] * len(bad)
    while True:
        steps = []
        for r, (caught, lost) in enumerate(zip(bad, good)):
            had, cost = (caught[at[r]], lost[at[r]]) if at[r] >= 0 else (0, 0)
            steps += [((caught[k] - had) / (lost[k] - cost + 1), -k, r) for k in range(at[r] + 1, len(caught))
                      if caught[k] - had > lost[k] - cost]
        if not steps:
            return order
        _, k, r = max(steps)
        order += [(r, j) for j in range(at[r] + 1, 1 - k)]
        at[r] = -k


def certified_cutoffs(labelled: DataFrame, risk: float = 0.02, error: float = 0.05) -> dict[tuple[str | None, str], float]:
    """Cutoff per (stratum, statistic), from ``labelled``: ``stratum``, ``good``, ``holdout`` and the
    statistics. Rules that help no stratum, or can't be certified, are absent."""
    # How many cutoffs of a rule's grid reject the text; they are the last ones.
    rejecting = [sum(((F.col(r.statistic) > c).cast("int") for c in r.grid), F.lit(0)) for r in RULES]
    levels = F.array(*[F.struct(F.lit(k).alias("rule"), n.alias("rejecting")) for k, n in enumerate(rejecting)])
    seen: dict[object, Counter] = defaultdict(Counter)
    for row in (labelled.where("not holdout").select("stratum", "good", F.inline(levels))
                .groupBy("stratum", "good", "rule", "rejecting").count().collect()):
        seen[row["stratum"]][row["good"], row["rule"], row["rejecting"]] = row["count"]

    orders = {}
    for stratum, counts in seen.items():
        bad, good = ([[sum(counts[kind, r, n] for n in range(len(rule.grid) - k, len(rule.grid) + 1)) for k in range(len(rule.grid))]
                      for r, rule in enumerate(RULES)] for kind in (False, True))
        if order := cutoff_order(bad, good):
            orders[stratum] = order
    if not orders:
        return {}

    # The step from which a text is rejected, for each rule and number of rejecting cutoffs.
    steps = []
    for stratum, order in orders.items():
        place = {step: k for k, step in enumerate(order)}
        steps.append((stratum, [[place.get((r, len(rule.grid) - n), len(order)) for n in range(len(rule.grid) + 1)]
                                for r, rule in enumerate(RULES)]))
    known = labelled.sparkSession.createDataFrame(steps, T.StructType([
        T.StructField("known", labelled.schema["stratum"].dataType), T.StructField("steps", T.ArrayType(T.ArrayType(T.IntegerType())))]))
    joint: dict[tuple, Counter] = defaultdict(Counter)
    for row in (labelled.join(F.broadcast(known), F.col("stratum").eqNullSafe(F.col("known")))
                .select("stratum", "good", "holdout", F.least(*[F.col("steps")[r][n] for r, n in enumerate(rejecting)]).alias("step"))
                .groupBy("stratum", "good", "holdout", "step").count().collect()):
        joint[row["stratum"], row["good"], row["holdout"]][row["step"]] = row["count"]

    cutoffs = {}
    for stratum, order in orders.items():
        trials = sum(joint[stratum, True, True].values())
        lost = worth = gain = best = 0
        for k in range(len(order)):
            lost += joint[stratum, True, True][k]
            if binomial_tail(lost, trials, risk) > error / len(orders):
                break
            # The first half of the labels says what a step is worth: bad texts caught less good ones lost.
            worth += joint[stratum, False, False][k] - joint[stratum, True, False][k]
            if worth > gain:
                best, gain = k + 1, worth
        cutoffs |= {(stratum, RULES[r].statistic): RULES[r].grid[k] for r, k in order[:best]}
    return cutoffs


def rejects(cutoffs: dict[tuple[str | None, str], float], stratum: Column, counts: Column) -> Column:
    """Whether any certified rule of the text's stratum rejects it."""
    values = statistics(counts)
    return sum((F.when(stratum.eqNullSafe(F.lit(s)) & (values[name] > cutoff), 1).otherwise(0)
                for (s, name), cutoff in cutoffs.items()), F.lit(0)) > 0


def learn_cutoffs(counted: DataFrame, labels: DataFrame, **limits: float) -> dict[tuple[str | None, str], float]:
    """Cutoffs from ``counted`` (``id``, ``stratum``, ``counts``) and ``labels`` (``doc_id``, ``quality``).

    Documents that fail the base rules anyway are left out. Labels that are null are ignored. However often
    an id is labelled or occurs, it is one trial, as the exact bound needs; a bad label outweighs good ones.
    """
    values = statistics(F.col("counts"))
    known = labels.where("quality is not null").select(F.col("doc_id").alias("id"), (F.col("quality") > 0).alias("good"))
    trials = (counted.where(~base_failed(F.col("counts"))).join(known, "id")
              .groupBy("id").agg(F.min(F.struct("good", "stratum", *[v.alias(n) for n, v in values.items()])).alias("trial")))
    return certified_cutoffs(trials.select("trial.*", (F.pmod(F.xxhash64("id"), F.lit(2)) == 1).alias("holdout")), **limits)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang", **limits: float) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, the counts of ``COUNTS``, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails; a null stratum is a stratum of its own. Without
    labels only the base rules decide. Equal rows are judged alike.
    """
    counted = stored(docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                                 text_counts(text_col).alias("counts")), "quality-counts")
    cutoffs = learn_cutoffs(counted, labels, **limits)
    failed = base_failed(F.col("counts"))
    return counted.select(F.col("id").alias(id_col), "counts.*", failed.alias("base_failed"),
                          (~failed & ~rejects(cutoffs, F.col("stratum"), F.col("counts"))).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum_col: str = "lang", **limits: float) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    The texts are counted again rather than joined, so they are never shuffled.
    """
    counted = stored(docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                                 text_counts(text_col).alias("counts")), "quality-counts")
    cutoffs = learn_cutoffs(counted, labels, **limits)
    name = free_name(docs, "quality_counts")
    counts = F.col(name)
    return (docs.withColumn(name, text_counts(text_col))
            .where(~base_failed(counts) & ~rejects(cutoffs, F.col(stratum_col), counts)).drop(name))
