import random

import pytest
from corpus_rows import ODD_TEXTS, frame, prose

from encore.llm.periods import collapse_runs, describe_runs


def brute(text, least):
    words = (text or "").encode().split()
    runs, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period) and not any(
                    p < period and all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period)):
                runs.append((start, length, period))
            start = end + 1
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return len(words), sorted(runs, key=lambda r: (r[0], r[2])), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def repetitive(rng):
    """Words of a tiny vocabulary, with stretches repeated at once or further on."""
    words = []
    while len(words) < rng.randrange(1, 120):
        part = rng.choices("abc", k=rng.randint(1, 9)) if rng.random() < 0.8 or not words else words[-rng.randint(1, len(words)):]
        words += part * rng.choice([1, 1, 2, 3, 7]) + part[:rng.randint(0, len(part))]
    return rng.choice([" ", "\n", " \t "]).join(words[:200])


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_brute_force(spark, least):
    rng = random.Random(least)
    texts = ODD_TEXTS + [repetitive(rng) for _ in range(400)] + ["x " * 3000, prose(rng, 300) + " " + "u v w " * 9]
    texts += texts[-5:]
    docs = frame(spark, [(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs, least).collect()}
    for k, text in enumerate(texts):
        want = (3000, [(0, 3000, 1)], "x") if text == "x " * 3000 else brute(text, least)
        assert got[k] == want, text


def test_figures_of_the_longest_run(spark):
    docs = frame(spark, [(1, "p " + "a b " * 8 + "q " + "c d e f " * 4), (2, "no run"), (2, None)])
    rows = describe_runs(collapse_runs(docs)).orderBy("doc_id", "n_words").collect()
    assert [(r.n_words, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (34, 2, 1, 16, 2, 8000), (0, 0, None, None, None, None), (2, 0, None, None, None, None)]


def test_empty_table(spark):
    assert collapse_runs(frame(spark, [])).count() == 0
