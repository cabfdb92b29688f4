import random
from math import comb

from corpus_rows import ODD_TEXTS, frame, prose

from encore.llm.quality import binomial_tail, certified_cutoffs, judge_quality, keep_good


def brute_counts(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\v\f\r":
            words += [word] if word else []
            word = ""
        else:
            word += c
    windows = [words[i:i + 3] for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    again = sum(1 for i, line in enumerate(lines) if line.strip(" \t\v\f\r") and line in lines[:i])
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), again, len(repeated)


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [prose(rng, rng.randint(1, 80), 2).replace("alpha0", "a|\n") for _ in range(60)]
    docs = frame(spark, [(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in judge_quality(docs, labels).collect():
        expected = brute_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0]) and r.kept != r.base_failed


def test_binomial_tail_is_exact():
    for hits, trials, rate in ((0, 10, 0.1), (3, 40, 0.05), (7, 9, 0.6), (9, 9, 0.5)):
        exact = sum(comb(trials, k) * rate ** k * (1 - rate) ** (trials - k) for k in range(hits + 1))
        assert abs(binomial_tail(hits, trials, rate) - exact) < 1e-9


def test_cutoffs_reject_few_good_documents(spark):
    rng = random.Random(5)
    rows = []
    for k in range(8000):
        good = k % 4 > 0
        symbols = rng.betavariate(2, 20) if good else rng.betavariate(8, 8)
        rows.append(("en" if k < 7900 else "de", good, k % 8 > 3, symbols, 0.0, 0.0, 0.1, 5.0))
    schema = ("stratum string, good boolean, holdout boolean, symbol_ratio double, dup_line_ratio double, "
              "repeat_ratio double, upper_ratio double, word_length double")
    cutoffs = certified_cutoffs(spark.createDataFrame(rows, schema), risk=0.05)
    assert set(cutoffs) == {("en", "symbol_ratio")}  # too few German labels, and nothing to gain elsewhere
    cutoff = cutoffs["en", "symbol_ratio"]
    good = [r[3] > cutoff for r in rows if r[1]]
    bad = [r[3] > cutoff for r in rows if not r[1]]
    assert sum(good) <= 0.01 * len(good) and sum(bad) > 0.5 * len(bad)


def test_rules_share_one_risk(spark):
    schema = ("stratum string, good boolean, holdout boolean, symbol_ratio double, dup_line_ratio double, "
              "repeat_ratio double, upper_ratio double, word_length double")
    # Symbols tell all bad texts; 250 good labels a language are held out.
    rows = [(lang, k % 3 > 0, k % 2 > 0, 0.01 if k % 3 else 0.9, 0.0, 0.0, 0.1, 5.0) for lang in ("en", "de", "fr", None) for k in range(750)]
    cutoffs = certified_cutoffs(spark.createDataFrame(rows, schema))
    assert set(cutoffs) == {(lang, "symbol_ratio") for lang in ("en", "de", "fr", None)}
    assert all(0.01 < c < 0.9 for c in cutoffs.values())
    # Each of two rules alone loses 1.5% of the good texts, both together 3%.
    rows = []
    for k in range(12000):
        good, part = k % 3 > 0, k // 6 % 200
        rows.append(("en", good, k % 2 > 0, 0.9 if (part < 3 if good else part < 100) else 0.0,
                     0.9 if (3 <= part < 6 if good else part >= 100) else 0.0, 0.0, 0.1, 5.0))
    frame = spark.createDataFrame(rows, schema)
    assert len(certified_cutoffs(frame)) == 1 and len(certified_cutoffs(frame, risk=0.04)) == 2


def test_filter_keeps_columns_and_matches_verdicts(spark):
    rng = random.Random(8)
    rows = [(k, prose(rng, 60) + (" ###" * 40 if k % 3 == 0 else ""), "en", k) for k in range(1500)]
    docs = frame(spark, rows, "doc_id long, text string, lang string, quality_counts long")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(1500)] + [(1, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in judge_quality(docs, labels, risk=0.2).where("kept").collect()}
    assert kept == {k for k in range(1500) if k % 3}
    good = keep_good(docs, labels, risk=0.2)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == kept
    assert keep_good(docs.limit(0), labels).count() == 0


def test_repeated_labels_are_one_trial(spark):
    rng = random.Random(9)
    docs = frame(spark, [(k, prose(rng, 60) + (" ###" * 40 if k % 3 == 0 else ""), "en") for k in range(120)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(120)] * 20, "doc_id long, quality int")
    assert judge_quality(docs, labels).where("kept").count() == 120  # too few labels to certify a cutoff
