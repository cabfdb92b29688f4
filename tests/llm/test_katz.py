import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from corpus_rows import ODD_TEXTS, frame, prose

from encore.llm.katz import END, START, good_turing, score, train, unpacked_keys


def words(text):
    return (text or "").encode().lower().split() + [END]


@pytest.fixture(scope="module", params=[2, 3])
def trained(spark, request):
    rng = random.Random(21)
    texts = ODD_TEXTS + [prose(rng, rng.randint(0, 80), 3) for _ in range(250)] + ["only pair"] * 9
    return texts, train(frame(spark, list(enumerate(texts))), order=request.param), request.param


def test_scores_match_a_recursive_evaluation(spark, trained):
    texts, model, order = trained
    runs = {k: Counter() for k in range(1, order + 1)}
    for text in texts:
        tokens = [START] + words(text)
        runs[1].update(tokens[1:])
        for k in range(2, order + 1):
            runs[k].update(tuple(tokens[i:i + k]) for i in range(len(tokens) - k + 1))
    single = runs[1]
    size = sum(single.values()) + len(single) + 1
    followers, contexts = defaultdict(dict), Counter()
    for k in range(2, order + 1):
        factors = good_turing(Counter(runs[k].values()))
        for run, n in runs[k].items():
            followers[run[:-1]][run[-1]] = n * factors.get(n, 1)
            contexts[run[:-1]] += n

    def alone(b):
        return (single[b] + 1) / size

    @cache
    def share(context):
        seen = followers[context]
        total = contexts[context] + (sum(seen.values()) > contexts[context] - 1e-6)
        return total, (1 - sum(seen.values()) / total) / (1 - sum(probability(context[1:], b) for b in seen))

    @cache
    def probability(context, b):
        if not context:
            return alone(b)
        if context not in followers:
            return probability(context[1:], b)
        total, weight = share(context)
        return followers[context][b] / total if b in followers[context] else weight * probability(context[1:], b)

    # With the share of unknown words, each context's probabilities add up to one.
    for context in [(START,), (b"only",), (b"word",), (b"alpha0",), (START, b"only"), (b"alpha0", b"beta1")]:
        if len(context) < order:
            assert sum(probability(context, b) for b in single) + probability(context, b"unseen") == pytest.approx(1)

    fresh = texts + ["unseen words only", "only unseen alpha0", "Only PAIR"]
    docs = frame(spark, [(k + (k % 2 << 33), t, 0.0) for k, t in enumerate(fresh)], "doc_id long, text string, score double")
    rows = score(docs, model).collect()
    assert len(rows) == len(fresh)
    for r in rows:
        tokens = [START] + words(fresh[r.doc_id % (1 << 33)])
        assert (r.n_tokens, r.n_known) == (len(tokens) - 1, sum(t in single for t in tokens[1:]))
        assert r.base_score == pytest.approx(sum(math.log10(alone(t)) for t in tokens[1:]))
        assert r.score == pytest.approx(sum(
            math.log10(probability(tuple(tokens[max(0, i - order + 1):i]), tokens[i])) for i in range(1, len(tokens))))


def test_pairs_seen_once_count(spark):
    model = train(frame(spark, [(1, "red fox"), (2, "red hen"), (3, "old hen")]))
    docs = frame(spark, [(1, "old hen"), (2, "old fox")])
    seen, unseen = (r.score - r.base_score for r in score(docs, model).orderBy("doc_id").collect())
    assert sum(len(unpacked_keys(r["keys"])) for r in model.counts[1].collect()) == 7 and seen > unseen + 0.3


def test_context_helps_on_held_out_texts(spark):
    rng = random.Random(22)
    chain = {k: rng.sample(range(300), 4) for k in range(300)}
    def walk():
        at, out = rng.randrange(300), []
        for _ in range(60):
            out.append(f"w{at}")
            at = rng.choice(chain[at])
        return " ".join(out)
    model = train(frame(spark, [(k, walk()) for k in range(500)]))
    total = score(frame(spark, [(k, walk()) for k in range(50)]), model).selectExpr("sum(base_score)", "sum(score)").first()
    assert total[1] > 0.5 * total[0]


def test_empty_tables(spark, trained):
    docs = frame(spark, [(1, "a b"), (2, None)])
    assert score(docs.limit(0), trained[1]).count() == 0
    assert {r.doc_id: (r.n_tokens, r.n_known, r.score) for r in score(docs, train(docs.limit(0))).collect()} == {1: (3, 0, 0.0), 2: (1, 0, 0.0)}


def test_rows_that_share_an_id_are_scored_one_by_one(spark, trained):
    texts = ["only pair", "only pair", "word", None]
    alone = {r.doc_id: r.score for r in score(frame(spark, list(enumerate(texts))), trained[1]).collect()}
    shared = score(frame(spark, [(5, texts[0]), (5, texts[1]), (None, texts[2]), (5, texts[3])]), trained[1]).collect()
    assert sorted((r.doc_id or 0, round(r.score, 6)) for r in shared) == sorted(
        (0 if k == 2 else 5, round(value, 6)) for k, value in alone.items())
