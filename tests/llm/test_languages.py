import os
import random
from itertools import combinations

import numpy as np
import pytest
from corpus_rows import ODD_TEXTS, frame

from encore.llm.languages import arcs, expected_pieces, forward, identify_languages, learn_languages, piece_trie, words_of
from encore.llm.pieces import Vocabulary, load_vocabulary, with_beginnings

PIECES = ["▁", "▁a", "a", "b", "ab", "ba", "aab", "▁ab", "bbb"]


@pytest.fixture(scope="module")
def trie():
    return piece_trie(load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def cuts(word):
    """All ways to cut a word into pieces; a letter without a piece is one, too."""
    known = {p: k for k, p in enumerate(PIECES)}
    for n in range(len(word)):
        for at in combinations(range(1, len(word)), n):
            parts = [word[a:b] for a, b in zip((0, *at), (*at, len(word)))]
            if all(p in known or len(p) == 1 for p in parts):
                yield [known.get(p, len(PIECES)) for p in parts]


def test_probabilities_and_counts_sum_over_all_segmentations():
    small = piece_trie(Vocabulary(with_beginnings({p: (k, 0.0) for k, p in enumerate(PIECES)}), (), tuple(PIECES), 3, 0.0, True))
    rng = np.random.default_rng(2)
    likely = rng.random((len(PIECES) + 1, 2))
    words = ["".join(rng.choice(list("abc"), size=n)) for n in rng.integers(1, 9, 60)]
    lengths, found = arcs(words, small)
    got = forward(lengths, found, likely)[lengths, np.arange(len(words))]
    counts, want = rng.integers(1, 9, len(words)), np.zeros(len(likely))
    for word, n, row in zip(words, counts, got):
        ways = list(cuts("▁" + word))
        chances = np.array([likely[way].prod(axis=0) for way in ways])
        assert np.allclose(row, chances.sum(axis=0))
        for way, chance in zip(ways, chances[:, 0]):
            np.add.at(want, way, n * chance / chances[:, 0].sum())
    assert np.allclose(expected_pieces(words, counts, small, likely[:, 0]), want)


def made_up_text(rng, syllables):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(5, 80)))


def test_held_out_accuracy_and_odd_rows(spark, trie):
    rng = random.Random(8)
    kinds = {"xa": "ing the ed er to and".split(), "xb": "ung der ein sch ge en".split(), "xc": "tion le la que ent er".split()}
    rows = [(k, made_up_text(rng, kinds[lang]), lang) for k, lang in enumerate(rng.choices(list(kinds), k=600))]
    schema = "doc_id long, text string, lang string"
    model = learn_languages(frame(spark, rows[:400] + [(1, None, "xa"), (2, "word", None), (3, "123", "xd")], schema), trie, sample_rows=100)
    assert model.languages == ("xa", "xb", "xc") and np.allclose(model.likely.sum(axis=0), 1, atol=1e-3)
    tested = [(k, t, "score") for k, t, _ in rows[400:]] + [(1000 + k, t, None) for k, t in enumerate(ODD_TEXTS + ["12 ½ _", "ß", "语" * 100])]
    got = {r.doc_id: r for r in identify_languages(frame(spark, tested, "doc_id long, text string, lang_pred string"), model, trie).collect()}
    assert len(got) == len(tested) and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[k].lang_pred == lang for k, _, lang in rows[400:]) >= 198
    for k, text, _ in tested[200:]:
        assert (got[k].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_long_words_are_cut():
    assert [len(w) for w in words_of("é" * 70 + " Ab")] == [31, 31, 8, 2]


def test_nothing_to_learn_from(spark, trie):
    model = learn_languages(frame(spark, [], "doc_id long, text string, lang string"), trie)
    rows = identify_languages(frame(spark, [(1, "some words")]), model, trie).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)]
    assert identify_languages(frame(spark, []), model, trie).count() == 0
