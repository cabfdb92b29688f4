import os
import random
from itertools import combinations

import pytest
from corpus_rows import ODD_TEXTS, frame, prose

from encore.llm import pieces
from encore.llm.pieces import Encoder, Vocabulary, decode_ids, encode_texts, load_vocabulary, viterbi, with_beginnings


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def small_vocabulary(rng):
    pieces = {"".join(rng.choices("ab▁", k=rng.randint(1, 4))) for _ in range(14)} | {"a", "▁"}
    return Vocabulary(with_beginnings({p: (256 + k, -rng.random() * 9) for k, p in enumerate(sorted(pieces))}), tuple(range(256)),
                      tuple(bytes([b]) for b in range(256)) + tuple(p.replace("▁", " ").encode() for p in sorted(pieces)),
                      max(map(len, pieces)), -20.0, False)


def best_score(text, vocabulary):
    known = {p: score for p, (k, score) in vocabulary.starts.items() if k >= 0}
    scores = []
    for n in range(len(text)):
        for cuts in combinations(range(1, len(text)), n):
            parts = [text[a:b] for a, b in zip((0, *cuts), (*cuts, len(text)))]
            if all(p in known or len(p) == 1 for p in parts):
                scores.append(sum(known.get(p, vocabulary.unknown) for p in parts))
    return max(scores)


def test_segmentation_is_optimal():
    rng = random.Random(9)
    for _ in range(150):
        vocabulary = small_vocabulary(rng)
        by_id = {k: score for k, score in vocabulary.starts.values()}
        text = "".join(rng.choices("ab▁", k=rng.randint(1, 13)))
        ids = [k for part in viterbi(text, vocabulary) for k in part]
        assert b"".join(vocabulary.texts[k] for k in ids).decode() == text.replace("▁", " ")
        # One-letter texts without a piece are spelled in one byte here.
        assert sum(by_id.get(k, vocabulary.unknown) for k in ids) == pytest.approx(best_score(text, vocabulary))


def test_long_text_is_committed_in_parts():
    vocabulary = small_vocabulary(random.Random(1))
    parts = list(viterbi("ab▁ba" * 4000, vocabulary))
    assert len(parts) > 500 and max(map(len, parts)) < 100


def test_cached_words_equal_one_search(vocabulary):
    rng = random.Random(2)
    encoder = Encoder(vocabulary)
    for text in ("two  spaces   and\nlines", prose(rng, 50), "Größe 😀 naïve", "   "):
        whole = [k for part in viterbi("▁" + text.replace(" ", "▁"), vocabulary) for k in part]
        assert encoder.encode(text).tolist() == whole


def test_each_word_is_searched_once(vocabulary, monkeypatch):
    searched = []
    monkeypatch.setattr(pieces, "viterbi", lambda text, known: searched.append(text) or viterbi(text, known))
    encoder = Encoder(vocabulary)
    assert encoder.decode(encoder.encode("red fox red hen")) == "red fox red hen"
    assert searched == ["▁red", "▁fox", "▁hen"]


def test_round_trip(spark, vocabulary):
    texts = ODD_TEXTS + ["a▁b ▁ c", "\x00<s> </s> <0x0A>", "😀" * 50, "tab\tend ", prose(random.Random(3), 500)]
    docs = frame(spark, [(k, t, False) for k, t in enumerate(texts)], "doc_id long, text string, exact boolean")
    encoded = encode_texts(docs, vocabulary)
    assert all(r.exact for r in encoded.collect())
    assert dict(decode_ids(encoded, vocabulary).collect()) == {k: t or "" for k, t in enumerate(texts)}
    assert encode_texts(docs.limit(0), vocabulary).count() == 0
