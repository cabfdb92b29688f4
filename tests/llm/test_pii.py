import random
import re

import pytest
from corpus_rows import ODD_TEXTS, frame

from encore.llm.pii import BASE_KINDS, find_personal_data, redact

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def brute(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


# Made-up contact data and look-alikes.
PIECES = ["a.b@c.de", "x@y", "a@b.c_d@e.f", "@q.com", "1.2.3.4", "256.1.1.1", "000.010.0.255", "1.2.3.4.5.6.7.8.9", "4539 1488 0343 6467",
          "4111111111111111", "4111111111111112", "+1 (212) 555-0100", "+49", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7", "é", "😀", " ", "-", ".",
          "word", "12", "\n", "+", "(212) 555-0199", "call "]


def test_base_spans_match_brute_force(spark):
    rng = random.Random(11)
    texts = ODD_TEXTS + ["".join(rng.choices(PIECES, k=rng.randint(1, 12))) for _ in range(800)] + ["".join(PIECES)]
    docs = frame(spark, [(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, spans int")
    for r in find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in BASE_KINDS] == brute(texts[r.doc_id]), texts[r.doc_id]


@pytest.mark.parametrize("text, kinds", [
    ("IBAN GB82 WEST 1234 5698 7654 32.", ["iban"]), ("IBAN GB82WEST12345698765433", []),
    ("call me: 212-555-0199", ["local_phone"]), ("part no 212-555-0199", []), ("212-555-0199", [])])
def test_checksum_and_context(spark, text, kinds):
    assert [s.kind for s in find_personal_data(frame(spark, [(1, text)])).first().spans] == kinds


def test_context_moves_the_score(spark):
    rows = find_personal_data(frame(spark, [(1, "credit card 4111111111111111"), (2, "4111111111111111"),
                                            (3, "serial 4111111111111111")])).orderBy("doc_id").collect()
    assert [r.spans[0].score for r in rows] == [0.9, 0.7, 0.5]


def test_redaction(spark):
    docs = frame(spark, [(1, "é a@b.cd and 1.2.3.4!"), (2, None), (3, "clean"), (4, "1.2.3.4@b.cd")])
    masked = find_personal_data(docs).select("doc_id", redact(docs.text, "spans").alias("text"))
    assert dict(masked.collect()) == {1: "é <email> and <ip>!", 2: None, 3: "clean", 4: "<email>"}


def test_long_runs(spark):
    texts = ["1" * 300_000, "a" * 300_000, "1." * 20_000, "a@" * 100_000, "+1" + " " * 200_000]
    rows = find_personal_data(frame(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [len(r.spans) for r in rows] == [0, 0, 5000, 0, 0]
    assert [(s.start, s.end) for s in rows[2].spans] == [(8 * k, 8 * k + 7) for k in range(5000)]
    assert find_personal_data(frame(spark, [])).count() == 0
