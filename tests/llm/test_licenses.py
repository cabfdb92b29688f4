import random
import re

import pytest
from corpus_rows import ODD_TEXTS, frame, prose

from encore.llm.licenses import NOTICES, PHRASES, allowed_edits, near_notices, scan_licenses, scan_text

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_base(text):
    words = re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def least_edits(notice, text):
    row = [0] * (len(text) + 1)
    for c in notice:
        last, row = row, [row[0] + 1]
        for k, d in enumerate(text):
            row.append(min(last[k] + (c != d), last[k + 1] + 1, row[k] + 1))
    return min(row)


def test_base_phrases_match_brute_force(spark):
    rng = random.Random(6)
    pieces = ["MIT", "License", "mit license", "mit license", "CC-BY", "cc by", "GNU General Public License", "apache\nlicense", "é", "-", "x"]
    texts = ODD_TEXTS + [" ".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(400)]
    docs = frame(spark, [(k, t, "") for k, t in enumerate(texts)], "doc_id long, text string, labels string")
    for r in scan_licenses(docs).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute_base(texts[r.doc_id])
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices_with_errors_are_found():
    rng = random.Random(7)
    loose = {n: label for n, label in NOTICES.items() if "[" not in n}
    for trial in range(200):
        notice, label = rng.choice(sorted(loose.items()))
        letters = list(notice)
        for _ in range(rng.randint(0, allowed_edits(notice) + 3)):
            k = rng.randrange(len(letters))
            letters[k:k + rng.randint(0, 1)] = rng.choice(["", "q", " "])
        text = f" {prose(rng, 8)} {''.join(letters)} {prose(rng, 8)} "
        expected = {x for n, x in loose.items() if least_edits(n, text) <= allowed_edits(n)}
        assert {f[0] for f in near_notices(text.encode(), loose)} == expected


@pytest.mark.parametrize("text, label", [
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"), ("Licensed under CC-BY-ND 4.0", "cc-by-nd"), ("Licensd under CC BY-NC 4.0", "cc-by-nc"),
    ("licensed under CC BY-NC-SA", "cc-by-nc-sa"), ("Licensed undr CC BY 4.0", "cc-by"),
    ("Licensed under a Creative Commons Attribution-NonCommercial license", "cc-by-nc"),
    ("Creative Comons Attribution-ShareAlike 3.0", "cc-by-sa"), ("Creative Commons Atribution 4.0", "cc-by"),
    ("the GNU Lesser General Public Licence", "lgpl"), ("the GNU Affero General Public License", "agpl"), ("licensed under CD BY SA", "")])
def test_sister_licences_are_told_apart(text, label):
    assert {span["label"] for span in scan_text(text)[7]} == ({label} if label else set())


def test_own_notices():
    assert scan_text("Free for [all] to use, always", {"free for all to use": "open"})[5] == "open"


def test_spans_and_empty_table(spark):
    row = scan_licenses(frame(spark, [(1, "One two: Redistribution and usee in source and binari forms, with or without modification!")])).first()
    assert [tuple(s) for s in row.spans] == [("bsd", 2, 14, 2)] and row.labels == "bsd" and row.n_base == 0 and 0.9 < row.score < 1
    assert scan_licenses(frame(spark, [])).count() == 0
