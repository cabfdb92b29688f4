import hashlib
import random

import pytest
from corpus_rows import ODD_TEXTS, frame, prose

from encore.llm.repeats import remove_repeats


def brute(texts, length):
    seen, out = set(), {}
    for key, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            string = data[k:k + length]
            if string in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(string)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out[key] = (len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length, batch", [(100, 10_000), (100, 3), (33, 7), (64, 20)])
def test_removed_bytes_match_brute_force(spark, length, batch):
    rng = random.Random(length + batch)
    passages = [prose(rng, rng.randint(8, 60)) for _ in range(12)] + ["ab" * 150, "z" * 400]
    texts = list(ODD_TEXTS)
    for _ in range(250):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages)
            if rng.random() < 0.5:  # a part of it, or one letter changed
                k = rng.randrange(len(passage))
                passage = passage[k:] if rng.random() < 0.5 else passage[:k] + "é" + passage[k + 1:]
            parts.append(rng.choice([passage, prose(rng, rng.randint(1, 30))]))
        texts.append(rng.choice(["", " ", "\n"]).join(parts))
    texts += texts[-20:]
    docs = frame(spark, [(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, first int").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = remove_repeats(docs, length).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == brute(texts, length)


def test_empty_table(spark):
    assert remove_repeats(frame(spark, [])).count() == 0


def test_rows_that_share_an_id_keep_one_copy(spark):
    rng = random.Random(5)
    passage, other = prose(rng, 40), prose(rng, 40)
    rows = remove_repeats(frame(spark, [(7, passage), (7, passage), (None, other), (9, other), (9, None)])).collect()
    size, second = len(passage.encode()), len(other.encode())
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in rows) == sorted(
        [(7, size, 0), (7, size, size), (0, second, 0), (9, second, second), (9, 0, 0)])
