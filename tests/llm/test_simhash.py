import random

import xxhash
from corpus_rows import ODD_TEXTS, frame, prose

from encore.llm.graph import components
from encore.llm.simhash import fingerprint_links, keep_first, near_duplicates


def brute_fingerprint(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        words = prose(rng, 200).split()
        texts.append(" ".join(words).title())
        for _ in range(3):
            words[rng.randrange(200)] = "changed"
            texts.append(" ".join(words))
    docs = frame(spark, [(1000 - k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = {1000 - k: brute_fingerprint(t) for k, t in enumerate(texts)}
    expected = brute_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {k: (prints[k], expected[k]) for k in prints}
    kept = keep_first(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())


def test_links_connect_clusters_and_only_those(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for seed in rng.sample(sorted(prints), 20):
        for _ in range(15):  # walks of two flipped bits cross many tiles
            seed ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(seed)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2)
    found = {r.node: r.root for r in components(links).collect()}
    mask = (1 << 64) - 1
    expected = brute_components(signed, lambda a, b: ((a ^ b) & mask).bit_count() <= 2)
    for p in signed:
        assert (found.get(p, p) == p) == (min(q for q in signed if expected[q] == expected[p]) == p)
        assert expected[found.get(p, p)] == expected[p]


def test_long_chain_and_empty_tables(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(60)], "a long, b long")
    assert {(r.node, r.root) for r in components(chain).collect()} == {(k, 0) for k in range(1, 61)}
    assert components(chain.limit(0)).count() == 0
    assert near_duplicates(frame(spark, [])).count() == 0
