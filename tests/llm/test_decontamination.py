import random

from corpus_rows import ODD_TEXTS, frame, prose

from encore.llm.decontamination import edits_allowed, find_benchmark_items, without_benchmark


def least_edits(item, words):
    row = [0] * (len(words) + 1)
    for w in item:
        last, row = row, [row[0] + 1]
        for k, v in enumerate(words):
            row.append(min(last[k] + (w != v), last[k + 1] + 1, row[k] + 1))
    return min(row)


def test_recall_and_distances_against_brute_force(spark):
    rng = random.Random(12)
    items = [(k, prose(rng, rng.randint(5, 60), 40)) for k in range(30)] + [(90, None), (92, "")]
    texts = list(ODD_TEXTS)
    for k in range(300):
        words = rng.choice(items[:30])[1].split()
        for _ in range(rng.randint(0, edits_allowed(len(words)) + 2)):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = rng.choice([[], ["changed"]])
        texts.append(f"{prose(rng, rng.randint(0, 90), 40)} {' '.join(words).upper()}\n{prose(rng, rng.randint(0, 90), 40)}")
    texts += [prose(rng, 200, 40) for _ in range(100)]
    docs = frame(spark, [(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for k, text in enumerate(texts):
        for item, passage in items[:30]:
            edits = least_edits(passage.split(), (text or "").lower().split())
            if edits <= edits_allowed(len(passage.split())):
                expected[k, item] = edits
    found = {(r.doc_id, r.item_id): r.edits for r in find_benchmark_items(docs, benchmark).collect()}
    assert set(found) <= set(expected) and len(found) >= 0.95 * len(expected) > 150
    assert sum(expected[pair] == edits for pair, edits in found.items()) >= 0.97 * len(found)
    assert all(pair in found for pair, edits in expected.items() if edits == 0)
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in found}


def test_short_items_are_found_exactly(spark):
    items = [(1, "red"), (2, "Red fox"), (3, "old red fox ran"), (4, "red  FOX"), (5, "fox old"), (6, "a b c d e")]
    docs = frame(spark, [(1, "the red fox"), (2, "an old red fox ran"), (2, "an old red fox ran"), (3, "reds foxes"), (4, "fox"), (5, "old red\nfox")])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.edits, r.end_word) for r in find_benchmark_items(docs, benchmark).collect())
    twice = [(2, 1, 0, 3), (2, 2, 0, 4), (2, 3, 0, 5), (2, 4, 0, 4)]
    assert found == sorted([(1, 1, 0, 2), (1, 2, 0, 3), (1, 4, 0, 3), *twice, *twice, (5, 1, 0, 2), (5, 2, 0, 3), (5, 4, 0, 3)])
    assert without_benchmark(docs, benchmark).count() == 6
    assert {r.doc_id for r in without_benchmark(docs, benchmark, least_words=1).collect()} == {3, 4}


def test_empty_tables(spark):
    docs, none = frame(spark, [(1, "a b c d e f g")]), spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, none).count() == 0 and without_benchmark(docs, none).count() == 1
    assert find_benchmark_items(docs.limit(0), spark.createDataFrame([(1, "a b c d e")], none.schema)).count() == 0
