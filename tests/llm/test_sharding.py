import random
from collections import defaultdict

import pytest
from corpus_rows import ODD_TEXTS, frame, prose

from encore.llm.sharding import KeyRange, _smallest_capacity, assign_shards, minimax_cuts


def smallest_capacity(sizes, shards):
    """Dynamic programming over all contiguous partitions."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [0] + [min([best[i]] + [max(best[k], sum(sizes[k:i])) for k in range(i)]) for i in range(1, len(sizes) + 1)]
    return best[-1]


@pytest.mark.parametrize("seed", range(6))
def test_cuts_are_minimax(spark, seed):
    rng = random.Random(seed)
    # Hashes that share their high bits force ranges to be split.
    keys = sorted({rng.choice([rng.getrandbits(63), (5 << 50) + rng.getrandbits(8 + 6 * seed)]) for _ in range(60)})
    items = [(key, rng.randint(1, 50)) for key in keys for _ in range(rng.randint(1, 3))]
    sizes = defaultdict(int)
    for key, size in items:
        sizes[key] += size
    shards = rng.randint(2, 7)
    cuts = minimax_cuts(spark.createDataFrame(items, "key long, size long"), shards)
    assert len(cuts) <= shards and cuts == sorted(cuts) and cuts[-1] == keys[-1]
    totals = [sum(s for k, s in sizes.items() if low < k <= high) for low, high in zip([-1] + cuts, cuts)]
    assert max(totals) == smallest_capacity([sizes[k] for k in keys], shards)


def test_bounds_enclose_the_answer():
    ranges = [KeyRange(k, 3, k, size, k % 2 == 0) for k, size in enumerate([5, 9, 2, 8, 7, 3])]
    assert _smallest_capacity(ranges, 3, fluid=True)[0] <= smallest_capacity([5, 9, 2, 8, 7, 3], 3)
    assert _smallest_capacity(ranges, 3, fluid=False)[0] == smallest_capacity([5, 9, 2, 8, 7, 3], 3)


def test_assignment(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [prose(rng, rng.randint(1, 60)) for _ in range(300)]
    texts += [texts[-1]] * 400 + [None, ""]
    docs = frame(spark, [(k, t, -1) for k, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = assign_shards(docs, 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, shards_of, sizes = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in rows:
        assert r.size == 8 + len((texts[r.doc_id] or "").encode())
        slots[r.shard].append(r.slot)
        shards_of[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(5))
    assert all(len(s) == 1 for s in shards_of.values())
    hot = shards_of[texts[-3]].pop()
    others = [n for shard, n in sizes.items() if shard != hot]
    assert max(others) - min(others) < 25_000  # the longest text has 20,000 bytes


def test_empty_and_tiny_tables(spark):
    assert assign_shards(frame(spark, []), 4).count() == 0
    rows = assign_shards(frame(spark, [(7, "a"), (7, "a")]), 4).collect()
    assert sorted(r.slot for r in rows) == [0, 1]
