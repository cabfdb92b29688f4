import hashlib
import math
import random

import numpy as np
import pytest

from encore.llm.clusters import cluster_vectors, lower_bounds, squared_distances

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute(rows, clusters, rounds, size):
    """Whole-number k-means over plain lists."""
    kept = [(k, [math.floor(1024 * float(np.float32(x))) for x in v]) for k, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    def digest(row):
        return (1, "") if row[0] is None else (0, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())
    centres = [list(v) for _, v in sorted(kept, key=lambda r: (digest(r), r[1]))[:clusters]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        found = [assign(v)[1] for _, v in kept]
        for j in range(len(centres)):
            own = [v for (_, v), f in zip(kept, found) if f == j]
            if own:
                centres[j] = [sum(c) // len(own) for c in zip(*own)]
    final = [(k, *assign(v)[::-1]) for k, v in kept]
    def inertia(j=None):
        return sum(d for _, c, d in final if j in (None, c))
    return [(k, c, d, inertia(c), inertia(), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for k, c, d in final]


def key(row):
    return tuple((x is not None, x) for x in row)


@pytest.mark.parametrize("rounds, clusters", [(10, 8), (1, 3), (4, 1)])
def test_clusters_match_brute_force(spark, rounds, clusters):
    rng = random.Random(rounds)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(k, [rng.gauss(x, 0.2) for x in rng.choice(centres)]) for k in range(300)]
    rows += [(k, v) for k, v in rows[:40]] + [(900 + k, rows[7][1]) for k in range(30)]  # repeated rows, and ties
    rows += [(950, None), (951, []), (952, [1.0] * 5), (953, [1.0, None] * 3), (954, [math.nan] * 6), (955, [math.inf] + [0.0] * 5), (None, [0.5] * 6)]
    got = cluster_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4), clusters, rounds, 6).collect()
    assert sorted(map(tuple, got), key=key) == sorted(brute(rows, clusters, rounds, 6), key=key)


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(4)
    for scale in (1, 1000, 2 ** 26):
        x, pivots, centroids = (rng.integers(-scale, scale + 1, (n, 64)) for n in (400, 8, 8))
        centroids[0], x[:3] = pivots[2], pivots[:3]
        to_pivots = np.sqrt(np.stack([squared_distances(x, p) for p in pivots], axis=1))
        exact = np.stack([squared_distances(x, c) for c in centroids], axis=1)
        assert (lower_bounds(to_pivots, centroids, pivots) <= exact).all()


def test_few_and_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = cluster_vectors(spark.createDataFrame([(5, [1.0, 2.0], "x"), (6, [1.0, 2.0], "y")], SCHEMA), components=2).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in sorted(rows)] == [(5, 0, 0, 0), (6, 0, 0, 0)]
