"""Centroid search and clustering against plain versions that compare every pair."""

from __future__ import annotations

import hashlib
from collections import Counter
from math import floor, isfinite

import numpy as np
import pytest

from voltcast.llm.centroids import cluster, nearest, vector_clusters


@pytest.mark.parametrize("spread", (1, 20, 1 << 23))
def test_nearest_equals_a_search_of_all_pairs(spread):
    rng = np.random.default_rng(spread)
    for size in (1, 2, 64):
        for count in (1, 2, 16):
            centroids = rng.integers(-spread, spread + 1, (count, size))
            vectors = np.concatenate([rng.integers(-spread, spread + 1, (500, size)), centroids, np.repeat(centroids[:1], 3, 0)])
            distances = ((vectors[:, None, :] - centroids[None, :, :]) ** 2).sum(2)
            found, best = nearest(vectors, centroids)
            assert (found == distances.argmin(1)).all() and (best == distances.min(1)).all()


def plain_clusters(rows, count=16, rounds=3):
    """rows: (vec_id, components); exact integers of unlimited size throughout."""
    kept = [(i, [floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and isfinite(x) for x in v)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(f"1:{r[0]}"), r[1]))[:count]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda v: min((distance(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        places = [place(v)[1] for _, v in kept]
        for k in range(len(centroids)):
            own = [v for (_, v), at in zip(kept, places) if at == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    out = [(i, *place(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, k, d in out:
        inertia[k] += d
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest(",".join(map(str, centroids[k])))) for i, k, d in out)


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_clusters_of_embeddings(spark, root, folder):
    rows = spark.read.parquet(f"{root}/{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert sorted(map(tuple, vector_clusters(spark, f"{root}/{folder}").collect())) == plain_clusters(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    same = [0.5] * 64
    odd = [None, [], [0.1] * 63, [0.1] * 65, [nan] + same[1:], [inf] + same[1:], [None] + same[1:]]
    rows = [*enumerate(odd), (7, same), (7, same), (8, [-0.001] * 64)]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, cluster string, vector int")
    assert sorted(map(tuple, cluster(frame).collect())) == plain_clusters(rows)
    assert cluster(frame.where("vec_id < 7")).count() == 0
