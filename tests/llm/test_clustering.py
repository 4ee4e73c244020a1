"""K-means in whole numbers against plain Python on small made-up vectors."""

import hashlib
import math
import random

import pytest

from encore.llm import clustering

LAYOUT = "vec_id long, embedding array<double>, distance string"


def made_up_vectors():
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for i in range(150)]
    odd = [None, [], [1.0] * 3, [None, 1.0, 1.0, 1.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [1e300, -1e300, 0.0, 0.0]]
    rows += [(200 + i, vector) for i, vector in enumerate(odd)]
    return rows + rows[:20] + [(None, [0.5] * 4), (None, [0.5] * 4)] + [(300 + i, [0.25] * 4) for i in range(60)]


def plain_clusters(rows, clusters, rounds, seed):
    limit = clustering.LARGEST
    usable = [
        (i, [math.floor(max(-limit, min(limit, 1024 * x))) for x in vector])
        for i, vector in rows
        if vector is not None and len(vector) == 4 and all(x is not None and math.isfinite(x) for x in vector)
    ]
    draw = lambda row: (row[0] is None, hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [vector for _, vector in sorted(usable, key=draw)[:clusters]]

    def near(vector):
        return min((sum((x - y) ** 2 for x, y in zip(vector, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in usable:
            members[near(vector)[1]].append(vector)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return sorted((str(i), near(vector)[1], near(vector)[0]) for i, vector in usable), centroids


@pytest.mark.parametrize("clusters, rounds", [(5, 4), (1, 1), (400, 2)])
def test_clusters_match_plain_python(spark, clusters, rounds):
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*row, "clash") for row in rows], LAYOUT).repartition(5)
    found, centroids = clustering.cluster(vectors, 4, clusters, rounds, seed=9)
    expected, last = plain_clusters(rows, clusters, rounds, seed=9)
    assert centroids == last
    assert sorted((str(row.vec_id), row.cluster, row.distance) for row in found.collect()) == expected


def test_sums_cover_each_cluster(spark, small_dir):
    rows = clustering.embedding_clusters(spark, small_dir).collect()
    totals = {}
    for row in rows:
        totals[row.cluster] = totals.get(row.cluster, 0) + row.distance
    assert {(row.cluster, row.cluster_inertia) for row in rows} == set(totals.items())
    assert {row.inertia for row in rows} == {sum(totals.values())}
    assert len({row.centroid_sha256 for row in rows}) == len(totals)


def test_no_vectors_give_no_rows(spark):
    found, _ = clustering.cluster(spark.createDataFrame([], LAYOUT), 4)
    assert found.collect() == []
